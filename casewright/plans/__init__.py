"""Pipelines composed from operators, with one package per domain.

``jobs`` modules write to warehouse tables. ``queries`` modules contain functions that take a
SparkSession and a table source, usually a folder, and return a report. A query that wraps a job
runs it in a trial warehouse and builds the report from the saved tables. The ``.sql`` files are
the equivalent DuckDB queries.
"""
