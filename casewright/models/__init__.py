"""Lightweight statistical models, fitted and applied with Spark aggregations and joins."""
