"""Read the corpus tables, which use the standard ``<folder>/<name>.parquet`` layout."""

from __future__ import annotations

from os import PathLike

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

Folder = str | PathLike


def read_table(spark: SparkSession, folder: Folder, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` with its stored schema."""
    return spark.read.parquet(f"{folder}/{name}.parquet")
