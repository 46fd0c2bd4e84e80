"""Helpers for generating synthetic corpora and comparing results with reference SQL."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casewright.statements import load_statement
from tests.helpers import assert_rows_equal

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """carried _hash _range anchor block count first high key label length logs low member
    position rank size source target variant weight words a.b""".split()


def generate_words(
    seed: object, count: int, syllables: str = "ba de ki lo mu na po ri su te"
) -> list[str]:
    """Generate deterministic pseudo-words. Different seeds are unlikely to share a phrase."""
    rng = random.Random(repr(seed))
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a small DataFrame from tuples and a DDL schema."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with internal columns and with ``output_columns``."""
    names = [
        name
        for name in (*CONFLICTING_COLUMNS, *output_columns)
        if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(names, F.lit("mine")))


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that the ``CONFLICTING_COLUMNS`` added by ``with_conflicting_columns`` are unchanged."""
    assert {row[name] for row in df.collect() for name in CONFLICTING_COLUMNS} == {
        "mine"
    }


def assert_matches_reference_sql(result_df: DataFrame, folder: Path, name: str) -> None:
    """Assert that the leading columns match DuckDB's result for the named SQL statement."""
    with duckdb.connect() as connection:
        for view in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{folder}/{view}.parquet").create_view(view)
        expected = connection.sql(load_statement(name))
        columns = expected.columns
        rows = expected.fetchall()
    assert rows and result_df.columns[: len(columns)] == columns
    assert_rows_equal(result_df, " ".join(columns), rows)
