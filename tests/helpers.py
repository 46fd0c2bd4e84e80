"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import cache
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from casewright import FolderTables
from casewright.sources.schemas import SCHEMAS
from casewright.sources.warehouse import Run

GIB = 2**30


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def at(text: str) -> datetime:
    """Parse ``MM-dd`` or ``MM-dd HH:mm:ss`` as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def make_records(columns: str, *values: Sequence, **defaults: object) -> list[dict]:
    """Build rows as dicts, with ``workspace_id`` defaulting to 1."""
    names = columns.split()
    return [
        {"workspace_id": 1, **defaults, **dict(zip(names, row, strict=True))}
        for row in values
    ]


def edit(field_id: int, *choice_ids: int) -> str:
    """Build the audit XML payload for a single-field edit. A negative ID unsets that choice."""
    tags = [
        ("setChoice", choice_id) if choice_id > 0 else ("unsetChoice", -choice_id)
        for choice_id in choice_ids
    ]
    choices_xml = "".join(f"<{tag}>{choice}</{tag}>" for tag, choice in tags)
    return f'<auditElement><field id="{field_id}" name="Issue">{choices_xml}</field></auditElement>'


@cache
def _get_arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def write_rows(path: Path, table: str, rows: Sequence[dict]) -> None:
    """Write one Parquet file with the table's schema, filling missing columns with null."""
    pq.write_table(pa.Table.from_pylist(list(rows), _get_arrow_schema(table)), path)


def write_tables(folder: Path, tables: Mapping[str, Sequence[dict]]) -> Path:
    """Write every input table into the folder."""
    assert set(tables) <= set(SCHEMAS)
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return folder


def append_rows(tables: FolderTables, table: str, rows: Sequence[dict]) -> None:
    """Append rows to an input table."""
    write_rows(
        Path(tables.path(table)), table, [*read_rows(Path(tables.folder), table), *rows]
    )


def read_rows(folder: Path, table: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(folder / f"{table}.parquet").to_pylist()


def collect_rows(df: DataFrame, columns: str = "*") -> list[tuple]:
    """Collect the selected columns as tuples, preserving row order."""
    return [tuple(row) for row in df.select(columns.split()).collect()]


def assert_rows_equal(df: DataFrame, columns: str, expected: Sequence[tuple]) -> None:
    """Assert that the selected columns contain exactly the expected rows, in any order."""
    assert Counter(collect_rows(df, columns)) == Counter(expected)


def assert_dataframes_equal(left: DataFrame, right: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows, ignoring row order."""
    assert left.dtypes == right.dtypes
    assert sorted(map(repr, left.collect())) == sorted(map(repr, right.collect()))


def get_max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    sizes = [
        size
        for (size,) in collect_rows(df.groupBy(F.spark_partition_id()).count(), "count")
    ]
    return max(sizes) / sum(sizes)


def run_duckdb_query(folder: Path | str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a folder of tables and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, folder: Path | str, sql: str) -> int:
    """Assert that a DataFrame matches the DuckDB query result, and return the row count."""
    columns, expected = run_duckdb_query(folder, sql)
    assert df.columns == columns
    assert_rows_equal(df, "*", expected)
    return len(expected)


@contextmanager
def settings_applied(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark session settings for the duration of a block."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def stop_before_saving(table: str) -> Iterator[None]:
    """Simulate a crash just before a job saves ``table``, and assert that the block hits it."""
    original_save = Run.save

    def save_or_crash(run: Run, name: str, rows: DataFrame) -> DataFrame:
        if name == table:
            raise SimulatedCrash(name)
        return original_save(run, name, rows)

    with patch.object(Run, "save", save_or_crash), pytest.raises(SimulatedCrash):
        yield
