"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casewright.functions.columns import ColumnOrName, as_column
from casewright.primitives.skew import broadcast_if_small
from casewright.sources.scratch import ScratchFolder

INPUT_ROW_COLUMN = "carried"

# Maximum number of rows with the same key to number in one window partition.
MAX_TIED_ROWS = 50_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(column: ColumnOrName) -> Column:
    """Cast a column to valid UTF-8 text and replace nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(as_column(column).cast("string")), F.lit(""))


def wrap_input_rows(df: DataFrame, **extra_columns: ColumnOrName) -> DataFrame:
    """Pack each input row into a struct to avoid name collisions, and add ``extra_columns``."""
    aliased = [as_column(value).alias(name) for name, value in extra_columns.items()]
    return df.select(F.struct("*").alias(INPUT_ROW_COLUMN), *aliased)


def unwrap_input_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the columns packed by ``wrap_input_rows`` and append ``result_columns``.

    A result column replaces any input column with the same name.
    """
    names = df.schema[INPUT_ROW_COLUMN].dataType.names
    input_columns = [
        F.col(INPUT_ROW_COLUMN)[name].alias(name)
        for name in names
        if name.lower() not in result_columns
    ]
    return df.select(*input_columns, *result_columns)


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each write in the ``with`` block completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


class IntermediateTables:
    """A job's intermediate tables, materialized in the shared folder to avoid recomputation.

    When used as a context manager, the tables are deleted on exit. Otherwise they remain until the
    application ends.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = ScratchFolder(spark, purpose)
        self._numbers = count(1)

    def __enter__(self) -> IntermediateTables:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete all tables saved by this instance."""
        self._folder.remove()

    def save(self, df: DataFrame) -> DataFrame:
        """Write the DataFrame to Parquet and read it back."""
        path = f"{self._folder.path}/step-{next(self._numbers)}"
        with shuffles_released(self._spark):
            df.write.parquet(path, compression="zstd")
        return self._spark.read.schema(df.schema).parquet(path)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize an intermediate table that must outlive its job because a lazy result reads it."""
    return IntermediateTables(df.sparkSession, purpose).save(df)


def _salt_skewed_hashes(
    hashed_df: DataFrame, group: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``_part`` salt, and their ``count`` per group, ``_hash`` and salt.

    The salt is 0 unless more than ``MAX_TIED_ROWS`` rows share the hash. Such rows can only be
    distinguished by physical position, so they are materialized to keep salts stable on retries.
    """
    count_keys = [*group, "_hash", "_part"]
    df = hashed_df.withColumn("_part", F.lit(0).cast("long"))
    counts = saved(df.groupBy(*count_keys).count(), "key-counts")
    skewed_hashes = counts.filter(F.col("count") > MAX_TIED_ROWS).select("_hash")
    if skewed_hashes.isEmpty():
        return df, counts
    skewed_hashes = broadcast_if_small(skewed_hashes)
    salt = F.expr(f"monotonically_increasing_id() div {MAX_TIED_ROWS:d}") + 1
    salted_df = saved(
        df.join(skewed_hashes, "_hash", "left_semi").withColumn("_part", salt), "crowds"
    )
    return (
        df.join(skewed_hashes, "_hash", "left_anti").unionByName(salted_df),
        counts.join(skewed_hashes, "_hash", "left_anti").unionByName(
            salted_df.groupBy(*count_keys).count()
        ),
    )


def number_by_hash(
    df: DataFrame, group: Sequence[str], key: Sequence[str], name: str
) -> DataFrame:
    """Number each group's rows from 0, ordered by a hash of ``key``, shuffling the rows once.

    Rows are counted per hash range and numbered within their range, so a group of any size is
    distributed across all tasks. Skewed keys sort last and are numbered in salted buckets. The
    numbering depends only on the keys, not on the number of ranges or the input's physical layout.
    The ``group`` columns must not be null. The input is scanned more than once.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Use several buckets per task to balance the load. Grouping already multiplies the buckets.
    range_bits = (num_partitions * (1 if group else 16)).bit_length()
    is_skewed = F.col("_part") > 0
    hash_range = F.when(is_skewed, F.col("_hash")).otherwise(
        F.shiftright("_hash", 64 - range_bits)
    )
    bucketed_df, counts = (
        table.withColumns({"_crowd": is_skewed, "_range": hash_range})
        for table in _salt_skewed_hashes(
            df.withColumn("_hash", F.xxhash64(*key)), group
        )
    )
    sort_keys = ["_crowd", "_range", "_part"]
    bucket_keys = [*group, *sort_keys]
    running_total = F.sum("size").over(Window.partitionBy(*group).orderBy(*sort_keys))
    offsets = (
        counts.groupBy(*bucket_keys)
        .agg(F.sum("count").alias("size"))
        .select(*bucket_keys, (running_total - F.col("size")).alias("_start"))
    )
    bucket_rank = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_hash", *key)
    )
    row_index = (F.col("_start") + bucket_rank - 1).alias(name)
    return bucketed_df.join(offsets, bucket_keys).select(*df.columns, row_index)
