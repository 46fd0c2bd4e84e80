"""Row numbers, running totals and next-row values within groups of any size.

A window function processes a whole group in one task. These functions range-partition rows by the
full sort key instead, so a large group spans many partitions (``_slice``) and only per-partition
summaries are exchanged. The partitions are materialized to shared storage first: range bounds are
sampled, and the rows and their summaries must use the same bounds even after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewright.functions.columns import ColumnOrName
from casewright.sources.scratch import materialize


def number_rows(
    df: DataFrame, group: Sequence[str], order: Sequence[ColumnOrName], name: str
) -> DataFrame:
    """Number each group's rows from 1. ``group`` must be non-null and ``order`` must have no ties."""
    partitioned = materialize(
        df.repartitionByRange(*group, *order)
        .sortWithinPartitions(*group, *order)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        ),
        "sorted",
    )
    partition_keys = ["_slice", *group]
    cumulative_count = F.sum("_size").over(Window.partitionBy(*group).orderBy("_slice"))
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(F.count("*").alias("_size"), F.max("_row").alias("_last_row"))
        .select(
            *partition_keys, (cumulative_count - F.col("_last_row")).alias("_shift")
        )
    )
    row_number = F.col("_row") + F.col("_shift")
    return partitioned.join(offsets, partition_keys).select(
        *df.columns, row_number.alias(name)
    )


def _range_partition(df: DataFrame, sort_key: Sequence[ColumnOrName]) -> DataFrame:
    partitioned = df.repartitionByRange(*sort_key)
    return materialize(
        partitioned.withColumn("_slice", F.spark_partition_id()), "sliced"
    )


def with_running_total(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
    value_col: str,
    name: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` within each group, including the current row.

    ``group`` and ``value_col`` must be non-null and ``order`` must have no ties.
    """
    partitioned = _range_partition(df, [*group, *order])
    partition_keys = ["_slice", *group]
    cumulative_sum = F.sum("_sum").over(Window.partitionBy(*group).orderBy("_slice"))
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(F.sum(value_col).alias("_sum"))
        .select(*partition_keys, (cumulative_sum - F.col("_sum")).alias("_carried"))
    )
    total = F.col("_carried") + F.sum(value_col).over(
        Window.partitionBy(*partition_keys).orderBy(*order)
    )
    return partitioned.join(offsets, partition_keys).select(
        *df.columns, total.alias(name)
    )


def with_next_row(
    df: DataFrame, group: Sequence[str], order: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add ``next``, a struct of the following row's ``value_cols``; null on a group's last row.

    ``order`` is ascending and must have no ties.
    """
    sort_key = [*group, *order]
    partitioned = _range_partition(df, sort_key)
    # Copy each partition's first row to the previous partition so lead() works across boundaries.
    # Every range bound is an actual row, so there are no empty partitions between non-empty ones.
    boundary_rows = (
        partitioned.groupBy("_slice")
        .agg(F.min_by(F.struct(*df.columns), F.struct(*sort_key)).alias("_first"))
        .select("_first.*", (F.col("_slice") - 1).alias("_slice"))
    )
    next_values = F.lead(F.struct(*value_cols)).over(
        Window.partitionBy("_slice", *group).orderBy(*order)
    )
    return (
        partitioned.withColumn("_own", F.lit(True))
        .unionByName(boundary_rows.withColumn("_own", F.lit(False)))
        .withColumn("next", next_values)
        .filter("_own")
        .select(*df.columns, "next")
    )
