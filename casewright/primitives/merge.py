"""Update, insert and upsert operations that return the new state of a table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.functions.columns import is_true


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    """Set columns where the condition is true. All expressions use the pre-update values."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def flag_members(
    df: DataFrame, members: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether the row's key exists in ``members``."""
    member_keys = members.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return df.join(member_keys, list(keys), "left").select(
        *df.columns, is_true(flag_col).alias(flag_col)
    )


def _merge_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    update_cols = [name for name in changes.columns if name not in keys]
    joined = target.join(
        changes.select(*keys, F.struct(*update_cols).alias("_new")), list(keys), how
    )
    new_values = F.col("_new")
    updated = update_where(
        joined, new_values.isNotNull(), {name: new_values[name] for name in update_cols}
    )
    return updated.select(target.columns)


def update_from(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Update matching rows from ``changes``, including nulls. Its keys must be unique."""
    return _merge_changes(target, changes, keys, "left")


def upsert(target: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Update as in :func:`update_from` and insert new keys, with missing columns set to null."""
    return _merge_changes(target, changes, keys, "full")


def append_missing(
    target: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append the candidates whose key is not in ``target``, with missing columns set to null."""
    new_rows = candidates.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(new_rows, allowMissingColumns=True)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [name for name in df.columns if name not in {*keys, *order}]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *value_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(df.columns)
