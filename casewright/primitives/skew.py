"""Salted joins for skewed keys that adaptive query execution (AQE) cannot split.

Spark splits a skewed join only if both sides come straight from a shuffle and nothing after the
join relies on its partitioning. That rules out two common patterns: an aggregate joined back to
its input rows, and a join followed by an aggregate on the join key. These helpers salt the key
instead and replicate the other side only to the salts in use, so the overhead for small groups
is negligible.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.functions.columns import ColumnOrName

SALT = "_salt"
SALT_COUNT = 4096

# Maximum number of 8-byte keys to broadcast explicitly.
MAX_BROADCAST_KEYS = 2_000_000

LARGE_GROUP_ROWS = 1000
MAX_LARGE_GROUPS = 10_000

_ID_BLOCK_BITS = 10


def id_block(identifier: ColumnOrName) -> Column:
    """Bucket ids into blocks of 1,024 consecutive values, for use as the input to a salt.

    A small group, whose members were mostly loaded together, then needs a single salt, whereas a
    large group necessarily spans many blocks.
    """
    return F.shiftright(identifier, _ID_BLOCK_BITS)


def _is_broadcastable(numbers: DataFrame) -> bool:
    return numbers.count() * len(numbers.columns) <= MAX_BROADCAST_KEYS


def broadcast_if_small(numbers: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized numeric table if a count shows it is small enough.

    This avoids shuffling the wide rows it is joined to. For larger tables Spark picks the strategy.
    """
    return F.broadcast(numbers) if _is_broadcastable(numbers) else numbers


def compute_salt(spread_by: ColumnOrName) -> Column:
    """Compute a deterministic salt from the row, so a retried task assigns the same value."""
    return F.pmod(F.xxhash64(spread_by), F.lit(SALT_COUNT))


def in_large_group(df: DataFrame, keys: Sequence[ColumnOrName]) -> Column:
    """Return a predicate matching rows in the largest groups, so that only those need salting.

    Groups are counted by key hash, and at most ``MAX_LARGE_GROUPS`` hashes are collected. The
    predicate is never null and has the same value for all rows of a group.
    """
    key_hash = F.hash(*keys)
    large_groups = (
        df.groupBy(key_hash.alias("digest"))
        .count()
        .filter(F.col("count") > LARGE_GROUP_ROWS)
    )
    top_groups = large_groups.orderBy(F.desc("count")).take(MAX_LARGE_GROUPS)
    return key_hash.isin([group.digest for group in top_groups])


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: ColumnOrName,
    needed_by: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window, without sending a whole group to one task.

    Rows with a null key belong to no group and get nulls. With ``needed_by``, only the rows that
    satisfy it get the values, which avoids replicating a large value to the whole group.
    """
    salt = compute_salt(spread_by)
    join_salt = salt if needed_by is None else F.when(needed_by, salt)
    aggregated = (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            *[value.alias(name) for name, value in aggregates.items()],
            F.collect_set(join_salt).alias(SALT),
        )
        .withColumn(SALT, F.explode(SALT))
    )
    # A negative salt never matches in the join but still distributes the rows across partitions.
    salted = df.withColumn(SALT, F.coalesce(join_salt, -1 - salt))
    return salted.join(aggregated, [SALT, *keys], "left").drop(SALT)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting ``df`` to distribute each join key across many tasks."""
    salted = df.withColumn(SALT, compute_salt(spread_by))
    replicated = salted.select(*keys, SALT).distinct().join(lookup, list(keys))
    return salted.join(replicated, [SALT, *keys], how).drop(SALT)


def filter_by_keys(
    df: DataFrame, keys: DataFrame, spread_by: ColumnOrName
) -> DataFrame:
    """Keep rows matching the materialized, distinct ``keys``, using a broadcast join if possible."""
    if _is_broadcastable(keys):
        return df.join(F.broadcast(keys), keys.columns, "left_semi")
    return salted_join(df, keys, keys.columns, spread_by)
