"""Gap and overlap detection for ranges of non-negative integers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.primitives.ordering import with_next_row
from casewright.primitives.skew import SALT, id_block, with_group_aggregates

_WORD_BITS = 6
_LEVEL_BITS = 4
_START_SALTS = 256


def _shift_left(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value.cast("long"), bits.cast("int"))


def _shift_right(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits.cast("int"))


def _numbers(start: Column, stop: Column) -> Column:
    """Return an array of the integers from ``start`` (inclusive) to ``stop`` (exclusive)."""
    return F.when(start < stop, F.sequence(start, stop - 1)).otherwise(F.array())


def find_gaps(df: DataFrame, group: Sequence[str], number_col: str) -> DataFrame:
    """Return each maximal run of missing numbers (``gap_start``, ``gap_end``) between used ones.

    Numbers are packed into 64-bit bitmaps before the first shuffle, which deduplicates them and
    shrinks a dense sequence 64-fold. Only the runs of set bits then need to be sorted.
    """
    word_size = 1 << _WORD_BITS
    bitmaps = df.groupBy(
        *group, F.shiftright(number_col, _WORD_BITS).alias("word")
    ).agg(F.bit_or(_shift_left(F.lit(1), F.col(number_col) % word_size)).alias("bits"))
    bits = F.col("bits")

    def find_run_boundaries(neighbour_bits: Column) -> Column:
        boundary_mask = bits.bitwiseAND(F.bitwise_not(neighbour_bits))
        return F.filter(
            F.lit(list(range(word_size))),
            lambda bit: F.bit_get(boundary_mask, bit) == 1,
        )

    run_bounds = F.arrays_zip(
        find_run_boundaries(F.shiftleft(bits, 1)).alias("low"),
        find_run_boundaries(F.shiftrightunsigned(bits, 1)).alias("high"),
    )
    runs = bitmaps.select(*group, "word", F.inline(run_bounds)).select(
        *group,
        *[
            (F.col("word") * word_size + F.col(bound)).alias(bound)
            for bound in ("low", "high")
        ],
    )
    return (
        with_next_row(runs, group, ["low"], ["low"])
        .select(
            *group,
            (F.col("high") + 1).alias("gap_start"),
            (F.col("next.low") - 1).alias("gap_end"),
        )
        .filter(F.col("gap_start") <= F.col("gap_end"))
    )


def _covering_blocks(low: Column, high: Column, level: Column) -> Column:
    """Return the aligned blocks of size 16^level that fit in the range but whose parent does not."""

    def contained_block_bounds(bits: Column) -> tuple[Column, Column]:
        return _shift_right(low - 1, bits) + 1, _shift_right(high + 1, bits)

    start, stop = contained_block_bounds(level * _LEVEL_BITS)
    parent_start, parent_stop = contained_block_bounds((level + 1) * _LEVEL_BITS)
    boundary_blocks = F.concat(
        _numbers(start, F.shiftleft(parent_start, _LEVEL_BITS)),
        _numbers(F.shiftleft(parent_stop, _LEVEL_BITS), stop),
    )
    return F.when(parent_start < parent_stop, boundary_blocks).otherwise(
        _numbers(start, stop)
    )


def _salted_block_join(
    start_blocks: DataFrame,
    range_blocks: DataFrame,
    keys: Sequence[str],
    spread_by: Column,
) -> DataFrame:
    """Join salted ``start_blocks`` to ``range_blocks``, replicated only to the salts in use.

    Input size does not predict this join's output size, so merge hints and an explicit partition
    count stop Spark from broadcasting a side or coalescing partitions that look small.
    """
    num_partitions = int(
        start_blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = start_blocks.withColumn(
        SALT, F.pmod(F.xxhash64(spread_by), F.lit(_START_SALTS))
    )
    replicated = (
        salted.select(*keys, SALT)
        .distinct()
        .join(range_blocks.hint("merge"), list(keys))
    )
    salted, replicated = (
        side.repartition(num_partitions, SALT, *keys) for side in (salted, replicated)
    )
    return salted.join(replicated.hint("merge"), [SALT, *keys])


def find_overlapping_pairs(ranges: DataFrame, group: Sequence[str]) -> DataFrame:
    """Return each pair of overlapping closed ranges (``id``, ``low``, ``high``) within a group.

    Two ranges overlap if and only if one starts inside the other. Each range is decomposed into
    aligned blocks of 1, 16, 256, ... numbers, at most 30 per size, and each range start is joined
    to the block of each size that contains it. Every match of this equi-join is a true overlap,
    so the cost scales with the output size rather than with range length or group size.
    """
    low = F.col("low")
    high = F.col("high")
    level = F.col("level")
    max_level = F.length(F.hex(high - low + 1)) - 1
    range_struct = F.struct("low", "id", "high")
    range_blocks = ranges.withColumn(
        "level", F.explode(F.sequence(F.lit(0), max_level))
    ).select(
        *group,
        "level",
        F.explode(_covering_blocks(low, high, level)).alias("block"),
        range_struct.alias("earlier"),
    )
    start_blocks = (
        with_group_aggregates(
            ranges, group, {"top_level": F.max(max_level)}, id_block("id")
        )
        .withColumn("level", F.explode(F.sequence(F.lit(0), "top_level")))
        .select(
            *group,
            "level",
            _shift_right(low, level * _LEVEL_BITS).alias("block"),
            range_struct.alias("later"),
        )
    )
    return (
        _salted_block_join(
            start_blocks, range_blocks, ["block", "level", *group], F.col("later.id")
        )
        .filter(F.col("earlier") < F.col("later"))
        .select(
            *group,
            F.least("earlier.id", "later.id").alias("first_id"),
            F.greatest("earlier.id", "later.id").alias("second_id"),
            F.col("later.low").alias("overlap_start"),
            F.least("earlier.high", "later.high").alias("overlap_end"),
        )
    )
