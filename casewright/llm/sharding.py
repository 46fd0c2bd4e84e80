"""Deterministically shuffle rows into evenly sized shards.

Each row gets a global row number, which a keyed Feistel permutation maps to its position in the
shuffled order. Positions are assigned to shards round-robin, so the mapping between row number
and (shard, slot) can be computed in both directions without a lookup table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewright.llm.arrays import GOLDEN_RATIO_64, mix64
from casewright.llm.frames import wrap_input_rows, number_by_hash, unwrap_input_rows


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudorandom permutation of ``range(size)``, determined by ``seed``.

    The Feistel network operates on an even number of bits. Out-of-range results are permuted
    again until they fall below ``size`` (cycle walking), which takes under four steps on average.
    """

    size: int
    seed: int = 0
    rounds: int = 6

    def apply(self, indices: Sequence[int] | np.ndarray) -> np.ndarray:
        """Return the permuted position of each index."""
        return self._walk(indices, self._forward)

    def invert(self, positions: Sequence[int] | np.ndarray) -> np.ndarray:
        """Return the original index for each permuted position."""
        return self._walk(positions, self._backward)

    @property
    def _half_bits(self) -> int:
        return max(1, ((self.size - 1).bit_length() + 1) // 2)

    @property
    def _keys(self) -> np.ndarray:
        base_key = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(
            base_key + np.arange(1, self.rounds + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )

    def _forward(self, values: np.ndarray) -> np.ndarray:
        mask = (1 << self._half_bits) - 1
        left = values >> self._half_bits
        right = values & mask
        for key in self._keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        return (left << self._half_bits) | right

    def _backward(self, values: np.ndarray) -> np.ndarray:
        mask = (1 << self._half_bits) - 1
        left = values >> self._half_bits
        right = values & mask
        for key in self._keys[::-1]:
            left, right = right ^ (mix64(left + key) & mask), left
        return (left << self._half_bits) | right

    def _walk(
        self, values: Sequence[int] | np.ndarray, permute: Callable
    ) -> np.ndarray:
        result = np.asarray(values, np.int64).astype(np.uint64)
        if (result >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        pending = np.arange(len(result))
        while len(pending):
            result[pending] = permute(result[pending])
            pending = pending[result[pending] >= self.size]
        return result.astype(np.int64)


def assign_shards(
    df: DataFrame, shards: int, key: Sequence[str] = ("doc_id", "text"), seed: int = 0
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` columns. Shard sizes differ by at most one row.

    Rows are numbered by a 96-bit hash of the ``key`` columns, so the same rows and seed give the
    same result regardless of input order or partitioning. With
    ``p = FeistelPermutation(row count, seed)``, the row number at a given slot is
    ``p.invert([slot * shards + shard])``. Slots are contiguous and start at 0.

    Null is treated as a regular key value. Rows with equal keys, including duplicate rows, get
    consecutive numbers in arbitrary order and distinct slots; hot keys are split across tasks.
    With fewer rows than shards, the trailing shards are empty. The input is read more than once,
    so it must not change between reads.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    permutation = FeistelPermutation(df.count(), seed)

    @F.arrow_udf("long")
    def permute_row_numbers(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.apply(row_numbers.to_numpy()))

    hashed_df = wrap_input_rows(df, high=F.xxhash64(*key), low=F.hash(*key))
    sharded_df = (
        number_by_hash(hashed_df, [], ["high", "low"], "row_number")
        .withColumn("position", permute_row_numbers("row_number"))
        .withColumn("shard", (F.col("position") % shards).cast("int"))
        .withColumn("slot", F.expr(f"position div {shards:d}"))
    )
    return unwrap_input_rows(sharded_df, "row_number", "shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files in name order gives slot order.

    Large shards are split across multiple tasks and files.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
