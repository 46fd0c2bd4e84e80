"""Hashed character n-gram features and per-class counts for the text classifiers."""

from __future__ import annotations

import sys
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewright.llm.arrays import (
    counts_to_bounds,
    distinct,
    is_run_start,
    bounds_to_row_indices,
    iter_text_chunks,
)

_SPACE_CODE_POINT = ord(" ")
_COUNT_SHARD_SCHEMA = "slab long, counts binary"
_NUM_COUNT_SHARDS = 256

# The 32-bit golden ratio constant used in multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class NgramConfig:
    """N-grams of ``shortest`` to ``longest`` characters, hashed into ``2 ** bits`` buckets.

    Texts are lowercased and padded with a space on each side. Characters whose Unicode category
    does not start with one of ``categories`` become spaces, and consecutive spaces are collapsed.
    """

    shortest: int
    longest: int
    bits: int
    categories: str = "LM"

    @property
    def buckets(self) -> int:
        """The number of hash buckets."""
        return 1 << self.bits


class BucketCounts(NamedTuple):
    """Distinct buckets and their ``counts``, sorted by bucket within each text's ``bounds``."""

    buckets: np.ndarray
    bounds: np.ndarray
    counts: np.ndarray


class NgramExtractor:
    """Extracts hashed n-grams from Arrow string arrays within a task. Create one per partition."""

    def __init__(self, config: NgramConfig):
        self._ngrams = config
        self._folded = np.zeros(sys.maxunicode + 1, np.uint32)

    def _fold(self, code_points: np.ndarray) -> np.ndarray:
        folded = self._folded.take(code_points)
        if folded.all():
            return folded
        for code_point in distinct(code_points[folded == 0]).tolist():
            is_allowed = (
                unicodedata.category(chr(code_point))[0] in self._ngrams.categories
            )
            self._folded[code_point] = (
                ord(chr(code_point).lower()[0]) if is_allowed else _SPACE_CODE_POINT
            )
        return self._folded.take(code_points)

    def read(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length, yield the buckets of all occurrences and each text's bounds."""
        padded = [f" {text} " for text in texts.to_pylist()]
        code_points = self._fold(
            np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        )
        bounds = counts_to_bounds([len(text) for text in padded])
        is_extra_space = np.append(
            False,
            (code_points[1:] == _SPACE_CODE_POINT)
            & (code_points[:-1] == _SPACE_CODE_POINT),
        )
        is_extra_space[bounds[:-1]] = False
        code_points = code_points[~is_extra_space]
        bounds = bounds - np.searchsorted(np.flatnonzero(is_extra_space), bounds)
        within_text = np.ones(len(code_points), bool)
        hashes = np.zeros(len(code_points), np.uint32)
        for length in range(1, self._ngrams.longest + 1):
            next_code_points = code_points[length - 1 :]
            hashes ^= hashes >> 15
            hashes[: len(next_code_points)] += next_code_points
            hashes *= _HASH_MULTIPLIER
            counts = np.maximum(np.diff(bounds) - length + 1, 0)
            if length >= self._ngrams.shortest:
                yield hashes[within_text] >> (32 - self._ngrams.bits), counts_to_bounds(
                    counts
                )
            within_text[(bounds[1:] - length)[counts > 0]] = False

    def tally(
        self, texts: pa.Array, bucket_mask: np.ndarray | None = None
    ) -> BucketCounts:
        """Count each text's occurrences per bucket, optionally restricted to ``bucket_mask``."""
        packed_keys = []
        for buckets, bounds in self.read(texts):
            if bucket_mask is not None:
                selected = np.flatnonzero(bucket_mask.take(buckets))
                buckets = buckets[selected]
                bounds = np.searchsorted(selected, bounds)
            packed_keys.append(bounds_to_row_indices(bounds) << 32 | buckets)
        sorted_keys = np.sort(np.concatenate(packed_keys))
        run_starts = np.flatnonzero(is_run_start(sorted_keys))
        unique_keys = sorted_keys[run_starts]
        counts = np.diff(run_starts, append=len(sorted_keys))
        bounds = np.searchsorted(unique_keys, np.arange(len(texts) + 1) << 32)
        return BucketCounts(unique_keys.astype(np.uint32), bounds, counts)


def _sum_count_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(np.int64)
    for batch in batches:
        for shard_id, counts in zip(batch["slab"].to_pylist(), batch["counts"]):
            sums[shard_id] += np.frombuffer(counts.as_buffer(), np.uint32)
    for shard_id, counts in sums.items():
        yield pa.record_batch([[shard_id], [counts.tobytes()]], ["slab", "counts"])


def count_by_class(
    labelled_df: DataFrame,
    config: NgramConfig,
    num_classes: int,
    max_per_text: int | None = None,
) -> np.ndarray:
    """Return a class-by-bucket count matrix over all rows of zero-based ``label`` and ``text``.

    If set, ``max_per_text`` caps each text's contribution to a bucket. Each task pre-aggregates its
    partition and emits the sums in shards, so no n-gram becomes a hot key and the driver collects
    only the matrix, regardless of corpus size.
    """

    def extract_counts(
        extractor: NgramExtractor, texts: pa.Array
    ) -> list[BucketCounts]:
        if max_per_text is None:
            return [
                BucketCounts(buckets, bounds, np.uint32(1))
                for buckets, bounds in extractor.read(texts)
            ]
        buckets, bounds, counts = extractor.tally(texts)
        return [
            BucketCounts(
                buckets, bounds, np.minimum(counts, max_per_text).astype(np.uint32)
            )
        ]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = NgramExtractor(config)
        totals = np.zeros(num_classes * config.buckets, np.uint32)
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                texts = batch["text"][chunk]
                class_offsets = batch["label"][chunk].to_numpy() << config.bits
                for buckets, bounds, counts in extract_counts(extractor, texts):
                    np.add.at(
                        totals,
                        np.repeat(class_offsets, np.diff(bounds)) + buckets,
                        counts,
                    )
        for shard_id, counts in enumerate(np.split(totals, _NUM_COUNT_SHARDS)):
            if counts.any():
                yield pa.record_batch(
                    [[shard_id], [counts.tobytes()]], ["slab", "counts"]
                )

    texts = labelled_df.select(F.col("label").cast("long"), "text")
    shard_totals = (
        texts.mapInArrow(count_partition, _COUNT_SHARD_SCHEMA)
        .repartition("slab")
        .mapInArrow(_sum_count_shards, _COUNT_SHARD_SCHEMA)
    )
    totals = np.zeros(num_classes * config.buckets, np.int64)
    shards = np.split(totals, _NUM_COUNT_SHARDS)
    for shard_id, counts in shard_totals.collect():
        shards[shard_id][:] = np.frombuffer(counts, np.int64)
    return totals.reshape(num_classes, config.buckets)
