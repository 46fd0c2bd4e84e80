"""Pack documents into fixed-capacity training sequences, splitting as few documents as possible.

Only the histogram of piece lengths is collected to the driver. ``packing_plan`` uses it to build a
single plan for the corpus: exact fits first, then best-fit decreasing. Pieces of equal length are
interchangeable in the plan, so a piece's index within its length determines its sequence and offset.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewright.llm.arrays import (
    to_binary_array,
    counts_to_bounds,
    bounds_to_row_indices,
    expand_ranges,
)
from casewright.llm.bpe import Encoder, Vocabulary
from casewright.llm.frames import (
    wrap_input_rows,
    number_by_hash,
    unwrap_input_rows,
    saved,
    sanitize_text,
)
from casewright.llm.packing_plan import PackingPattern, plan_sequences

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"


def _split_token_ids(
    doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_lengths = np.diff(bounds)
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = bounds_to_row_indices(counts_to_bounds(piece_counts))
    piece_idx = expand_ranges(0, piece_counts)
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    packed_ids = to_binary_array(ids.astype("<u4"), counts_to_bounds(end - start))
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        start,
        end - start,
        packed_ids,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    separator_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append the separator, and split it into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and
    ``ids`` (little-endian uint32). Only a document's first piece can be shorter than ``capacity``.

    A null or empty text produces just the separator. Rows are processed independently, even if
    their id is null or duplicated. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            doc_ids = batch["doc_id"]
            for ids, bounds in encoder.encode(batch["text"]):
                ids_with_separators = np.insert(ids, bounds[1:], separator_id)
                yield _split_token_ids(
                    doc_ids,
                    ids_with_separators,
                    bounds + np.arange(len(bounds)),
                    capacity,
                )
                doc_ids = doc_ids[len(bounds) - 1 :]

    texts_df = docs.select(
        F.col(id_column).cast("long"), sanitize_text(text_column)
    ).toDF("doc_id", "text")
    return texts_df.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


class _SlotLayout:
    """Slot lookup for a packing plan, stored as one run of slots per pattern and piece length."""

    def __init__(self, patterns: Sequence[PackingPattern]):
        runs, sequence_id = [], 0
        for pattern in patterns:
            offset = 0
            for length, count in sorted(pattern.pieces.items(), reverse=True):
                runs.append(
                    (length, sequence_id, offset, count, count * pattern.repeats)
                )
                offset += length * count
            sequence_id += pattern.repeats
        columns = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        self._length, self._sequence, self._offset, self._uses, slot_counts = columns
        self._seats_before = counts_to_bounds(slot_counts)

    def find(
        self, length: np.ndarray, index: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sequence id and offset of the ``index``-th piece of each given length."""
        slot = self._seats_before[np.searchsorted(self._length, length)] + index
        run = np.searchsorted(self._seats_before, slot, "right") - 1
        repeat_idx, position = np.divmod(
            slot - self._seats_before[run], self._uses[run]
        )
        return self._sequence[run] + repeat_idx, self._offset[run] + position * length


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, key: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each row a 0-based ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    The result is independent of partitioning and row order, except that rows with the same length
    and ``key`` (including nulls) may swap slots. Every row gets its own slot, and empty input gives
    empty output. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``.
    """
    hashed_df = saved(
        wrap_input_rows(
            pieces,
            length=F.col("length").cast("long"),
            high=F.xxhash64(*key),
            low=F.hash(*key),
        ),
        "pieces",
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(hashed_df.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    layout = _SlotLayout(plan_sequences(length_counts, capacity))

    @F.arrow_udf("sequence_id long, offset long")
    def find_slot(length: pa.Array, index: pa.Array) -> pa.Array:
        slots = layout.find(length.to_numpy(), index.to_numpy())
        return pa.StructArray.from_arrays(slots, ["sequence_id", "offset"])

    numbered_df = number_by_hash(hashed_df, ["length"], ["high", "low"], "number")
    assigned_df = numbered_df.withColumn("seat", find_slot("length", "number")).select(
        "*", "seat.*"
    )
    return unwrap_input_rows(assigned_df, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``length``, ``ids`` and ordered ``pieces``."""
    piece_columns = ["offset", "length", "doc_id", "piece"]
    grouped_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        F.sort_array(F.collect_list(F.struct(*piece_columns, "ids"))).alias("pieces"),
    )
    return grouped_df.select(
        "sequence_id",
        "length",
        F.array_join(F.col("pieces.ids").cast("array<string>"), "")
        .cast("binary")
        .alias("ids"),
        F.transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )
