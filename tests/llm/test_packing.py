"""Tests that sequence packing preserves all tokens, respects capacity and leaves little unused space."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from casewright.llm import packing, queries
from casewright.llm.packing_plan import best_fit_decreasing, plan_sequences
from tests.helpers import (
    assert_rows_equal,
    assert_dataframes_equal,
    collect_rows,
    read_rows,
)
from tests.llm.helpers import generate_words, table, with_conflicting_columns


def count_sequences(patterns):
    return sum(pattern.repeats for pattern in patterns)


def count_naive_best_fit_bins(length_counts, capacity):
    gaps = []
    for length in sorted(Counter(length_counts).elements(), reverse=True):
        gap = min((gap for gap in gaps if gap >= length), default=capacity)
        if gap < capacity:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


def get_sequence_lengths(packed_df, capacity):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df, "sequence_id offset length")
    ):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    assert list(end_offsets) == list(range(len(end_offsets)))
    return list(end_offsets.values())


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.dictionaries(st.integers(1, 24), st.integers(1, 12)))
def test_plan_uses_every_piece_exactly_once(length_counts):
    used_counts = Counter()
    for pieces, gap, repeats in plan_sequences(length_counts, 24):
        assert gap >= 0 and repeats > 0 and sum(pieces.elements()) + gap == 24
        used_counts.update(
            {length: count * repeats for length, count in pieces.items()}
        )
    assert used_counts == length_counts
    assert count_sequences(
        best_fit_decreasing(length_counts, 24)
    ) == count_naive_best_fit_bins(length_counts, 24)


@pytest.mark.parametrize(
    "lengths", [(60, 40), (44, 31, 25), (40, 23, 19, 18), (20,) * 5]
)
def test_exact_fit_pattern_repeats_until_pieces_are_exhausted(lengths):
    length_counts = {
        length: count * 10**12 for length, count in Counter(lengths).items()
    }
    assert plan_sequences(length_counts, 100) == [(Counter(lengths), 0, 10**12)]


def test_complement_matching_outperforms_best_fit_decreasing():
    rng = random.Random(1)
    length_counts = Counter(rng.randint(400, 900) for _ in range(20_000))
    lower_bound = sum(length_counts.elements()) / 2048
    assert count_sequences(plan_sequences(length_counts, 2048)) < 1.01 * lower_bound
    assert (
        count_sequences(best_fit_decreasing(length_counts, 2048)) > 1.03 * lower_bound
    )


def test_plan_is_no_worse_than_best_fit_when_long_pieces_lack_complements():
    rng = random.Random(2)
    length_counts = Counter(rng.randint(1, 2048) for _ in range(300))
    assert count_sequences(plan_sequences(length_counts, 2048)) <= count_sequences(
        best_fit_decreasing(length_counts, 2048)
    )


def test_packs_sample_documents(spark, sample_data, tokenizer):
    expected = []
    for row in read_rows(sample_data / "sf0.01", "documents"):
        token_ids = np.array(
            [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 0], "<u4"
        )
        end_offsets = range(len(token_ids), 0, -2048)[::-1]
        for piece, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected.append(
                (
                    row["doc_id"],
                    piece,
                    start,
                    end - start,
                    zlib.crc32(token_ids[start:end]),
                )
            )
    packed_df = queries.packed_pieces(spark, sample_data / "sf0.01")
    assert_rows_equal(packed_df, "doc_id piece start length ids_crc32", expected)
    lengths = get_sequence_lengths(packed_df, 2048)
    assert len(lengths) <= math.ceil(sum(lengths) / 2048) + 1


def test_edge_case_rows_round_trip_through_packed_sequences(
    spark, vocabulary, tokenizer
):
    rows = [
        (1, None),
        (2, ""),
        (None, "a b"),
        (3, " a" * 7),
        (4, " a" * 8),
        *[(5, "same")] * 40,
    ]
    rows.append((6, " ".join(generate_words(1, 5000))))
    pieces_df = packing.tokenize_into_pieces(
        with_conflicting_columns(table(spark, rows), "ids"), vocabulary, 8
    )
    packed_df = packing.pack_pieces(
        with_conflicting_columns(pieces_df, "offset", "number", "seat"), 8
    )
    get_sequence_lengths(packed_df, 8)
    expected_splits = [(1, 0, 1), (2, 0, 1), (3, 0, 8), (4, 0, 1), (4, 1, 8)]
    assert_rows_equal(
        packed_df.filter("doc_id < 5"), "doc_id start length", expected_splits
    )
    pieces_by_doc = defaultdict(dict)
    for _, length, token_bytes, placements in packing.assemble_sequences(
        packed_df
    ).collect():
        token_ids = np.frombuffer(token_bytes, "<u4").tolist()
        assert len(token_ids) == length
        for offset, size, doc_id, piece in placements:
            pieces_by_doc[doc_id][piece] = token_ids[offset : offset + size]
    for doc_id, text in rows:
        token_ids = [
            token
            for _, piece in sorted(pieces_by_doc[doc_id].items())
            for token in piece
        ]
        assert token_ids == [*tokenizer.encode(text or "").ids, 0]


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = spark.range(500).selectExpr(
        "id AS doc_id", "0 AS piece", "id % 7 + 1 AS length"
    )
    assert_dataframes_equal(
        packing.pack_pieces(pieces_df, 16),
        packing.pack_pieces(pieces_df.repartition(3), 16),
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark, vocabulary):
    assert packing.pack_pieces(
        packing.tokenize_into_pieces(table(spark, []), vocabulary)
    ).isEmpty()
    with pytest.raises(ValueError, match="3 pieces have no length"):
        packing.pack_pieces(
            table(spark, zip([None, 0, 9, 8]), "length int"), 8, key=["length"]
        )
