"""Tests for exact top-k vector search against brute-force pairwise scoring."""

import math
import random

import pytest

from casewright.llm import queries, search
from casewright.llm.search import quantize, top_k
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.helpers import (
    assert_matches_reference_sql,
    table,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id long, vector array<long>"
INT64_MAX = 2**63 - 1


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scored = sorted(
            (
                -max(
                    -INT64_MAX,
                    min(INT64_MAX, sum(a * b for a, b in zip(query, vector))),
                ),
                vec_id,
            )
            for vec_id, vector in candidate_rows
            if vec_id not in (None, query_id) and vector is not None
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


@pytest.mark.parametrize(
    "values",
    [
        (-1, 0, 1),
        (-9, 7, *[0] * 40),
        (-(2**27), 2**27 + 1, 3),
        (2**50, -(2**50), *[1] * 90),
    ],
    ids=["ties", "sparse", "large", "huge"],
)
def test_top_k_matches_brute_force_across_many_tiles(spark, values):
    rng = random.Random(1)
    rows = [
        (vec_id, rng.choices(values, k=rng.choice([0, 5, 30, 30])))
        for vec_id in range(-50, 250)
    ]
    query_rows = rows[::10]
    rows += [(None, [5] * 30), (300, None), rows[0], rows[1]]
    candidates_df = with_conflicting_columns(
        table(spark, rows, VECTORS_SCHEMA), "score", "id", "hash"
    )
    result = top_k(
        table(spark, query_rows * 2, VECTORS_SCHEMA), candidates_df, 5, block_values=400
    )
    assert_rows_equal(result, "*", list(brute_force_top_k(query_rows, rows, 5)))


def test_duplicate_rows_are_ranked_without_block_skew(spark, monkeypatch):
    row_counts = []
    original_assign_blocks = search._dealt

    def assign_blocks_spy(df, *args):
        row_counts.append(df.count())
        return original_assign_blocks(df, *args)

    monkeypatch.setattr(search, "_dealt", assign_blocks_spy)
    query_rows = [(1, [1]), (2, [1])]
    rows = [(2, [5])] * 3000 + [(3, [9])] * 2 + [(4, [1])]
    result = top_k(
        table(spark, query_rows, VECTORS_SCHEMA), table(spark, rows, VECTORS_SCHEMA), 5
    )
    assert_rows_equal(result, "*", list(brute_force_top_k(query_rows, rows, 5)))
    assert max(row_counts) == 8


def test_handles_fewer_than_k_candidates(spark):
    vectors_df = table(spark, [(1, [2]), (2, [-3])], VECTORS_SCHEMA)
    empty_df = table(spark, [], VECTORS_SCHEMA)
    assert_rows_equal(
        top_k(vectors_df, vectors_df, 5), "*", [(1, 1, 2, -6), (2, 1, 1, -6)]
    )
    assert top_k(
        vectors_df.filter("vec_id = 1"), vectors_df.filter("vec_id = 1"), 5
    ).isEmpty()
    assert (
        top_k(vectors_df, empty_df, 5).isEmpty()
        and top_k(empty_df, vectors_df, 5).isEmpty()
    )


def test_only_finite_vectors_are_quantized(spark):
    vectors = [[0.5, -0.001, 0.0], [], None, [None], [math.nan], [-math.inf], [1e30]]
    embeddings_df = table(spark, zip(vectors), "embedding array<float>")
    expected = [[128, -1, 0], [], *[None] * 4, [INT64_MAX]]
    assert collect_rows(embeddings_df.select(quantize("embedding", 256))) == list(
        zip(expected)
    )


def test_sample_embeddings_match_reference_sql(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    assert_matches_reference_sql(
        queries.nearest_vectors(spark, data_dir), data_dir, "nearest_vectors"
    )
