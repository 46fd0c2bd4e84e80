"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks forms a *tile* of
bounded size. Each tile builds an inverted index of its candidates, with one posting list per term
(vector component). Each query accumulates weighted postings into a dense score array, and a partial
sort selects the tile's top k. Merging the per-tile results is exact. Nothing is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewright.functions.columns import ColumnOrName, as_column
from casewright.llm.arrays import flatten_lists, is_run_start, bounds_to_row_indices

_HIT_SCHEMA = "query_id long, query_hash long, vec_id long, score long"

# Scores accumulated per batch: small enough to stay in CPU cache while iterating over terms.
_SCORE_BATCH_SIZE = 1 << 17

_MAX_SCORE = 2**63 - 1


class _Postings(NamedTuple):
    """A term's posting list: the indices of the rows that contain it and its weight in each."""

    rows: np.ndarray
    weights: np.ndarray


def quantize(vector: ColumnOrName, scale: int) -> Column:
    """Quantize each component to ``floor(scale * x)``, clamped to the long range.

    Returns null if the vector is null or has a null or non-finite component.
    """
    values = as_column(vector).cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(values, lambda x: F.floor(x * scale)))


def _build_inverted_index(vectors: pa.Array, dtype: type) -> dict[int, _Postings]:
    """Build a posting list for each term that is nonzero in at least one vector."""
    values, bounds = flatten_lists(vectors)
    weights = values.to_numpy()
    nonzero = np.flatnonzero(weights)
    rows = bounds_to_row_indices(bounds)[nonzero]
    terms = nonzero - bounds[rows]
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    rows = rows[order]
    weights = weights[nonzero[order]].astype(dtype)
    term_starts = np.flatnonzero(is_run_start(terms))
    posting_lists = map(
        _Postings, np.split(rows, term_starts[1:]), np.split(weights, term_starts[1:])
    )
    return dict(zip(terms[term_starts].tolist(), posting_lists))


def _to_dense_weights(postings: _Postings, size: int) -> np.ndarray:
    """Convert a posting list to a dense weight array of length ``size``."""
    weights = np.zeros(size, postings.weights.dtype)
    weights[postings.rows] = postings.weights
    return weights


def _densify_long_postings(postings: _Postings, size: int) -> _Postings:
    """Zero-fill a long posting list, since a dense add is faster than a scatter-add."""
    is_long = len(postings.rows) * 8 >= size
    return (
        _Postings(np.arange(size), _to_dense_weights(postings, size))
        if is_long
        else postings
    )


def _select_score_dtype(*vector_arrays: pa.Array) -> type:
    """Return the narrowest integer dtype that fits every partial sum, based on the largest norms."""
    score_bound = 1.0
    for vectors in vector_arrays:
        values, bounds = flatten_lists(vectors)
        squared_norms = np.bincount(
            bounds_to_row_indices(bounds), values.to_numpy().astype(float) ** 2, 1
        )
        score_bound *= math.sqrt(max(squared_norms.max(), 1))
    return (
        np.int32 if score_bound < 2**30 else np.int64 if score_bound < 2**62 else object
    )


def _score_rows(queries: pa.Array, candidates: pa.Array) -> Iterator[np.ndarray]:
    """Yield an array of all candidate scores for each query, in order."""
    size = len(candidates)
    dtype = _select_score_dtype(queries, candidates)
    index = {
        term: _densify_long_postings(postings, size)
        for term, postings in _build_inverted_index(candidates, dtype).items()
    }
    batch_size = max(1, _SCORE_BATCH_SIZE // size)
    for start in range(0, len(queries), batch_size):
        query_batch = queries[start : start + batch_size]
        scores = np.zeros((len(query_batch), size), dtype)
        for term, query_postings in _build_inverted_index(query_batch, dtype).items():
            if (postings := index.get(term)) is None:
                continue
            if len(postings.rows) == size:
                scores += np.outer(
                    _to_dense_weights(query_postings, len(query_batch)),
                    postings.weights,
                )
            else:
                scores[np.ix_(query_postings.rows, postings.rows)] += np.outer(
                    query_postings.weights, postings.weights
                )
        yield from (
            scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(int)
            if dtype is object
            else scores
        )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the unsorted indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    above_threshold = np.flatnonzero(scores > threshold)
    return np.concatenate(
        [
            above_threshold,
            np.flatnonzero(scores == threshold)[: k - len(above_threshold)],
        ]
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_rows, hit_ids, hit_scores = ([np.empty(0, np.int64)] for _ in range(3))
    if len(queries) and len(candidates):
        candidates = candidates.sort_by("id")
        candidate_ids = candidates["id"].to_numpy()
        query_ids = queries["id"].to_numpy()
        vectors = (table["vector"].combine_chunks() for table in (queries, candidates))
        for row, scores in enumerate(_score_rows(*vectors)):
            self_matches = slice(
                *(
                    candidate_ids.searchsorted(query_ids[row], side)
                    for side in ("left", "right")
                )
            )
            scores[self_matches] = np.iinfo(scores.dtype).min
            top_indices = _top_k_indices(scores, k)
            top_indices = top_indices[candidate_ids[top_indices] != query_ids[row]]
            query_rows.append(np.full(len(top_indices), row))
            hit_ids.append(candidate_ids[top_indices])
            hit_scores.append(scores[top_indices])
    query_keys = queries.select(["id", "hash"]).take(np.concatenate(query_rows))
    columns = [*query_keys.columns, np.concatenate(hit_ids), np.concatenate(hit_scores)]
    return pa.table(columns, ["query_id", "query_hash", "vec_id", "score"])


def _dealt(
    rows: DataFrame, own: str, blocks: int, other: str, other_blocks: int
) -> DataFrame:
    """Hash each row into a block (column ``own``) and replicate it for every ``other`` block."""
    return rows.withColumn(own, F.pmod("hash", F.lit(blocks)).cast("int")).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))
    )


def _limit_duplicates(rows: DataFrame, k: int) -> DataFrame:
    """Keep at most ``k`` copies of each row. More cannot reach the top k and would skew its block."""
    copies = F.explode(F.sequence(F.lit(1), F.least("count", F.lit(k))))
    return (
        rows.groupBy(rows.columns)
        .count()
        .withColumn("copy", copies)
        .select(rows.columns)
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "vector",
    block_values: int = 1 << 20,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Vectors are integer arrays, as produced by ``quantize``. A block holds about ``block_values``
    components; larger blocks need more memory but replicate each row to fewer tiles.

    Ties go to the smaller id, and a query never matches a row with its own id. Rows with a null id
    or vector are dropped. Short or empty vectors are treated as zero-padded. Identical queries are
    deduplicated, queries that share only an id are ranked separately, and a duplicate candidate can
    occupy several ranks. With fewer than ``k`` candidates all are returned; with none, the query
    produces no rows. Sums never overflow; scores beyond 64 bits are clamped to the long range.
    Other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")

    def prepare_vectors(rows: DataFrame) -> DataFrame:
        typed_columns = [
            F.col(id_column).cast("long"),
            F.col(vector_column).cast("array<long>"),
        ]
        non_null_df = rows.select(*typed_columns).toDF("id", "vector").dropna()
        return non_null_df.withColumn("hash", F.xxhash64("id", "vector"))

    def count_blocks(rows: DataFrame) -> int:
        num_values = rows.agg(F.sum(F.size("vector") + 1)).first()[0] or 1
        return math.ceil(num_values / block_values)

    queries_df = prepare_vectors(queries).distinct()
    candidates_df = prepare_vectors(candidates)
    query_blocks = count_blocks(queries_df)
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidate_blocks = max(
        count_blocks(candidates_df), math.isqrt(num_partitions // query_blocks)
    )
    query_blocks = max(query_blocks, num_partitions // candidate_blocks)

    def search(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _search_tile(tile_queries, tile_candidates, k)

    tile_keys = ["query_block", "block"]
    candidates_df = _limit_duplicates(candidates_df, k)
    hits_df = (
        _dealt(queries_df, "query_block", query_blocks, "block", candidate_blocks)
        .groupBy(*tile_keys)
        .cogroup(
            _dealt(
                candidates_df, "block", candidate_blocks, "query_block", query_blocks
            ).groupBy(*tile_keys)
        )
        .applyInArrow(search, _HIT_SCHEMA)
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked_df = hits_df.select(
        "query_id", F.row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)
