"""Near-duplicate detection using a Chosen Path join on word shingles and connected components.

1. A single pass computes a digest and a MinHash signature of each text's shingle set. Identical
   sets are linked immediately and deduplicated, so exact duplicates add no further cost.
2. ``chosen_path`` groups the distinct sets into neighbourhoods that contain the similar pairs.
3. Only texts that belong to a neighbourhood are shuffled and verified on their full shingle sets.
   A large neighbourhood is first compared with its anchor in small slices, which resolves a group
   of true near-duplicates in linear time. Members not yet linked to the anchor are then compared
   with the whole neighbourhood, block by block, so no edge is missed.
4. Each task emits one edge per document rather than all pairs, and the edges are merged into
   connected components in a logarithmic number of passes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.llm.arrays import (
    to_binary_array,
    counts_to_bounds,
    flatten_lists,
    mix64,
    is_run_start,
    iter_text_chunks,
)
from casewright.llm.chosen_path import (
    ForestConfig,
    find_neighbourhoods,
    compute_minhash_tokens,
    label_components,
)
from casewright.llm.frames import (
    IntermediateTables,
    wrap_input_rows,
    unwrap_input_rows,
    saved,
    sanitize_text,
)
from casewright.llm.words import shingle_sets
from casewright.primitives.graph import find_connected_components
from casewright.primitives.skew import broadcast_if_small

_SKETCH_SCHEMA = (
    "doc_id long, member long, n_shingles long, high long, low long, signature binary"
)
_LINK_SCHEMA = "anchor long, member long, source long, target long, settled boolean"
_MATRIX_CELLS = 1 << 22
_BLOCK_BYTES_PER_DOCUMENT = 16 << 10
_SLICES_PER_BLOCK = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Parameters for near-duplicate detection.

    Documents are linked if the Jaccard similarity of their ``shingle_words``-word shingles is at
    least ``threshold``. ``recall`` is the minimum probability of finding a pair exactly at the
    threshold; the probability rises steeply above it.

    Nodes with at most ``leaf_size`` sets are not split, and a block holds about ``block_size``
    documents, or fewer if they are long. These two settings affect cost, not the recall guarantee.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99999
    leaf_size: int = 128
    block_size: int = 256


def _compute_sketches(batch: pa.RecordBatch, shingle_words: int) -> pa.RecordBatch:
    sets = shingle_sets(batch["text"], shingle_words)
    sizes = np.array([len(hashes) for hashes in sets])
    sets = [hashes if len(hashes) else np.zeros(1, np.uint64) for hashes in sets]
    shingles = np.concatenate(sets)
    starts = counts_to_bounds(np.maximum(sizes, 1))[:-1]
    digest = [
        np.add.reduceat(values, starts).view(np.int64)
        for values in (shingles, mix64(shingles))
    ]
    tokens = compute_minhash_tokens(sets)
    signatures = to_binary_array(
        tokens.ravel(), np.arange(len(sets) + 1) * tokens.shape[1]
    )
    return pa.record_batch(
        [batch["doc_id"], batch["member"], sizes, *digest, signatures],
        ["doc_id", "member", "n_shingles", "high", "low", "signature"],
    )


def _pairwise_jaccard(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute exact pairwise Jaccard similarity from the incidence matrix of shared shingles."""
    sizes = np.array([len(hashes) for hashes in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    run_starts = is_run_start(shingles[order])
    is_shared = ~(run_starts & np.append(run_starts[1:], True))
    rows = np.repeat(np.arange(len(sets)), sizes)[order[is_shared]]
    columns = np.cumsum(run_starts[is_shared]) - 1
    intersections = np.zeros((len(sets), len(sets)))
    chunk_width = max(1, _MATRIX_CELLS // len(sets))
    for start in range(0, columns.max(initial=-1) + 1, chunk_width):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_width]))
        incidence = np.zeros((len(sets), columns[chunk][-1] - start + 1), np.float32)
        incidence[rows[chunk], columns[chunk] - start] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, sizes)
    return intersections / (sizes[:, None] + sizes - intersections)


def _confirm(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify candidates on their full shingle sets.

    ``seats`` assigns members to tiles, each identified by an anchor and a pair of blocks. Every
    document is linked to the first document of its connected component within the tile.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, bounds = flatten_lists(batch["entries"])
            members, doc_ids = (
                entries.field(name).to_numpy() for name in ("member", "doc_id")
            )
            anchors = np.repeat(batch["anchor"].to_numpy(), np.diff(bounds))
            sets = shingle_sets(entries.field("text"), similarity.shingle_words)
            labels = np.empty(len(members), np.int64)
            for start, end in pairwise(bounds.tolist()):
                adjacency = _pairwise_jaccard(sets[start:end]) >= similarity.threshold
                labels[start:end] = start + label_components(adjacency)
            is_linked_to_anchor = np.isin(labels, labels[members == anchors])
            yield pa.record_batch(
                [anchors, members, doc_ids, doc_ids[labels], is_linked_to_anchor],
                ["anchor", "member", "source", "target", "settled"],
            )

    tile_keys = ["anchor", "block", "other_block"]
    entries = F.collect_list(F.struct("member", "doc_id", "text")).alias("entries")
    tiles = (
        seats.join(texts, "member")
        .repartition(*tile_keys)
        .groupBy(*tile_keys)
        .agg(entries)
    )
    return tiles.select("anchor", "entries").mapInArrow(compare_tiles, _LINK_SCHEMA)


def _member_block_id(blocks: str) -> Column:
    return F.pmod("member", blocks)


def _all_block_ids(blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def _find_similarity_edges(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    tables: IntermediateTables,
) -> DataFrame:
    """Return edges that span the connected components within each neighbourhood."""

    def count_blocks(df: DataFrame, **block_sizes: float) -> DataFrame:
        aggregates = [
            F.ceil(F.sum("weight") / size).alias(name)
            for name, size in block_sizes.items()
        ]
        return tables.save(df.join(texts, "member").groupBy("anchor").agg(*aggregates))

    block_size = similarity.block_size
    block_counts = count_blocks(
        members, blocks=block_size, slices=block_size / _SLICES_PER_BLOCK
    )
    members = members.join(block_counts, "anchor")
    is_anchor = F.col("member") == F.col("anchor")
    slice_ids = F.when(is_anchor, _all_block_ids("slices")).otherwise(
        F.array(_member_block_id("slices"))
    )
    assignments = members.withColumn("block", F.explode(slice_ids)).withColumn(
        "other_block", F.lit(0)
    )
    edges = tables.save(_confirm(assignments, texts, similarity))

    sliced_members = members.filter("slices > 1")
    unresolved = tables.save(
        sliced_members.join(edges.filter("not settled"), ["anchor", "member"], "semi")
    )
    if unresolved.isEmpty():
        return edges
    unresolved_block_counts = count_blocks(unresolved, others=block_size)

    def assign_tiles(df: DataFrame, block: Column, other_block: Column) -> DataFrame:
        tile_columns = [block.alias("block"), other_block.alias("other_block")]
        return df.join(unresolved_block_counts, "anchor").select(
            "anchor", "member", *tile_columns
        )

    unresolved_tiles = assign_tiles(
        unresolved, F.explode(_all_block_ids("blocks")), _member_block_id("others")
    )
    member_tiles = assign_tiles(
        sliced_members, _member_block_id("blocks"), F.explode(_all_block_ids("others"))
    )
    return edges.union(
        tables.save(_confirm(unresolved_tiles.union(member_tiles), texts, similarity))
    )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true
    if it equals ``doc_id``. Full texts are compared with ASCII letters lowercased, and every edge
    is verified exactly. A text shorter than one shingle forms a single shingle from all its words.
    Null, empty and blank texts have no shingles and are never linked.

    Rows that share an id are treated as one document, linked through any of their texts, and all of
    them are returned. A row with a null id is never linked; its ``component_id`` and ``kept`` are
    null. Empty input produces empty output. Other columns are ignored.
    """
    forest_config = ForestConfig.for_recall(similarity.threshold, similarity.recall)

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_chunks(batch["text"]):
                yield _compute_sketches(batch[chunk], similarity.shingle_words)

    df = docs.select(F.col(id_column).cast("long"), sanitize_text(text_column)).toDF(
        "doc_id", "text"
    )
    df = df.withColumn("member", F.xxhash64("doc_id", "text"))
    with IntermediateTables(docs.sparkSession, "near-duplicates") as tables:
        sketches = tables.save(df.mapInArrow(sketch_partition, _SKETCH_SCHEMA))
        valid_sketches = sketches.filter("doc_id is not null and n_shingles > 0")
        representative = F.min(
            F.struct(F.col("doc_id").alias("target"), "member", "signature")
        )
        distinct_sets = tables.save(
            valid_sketches.groupBy("high", "low")
            .agg(representative.alias("first"), F.count("*").alias("copies"))
            .select("high", "low", "copies", "first.*")
        )
        members = find_neighbourhoods(
            distinct_sets.select("member", "signature"),
            forest_config,
            similarity.leaf_size,
            tables,
        )
        weight = F.greatest(
            F.octet_length("text") / _BLOCK_BYTES_PER_DOCUMENT, F.lit(1.0)
        )
        texts = tables.save(
            df.join(broadcast_if_small(members.select("member")), "member", "left_semi")
            .distinct()
            .withColumn("weight", weight)
        )
        similarity_edges = _find_similarity_edges(members, texts, similarity, tables)
        exact_duplicates = valid_sketches.join(
            distinct_sets.filter("copies > 1"), ["high", "low"]
        )
        edges = similarity_edges.select("source", "target").union(
            exact_duplicates.select("doc_id", "target")
        )
        roots = find_connected_components(edges, []).withColumnRenamed("node", "doc_id")
        return saved(
            sketches.join(roots, "doc_id", "left")
            .select(
                "doc_id",
                "n_shingles",
                F.coalesce("root", "doc_id").alias("component_id"),
            )
            .withColumn("kept", F.col("doc_id") == F.col("component_id")),
            "components",
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the rows of one document per connected component, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with a null id and documents without words
    are always kept.
    """
    duplicates = saved(
        find_near_duplicates(docs, similarity, id_column, text_column)
        .groupBy("doc_id", "kept")
        .count()
        .filter("not kept or (kept and count > 1)"),
        "surplus",
    )
    df = wrap_input_rows(
        docs, doc_id=F.col(id_column).cast("long"), text=sanitize_text(text_column)
    )
    deduplicated_df = df.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if not repeated_ids.isEmpty():
        repeated_df = df.join(broadcast_if_small(repeated_ids), "doc_id", "left_semi")
        deduplicated_df = deduplicated_df.union(
            repeated_df.dropDuplicates(["doc_id", "text"])
        )
    return unwrap_input_rows(deduplicated_df)
