"""Chosen Path trees: generate similarity join candidates without an all-pairs comparison.

Each set is represented by its MinHash *signature*, one token per hash function. Two sets share a
token with probability equal to their Jaccard similarity. Each tree node selects a few hash
functions and partitions its sets into children by those tokens, so similar sets tend to stay
together. Every node repeats this several times, which gives a lower bound at any depth on the
probability that a pair shares a path. Independent trees are added to reach the target recall.

Splitting stops when a node is small, or when its sets are so similar that its children would need
about as many comparisons as the node itself. Only keys and signatures are shuffled here.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewright.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_bounds,
    flatten_lists,
    mix64,
    get_utf8_buffers,
)
from casewright.llm.frames import IntermediateTables
from casewright.primitives.skew import with_group_aggregates

SIGNATURE_TOKENS = 128

# Split a node only if less than this fraction of its pairs would remain to be compared.
_SPLIT_THRESHOLD = 0.75
_SALT_BUCKETS = 1024

# Beyond this, increasing the fan-out improves recall more cheaply than adding trees.
_MAX_TREES = 12


def compute_minhash_tokens(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the 16-bit MinHash tokens for each set of 64-bit hashes. Sets must be non-empty."""
    values = (np.concatenate(sets) >> 32).astype(np.uint32)
    starts = counts_to_bounds([len(hashes) for hashes in sets])[:-1]
    seeds = mix64(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
    multipliers = seeds.astype(np.uint32) | 1
    min_hashes = [
        np.minimum.reduceat(values * multiplier, starts) for multiplier in multipliers
    ]
    return np.stack(min_hashes, axis=1).astype(np.uint16)


def label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric, reflexive adjacency matrix with its lowest reachable index."""
    labels = adjacency.argmax(axis=1)
    while labels.any():
        next_labels = np.where(adjacency, labels[labels], len(labels)).min(axis=1)
        if (next_labels == labels).all():
            break
        labels = next_labels
    return labels


@dataclass(frozen=True)
class ForestConfig:
    """Parameters for ``trees`` trees whose nodes split ``fan_out`` times, on ``step`` tokens each.

    Sets with fewer than ``least_agreement`` matching tokens are treated as dissimilar.
    """

    trees: int
    fan_out: int
    step: int
    least_agreement: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float) -> ForestConfig:
        """Choose the fewest trees that achieve ``recall`` for a pair exactly at the threshold."""
        if not (0.2 <= threshold <= 1 and 0 < recall <= 1 - 1e-9):
            raise ValueError(
                "the threshold must be from 0.2 to 1, and recall between 0 and 1"
            )
        step = max(1, round(math.log(0.5, min(threshold, 0.92))))
        # All trees use the same signature, so they are independent given the token match count.
        match_counts = np.arange(SIGNATURE_TOKENS + 1)
        match_pmf = np.array(
            [float(math.comb(SIGNATURE_TOKENS, n)) for n in match_counts]
        )
        match_pmf *= threshold**match_counts * (1 - threshold) ** match_counts[::-1]
        min_matches = int(
            np.searchsorted(np.cumsum(match_pmf), (1 - recall) / 4, "right")
        )
        collision_prob = (match_counts / SIGNATURE_TOKENS) ** step * (
            match_counts >= min_matches
        )
        for fan_out in count(math.ceil(2 / threshold**step)):
            # A pair's shared paths form a branching process; compute its extinction probability.
            extinction_prob = np.zeros(len(match_counts))
            for _ in range(1000):
                extinction_prob = (
                    1 - collision_prob * (1 - extinction_prob)
                ) ** fan_out
            for num_trees in range(1, _MAX_TREES + 1):
                if match_pmf @ extinction_prob**num_trees <= 1 - recall:
                    return cls(num_trees, fan_out, step, min_matches)


def _assign_child_nodes(members: DataFrame, config: ForestConfig) -> DataFrame:
    """Assign each member of a ``parent`` to child nodes. The path hash selects the next token."""
    children = members.withColumn(
        "branch", F.explode(F.lit(list(range(config.fan_out))))
    )
    children = children.withColumn("node", F.xxhash64("parent", "branch"))
    for _ in range(config.step):
        token_index = F.pmod("node", F.lit(SIGNATURE_TOKENS)).cast("int")
        token = F.substring("signature", 2 * token_index + 1, 2)
        children = children.withColumn("node", F.xxhash64("node", token))
    return children.drop("branch", "signature")


def _drop_singletons(children: DataFrame, tables: IntermediateTables) -> DataFrame:
    """Drop single-member nodes and add the node ``size`` to the remaining rows."""
    sizes = tables.save(
        children.groupBy("node").agg(F.count("*").alias("size")).filter("size > 1")
    )
    return tables.save(children.select("node", "member").join(sizes, "node"))


def _grow_forest(
    sets: DataFrame, config: ForestConfig, leaf_size: int, tables: IntermediateTables
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Build the trees and return, per level, the members of leaves and unsplittable large nodes."""
    roots = sets.withColumn("parent", F.explode(F.lit(list(range(config.trees)))))
    level = _drop_singletons(_assign_child_nodes(roots, config), tables)
    leaves, oversized_nodes = [], []
    while True:
        leaves.append(level.filter(F.col("size") <= leaf_size))
        large_nodes = level.filter(F.col("size") > leaf_size).withColumnRenamed(
            "node", "parent"
        )
        if large_nodes.isEmpty():
            return leaves, oversized_nodes
        children = tables.save(
            _assign_child_nodes(large_nodes.join(sets, "member"), config)
        )
        remaining_pair_fraction = F.sum((F.col("count") / F.col("size")) ** 2)
        unsplittable = tables.save(
            children.groupBy("parent", "size", "node")
            .count()
            .filter("count > 1")
            .groupBy("parent")
            .agg(remaining_pair_fraction.alias("share_left"))
            .filter(F.col("share_left") >= _SPLIT_THRESHOLD)
        )
        oversized_nodes.append(large_nodes.join(unsplittable, "parent", "left_semi"))
        level = _drop_singletons(
            children.join(unsplittable, "parent", "left_anti"), tables
        )


def _compare_leaves(leaves: DataFrame, config: ForestConfig) -> DataFrame:
    """Cluster matching signatures within each leaf, using the smallest member as the anchor."""

    def compare_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries, bounds = flatten_lists(batch["entries"])
            members = entries.field("member").to_numpy()
            tokens = get_utf8_buffers(entries.field("signature"))[0].view(np.uint16)
            tokens = tokens.reshape(-1, SIGNATURE_TOKENS)
            anchors = np.empty(len(members), np.int64)
            for start, end in pairwise(bounds.tolist()):
                match_counts = (tokens[start:end, None] == tokens[start:end]).sum(
                    axis=2
                )
                anchors[start:end] = start + label_components(
                    match_counts >= config.least_agreement
                )
            has_match = np.bincount(anchors)[anchors] > 1
            yield pa.record_batch(
                [members[anchors[has_match]], members[has_match]], ["anchor", "member"]
            )

    entries = F.sort_array(F.collect_list(F.struct("member", "signature"))).alias(
        "entries"
    )
    grouped = leaves.repartition("node").groupBy("node").agg(entries).select("entries")
    return grouped.mapInArrow(compare_signatures, "anchor long, member long")


def _anchor_oversized_nodes(oversized_nodes: DataFrame) -> DataFrame:
    """Anchor each oversized node at the member that appears in the most oversized nodes.

    That member is the most representative, so the nodes that one group of near-duplicates forms in
    different trees usually get the same anchor. They then merge and are compared once instead of
    once per tree.
    """
    ranked = oversized_nodes.withColumn(
        "crowds", F.count("*").over(Window.partitionBy("member"))
    )
    anchor_agg = {"anchor": F.max(F.struct("crowds", "member"))["member"]}
    salt = F.pmod("member", F.lit(_SALT_BUCKETS))
    return with_group_aggregates(ranked, ["parent"], anchor_agg, salt).select(
        "anchor", "member"
    )


def find_neighbourhoods(
    sets: DataFrame, config: ForestConfig, leaf_size: int, tables: IntermediateTables
) -> DataFrame:
    """Return ``anchor`` and ``member`` rows such that similar sets share an anchor.

    ``sets`` must have a long ``member`` column and a ``signature`` column. Each anchor is a member
    of its own neighbourhood.
    """
    leaves, oversized_nodes = _grow_forest(sets, config, leaf_size, tables)
    candidates = _compare_leaves(
        reduce(DataFrame.union, leaves).join(sets, "member"), config
    )
    if oversized_nodes:
        candidates = candidates.union(
            _anchor_oversized_nodes(reduce(DataFrame.union, oversized_nodes))
        )
    return tables.save(candidates.distinct())
