"""Resolve document families that are nested or linked through several kinds of identifier."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.functions.text import non_blank_key
from casewright.primitives.graph import find_connected_components, find_roots
from casewright.primitives.skew import id_block, with_group_aggregates
from casewright.sources.schemas import ARTIFACT_KEY, WORKSPACE
from casewright.sources.scratch import materialize


def _parent_control_number() -> Column:
    """Return the control number of a document's parent, or null for a self-reference."""
    return F.nullif(non_blank_key("family_group"), non_blank_key("control_number"))


def _explode_link_values(
    documents: DataFrame, *role_values: tuple[str, Column]
) -> DataFrame:
    """Explode ``(role, value)`` pairs into one row per document and pair, dropping null values."""
    structs = [
        F.struct(F.lit(role).alias("role"), value.alias("value"))
        for role, value in role_values
    ]
    return documents.select(*ARTIFACT_KEY, F.inline(F.array(*structs))).dropna(
        subset=["value"]
    )


def find_family_roots(documents: DataFrame) -> DataFrame:
    """Return each document's root ancestor and depth; both are null if its ancestry has a cycle.

    If several documents share the parent's control number, the one with the lowest id is used.
    """
    role = F.col("role")
    own_number = non_blank_key("control_number")
    parent_links = with_group_aggregates(
        _explode_link_values(
            documents, ("own", own_number), ("parent", _parent_control_number())
        ),
        ["value", WORKSPACE],
        {"parent": F.min(F.when(role == "own", F.col("artifact_id")))},
        spread_by=id_block("artifact_id"),
        needed_by=role == "parent",
    ).filter((role == "parent") & F.col("parent").isNotNull())
    roots = find_roots(
        parent_links.withColumnRenamed("artifact_id", "node"), [WORKSPACE]
    ).select(
        WORKSPACE,
        F.col("node").alias("artifact_id"),
        F.struct("root", "depth").alias("top"),
    )
    is_root = F.col("top").isNull()
    return (
        documents.select(*ARTIFACT_KEY)
        .join(roots, ARTIFACT_KEY, "left")
        .select(
            *ARTIFACT_KEY,
            F.when(is_root, F.col("artifact_id"))
            .otherwise(F.col("top.root"))
            .alias("root_id"),
            F.when(is_root, 0).otherwise(F.col("top.depth")).alias("nesting_depth"),
            (~is_root & F.col("top.root").isNull()).alias("cyclic"),
        )
    )


def _find_anchor_documents(documents: DataFrame) -> DataFrame:
    """Return each linked document's anchors: the lowest document id per link value it shares."""
    link_values = _explode_link_values(
        documents,
        ("number", non_blank_key("control_number")),
        ("number", _parent_control_number()),
        ("bates", non_blank_key("begin_attach")),
    )
    anchor = F.when(F.count("*") > 1, F.min("artifact_id"))
    group_keys = ["value", "role", WORKSPACE]
    number_anchor = F.when(F.col("role") == "number", F.col("anchor"))
    bates_anchor = F.when(F.col("role") == "bates", F.col("anchor"))
    return (
        with_group_aggregates(
            link_values, group_keys, {"anchor": anchor}, id_block("artifact_id")
        )
        .filter(F.col("anchor").isNotNull())
        .groupBy(*ARTIFACT_KEY)
        .agg(
            F.array(
                F.min(number_anchor), F.max(number_anchor), F.min(bates_anchor)
            ).alias("anchors")
        )
        .withColumn("node", F.array_min("anchors"))
    )


def find_family_components(documents: DataFrame) -> DataFrame:
    """Group documents that are connected by control numbers, family groups or attachment ranges.

    In a typical family all link values have the same anchor, so no iteration is needed. Only
    documents that connect different anchors add edges to the connected components search.
    """
    linked = materialize(_find_anchor_documents(documents), "anchors")
    edges = linked.select(
        WORKSPACE, F.col("node").alias("source"), F.explode("anchors").alias("target")
    )
    with_roots = linked.join(
        find_connected_components(edges, [WORKSPACE]), ["node", WORKSPACE], "left"
    )
    with_sizes = with_group_aggregates(
        with_roots.select(
            *ARTIFACT_KEY, F.coalesce("root", "node").alias("component_id")
        ),
        ["component_id", WORKSPACE],
        {"component_size": F.count("*")},
        spread_by=id_block("artifact_id"),
    )
    return (
        documents.select(*ARTIFACT_KEY)
        .join(with_sizes, ARTIFACT_KEY, "left")
        .select(
            *ARTIFACT_KEY,
            F.coalesce("component_id", "artifact_id").alias("component_id"),
            F.coalesce("component_size", F.lit(1)).alias("component_size"),
        )
    )
