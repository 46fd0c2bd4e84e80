"""Aggregations over custodians, the people from whom documents were collected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewright.functions.documents import best_date
from casewright.functions.text import text_key
from casewright.primitives.lists import collect_list_per_label
from casewright.primitives.merge import flag_members
from casewright.sources.schemas import WORKSPACE


def custodians_per_document(documents: DataFrame) -> DataFrame:
    """Collect each control number's custodians into one list, repeated for each load tag."""
    entries = documents.select(WORKSPACE, "control_number", F.inline("custodians"))
    return collect_list_per_label(
        entries,
        [WORKSPACE],
        "control_number",
        "admin_tag",
        "full_name",
        "all_custodians",
    )


def custodian_summary(
    documents: DataFrame, links: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return document counts and the date range per workspace and custodian.

    The counts cover all documents, sole-custodian documents, documents with a search term hit and
    produced documents.
    """
    join_key = [WORKSPACE, "doc_id"]
    names = F.array_distinct(
        F.array_compact(F.transform("custodians.full_name", text_key))
    )
    doc_custodians = documents.select(
        WORKSPACE,
        F.col("artifact_id").alias("doc_id"),
        names.alias("names"),
        best_date().alias("date"),
    )
    flagged = flag_members(
        flag_members(doc_custodians, links, join_key, "hit"),
        listings,
        join_key,
        "produced",
    )
    return (
        flagged.withColumn("sole", F.size("names") == 1)
        .withColumn("custodian", F.explode_outer("names"))
        .dropna(subset=["custodian"])
        .groupBy(WORKSPACE, "custodian")
        .agg(
            F.count("*").alias("doc_count"),
            F.count_if("sole").alias("sole_count"),
            F.count_if("hit").alias("hit_count"),
            F.count_if("produced").alias("produced_count"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
