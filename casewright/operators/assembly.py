"""Assemble a production: select its documents and assign their page numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.functions.documents import bates_number, family_key, is_family_head
from casewright.primitives.merge import flag_members
from casewright.primitives.ordering import with_running_total
from casewright.primitives.skew import id_block, salted_join, with_group_aggregates
from casewright.sources.schemas import ARTIFACT_KEY, WORKSPACE


def _is_pending_production() -> Column:
    return ~F.col("privileged") & ~F.col("delivered")


def find_responsive_families(
    documents: DataFrame,
    responsive: DataFrame,
    privileged: DataFrame,
    listings: DataFrame,
) -> DataFrame:
    """Return all members of families that contain a responsive document.

    Members get ``privileged`` and ``delivered`` flags, and ``family_id`` is the smallest id among
    those with neither flag set. A document without a family key is a single-member family. A
    document without images counts as one page, for its placeholder.
    """
    members = documents.select(
        *ARTIFACT_KEY,
        "control_number",
        family_key().alias("family_key"),
        is_family_head().alias("is_head"),
        F.greatest("image_count", F.lit(1)).alias("page_count"),
    )
    delivered = listings.withColumnRenamed("doc_id", "artifact_id")
    flag_sources = {
        "responsive": responsive,
        "privileged": privileged,
        "delivered": delivered,
    }
    for flag, source in flag_sources.items():
        members = flag_members(members, source, ARTIFACT_KEY, flag)
    pending_id = F.when(_is_pending_production(), F.col("artifact_id"))
    family_aggs = {"wanted": F.bool_or("responsive"), "family_id": F.min(pending_id)}
    return (
        with_group_aggregates(
            members, [WORKSPACE, "family_key"], family_aggs, id_block("artifact_id")
        )
        .filter(F.coalesce("wanted", "responsive"))
        .select(
            *members.columns, F.coalesce("family_id", pending_id).alias("family_id")
        )
    )


def build_privilege_log(families: DataFrame) -> DataFrame:
    """Return the privileged documents from :func:`find_responsive_families`.

    Those already ``delivered`` require a clawback.
    """
    return families.filter("privileged").select(
        *ARTIFACT_KEY,
        "control_number",
        "family_key",
        "page_count",
        "responsive",
        "delivered",
    )


def assign_page_numbers(families: DataFrame, listings: DataFrame) -> DataFrame:
    """Assign document and family page ranges to pending :func:`find_responsive_families` rows.

    Each family is numbered contiguously, head first. Numbering continues from the workspace's
    highest delivered Bates number under any prefix. Neither a workspace nor a family has to fit
    in a single task.
    """
    salt = id_block("artifact_id")
    max_delivered = listings.groupBy(WORKSPACE).agg(
        F.max(bates_number("bates")).alias("last_delivered")
    )
    pending = families.filter(_is_pending_production()).select(
        *ARTIFACT_KEY, "family_id", "is_head", "page_count"
    )
    pending = salted_join(pending, max_delivered, [WORKSPACE], salt, "left")
    order = ["family_id", F.desc("is_head"), "artifact_id"]
    numbered = (
        with_running_total(pending, [WORKSPACE], order, "page_count", "pages_so_far")
        .withColumn("end_page", F.zeroifnull("last_delivered") + F.col("pages_so_far"))
        .withColumn("begin_page", F.col("end_page") - F.col("page_count") + 1)
    )
    family_aggs = {
        "family_begin_page": F.min("begin_page"),
        "family_end_page": F.max("end_page"),
    }
    return with_group_aggregates(
        numbered, [WORKSPACE, "family_id"], family_aggs, salt
    ).select(*ARTIFACT_KEY, "page_count", "begin_page", "end_page", *family_aggs)
