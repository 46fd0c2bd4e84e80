"""Find the fields, sequence gaps and overlaps of Bates numbers, the labels on produced pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.functions.columns import all_of, any_of
from casewright.functions.documents import bates_number, bates_prefix
from casewright.functions.text import contains_text
from casewright.operators.artifacts import filter_by_kind
from casewright.primitives.intervals import find_gaps, find_overlapping_pairs
from casewright.sources.schemas import WORKSPACE

ORDINARY_FIELD_CATEGORY = 0
DOCUMENT_OBJECT_TYPE = 10

# Maps each Bates role to the (required, forbidden) substrings of a field's column name.
FIELD_ROLES = {
    "begin": (["BeginBates"], ["Attachment"]),
    "end": (["EndBates"], ["Attachment"]),
    "attachment_begin": (["BeginBates", "Attachment"], []),
    "attachment_end": (["EndBates", "Attachment"], []),
    "parent": (["Production", "Parent", "Bates"], []),
    "child": (["Production", "Child", "Bates"], []),
}

_SERIES_KEY = [WORKSPACE, "bates_prefix"]


def find_field_candidates(artifacts: DataFrame) -> DataFrame:
    """Return one row per ordinary document field and Bates role that its column name matches."""

    def name_contains(substring: str) -> Column:
        return contains_text("column_name", substring)

    roles = [
        F.when(
            all_of(map(name_contains, required))
            & ~any_of(map(name_contains, forbidden)),
            role,
        )
        for role, (required, forbidden) in FIELD_ROLES.items()
    ]
    return (
        filter_by_kind(artifacts, "field")
        .filter(F.col("category_id") == ORDINARY_FIELD_CATEGORY)
        .filter(F.col("object_type_id") == DOCUMENT_OBJECT_TYPE)
        .select(
            WORKSPACE,
            F.col("artifact_id").alias("field_id"),
            F.explode(F.array(*roles)).alias("field_role"),
            F.col("artifact_name").alias("display_name"),
            "column_name",
        )
        .dropna(subset=["field_role"])
    )


def find_sequence_gaps(listings: DataFrame) -> DataFrame:
    """Find ranges of missing numbers in each workspace's delivered Bates series."""
    used_numbers = listings.select(
        WORKSPACE,
        bates_prefix("bates").alias("bates_prefix"),
        bates_number("bates").alias("number"),
    ).dropna(subset=["number"])
    gap_length = F.col("gap_end") - F.col("gap_start") + 1
    return find_gaps(used_numbers, _SERIES_KEY, "number").withColumn(
        "missing_pages", gap_length
    )


def find_range_overlaps(documents: DataFrame) -> DataFrame:
    """Find document pairs with overlapping Bates ranges, and the bounds of each overlap."""
    ranges = documents.filter(
        bates_prefix("begin_bates") == bates_prefix("end_bates")
    ).select(
        WORKSPACE,
        bates_prefix("begin_bates").alias("bates_prefix"),
        F.col("artifact_id").alias("id"),
        bates_number("begin_bates").alias("low"),
        bates_number("end_bates").alias("high"),
    )
    return find_overlapping_pairs(
        ranges.filter(F.col("low") <= F.col("high")), _SERIES_KEY
    ).select(
        WORKSPACE,
        "first_id",
        "second_id",
        "bates_prefix",
        "overlap_start",
        "overlap_end",
    )
