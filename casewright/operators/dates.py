"""Primary and sort dates of documents, and the order in which they are reviewed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.functions.columns import is_true
from casewright.functions.documents import best_date, family_key, is_family_head
from casewright.primitives.edits import build_cell_edits
from casewright.primitives.merge import flag_members
from casewright.primitives.ordering import number_rows
from casewright.primitives.skew import id_block, with_group_aggregates
from casewright.sources.schemas import ARTIFACT_KEY, WORKSPACE

DATE_COLUMNS = ("primary_at", "sort_at")

# A document filter (Column or SQL string), or a DataFrame of workspace and artifact ids.
SavedSearch = Column | str | DataFrame


def with_search_scope(documents: DataFrame, search: SavedSearch) -> DataFrame:
    """Add an ``in_scope`` flag for documents matching the search, without expanding to families."""
    if isinstance(search, DataFrame):
        return flag_members(documents, search, ARTIFACT_KEY, "in_scope")
    condition = F.expr(search) if isinstance(search, str) else search
    return documents.withColumn("in_scope", is_true(condition))


def date_sources(documents: DataFrame, search: SavedSearch) -> DataFrame:
    """Return the family key, head flag, best date and current dates of each matching document."""
    if isinstance(search, DataFrame):
        selected = documents.join(
            search.select(*ARTIFACT_KEY), ARTIFACT_KEY, "left_semi"
        )
    else:
        selected = documents.filter(search)
    return selected.select(
        *ARTIFACT_KEY,
        family_key().alias("family_key"),
        is_family_head().alias("is_head"),
        best_date().alias("best_date"),
        *DATE_COLUMNS,
    )


def _family_head_date() -> Column:
    return F.min(F.when(is_family_head(), best_date()))


def build_date_fill_edits(sources: DataFrame) -> DataFrame:
    """Build edits that fill null dates in the output of :func:`date_sources`.

    The primary date is the document's own best date. The sort date is the best date of its
    family head, so family members sort together; it stays null unless a dated head is selected.
    """
    with_head_date = with_group_aggregates(
        sources.filter("primary_at IS NULL OR sort_at IS NULL OR is_head"),
        [WORKSPACE, "family_key"],
        {"head_date": F.min(F.when(F.col("is_head"), F.col("best_date")))},
        spread_by=id_block("artifact_id"),
    )
    changes = {
        "primary_at": ("primary_at", F.coalesce("primary_at", "best_date")),
        "sort_at": ("sort_at", F.coalesce("sort_at", "head_date")),
    }
    return build_cell_edits(with_head_date, ARTIFACT_KEY, changes)


def build_date_restore_edits(documents: DataFrame, backup: DataFrame) -> DataFrame:
    """Build edits that restore dates from a backup, including null values."""
    backup_dates = backup.select(*ARTIFACT_KEY, F.struct(*DATE_COLUMNS).alias("backup"))
    changes = {name: (name, f"backup.{name}") for name in DATE_COLUMNS}
    return build_cell_edits(
        documents.join(backup_dates, ARTIFACT_KEY), ARTIFACT_KEY, changes
    )


def family_head_dates(documents: DataFrame) -> DataFrame:
    """Return the member count, head count and dates of each family.

    A family without a ``head_date`` cannot be assigned a sort date.
    """
    return (
        documents.withColumn("family_key", family_key())
        .groupBy(WORKSPACE, "family_key")
        .agg(
            F.count("*").alias("member_count"),
            F.count_if(is_family_head()).alias("head_count"),
            _family_head_date().alias("head_date"),
            F.min(best_date()).alias("first_date"),
            F.max(best_date()).alias("last_date"),
        )
        .dropna(subset=["family_key"])
    )


def assign_review_order(documents: DataFrame) -> DataFrame:
    """Number each workspace's documents by date, with families together and heads first."""
    members = with_group_aggregates(
        documents.withColumns({"family": family_key(), "is_head": is_family_head()}),
        [WORKSPACE, "family"],
        {"family_date": _family_head_date()},
        spread_by=id_block("artifact_id"),
    ).select(*ARTIFACT_KEY, "family_date", "family", "is_head")
    order_by = [
        F.asc_nulls_last("family_date"),
        F.asc_nulls_last("family"),
        F.desc("is_head"),
        F.asc("artifact_id"),
    ]
    return number_rows(members, [WORKSPACE], order_by, "review_position").drop(
        "family", "is_head"
    )
