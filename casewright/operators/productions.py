"""Operators for productions (sets of documents delivered together) and their families."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.functions.columns import is_true
from casewright.functions.documents import best_date, family_key, is_family_head
from casewright.functions.text import text_equals, text_key
from casewright.operators.artifacts import build_name_lookup, filter_by_kind
from casewright.primitives.edits import build_cell_edits
from casewright.primitives.lists import join_sorted, collect_sorted_list
from casewright.primitives.merge import flag_members
from casewright.primitives.ordering import number_rows
from casewright.primitives.skew import id_block, salted_join, with_group_aggregates
from casewright.settings import BatesColumns
from casewright.sources.schemas import ARTIFACT_KEY, PRODUCTION_KEY, WORKSPACE
from casewright.sources.scratch import materialize

CHILD_SEPARATOR = ";"

_DELIVERY_KEY = [*PRODUCTION_KEY, "artifact_id"]
_PRODUCED_FAMILY_KEY = [*PRODUCTION_KEY, "family_key"]


def _get_document_pages(listings: DataFrame) -> DataFrame:
    return listings.filter(F.col("doc_id").isNotNull()).withColumnRenamed(
        "doc_id", "artifact_id"
    )


def get_deliveries(listings: DataFrame) -> DataFrame:
    """Return one row per production and listed document, with its ``page_count``."""
    return (
        _get_document_pages(listings)
        .groupBy(*_DELIVERY_KEY)
        .agg(F.count("*").alias("page_count"))
    )


def get_latest_productions(listings: DataFrame) -> DataFrame:
    """Return the highest production id in each workspace."""
    return listings.groupBy(WORKSPACE).agg(
        F.max("production_id").alias("production_id")
    )


def production_list(artifacts: DataFrame, listings: DataFrame) -> DataFrame:
    """List each workspace's productions, numbered in name order, with document and page counts."""
    productions = build_name_lookup(
        filter_by_kind(artifacts, "production"), "production_id", "production_name"
    )
    order_by = [text_key("production_name"), "production_id"]
    counts = listings.groupBy(*PRODUCTION_KEY).agg(
        F.count_distinct("doc_id").alias("doc_count"), F.count("*").alias("page_count")
    )
    return (
        number_rows(productions, [WORKSPACE], order_by, "sort_position")
        .join(counts, PRODUCTION_KEY, "left")
        .fillna(0, ["doc_count", "page_count"])
    )


def get_produced_documents(
    documents: DataFrame, listings: DataFrame, columns: BatesColumns = BatesColumns()
) -> DataFrame:
    """Return one row per document and production that lists it, with its family key and parent flag.

    ``is_parent`` is true if the family's Bates range starts with the document's own first page.
    """
    family_cols = {
        "family_key": text_key(columns.attachment_begin),
        "is_parent": is_true(text_equals(columns.begin, columns.attachment_begin)),
    }
    return (
        get_deliveries(listings).join(documents, ARTIFACT_KEY).withColumns(family_cols)
    )


def _collect_child_bates(columns: BatesColumns) -> Column:
    return collect_sorted_list(
        F.when(~F.col("is_parent"), F.col(columns.begin)), CHILD_SEPARATOR
    )


def production_families(
    produced: DataFrame, columns: BatesColumns = BatesColumns()
) -> DataFrame:
    """Return the parent count, attachment count and child Bates list of each produced family.

    Expects the output of :func:`get_produced_documents`.
    """
    is_parent = F.col("is_parent")
    return (
        produced.filter(F.col(columns.attachment_begin).isNotNull())
        .groupBy(*_PRODUCED_FAMILY_KEY)
        .agg(
            F.count_if(is_parent).alias("parent_count"),
            F.count_if(~is_parent).alias("attachment_count"),
            _collect_child_bates(columns).alias("children"),
        )
    )


def build_family_link_edits(
    produced: DataFrame, columns: BatesColumns = BatesColumns()
) -> DataFrame:
    """Build edits to the parent and child Bates fields of :func:`get_produced_documents` rows.

    A parent lists its attachments. An attachment references its family's first page, even if the
    parent was not produced, provided that the family has a Bates-numbered attachment. Family flags
    are computed first to avoid collecting a child list for a very large family with no parent.
    """
    is_parent = F.col("is_parent")
    spread_by = id_block("artifact_id")
    family_flags = {
        "has_parent": F.bool_or(is_parent),
        "has_list": F.bool_or(~is_parent & F.col(columns.begin).isNotNull()),
    }
    link_cols = [columns.parent, columns.child]
    projected = produced.select(
        *_PRODUCED_FAMILY_KEY,
        "artifact_id",
        "is_parent",
        columns.begin,
        columns.attachment_begin,
        F.struct(*link_cols).alias("old"),
    )
    members = materialize(
        with_group_aggregates(projected, _PRODUCED_FAMILY_KEY, family_flags, spread_by),
        "roles",
    )
    attachments = members.filter(~is_parent).select(
        *ARTIFACT_KEY,
        "old",
        F.when(F.col("has_list"), F.col(columns.attachment_begin)).alias(
            columns.parent
        ),
    )
    with_child_lists = with_group_aggregates(
        members.filter("has_parent"),
        _PRODUCED_FAMILY_KEY,
        {columns.child: _collect_child_bates(columns)},
        spread_by,
        needed_by=is_parent,
    )
    parents = with_child_lists.filter(is_parent).select(
        *ARTIFACT_KEY, "old", columns.child
    )
    links = attachments.unionByName(parents, allowMissingColumns=True)
    return build_cell_edits(
        links, ARTIFACT_KEY, {name: (F.col("old")[name], name) for name in link_cols}
    )


def build_production_index(documents: DataFrame, listings: DataFrame) -> DataFrame:
    """List each production's documents with their page count, family links, date and custodians.

    Documents are pruned to the index columns and joined to the listings once. Only parents are
    shuffled again, to add their attachment counts.
    """
    is_parent = F.col("is_parent")
    display_cols = {
        "doc_date": F.coalesce("primary_at", best_date()),
        "custodian_list": join_sorted(F.col("custodians.full_name"), "; "),
    }
    base_cols = [*_DELIVERY_KEY, "begin_bates", "page_count", "parent_bates"]
    entries = materialize(
        get_produced_documents(documents.withColumns(display_cols), listings)
        .withColumn("parent_bates", F.when(~is_parent, F.col("begin_attach")))
        .select(*base_cols, *display_cols, "family_key", "is_parent"),
        "index-entries",
    )
    parents = with_group_aggregates(
        entries,
        _PRODUCED_FAMILY_KEY,
        {"attachment_count": F.count_if(~is_parent)},
        spread_by=id_block("artifact_id"),
        needed_by=is_parent,
    ).filter(is_parent)
    index = parents.unionByName(entries.filter(~is_parent), allowMissingColumns=True)
    return index.select(
        *base_cols,
        F.zeroifnull("attachment_count").alias("attachment_count"),
        *display_cols,
    )


def find_incomplete_families(documents: DataFrame, listings: DataFrame) -> DataFrame:
    """Find families that are only partially delivered in a production.

    The missing count is the family size minus the delivered count, which avoids joining members
    to the productions that omit them.
    """
    family_keys = [WORKSPACE, "family_key"]
    members = documents.select(
        *ARTIFACT_KEY,
        family_key().alias("family_key"),
        is_family_head().alias("is_head"),
    )
    deliveries = get_deliveries(listings).select(*_DELIVERY_KEY)
    family_totals = (
        flag_members(members, deliveries, ARTIFACT_KEY, "ever_produced")
        .groupBy(*family_keys)
        .agg(
            F.count("*").alias("members"),
            F.count_if("is_head").alias("heads"),
            F.count_if(~F.col("ever_produced")).alias("never_produced_count"),
        )
    )
    return (
        deliveries.join(members, ARTIFACT_KEY)
        .groupBy(*_PRODUCED_FAMILY_KEY)
        .agg(
            F.count("*").alias("produced_count"),
            F.count_if("is_head").alias("produced_heads"),
        )
        .join(family_totals, family_keys)
        .filter(F.col("produced_count") < F.col("members"))
        .select(
            *_PRODUCED_FAMILY_KEY,
            "produced_count",
            (F.col("members") - F.col("produced_count")).alias("missing_count"),
            "never_produced_count",
            (F.col("produced_heads") < F.col("heads")).alias("head_missing"),
        )
    )


def find_page_mismatches(documents: DataFrame, listings: DataFrame) -> DataFrame:
    """Find produced documents whose listed pages do not match their image count or Bates labels."""
    expected = documents.select(
        *ARTIFACT_KEY, "image_count", "begin_bates", "end_bates"
    )
    return (
        salted_join(
            _get_document_pages(listings),
            expected,
            ARTIFACT_KEY,
            spread_by=id_block("file_id"),
        )
        .groupBy(*_DELIVERY_KEY)
        .agg(
            F.count("*").alias("listed_pages"),
            F.count_if(F.col("bates").isNull()).alias("unlabelled_pages"),
            F.max("image_count").alias("image_count"),
            is_true(F.max("image_count") == F.count("*")).alias("count_ok"),
            is_true(F.bool_or(text_equals("bates", "begin_bates"))).alias("begin_ok"),
            is_true(F.bool_or(text_equals("bates", "end_bates"))).alias("end_ok"),
        )
        .filter("NOT (count_ok AND begin_ok AND end_ok) OR unlabelled_pages > 0")
    )
