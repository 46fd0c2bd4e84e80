"""Search-term reports built from stored term-document links; no text search is performed."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewright.functions.documents import family_key
from casewright.functions.text import text_key
from casewright.operators.artifacts import build_name_lookup, filter_by_kind
from casewright.primitives.lists import collect_list_per_label
from casewright.sources.schemas import REPORT_KEY, WORKSPACE
from casewright.sources.scratch import materialize

_TERM_KEY = [WORKSPACE, "term_id"]
_DOCUMENT_KEY = [WORKSPACE, "doc_id"]
_REPORT_TERM_KEY = [*REPORT_KEY, "term_id"]

_TILES_PER_DOCUMENT = 32
_PAIRS_PER_TASK = 2_000_000


def find_reports(artifacts: DataFrame, prefix: str) -> DataFrame:
    """Return the reports whose name starts with ``prefix``, with one row per result field."""
    reports = build_name_lookup(
        filter_by_kind(artifacts, "term_report"), "report_id", "report_name"
    )
    fields = filter_by_kind(artifacts, "field").select(
        WORKSPACE,
        F.col("parent_id").alias("report_id"),
        F.col("artifact_id").alias("field_id"),
    )
    return (
        reports.filter(F.lower("report_name").startswith(prefix.lower()))
        .join(fields, REPORT_KEY, "left")
        .select(*REPORT_KEY, "field_id", "report_name")
    )


def with_term_names(df: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Add a ``term`` column with the text of each ``term_id``, dropping rows with unknown terms."""
    return df.join(build_name_lookup(artifacts, "term_id", "term"), _TERM_KEY)


def resolve_term_hits(
    links: DataFrame, artifacts: DataFrame, documents: DataFrame
) -> DataFrame:
    """Add the term text, control number and Bates number to links, dropping orphaned links."""
    doc_numbers = documents.select(
        WORKSPACE, F.col("artifact_id").alias("doc_id"), "control_number", "begin_bates"
    )
    return (
        with_term_names(links, artifacts)
        .join(doc_numbers, _DOCUMENT_KEY)
        .select(*_REPORT_TERM_KEY, "doc_id", "term", "control_number", "begin_bates")
    )


def count_hits_per_report(hits: DataFrame) -> DataFrame:
    """Return the exact count of distinct control numbers hit by each report."""
    doc_count = F.count_distinct(text_key("control_number"))
    return hits.groupBy(*REPORT_KEY).agg(doc_count.alias("doc_count"))


def list_terms_per_document(hits: DataFrame) -> DataFrame:
    """Collect the terms per report and control number, repeating the list per Bates number."""
    return collect_list_per_label(
        hits, REPORT_KEY, "control_number", "begin_bates", "term", "terms"
    )


def _flag_unique_hits(links: DataFrame) -> DataFrame:
    """Deduplicate links and set ``is_sole`` where no other term in the report hits the document.

    Deduplicating with ``collect_set`` per document lets a later join on the document key reuse
    the same shuffle.
    """
    doc_report_window = Window.partitionBy(*_DOCUMENT_KEY, "report_id")
    return (
        links.groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("report_id", "term_id")).alias("terms"))
        .select(*_DOCUMENT_KEY, F.inline("terms"))
        .withColumn("is_sole", F.count("report_id").over(doc_report_window) == 1)
    )


def _with_family_sizes(members: DataFrame) -> DataFrame:
    """Add ``family_id`` and ``size``; both are null for singleton families and null family keys."""
    families = materialize(
        members.groupBy(WORKSPACE, "family")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
        .withColumn("family_id", F.monotonically_increasing_id()),
        "family-sizes",
    )
    return members.join(families.hint("merge"), [WORKSPACE, "family"], "left")


def count_hits_with_family(
    links: DataFrame, artifacts: DataFrame, documents: DataFrame
) -> DataFrame:
    """Count each term's document hits, unique hits, and hits including family members.

    Family counts are summed from family sizes, so hits are never exploded into family members.
    The term and family tables grow with the data, so they use sort-merge joins even when their
    files look small enough to broadcast.
    """
    members = documents.select(
        WORKSPACE, F.col("artifact_id").alias("doc_id"), family_key().alias("family")
    )
    linked_terms = with_term_names(links.select(*_TERM_KEY).distinct(), artifacts)
    term_names = materialize(linked_terms, "term-names").hint("merge")
    # Number duplicate rows so that a document counts as a unique hit only once.
    row_num = F.row_number().over(
        Window.partitionBy(*_DOCUMENT_KEY).orderBy("family_id")
    )
    return (
        _flag_unique_hits(links.join(term_names, _TERM_KEY, "left_semi"))
        .join(_with_family_sizes(members).withColumn("copy", row_num), _DOCUMENT_KEY)
        .groupBy(*_REPORT_TERM_KEY, "family_id", "size")
        .agg(
            F.count("*").alias("docs"),
            F.count_if(F.expr("is_sole AND copy = 1")).alias("sole"),
        )
        .groupBy(*_REPORT_TERM_KEY)
        .agg(
            F.sum("docs").alias("doc_count"),
            F.sum("sole").alias("unique_count"),
            F.sum(F.coalesce("size", "docs")).alias("with_family_count"),
        )
        .join(term_names, _TERM_KEY)
        .select(
            *_REPORT_TERM_KEY, "term", "doc_count", "unique_count", "with_family_count"
        )
    )


def _count_shared_documents(links: DataFrame) -> DataFrame:
    """Count the shared documents for each pair of co-occurring terms in a report.

    Each document's terms are hashed into a fixed number of buckets (tiles), which bounds the
    self-join output per document regardless of its term count. Identical tile combinations are
    aggregated across documents, then repartitioned in proportion to the total number of term
    pairs. Only the distinct combinations are exploded, into pairs that all appear in the result.
    """
    doc_key = [*REPORT_KEY, "doc_id"]
    tile = F.pmod(F.xxhash64("term_id"), F.lit(_TILES_PER_DOCUMENT)).alias("tile")
    tiles = links.groupBy(*doc_key, tile).agg(
        F.sort_array(F.collect_set("term_id")).alias("ids")
    )
    other_tiles = tiles.withColumnsRenamed({"tile": "other_tile", "ids": "other_ids"})
    left_term = F.col("one")
    right_term = F.col("other")
    combinations = materialize(
        tiles.join(other_tiles.hint("merge"), doc_key)
        .filter("tile < other_tile OR (tile = other_tile AND size(ids) > 1)")
        .groupBy(*REPORT_KEY, "tile", "other_tile", "ids", "other_ids")
        .agg(F.count("*").alias("docs")),
        "tile-combinations",
    )
    num_pairs = combinations.agg(
        F.sum(F.size("ids").cast("long") * F.size("other_ids"))
    ).first()[0]
    shuffle_partitions = int(
        links.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_partitions = max(
        math.ceil((num_pairs or 0) / _PAIRS_PER_TASK), shuffle_partitions
    )
    return (
        combinations.repartition(num_partitions, *REPORT_KEY, "ids", "other_ids")
        .withColumn("one", F.explode("ids"))
        .withColumn("other", F.explode("other_ids"))
        .filter((F.col("tile") < F.col("other_tile")) | (left_term < right_term))
        .groupBy(
            *REPORT_KEY,
            F.least(left_term, right_term).alias("first_term_id"),
            F.greatest(left_term, right_term).alias("second_term_id"),
        )
        .agg(F.sum("docs").alias("shared_docs"))
    )


def compute_term_overlap(links: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of document sets for co-occurring term pairs in a report."""
    counts = links.groupBy(*_REPORT_TERM_KEY).agg(
        F.count_distinct("doc_id").alias("docs")
    )
    pairs = _count_shared_documents(links)
    columns = pairs.columns
    for side in ("first", "second"):
        renamed = counts.withColumnsRenamed(
            {"term_id": f"{side}_term_id", "docs": f"{side}_docs"}
        )
        pairs = pairs.join(renamed, [*REPORT_KEY, f"{side}_term_id"])
    union_size = F.col("first_docs") + F.col("second_docs") - F.col("shared_docs")
    jaccard = F.col("shared_docs") / union_size
    return pairs.select(*columns, "first_docs", "second_docs", jaccard.alias("jaccard"))
