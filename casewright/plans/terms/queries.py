"""Search-term reports over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewright.functions.columns import Ids, filter_by_ids
from casewright.operators import estimates, terms
from casewright.plans.terms import jobs
from casewright.sources.tables import Source, Tables, open_tables
from casewright.sources.warehouse import Warehouse


def _read_term_links(tables: Tables, report_ids: Ids) -> DataFrame:
    return filter_by_ids(tables["term_links"], "report_id", report_ids)


def search_term_report(
    spark: SparkSession,
    source: Source,
    workspace_ids: Ids = None,
    report_ids: Ids = None,
) -> DataFrame:
    """List the terms that hit each document in every search-term report."""
    warehouse = Warehouse.trial(spark, open_tables(spark, source, workspace_ids))
    return jobs.publish_term_reports(warehouse, report_ids)[jobs.TERM_LISTS]


def term_report_lookup(
    spark: SparkSession,
    source: Source,
    name_start: str = "2024",
    workspace_ids: Ids = None,
) -> DataFrame:
    """Find search-term reports by name prefix, with their result fields."""
    tables = open_tables(spark, source, workspace_ids)
    return terms.find_reports(tables["case_artifacts"], name_start)


def term_hits(
    spark: SparkSession,
    source: Source,
    workspace_ids: Ids = None,
    report_ids: Ids = None,
) -> DataFrame:
    """Resolve stored search-term links to term text, control number and Bates number."""
    tables = open_tables(spark, source, workspace_ids)
    links = _read_term_links(tables, report_ids)
    return terms.resolve_term_hits(
        links, tables["case_artifacts"], tables["case_documents"]
    )


def term_hit_count(
    spark: SparkSession,
    source: Source,
    workspace_ids: Ids = None,
    report_ids: Ids = None,
) -> DataFrame:
    """Count the documents with hits in each report, without family expansion."""
    return terms.count_hits_per_report(
        term_hits(spark, source, workspace_ids, report_ids)
    )


def term_hits_with_family(
    spark: SparkSession,
    source: Source,
    workspace_ids: Ids = None,
    report_ids: Ids = None,
) -> DataFrame:
    """Count each term's document hits, unique hits, and hits including family members."""
    tables = open_tables(spark, source, workspace_ids)
    return terms.count_hits_with_family(
        _read_term_links(tables, report_ids),
        tables["case_artifacts"],
        tables["case_documents"],
    )


def term_overlap(
    spark: SparkSession,
    source: Source,
    workspace_ids: Ids = None,
    report_ids: Ids = None,
) -> DataFrame:
    """Measure the document overlap between a report's terms, to identify redundant terms."""
    return terms.compute_term_overlap(
        _read_term_links(open_tables(spark, source, workspace_ids), report_ids)
    )


def approx_term_reach(
    spark: SparkSession, source: Source, workspace_ids: Ids = None
) -> DataFrame:
    """Estimate each term's document count across all workspaces, to identify overbroad terms."""
    tables = open_tables(spark, source, workspace_ids)
    return estimates.estimate_term_reach(tables["term_links"], tables["case_artifacts"])
