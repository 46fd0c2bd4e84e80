"""Document jobs and reports over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.functions.columns import Ids
from casewright.operators import custodians, dates, estimates, families, tags
from casewright.operators.dates import DATE_COLUMNS
from casewright.operators.tags import Tag
from casewright.plans.documents import jobs
from casewright.plans.documents.jobs import DOCUMENTS
from casewright.settings import REPLACEMENT_TAG
from casewright.sources.schemas import ARTIFACT_KEY
from casewright.sources.tables import Source, open_tables
from casewright.sources.warehouse import Warehouse

PROCESSED_DOCUMENTS = "processing_file_id IS NOT NULL"


def document_date_fill(
    spark: SparkSession,
    source: Source,
    search: str = PROCESSED_DOCUMENTS,
    run_id: str = "r1",
) -> DataFrame:
    """Fill the missing primary and sort dates of the documents that match ``search``."""
    snapshot = jobs.fill_document_dates(Warehouse.trial(spark, source), search, run_id)
    flagged_documents = dates.with_search_scope(snapshot[DOCUMENTS], search)
    return flagged_documents.select(*ARTIFACT_KEY, "in_scope", *DATE_COLUMNS)


def document_date_restore(
    spark: SparkSession,
    source: Source,
    search: str = PROCESSED_DOCUMENTS,
    run_id: str = "r1",
) -> DataFrame:
    """Fill dates, roll back the fill from its backup, and flag the dates that were reverted."""
    warehouse = Warehouse.trial(spark, source)
    filled_snapshot = jobs.fill_document_dates(warehouse, search, run_id)
    restored_snapshot = jobs.restore_document_dates(warehouse, run_id)
    filled_dates = filled_snapshot[DOCUMENTS].select(
        *ARTIFACT_KEY, F.struct(*DATE_COLUMNS).alias("filled")
    )
    return (
        restored_snapshot[DOCUMENTS]
        .join(filled_dates, ARTIFACT_KEY)
        .join(
            restored_snapshot[jobs.DATE_BACKUPS].select(*ARTIFACT_KEY, "run_id"),
            ARTIFACT_KEY,
            "left",
        )
        .select(
            *ARTIFACT_KEY,
            "run_id",
            *DATE_COLUMNS,
            (~F.equal_null("primary_at", "filled.primary_at")).alias("primary_undone"),
            (~F.equal_null("sort_at", "filled.sort_at")).alias("sort_undone"),
        )
    )


def document_dates(
    spark: SparkSession, source: Source, search: str = PROCESSED_DOCUMENTS
) -> DataFrame:
    """Return the family key and best date that a fill would use for each matching document."""
    return dates.date_sources(open_tables(spark, source)[DOCUMENTS], search).drop(
        *DATE_COLUMNS
    )


def family_head_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return each family's head date, to identify families that cannot be given a sort date."""
    return dates.family_head_dates(open_tables(spark, source)[DOCUMENTS])


def chronological_review_order(spark: SparkSession, source: Source) -> DataFrame:
    """Number each workspace's documents by date, keeping families together with the head first."""
    return dates.assign_review_order(open_tables(spark, source)[DOCUMENTS])


def family_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve nested attachments to their root document and flag cycles."""
    return families.find_family_roots(open_tables(spark, source)[DOCUMENTS])


def family_components(spark: SparkSession, source: Source) -> DataFrame:
    """Group documents into connected components using all family relationships."""
    return families.find_family_components(open_tables(spark, source)[DOCUMENTS])


def tagged_documents(
    spark: SparkSession,
    source: Source,
    tag: Tag = REPLACEMENT_TAG,
    workspace_ids: Ids = None,
) -> DataFrame:
    """List the documents tagged with ``tag``, to verify a selection before running a job on it."""
    tables = open_tables(spark, source, workspace_ids)
    tagged = tags.tagged_documents(tables[DOCUMENTS], tables["case_artifacts"], tag)
    return tagged.select(*ARTIFACT_KEY, "control_number").distinct()


def tagged_document_counts(
    spark: SparkSession, source: Source, workspace_ids: Ids = None
) -> DataFrame:
    """Count the documents and pages tagged with each choice."""
    tables = open_tables(spark, source, workspace_ids)
    return tags.count_tag_usage(tables[DOCUMENTS], tables["case_artifacts"])


def custodians_per_document(
    spark: SparkSession, source: Source, workspace_ids: Ids = None
) -> DataFrame:
    """Aggregate the custodians of each control number into a sorted list."""
    tables = open_tables(spark, source, workspace_ids)
    return custodians.custodians_per_document(tables[DOCUMENTS])


def custodian_summary(
    spark: SparkSession, source: Source, workspace_ids: Ids = None
) -> DataFrame:
    """Count the documents collected, hit by search terms and produced for each custodian."""
    tables = open_tables(spark, source, workspace_ids)
    return custodians.custodian_summary(
        tables[DOCUMENTS], tables["term_links"], tables["production_files"]
    )


def approx_file_size_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Profile file sizes per workspace and file type, to explain and plan hosted storage."""
    return estimates.profile_file_sizes(open_tables(spark, source)["case_files"])
