"""Audit-log reports over a folder of tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from casewright.functions.columns import Ids
from casewright.operators import access, audit_log, coding, estimates, mass_edits
from casewright.plans.audit import jobs
from casewright.settings import DEFAULT_MONTH, Period
from casewright.sources.tables import Source, open_tables
from casewright.sources.warehouse import Warehouse


def _read_audit_records(
    spark: SparkSession, source: Source, workspace_ids: Ids
) -> DataFrame:
    return open_tables(spark, source, workspace_ids)["audit_records"]


def workspace_user_lookup(
    spark: SparkSession, source: Source, text: str = "ar", workspace_ids: Ids = None
) -> DataFrame:
    """Find the users with access to each workspace whose name contains the search text."""
    tables = open_tables(spark, source, workspace_ids)
    directory = tables["workspace_directory"]
    users = tables["platform_users"]
    return access.find_workspace_users(directory, users, text)


def audit_time_range(
    spark: SparkSession, source: Source, workspace_ids: Ids = None
) -> DataFrame:
    """Return the time range covered by each workspace's audit log."""
    return audit_log.time_range(_read_audit_records(spark, source, workspace_ids))


def audit_payload_validation(
    spark: SparkSession, source: Source, workspace_ids: Ids = None
) -> DataFrame:
    """Validate every payload, quarantine unreadable records and count records by verdict."""
    tables = open_tables(spark, source, workspace_ids)
    return jobs.validate_audit_payloads(Warehouse.trial(spark, tables))


def audit_field_changes(
    spark: SparkSession,
    source: Source,
    user_ids: Ids = None,
    period: Period | None = None,
    workspace_ids: Ids = None,
) -> DataFrame:
    """Flatten the XML payloads of document audit records into one row per changed field."""
    tables = open_tables(spark, source, workspace_ids)
    return jobs.get_user_field_changes(tables, user_ids, period=period)


def audit_choice_history(
    spark: SparkSession,
    source: Source,
    user_ids: Ids = None,
    strict: bool = False,
    period: Period | None = None,
    workspace_ids: Ids = None,
) -> DataFrame:
    """List the names of the choices that each user set and unset on documents, newest first."""
    tables = open_tables(spark, source, workspace_ids)
    return jobs.get_user_choice_history(tables, user_ids, strict, period)


def unauthorized_activity_review(
    spark: SparkSession,
    source: Source,
    period: Period = DEFAULT_MONTH,
    workspace_ids: Ids = None,
    user_ids: Ids = None,
) -> DataFrame:
    """Summarize a period's activity by users who have no current access to the workspace."""
    warehouse = Warehouse.trial(spark, source)
    snapshot = jobs.review_unauthorized_activity(
        warehouse, period, workspace_ids, user_ids
    )
    return snapshot[jobs.UNAUTHORIZED_ACTIVITY]


def _read_mass_edits(
    spark: SparkSession, source: Source, workspace_ids: Ids
) -> DataFrame:
    return mass_edits.filter_mass_edits(
        _read_audit_records(spark, source, workspace_ids)
    )


def audit_edit_documents(
    spark: SparkSession,
    source: Source,
    period: Period = DEFAULT_MONTH,
    user_ids: Ids = None,
    field_ids: Ids = None,
    workspace_ids: Ids = None,
) -> DataFrame:
    """Count distinct mass-edited documents per user, field and timestamp."""
    edits = period.restrict(_read_mass_edits(spark, source, workspace_ids))
    return mass_edits.count_documents_by_timestamp(
        mass_edits.find_field_mentions(edits, user_ids, field_ids)
    )


def audit_edit_events(
    spark: SparkSession,
    source: Source,
    user_ids: Ids = None,
    field_ids: Ids = None,
    workspace_ids: Ids = None,
) -> DataFrame:
    """Count mass-edit audit rows per user, field and timestamp over the whole log."""
    edits = _read_mass_edits(spark, source, workspace_ids)
    return mass_edits.count_events_by_timestamp(
        mass_edits.find_field_mentions(edits, user_ids, field_ids)
    )


def mass_edit_bursts(
    spark: SparkSession, source: Source, workspace_ids: Ids = None
) -> DataFrame:
    """Reconstruct mass edits by sessionizing audit rows that are close together in time."""
    return mass_edits.group_into_bursts(_read_mass_edits(spark, source, workspace_ids))


def mass_edit_undo_overlay(
    spark: SparkSession,
    source: Source,
    period: Period = DEFAULT_MONTH,
    workspace_ids: Ids = None,
) -> DataFrame:
    """Build an overlay that reverts a period's mass edits, skipping values changed since."""
    tables = open_tables(spark, source, workspace_ids)
    return mass_edits.build_undo_overlay(
        tables["audit_records"], tables["case_documents"], period
    )


def coding_as_of(
    spark: SparkSession,
    source: Source,
    moment: datetime = DEFAULT_MONTH.first,
    workspace_ids: Ids = None,
) -> DataFrame:
    """Replay the audit log to get the choices set on each artifact at a point in time."""
    return coding.coding_as_of(
        _read_audit_records(spark, source, workspace_ids), moment
    )


def coding_overturns(
    spark: SparkSession, source: Source, workspace_ids: Ids = None
) -> DataFrame:
    """Measure how often each user's coding decisions were overturned by another user."""
    return coding.overturn_rates(_read_audit_records(spark, source, workspace_ids))


def privileged_after_production(
    spark: SparkSession,
    source: Source,
    choice: str = "Privileged",
    workspace_ids: Ids = None,
) -> DataFrame:
    """Find clawback candidates: delivered documents marked privileged after production."""
    tables = open_tables(spark, source, workspace_ids)
    return coding.find_marked_after_production(
        tables["audit_records"],
        tables["production_files"],
        tables["case_artifacts"],
        choice,
    )


def approx_documents_touched(
    spark: SparkSession, source: Source, workspace_ids: Ids = None
) -> DataFrame:
    """Estimate distinct artifacts with activity per workspace and month, with rollups."""
    return estimates.estimate_distinct_artifacts(
        _read_audit_records(spark, source, workspace_ids)
    )
