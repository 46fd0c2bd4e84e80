"""Queries that run each stream to completion over the source tables and return its output."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casewright.sources.tables import Source
from casewright.sources.warehouse import Snapshot, Warehouse
from casewright.streaming import audit, usage
from casewright.streaming.feeds import replay_table


def _run_stream_to_completion(
    spark: SparkSession,
    source: Source,
    table: str,
    start: Callable[[DataFrame, Warehouse], StreamingQuery],
) -> Snapshot:
    warehouse = Warehouse.trial(spark, source)
    stream_df = replay_table(warehouse.source, table, f"{warehouse.root}/replay")
    start(stream_df, warehouse).awaitTermination()
    return warehouse.current()


def stream_audit_ingest(spark: SparkSession, source: Source) -> DataFrame:
    """Ingest the audit log exactly once, and count each day's records and late arrivals."""
    snapshot = _run_stream_to_completion(
        spark, source, "audit_records", audit.start_audit_ingest
    )
    return audit.summarize_arrivals(snapshot[audit.LANDED_AUDIT])


def stream_latest_coding(spark: SparkSession, source: Source) -> DataFrame:
    """Track the latest change to each field of each artifact."""
    snapshot = _run_stream_to_completion(
        spark, source, "audit_records", audit.start_latest_coding
    )
    return audit.latest_coding(snapshot)


def stream_mass_edit_alerts(spark: SparkSession, source: Source) -> DataFrame:
    """Alert when a user mass-edits at least ten documents in a workspace within ten minutes."""
    snapshot = _run_stream_to_completion(
        spark, source, "audit_records", audit.start_mass_edit_alerts
    )
    return snapshot[audit.MASS_EDIT_ALERTS]


def stream_review_sessions(spark: SparkSession, source: Source) -> DataFrame:
    """Track each user's review sessions, with their view and edit counts."""
    return _run_stream_to_completion(
        spark, source, "audit_records", audit.start_review_sessions
    )[audit.SESSIONS]


def stream_hosted_size(spark: SparkSession, source: Source) -> DataFrame:
    """Track each workspace's monthly peak and latest storage size as samples arrive."""
    return _run_stream_to_completion(
        spark, source, "storage_stats", usage.start_hosted_size
    )[usage.HOSTED_USAGE]


def stream_imaged_pages(spark: SparkSession, source: Source) -> DataFrame:
    """Meter imaged pages as audit rows arrive, charging each document at most once per month."""
    snapshot = _run_stream_to_completion(
        spark, source, "audit_records", usage.start_imaged_pages
    )
    return snapshot[usage.IMAGING_USAGE]


def stream_translation_units(spark: SparkSession, source: Source) -> DataFrame:
    """Meter translation units as translated documents arrive."""
    snapshot = _run_stream_to_completion(
        spark, source, "case_artifacts", usage.start_translation_units
    )
    return snapshot[usage.TRANSLATION_USAGE]
