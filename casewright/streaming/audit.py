"""Streaming jobs that incrementally maintain tables derived from the audit log."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casewright.functions.times import to_calendar_date
from casewright.operators.coding import CHANGE_ORDER, FIELD_KEY, artifact_changes
from casewright.operators.mass_edits import filter_mass_edits
from casewright.primitives.episodes import aggregate_by_time_slot, with_episode_start
from casewright.primitives.merge import latest_per_key
from casewright.settings import EDIT_ACTION, VIEW_ACTION
from casewright.sources.schemas import AUDIT_KEY, WORKSPACE, WORKSPACE_USER_KEY
from casewright.sources.warehouse import Run, Snapshot, Warehouse
from casewright.streaming import sink

LANDED_AUDIT = "landed_audit"
LATEST_CODING = "latest_coding"
MASS_EDIT_ALERTS = "mass_edit_alerts"
MASS_EDIT_WINDOWS = "mass_edit_windows"
MASS_EDITED_ARTIFACTS = "mass_edited_artifacts"
SESSIONS = "review_sessions"
SESSION_RECORDS = "session_records"

ALERT_WINDOW = "10 minutes"
ALERT_SLIDE = "5 minutes"
ALERT_DOCUMENT_THRESHOLD = 10
SESSION_GAP = timedelta(minutes=30)
LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

_WINDOW_KEY = [*WORKSPACE_USER_KEY, "window_start"]
_DATE_RANGE_SEPARATOR = "_to_"


def start_audit_ingest(
    audit: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Ingest each record into ``LANDED_AUDIT`` exactly once, even if it is duplicated or late.

    Duplicates share a timestamp, so a batch is deduplicated against only its own date partitions.
    """

    def apply_batch(run: Run, batch_df: DataFrame) -> None:
        sink.append_new(run, LANDED_AUDIT, batch_df, AUDIT_KEY, to_calendar_date("ts"))

    return sink.start_stream("audit-ingest", audit, warehouse, apply_batch, interval)


def summarize_arrivals(
    landed_df: DataFrame, late_threshold: timedelta = LATE_ARRIVAL_THRESHOLD
) -> DataFrame:
    """Return the record count, late count and latest load time per workspace and event date."""
    return landed_df.groupBy(WORKSPACE, to_calendar_date("ts").alias("event_day")).agg(
        F.count("*").alias("record_count"),
        F.count_if(F.col("loaded_at") - F.col("ts") > F.lit(late_threshold)).alias(
            "late_count"
        ),
        F.max("loaded_at").alias("last_loaded_at"),
    )


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    return latest_per_key(changes, FIELD_KEY, CHANGE_ORDER)


def start_latest_coding(
    audit: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    buckets: int = sink.NUM_BUCKETS,
) -> StreamingQuery:
    """Maintain ``LATEST_CODING``, which holds the latest change for each artifact and field.

    Each batch rewrites the affected buckets, so set ``buckets`` high enough to keep them small.
    """
    bucket = sink.artifact_bucket(warehouse.current(), LATEST_CODING, buckets)

    def apply_batch(run: Run, changes: DataFrame) -> None:
        sink.merge_partitions(run, LATEST_CODING, changes, bucket, _get_latest_changes)

    stream_df = artifact_changes(audit)
    return sink.start_stream(
        "latest-coding", stream_df, warehouse, apply_batch, interval
    )


def latest_coding(snapshot: Snapshot) -> DataFrame:
    """Return the timestamp, user and choices of the latest change to each artifact field."""
    return snapshot[LATEST_CODING].select(
        *FIELD_KEY,
        F.col("ts").alias("changed_at"),
        F.col("user_id").alias("changed_by"),
        "set_choice_id",
        "unset_choice_id",
    )


def _aggregate_window_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*_WINDOW_KEY).agg(
        F.sum("doc_count").alias("doc_count"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
    )


def start_mass_edit_alerts(
    audit: DataFrame,
    warehouse: Warehouse,
    min_documents: int = ALERT_DOCUMENT_THRESHOLD,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``MASS_EDIT_ALERTS``: sliding windows in which a user mass-edited many documents.

    A window's count is incremented only for artifacts not yet seen in that window. This gives an
    exact distinct count without any task holding the window's full set of artifacts in memory.
    """

    def apply_batch(run: Run, edits_df: DataFrame) -> None:
        dedup_keys = [*_WINDOW_KEY, "artifact_id"]
        partition = to_calendar_date("window_start")
        with sink.held(edits_df):
            new_df = sink.append_new(
                run,
                MASS_EDITED_ARTIFACTS,
                edits_df.select(*dedup_keys),
                dedup_keys,
                partition,
            )
            counts_df = new_df.select(*_WINDOW_KEY, F.lit(1).alias("doc_count"))
            times_df = edits_df.withColumns(
                {"first_ts": F.col("ts"), "last_ts": F.col("ts")}
            )
            updates_df = counts_df.unionByName(
                times_df.drop("artifact_id", "ts"), allowMissingColumns=True
            )
            windows_df = sink.merge_partitions(
                run, MASS_EDIT_WINDOWS, updates_df, partition, _aggregate_window_totals
            )
        alerts_df = windows_df.filter(F.col("doc_count") >= min_documents)
        run.replace_partitions(MASS_EDIT_ALERTS, alerts_df, partition)

    window_start = F.window("ts", ALERT_WINDOW, ALERT_SLIDE)["start"].alias(
        "window_start"
    )
    stream_df = (
        filter_mass_edits(audit)
        .filter(F.col("artifact_id").isNotNull())
        .select(*WORKSPACE_USER_KEY, window_start, "artifact_id", "ts")
    )
    return sink.start_stream(
        "mass-edit-alerts", stream_df, warehouse, apply_batch, interval
    )


def _merge_sessions(spans_df: DataFrame, gap: timedelta) -> DataFrame:
    return (
        with_episode_start(spans_df, WORKSPACE_USER_KEY, gap)
        .groupBy(*WORKSPACE_USER_KEY, F.col("episode_start").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("view_count").alias("view_count"),
            F.sum("edit_count").alias("edit_count"),
        )
    )


def _find_nearby_session_partitions(
    snapshot: Snapshot, records_df: DataFrame, gap: timedelta
) -> list[str]:
    """Return the ``SESSIONS`` partitions whose date range is within ``gap`` of any record."""
    date_bounds = [
        to_calendar_date(F.col("ts") + F.lit(offset)) for offset in (-gap, gap)
    ]
    nearby_days_df = records_df.select(F.explode(F.sequence(*date_bounds)).alias("day"))
    days = sorted(sink.count_rows_by_partition(nearby_days_df, F.col("day")))

    def overlaps_nearby_days(label: str) -> bool:
        start_date, end_date = label.split(_DATE_RANGE_SEPARATOR)
        return bisect_left(days, start_date) < bisect_right(days, end_date)

    return list(filter(overlaps_nearby_days, snapshot.partition_labels(SESSIONS)))


def start_review_sessions(
    audit: DataFrame,
    warehouse: Warehouse,
    gap: timedelta = SESSION_GAP,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``SESSIONS`` by sessionizing each user's views and edits on an inactivity ``gap``.

    New records form partial sessions that are merged with the stored ones, so a late record can
    bridge two sessions. The table is partitioned by start and end date, and a batch rewrites only
    the partitions whose date range is within ``gap`` of one of its records.
    """
    partition = F.concat_ws(
        _DATE_RANGE_SEPARATOR,
        to_calendar_date("started_at"),
        to_calendar_date("ended_at"),
    )

    def apply_batch(run: Run, batch_df: DataFrame) -> None:
        new_df = sink.append_new(
            run, SESSION_RECORDS, batch_df, AUDIT_KEY, to_calendar_date("ts")
        )
        spans_df = aggregate_by_time_slot(
            new_df,
            WORKSPACE_USER_KEY,
            gap,
            F.count_if(F.col("action_code") == VIEW_ACTION).alias("view_count"),
            F.count_if(F.col("action_code") == EDIT_ACTION).alias("edit_count"),
        ).drop("slot")
        affected_partitions = []
        if SESSIONS in run.base:
            affected_partitions = _find_nearby_session_partitions(run.base, new_df, gap)
            spans_df = spans_df.unionByName(
                run.base.partitions(SESSIONS, affected_partitions)
            )
        sessions_df = sink.repartition_for_write(
            _merge_sessions(spans_df, gap), partition
        )
        run.replace_partitions(
            SESSIONS, sessions_df, partition, dropping=affected_partitions
        )

    is_review_event = (
        F.col("action_code").isin(VIEW_ACTION, EDIT_ACTION)
        & F.col("user_id").isNotNull()
    )
    stream_df = audit.filter(is_review_event).select(
        *AUDIT_KEY, "user_id", "action_code", "ts"
    )
    return sink.start_stream(
        "review-sessions", stream_df, warehouse, apply_batch, interval
    )
