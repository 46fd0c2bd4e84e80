"""Analyze the scope and timing of mass edits, and build overlays to undo them."""

from __future__ import annotations

from collections.abc import Collection
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casewright.functions.audit_payloads import extract_field_ids
from casewright.functions.times import time_bucket
from casewright.operators.coding import FIELD_KEY, get_latest_changes
from casewright.primitives.episodes import aggregate_by_time_slot, with_episode_start
from casewright.primitives.skew import SALT, id_block, compute_salt
from casewright.settings import MASS_EDIT_ACTION, Period
from casewright.sources.schemas import ARTIFACT_KEY, WORKSPACE_USER_KEY

BURST_GAP = timedelta(seconds=5)


def filter_mass_edits(audit: DataFrame, action: int = MASS_EDIT_ACTION) -> DataFrame:
    """Return the mass edit audit rows that have a non-null user id."""
    return audit.filter((F.col("action_code") == action) & F.col("user_id").isNotNull())


def find_field_mentions(
    edits: DataFrame,
    user_ids: Collection[int] | None = None,
    field_ids: Collection[int] | None = None,
) -> DataFrame:
    """Return one row per edit and ``field_id`` in its details, optionally filtered by user or field.

    Matches on the raw text instead of parsing it, so edits with truncated payloads are also found.
    """
    mentions = edits.withColumn(
        "field_id", F.explode(extract_field_ids(F.col("details")))
    )
    for column, allowed_ids in (("user_id", user_ids), ("field_id", field_ids)):
        if allowed_ids is not None:
            mentions = mentions.filter(F.col(column).isin(list(allowed_ids)))
    return mentions


def _aggregate_by_timestamp(mentions: DataFrame, agg_expr: Column) -> DataFrame:
    group_keys = [*WORKSPACE_USER_KEY, "field_id"]
    return (
        mentions.groupBy(*group_keys, "ts")
        .agg(agg_expr)
        .orderBy(*group_keys, F.desc("ts"))
    )


def count_documents_by_timestamp(mentions: DataFrame) -> DataFrame:
    """Count distinct documents per user, field and timestamp, newest first.

    Expects the output of :func:`find_field_mentions`.
    """
    return _aggregate_by_timestamp(
        mentions, F.count_distinct("artifact_id").alias("doc_count")
    )


def count_events_by_timestamp(mentions: DataFrame) -> DataFrame:
    """Count :func:`find_field_mentions` rows per user, field and timestamp, newest first."""
    return _aggregate_by_timestamp(
        mentions, F.count("artifact_id").alias("event_count")
    )


def group_into_bursts(edits: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Sessionize each user's records into bursts, with consecutive records at most ``gap`` apart.

    Each burst represents one complete mass edit. Bursts are computed over time slots and joined
    back to the records on a salted key to avoid skew, because one mass edit can write millions of
    records with the same timestamp.
    """
    salted = edits.withColumn(SALT, compute_salt(id_block("audit_id")))
    slots = aggregate_by_time_slot(
        salted, WORKSPACE_USER_KEY, gap, F.collect_set(SALT).alias(SALT)
    )
    slot_key = [*WORKSPACE_USER_KEY, "slot"]
    burst_starts = with_episode_start(slots, WORKSPACE_USER_KEY, gap).select(
        *slot_key,
        F.explode(SALT).alias(SALT),
        F.col("episode_start").alias("started_at"),
    )
    return (
        salted.select(*WORKSPACE_USER_KEY, "audit_id", "artifact_id", "ts", SALT)
        .distinct()
        .withColumn("slot", time_bucket("ts", gap))
        .join(burst_starts, [*slot_key, SALT])
        .groupBy(*WORKSPACE_USER_KEY, "started_at")
        .agg(
            F.max("ts").alias("ended_at"),
            F.count("*").alias("record_count"),
            F.count_distinct("ts").alias("batch_count"),
            F.count_distinct("artifact_id").alias("doc_count"),
        )
    )


def build_undo_overlay(
    audit: DataFrame, documents: DataFrame, period: Period
) -> DataFrame:
    """Return the choices to remove and restore to undo the period's mass edits.

    Only covers document fields whose latest change is one of those mass edits. Changes before the
    period cannot be the latest for such a field, so they are not read.
    """
    return (
        get_latest_changes(period.with_future().restrict(audit))
        .filter((F.col("action_code") == MASS_EDIT_ACTION) & period.covers("ts"))
        .join(documents.select(*ARTIFACT_KEY), ARTIFACT_KEY, "left_semi")
        .select(
            *FIELD_KEY,
            "user_id",
            "ts",
            F.col("set_choice_id").alias("remove_choice_id"),
            F.col("unset_choice_id").alias("restore_choice_id"),
        )
    )
