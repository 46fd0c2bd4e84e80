"""Sessionization: group events into episodes separated by more than a given inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewright.functions.times import time_bucket


def aggregate_by_time_slot(
    events: DataFrame, group: Sequence[str], gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Aggregate events into one span (``started_at``, ``ended_at``) per group and time ``slot``.

    A slot is no longer than the gap, so all its events belong to the same episode. This bounds a
    group's row count by the number of slots, regardless of how many events it has.
    """
    return events.groupBy(*group, time_bucket("ts", gap).alias("slot")).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), *aggregates
    )


def with_episode_start(
    spans: DataFrame, group: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add ``episode_start``, which spans share if they overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*group).orderBy("started_at", "ended_at")
    max_prior_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_episode = max_prior_end.isNull() | (
        F.col("started_at") - max_prior_end > F.lit(gap)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.withColumn("_opened_at", F.when(is_new_episode, F.col("started_at")))
        .withColumn("episode_start", F.max("_opened_at").over(running_window))
        .drop("_opened_at")
    )
