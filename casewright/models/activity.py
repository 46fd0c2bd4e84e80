"""Detect anomalies in daily user activity.

Each user's baseline is the median and median absolute deviation (MAD) of a few daily signals.
Using medians keeps outlier days from distorting the baseline they are compared with. Users with
too little history fall back to the platform-wide baseline.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casewright.functions.text import full_name
from casewright.functions.times import to_calendar_date
from casewright.primitives.ordering import number_rows
from casewright.settings import EDIT_ACTION, MASS_EDIT_ACTION
from casewright.sources.schemas import AUDIT_KEY
from casewright.sources.scratch import materialize

MIN_DAYS_FOR_USER_BASELINE = 5
SCORE_THRESHOLD = 4.0

# Down-weight odd hours below this record count, so that an isolated click at night is not flagged.
MIN_RECORDS_FOR_ODD_HOURS = 10

# Minimum standard deviation for each signal, however consistent a user is. The first two are in
# log counts and the others are in hours.
SIGNAL_FLOORS = {"volume": 0.6, "edits": 0.8, "long_day": 1.0, "odd_hours": 2.0}

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_TO_SIGMA = 1.4826
_RADIANS_PER_HOUR = math.pi / 12


def daily_activity(audit: DataFrame) -> DataFrame:
    """Aggregate audit records by user and day across all workspaces.

    ``hours_from_usual`` is the distance on a 24-hour clock between the day's circular mean
    activity time and that user's circular mean over all days.
    """
    hour = F.hour("ts")
    angle = (hour + F.minute("ts") / 60) * _RADIANS_PER_HOUR
    active_hours = F.bit_count(F.bit_or(F.call_function("shiftleft", F.lit(1), hour)))
    daily_df = (
        audit.filter(F.col("user_id").isNotNull())
        .select(*AUDIT_KEY, "user_id", "action_code", "ts")
        .distinct()
        .groupBy("user_id", to_calendar_date("ts").alias("activity_day"))
        .agg(
            F.count("*").alias("record_count"),
            F.count_if(F.col("action_code") == EDIT_ACTION).alias("edit_count"),
            F.count_if(F.col("action_code") == MASS_EDIT_ACTION).alias(
                "mass_edit_count"
            ),
            active_hours.cast("long").alias("active_hours"),
            F.atan2(F.sum(F.sin(angle)), F.sum(F.cos(angle))).alias("middle"),
        )
    )
    user_window = Window.partitionBy("user_id")
    day_angle = F.col("middle")
    user_angle = F.atan2(
        F.sum(F.sin(day_angle)).over(user_window),
        F.sum(F.cos(day_angle)).over(user_window),
    )
    distance_hours = F.acos(F.cos(day_angle - user_angle)) / _RADIANS_PER_HOUR
    return daily_df.withColumn("hours_from_usual", F.round(distance_hours, 2)).drop(
        "middle"
    )


def _build_signals() -> dict[str, Column]:
    return {
        "volume": F.log1p("record_count"),
        "edits": F.log1p(F.col("edit_count") + F.col("mass_edit_count")),
        "long_day": F.col("active_hours").cast("double"),
        "odd_hours": F.col("hours_from_usual"),
    }


def score_days(
    daily_df: DataFrame, min_days: int = MIN_DAYS_FOR_USER_BASELINE
) -> DataFrame:
    """Add an anomaly ``score`` for each day, and its top contributing signal as ``reason``.

    The score is the Euclidean norm of the signals' positive robust z-scores, so a mass edit at
    night ranks above either a mass edit or a night shift alone.
    """
    signals = _build_signals()
    # Exact percentiles keep one counter per distinct value, and these signals have low cardinality.
    quartiles = daily_df.agg(
        *[
            F.percentile(value, [0.25, 0.5, 0.75]).alias(name)
            for name, value in signals.items()
        ]
    ).first()
    user_window = Window.partitionBy("user_id")
    has_history = F.col("active_days") >= min_days

    def robust_z_score(name: str) -> Column:
        q1, global_median, q3 = quartiles[name] or (0.0, 0.0, 0.0)
        user_median = F.col(f"_{name}")
        user_mad = F.median(F.abs(signals[name] - user_median)).over(user_window)
        sigma = F.when(has_history, user_mad).otherwise((q3 - q1) / 2) * _MAD_TO_SIGMA
        deviation = signals[name] - F.when(has_history, user_median).otherwise(
            global_median
        )
        if name == "odd_hours":
            deviation *= F.least(
                F.col("record_count") / MIN_RECORDS_FOR_ODD_HOURS, F.lit(1.0)
            )
        return F.greatest(deviation, F.lit(0.0)) / F.greatest(
            sigma, F.lit(SIGNAL_FLOORS[name])
        )

    user_medians = {
        f"_{name}": F.median(value).over(user_window) for name, value in signals.items()
    }
    score = F.round(F.sqrt(sum(F.col(name) ** 2 for name in signals)), 3)
    top_signal = F.greatest(
        *[
            F.struct(F.col(name).alias("deviations"), F.lit(name).alias("name"))
            for name in signals
        ]
    )
    return (
        daily_df.withColumns(
            {"active_days": F.count("*").over(user_window), **user_medians}
        )
        .withColumns({name: robust_z_score(name) for name in signals})
        .select(
            *daily_df.columns,
            "active_days",
            score.alias("score"),
            top_signal["name"].alias("reason"),
        )
    )


def find_anomalous_days(
    audit: DataFrame, users: DataFrame, threshold: float = SCORE_THRESHOLD
) -> DataFrame:
    """Return user-days scoring at least ``threshold``, ranked from 1, with account details."""
    scored_df = score_days(materialize(daily_activity(audit), "user-days"))
    accounts = users.select(
        "user_id",
        full_name("last_name", "first_name").alias("user_name"),
        "email",
        F.when(F.col("enabled"), "enabled")
        .otherwise("disabled")
        .alias("account_status"),
    )
    flagged_df = (
        scored_df.filter(F.col("score") >= threshold)
        .join(accounts, "user_id", "left")
        .fillna("unknown", ["account_status"])
    )
    return number_rows(
        flagged_df, [], [F.desc("score"), "user_id", "activity_day"], "rank"
    )
