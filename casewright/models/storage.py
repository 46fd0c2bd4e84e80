"""Forecast each workspace's monthly peak storage from its growth history.

Samples contain spikes and workspaces are occasionally purged, so the trend is fitted with medians
over the full history. The slope is the median week-over-week growth. The intercept is the
recency-weighted median of all weekly sizes, extrapolated along that slope to the month's start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewright.functions.times import seconds_since
from casewright.functions.units import BYTES_PER_GIB
from casewright.settings import Period
from casewright.sources.schemas import WORKSPACE

# Weight of a week relative to the next one. Above 0.5, no single week outweighs the rest.
WEEKLY_DECAY = 0.65

_SECONDS_PER_DAY = 86_400


def _normalize_samples(samples: DataFrame, month: Period) -> DataFrame:
    """Convert sample sizes to GiB and timestamps to days since the start of the month."""
    return samples.filter(F.col("billable_bytes").isNotNull()).select(
        WORKSPACE,
        "ts",
        (F.col("billable_bytes") / BYTES_PER_GIB).alias("gb"),
        (seconds_since(month.first, "ts") / _SECONDS_PER_DAY).alias("day"),
    )


def fit_trends(
    samples: DataFrame, month: Period, decay: float = WEEKLY_DECAY
) -> DataFrame:
    """Fit a linear trend per workspace on all samples before the month.

    Downsampling to one row per week keeps window partitions small at any sampling frequency.
    """
    weekly_samples = (
        _normalize_samples(Period.before(month.first).restrict(samples), month)
        .groupBy(WORKSPACE, F.floor(F.col("day") / 7))
        .agg(F.max(F.struct("ts", "gb", "day")).alias("closing"))
        .select(WORKSPACE, "closing.*")
    )
    workspace_window = Window.partitionBy(WORKSPACE)
    newest_first = workspace_window.orderBy(F.desc("ts"))
    gb = F.col("gb")
    day = F.col("day")
    age = F.col("age")
    growth = F.try_divide(
        gb - F.lead(gb).over(newest_first), day - F.lead(day).over(newest_first)
    )
    weight = F.pow(F.lit(decay), age)
    cumulative_weight = F.sum(weight).over(workspace_window.orderBy("level"))
    return (
        weekly_samples.withColumns(
            {"age": F.row_number().over(newest_first), "growth": growth}
        )
        .withColumn(
            "gb_per_day", F.zeroifnull(F.median("growth").over(workspace_window))
        )
        .withColumn("level", gb - day * F.col("gb_per_day"))
        .withColumn(
            "upper_half", 2 * cumulative_weight >= F.sum(weight).over(workspace_window)
        )
        .groupBy(WORKSPACE, "gb_per_day")
        .agg(
            F.max(F.when(age == 1, gb)).alias("last_gb"),
            F.min(F.when(F.col("upper_half"), F.col("level"))).alias("opening_gb"),
        )
    )


def forecast_peaks(
    samples: DataFrame, month: Period, decay: float = WEEKLY_DECAY
) -> DataFrame:
    """Return the month's forecast peak, the last size before it and the actual peak, if known."""
    # The last weekly sample falls half a week before the month's end on average.
    days_of_growth = max(
        (month.last - month.first).total_seconds() / _SECONDS_PER_DAY - 3.5, 0.0
    )
    growth_gb = F.greatest(F.col("gb_per_day") * days_of_growth, F.lit(0.0))
    forecast = F.greatest(F.col("opening_gb") + growth_gb, F.lit(0.0))
    actual_peaks = (
        _normalize_samples(month.restrict(samples), month)
        .groupBy(WORKSPACE)
        .agg(F.max("gb").alias("actual_gb"))
    )
    return (
        fit_trends(samples, month, decay)
        .join(actual_peaks, WORKSPACE, "left")
        .select(WORKSPACE, "last_gb", "actual_gb", forecast.alias("forecast_gb"))
    )
