"""Meters that compute usage per workspace and ``billing_month``, for one or more months per scan.

Each meter aggregates its fact table before checking eligibility. This avoids skew: a workspace
with a large share of the facts is reduced to a single row before the join on workspace id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from casewright.functions.times import to_calendar_date, month_start
from casewright.functions.units import bytes_to_gib, translation_unit_count
from casewright.operators.artifacts import filter_by_kind
from casewright.operators.ledger import build_ledger_keys
from casewright.settings import IMAGING_ACTION, Period
from casewright.sources.schemas import ARTIFACT_KEY, LEDGER_KEY, WORKSPACE

USAGE_DAY_FORMAT = "MM/dd/yyyy"


def _with_billing_month(
    df: DataFrame, timestamp_col: str, period: Period | None
) -> DataFrame:
    """Filter to the period and add ``billing_month``.

    Without a period, keep all rows and use the calendar month.
    """
    if period is None:
        return df.withColumn("billing_month", month_start(timestamp_col))
    in_period = period.restrict(df, timestamp_col)
    return in_period.withColumn("billing_month", period.billing_month_of(timestamp_col))


def _fill_missing_usage(
    eligible: DataFrame, period: Period, usage: DataFrame, count_col: str
) -> DataFrame:
    """Return one row per eligible workspace and month.

    Rows without usage have 0 in ``count_col`` and null in the other measures.
    """
    return (
        build_ledger_keys(eligible, period)
        .join(usage, LEDGER_KEY, "left")
        .fillna(0, [count_col])
    )


def storage_peaks(samples: DataFrame, ledger: DataFrame, period: Period) -> DataFrame:
    """Return the peak size per date key and cold-storage state for each workspace in the ledger."""
    return (
        period.restrict(samples)
        .groupBy(WORKSPACE, "date_key", "cold_state")
        .agg(bytes_to_gib(F.max("billable_bytes")).alias("peak_gb"))
        .join(ledger.select(WORKSPACE), WORKSPACE, "left_semi")
    )


def compute_monthly_peaks(
    samples: DataFrame, period: Period | None = None
) -> DataFrame:
    """Return each month's peak size and, for repositories, the peak size linked into review."""
    is_repository = F.col("is_repository")
    by_month = _with_billing_month(samples, "ts", period).groupBy(*LEDGER_KEY)
    return by_month.agg(
        bytes_to_gib(F.max("billable_bytes")).alias("peak_gb"),
        bytes_to_gib(F.max(F.when(is_repository, F.col("linked_bytes")))).alias(
            "review_gb"
        ),
        F.bool_or(is_repository).alias("is_repository"),
    )


def hosted_size(samples: DataFrame, ledger: DataFrame, period: Period) -> DataFrame:
    """Return :func:`compute_monthly_peaks` with a ``hosted_gb`` column.

    ``hosted_gb`` is the peak size, or null if the month is billed as archive.
    """
    archived = ledger.select(*LEDGER_KEY, "archive_gb").dropna(subset=["archive_gb"])
    return (
        compute_monthly_peaks(samples, period)
        .join(archived, LEDGER_KEY, "left")
        .withColumn("hosted_gb", F.when(F.col("archive_gb").isNull(), F.col("peak_gb")))
        .drop("archive_gb")
    )


def split_linked_size(hosted: DataFrame, billed_workspaces: DataFrame) -> DataFrame:
    """Split each repository's :func:`hosted_size` into the size linked into review and the remainder.

    The two peaks may fall on different days, so the remainder can be negative.
    """
    repository_gb = F.col("hosted_gb") - F.col("review_gb")
    return (
        hosted.filter("is_repository")
        .join(billed_workspaces.select(WORKSPACE), WORKSPACE, "left_semi")
        .select(
            *LEDGER_KEY,
            "review_gb",
            repository_gb.cast("decimal(10,2)").alias("repository_gb"),
        )
    )


def published_size(
    artifacts: DataFrame, eligible: DataFrame, period: Period
) -> DataFrame:
    """Return the count and size of data sources created each month, summing before rounding."""
    published = (
        _with_billing_month(
            filter_by_kind(artifacts, "data_source"), "created_on", period
        )
        .groupBy(*LEDGER_KEY)
        .agg(
            F.count("*").alias("source_count"),
            bytes_to_gib(F.sum("published_bytes")).alias("published_gb"),
        )
    )
    return _fill_missing_usage(eligible, period, published, "source_count")


def translation_units(artifacts: DataFrame) -> DataFrame:
    """Return the unit count of each translation that has a creation date.

    The text is measured during the scan and then dropped, so it is never shuffled.
    """
    translations = filter_by_kind(artifacts, "translation").filter(
        F.col("created_on").isNotNull()
    )
    units = translation_unit_count("translated_text")
    return translations.select(*ARTIFACT_KEY, "created_on", units.alias("units"))


def translation_daily(
    artifacts: DataFrame, eligible: DataFrame, period: Period
) -> DataFrame:
    """Return daily translation and unit counts, with the monthly unit total on each row."""
    return (
        _with_billing_month(translation_units(artifacts), "created_on", period)
        .groupBy(*LEDGER_KEY, to_calendar_date("created_on").alias("day"))
        .agg(F.count("*").alias("doc_count"), F.sum("units").alias("units"))
        .join(eligible.select(WORKSPACE), WORKSPACE, "left_semi")
        .select(
            *LEDGER_KEY,
            F.date_format("day", USAGE_DAY_FORMAT).alias("usage_day"),
            "doc_count",
            "units",
        )
        .withColumn("month_units", F.sum("units").over(Window.partitionBy(*LEDGER_KEY)))
    )


def sum_monthly_translation_units(daily: DataFrame) -> DataFrame:
    """Sum the units from :func:`translation_daily` per workspace and month."""
    return daily.groupBy(*LEDGER_KEY).agg(F.sum("units").alias("translation_units"))


def compute_imaging_charges(
    audit: DataFrame,
    documents: DataFrame,
    period: Period | None = None,
    action: int = IMAGING_ACTION,
) -> DataFrame:
    """Return one row per processed document and month in which it was imaged, with its page count."""
    imaging_events = _with_billing_month(
        audit.filter(F.col("action_code") == action), "ts", period
    )
    imaged_docs = imaging_events.select(*ARTIFACT_KEY, "billing_month").distinct()
    is_processed = (
        F.col("processing_file_id").isNotNull() & F.col("image_count").isNotNull()
    )
    page_counts = documents.filter(is_processed).select(*ARTIFACT_KEY, "image_count")
    return imaged_docs.join(page_counts, ARTIFACT_KEY)


def imaged_pages(
    audit: DataFrame,
    documents: DataFrame,
    eligible: DataFrame,
    period: Period,
    action: int = IMAGING_ACTION,
) -> DataFrame:
    """Aggregate :func:`compute_imaging_charges` into monthly document and page counts."""
    monthly_usage = (
        compute_imaging_charges(audit, documents, period, action)
        .groupBy(*LEDGER_KEY)
        .agg(F.count("*").alias("doc_count"), F.sum("image_count").alias("page_count"))
    )
    return _fill_missing_usage(eligible, period, monthly_usage, "doc_count")
