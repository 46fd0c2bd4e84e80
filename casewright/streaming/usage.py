"""Streaming jobs that maintain month-to-date usage per workspace between billing runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casewright.functions.columns import filter_by_ids
from casewright.functions.times import month_start
from casewright.functions.units import bytes_to_gib
from casewright.operators import metering
from casewright.operators.directory import app_workspaces
from casewright.settings import BillingRules
from casewright.sources.schemas import ARTIFACT_KEY, WORKSPACE
from casewright.sources.warehouse import Run, Warehouse
from casewright.streaming import sink

HOSTED_USAGE = "hosted_usage"
IMAGING_USAGE = "imaging_usage"
IMAGING_CHARGES = "imaging_charges"
TRANSLATION_USAGE = "translation_usage"

_USAGE_KEY = [WORKSPACE, "usage_month"]
_MAX_LISTED_WORKSPACES = 1000


def _aggregate_peak_and_latest(
    sizes: DataFrame, peak: str = "peak_gb", latest: str = "latest_gb"
) -> DataFrame:
    latest_sample = F.max(F.struct("last_sample_at", latest))
    return sizes.groupBy(*_USAGE_KEY).agg(
        F.max(peak).alias("peak_gb"),
        latest_sample[latest].alias("latest_gb"),
        latest_sample["last_sample_at"].alias("last_sample_at"),
    )


def _increment_usage(run: Run, name: str, increments_df: DataFrame) -> None:
    def sum_usage(df: DataFrame) -> DataFrame:
        sum_exprs = [
            F.sum(column).alias(column)
            for column in df.columns
            if column not in _USAGE_KEY
        ]
        return df.groupBy(_USAGE_KEY).agg(*sum_exprs)

    sink.merge_partitions(run, name, increments_df, F.col("usage_month"), sum_usage)


def _filter_by_installed_app(df: DataFrame, run: Run, app: str) -> DataFrame:
    eligible_df = app_workspaces(run.base["workspace_directory"], [app])
    return df.join(eligible_df.select(WORKSPACE), WORKSPACE, "left_semi")


def _read_batch_documents(batch_df: DataFrame, run: Run) -> DataFrame:
    """Read a batch's candidate documents, pushing down a workspace filter if it has few workspaces."""
    workspace_counts = dict(
        batch_df.groupBy(WORKSPACE).count().take(_MAX_LISTED_WORKSPACES + 1)
    )
    can_push_down = len(workspace_counts) <= _MAX_LISTED_WORKSPACES
    documents_df = filter_by_ids(
        run.base["case_documents"],
        WORKSPACE,
        workspace_counts if can_push_down else None,
    )
    batch_size = sum(workspace_counts.values()) if can_push_down else batch_df.count()
    return sink.prefilter_by_keys(documents_df, batch_df, ARTIFACT_KEY, batch_size)


def start_hosted_size(
    samples: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``HOSTED_USAGE``. A late sample can raise the peak but never overwrites a newer size."""

    def apply_batch(run: Run, batch_df: DataFrame) -> None:
        bytes_df = _aggregate_peak_and_latest(
            batch_df, "billable_bytes", "billable_bytes"
        )
        gib_df = bytes_df.withColumns(
            {name: bytes_to_gib(name) for name in ("peak_gb", "latest_gb")}
        )
        sink.merge_partitions(
            run, HOSTED_USAGE, gib_df, F.col("usage_month"), _aggregate_peak_and_latest
        )

    stream_df = samples.filter(F.col("billable_bytes").isNotNull()).select(
        WORKSPACE,
        month_start("ts").alias("usage_month"),
        F.col("ts").alias("last_sample_at"),
        "billable_bytes",
    )
    return sink.start_stream("hosted-size", stream_df, warehouse, apply_batch, interval)


def start_imaged_pages(
    audit: DataFrame,
    warehouse: Warehouse,
    rules: BillingRules = BillingRules(),
    interval: str | None = None,
    buckets: int = sink.NUM_BUCKETS,
) -> StreamingQuery:
    """Maintain ``IMAGING_USAGE``, deduplicating by document and month against ``IMAGING_CHARGES``.

    Charges are partitioned by month and bucket, and a batch reads only the affected partitions.
    """
    month = F.col("billing_month")
    bucket = sink.artifact_bucket(warehouse.current(), IMAGING_CHARGES, buckets)
    charge_key = [*ARTIFACT_KEY, "billing_month"]
    partition = F.concat_ws("_", month, bucket)

    def apply_batch(run: Run, batch_df: DataFrame) -> None:
        with sink.held(batch_df):
            documents_df = _read_batch_documents(batch_df, run)
            charges_df = metering.compute_imaging_charges(
                batch_df, documents_df, action=rules.imaging_action
            )
            billable_df = _filter_by_installed_app(
                charges_df, run, rules.processing_app
            )
            new_charges_df = sink.append_new(
                run, IMAGING_CHARGES, billable_df, charge_key, partition
            )
        increments_df = new_charges_df.select(
            WORKSPACE,
            month.alias("usage_month"),
            F.lit(1).alias("doc_count"),
            F.col("image_count").alias("page_count"),
        )
        _increment_usage(run, IMAGING_USAGE, increments_df)

    imaging_events_df = audit.filter(F.col("action_code") == rules.imaging_action)
    stream_df = imaging_events_df.select(*ARTIFACT_KEY, "action_code", "ts")
    return sink.start_stream(
        "imaged-pages", stream_df, warehouse, apply_batch, interval
    )


def start_translation_units(
    artifacts: DataFrame,
    warehouse: Warehouse,
    rules: BillingRules = BillingRules(),
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain ``TRANSLATION_USAGE``. The input stream must deliver each artifact exactly once."""

    def apply_batch(run: Run, batch_df: DataFrame) -> None:
        totals_df = batch_df.groupBy(*_USAGE_KEY).agg(
            F.count("*").alias("doc_count"), F.sum("units").alias("units")
        )
        _increment_usage(
            run,
            TRANSLATION_USAGE,
            _filter_by_installed_app(totals_df, run, rules.translation_app),
        )

    stream_df = metering.translation_units(artifacts).select(
        WORKSPACE, month_start("created_on").alias("usage_month"), "units"
    )
    return sink.start_stream(
        "translation-units", stream_df, warehouse, apply_batch, interval
    )
