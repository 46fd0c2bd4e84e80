"""Billing runs and reports over a directory of tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casewright.functions.columns import any_of
from casewright.operators import (
    access,
    directory,
    invoice_checks,
    ledger,
    metering,
    registry,
)
from casewright.plans.billing import jobs
from casewright.plans.billing.jobs import LEDGER, REGISTRY, Meters
from casewright.settings import (
    DEFAULT_MONTH,
    DEFAULT_YEAR_TO_DATE,
    BillingRules,
    Period,
)
from casewright.sources.schemas import LEDGER_KEY, WORKSPACE
from casewright.sources.tables import Source, Tables, open_tables
from casewright.sources.warehouse import Snapshot, Warehouse


def monthly_billing_run(
    spark: SparkSession,
    source: Source,
    month: Period = DEFAULT_MONTH,
    rules: BillingRules = BillingRules(),
) -> DataFrame:
    """Close a billing month and return the usage posted for each workspace."""
    snapshot = jobs.run_monthly_billing(Warehouse.trial(spark, source), month, rules)
    return jobs.build_monthly_statement(snapshot, month)


def registry_sync(
    spark: SparkSession, source: Source, rules: BillingRules = BillingRules()
) -> DataFrame:
    """Merge the workspace directory into the billing registry and return the updated registry."""
    snapshot = jobs.sync_registry(Warehouse.trial(spark, source), rules)
    return snapshot[REGISTRY].drop("close_request")


def registry_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the field-level changes that a sync would make to the billing registry."""
    tables = open_tables(spark, source)
    return registry.registry_changes(tables[REGISTRY], tables["workspace_directory"])


def ledger_seed(
    spark: SparkSession, source: Source, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Seed a month with an empty row per registered workspace and return the full ledger."""
    return jobs.open_month(Warehouse.trial(spark, source), month)[LEDGER]


def workspace_delete(
    spark: SparkSession, source: Source, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Record the requested deletions in the registry and the month's ledger."""
    warehouse = Warehouse.trial(spark, source)
    delete_requests = jobs.get_close_requests(warehouse.source, "delete")
    return jobs.close_workspaces(warehouse, delete_requests, month).drop(
        "hosted_gb", "archive_gb"
    )


def workspace_archive(
    spark: SparkSession, source: Source, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Archive the requested workspaces, carrying their hosted size over to archive size."""
    warehouse = Warehouse.trial(spark, source)
    archive_requests = jobs.get_close_requests(warehouse.source, "archive")
    return jobs.close_workspaces(warehouse, archive_requests, month, archive=True)


def hosted_size_post(
    spark: SparkSession, source: Source, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Post the month's hosted size for the ledger's workspaces and return old and new values."""
    warehouse = Warehouse.trial(spark, source)
    previous_sizes = ledger.filter_ledger_by_period(
        warehouse.source[LEDGER], month
    ).select(WORKSPACE, F.col("hosted_gb").alias("old_hosted_gb"))
    updated_ledger = jobs.post_usage(
        warehouse, month, ["hosted_gb"], workspaces_of=LEDGER
    )[LEDGER]
    return (
        ledger.filter_ledger_by_period(updated_ledger, month)
        .join(previous_sizes, WORKSPACE, "left")
        .select(WORKSPACE, "hosted_gb", "old_hosted_gb", "archive_gb")
    )


def linked_size_split(
    spark: SparkSession, source: Source, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Split each repository's hosted size into the share linked into review and the remainder."""
    snapshot = jobs.refresh_linked_split(Warehouse.trial(spark, source), month)
    return snapshot[jobs.LINKED_SPLIT].drop("billing_month")


def _get_registered_entries(snapshot: Snapshot, period: Period) -> DataFrame:
    registered_ids = snapshot[REGISTRY].select(WORKSPACE)
    return ledger.filter_ledger_by_period(snapshot[LEDGER], period).join(
        registered_ids, WORKSPACE, "left_semi"
    )


def billing_backfill(
    spark: SparkSession, source: Source, period: Period = DEFAULT_YEAR_TO_DATE
) -> DataFrame:
    """Backfill usage for multiple months in one run and merge it into the ledger."""
    snapshot = jobs.post_usage(Warehouse.trial(spark, source), period)
    return _get_registered_entries(snapshot, period).select(
        *LEDGER_KEY, *jobs.METERED_MEASURES
    )


def billing_late_row_rerun(
    spark: SparkSession,
    source: Source,
    month: Period = DEFAULT_MONTH,
    closed_at: datetime = datetime(2024, 7, 2),
) -> DataFrame:
    """Post a month as of ``closed_at``, rerun it with late-arriving rows, and flag the changes."""
    warehouse = Warehouse.trial(spark, source)
    measures = ["hosted_gb", "page_count"]

    def post_usage_as_of(prefix: str, loaded_before: datetime | None) -> DataFrame:
        snapshot = jobs.post_usage(
            warehouse, month, measures, loaded_before=loaded_before
        )
        measure_columns = [
            F.col(measure).alias(f"{prefix}_{measure}") for measure in measures
        ]
        return _get_registered_entries(snapshot, month).select(
            WORKSPACE, *measure_columns
        )

    first_run = post_usage_as_of("first", closed_at)
    final_run = post_usage_as_of("final", None)
    column_pairs = [
        (F.col(f"first_{measure}"), F.col(f"final_{measure}")) for measure in measures
    ]
    has_changed = any_of(~before.eqNullSafe(after) for before, after in column_pairs)
    columns = [column for pair in column_pairs for column in pair]
    return first_run.join(final_run, WORKSPACE).select(
        WORKSPACE, *columns, has_changed.alias("changed")
    )


def app_workspaces(
    spark: SparkSession, source: Source, rules: BillingRules = BillingRules()
) -> DataFrame:
    """List the workspaces that have a metered application, with their database servers."""
    apps = [rules.processing_app, rules.translation_app]
    return directory.app_workspaces(
        open_tables(spark, source)["workspace_directory"], apps
    )


def storage_peaks(
    spark: SparkSession, source: Source, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Return the month's peak storage per workspace, date key and cold-storage state."""
    tables = open_tables(spark, source)
    return metering.storage_peaks(tables["storage_stats"], tables[LEDGER], month)


def published_size(
    spark: SparkSession, source: Source, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Meter the data that each workspace published through processing in the month."""
    return (
        Meters(open_tables(spark, source), month).published_size().drop("billing_month")
    )


def translation_units(
    spark: SparkSession, source: Source, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Itemize the month's billed translations, to answer a client's question about a charge."""
    return Meters(open_tables(spark, source), month).translation_items()


def translation_total(
    spark: SparkSession, source: Source, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Sum the month's translation units per workspace, as they are posted to the ledger."""
    return Meters(open_tables(spark, source), month).reading("translation_units")


def translation_daily(
    spark: SparkSession, source: Source, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Meter the month's translations in billing units, per workspace and day."""
    return (
        Meters(open_tables(spark, source), month)
        .translation_daily()
        .drop("billing_month")
    )


def imaged_pages(
    spark: SparkSession, source: Source, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Meter the pages of processed documents that were imaged in the month."""
    return (
        Meters(open_tables(spark, source), month).imaged_pages().drop("billing_month")
    )


def _get_billable_grants(tables: Tables, rules: BillingRules) -> DataFrame:
    return access.billable_grants(
        tables[REGISTRY], tables["workspace_directory"], tables["platform_users"], rules
    )


def billable_users(
    spark: SparkSession, source: Source, rules: BillingRules = BillingRules()
) -> DataFrame:
    """List the users who are billed for access to each registered workspace."""
    return access.billable_users(
        _get_billable_grants(open_tables(spark, source), rules)
    )


def user_roster(
    spark: SparkSession, source: Source, rules: BillingRules = BillingRules()
) -> DataFrame:
    """Return the count and names of each workspace's billable users for the invoice."""
    return access.user_roster(billable_users(spark, source, rules))


def idle_billable_users(
    spark: SparkSession,
    source: Source,
    month: Period = DEFAULT_MONTH,
    rules: BillingRules = BillingRules(),
) -> DataFrame:
    """Find accounts that are billed in a workspace but had no activity there during the month."""
    tables = open_tables(spark, source)
    return invoice_checks.find_idle_accounts(
        _get_billable_grants(tables, rules), tables["audit_records"], month
    )


def unbilled_usage(
    spark: SparkSession, source: Source, month: Period = DEFAULT_MONTH
) -> DataFrame:
    """Find workspaces used during the month that are missing from the registry or closed in it."""
    tables = open_tables(spark, source)
    return invoice_checks.unbilled_usage(
        tables["storage_stats"], tables["audit_records"], tables[REGISTRY], month
    )


def usage_month_over_month(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each month's peak storage with the previous month and the posted ledger value."""
    tables = open_tables(spark, source)
    return invoice_checks.compare_monthly_peaks(tables["storage_stats"], tables[LEDGER])


def ledger_wide(
    spark: SparkSession, source: Source, period: Period = DEFAULT_YEAR_TO_DATE
) -> DataFrame:
    """Pivot the ledger to one row per workspace and one column per measure and month."""
    return ledger.pivot_ledger(open_tables(spark, source)[LEDGER], period)


def client_matter_statement(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up posted usage to matter, client and firm totals for each month."""
    tables = open_tables(spark, source)
    return ledger.client_matter_statement(tables[LEDGER], tables[REGISTRY])
