"""Jobs that update the billing registry and ledger.

Each job publishes all of its tables atomically. Rerunning an interrupted job with the same
``run_id`` resumes it. Jobs are idempotent: rerunning a completed job with a new id changes nothing.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewright.functions.times import timestamp_literal
from casewright.operators import access, ledger, metering, registry
from casewright.operators.directory import app_workspaces
from casewright.settings import BillingRules, Period
from casewright.sources.schemas import LEDGER_KEY, WORKSPACE
from casewright.sources.tables import Tables
from casewright.sources.warehouse import Snapshot, Warehouse

REGISTRY = "billing_registry"
LEDGER = "billing_ledger"
LINKED_SPLIT = "linked_split"
CLOSED_WORKSPACES = "closed_workspaces"

METERED_MEASURES = ("hosted_gb", "published_gb", "translation_units", "page_count")


@dataclass(frozen=True)
class Meters:
    """Compute a period's usage measures from the source tables.

    If ``loaded_before`` is set, only storage samples and audit rows loaded before then are used.
    """

    tables: Tables
    period: Period
    rules: BillingRules = BillingRules()
    loaded_before: datetime | None = None

    def _arrived(self, table_name: str) -> DataFrame:
        df = self.tables[table_name]
        if self.loaded_before is None:
            return df
        return df.filter(F.col("loaded_at") < timestamp_literal(self.loaded_before))

    def _having(self, app: str) -> DataFrame:
        return app_workspaces(self.tables["workspace_directory"], [app])

    def hosted_size(self) -> DataFrame:
        """Return peak storage and the portion billed as hosted."""
        samples = self._arrived("storage_stats")
        return metering.hosted_size(samples, self.tables[LEDGER], self.period)

    def published_size(self) -> DataFrame:
        """Return the size of the data published through processing."""
        eligible = self._having(self.rules.processing_app)
        return metering.published_size(
            self.tables["case_artifacts"], eligible, self.period
        )

    def translation_items(self) -> DataFrame:
        """Return translation units per translated document."""
        eligible = self._having(self.rules.translation_app).select(WORKSPACE)
        items = metering.translation_units(self.tables["case_artifacts"])
        return self.period.restrict(items, "created_on").join(
            eligible, WORKSPACE, "left_semi"
        )

    def translation_daily(self) -> DataFrame:
        """Return translation units per day."""
        eligible = self._having(self.rules.translation_app)
        return metering.translation_daily(
            self.tables["case_artifacts"], eligible, self.period
        )

    def imaged_pages(self) -> DataFrame:
        """Return page counts for processed documents that were imaged."""
        return metering.imaged_pages(
            self._arrived("audit_records"),
            self.tables["case_documents"],
            self._having(self.rules.processing_app),
            self.period,
            self.rules.imaging_action,
        )

    def reading(self, measure: str) -> DataFrame:
        """Return one of ``METERED_MEASURES`` by workspace and month."""
        meters = {
            "hosted_gb": self.hosted_size,
            "published_gb": self.published_size,
            "translation_units": lambda: metering.sum_monthly_translation_units(
                self.translation_daily()
            ),
            "page_count": self.imaged_pages,
        }
        if measure not in meters:
            raise ValueError(
                f"{measure!r} is not metered; choose from {', '.join(meters)}"
            )
        return meters[measure]().select(*LEDGER_KEY, measure)


def run_monthly_billing(
    warehouse: Warehouse,
    month: Period,
    rules: BillingRules = BillingRules(),
    run_id: str | None = None,
) -> Snapshot:
    """Run month-end billing: sync the registry, meter all usage and post it to the ledger.

    Also saves the intermediate tables ``hosted_size``, ``published_size``, ``user_roster``,
    ``translation_daily``, ``imaged_pages`` and ``linked_split``.
    """
    run = warehouse.begin(run_id, month=month, rules=rules)
    tables = run.base
    meters = Meters(tables, month, rules)
    directory = tables["workspace_directory"]
    current_ledger = tables[LEDGER]
    billing_month = F.lit(month.month)

    def sync_and_count_users() -> tuple[DataFrame, DataFrame]:
        synced = run.save(
            REGISTRY, registry.sync_registry(tables[REGISTRY], directory, rules)
        )
        grants = access.billable_grants(
            synced, directory, tables["platform_users"], rules
        )
        roster = access.user_roster(access.billable_users(grants))
        return synced, run.save(
            "user_roster", roster.withColumn("billing_month", billing_month)
        )

    (synced, roster), hosted, published, translated, imaged = run.side_by_side(
        sync_and_count_users,
        lambda: run.save("hosted_size", meters.hosted_size()),
        lambda: run.save("published_size", meters.published_size()),
        lambda: run.save("translation_daily", meters.translation_daily()),
        lambda: run.save("imaged_pages", meters.imaged_pages()),
    )
    readings = [
        hosted.select(*LEDGER_KEY, "hosted_gb"),
        published.select(*LEDGER_KEY, "published_gb"),
        roster,
        metering.sum_monthly_translation_units(translated),
        imaged.select(*LEDGER_KEY, "page_count"),
    ]
    billed_workspaces = synced.select(WORKSPACE).union(current_ledger.select(WORKSPACE))
    run.save_all(
        {
            LEDGER: ledger.post_to_ledger(
                current_ledger, billed_workspaces, month, readings
            ),
            LINKED_SPLIT: metering.split_linked_size(hosted, billed_workspaces),
        }
    )
    return run.publish()


def build_monthly_statement(snapshot: Snapshot, month: Period) -> DataFrame:
    """Return the usage posted by :func:`run_monthly_billing` and storage split per workspace."""
    workspace_info = snapshot[REGISTRY].select(
        WORKSPACE, "workspace_name", "matter_number", "status"
    )
    return (
        ledger.filter_ledger_by_period(snapshot[LEDGER], month)
        .join(snapshot[LINKED_SPLIT], LEDGER_KEY, "left")
        .join(workspace_info, WORKSPACE, "left")
        .select(
            *workspace_info.columns,
            *ledger.MEASURES,
            "review_gb",
            "repository_gb",
            "deleted_on",
        )
    )


def post_usage(
    warehouse: Warehouse,
    period: Period,
    measures: Sequence[str] = METERED_MEASURES,
    workspaces_of: str = REGISTRY,
    rules: BillingRules = BillingRules(),
    loaded_before: datetime | None = None,
    run_id: str | None = None,
) -> Snapshot:
    """Recompute measures for one or more months, to backfill or to include late-arriving data.

    Each table is scanned once regardless of the number of months. The measures are overwritten
    for the workspaces in the ``workspaces_of`` table; the rest of the ledger is unchanged.
    """
    run = warehouse.begin(
        run_id,
        period=period,
        measures=measures,
        workspaces_of=workspaces_of,
        rules=rules,
        loaded_before=loaded_before,
    )
    meters = Meters(run.base, period, rules, loaded_before)
    readings = [meters.reading(measure) for measure in measures]
    workspaces = run.base[workspaces_of]
    run.save(
        LEDGER, ledger.post_to_ledger(run.base[LEDGER], workspaces, period, readings)
    )
    return run.publish()


def refresh_linked_split(
    warehouse: Warehouse, month: Period, run_id: str | None = None
) -> Snapshot:
    """Recompute and overwrite the repository storage split without updating the ledger."""
    run = warehouse.begin(run_id, month=month)
    hosted = Meters(run.base, month).hosted_size()
    run.save(LINKED_SPLIT, metering.split_linked_size(hosted, run.base[LEDGER]))
    return run.publish()


def sync_registry(
    warehouse: Warehouse,
    rules: BillingRules = BillingRules(),
    run_id: str | None = None,
) -> Snapshot:
    """Merge the workspace directory into the registry without running billing."""
    run = warehouse.begin(run_id, rules=rules)
    directory = run.base["workspace_directory"]
    run.save(REGISTRY, registry.sync_registry(run.base[REGISTRY], directory, rules))
    return run.publish()


def open_month(
    warehouse: Warehouse, month: Period, run_id: str | None = None
) -> Snapshot:
    """Seed the month's ledger rows for all registered workspaces, including deleted ones."""
    run = warehouse.begin(run_id, month=month)
    run.save(LEDGER, ledger.seed_ledger(run.base[LEDGER], run.base[REGISTRY], month))
    return run.publish()


def get_close_requests(tables: Tables, request_type: str) -> DataFrame:
    """Return the ids of workspaces with the given close request (``delete`` or ``archive``)."""
    return (
        tables[REGISTRY]
        .filter(F.col("close_request") == request_type)
        .select(WORKSPACE)
    )


def close_workspaces(
    warehouse: Warehouse,
    workspaces: DataFrame | Collection[int],
    month: Period,
    archive: bool = False,
    run_id: str | None = None,
) -> DataFrame:
    """Delete or archive workspaces as of month end, updating the registry and ledger atomically.

    Unregistered ids are ignored. The remaining ids are first saved to ``CLOSED_WORKSPACES``, so a
    restarted run closes exactly the same workspaces. Returns the closure report.
    """
    run = warehouse.begin(run_id, workspaces=workspaces, month=month, archive=archive)
    current_registry = run.base[REGISTRY]
    current_ledger = run.base[LEDGER]
    if isinstance(workspaces, DataFrame):
        to_close = current_registry.join(
            workspaces.select(WORKSPACE), WORKSPACE, "left_semi"
        )
    else:
        to_close = current_registry.filter(F.col(WORKSPACE).isin(list(workspaces)))
    to_close = run.save(CLOSED_WORKSPACES, to_close.select(WORKSPACE))
    saved = run.save_all(
        {
            REGISTRY: registry.close_in_registry(
                current_registry, to_close, month.last.date(), archive
            ),
            LEDGER: ledger.close_in_ledger(current_ledger, to_close, month, archive),
        }
    )
    run.publish()
    return ledger.build_closure_report(saved[REGISTRY], saved[LEDGER], to_close, month)
