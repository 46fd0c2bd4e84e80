"""Collect monthly usage from the database servers, retrying unreachable ones in later passes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewright.operators import ledger
from casewright.plans.billing.jobs import LEDGER, Meters
from casewright.settings import BillingRules, Period
from casewright.sources.schemas import LEDGER_KEY, WORKSPACE
from casewright.sources.scratch import materialize
from casewright.sources.servers import (
    SERVER,
    ServerTables,
    find_missing_folders,
    get_workspace_servers,
)
from casewright.sources.tables import Tables
from casewright.sources.warehouse import Run, Warehouse

SERVER_VISITS = "server_visits"
SERVER_USAGE = "server_usage"

METERED_TABLES = ("case_artifacts", "case_documents", "audit_records")
SERVER_MEASURES = ("published_gb", "translation_units", "page_count")


def _check_pending_servers(
    run: Run, eligible: DataFrame, month: Period, root: str
) -> DataFrame:
    """Record the reachability of each server not yet collected this month in ``SERVER_VISITS``."""
    partition, last_pass = str(month.month), 0
    servers = eligible.groupBy(SERVER).agg(F.count("*").alias("workspace_count"))
    if SERVER_VISITS in run.base:
        previous_visits = run.base.partitions(SERVER_VISITS, [partition])
        last_pass = previous_visits.agg(F.max("pass_number")).first()[0] or 0
        servers = servers.join(previous_visits.filter("reached"), SERVER, "left_anti")
    unreachable = [
        server
        for name in METERED_TABLES
        for server in find_missing_folders(root, name, servers)
    ]
    visits = servers.select(
        F.lit(month.month).alias("billing_month"),
        F.lit(last_pass + 1).cast("long").alias("pass_number"),
        *servers.columns,
        (~F.col(SERVER).isin(unreachable)).alias("reached"),
    )
    return run.append(SERVER_VISITS, visits, partition)


def _open_metered_tables(directory: DataFrame, root: str) -> Tables:
    """Open the metering input tables, reading only from the servers hosting these workspaces."""
    workspaces = materialize(
        directory.select(WORKSPACE, SERVER, "applications"), "reached"
    )
    central_tables = {"workspace_directory": workspaces}
    return central_tables | {
        name: ServerTables(central_tables, root)[name] for name in METERED_TABLES
    }


def collect_server_usage(
    warehouse: Warehouse,
    month: Period,
    root: str,
    rules: BillingRules = BillingRules(),
    run_id: str | None = None,
) -> DataFrame:
    """Meter and post the month's processing, translation and imaging usage for pending servers.

    Server tables are read from ``root`` using the ``ServerTables`` layout. A server with a missing
    table is treated as unreachable: its workspaces keep their ledger values until a later call
    collects it. Servers that were already collected, or that host no metered workspace, are
    skipped. Usage is appended to ``SERVER_USAGE`` and posted for workspaces already in the ledger.

    Returns this pass's rows of ``SERVER_VISITS``; the month is complete when all are ``reached``.
    """
    run = warehouse.begin(run_id, month=month, root=root, rules=rules)
    directory = run.base["workspace_directory"]
    current_ledger = run.base[LEDGER]
    apps = [rules.processing_app, rules.translation_app]
    eligible = get_workspace_servers(directory, apps).distinct()
    visits = _check_pending_servers(run, eligible, month, root)
    reachable = eligible.join(visits.filter("reached"), SERVER)
    usage = reachable.select(*LEDGER_KEY, SERVER, "pass_number")
    meters = Meters(
        _open_metered_tables(directory.join(reachable, WORKSPACE, "left_semi"), root),
        month,
        rules,
    )
    for measure in SERVER_MEASURES:
        usage = usage.join(meters.reading(measure), LEDGER_KEY, "left")
    readings = run.append(SERVER_USAGE, usage, str(month.month)).drop(
        SERVER, "pass_number"
    )
    billed_workspaces = readings.join(current_ledger, WORKSPACE, "left_semi")
    run.save(
        LEDGER,
        ledger.post_to_ledger(current_ledger, billed_workspaces, month, [readings]),
    )
    run.publish()
    return visits
