"""The job that exports workspaces as verified packages."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from casewright.operators import custodians, terms
from casewright.plans.audit.jobs import get_user_choice_history
from casewright.primitives.skew import broadcast_if_small
from casewright.sources.filesystem import FileSystem
from casewright.sources.packages import read_manifests, write_packages
from casewright.sources.schemas import WORKSPACE
from casewright.sources.scratch import materialize
from casewright.sources.servers import WORKSPACE_TABLES
from casewright.sources.tables import Tables, WorkspaceTables
from casewright.sources.warehouse import Run, Warehouse

HANDOVER_WORKSPACES = "handover_workspaces"
HANDOVER_PACKAGES = "handover_packages"


def _write_handover(run: Run, tables: Tables, workspaces: DataFrame, root: str) -> None:
    workspace_ids = broadcast_if_small(workspaces)
    filtered_tables = {
        name: tables[name].join(workspace_ids, WORKSPACE, "left_semi")
        for name in WORKSPACE_TABLES
    }
    hits = terms.resolve_term_hits(
        filtered_tables["term_links"],
        filtered_tables["case_artifacts"],
        filtered_tables["case_documents"],
    )
    reports = {
        "search_term_report": terms.list_terms_per_document(hits),
        "custodians_per_document": custodians.custodians_per_document(
            filtered_tables["case_documents"]
        ),
        "audit_choice_history": get_user_choice_history(filtered_tables),
    }
    # Materialize each report because it is read twice: to write it and to verify the output.
    materialized = run.side_by_side(
        *[partial(materialize, df, name) for name, df in reports.items()]
    )
    write_packages(workspaces, filtered_tables | dict(zip(reports, materialized)), root)


def hand_over_workspaces(
    warehouse: Warehouse,
    workspaces: DataFrame | Collection[int],
    destination: str,
    run_id: str | None = None,
) -> DataFrame:
    """Write each workspace's six tables and its term, custodian and audit reports as a package.

    Packages are written to ``<destination>/<run id>/attempt-<n>``. The manifest is added only after
    every row has been read back and verified against its source. A restart reuses the run's
    original workspace selection and writes to a new attempt directory, so no rows are lost or
    duplicated.

    Returns ``HANDOVER_PACKAGES``: each workspace's item counts and the directory to deliver.
    """
    run = warehouse.begin(run_id, workspaces=workspaces, destination=destination)
    spark, tables = warehouse.spark, run.base
    if not isinstance(workspaces, DataFrame):
        tables = WorkspaceTables(tables, workspaces)
        workspaces = spark.createDataFrame(
            [(workspace_id,) for workspace_id in workspaces], f"{WORKSPACE} long"
        )
    workspace_ids = run.save(
        HANDOVER_WORKSPACES, workspaces.select(WORKSPACE).dropna().distinct()
    )
    root = FileSystem(spark, destination).write_once(
        f"{destination}/{run.run_id}",
        partial(_write_handover, run, tables, workspace_ids),
    )
    packages = run.save(HANDOVER_PACKAGES, read_manifests(spark, root))
    run.publish()
    return packages
