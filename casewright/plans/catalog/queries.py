"""Catalog reconciliation and reports over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casewright.operators import catalog
from casewright.operators.artifacts import filter_by_kind
from casewright.plans.catalog import jobs
from casewright.plans.catalog.jobs import CATALOG
from casewright.settings import CatalogRules
from casewright.sources.schemas import WORKSPACE
from casewright.sources.tables import Source, open_tables
from casewright.sources.warehouse import Warehouse


def catalog_reconcile(
    spark: SparkSession, source: Source, rules: CatalogRules = CatalogRules()
) -> DataFrame:
    """Reconcile the catalog with the workspace directory and return the catalog's workspaces."""
    snapshot = jobs.reconcile_catalog(Warehouse.trial(spark, source), rules)
    return filter_by_kind(snapshot[CATALOG], "workspace").select(
        "object_id", WORKSPACE, *catalog.ATTRIBUTE_SOURCES, "status_code_id"
    )


def catalog_client_matter_import(
    spark: SparkSession, source: Source, rules: CatalogRules = CatalogRules()
) -> DataFrame:
    """Insert missing clients and matters into the catalog and return them with their new ids."""
    return jobs.add_clients_and_matters(Warehouse.trial(spark, source), rules)[
        jobs.ADDED_CLIENTS_AND_MATTERS
    ]


def workspace_load_file(
    spark: SparkSession, source: Source, rules: CatalogRules = CatalogRules()
) -> DataFrame:
    """Write the load file for importing uncatalogued workspaces and return its lines."""
    snapshot = jobs.export_workspace_load_file(Warehouse.trial(spark, source), rules)
    return catalog.format_workspace_load_lines(snapshot[jobs.NEW_WORKSPACES])


def new_clients(
    spark: SparkSession, source: Source, rules: CatalogRules = CatalogRules()
) -> DataFrame:
    """List the clients that are in the workspace directory but not in the catalog."""
    tables = open_tables(spark, source)
    return catalog.new_clients(tables["workspace_directory"], tables[CATALOG], rules)


def new_matters(
    spark: SparkSession, source: Source, rules: CatalogRules = CatalogRules()
) -> DataFrame:
    """List the matters missing from the catalog, each with an identifier for import."""
    tables = open_tables(spark, source)
    return catalog.new_matters(tables["workspace_directory"], tables[CATALOG], rules)


def new_workspaces(
    spark: SparkSession, source: Source, rules: CatalogRules = CatalogRules()
) -> DataFrame:
    """List the workspaces missing from the catalog, with their matter and client ids."""
    tables = open_tables(spark, source)
    return catalog.new_workspaces(tables["workspace_directory"], tables[CATALOG], rules)


def catalog_status_drift(
    spark: SparkSession, source: Source, rules: CatalogRules = CatalogRules()
) -> DataFrame:
    """List catalog workspaces whose status differs from the directory, with the expected code."""
    tables = open_tables(spark, source)
    return catalog.find_status_drift(
        tables[CATALOG], tables["workspace_directory"], rules
    )


def catalog_attribute_changes(spark: SparkSession, source: Source) -> DataFrame:
    """Preview the field-level changes that reconciliation would make to the catalog."""
    tables = open_tables(spark, source)
    return catalog.find_attribute_changes(
        tables[CATALOG], tables["workspace_directory"]
    )
