"""Jobs that update the management catalog and import or export its load files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casewright.operators import catalog, catalog_import
from casewright.settings import CatalogRules
from casewright.sources.load_files import read_load_file
from casewright.sources.warehouse import Run, Snapshot, Warehouse

CATALOG = "catalog_objects"
NEW_WORKSPACES = "new_workspaces"
WORKSPACE_LOAD_FILE = "workspace_load_file"
ADDED_CLIENTS_AND_MATTERS = "added_clients_and_matters"
IMPORTED = "imported_workspaces"
QUARANTINED = "quarantined_workspaces"


def write_workspaces(workspaces: DataFrame, path: str) -> None:
    """Write workspace records as part files that form a load file when concatenated by name."""
    catalog.format_workspace_load_lines(workspaces).write.text(path)


def _export_load_file(run: Run, new_workspaces: DataFrame) -> None:
    run.export(WORKSPACE_LOAD_FILE, partial(write_workspaces, new_workspaces))


def reconcile_catalog(
    warehouse: Warehouse,
    rules: CatalogRules = CatalogRules(),
    run_id: str | None = None,
) -> Snapshot:
    """Sync the catalog's workspaces with the workspace directory and report missing objects.

    No objects are inserted into the catalog: the ``new_clients``, ``new_matters`` and
    ``new_workspaces`` tables and the workspace load file are saved for staff to review and import.
    """
    run = warehouse.begin(run_id, rules=rules)
    objects = run.base[CATALOG]
    directory = run.base["workspace_directory"]
    status_drift = catalog.find_status_drift(objects, directory, rules)
    saved_tables = run.save_all(
        {
            "new_clients": catalog.new_clients(directory, objects, rules),
            "new_matters": catalog.new_matters(directory, objects, rules),
            NEW_WORKSPACES: catalog.new_workspaces(directory, objects, rules),
            CATALOG: catalog.upsert_status_links(
                catalog.sync_attributes(objects, directory), status_drift
            ),
        }
    )
    _export_load_file(run, saved_tables[NEW_WORKSPACES])
    return run.publish()


def add_clients_and_matters(
    warehouse: Warehouse,
    rules: CatalogRules = CatalogRules(),
    run_id: str | None = None,
) -> Snapshot:
    """Insert missing clients and matters into the catalog so that workspaces can link to them.

    ``rules`` specifies the client and matter numbers to exclude. The job is idempotent and leaves
    existing objects unchanged. ``ADDED_CLIENTS_AND_MATTERS`` lists the inserted objects with the
    number of distinct names found for each.
    """
    run = warehouse.begin(run_id, rules=rules)
    objects = run.base[CATALOG]
    key_columns = ["kind", "ref_number"]
    missing = catalog.find_missing_numbers(
        run.base["workspace_directory"], objects, rules
    )
    new_objects = catalog_import.assign_new_ids(
        missing.drop("name_count"), objects, key_columns
    )
    # Save existing and new objects in a single write so that a restart cannot duplicate an insert.
    updated_catalog = run.save(
        CATALOG, objects.unionByName(new_objects, allowMissingColumns=True)
    )
    added = updated_catalog.join(missing.drop("object_name"), key_columns)
    run.save(
        ADDED_CLIENTS_AND_MATTERS,
        added.select(*key_columns, "object_id", "object_name", "name_count"),
    )
    return run.publish()


def export_workspace_load_file(
    warehouse: Warehouse,
    rules: CatalogRules = CatalogRules(),
    run_id: str | None = None,
) -> Snapshot:
    """Export uncatalogued workspaces as a load file, in part files to concatenate by name."""
    run = warehouse.begin(run_id, rules=rules)
    new_workspaces = catalog.new_workspaces(
        run.base["workspace_directory"], run.base[CATALOG], rules
    )
    _export_load_file(run, run.save(NEW_WORKSPACES, new_workspaces))
    return run.publish()


def import_workspace_load_file(
    warehouse: Warehouse, path: str, run_id: str | None = None
) -> DataFrame:
    """Upsert a load file's valid records into the catalog and quarantine the rest with a reason.

    The file must use the layout written by :func:`export_workspace_load_file`. Returns every record
    with its outcome. Re-importing the same file inserts no new rows.
    """
    run = warehouse.begin(run_id, path=path)
    objects = run.base[CATALOG]
    lines = read_load_file(warehouse.spark, path, catalog_import.HEADER, header=False)
    records = catalog_import.validate_and_drop_header(lines)
    target_table = F.when(F.col("outcome") == "rejected", QUARANTINED).otherwise(
        IMPORTED
    )
    validation_results = run.save_split(
        catalog_import.validate_import_records(records, objects),
        target_table,
        [IMPORTED, QUARANTINED],
    )
    run.save(CATALOG, catalog_import.upsert_records(objects, validation_results))
    run.publish()
    return validation_results.select(*catalog_import.IMPORT_FIELDS, "outcome")
