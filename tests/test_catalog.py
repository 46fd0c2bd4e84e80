"""Tests for catalog reconciliation and load file import and export."""

from pathlib import Path

import pytest

from casewright import CatalogRules
from casewright.operators.catalog_import import HEADER
from casewright.plans.catalog import jobs, queries
from casewright.plans.catalog.jobs import CATALOG
from tests.helpers import (
    assert_rows_equal,
    assert_dataframes_equal,
    at,
    collect_rows,
    make_records,
    stop_before_saving,
)


def read_exported_text(snapshot):
    part_files = sorted(
        Path(snapshot.export_path(jobs.WORKSPACE_LOAD_FILE)).glob("part-*")
    )
    return b"".join(part_file.read_bytes() for part_file in part_files).decode()


def test_attribute_reconciliation_rules(spark, tables_with):
    # Each case is (catalog value, directory value, expected name, expected team).
    cases = [
        ("a", "b", "b", "b"),
        ("a", "A ", "a", "a"),
        ("a", None, "a", "a"),
        ("a", "", "", ""),
        (None, "b", None, "b"),
        (None, "  ", None, None),
    ]
    tables = tables_with(
        catalog_objects=make_records(
            "object_id workspace_id object_name team",
            *[(key, key, case[0], case[0]) for key, case in enumerate(cases)],
            kind="workspace",
        ),
        workspace_directory=make_records(
            "workspace_id workspace_name keywords",
            *[(key, case[1], case[1]) for key, case in enumerate(cases)],
        ),
    )
    expected = [(key, *case[2:]) for key, case in enumerate(cases)]
    assert_rows_equal(
        queries.catalog_reconcile(spark, tables), "object_id object_name team", expected
    )


def test_status_reconciliation_rules(spark, tables_with):
    matter_cold_id = 100
    active_id = 101
    cold_id = 102
    deleted_id = 103
    status_codes = make_records(
        "object_id object_name object_type",
        (matter_cold_id, "Cold", "Matters"),
        (active_id, "Active", "Workspaces"),
        (cold_id, "Cold", "Workspaces"),
        (deleted_id, "Deleted", "Workspaces"),
        (104, "cold", "Workspaces"),
        kind="code",
        code_type="CaseStatus",
    )
    # Each case is (catalog code ID, directory status, drift expected, expected code ID).
    cases = [
        (active_id, "ACTIVE", False, active_id),
        (active_id, "Cold", True, cold_id),
        (matter_cold_id, "Cold", False, matter_cold_id),
        (active_id, None, True, deleted_id),
        (deleted_id, None, False, deleted_id),
        (None, "Active", True, active_id),
        (0, None, True, deleted_id),
        (active_id, "Unheard of", True, active_id),
        (0, "Unheard of", True, 0),
    ]
    workspaces = [(key, key, case[0]) for key, case in enumerate(cases, 1)]
    statuses = [(key, case[1]) for key, case in enumerate(cases, 1) if case[1]]
    tables = tables_with(
        catalog_objects=status_codes
        + make_records(
            "object_id workspace_id status_code_id", *workspaces, kind="workspace"
        ),
        workspace_directory=make_records("workspace_id status", *statuses),
    )
    expected_drift = [(key,) for key, case in enumerate(cases, 1) if case[2]]
    assert_rows_equal(
        queries.catalog_status_drift(spark, tables), "object_id", expected_drift
    )
    expected_codes = [(key, case[3]) for key, case in enumerate(cases, 1)]
    assert_rows_equal(
        queries.catalog_reconcile(spark, tables),
        "object_id status_code_id",
        expected_codes,
    )


def test_new_clients_are_found_when_catalog_has_null_key(spark, tables_with):
    tables = tables_with(
        catalog_objects=make_records(
            "object_id ref_number", (1, "c1 "), (2, None), kind="client"
        ),
        workspace_directory=make_records(
            "workspace_id client_number",
            (1, "C1"),
            (2, "c2"),
            (3, "C2"),
            (4, None),
            (5, "C3"),
        ),
    )
    rules = CatalogRules(excluded_clients=("c3",))
    assert_rows_equal(
        queries.new_clients(spark, tables, rules), "client_number", [("C2",)]
    )


def test_reconciliation_is_resumable_and_idempotent(spark, sample_warehouse):
    with stop_before_saving(CATALOG):
        jobs.reconcile_catalog(sample_warehouse, run_id="sync")
    first_snapshot = jobs.reconcile_catalog(sample_warehouse, run_id="sync")
    assert {"new_clients", "new_matters", "new_workspaces"} < set(first_snapshot.tables)
    assert first_snapshot[CATALOG].count() == sample_warehouse.source[CATALOG].count()
    assert queries.catalog_attribute_changes(spark, first_snapshot).isEmpty()
    assert_dataframes_equal(
        jobs.reconcile_catalog(sample_warehouse)[CATALOG], first_snapshot[CATALOG]
    )


def test_load_file_is_sorted_with_header_first(spark, warehouse_with, like_a_cluster):
    directory_records = make_records(
        "workspace_id",
        *zip(range(1, 40)),
        matter_number="M",
        status="Active",
        notes="a^b|\nc ",
        created_on=at("03-10 02:30:00.900"),
    )
    warehouse = warehouse_with(workspace_directory=directory_records)
    lines = [
        line
        for (line,) in collect_rows(
            queries.workspace_load_file(spark, warehouse.source)
        )
    ]
    assert lines == sorted(lines)
    assert lines[0].startswith("^1^|^workspace_id^|^created_by^|")
    assert (
        lines[-1]
        == "^2^|^9^|^^|^2024-03-10 02:30:00^|^^|^M^|^^|^^|^^|^^|^a^^b|\nc ^|^Active^"
    )
    assert read_exported_text(jobs.export_workspace_load_file(warehouse)) == "\n".join(
        [*lines, ""]
    )


def test_import_upserts_valid_records_and_quarantines_invalid_records(
    warehouse_with, tmp_path
):
    def format_line(
        workspace_id, name, created_on, matter_id="", team="", analyst="", *extra_fields
    ):
        fields = [
            2,
            workspace_id,
            "",
            created_on,
            name,
            "M",
            matter_id,
            "",
            "",
            team,
            analyst,
            "",
        ]
        return "|".join(f"^{field}^" for field in [*fields, *extra_fields])

    # The last three records are deliberately invalid.
    lines = [
        "|".join(f"^{name}^" for name in HEADER),
        format_line(1, "Renamed", "2024-01-02 03:04:05", "", "", "two\nlines"),
        format_line(2, "Other matter", "2024-01-03 00:00:00", 10, "T", "A"),
        format_line(2, "New", "2024-01-02 00:00:00", 9, "T", "A"),
        format_line(3, "", "yesterday"),
        format_line("x", "Bad id", "2024-01-02 00:00:00"),
        format_line(5, "Long", "2024-01-02 00:00:00", "", "", "", "extra"),
    ]
    path = tmp_path / "workspaces.dat"
    path.write_text("\n".join(lines))
    warehouse = warehouse_with(
        catalog_objects=make_records(
            "object_id kind workspace_id object_name team",
            (10, "workspace", 1, "Old", "Old team"),
            (20, "client", None, "Client", None),
        )
    )
    outcomes_df = jobs.import_workspace_load_file(warehouse, str(path))
    expected_accepted = [(1, "updated"), (2, "inserted"), (2, "duplicate")]
    expected_rejected = [(3, "rejected"), (None, "rejected"), (5, "rejected")]
    assert_rows_equal(
        outcomes_df, "workspace_id outcome", expected_accepted + expected_rejected
    )

    first_snapshot = warehouse.current()
    expected_objects = [(10, "Renamed", None, "two\nlines"), (20, "Client", None, None)]
    expected_objects += [(21, "New", "T", "A")]
    assert_rows_equal(
        first_snapshot[CATALOG], "object_id object_name team analyst", expected_objects
    )
    expected_reasons = [
        ("3", "invalid created_on; no workspace_name"),
        ("x", "invalid workspace_id"),
        ("5", "wrong number of fields"),
    ]
    assert_rows_equal(
        first_snapshot[jobs.QUARANTINED],
        "as_delivered.workspace_id reason",
        expected_reasons,
    )

    jobs.import_workspace_load_file(warehouse, str(path))
    assert_dataframes_equal(warehouse.current()[CATALOG], first_snapshot[CATALOG])


def test_multipart_load_file_round_trips(warehouse_with, like_a_cluster):
    common_values = {
        "workspace_name": "a^|\nb",
        "created_on": at("03-10"),
        "matter_number": "M",
    }
    directory_records = make_records(
        "workspace_id", *zip(range(1, 40)), status="Active", **common_values
    )
    warehouse = warehouse_with(workspace_directory=directory_records)
    path = jobs.export_workspace_load_file(warehouse).export_path(
        jobs.WORKSPACE_LOAD_FILE
    )
    assert len(list(Path(path).glob("part-*"))) > 1
    outcomes_df = jobs.import_workspace_load_file(warehouse, path)
    assert_rows_equal(
        outcomes_df, "workspace_name outcome", [("a^|\nb", "inserted")] * 39
    )
    assert jobs.export_workspace_load_file(warehouse)[jobs.NEW_WORKSPACES].isEmpty()


@pytest.mark.parametrize("header", [HEADER[1:], (*HEADER[:-2], "status", "analyst")])
def test_import_rejects_invalid_header(warehouse_with, tmp_path, header):
    path = tmp_path / "workspaces.dat"
    path.write_text("|".join(f"^{name}^" for name in header))
    with pytest.raises(ValueError, match="header must be"):
        jobs.import_workspace_load_file(warehouse_with(), str(path))


def test_missing_clients_and_matters_are_inserted_once(warehouse_with):
    warehouse = warehouse_with(
        workspace_directory=make_records(
            "workspace_id client_number client_name matter_number matter_name",
            (1, "c1 ", None, "M1", "Known"),
            (2, "C1", "Acme", "internal", "House"),
            (3, "C1", "ACME ", "C1", "Namesake"),
            (4, "C1", "Apex", None, "No number"),
            (5, "Template", "House", "m1", "Known"),
        ),
        catalog_objects=make_records(
            "object_id kind ref_number", (-7, "matter", "M1 "), (-8, "client", None)
        ),
    )
    with stop_before_saving(jobs.ADDED_CLIENTS_AND_MATTERS):
        jobs.add_clients_and_matters(warehouse, run_id="add")
    first_snapshot = jobs.add_clients_and_matters(warehouse, run_id="add")
    expected_inserts = [
        ("client", "c1 ", 1, None, 2),
        ("matter", "C1", 2, "Namesake", 1),
    ]
    assert_rows_equal(
        first_snapshot[jobs.ADDED_CLIENTS_AND_MATTERS], "*", expected_inserts
    )
    assert_rows_equal(first_snapshot[CATALOG], "object_id", [(-8,), (-7,), (1,), (2,)])
    second_snapshot = jobs.add_clients_and_matters(warehouse)
    assert second_snapshot[jobs.ADDED_CLIENTS_AND_MATTERS].isEmpty()
    assert_dataframes_equal(second_snapshot[CATALOG], first_snapshot[CATALOG])
