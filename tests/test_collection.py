"""Tests for collecting usage from database servers, including retries of unreachable servers."""

from datetime import date

import pytest

from casewright import Period
from casewright.plans.billing.collection import (
    METERED_TABLES,
    SERVER_USAGE,
    collect_server_usage,
)
from casewright.plans.billing.jobs import LEDGER
from tests.helpers import (
    GIB,
    assert_rows_equal,
    at,
    make_records,
    stop_before_saving,
    write_rows,
)

MONTH = Period.months("2024-06")
MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)
USAGE_COLUMNS = "workspace_id billing_month hosted_gb published_gb page_count"
ATTEMPT_COLUMNS = "pass_number db_location reached"


@pytest.fixture
def warehouse(warehouse_with):
    metered_apps = [{"app": "Processing", "installed": True}]
    directory_rows = [
        (1, "a", metered_apps),
        (2, "b", metered_apps),
        (3, "idle", None),
        (4, "a", metered_apps),
    ]
    return warehouse_with(
        workspace_directory=make_records(
            "workspace_id db_location applications", *directory_rows
        ),
        billing_ledger=make_records(
            USAGE_COLUMNS, (1, MAY, 9, 9, 9), (2, JUNE, 9, 9, 9), (3, JUNE, 9, 9, 9)
        ),
    )


def write_server_tables(root, server, *workspace_ids, tables=METERED_TABLES):
    """Write a server's table partitions, with each workspace's published GiB equal to its ID."""
    published_sizes = [
        (workspace_id, workspace_id * GIB, at("06-05"))
        for workspace_id in workspace_ids
    ]
    rows = make_records(
        "workspace_id published_bytes created_on", *published_sizes, kind="data_source"
    )
    for table in tables:
        partition_dir = root / table / f"db_location={server}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        write_rows(
            partition_dir / "rows.parquet",
            table,
            rows if table == "case_artifacts" else [],
        )


def corrupt_server_files(root, server):
    # Deliberately corrupt the files so that any job that reads this server fails.
    for file in root.glob(f"*/db_location={server}/rows.parquet"):
        file.write_text("not Parquet")


def test_later_pass_retries_only_unreachable_server(warehouse, tmp_path):
    write_server_tables(tmp_path, "a", 1, 4)
    write_server_tables(tmp_path, "b", 2, tables=["case_artifacts"])
    write_server_tables(tmp_path, "idle", 3)
    corrupt_server_files(tmp_path, "idle")
    attempts_df = collect_server_usage(warehouse, MONTH, str(tmp_path))
    assert_rows_equal(attempts_df, ATTEMPT_COLUMNS, [(1, "a", True), (1, "b", False)])
    other_ledger_rows = [
        (1, MAY, 9, 9, 9),
        (1, JUNE, None, 1, None),
        (3, JUNE, 9, 9, 9),
    ]
    assert_rows_equal(
        warehouse.current()[LEDGER],
        USAGE_COLUMNS,
        [*other_ledger_rows, (2, JUNE, 9, 9, 9)],
    )

    write_server_tables(tmp_path, "b", 2)
    corrupt_server_files(tmp_path, "a")
    with stop_before_saving(LEDGER):
        collect_server_usage(warehouse, MONTH, str(tmp_path), run_id="catch-up")
    attempts_df = collect_server_usage(
        warehouse, MONTH, str(tmp_path), run_id="catch-up"
    )
    assert_rows_equal(attempts_df, ATTEMPT_COLUMNS, [(2, "b", True)])
    assert collect_server_usage(warehouse, MONTH, str(tmp_path)).isEmpty()
    assert_rows_equal(
        warehouse.current()[LEDGER],
        USAGE_COLUMNS,
        [*other_ledger_rows, (2, JUNE, 9, 2, None)],
    )
    usage_df = warehouse.current()[SERVER_USAGE]
    assert_rows_equal(
        usage_df,
        "workspace_id pass_number published_gb",
        [(1, 1, 1), (2, 2, 2), (4, 1, 4)],
    )


def test_ledger_is_unchanged_when_all_servers_are_unreachable(warehouse, tmp_path):
    attempts_df = collect_server_usage(warehouse, MONTH, str(tmp_path / "unmounted"))
    assert_rows_equal(attempts_df, ATTEMPT_COLUMNS, [(1, "a", False), (1, "b", False)])
    assert_rows_equal(warehouse.current()[LEDGER], "published_gb", [(9,)] * 3)
