"""Tests for billing rules and ledger posting jobs, using hand-calculated expected values."""

from datetime import date
from decimal import Decimal

import pytest

from casewright import BillingRules, Period, ServerTables, Warehouse
from casewright.operators import invoice_checks, registry
from casewright.plans.billing import jobs, queries
from casewright.plans.billing.jobs import LEDGER, REGISTRY
from casewright.plans.documents.jobs import fill_document_dates
from casewright.sources.servers import write_by_server
from tests.helpers import (
    GIB,
    append_rows,
    assert_rows_equal,
    assert_dataframes_equal,
    at,
    make_records,
    stop_before_saving,
)

JUNE = Period.months("2024-06")
MAY_1 = date(2024, 5, 1)
JUNE_1 = date(2024, 6, 1)
JUNE_30 = date(2024, 6, 30)
BOTH_APPS = [
    {"app": app, "installed": True}
    for app in ("PROCESSING ", "Processing", "translate")
]


def make_workspace_records(*workspace_ids, **overrides):
    defaults = {"matter_number": "M1", "status": "Active", "applications": BOTH_APPS}
    return make_records("workspace_id", *zip(workspace_ids), **defaults | overrides)


def test_registry_sync(spark, tables_with):
    columns = "workspace_id workspace_name client_name matter_number status"
    tables = tables_with(
        billing_registry=make_records(
            columns,
            (1, "Old", "Old client", "M1", "Deleted"),
            (2, "same", "Old client", "M1", None),
            (3, None, "Old client", None, "Active"),
            (4, "Vanished", "C", "M1", "Active"),
            (5, "Vanished", "C", "M1", None),
            (6, "Vanished", "C", "M1", "DELETED "),
        ),
        workspace_directory=make_records(
            columns,
            (1, "New", "Renamed", "m1 ", "Active"),
            (2, "SAME ", None, "M2", "Active"),
            (3, "Named", "Renamed", "M2", None),
            (7, "Added", "C", "M1", "Active"),
            (8, "House", "C", "template ", "Active"),
            (9, "No status", "C", "M1", None),
        ),
    )
    expected = [
        (1, "New", "Old client", "M1", "Active"),
        (2, "same", None, "M2", None),
        (3, None, "Old client", None, "Active"),
        (4, "Vanished", "C", "M1", "Deleted"),
        (5, "Vanished", "C", "M1", None),
        (6, "Vanished", "C", "M1", "DELETED "),
        (7, "Added", "C", "M1", "Active"),
    ]
    assert_rows_equal(queries.registry_sync(spark, tables), columns, expected)

    directory_df = tables["workspace_directory"]
    renamed_df = registry.refresh_registry(
        tables[REGISTRY], directory_df, [registry.sync_name]
    )
    assert_rows_equal(
        renamed_df.filter("workspace_id = 1"),
        "workspace_name status",
        [("New", "Deleted")],
    )


def test_user_roster_deduplicates_by_email_and_name(spark, tables_with):
    # All names and email addresses are synthetic.
    team_group = {"group_id": 1, "group_name": "Team"}
    other_group = {"group_id": 2, "group_name": "Other team"}
    admin_group = {"group_id": 3, "group_name": "system administrators "}
    tables = tables_with(
        billing_registry=make_workspace_records(1),
        workspace_directory=make_workspace_records(1, 2, group_ids=[1, 2, 3, 1]),
        platform_users=make_records(
            "user_id first_name last_name email enabled memberships",
            (1, "Ann", "Lee", "ann@firm.example", True, [team_group, other_group]),
            (2, "ann", "lee", "ANN@firm.example ", True, [team_group]),
            (3, "Ann", "Lee", "lee@firm.example", True, [team_group]),
            (4, None, "Roy & Co", "roy@firm.example", True, [admin_group, team_group]),
            (5, "Only", "Staff", "staff@firm.example", True, [admin_group]),
            (6, "No", "Email", None, True, [team_group]),
            (7, "A", "Vendor", "a@Vendor.example", True, [team_group]),
            (8, "Not", "Enabled", "not@firm.example", None, [team_group]),
        ),
    )
    assert_rows_equal(
        queries.user_roster(spark, tables),
        "*",
        [(1, 3, "Lee, Ann; Lee, Ann; Roy & Co, ")],
    )
    no_exclusion_rules = BillingRules(excluded_groups=(), excluded_email_parts=())
    assert_rows_equal(
        queries.user_roster(spark, tables, no_exclusion_rules), "user_count", [(5,)]
    )


def test_monthly_billing_run(spark, tables_with):
    tables = tables_with(
        workspace_directory=make_workspace_records(1, 2)
        + make_workspace_records(3, applications=None),
        billing_ledger=make_records(
            "workspace_id billing_month archive_gb",
            (2, JUNE_1, Decimal(7)),
            (3, JUNE_1, None),
            (4, MAY_1, Decimal(7)),
            hosted_gb=Decimal(99),
            page_count=99,
        ),
        storage_stats=make_records(
            "workspace_id ts date_key billable_bytes is_repository linked_bytes",
            (1, at("06-01"), 1, GIB, True, 4 * GIB),
            (1, at("06-30 23:59:59.999999"), 2, 3 * GIB, False, 9 * GIB),
            (1, at("07-01"), 3, 9 * GIB, True, 9 * GIB),
            (2, at("06-10"), 1, GIB, True, GIB),
            (4, at("06-10"), 1, GIB, None, None),
            (5, at("06-10"), 1, GIB, True, GIB),
        ),
        case_artifacts=make_records(
            "workspace_id artifact_id kind published_bytes translated_text",
            (1, 1, "data_source", 5_368_709, None),
            (1, 2, "data_source", 5_368_709, None),
            (1, 3, "translation", None, "x" * 25_125),
            (1, 4, "translation", None, None),
            (3, 1, "data_source", GIB, None),
            created_on=at("06-15"),
        ),
        case_documents=make_records(
            "artifact_id image_count processing_file_id",
            (1, 10, 1),
            (2, 5, 2),
            (3, 7, None),
        ),
        audit_records=make_records(
            "workspace_id artifact_id ts",
            (1, 1, at("06-02")),
            (1, 1, at("06-03")),
            (1, 2, at("05-31")),
            (1, 3, at("06-02")),
            (2, 2, at("06-02")),
            action_code=13,
        ),
    )
    columns = (
        "workspace_id hosted_gb archive_gb published_gb translation_units page_count"
    )
    result_df = queries.monthly_billing_run(spark, tables)
    expected = [
        (1, 3, None, Decimal("0.01"), 2, 10, 4, -1),
        (2, None, 7, None, None, None, 1, None),
        (3, None, None, None, None, None, None, None),
        (4, 1, None, None, None, None, None, None),
    ]
    assert_rows_equal(result_df, f"{columns} review_gb repository_gb", expected)


def test_cycle_spanning_two_months_is_billed_to_start_month(warehouse_with):
    size_samples = [(at("05-25"), 9 * GIB), (at("05-26"), GIB), (at("06-25"), 2 * GIB)]
    warehouse = warehouse_with(
        workspace_directory=make_workspace_records(1),
        storage_stats=make_records(
            "ts billable_bytes", *size_samples, (at("06-25 00:00:01"), 9 * GIB)
        ),
    )
    snapshot = jobs.run_monthly_billing(warehouse, Period(at("05-26"), at("06-25")))
    assert_rows_equal(snapshot[LEDGER], "billing_month hosted_gb", [(MAY_1, 2)])


def test_monthly_billing_is_resumable_and_idempotent(spark, sample_warehouse, tmp_path):
    source = sample_warehouse.source
    with stop_before_saving(LEDGER):
        jobs.run_monthly_billing(sample_warehouse, JUNE, run_id="june")
    assert sample_warehouse.current().version == 0

    resumed_snapshot = jobs.run_monthly_billing(sample_warehouse, JUNE, run_id="june")
    rerun_snapshot = jobs.run_monthly_billing(sample_warehouse, JUNE)
    baseline_snapshot = jobs.run_monthly_billing(
        Warehouse(spark, tmp_path / "other", source), JUNE
    )
    for table in baseline_snapshot.tables:
        assert_dataframes_equal(resumed_snapshot[table], baseline_snapshot[table])
        assert_dataframes_equal(rerun_snapshot[table], baseline_snapshot[table])
    other_months_filter = "billing_month <> '2024-06-01'"
    assert_dataframes_equal(
        rerun_snapshot[LEDGER].filter(other_months_filter),
        source[LEDGER].filter(other_months_filter),
    )


def test_late_arriving_rows_update_only_the_posted_measure(warehouse_with):
    warehouse = warehouse_with(
        billing_registry=make_workspace_records(1),
        billing_ledger=make_records(
            "billing_month page_count", (JUNE_1, 5), user_list="kept"
        ),
        storage_stats=make_records(
            "ts loaded_at billable_bytes",
            (at("05-09"), at("05-09"), 3 * GIB),
            (at("06-09"), at("06-09"), GIB),
            (at("06-29"), at("07-02"), 2 * GIB),
        ),
    )
    columns = "billing_month hosted_gb page_count user_list"
    first_snapshot = jobs.post_usage(
        warehouse, JUNE, ["hosted_gb"], loaded_before=at("07-02")
    )
    assert_rows_equal(first_snapshot[LEDGER], columns, [(JUNE_1, 1, 5, "kept")])
    final_snapshot = jobs.post_usage(
        warehouse, Period.months("2024-05", "2024-06"), ["hosted_gb"]
    )
    assert_rows_equal(
        final_snapshot[LEDGER],
        columns,
        [(MAY_1, 3, None, None), (JUNE_1, 2, 5, "kept")],
    )
    with pytest.raises(ValueError, match="not metered"):
        jobs.post_usage(warehouse, JUNE, ["archive_gb"])


@pytest.fixture
def closable(warehouse_with):
    return warehouse_with(
        billing_registry=make_records(
            "workspace_id status deleted_on",
            (1, "Active", MAY_1),
            (2, None, None),
            (3, "Active", None),
            (4, "Active", None),
        ),
        billing_ledger=make_records(
            "workspace_id billing_month archive_gb",
            (1, MAY_1, None),
            (1, JUNE_1, None),
            (2, JUNE_1, Decimal(7)),
            hosted_gb=Decimal(5),
        ),
    )


def test_close_workspaces_with_archive(closable):
    report_df = jobs.close_workspaces(closable, [1, 2, 3, 99], JUNE, archive=True)
    expected = [
        (1, "Deleted", 5, JUNE_30, JUNE_30, True),
        (2, None, 7, JUNE_30, JUNE_30, True),
        (3, "Deleted", None, JUNE_30, JUNE_30, True),
        (4, "Active", None, None, None, False),
    ]
    columns = (
        "workspace_id status archive_gb registry_deleted_on ledger_deleted_on closed"
    )
    assert_rows_equal(report_df, columns, expected)
    ledger_df = closable.current()[LEDGER]
    assert ledger_df.count() == 4
    assert_rows_equal(
        ledger_df.filter("month(billing_month) = 5"),
        "archive_gb deleted_on",
        [(None, None)],
    )
    assert_dataframes_equal(
        jobs.close_workspaces(closable, [1, 2, 3], JUNE, archive=True), report_df
    )


def test_delete_updates_registry_and_ledger_atomically(closable):
    with stop_before_saving(LEDGER):
        jobs.close_workspaces(closable, [1], JUNE, run_id="close")
    assert_dataframes_equal(closable.current()[REGISTRY], closable.source[REGISTRY])
    report_df = jobs.close_workspaces(closable, [1], JUNE, run_id="close").filter(
        "closed"
    )
    columns = "status archive_gb registry_deleted_on ledger_deleted_on"
    assert_rows_equal(report_df, columns, [("Active", None, JUNE_30, JUNE_30)])


@pytest.mark.parametrize("archive", [False, True])
def test_resumed_run_closes_original_workspaces_in_both_tables(
    spark, closable, archive
):
    def close_workspace(workspace_id):
        ids_df = spark.createDataFrame([(workspace_id,)], "workspace_id long")
        return jobs.close_workspaces(closable, ids_df, JUNE, archive, "close")

    with stop_before_saving(LEDGER):
        close_workspace(3)
    report_df = close_workspace(4).filter("workspace_id > 2")
    expected = [(3, JUNE_30, JUNE_30, True), (4, None, None, False)]
    assert_rows_equal(
        report_df, "workspace_id registry_deleted_on ledger_deleted_on closed", expected
    )


def test_documents_added_after_date_fill_are_billed(warehouse_with):
    def make_imaged_document(artifact_id, page_count):
        document_rows = make_records(
            "artifact_id image_count", (artifact_id, page_count), processing_file_id=1
        )
        imaging_events = make_records(
            "audit_id artifact_id",
            (artifact_id, artifact_id),
            action_code=13,
            ts=at("06-05"),
        )
        return [{**document_rows[0], "sent_at": at("01-01")}], imaging_events

    documents, audit_records = make_imaged_document(1, 5)
    warehouse = warehouse_with(
        workspace_directory=make_workspace_records(1),
        case_documents=documents,
        audit_records=audit_records,
    )
    fill_document_dates(warehouse, "true", "fill")
    for table, rows in zip(
        ["case_documents", "audit_records"], make_imaged_document(2, 100)
    ):
        append_rows(warehouse.source, table, rows)
    assert_rows_equal(
        jobs.run_monthly_billing(warehouse, JUNE)[LEDGER], "page_count", [(105,)]
    )


def test_billing_matches_for_sharded_and_flat_tables(spark, sample_warehouse, tmp_path):
    flat_tables = sample_warehouse.source
    root = tmp_path / "servers"
    write_by_server(
        flat_tables, str(root), ["case_artifacts", "case_documents", "audit_records"]
    )
    # Add a deliberately corrupt file to the partition of a server with no billable workspaces.
    (root / "audit_records/db_location=idle").mkdir()
    (root / "audit_records/db_location=idle/part.parquet").write_text("not parquet")
    server_tables = ServerTables(flat_tables, root, ["Processing", "Translate"])
    sharded_warehouse = Warehouse(spark, tmp_path / "other", server_tables)
    ledger_dfs = [
        jobs.run_monthly_billing(warehouse, JUNE)[LEDGER]
        for warehouse in (sharded_warehouse, sample_warehouse)
    ]
    assert_dataframes_equal(*ledger_dfs)


def test_missing_server_partition_raises_but_empty_partition_does_not(
    tables_with, tmp_path
):
    tables = tables_with(
        workspace_directory=make_workspace_records(1, db_location="db/1")
    )
    write_by_server(tables, str(tmp_path), ["audit_records"])
    assert ServerTables(tables, tmp_path)["audit_records"].isEmpty()
    append_rows(
        tables, "workspace_directory", make_workspace_records(2, db_location="db2")
    )
    with pytest.raises(ValueError, match="lacks db_location=db2"):
        ServerTables(tables, tmp_path)["audit_records"]


def test_month_over_month_change_is_null_after_missing_month(spark, tables_with):
    size_samples = [
        (at("01-05"), 4 * GIB),
        (at("02-05"), 5 * GIB),
        (at("03-05"), 7 * GIB),
    ]
    size_samples += [(at("05-05"), 90 * GIB)]
    tables = tables_with(storage_stats=make_records("ts billable_bytes", *size_samples))
    expected = [(4, None, False), (5, 1, False), (7, 2, True), (90, None, False)]
    assert_rows_equal(
        queries.usage_month_over_month(spark, tables),
        "peak_gb change_gb jumped",
        expected,
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_unbilled_usage_reports_first_matching_reason(
    spark, tables_with, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(invoice_checks, "MAX_BROADCAST_KEYS", broadcast_limit)
    audit_records = make_records(
        "workspace_id", (1,), (2,), (4,), (4,), audit_id=1, ts=at("06-05")
    )
    tables = tables_with(
        billing_registry=make_records(
            "workspace_id status deleted_on",
            (1, "Active", JUNE_1),
            (2, "Deleted", MAY_1),
            (3, "deleted ", None),
            (5, "Deleted", MAY_1),
        ),
        storage_stats=make_records(
            "workspace_id ts billable_bytes", (3, at("06-05"), GIB)
        ),
        audit_records=audit_records,
    )
    expected = [
        (2, "closed", None, 1),
        (3, "marked_deleted", 1, 0),
        (4, "unregistered", None, 1),
    ]
    unbilled_df = queries.unbilled_usage(spark, tables)
    assert_rows_equal(unbilled_df, "workspace_id reason peak_gb audit_count", expected)
