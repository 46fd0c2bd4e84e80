"""Test reports against small hand-computed examples, including null handling and tie-breaking."""

from datetime import date
from decimal import Decimal

import pytest

from casewright.reports import REPORTS
from tests.helpers import GIB, assert_rows_equal, at, make_records

MAY_1, JUNE_1 = date(2024, 5, 1), date(2024, 6, 1)


@pytest.fixture
def report(spark, tables_with):
    return lambda name, **rows_by_table: REPORTS[name](
        spark, tables_with(**rows_by_table)
    )


def january_day(day):
    return at(f"01-{day:02}")


def make_group_rows(*memberships):
    return [
        {"group_id": group_id, "group_name": name} for group_id, name in memberships
    ]


def test_app_workspaces(report):
    def make_apps(*entries):
        return [{"app": app, "installed": installed} for app, installed in entries]

    directory_rows = make_records(
        "workspace_id db_location applications",
        (-1, "db0", make_apps(("Processing", True))),
        (
            1,
            "db1",
            make_apps(("PROCESSING ", True), ("processing", True), ("translate", True)),
        ),
        (
            2,
            None,
            make_apps(("Translate", False), ("Translate", True), ("Processing", None)),
        ),
        (
            3,
            "db3",
            make_apps(("Other", True), (" Processing", True), ("Translate", False)),
        ),
        (4, "db4", None),
    )
    expected = [
        (1, "Processing", "db1"),
        (1, "Translate", "db1"),
        (2, "Translate", None),
    ]
    assert_rows_equal(
        report("app_workspaces", workspace_directory=directory_rows), "*", expected
    )


def test_storage_peaks(report):
    result_df = report(
        "storage_peaks",
        billing_ledger=make_records("billing_month", (date(2024, 1, 1),), (MAY_1,)),
        storage_stats=make_records(
            "workspace_id ts date_key cold_state billable_bytes",
            (1, at("06-01"), 1, 0, 134_217_727),
            (1, at("06-02"), 1, 0, 5),
            (1, at("05-31 23:59:59.999999"), 1, 0, GIB),
            (1, at("06-30 23:59:59.999999"), 1, 1, 134_217_728),
            (1, at("07-01"), 1, 1, GIB),
            (1, at("06-03"), None, None, None),
            (2, at("06-03"), 1, 0, GIB),
            loaded_at=at("07-05"),
        ),
    )
    expected = [
        (1, 1, 0, Decimal("0.12")),
        (1, 1, 1, Decimal("0.13")),
        (1, None, None, None),
    ]
    assert_rows_equal(result_df, "*", expected)


def test_idle_billable_users(report):
    team_memberships = make_group_rows((7, "Team"), (7, "Team"))
    result_df = report(
        "idle_billable_users",
        billing_registry=make_records("workspace_id", (1,), (3,)),
        workspace_directory=make_records("workspace_id", (1,), (2,), group_ids=[7]),
        # The email addresses are synthetic test data.
        platform_users=make_records(
            "user_id email enabled memberships",
            (1, "busy@firm.example", True, team_memberships),
            (2, "idle@firm.example", True, team_memberships),
            (3, "idle@firm.example", True, team_memberships),
            (4, "off@firm.example", False, team_memberships),
            (5, "a@VENDOR.example", True, team_memberships),
            (6, None, True, team_memberships),
            (
                7,
                "staff@firm.example",
                True,
                make_group_rows((7, "support staff "), (7, None), (8, "Team")),
            ),
        ),
        audit_records=make_records(
            "workspace_id user_id ts",
            (1, 1, at("06-30 23:59:59")),
            *[(1, 2, at("04-01")), (1, 2, at("05-31")), (1, 2, at("07-01"))],
            (2, 3, at("06-10")),
        ),
    )
    expected = [
        (1, 2, "idle@firm.example", at("05-31")),
        (1, 3, "idle@firm.example", None),
    ]
    assert_rows_equal(result_df, "*", expected)


def test_client_matter_statement(report):
    result_df = report(
        "client_matter_statement",
        billing_registry=make_records(
            "workspace_id client_number matter_number",
            *[(1, "c1 ", "m"), (2, "C1", "M "), (3, "C1", None)],
        ),
        billing_ledger=make_records(
            "workspace_id hosted_gb page_count",
            *[
                (1, Decimal(1), None),
                (2, Decimal(2), 5),
                (3, None, None),
                (9, Decimal(4), 1),
            ],
            billing_month=JUNE_1,
        ),
    )
    expected = [
        ("matter", "C1", "M", 2, 3, 5),
        ("matter", "C1", None, 1, None, None),
        ("matter", None, None, 1, 4, 1),
        ("client", "C1", None, 3, 3, 5),
        ("client", None, None, 1, 4, 1),
        ("all", None, None, 4, 7, 6),
    ]
    columns = (
        "total_level client_number matter_number workspace_count hosted_gb page_count"
    )
    assert_rows_equal(result_df, columns, expected)


def test_registry_changes(report):
    columns = "workspace_id workspace_name matter_number client_name status"
    result_df = report(
        "registry_changes",
        billing_registry=make_records(
            columns,
            (1, "Old", "M1", "Client", "Active"),
            (2, "same", "m1", "Client", None),
            (3, "Gone", "M1", "Client", "Active"),
            (4, "Gone", "M1", "Client", None),
        ),
        workspace_directory=make_records(
            columns,
            (1, "New", "M2", None, "On Hold"),
            (2, "SAME ", "M1 ", "Renamed", "Active"),
            (5, "Added", "M5", "Client", "Active"),
        ),
    )
    expected = [
        (1, "workspace_name", "Old", "New"),
        (1, "matter_number", "M1", "M2"),
        (1, "client_name", "Client", None),
        (1, "status", "Active", "On Hold"),
        (3, "status", "Active", "Deleted"),
    ]
    assert_rows_equal(result_df, "*", expected)


@pytest.fixture
def family_documents():
    return make_records(
        "artifact_id control_number family_group sent_at received_at created_at processing_file_id",
        (1, "N1", "n1 ", january_day(5), january_day(1), january_day(1), 1),
        (2, "n1", " ", None, january_day(4), january_day(1), None),
        (3, "N3", "N1", None, None, january_day(2), 1),
        (4, "N4", "gone", january_day(9), None, None, 1),
        (5, "N5", None, None, None, None, 1),
        (6, None, "", january_day(3), None, None, 1),
        primary_at=january_day(20),
    )


def test_document_dates(report, family_documents):
    expected = [
        (1, "n1", True, january_day(5)),
        (3, "n1", False, january_day(2)),
        (4, "gone", False, january_day(9)),
        (5, "n5", True, None),
        (6, None, False, january_day(3)),
    ]
    result_df = report("document_dates", case_documents=family_documents)
    assert_rows_equal(result_df, "artifact_id family_key is_head best_date", expected)


def test_family_head_dates(report, family_documents):
    expected = [
        (1, "n1", 3, 2, january_day(4), january_day(2), january_day(5)),
        (1, "gone", 1, 0, None, january_day(9), january_day(9)),
        (1, "n5", 1, 1, None, None, None),
    ]
    assert_rows_equal(
        report("family_head_dates", case_documents=family_documents), "*", expected
    )


def test_tagged_document_counts(report):
    result_df = report(
        "tagged_document_counts",
        case_artifacts=make_records(
            "artifact_id kind artifact_name parent_id",
            (1, "field", "Issue", None),
            *[
                (2, "choice", "Hot ", 1),
                (3, "choice", "Cold", 99),
                (4, "choice", "Unused", 1),
            ],
        ),
        case_documents=make_records(
            "workspace_id artifact_id choice_ids image_count",
            *[(1, 10, [2, 2, None, 1], 3), (1, 11, [2, 3], None), (1, 12, None, 9)],
            (2, 10, [4], 9),
        ),
    )
    expected = [(2, "Issue", "Hot ", 2, 3), (3, None, "Cold", 1, None)]
    expected += [(4, "Issue", "Unused", 0, None)]
    assert_rows_equal(
        result_df, "choice_id field_name choice_name doc_count page_count", expected
    )


def test_custodian_summary(report):
    def make_custodians(*names):
        return [{"full_name": name} for name in names]

    result_df = report(
        "custodian_summary",
        case_documents=make_records(
            "artifact_id custodians sent_at created_at",
            (1, make_custodians("Ann", "ann ", None), january_day(5), january_day(1)),
            (2, make_custodians("Ann", "Bo"), None, january_day(2)),
            (3, make_custodians("Cy"), None, None),
            (4, None, january_day(9), None),
        ),
        term_links=make_records(
            "workspace_id doc_id", (1, 1), (1, 1), (2, 2), term_id=99
        ),
        production_files=make_records("file_id doc_id", (1, 2), (2, 2)),
    )
    expected = [
        (1, "ann", 2, 1, 1, 1, january_day(2), january_day(5)),
        (1, "bo", 1, 0, 0, 1, january_day(2), january_day(2)),
        (1, "cy", 1, 1, 0, 0, None, None),
    ]
    assert_rows_equal(result_df, "*", expected)


def test_production_list(report):
    productions = [(1, "b"), (2, "A "), (3, "a"), (4, None)]
    result_df = report(
        "production_list",
        case_artifacts=make_records(
            "artifact_id artifact_name", *productions, kind="production"
        )
        + make_records("artifact_id kind", (5, "field")),
        production_files=make_records(
            "workspace_id production_id doc_id",
            *[(1, 1, 7), (1, 1, 7), (1, 1, None), (1, 1, 8), (1, 5, 7), (2, 2, 7)],
        ),
    )
    expected = [
        (4, None, 1, 0, 0),
        (2, "A ", 2, 0, 0),
        (3, "a", 3, 0, 0),
        (1, "b", 4, 2, 4),
    ]
    columns = "production_id production_name sort_position doc_count page_count"
    assert_rows_equal(result_df, columns, expected)


def test_production_families(report):
    bates_pairs = [
        ("B1", "b1 "),
        ("b2", "B1"),
        ("B10", "B1"),
        ("B2", "B1"),
        (None, "B1"),
    ]
    bates_pairs += [("B6", None), (None, ""), ("B8", "B8")]
    result_df = report(
        "production_families",
        case_documents=make_records(
            "artifact_id begin_bates begin_attach",
            *[(doc_id, *pair) for doc_id, pair in enumerate(bates_pairs)],
        ),
        production_files=make_records(
            "production_id doc_id",
            *[(1, doc_id) for doc_id in range(9)],
            (1, 1),
            (2, 1),
        ),
    )
    expected = [
        (1, "b1", 1, 4, "B10;B2;b2"),
        (1, "", 0, 1, None),
        (1, "b8", 1, 0, None),
    ]
    columns = "production_id family_key parent_count attachment_count children"
    assert_rows_equal(result_df, columns, [*expected, (2, "b1", 0, 1, "b2")])


def test_incomplete_produced_families(report):
    result_df = report(
        "incomplete_produced_families",
        case_documents=make_records(
            "artifact_id control_number family_group",
            *[
                (1, "A", " "),
                (2, "B", "a "),
                (3, "C", "A"),
                (4, "D", None),
                (5, "E", "D"),
            ],
            *[(6, None, None), (7, None, None)],
        ),
        production_files=make_records(
            "production_id doc_id", (1, 1), (1, 1), (1, 4), (1, 5), (1, 6), (2, 2)
        ),
    )
    assert_rows_equal(
        result_df, "*", [(1, 1, "a", 1, 2, 1, False), (1, 2, "a", 1, 2, 1, True)]
    )


def test_production_page_check(report):
    result_df = report(
        "production_page_check",
        case_documents=make_records(
            "artifact_id image_count begin_bates end_bates",
            *[
                (1, 2, "B1", "B2"),
                (2, 3, "B3", "B5"),
                (3, None, None, None),
                (4, 2, "B7", "B7"),
            ],
        ),
        production_files=make_records(
            "file_id doc_id bates",
            *[
                (1, 1, "b1 "),
                (2, 1, "B2"),
                (3, 2, "B3"),
                (4, 3, None),
                (5, 4, "B7"),
                (6, 4, None),
            ],
            (7, 99, None),
            production_id=1,
        ),
    )
    expected = [
        (1, 1, 2, 1, 0, 3, False, True, False),
        (1, 1, 3, 1, 1, None, False, False, False),
        (1, 1, 4, 2, 1, 2, True, True, True),
    ]
    assert_rows_equal(result_df, "*", expected)


def test_production_file_mismatches(report):
    def make_details_xml(production_id):
        return f"<productionid>{production_id}</productionid>"

    result_df = report(
        "production_file_mismatches",
        case_files=make_records(
            "file_id doc_id file_type details",
            (
                1,
                5,
                3,
                f'<?xml version="1.0"?>{make_details_xml(" 7 ")}{make_details_xml(8)}',
            ),
            (3, None, 1, make_details_xml(7)),
            (4, 5, None, None),
            (5, 5, 3, make_details_xml("seven")),
            (6, 5, 3, make_details_xml(8)),
            (7, 5, 3, make_details_xml(7)),
            (8, 5, 1, None),
        ),
        production_files=make_records(
            "file_id", *zip(range(1, 7)), production_id=7, doc_id=5
        ),
    )
    expected = [
        (2, 7, "missing_file", None),
        (3, 7, "wrong_document", 7),
        (4, 7, "wrong_type", None),
        (5, 7, "unreadable_details", None),
        (6, 7, "other_production", 8),
        (7, None, "unlisted_file", 7),
    ]
    assert_rows_equal(
        result_df, "file_id production_id problem named_production_id", expected
    )


def test_bates_field_candidates(report):
    field_rows = make_records(
        "artifact_id kind column_name category_id object_type_id",
        (1, "field", "ProdBEGINBATES", 0, 10),
        (2, "field", "EndBatesAttachment", 0, 10),
        (3, "field", "AttachmentBeginBates", 0, 10),
        (4, "field", "ParentChildProductionEndBates", 0, 10),
        (5, "field", "Begin Bates", 0, 10),
        (6, "field", "BeginBates", 1, 10),
        (7, "field", "BeginBates", 0, None),
        (8, "choice", "BeginBates", 0, 10),
        (9, "field", None, 0, 10),
    )
    expected = [(1, "begin"), (2, "attachment_end"), (3, "attachment_begin")]
    expected += [(4, "end"), (4, "parent"), (4, "child")]
    result_df = report("bates_field_candidates", case_artifacts=field_rows)
    assert_rows_equal(result_df, "field_id field_role", expected)


def test_workspace_user_lookup(report):
    memberships = make_group_rows((7, "Support Staff"), (8, None))
    result_df = report(
        "workspace_user_lookup",
        workspace_directory=make_records(
            "workspace_id group_ids", (-1, [7, 7, 8]), (2, None)
        ),
        platform_users=make_records(
            "user_id last_name first_name memberships",
            *[
                (1, "PARK", "Jo", memberships),
                (2, "PARK", "Jo", memberships),
                (3, None, "Mara", memberships),
            ],
            *[
                (4, "Már", "Jo", memberships),
                (5, "Park", "Al", make_group_rows((9, "Team"))),
            ],
            enabled=False,
        ),
    )
    assert_rows_equal(
        result_df, "*", [(-1, 1, "PARK, Jo"), (-1, 2, "PARK, Jo"), (-1, 3, ", Mara")]
    )


def test_audit_time_range(report):
    min_ts = at("03-10 02:30:00.001")
    max_ts = at("06-30 23:59:59.999")
    rows = [(1, max_ts), (1, at("04-01")), (1, min_ts), (1, min_ts), (2, max_ts)]
    audit_rows = make_records("workspace_id ts", *rows, loaded_at=at("07-07"))
    result_df = report("audit_time_range", audit_records=audit_rows)
    assert_rows_equal(result_df, "*", [(1, min_ts, max_ts), (2, max_ts, max_ts)])
