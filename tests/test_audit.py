"""Tests for audit log reports. All records, including the corrupt ones, are synthetic."""

import pytest
from pyspark.sql import functions as F

from casewright import Period
from casewright.operators import audit_log
from casewright.plans.audit import jobs, queries
from tests.helpers import (
    assert_rows_equal,
    assert_dataframes_equal,
    at,
    edit,
    collect_rows,
    make_records,
)


@pytest.fixture
def audited(warehouse_with):
    return warehouse_with(
        case_documents=make_records("artifact_id control_number", (10, "N1")),
        case_artifacts=make_records(
            "artifact_id kind artifact_name",
            (1, "choice", "Hot"),
            (2, "field", "Not a choice"),
        ),
        audit_records=make_records(
            "audit_id user_id ts details",
            (1, 5, at("06-01"), edit(7, 1, 2, -2)),
            (2, 5, at("06-03"), edit(7, -1)),
            (2, 5, at("06-03"), edit(7, -1)),
            (3, 5, at("06-02"), None),
            (4, 6, at("06-04"), edit(70, 1)[:-5]),
            (5, 6, at("06-05"), "<other/>"),
            artifact_id=10,
            action_code=4,
        ),
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_choice_history_is_newest_first_per_user(audited, monkeypatch, broadcast_limit):
    monkeypatch.setattr(audit_log, "MAX_BROADCAST_BYTES", broadcast_limit)
    history_df = jobs.get_user_choice_history(audited.source)
    assert collect_rows(history_df, "audit_id field_name set_name unset_name") == [
        (2, "Issue", None, "Hot"),
        (2, "Issue", None, "Hot"),
        (3, None, None, None),
        (1, "Issue", "Hot", None),
        (5, None, None, None),
        (4, None, None, None),
    ]


@pytest.mark.parametrize(
    "report", [queries.audit_field_changes, queries.audit_choice_history]
)
def test_history_filters_by_user_period_and_workspace(spark, audited, report):
    filters = {"user_ids": [5], "period": Period(at("06-02"), at("06-04"))}
    assert_rows_equal(
        report(spark, audited.source, **filters), "audit_id", [(2,), (2,), (3,)]
    )
    assert report(spark, audited.source, **filters, workspace_ids=[2]).isEmpty()


def test_strict_mode_error_identifies_malformed_record(audited):
    assert (
        len(jobs.get_user_choice_history(audited.source, [5], strict=True).collect())
        == 4
    )
    with pytest.raises(
        Exception, match="malformed payload in workspace 1, audit record 4"
    ):
        jobs.get_user_choice_history(audited.source, strict=True).collect()


def test_validation_deduplicates_records_and_preserves_values(audited):
    counts_df = jobs.validate_audit_payloads(audited)
    expected = [
        ("ok", 2, 1),
        ("missing", 1, 0),
        ("malformed", 1, 0),
        ("other_root", 1, 0),
    ]
    assert_rows_equal(counts_df, "verdict record_count copy_count", expected)
    snapshot = audited.current()
    source_df = audited.source["audit_records"]
    assert_rows_equal(
        snapshot[jobs.QUARANTINED],
        "audit_id verdict",
        [(4, "malformed"), (5, "other_root")],
    )
    combined_df = snapshot[jobs.ACCEPTED].union(snapshot[jobs.QUARANTINED])
    assert_dataframes_equal(combined_df.select(source_df.columns), source_df.distinct())


def test_edits_are_counted_per_timestamp_newest_first(spark, audited):
    documents_df = queries.audit_edit_documents(spark, audited.source, field_ids=[7])
    assert collect_rows(documents_df, "ts doc_count") == [
        (at("06-03"), 1),
        (at("06-01"), 1),
    ]
    events_df = queries.audit_edit_events(spark, audited.source)
    assert collect_rows(events_df, "field_id event_count") == [(7, 2), (7, 1), (70, 1)]


def test_choices_are_replayed_by_timestamp_then_id_then_payload_order(
    spark, tables_with
):
    audit_records = make_records(
        "audit_id ts details",
        (9, at("05-01"), edit(7, 1, 2, 3)),
        (2, at("05-02"), edit(7, -1, 4, -4, -5, 5)),
        (1, at("05-02"), edit(7, 1, -2)),
        (3, at("06-01"), edit(7, -3)),
        artifact_id=10,
    )
    coding_df = queries.coding_as_of(spark, tables_with(audit_records=audit_records))
    assert_rows_equal(
        coding_df, "choice_id set_at", [(3, at("05-01")), (5, at("05-02"))]
    )


def test_undo_skips_fields_with_later_edits(spark, tables_with):
    tables = tables_with(
        case_documents=make_records("artifact_id", (10,)),
        audit_records=make_records(
            "audit_id action_code ts details",
            (1, 4, at("06-10"), edit(7, 1, -2)),
            (2, 4, at("06-10"), edit(8, 1)),
            (3, 3, at("07-01"), edit(8, 2)),
            (4, 4, at("05-10"), edit(9, 1)),
            artifact_id=10,
        ),
    )
    overlay_df = queries.mass_edit_undo_overlay(spark, tables)
    assert_rows_equal(
        overlay_df, "field_id remove_choice_id restore_choice_id", [(7, 1, 2)]
    )


def test_overturns_for_single_field_across_partitions(
    spark, tables_with, like_a_cluster
):
    # Repeat 100 times: user 1 codes the field twice, user 2 overturns it, and user 3 agrees.
    decisions = [(1, 1), (1, 1), (2, 2), (3, 2)] * 100
    audit_records = make_records(
        "audit_id user_id details",
        *[
            (audit_id, user_id, edit(7, choice_id))
            for audit_id, (user_id, choice_id) in enumerate(decisions)
        ],
        artifact_id=10,
        action_code=3,
        ts=at("06-01"),
    )
    rates_df = queries.coding_overturns(
        spark, tables_with(audit_records=audit_records * 2)
    )
    expected = [
        (1, 1, 200, 100, 100, 1.0),
        (1, 2, 100, 100, 0, 0.0),
        (1, 3, 100, 99, 99, 1.0),
    ]
    assert_rows_equal(rates_df, "*", expected)


def test_privilege_markings_count_only_choices_set_after_production(spark, tables_with):
    tables = tables_with(
        case_artifacts=make_records(
            "artifact_id kind artifact_name created_on",
            (1, "choice", "privileged ", None),
            (2, "production", "First", at("03-01")),
            (3, "production", "Undated", None),
        ),
        production_files=make_records(
            "production_id file_id", (2, 1), (2, 2), (3, 1), doc_id=10
        ),
        audit_records=make_records(
            "audit_id user_id ts details",
            (1, 5, at("03-01"), edit(7, 1)),
            (2, 5, at("03-02"), edit(7, -1)),
            (4, 6, at("03-03"), edit(7, 1)),
            (3, None, at("03-03"), edit(7, 9, 1, 1)),
            artifact_id=10,
        ),
    )
    privileged_df = queries.privileged_after_production(spark, tables)
    columns = "production_id marking_count first_marked_at first_marked_by"
    assert_rows_equal(privileged_df, columns, [(2, 2, at("03-03"), None)])


def test_each_mass_edit_record_belongs_to_exactly_one_burst(spark, sample_warehouse):
    audit_df = sample_warehouse.source["audit_records"]
    edit_count = (
        audit_df.filter("action_code = 4 AND user_id IS NOT NULL").distinct().count()
    )
    bursts_df = queries.mass_edit_bursts(spark, sample_warehouse.source)
    assert bursts_df.agg(F.sum("record_count")).first()[0] == edit_count


def test_unauthorized_activity_is_reported_with_change_history(warehouse_with):
    valid_memberships, null_group_memberships = (
        [{"group_id": group_id}] for group_id in (7, None)
    )
    warehouse = warehouse_with(
        workspace_directory=make_records("group_ids", ([7, None],)),
        platform_users=make_records(
            "user_id enabled memberships",
            (1, True, valid_memberships),
            (2, None, None),
            (3, True, null_group_memberships),
        ),
        case_documents=make_records("artifact_id", (10,)),
        case_artifacts=make_records(
            "artifact_id kind artifact_name", (8, "choice", "Hot")
        ),
        audit_records=make_records(
            "workspace_id audit_id user_id artifact_id action_code ts",
            *[
                (1, user_id or 0, user_id, 10, 1, at("06-01"))
                for user_id in (None, 1, 2, 4)
            ],
            *[(1, 5, 3, 10, 3, at("06-02"))] * 2,
            (1, 6, 3, 10, 4, at("06-03")),
            (1, 7, 3, 99, 1, at("06-04")),
            (1, 8, 3, 10, 3, at("07-01")),
            (2, 1, 4, 10, 3, at("06-01")),
            details=edit(7, 8),
        ),
    )
    snapshot = jobs.review_unauthorized_activity(warehouse, Period.months("2024-06"))
    single_record_stats = (1, 0, 1, at("06-01"))
    assert_rows_equal(
        snapshot[jobs.UNAUTHORIZED_ACTIVITY],
        "user_id reason record_count edit_count doc_count last_ts",
        [
            (2, "disabled", *single_record_stats),
            (3, "no_group", 3, 2, 1, at("06-04")),
            (4, "unknown_user", *single_record_stats),
        ],
    )
    history_rows = collect_rows(
        snapshot[jobs.UNAUTHORIZED_CHANGES], "audit_id set_name"
    )
    assert history_rows == [(audit_id, "Hot") for audit_id in (2, 6, 5, 5, 4)]
