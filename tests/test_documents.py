"""Tests for document dates, families and custodians."""

import pytest
from pyspark.sql import functions as F

from casewright import Choice
from casewright.plans.documents import jobs, queries
from casewright.plans.documents.jobs import DATE_BACKUPS, DOCUMENTS
from casewright.sources.shards import write_shards
from casewright.sources.warehouse import RunAlreadyPublished, edits_of
from tests.helpers import (
    append_rows,
    assert_rows_equal,
    assert_dataframes_equal,
    at,
    make_records,
    stop_before_saving,
)


def day(number):
    return number and at(f"01-{number:02}")


@pytest.fixture
def undated(warehouse_with):
    rows = [
        (1, "N1", "n1 ", 5, 1, 9),
        (2, "N2", "N1", None, 2, None),
        (3, "N3", " ", None, 3, None),
        (4, "N4", "N4", 4, 4, None),
        (5, "N5", "N4", 6, 1, None),
        (6, None, None, 7, 1, None),
    ]
    columns = "artifact_id control_number family_group sent_at created_at primary_at"
    return warehouse_with(
        case_documents=make_records(
            columns, *[(*row[:3], *map(day, row[3:])) for row in rows]
        )
    )


@pytest.mark.parametrize("form", ["sql", "column", "ids"])
def test_date_fill(undated, form):
    selected_df = undated.source[DOCUMENTS].filter("artifact_id <> 4")
    search_by_form = {
        "sql": "artifact_id <> 4",
        "column": F.col("artifact_id") != 4,
        "ids": selected_df.union(selected_df),
    }
    snapshot = jobs.fill_document_dates(undated, search_by_form[form], "fill")
    expected_days = [(9, 5), (2, 5), (3, 3), (None, None), (6, None), (7, None)]
    expected = [
        (key, day(primary_day), day(sort_day))
        for key, (primary_day, sort_day) in enumerate(expected_days, 1)
    ]
    assert_rows_equal(snapshot[DOCUMENTS], "artifact_id primary_at sort_at", expected)
    assert_rows_equal(
        snapshot[DATE_BACKUPS], "artifact_id", [(1,), (2,), (3,), (5,), (6,)]
    )


def test_date_backups_are_retained_per_run_and_restorable(undated):
    with stop_before_saving(edits_of(DOCUMENTS)):
        jobs.fill_document_dates(undated, "true", "first")
    filled_snapshot = jobs.fill_document_dates(undated, "true", "first")
    with pytest.raises(RunAlreadyPublished):
        jobs.fill_document_dates(undated, "true", "first")

    rerun_snapshot = jobs.fill_document_dates(undated, "true", "second")
    assert_dataframes_equal(rerun_snapshot[DOCUMENTS], filled_snapshot[DOCUMENTS])
    backup_counts_df = rerun_snapshot[DATE_BACKUPS].groupBy("run_id").count()
    assert_rows_equal(backup_counts_df, "*", [("first", 6), ("second", 6)])

    assert_dataframes_equal(
        jobs.restore_document_dates(undated, "first")[DOCUMENTS],
        undated.source[DOCUMENTS],
    )
    with pytest.raises(ValueError, match="no date backup"):
        jobs.restore_document_dates(undated, "third")


def test_resumed_run_fills_only_backed_up_documents(undated):
    with stop_before_saving(edits_of(DOCUMENTS)):
        jobs.fill_document_dates(undated, "true", "fill")
    append_rows(
        undated.source, DOCUMENTS, make_records("artifact_id sent_at", (7, day(8)))
    )
    filled_snapshot = jobs.fill_document_dates(undated, "true", "fill")
    assert_rows_equal(
        filled_snapshot[DOCUMENTS].filter("primary_at IS NULL"), "artifact_id", [(7,)]
    )
    restored_snapshot = jobs.restore_document_dates(undated, "fill")
    assert_dataframes_equal(restored_snapshot[DOCUMENTS], undated.source[DOCUMENTS])
    assert restored_snapshot[edits_of(DOCUMENTS)].isEmpty()


@pytest.mark.parametrize(
    ("tag", "expected"),
    [
        ("yes", [(1, 10), (1, 11), (2, 10)]),
        (Choice("yes", field_id=8), [(1, 11)]),
        (Choice(field_id=7, choice_id=1), [(1, 10), (2, 10)]),
        (Choice(field_id=8, choice_id=1), []),
        (Choice(choice_id=1, workspace_id=2), [(2, 10)]),
    ],
)
def test_tagged_documents_matches_tag_by_name_or_ids(spark, tables_with, tag, expected):
    choices = [(1, 1, 7), (1, 2, 8), (2, 1, 7)]
    tables = tables_with(
        case_artifacts=make_records(
            "workspace_id artifact_id parent_id",
            *choices,
            kind="choice",
            artifact_name="Yes",
        ),
        case_documents=make_records(
            "workspace_id artifact_id choice_ids",
            (1, 10, [1]),
            (1, 11, [2]),
            (2, 10, [1, 2]),
        ),
    )
    assert_rows_equal(
        queries.tagged_documents(spark, tables, tag),
        "workspace_id artifact_id",
        expected,
    )


def test_review_order_keeps_families_together(spark, undated):
    review_order_df = queries.chronological_review_order(spark, undated.source)
    expected = [(3, 1), (4, 2), (5, 3), (1, 4), (2, 5), (6, 6)]
    assert_rows_equal(review_order_df, "artifact_id review_position", expected)


@pytest.fixture
def tangled(tables_with):
    return tables_with(
        case_documents=make_records(
            "workspace_id artifact_id control_number family_group begin_attach",
            (1, 1, "A", "a", None),
            (1, 2, "B", "A ", None),
            (1, 3, "C", "B", "P1"),
            (1, 4, "b", "gone", ""),
            (1, 5, "X", "Y", " "),
            (1, 6, "Y", "X", None),
            (1, 7, None, "Y", None),
            (1, 8, " ", "", "p1"),
            (1, 9, "", None, ""),
            (2, 3, "C", "B", "P1"),
        )
    )


def test_family_roots(spark, tangled):
    roots = [(1, 0), (1, 1), (1, 2), (4, 0), *[(None, None)] * 3, (8, 0), (9, 0)]
    expected = [(1, key, *root, root[0] is None) for key, root in enumerate(roots, 1)]
    assert_rows_equal(
        queries.family_roots(spark, tangled), "*", [*expected, (2, 3, 3, 0, False)]
    )


def test_family_components(spark, tangled):
    components = [*[(1, 5)] * 4, *[(5, 3)] * 3, (1, 5), (9, 1)]
    expected = [(1, key, *component) for key, component in enumerate(components, 1)]
    assert_rows_equal(
        queries.family_components(spark, tangled), "*", [*expected, (2, 3, 3, 1)]
    )


def test_custodian_lists_aggregate_across_documents_and_tags(spark, tables_with):
    def make_custodians(*entries):
        return [{"full_name": name, "admin_tag": tag} for name, tag in entries]

    tables = tables_with(
        case_documents=make_records(
            "artifact_id control_number custodians",
            (1, "n1", make_custodians(("B & Co", "x"), ("ann", "y"))),
            (2, "N1 ", make_custodians(("Ann", "X"), ("Ann", "X"), (None, None))),
            (3, None, make_custodians(("Ann", "x"), ("Bo", "y"))),
            (4, "N4", []),
        )
    )
    all_custodians = "Ann; Ann; ann; B & Co"
    expected = [
        ("N1 ", "X", all_custodians),
        ("n1", "y", all_custodians),
        ("N1 ", None, all_custodians),
    ]
    expected += [(None, "x", None), (None, "y", None)]
    result_df = queries.custodians_per_document(spark, tables)
    assert_rows_equal(result_df, "control_number admin_tag all_custodians", expected)


def test_read_documents_across_servers(tables_with, tmp_path):
    duplicate_apps = [{"app": "Processing", "installed": True}] * 2
    tables = tables_with(
        case_documents=make_records("workspace_id", (1,), (2,), (3,), artifact_id=7),
        workspace_directory=make_records(
            "workspace_id db_location applications",
            (1, "db1", duplicate_apps),
            (2, "db1", None),
            (3, None, duplicate_apps),
            (4, "db4", duplicate_apps),
        ),
    )
    directory_df = tables["workspace_directory"]
    root = str(tmp_path / "servers")
    documents_df = tables[DOCUMENTS].join(
        directory_df.select("workspace_id", "db_location"), "workspace_id"
    )
    write_shards(documents_df.fillna("unknown", ["db_location"]), root, "db_location")
    result_df = jobs.read_documents_across_servers(root, directory_df, "Processing")
    assert_rows_equal(
        result_df,
        "workspace_id artifact_id db_location",
        [(1, 7, "db1"), (3, 7, "unknown")],
    )
