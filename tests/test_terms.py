"""Tests for search-term reports."""

import random
from itertools import combinations

import pytest

from casewright.plans.terms import jobs, queries
from tests.helpers import assert_rows_equal, make_records


@pytest.fixture
def searched(warehouse_with):
    return warehouse_with(
        case_artifacts=make_records(
            "artifact_id kind artifact_name",
            (1, "term", "fraud & <co>"),
            (2, "term", "Bribe"),
            (8, "term_report", "100% sure"),
            (9, "term_report", "1000 terms"),
        ),
        case_documents=make_records(
            "artifact_id control_number begin_bates family_group",
            (1, "N1", "B1", None),
            (2, "n1 ", "B2", "F"),
            (3, None, None, None),
            (4, None, None, None),
            (5, "N5", None, "f"),
        ),
        term_links=make_records(
            "report_id doc_id term_id",
            *[(8, 1, 1), (8, 1, 1), (8, 2, 1), (8, 2, 2), (8, 3, 2)],
            *[(8, 99, 1), (8, 3, 99), (9, 5, 1)],
        ),
    )


def test_selected_reports_list_terms_by_control_number(searched):
    snapshot = jobs.publish_term_reports(searched, reports="100%")
    assert_rows_equal(snapshot[jobs.HIT_COUNTS], "report_id doc_count", [(8, 1)])
    terms = "Bribe; fraud & <co>; fraud & <co>; fraud & <co>"
    expected = [("N1", "B1", terms), ("n1 ", "B2", terms), (None, None, None)]
    assert_rows_equal(
        snapshot[jobs.TERM_LISTS], "control_number begin_bates terms", expected
    )


def test_hits_can_be_filtered_by_report(spark, searched):
    assert_rows_equal(
        queries.term_hit_count(spark, searched.source, report_ids=[9]), "*", [(1, 9, 1)]
    )
    report_df = queries.search_term_report(spark, searched.source, [1], [9])
    assert_rows_equal(report_df, "control_number terms", [("N5", "fraud & <co>")])


def test_hits_with_family(spark, searched):
    counts_df = queries.term_hits_with_family(spark, searched.source)
    expected = [(8, 1, 2, 1, 3), (8, 2, 2, 1, 3), (9, 1, 1, 1, 2)]
    assert_rows_equal(
        counts_df,
        "report_id term_id doc_count unique_count with_family_count",
        expected,
    )


def test_hits_with_family_handles_null_keys_and_duplicate_ids(
    spark, tables_with, like_a_cluster
):
    tables = tables_with(
        case_artifacts=make_records(
            "artifact_id artifact_name", (1, "a"), (2, None), *[(3, "c")] * 2
        ),
        case_documents=make_records(
            "artifact_id control_number family_group",
            *[(1, "N1", " ")] * 2,
            (2, "N2", "n1 "),
            (3, None, None),
            (4, None, ""),
            *[(5, "N5", "F"), (5, "N5", "G"), (6, "N6", "F"), (7, "N7", "G")],
        ),
        term_links=make_records(
            "report_id doc_id term_id",
            *[
                (8, 1, 1),
                (8, 1, 1),
                (8, 1, 99),
                (8, 2, 1),
                (8, 2, 2),
                (8, 3, 2),
                (8, 4, 2),
            ],
            *[
                (9, 2, 3),
                (9, 5, 1),
                (9, 99, 2),
                (9, None, 2),
                (9, 2, None),
                (None, 3, 1),
            ],
        ),
    )
    assert_rows_equal(
        queries.term_hits_with_family(spark, tables),
        "report_id term doc_count unique_count with_family_count",
        [
            (8, "a", 3, 1, 3),
            (8, None, 3, 2, 5),
            (9, "a", 2, 1, 4),
            *[(9, "c", 1, 1, 3)] * 2,
            (None, "a", 1, 0, 1),
        ],
    )


def test_overlap_counts_all_pairs_for_document_with_many_terms(spark, tables_with):
    rng = random.Random(5)
    links = [(0, term) for term in range(150)]
    links += [(rng.randrange(1, 200), rng.randrange(130, 170)) for _ in range(900)]
    term_docs = {
        term: {doc for doc, linked_term in links if linked_term == term}
        for _, term in links
    }
    expected = [
        (
            a,
            b,
            len(term_docs[a] & term_docs[b]),
            len(term_docs[a] & term_docs[b]) / len(term_docs[a] | term_docs[b]),
        )
        for a, b in combinations(sorted(term_docs), 2)
        if term_docs[a] & term_docs[b]
    ]
    tables = tables_with(term_links=make_records("doc_id term_id", *links, report_id=1))
    overlap_df = queries.term_overlap(spark, tables)
    assert_rows_equal(
        overlap_df, "first_term_id second_term_id shared_docs jaccard", expected
    )
