"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from casewright.cli import main
from casewright.primitives.skew import SALT
from casewright.reports import REPORTS
from casewright.statements import load_statement
from tests.helpers import assert_matches_sql

BATCH_QUERIES = [name for name in REPORTS if not name.startswith("stream_")]
DISALLOWED_OPERATORS = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|CollectLimit"
)


def get_physical_plan(df):
    query_execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    )


def find_table_scan(plan, table):
    return next(node for node in plan.split("\n\n") if f"/{table}.parquet]" in node)


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_plans_avoid_cross_joins_python_udfs_and_collect_limit(
    spark, sample_data, monkeypatch, name
):
    plans = []
    write_parquet = DataFrameWriter.parquet

    def capture_plan_and_write_empty(writer, path):
        plans.append(get_physical_plan(writer._df))
        write_parquet(writer._df.limit(0).write.mode("append"), path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write_empty)
    plans.append(get_physical_plan(REPORTS[name](spark, sample_data / "sf0.001")))
    assert not DISALLOWED_OPERATORS.findall("".join(plans))


@pytest.mark.parametrize(
    ("name", "table", "pushed", "unread"),
    [
        ("imaged_pages", "audit_records", "EqualTo(action_code,13)", "details"),
        (
            "storage_peaks",
            "storage_stats",
            "GreaterThanOrEqual(ts,2024-06-01",
            "linked_bytes",
        ),
        (
            "published_size",
            "case_artifacts",
            "EqualTo(kind,data_source)",
            "translated_text",
        ),
        ("mass_edit_bursts", "audit_records", "EqualTo(action_code,4)", "details"),
        (
            "coding_as_of",
            "audit_records",
            "LessThanOrEqual(ts,2024-05-31T23:59:59.9",
            "loaded_at",
        ),
        ("image_extensions", "case_files", "EqualTo(file_type,3)", "file_location"),
        (
            "production_families",
            "case_documents",
            "IsNotNull(begin_attach)",
            "custodians",
        ),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, sample_data, name, table, pushed, unread
):
    scan = find_table_scan(
        get_physical_plan(REPORTS[name](spark, sample_data / "sf0.001")), table
    )
    assert pushed in scan
    assert unread not in scan


@pytest.mark.parametrize(
    "name",
    [
        "audit_choice_history",
        "coding_as_of",
        "mass_edit_undo_overlay",
        "image_extensions",
    ],
)
def test_filters_do_not_duplicate_xml_parsing(spark, sample_data, name):
    assert (
        get_physical_plan(REPORTS[name](spark, sample_data / "sf0.001")).count(
            "from_xml("
        )
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "audit_choice_history",
        "audit_edit_events",
        "audit_field_changes",
        "coding_as_of",
        "custodian_summary",
        "custodians_per_document",
        "term_hit_count",
        "term_hits_with_family",
    ],
)
def test_workspace_filter_is_pushed_down_to_every_scan(spark, sample_data, name):
    plan = get_physical_plan(
        REPORTS[name](spark, sample_data / "sf0.001", workspace_ids=[7, 8])
    )
    scans = [node for node in plan.split("\n\n") if ".parquet]" in node]
    assert scans and all("In(workspace_id, [7,8])" in scan for scan in scans)


@pytest.fixture
def steps_of(spark, sample_data, like_a_cluster, monkeypatch):
    """Return a function that lists a report's plan nodes, including those of intermediate writes."""
    plans = []
    write_parquet = DataFrameWriter.parquet

    def capture_plan(writer, path):
        plans.append(get_physical_plan(writer._df))
        write_parquet(writer, path)

    def get_plan_nodes(name):
        plans.append(get_physical_plan(REPORTS[name](spark, sample_data / "sf0.001")))
        return "\n\n".join(plans).split("\n\n")

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan)
    return get_plan_nodes


def count_table_scans(nodes, table):
    return sum(f"/{table}.parquet]" in node for node in nodes)


def find_shuffles_with_column(nodes, column):
    return [
        node for node in nodes if re.search(rf"\) Exchange\nInput .*\b{column}#", node)
    ]


def test_production_index_prunes_document_columns_and_joins_once(steps_of):
    nodes = steps_of("production_index_export")
    assert (
        count_table_scans(nodes, "case_documents")
        == count_table_scans(nodes, "production_files")
        == 1
    )
    assert len(find_shuffles_with_column(nodes, "begin_attach")) == 1
    assert not find_shuffles_with_column(nodes, "sent_at")


def test_production_index_sorts_on_pre_parsed_labels(spark, sample_data, monkeypatch):
    plans = []
    monkeypatch.setattr(
        DataFrameWriter,
        "csv",
        lambda writer, _: plans.append(get_physical_plan(writer._df)),
    )
    REPORTS["production_index_export"](spark, sample_data / "sf0.001")
    (sort_node,) = [node for node in plans[0].split("\n\n") if ") Sort\n" in node]
    assert "rtrim(" not in sort_node


def test_term_lists_use_one_shuffle_without_skew(steps_of):
    nodes = steps_of("search_term_report")
    hit_lookup_shuffles = {"term": 2, "begin_bates": 1}
    for column, shuffle_count in hit_lookup_shuffles.items():
        assert len(find_shuffles_with_column(nodes, column)) == shuffle_count + 1
    assert (
        len(
            find_shuffles_with_column(
                find_shuffles_with_column(nodes, "term"), "begin_bates"
            )
        )
        == 1
    )
    assert not find_shuffles_with_column(nodes, SALT)


def test_family_hits_scan_terms_once_and_shuffle_without_family_column(steps_of):
    nodes = steps_of("term_hits_with_family")
    assert count_table_scans(nodes, "case_artifacts") == 1
    assert not find_shuffles_with_column(
        find_shuffles_with_column(nodes, "term_id"), "family"
    )


@pytest.fixture(scope="module")
def partitioned(spark, sample_data, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("p")
    main(
        ["partition", "--data", str(sample_data / "sf0.001"), "--out", str(output_dir)]
    )
    return output_dir


@pytest.mark.parametrize(
    "name",
    [
        "imaged_pages",
        "storage_peaks",
        "unbilled_usage",
        "idle_billable_users",
        "audit_edit_documents",
        "mass_edit_undo_overlay",
        "coding_as_of",
    ],
)
def test_month_partitions_are_pruned(spark, sample_data, partitioned, name):
    result = REPORTS[name](spark, partitioned)
    assert re.search(
        r"PartitionFilters: .*ts_month#\d+ [<>]= 2024-0[56]-01",
        get_physical_plan(result),
    )
    assert_matches_sql(result, sample_data / "sf0.001", load_statement(name))


@pytest.mark.parametrize(
    "name",
    ["monthly_billing_run", "audit_payload_validation", "stream_review_sessions"],
)
def test_jobs_and_streams_accept_partitioned_tables(
    spark, sample_data, partitioned, name
):
    assert_matches_sql(
        REPORTS[name](spark, partitioned), sample_data / "sf0.001", load_statement(name)
    )
