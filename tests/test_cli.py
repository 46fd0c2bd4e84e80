"""Tests for the command-line interface."""

import json

import pytest

from casewright import Warehouse
from casewright.cli import main
from casewright.streaming.usage import HOSTED_USAGE
from tests.helpers import GIB, assert_rows_equal, at, make_records, write_rows


@pytest.fixture
def run(tables_with, tmp_path):
    directory_records = make_records(
        "workspace_id matter_number", (1, "M1"), (2, "PRO BONO"), status="Active"
    )
    path_args = ["--data", tables_with(workspace_directory=directory_records).folder]
    path_args += ["--warehouse", str(tmp_path / "saved")]
    return lambda command: main([*command.split(), *path_args])


def test_job_output_is_visible_to_later_jobs_and_reports(spark, run, tmp_path, capsys):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps({"excluded_matters": ["pro bono"]}))
    run(f"job sync_registry --rules {rules_path}")
    run(
        "job close_workspaces --workspaces 1 2 --month 2024-02 --archive --run-id close"
    )
    assert "published run close as version 2" in capsys.readouterr().out

    run(f"report ledger_wide --period 2024-02..2024-03 --out {tmp_path}/wide")
    wide_df = spark.read.parquet(f"{tmp_path}/wide")
    assert_rows_equal(wide_df, "workspace_id page_count_202403", [(1, None)])
    run("table billing_registry")
    assert "2024-02-29" in capsys.readouterr().out


def test_stream_processes_available_input_files(spark, run, tmp_path):
    (tmp_path / "feed").mkdir()
    samples = make_records("ts billable_bytes", (at("06-01"), GIB))
    write_rows(tmp_path / "feed" / "first.parquet", "storage_stats", samples)
    run(f"stream hosted_size --feed {tmp_path}/feed")
    assert_rows_equal(
        Warehouse(spark, tmp_path / "saved").current()[HOSTED_USAGE], "peak_gb", [(1,)]
    )


@pytest.mark.parametrize(
    "command", ["job monthly_billing", "job open_month --month June"]
)
def test_missing_and_invalid_options_are_rejected(run, command, capsys):
    with pytest.raises(SystemExit):
        run(command)
    assert "--month" in capsys.readouterr().err


def test_user_errors_exit_with_one_line_message(run):
    run("job open_month --month 2024-06 --run-id once")
    with pytest.raises(SystemExit, match="run 'once' is already published"):
        run("job open_month --month 2024-06 --run-id once")
    with pytest.raises(SystemExit, match="there are: billing_ledger"):
        run("table ledger")


def test_report_reads_from_spark_catalog_and_applies_filters(
    spark, tables_with, tmp_path
):
    tables = tables_with(
        case_artifacts=make_records(
            "workspace_id", (1,), (2,), artifact_id=5, kind="choice"
        ),
        case_documents=make_records(
            "workspace_id", (1,), (2,), artifact_id=9, choice_ids=[5]
        ),
    )
    for table_name in ("case_artifacts", "case_documents"):
        tables[table_name].createOrReplaceGlobalTempView(table_name)
    command = "report tagged_documents --catalog global_temp --tag choice_id=5 --workspace-ids 2"
    main([*command.split(), "--out", f"{tmp_path}/out"])
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/out"), "workspace_id artifact_id", [(2, 9)]
    )
