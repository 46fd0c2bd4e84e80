"""Tests for exporting workspaces as packages."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from casewright.plans.handover.jobs import hand_over_workspaces
from casewright.sources import packages
from tests.helpers import (
    SimulatedCrash,
    assert_rows_equal,
    assert_dataframes_equal,
    collect_rows,
    make_records,
)


@pytest.fixture
def warehouse(warehouse_with):
    custodians = [{"full_name": "Ann", "admin_tag": ""}]
    documents = [
        (1, 10, "N1", custodians),
        (1, 11, "", []),
        (1, 12, None, None),
        (2, 10, "N1", custodians),
    ]
    return warehouse_with(
        case_documents=make_records(
            "workspace_id artifact_id control_number custodians", *documents
        ),
        case_artifacts=make_records(
            "workspace_id", (1,), (2,), artifact_id=5, artifact_name="fraud"
        ),
        term_links=make_records(
            "workspace_id", (1,), (1,), (2,), report_id=4, doc_id=10, term_id=5
        ),
    )


def test_restarted_export_writes_each_tenant_row_exactly_once(
    spark, warehouse, tmp_path, monkeypatch
):
    write_item = packages._write_item

    def write_or_crash(root, name, df):
        if name == "case_files":
            raise SimulatedCrash
        write_item(root, name, df)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(packages, "_write_item", write_or_crash)
        hand_over_workspaces(warehouse, [1, 3], str(tmp_path), "export")
    assert not [*tmp_path.rglob("item=manifest"), *tmp_path.rglob("_SUCCESS")]

    result = hand_over_workspaces(warehouse, [1, 3], str(tmp_path), "export")
    assert_rows_equal(result.groupBy("workspace_id").count(), "*", [(1, 9), (3, 9)])
    assert_rows_equal(
        result.filter("row_count > 0"),
        "item_name row_count distinct_count",
        [
            ("case_artifacts", 1, 1),
            ("case_documents", 3, 3),
            ("term_links", 2, 1),
            ("search_term_report", 1, 1),
            ("custodians_per_document", 1, 1),
        ],
    )
    package_path = Path(dict(collect_rows(result, "workspace_id package"))[1])
    delivered_path = package_path.rename(tmp_path / "delivered")
    expected_df = warehouse.source["case_documents"].filter("workspace_id = 1")
    assert_dataframes_equal(
        spark.read.parquet(f"{delivered_path}/item=case_documents"), expected_df
    )
    assert spark.read.parquet(f"{delivered_path}/item=manifest").count() == 9
    assert not list(tmp_path.rglob("workspace=2"))


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.filter("artifact_id > 10"),
        lambda df: df.union(df),
        lambda df: df.fillna("", ["control_number"]),
        lambda df: df.withColumn("custodians", F.coalesce("custodians", F.array())),
    ],
    ids=["lost", "doubled", "null text", "null list"],
)
def test_manifest_is_not_written_for_corrupted_package(
    warehouse, tmp_path, monkeypatch, damage
):
    write_item = packages._write_item
    documents_df = warehouse.source["case_documents"]
    monkeypatch.setattr(
        packages,
        "_write_item",
        lambda root, name, df: write_item(root, name, damage(df)),
    )
    with pytest.raises(packages.PackageVerificationError, match="item=documents"):
        packages.write_packages(
            documents_df, {"documents": documents_df}, str(tmp_path)
        )
    assert not list(tmp_path.rglob("item=manifest"))
