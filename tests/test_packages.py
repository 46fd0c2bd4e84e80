"""Tests for writing and verifying many packages on local and Hadoop-only filesystems."""

from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from casewright.sources import packages
from tests.helpers import assert_rows_equal, assert_dataframes_equal, settings_applied

PACKAGE_COUNT = 67


@pytest.fixture(params=["mounted", "store"])
def root(request, spark, tmp_path):
    """Return a local path or ViewFS URI for the ``packages`` directory under ``tmp_path``."""
    if request.param == "mounted":
        return f"{tmp_path}/packages"
    mount_table = f"store{uuid4().hex}"
    link_key = f"fs.viewfs.mounttable.{mount_table}.link./out"
    spark._jsc.hadoopConfiguration().set(link_key, tmp_path.as_uri())
    return f"viewfs://{mount_table}/out/packages"


@pytest.fixture
def workspaces(spark):
    return spark.range(PACKAGE_COUNT, numPartitions=2).toDF("workspace_id")


def test_manifests_are_written_in_parallel(spark, workspaces, root, tmp_path):
    packages.write_packages(workspaces, {"notes": workspaces.limit(0)}, root)
    partition_ids = {
        file.name.split("-")[1] for file in tmp_path.rglob("item=manifest/part-*")
    }
    assert len(partition_ids) >= min(spark.sparkContext.defaultParallelism, 4)
    assert (tmp_path / "packages/_SUCCESS").exists()
    expected = [(workspace_id, "notes", 0) for workspace_id in range(PACKAGE_COUNT)]
    assert_rows_equal(
        packages.read_manifests(spark, root),
        "workspace_id item_name row_count",
        expected,
    )


def test_file_listing_is_not_repeated_per_item(spark, workspaces, root):
    sc, job_group = spark.sparkContext, uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        packages.write_packages(workspaces, dict.fromkeys("abc", workspaces), root)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    task_counts = [stage.numTasks for stage in stages if stage]
    # Spark's file listing runs as a stage with one task per package. Mounted paths don't need it.
    assert task_counts
    assert task_counts.count(PACKAGE_COUNT) == (1 if root.startswith("viewfs:") else 0)


def test_large_workspace_is_split_across_files_without_data_loss(spark, root, tmp_path):
    df = spark.range(60_000, numPartitions=3).selectExpr(
        "CASE id % 100 WHEN 0 THEN 2L WHEN 1 THEN NULL ELSE 1L END AS workspace_id",
        "id DIV 2 AS value",
        "element_at(array('', NULL, 'é '), int(id % 3) + 1) AS text",
        "element_at(array(array(), NULL, array(named_struct('n', id))), int(id % 3) + 1) AS list",
        "timestamp_ntz'0001-01-01 00:00:00.000001' AS ts",
    )
    workspaces_df = spark.range(1, 3).toDF("workspace_id")
    items = {
        "numbers": df,
        "words": workspaces_df.withColumn("value", F.lit("not a number")),
    }
    with settings_applied(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
    ):
        packages.write_packages(workspaces_df, items, root)
    large_item_path = tmp_path / "packages/workspace=1/item=numbers"
    assert len(list(large_item_path.glob("part-*"))) == 3
    assert_dataframes_equal(
        spark.read.parquet(str(large_item_path)), df.filter("workspace_id = 1")
    )
    assert_rows_equal(
        packages.read_manifests(spark, root),
        "workspace_id item_name row_count",
        [(1, "numbers", 58_800), (2, "numbers", 600), (1, "words", 1), (2, "words", 1)],
    )


def test_compare_packages_detects_cross_tenant_rows(spark, root, tmp_path):
    workspaces_df = spark.range(1, 4).toDF("workspace_id")
    packages.write_packages(workspaces_df, {"notes": workspaces_df}, root)
    (part_file,) = tmp_path.glob("packages/workspace=1/item=notes/part-*")
    (tmp_path / "packages/workspace=2/item=notes/stray.parquet").write_bytes(
        part_file.read_bytes()
    )
    comparison_df = packages.compare_packages(root, {"notes": workspaces_df})
    assert_rows_equal(
        comparison_df,
        "workspace_id row_count faults",
        [(1, 1, 0), (2, 2, 1), (3, 1, 0)],
    )
