"""Tests for snapshots, shards, load files and table sources."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from casewright import CatalogTables, Warehouse
from casewright.sources import load_files
from casewright.sources.scratch import materialize
from casewright.sources.shards import scan_shards, write_shards
from casewright.sources.warehouse import ConcurrentRun, RunAlreadyPublished
from tests.helpers import assert_rows_equal, collect_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path, {"source_only": spark.range(9)})


def get_run_id_and_counts(snapshot):
    return snapshot.run_id, snapshot["a"].count(), snapshot["b"].count()


def test_publish_is_atomic_across_tables(spark, warehouse):
    warehouse.publish({"a": spark.range(1), "b": spark.range(1)}, "first")
    warehouse.begin("second").save("a", spark.range(2))
    assert get_run_id_and_counts(warehouse.current()) == ("first", 1, 1)
    assert warehouse.published_by("second") is None

    warehouse.publish({"a": spark.range(2), "b": spark.range(2)}, "second")
    assert get_run_id_and_counts(warehouse.current()) == ("second", 2, 2)
    assert get_run_id_and_counts(warehouse.published_by("first")) == ("first", 1, 1)
    assert warehouse.current()["source_only"].count() == 9


def test_restart_reuses_complete_tables_and_ignores_partial_writes(
    spark, warehouse, tmp_path
):
    warehouse.begin("run").save("a", spark.range(1))
    partial_write_dir = tmp_path / "runs/run/1/b/attempt-1"
    partial_write_dir.mkdir(parents=True)
    # Simulate a corrupt file left behind by a killed writer.
    (partial_write_dir / "part-0.parquet").write_text("cut off")
    snapshot = warehouse.publish({"a": spark.range(5), "b": spark.range(2)}, "run")
    assert get_run_id_and_counts(snapshot) == ("run", 1, 2)


def test_restart_recomputes_tables_after_another_run_publishes(spark, warehouse):
    warehouse.begin("slow").save("a", spark.range(1))
    warehouse.publish({"b": spark.range(2)}, "fast")
    assert get_run_id_and_counts(warehouse.publish({"a": spark.range(3)}, "slow")) == (
        "slow",
        3,
        2,
    )


def test_restart_with_different_arguments_is_rejected(warehouse):
    warehouse.begin("run", month="May")
    with pytest.raises(ValueError, match="began with other arguments.*May"):
        warehouse.begin("run", month="June")
    assert warehouse.begin("run", month="May").publish().run_id == "run"


def test_published_and_conflicting_runs_are_rejected(warehouse):
    stale_run = warehouse.begin("slow")
    warehouse.begin("fast").publish()
    with pytest.raises(ConcurrentRun):
        stale_run.publish()
    with pytest.raises(RunAlreadyPublished):
        warehouse.begin("fast")
    with pytest.raises(ValueError, match="run id"):
        warehouse.begin("../elsewhere")


def test_current_returns_latest_version(warehouse):
    for version in range(18):
        assert warehouse.current().version == version
        warehouse.begin().publish()


def test_partitions_are_appended_or_replaced(spark, warehouse):
    partition_key = F.col("id") % 3
    for batch_df in (spark.range(0, 3), spark.range(3, 5)):
        run = warehouse.begin()
        run.append("t", batch_df, partition_key)
        snapshot = run.publish()
    assert_rows_equal(snapshot.partitions("t", ["0"]), "id", [(0,), (3,)])

    run = warehouse.begin()
    run.replace_partitions("t", spark.range(6, 7), partition_key, dropping=["1"])
    assert_rows_equal(run.publish()["t"], "id", [(2,), (6,)])


def test_save_split_leaves_unused_tables_empty(spark, warehouse):
    run = warehouse.begin("split")
    run.save_split(spark.range(4), F.lit("a"), ["a", "b"])
    assert get_run_id_and_counts(run.publish()) == ("split", 4, 0)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_trial_warehouses_are_deleted_on_exit(spark):
    root_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        Warehouse.trial(spark, {}).root
    )
    fs = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
    was_registered = fs.cancelDeleteOnExit(root_path.getParent())
    assert was_registered


def test_scan_reads_only_selected_shards(spark, tmp_path):
    schema = "workspace_id long, server string"
    rows = [
        (1, "db/1: a "),
        (1, "db/1: a "),
        (2, "db/1: a "),
        (3, ""),
        (4, "007"),
        (5, "broken"),
    ]
    root = str(tmp_path / "shards")
    write_shards(spark.createDataFrame(rows, schema), root, "server")
    # Add a deliberately corrupt file that would fail the scan if its shard were read.
    Path(root, "server=broken", "extra.parquet").write_text("not parquet")
    selected_keys = [
        (1, "db/1: a "),
        (1, "db/1: a "),
        (3, ""),
        (4, "007"),
        (6, "absent"),
    ]
    selection_df = spark.createDataFrame(selected_keys, schema)
    scanned_df = scan_shards(root, "workspace_id long", selection_df, "server")
    assert_rows_equal(scanned_df, "workspace_id server", selected_keys[:4])


def test_scan_supports_numeric_shard_keys(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, 7), (1, 8), (2, 7)], "workspace_id long, production_id long"
    )
    root = str(tmp_path / "shards")
    write_shards(df, root, "production_id")
    selection_df = df.filter("workspace_id = 1 AND production_id = 7")
    scanned_df = scan_shards(
        root, "workspace_id long", selection_df, "production_id", df.columns
    )
    assert_rows_equal(scanned_df, "*", [(1, 7)])


def test_load_files_round_trip_arbitrary_text(spark, tmp_path):
    rng = random.Random(3)
    # Synthetic edge cases: delimiters, quotes, line breaks and non-ASCII characters.
    tokens = [
        "^",
        "^",
        "|",
        "\n",
        "\r\n",
        "\r",
        " ",
        '"',
        "\\",
        "#",
        ",",
        "\t",
        "é",
        "📎",
        "a",
    ]

    def random_text():
        return "".join(rng.choices(tokens, k=rng.randrange(6))) or None

    rows = [(random_text(), random_text(), random_text()) for _ in range(3000)] + [
        ("x" * 100_000, None, None)
    ]
    df = spark.createDataFrame(rows, "a string, b string, c string")
    path = tmp_path / "volumes"
    load_files.write_load_file(df, str(path))
    loaded_df = load_files.read_load_file(spark, str(path), df.columns)
    assert_rows_equal(loaded_df, "*", [(*row, None) for row in rows])

    header = b"^a^|^b^|^c^\n"
    volumes = [volume.read_bytes() for volume in sorted(path.glob("part-*"))]
    assert all(volume.startswith(header) for volume in volumes)
    lines = collect_rows(
        df.select(load_files.format_load_file_line(load_files.format_fields(df)))
    )
    written_text = b"".join(volume.removeprefix(header) for volume in volumes).decode()
    assert written_text == "".join(f"{line}\n" for (line,) in lines)


def test_load_file_with_mismatched_header_is_rejected(spark, tmp_path):
    path = tmp_path / "swapped.dat"
    path.write_text("^b^|^a^\n^1^|^2^\n")
    with pytest.raises(Exception, match="header"):
        load_files.read_load_file(spark, str(path), ["a", "b"]).collect()


def test_catalog_tables_conform_to_declared_schema(spark):
    stored_schema = (
        "term_id int, doc_id int, report_id int, workspace_id int, extra string"
    )
    spark.createDataFrame(
        [(4, 3, 2, 1, "x")], stored_schema
    ).createOrReplaceGlobalTempView("term_links")
    links_df = CatalogTables(spark, "global_temp")["term_links"]
    assert collect_rows(links_df) == [(1, 2, 3, 4)]
    assert {dtype for _, dtype in links_df.dtypes} == {"bigint"}
