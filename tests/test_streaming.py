"""Test that stream results are independent of arrival order, batch boundaries and restarts."""

import os
import random
from contextlib import suppress
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from casewright import FolderTables, Warehouse
from casewright.sources.schemas import SCHEMAS
from casewright.sources.warehouse import Run
from casewright.statements import load_statement
from casewright.streaming import audit, sink, usage
from casewright.streaming.feeds import replay_table, read_folder_stream
from tests.helpers import (
    GIB,
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    at,
    edit,
    read_rows,
    make_records,
    write_rows,
)

# Stream name -> (source table, start function, function that reads the result from a snapshot).
STREAMS = {
    "stream_audit_ingest": (
        "audit_records",
        audit.start_audit_ingest,
        lambda snapshot: audit.summarize_arrivals(snapshot[audit.LANDED_AUDIT]),
    ),
    "stream_latest_coding": (
        "audit_records",
        audit.start_latest_coding,
        audit.latest_coding,
    ),
    "stream_mass_edit_alerts": (
        "audit_records",
        audit.start_mass_edit_alerts,
        lambda snapshot: snapshot[audit.MASS_EDIT_ALERTS],
    ),
    "stream_review_sessions": (
        "audit_records",
        audit.start_review_sessions,
        lambda snapshot: snapshot[audit.SESSIONS],
    ),
    "stream_hosted_size": (
        "storage_stats",
        usage.start_hosted_size,
        lambda snapshot: snapshot[usage.HOSTED_USAGE],
    ),
    "stream_imaged_pages": (
        "audit_records",
        usage.start_imaged_pages,
        lambda snapshot: snapshot[usage.IMAGING_USAGE],
    ),
    "stream_translation_units": (
        "case_artifacts",
        usage.start_translation_units,
        lambda snapshot: snapshot[usage.TRANSLATION_USAGE],
    ),
}


@pytest.fixture
def inbox(tmp_path_factory):
    return tmp_path_factory.mktemp("inbox")


def run_stream_to_completion(start_query, warehouse, input_dir, table_name):
    stream_df = read_folder_stream(
        warehouse.spark, input_dir, SCHEMAS[table_name], files_per_batch=1
    )
    start_query(stream_df, warehouse).awaitTermination()


@pytest.mark.parametrize("name", STREAMS)
def test_matches_sql_with_out_of_order_input_and_crashes(
    sample_warehouse, sample_data, inbox, name
):
    table_name, start_query, read_result = STREAMS[name]
    rng = random.Random(2)
    rows = read_rows(sample_data / "sf0.001", table_name)
    if table_name != "case_artifacts":
        rows += rng.sample(rows, len(rows) // 3)
    rng.shuffle(rows)
    for part in range(3):
        write_rows(inbox / f"{part}.parquet", table_name, rows[part::3])

    original_publish = Run.publish
    crash_points = ["none", "before publishing", "after publishing", "none"]

    def publish_or_crash(run):
        crash_point = crash_points.pop(0)
        if crash_point != "before publishing":
            original_publish(run)
        if crash_point != "none":
            raise SimulatedCrash(crash_point)

    with patch.object(Run, "publish", publish_or_crash):
        for _ in range(3):
            with suppress(StreamingQueryException):
                run_stream_to_completion(
                    start_query, sample_warehouse, inbox, table_name
                )

    snapshot = sample_warehouse.current()
    assert (crash_points, snapshot.version) == ([], 3)
    assert (
        assert_matches_sql(
            read_result(snapshot), sample_data / "sf0.001", load_statement(name)
        )
        > 0
    )


def test_late_record_merges_sessions_across_month_boundary(warehouse_with, inbox):
    warehouse = warehouse_with()

    def ingest_batch(*view_events):
        rows = make_records("audit_id ts", *view_events, user_id=5, action_code=1)
        write_rows(
            inbox / f"{warehouse.current().version}.parquet", "audit_records", rows
        )
        run_stream_to_completion(
            audit.start_review_sessions, warehouse, inbox, "audit_records"
        )
        return warehouse.current()[audit.SESSIONS]

    january_ts = at("01-01")
    may_ts = at("05-31 23:45")
    june_ts = at("06-01 00:45")
    assert ingest_batch((1, january_ts), (2, may_ts), (3, june_ts)).count() == 3
    expected = [(january_ts, january_ts, 1), (may_ts, june_ts, 3)]
    assert_rows_equal(
        ingest_batch((4, at("06-01 00:15"))), "started_at ended_at view_count", expected
    )
    assert_rows_equal(
        ingest_batch((4, at("06-01 00:15"))), "started_at ended_at view_count", expected
    )
    january_df = warehouse.current().partitions(
        audit.SESSIONS, ["2024-01-01_to_2024-01-01"]
    )
    assert january_df.count() == 1
    assert all("review-sessions-0/" in file for file in january_df.inputFiles())


def test_file_with_old_modification_time_is_processed(warehouse_with, inbox):
    warehouse = warehouse_with()
    for size_gib, timestamp in [(1, at("06-20")), (2, at("06-01"))]:
        path = inbox / f"{size_gib}.parquet"
        write_rows(
            path,
            "storage_stats",
            make_records("ts billable_bytes", (timestamp, size_gib * GIB)),
        )
        os.utime(path, (timestamp.timestamp(), timestamp.timestamp()))
        run_stream_to_completion(
            usage.start_hosted_size, warehouse, inbox, "storage_stats"
        )
    assert_rows_equal(
        warehouse.current()[usage.HOSTED_USAGE], "peak_gb latest_gb", [(2, 1)]
    )


def test_stream_fails_to_start_when_checkpoint_is_missing(warehouse_with, inbox):
    warehouse = warehouse_with()
    warehouse.begin("hosted-size-0").publish()
    with pytest.raises(RuntimeError, match="is gone"):
        run_stream_to_completion(
            usage.start_hosted_size, warehouse, inbox, "storage_stats"
        )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_appended_folders_are_compacted(spark, tmp_path, monkeypatch, broadcast_limit):
    monkeypatch.setattr(sink, "MAX_FOLDERS_PER_PARTITION", 2)
    monkeypatch.setattr(sink, "MAX_BROADCAST_KEYS", broadcast_limit)
    warehouse = Warehouse(spark, tmp_path)
    for size in range(1, 5):
        run = warehouse.begin(f"batch-{size}")
        appended_df = sink.append_new(run, "t", spark.range(size), ["id"], F.lit("all"))
        assert_rows_equal(appended_df, "id", [(size - 1,)])
        snapshot = run.publish()
    assert len(snapshot.tables["t"].folders["all"]) == 2
    assert_rows_equal(snapshot["t"], "id", [(0,), (1,), (2,), (3,)])
    assert warehouse.published_by("batch-2")["t"].count() == 2


def test_latest_coding_has_one_row_per_key_after_many_batches(warehouse_with, inbox):
    warehouse = warehouse_with()
    for batch_id in range(20):
        edit_event = (
            batch_id,
            batch_id % 2 * 5000,
            at(f"06-{20 - batch_id:02}"),
            edit(7, batch_id + 1),
        )
        rows = make_records("audit_id artifact_id ts details", edit_event)
        write_rows(inbox / f"{batch_id:02}.parquet", "audit_records", rows)
    run_stream_to_completion(
        audit.start_latest_coding, warehouse, inbox, "audit_records"
    )
    snapshot = warehouse.current()
    assert_rows_equal(
        snapshot[audit.LATEST_CODING], "artifact_id set_choice_id", [(0, 1), (5000, 2)]
    )
    rewritten_flags = [
        f"/{snapshot.run_id}/" in file
        for file in snapshot[audit.LATEST_CODING].inputFiles()
    ]
    assert sorted(rewritten_flags) == [False, True]
    with pytest.raises(ValueError, match="another number of buckets"):
        run_stream_to_completion(
            partial(audit.start_latest_coding, buckets=7),
            warehouse,
            inbox,
            "audit_records",
        )


@pytest.mark.parametrize(
    ("start", "action"),
    [
        (audit.start_audit_ingest, 1),
        (audit.start_review_sessions, 1),
        (audit.start_mass_edit_alerts, 4),
        (usage.start_imaged_pages, 13),
    ],
)
def test_small_batch_reads_only_affected_partitions(
    warehouse_with, inbox, start, action
):
    june_rows = [(day, day * 5000, at(f"06-{day:02} 12:00")) for day in range(1, 31)]
    applications = [{"app": "Processing", "installed": True}]
    warehouse = warehouse_with(
        workspace_directory=make_records("applications", (applications,)),
        case_documents=make_records(
            "image_count artifact_id sent_at", *june_rows, processing_file_id=1
        ),
    )

    def ingest_batch(*rows):
        records = make_records(
            "audit_id artifact_id ts", *rows, user_id=5, action_code=action
        )
        write_rows(inbox / f"{len(rows)}.parquet", "audit_records", records)
        run_stream_to_completion(start, warehouse, inbox, "audit_records")

    ingest_batch(*june_rows)
    row_counts, original_read = [], warehouse.read

    def count_and_read(*args):
        row_counts.append(original_read(*args).count())
        return original_read(*args)

    with patch.object(warehouse, "read", count_and_read):
        ingest_batch((99, 5000, at("06-02 12:01")))
    assert 0 < max(row_counts) <= 4


def test_multi_file_table_is_replayed_without_staging(spark, tmp_path):
    table_dir = tmp_path / "storage_stats.parquet"
    table_dir.mkdir()
    for part in range(6):
        rows = make_records("ts billable_bytes", (at("06-01"), part * GIB))
        write_rows(table_dir / f"{part}.parquet", "storage_stats", rows)
    warehouse = Warehouse(spark, tmp_path / "saved")
    stream_df = replay_table(
        FolderTables(spark, tmp_path), "storage_stats", str(tmp_path / "staging")
    )
    usage.start_hosted_size(stream_df, warehouse).awaitTermination()
    assert warehouse.current().version == 3
    assert not (tmp_path / "staging").exists()
    assert_rows_equal(
        warehouse.current()[usage.HOSTED_USAGE], "peak_gb latest_gb", [(5, 5)]
    )


def test_staged_replay_preserves_row_order(spark, tmp_path):
    stream_df = replay_table(
        {"t": spark.range(0, 90, 1, 6)}, "t", str(tmp_path / "staging")
    )
    warehouse = Warehouse(spark, tmp_path / "saved")
    query = sink.start_stream(
        "copy", stream_df, warehouse, lambda run, batch_df: run.save("t", batch_df)
    )
    query.awaitTermination()
    for batch_id in range(3):
        batch_df = warehouse.published_by(f"copy-{batch_id}")["t"]
        assert_rows_equal(
            batch_df, "id", list(zip(range(30 * batch_id, 30 * batch_id + 30)))
        )
