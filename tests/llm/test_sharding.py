"""Tests for sharding with a deterministic, invertible Feistel permutation."""

import zlib
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from casewright.llm import frames, queries
from casewright.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.helpers import (
    assert_rows_equal,
    assert_dataframes_equal,
    get_max_partition_fraction,
    collect_rows,
    read_rows,
    settings_applied,
)
from tests.llm.helpers import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)


def assert_shards_balanced_and_contiguous(sharded_df, num_shards):
    positions = [
        slot * num_shards + shard
        for shard, slot in collect_rows(sharded_df, "shard slot")
    ]
    assert sorted(positions) == list(range(len(positions)))


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 17, 1024, 1025])
def test_permutation_is_bijective_for_any_size(size):
    permutation = FeistelPermutation(size, seed=-3)
    positions = permutation.apply(range(size))
    assert (
        sorted(positions) == permutation.invert(positions).tolist() == list(range(size))
    )
    with pytest.raises(ValueError, match="are permuted"):
        permutation.apply([size])


def test_permutations_are_uncorrelated_across_seeds_and_support_large_sizes():
    indices = np.arange(10_000)
    permuted_indices = [
        FeistelPermutation(10_000, seed).apply(indices) for seed in (0, 1)
    ]
    assert np.abs(np.corrcoef([indices, *permuted_indices]) - np.eye(3)).max() < 0.04
    large_permutation = FeistelPermutation(10**17)
    assert (large_permutation.invert(large_permutation.apply(indices)) == indices).all()


def test_shards_sample_documents(spark, sample_data):
    data_dir = sample_data / "sf0.01"
    sharded_df = queries.shuffled_shards(spark, data_dir)
    texts = {
        row["doc_id"]: row["text"].encode() for row in read_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(sharded_df, "doc_id size text_crc32 law grown_shard", expected)
    assert_shards_balanced_and_contiguous(sharded_df, 24)
    row_numbers, shards, slots = np.array(
        collect_rows(sharded_df, "row_number shard slot")
    ).T
    assert (
        FeistelPermutation(len(texts)).invert(slots * 24 + shards) == row_numbers
    ).all()


def test_assignment_is_independent_of_partitioning_and_duplicate_texts_cause_no_skew(
    spark, like_a_cluster
):
    docs_df = spark.range(3000).selectExpr("id AS doc_id", "'same' AS text")
    with settings_applied(spark, {"spark.sql.shuffle.partitions": "3"}):
        repartitioned_result = assign_shards(docs_df.repartition(5), 7)
    assert_dataframes_equal(assign_shards(docs_df, 7), repartitioned_result)
    assert get_max_partition_fraction(assign_shards(docs_df, 7)) < 0.25


def test_heavily_duplicated_rows_are_numbered_across_partitions(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_TIED_ROWS", 20)
    docs_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, id, -(id % 3)) AS doc_id", "'x' AS text"
    )
    sharded_df = assign_shards(docs_df, 7)
    assert_shards_balanced_and_contiguous(sharded_df, 7)
    assert get_max_partition_fraction(sharded_df) < 0.25
    assert_dataframes_equal(
        sharded_df, assign_shards(docs_df.repartition(5, "doc_id"), 7)
    )


def test_texts_are_shuffled_once(spark, sample_data, like_a_cluster):
    sharded_df = assign_shards(
        spark.read.parquet(f"{sample_data}/sf0.001/documents.parquet"), 7
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        sharded_df._jdf.queryExecution(), "formatted"
    )
    exchanges = [node for node in plan.split("\n\n") if ") Exchange\n" in node]
    assert sum(frames.INPUT_ROW_COLUMN in node for node in exchanges) == 1


def test_handles_edge_case_rows(spark):
    rows = [
        (None, None),
        (None, None),
        (1, ""),
        (2, "a"),
        (2, "a"),
        (2, "b"),
        (3, "x" * 10**6),
    ]
    sharded_df = assign_shards(
        with_conflicting_columns(table(spark, rows), "shard", "SLOT"), 24
    )
    assert_rows_equal(sharded_df, "doc_id text", rows)
    assert_shards_balanced_and_contiguous(sharded_df, 24)
    assert_conflicting_columns_preserved(sharded_df)
    assert assign_shards(table(spark, []), 24).isEmpty()


def test_writes_each_shard_in_slot_order(spark, tmp_path, like_a_cluster):
    write_shards(assign_shards(spark.range(100), 3, key=["id"]), f"{tmp_path}/shards")
    slots_by_shard = defaultdict(list)
    for file in sorted(tmp_path.glob("shards/*/*.parquet")):
        slots_by_shard[file.parent.name] += (
            pq.ParquetFile(file).read()["slot"].to_pylist()
        )
    assert slots_by_shard == {
        f"shard={shard}": list(range(size)) for shard, size in enumerate([34, 33, 33])
    }
