"""Exactly-once micro-batch writes to a warehouse, with a cost that scales with the batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casewright.primitives.skew import MAX_BROADCAST_KEYS, id_block
from casewright.sources.schemas import WORKSPACE
from casewright.sources.warehouse import Run, RunAlreadyPublished, Snapshot, Warehouse

# Reduces rows to one per key. Combining previous results with new rows must equal combining all
# rows at once, so that the table does not depend on arrival order or batch boundaries.
CombineFn = Callable[[DataFrame], DataFrame]

NUM_BUCKETS = 32
MAX_FOLDERS_PER_PARTITION = 48


def start_stream(
    name: str,
    feed: DataFrame,
    warehouse: Warehouse,
    apply_batch: Callable[[Run, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that commits each micro-batch as one warehouse run.

    The query triggers every ``interval`` or, without one, processes all available data and stops.
    After a restart Spark replays the last batch with the same batch ID. It is skipped if its run
    was already published and completed otherwise, so no data is lost or applied twice.
    """

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            run = warehouse.begin(f"{name}-{batch_id}")
        except RunAlreadyPublished:
            return
        apply_batch(run, batch_df)
        run.publish()

    checkpoint_dir = f"{warehouse.root}/checkpoints/{name}"
    if warehouse.published_by(f"{name}-0") and not warehouse.files.exists(
        checkpoint_dir
    ):
        raise RuntimeError(
            f"{checkpoint_dir} is gone, so new batches would pass for published ones"
        )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        feed.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


@contextmanager
def held(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a block, so it is computed only once."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def artifact_bucket(snapshot: Snapshot, name: str, buckets: int) -> Column:
    """Return a hash bucket label that co-locates nearby artifact IDs within a workspace.

    A batch's cost depends on the buckets it affects. The bucket count is fixed by the table's
    first batch.
    """
    suffix = f"-of-{buckets}"
    if not all(label.endswith(suffix) for label in snapshot.partition_labels(name)):
        raise ValueError(
            f"{name} was saved with another number of buckets than {buckets}"
        )
    bucket = F.pmod(F.xxhash64(WORKSPACE, id_block("artifact_id")), F.lit(buckets))
    return F.concat(bucket.cast("string"), F.lit(suffix))


def count_rows_by_partition(rows: DataFrame, partition: Column) -> dict[str, int]:
    """Return the row count for each partition label (a day, month or bucket) in ``rows``."""
    return dict(rows.groupBy(partition.cast("string")).count().collect())


def prefilter_by_keys(
    table_df: DataFrame, rows: DataFrame, keys: Sequence[str], size: int
) -> DataFrame:
    """Prefilter a table with a broadcast semi join on the key hashes of a batch of ``size`` rows.

    Rows are dropped during the scan, before any shuffle, though hash collisions can let unmatched
    rows through. If the batch is too large to broadcast, the table is returned unfiltered.
    """
    if size > MAX_BROADCAST_KEYS:
        return table_df
    key_hashes_df = F.broadcast(rows.select(F.xxhash64(*keys).alias("key_hash")))
    return table_df.join(
        key_hashes_df, F.xxhash64(*keys) == F.col("key_hash"), "left_semi"
    )


def repartition_for_write(rows: DataFrame, partition: Column) -> DataFrame:
    """Rebalance rows so that a small partition is written as one file and a large one as many."""
    labelled_df = rows.withColumn("_partition", partition)
    return labelled_df.hint("rebalance", "_partition").drop("_partition")


def append_new(
    run: Run, name: str, rows: DataFrame, keys: Sequence[str], partition: Column
) -> DataFrame:
    """Deduplicate rows by key, then append and return those not already in the table.

    Duplicates share a partition, so existing keys are read only from the affected partitions.
    """
    with held(rows):
        new_df = rows.dropDuplicates(list(keys))
        if name in run.base:
            partition_counts = count_rows_by_partition(rows, partition)
            existing_keys_df = run.base.partitions(name, partition_counts).select(*keys)
            existing_keys_df = prefilter_by_keys(
                existing_keys_df, rows, keys, sum(partition_counts.values())
            )
            new_df = new_df.join(existing_keys_df, list(keys), "left_anti")
        appended_df = run.append(
            name,
            repartition_for_write(new_df.select(rows.columns), partition),
            partition,
        )
    run.compact(name, MAX_FOLDERS_PER_PARTITION)
    return appended_df


def merge_partitions(
    run: Run, name: str, rows: DataFrame, partition: Column, combine_fn: CombineFn
) -> DataFrame:
    """Upsert rows by rewriting the affected partitions, and return those partitions' contents."""
    if name not in run.base:
        return run.replace_partitions(
            name, repartition_for_write(combine_fn(rows), partition), partition
        )
    with held(rows):
        existing_df = run.base.partitions(
            name, count_rows_by_partition(rows, partition)
        )
        merged_df = combine_fn(rows.unionByName(existing_df))
        return run.replace_partitions(
            name, repartition_for_write(merged_df, partition), partition
        )
