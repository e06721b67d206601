"""Streaming sinks that append rows to a table or merge them into a store. Both allow concurrent reads.

Each sink processes all available data in micro-batches and then returns. Calling it again on the same
folder resumes from the checkpoint there, without data loss or duplicates.
"""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from macropanel.files import list_names
from macropanel.schemas import Table
from macropanel.sinks.store import Transaction, Snapshot, Store

POLL_SECONDS = 1


def append_rows(
    stream: DataFrame, folder: str, table: Table, *partition_by: str
) -> None:
    """Append each row of the stream to a Parquet table exactly once."""
    writer = (
        stream.select(*table.columns)
        .writeStream.format("parquet")
        .partitionBy(*partition_by)
    )
    with _managed_query(
        stream.sparkSession,
        writer.option("path", f"{folder}/{table.name}"),
        folder,
        table.name,
    ) as query:
        query.awaitTermination()


def read_appended(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read the rows of all batches committed by :func:`append_rows`."""
    return spark.read.schema(table.ddl).parquet(f"{folder}/{table.name}")


def merge_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    merge_batch: Callable[[Transaction, DataFrame], None],
) -> None:
    """Merge the stream into a store's tables, with one commit per micro-batch.

    Each batch is written to a journal, so it is computed only once even if the merge reads it
    repeatedly, and the stream can process the next batch during the merge. The batch ID is recorded
    as a high-water mark in the same commit as the batch's table updates.
    """
    spark = store.spark
    journal_dir = f"{store.root}/journals/{name}"
    # In a stream, current_timestamp() is the batch timestamp and stays the same if the batch is retried.
    # The offset keeps batch IDs increasing after a restart on a machine whose clock is behind.
    last_batch_id = max([store.note(name, 0), *_list_batch_ids(spark, journal_dir)])
    clock_offset_ms = max(0, last_batch_id + 1 - time.time_ns() // 10**6)
    journal_df = stream.withColumn(
        "batch", F.unix_millis(F.current_timestamp()) + clock_offset_ms
    )
    writer = (
        journal_df.writeStream.format("parquet")
        .option("path", journal_dir)
        .partitionBy("batch")
    )

    def merge_pending_batches(running: bool) -> None:
        for batch_id in _list_batch_ids(spark, journal_dir):
            if batch_id <= store.note(name, 0):
                continue
            batch_df = (
                spark.read.schema(journal_df.schema)
                .parquet(journal_dir)
                .filter(F.col("batch") == batch_id)
            )
            # The file sink commits batches atomically, so an uncommitted batch reads as empty.
            if not batch_df.isEmpty():
                with store.commit() as txn:
                    merge_batch(txn, batch_df.drop("batch"))
                    txn.set_note(name, batch_id)
            elif running:
                return

    with _managed_query(spark, writer, store.root, name) as query:
        while not query.awaitTermination(POLL_SECONDS):
            merge_pending_batches(running=True)
    merge_pending_batches(running=False)


def list_merged_journal_dirs(store: Snapshot) -> list[str]:
    """List the journal directories of batches that :func:`merge_batches` has already merged."""
    journals_root = f"{store.root}/journals"
    return [
        f"{journals_root}/{name}/batch={batch_id}"
        for name in list_names(store.spark, journals_root)
        for batch_id in _list_batch_ids(store.spark, f"{journals_root}/{name}")
        if batch_id <= store.note(name, 0)
    ]


def _list_batch_ids(spark: SparkSession, journal_dir: str) -> list[int]:
    return sorted(
        int(folder.removeprefix("batch=")) for folder in list_names(spark, journal_dir)
    )


@contextmanager
def _managed_query(
    spark: SparkSession, writer: DataStreamWriter, folder: str, name: str
) -> Iterator[StreamingQuery]:
    # A query copies the session config when it starts. These defaults apply unless the session overrides them:
    # state that is never evicted by a watermark should be kept on disk and partitioned across the whole cluster.
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        query = (
            writer.option("checkpointLocation", f"{folder}/progress/{name}")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
    try:
        yield query
    finally:
        query.stop()
