"""Helpers for running a file source stream until all available data is processed.

A job stores its checkpoint and results under one `output` directory and is safe to rerun: each run
processes only the files that earlier runs did not finish, and an interrupted run resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfwork.session import clone_session
from shelfwork.sources.stored import StoredTable
from shelfwork.sources.tables import SCHEMAS
from shelfwork.sources.workspace import materialize, create_empty_df

Transform = Callable[[DataFrame], DataFrame]

MAX_BYTES_PER_BATCH = 256 * 1024**3
STATE_MEMORY_MB = 512

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"


def read_parquet_stream(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Stream a Parquet directory with a warehouse table's schema, splitting a large backlog into micro-batches."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        .parquet(source)
    )


def build_rocksdb_session(spark: SparkSession, is_long_running: bool) -> SparkSession:
    """Clone the session and configure a RocksDB state store with bounded off-heap memory.

    Each batch checkpoints only its changelog. An `availableNow` run would exit before the periodic background
    snapshots, so it takes any that are due on commit and then unloads its state stores.
    """
    settings = {
        "providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "rocksdb.changelogCheckpointing.enabled": "true",
        "rocksdb.trackTotalNumberOfRows": "false",
        "rocksdb.boundedMemoryUsage": "true",
        "rocksdb.maxMemoryUsageMB": spark.conf.get(
            f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB", str(STATE_MEMORY_MB)
        ),
        "unloadOnCommit": str(not is_long_running).lower(),
    }
    return clone_session(
        spark,
        {f"{_STATE_STORE_PREFIX}.{name}": value for name, value in settings.items()},
    )


def deduplicate_stream(stream_df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Emit each key with its minimum value in the first batch that contains it. Requires the `update` output mode.

    `dropDuplicates` would send every row of a hot key to one task, whereas partial aggregation reduces them before the
    shuffle. A key is new if it has been seen at only one batch timestamp, which is preserved when a batch is replayed.
    """
    grouped = stream_df.select(
        key_col, value_col, F.current_timestamp().alias("seen_at")
    ).groupBy(key_col)
    seen_df = grouped.agg(
        F.min(value_col).alias(value_col),
        (F.min("seen_at") == F.max("seen_at")).alias("is_new"),
    )
    return seen_df.where("is_new").drop("is_new")


def append_stream(stream_df: DataFrame, output: str) -> DataFrame:
    """Append new rows to a Parquet sink exactly once, and return all rows written so far."""
    _run_streaming_query(
        stream_df.writeStream.format("parquet").option("path", f"{output}/rows"), output
    )
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        f"{output}/rows"
    )


def merge_stream(
    stream_df: DataFrame,
    output: str,
    summarize: Transform,
    combine: Transform,
    partition_by: str,
) -> DataFrame:
    """Merge each new micro-batch into the stored table at `<output>/table`, and return its contents.

    `summarize` transforms a batch into table rows. It runs as a batch query, so it can aggregate before joining,
    and adaptive query execution can split skewed keys; a streaming join supports neither. `combine` reduces new and
    existing rows to one per key. Only the partitions affected by a batch are rewritten, so `partition_by` must be
    derived from the key.
    """
    spark = stream_df.sparkSession
    schema = summarize(create_empty_df(spark, stream_df.schema)).schema
    table = StoredTable(spark, f"{output}/table", schema, partition_by=partition_by)
    for_each_batch(
        stream_df,
        output,
        lambda batch_df, batch_id: merge_batch(
            table, summarize(batch_df), batch_id, combine
        ),
    )
    return table.read()


def merge_batch(
    table: StoredTable, batch_df: DataFrame, batch_id: int, combine: Transform
) -> None:
    """Merge a batch into the affected partitions, unless it is already committed."""
    if not is_batch_committed(table, batch_id):
        batch_df = materialize(batch_df)
        table.rewrite(
            batch_df,
            lambda existing_df: combine(existing_df.unionByName(batch_df)),
            label=str(batch_id),
        )


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether a batch is already committed, to detect replays. Commits are labelled with their batch ID."""
    latest_commit = table.latest()
    return latest_commit is not None and int(latest_commit.label) >= batch_id


def for_each_batch(
    stream_df: DataFrame,
    output: str,
    write_batch: Callable[[DataFrame, int], None],
    poll_seconds: int | None = None,
) -> None:
    """Call `write_batch` with the new or updated rows and the ID of each pending micro-batch.

    If `poll_seconds` is set, keep polling for files at that interval until the query is stopped.
    """
    _run_streaming_query(
        stream_df.writeStream.outputMode("update").foreachBatch(write_batch),
        output,
        poll_seconds,
    )


def _run_streaming_query(
    writer: DataStreamWriter, output: str, poll_seconds: int | None = None
) -> None:
    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    query = (
        writer.option("checkpointLocation", f"{output}/progress")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
