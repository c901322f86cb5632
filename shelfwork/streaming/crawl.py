"""Streaming jobs over a running crawl. `source` is the input directory for new fetch log rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.urls import host
from shelfwork.operators.dedupe import last_per_key
from shelfwork.operators.joins import anti_join
from shelfwork.operators.pages import (
    COPY_ORDER,
    GATEWAY_TIMEOUT,
    LINKS,
    SUCCESS,
    current_copies,
    current_pages,
    extract_parts,
    explode_with_position,
)
from shelfwork.operators.vehicles import (
    RECORD_SCHEMA,
    VEHICLE,
    vehicle_records,
    with_vehicle_fields,
)
from shelfwork.sources.stored import StoredTable, partition_by_hash, partition_by_week
from shelfwork.sources.workspace import materialize
from shelfwork.streaming.runs import (
    append_stream,
    deduplicate_stream,
    for_each_batch,
    is_batch_committed,
    build_rocksdb_session,
    merge_stream,
    merge_batch,
    read_parquet_stream,
)

# A crawl processes only a few sites at a time, so URL tables are partitioned by scheme and host.
_PARTITION_BY_SITE = partition_by_hash("substring_index(url, '/', 3)")


def resume_extraction(spark: SparkSession, *, source: str, output: str) -> DataFrame:
    """Extract and append the links of newly fetched pages, resuming from the last checkpoint."""
    pages_df = extract_parts(read_parquet_stream(spark, source, "web_fetches"), [LINKS])
    links_df = explode_with_position(
        pages_df, F.filter(LINKS.name, lambda link: link.tag == "a")["target"], "target"
    )
    return append_stream(
        links_df.select("fetch_id", "pos", F.col("url").alias("page_url"), "target"),
        output,
    )


def stream_dedupe_urls(
    spark: SparkSession, *, source: str, output: str, poll_seconds: int | None = None
) -> DataFrame:
    """Deduplicate requested URLs. The state is checkpointed in `output`, so use a separate directory per crawl.

    Each batch looks up only its own URLs. The state is copied to the executors on every start, so for frequent small
    batches keep the job running with `poll_seconds`.
    """
    url_table = StoredTable(spark, f"{output}/table", "url string, fetch_id bigint")

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(url_table, batch_id):
            # A replayed batch must still be consumed for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            url_table.append(batch_df, label=str(batch_id))

    stream_df = read_parquet_stream(
        build_rocksdb_session(spark, poll_seconds is not None), source, "web_fetches"
    )
    for_each_batch(
        deduplicate_stream(stream_df, "url", "fetch_id"),
        output,
        append_batch,
        poll_seconds,
    )
    return url_table.read()


def stream_vehicle_records(
    spark: SparkSession, *, source: str, output: str
) -> DataFrame:
    """Keep a table of vehicle records in sync with the latest successful fetch of each URL.

    A second table, `latest_copies`, tracks when each URL was last fetched. A page without a vehicle deletes its
    URL's record, and that table prevents an older, late-arriving vehicle page from reinserting it.
    """
    stream_df = read_parquet_stream(spark, source, "web_fetches")
    version_schema = stream_df.select("url", *COPY_ORDER).schema
    records_table = StoredTable(
        spark, f"{output}/table", RECORD_SCHEMA, partition_by=_PARTITION_BY_SITE
    )
    versions_table = StoredTable(
        spark,
        f"{output}/latest_copies",
        version_schema,
        partition_by=_PARTITION_BY_SITE,
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        """Commit the records first, so a replay after a failure between the two commits selects the same pages."""
        latest_df = materialize(current_copies(batch_df))
        stored_versions_df = versions_table.read(
            versions_table.partitions_of(latest_df)
        ).select("url", F.struct(*COPY_ORDER).alias("known"))
        pages_df = current_pages(batch_df, [VEHICLE], latest_df).join(
            stored_versions_df, "url", "left"
        )
        updates_df = materialize(
            pages_df.where(
                F.col("known").isNull() | (F.col("known") < F.struct(*COPY_ORDER))
            )
        )
        if not is_batch_committed(records_table, batch_id):
            new_records_df = vehicle_records(with_vehicle_fields(updates_df))
            records_table.rewrite(
                updates_df,
                lambda existing_df: anti_join(
                    existing_df, updates_df, ["url"]
                ).unionByName(new_records_df),
                str(batch_id),
            )
        merge_batch(
            versions_table,
            updates_df.to(version_schema),
            batch_id,
            lambda df: last_per_key(df, ["url"], COPY_ORDER),
        )

    # Column pruning does not apply inside foreachBatch, so drop the images to avoid reading them on every pass.
    for_each_batch(stream_df.drop("content"), output, upsert_batch)
    return records_table.read()


def stream_fetch_errors(spark: SparkSession, *, source: str, output: str) -> DataFrame:
    """Count fetches, failures and gateway timeouts per host and event-time hour, including late-arriving rows."""

    def aggregate_by_host_hour(df: DataFrame) -> DataFrame:
        counts = (
            F.sum(name).alias(name) for name in ("fetches", "failures", "timeouts")
        )
        return df.groupBy("host", "hour_start").agg(*counts)

    def summarize(fetches_df: DataFrame) -> DataFrame:
        # Build the timestamp from the date and hour, because date_trunc would convert through the session time zone.
        midnight = F.col("fetched_at").cast("date").cast("timestamp_ntz")
        status = F.col("http_status")
        return aggregate_by_host_hour(
            fetches_df.select(
                host(F.col("url")).alias("host"),
                F.timestamp_add("HOUR", F.hour("fetched_at"), midnight).alias(
                    "hour_start"
                ),
                F.lit(1).alias("fetches"),
                (~status.eqNullSafe(SUCCESS)).cast("int").alias("failures"),
                status.eqNullSafe(GATEWAY_TIMEOUT).cast("int").alias("timeouts"),
            )
        )

    stream_df = read_parquet_stream(spark, source, "web_fetches")
    return merge_stream(
        stream_df,
        output,
        summarize,
        aggregate_by_host_hour,
        partition_by_week("date(hour_start)"),
    )
