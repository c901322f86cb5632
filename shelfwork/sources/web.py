"""Distributed URL fetching on Spark executors."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwork.functions.urls import host
from shelfwork.sources import web_client
from shelfwork.sources.tables import SCHEMAS
from shelfwork.sources.web_client import WebClient
from shelfwork.sources.workspace import materialize

# Serialize the client module with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(web_client)


def fetch_urls(urls_df: DataFrame, client: WebClient, first_id: int) -> DataFrame:
    """Eagerly fetch each distinct HTTP or HTTPS `url` and return one fetch log row per attempt.

    Each host's URLs are hashed into one bucket per allowed connection. A bucket runs in a single task, so the
    rate limit holds across the cluster. Responses are streamed out and checkpointed, so reading the result
    again does not repeat any requests.
    """
    schema = StructType.fromDDL(SCHEMAS["web_fetches"])[1:]
    arrow_schema = to_arrow_schema(schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        url_rows = (row for batch in batches for row in batch.to_pylist())
        for host_name, host_rows in groupby(url_rows, itemgetter("host")):
            for attempt in client.visit(host_name, map(itemgetter("url"), host_rows)):
                yield pa.record_batch(
                    [[value] for value in attempt], schema=arrow_schema
                )

    # Queued URLs are untrusted input from crawled pages, so other schemes such as file: must never be opened.
    http_urls_df = (
        urls_df.select("url").where(F.col("url").rlike(r"(?i)\Ahttps?://")).distinct()
    )
    bucket = F.pmod(F.xxhash64("url"), F.lit(client.connections_per_host))
    num_partitions = int(urls_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitioned_df = http_urls_df.withColumn("host", host(F.col("url"))).repartition(
        num_partitions, "host", bucket
    )
    attempts_df = partitioned_df.sortWithinPartitions("host", "url").mapInArrow(
        fetch_partition, schema
    )
    return materialize(
        attempts_df.select(
            (F.monotonically_increasing_id() + first_id).alias("fetch_id"), "*"
        )
    )
