"""A snapshot of one page body per URL, bucketed so that lookups never shuffle the bodies."""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.operators.bloom import keep_keys
from shelfwork.operators.joins import estimate_size_bytes, force_shuffle_join
from shelfwork.operators.pages import current_bodies
from shelfwork.sources import folders
from shelfwork.sources.stored import REPLACE, ROWS, TableCommit, StoredTable
from shelfwork.sources.tables import SCHEMAS
from shelfwork.sources.workspace import materialize

TARGET_FILE_BYTES = 32 * 1024**2
MIN_BUCKETS = 4
WRITER_BYTES = 128 * 1024**2
LOOKUP_BYTES = 32 * 1024**2

_SCHEMA = f"{SCHEMAS['web_fetches']}, body_bytes bigint"


def choose_bucket_count(log_bytes: int) -> int:
    """Choose a bucket count n such that each bucket holds about n * `TARGET_FILE_BYTES` of the stored log."""
    return max(math.isqrt(log_bytes // TARGET_FILE_BYTES), MIN_BUCKETS)


class PageSnapshot:
    """A stored table of each URL's current fetch, bucketed by URL. It can be used in place of the fetch log.

    Body sizes are precomputed as `body_bytes`, so reports do not need to read the bodies.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.table = StoredTable(spark, folder, _SCHEMA)

    def replace(self, fetches: DataFrame, buckets: int) -> None:
        """Overwrite the snapshot, shuffling each body once to a write task for its bucket.

        Write tasks sort uncompressed pages, so the measured page size determines the number of tasks per bucket:
        each handles up to about `WRITER_BYTES` and writes one file.
        """
        body_bytes = F.coalesce(F.octet_length("content"), F.octet_length("html")).cast(
            "long"
        )
        bodies = (
            current_bodies(fetches)
            .withColumn("body_bytes", body_bytes)
            .select(*self.table.schema.names)
        )
        # Partitions and buckets use the same hash, so a multiple of the bucket count maps each partition to one bucket.
        num_partitions = buckets * max(
            math.ceil(estimate_size_bytes(bodies) / (buckets * WRITER_BYTES)), 1
        )
        with self.table.change(REPLACE, label=str(buckets)) as commit, self._declared(
            commit
        ) as table_name:
            commit.schema = self.table.schema
            bodies.repartition(num_partitions, "url").write.insertInto(table_name)

    def read(self) -> DataFrame:
        """Return the pages. Joins and aggregations on url do not shuffle them, and point lookups scan one bucket."""
        with self._declared(self._latest()) as table_name:
            return self.spark.table(table_name)

    def look_up(self, urls: DataFrame) -> DataFrame:
        """Return each distinct `url` with its page columns and a `found` flag. Only the URLs are shuffled.

        Each bucket's task holds its URLs in a hash table that cannot spill, so a URL list larger than
        `LOOKUP_BYTES` per bucket falls back to a non-bucketed lookup.
        """
        buckets = int(self._latest().label)
        wanted = materialize(urls.select("url").distinct())
        if estimate_size_bytes(wanted) <= buckets * LOOKUP_BYTES:
            pages = self.read().join(
                wanted.repartition(buckets, "url").hint("shuffle_hash"), "url", "right"
            )
        else:
            pages = self._match_long_list(wanted)
        return pages.withColumn("found", F.col("fetch_id").isNotNull())

    def _match_long_list(self, wanted: DataFrame) -> DataFrame:
        """Shuffle only the URLs to find which are stored, then filter the pages map-side."""
        pages = self.table.read()
        stored_urls = force_shuffle_join(
            pages.select("url", F.lit(True).alias("is_stored"))
        )
        flagged_urls = materialize(wanted.join(stored_urls, "url", "left"))
        found_pages = keep_keys(pages, flagged_urls.where("is_stored").select("url"))
        return found_pages.unionByName(
            flagged_urls.where("is_stored IS NULL").select("url"),
            allowMissingColumns=True,
        )

    def _latest(self) -> TableCommit:
        if not (commit := self.table.latest()):
            raise FileNotFoundError(f"no snapshot at {self.table.folder}")
        return commit

    @contextmanager
    def _declared(self, commit: TableCommit) -> Iterator[str]:
        """Temporarily register an external table, since Spark reads bucketing metadata only from a catalog.

        Dropping the table leaves its files and existing query plans intact.
        """
        table_name = f"pages_{uuid.uuid4().hex}"
        location = folders.qualify_path(self.spark, f"{commit.path}/{ROWS}")
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        bucket_spec = (
            f"CLUSTERED BY (url) SORTED BY (url) INTO {int(commit.label)} BUCKETS"
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({_SCHEMA}) USING parquet {bucket_spec} LOCATION '{escaped_location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
