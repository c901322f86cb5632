"""Incremental exact deduplication across batches, backed by a persistent digest index."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.llm.corpus import SPACE, text_or_empty
from shelfwork.operators.joins import lookup_join
from shelfwork.sources import folders
from shelfwork.sources.workspace import materialize_as_table

DIGEST = "text_sha256"

_LAYOUT = "buckets-"


def text_digest() -> Column:
    """Return the hex SHA-256 digest of `text` with all ASCII whitespace removed."""
    return F.sha2(F.regexp_replace(text_or_empty(), f"{SPACE}+", ""), 256)


class DigestIndex:
    """A Parquet table of (text_sha256, keep_id) under `path`, bucketed and sorted by digest.

    Joins against the index are bucketed, so only new data is shuffled. The number of `buckets` is fixed when the
    index is created, and defaults to the session's shuffle partitions. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        layout_dirs = [
            name for name in folders.list_names(spark, path) if name.startswith(_LAYOUT)
        ]
        requested_buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
        self.spark = spark
        self.buckets = int(
            layout_dirs[0].removeprefix(_LAYOUT) if layout_dirs else requested_buckets
        )
        location = f"{path}/{_LAYOUT}{self.buckets}"
        self.table = (
            f"digest_index_{hashlib.sha256(location.encode()).hexdigest()[:24]}"
        )
        if not layout_dirs:
            folders.touch(spark, f"{location}/_CREATED")
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({DIGEST} string, keep_id bigint) USING parquet "
            f"CLUSTERED BY ({DIGEST}) SORTED BY ({DIGEST}) INTO {self.buckets} BUCKETS LOCATION '{escaped_location}'"
        )

    def read(self) -> DataFrame:
        """Refresh the index table and return its entries."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose text_sha256 is not in the index, using a sort-merge anti join."""
        return df.repartition(self.buckets, DIGEST).join(
            self.read().hint("merge"), DIGEST, "left_anti"
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Index a batch's new digests and return (doc_id, keep_id, group_size, kept, text_sha256) for each row.

        Texts are duplicates if they differ only in ASCII whitespace; null, empty and blank texts form one group.
        Previously indexed texts retain their `keep_id`. Among new duplicates the longest text is kept, with ties
        broken by the smallest doc_id (nulls last). Among identical rows, at most one is marked `kept`. `group_size`
        counts rows in this batch only.

        The operation is idempotent: rerunning a batch, even after a failure, adds no duplicate entries and returns
        the same result. Other columns are ignored, and empty input produces empty output. A very long text needs a
        few times its size in memory, but only once, during the scan.
        """
        # Materialize the digests before use, which also keeps the generated row IDs stable.
        digests = materialize_as_table(
            documents.select(
                F.col("doc_id").cast("long"),
                text_digest().alias(DIGEST),
                F.length(text_or_empty()).alias("length"),
                F.monotonically_increasing_id().alias("row_no"),
            )
        )
        sort_key = F.struct(
            -F.col("length"), F.col("doc_id").isNull(), "doc_id", "row_no"
        )
        groups = digests.groupBy(DIGEST).agg(
            F.min(sort_key).alias("best"), F.count("*").alias("group_size")
        )
        groups = materialize_as_table(groups)

        new_entries = self.unseen(
            groups.select(DIGEST, F.col("best.doc_id").alias("keep_id"))
        )
        new_entries.write.insertInto(self.table)

        indexed_groups = groups.repartition(self.buckets, DIGEST).join(
            self.read().hint("merge"), DIGEST
        )
        is_kept = (F.col("row_no") == F.col("best.row_no")) & F.col(
            "doc_id"
        ).eqNullSafe(F.col("keep_id"))
        result = lookup_join(digests, indexed_groups, [DIGEST]).withColumn(
            "kept", is_kept
        )
        return result.select("doc_id", "keep_id", "group_size", "kept", DIGEST)
