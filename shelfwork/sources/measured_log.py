"""A fetch log with a persistent index of body sizes and digests, for jobs that process the log in batches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.assets import measure_bodies
from shelfwork.operators.bloom import BloomFilter
from shelfwork.operators.dedupe import last_per_key
from shelfwork.operators.joins import (
    is_broadcastable,
    lookup_join,
    estimate_size_bytes,
    force_shuffle_join,
)
from shelfwork.operators.link_blocks import site_of
from shelfwork.operators.pages import (
    COPY_ORDER,
    PagePart,
    extract_parts,
    listed_fetches,
    successful_fetches,
)
from shelfwork.operators.work_units import split_into_ranges
from shelfwork.sources.stored import StoredTable
from shelfwork.sources.workspace import materialize_as_table

# Lower and upper bounds on the target HTML size per parsing task.
_LEAST_TASK_BYTES = 256 * 1024
_MOST_TASK_BYTES = 64 * 1024**2
_MIN_COPY_BYTES = 64


class IndexedFetchLog:
    """Exposes each URL's latest successful fetch as `copies`, with the `measure_bodies` columns and `host`.

    Initialization adds missing fetches to the index in `folder`, committing `fetches_per_commit` at a time.
    `copies` is also persisted there and recomputed only when fetches are added to or removed from the log.
    """

    def __init__(
        self, fetches: DataFrame, folder: str, fetches_per_commit: int
    ) -> None:
        self.fetches = successful_fetches(fetches)
        snapshot = StoredTable(fetches.sparkSession, f"{folder}/current")
        fingerprint = _compute_fingerprint(self.fetches)
        if not snapshot.exists() or snapshot.latest().label != fingerprint:
            latest = last_per_key(
                self._measured(folder, fetches_per_commit), ["url"], COPY_ORDER
            )
            snapshot.replace(
                latest.withColumn("host", site_of("url")).sortWithinPartitions("url"),
                label=fingerprint,
            )
        self.copies = snapshot.read()
        self._is_small = is_broadcastable(
            self.copies.count() * _MIN_COPY_BYTES
        ) and is_broadcastable(estimate_size_bytes(self.copies))

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Left join `rows` to `copies` on url, using a broadcast or Bloom filter to minimize shuffling."""
        if self._is_small:
            return rows.join(F.broadcast(self.copies), "url", "left")
        rows = materialize_as_table(rows)
        # Parquet min/max statistics let the scan skip data outside the requested URL range.
        in_range = self.copies.where(
            F.col("url").between(*rows.agg(F.min("url"), F.max("url")).first())
        )
        candidates = BloomFilter.of(rows.select("url")).hits(in_range)
        return lookup_join(rows, force_shuffle_join(candidates), ["url"], "left")

    def parse(self, copies: DataFrame, parts: Sequence[PagePart]) -> DataFrame:
        """Run `extract_parts` on the fetches listed in `copies`, which must be materialized.

        A site's pages are clustered in the log, and parsing costs far more than shuffling, so the pages are
        repartitioned across the cores based on their total size.
        """
        total_bytes = copies.agg(F.sum("page_bytes")).first()[0] or 0
        cores = copies.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            math.ceil(total_bytes / _LEAST_TASK_BYTES),
            cores * math.ceil(total_bytes / (cores * _MOST_TASK_BYTES)),
        )
        return extract_parts(
            listed_fetches(self.fetches, copies), parts, max(num_tasks, 1)
        )

    def _measured(self, folder: str, fetches_per_commit: int) -> DataFrame:
        """Update the index incrementally and return its entries for the fetches in the log."""
        body_stats = measure_bodies(self.fetches)
        join_keys = list(COPY_ORDER)
        index = StoredTable(self.fetches.sparkSession, folder, body_stats.schema)
        is_new = not index.exists()
        unindexed = body_stats.join(index.read(), join_keys, "left_anti")
        for first_id, last_id in split_into_ranges(
            unindexed.select("fetch_id"), fetches_per_commit
        ):
            index.append(
                unindexed.where(F.col("fetch_id").between(first_id, last_id)).select(
                    *body_stats.columns
                )
            )
        # Exclude stale entries for fetches that are no longer in the log.
        return (
            index.read()
            if is_new
            else index.read().join(self.fetches, join_keys, "left_semi")
        )


def _compute_fingerprint(fetches: DataFrame) -> str:
    """Fingerprint fetches by row count and sum of key hashes, independent of row order and file layout."""
    count, hash_sum = fetches.agg(
        F.count("*"), F.sum(F.xxhash64(*COPY_ORDER).cast("decimal(28, 0)"))
    ).first()
    return f"{count}-{int(hash_sum or 0) % 2**64:016x}"
