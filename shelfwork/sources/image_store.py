"""Content-addressed storage for harvested images, stored as rows because billions of small files would not scale.

Blobs are deduplicated by SHA-256 across pages, URLs and sites. Sites and file names are recorded only in the
manifest, which references a digest only after its blob is committed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.operators.assets import content_digest, file_path
from shelfwork.operators.bloom import keep_keys
from shelfwork.operators.joins import lookup_join, salted_join
from shelfwork.operators.pages import listed_fetches
from shelfwork.operators.work_units import UNIT_BYTES, split_into_shards
from shelfwork.sources.stored import APPEND, StoredTable
from shelfwork.sources.text_files import open_url_list
from shelfwork.sources.workspace import materialize

WIKI_MANIFEST_SCHEMA = (
    "site_url string, site string, page_url string, pos int, image_url string, format string, name string, "
    "size_bytes bigint"
)
NUMBERED_MANIFEST_SCHEMA = (
    "site string, name string, page_url string, image_url string, size_bytes bigint"
)
SKIPPED_SCHEMA = "site_url string, kind string, url string, reason string"

_COPIES_PER_SALT = 1000


class ImageStore:
    """Stores image blobs, their manifest, skipped URLs, started sites and a ledger of completed sites."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        manifest_schema: str = WIKI_MANIFEST_SCHEMA,
    ) -> None:
        self.folder = folder
        self.blobs = StoredTable(
            spark, f"{folder}/blobs", "digest string, content binary"
        )
        self.entries = StoredTable(
            spark, f"{folder}/manifest", f"{manifest_schema}, digest string"
        )
        self.begun = StoredTable(
            spark, f"{folder}/begun_sites", "site_url string, run_no int"
        )
        self.ledger = open_url_list(spark, f"{folder}/done_sites")

    def add(
        self,
        images: DataFrame,
        fetches: DataFrame,
        commit_bytes: int = UNIT_BYTES,
        **notes: DataFrame,
    ) -> None:
        """Append materialized manifest rows with digests, copying new blobs from `fetches` by `fetch_id`.

        Blobs are committed in shards of about `commit_bytes`, so a restart copies only the missing ones. The manifest
        rows are then committed atomically with the side outputs in `notes`, such as `skipped`.
        """
        blobs = images.groupBy("digest").agg(
            F.min("fetch_id").alias("fetch_id"), F.min("size_bytes").alias("bytes")
        )
        new_blobs = materialize(self._unknown(blobs))
        for shard in split_into_shards(new_blobs, "digest", "bytes", commit_bytes):
            self.blobs.append(
                listed_fetches(fetches, shard).select(content_digest(), "content")
            )
        with self.entries.change(APPEND) as commit:
            commit.write(
                images.select(*self.entries.schema.names).sortWithinPartitions(
                    "site", "name"
                )
            )
            for part, part_df in notes.items():
                commit.write(part_df, part)

    def manifest(self) -> DataFrame:
        """Return metadata for every stored image without reading the blob files."""
        return self.entries.read().drop("digest")

    def images(self, where: str = "true") -> DataFrame:
        """Return the manifest rows matching a predicate (e.g. on site and name), joined with their `content`."""
        entries = self.entries.read().where(where)
        return salted_join(
            entries,
            keep_keys(self.blobs.read(), entries.select("digest")),
            "digest",
            _COPIES_PER_SALT,
        )

    def paths(self) -> DataFrame:
        """List the stored images as `site/name`."""
        return self.manifest().select(file_path())

    def skipped(self) -> DataFrame:
        """List the URLs skipped during harvests, with the reason."""
        return self.entries.read_part("skipped", SKIPPED_SCHEMA).distinct()

    def usage(self) -> DataFrame:
        """Return (site, image_count, shown_bytes, different_images, stored_bytes, own_bytes) from the manifest alone.

        `shown_bytes` counts a blob once per reference, `stored_bytes` is the deduplicated size, and `own_bytes` is
        the part of `stored_bytes` not shared with any other site.
        """
        site_blobs = self.entries.read().groupBy("site", "digest")
        site_blobs = site_blobs.agg(
            F.count("*").alias("names"), F.max("size_bytes").alias("bytes")
        )
        site_counts = site_blobs.groupBy("digest").agg(F.count("*").alias("sites"))
        return (
            lookup_join(site_blobs, site_counts, ["digest"])
            .groupBy("site")
            .agg(
                F.sum("names").alias("image_count"),
                F.sum(F.col("names") * F.col("bytes")).alias("shown_bytes"),
                F.count("*").alias("different_images"),
                F.sum("bytes").alias("stored_bytes"),
                F.sum(F.when(F.col("sites") == 1, F.col("bytes")).otherwise(0)).alias(
                    "own_bytes"
                ),
            )
        )

    def audit(self) -> DataFrame:
        """Verify all blob checksums without shuffling content; return (digest, problem, name_count, first_path).

        Blobs are reported as `missing`, `damaged`, `repeated` or `unused`; a consistent store returns no rows.
        Unused blobs are orphans from an interrupted harvest; restarting it adds them to the manifest.
        """
        checks = self.blobs.read().select(
            "digest", content_digest().eqNullSafe(F.col("digest")).alias("is_whole")
        )
        combined = checks.unionByName(
            self.entries.read().select("digest", file_path()), allowMissingColumns=True
        )
        blob_count = F.count("is_whole")
        ref_count = F.count_if(F.isnull("is_whole"))
        problem = (
            F.when(blob_count == 0, "missing")
            .when(~F.bool_and("is_whole"), "damaged")
            .when(blob_count > 1, "repeated")
            .when(ref_count == 0, "unused")
        )
        agg_exprs = (
            problem.alias("problem"),
            ref_count.alias("name_count"),
            F.min("path").alias("first_path"),
        )
        return combined.groupBy("digest").agg(*agg_exprs).dropna(subset="problem")

    def _unknown(self, blobs: DataFrame) -> DataFrame:
        if not self.blobs.exists():
            return blobs
        blobs = materialize(blobs)
        return blobs.join(
            keep_keys(self.blobs.read().select("digest"), blobs.select("digest")),
            "digest",
            "left_anti",
        )
