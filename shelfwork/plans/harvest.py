"""Harvest jobs that copy images referenced by stored pages from the fetch log into an image store.

A harvest can be interrupted at any point and resumed with the same `output` without losing or duplicating images.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.operators import assets, wiki
from shelfwork.operators.dedupe import first_per_key, last_per_key
from shelfwork.operators.joins import anti_join, flag_matches, semi_join, lookup_join
from shelfwork.operators.link_blocks import site_of
from shelfwork.operators.pages import COPY_ORDER, listed_fetches, successful_fetches
from shelfwork.operators.sites import (
    DEFAULT_FARM,
    WikiFarm,
    merge_known_sites,
    pending_sites,
    search_hits,
)
from shelfwork.operators.wiki import WikiWalk
from shelfwork.operators.work_units import (
    DEFAULT_LIMITS,
    WorkUnitLimits,
    split_into_shards,
    pack_work_units,
)
from shelfwork.sources.image_store import NUMBERED_MANIFEST_SCHEMA, ImageStore
from shelfwork.sources.measured_log import IndexedFetchLog
from shelfwork.sources.tables import (
    get_values_or_crawl_list,
    read_crawl_list,
    read_table,
)
from shelfwork.sources.text_files import open_url_list
from shelfwork.sources.workspace import (
    materialize,
    materialize_as_table,
    new_scratch_path,
)

# URL patterns for the sprite sites' numbered pages and their primary images.
SPRITE_PAGE = "/dex-bw/{number}.shtml"
SPRITE_IMAGE = "/blackwhite/sprite/{number}.png"

_IMAGE_POSITION_KEY = ["site_url", "page_url", "pos"]
_PAGE_SCHEMA = "site_url string, kind string, url string"


def wiki_image_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    bound: WorkUnitLimits = DEFAULT_LIMITS,
    farm: WikiFarm = DEFAULT_FARM,
    output: str | None = None,
) -> DataFrame:
    """Harvest the known wikis that are still pending, one work unit at a time, and return the manifest."""
    store = ImageStore(spark, output or new_scratch_path(spark, "wiki-images"))
    harvest_wikis(
        store,
        read_table(spark, data_dir, "web_fetches"),
        known_sites=read_crawl_list(spark, data_dir, "known_sites"),
        done_sites=read_crawl_list(spark, data_dir, "done_sites"),
        stored_files=read_crawl_list(spark, data_dir, "stored_files", column="path"),
        bound=bound,
        farm=farm,
    )
    return store.manifest()


def wiki_search_and_harvest(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Sequence[str] | None = None,
    bound: WorkUnitLimits = DEFAULT_LIMITS,
    farm: WikiFarm = DEFAULT_FARM,
    output: str | None = None,
) -> DataFrame:
    """Search for wikis, save them with the known sites, harvest the pending ones, and return a per-site report.

    The first site is its own work unit, so even a short run records progress and surfaces failures early.
    """
    store = ImageStore(spark, output or new_scratch_path(spark, "wiki-images"))
    fetches = read_table(spark, data_dir, "web_fetches")
    saved_sites = open_url_list(spark, f"{store.folder}/sites")
    known_sites, done_sites = (
        read_crawl_list(spark, data_dir, name) for name in ("known_sites", "done_sites")
    )
    discovered_sites = search_hits(
        get_values_or_crawl_list(spark, data_dir, terms, "search_terms", "term"),
        fetches,
        farm,
    )
    sites = materialize(
        merge_known_sites(
            known_sites, discovered_sites.select("url").union(saved_sites.read())
        )
    )
    saved_sites.replace(sites.select("url"))
    if not (
        unrecorded_sites := anti_join(done_sites, store.ledger.read(), ["url"])
    ).isEmpty():
        store.ledger.append(unrecorded_sites)

    stored_files = read_crawl_list(spark, data_dir, "stored_files", column="path")
    harvest_wikis(
        store, fetches, sites, done_sites, stored_files, bound, farm, pilot=True
    )
    totals = (
        store.manifest()
        .groupBy(F.col("site_url").alias("url"))
        .agg(
            F.count_distinct("page_url").alias("page_count"),
            F.count("*").alias("image_count"),
            F.sum("size_bytes").alias("total_bytes"),
        )
    )
    report = flag_matches(sites, done_sites, ["url"], "was_done").join(
        totals, "url", "left"
    )
    return report.withColumnRenamed("url", "site_url").fillna(0)


def primary_images(
    spark: SparkSession,
    data_dir: str,
    *,
    seeds: Sequence[str] | None = None,
    page_pattern: str = SPRITE_PAGE,
    image_pattern: str = SPRITE_IMAGE,
) -> DataFrame:
    """Return the fetched primary image of each numbered page in the seed pages' menus, without storing anything."""
    seed_urls = get_values_or_crawl_list(spark, data_dir, seeds, "sprite_starts")
    return assets.numbered_images(
        seed_urls,
        read_table(spark, data_dir, "web_fetches"),
        page_pattern,
        image_pattern,
    )


def index_image_manifest(
    spark: SparkSession,
    data_dir: str,
    *,
    seeds: Sequence[str] | None = None,
    page_pattern: str = SPRITE_PAGE,
    image_pattern: str = SPRITE_IMAGE,
    output: str | None = None,
) -> DataFrame:
    """Store the primary image of each numbered page in the seed pages' menus, skipping existing file names."""
    store = ImageStore(
        spark,
        output or new_scratch_path(spark, "numbered-images"),
        NUMBERED_MANIFEST_SCHEMA,
    )
    images = primary_images(
        spark,
        data_dir,
        seeds=seeds,
        page_pattern=page_pattern,
        image_pattern=image_pattern,
    )
    stored_paths = read_crawl_list(
        spark, data_dir, "stored_files", column="path"
    ).union(store.paths())
    new_images = materialize(
        first_per_key(
            assets.new_assets(images, stored_paths), ["site", "name"], ["page_url"]
        )
    )
    fetches = read_table(spark, data_dir, "web_fetches")
    body_metadata = assets.measure_bodies(listed_fetches(fetches, new_images))
    store.add(
        materialize(lookup_join(new_images, body_metadata, ["fetch_id"])), fetches
    )
    return store.manifest()


def harvest_progress(spark: SparkSession, store: str) -> DataFrame:
    """Report each started wiki's attempt count, the run that completed it, and its stored image and byte totals."""
    image_store = ImageStore(spark, store)
    runs = (
        image_store.begun.read()
        .groupBy("site_url")
        .agg(
            F.count_distinct("run_no").cast("int").alias("times_begun"),
            F.max("run_no").alias("last_run"),
        )
    )
    totals = image_store.manifest().groupBy("site_url")
    totals = totals.agg(
        F.count("*").alias("image_count"), F.sum("size_bytes").alias("total_bytes")
    )
    # Runs skip sites already in the ledger, so a completed site was finished by the last run that started it.
    report = flag_matches(
        runs, image_store.ledger.read().toDF("site_url"), ["site_url"], "is_done"
    )
    report = report.select(
        "site_url",
        "times_begun",
        F.when(F.col("is_done"), F.col("last_run")).alias("finished_run"),
    )
    return report.join(totals, "site_url", "left").fillna(
        0, ["image_count", "total_bytes"]
    )


def wiki_storage_report(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Harvest the pending wikis and report each site's total, deduplicated and exclusive image bytes."""
    store_path = output or new_scratch_path(spark, "wiki-images")
    wiki_image_manifest(spark, data_dir, output=store_path)
    return ImageStore(spark, store_path).usage()


def audit_images(spark: SparkSession, store: str) -> DataFrame:
    """List the images in a store whose blobs are missing, corrupt, duplicated or orphaned."""
    image_store = ImageStore(spark, store)
    if not (image_store.entries.exists() or image_store.blobs.exists()):
        raise FileNotFoundError(f"no image store at {store}")
    return image_store.audit()


def image_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct image in the latest successful fetches, with its URL count and deduplication savings."""
    body_metadata = assets.measure_bodies(
        successful_fetches(read_table(spark, data_dir, "web_fetches"))
    )
    return (
        last_per_key(body_metadata, ["url"], COPY_ORDER)
        .dropna(subset="digest")
        .groupBy("digest", "size_bytes")
        .agg(
            F.count("*").alias("url_count"),
            F.min("url").alias("first_url"),
            ((F.count("*") - 1) * F.col("size_bytes")).alias("saved_bytes"),
        )
    )


def harvest_wikis(
    store: ImageStore,
    fetches: DataFrame,
    known_sites: DataFrame,
    done_sites: DataFrame,
    stored_files: DataFrame,
    bound: WorkUnitLimits = DEFAULT_LIMITS,
    farm: WikiFarm = DEFAULT_FARM,
    pilot: bool = False,
) -> None:
    """Harvest pending sites in work units: mark them started, traverse them, store their images, mark them done.

    Work units are packed by their sites' total page size and read only their own pages, so an interruption at any
    stage repeats one unit. If a site exceeds `bound`, its articles are committed in shards and only the category
    traversal is repeated. With `pilot`, the first site is its own work unit. `done_sites` and `stored_files` record
    work completed outside this store, which is also skipped.
    """
    pending = materialize(
        pending_sites(known_sites, done_sites.union(store.ledger.read()))
    )
    if pending.isEmpty():
        return
    log = IndexedFetchLog(
        fetches, f"{store.folder}/measured_fetches", bound.unit_fetches
    )
    last_run = (
        int(latest_commit.label) if (latest_commit := store.begun.latest()) else 0
    )
    committed_dfs = store.manifest().select(
        *_IMAGE_POSITION_KEY
    ), store.entries.read_part("pages", _PAGE_SCHEMA)
    if last_run:
        committed_dfs = [
            materialize_as_table(semi_join(df, pending.toDF("site_url"), ["site_url"]))
            for df in committed_dfs
        ]
    harvest = _HarvestRun(
        store, log, stored_files, bound.unit_bytes, farm, *committed_dfs
    )
    for sites in _plan_work_units(pending, log, bound, pilot):
        store.begun.append(
            sites.selectExpr("url AS site_url", f"{last_run + 1} AS run_no"),
            label=str(last_run + 1),
        )
        harvest.store_images(_traverse_categories(sites, log))
        store.ledger.append(sites.select("url"))


def _plan_work_units(
    pending: DataFrame, log: IndexedFetchLog, bound: WorkUnitLimits, pilot: bool
) -> Iterator[DataFrame]:
    if pilot:
        pilot_url = pending.agg(F.min("url")).first()[0]
        yield pending.where(F.col("url") == pilot_url)
        pending = pending.where(F.col("url") != pilot_url)
    host_sizes = log.copies.groupBy("host").agg(F.sum("page_bytes").alias("bytes"))
    site_sizes = (
        pending.join(host_sizes, site_of("url") == F.col("host"), "left")
        .select("url", "bytes")
        .fillna(0)
    )
    yield from pack_work_units(materialize_as_table(site_sizes), bound)


def _traverse_categories(sites: DataFrame, log: IndexedFetchLog) -> WikiWalk:
    """Traverse the categories on the sites' own hosts, repeating the traversal as links reach additional hosts."""
    parts = wiki.INDEX, wiki.MEMBERS

    def get_same_host_list_pages(urls: DataFrame) -> DataFrame:
        return semi_join(
            log.copies.where(wiki.is_list_page()),
            urls.select(site_of("url").alias("host")),
            ["host"],
        )

    loaded_pages = materialize_as_table(
        get_same_host_list_pages(wiki.index_pages(sites))
    )
    traversal = WikiWalk(sites, materialize_as_table(log.parse(loaded_pages, parts)))
    while not (
        new_pages := materialize(
            get_same_host_list_pages(traversal.list_pages).join(
                loaded_pages, "url", "left_anti"
            )
        )
    ).isEmpty():
        loaded_pages = materialize_as_table(loaded_pages.unionByName(new_pages))
        traversal = WikiWalk(
            sites,
            materialize_as_table(traversal.pages.union(log.parse(new_pages, parts))),
        )
    return traversal


@dataclass(frozen=True)
class _HarvestRun:
    """State of one run. `left_images` and `left_pages` hold what interrupted runs committed for the pending sites."""

    store: ImageStore
    log: IndexedFetchLog
    stored_files: DataFrame
    commit_bytes: int
    farm: WikiFarm
    left_images: DataFrame
    left_pages: DataFrame

    def store_images(self, traversal: WikiWalk) -> None:
        """Parse the articles reached by a traversal and store their images."""
        content_pages = traversal.content_pages.select(
            "site_url", F.lit("content").alias("kind"), F.col("page_url").alias("url")
        )
        pending_pages = traversal.list_pages.union(content_pages).join(
            self.left_pages, content_pages.columns, "left_anti"
        )
        shards = split_into_shards(
            materialize_as_table(self.log.look_up(pending_pages)),
            "url",
            "page_bytes",
            self.commit_bytes,
        )
        for pages in shards:
            images, skipped = self._read(pages)
            progress = (
                {"pages": pages.select(*content_pages.columns)}
                if len(shards) > 1
                else {}
            )
            self.store.add(
                images, self.log.fetches, self.commit_bytes, skipped=skipped, **progress
            )

    def _read(self, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Parse pages looked up in the fetch log; return new images with file names, and skipped URLs with reasons."""
        content_pages = pages.where(F.col("kind") == "content")
        parsed_pages = self.log.parse(content_pages, [wiki.ARTICLE]).select(
            "url", wiki.ARTICLE.name
        )
        articles = lookup_join(content_pages, parsed_pages, ["url"], "left")
        articles = materialize_as_table(
            articles.select(
                "site_url", "url", wiki.ARTICLE.name, wiki.article_skip_reason()
            )
        )
        image_refs = wiki.article_images(articles, "site_url").join(
            self.left_images, _IMAGE_POSITION_KEY, "left_anti"
        )
        image_refs = materialize_as_table(
            self.log.look_up(image_refs.withColumn("url", F.col("image_url")))
        )

        missing_reason = F.when(F.col("fetch_id").isNull(), "missing")
        image_skip_reason = missing_reason.when(
            F.col("format").isNotNull() & F.col("digest").isNull(), "no_content"
        )
        skipped = (
            pages.where(F.col("kind") != "content")
            .select("site_url", "kind", "url", missing_reason.alias("reason"))
            .union(articles.select("site_url", F.lit("content"), "url", "problem"))
            .union(
                image_refs.select("site_url", F.lit("image"), "url", image_skip_reason)
            )
        )
        images = image_refs.dropna(subset=["format", "digest"]).withColumn(
            "site", self.farm.site_name(F.col("site_url"))
        )
        return assets.assign_digest_names(
            images, self.stored_files, _IMAGE_POSITION_KEY
        ), skipped.dropna(subset="reason")
