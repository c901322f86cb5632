"""Jobs over the crawlers' fetch log: queue URLs to fetch, look up stored pages and extract their links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.operators import pages, sites, wiki
from shelfwork.operators.properties import drop_valuation_pages
from shelfwork.operators.sites import DEFAULT_FARM, WikiFarm
from shelfwork.sources import folders
from shelfwork.sources.page_snapshot import PageSnapshot, choose_bucket_count
from shelfwork.sources.stored import StoredTable
from shelfwork.sources.tables import read_crawl_list, read_table, get_table_path
from shelfwork.sources.text_files import read_url_list, open_url_list
from shelfwork.sources.web import fetch_urls
from shelfwork.sources.web_client import (
    DEFAULT_CLIENT,
    RETRYABLE_STATUS_CODES,
    WebClient,
)
from shelfwork.sources.workspace import materialize, new_scratch_path

SEED_LISTS = ("sprite_starts", "vehicle_starts", "property_starts")


def expand_seeds(
    spark: SparkSession, data_dir: str, *, farm: WikiFarm = DEFAULT_FARM
) -> DataFrame:
    """Build a crawl's seed URLs: the result pages for each search term and the index pages of each known wiki."""
    searches = sites.search_pages(
        read_crawl_list(spark, data_dir, "search_terms", column="term"), farm
    )
    indexes = wiki.index_pages(read_crawl_list(spark, data_dir, "known_sites"))
    seeds = searches.select(F.lit("search"), "*").union(
        indexes.select(F.lit("index"), "*")
    )
    return seeds.toDF("kind", "seed", "seq", "url")


def fetch_queue(
    spark: SparkSession, data_dir: str, *, farm: WikiFarm = DEFAULT_FARM
) -> DataFrame:
    """Return the URLs to fetch next: seed URLs not yet attempted, and URLs whose last failure is retryable.

    Searches paginate one page at a time and stop at the first page with no hits. There is no retry limit;
    callers can apply their own using `attempts`.
    """
    terms = read_crawl_list(spark, data_dir, "search_terms", column="term")
    seeds = (
        sites.next_search_pages(terms, search_hits(spark, data_dir, farm=farm), farm)
        .union(wiki.index_pages(read_crawl_list(spark, data_dir, "known_sites")))
        .select("url")
        .union(read_crawl_list(spark, data_dir, *SEED_LISTS))
    )
    url_records = read_table(spark, data_dir, "web_fetches").unionByName(
        seeds, allowMissingColumns=True
    )
    is_retryable = F.col("last_status").isNull() | F.col("last_status").isin(
        *RETRYABLE_STATUS_CODES
    )
    return (
        pages.fetch_history(url_records)
        .where(~F.col("found") & is_retryable)
        .drop("found")
    )


def live_crawl(
    spark: SparkSession,
    data_dir: str,
    *,
    log: str,
    queue: str | None = None,
    client: WebClient = DEFAULT_CLIENT,
) -> DataFrame:
    """Fetch URLs over the network, append every attempt to the Parquet directory `log`, and return the attempts.

    `queue` is a stored table with a `url` column, such as those written by `refetch_queue` and the inventory jobs.
    If it is omitted, the URLs come from `fetch_queue`.
    """
    urls = StoredTable(spark, queue).read() if queue else fetch_queue(spark, data_dir)
    log_paths = [
        get_table_path(data_dir, "web_fetches"),
        *([log] if folders.exists(spark, log) else []),
    ]
    max_fetch_id = (
        spark.read.schema("fetch_id bigint")
        .parquet(*log_paths)
        .agg(F.max("fetch_id"))
        .first()[0]
        or 0
    )
    attempts = fetch_urls(urls, client, first_id=max_fetch_id + 1)
    attempts.write.mode("append").parquet(log)
    return attempts.drop("html", "content")


def search_hits(
    spark: SparkSession, data_dir: str, *, farm: WikiFarm = DEFAULT_FARM
) -> DataFrame:
    """Return the wikis in the stored results for each search term, with the result page they appear on."""
    terms = read_crawl_list(spark, data_dir, "search_terms", column="term")
    return sites.search_hits(terms, read_table(spark, data_dir, "web_fetches"), farm)


def site_discovery(
    spark: SparkSession,
    data_dir: str,
    *,
    saved_sites: str,
    search: bool = True,
    farm: WikiFarm = DEFAULT_FARM,
) -> DataFrame:
    """Merge the wikis from stored search results into the site list in the `saved_sites` directory and return it.

    The directory may initially be missing or contain manually created text files. The existing list is kept until
    the new one is fully written.
    """
    known_sites = read_url_list(spark, saved_sites)
    if not search:
        return known_sites.withColumn("is_new", F.lit(False))
    merged = materialize(
        sites.merge_known_sites(known_sites, search_hits(spark, data_dir, farm=farm))
    )
    open_url_list(spark, saved_sites).replace(merged.select("url"))
    return merged


def pending_sites(spark: SparkSession, known_sites: str, done_sites: str) -> DataFrame:
    """Return `known_sites` minus `done_sites`. Each is a text file or directory, treated as empty if missing."""
    return sites.pending_sites(
        read_url_list(spark, known_sites), read_url_list(spark, done_sites)
    )


def lookup_pages(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write a snapshot with one body per URL, and report whether each fetched or seed URL has a stored body."""
    fetches = read_table(spark, data_dir, "web_fetches")
    snapshot = _take_snapshot(spark, data_dir, output).read()
    url_records = (
        fetches.select("url", F.col("fetch_id").alias("attempt"))
        .unionByName(
            snapshot.select("url", "fetch_id", "body_bytes"), allowMissingColumns=True
        )
        .unionByName(
            read_crawl_list(spark, data_dir, *SEED_LISTS), allowMissingColumns=True
        )
    )
    return url_records.groupBy("url").agg(
        (F.count("fetch_id") > 0).alias("found"),
        F.count("attempt").alias("attempts"),
        F.max("fetch_id").alias("fetch_id"),
        F.max("body_bytes").alias("body_bytes"),
    )


def stored_pages(spark: SparkSession, snapshot: str, urls: str) -> DataFrame:
    """Return the bodies of the URLs listed in a text file or directory, from a snapshot written by `lookup_pages`."""
    return PageSnapshot(spark, snapshot).look_up(read_url_list(spark, urls))


def start_pages(
    spark: SparkSession, data_dir: str, *, snapshot: str | None = None
) -> DataFrame:
    """Return the stored HTML of every seed URL and wiki index page, creating a snapshot if none is given."""
    indexes = wiki.index_pages(read_crawl_list(spark, data_dir, "known_sites")).select(
        "url"
    )
    page_snapshot = (
        PageSnapshot(spark, snapshot)
        if snapshot
        else _take_snapshot(spark, data_dir, None)
    )
    seed_pages = page_snapshot.look_up(
        indexes.union(read_crawl_list(spark, data_dir, *SEED_LISTS))
    )
    return seed_pages.select("url", "found", "fetch_id", "html")


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fetches from allowed domains and their subdomains, excluding valuation pages."""
    fetches = drop_valuation_pages(read_table(spark, data_dir, "web_fetches")).select(
        "fetch_id", "url"
    )
    return pages.filter_allowed_domains(
        fetches, read_crawl_list(spark, data_dir, "allowed_domains", column="domain")
    )


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract every link, image source and menu value from the stored pages, with its position and absolute URL."""
    return pages.extract_links(read_table(spark, data_dir, "web_fetches"))


def _take_snapshot(
    spark: SparkSession, data_dir: str, output: str | None
) -> PageSnapshot:
    snapshot = PageSnapshot(spark, output or new_scratch_path(spark, "snapshot"))
    log_bytes = folders.usage(spark, get_table_path(data_dir, "web_fetches"))["bytes"]
    snapshot.replace(
        read_table(spark, data_dir, "web_fetches"), choose_bucket_count(log_bytes)
    )
    return snapshot
