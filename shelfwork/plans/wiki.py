"""Queries over stored wiki pages: category graphs, images and missing URLs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.urls import host
from shelfwork.operators import assets, wiki
from shelfwork.operators.graph import count_leaves
from shelfwork.operators.joins import flag_matches, lookup_join, force_shuffle_join
from shelfwork.operators.pages import PagePart, current_parts, fetch_history
from shelfwork.operators.sites import pending_sites
from shelfwork.operators.wiki import WikiWalk
from shelfwork.sources.stored import StoredTable
from shelfwork.sources.tables import read_crawl_list, read_table
from shelfwork.sources.workspace import materialize, new_scratch_path


def category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each known wiki's character and gallery categories, in the order they appear on its index pages."""
    return wiki.category_links(
        read_crawl_list(spark, data_dir, "known_sites"),
        _pages(spark, data_dir, wiki.INDEX),
    )


def category_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category graph's edges: the subcategories and content pages of every stored category."""
    return wiki.category_members(_pages(spark, data_dir, wiki.MEMBERS))


def category_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every content page reachable from each known wiki's categories, with its shortest path length."""
    sites = read_crawl_list(spark, data_dir, "known_sites")
    return WikiWalk(
        sites, wiki.category_pages(read_table(spark, data_dir, "web_fetches"))
    ).content_pages


def category_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each category's direct and total reachable pages, and flag categories that are part of a cycle."""
    members = category_members(spark, data_dir)
    edges = materialize(
        members.withColumn("kind", F.col("kind") == "content").toDF(
            "src", "dst", "to_leaf"
        )
    )
    direct_counts = force_shuffle_join(
        edges.groupBy(F.col("src").alias("node")).agg(F.count_if("to_leaf"))
    )
    return direct_counts.join(count_leaves(edges), "node").toDF(
        "category_url", "direct_pages", "total_pages", "on_cycle"
    )


def article_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the images in every stored article, with full-size URL and file format."""
    return wiki.article_images(_pages(spark, data_dir, wiki.ARTICLE))


def unique_asset_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name each downloaded article image by fetch time, avoiding collisions with its site's new and stored names."""
    downloads = assets.current_downloads(read_table(spark, data_dir, "web_fetches"))
    images = lookup_join(
        article_images(spark, data_dir).dropna(subset="format"),
        downloads,
        ["image_url"],
    )
    images = images.drop("image_url").withColumn(
        "site", F.substring_index(host(F.col("page_url")), ".", 1)
    )
    stored_paths = read_crawl_list(spark, data_dir, "stored_files", column="path")
    return assets.assign_unique_names(images, stored_paths, ["page_url", "pos"]).select(
        "page_url", "pos", "site", "name"
    )


def refetch_queue(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Queue the missing URLs needed to harvest pending wikis, with their attempt count and last status."""
    fetches = read_table(spark, data_dir, "web_fetches")
    known_sites, done_sites = (
        read_crawl_list(spark, data_dir, name) for name in ("known_sites", "done_sites")
    )
    traversal = WikiWalk(
        pending_sites(known_sites, done_sites), wiki.wiki_pages(fetches)
    )
    missing_urls = traversal.missing_urls.select("kind", "url").distinct()
    queue = missing_urls.join(fetch_history(fetches), "url", "left").fillna(
        0, "attempts"
    )
    queue = queue.select("kind", "url", "attempts", "last_status")
    return StoredTable(
        spark, output or new_scratch_path(spark, "refetch-queue")
    ).replace(queue)


def wiki_site_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts of reachable pages, unusable pages by reason, and images for each known wiki."""
    sites = read_crawl_list(spark, data_dir, "known_sites")
    traversal = WikiWalk(
        sites, wiki.wiki_pages(read_table(spark, data_dir, "web_fetches"))
    )
    page_counts = traversal.articles.groupBy("site_url").agg(
        F.count("*").alias("content_pages"),
        *(
            F.count_if(F.col("problem") == name).alias(f"{name}_pages")
            for name in ("missing", "untitled", "blockless")
        ),
    )
    image_counts = traversal.images.groupBy("site_url").agg(
        F.count("*").alias("image_count"),
        F.count_distinct("image_url").alias("distinct_images"),
    )
    report = flag_matches(
        sites, read_crawl_list(spark, data_dir, "done_sites"), ["url"], "is_done"
    )
    report = report.withColumnRenamed("url", "site_url")
    return (
        report.join(page_counts, "site_url", "left")
        .join(image_counts, "site_url", "left")
        .fillna(0)
    )


def _pages(spark: SparkSession, data_dir: str, part: PagePart) -> DataFrame:
    fetches = read_table(spark, data_dir, "web_fetches")
    return current_parts(fetches.where(F.col("url").contains(part.url_marker)), [part])
