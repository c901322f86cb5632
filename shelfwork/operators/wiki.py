"""Traverse a wiki from its category indexes, through nested categories, to its articles and their images.

`pages` is the output of `current_pages` with the parts each function requires; `sites` has a single `url` column.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.functions import page_parts
from shelfwork.functions.urls import full_size_image, image_format
from shelfwork.operators.graph import reachable
from shelfwork.operators.joins import lookup_join
from shelfwork.operators.pages import (
    PagePart,
    current_pages,
    current_parts,
    explode_with_position,
)
from shelfwork.sources.workspace import materialize

# Wiki page naming conventions, the category index path, and the categories to crawl.
WIKI_PATH = "/wiki/"
CATEGORY_PREFIX = "Category:"
FILE_PREFIX = "File:"
INDEX_PATH = "index.php?title=Special%3ACategories&from="
TOPICS = ("character", "gallery")
TOPIC_CATEGORY_PATTERN = r"(?s)/wiki/Category:.*(Character|Gallery)"

_ENTRIES_SCHEMA = "array<struct<href string, classes string, target string>>"
INDEX = PagePart(
    "index", page_parts.index_entries, _ENTRIES_SCHEMA, url_marker=INDEX_PATH
)
MEMBERS = PagePart(
    "members", page_parts.category_entries, _ENTRIES_SCHEMA, url_marker=CATEGORY_PREFIX
)
ARTICLE = PagePart(
    "article",
    page_parts.article,
    "struct<sources array<string>>",
    (page_parts.ARTICLE_TITLE,),
)
TRAVERSAL_PARTS = (INDEX, MEMBERS, ARTICLE)


def index_pages(sites: DataFrame) -> DataFrame:
    """Return (site_url, seq, url) of the category index page for each site and topic."""
    topics = explode_with_position(
        sites.select(F.col("url").alias("site_url")), F.lit(list(TOPICS)), "topic"
    )
    url = F.concat("site_url", F.lit(INDEX_PATH), "topic")
    return topics.select("site_url", F.col("pos").alias("seq"), url.alias("url"))


def category_links(sites: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each site's distinct topic categories, numbered by first occurrence. Requires `INDEX`.

    Each window partition is bounded by the number of links on one site's index pages.
    """
    categories = (
        _index_links(sites, pages)
        .groupBy("site_url", "category_url")
        .agg(F.min("place").alias("first_seen"))
    )
    seq = F.row_number().over(Window.partitionBy("site_url").orderBy("first_seen"))
    return categories.select("site_url", "category_url", seq.alias("seq"))


def link_kind(url: Column) -> Column:
    """Classify a member link as `category` or `content`, returning null for file pages and empty links."""
    is_content = (url != "") & ~url.contains(FILE_PREFIX)
    return F.when(url.contains(CATEGORY_PREFIX), "category").when(is_content, "content")


def category_members(pages: DataFrame) -> DataFrame:
    """Return the distinct (category_url, member_url, kind) of all category pages. Requires `MEMBERS`."""
    members = F.filter(
        MEMBERS.name,
        lambda link: link.href.contains(WIKI_PATH)
        & link.classes.contains(page_parts.CATEGORY_MEMBER),
    )
    targets = F.explode(F.array_distinct(members["target"]))
    edges = pages.select(
        F.col("url").alias("category_url"), targets.alias("member_url")
    )
    return edges.withColumn("kind", link_kind(F.col("member_url"))).where(
        F.col("kind").isNotNull()
    )


def article_images(pages: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Return `passthrough_columns` and (page_url, pos, image_url, format) per article image. Requires `ARTICLE`."""
    sources = F.filter(
        f"{ARTICLE.name}.sources", lambda source: image_format(source).isNotNull()
    )
    images = explode_with_position(pages, sources, "source").withColumn(
        "image_url", full_size_image(F.col("source"))
    )
    file_format = image_format(F.col("image_url")).alias("format")
    return images.select(
        *passthrough_columns,
        F.col("url").alias("page_url"),
        "pos",
        "image_url",
        file_format,
    )


def article_skip_reason() -> Column:
    """Return the reason image extraction skips a content page, or null if it does not. Requires `ARTICLE`."""
    return (
        F.when(F.col("fetch_id").isNull(), "missing")
        .when(F.col(ARTICLE.name).isNull(), "untitled")
        .when(F.col(f"{ARTICLE.name}.sources").isNull(), "blockless")
        .alias("problem")
    )


def is_list_page() -> Column:
    """Return whether `url` points to a category index or a category page."""
    return F.col("url").contains(INDEX_PATH) | F.col("url").contains(CATEGORY_PREFIX)


def wiki_pages(fetches: DataFrame) -> DataFrame:
    """Parse the fetch log once and materialize all the page parts that `WikiWalk` uses."""
    return materialize(current_pages(fetches, TRAVERSAL_PARTS))


def category_pages(fetches: DataFrame) -> DataFrame:
    """Parse only index and category pages, which is enough for `WikiWalk.categories` and `WikiWalk.content_pages`."""
    return materialize(current_parts(fetches.where(is_list_page()), [INDEX, MEMBERS]))


class WikiWalk:
    """Traversal of the parsed pages of a set of wikis. Each step is computed on first access and memoized."""

    def __init__(self, sites: DataFrame, pages: DataFrame) -> None:
        self.sites = sites
        self.pages = pages

    @cached_property
    def categories(self) -> DataFrame:
        """Reachable categories as (site_url, category_url, depth). Seed categories have depth 1."""
        seeds = (
            _index_links(self.sites, self.pages).drop("place").toDF("origin", "node")
        )
        visited = reachable(seeds, self._members("category").toDF("src", "dst"))
        return visited.withColumn("depth", F.col("depth") + 1).toDF(
            "site_url", "category_url", "depth"
        )

    @cached_property
    def list_pages(self) -> DataFrame:
        """Index pages and reachable categories as (site_url, kind, url), whether stored or not."""
        indexes = index_pages(self.sites).select(
            "site_url", F.lit("index").alias("kind"), "url"
        )
        return indexes.union(
            self.categories.select("site_url", F.lit("category"), "category_url")
        )

    @cached_property
    def content_pages(self) -> DataFrame:
        """Reachable content pages as (site_url, page_url, depth), whether stored or not."""
        members = self.categories.join(self._members("content"), "category_url")
        return members.groupBy("site_url", F.col("member_url").alias("page_url")).agg(
            F.min("depth").alias("depth")
        )

    @cached_property
    def articles(self) -> DataFrame:
        """Content pages as (site_url, url, article, problem), where `problem` comes from `article_skip_reason`."""
        article_pages = self.content_pages.withColumnRenamed("page_url", "url").join(
            self.pages, "url", "left"
        )
        return materialize(
            article_pages.select("site_url", "url", ARTICLE.name, article_skip_reason())
        )

    @cached_property
    def images(self) -> DataFrame:
        """Images on the content pages as (site_url, page_url, pos, image_url, format)."""
        return article_images(self.articles, "site_url")

    @cached_property
    def missing_urls(self) -> DataFrame:
        """Distinct (site_url, kind, url) that a crawl of these sites requires but the fetch log has no copy of."""
        required_urls = self.list_pages.union(
            self.articles.select("site_url", F.lit("content"), "url")
        )
        required_urls = required_urls.union(
            self.images.select("site_url", F.lit("image"), "image_url")
        )
        return lookup_join(required_urls.distinct(), self.pages, ["url"], "left_anti")

    def _members(self, kind: str) -> DataFrame:
        return category_members(self.pages).where(F.col("kind") == kind).drop("kind")


def _index_links(sites: DataFrame, pages: DataFrame) -> DataFrame:
    indexes = index_pages(sites).join(pages.where(F.col(INDEX.name).isNotNull()), "url")
    entries = explode_with_position(indexes, INDEX.name, "entry")
    return entries.where(
        F.col("entry.href").rlike(TOPIC_CATEGORY_PATTERN)
        & F.col("entry.target").isNotNull()
    ).select(
        "site_url",
        F.col("entry.target").alias("category_url"),
        F.struct("seq", "pos").alias("place"),
    )
