"""Discover wikis in search results and identify those not yet crawled. Site lists have a single `url` column."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.functions import page_parts
from shelfwork.functions.logic import any_of
from shelfwork.operators.joins import anti_join
from shelfwork.operators.pages import PagePart, current_parts

_RESULTS = PagePart(
    "results", page_parts.search_results, "array<string>", (page_parts.SEARCH_RESULT,)
)


@dataclass(frozen=True)
class WikiFarm:
    """A wiki hosting service. Subdomains containing any of `blocked_words` are the service's own sites, not wikis."""

    domain: str = "wiki.example"
    search_url: str = "https://search.example/?query="
    search_pages: int = 99
    blocked_words: tuple[str, ...] = ("www", "community-search", "anime-database")

    def is_wiki_root(self, url: Column) -> Column:
        """Return a predicate matching URLs that are exactly the root URL of a wiki."""
        subdomain = F.regexp_extract(
            url, rf"\Ahttps://([^/?#]+)\.{re.escape(self.domain)}/\z", 1
        )
        return (subdomain != "") & ~any_of(
            subdomain.contains(word) for word in self.blocked_words
        )

    def site_name(self, root_url: Column) -> Column:
        """Return the short name under which a wiki's images are stored."""
        return F.regexp_replace(
            root_url, rf"\Ahttps://|\.{re.escape(self.domain)}/\z", ""
        )


DEFAULT_FARM = WikiFarm()


def search_pages(terms: DataFrame, farm: WikiFarm = DEFAULT_FARM) -> DataFrame:
    """Return (term, seq, url) for every result page of every `term`."""
    url_prefix = F.concat(
        F.lit(farm.search_url), F.translate("term", " ", "_"), F.lit("&page=")
    )
    pages = terms.select(
        "term",
        F.explode(F.sequence(F.lit(1), F.lit(farm.search_pages), F.lit(1))).alias(
            "seq"
        ),
    )
    return pages.withColumn("url", F.concat(url_prefix, F.col("seq").cast("string")))


def until_first_empty_page(pages: DataFrame) -> DataFrame:
    """Keep each term's pages before the first one that is missing or has no `hits`.

    Each term has few pages, so a window partitioned by term is safe.
    """
    row_number = F.row_number().over(Window.partitionBy("term").orderBy("seq"))
    pages_with_hits = pages.where(F.array_size("hits") > 0).withColumn(
        "place", row_number
    )
    return pages_with_hits.where(F.col("place") == F.col("seq")).drop("place")


def search_hits(
    terms: DataFrame, fetches: DataFrame, farm: WikiFarm = DEFAULT_FARM
) -> DataFrame:
    """Return one (term, seq, url) row per wiki linked from each fetched result page. `terms` must be distinct."""
    fetched_results = current_parts(
        fetches.where(F.col("url").startswith(farm.search_url)), [_RESULTS]
    )
    pages = search_pages(terms, farm).join(fetched_results, "url")
    pages = pages.select(
        "term", "seq", F.filter(_RESULTS.name, farm.is_wiki_root).alias("hits")
    )
    return until_first_empty_page(pages).select(
        "term", "seq", F.explode(F.array_distinct("hits")).alias("url")
    )


def next_search_pages(
    terms: DataFrame, hits: DataFrame, farm: WikiFarm = DEFAULT_FARM
) -> DataFrame:
    """Return (term, seq, url) for the result page after each term's last page in `search_hits`."""
    last_pages = hits.groupBy("term").agg(F.max("seq").alias("reached"))
    pages = search_pages(terms, farm).join(last_pages, "term", "left")
    return pages.where(F.col("seq") == F.zeroifnull("reached") + 1).drop("reached")


def merge_known_sites(known: DataFrame, discovered: DataFrame) -> DataFrame:
    """Union known and discovered sites, deduplicate by URL, and flag previously unknown sites with `is_new`."""
    sites = known.select("url", F.lit(False).alias("is_new")).union(
        discovered.select("url", F.lit(True))
    )
    return sites.groupBy("url").agg(F.bool_and("is_new").alias("is_new"))


def pending_sites(known: DataFrame, completed: DataFrame) -> DataFrame:
    """Return the distinct known sites that are not in `completed`, comparing URLs as exact strings."""
    return anti_join(known.select("url").distinct(), completed, ["url"])
