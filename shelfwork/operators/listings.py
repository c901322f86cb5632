"""Extract links from dealer and estate agent listing pages and traverse their pagination chains."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.functions import page_parts
from shelfwork.functions.start_tags import may_have_tag, definitely_has_id
from shelfwork.operators.chains import follow_chains
from shelfwork.operators.joins import flag_matches, lookup_join
from shelfwork.operators.pages import (
    GATEWAY_TIMEOUT,
    PagePart,
    filter_allowed_domains,
    explode_with_position,
)
from shelfwork.sources.workspace import materialize


@dataclass(frozen=True)
class TagFilteredPart(PagePart):
    """A page part whose marker appears on most pages. Pages with none of the `tags` also yield null without parsing."""

    tags: tuple[tuple[str, str, str], ...] = ()

    def may_occur(self) -> Column:
        return super().may_occur() & may_have_tag(F.col("html"), self.tags)


_LISTING_FIELDS = "containers array<array<string>>, next array<string>"
VEHICLE_LISTING = TagFilteredPart(
    "vehicle_listing",
    page_parts.vehicle_listing,
    f"struct<{_LISTING_FIELDS}>",
    (page_parts.VEHICLE_LIST, "next"),
    tags=(("ul", "class", page_parts.VEHICLE_LIST), ("a", "rel", "next")),
)
PROPERTY_LISTING = PagePart(
    "property_listing",
    page_parts.property_listing,
    f"struct<{_LISTING_FIELDS}, menu array<string>>",
    (page_parts.PROPERTY_LIST, page_parts.PROPERTY_NEXT, page_parts.PROPERTY_MENU),
)


@dataclass(frozen=True)
class ListingTraversal:
    """Pagination chains for one listing type. `pages` holds stored pages on allowed domains, with that type's part."""

    pages: DataFrame
    part: PagePart
    visits: DataFrame

    @classmethod
    def follow(
        cls, starts: DataFrame, pages: DataFrame, part: PagePart
    ) -> ListingTraversal:
        """Follow next-page links from each (seed_url, url). A chain stops at the first URL that is not in `pages`."""
        edges = pages.select(
            F.col("url").alias("src"), F.get(f"{part.name}.next", 0).alias("dst")
        )
        return cls(
            pages,
            part,
            follow_chains(starts.toDF("origin", "node"), edges).toDF(
                "seed_url", "url", "depth"
            ),
        )

    def listing_pages(self) -> DataFrame:
        """Return (seed_url, page_url, depth) for the stored pages in each chain."""
        stored = self.visits.join(self.pages, "url", "left_semi")
        return stored.select("seed_url", F.col("url").alias("page_url"), "depth")

    def detail_urls(self, all_links: bool = False) -> DataFrame:
        """Return the distinct detail URLs in all chains: each container's first link, or every link if `all_links`."""
        containers = F.col(f"{self.part.name}.containers")
        targets = (
            F.flatten(containers) if all_links else first_container_links(containers)
        )
        listings = self.pages.join(
            self.visits.select("url").distinct(), "url", "left_semi"
        )
        return listings.select(F.explode(targets).alias("url")).dropna().distinct()

    def endings(self, seeds: DataFrame, domains: DataFrame) -> DataFrame:
        """Return (seed_url, listing_pages, stop_url, end_reason) for every seed, with or without a chain."""
        visited = lookup_join(self.visits, self.pages, ["url"], "left")
        next_url = F.when(F.col("fetch_id").isNull(), F.col("url")).otherwise(
            F.get(f"{self.part.name}.next", 0)
        )
        aggs = F.count("fetch_id").alias("pages"), F.max_by(next_url, "depth").alias(
            "url"
        )
        chain_ends = materialize(
            seeds.toDF("seed_url").join(
                visited.groupBy("seed_url").agg(*aggs), "seed_url", "left"
            )
        )
        chain_ends = flag_matches(
            chain_ends, filter_allowed_domains(chain_ends, domains), ["url"], "allowed"
        )
        chain_ends = flag_matches(chain_ends, self.pages, ["url"], "stored")
        reason = F.when(F.col("url").isNull(), "no_link").when(
            ~F.col("allowed"), "off_site"
        )
        reason = reason.when(F.col("stored"), "loop").otherwise("missing")
        summary_cols = F.zeroifnull("pages").alias("listing_pages"), F.col("url").alias(
            "stop_url"
        )
        return chain_ends.select("seed_url", *summary_cols, reason.alias("end_reason"))

    def details_by_seed(self) -> DataFrame:
        """Return distinct (seed_url, url) pairs for the first link of each container in each chain."""
        listings = lookup_join(self.visits, self.pages, ["url"])
        targets = F.explode(
            first_container_links(F.col(f"{self.part.name}.containers"))
        )
        return listings.select("seed_url", targets.alias("url")).distinct()

    def detail_counts(
        self, details: DataFrame, history: DataFrame, is_rendered: Column
    ) -> DataFrame:
        """Count detail URLs per seed: total, missing, missing with a timeout on the last fetch, and unrendered.

        Detail URLs are on allowed hosts, so all stored ones appear in `pages`; `history` only needs to cover the rest.
        """
        stored = self.pages.select(
            "url", is_rendered.eqNullSafe(True).alias("rendered")
        )
        url_statuses = history.select("url", "last_status").join(stored, "url", "full")
        is_stored = F.col("rendered").isNotNull()
        return (
            lookup_join(details, url_statuses, ["url"], "left")
            .groupBy("seed_url")
            .agg(
                F.count("*").alias("detail_urls"),
                F.count_if(~is_stored).alias("missing_details"),
                F.count_if(
                    ~is_stored & (F.col("last_status") == GATEWAY_TIMEOUT)
                ).alias("timed_out_details"),
                F.count_if(is_stored & ~F.col("rendered")).alias("unrendered_details"),
            )
        )

    def missing_urls(self, details: DataFrame, domains: DataFrame) -> DataFrame:
        """Return (kind, url) for missing listing and detail pages on allowed domains, for a later crawl to fetch."""
        listings = self.visits.select(F.lit("listing").alias("kind"), "url")
        candidates = listings.union(details.select(F.lit("detail"), "url"))
        return filter_allowed_domains(
            candidates.distinct().join(self.pages, "url", "left_anti"), domains
        ).select("kind", "url")


def prune_to_flag(part: PagePart, flag_field: str, element_id: str) -> PagePart:
    """Prune a part to `flag_field`, which indicates whether the page contains the element `element_id`.

    Skips building the element tree when the start tags confirm the element exists; other pages are parsed as usual.
    """

    def detect_from_start_tags(url: Column, html: Column) -> Column:
        return F.when(
            definitely_has_id(html, element_id), F.struct(F.lit(True).alias(flag_field))
        )

    return replace(
        part,
        data_type=f"struct<{flag_field} boolean>",
        expression=detect_from_start_tags,
    )


def traverse_vehicle_listings(seeds: DataFrame, pages: DataFrame) -> ListingTraversal:
    """Traverse the pagination chains that start at the seed pages."""
    return ListingTraversal.follow(seeds.select("url", "url"), pages, VEHICLE_LISTING)


def traverse_property_listings(
    seed_pages: DataFrame, pages: DataFrame
) -> ListingTraversal:
    """Traverse the pagination chains that start at the first menu link of each signed-in seed page."""
    starts = seed_pages.select("url", F.get(f"{PROPERTY_LISTING.name}.menu", 0))
    return ListingTraversal.follow(starts, pages, PROPERTY_LISTING)


def first_container_links(containers: Column) -> Column:
    """Return the first link of each non-empty container."""
    return F.flatten(F.transform(containers, lambda targets: F.slice(targets, 1, 1)))


def listing_links(pages: DataFrame) -> DataFrame:
    """Return (page_url, role, pos, target) for the links that a crawl would follow. Requires both listing parts."""
    vehicles = F.col(VEHICLE_LISTING.name)
    properties = F.col(PROPERTY_LISTING.name)
    role_cols = {
        "vehicle_detail": first_container_links(vehicles["containers"]),
        "vehicle_next": F.slice(vehicles["next"], 1, 1),
        "property_menu": F.slice(properties["menu"], 1, 1),
        "property_detail": first_container_links(properties["containers"]),
        "property_next": F.slice(properties["next"], 1, 1),
    }
    by_role = pages.withColumns(role_cols).unpivot(
        "url", list(role_cols), "role", "targets"
    )
    return explode_with_position(by_role, "targets", "target").select(
        F.col("url").alias("page_url"), "role", "pos", "target"
    )
