"""Jobs that extract tables from stored car dealer and estate agent pages.

Seeds and allowed domains default to the crawl lists. The inventory jobs write `records` and
`missing_urls` under `output`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwork.functions.logic import before
from shelfwork.functions.page_parts import PROPERTY_ADDRESS, VEHICLE_TITLE
from shelfwork.functions.urls import host
from shelfwork.operators import listings, properties, vehicles
from shelfwork.operators.listings import (
    PROPERTY_LISTING,
    VEHICLE_LISTING,
    ListingTraversal,
)
from shelfwork.operators.pages import (
    PagePart,
    allowed_pages,
    current_parts,
    extract_parts,
    failed_fetches,
    fetch_history,
    flag_allowed_domains,
    filter_allowed_domains,
)
from shelfwork.operators.properties import PROPERTY
from shelfwork.operators.vehicles import VEHICLE
from shelfwork.sources.stored import StoredTable, partition_by_hash
from shelfwork.sources.tables import (
    get_values_or_crawl_list,
    read_crawl_list,
    read_table,
)
from shelfwork.sources.workspace import materialize, new_scratch_path


def listing_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the detail, next-page and menu links from all stored pages."""
    fetches = read_table(spark, data_dir, "web_fetches")
    return listings.listing_links(
        current_parts(fetches, [VEHICLE_LISTING, PROPERTY_LISTING])
    )


def follow_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow next-page links from each seed and number the listing pages in order."""
    property_seeds = read_crawl_list(spark, data_dir, "property_starts")
    domains = read_crawl_list(spark, data_dir, "allowed_domains", column="domain")
    fetches = read_table(spark, data_dir, "web_fetches")
    seed_pages, pages = _seed_and_allowed_pages(
        fetches, property_seeds, domains, [VEHICLE_LISTING, PROPERTY_LISTING]
    )
    vehicle_traversal = listings.traverse_vehicle_listings(
        read_crawl_list(spark, data_dir, "vehicle_starts"), pages
    )
    property_traversal = listings.traverse_property_listings(seed_pages, pages)
    return (
        vehicle_traversal.listing_pages()
        .select(F.lit("vehicle").alias("kind"), "*")
        .union(property_traversal.listing_pages().select(F.lit("property"), "*"))
    )


def listing_crawl_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crawl completeness per dealer and agent: the pagination stop reason and missing detail pages."""
    dealer_seeds, agent_seeds = (
        read_crawl_list(spark, data_dir, name)
        for name in ("vehicle_starts", "property_starts")
    )
    domains = read_crawl_list(spark, data_dir, "allowed_domains", column="domain")
    title_part = listings.prune_to_flag(VEHICLE, "has_title", VEHICLE_TITLE)
    address_part = listings.prune_to_flag(PROPERTY, "has_address", PROPERTY_ADDRESS)
    fetches = read_table(spark, data_dir, "web_fetches")
    parts = [VEHICLE_LISTING, PROPERTY_LISTING, title_part, address_part]
    seed_pages, pages = _seed_and_allowed_pages(fetches, agent_seeds, domains, parts)
    # A missing page has no successful fetches, so the failed ones are enough to determine its last status.
    failures = materialize(
        fetch_history(failed_fetches(fetches)).select("url", "last_status")
    )

    def build_report(
        kind: str,
        traversal: ListingTraversal,
        stop_reasons: DataFrame,
        detail_urls: DataFrame,
        rendered_col: str,
    ) -> DataFrame:
        allowed_urls = filter_allowed_domains(materialize(detail_urls), domains)
        counts = traversal.detail_counts(allowed_urls, failures, F.col(rendered_col))
        return (
            stop_reasons.join(counts, "seed_url", "left")
            .fillna(0)
            .select(F.lit(kind).alias("kind"), "*")
        )

    vehicle_traversal = listings.traverse_vehicle_listings(dealer_seeds, pages)
    property_traversal = listings.traverse_property_listings(seed_pages, pages)
    missing_seeds = agent_seeds.join(seed_pages, "url", "left_anti").select(
        "url", F.lit(0), "url", F.lit("missing")
    )
    agent_stop_reasons = property_traversal.endings(
        seed_pages.select("url"), domains
    ).union(missing_seeds)
    agent_detail_urls = properties.drop_valuation_pages(
        property_traversal.details_by_seed()
    )
    dealer_report = build_report(
        "vehicle",
        vehicle_traversal,
        vehicle_traversal.endings(dealer_seeds, domains),
        vehicle_traversal.details_by_seed(),
        "vehicle.has_title",
    )
    return dealer_report.union(
        build_report(
            "property",
            property_traversal,
            agent_stop_reasons,
            agent_detail_urls,
            "property.has_address",
        )
    )


def vehicle_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every stored vehicle page into a record, whether or not a listing still links to it."""
    pages = current_parts(read_table(spark, data_dir, "web_fetches"), [VEHICLE])
    return vehicles.vehicle_records(vehicles.with_vehicle_fields(pages))


def vehicle_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    seeds: Sequence[str] | None = None,
    allowed_domains: Sequence[str] | None = None,
    all_links: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Store and return the vehicles linked from the dealers' listings.

    Only the first vehicle in each list on a page is included, unless `all_links` is set.
    """
    output = output or new_scratch_path(spark, "vehicle-inventory")
    domains = get_values_or_crawl_list(
        spark, data_dir, allowed_domains, "allowed_domains", "domain"
    )
    traversal = _traverse_dealer_listings(spark, data_dir, seeds, domains)
    detail_urls = materialize(traversal.detail_urls(all_links))
    StoredTable(spark, f"{output}/missing_urls").replace(
        traversal.missing_urls(detail_urls, domains)
    )
    return StoredTable(spark, f"{output}/records").replace(
        _listed_vehicles(traversal, detail_urls)
    )


def vehicle_stock_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the listed vehicles of all dealers by model, year and condition."""
    traversal = _traverse_dealer_listings(
        spark,
        data_dir,
        None,
        read_crawl_list(spark, data_dir, "allowed_domains", column="domain"),
    )
    return vehicles.stock_summary(_listed_vehicles(traversal, traversal.detail_urls()))


def vehicle_table_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    crawl_starts: Sequence[date] = (date(2024, 12, 18),),
    output: str | None = None,
) -> DataFrame:
    """Upsert each crawl in the fetch log, in order, into a stored table with one row per VIN.

    Each date in `crawl_starts` begins a new crawl. Upserting a crawl is idempotent.
    """
    observations = materialize(
        vehicles.extract_observations(
            extract_parts(read_table(spark, data_dir, "web_fetches"), [VEHICLE])
        )
    )
    table = StoredTable(
        spark,
        output or new_scratch_path(spark, "vehicles"),
        observations.schema,
        partition_by=partition_by_hash("vin"),
    )
    crawl_index = sum(
        ((~before("last_seen", start)).cast("int") for start in crawl_starts), F.lit(0)
    )
    for index in range(len(crawl_starts) + 1):
        batch = observations.where(crawl_index == index)
        table.rewrite(batch, partial(vehicles.merge_sightings, batch))
    return table.read().drop("fetch_id")


def property_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the address and labelled details of every stored property page."""
    return properties.explode_details(_stored_properties(spark, data_dir))


def property_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the details added, removed or changed between consecutive fetches of each property."""
    fetches = properties.drop_valuation_pages(
        read_table(spark, data_dir, "web_fetches")
    )
    return properties.detail_changes(extract_parts(fetches, [PROPERTY]))


def typed_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every stored property page into one typed row."""
    return properties.typed_details(_stored_properties(spark, data_dir))


def property_detail_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Store and return one typed row per property page."""
    return StoredTable(spark, output or new_scratch_path(spark, "properties")).replace(
        typed_properties(spark, data_dir)
    )


def property_inventory(
    spark: SparkSession,
    data_dir: str,
    *,
    seeds: Sequence[str] | None = None,
    allowed_domains: Sequence[str] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Store the properties linked from the agents' listings and return them with one row per detail."""
    output = output or new_scratch_path(spark, "property-inventory")
    domains = get_values_or_crawl_list(
        spark, data_dir, allowed_domains, "allowed_domains", "domain"
    )
    seed_urls = get_values_or_crawl_list(spark, data_dir, seeds, "property_starts")
    fetches = read_table(spark, data_dir, "web_fetches")
    seed_pages, pages = _seed_and_allowed_pages(
        fetches, seed_urls, domains, [PROPERTY_LISTING, PROPERTY]
    )
    traversal = listings.traverse_property_listings(seed_pages, pages)
    detail_urls = materialize(properties.drop_valuation_pages(traversal.detail_urls()))

    missing_seeds = seed_urls.join(seed_pages, "url", "left_anti").select(
        F.lit("seed"), "url"
    )
    StoredTable(spark, f"{output}/missing_urls").replace(
        traversal.missing_urls(detail_urls, domains).union(missing_seeds)
    )
    records = properties.property_records(pages.join(detail_urls, "url", "left_semi"))
    stored_records = StoredTable(spark, f"{output}/records").replace(
        records.to(StructType.fromDDL(properties.RECORD_SCHEMA))
    )
    return properties.explode_details(stored_records)


def _traverse_dealer_listings(
    spark: SparkSession, data_dir: str, seeds: Sequence[str] | None, domains: DataFrame
) -> ListingTraversal:
    pages = materialize(
        allowed_pages(
            read_table(spark, data_dir, "web_fetches"),
            domains,
            [VEHICLE_LISTING, VEHICLE],
        )
    )
    return listings.traverse_vehicle_listings(
        get_values_or_crawl_list(spark, data_dir, seeds, "vehicle_starts"), pages
    )


def _listed_vehicles(traversal: ListingTraversal, detail_urls: DataFrame) -> DataFrame:
    records = vehicles.with_vehicle_fields(
        traversal.pages.join(detail_urls, "url", "left_semi")
    )
    return records.to(StructType.fromDDL(vehicles.RECORD_SCHEMA))


def _seed_and_allowed_pages(
    fetches: DataFrame, seeds: DataFrame, domains: DataFrame, parts: Sequence[PagePart]
) -> tuple[DataFrame, DataFrame]:
    """Parse the seed and allowed pages once. An agent's sign-in page is parsed even if its host is not allowed."""
    seed_hosts = seeds.select(host(F.col("url")))
    pages = materialize(
        flag_allowed_domains(
            allowed_pages(fetches, domains.union(seed_hosts), parts), fetches, domains
        )
    )
    return pages.join(seeds, "url", "left_semi"), pages.where("is_allowed")


def _stored_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    pages = current_parts(
        properties.drop_valuation_pages(read_table(spark, data_dir, "web_fetches")),
        [PROPERTY],
    )
    return properties.property_records(pages.where(f"{PROPERTY.name}.has_address"))
