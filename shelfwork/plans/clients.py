"""Queries over client accounts and their catalogs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.operators import clients
from shelfwork.operators.joins import lookup_join
from shelfwork.operators.tags import ITEM_KEY, aggregate_item_weeks, merged_fact_totals
from shelfwork.sources.tables import read_table


def eligible_clients(
    spark: SparkSession,
    data_dir: str,
    *,
    marketplaces: Sequence[str] = clients.MARKETPLACES,
    denied: Sequence[int] = clients.DENIED_CLIENTS,
    excluded_type: int = clients.EXCLUDED_CLIENT_TYPE,
) -> DataFrame:
    """Return the active, external clients eligible for reporting, with their marketplace."""
    return clients.eligible_clients(
        read_table(spark, data_dir, "client_accounts"),
        marketplaces,
        denied,
        excluded_type,
    )


def client_attribute(
    spark: SparkSession, data_dir: str, *, field: str = "client_name"
) -> DataFrame:
    """Look up one account field for every client that has a catalog."""
    accounts = read_table(spark, data_dir, "client_accounts")
    return clients.lookup_client_attribute(
        accounts, read_table(spark, data_dir, "catalog_entries"), field
    )


def marketplace_items(
    spark: SparkSession, data_dir: str, *, marketplace: str = "com"
) -> DataFrame:
    """Return (asin, client_id) for every catalog row of a marketplace's active accounts, including duplicates."""
    accounts = clients.filter_active_accounts(
        read_table(spark, data_dir, "client_accounts"), [marketplace]
    )
    catalog = read_table(spark, data_dir, "catalog_entries")
    return catalog.join(
        accounts, F.col("client_id") == F.col("id"), "left_semi"
    ).select("asin", "client_id")


def client_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly sales of each eligible client's catalog items in that client's marketplace."""
    accounts = eligible_clients(spark, data_dir).withColumnRenamed("id", "client_id")
    catalog = read_table(spark, data_dir, "catalog_entries")
    items = (
        lookup_join(catalog, accounts, ["client_id"])
        .select("client_id", *ITEM_KEY)
        .distinct()
    )
    return (
        lookup_join(
            items,
            aggregate_item_weeks(read_table(spark, data_dir, "weekly_facts")),
            ITEM_KEY,
        )
        .groupBy("client_id", "week_beginning")
        .agg(F.count("*").alias("item_count"), *merged_fact_totals())
        .drop("fact_count")
    )
