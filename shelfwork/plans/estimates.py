"""Distribution summaries built from small mergeable aggregates instead of collecting all values in a group."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.money import TOTAL_TYPE, as_share, combined_sales, total
from shelfwork.operators.joins import lookup_join
from shelfwork.operators.review import PICK_KEY, catalog_sales
from shelfwork.operators.running import descending_sort_key, running_totals
from shelfwork.operators.share import DEFAULT_SHARE
from shelfwork.operators.tags import ITEM_KEY, distinct_tags
from shelfwork.sources.tables import read_table

# Sketch sizes: distinct counts have a standard error of 0.8%, and quantiles have a rank error of about 0.15%.
_HLL_LOG_BUCKETS = 14
_KLL_SIZE = 2000


def approx_share_cutoff(
    spark: SparkSession, data_dir: str, *, share: Decimal = DEFAULT_SHARE
) -> DataFrame:
    """Compute each client's sales cutoff, such that items at or above it cover the given share of total sales.

    Items are first aggregated into a histogram of their sales totals, which gives an exact cutoff at low cost.
    """
    catalog = read_table(spark, data_dir, "catalog_entries").dropna(subset=PICK_KEY)
    sales_by_item = catalog_sales(
        catalog, read_table(spark, data_dir, "entry_sales")
    ).groupBy(*PICK_KEY)
    histogram = (
        sales_by_item.agg(total("sales").alias("level"))
        .where(F.col("level") > 0)
        .groupBy("client_id", "level")
        .agg(F.count("*").alias("items"), total("level").alias("sales"))
    )
    covers_share = F.col("running_total").cast(TOTAL_TYPE) >= F.col("group_total").cast(
        TOTAL_TYPE
    ) * as_share(share)
    return (
        running_totals(
            histogram, ["client_id"], [descending_sort_key("level")], F.col("sales")
        )
        .groupBy("client_id")
        .agg(
            F.sum("items").alias("item_count"),
            total("sales").alias("total_sales"),
            F.max(F.when(covers_share, F.col("level"))).alias("cutoff"),
        )
    )


def approx_tag_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items with sales for each tag, per month and overall (null month)."""
    facts = read_table(spark, data_dir, "weekly_facts")
    facts_with_sales = facts.where(
        F.col("week_beginning").isNotNull() & (combined_sales() > 0)
    )
    item_months = facts_with_sales.groupBy(
        *ITEM_KEY, F.trunc("week_beginning", "month").alias("month")
    ).count()
    # Hash the IDs first because the sketch ignores empty strings.
    item_sketch = F.hll_sketch_agg(F.xxhash64("asin"), _HLL_LOG_BUCKETS)
    monthly_sketches = (
        lookup_join(
            item_months,
            distinct_tags(read_table(spark, data_dir, "item_tags")),
            ITEM_KEY,
        )
        .groupBy("tag", "month")
        .agg(F.sum("count").alias("facts"), item_sketch.alias("items"))
    )
    return monthly_sketches.groupingSets(
        [["tag", "month"], ["tag"]], "tag", "month"
    ).agg(
        F.sum("facts").alias("fact_count"),
        F.hll_sketch_estimate(F.hll_union_agg("items")).alias("item_estimate"),
    )


def approx_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of item sales per marketplace and week.

    The sketch stores integer cents, so every estimate is an amount present in the input.
    """
    facts = read_table(spark, data_dir, "weekly_facts").dropna(
        subset=["tld", "week_beginning"]
    )
    cents = (combined_sales() * 100).cast("long")
    weekly_sketches = (
        facts.dropna("all", subset=["sales_1p", "sales_3p"])
        .groupBy("tld", "week_beginning")
        .agg(
            F.count("*").alias("fact_count"),
            F.kll_sketch_agg_bigint(cents, _KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = {
        f"p{percent}": F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100))
        * F.lit(Decimal("0.01"))
        for percent in (50, 90, 99)
    }
    return weekly_sketches.withColumns(
        {name: value.cast("decimal(19,2)") for name, value in quantiles.items()}
    ).drop("sketch")
