"""Read-only reports for planning review work."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwork.functions.money import combined_sales, total, sum_or_zero
from shelfwork.operators import review
from shelfwork.operators.joins import anti_join, flag_matches, lookup_join
from shelfwork.operators.running import running_totals
from shelfwork.operators.share import (
    DEFAULT_SHARE,
    add_cumulative_totals,
    share_threshold,
    top_share,
)
from shelfwork.operators.tags import ITEM_KEY, distinct_tags
from shelfwork.plans.priority import active_clients, current_picks, review_candidates
from shelfwork.sources.tables import read_table


def running_sales(
    spark: SparkSession, data_dir: str, *, share: Decimal = DEFAULT_SHARE
) -> DataFrame:
    """Return all candidates numbered in review order, with each client's running sales and share threshold."""
    ranked = review.sort_candidates(review_candidates(spark, data_dir))
    row_counts = ranked.groupBy("client_id").agg(F.max("position").alias("size"))
    offsets = running_totals(row_counts, [], ["client_id"], F.col("size")).select(
        "client_id", (F.col("running_total") - F.col("size")).alias("rows_before")
    )
    return lookup_join(ranked, offsets, ["client_id"]).select(
        *review.CANDIDATE_COLUMNS,
        (F.col("rows_before") + F.col("position")).alias("position"),
        F.col("running_total").alias("running_sales"),
        share_threshold(share).alias("threshold"),
    )


def share_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    percents: Sequence[int] = (50, 80, 90, 95, 99),
) -> DataFrame:
    """Compute each client's batch size at several share thresholds, sorting the candidates only once."""
    history = read_table(spark, data_dir, "pick_history")
    ranked = review.sort_candidates(
        review.exclude_history(review_candidates(spark, data_dir), history)
    )
    is_picked = review.is_picked(F.col("share_percent") * F.lit(Decimal("0.01")))
    return (
        ranked.withColumn("share_percent", F.explode(F.lit(sorted(set(percents)))))
        .groupBy("share_percent", "client_id")
        .agg(
            F.count_if(is_picked).alias("pick_count"),
            F.count_if(F.col("vc_status") == review.OWN_ITEM).alias("own_count"),
            sum_or_zero(F.when(is_picked, F.col("total_sales"))).alias("picked_sales"),
        )
    )


def review_backlog(
    spark: SparkSession, data_dir: str, *, share: Decimal = DEFAULT_SHARE
) -> DataFrame:
    """Aggregate each client's candidate counts and sales by stage: previously assigned, picked now or waiting."""
    history = read_table(spark, data_dir, "pick_history")
    candidates = flag_matches(
        review_candidates(spark, data_dir), history, review.PICK_KEY, "is_earlier"
    )
    # Partition by `is_earlier` so that previous picks do not count toward the share threshold.
    ranked = add_cumulative_totals(
        candidates, ["client_id", "is_earlier"], "total_sales", review.TIE_BREAKERS
    )
    stage = (
        F.when(F.col("is_earlier"), "earlier")
        .when(review.is_picked(share), "picked")
        .otherwise("waiting")
    )
    stage_filters = {
        name: F.col("stage") == name for name in ("earlier", "picked", "waiting")
    }
    counts = [
        F.count_if(condition).alias(f"{name}_count")
        for name, condition in stage_filters.items()
    ]
    sums = [
        sum_or_zero(F.when(condition, F.col("total_sales"))).alias(f"{name}_sales")
        for name, condition in stage_filters.items()
    ]
    return (
        review.flag_own_items(ranked)
        .withColumn("stage", stage)
        .groupBy("client_id")
        .agg(*counts, *sums)
    )


def picks_by_tag(
    spark: SparkSession, data_dir: str, *, share: Decimal = DEFAULT_SHARE
) -> DataFrame:
    """Aggregate the current picks by client marketplace and item tag; untagged items have a null tag."""
    accounts = (
        read_table(spark, data_dir, "client_accounts")
        .select(F.col("id").alias("client_id"), "tld")
        .dropna()
    )
    picks = current_picks(spark, data_dir, share=share).join(accounts, "client_id")
    tags = distinct_tags(read_table(spark, data_dir, "item_tags"))
    # An outer join could not split partitions skewed by items with many tags; an inner join can split either side.
    return (
        lookup_join(picks, tags, ITEM_KEY)
        .unionByName(anti_join(picks, tags, ITEM_KEY), allowMissingColumns=True)
        .groupBy("tld", "tag")
        .agg(
            F.count("*").alias("pick_count"),
            F.count_distinct("client_id").alias("client_count"),
            total("total_sales").alias("picked_sales"),
        )
    )


def fallback_review_items(
    spark: SparkSession, data_dir: str, *, items_per_client: int = 500
) -> DataFrame:
    """Select up to `items_per_client` unreviewed items for each active client with no candidates.

    Items are selected in ascending ASIN order, so the result is deterministic. Spark applies the limit in every
    task before the shuffle, for limits below `spark.sql.optimizer.windowGroupLimitThreshold`.
    """
    clients_without_candidates = anti_join(
        active_clients(spark, data_dir),
        review_candidates(spark, data_dir),
        ["client_id"],
    )
    unreviewed = review.filter_unreviewed(
        read_table(spark, data_dir, "catalog_entries"), clients_without_candidates
    )
    eligible_items = unreviewed.select(*review.PICK_KEY).dropna().distinct()
    row_number = F.row_number().over(Window.partitionBy("client_id").orderBy("asin"))
    selected = (
        eligible_items.withColumn("place", row_number)
        .where(F.col("place") <= items_per_client)
        .drop("place")
    )
    return selected.join(
        eligible_items.groupBy("client_id").agg(F.count("*").alias("pool_size")),
        "client_id",
    )


def top_share_by_marketplace(
    spark: SparkSession, data_dir: str, *, share: Decimal = DEFAULT_SHARE
) -> DataFrame:
    """Return the items that make up the top share of each marketplace's total sales."""
    facts = read_table(spark, data_dir, "weekly_facts").dropna(subset=ITEM_KEY)
    item_sales = facts.groupBy(*ITEM_KEY).agg(
        total(combined_sales()).alias("total_sales")
    )
    return top_share(item_sales, ["tld"], "total_sales", ["asin"], share).select(
        "tld",
        "asin",
        "total_sales",
        "position",
        F.col("running_total").alias("running_sales"),
    )
