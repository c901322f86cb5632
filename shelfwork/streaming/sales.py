"""Incremental updates to sales tables and totals. `source` is the input directory for new rows.

Late-arriving rows must always be included, so these jobs do not use watermarks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.money import sum_or_zero
from shelfwork.operators import review
from shelfwork.operators.dedupe import last_per_key
from shelfwork.operators.tags import sales_by_label, item_tag_sets, merged_fact_totals
from shelfwork.plans.loading import FACT_KEY, FACT_PARTITIONS
from shelfwork.plans.priority import active_clients
from shelfwork.plans.tags import YEAR_COMPARISON
from shelfwork.sources.stored import partition_by_hash
from shelfwork.sources.tables import read_table
from shelfwork.streaming.runs import merge_stream, read_parquet_stream


def stream_review_totals(
    spark: SparkSession, data_dir: str, *, source: str, output: str
) -> DataFrame:
    """Incrementally aggregate sales of unreviewed items for each active client."""
    unreviewed_df = review.filter_unreviewed(
        read_table(spark, data_dir, "catalog_entries"), active_clients(spark, data_dir)
    )

    def aggregate_by_client(df: DataFrame) -> DataFrame:
        return df.groupBy("client_id").agg(
            F.sum("sale_count").alias("sale_count"),
            sum_or_zero("total_sales").alias("total_sales"),
            F.max("last_sale").alias("last_sale"),
        )

    def summarize(sales_df: DataFrame) -> DataFrame:
        sold_items_df = review.catalog_sales(unreviewed_df, sales_df).where(
            F.col("sale_count") > 0
        )
        return aggregate_by_client(
            sold_items_df.withColumnRenamed("sales", "total_sales")
        )

    stream_df = read_parquet_stream(spark, source, "entry_sales")
    return merge_stream(
        stream_df,
        output,
        summarize,
        aggregate_by_client,
        partition_by_hash("client_id"),
    )


def stream_fact_upsert(spark: SparkSession, *, source: str, output: str) -> DataFrame:
    """Upsert weekly facts, keeping the latest version of each regardless of arrival order."""

    def get_latest_facts(facts_df: DataFrame) -> DataFrame:
        return last_per_key(
            facts_df.dropna(subset=FACT_KEY),
            FACT_KEY,
            ["loaded_at", "sales_1p", "sales_3p"],
        )

    return merge_stream(
        read_parquet_stream(spark, source, "weekly_facts"),
        output,
        get_latest_facts,
        get_latest_facts,
        FACT_PARTITIONS,
    )


def stream_tag_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str,
    output: str,
    tags: Sequence[str] = YEAR_COMPARISON.tags,
) -> DataFrame:
    """Incrementally aggregate facts into weekly totals per tag combination, for every marketplace."""
    tag_sets_df = item_tag_sets(read_table(spark, data_dir, "item_tags"), tags)
    return merge_stream(
        read_parquet_stream(spark, source, "weekly_facts"),
        output,
        summarize=lambda facts_df: sales_by_label(facts_df, tag_sets_df),
        combine=lambda totals_df: totals_df.groupBy(
            "tld", "tags", "week_beginning"
        ).agg(*merged_fact_totals()),
        partition_by=FACT_PARTITIONS,
    )
