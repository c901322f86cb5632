"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

import pytest
from pyspark.sql import functions as F

from shelfwork.operators import joins, pages
from shelfwork.operators.running import running_totals
from shelfwork.plans import harvest, loading, loading_sql, priority, tags, wiki
from shelfwork.sources.stored import TableCommit, StoredTable
from shelfwork.sources.tables import read_crawl_list, read_table
from tests.support import assert_matches_sql, get_executed_plan, rows, settings

NO_BROADCAST_SETTINGS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_SETTINGS = {
    **NO_BROADCAST_SETTINGS,
    "spark.sql.shuffle.partitions": "40",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_optimization_applies_between_aggregations(spark, how):
    key = F.when(F.col("id") < 20_000, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(0, 40_000, 1, 8).select(
        key, F.xxhash64("id").alias("payload")
    )
    lookup_df = spark.range(30_000).groupBy((F.col("id") * 2).alias("key")).count()
    with settings(spark, LOW_SKEW_THRESHOLD_SETTINGS):
        joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], how)
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.max("payload"), F.max(joined_df.columns[-1]))
        )


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    skewed_df = spark.range(600).select(
        F.when(F.col("id") > 5, F.least("id", F.lit(100))).alias("key"), "id"
    )
    lookup_df = spark.range(50, 150).toDF("key").withColumn("body", -F.col("key"))
    with settings(
        spark,
        {
            **NO_BROADCAST_SETTINGS,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        joined_df = joins.salted_join(skewed_df, lookup_df, "key", rows_per_salt=10)
        assert rows(joined_df) == rows(skewed_df.join(lookup_df, "key"))
        assert max(rows(joined_df.select(F.spark_partition_id())).values()) < 200


def test_sales_are_pruned_and_partially_aggregated_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(priority.review_candidates(spark, sample_dir))
    assert "ReadSchema: struct<catalog_key:bigint,sales:decimal(18,2)>" in plan
    assert re.search(
        r"HashAggregate\(keys=\[catalog_key\S+\], functions=\[partial_sum", plan
    )
    assert "Python" not in plan and "NestedLoop" not in plan


def test_marketplace_and_date_filters_are_pushed_down(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(tags.facts_with_all_tags(spark, sample_dir))
    assert (
        plan.count("EqualTo(tld,com)") == 2
        and "GreaterThanOrEqual(week_beginning,2024-10-06)" in plan
    )


def test_html_is_parsed_once_without_shuffle_given_enough_splits(spark, sample_dir):
    with settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        plan = get_executed_plan(wiki.article_images(spark, sample_dir))
    _, udf_input_plan = plan.split("ArrowEvalPython")
    assert "ShuffleQueryStage" not in udf_input_plan and "content" not in udf_input_plan
    assert (
        "Filter array_contains(wanted" in udf_input_plan
        and "LeftAnti" in udf_input_plan
    )
    assert "Aggregate" not in plan


def test_running_totals_shuffles_rows_once_and_splits_skewed_group(spark):
    skewed_df = spark.range(8000).select(F.lit("hot").alias("name"), "id")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        totals_df = running_totals(skewed_df, ["name"], ["id"], F.col("id"), slices=40)
        main_plan, offsets_plan = get_executed_plan(totals_df).split(
            "BroadcastExchange"
        )
        assert main_plan.count("Exchange") == 1 and "partial_count" in offsets_plan
        assert (
            max(
                rows(
                    totals_df.where("position > 0").select(F.spark_partition_id())
                ).values()
            )
            < 3000
        )


def test_image_content_is_written_without_shuffle(spark, odd_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(
        StoredTable,
        "append",
        lambda table, blobs_df: plans.append(get_executed_plan(blobs_df)),
    )
    harvest.index_image_manifest(spark, odd_dir)
    assert "content" in plans[0] and "ShuffleQueryStage" not in plans[0]


def test_bulk_load_parses_lines_in_single_write(spark, tmp_path, monkeypatch):
    plans, original_save = [], TableCommit._save
    monkeypatch.setattr(
        TableCommit,
        "_save",
        lambda *args: (plans.append(get_executed_plan(args[1])), original_save(*args)),
    )
    (tmp_path / "facts.csv").write_text("header\nA,com,,,\nragged\n")
    loading.bulk_load_csv(spark, str(tmp_path))
    assert "".join(plans).count("split(line") == 1


def test_csv_line_is_split_once(spark, sample_dir):
    plan = get_executed_plan(loading.conform_to_table(spark, sample_dir))
    assert plan.count("regexp_extract_all") == len(["header", "record"])


def test_broadcast_size_estimate_accounts_for_value_size(spark):
    wide_df = spark.range(40).select(
        F.struct(F.repeat(F.col("id").cast("string"), 1024**2).alias("text")).alias(
            "value"
        )
    )
    assert not joins.is_broadcastable(joins.estimate_size_bytes(wide_df))
    assert joins.is_broadcastable(joins.estimate_size_bytes(spark.range(100_000)))
    assert (
        joins.estimate_size_bytes(spark.range(0))
        == 0
        < joins.estimate_size_bytes(spark.sql("SELECT CAST(NULL AS STRING) AS text"))
    )


def test_results_are_unchanged_when_inputs_exceed_broadcast_threshold(
    spark, odd_dir, monkeypatch
):
    fetches_df = read_table(spark, odd_dir, "web_fetches")
    domains_df = read_crawl_list(spark, odd_dir, "allowed_domains", column="domain")
    expected = rows(
        pages.allowed_pages(fetches_df, domains_df, [pages.LINKS]).select("fetch_id")
    )
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with settings(spark, NO_BROADCAST_SETTINGS):
        allowed_df = pages.allowed_pages(fetches_df, domains_df, [pages.LINKS]).select(
            "fetch_id"
        )
        broadcast_joins = re.findall(
            "Broadcast[A-Za-z]+Join.*", get_executed_plan(allowed_df)
        )
        assert (
            all("[_block#" in join or "LeftAnti" in join for join in broadcast_joins)
            and rows(allowed_df) == expected
        )
        assert_matches_sql(
            loading.upsert_overwrite(spark, odd_dir),
            loading_sql.UPSERT_OVERWRITE,
            odd_dir,
        )
