"""Suggest additional tags for partially tagged items based on tag co-occurrence.

Tags are bucketed into a fixed number of groups: each frequent tag has its own, and rare tags are hashed into the
rest. For each group, co-occurrences are counted over all tags of the items in that group. Every item-tag pair thus
contributes to training, and the cost stays linear in the number of tag rows even for items with many tags.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwork.operators.joins import lookup_join
from shelfwork.operators.running import descending_sort_key, number_rows
from shelfwork.operators.tags import ITEM_KEY
from shelfwork.sources.tables import read_table
from shelfwork.sources.workspace import materialize

OWN_GROUPS, SHARED_GROUPS = 192, 64

_PRIOR_WEIGHT = 10


def tag_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    tagged_before: date = date(2024, 10, 1),
    per_item: int = 3,
) -> DataFrame:
    """Suggest the top new tags for each tagged item, training on tags assigned before `tagged_before`."""
    return suggest_tags(
        read_table(spark, data_dir, "item_tags").where(
            F.col("tagged_on") < tagged_before
        ),
        per_item,
    )


def suggest_tags(item_tags: DataFrame, per_item: int) -> DataFrame:
    """Return (tld, asin, rank, tag), ranked by co-occurrence with the item's anchor group, then by popularity."""
    tags = materialize(
        _with_tag_groups(item_tags.dropna().select(*ITEM_KEY, "tag").distinct())
    )
    pair_counts = materialize(_count_cooccurrences(tags))

    # The ranking names are chosen so that the popularity fallback sorts after every per-anchor ranking.
    anchor_ranking = F.format_string("companions of %d", "anchor")
    popularity_ranking = F.lit("popular")
    entries = pair_counts.select(anchor_ranking.alias("ranking"), "tag", "count")
    entries = entries.union(
        tags.groupBy("tag").count().select(popularity_ranking, "tag", "count")
    )
    ranked = materialize(
        number_rows(
            entries, ["ranking"], [descending_sort_key("count"), "tag"], "place"
        ).drop("count")
    )

    items = (
        _select_anchor_groups(tags, pair_counts)
        .withColumn("ranking", F.explode(F.array(anchor_ranking, popularity_ranking)))
        .drop("anchor")
    )
    candidates = _candidate_ranks(materialize(items), tags, ranked, per_item).join(
        ranked, ["ranking", "place"]
    )
    deduplicated = candidates.groupBy(*ITEM_KEY, "tag").agg(
        F.min(F.struct("ranking", "place")).alias("merit")
    )
    rank = F.row_number().over(Window.partitionBy(*ITEM_KEY).orderBy("merit"))
    return deduplicated.select("tld", "asin", rank.alias("rank"), "tag").where(
        F.col("rank") <= per_item
    )


def _with_tag_groups(tags: DataFrame) -> DataFrame:
    top_tags = (
        tags.groupBy("tag")
        .count()
        .orderBy(F.desc("count"), "tag")
        .limit(OWN_GROUPS)
        .collect()
    )
    rank = F.array_position(
        F.lit([row.tag for row in top_tags]).cast("array<string>"), F.col("tag")
    )
    return tags.withColumn(
        "group",
        F.when(rank > 0, rank).otherwise(
            -F.pmod(F.xxhash64("tag"), F.lit(SHARED_GROUPS))
        ),
    )


def _count_cooccurrences(tags: DataFrame) -> DataFrame:
    """For each (anchor, tag), count the items where the tag co-occurs with another tag from the anchor group."""
    item_groups = tags.groupBy(*ITEM_KEY, F.col("group").alias("anchor")).agg(
        F.count("*").alias("members")
    )
    pairs = lookup_join(tags, item_groups, ITEM_KEY).where(
        (F.col("anchor") != F.col("group")) | (F.col("members") > 1)
    )
    return pairs.groupBy("anchor", "tag").count()


def _select_anchor_groups(tags: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Select each item's most informative group: the one with the highest share of co-occurrences above chance."""
    anchor_totals = materialize(
        pair_counts.groupBy("anchor").agg(F.sum("count").alias("anchor_total"))
    )
    total_pairs = anchor_totals.agg(F.sum("anchor_total")).first()[0] or 1
    tag_totals = pair_counts.groupBy("tag").agg(F.sum("count").alias("total"))
    # Both broadcast tables are small, with one row per group.
    with_totals = pair_counts.join(tag_totals, "tag").join(
        F.broadcast(anchor_totals), "anchor"
    )
    expected_count = F.col("total") / total_pairs * F.col("anchor_total")
    excess_count = F.greatest(
        F.floor(F.col("count") - 1 - expected_count - F.sqrt(expected_count)), F.lit(0)
    )
    scores = with_totals.groupBy("anchor").agg(
        (F.sum(excess_count) / (F.sum("count") + _PRIOR_WEIGHT)).alias("focus")
    )
    by_item = (
        tags.withColumnRenamed("group", "anchor")
        .join(F.broadcast(scores), "anchor", "left")
        .groupBy(*ITEM_KEY)
    )
    return by_item.agg(
        F.max_by("anchor", F.struct("focus", "anchor")).alias("anchor"),
        F.count("*").alias("tag_count"),
    )


def _candidate_ranks(
    items: DataFrame, tags: DataFrame, ranked: DataFrame, per_item: int
) -> DataFrame:
    """Return candidate ranks not occupied by an item's existing tags, including the top `per_item` of each ranking.

    Those top ranks are at most `per_item` positions after the start or an occupied rank, so no others are checked.
    """
    existing_ranks = tags.join(items, list(ITEM_KEY)).join(ranked, ["ranking", "tag"])
    occupied_ranks = existing_ranks.where(
        F.col("place") < F.col("tag_count") + per_item
    ).select(*ITEM_KEY, "ranking", "place")
    start_ranks = occupied_ranks.union(items.select(*ITEM_KEY, "ranking", F.lit(0)))
    with_offsets = start_ranks.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(per_item)))
    )
    by_rank = with_offsets.groupBy(
        *ITEM_KEY, "ranking", (F.col("place") + F.col("step")).alias("place")
    )
    return (
        by_rank.agg(F.min("step").alias("step")).where(F.col("step") > 0).drop("step")
    )
