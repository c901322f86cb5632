"""Filter and aggregate weekly sales facts by item tags within a marketplace."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.money import total
from shelfwork.operators.joins import lookup_join

ITEM_KEY = ("asin", "tld")
TAG_SEPARATOR = "|"


def distinct_tags(
    item_tags: DataFrame, include_tags: Sequence[str] | None = None
) -> DataFrame:
    """Return distinct, non-null (asin, tld, tag) rows, so joins do not double-count facts."""
    tags = item_tags.select(*ITEM_KEY, "tag").where(
        "asin IS NOT NULL AND tld IS NOT NULL AND tag IS NOT NULL"
    )
    return (
        tags if include_tags is None else tags.where(F.col("tag").isin(*include_tags))
    ).distinct()


def items_with_all_tags(item_tags: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Return the items that have all of the given tags. An empty tag list matches no items."""
    matches = distinct_tags(item_tags, tags).groupBy(*ITEM_KEY).count()
    return matches.where(F.col("count") == len(set(tags))).select(*ITEM_KEY)


def items_with_any_tag(item_tags: DataFrame, tags: Sequence[str]) -> DataFrame:
    """Return the items that have at least one of the given tags."""
    return (
        item_tags.where(F.col("tag").isin(*tags)).select(*ITEM_KEY).dropna().distinct()
    )


def item_tag_sets(
    item_tags: DataFrame, include_tags: Sequence[str] | None = None
) -> DataFrame:
    """Return each item's sorted tags concatenated into a `tags` label, along with its tag count."""
    label = F.array_join(F.sort_array(F.collect_list("tag")), TAG_SEPARATOR)
    tags = distinct_tags(item_tags, include_tags)
    return tags.groupBy("tld", "asin").agg(
        label.alias("tags"), F.count("*").alias("tag_count")
    )


def tag_vocabulary(item_tags: DataFrame) -> DataFrame:
    """Return every tag with the number of distinct items and marketplaces that use it."""
    return (
        item_tags.where(F.col("tag").isNotNull())
        .groupBy("tag")
        .agg(
            F.count_distinct("asin").alias("item_count"),
            F.count_distinct("tld").alias("marketplace_count"),
        )
    )


def facts_between(
    facts: DataFrame, marketplace: str, start_date: date, end_date: date
) -> DataFrame:
    """Filter facts to one marketplace and an inclusive date range. Both predicates are pushed down to the scan."""
    # Pass the dates as strings because PySpark cannot convert dates before the year 1000.
    start, end = (F.lit(day.isoformat()).cast("date") for day in (start_date, end_date))
    return facts.where(
        (F.col("tld") == marketplace) & F.col("week_beginning").between(start, end)
    )


def fact_totals() -> list[Column]:
    """Return aggregate expressions for 1P sales, 3P sales and the row count."""
    return [
        total("sales_1p").alias("sales_1p"),
        total("sales_3p").alias("sales_3p"),
        F.count("*").alias("fact_count"),
    ]


def merged_fact_totals() -> list[Column]:
    """Return aggregate expressions that roll up the results of `fact_totals`."""
    return [*fact_totals()[:2], F.sum("fact_count").alias("fact_count")]


def aggregate_item_weeks(facts: DataFrame) -> DataFrame:
    """Pre-aggregate facts to one row per item and week, before a join fans them out to tags or clients."""
    dated_facts = facts.where(F.col("week_beginning").isNotNull())
    return dated_facts.groupBy(*ITEM_KEY, "week_beginning").agg(*fact_totals())


def sales_by_label(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Aggregate facts by marketplace, week and each item's `tags` label from `labels`."""
    labelled = lookup_join(
        facts.where(F.col("week_beginning").isNotNull()),
        labels.select(*ITEM_KEY, "tags"),
        ITEM_KEY,
    )
    return labelled.groupBy("tld", "tags", "week_beginning").agg(*fact_totals())


def sales_by_tag(facts: DataFrame, item_tags: DataFrame) -> DataFrame:
    """Aggregate facts by marketplace, tag and week. A fact counts towards each of its item's tags."""
    tagged = lookup_join(
        aggregate_item_weeks(facts), distinct_tags(item_tags), ITEM_KEY
    )
    return tagged.groupBy("tld", "tag", "week_beginning").agg(
        *merged_fact_totals(), F.count("*").alias("item_count")
    )
