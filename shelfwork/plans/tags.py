"""Weekly sales queries by item list and by tag."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.operators import requests
from shelfwork.operators import tags as tagging
from shelfwork.operators.joins import semi_join
from shelfwork.operators.requests import TagRequest
from shelfwork.sources.stored import StoredTable
from shelfwork.sources.tables import read_table
from shelfwork.sources.workspace import new_scratch_path

# Default requests, used when the caller does not supply one.
QUARTER_REQUEST = TagRequest(
    ("organic", "bundle", "bundle"), "com", "2024-12-29", weeks=13
)
YEAR_COMPARISON = TagRequest(
    ("organic", "bundle", "premium"), "com", "2024-12-29", weeks=52
)


def facts_with_all_tags(
    spark: SparkSession, data_dir: str, *, request: TagRequest = QUARTER_REQUEST
) -> DataFrame:
    """Return facts in the requested marketplace and weeks for items that have all of the requested tags."""
    facts, item_tags = _load_request_inputs(spark, data_dir, request)
    return semi_join(
        facts, tagging.items_with_all_tags(item_tags, request.tags), tagging.ITEM_KEY
    )


def facts_with_any_tag(
    spark: SparkSession, data_dir: str, *, request: TagRequest = QUARTER_REQUEST
) -> DataFrame:
    """Return facts in the requested marketplace and weeks for items that have any of the requested tags."""
    facts, item_tags = _load_request_inputs(spark, data_dir, request)
    return semi_join(
        facts, tagging.items_with_any_tag(item_tags, request.tags), tagging.ITEM_KEY
    )


def tag_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    request: TagRequest = YEAR_COMPARISON,
    per_tag: bool = False,
) -> DataFrame:
    """Aggregate weekly sales by combination of the requested tags, counting each fact once.

    With `per_tag`, group by individual tag instead, counting each fact once per matching tag.
    """
    facts, item_tags = _load_request_inputs(spark, data_dir, request)
    if per_tag:
        labels = tagging.distinct_tags(item_tags, request.tags).withColumnRenamed(
            "tag", "tags"
        )
    else:
        labels = tagging.item_tag_sets(item_tags, request.tags)
    return tagging.sales_by_label(facts, labels).drop("tld")


def tag_comparison_per_tag(
    spark: SparkSession, data_dir: str, *, request: TagRequest = YEAR_COMPARISON
) -> DataFrame:
    """Aggregate weekly sales for each requested tag, counting each fact once per matching tag."""
    return tag_comparison(
        spark, data_dir, request=request, per_tag=True
    ).withColumnRenamed("tags", "tag")


def weekly_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    asins: Sequence[str] | None = None,
    marketplace: str = "com",
    first_date: date = date(2024, 7, 7),
    last_date: date = date(2024, 9, 29),
) -> DataFrame:
    """Filter facts by marketplace, date range and `asins`, which defaults to all items in the pick history."""
    facts = tagging.facts_between(
        read_table(spark, data_dir, "weekly_facts"), marketplace, first_date, last_date
    )
    if asins is not None:
        return facts.where(F.col("asin").isin(*asins))
    return semi_join(facts, read_table(spark, data_dir, "pick_history"), ["asin"])


def items_with_all_tags(
    spark: SparkSession, data_dir: str, *, tags: Sequence[str] = QUARTER_REQUEST.tags
) -> DataFrame:
    """Return the (item, marketplace) pairs that have all of the given tags."""
    return tagging.items_with_all_tags(read_table(spark, data_dir, "item_tags"), tags)


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct tag with its item and marketplace counts."""
    return tagging.tag_vocabulary(read_table(spark, data_dir, "item_tags"))


def item_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tags into one row per item and marketplace."""
    return tagging.item_tag_sets(read_table(spark, data_dir, "item_tags"))


def tag_sales_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly sales by marketplace and tag."""
    return tagging.sales_by_tag(
        read_table(spark, data_dir, "weekly_facts"),
        read_table(spark, data_dir, "item_tags"),
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown tags, unknown marketplaces and malformed dates in the `tag_requests` table."""
    return requests.find_violations(
        read_table(spark, data_dir, "tag_requests"),
        read_table(spark, data_dir, "item_tags"),
    )


def answer_tag_requests(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compute totals for each valid request and write the violations of invalid requests to `output`."""
    violations_table = StoredTable(
        spark, output or new_scratch_path(spark, "invalid-requests")
    )
    violations = violations_table.replace(validate_requests(spark, data_dir))
    valid_requests = read_table(spark, data_dir, "tag_requests").join(
        violations, "request_id", "left_anti"
    )
    return requests.aggregate_requested_facts(
        valid_requests,
        read_table(spark, data_dir, "item_tags"),
        read_table(spark, data_dir, "weekly_facts"),
    )


def _load_request_inputs(
    spark: SparkSession, data_dir: str, request: TagRequest
) -> tuple[DataFrame, DataFrame]:
    """Validate a request and return the facts in its date window and the item tags, both for its marketplace."""
    item_tags = read_table(spark, data_dir, "item_tags")
    request.validate(item_tags)
    facts = request.window(read_table(spark, data_dir, "weekly_facts"))
    return facts, item_tags.where(F.col("tld") == request.marketplace)
