"""Validate analysts' requests for tagged facts and aggregate the matching facts.

A request has tags, a marketplace (`tld`), an end date as a string (`wb`) and a number of weeks. Its date range
covers the end date and the preceding 7 x (weeks - 1) days.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.text import parse_date
from shelfwork.operators.clients import MARKETPLACES
from shelfwork.operators.joins import broadcast_if_small, anti_join, lookup_join
from shelfwork.operators.tags import (
    ITEM_KEY,
    distinct_tags,
    facts_between,
    aggregate_item_weeks,
    merged_fact_totals,
)
from shelfwork.sources.workspace import materialize

_FIRST_UNIX_DAY = (date.min - date(1970, 1, 1)).days


class InvalidRequestError(ValueError):
    """Raised when a request has an invalid tag, marketplace or date and would otherwise silently match nothing."""


@dataclass(frozen=True)
class TagRequest:
    """A single caller-supplied request for tagged facts."""

    tags: Sequence[str]
    marketplace: str
    last_date: str | date
    weeks: int = 1

    def validate(self, item_tags: DataFrame) -> None:
        """Validate the tags, marketplace and date in order, raising `InvalidRequestError` with the invalid values."""
        if isinstance(self.tags, str):
            raise InvalidRequestError(
                f"tags must be a list, not the text {self.tags!r}"
            )
        known_tags = (
            item_tags.where(F.col("tag").isin(*self.tags))
            .agg(F.collect_set("tag"))
            .first()[0]
        )
        if unknown_tags := [
            tag for tag in dict.fromkeys(self.tags) if tag not in known_tags
        ]:
            raise InvalidRequestError(f"unknown tags: {unknown_tags}")
        if self.marketplace not in MARKETPLACES:
            raise InvalidRequestError(
                f"unknown marketplace {self.marketplace!r}; use one of {MARKETPLACES}"
            )
        self._last_day()

    def window(self, facts: DataFrame) -> DataFrame:
        """Filter facts to the request's marketplace and date range. The result is empty if `weeks` is less than 1."""
        end_date = self._last_day()
        if self.weeks < 1:
            return facts.where(F.lit(False))
        start_date = date.fromordinal(
            max(end_date.toordinal() - 7 * (self.weeks - 1), 1)
        )
        return facts_between(facts, self.marketplace, start_date, end_date)

    def _last_day(self) -> date:
        date_match = re.fullmatch(
            r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", str(self.last_date)
        )
        try:
            return date(*map(int, date_match.groups() if date_match else (0, 0, 0)))
        except ValueError:
            raise InvalidRequestError(
                f"{self.last_date!r} is not a date written year-month-day"
            ) from None


def find_unknown_tags(requests: DataFrame, item_tags: DataFrame) -> DataFrame:
    """Return (request_id, value) for requested tags that are not assigned to any item in any marketplace."""
    request_tags = requests.select(
        "request_id", F.explode(F.array_distinct("tags")).alias("tag")
    )
    return anti_join(request_tags, item_tags, ["tag"]).withColumnRenamed("tag", "value")


def find_invalid_marketplaces(requests: DataFrame) -> DataFrame:
    """Return (request_id, value) for null or unknown marketplaces."""
    is_invalid = F.col("tld").isNull() | ~F.col("tld").isin(*MARKETPLACES)
    return requests.where(is_invalid).select("request_id", F.col("tld").alias("value"))


def find_invalid_dates(requests: DataFrame) -> DataFrame:
    """Return (request_id, value) for end dates that are null or not valid year-month-day dates."""
    is_invalid = parse_date(F.col("wb"), padded=False).isNull()
    return requests.where(is_invalid).select("request_id", F.col("wb").alias("value"))


def find_violations(requests: DataFrame, item_tags: DataFrame) -> DataFrame:
    """Return (request_id, rule, value) for every validation failure."""
    return (
        find_unknown_tags(requests, item_tags)
        .withColumn("rule", F.lit("tag"))
        .unionByName(
            find_invalid_marketplaces(requests).withColumn("rule", F.lit("tld"))
        )
        .unionByName(find_invalid_dates(requests).withColumn("rule", F.lit("date")))
        .select("request_id", "rule", "value")
    )


def aggregate_requested_facts(
    requests: DataFrame, item_tags: DataFrame, facts: DataFrame
) -> DataFrame:
    """Aggregate the facts for every valid request of kind `all` or `any`, in a single pass over the facts."""
    requests = requests.where(F.col("kind").isin("all", "any")).select(
        "request_id",
        "tld",
        F.array_distinct("tags").alias("tags"),
        F.when(F.col("kind") == "all", F.array_size(F.array_distinct("tags")))
        .otherwise(1)
        .alias("tags_needed"),
        parse_date(F.col("wb"), padded=False).alias("last_date"),
        ((F.coalesce("weeks", F.lit(1)).cast("long") - 1) * 7).alias("days_back"),
    )
    # A hot tag's items fan out once per request, so prefer a broadcast join to avoid the skew of shuffling by tag.
    request_tags = broadcast_if_small(
        materialize(requests.withColumn("tag", F.explode("tags")).drop("tags"))
    )
    matched_items = (
        lookup_join(distinct_tags(item_tags), request_tags, ["tld", "tag"])
        .groupBy("request_id", "tags_needed", "last_date", "days_back", *ITEM_KEY)
        .count()
        .where(F.col("count") >= F.col("tags_needed"))
    )
    totals = (
        lookup_join(
            aggregate_item_weeks(_prune_to_date_range(facts, requests)),
            matched_items,
            ITEM_KEY,
        )
        .where(F.datediff("last_date", "week_beginning").between(0, F.col("days_back")))
        .groupBy("request_id")
        .agg(F.count_distinct("asin").alias("item_count"), *merged_fact_totals())
    )
    results = requests.join(totals, "request_id", "left").fillna(
        0, ["item_count", "fact_count"]
    )
    return results.select(
        "request_id", "item_count", "fact_count", "sales_1p", "sales_3p"
    )


def _prune_to_date_range(facts: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter facts by literal date bounds that cover all requests, so that the scan can prune other weeks."""
    last_day = F.unix_date("last_date")
    first_day = F.greatest(
        F.least(last_day - F.col("days_back"), last_day), F.lit(_FIRST_UNIX_DAY)
    )
    day_bounds = requests.agg(F.min(first_day), F.max(last_day)).first()
    start_date, end_date = (
        F.date_from_unix_date(F.lit(day).cast("int")) for day in day_bounds
    )
    return facts.where(F.col("week_beginning").between(start_date, end_date))
