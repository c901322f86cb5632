"""Select the highest-priority catalog items for manual review.

A *candidate* is one client's item under one unreviewed status (`track_item`), with its lifetime sales.
A *pick* is a candidate selected for review. An *own item* is one that the client sells itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shelfwork.functions.logic import any_of, before
from shelfwork.functions.money import total, sum_or_zero
from shelfwork.functions.text import ascii_ilike
from shelfwork.operators.joins import anti_join, semi_join, lookup_join
from shelfwork.operators.share import DEFAULT_SHARE, add_cumulative_totals, within_share
from shelfwork.sources.workspace import materialize

OWN_ITEM = "OWN ITEM"
PICK_KEY = ("client_id", "asin")
CANDIDATE_COLUMNS = ("client_id", "track_item", "asin", "total_sales")
TIE_BREAKERS = ("asin", "track_item")
PICK_COLUMNS = ("client_id", "asin", "total_sales", "vc_status")


@dataclass(frozen=True)
class ReviewRules:
    """Status rules for review selection. Roster labels match exactly; catalog patterns ignore ASCII case."""

    active_labels: tuple[str, ...] = ("Active", "Active - Review First")
    unreviewed: str = "%need%review%"
    kept_without_sales: tuple[str, ...] = (
        "Needs Review - Sales Report",
        "%vendor%central%",
    )
    own_items: tuple[str, ...] = ("%sales report%", "%vendor central%")


DEFAULT_RULES = ReviewRules()


class EmptyScopeError(ValueError):
    """Raised when no clients are in scope, usually because the include and exclude lists cancel each other out."""


def active_clients(roster: DataFrame, rules: ReviewRules = DEFAULT_RULES) -> DataFrame:
    """Return the distinct IDs of clients that are active in at least one roster row."""
    is_active = (
        F.col("status").isin(*rules.active_labels) & F.col("client_id").isNotNull()
    )
    return roster.where(is_active).select("client_id").distinct()


def scope_clients(
    df: DataFrame, include: DataFrame | None = None, exclude: DataFrame | None = None
) -> DataFrame:
    """Filter to rows whose client is in `include` (default: all) and not in `exclude`."""
    df = df.where(F.col("client_id").isNotNull())
    if include is not None:
        df = semi_join(df, include, ["client_id"])
    if exclude is not None:
        df = anti_join(df, exclude, ["client_id"])
    return df


def require_clients(scope: DataFrame) -> DataFrame:
    """Return the scope, or raise if it is empty: an empty batch would look like a finished review."""
    if scope.isEmpty():
        raise EmptyScopeError(
            "no client is in scope; check the roster, the only-list and the exclude-list"
        )
    return scope


def filter_unreviewed(
    catalog: DataFrame, scope: DataFrame, rules: ReviewRules = DEFAULT_RULES
) -> DataFrame:
    """Filter the catalog to unreviewed rows for the clients in scope."""
    return scope_clients(
        catalog.where(ascii_ilike(F.col("status"), rules.unreviewed)), scope
    )


def catalog_sales(catalog: DataFrame, sales: DataFrame) -> DataFrame:
    """Add `sales`, `sale_count` and `last_sale` to each catalog row. All three are null for keys with no sales.

    Sales are pre-aggregated by the join key to avoid a full shuffle of the largest table.
    """
    key_totals = sales.groupBy("catalog_key").agg(
        total("sales").alias("sales"),
        F.count("*").alias("sale_count"),
        F.max("sale_date").alias("last_sale"),
    )
    return lookup_join(catalog, key_totals, ["catalog_key"], "left")


def review_candidates(
    catalog: DataFrame,
    sales: DataFrame,
    scope: DataFrame,
    rules: ReviewRules = DEFAULT_RULES,
) -> DataFrame:
    """Sum sales per unreviewed item, keeping items with positive sales or a `kept_without_sales` status."""
    items = _group_by_candidate(
        catalog_sales(filter_unreviewed(catalog, scope, rules), sales)
    )
    return _filter_reviewable(
        items.agg(sum_or_zero("sales").alias("total_sales")), rules
    )


def candidates_as_of(
    catalog: DataFrame,
    sales: DataFrame,
    scope: DataFrame,
    cutoffs: Sequence[date],
    rules: ReviewRules = DEFAULT_RULES,
) -> dict[date, DataFrame]:
    """Return the candidates for each cutoff date, based on sales loaded before it. Sales are scanned only once."""
    columns = {day: f"before_{day:%Y%m%d}" for day in cutoffs}
    sums = (
        total(F.when(before("loaded_at", day), F.col("sales"))).alias(name)
        for day, name in columns.items()
    )
    key_totals = (
        sales.where(before("loaded_at", max(cutoffs))).groupBy("catalog_key").agg(*sums)
    )
    items = _group_by_candidate(
        lookup_join(
            filter_unreviewed(catalog, scope, rules),
            key_totals,
            ["catalog_key"],
            "left",
        )
    )
    totals = materialize(
        items.agg(*(sum_or_zero(name).alias(name) for name in columns.values()))
    )
    return {
        day: _filter_reviewable(
            totals.withColumnRenamed(columns[day], "total_sales"), rules
        )
        for day in cutoffs
    }


def union_history(batches: Iterable[DataFrame]) -> DataFrame:
    """Union previous batches by column name. Raise if a batch lacks a key column, since it would exclude nothing."""
    batches = list(batches)
    for batch in batches:
        if missing := [name for name in PICK_KEY if name not in batch.columns]:
            raise ValueError(
                f"a history batch with columns {batch.columns} lacks {missing}"
            )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def exclude_history(candidates: DataFrame, history: DataFrame | None) -> DataFrame:
    """Drop items that were previously picked for the same client, regardless of status."""
    return candidates if history is None else anti_join(candidates, history, PICK_KEY)


def flag_own_items(
    candidates: DataFrame, rules: ReviewRules = DEFAULT_RULES
) -> DataFrame:
    """Add `vc_status`, set to `OWN ITEM` for own items and an empty string otherwise."""
    return candidates.withColumn(
        "vc_status", F.when(_status_matches(rules.own_items), OWN_ITEM).otherwise("")
    )


def sort_candidates(
    candidates: DataFrame, rules: ReviewRules = DEFAULT_RULES
) -> DataFrame:
    """Flag own items and compute cumulative sales per client. Any extra columns serve as final tie-breakers."""
    extra_cols = [name for name in candidates.columns if name not in CANDIDATE_COLUMNS]
    ranked = add_cumulative_totals(
        candidates, ["client_id"], "total_sales", [*TIE_BREAKERS, *extra_cols]
    )
    return flag_own_items(ranked, rules)


def is_picked(share: Column | Decimal) -> Column:
    """Return a predicate matching `sort_candidates` rows within the share, plus own items regardless of rank."""
    return within_share(share) | (F.col("vc_status") == OWN_ITEM)


def pick_items(
    candidates: DataFrame,
    history: DataFrame | None = None,
    share: Decimal = DEFAULT_SHARE,
    rules: ReviewRules = DEFAULT_RULES,
) -> DataFrame:
    """Exclude previous picks, then select each client's own items and its top `share` of the remaining sales."""
    condition = is_picked(share)
    return (
        sort_candidates(exclude_history(candidates, history), rules)
        .where(condition)
        .select(*PICK_COLUMNS)
    )


def _group_by_candidate(catalog: DataFrame) -> GroupedData:
    return catalog.groupBy("client_id", F.col("status").alias("track_item"), "asin")


def _filter_reviewable(totals: DataFrame, rules: ReviewRules) -> DataFrame:
    is_reviewable = (F.col("total_sales") > 0) | _status_matches(
        rules.kept_without_sales
    )
    return totals.where(is_reviewable).select(*CANDIDATE_COLUMNS)


def _status_matches(patterns: Iterable[str]) -> Column:
    return any_of(ascii_ilike(F.col("track_item"), pattern) for pattern in patterns)
