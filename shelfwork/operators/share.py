"""Cumulative share cutoff: select the top rows in each group that make up a given share of its total."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.money import TOTAL_TYPE, share_of
from shelfwork.operators.running import descending_sort_key, nulls_last, running_totals

DEFAULT_SHARE = Decimal("0.95")


def add_cumulative_totals(
    df: DataFrame, group_by: Sequence[str], amount: str, tie_breakers: Sequence[str]
) -> DataFrame:
    """Rank each group's rows by descending amount and add `position`, `running_total` and `group_total`.

    Null amounts sort last, even after negative amounts, and are replaced with zero only after ranking.
    """
    order_by = [descending_sort_key(amount), *map(nulls_last, tie_breakers)]
    return running_totals(df, group_by, order_by, F.col(amount)).withColumns(
        {
            name: F.coalesce(name, F.lit(0)).cast(TOTAL_TYPE)
            for name in (amount, "running_total", "group_total")
        }
    )


def within_share(share: Column | Decimal) -> Column:
    """Return a predicate matching rows whose `running_total` is at or below the share threshold.

    The row that crosses the threshold is excluded, and each row is evaluated independently.
    """
    return F.col("running_total") <= share_threshold(share)


def share_threshold(share: Column | Decimal) -> Column:
    """Return the given share of `group_total`, in whole cents."""
    return share_of(F.col("group_total"), share)


def top_share(
    df: DataFrame,
    group_by: Sequence[str],
    amount: str,
    tie_breakers: Sequence[str],
    share: Decimal = DEFAULT_SHARE,
    always_keep: Column | None = None,
) -> DataFrame:
    """Add cumulative totals and filter to the rows within the share.

    Rows matching `always_keep` are kept regardless of rank, but still count toward the running total.
    """
    condition = (
        within_share(share)
        if always_keep is None
        else within_share(share) | always_keep
    )
    return add_cumulative_totals(df, group_by, amount, tie_breakers).where(condition)
