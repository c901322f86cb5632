"""Predict the probability that an item is tracked after review."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.text import ascii_ilike
from shelfwork.models.held_out import add_out_of_fold_means
from shelfwork.operators.review import DEFAULT_RULES, PICK_KEY
from shelfwork.sources.tables import read_table

TRACKED, NOT_TRACKED = "Tracked", "Not Tracked"

_PRIOR_WEIGHT = 5.0
_MIN_RATE = 0.001


def review_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each client's reviewed and unreviewed items by the probability that the client tracks them."""
    return score_reviews(read_table(spark, data_dir, "catalog_entries"))


def score_reviews(catalog: DataFrame) -> DataFrame:
    """Return (client_id, asin, label, p_tracked); the label is null while an item is unreviewed.

    Naive Bayes over two signs: how readily the client tracks items, and how often others track this item.
    """
    status = F.col("status")
    outcome = F.when(status == TRACKED, 1).when(status == NOT_TRACKED, 0)
    items = (
        catalog.dropna(subset=PICK_KEY)
        .where(outcome.isNotNull() | ascii_ilike(status, DEFAULT_RULES.unreviewed))
        .groupBy(*PICK_KEY)
        .agg(F.max(outcome).alias("label"))
    )
    rates = add_out_of_fold_means(items, PICK_KEY, "label", PICK_KEY, _PRIOR_WEIGHT)
    log_odds = (
        _log_odds("client_id_mean") + _log_odds("asin_mean") - _log_odds("overall_mean")
    )
    return rates.select(
        *PICK_KEY, "label", (1 / (1 + F.exp(-log_odds))).alias("p_tracked")
    )


def _log_odds(column: str) -> Column:
    rate = F.greatest(
        F.lit(_MIN_RATE), F.least(F.lit(1 - _MIN_RATE), F.coalesce(column, F.lit(0.5)))
    )
    return F.log(rate / (1 - rate))
