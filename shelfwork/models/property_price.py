"""Estimate asking prices from comparable properties."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.urls import host
from shelfwork.models.held_out import add_out_of_fold_means
from shelfwork.plans.listings import typed_properties

# Agent and town are both proxies for location, so each gets half the weight.
_FEATURE_WEIGHTS = {"home_type": 1.0, "decade": 1.0, "agent": 0.5, "town": 0.5}
_PRIOR_WEIGHT = 2.0


def property_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the asking price of every successfully parsed property with a known floor area."""
    return estimate_prices(typed_properties(spark, data_dir))


def estimate_prices(properties: DataFrame) -> DataFrame:
    """Return (url, price, estimate), where the estimate is floor area times a predicted price per square foot.

    That rate is the geometric mean of other properties' rates, multiplied by a premium learned for each feature.
    """
    features = properties.where(
        F.col("error").isNull() & (F.col("square_feet") > 0)
    ).select(
        "url",
        "price",
        "square_feet",
        "home_type",
        F.floor(F.col("year_built") / 10).alias("decade"),
        host(F.col("url")).alias("agent"),
        F.trim(F.substring_index("address", ",", -1)).alias("town"),
        F.when(F.col("price") > 0, F.log("price") - F.log("square_feet")).alias(
            "log_rate"
        ),
    )
    means = add_out_of_fold_means(
        features, ["url"], "log_rate", list(_FEATURE_WEIGHTS), _PRIOR_WEIGHT
    )
    overall_mean = F.col("overall_mean")
    log_premium = sum(
        weight * (F.col(f"{feature}_mean") - overall_mean)
        for feature, weight in _FEATURE_WEIGHTS.items()
    )
    return means.select(
        "url",
        "price",
        (F.col("square_feet") * F.exp(overall_mean + log_premium)).alias("estimate"),
    )
