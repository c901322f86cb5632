"""Forecast weekly sales for items that are still being sold."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.money import combined_sales, total
from shelfwork.operators.tags import ITEM_KEY
from shelfwork.sources.tables import read_table

WEEKLY_DECAY = 0.65


def weekly_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    first_week: date = date(2024, 12, 8),
    weeks: int = 4,
) -> DataFrame:
    """Forecast sales starting at `first_week` using earlier weeks, and include actual sales where available."""
    return forecast_sales(
        read_table(spark, data_dir, "weekly_facts"), first_week, weeks
    )


def forecast_sales(
    facts: DataFrame, first_week: date, weeks: int, decay: float = WEEKLY_DECAY
) -> DataFrame:
    """Forecast sales for each item and marketplace with a fact row in the week before `first_week`.

    Sales drift without a persistent trend, so the forecast is the exponentially smoothed level for every week.
    It is computed as a weighted mean, which avoids sorting; decimal sums make it independent of partitioning.
    """
    week = F.col("week_beginning")
    sales = F.col("sales")
    horizon = [first_week + timedelta(weeks=offset) for offset in range(weeks)]
    valid_facts = facts.dropna(subset=ITEM_KEY).where(
        week < first_week + timedelta(weeks=weeks)
    )
    history = valid_facts.groupBy(*ITEM_KEY, week).agg(
        total(combined_sales()).alias("sales")
    )

    age_weeks = F.datediff(F.lit(first_week), week) / 7
    weight = F.when(
        week < first_week, F.pow(F.lit(decay), age_weeks).cast("decimal(7,6)")
    )
    forecasts = history.groupBy(*ITEM_KEY).agg(
        F.bool_or(week == first_week - timedelta(weeks=1)).alias("on_sale"),
        F.try_divide(
            F.sum(weight * sales).cast("double"), F.sum(weight).cast("double")
        ).alias("forecast"),
        F.array(
            *(F.max(F.when(week == week_start, sales)) for week_start in horizon)
        ).alias("actuals"),
    )
    weekly_actuals = F.explode(F.map_from_arrays(F.lit(horizon), "actuals")).alias(
        "week_beginning", "actual"
    )
    return forecasts.where("on_sale").select(*ITEM_KEY, weekly_actuals, "forecast")
