"""The review team's worklist: a manually maintained spreadsheet with one row per client and batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.money import total
from shelfwork.functions.text import (
    blank_to_null,
    parse_amount,
    parse_integer,
    parse_month_first_date,
)
from shelfwork.operators.running import descending_sort_key, number_rows

_CELL_PARSERS = {
    "date_assigned": parse_month_first_date,
    "potential_sales": parse_amount,
    "priority_rank": parse_integer,
    "item_count": parse_integer,
}


def client_summary(selected_items: DataFrame) -> DataFrame:
    """Return the total sales and number of selected items for each client."""
    return selected_items.groupBy("client_id").agg(
        total("total_sales").alias("potential_sales"), F.count("*").alias("item_count")
    )


def rank_clients(summary: DataFrame) -> DataFrame:
    """Add `priority_rank`, ordering clients by descending sales per item to review and breaking ties by client ID."""
    sales_per_item = F.col("potential_sales").cast("decimal(38,18)") / F.col(
        "item_count"
    )
    ranked = number_rows(
        summary, [], [descending_sort_key(sales_per_item), "client_id"], "priority_rank"
    )
    return ranked.withColumn("priority_rank", F.col("priority_rank").cast("int"))


def parse_sheet_records(sheet: DataFrame) -> DataFrame:
    """Parse the sheet's cells and drop blank rows. Invalid non-blank cells become null and count in `bad_cells`."""
    trimmed = sheet.withColumns(
        {name: blank_to_null(F.trim(name)) for name in _CELL_PARSERS}
    )
    parsed = {name: parse(F.col(name)) for name, parse in _CELL_PARSERS.items()}
    bad_cells = sum(
        (F.col(name).isNotNull() & value.isNull()).cast("int")
        for name, value in parsed.items()
    )
    return trimmed.dropna("all", subset=["client_id", *_CELL_PARSERS]).withColumns(
        {**parsed, "bad_cells": bad_cells}
    )
