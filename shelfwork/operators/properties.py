"""Parse property pages into records with an address and labelled details."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.functions import page_parts
from shelfwork.functions.text import parse_amount, parse_integer
from shelfwork.operators.pages import COPY_ORDER, PagePart
from shelfwork.operators.running import number_rows

# URLs containing this marker are valuation offers, not property listings.
VALUATION_MARKER = "marketeval"

RECORD_SCHEMA = "url string, address string, details map<string,string>, error string"

PROPERTY = PagePart(
    "property",
    page_parts.property_texts,
    "struct<has_address boolean, address array<string>, labels array<string>, values array<string>>",
    (page_parts.PROPERTY_ADDRESS, page_parts.PROPERTY_DETAIL),
)


def drop_valuation_pages(df: DataFrame) -> DataFrame:
    """Drop the rows whose `url` is a valuation page."""
    return df.where(~F.col("url").contains(VALUATION_MARKER))


def property_records(pages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return url, `extra_cols`, address, details and error for each page. Requires the `PROPERTY` part.

    Labels and values are paired by position, so an empty cell shifts the subsequent values; `error` is then
    `count_mismatch`. For duplicate labels, the last value is kept.
    """
    raw = F.col(PROPERTY.name)
    cleaned = pages.select(
        "url",
        *extra_cols,
        F.translate(F.get(raw["address"], 0), "\n\t", "").alias("address"),
        F.transform(
            F.coalesce(raw["labels"], F.array()),
            lambda label: F.translate(label, ":", ""),
        ).alias("labels"),
        F.coalesce(raw["values"], F.array()).alias("values"),
    )
    num_labels = F.array_size("labels")
    num_values = F.array_size("values")
    error = F.when(F.col("address").isNull(), "no_address").when(
        num_labels != num_values, "count_mismatch"
    )
    reversed_cols = {
        name: F.reverse(F.slice(name, 1, F.least(num_labels, num_values)))
        for name in ("labels", "values")
    }
    paired = cleaned.withColumns({**reversed_cols, "error": error})

    labels = F.array_distinct("labels")
    values = F.transform(
        labels,
        lambda label: F.element_at(
            "values", F.array_position("labels", label).cast("int")
        ),
    )
    return paired.select(
        "url",
        *extra_cols,
        "address",
        F.map_from_arrays(labels, values).alias("details"),
        "error",
    )


def explode_details(records: DataFrame) -> DataFrame:
    """Return one row per property and label. A property without details gets one row with a null label."""
    return records.select(
        "url", "address", F.explode_outer("details").alias("label", "value"), "error"
    )


def detail_changes(pages: DataFrame) -> DataFrame:
    """Return per-label changes between consecutive valid visits to a property page. Requires the `PROPERTY` part.

    Each visit is grouped only with the previous and next visit, so this scales to any number of fetches per URL.
    """
    records = property_records(pages.where(f"{PROPERTY.name}.has_address"), *COPY_ORDER)
    visits = records.where(F.col("error").isNull() & (F.size("details") > 0)).select(
        "url", *COPY_ORDER, "details"
    )
    exploded = number_rows(visits, ["url"], COPY_ORDER, "visit_no").withColumn(
        "is_old", F.explode(F.lit([True, False]))
    )
    pairs = exploded.groupBy(
        "url", F.col("visit_no") + F.col("is_old").cast("int")
    ).agg(
        *(
            F.max(F.when(~F.col("is_old"), F.col(name))).alias(name)
            for name in COPY_ORDER
        ),
        F.first(F.when(F.col("is_old"), F.col("details")), ignorenulls=True).alias(
            "old"
        ),
        F.first(F.when(~F.col("is_old"), F.col("details")), ignorenulls=True).alias(
            "new"
        ),
    )
    labels = pairs.withColumn(
        "label", F.explode(F.array_union(F.map_keys("old"), F.map_keys("new")))
    )
    old, new = (F.col(version)[F.col("label")] for version in ("old", "new"))
    change = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("changed")
        .alias("change")
    )
    values = old.alias("old_value"), new.alias("new_value")
    return labels.where(~old.eqNullSafe(new)).select(
        "fetch_id", "url", "fetched_at", "label", change, *values
    )


def typed_details(records: DataFrame) -> DataFrame:
    """Extract the standard details into typed columns. Values that cannot be parsed become null."""

    def clean_numeric_detail(label: str) -> Column:
        return F.translate(F.col("details")[label], "$, ", "")

    return records.select(
        "url",
        "address",
        parse_integer(clean_numeric_detail("Price")).alias("price"),
        parse_integer(clean_numeric_detail("Bedrooms")).alias("bedrooms"),
        parse_amount(clean_numeric_detail("Bathrooms")).alias("bathrooms"),
        parse_integer(clean_numeric_detail("Square Feet")).alias("square_feet"),
        parse_integer(clean_numeric_detail("Year Built")).alias("year_built"),
        F.col("details")["Type"].alias("home_type"),
        "error",
    )
