"""Parse vehicle pages into typed records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.functions import page_parts
from shelfwork.functions.markup import WHITE_SPACE
from shelfwork.functions.text import parse_integer
from shelfwork.functions.urls import host
from shelfwork.operators.pages import PagePart

# Pages list these specs after the odometer, in this order and without usable labels. New vehicles have no odometer.
SPECS = (
    "fuel_economy",
    "exterior_color",
    "interior_color",
    "body",
    "transmission",
    "drivetrain",
    "engine",
)

_TITLE_FIELDS = ("model", "year", "new_or_used", "vin", "stock_num")
_OBSERVATION_FIELDS = ("url", "model", "year", "new_or_used", "odometer")
RECORD_COLUMNS = ("url", *_TITLE_FIELDS, "odometer", *SPECS, "dealer_notes", "error")
RECORD_SCHEMA = ", ".join(
    f"{name} {'bigint' if name == 'odometer' else 'string'}" for name in RECORD_COLUMNS
)

VEHICLE = PagePart(
    "vehicle",
    page_parts.vehicle_texts,
    "struct<has_title boolean, badges array<array<string>>, model array<string>, numbers array<array<string>>, "
    "slots array<array<string>>, notes array<string>>",
    (page_parts.VEHICLE_TITLE, page_parts.VEHICLE_SPECS, page_parts.VEHICLE_NOTES),
)


def with_vehicle_fields(pages: DataFrame) -> DataFrame:
    """Replace the `VEHICLE` struct with the record columns and an `is_vehicle` flag, false for non-vehicle pages."""
    texts = F.col(VEHICLE.name)

    def get_text(
        field: str, element_index: Column | int, node_index: int = 0
    ) -> Column:
        return F.get(F.get(texts[field], element_index), node_index)

    is_used = ~get_text("badges", 0).eqNullSafe("New")
    mileage = F.replace(F.replace(get_text("slots", 0), F.lit(" miles")), F.lit(","))
    odometer = F.when(is_used, parse_integer(F.btrim(mileage, F.lit(WHITE_SPACE))))
    fields = {
        "model": F.concat_ws("", texts["model"]),
        "year": get_text("badges", 1),
        "new_or_used": get_text("badges", 0),
        "vin": get_text("numbers", 0, node_index=1),
        "stock_num": get_text("numbers", 1, node_index=1),
        "odometer": odometer,
        **{
            name: get_text("slots", is_used.cast("int") + index)
            for index, name in enumerate(SPECS)
        },
        "dealer_notes": F.concat_ws("", texts["notes"]),
        "error": F.when(is_used & odometer.isNull(), "bad_odometer"),
        "is_vehicle": texts["has_title"].eqNullSafe(True),
    }
    return pages.withColumns(fields).drop(VEHICLE.name)


def vehicle_records(pages: DataFrame) -> DataFrame:
    """Filter the output of `with_vehicle_fields` to vehicle pages and select the record columns."""
    return pages.where("is_vehicle").select(*RECORD_COLUMNS)


def extract_observations(pages: DataFrame) -> DataFrame:
    """Return a vehicle table row for each fetched vehicle page that has a VIN. Requires `VEHICLE`."""
    vehicles = with_vehicle_fields(pages).where(
        F.col("is_vehicle") & F.col("vin").isNotNull()
    )
    ts = F.col("fetched_at")
    return vehicles.select(
        "vin",
        *_OBSERVATION_FIELDS,
        ts.alias("first_seen"),
        ts.alias("last_seen"),
        "fetch_id",
    )


def merge_sightings(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge new observations with stored rows into one row per VIN. The merge is idempotent and order-independent."""
    latest = F.max_by(
        F.struct(*_OBSERVATION_FIELDS, "fetch_id"), F.struct("last_seen", "fetch_id")
    )
    merged = (
        rows.unionByName(stored)
        .groupBy("vin")
        .agg(
            latest.alias("latest"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    return merged.select("*", "latest.*").select(*rows.columns)


def stock_summary(records: DataFrame) -> DataFrame:
    """Summarise records by model, year and condition."""
    return records.groupBy("model", "year", "new_or_used").agg(
        F.count("*").alias("listings"),
        F.count_distinct("vin").alias("vehicles"),
        F.count_distinct(host(F.col("url"))).alias("hosts"),
        F.min("odometer").alias("min_odometer"),
        F.max("odometer").alias("max_odometer"),
        F.avg("odometer").alias("mean_odometer"),
    )
