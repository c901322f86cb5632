"""Jobs that merge incoming data and report the resulting changes in the same run.

The merged table and its supporting outputs are committed as a single change to the stored table at `output`. They
depend only on the inputs, so the jobs are idempotent: rerunning after an interruption gives the same table and report.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwork.functions.money import combined_sales, total, sum_or_zero
from shelfwork.functions.text import ascii_ilike
from shelfwork.operators import merge, records, review, uploads
from shelfwork.operators.joins import lookup_join
from shelfwork.operators.review import DEFAULT_RULES, PICK_KEY
from shelfwork.operators.tags import ITEM_KEY, distinct_tags
from shelfwork.plans.loading import (
    ARRIVAL_ORDER,
    FACT_SCHEMA,
    FACT_KEY,
    FACT_PARTITIONS,
    PARTNER_LOAD_OPTIONS,
)
from shelfwork.sources.loads import DEFAULT_OPTIONS, LoadOptions
from shelfwork.sources.stored import REPLACE, StoredTable
from shelfwork.sources.tables import read_feed, read_table
from shelfwork.sources.workspace import materialize_as_table, new_scratch_path

FACT_FEEDS = {"facts": DEFAULT_OPTIONS, "facts_piped": PARTNER_LOAD_OPTIONS}

_AMOUNT_COLUMNS = ("sales_1p", "sales_3p")


def review_follow_up(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert uploaded review results into the catalog and summarize item states by batch and client."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("catalog_entries", "pick_history", "entry_sales")
    )
    return follow_up(
        *tables,
        read_feed(spark, data_dir, "uploads"),
        output or new_scratch_path(spark, "follow-up"),
    )


def weekly_fact_refresh(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert new and restated weekly facts from both feeds and report the change in weekly sales per tag."""
    tables = (
        read_table(spark, data_dir, name) for name in ("weekly_facts", "item_tags")
    )
    feeds = [
        (read_feed(spark, data_dir, feed), options)
        for feed, options in FACT_FEEDS.items()
    ]
    return refresh_facts(
        *tables, feeds, output or new_scratch_path(spark, "refreshed-facts")
    )


def follow_up(
    catalog: DataFrame,
    history: DataFrame,
    sales: DataFrame,
    uploaded_lines: DataFrame,
    output: str,
) -> DataFrame:
    """Upsert `uploaded_lines` into the catalog, write it with `verdicts` and `open_items`, and return the report.

    Each assigned item is attributed to its earliest batch. Its state is `gone` if it has no catalog row, `open` if
    any of its rows needs review, and `reviewed` otherwise. The pick history excludes open items from later batches,
    so they resurface only in `open_items`.
    """
    with StoredTable(catalog.sparkSession, output).change(REPLACE) as change:
        validation_results = change.write(
            uploads.validate_files(uploaded_lines, catalog.schema), "verdicts"
        )
        updates = uploads.accepted_records(
            uploaded_lines, validation_results, catalog.schema
        )
        catalog = change.write(
            merge.upsert(
                catalog, updates, ["catalog_key"], ARRIVAL_ORDER, supplied="names"
            )
        )

        is_open = F.bool_or(ascii_ilike(F.col("status"), DEFAULT_RULES.unreviewed))
        state = F.when(is_open, "open").otherwise("reviewed").alias("state")
        catalog_items = review.catalog_sales(catalog, sales).groupBy(*PICK_KEY)
        catalog_items = catalog_items.agg(state, sum_or_zero("sales").alias("sales"))
        assigned_items = (
            history.dropna(subset=PICK_KEY)
            .groupBy(*PICK_KEY)
            .agg(F.min("batch_date").alias("batch_date"))
        )
        items = materialize_as_table(
            assigned_items.join(catalog_items, list(PICK_KEY), "left").fillna(
                "gone", "state"
            )
        )
        change.write(items.where("state = 'open'").drop("state"), "open_items")

    state_filters = {
        name: F.col("state") == name for name in ("reviewed", "open", "gone")
    }
    return items.groupBy("batch_date", "client_id").agg(
        *(
            F.count_if(condition).alias(f"{name}_count")
            for name, condition in state_filters.items()
        ),
        *(
            sum_or_zero(F.when(state_filters[name], F.col("sales"))).alias(
                f"{name}_sales"
            )
            for name in ("reviewed", "open")
        ),
    )


def refresh_facts(
    facts: DataFrame,
    item_tags: DataFrame,
    feeds: Sequence[tuple[DataFrame, LoadOptions]],
    output: str,
) -> DataFrame:
    """Write the latest version of each fact, the `rejected` feed lines and the `report`, then return the report.

    Each feed is a pair of numbered lines (with `arrived_at`) and load options. The latest incoming record per key
    overwrites both stored amounts, regardless of when they were loaded. Records with a null key column are rejected.
    """
    schema = StructType.fromDDL(FACT_SCHEMA)
    parsed = reduce(
        DataFrame.unionByName,
        (options.typed(lines, schema) for lines, options in feeds),
    )
    null_key_error = F.when(F.greatest(*map(F.isnull, FACT_KEY)), "no_key")
    parsed = materialize_as_table(
        parsed.withColumn("problem", F.coalesce("problem", null_key_error))
    )

    # Stored facts have null arrival columns, so they sort before all incoming records.
    # A single shuffle finds both the latest and the previously stored version of each fact.
    versions = facts.dropna(subset=FACT_KEY).unionByName(
        records.filter_valid_records(parsed), allowMissingColumns=True
    )
    stored_order = F.struct("loaded_at", *_AMOUNT_COLUMNS)
    merged = versions.groupBy(*FACT_KEY).agg(
        F.max_by(
            F.struct(*_AMOUNT_COLUMNS), F.struct(*ARRIVAL_ORDER, stored_order)
        ).alias("latest"),
        F.max_by(
            combined_sales(), F.when(F.col("line_no").isNull(), stored_order)
        ).alias("earlier_sales"),
    )
    merged = materialize_as_table(merged.select(*FACT_KEY, "latest.*", "earlier_sales"))
    report = (
        lookup_join(merged, distinct_tags(item_tags), ITEM_KEY)
        .groupBy("tld", "tag", "week_beginning")
        .agg(
            *(total(name).alias(name) for name in _AMOUNT_COLUMNS),
            F.count("*").alias("item_count"),
            sum_or_zero(combined_sales() - F.zeroifnull("earlier_sales")).alias(
                "sales_change"
            ),
        )
    )
    with StoredTable(facts.sparkSession, output, partition_by=FACT_PARTITIONS).change(
        REPLACE
    ) as change:
        change.write(merged.select(*schema.names))
        change.write(records.rejected(parsed), "rejected")
        return change.write(report, "report")
