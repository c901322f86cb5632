"""Schemas and readers for warehouse tables, stored as `<name>.parquet` files or directories in one data directory."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.sources.stored import open_table, table_names

SCHEMAS = {
    # One row per client. In all tables, tld is a marketplace code and asin is an item ID.
    "client_accounts": (
        "id bigint, client_name string, tld string, client_active int, internal_client int, "
        "client_type_id int, deleted_at timestamp_ntz"
    ),
    # Manually maintained sheet of clients in scope for review; may contain duplicate clients.
    "client_roster": "sheet_row bigint, client_id bigint, status string",
    # Items tracked by each client. The status is free text, and keys and rows may be duplicated.
    "catalog_entries": "catalog_key bigint, client_id bigint, asin string, status string",
    # Individual sales of catalog entries; loaded_at is the ingestion time.
    "entry_sales": "catalog_key bigint, sales decimal(18,2), sale_date date, loaded_at timestamp_ntz",
    # Legacy review assignments from before runs persisted their own batches.
    "pick_history": "client_id bigint, asin string, vc_status string, batch_date date",
    # The review team's worklist, with raw, manually entered cell values.
    "tracker_sheet": (
        "sheet_row bigint, date_assigned string, client_id bigint, potential_sales string, "
        "priority_rank string, item_count string"
    ),
    # Direct (1p) and reseller (3p) sales per item and week; a week may be restated by a later row.
    "weekly_facts": (
        "asin string, tld string, week_beginning date, sales_1p decimal(18,2), sales_3p decimal(18,2), "
        "loaded_at timestamp_ntz"
    ),
    # Tags per item and marketplace.
    "item_tags": "asin string, tld string, tag string, tagged_on date",
    # Analyst requests for tagged facts; wb is the unparsed end date of the window.
    "tag_requests": "request_id bigint, kind string, tags array<string>, tld string, wb string, weeks int",
    # Delimited files staged for loading, one row per line.
    "staged_lines": "file_name string, line_no bigint, feed string, arrived_at timestamp_ntz, line string",
    # Crawl fetch log: html holds pages, content holds images, and http_status is null if there was no response.
    "web_fetches": (
        "fetch_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string, content binary"
    ),
    # Crawler seed URLs, search terms, allowed domains and previous results, one row per line.
    "crawl_lists": "list_name string, line string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a warehouse table with its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}; the tables are {', '.join(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_any_table(
    spark: SparkSession, data_dir: str | None, name: str, warehouse: str | None = None
) -> DataFrame:
    """Read the latest snapshot of a table in `warehouse`, falling back to the table in `data_dir`."""
    if warehouse and (
        (stored_table := open_table(spark, warehouse, name)).exists()
        or name not in SCHEMAS
        or not data_dir
    ):
        return stored_table.read()
    return read_table(spark, data_dir, name)


def read_referenced_tables(
    spark: SparkSession,
    data_dir: str | None,
    sql_texts: Sequence[str],
    warehouse: str | None = None,
) -> dict[str, DataFrame]:
    """Read each table named in `sql_texts` using `read_any_table`. Unreferenced tables need not exist."""
    available_names = {
        *(SCHEMAS if data_dir else ()),
        *(table_names(spark, warehouse) if warehouse else ()),
    }
    referenced_names = available_names & set(
        re.findall(r"\w+", " ".join(sql_texts).lower())
    )
    return {
        name: read_any_table(spark, data_dir, name, warehouse)
        for name in sorted(referenced_names)
    }


def read_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """Read the staged lines of one feed as (file_name, line_no, arrived_at, line)."""
    return (
        read_table(spark, data_dir, "staged_lines")
        .where(F.col("feed") == feed)
        .drop("feed")
    )


def read_crawl_list(
    spark: SparkSession, data_dir: str, *list_names: str, column: str = "url"
) -> DataFrame:
    """Read the distinct non-empty lines of one or more crawl lists into `column`."""
    lines_df = read_table(spark, data_dir, "crawl_lists").where(
        F.col("list_name").isin(*list_names)
    )
    return (
        lines_df.where(F.col("line") != "")
        .select(F.col("line").alias(column))
        .distinct()
    )


def get_values_or_crawl_list(
    spark: SparkSession,
    data_dir: str,
    values: Sequence[str] | None,
    list_name: str,
    column: str = "url",
) -> DataFrame:
    """Return the distinct non-empty `values` as a DataFrame, or the named crawl list if `values` is None."""
    if values is None:
        return read_crawl_list(spark, data_dir, list_name, column=column)
    return spark.createDataFrame(
        [(value,) for value in dict.fromkeys(values) if value], f"{column} string"
    )
