"""Ad-hoc queries over the warehouse tables, and predefined reports built on them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.operators.query import plan_select, select_query
from shelfwork.sources.tables import read_referenced_tables, read_any_table

_MONTHLY_MARKETPLACE_SALES = """
    WITH monthly AS (
        SELECT catalog_key, trunc(sale_date, 'month') AS month, count(*) AS sale_count, sum(sales) AS sales
        FROM entry_sales
        WHERE sale_date >= :since
        GROUP BY ALL
    )
    SELECT tld, month, sum(sale_count) AS sale_count, count(DISTINCT client_id) AS client_count,
           CAST(sum(sales) AS DECIMAL(28, 2)) AS total_sales
    FROM catalog_entries
    JOIN client_accounts ON id = client_id
    JOIN monthly USING (catalog_key)
    GROUP BY tld, month
"""

_ROWS_PER_STATUS = (
    "SELECT status AS label, count(*) AS row_count FROM catalog_entries GROUP BY status"
)
_ROWS_PER_MARKETPLACE = (
    "SELECT tld AS label, count(*) AS row_count FROM weekly_facts GROUP BY tld"
)
_ROWS_PER_TAG = "SELECT tag AS label, count(*) AS row_count FROM item_tags GROUP BY tag"
_CATALOG_AUDIT = (_ROWS_PER_STATUS, _ROWS_PER_MARKETPLACE)
_TAG_AUDIT = (_ROWS_PER_STATUS, _ROWS_PER_TAG)


def sql_query(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str,
    parameters: Mapping[str, object] | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Run a Spark SQL SELECT with `:name` parameters over the input tables and any stored tables in `warehouse`."""
    return sql_results(spark, data_dir, [statement], warehouse, parameters)[statement]


def sql_results(
    spark: SparkSession,
    data_dir: str,
    statements: Sequence[str],
    warehouse: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> dict[str, DataFrame]:
    """Run multiple SELECTs, whose schemas may differ, and return the results keyed by SQL text."""
    tables = read_referenced_tables(spark, data_dir, statements, warehouse)
    return {
        sql: plan_select(spark, sql, tables, parameters)
        for sql in dict.fromkeys(statements)
    }


def sql_batch(
    spark: SparkSession,
    data_dir: str,
    *,
    statements: Sequence[str],
    warehouse: str | None = None,
) -> DataFrame:
    """Union the results of the distinct SELECTs. `statement_no` is the 1-based position where each first appears."""
    numbered_results = (
        result.select(F.lit(statements.index(sql) + 1).alias("statement_no"), "*")
        for sql, result in sql_results(spark, data_dir, statements, warehouse).items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        numbered_results,
    )


def select(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str,
    columns: Sequence[str] = (),
    where: Sequence[str] = (),
    group_by: Sequence[str] = (),
    having: Sequence[str] = (),
    order_by: Sequence[str] = (),
    limit: int | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Filter, project, group, sort and limit a table, which may be stored in `warehouse`. All clauses are optional."""
    df = read_any_table(spark, data_dir, table, warehouse)
    return select_query(df, columns, where, group_by, having, order_by, limit)


def monthly_marketplace_sales(
    spark: SparkSession, data_dir: str, *, since: date = date(2024, 4, 1)
) -> DataFrame:
    """Report sales and the number of clients with sales per marketplace and month."""
    return sql_query(
        spark,
        data_dir,
        statement=_MONTHLY_MARKETPLACE_SALES,
        parameters={"since": since},
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per value for the catalog and tag audits. The query they share runs only once."""
    return sql_batch(spark, data_dir, statements=[*_CATALOG_AUDIT, *_TAG_AUDIT])


def strong_recent_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly facts since July 2024 with 1P sales above 100 in the `com` and `de` marketplaces."""
    return select(
        spark,
        data_dir,
        table="weekly_facts",
        columns=["asin", "tld", "week_beginning", "sales_1p + sales_3p AS total_sales"],
        where=[
            "tld = 'com' OR tld = 'de'",
            "sales_1p > 100",
            "week_beginning >= DATE '2024-07-01'",
        ],
    )


def steady_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalog entries with at least five positive sales totalling more than 500."""
    return select(
        spark,
        data_dir,
        table="entry_sales",
        columns=[
            "count(*) AS sale_count",
            "sum(sales) AS total_sales",
            "max(sale_date) AS last_sale",
        ],
        where=["sales > 0"],
        group_by=["catalog_key"],
        having=["sale_count >= 5", "total_sales > 500"],
    )


def largest_sales(
    spark: SparkSession, data_dir: str, *, limit: int = 1000
) -> DataFrame:
    """Return the top `limit` individual sales by amount."""
    sort_keys = ["sales DESC", "catalog_key", "sale_date", "loaded_at"]
    return select(spark, data_dir, table="entry_sales", order_by=sort_keys, limit=limit)
