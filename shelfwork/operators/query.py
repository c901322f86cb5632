"""Build queries from caller-supplied SQL text, or from individual expressions and predicates."""

from __future__ import annotations

import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.functions.logic import all_of


def select_query(
    table: DataFrame,
    columns: Sequence[str] = (),
    where: Sequence[str] = (),
    group_by: Sequence[str] = (),
    having: Sequence[str] = (),
    order_by: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Filter, project or aggregate, sort and limit a table using Spark SQL expressions.

    Predicates are parsed separately and combined with AND, so an OR applies only within its own predicate.
    Empty `columns` selects all columns. With `group_by`, the output is the grouping keys not already in `columns`,
    followed by `columns`. `having` and `order_by` may reference output column names. A sort key may end in ASC or
    DESC, and nulls sort last. A limit of 0 returns no rows; None returns all rows.
    """
    table = table.where(all_of(map(F.expr, where)))
    having_condition = all_of(map(F.expr, having))
    if group_by:
        result = _apply_group_by(table, group_by, columns, having_condition)
    else:
        result = table.selectExpr(*(columns or ["*"])).where(having_condition)
    if order_by:
        result = result.orderBy(*map(_sort_key, order_by))
    return result if limit is None else result.limit(limit)


def plan_select(
    spark: SparkSession,
    text: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Plan a SELECT over the named `tables`, binding `:name` markers to the values in `parameters`.

    The tables are exposed as CTEs, which shadow session views in this query only, so a call affects neither those
    views nor other calls. The SQL is wrapped in a subquery to keep it read-only: a command is a syntax error.
    """
    dataframes = {f"table{index}": table for index, table in enumerate(tables.values())}
    ctes = ", ".join(
        f"`{name}` AS (TABLE {{{placeholder}}})"
        for name, placeholder in zip(tables, dataframes)
    )
    query = f"SELECT * FROM (\n{text.rstrip(string.whitespace + ';')}\n)"
    if dataframes:
        query = f"WITH {ctes} " + query.replace("{", "{{").replace("}", "}}")
    return spark.sql(query, args=dict(parameters or {}), **dataframes)


def _apply_group_by(
    table: DataFrame, keys: Sequence[str], columns: Sequence[str], having: Column
) -> DataFrame:
    result = table.groupBy(*map(F.expr, keys)).agg(
        F.count("*").alias("_unwanted"), *map(F.expr, columns)
    )
    names = result.columns
    selected = {name.lower() for name in result.columns[len(keys) :]}
    names[: len(keys)] = [
        "_unwanted" if name.lower() in selected else name for name in names[: len(keys)]
    ]
    return result.where(having).toDF(*names).drop("_unwanted")


def _sort_key(text: str) -> Column:
    expression, _, direction = text.strip().rpartition(" ")
    if direction.upper() == "DESC":
        return F.expr(expression).desc_nulls_last()
    return F.expr(expression if direction.upper() == "ASC" else text).asc_nulls_last()
