"""Create, load and modify user-managed tables, stored by name in a `warehouse` directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.operators import merge
from shelfwork.operators.query import plan_select
from shelfwork.session import clone_session
from shelfwork.sources import loads
from shelfwork.sources.loads import DEFAULT_OPTIONS, FileLoader, LoadOptions
from shelfwork.sources.stored import open_table, table_names
from shelfwork.sources.tables import read_referenced_tables
from shelfwork.sources.workspace import create_empty_df

ACTIONS = ("create", "update", "delete", "drop")


@dataclass(frozen=True)
class Statement:
    """A DDL or DML statement on one table. Expressions are Spark SQL and may reference other tables in subqueries.

    `create` takes a SELECT as `query`, and optionally an integer expression to `partition_by`. `update` takes
    `assignments` mapping columns to expressions. `update` and `delete` affect the rows for which `where` is true.
    """

    action: str
    table: str
    query: str | None = None
    assignments: Mapping[str, str] = field(default_factory=dict)
    where: str = "true"
    partition_by: str | None = None

    def __post_init__(self) -> None:
        if self.action not in ACTIONS:
            raise ValueError(f"unknown action {self.action!r}; use one of {ACTIONS}")
        if bool(self.query) != (self.action == "create") or bool(self.assignments) != (
            self.action == "update"
        ):
            raise ValueError(
                "create needs a query and update needs assignments; no other action takes either"
            )
        if self.where != "true" and self.action in ("create", "drop"):
            raise ValueError(f"{self.action} takes no condition")


def list_tables(spark: SparkSession, warehouse: str) -> DataFrame:
    """List the stored tables with their columns."""
    columns = [
        (name, position, column, data_type)
        for name in table_names(spark, warehouse)
        for position, (column, data_type) in enumerate(
            open_table(spark, warehouse, name).read().dtypes, start=1
        )
    ]
    return spark.createDataFrame(
        columns, "table_name string, position int, column_name string, data_type string"
    )


def create_table(
    spark: SparkSession,
    warehouse: str,
    *,
    name: str,
    columns: str,
    partition_by: str | None = None,
) -> DataFrame:
    """Create an empty table from DDL `columns` such as "id bigint, note string". Fails if the table exists."""
    table = open_table(spark, warehouse, name, partition_by)
    loads.write_table(table, create_empty_df(spark, columns), mode="fail")
    return table.read()


def load_files(
    spark: SparkSession,
    warehouse: str,
    *,
    name: str,
    source: str,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Load delimited files into a stored table, mapping fields by position, and return a per-file load report."""
    return FileLoader(open_table(spark, warehouse, name)).load(source, options)


def insert_batch(
    spark: SparkSession, warehouse: str, *, name: str, batch: str | DataFrame
) -> DataFrame:
    """Append a Parquet directory or DataFrame to a stored table by snake-cased column names, and return the table.

    The entire batch is rejected if it has an unknown column or a value that cannot be cast losslessly.
    """
    table = open_table(spark, warehouse, name)
    loads.insert_rows(
        table, spark.read.parquet(batch) if isinstance(batch, str) else batch
    )
    return table.read()


def run_statements(
    spark: SparkSession,
    warehouse: str,
    *,
    statements: Sequence[Statement],
    data_dir: str | None = None,
) -> DataFrame:
    """Run create, update, delete and drop statements in order, and list the remaining tables.

    Each statement commits before the next starts. A failed statement commits nothing and aborts the run. Tables in
    `data_dir` can also be read. On the command line, each statement is a JSON object with the fields of `Statement`.
    """
    for statement in statements:
        sql_fragments = [
            statement.query or "",
            statement.where,
            *statement.assignments.values(),
        ]
        # Subqueries in expressions can only resolve tables as views, so isolate the temp views in a cloned session.
        session = clone_session(spark)
        for name, table in read_referenced_tables(
            session, data_dir, sql_fragments, warehouse
        ).items():
            table.createOrReplaceTempView(name)
        _execute_statement(session, warehouse, statement)
    return list_tables(spark, warehouse)


def _execute_statement(
    spark: SparkSession, warehouse: str, statement: Statement
) -> None:
    table = open_table(spark, warehouse, statement.table, statement.partition_by)
    condition = F.expr(statement.where)

    def apply_dml(df: DataFrame) -> DataFrame:
        if statement.action == "delete":
            return merge.delete_where(df.alias(statement.table), condition)
        assignments = {
            column: F.expr(value) for column, value in statement.assignments.items()
        }
        return merge.update_where(df.alias(statement.table), condition, assignments)

    if statement.action == "drop":
        table.drop()
    elif statement.action == "create":
        loads.write_table(table, plan_select(spark, statement.query, {}), mode="fail")
    else:
        table.rewrite(table.read().alias(statement.table).where(condition), apply_dml)
