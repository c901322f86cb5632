"""Test helpers for building small tables and comparing query results."""

import csv
import io
import uuid
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from shelfwork.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "array<string>": pa.list_(pa.string()),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed at a specific point."""


def stop(*args, **kwargs):
    raise SimulatedCrash


def write_rows(path, table, values):
    """Write tuples to a single Parquet file using a warehouse table's schema."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(", "))
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in values], schema
        ),
        path,
    )


def write_tables(data_dir, **tables):
    """Write every warehouse table to `data_dir`. Omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(f"{data_dir}/{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def run_duckdb_query(data_dir, sql):
    """Run a DuckDB query against the tables in `data_dir`."""
    with _connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def parse_csv_rows(files, headers):
    """Parse a {file name: text} mapping with the csv module.

    Yields (file name, record number, *values for `headers`, error).
    """
    for name, text in files.items():
        # Append a sentinel line to detect unclosed quotes: it only parses as its own record if all quotes are closed.
        *records, last_record = filter(
            None, csv.reader(io.StringIO(f"{text}\n\0", newline=""))
        )
        for record_number, fields in enumerate(records[1:], start=1):
            error = "ragged" if len(fields) != len(records[0]) else None
            row = {} if error else dict(zip(records[0][::-1], fields[::-1]))
            yield name, record_number, *(
                row.get(header) or None for header in headers
            ), error
        if records and last_record != ["\0"]:
            yield name, len(records), *[None] * len(headers), "open_quote"


def rows(df):
    """Collect a DataFrame as a multiset of tuples."""
    return Counter(tuple(row) for row in df.collect())


def assert_rows(df, expected):
    actual = rows(df)
    expected = Counter(map(tuple, expected))
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected[:5]}, missing: {missing[:5]}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that `df` is non-empty and matches the DuckDB result's column names, types and rows."""
    with _connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    actual = df.toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert expected.num_rows > 0
    assert _to_multiset(actual) == _to_multiset(expected)


def get_executed_plan(df):
    """Run a query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df, column):
    """Run a query and count the rows written by shuffle exchanges whose schema includes `column`."""

    def count_in_subtree(node):
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return count_in_subtree(
                node.executedPlan() if name == "AdaptiveSparkPlan" else node.plan()
            )
        shuffles_column = name == "Exchange" and column in node.schema().fieldNames()
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return rows_written + sum(
            count_in_subtree(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


def count_jobs(spark, func):
    """Call `func` and return the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setJobGroup(group_id, "counted")
    try:
        func()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(group_id))


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def _connect(data_dir):
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def _to_multiset(table):
    return Counter(tuple(row.values()) for row in table.to_pylist())
