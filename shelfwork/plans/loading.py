"""Jobs that load and maintain stored copies of the weekly facts and the catalog.

`output` is the stored table's directory; if omitted, the job creates a new table in shared scratch
storage. Jobs that modify a warehouse table initialise their copy from it on the first run, and rewrite
only the affected partitions.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwork.functions.delimited import split_plain
from shelfwork.functions.money import combined_sales, total
from shelfwork.functions.text import ascii_ilike
from shelfwork.operators import merge, records, uploads
from shelfwork.operators.joins import flag_matches
from shelfwork.operators.query import select_query
from shelfwork.operators.review import DEFAULT_RULES, PICK_KEY
from shelfwork.sources import loads
from shelfwork.sources.jdbc import Database
from shelfwork.sources.loads import DEFAULT_OPTIONS, FileLoader, LoadOptions
from shelfwork.sources.stored import (
    APPEND,
    PATCH,
    TableCommit,
    StoredTable,
    partition_by_hash,
    partition_by_week,
    open_table,
)
from shelfwork.sources.tables import read_feed, read_table
from shelfwork.sources.workspace import materialize, new_scratch_path

log = logging.getLogger(__name__)

FACT_SCHEMA = "asin string, tld string, week_beginning date, sales_1p decimal(18,2), sales_3p decimal(18,2)"
FACT_KEY = ("asin", "tld", "week_beginning")
ARRIVAL_ORDER = ("arrived_at", "file_name", "line_no")
PARTNER_LOAD_OPTIONS = LoadOptions(
    delimiter="|", header_lines=2, check_column_count=False
)
FACT_PARTITIONS = partition_by_week("week_beginning")
CATALOG_PARTITIONS = partition_by_hash("catalog_key")


def bulk_load_csv(
    spark: SparkSession,
    source: str,
    *,
    options: LoadOptions = DEFAULT_OPTIONS,
    output: str | None = None,
) -> DataFrame:
    """Load delimited files of weekly facts and return a per-file load report."""
    report = fact_loader(spark, output).load(source, options)
    return report.drop("run_no").withColumnRenamed("control_total", "sales_loaded")


def bulk_load_ragged(
    spark: SparkSession,
    source: str,
    *,
    options: LoadOptions = PARTNER_LOAD_OPTIONS,
    output: str | None = None,
) -> DataFrame:
    """Load partner fact files, whose lines may have missing or extra fields, and return the table.

    The per-file load report and the rejected lines are stored alongside the data.
    """
    loader = fact_loader(spark, output)
    loader.load(source, options)
    return loader.rows()


def bulk_load_new_files(
    spark: SparkSession, source: str, *, output: str, run_no: int | None = None
) -> DataFrame:
    """Incrementally load new fact files and report the stored row count and sales for every file processed so far."""
    loader = fact_loader(spark, output)
    loader.load(source, LoadOptions(force=False), run_no)
    rows_by_file = loader.rows().groupBy("file_name")
    file_totals = rows_by_file.agg(
        F.count("*").alias("rows_in_table"),
        total(combined_sales()).alias("sales_in_table"),
    )
    return (
        loader.reports()
        .select("file_name", "run_no")
        .join(file_totals, "file_name", "left")
        .fillna(0)
    )


def insert_keep_existing(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[str] = FACT_KEY,
    order: Sequence[str] = ARRIVAL_ORDER,
    output: str | None = None,
) -> DataFrame:
    """Insert staged facts with new keys, leaving existing rows unchanged, and return the table."""
    table, batch, affected_partitions = _load_facts_and_batch(
        spark, data_dir, keys, output
    )
    table.append(
        merge.rows_to_insert(table.read(affected_partitions), batch, keys, order)
    )
    return table.read()


def upsert_overwrite(
    spark: SparkSession,
    data_dir: str,
    *,
    keys: Sequence[str] = FACT_KEY,
    order: Sequence[str] = ARRIVAL_ORDER,
    output: str | None = None,
) -> DataFrame:
    """Upsert the staged new and restated facts, keeping the last record per key, and return the table."""
    table, batch, affected_partitions = _load_facts_and_batch(
        spark, data_dir, keys, output
    )
    with table.change(PATCH, partitions=affected_partitions) as commit:
        commit.write(merge.upsert(table.read(affected_partitions), batch, keys, order))
    return table.read()


def conform_to_table(
    spark: SparkSession, data_dir: str, *, table: str = "catalog_entries"
) -> DataFrame:
    """Validate each uploaded file against the table schema and report the reason for any rejection."""
    return uploads.validate_files(
        read_feed(spark, data_dir, "uploads"), read_table(spark, data_dir, table).schema
    )


def insert_rows(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append valid uploads to the catalog without checking for duplicate keys, and return the table."""
    table = _copy_to_stored_table(
        read_table(spark, data_dir, "catalog_entries"), output, CATALOG_PARTITIONS
    )
    validation_results, batch = _validate_uploads(spark, data_dir, table.schema)
    with table.change(APPEND) as commit:
        _write_with_validation_results(
            commit, batch.select(*table.schema.names), validation_results
        )
    return table.read()


def upsert_supplied_columns(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert valid uploads into the catalog, updating only the columns each one supplies, and return the table."""
    table = _copy_to_stored_table(
        read_table(spark, data_dir, "catalog_entries"), output, CATALOG_PARTITIONS
    )
    validation_results, batch = _validate_uploads(spark, data_dir, table.schema)
    batch = materialize(batch)
    affected_partitions = table.partitions_of(batch)
    with table.change(PATCH, partitions=affected_partitions) as commit:
        merged_df = merge.upsert(
            table.read(affected_partitions),
            batch,
            ["catalog_key"],
            ARRIVAL_ORDER,
            supplied="names",
        )
        _write_with_validation_results(commit, merged_df, validation_results)
    return table.read()


def rewrite_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Rebuild the working catalog: mark unreviewed picks as assigned, then drop discontinued or deleted-client rows."""
    catalog, history = (
        read_table(spark, data_dir, name)
        for name in ("catalog_entries", "pick_history")
    )
    table = StoredTable(
        spark,
        output or new_scratch_path(spark, "working-catalog"),
        partition_by=partition_by_hash("client_id"),
    )
    table.drop()
    loads.write_table(table, catalog, mode="fail")

    def mark_assigned(rows: DataFrame) -> DataFrame:
        flagged_df = flag_matches(rows, history, PICK_KEY, "handed_out")
        should_assign = F.col("handed_out") & ascii_ilike(
            F.col("status"), DEFAULT_RULES.unreviewed
        )
        return merge.update_where(
            flagged_df, should_assign, {"status": F.lit("Assigned")}
        ).drop("handed_out")

    table.rewrite(history, mark_assigned)

    accounts = read_table(spark, data_dir, "client_accounts")
    is_discontinued = F.col("status") == "Discontinued"
    deleted_clients = accounts.where(F.col("deleted_at").isNotNull()).select(
        F.col("id").alias("client_id")
    )

    def delete_inactive(rows: DataFrame) -> DataFrame:
        flagged_df = flag_matches(rows, deleted_clients, ["client_id"], "client_gone")
        return merge.delete_where(
            flagged_df, F.col("client_gone") | is_discontinued
        ).drop("client_gone")

    table.rewrite(
        deleted_clients.union(table.read().where(is_discontinued).select("client_id")),
        delete_inactive,
    )
    return table.read()


def write_table(
    spark: SparkSession,
    data_dir: str,
    *,
    table: str,
    warehouse: str,
    name: str,
    where: Sequence[str] = (),
    mode: str = "append",
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write a table's rows to the table `name` in the `warehouse` directory and return the full target table.

    If the target exists, `mode` controls whether to append, replace or fail. SQL jobs can read it by name.
    """
    target = open_table(spark, warehouse, name)
    loads.write_table(
        target,
        select_query(read_table(spark, data_dir, table), where=where),
        mode,
        types,
    )
    return target.read()


def scan_jdbc(
    spark: SparkSession,
    data_dir: str,
    *,
    database: Database | None = None,
    table: str = "catalog_entries",
) -> DataFrame:
    """Write the catalog to a new database table and read back the rows with a non-null `client_id`.

    The default database is embedded in this process; on a cluster, pass one that all executors can reach.
    """
    database = database or Database.embedded(spark)
    catalog = read_table(spark, data_dir, "catalog_entries")
    # Catalog keys are too skewed to partition the read by, so tag each row with the partition that writes it.
    partitioned_df = catalog.repartition(database.max_connections).withColumn(
        "upload_slice", F.spark_partition_id()
    )
    database.write(partitioned_df, table, mode="fail")
    jdbc_df = database.read(
        spark, table, split_by="upload_slice", bounds=(0, database.max_connections)
    )
    return jdbc_df.where(F.col("client_id").isNotNull()).select(*catalog.columns)


def fact_loader(spark: SparkSession, output: str | None) -> FileLoader:
    """Return a file loader for the stored weekly facts table."""
    return FileLoader(
        StoredTable(
            spark, output or new_scratch_path(spark, "loaded-facts"), FACT_SCHEMA
        )
    )


def _copy_to_stored_table(
    source_df: DataFrame, output: str | None, partition_by: str
) -> StoredTable:
    spark = source_df.sparkSession
    table = StoredTable(
        spark,
        output or new_scratch_path(spark, "table"),
        source_df.schema,
        partition_by=partition_by,
    )
    if not table.exists():
        table.replace(source_df)
    return table


def _load_facts_and_batch(
    spark: SparkSession, data_dir: str, keys: Sequence[str], output: str | None
) -> tuple[StoredTable, DataFrame, set[int] | None]:
    """Return the fact table, the staged batch, and the week partitions where their keys can conflict.

    The partitions are None, meaning all of them, if `keys` does not include `week_beginning`.
    """
    table = _copy_to_stored_table(
        read_table(spark, data_dir, "weekly_facts").drop("loaded_at"),
        output,
        FACT_PARTITIONS,
    )
    lines = read_feed(spark, data_dir, "facts")
    fields = split_plain(F.col("line"), ",")
    batch = materialize(
        records.filter_valid_records(
            records.parse_records_by_position(lines, table.schema, fields)
        )
    )
    return (
        table,
        batch,
        table.partitions_of(batch) if "week_beginning" in keys else None,
    )


def _validate_uploads(
    spark: SparkSession, data_dir: str, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    """Return the validation result for each upload and the records from the accepted files."""
    lines = read_feed(spark, data_dir, "uploads")
    validation_results = materialize(uploads.validate_files(lines, schema))
    return validation_results, uploads.accepted_records(
        lines, validation_results, schema
    )


def _write_with_validation_results(
    commit: TableCommit, rows: DataFrame, validation_results: DataFrame
) -> None:
    commit.write(rows)
    commit.write(validation_results, "verdicts")
    log.info(
        "The verdict on each upload, with the reason for any refusal, is in %s/verdicts",
        commit.path,
    )
