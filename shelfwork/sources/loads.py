"""Load rows into a stored table from delimited files, DataFrames or literals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from shelfwork.functions.delimited import split_csv, split_plain, split_record
from shelfwork.functions.money import sum_or_zero
from shelfwork.operators import records, uploads
from shelfwork.operators.csv_records import whole_records
from shelfwork.sources.stored import APPEND, StoredTable
from shelfwork.sources.text_files import list_files, read_lines
from shelfwork.sources.workspace import create_empty_df

WRITE_MODES = ("append", "replace", "fail")
REPORT_SCHEMA = (
    "file_name string, status string, rows_parsed bigint, rows_loaded bigint, errors_seen bigint, "
    "first_error_line bigint, control_total decimal(28,2), run_no int"
)

_ORIGIN_COLUMN = "_origin"


class LoadError(ValueError):
    """Raised when a file has a malformed line and `continue_on_error` is disabled."""


class TableExistsError(FileExistsError):
    """Raised when a write in `fail` mode targets an existing table."""


@dataclass(frozen=True)
class LoadOptions:
    """File load options. Without `check_column_count`, missing fields are null and extra fields are ignored.

    If `quote` is unset, quotes are literal text; with `quote` and `multiline`, quoted fields may contain line breaks.
    `force` loads a file even if one with the same name was already loaded.
    """

    delimiter: str = ","
    quote: str | None = None
    header_lines: int = 1
    check_column_count: bool = True
    continue_on_error: bool = True
    force: bool = True
    multiline: bool = False

    def __post_init__(self) -> None:
        if self.multiline and not self.quote:
            raise ValueError("records of several lines need a quote character")

    def typed(self, lines: DataFrame, schema: StructType) -> DataFrame:
        """Split numbered lines using these options and cast the fields with `parse_records_by_position`."""
        line = F.col("line")
        if self.multiline:
            records_df = whole_records(
                lines, delimiter=self.delimiter, quote=self.quote
            )
            records_df = records_df.where(
                (F.col("record_no") >= self.header_lines) | F.col(records.OPEN_QUOTE)
            )
            fields = split_record(line, self.delimiter, self.quote)
            return records.parse_records_by_position(
                records_df, schema, fields, 0, self.check_column_count
            )
        fields = (
            split_csv(line, self.delimiter, self.quote)
            if self.quote
            else split_plain(line, self.delimiter)
        )
        return records.parse_records_by_position(
            lines, schema, fields, self.header_lines, self.check_column_count
        )


DEFAULT_OPTIONS = LoadOptions()


class FileLoader:
    """Loads delimited files into a stored table using the table's schema.

    A load commits its rows, rejected lines and report atomically. The report also serves as the load history,
    so an interrupted load leaves neither rows nor history and is safe to retry.
    """

    def __init__(self, table: StoredTable) -> None:
        self.table = table
        self.columns = table.read().schema

    def load(
        self,
        source: str,
        options: LoadOptions = DEFAULT_OPTIONS,
        run_no: int | None = None,
    ) -> DataFrame:
        """Load a file or directory and return a per-file report. `run_no` defaults to the commit number."""
        spark = self.table.spark
        load_history = None if options.force else self.reports()
        files = list_files(spark, source)
        files = (
            files
            if load_history is None
            else files.join(load_history, "file_name", "left_anti")
        )
        if files.isEmpty():
            return create_empty_df(spark, REPORT_SCHEMA)
        parsed = self._parse(
            read_lines(
                spark, source, load_history, "\n" if options.multiline else None
            ),
            options,
        )
        with self.table.change(APPEND) as commit:
            commit.schema = self.columns
            loaded, rejected = commit.write_either(
                parsed, F.col(f"{_ORIGIN_COLUMN}.problem").isNotNull(), "rejected"
            )
            rejected = rejected.select(f"{_ORIGIN_COLUMN}.*")
            if not options.continue_on_error and (
                error := rejected.orderBy("file_name", "line_no").first()
            ):
                raise LoadError(
                    f"{error.file_name}, line {error.line_no}: {error.problem}; nothing was loaded"
                )
            report = self._report(files, loaded, rejected)
            return commit.write(
                report.withColumn("run_no", F.lit(run_no or commit.number)), "report"
            )

    def rows(self) -> DataFrame:
        """Return the table's rows prefixed with their source file_name and line_no (null if not loaded from a file)."""
        stored = StoredTable(
            self.table.spark, self.table.folder, self._with_origin()
        ).read()
        return stored.select(
            f"{_ORIGIN_COLUMN}.file_name", f"{_ORIGIN_COLUMN}.line_no", "*"
        ).drop(_ORIGIN_COLUMN)

    def rejected_lines(self) -> DataFrame:
        """Return the rejected lines from all loads, with the rejection reason."""
        return self.table.read_part("rejected", self._with_origin()).select(
            f"{_ORIGIN_COLUMN}.*"
        )

    def reports(self) -> DataFrame:
        """Return all load reports. `control_total` is the sum of the decimal columns over a file's loaded rows."""
        return self.table.read_part("report", REPORT_SCHEMA)

    def _with_origin(self) -> StructType:
        return StructType(list(self.columns)).add(
            _ORIGIN_COLUMN, StructType.fromDDL(records.REJECTED_SCHEMA)
        )

    def _parse(self, lines: DataFrame, options: LoadOptions) -> DataFrame:
        """Parse with positional column names to avoid collisions with table columns named `line` or `file_name`."""
        temp_schema = StructType(
            [
                StructField(f"column{i}", column.dataType)
                for i, column in enumerate(self.columns)
            ]
        )
        parsed = options.typed(lines, temp_schema)
        line = F.col("line")
        origin = F.struct(
            "file_name",
            "line_no",
            F.when(F.col("problem").isNotNull(), line).alias("line"),
            "problem",
        )
        return parsed.select(*temp_schema.names, origin).toDF(
            *self.columns.names, _ORIGIN_COLUMN
        )

    def _report(
        self, files: DataFrame, loaded: DataFrame, rejected: DataFrame
    ) -> DataFrame:
        decimal_columns = [
            column.name
            for column in self.columns
            if isinstance(column.dataType, DecimalType)
        ]
        amount = sum((F.coalesce(name, F.lit(0)) for name in decimal_columns), F.lit(0))
        outcomes = (
            files.select("file_name")
            .unionByName(
                loaded.select(f"{_ORIGIN_COLUMN}.file_name", amount.alias("amount")),
                allowMissingColumns=True,
            )
            .unionByName(
                rejected.select("file_name", F.col("line_no").alias("bad_line")),
                allowMissingColumns=True,
            )
        )
        loaded_count = F.count("amount")
        error_count = F.count("bad_line")
        return outcomes.groupBy("file_name").agg(
            F.when(error_count == 0, "LOADED")
            .when(loaded_count == 0, "LOAD_FAILED")
            .otherwise("PARTIALLY_LOADED")
            .alias("status"),
            (loaded_count + error_count).alias("rows_parsed"),
            loaded_count.alias("rows_loaded"),
            error_count.alias("errors_seen"),
            F.min("bad_line").alias("first_error_line"),
            sum_or_zero("amount").alias("control_total"),
        )


def write_table(
    table: StoredTable,
    rows: DataFrame,
    mode: str = "append",
    types: Mapping[str, str] | None = None,
) -> None:
    """Write rows, creating the table if needed. If it exists, append, replace or fail according to `mode`.

    `types` overrides column types. Appended rows must have the table's columns and cast losslessly to its types.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"unknown mode {mode!r}; use one of {WRITE_MODES}")
    rows = rows.withColumns(
        {name: F.col(name).cast(data_type) for name, data_type in (types or {}).items()}
    )
    if mode == "replace" or not table.exists():
        table.replace(rows)
        return
    if mode == "fail":
        raise TableExistsError(f"a table exists at {table.folder}")
    schema = table.read().schema
    if sorted(rows.columns) != sorted(schema.names):
        raise uploads.RejectedBatchError(
            f"cannot append columns {rows.columns} to a table with {schema.names}"
        )
    table.append(uploads.conform_frame(rows, schema))


def insert_rows(
    table: StoredTable, batch: DataFrame | tuple[Sequence[str], Sequence]
) -> None:
    """Atomically append a DataFrame or literal `(columns, rows)` to an existing table, matching columns by name."""
    schema = table.read().schema
    if isinstance(batch, DataFrame):
        table.append(uploads.conform_frame(batch, schema))
    else:
        table.append(uploads.conform_literals(table.spark, *batch, schema))
