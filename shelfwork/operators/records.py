"""Parse numbered lines of text into typed records.

Inputs have the columns file_name, line_no and line. Malformed lines are kept, with the reason in `problem`,
so that callers can quarantine them instead of losing them. Functions that parse CSV lines also accept the
output of `csv_records.whole_records`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwork.functions.delimited import (
    get_field_by_index,
    get_field_by_name,
    split_csv,
    split_record,
)
from shelfwork.functions.logic import any_of, compute_once
from shelfwork.functions.text import parse_as
from shelfwork.operators.joins import lookup_join

RAGGED = "ragged"
BAD_VALUE = "bad_value"
OPEN_QUOTE = "open_quote"
REJECTED_SCHEMA = "file_name string, line_no bigint, line string, problem string"


def is_record(header_lines: int) -> Column:
    """Return a predicate matching non-empty lines after the header."""
    return (F.col("line_no") > header_lines) & (F.col("line") != "")


def split_csv_fields(lines: DataFrame) -> Column:
    """Split CSV lines or multiline records into fields. The result is null if the quoting is malformed."""
    if OPEN_QUOTE in lines.columns:
        return F.when(~F.col(OPEN_QUOTE), split_record(F.col("line")))
    return split_csv(F.col("line"))


def parse_records_by_position(
    lines: DataFrame,
    schema: StructType,
    fields: Column,
    header_lines: int = 1,
    check_column_count: bool = True,
) -> DataFrame:
    """Parse lines into typed records, splitting them with `fields` and mapping to schema columns by position."""
    records = lines.where(is_record(header_lines)).withColumn(
        "_fields", compute_once(fields)
    )
    raw_values = {
        column.name: get_field_by_index(F.col("_fields"), index)
        for index, column in enumerate(schema)
    }
    ragged = (
        ~F.array_size("_fields").eqNullSafe(len(schema))
        if check_column_count
        else F.col("_fields").isNull()
    )
    return _cast_records(records, schema, raw_values, ragged)


def csv_headers(lines: DataFrame) -> DataFrame:
    """Return (file_name, names) from each file's first line; names is null if that line is empty or malformed."""
    names = F.when(F.col("line") != "", split_csv_fields(lines))
    return lines.where(F.col("line_no") == 1).select(
        "file_name", compute_once(names).alias("names")
    )


def parse_records_by_name(
    lines: DataFrame, headers: DataFrame, schema: StructType
) -> DataFrame:
    """Parse the CSV records of the files in `headers`, mapping fields to schema columns by header name."""
    return parse_with_headers(lines.where(is_record(header_lines=1)), headers, schema)


def parse_with_headers(
    lines: DataFrame, headers: DataFrame, schema: StructType, how: str = "inner"
) -> DataFrame:
    """Join CSV lines to their files' headers and parse them into typed records."""
    records = lookup_join(lines, headers, ["file_name"], how)
    records = records.withColumn("_fields", compute_once(split_csv_fields(lines)))
    raw_values = {
        column.name: get_field_by_name(F.col("_fields"), F.col("names"), column.name)
        for column in schema
    }
    return _cast_records(
        records,
        schema,
        raw_values,
        ragged=~F.array_size("_fields").eqNullSafe(F.array_size("names")),
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the valid records, dropping the `line` and `problem` columns."""
    return records.where(F.col("problem").isNull()).drop("line", "problem")


def rejected(records: DataFrame) -> DataFrame:
    """Return the malformed lines with their file name, line number and rejection reason."""
    return records.where(F.col("problem").isNotNull()).select(
        "file_name", "line_no", "line", "problem"
    )


def _cast_records(
    records: DataFrame,
    schema: StructType,
    raw_values: dict[str, Column],
    ragged: Column,
) -> DataFrame:
    values = F.struct(
        *(
            parse_as(raw_values[column.name], column.dataType).alias(column.name)
            for column in schema
        )
    )
    cast_failed = any_of(
        raw.isNotNull() & F.col("_values")[name].isNull()
        for name, raw in raw_values.items()
    )
    has_open_quote = (
        F.col(OPEN_QUOTE) if OPEN_QUOTE in records.columns else F.lit(False)
    )
    problem = (
        F.when(has_open_quote, OPEN_QUOTE)
        .when(ragged, RAGGED)
        .when(cast_failed, BAD_VALUE)
        .alias("problem")
    )
    typed_records = records.withColumn("_values", compute_once(values)).select(
        "*", "_values.*", problem
    )
    return typed_records.drop("_fields", "_values")
