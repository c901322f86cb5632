"""Conform uploaded batches to a table schema. Column names become snake case, and any error rejects the whole batch."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType, NullType, StringType, StructField, StructType

from shelfwork.functions.logic import any_of
from shelfwork.functions.text import parse_as, snake_case, snake_case_name
from shelfwork.operators import records
from shelfwork.operators.records import BAD_VALUE, RAGGED

OK = "ok"
UNKNOWN_COLUMN = "unknown_column"
REPEATED_COLUMN = "repeated_column"


class RejectedBatchError(ValueError):
    """Raised when a batch does not conform to the target table's schema."""


def validate_files(lines: DataFrame, schema: StructType) -> DataFrame:
    """Validate each CSV file in the numbered lines and return (file_name, column_names, row_count, verdict)."""
    is_record = records.is_record(header_lines=1)
    file_stats = (
        records.parse_with_headers(
            lines, _snake_case_headers(lines), schema, how="left"
        )
        .groupBy("file_name", "names")
        .agg(
            F.count_if(is_record).alias("row_count"),
            *(
                F.bool_or(is_record & (F.col("problem") == error)).alias(error)
                for error in (RAGGED, BAD_VALUE)
            ),
        )
    )
    names = F.col("names")
    verdict = (
        F.when(
            names.isNull() | F.exists(names, lambda name: ~name.isin(schema.names)),
            UNKNOWN_COLUMN,
        )
        .when(
            F.array_size(F.array_distinct(names)) < F.array_size(names), REPEATED_COLUMN
        )
        .when(F.col(RAGGED), RAGGED)
        .when(F.col(BAD_VALUE), BAD_VALUE)
        .otherwise(OK)
    )
    column_names = F.array_join(names, ",").alias("column_names")
    return file_stats.select(
        "file_name", column_names, "row_count", verdict.alias("verdict")
    )


def accepted_records(
    lines: DataFrame, file_results: DataFrame, schema: StructType
) -> DataFrame:
    """Parse the files that passed validation into typed records. `names` lists the columns in each source file."""
    headers = file_results.where(F.col("verdict") == OK).select(
        "file_name", F.split("column_names", ",").alias("names")
    )
    return records.parse_records_by_name(lines, headers, schema).drop("line", "problem")


def conform_frame(
    batch: DataFrame, schema: StructType, renames: Mapping[str, str] | None = None
) -> DataFrame:
    """Conform a DataFrame to the target schema, filling missing columns with nulls.

    If any types differ, the batch is scanned and rejected if a cast would be lossy. Strings are parsed as in CSV files.
    """
    batch = batch.toDF(*_resolve_column_names(batch.columns, schema, renames or {}))
    mismatched = [
        field
        for field in batch.schema
        if field.dataType not in (schema[field.name].dataType, NullType())
    ]
    casts = {
        field.name: _cast_lossless(field, schema[field.name].dataType)
        for field in mismatched
    }
    is_lossy = any_of(
        F.col(name).isNotNull() & value.isNull() for name, value in casts.items()
    )
    if casts and (invalid_row := batch.where(is_lossy).first()):
        raise RejectedBatchError(
            f"{BAD_VALUE}: {invalid_row.asDict()} does not fit {schema.simpleString()}"
        )
    exprs = (
        dict.fromkeys(schema.names, F.lit(None))
        | {name: F.col(name) for name in batch.columns}
        | casts
    )
    return batch.select(
        *(exprs[field.name].cast(field.dataType).alias(field.name) for field in schema)
    )


def conform_literals(
    spark: SparkSession,
    columns: Sequence[str],
    rows: Sequence[Sequence] | Sequence,
    schema: StructType,
) -> DataFrame:
    """Create a DataFrame with the target schema from literal rows or a single row."""
    names = _resolve_column_names(columns, schema, {})
    if rows and not isinstance(rows[0], (list, tuple)):
        rows = [rows]
    if ragged_row_numbers := [
        number for number, row in enumerate(rows, start=1) if len(row) != len(names)
    ]:
        raise RejectedBatchError(
            f"{RAGGED}: rows {ragged_row_numbers} do not have {len(names)} values"
        )
    # Infer types from the values, so that literals go through the same lossless-cast check as a DataFrame.
    try:
        arrow_table = pa.table(
            {name: [row[index] for row in rows] for index, name in enumerate(names)}
        )
    except (pa.ArrowException, OverflowError) as error:
        raise RejectedBatchError(f"{BAD_VALUE}: {error}") from error
    inferred_schema = from_arrow_schema(arrow_table.schema, prefer_timestamp_ntz=True)
    return conform_frame(
        spark.createDataFrame([tuple(row) for row in rows], inferred_schema), schema
    )


def _cast_lossless(field: StructField, target_type: DataType) -> Column:
    """Cast a column, returning null for values that do not round-trip. Strings are parsed instead."""
    value = F.col(field.name)
    if isinstance(field.dataType, StringType):
        return parse_as(value, target_type)
    return F.when(
        value.try_cast(target_type).try_cast(field.dataType) == value,
        value.try_cast(target_type),
    )


def _snake_case_headers(lines: DataFrame) -> DataFrame:
    return records.csv_headers(lines).withColumn(
        "names", F.transform("names", snake_case)
    )


def _resolve_column_names(
    columns: Sequence[str], schema: StructType, renames: Mapping[str, str]
) -> list[str]:
    names = [
        renames.get(name, name if name in schema.names else snake_case_name(name))
        for name in columns
    ]
    if unknown_columns := [name for name in names if name not in schema.names]:
        raise RejectedBatchError(
            f"{UNKNOWN_COLUMN}: {unknown_columns} are not among {schema.names}"
        )
    if len(set(names)) < len(names):
        raise RejectedBatchError(f"{REPEATED_COLUMN}: {names}")
    return names
