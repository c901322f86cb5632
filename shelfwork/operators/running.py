"""Compute row numbers and running totals over large or skewed groups.

A plain window processes each group in a single task. This module uses sampled boundaries to range-partition the rows
into evenly sized slices, runs the window per (slice, group), and adds offsets from preceding slices for groups that
span several. Slices are assigned by a column expression, so the rows are shuffled only once.

Sort order is ascending with nulls first; use `descending_sort_key` and `nulls_last` for other orderings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shelfwork.functions.logic import bisect_right
from shelfwork.sources.workspace import materialize

_SAMPLES_PER_SLICE = 20


def descending_sort_key(value: Column | str) -> Column:
    """Build a sort key that orders numbers descending, with nulls last."""
    return nulls_last(F.negative(value))


def nulls_last(value: Column | str) -> Column:
    """Build a sort key that orders values ascending, with nulls last."""
    return F.named_struct(F.lit("missing"), F.isnull(value), F.lit("value"), value)


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    amount: Column,
    slices: int | None = None,
) -> DataFrame:
    """Add a 1-based `position`, the inclusive `running_total` of `amount`, and `group_total`.

    Null amounts count as zero and ties accumulate row by row. Rows that tie on all of `order_by` share a
    slice, so `order_by` should end with tie-breaker columns. `slices` defaults to the session's number of
    shuffle partitions. The input is eagerly checkpointed and sampled when this function is called.
    """
    checkpointed = materialize(df)
    value = F.coalesce(amount, F.lit(0))
    slices = slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_key = F.struct(
        _assign_slice(checkpointed, group_by, order_by, slices).alias("_slice"),
        *group_by,
    )
    keyed_df = checkpointed.withColumn("_piece", partition_key)

    window = Window.partitionBy("_piece").orderBy(*order_by)
    partial_totals = keyed_df.select(
        "*",
        F.row_number().over(window).cast("long").alias("_position"),
        F.sum(value)
        .over(window.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        .alias("_running"),
        F.sum(value)
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("_total"),
    )
    # Only groups that contain a range boundary are sliced, so at most two rows per slice are broadcast.
    return partial_totals.join(
        F.broadcast(_compute_slice_offsets(keyed_df, group_by, value)), "_piece", "left"
    ).select(
        *df.columns,
        (F.col("_position") + F.coalesce("_rows_before", F.lit(0))).alias("position"),
        (F.col("_running") + F.coalesce("_total_before", F.lit(0))).alias(
            "running_total"
        ),
        F.coalesce("_group_total", "_total").alias("group_total"),
    )


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
    slices: int | None = None,
) -> DataFrame:
    """Add a 1-based bigint row number within each group. If `group_by` is empty, number all rows globally."""
    numbered = running_totals(df, group_by, order_by, F.lit(0), slices)
    return numbered.select(*df.columns, F.col("position").alias(output_col))


def _assign_slice(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    slices: int,
) -> Column:
    """Sample range boundaries and return each row's slice index. Groups without a boundary are small and get null."""
    key = F.named_struct(
        *(
            arg
            for n, value in enumerate([*group_by, *order_by])
            for arg in (F.lit(f"key{n}"), value)
        )
    )
    group_hash = F.xxhash64(F.lit(0), *group_by)
    fraction = min(slices * _SAMPLES_PER_SLICE / max(df.count(), 1), 1.0)
    sample = df.sample(fraction, seed=0).select(
        key.alias("key"), group_hash.alias("of")
    )
    sorted_sample = (
        sample.repartition(1)
        .sortWithinPartitions("key")
        .select(F.to_json("key"), "of")
        .collect()
    )
    bounds = sorted_sample[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    keys = F.from_json(
        F.lit(f"[{','.join(text for text, _ in bounds)}]"),
        ArrayType(sample.schema["key"].dataType),
    )
    return F.when(
        group_hash.isin(list({bound.of for bound in bounds})),
        bisect_right(keys, len(bounds), key),
    )


def _compute_slice_offsets(
    keyed_df: DataFrame, group_by: Sequence[str], value: Column
) -> DataFrame:
    """Compute the preceding row count, preceding total and group total for each slice of a sliced group.

    The window runs after aggregation, on only one row per slice and group.
    """
    grouped = keyed_df.groupBy(
        F.when(F.col("_piece._slice").isNotNull(), F.col("_piece")).alias("_piece")
    )
    partition_cols = F.isnull("_piece"), *(F.col("_piece")[name] for name in group_by)
    window = Window.partitionBy(*partition_cols).orderBy("_piece._slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return grouped.agg(F.count("*").alias("_size"), F.sum(value).alias("_sum")).select(
        "_piece",
        F.sum("_size").over(preceding_window).alias("_rows_before"),
        F.sum("_sum").over(preceding_window).alias("_total_before"),
        F.sum("_sum").over(full_window).alias("_group_total"),
    )
