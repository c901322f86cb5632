"""Range-partition records into shards of nearly equal size, using splitters from a size-weighted sample.

Records are ordered by (key, tie). Sampled quantiles split that order into many more ranges than shards. Range sizes
are computed exactly, oversized ranges are resampled and split again, and consecutive ranges are merged into shards.
All row processing uses DataFrame expressions. Only samples and range totals are collected to the driver, and they
scale with the number of shards rather than the data size.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shelfwork.functions.logic import bisect_right
from shelfwork.llm.corpus import hash_to_uniform, unpack_row_struct, text_or_empty
from shelfwork.sources.workspace import materialize_as_table

RECORD_OVERHEAD = 8
SAMPLES_PER_RANGE = 8

Point = tuple[int, int]

_MIN_LONG = -(2**63)


def shard_documents(documents: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Shuffle documents into shards of nearly equal byte size, adding `size`, `shard` and `slot`.

    A document's size is its UTF-8 byte length (0 if null) plus `RECORD_OVERHEAD`. Identical texts are adjacent.
    """
    size = F.octet_length(text_or_empty()).cast("long") + RECORD_OVERHEAD
    return assign_range_shards(
        documents,
        num_shards,
        F.xxhash64(F.lit(seed), text_or_empty()),
        F.col("doc_id"),
        size,
    )


def assign_range_shards(
    df: DataFrame,
    num_shards: int,
    key: Column,
    tiebreaker: Column,
    size: Column,
    ranges_per_shard: int = 64,
) -> DataFrame:
    """Add `size`, `shard` (from 0) and `slot` (gapless from 0 per shard), ordered by integer `key` and `tiebreaker`.

    A shard's size deviates from the mean by at most 2 / `ranges_per_shard` of the mean, or by the largest record size.
    Rows with the same key share a shard unless their total size exceeds that tolerance. Null keys and tiebreakers sort
    first, null sizes and sizes below 1 count as 1, and rows with the same key and tiebreaker get consecutive slots in
    one shard. With fewer rows than shards, some shards are empty.
    """
    if min(num_shards, ranges_per_shard) < 1:
        raise ValueError("there must be at least one shard, of at least one range")
    point = F.struct(
        _null_to_min_long(key).alias("key"), _null_to_min_long(tiebreaker).alias("tie")
    ).alias("point")
    size = F.greatest(size.cast("long"), F.lit(1)).alias("size")
    points_df = materialize_as_table(df.select(point, size))
    total_size, max_record_size = points_df.agg(
        F.zeroifnull(F.sum("size")), F.zeroifnull(F.max("size"))
    ).first()
    splitters, range_stats = _balance_ranges(
        points_df, max(total_size, 1) / (num_shards * ranges_per_shard), max_record_size
    )

    with_range_df = df.select(F.struct("*").alias("row"), point, size).withColumn(
        "range", _range_index(splitters)
    )
    assignment = _struct_array_literal(
        _places(range_stats, len(splitters) + 1, num_shards),
        "shard int, first_slot bigint",
    )[F.col("range")]
    rank = F.row_number().over(Window.partitionBy("range").orderBy("point"))
    sharded_df = with_range_df.withColumns(
        {"shard": assignment["shard"], "slot": assignment["first_slot"] + rank - 1}
    )
    return unpack_row_struct(sharded_df, df, "size", "shard", "slot")


def _balance_ranges(
    points: DataFrame, target_size: float, max_record_size: int
) -> tuple[list[Point], list[Row]]:
    """Split ranges until no splittable range exceeds twice `target_size`. Return the splitters and range statistics."""
    splitters = sorted(
        _sample_splitters(
            points.withColumn("range", F.lit(0)), target_size, set(), draw=0
        )
    )
    while True:
        with_range_df = points.withColumn("range", _range_index(splitters))
        aggregations = [F.sum("size").alias("size"), F.count("*").alias("rows")]
        range_stats = with_range_df.groupBy("range").agg(
            *aggregations, F.min("point").alias("low"), F.max("point").alias("high")
        )
        range_stats = sorted(range_stats.collect())
        single_key_ranges = {
            stats.range for stats in range_stats if stats.low.key == stats.high.key
        }
        oversized_ranges = [
            stats
            for stats in range_stats
            if stats.low != stats.high
            and stats.size
            > max(
                2 * target_size,
                max_record_size if stats.range in single_key_ranges else 0,
            )
        ]
        if not oversized_ranges:
            return splitters, range_stats
        oversized_df = with_range_df.where(
            F.col("range").isin([stats.range for stats in oversized_ranges])
        )
        # Also split at each oversized range's last point to guarantee progress regardless of the sample.
        last_points = {
            _make_splitter(stats.high, stats.range in single_key_ranges)
            for stats in oversized_ranges
        }
        splitters = sorted(
            {
                *splitters,
                *last_points,
                *_sample_splitters(
                    oversized_df, target_size, single_key_ranges, draw=len(splitters)
                ),
            }
        )


def _sample_splitters(
    points: DataFrame, target_size: float, single_key_ranges: set[int], draw: int
) -> set[Point]:
    """Sample points in proportion to size and add a splitter wherever a range's estimated size exceeds `target_size`.

    Only `single_key_ranges` are split within a key. Elsewhere, a skewed key gets its own range.
    """
    sample_interval = target_size / SAMPLES_PER_RANGE
    sampled_df = points.where(
        hash_to_uniform("point", F.lit(draw)) * sample_interval < F.col("size")
    )
    sample = (
        sampled_df.groupBy("range", "point")
        .agg(F.sum(F.greatest("size", F.lit(sample_interval))))
        .collect()
    )
    splitters = set()
    for range_id, range_rows in groupby(sorted(sample), key=lambda row: row.range):
        weights, running_size = Counter(), 0.0
        for _, point, weight in range_rows:
            weights[_make_splitter(point, range_id in single_key_ranges)] += weight
        for (key, tiebreaker), weight in weights.items():
            if running_size + weight > target_size:
                splitters.add((key, tiebreaker))
                running_size = 0.0
            if (
                weight > target_size
                and range_id not in single_key_ranges
                and key < -_MIN_LONG - 1
            ):
                splitters.add((key + 1, _MIN_LONG))
            running_size += weight
    return splitters


def _make_splitter(point: Row, within_key: bool) -> Point:
    return point.key, point.tie if within_key else _MIN_LONG


def _places(
    range_stats: Sequence[Row], num_ranges: int, num_shards: int
) -> list[tuple[int, int]]:
    """Return (shard, first slot) for each range, assigning it to the shard that contains its midpoint."""
    total_size = sum(stats.size for stats in range_stats)
    assignments = [(0, 0)] * num_ranges
    next_slot = [0] * num_shards
    cumulative_size = 0
    for stats in range_stats:
        shard = (2 * cumulative_size + stats.size) * num_shards // (2 * total_size)
        assignments[stats.range] = shard, next_slot[shard]
        next_slot[shard] += stats.rows
        cumulative_size += stats.size
    return assignments


def _range_index(splitters: Sequence[Point]) -> Column:
    return bisect_right(
        _struct_array_literal(splitters, "key bigint, tie bigint"),
        len(splitters),
        F.col("point"),
    )


def _struct_array_literal(values: Sequence[tuple], schema: str) -> Column:
    """Build an array of structs that the optimizer constant-folds into a single literal."""
    field_names = [field.split()[0] for field in schema.split(", ")]
    return F.from_json(
        F.lit(json.dumps([dict(zip(field_names, value)) for value in values])),
        f"array<struct<{schema}>>",
    )


def _null_to_min_long(value: Column) -> Column:
    return F.coalesce(value.cast("long"), F.lit(_MIN_LONG))
