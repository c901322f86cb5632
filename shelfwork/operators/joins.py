"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from shelfwork.sources.workspace import materialize

BROADCAST_BYTES = 32 * 1024**2

_KEY_HASH = "_key_hash"


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on potentially skewed keys so that adaptive query execution (AQE) can split hot keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and the next operator does
    not rely on the join's partitioning. Aggregating by the same keys before or after the join would leave the
    hot key in one task. A redundant join key prevents both cases, at the cost of at most one extra shuffle of
    aggregated rows. A small lookup is still broadcast as usual.
    """
    key_hash = F.hash(F.col(keys[0]).try_cast(rows.schema[keys[0]].dataType)).alias(
        _KEY_HASH
    )
    joined = rows.select("*", key_hash).join(
        lookup.select("*", key_hash), [*keys, _KEY_HASH], how
    )
    lookup_cols = [
        name
        for name in joined.columns
        if name not in rows.columns and name != _KEY_HASH
    ]
    return joined.select(*rows.columns, *lookup_cols)


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, rows_per_salt: int
) -> DataFrame:
    """Inner-join narrow rows to a lookup of large values, salting hot keys to distribute them across tasks.

    AQE detects skew from a join's input size, so it misses keys that are skewed only in the output. Only the
    lookup rows of hot keys are replicated, once per `rows_per_salt` matches. `rows` is read twice.
    """
    salts_per_key = rows.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("_salts")
    )
    hot_keys = broadcast_if_small(materialize(salts_per_key.where(F.col("_salts") > 1)))
    salt_count = F.coalesce("_salts", F.lit(1))
    salted = rows.join(hot_keys, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*rows.columns), salt_count)
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [key, "_salt"])
        .drop("_salt")
    )


def semi_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose keys exist in `lookup`. Duplicate lookup keys do not duplicate rows; null keys never match."""
    return lookup_join(rows, lookup.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop rows whose keys exist in `lookup`. Rows with a null key are kept."""
    return lookup_join(rows, lookup.select(*keys).distinct(), keys, "left_anti")


def flag_matches(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's keys exist in `lookup`."""
    flagged_keys = lookup.select(*keys).distinct().withColumn(flag_col, F.lit(True))
    return lookup_join(rows, flagged_keys, keys, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Estimate the size in bytes by scanning `rows`, which should be materialized. Returns 0 only for empty input."""
    return rows.agg(F.sum(_value_size(F.struct("*"), rows.schema))).first()[0] or 0


def is_broadcastable(size: int) -> bool:
    """Return whether `size`, in bytes, is within the broadcast threshold."""
    return size <= BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame, size: int | None = None) -> DataFrame:
    """Add a broadcast hint if `rows` is within the broadcast threshold. Pass `size`, if known, to avoid a scan."""
    return (
        F.broadcast(rows)
        if is_broadcastable(estimate_size_bytes(rows) if size is None else size)
        else rows
    )


def force_shuffle_join(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that the next join shuffles both sides instead of broadcasting either.

    Spark estimates the size of stored data from its compressed files, which greatly underestimates sorted URLs.
    """
    return rows.hint("merge")


def _value_size(value: Column, data_type: DataType) -> Column:
    slot_bytes = F.lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (_value_size(value[field.name], field.dataType) for field in data_type),
            slot_bytes,
        )
    if isinstance(data_type, (ArrayType, BinaryType, MapType, StringType)):
        return slot_bytes + F.zeroifnull(F.octet_length(value.cast("string")))
    return slot_bytes
