"""Insert, upsert, update and delete as DataFrame transformations. The caller is responsible for writing the result.

A key containing a null never matches, so such batch records are always inserted. Existing rows with duplicate
keys are not deduplicated. `order` lists the columns that define the order of records within the batch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.logic import all_of
from shelfwork.operators.dedupe import first_per_key
from shelfwork.operators.joins import (
    broadcast_if_small,
    lookup_join,
    estimate_size_bytes,
)
from shelfwork.sources.workspace import materialize


def rows_to_insert(
    table: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the rows to append for an insert-or-ignore: the first record per new key, plus all null-key records."""
    deduplicated = materialize(
        first_per_key(batch.where(_keys_not_null(keys)), keys, order).select(
            *table.columns
        )
    )
    new_rows = _drop_existing_keys(
        deduplicated, estimate_size_bytes(deduplicated), table, keys
    )
    return new_rows.unionByName(
        batch.where(~_keys_not_null(keys)).select(*table.columns)
    ).select(*table.columns)


def upsert(
    table: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    supplied: str | None = None,
) -> DataFrame:
    """Return the table with the batch upserted, as if its records were applied sequentially.

    `supplied` names an array column that lists the columns each record sets; by default all columns are set.
    An explicit null overwrites the existing value. A small batch is broadcast to avoid shuffling the table.
    """
    value_cols = [name for name in table.columns if name not in keys]
    sort_key = F.struct(*order, *value_cols)

    def get_last_supplied_value(name: str) -> Column:
        """Return the last supplied value, wrapped in a struct to distinguish an explicit null from an unset column."""
        ordering = (
            F.when(F.array_contains(supplied, name), sort_key) if supplied else sort_key
        )
        return F.max_by(F.struct(F.col(name).alias("value")), ordering).alias(name)

    keyed_rows = batch.where(_keys_not_null(keys))
    changes = materialize(
        keyed_rows.groupBy(*keys).agg(
            F.struct(*map(get_last_supplied_value, value_cols)).alias("_new")
        )
    )
    size = estimate_size_bytes(changes)
    new_values = {name: F.col("_new")[name] for name in value_cols}
    updated = table.join(
        broadcast_if_small(changes, size), list(keys), "left"
    ).withColumns(
        {
            name: F.when(wrapped.isNotNull(), wrapped["value"]).otherwise(F.col(name))
            for name, wrapped in new_values.items()
        }
    )
    inserted = _drop_existing_keys(changes, size, table, keys).withColumns(
        {name: new_values[name]["value"] for name in value_cols}
    )
    null_key_rows = batch.where(~_keys_not_null(keys))
    return (
        updated.select(*table.columns)
        .union(inserted.select(*table.columns))
        .union(null_key_rows.select(*table.columns))
    )


def update_where(
    table: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> DataFrame:
    """Update rows where the condition is true. All assignments are evaluated against the original row."""
    return table.withColumns(
        {
            name: F.when(
                condition, value.cast(table.select(name).schema[0].dataType)
            ).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where the condition is true. Rows where it is null are kept."""
    return table.where(~condition.eqNullSafe(True))


def _keys_not_null(keys: Sequence[str]) -> Column:
    return all_of(F.col(key).isNotNull() for key in keys)


def _drop_existing_keys(
    incoming: DataFrame, size: int, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop incoming rows whose keys exist in the table. Semi-join first so that only matching keys are deduplicated."""
    incoming_keys = broadcast_if_small(incoming.select(*keys), size)
    existing_keys = lookup_join(
        table.select(*keys), incoming_keys, keys, "left_semi"
    ).distinct()
    return incoming.join(existing_keys, list(keys), "left_anti")
