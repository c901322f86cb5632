"""Helpers for building predicates and avoiding repeated evaluation of expensive expressions."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def before(timestamp_col: str, cutoff_date: date) -> Column:
    """Check whether a `timestamp_ntz` column precedes the start of `cutoff_date`. Supports predicate pushdown."""
    return F.col(timestamp_col) < F.lit(cutoff_date).cast("timestamp_ntz")


def compute_once(value: Column) -> Column:
    """Add an optimizer barrier so downstream filters read the computed column instead of inlining its expression."""
    return F.explode(F.array(value))


def bind_value(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`, which may reference it repeatedly, including inside a lambda."""
    return F.transform(F.array(value), func)[0]


def bisect_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements <= `value` in an ascending array of known length, using binary search."""
    strides = F.array(*(F.lit(2**bit) for bit in range(length.bit_length(), -1, -1)))

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)
