"""Split a long job into work units that are committed one at a time, limiting the work lost to an interruption."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.running import running_totals
from shelfwork.sources.workspace import materialize_as_table

UNIT_BYTES = 256 * 1024**3

_SKETCH_ROWS_PER_SHARD = 1000


@dataclass(frozen=True)
class WorkUnitLimits:
    """Limits on the work lost to an interruption: `unit_sites` sites, and `unit_bytes` of either pages or images.

    Before any site is processed, body sizes in the fetch log are measured in batches of `unit_fetches`.
    """

    unit_bytes: int = UNIT_BYTES
    unit_sites: int = 100_000
    unit_fetches: int = 5_000_000

    def __post_init__(self) -> None:
        if min(self.unit_bytes, self.unit_sites, self.unit_fetches) < 1:
            raise ValueError("a unit has at least one byte, one site and one fetch")


DEFAULT_LIMITS = WorkUnitLimits()
SINGLE_SITE_LIMITS = WorkUnitLimits(unit_sites=1)


def pack_work_units(sites: DataFrame, limits: WorkUnitLimits) -> Iterator[DataFrame]:
    """Pack materialized (url, bytes) rows in URL order into units within `limits`. An oversized site gets its own."""
    site_count, total_bytes = sites.agg(F.count("*"), F.sum("bytes")).first()
    if site_count <= limits.unit_sites and (total_bytes or 0) <= limits.unit_bytes:
        yield from [sites] if site_count else []
        return
    # Bucket by start offset in steps of half the byte limit, so the small sites in a bucket fit within the full limit.
    # A site larger than half the limit is always last in its bucket and gets its own unit.
    half_limit = max(limits.unit_bytes // 2, 1)
    bucket = f"(running_total - bytes) div {half_limit} + (position - 1) div {limits.unit_sites}"
    totals = running_totals(sites, [], ["url"], F.col("bytes"))
    packed = materialize_as_table(
        totals.selectExpr(
            "url", "bytes", f"2 * ({bucket}) + int(bytes > {half_limit}) AS unit"
        )
    )
    unit_id = -1
    while (
        unit_id := packed.where(F.col("unit") > unit_id).agg(F.min("unit")).first()[0]
    ) is not None:
        yield packed.where(F.col("unit") == unit_id).drop("unit")


def split_into_shards(
    df: DataFrame, key_column: str, size_column: str, max_size: int
) -> list[DataFrame]:
    """Hash-partition a materialized DataFrame into shards of up to roughly `max_size`. Empty input gives no shards."""
    row_count, total_size = df.agg(F.count("*"), F.sum(size_column)).first()
    num_shards = min(max(-(-(total_size or 0) // max_size), 1), row_count)
    return [
        df.where(F.pmod(F.xxhash64(key_column), F.lit(num_shards)) == shard)
        for shard in range(num_shards)
    ]


def split_into_ranges(df: DataFrame, max_rows: int) -> list[tuple[int, int]]:
    """Split a column of distinct integers into inclusive (first, last) ranges of up to roughly `max_rows` values."""
    column = df.columns[0]
    row_count, min_value, max_value = df.agg(
        F.count("*"), F.min(column), F.max(column)
    ).first()
    num_ranges = -(-row_count // max_rows)
    if num_ranges < 2:
        return [(min_value, max_value)] * num_ranges
    quantiles = [index / num_ranges for index in range(1, num_ranges)]
    boundaries = df.agg(
        F.percentile_approx(column, quantiles, num_ranges * _SKETCH_ROWS_PER_SHARD)
    ).first()[0]
    return [
        (low + 1, high)
        for low, high in pairwise(sorted({min_value - 1, *boundaries, max_value}))
    ]
