"""Filter wide rows by a key list that is too large to broadcast, without shuffling the rows.

A size-limited Bloom filter approximates the list. False positives are detected using only the keys and corrected with
a much smaller list, so results are exact. A key list is a single-column DataFrame whose column is the join key.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.logic import all_of
from shelfwork.operators.joins import is_broadcastable, estimate_size_bytes
from shelfwork.sources.workspace import materialize

FILTER_BYTES = 256 * 1024**2
BITS_PER_KEY = 16

_WORDS = tuple(f"_word{index}" for index in range(8))
_BLOCK_BITS = 64 * len(_WORDS)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. Each key sets `probes` bits in one block, so a membership test is one broadcast join."""

    table: DataFrame
    key: str
    blocks: int
    probes: int
    seed: int

    @classmethod
    def of(cls, keys: DataFrame, seed: int = 0) -> BloomFilter:
        """Build a filter from materialized keys. Its size is capped at `FILTER_BYTES`, at the cost of more false positives."""
        count, key = max(keys.count(), 1), keys.columns[0]
        blocks = math.ceil(min(count * BITS_PER_KEY, FILTER_BYTES * 8) / _BLOCK_BITS)
        probes = min(
            max(round(math.log(2) * blocks * _BLOCK_BITS / count), 1), len(_WORDS)
        )
        words = (
            F.bit_or(mask).alias(word)
            for word, mask in _probe_masks(key, probes, seed).items()
        )
        table = keys.groupBy(_block(key, blocks, seed).alias("_block")).agg(*words)
        return cls(materialize(table), key, blocks, probes, seed)

    def flag(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column that is true for every key in the filter, with a false positive rate of about 0.1%."""
        join_condition = _block(self.key, self.blocks, self.seed) == F.col("_block")
        masks = _probe_masks(self.key, self.probes, self.seed)
        is_hit = all_of(
            F.col(word).bitwiseAND(mask).eqNullSafe(mask)
            for word, mask in masks.items()
        )
        return (
            rows.join(F.broadcast(self.table), join_condition, "left")
            .withColumn(name, is_hit)
            .drop("_block", *_WORDS)
        )

    def hits(self, rows: DataFrame) -> DataFrame:
        """Keep the rows whose key might be in the filter."""
        return self.flag(rows, "_hit").where("_hit").drop("_hit")


def drop_keys(
    rows: DataFrame, excluded_keys: DataFrame, wanted: DataFrame
) -> DataFrame:
    """Anti-join `rows` with `excluded_keys`. Every other key in `rows` must be in `wanted`.

    The first Bloom filter holds the excluded keys, and the second holds the first's false positives. A key that matches
    only the first is definitely excluded. The few excluded keys that match both are broadcast. If even those are too
    large to broadcast, the rows are scanned again and those matching both filters go through an exact shuffle join.
    """
    key = excluded_keys.columns[0]
    excluded_keys = materialize(excluded_keys)
    if is_broadcastable(estimate_size_bytes(excluded_keys)):
        return rows.join(F.broadcast(excluded_keys), key, "left_anti")

    exclusion_filter = BloomFilter.of(excluded_keys, seed=1)
    false_positive_filter = BloomFilter.of(
        materialize(exclusion_filter.hits(wanted)), seed=2
    )
    flagged = false_positive_filter.flag(
        exclusion_filter.flag(rows, "_suspect"), "_doubtful"
    )
    ambiguous_keys = materialize(false_positive_filter.hits(excluded_keys))
    if is_broadcastable(estimate_size_bytes(ambiguous_keys)):
        filtered = flagged.where("NOT _suspect OR _doubtful").join(
            F.broadcast(ambiguous_keys), key, "left_anti"
        )
    else:
        false_positives = flagged.where("_suspect AND _doubtful").join(
            ambiguous_keys, key, "left_anti"
        )
        filtered = false_positives.unionByName(flagged.where("NOT _suspect"))
    return filtered.drop("_suspect", "_doubtful")


def keep_keys(rows: DataFrame, wanted: DataFrame, size: int | None = None) -> DataFrame:
    """Semi-join `rows` with the materialized key list `wanted`. Pass the list's `size` in bytes if known."""
    key = wanted.columns[0]
    if is_broadcastable(estimate_size_bytes(wanted) if size is None else size):
        return rows.join(F.broadcast(wanted), key, "left_semi")
    candidates = BloomFilter.of(wanted).hits(rows.where(F.col(key).isNotNull()))
    return drop_keys(
        candidates, candidates.select(key).join(wanted, key, "left_anti"), wanted
    )


def _block(key: str, blocks: int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(2 * seed), key), F.lit(blocks))


def _probe_masks(key: str, probes: int, seed: int) -> dict[str, Column]:
    """Build masks that set one bit in each of `probes` consecutive words, using six hash bits per word."""
    key_hash = F.xxhash64(F.lit(2 * seed + 1), key)
    masks = {}
    for index, word in enumerate(_WORDS):
        bit = F.shiftright(key_hash, 6 * index).bitwiseAND(63).cast("int")
        is_probed = (F.shiftrightunsigned(key_hash, 6 * len(_WORDS)) + index) % len(
            _WORDS
        ) < probes
        masks[word] = F.call_function("shiftleft", is_probed.cast("long"), bit)
    return masks
