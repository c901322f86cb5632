"""Hash-based prefilter that prunes infrequent items before exact counting (PCY; Park, Chen and Yu, 1995).

Items are first counted in slots keyed by their hash prefix, which shuffles about one byte per item. A slot's count is
an upper bound on the count of any item in it, so items in a slot below the threshold can be safely pruned. The filter
has no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shelfwork.llm.batches import find_run_starts
from shelfwork.llm.corpus import map_batches

MAX_COUNT = 127
# Base-2 exponents: at most 256 tasks with 64 MB of counters each, and a filter of at most 64 MB.
SLOT_BITS, RANGE_BITS, FILTER_BITS = 34, 8, 29

_MIN_RANGE_BITS = 22
_HEADROOM = 8


@dataclass(frozen=True)
class CountFilter:
    """A packed bitmap indexed by the leading `bits` bits of a hash."""

    bits: int
    flags: np.ndarray

    def admits(self, hashes: np.ndarray) -> np.ndarray:
        """Return a 0/1 mask of the hashes whose items may be frequent."""
        slots = (hashes >> np.uint64(64 - self.bits)).view(np.int64)
        return self.flags[slots >> 3] >> (slots & 7).astype(np.uint8) & 1


def fit_count_filter(
    rows: DataFrame,
    extract_items: Callable[[Iterator], Iterator],
    total: int,
    min_count: int,
) -> CountFilter | None:
    """Build a filter from the (hashes, weights) arrays that `extract_items` yields for the batches of `rows`.

    `total` is the approximate sum of all weights. Returns None if it is so large that even the average slot would
    reach the threshold, leaving nothing to prune.
    """
    threshold = min(min_count, MAX_COUNT)
    if total >= threshold << SLOT_BITS:
        return None
    bits = min(max((total * _HEADROOM // threshold).bit_length(), 8), SLOT_BITS)
    low_bits = max(bits - RANGE_BITS, min(bits, _MIN_RANGE_BITS))
    filter_bits = min(bits - 2, FILTER_BITS)

    def pre_aggregate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, weights in extract_items(batches):
            if len(hashes):
                yield _build_count_blocks(
                    (hashes >> np.uint64(64 - bits)).view(np.int64),
                    weights,
                    low_bits,
                    threshold,
                )

    def build_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (block for batch in batches for block in batch.to_pylist())
        for range_id, range_blocks in groupby(blocks, lambda block: block["range"]):
            counters = np.zeros(1 << low_bits, np.uint8)
            for block in range_blocks:
                slots, counts = _unpack(block["counts"])
                counters[slots] = np.minimum(counters[slots] + counts, threshold)
            flags = np.zeros(len(counters) >> bits - filter_bits, bool)
            flags[np.flatnonzero(counters == threshold) >> bits - filter_bits] = True
            yield pa.record_batch(
                {
                    "range": [range_id],
                    "flags": [np.packbits(flags, bitorder="little").tobytes()],
                }
            )

    blocks_df = (
        map_batches(rows, pre_aggregate, "range bigint, counts binary")
        .repartition("range")
        .sortWithinPartitions("range")
    )
    flags = np.zeros(1 << filter_bits - 3, np.uint8)
    for range_id, packed in map_batches(
        blocks_df, build_bitmaps, "range bigint, flags binary"
    ).collect():
        flags[range_id * len(packed) : (range_id + 1) * len(packed)] = np.frombuffer(
            packed, np.uint8
        )
    return CountFilter(filter_bits, flags)


def _build_count_blocks(
    slots: np.ndarray, weights: np.ndarray, low_bits: int, threshold: int
) -> pa.RecordBatch:
    """Sum a batch's weights per slot, capped at `threshold`, and encode one block per slot range."""
    entries = np.sort(slots << 8 | np.minimum(weights, threshold))
    run_starts = find_run_starts(entries >> 8)
    slots = entries[run_starts] >> 8
    counts = np.minimum(np.add.reduceat(entries & 255, run_starts), threshold)
    range_ids = slots >> low_bits
    local_slots = slots & (1 << low_bits) - 1
    bounds = [*find_run_starts(range_ids), len(slots)]
    packed = [
        _pack(local_slots[start:stop], counts[start:stop])
        for start, stop in pairwise(bounds)
    ]
    return pa.record_batch({"range": range_ids[bounds[:-1]], "counts": packed})


def _pack(slots: np.ndarray, counts: np.ndarray) -> bytes:
    """Delta-encode sorted slots and compress them with their counts. Small deltas compress well as byte planes."""
    deltas = np.diff(slots, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4)
    return zstandard.compress(deltas.T.tobytes() + counts.astype(np.uint8).tobytes(), 1)


def _unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(5, -1)
    return planes[:4].T.copy().view("<u4").cumsum(dtype=np.int64), planes[4]
