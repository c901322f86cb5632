"""Large count tables, aggregated through a shuffle, stored as sorted hash arrays, and memory-mapped for lookups.

Rows are pre-aggregated within each task batch and shuffled as compressed blocks, one per batch and shard. Rows are
sharded by the hash of their full key, so frequent words do not cause skew. A batch emits at most `FAN_OUT` blocks. If
a table has more shards, blocks are first routed to spans (ranges of shards), then aggregated and repartitioned.

Each shard is one Arrow file of sorted hashes. The top 16 bits of a hash are implied by a bucket directory and the next
32 are stored, giving a false positive rate of 1 in 2**28 for lookups among a million entries. Value rows are
dictionary-encoded, since nearly all entries share a few distinct ones.
"""

from __future__ import annotations

import os
import shutil
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.llm import task_files
from shelfwork.llm.batches import combine_hashes, lengths_to_offsets, find_run_starts

BLOCK_DDL = "shard bigint, rows bigint, keys bigint, widths binary, payload binary"
# Statistics of the first value column: number of entries equal to 1, 2, 3 and 4, number of nonzero entries, and sum.
SUMMARY_FIELDS = ("ones", "twos", "threes", "fours", "entries", "total")
FAN_OUT = 512

_ROWS_PER_BATCH = 2_000_000
_BLOCK_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "rows": pa.int64(),
        "keys": pa.int64(),
        "widths": pa.binary(),
        "payload": pa.binary(),
    }
)


@dataclass(frozen=True)
class Counts:
    """Columnar unsigned `keys` and `values`, with one row per key, sorted by key hash."""

    hashes: np.ndarray
    keys: list[np.ndarray]
    values: list[np.ndarray]

    @classmethod
    def summed(cls, keys: Sequence[np.ndarray], values: Sequence[np.ndarray]) -> Counts:
        """Group by key and sum the values."""
        hashes = combine_hashes(keys)
        order = hashes.argsort()
        starts = find_run_starts(hashes[order])
        sums = [
            downcast_unsigned(np.add.reduceat(value[order], starts, dtype=np.uint64))
            for value in values
        ]
        unique_indices = order[starts]
        return cls(
            hashes[unique_indices],
            [downcast_unsigned(key[unique_indices]) for key in keys],
            sums,
        )

    @classmethod
    def from_blocks(cls, blocks: pa.Table) -> Counts:
        """Decode blocks and sum their values by key. Requires at least one block."""
        columns = [
            np.concatenate(chunks) for chunks in zip(*map(_decode, blocks.to_pylist()))
        ]
        num_key_columns = blocks["keys"][0].as_py()
        return cls.summed(columns[:num_key_columns], columns[num_key_columns:])

    def to_blocks(self, shards: int, span: int | None = None) -> pa.Table:
        """Partition the rows into one block per `span` shards, keyed by the first shard of the span.

        `span` defaults to the largest of `spans(shards)`. Each block is sorted by its first key column, which is then
        delta-encoded to keep its values small.
        """
        span = np.uint64(span or spans(shards)[0])
        shard = downcast_unsigned(self.hashes % np.uint64(shards) // span * span)
        order = self.keys[0].argsort()
        order = order[shard[order].argsort(kind="stable")]
        blocks = []
        for indices in np.split(order, find_run_starts(shard[order]))[1:]:
            first_key, *other_columns = (
                column[indices] for column in (*self.keys, *self.values)
            )
            encoded = _encode(
                [np.diff(first_key, prepend=first_key.dtype.type(0)), *other_columns]
            )
            blocks.append(
                {
                    "shard": int(shard[indices[0]]),
                    "rows": len(indices),
                    "keys": len(self.keys),
                    **encoded,
                }
            )
        return pa.Table.from_pylist(blocks, _BLOCK_ARROW_SCHEMA)


@dataclass(frozen=True)
class HashTable:
    """A table mapping hashes to `width` unsigned values, stored as `shards` files in a shared `folder`."""

    folder: str
    shards: int
    width: int

    def build(
        self,
        blocks: DataFrame,
        finalize: Callable[[int, Counts], tuple[list, pa.Table | None]],
    ) -> DataFrame:
        """Lazily aggregate `blocks` and write each shard. Nothing is written until the result is evaluated.

        `finalize` takes a shard ID and its counts, and returns the values to store and optional blocks for a
        downstream table. The returned DataFrame contains those blocks.
        """

        def merge_shard(key: tuple, group: pa.Table) -> pa.Table:
            shard = key[0].as_py()
            data_blocks = group.drop_null()
            output_blocks = None
            hashes = np.zeros(0, np.uint64)
            values = [np.zeros(0, np.uint8)] * self.width
            if len(data_blocks):
                counts = Counts.from_blocks(data_blocks)
                hashes, (values, output_blocks) = counts.hashes, finalize(shard, counts)
            self.write_shard(shard, hashes, values)
            return (
                _BLOCK_ARROW_SCHEMA.empty_table()
                if output_blocks is None
                else output_blocks
            )

        for span in spans(self.shards)[1:]:
            # Rebalancing co-locates each span's blocks while still splitting large spans across tasks.
            rebalanced = blocks.hint("rebalance", "shard").sortWithinPartitions("shard")
            blocks = rebalanced.mapInArrow(
                partial(_reshard_blocks, self.shards, span), BLOCK_DDL
            )
        # Write a file for empty shards too, so that a missing file is always an error.
        all_shards = blocks.sparkSession.range(self.shards).toDF("shard")
        return (
            blocks.unionByName(all_shards, allowMissingColumns=True)
            .groupBy("shard")
            .applyInArrow(merge_shard, BLOCK_DDL)
        )

    def summary(self, spark: SparkSession) -> dict[str, int]:
        """Sum the `SUMMARY_FIELDS` statistics stored in each shard's metadata."""

        def read_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in (
                shard for batch in batches for shard in batch["id"].to_pylist()
            ):
                with task_files.open_file(f"{self.folder}/{shard}.arrow") as file:
                    metadata = pa.ipc.open_file(file).schema.metadata
                yield pa.record_batch(
                    {name: [int(metadata[name.encode()])] for name in SUMMARY_FIELDS}
                )

        stats = spark.range(self.shards).mapInArrow(
            read_stats, ", ".join(f"{name} bigint" for name in SUMMARY_FIELDS)
        )
        return (
            stats.agg(*(F.sum(name).alias(name) for name in SUMMARY_FIELDS))
            .first()
            .asDict()
        )

    def write_shard(
        self, shard: int, hashes: np.ndarray, values: Sequence[np.ndarray]
    ) -> None:
        """Write sorted hashes and their values to a shard file. Rewriting a shard is an idempotent overwrite."""
        buckets, remainders = _split_hashes(hashes)
        bucket_offsets = downcast_unsigned(
            lengths_to_offsets(np.bincount(buckets, minlength=2**16))
        )
        _, unique_indices, codes = np.unique(
            combine_hashes(values), return_index=True, return_inverse=True
        )
        arrays = [
            bucket_offsets,
            remainders,
            downcast_unsigned(codes),
            *(value[unique_indices] for value in values),
        ]
        counts = values[0]
        summary = [
            *((counts == n).sum() for n in (1, 2, 3, 4)),
            np.count_nonzero(counts),
            counts.sum(dtype=np.uint64),
        ]
        columns = {
            str(n): pa.LargeListArray.from_arrays([0, len(array)], array)
            for n, array in enumerate(arrays)
        }
        batch = pa.record_batch(
            columns, metadata=dict(zip(SUMMARY_FIELDS, map(str, summary)))
        )
        with task_files.create(f"{self.folder}/{shard}.arrow") as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write(batch)


class MemoryMappedTable:
    """A worker's memory-mapped view of a `HashTable`. Workers on the same host share the OS page cache.

    Only files on a mounted filesystem can be mapped. For other storage, an executor copies each shard to its local
    file cache on first access; the shared table remains the source of truth.
    """

    def __init__(self, table: HashTable) -> None:
        self.table = table
        self.mapped: dict[int, list[np.ndarray]] = {}

    def lookup(self, keys: Iterable[np.ndarray]) -> list[np.ndarray]:
        """Return the value columns for the given key columns, with zeros for missing keys."""
        hashes, inverse = np.unique(combine_hashes(keys), return_inverse=True)
        shards = downcast_unsigned(hashes % np.uint64(self.table.shards))
        order = shards.argsort(kind="stable")
        result = np.zeros((self.table.width, len(hashes)), np.uint64)
        for indices in np.split(order, find_run_starts(shards[order]))[1:]:
            bucket_offsets, remainders, codes, *values = self._arrays(
                int(shards[indices[0]])
            )
            matches, positions = _search_buckets(
                bucket_offsets, remainders, hashes[indices]
            )
            hit_indices = indices[matches]
            hit_codes = codes[positions].astype(np.intp)
            for column, value in zip(result, values):
                column[hit_indices] = value[hit_codes]
        return [downcast_unsigned(column)[inverse] for column in result]

    def _arrays(self, shard: int) -> list[np.ndarray]:
        if shard not in self.mapped:
            with pa.memory_map(
                _ensure_local_file(f"{self.table.folder}/{shard}.arrow")
            ) as file:
                self.mapped[shard] = [
                    column.values.to_numpy()
                    for column in pa.ipc.open_file(file).get_batch(0)
                ]
        return self.mapped[shard]


def spans(shards: int) -> list[int]:
    """Return the number of shards a block covers at each shuffle stage. The last is always 1."""
    widths = [1]
    while widths[0] * FAN_OUT < shards:
        widths.insert(
            0, min(widths[0] * FAN_OUT, -(-shards // (FAN_OUT * widths[0])) * widths[0])
        )
    return widths


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast unsigned integers to the smallest dtype that can hold them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)


def _ensure_local_file(uri: str) -> str:
    if task_files.is_mounted(uri):
        return task_files.resolve_filesystem(uri)[1]
    cache_path = SparkFiles.get("/".join(uri.split("/")[-2:]))
    if not os.path.exists(cache_path):
        with task_files.open_file(uri) as source, task_files.create(
            cache_path
        ) as destination:
            shutil.copyfileobj(source, destination)
    return cache_path


def _reshard_blocks(
    shards: int, span: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (block for batch in batches for block in batch.to_pylist())
    for _, span_blocks in groupby(blocks, lambda block: block["shard"]):
        for first_block in span_blocks:
            buffer = [first_block]
            num_rows = first_block["rows"]
            while num_rows < _ROWS_PER_BATCH and (block := next(span_blocks, None)):
                buffer.append(block)
                num_rows += block["rows"]
            merged = Counts.from_blocks(
                pa.Table.from_pylist(buffer, _BLOCK_ARROW_SCHEMA)
            )
            yield from merged.to_blocks(shards, span).to_batches()


def _split_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (hashes >> np.uint64(48)).astype(np.intp), (hashes >> np.uint64(16)).astype(
        np.uint32
    )


def _search_buckets(
    offsets: np.ndarray, remainders: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run a vectorized binary search in each hash's bucket. Return the match indices in `hashes` and `remainders`."""
    buckets, targets = _split_hashes(hashes)
    low = offsets[buckets].astype(np.intp)
    end = offsets[buckets + 1].astype(np.intp)
    for bit in reversed(range(int((end - low).max()).bit_length())):
        probe = low + (2**bit - 1)
        low += (
            (probe < end) & (remainders.take(probe, mode="clip") < targets)
        ) * 2**bit
    in_bounds = np.flatnonzero(low < end)
    matches = in_bounds[remainders[low[in_bounds]] == targets[in_bounds]]
    return matches, low[matches]


def _encode(columns: Sequence[np.ndarray]) -> dict[str, bytes]:
    """Compress columns with separate entropy coding for each byte plane, since high bytes are mostly zero."""
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for plane in (
        plane
        for column in columns
        for plane in column.view(np.uint8).reshape(len(column), -1).T
    ):
        chunks += [
            compressor.compress(plane.tobytes()),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return {
        "widths": bytes(column.itemsize for column in columns),
        "payload": b"".join(chunks) + compressor.flush(),
    }


def _decode(block: dict) -> list[np.ndarray]:
    widths = list(block["widths"])
    num_rows = block["rows"]
    planes = np.frombuffer(
        zstandard.decompress(block["payload"], sum(widths) * num_rows), np.uint8
    ).reshape(-1, num_rows)
    deltas, *rest = (
        part.T.copy().view(f"u{len(part)}").ravel()
        for part in np.split(planes, np.cumsum(widths)[:-1])
    )
    return [deltas.cumsum(dtype=deltas.dtype), *rest]
