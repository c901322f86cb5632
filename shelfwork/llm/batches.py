"""Array helpers for tasks that process text in Arrow batches."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MAX_TEXT_BYTES = 4 * 1024**2


def split_batches(
    batches: Iterable[pa.RecordBatch],
    text_bytes: int = MAX_TEXT_BYTES,
    rows: int = 10_000,
) -> Iterator:
    """Split batches to at most `rows` rows and `text_bytes` bytes of `text`. An oversized text gets its own batch."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        for start, stop in iter_batch_ranges(sizes, text_bytes, rows):
            yield batch.slice(start, stop - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch],
    text_bytes: int = MAX_TEXT_BYTES,
    rows: int = 100_000,
) -> Iterator:
    """Like `split_batches`, but also merge adjacent batches up to the limits, for tasks that aggregate per batch."""
    buffer, buffered_bytes, buffered_rows = [], 0, 0
    for batch in split_batches(batches, text_bytes, rows):
        batch_bytes = pc.sum(pc.binary_length(batch["text"]), min_count=0).as_py()
        if buffer and (
            buffered_bytes + batch_bytes > text_bytes
            or buffered_rows + len(batch) > rows
        ):
            yield pa.concat_batches(buffer)
            buffer, buffered_bytes, buffered_rows = [], 0, 0
        buffer.append(batch)
        buffered_bytes = buffered_bytes + batch_bytes
        buffered_rows = buffered_rows + len(batch)
    if buffer:
        yield pa.concat_batches(buffer)


def with_memory_release(
    func: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a batch function to call `release_memory` after its last batch."""

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return wrapper


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_batch_ranges(
    sizes: np.ndarray, max_size: int, rows: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive (start, stop) ranges within the `rows` and `max_size` limits, each with at least one item."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop_by_size = (
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1
        )
        stop = min(max(stop_by_size, start + 1), start + rows)
        yield start, stop
        start = stop


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words for a batch of texts. Text i has words `distinct[codes[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        words = token_lists.flatten()
        is_word = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[
            lengths_to_offsets(pc.list_value_length(token_lists).to_numpy())
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def spellings(self) -> list[bytes]:
        """Return the distinct words as bytes, which are not guaranteed to be valid UTF-8."""
        return (
            self.distinct.cast(pa.large_binary())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.spellings()),
            np.uint64,
            len(self.distinct),
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine integer columns into one 64-bit hash per row. Column order matters."""
    state = np.uint64(0)
    for column in columns:
        # The increment, multipliers and shifts come from the SplitMix64 generator.
        state = (state ^ column.astype(np.uint64, copy=False)) + np.uint64(
            0x9E3779B97F4A7C15
        )
        state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        state ^= state >> np.uint64(31)
    return state


def to_binary_column(values: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Serialize each matrix row, or each segment of a flat array delimited by `offsets`, as one binary value."""
    if offsets is None:
        offsets = np.arange(len(values) + 1) * values.shape[1]
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def binary_column_to_matrix(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> np.ndarray:
    """Deserialize a non-empty column of equal-length binary values into the rows of a matrix."""
    return np.frombuffer(
        b"".join(column.to_numpy(zero_copy_only=False)), dtype
    ).reshape(len(column), -1)
