"""Prefix-free parsing of word sequences (Boucher et al., 2019), used to deduplicate repeated passages before counting.

A *trigger* is a window of words whose hash is divisible by a given modulus. A chunk spans from one trigger to the end
of the next, so a passage produces the same chunks wherever it occurs, and adjacent chunks overlap by one window. Any
phrase of up to window + 1 words is fully contained in the chunk where it starts before the trailing overlap.

Texts are lower-cased (A-Z only). Punctuation becomes the token `PHRASE_BREAK`, which never appears in a phrase.
A line break ends a chunk.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.batches import (
    EncodedWords,
    split_batches,
    combine_hashes,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from shelfwork.llm.corpus import map_batches, text_or_empty

PHRASE_BREAK = "."
UNKNOWN_LANGUAGE = "und"
STRETCH_BYTES = 64 * 1024
BATCH_BYTES = 2 * 1024**2

_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + b",;:!?\x0b\x0c\r",
    string.ascii_lowercase.encode() + b".....\n\n\n",
)


def build_chunk_dictionary(
    documents: DataFrame, window: int, spacing: int
) -> DataFrame:
    """Parse each `text` in full and return the distinct chunks per `lang` as (lang, text, own, frequency).

    A chunk's `text` is its words joined by spaces, and `own` is the number of words before its overlap with the next
    chunk. Triggers are `spacing` words apart on average. Lines are also split every `STRETCH_BYTES` with the same
    overlap, which bounds the size of chunks and per-task arrays even for very long or repetitive texts.
    """
    if min(window, spacing) < 1:
        raise ValueError("the window and the spacing are at least one word")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segments in split_batches(
            (_split_into_segments(batch, window) for batch in batches),
            BATCH_BYTES,
            rows=100_000,
        ):
            yield _split_into_chunks(segments, window, spacing)

    texts_df = documents.select(
        F.coalesce("lang", F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        text_or_empty().alias("text"),
    )
    chunks_df = map_batches(texts_df, parse, "lang string, text string, own bigint")
    return chunks_df.groupBy("lang", "text", "own").agg(F.count("*").alias("frequency"))


@dataclass(frozen=True)
class PhraseOccurrences:
    """Occurrences of phrases of a given `length`: their word offsets in the batch, chunk indices and hashes."""

    length: int
    starts: np.ndarray
    chunks: np.ndarray
    hashes: np.ndarray


def iter_phrase_occurrences(
    words: EncodedWords,
    own: np.ndarray,
    seeds: np.ndarray,
    longest: int,
    hash_filter: Callable[[np.ndarray], np.ndarray] | None,
) -> Iterator[PhraseOccurrences]:
    """Yield phrases of 1 to `longest` words starting in each chunk's first `own` words, so overlaps are counted once.

    Hashes are initialised with the chunk's seed. A phrase is skipped if `hash_filter` rejects its hash or the hash of
    any subphrase.
    """
    chunk_by_word = offsets_to_parent_indices(words.offsets)
    position_in_chunk = np.arange(len(chunk_by_word)) - words.offsets[chunk_by_word]
    is_before_overlap = position_in_chunk < own[chunk_by_word]
    word_hashes = words.hashes()[words.codes]
    starts = np.flatnonzero(
        words.codes != pc.index(words.distinct, PHRASE_BREAK).as_py()
    )
    hashes = seeds.view(np.uint64)[chunk_by_word[starts]]
    for length in range(1, longest + 1):
        hashes = combine_hashes([hashes ^ word_hashes[starts + length - 1]])
        if hash_filter:
            accepted = np.flatnonzero(hash_filter(hashes))
            starts = starts[accepted]
            hashes = hashes[accepted]
        counted = np.flatnonzero(is_before_overlap[starts])
        yield PhraseOccurrences(
            length, starts[counted], chunk_by_word[starts[counted]], hashes[counted]
        )
        extendable = np.flatnonzero(
            (np.diff(starts) == 1) & (position_in_chunk[starts[1:]] > 0)
        )
        starts = starts[extendable]
        hashes = hashes[extendable]


def _split_into_segments(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Normalise texts and split them into (lang, text, overlap) segments: lines, or overlapping parts of long lines."""
    next_window_pattern = re.compile(rb"\S*+((?:\s++\S++){%d})" % window)
    row_indices, texts, overlaps = [], [], []
    for row_index, text in enumerate(batch["text"].cast(pa.large_binary()).to_pylist()):
        for line in (
            text.translate(_NORMALIZATION_TABLE)
            .replace(PHRASE_BREAK.encode(), f" {PHRASE_BREAK} ".encode())
            .splitlines()
        ):
            start = 0
            while start < len(line):
                overlap_match = len(
                    line
                ) - start > STRETCH_BYTES and next_window_pattern.match(
                    line, start + STRETCH_BYTES
                )
                row_indices.append(row_index)
                texts.append(
                    line[start : overlap_match.end() if overlap_match else None]
                )
                overlaps.append(window if overlap_match else 0)
                start = overlap_match.start(1) if overlap_match else len(line)
    return pa.record_batch(
        {
            "lang": batch["lang"].take(pa.array(row_indices, pa.int64())),
            "text": pa.array(texts, pa.binary()).view(pa.string()),
            "overlap": pa.array(overlaps, pa.int64()),
        }
    )


def _split_into_chunks(
    segments: pa.RecordBatch, window: int, spacing: int
) -> pa.RecordBatch:
    words = EncodedWords.of(segments["text"])
    num_words = len(words.codes)
    segment_by_word = offsets_to_parent_indices(words.offsets)
    padded_hashes = np.append(words.hashes()[words.codes], np.zeros(window, np.uint64))
    triggers = np.flatnonzero(
        combine_hashes(
            padded_hashes[shift : shift + num_words] for shift in range(window)
        )
        % spacing
        == 0
    )
    triggers = triggers[
        triggers + window <= words.offsets[segment_by_word[triggers] + 1]
    ]

    bounds = np.union1d(words.offsets, triggers)
    starts = bounds[:-1]
    segment_by_chunk = segment_by_word[bounds[:-1]]
    is_last = bounds[1:] == words.offsets[segment_by_chunk + 1]
    lengths = np.diff(bounds) + window * ~is_last
    non_overlap_lengths = (
        np.diff(bounds) - segments["overlap"].to_numpy()[segment_by_chunk] * is_last
    )

    offsets = lengths_to_offsets(lengths)
    decoded_words = words.distinct.take(
        words.codes[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    )
    text = pc.binary_join(
        pa.ListArray.from_arrays(offsets.astype(np.int32), decoded_words), " "
    )
    return pa.record_batch(
        {
            "lang": segments["lang"].take(segment_by_chunk),
            "text": text,
            "own": non_overlap_lengths,
        }
    ).filter(non_overlap_lengths > 0)
