"""Candidate generation for a Jaccard similarity join using MinHash prefix tries (Bawa et al., "LSH Forest", 2005).

Each tree assigns every shingle set a label of MinHash digits, and the sorted labels represent that tree's trie. Sets
that share a label prefix are candidates. The prefix starts at full length and is shortened until both the theoretical
and empirical recall reach the target. Empirical recall is measured with a *probe* for each set: a copy with as many
shingles removed as the threshold allows, whose signature should collide with the original's.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.batches import (
    EncodedWords,
    to_binary_column,
    split_batches,
    combine_hashes,
    iter_batch_ranges,
    lengths_to_offsets,
)
from shelfwork.llm.corpus import document_key, map_texts
from shelfwork.operators.joins import lookup_join
from shelfwork.sources.workspace import materialize_as_table

# Sized so the shingles stay in the CPU cache while all hash functions are applied.
_SHINGLES_PER_BATCH = 60_000


@dataclass(frozen=True)
class LSHForestConfig:
    """Configuration for matching texts with Jaccard similarity of at least `threshold` on shingles of `words` words.

    `recall` is the minimum probability of finding a pair exactly at the threshold; it is higher for more similar pairs.
    Each signature has `trees` labels of `digits` one-byte digits.
    """

    threshold: float = 0.8
    words: int = 5
    recall: float = 0.999
    trees: int = 40
    digits: int = 10
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.words, self.digits) < 1
            or not 1 <= self.trees <= 256
        ):
            raise ValueError(
                "a forest needs a threshold in (0, 1], at least one word and digit, and 1 to 256 trees"
            )
        if self.expected_recall(1) < self.recall:
            raise ValueError(
                f"{self.trees} trees cannot reach a recall of {self.recall} at this threshold"
            )

    def expected_recall(self, prefix_length: int) -> float:
        """Return the probability that a pair at the threshold shares a prefix of this length in at least one tree."""
        return 1 - (1 - self.threshold**prefix_length) ** self.trees

    def prefix_for(self, probe_counts: Mapping[int, int]) -> int:
        """Return the longest prefix length that meets the target recall, given probe counts by longest match length."""
        for prefix_length in range(self.digits, 1, -1):
            n_matched = sum(
                count
                for match_length, count in probe_counts.items()
                if match_length >= prefix_length
            )
            if self.expected_recall(
                prefix_length
            ) >= self.recall and n_matched >= self.recall * sum(probe_counts.values()):
                return prefix_length
        return 1


def build_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the per-text offsets into it.

    Texts are ASCII-lowercased. A text with fewer than `shingle_size` words yields one shingle, or none if it has no words.
    """
    words = EncodedWords.of(pc.ascii_lower(texts))
    lengths = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(
        np.where(lengths > 0, np.maximum(lengths, shingle_size), 0)
    )
    word_hashes = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
    positions = np.arange(len(words.codes)) + np.repeat(
        (padded_offsets - words.offsets)[:-1], lengths
    )
    word_hashes[positions] = words.hashes()[words.codes]
    hashes = combine_hashes(
        word_hashes[shift : shift + padded_offsets[-1]] for shift in range(shingle_size)
    )

    is_shingle = np.zeros(len(hashes), bool)
    for start, stop in pairwise(padded_offsets.tolist()):
        if stop > start:
            text_shingles = hashes[start : stop - shingle_size + 1]
            text_shingles.sort()
            is_shingle[start] = True
            np.not_equal(
                text_shingles[1:],
                text_shingles[:-1],
                out=is_shingle[start + 1 : start + len(text_shingles)],
            )
    return hashes[is_shingle], lengths_to_offsets(is_shingle)[padded_offsets]


def compute_signatures(documents: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Return (key, digest, size, labels, probe_match) for each row. Identical shingle sets get identical signatures."""
    multipliers = np.random.default_rng(config.seed).integers(
        2**32, size=config.trees * config.digits, dtype=np.uint32
    )
    multipliers |= 1

    def compute_batch_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, text_bytes=2 * 1024**2):
            shingles, offsets = build_shingle_sets(batch["text"], config.words)
            sizes = np.diff(offsets)
            labels, probe_labels = np.zeros((2, len(batch), len(multipliers)), np.uint8)
            for start, stop in iter_batch_ranges(
                sizes, _SHINGLES_PER_BATCH, len(batch)
            ):
                rows = start + np.flatnonzero(sizes[start:stop])
                chunk = shingles[offsets[start] : offsets[stop]]
                labels[rows], probe_labels[rows] = _compute_minhash_labels(
                    chunk, sizes[rows], multipliers, config.threshold
                )
            digit_matches = (labels == probe_labels).reshape(
                len(batch), config.trees, config.digits
            )
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles[start:stop])
                        for start, stop in pairwise(offsets)
                    ],
                    "size": sizes,
                    "labels": to_binary_column(labels),
                    "probe_match": np.logical_and.accumulate(digit_matches, axis=2)
                    .sum(axis=2)
                    .max(axis=1),
                }
            )

    keyed = documents.select(document_key().alias("key"), "text")
    return map_texts(
        keyed,
        ["key"],
        "digest binary, size bigint, labels binary, probe_match bigint",
        compute_batch_signatures,
    )


def find_candidate_groups(signatures: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Return (node, group, first, members) for signatures (node, labels, probe_match) that share a trie node.

    Trie nodes with identical members are deduplicated into one group across trees. The tries are range-partitioned,
    so a group may span any number of tasks.
    """
    prefix_length = config.prefix_for(
        dict(signatures.groupBy("probe_match").count().collect())
    )
    paths = [
        F.concat(
            F.lit(bytes([tree])),
            F.substring("labels", tree * config.digits + 1, prefix_length),
        )
        for tree in range(config.trees)
    ]
    leaves = signatures.select(F.explode(F.array(*paths)).alias("path"), "node")
    sorted_leaves = leaves.repartitionByRange("path", "node").sortWithinPartitions(
        "path", "node"
    )
    candidates = materialize_as_table(
        sorted_leaves.mapInArrow(_filter_candidate_leaves, leaves.schema)
    )
    agg_exprs = (
        F.bit_xor(F.xxhash64("node")).alias("group"),
        F.min("node").alias("first"),
        F.count("*").alias("members"),
    )
    groups = (
        candidates.groupBy("path")
        .agg(*agg_exprs)
        .where("members > 1")
        .groupBy("group", "first", "members")
    )
    return materialize_as_table(
        lookup_join(candidates, groups.agg(F.min("path").alias("path")), ["path"]).drop(
            "path"
        )
    )


def _compute_minhash_labels(
    shingles: np.ndarray, sizes: np.ndarray, multipliers: np.ndarray, threshold: float
) -> np.ndarray:
    """Return MinHash labels for non-empty sets and their probes. Each probe holds its set's smallest shingle hashes."""
    values = shingles.astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1]
    probe_sizes = np.ceil(threshold * sizes).astype(int)
    boundaries = np.column_stack(
        [starts, starts + np.minimum(probe_sizes, sizes - 1)]
    ).ravel()
    minima = np.empty((len(multipliers), len(boundaries)), np.uint32)
    permuted = np.empty_like(values)
    for multiplier, row in zip(multipliers, minima):
        np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), boundaries, out=row
        )
    set_minima = np.minimum(minima[:, ::2], minima[:, 1::2])
    minhashes = np.stack(
        [set_minima.T, np.where(probe_sizes < sizes, minima[:, ::2], set_minima).T]
    )
    return (minhashes * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)


def _filter_candidate_leaves(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep sorted leaves whose path matches an adjacent row.

    The first and last rows of each batch are always kept, since they may match across batch boundaries.
    """
    for batch in filter(len, batches):
        matches_next = pc.equal(batch["path"][1:], batch["path"][:-1]).to_numpy(
            zero_copy_only=False
        )
        yield batch.filter(
            np.append(True, matches_next) | np.append(matches_next, True)
        )
