"""Perplexity scoring with an unpruned, interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1998).

Each text is tokenized into ASCII-lowercased words followed by an end token. Training scans the texts twice: once to
assign word IDs and once to count the highest-order n-grams. Each lower-order table is derived from the order above,
using its suffixes for continuation counts and its contexts for context totals. Scoring requires no shuffle.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from shelfwork.llm.batches import EncodedWords, split_batches, offsets_to_parent_indices
from shelfwork.llm.corpus import map_texts
from shelfwork.llm.hash_arrays import (
    BLOCK_DDL,
    Counts,
    HashTable,
    MemoryMappedTable,
    downcast_unsigned,
)
from shelfwork.sources.workspace import new_scratch_path

UNKNOWN, START, FIRST_WORD = 0, 1, 2
# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too uniform to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Words never contain spaces, so the leading space keeps the end token distinct from every word.
_END_HASH = xxhash.xxh3_64_intdigest(b" end")


@dataclass(frozen=True)
class NgramModel:
    """A small, picklable handle to a trained model. The counts are stored in the table directories.

    `words` maps a word hash to (count, id). `grams[n - 1]` maps n word IDs to their count. Below the highest order,
    this is the continuation count (distinct preceding tokens), followed by context stats (total, ones, twos, more).
    """

    words: HashTable
    grams: tuple[HashTable, ...]
    discounts: tuple[tuple[float, float, float], ...]
    empty_context: tuple[int, int, int, int]
    tokens: int
    vocabulary: int


def train_model(
    documents: DataFrame,
    order: int = 3,
    output_dir: str | None = None,
    tokens_per_shard: int = 1_000_000,
) -> NgramModel:
    """Train on the `text` column, writing count tables to `output_dir` (default: the shared scratch directory).

    Each task holds one shard in memory, at about 150 bytes per token. Null texts contribute only an end token.
    Duplicate rows are all counted. Empty input produces a model that assigns probability 1 to every text.
    """
    if order < 1:
        raise ValueError("the order of a model is at least 1")
    spark = documents.sparkSession
    texts = documents.select("text")
    # Executors download tables into the same directory, so table names must be unique across models.
    path_prefix = (
        f"{output_dir or new_scratch_path(spark, 'ngrams')}/{uuid.uuid4().hex}"
    )

    words = HashTable(
        f"{path_prefix}-words", max(texts.rdd.getNumPartitions(), 1), width=2
    )
    _force_evaluation(
        words.build(
            texts.mapInArrow(partial(_count_words, words), BLOCK_DDL),
            partial(_assign_word_ids, words),
        )
    )
    word_stats = words.summary(spark)

    shards = max(math.ceil(word_stats["total"] / tokens_per_shard), 1)
    ngram_tables = tuple(
        HashTable(f"{path_prefix}-{n}", shards, width=1 if n == order else 5)
        for n in range(1, order + 1)
    )
    blocks = texts.mapInArrow(
        partial(_count_highest_order_ngrams, words, order, shards), BLOCK_DDL
    )
    for table in reversed(ngram_tables):
        blocks = table.build(blocks, partial(_derive_lower_order_counts, shards))
    _force_evaluation(blocks)

    summaries = [table.summary(spark) for table in ngram_tables]
    total, ones, twos, entries = (
        summaries[0][name] for name in ("total", "ones", "twos", "entries")
    )
    discounts = tuple(
        estimate_discounts(*list(summary.values())[:4]) for summary in summaries
    )
    empty_context = total, ones, twos, entries - ones - twos
    return NgramModel(
        words,
        ngram_tables,
        discounts,
        empty_context,
        word_stats["total"],
        word_stats["entries"],
    )


def score_texts(
    documents: DataFrame, model: NgramModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns plus n_tokens, n_known, unigram_score, score and perplexity for each row.

    `score` is the log10 probability of the full text; `unigram_score` is the same under a unigram model with add-0.5
    smoothing. All out-of-vocabulary words share one extra token. Null or blank texts are scored as a single end token.
    Duplicate rows get identical results, and empty input returns no rows. Texts are not chunked, so memory usage
    grows with text length.
    """
    result_schema = "n_tokens bigint, n_known bigint, unigram_score double, score double, perplexity double"
    return map_texts(documents, keep, result_schema, partial(_score_batches, model))


def estimate_discounts(*counts_of_counts: int) -> tuple[float, float, float]:
    """Estimate the three discounts from the number of n-grams that occur exactly 1, 2, 3 and 4 times."""
    if not all(counts_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = counts_of_counts[0] / (counts_of_counts[0] + 2 * counts_of_counts[1])
    discounts = tuple(
        n - (n + 1) * ratio * counts_of_counts[n] / counts_of_counts[n - 1]
        for n in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _force_evaluation(df: DataFrame) -> None:
    df.write.format("noop").mode("append").save()


def _tokenize_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into those hashes, and the token offsets of each text."""
    words = EncodedWords.of(pc.ascii_lower(batch["text"]))
    hashes = np.append(words.hashes(), np.uint64(_END_HASH))
    codes = np.insert(words.codes, words.offsets[1:], len(hashes) - 1)
    return hashes, codes, words.offsets + np.arange(len(words.offsets))


def _pad_with_start_tokens(
    ids: np.ndarray, offsets: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend order - 1 start tokens to each text. Return the padded IDs and the positions of the original tokens."""
    positions = np.arange(len(ids)) + (offsets_to_parent_indices(offsets) + 1) * (
        order - 1
    )
    padded_ids = np.full(positions[-1] + 1, START, ids.dtype)
    padded_ids[positions] = ids
    return padded_ids, positions


def _count_words(
    words: HashTable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        hashes, codes, _ = _tokenize_batch(batch)
        yield from Counts.summed(
            [hashes], [downcast_unsigned(np.bincount(codes))]
        ).to_blocks(words.shards).to_batches()


def _assign_word_ids(words: HashTable, shard: int, counts: Counts) -> tuple[list, None]:
    """Assign smaller IDs to more frequent words to reduce the n-gram shuffle size."""
    ranks = counts.values[0].argsort(kind="stable")[::-1].argsort()
    return [
        counts.values[0],
        downcast_unsigned(FIRST_WORD + ranks * words.shards + shard),
    ], None


def _count_highest_order_ngrams(
    words: HashTable, order: int, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    vocabulary = MemoryMappedTable(words)
    for batch in split_batches(batches):
        hashes, codes, offsets = _tokenize_batch(batch)
        padded_ids, positions = _pad_with_start_tokens(
            vocabulary.lookup([hashes])[1][codes], offsets, order
        )
        ngrams = [padded_ids[positions - lag] for lag in reversed(range(order))]
        yield from Counts.summed(ngrams, [np.ones(len(positions), np.uint8)]).to_blocks(
            shards
        ).to_batches()


def _derive_lower_order_counts(
    shards: int, shard: int, counts: Counts
) -> tuple[list, pa.Table | None]:
    """Aggregate n-grams by suffix for continuation counts and by context for context totals."""
    if len(counts.keys) == 1:
        return counts.values, None
    is_observed = counts.values[0] > 0
    ids = [key[is_observed] for key in counts.keys]
    count = counts.values[0][is_observed]
    suffixes = Counts.summed(ids[1:], [np.ones(len(count), np.uint8)])
    contexts = Counts.summed(ids[:-1], [count, count == 1, count == 2, count > 2])
    suffixes.values.extend([np.zeros(len(suffixes.hashes), np.uint8)] * 4)
    contexts.values.insert(0, np.zeros(len(contexts.hashes), np.uint8))
    return counts.values, pa.concat_tables(
        [suffixes.to_blocks(shards), contexts.to_blocks(shards)]
    )


def _score_batches(
    model: NgramModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = MemoryMappedTable(model.words)
    tables = [MemoryMappedTable(table) for table in model.grams]
    for batch in split_batches(batches):
        hashes, codes, offsets = _tokenize_batch(batch)
        counts, ids = vocabulary.lookup([hashes])
        unigram_log_probs = np.log10(
            (counts.astype(float) + 0.5) / (model.tokens + 0.5 * (model.vocabulary + 1))
        )
        probabilities = _interpolate_probabilities(
            model, tables, *_pad_with_start_tokens(ids[codes], offsets, len(tables))
        )
        n_tokens = np.diff(offsets)
        score = np.add.reduceat(np.log10(probabilities), offsets[:-1])
        yield pa.record_batch(
            {
                "row": batch["row"],
                "n_tokens": n_tokens,
                "n_known": np.add.reduceat(
                    counts[codes] > 0, offsets[:-1], dtype=np.int64
                ),
                "unigram_score": np.add.reduceat(
                    unigram_log_probs[codes], offsets[:-1]
                ),
                "score": score,
                "perplexity": 10 ** (-score / n_tokens),
            }
        )


def _interpolate_probabilities(
    model: NgramModel,
    tables: list[MemoryMappedTable],
    padded_ids: np.ndarray,
    positions: np.ndarray,
) -> np.ndarray:
    """Interpolate each order in turn, starting from a uniform distribution. Unseen contexts back off to lower orders."""
    probability = np.full(len(positions), 1 / (model.vocabulary + 1))
    context_stats = np.array(model.empty_context)
    for order, (table, (d1, d2, d3_plus)) in enumerate(
        zip(tables, model.discounts), start=1
    ):
        count, *next_context_stats = table.lookup(
            np.roll(padded_ids, lag) for lag in reversed(range(order))
        )
        count, (total, n1, n2, n3_plus) = count[positions], context_stats
        discounted = count - np.array([0, d1, d2, d3_plus])[np.minimum(count, 3)]
        mass = discounted + (d1 * n1 + d2 * n2 + d3_plus * n3_plus) * probability
        np.divide(mass, total, out=probability, where=total > 0)
        context_stats = [column[positions - 1] for column in next_context_stats]
    return probability
