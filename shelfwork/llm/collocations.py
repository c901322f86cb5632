"""Per-language collocation mining: find phrases whose words occur together far more often than apart.

Phrases are counted within the distinct chunks of a prefix-free parse, weighted by chunk frequency. Most phrases
occur only once, so a first pass over their hashes prunes those that cannot be frequent. The rest are counted by
their text rather than their hash, so all counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.llm.batches import EncodedWords, coalesce_batches
from shelfwork.llm.corpus import map_batches
from shelfwork.llm.count_filter import CountFilter, fit_count_filter
from shelfwork.llm.prefix_free import (
    PhraseOccurrences,
    build_chunk_dictionary,
    iter_phrase_occurrences,
)
from shelfwork.operators.joins import lookup_join
from shelfwork.operators.running import number_rows
from shelfwork.sources.workspace import materialize_as_table

# The score of a phrase whose parts occur only within that phrase.
MAX_SCORE = 1_000_000

# Each task emits partial counts for every frequent phrase it sees, so larger tasks reduce shuffle volume.
_WORDS_PER_TASK = 32_000_000
_RANKING_SALTS = 128


@dataclass(frozen=True)
class CollocationConfig:
    """Mining settings. Candidate phrases have 2 to `longest` words and occur at least `min_count` times.

    A candidate is dropped if a longer candidate containing it has at least `nested_percent` percent of its count.
    `chunk_words` is the mean distance between triggers in the prefix-free parse and does not affect results.
    """

    min_count: int = 30
    longest: int = 4
    nested_percent: int = 80
    chunk_words: int = 64

    def __post_init__(self) -> None:
        if self.min_count < 1 or self.longest < 2:
            raise ValueError("phrases occur at least once and have at least two words")


def mine_collocations(
    documents: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    top: int = 2000,
) -> DataFrame:
    """Return the `top` phrases per `lang`, with the columns of `score_phrases` and a 1-based `rank`.

    Text is lowercased (A-Z only), and phrases do not span line breaks or any of `.,;:!?`. Score ties are broken by
    descending frequency, then byte order. A null lang becomes `und`, null and empty texts have no words, and duplicate
    rows are each counted. Other columns are ignored, and empty input gives empty output. Very long texts are processed
    in segments and need a few times their size in task memory.
    """
    scored = score_phrases(count_phrases(documents, config), config)
    order = [F.negative("score"), F.negative("occurrences"), "phrase"]
    # Prune most phrases with a top-k per salted language bucket, then rank the rest in slices across many tasks.
    salted_window = Window.partitionBy(
        "lang", F.pmod(F.xxhash64("phrase"), F.lit(_RANKING_SALTS))
    ).orderBy(*order)
    candidates = (
        scored.withColumn("rank", F.row_number().over(salted_window))
        .where(F.col("rank") <= top)
        .drop("rank")
    )
    return number_rows(candidates, ["lang"], order, "rank").where(F.col("rank") <= top)


def count_phrases(
    documents: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return (lang, phrase, occurrences) for all words and phrases that reach `min_count`, including overlaps.

    The empty phrase holds the total word count for its language.
    """
    dictionary = materialize_as_table(
        build_chunk_dictionary(documents, config.longest - 1, config.chunk_words)
    )
    num_words = (
        dictionary.agg(
            F.sum(F.col("own") * F.least("frequency", F.lit(config.min_count)))
        ).first()[0]
        or 0
    )
    dictionary = dictionary.withColumn("seed", F.xxhash64("lang"))
    sc = documents.sparkSession.sparkContext

    def iter_phrases(
        batch: pa.RecordBatch, words: EncodedWords, count_filter: CountFilter | None
    ) -> Iterator[PhraseOccurrences]:
        own_word_counts = batch["own"].to_numpy()
        seeds = batch["seed"].to_numpy()
        return iter_phrase_occurrences(
            words,
            own_word_counts,
            seeds,
            config.longest,
            count_filter and count_filter.admits,
        )

    def hash_phrases(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in coalesce_batches(batches):
            frequencies = batch["frequency"].to_numpy()
            weighted_hashes = [
                (ngrams.hashes, frequencies[ngrams.chunks])
                for ngrams in iter_phrases(batch, EncodedWords.of(batch["text"]), None)
            ]
            yield tuple(map(np.concatenate, zip(*weighted_hashes)))

    broadcast_filter = sc.broadcast(
        fit_count_filter(
            dictionary, hash_phrases, num_words * config.longest, config.min_count
        )
    )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            words = EncodedWords.of(batch["text"])
            yield _aggregate_phrase_counts(
                batch, words, next(iter_phrases(batch, words, None)), length=0
            )
            yield from (
                _aggregate_phrase_counts(batch, words, ngrams, ngrams.length)
                for ngrams in iter_phrases(batch, words, broadcast_filter.value)
            )

    num_partitions = max(sc.defaultParallelism, num_words // _WORDS_PER_TASK)
    partial_counts = map_batches(
        dictionary.coalesce(num_partitions),
        compute_partial_counts,
        "lang string, phrase string, occurrences bigint",
    )
    counts = partial_counts.groupBy("lang", "phrase").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return materialize_as_table(counts.where(F.col("occurrences") >= config.min_count))


def score_phrases(
    counts: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return (lang, phrase, occurrences, first_part, last_part, lang_words, score) for phrases not dropped as nested.

    Each two-way split is scored by its Dice coefficient in millionths, rounded down. A phrase takes the score of its
    lowest-scoring split, the earliest on ties. `first_part` and `last_part` are the counts of that split's two sides.
    """
    candidates = counts.where(F.col("phrase").contains(" ")).withColumn(
        "words", F.split("phrase", " ")
    )
    num_words = F.size("words")
    start = F.col("start")
    length = F.col("length")
    spans = candidates.withColumn(
        "length", F.explode(F.sequence(F.lit(1), num_words - 1))
    )
    spans = spans.withColumn(
        "start", F.explode(F.sequence(F.lit(0), num_words - length))
    )
    parts = spans.select(
        "lang",
        "phrase",
        "occurrences",
        F.array_join(F.slice("words", start + 1, length), " ").alias("part"),
        (start == 0).alias("is_first"),
        F.when(start == 0, length)
        .when(start + length == num_words, start)
        .alias("cut"),
    )
    parts = materialize_as_table(
        lookup_join(parts, counts.toDF("lang", "part", "part_count"), ["part", "lang"])
    )

    splits = parts.dropna(subset="cut").groupBy("lang", "phrase", "occurrences", "cut")
    splits = splits.agg(
        F.max(F.when(F.col("is_first"), F.col("part_count"))).alias("first_part"),
        F.max(F.when(~F.col("is_first"), F.col("part_count"))).alias("last_part"),
    )
    score = F.call_function(
        "div",
        _cast_to_decimal("occurrences") * (2 * MAX_SCORE),
        _cast_to_decimal("first_part") + _cast_to_decimal("last_part"),
    )
    worst_split = F.min(
        F.struct(score.alias("score"), "cut", "first_part", "last_part")
    ).alias("worst")
    scored = splits.groupBy("lang", "phrase").agg(
        F.max("occurrences").alias("occurrences"), worst_split
    )

    nested = parts.where(
        _cast_to_decimal("occurrences") * 100
        >= _cast_to_decimal("part_count") * config.nested_percent
    )
    non_nested = scored.join(
        nested.select("lang", F.col("part").alias("phrase")),
        ["lang", "phrase"],
        "left_anti",
    )
    lang_totals = counts.where(F.col("phrase") == "").select(
        "lang", F.col("occurrences").alias("lang_words")
    )
    columns = (
        "lang",
        "phrase",
        "occurrences",
        "worst.first_part",
        "worst.last_part",
        "lang_words",
        "worst.score",
    )
    return lookup_join(non_nested, lang_totals, ["lang"]).select(*columns)


def _aggregate_phrase_counts(
    batch: pa.RecordBatch, words: EncodedWords, ngrams: PhraseOccurrences, length: int
) -> pa.RecordBatch:
    """Sum chunk frequencies, grouped by language and the first `length` words of each occurrence."""
    languages = batch["lang"].dictionary_encode()
    word_codes = {
        f"word{offset}": words.codes[ngrams.starts + offset] for offset in range(length)
    }
    data = {
        "lang": languages.indices.take(ngrams.chunks),
        "weight": batch["frequency"].take(ngrams.chunks),
        **word_codes,
    }
    sums = (
        pa.table(data)
        .group_by(["lang", *word_codes], use_threads=False)
        .aggregate([("weight", "sum")])
    )
    columns = {name: sums[name].combine_chunks() for name in sums.column_names}
    decoded_words = [words.distinct.take(columns[name]) for name in word_codes] or [
        pa.repeat("", len(sums))
    ]
    phrase = pc.binary_join_element_wise(*decoded_words, " ")
    lang = languages.dictionary.take(columns["lang"])
    return pa.record_batch(
        {"lang": lang, "phrase": phrase, "occurrences": columns["weight_sum"]}
    )


def _cast_to_decimal(name: str) -> Column:
    return F.col(name).cast("decimal(20,0)")
