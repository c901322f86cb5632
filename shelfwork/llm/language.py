"""Nearest-centroid language identification with multiple centroids per language.

Each text is represented as an L2-normalized TF-IDF vector of hashed character 1- to 4-grams. Document frequencies and
rejection thresholds are computed from all labelled texts; only the centroids are fitted on a bounded sample.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.llm.batches import (
    to_binary_column,
    split_batches,
    binary_column_to_matrix,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from shelfwork.llm.clustering import spherical_kmeans, normalize_rows
from shelfwork.llm.corpus import (
    map_batches,
    map_texts,
    create_small_dataframe,
    hash_to_uniform,
)

UNDETERMINED = "und"
MAX_LANGUAGES = 500
FEATURE_BITS = 14
FEATURES = 2**FEATURE_BITS
# Texts are bucketed by length to keep scores comparable: band b covers 2**b to 2**(b + 1) - 1 letters.
LENGTH_BANDS = 32
TEXTS_PER_BAND = 5
CHARACTERS_AT_ONCE = 256 * 1024

_OVERLAP = 3


@dataclass(frozen=True)
class CentroidModel:
    """A fitted model. `centroids[i]` has label `languages[i]` and minimum cosine similarity `limits[i, length band]`."""

    idf: np.ndarray
    languages: tuple[str, ...]
    centroids: np.ndarray
    limits: np.ndarray


def fit_languages(
    documents: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 600,
    n_stddevs: float = 4.0,
    seed: int = 0,
) -> CentroidModel:
    """Fit a model on rows with non-null `text` and `lang`. Model size is independent of the row count.

    Clusters at most `sample_per_language` texts per language. The rejection threshold is `n_stddevs` standard
    deviations below the mean cosine similarity for each language and length band, clipped to between 10% and 50%
    of that mean. Raises ValueError if there are more than `MAX_LANGUAGES` labels.
    """
    labelled = documents.select("text", "lang").dropna()
    counts_df = labelled.groupBy("lang").agg(
        F.count("*"), F.approx_count_distinct("text")
    )
    language_counts = counts_df.limit(MAX_LANGUAGES + 1).collect()
    if len(language_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model has at most {MAX_LANGUAGES} languages")
    idf = _compute_idf(labelled, sum(row_count for _, row_count, _ in language_counts))

    def fit_centroids(sample: pa.Table) -> pa.Table:
        vectors = binary_column_to_matrix(sample.sort_by("draw")["vector"], np.float32)
        centroids = spherical_kmeans(vectors, centroids_per_language, seed)
        rows = np.vstack(
            [normalize_rows(vectors.sum(axis=0, keepdims=True)), centroids]
        )
        return pa.table({"lang": sample["lang"][:1], "rows": [rows.tobytes()]})

    sample = _sample_vectors(labelled, language_counts, idf, sample_per_language, seed)
    clustered = sorted(
        sample.groupBy("lang")
        .applyInArrow(fit_centroids, "lang string, rows binary")
        .collect()
    )
    languages, centroids = _filter_centroids(
        {lang: np.frombuffer(rows, np.float32) for lang, rows in clustered}
    )
    model = CentroidModel(
        idf, languages, centroids, np.zeros((len(languages), LENGTH_BANDS))
    )
    return replace(
        model, limits=_compute_rejection_thresholds(labelled, model, n_stddevs)
    )


def identify_language(
    documents: DataFrame, model: CentroidModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns plus lang_pred, score (cosine similarity, 0 to 1), rejected and letters for each row.

    Predictions use only `text`, without truncation. Rejected texts still report the nearest language, with ties broken
    by label in code point order. Null texts and texts without letters are rejected as `und` with score 0. An empty
    model predicts `und` for every text and rejects only those that are null or have no letters. Duplicate rows get
    identical results, and empty input returns no rows. Very long texts are processed in chunks and need a few times
    their size in task memory.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (model.idf, model.centroids, model.limits)
    )
    labels = pa.array([*model.languages, UNDETERMINED])

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, centroids, thresholds = broadcast_model.value
        for batch, counts, n_letters in _iter_ngram_counts(batches):
            nearest = np.zeros(len(batch), int)
            score = np.zeros(len(batch))
            rejected = n_letters == 0
            if len(centroids):
                similarities = _compute_tfidf(counts, idf) @ centroids.T
                nearest = similarities.argmax(axis=1)
                score = similarities.max(axis=1).astype(float).clip(0, 1)
                rejected |= (
                    score
                    < thresholds[nearest, np.log2(np.maximum(n_letters, 1)).astype(int)]
                )
            language = labels.take(np.where(n_letters > 0, nearest, len(centroids)))
            predictions = {
                "lang_pred": language,
                "score": score * (n_letters > 0),
                "rejected": rejected,
                "letters": n_letters,
            }
            yield pa.record_batch({"row": batch["row"], **predictions})

    return map_texts(
        documents,
        keep,
        "lang_pred string, score double, rejected boolean, letters bigint",
        classify,
    )


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hashed n-gram counts and letter count. N-grams never extend beyond one space-padded word."""
    padded = [
        f" {(text or b'').decode(errors='replace')} "
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    if sum(map(len, padded)) <= CHARACTERS_AT_ONCE:
        return _count_padded_ngrams(padded)
    counts = np.zeros((len(padded), FEATURES), np.int64)
    n_letters = np.zeros(len(padded), np.int64)
    for row, text in enumerate(padded):
        for start in range(0, len(text), CHARACTERS_AT_ONCE):
            # Each chunk overlaps the next, so subtract the counts within the overlap to avoid double counting.
            chunk = text[start : start + CHARACTERS_AT_ONCE + _OVERLAP]
            for sign, segment in ((1, chunk), (-1, chunk[CHARACTERS_AT_ONCE:] or " ")):
                segment_counts, segment_n_letters = _count_padded_ngrams([segment])
                counts[row] += sign * segment_counts[0]
                n_letters[row] += sign * segment_n_letters[0]
    return counts, n_letters


def _count_padded_ngrams(padded: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    offsets = lengths_to_offsets(np.array([len(text) for text in padded]))

    occurrences = np.bincount(code_points)
    normalization_map = np.zeros(len(occurrences), np.uint32)
    is_letter = np.zeros(len(occurrences), bool)
    for code_point in np.flatnonzero(occurrences):
        category = unicodedata.category(chr(code_point))[0]
        is_letter[code_point] = category == "L"
        normalization_map[code_point] = ord(
            chr(code_point).lower()[0] if category in "LM" else " "
        )

    chars = normalization_map[code_points]
    in_word = chars != ord(" ")
    row_offsets = offsets_to_parent_indices(offsets) * FEATURES
    feature_indices = []
    hashes = np.zeros_like(chars)
    for shift, is_valid in enumerate(
        (
            in_word,
            in_word[:-1] | in_word[1:],
            in_word[1:-1],
            in_word[1:-2] & in_word[2:-1],
        )
    ):
        hashes = (hashes[: len(is_valid)] ^ chars[shift:]) * np.uint32(0x9E3779B1)
        feature_indices.append(
            (
                row_offsets[: len(is_valid)] + (hashes >> np.uint32(32 - FEATURE_BITS))
            ).compress(is_valid)
        )
    counts = np.bincount(
        np.concatenate(feature_indices), minlength=len(padded) * FEATURES
    )
    return counts.reshape(-1, FEATURES), np.add.reduceat(
        is_letter[code_points], offsets[:-1], dtype=np.int64
    )


def _iter_ngram_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in split_batches(batches, text_bytes=128 * 1024, rows=32):
        yield batch, *count_ngrams(batch["text"])


def _compute_tfidf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return normalize_rows(np.sqrt(counts, dtype=np.float32) * idf)


def _compute_idf(labelled: DataFrame, total: int) -> np.ndarray:
    def compute_doc_freqs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        freqs = sum(
            ((counts > 0).sum(axis=0) for _, counts, _ in _iter_ngram_counts(batches)),
            np.zeros(FEATURES, np.int64),
        )
        yield pa.record_batch(
            {"slot": np.flatnonzero(freqs), "texts": freqs[freqs > 0]}
        )

    partial_freqs = map_batches(
        labelled.select("text"), compute_doc_freqs, "slot bigint, texts bigint"
    )
    merged_freqs = (
        partial_freqs.groupBy("slot").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.bincount(
        merged_freqs["slot"].to_numpy(), merged_freqs["texts"].to_numpy(), FEATURES
    )
    return (1 + np.log((1 + total) / (1 + doc_freqs))).astype(np.float32)


def _sample_vectors(
    labelled: DataFrame,
    language_counts: Sequence[tuple],
    idf: np.ndarray,
    bound: int,
    seed: int,
) -> DataFrame:
    """Return (lang, draw, vector) for a sample of at most `bound` distinct texts per language.

    Duplicates hash to the same draw, so the sampling rate is based on each language's distinct texts, not its rows.
    """

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, counts, n_letters in _iter_ngram_counts(batches):
            vectors = to_binary_column(_compute_tfidf(counts, idf))
            yield pa.record_batch({"row": batch["row"], "vector": vectors}).filter(
                n_letters > 0
            )

    counts_df = create_small_dataframe(
        labelled.sparkSession, language_counts, "lang string, rows bigint, texts bigint"
    )
    with_draw = labelled.join(F.broadcast(counts_df), "lang").withColumn(
        "draw", hash_to_uniform(F.lit(seed), "text")
    )
    sampled = with_draw.where(F.col("draw") * F.col("texts") < 2 * bound).distinct()
    ranked = sampled.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    )
    return map_texts(
        ranked.where(F.col("rank") <= bound),
        ["lang", "draw"],
        "vector binary",
        vectorize,
    )


def _filter_centroids(
    centroids_by_language: dict[str, np.ndarray],
) -> tuple[tuple[str, ...], np.ndarray]:
    """Keep each language's mean (the first row) and drop centroids that are closer to another language's mean.

    Such centroids represent mislabelled texts and would cause the other language to be misclassified.
    """
    matrices = {
        language: rows.reshape(-1, FEATURES)
        for language, rows in centroids_by_language.items()
    }
    means = np.array([rows[0] for rows in matrices.values()])
    languages, centroids = [], []
    for language_index, (language, rows) in enumerate(matrices.items()):
        valid_centroids = [
            rows[0],
            *(row for row in rows[1:] if (means @ row).argmax() == language_index),
        ]
        languages += [language] * len(valid_centroids)
        centroids += valid_centroids
    return tuple(languages), np.array(centroids, np.float32).reshape(-1, FEATURES)


def _compute_rejection_thresholds(
    labelled: DataFrame, model: CentroidModel, n_stddevs: float
) -> np.ndarray:
    """Compute the rejection threshold for each centroid and length band.

    Similarity increases with text length, so a band with too few texts inherits the next shorter band's threshold.
    """
    scores = identify_language(labelled, model, keep=["lang"]).where("letters > 0")
    bands = scores.groupBy("lang", F.floor(F.log2("letters")).alias("band"))
    band_stats = bands.agg(
        F.avg("score"), F.stddev_pop("score"), F.count("*").alias("texts")
    )
    thresholds = np.zeros_like(model.limits)
    languages = np.array(model.languages, object)
    for language, band, mean, stddev, _ in sorted(
        band_stats.where(F.col("texts") >= TEXTS_PER_BAND).collect()
    ):
        thresholds[languages == language, band:] = np.clip(
            mean - n_stddevs * stddev, mean / 10, mean / 2
        )
    return thresholds
