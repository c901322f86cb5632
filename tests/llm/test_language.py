"""Tests for language identification on held-out documents and synthetic texts."""

import re
import tracemalloc
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest

from shelfwork.llm import language as identification
from shelfwork.llm.corpus import read_corpus_table
from shelfwork.llm.jobs import predict_document_languages
from shelfwork.llm.language import (
    FEATURE_BITS,
    FEATURES,
    count_ngrams,
    fit_languages,
    identify_language,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    make_document,
    frame,
    generate_text,
)
from tests.support import assert_rows


def test_held_out_documents_have_high_accuracy_and_low_rejection_rate(
    spark, sample_dir
):
    labels_df = read_corpus_table(spark, sample_dir, "documents").select(
        "doc_id", "lang"
    )
    held_out = (
        predict_document_languages(spark, sample_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(held_out) > 200
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.98 * len(held_out)
    assert sum(row.rejected for row in held_out) <= 0.02 * len(held_out)


def test_handles_unseen_language_and_edge_cases_despite_label_noise(spark):
    training_rows = [
        make_document(n, generate_text(n, 30 + n, language), language)
        for n in range(40)
        for language in SYLLABLES
    ]
    training_rows += [
        make_document(n, generate_text(-n, 60, "fr"), "en") for n in range(6)
    ]
    model = fit_languages(
        frame(spark, [*training_rows, *EDGE_CASE_ROWS]), sample_per_language=45
    )
    assert min(map(model.languages.count, SYLLABLES)) > 1

    texts = {
        1: generate_text("new", 60, "fr"),
        2: "слово за словом пишется выдуманный текст " * 9,
        3: generate_text("start", 300, "en") + " " + generate_text("rest", 9000, "de"),
    }
    documents_df = frame(
        spark, [*(make_document(*item) for item in texts.items()), *EDGE_CASE_ROWS]
    )
    result_rows = identify_language(
        documents_df, model, keep=["doc_id", "score", "row", "a.b"]
    ).collect()
    assert len(result_rows) == len(texts) + len(EDGE_CASE_ROWS) and all(
        0 <= row.score <= 1 and row.row == "mine" for row in result_rows
    )
    predictions = {row.doc_id: (row.lang_pred, row.rejected) for row in result_rows}
    assert [predictions[n] for n in (1, 3, -5, -7)] == [
        ("fr", False),
        ("de", False),
        ("en", False),
        ("en", False),
    ]
    assert predictions[2][0] in SYLLABLES and predictions[2][1]
    assert {predictions[n] for n in (-1, -2, -3, -4)} == {("und", True)}


def test_learns_language_with_heavily_duplicated_training_data(spark):
    training_rows = [make_document(n, generate_text(n, 40)) for n in range(20)]
    training_rows += [
        make_document(n, generate_text("much copied", 40, "fr"), "fr")
        for n in range(100, 2100)
    ]
    assert set(
        fit_languages(frame(spark, training_rows), sample_per_language=10).languages
    ) == {"en", "fr"}


def test_model_trained_on_empty_corpus_predicts_undetermined(spark):
    model = fit_languages(frame(spark, []))
    assert_rows(identify_language(frame(spark, []), model), [])
    assert_rows(
        identify_language(frame(spark, [make_document(1, "ab")]), model),
        [(1, "und", 0, False, 2)],
    )


def test_ngrams_ignore_case_and_respect_word_and_text_boundaries():
    counts, letter_counts = count_ngrams(pa.array(["Ab", "ab, ÉC", "éc", None]))
    assert counts[0].sum() == len(["a", "b", " a", "ab", "b ", " ab", "ab ", " ab "])
    assert (counts[1] == counts[0] + counts[2]).all() and not counts[3].any()
    assert letter_counts.tolist() == [2, 4, 2, 0]


def plain_counts(text):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    ngrams = (
        word[start : start + size]
        for word in words
        for size in (1, 2, 3, 4)
        for start in range(len(word) - size + 1)
    )
    hashes = (
        reduce(lambda acc, c: (acc ^ ord(c)) * 0x9E3779B1 % 2**32, ngram, 0)
        for ngram in ngrams
        if ngram != " "
    )
    return np.bincount(
        [value >> 32 - FEATURE_BITS for value in hashes], minlength=FEATURES
    )


def test_weights_and_cosines_match_brute_force_and_ties_resolve_to_first_language(
    spark,
):
    rows = [
        make_document(n, generate_text(n, 25, language), language)
        for n, language in enumerate(list(SYLLABLES) * 8)
    ]
    model = fit_languages(frame(spark, rows))
    counts = np.array([plain_counts(row[1]) for row in rows])
    vectors = np.sqrt(counts) * (
        1 + np.log((1 + len(rows)) / (1 + (counts > 0).sum(axis=0)))
    )
    cosines = (
        vectors @ model.centroids.T / np.linalg.norm(vectors, axis=1, keepdims=True)
    )
    predictions = sorted(identify_language(frame(spark, rows), model).collect())
    assert [row.lang_pred for row in predictions] == [
        model.languages[best_index] for best_index in cosines.argmax(axis=1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        cosines.max(axis=1), abs=1e-5
    )
    tied_df = identify_language(
        frame(spark, rows), replace(model, centroids=0 * model.centroids)
    )
    assert {row.lang_pred for row in tied_df.collect()} == {"de"}


@pytest.mark.parametrize("at_once", [1, 5, 64])
def test_ngram_counts_are_independent_of_chunk_size(monkeypatch, at_once):
    monkeypatch.setattr(identification, "CHARACTERS_AT_ONCE", at_once)
    texts = [generate_text(1, 30, "fr"), "a", "x, 12 yz."]
    assert (count_ngrams(pa.array(texts))[0] == [*map(plain_counts, texts)]).all()


def test_peak_memory_is_bounded_for_large_text():
    text = pa.array(["some words " * 1_000_000])
    tracemalloc.start()
    letter_counts = count_ngrams(text)[1]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert letter_counts == 9_000_000 and peak_bytes < 5 * text.nbytes
