"""Tests for collocation mining against brute-force n-gram counts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from shelfwork.llm import count_filter, jobs_sql, prefix_free
from shelfwork.llm.batches import combine_hashes
from shelfwork.llm.collocations import (
    CollocationConfig,
    count_phrases,
    mine_collocations,
    score_phrases,
)
from shelfwork.llm.corpus import create_small_dataframe
from shelfwork.llm.jobs import rank_collocations
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_document,
    frame,
    generate_text,
    words_of,
)
from tests.support import assert_matches_sql, assert_rows


def make_corpus():
    """Build a small-vocabulary corpus with mixed delimiters, a fixed phrase, duplicates, a repeated word and edge cases."""
    rng = random.Random(1)
    words = ["a", "B", "b", "É", "é", "c\xa0d", "once upon a time"]
    delimiters = [*" " * 30, *"\t.,;:!?\n\x0b\x0c\r", "  "]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(delimiters)
            for _ in range(rng.randrange(200))
        )
        for _ in range(40)
    ]
    rows = [
        make_document(doc_id, text, ["en", "fr", None, "und"][doc_id % 4])
        for doc_id, text in enumerate(texts)
    ]
    return [*rows, *rows[:3] * 4, make_document(50, "la " * 500), *EDGE_CASE_ROWS]


def count_ngrams(rows, max_length):
    counts = Counter()
    for _, text, lang, *_ in rows:
        for words in map(words_of, re.split("[.,;:!?\x0a-\x0d]", text or "")):
            spans = (
                (start, start + size)
                for start in range(len(words))
                for size in range(max_length + 1)
            )
            counts.update(
                (lang or "und", *words[start:stop])
                for start, stop in spans
                if stop <= len(words)
            )
    return counts


def brute_force_collocations(rows, config, top_k):
    counts = count_ngrams(rows, config.longest)
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key) > 2 and count >= config.min_count
    }
    nested = {
        subphrase
        for (lang, *words), count in candidates.items()
        for subphrase in (
            (lang, *words[start : start + size])
            for size in range(2, len(words))
            for start in range(5)
        )
        if 100 * count >= config.nested_percent * counts[subphrase]
    }
    scored, ranks = [], Counter()
    for lang, *words in candidates.keys() - nested:
        count = counts[lang, *words]
        split_counts = [
            (counts[lang, *words[:split]], counts[lang, *words[split:]])
            for split in range(1, len(words))
        ]
        weakest_split = min(
            split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
        )
        scored.append(
            (
                -(2_000_000 * count // sum(weakest_split)),
                -count,
                " ".join(words),
                lang,
                weakest_split,
            )
        )
    for score, count, phrase, lang, weakest_split in sorted(scored):
        ranks[lang] += 1
        if ranks[lang] <= top_k:
            yield lang, phrase, -count, *weakest_split, counts[lang,], -score, ranks[
                lang
            ]


@pytest.mark.parametrize(
    "mining",
    [
        CollocationConfig(4, chunk_words=3),
        CollocationConfig(7, longest=5, nested_percent=50),
    ],
)
def test_ranking_matches_brute_force(spark, mining):
    assert_rows(
        mine_collocations(frame(spark, make_corpus()), mining, top=90),
        brute_force_collocations(make_corpus(), mining, 90),
    )


@pytest.mark.parametrize(
    "chunk_words, slot_bits, filter_bits", [(1, 34, 8), (1000, 2, 29)]
)
def test_counts_are_exact_regardless_of_chunking_and_filter_saturation(
    spark, monkeypatch, chunk_words, slot_bits, filter_bits
):
    monkeypatch.setattr(prefix_free, "STRETCH_BYTES", 25)
    monkeypatch.setattr(count_filter, "SLOT_BITS", slot_bits)
    monkeypatch.setattr(count_filter, "FILTER_BITS", filter_bits)
    expected = [
        (key[0], " ".join(key[1:]), count)
        for key, count in count_ngrams(make_corpus(), 4).items()
        if count >= 3
    ]
    assert_rows(
        count_phrases(
            frame(spark, make_corpus()), CollocationConfig(3, chunk_words=chunk_words)
        ),
        expected,
    )


def test_shared_passage_produces_same_chunks_at_any_offset(spark):
    rows = [
        make_document(
            doc_id,
            f"{generate_text(doc_id, doc_id + 1)} {generate_text('passage', 2000)}",
        )
        for doc_id in range(20)
    ]
    chunks = prefix_free.build_chunk_dictionary(
        frame(spark, rows), window=3, spacing=16
    ).collect()
    assert sum(chunk.own * chunk.frequency for chunk in chunks) == sum(
        len(row[1].split()) for row in rows
    )
    assert sum(chunk.own for chunk in chunks if chunk.frequency == 20) > 1900


def test_count_filter_has_no_false_negatives_and_few_false_positives(spark):
    def iter_hash_counts(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            yield combine_hashes([ids]), np.where(ids < 100, 19, 1)
            yield combine_hashes([ids[ids < 100]]), np.full((ids < 100).sum(), 11)

    fitted_filter = count_filter.fit_count_filter(
        spark.range(100_000), iter_hash_counts, total=50_000_000, min_count=30
    )
    is_candidate = fitted_filter.admits(combine_hashes([np.arange(100_000)]))
    assert is_candidate[:100].all() and is_candidate[100:].sum() < 20


def test_counts_phrases_in_multi_megabyte_line(spark):
    counts = count_phrases(
        frame(spark, [make_document(1, "tick tock " * 600_000)]),
        CollocationConfig(longest=2),
    )
    expected = {
        "": 1_200_000,
        "tick": 600_000,
        "tock": 600_000,
        "tick tock": 600_000,
        "tock tick": 599_999,
    }
    assert_rows(counts.drop("lang"), expected.items())


def test_scoring_avoids_int64_overflow(spark):
    bigram_count = 3 * 10**18 + 1
    word_count = 9 * 10**18
    counts = [
        ("en", "", word_count),
        ("en", "x", word_count),
        ("en", "y", word_count),
        ("en", "x y", bigram_count),
    ]
    scored = score_phrases(
        create_small_dataframe(
            spark, counts, "lang string, phrase string, occurrences bigint"
        )
    )
    assert_rows(
        scored,
        [("en", "x y", bigram_count, word_count, word_count, word_count, 333_333)],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "dirty_dir"])
def test_ranking_matches_sql_on_generated_documents(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(
        rank_collocations(spark, data_dir), jobs_sql.TOP_COLLOCATIONS, data_dir
    )


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert_rows(mine_collocations(frame(spark, [])), [])
    assert_rows(
        mine_collocations(
            frame(
                spark,
                [
                    make_document(1, " "),
                    make_document(2, "..."),
                    make_document(3, None),
                ],
            )
        ),
        [],
    )
    with pytest.raises(ValueError, match="two words"):
        CollocationConfig(longest=1)
