"""Tests for the Kneser-Ney language model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwork.llm import hash_arrays, task_files
from shelfwork.llm.hash_arrays import Counts, HashTable, MemoryMappedTable
from shelfwork.llm.jobs import compute_document_perplexities
from shelfwork.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    estimate_discounts,
    score_texts,
    train_model,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_document, frame, words_of
from tests.support import assert_rows

START, END = " start", " end"


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.tokens = Counter(
            token for text in texts for token in [*words_of(text), END]
        )
        self.followers = defaultdict(Counter)
        self.discounts = {}
        self.totals = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            self.discounts[length] = (
                0,
                *estimate_discounts(
                    *(list(counts.values()).count(n) for n in (1, 2, 3, 4))
                ),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        for context, next_token_counts in self.followers.items():
            discounted_mass = sum(
                self.discounts[len(context) + 1][min(count, 3)]
                for count in next_token_counts.values()
            )
            self.totals[context] = next_token_counts.total(), discounted_mass

    def grams(self, text):
        tokens = [START] * (self.order - 1) + [*words_of(text), END]
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:])
            if len(ngram) > 1
            else 1 / (len(self.tokens) + 1)
        )
        if ngram[:-1] not in self.totals:
            return lower_order_prob
        count, (total, discounted_mass) = (
            self.followers[ngram[:-1]][ngram[-1]],
            self.totals[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discounted_mass * lower_order_prob
        ) / total


def generate_skewed_text(seed):
    rng = random.Random(seed)
    return " ".join(
        f"{rng.choice('wW')}{int(rng.paretovariate(0.5))}" for _ in range(80)
    )


@pytest.mark.parametrize("order, fan_out", [(1, 512), (3, 512), (3, 2), (4, 512)])
def test_scores_match_reference_model(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr(hash_arrays, "FAN_OUT", fan_out)
    training_rows = [
        *(make_document(n, generate_skewed_text(n)) for n in range(150)),
        *EDGE_CASE_ROWS,
    ]
    evaluation_rows = [
        *(make_document(n, generate_skewed_text(n)) for n in range(140, 160)),
        *EDGE_CASE_ROWS,
    ]
    reference = ReferenceModel([row[1] for row in training_rows], order)
    model = train_model(frame(spark, training_rows), order, tokens_per_shard=30_000)
    assert model.tokens == reference.tokens.total() and model.grams[0].shards == 3

    scored_rows = score_texts(
        frame(spark, evaluation_rows), model, keep=["text", "score"]
    ).collect()
    assert len(scored_rows) == len(evaluation_rows)
    for row in scored_rows:
        counts = [reference.tokens[token] for token in [*words_of(row.text), END]]
        unigram_score = sum(
            math.log10(
                (count + 0.5) / (model.tokens + 0.5 * (len(reference.tokens) + 1))
            )
            for count in counts
        )
        score = sum(
            math.log10(reference.probability(ngram))
            for ngram in reference.grams(row.text)
        )
        expected = (
            len(counts),
            np.count_nonzero(counts),
            unigram_score,
            score,
            10 ** (-score / len(counts)),
        )
        assert row[1:] == pytest.approx(expected, rel=1e-9)


def test_reference_probabilities_sum_to_one_and_discounts_match_published_formula():
    reference = ReferenceModel([generate_skewed_text(n) for n in range(150)], 3)
    for context in [(START, START), ("w1", "w1"), ("never", "w2"), ("never", "seen")]:
        assert sum(
            reference.probability((*context, token))
            for token in [*reference.tokens, "unknown"]
        ) == pytest.approx(1)
    assert estimate_discounts(100, 50, 20, 10) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        estimate_discounts(5, 0, 1, 1)
        == estimate_discounts(1, 1, 90, 1)
        == FALLBACK_DISCOUNTS
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    held_out = (
        compute_document_perplexities(spark, sample_dir).where("held_out").collect()
    )
    assert len(held_out) > 150
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_model_trained_on_empty_corpus(spark):
    model = train_model(frame(spark, []), order=2)
    assert_rows(score_texts(frame(spark, []), model), [])
    assert_rows(
        score_texts(frame(spark, [make_document(1, "a b")]), model),
        [(1, 3, 0, 0, 0, 1)],
    )


@pytest.mark.parametrize("shards", [512, 513, 64_000, 1_000_000])
def test_blocks_per_batch_are_bounded_by_fan_out_in_every_shuffle(shards):
    counts = Counts.summed(
        [np.arange(300_000, dtype=np.uint32)], [np.ones(300_000, np.uint8)]
    )
    for span in hash_arrays.spans(shards):
        blocks = counts.to_blocks(shards, span)
        counts = Counts.from_blocks(blocks[:1])
        assert len(blocks) <= hash_arrays.FAN_OUT
    assert set(counts.hashes % np.uint64(shards)) == {blocks["shard"][0].as_py()}


def test_counts_round_trip_through_blocks_and_fetched_table(tmp_path, monkeypatch):
    keys = np.random.default_rng(0).integers(2**64, size=300_000, dtype=np.uint64)
    values = keys >> np.uint64(24)
    counts = Counts.from_blocks(
        Counts.summed([np.tile(keys, 2)], [np.tile(values, 2)]).to_blocks(7)
    )
    HashTable(f"{tmp_path}/table", 1, 1).write_shard(0, counts.hashes, counts.values)

    monkeypatch.setattr(
        hash_arrays.SparkFiles, "get", lambda name: f"{tmp_path}/fetched/{name}"
    )
    assert not task_files.is_mounted("hdfs://store/table")
    monkeypatch.setattr(task_files, "is_mounted", lambda uri: False)
    (actual,) = MemoryMappedTable(HashTable(f"{tmp_path}/table", 1, 1)).lookup(
        [np.concatenate([keys, ~keys])]
    )
    assert (tmp_path / "fetched/table/0.arrow").exists()
    assert (actual[: len(keys)] == 2 * values).all() and not actual[len(keys) :].any()
