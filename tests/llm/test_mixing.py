"""Tests for apportionment and the weighted source mixing built on it."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwork.llm.apportionment import allocate_capped_shares, sainte_lague
from shelfwork.llm.jobs import rotating_weights
from shelfwork.llm.mixing import (
    MixConfig,
    mix_sources,
    build_mixed_documents,
    build_source_plans,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_document,
    frame,
    generate_text,
    words_of,
)
from tests.support import assert_rows

SOURCES = ["hot"] * 6 + ["Zed", "Zed", "é"]
CORPUS = [
    make_document(
        doc_id, generate_text(doc_id, 20 + doc_id % 50), source=SOURCES[doc_id % 9]
    )
    for doc_id in range(900)
]


@settings(database=None, deadline=None)
@given(st.lists(st.integers(0, 30), min_size=1).filter(any), st.integers(0, 120))
def test_sainte_lague_matches_sequential_allocation(votes, seats):
    expected = [0] * len(votes)
    for _ in range(seats):
        expected[
            max(
                range(len(votes)),
                key=lambda party: Fraction(votes[party], 2 * expected[party] + 1),
            )
        ] += 1
    assert sainte_lague(votes, seats) == expected


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    assert allocate_capped_shares(
        Fraction(100), [1, 2, 3, 0], [Fraction(90), Fraction(45), Fraction(10), 9]
    ) == [45, 45, 10, 0]


def test_shard_allocations_are_proportional_to_weights():
    plans = build_source_plans(
        {"a": 1000, "b": 1000},
        MixConfig({"a": 1, "b": 3}, shards=4, blocks_per_source=10),
    )
    assert [plan[-1] for plan in plans] == [[1, 3, 4, 5], [4, 7, 11, 15]]
    with pytest.raises(ValueError, match="negative"):
        build_source_plans({"a": 1}, MixConfig({"a": -1}))


@pytest.mark.parametrize("tiny", [1, 7, 9_001])
def test_small_source_meets_target_under_extreme_size_skew(tiny):
    sizes = {"huge": 5_000_000_000, "tiny": tiny}
    _, target, _, _, planned_words, _ = build_source_plans(
        sizes, MixConfig({"huge": 1, "tiny": 1})
    )[1]
    assert planned_words == target == 3 * tiny
    _, target, _, _, planned_words, _ = build_source_plans(sizes, MixConfig(sizes))[1]
    assert target == tiny and planned_words == pytest.approx(tiny, rel=1 / 32)


def test_capped_source_is_sampled_beyond_last_full_block(spark):
    small_source_rows = [
        make_document(-n, "word", source="stray") for n in range(1, 12)
    ]
    config = MixConfig({"hot": 1, "stray": 1}, shards=4, blocks_per_source=4)
    mixed_rows = (
        mix_sources(frame(spark, [*CORPUS, *small_source_rows]), config)
        .where("source = 'stray'")
        .collect()
    )
    assert [row.taken for row in mixed_rows] == [3] * len(small_source_rows)
    assert {span.shard for row in mixed_rows for span in row.spans} == set(
        range(config.shards)
    )


def test_sources_meet_targets_regardless_of_partitioning(spark):
    rows = [*CORPUS, *EDGE_CASE_ROWS]
    config = MixConfig(rotating_weights)
    mixed_rows = mix_sources(frame(spark, rows), config).collect()
    assert Counter((row.doc_id, row.size) for row in mixed_rows) == Counter(
        (row[0], len(words_of(row[1]))) for row in rows
    )

    total_words = sum(row.size for row in mixed_rows)
    targets = {row.source: row.target for row in mixed_rows}
    assert sum(targets.values()) == pytest.approx(total_words)
    assert targets["hot"] == targets[None] == pytest.approx(2 * targets["Zed"])
    assert all(
        row.target == 3 * row.source_size
        for row in mixed_rows
        if row.source in ("é", "web")
    )
    for source, target in targets.items():
        source_rows = [row for row in mixed_rows if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert sum(row.taken for row in source_rows) == pytest.approx(
            target, abs=total_words / 4096
        )
        assert all(0 <= row.taken <= 3 * row.size for row in source_rows)
        assert sum(row.taken % row.size > 0 for row in source_rows if row.size) <= 2
    assert all(
        row.taken == 3 * row.size for row in mixed_rows if row.source in ("é", "web")
    )

    remixed_df = mix_sources(frame(spark, rows[::-1]).repartition(5), config)
    assert_rows(
        remixed_df.select("doc_id", "taken"),
        [(row.doc_id, row.taken) for row in mixed_rows],
    )


def test_mixed_documents_match_sampled_word_counts(spark):
    documents_df = frame(spark, CORPUS)
    config = MixConfig({"hot": 1, "Zed": 1})
    texts_by_id = {row[0]: row[1] for row in CORPUS}
    word_counts = Counter()
    sampled_rows = build_mixed_documents(documents_df, config).collect()
    for row in sampled_rows:
        assert (
            row.text in texts_by_id[row.doc_id]
            and row.source != "é"
            and row.key == row.size == "mine"
        )
        word_counts[row.doc_id] += len(words_of(row.text))
    assert {row.shard for row in sampled_rows} == set(range(config.shards))
    assert_rows(
        mix_sources(documents_df, config).where("taken > 0").select("doc_id", "taken"),
        word_counts.items(),
    )


def test_empty_input_and_blank_document(spark):
    assert_rows(mix_sources(frame(spark, []), MixConfig(rotating_weights)), [])
    mixed_df = mix_sources(
        frame(spark, [make_document(1, " ")]), MixConfig(rotating_weights)
    )
    assert_rows(
        mixed_df.select("doc_id", "size", "source_size", "target", "taken"),
        [(1, 0, 0, 0, 0)],
    )
