"""Tests for the Jaccard similarity join, using an all-pairs comparison as the reference."""

import random

import pyarrow as pa
import pytest

from shelfwork.llm import jaccard_join as join
from shelfwork.llm.components import connected_components
from shelfwork.llm.corpus import read_corpus_table, create_small_dataframe
from shelfwork.llm.jobs import find_near_duplicates
from shelfwork.llm.lsh_forest import (
    LSHForestConfig,
    find_candidate_groups,
    build_shingle_sets,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_document,
    frame,
    generate_text,
    words_of,
)
from tests.support import assert_rows, settings


def shingles(text):
    words = words_of(text)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def apply_edits(text, seed, num_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def make_corpus():
    """Build a corpus covering several similarity patterns.

    It has a large near-duplicate cluster, a transitive chain with dissimilar endpoints,
    pairs at and below the threshold, and edge-case rows.
    """
    base_text = generate_text("base", 200)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = [apply_edits(base_text, seed, seed % 5) for seed in range(45)]
    texts += [" ".join(vocabulary[start : start + 100]) for start in range(0, 100, 8)]
    texts += [
        " ".join(vocabulary[start:stop])
        for start, stop in [(200, 254), (200, 244), (300, 354), (300, 343)]
    ]
    texts += [
        "Two words",
        "two\tWORDS ",
        "two words more",
        *(f"{base_text[:300]} {generate_text(n, 80)}" for n in range(20)),
    ]
    return [
        *(make_document(doc_id, text) for doc_id, text in enumerate(texts)),
        *EDGE_CASE_ROWS,
    ]


def are_similar(left, right):
    passes_size_filter = 5 * min(len(left), len(right)) >= 4 * max(
        len(left), len(right)
    )
    return passes_size_filter and 9 * len(left & right) >= 4 * (len(left) + len(right))


def brute_force_clusters(rows):
    shingle_sets = [shingles(row[1]) for row in rows]
    adjacency = [
        {i for i, right in enumerate(shingle_sets) if are_similar(left, right)}
        for left in shingle_sets
    ]
    for row, neighbours in zip(rows, adjacency):
        members = set(neighbours)
        while (
            expanded := set().union(*(adjacency[member] for member in members))
        ) != members:
            members = expanded
        yield row, [rows[member] for member in members], len(neighbours) - 1


@pytest.fixture
def small_blocks(spark, monkeypatch):
    monkeypatch.setattr(join, "BLOCK_TEXTS", 6)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        yield


def expected_clusters_and_links(rows):
    return [
        (
            row[0],
            min(
                (member[0] for member in members if member[0] is not None), default=None
            ),
            len(members),
            num_links,
        )
        for row, members, num_links in brute_force_clusters(rows)
    ]


def test_clusters_and_links_match_brute_force(spark, small_blocks):
    assert_rows(
        join.jaccard_join(frame(spark, make_corpus())),
        expected_clusters_and_links(make_corpus()),
    )


def test_finds_all_links_in_sample_corpus(spark, sample_dir):
    documents = read_corpus_table(spark, sample_dir, "documents").collect()
    assert_rows(
        find_near_duplicates(spark, sample_dir), expected_clusters_and_links(documents)
    )


def test_deduplication_keeps_one_row_per_cluster(spark, small_blocks):
    representatives = {
        min(members, key=lambda row: (row[0] is not None, row[0]))
        for _, members, _ in brute_force_clusters(make_corpus())
    }
    deduplicated_df = join.drop_near_duplicates(frame(spark, make_corpus()))
    assert_rows(
        deduplicated_df,
        [(*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in representatives],
    )


def test_links_are_counted_once_when_trie_node_merging_is_disabled(spark, monkeypatch):
    monkeypatch.setattr(join, "_MERGING_FACTOR", 0)
    assert_rows(
        join.jaccard_join(frame(spark, make_corpus())),
        expected_clusters_and_links(make_corpus()),
    )


def test_shared_header_collisions_are_not_merged_into_one_group(spark):
    documents_df = frame(
        spark,
        [
            make_document(n, f"{generate_text('header', 62)} {generate_text(n, 42)}")
            for n in range(3000)
        ],
    )
    _, sets_df, candidates_df = join._generate_candidates(
        documents_df, LSHForestConfig()
    )
    group_comparisons = sum(
        size * (size - 1)
        for _, size in candidates_df.groupBy("group").count().collect()
    )
    node_comparisons = sum(
        row.members - 1
        for row in find_candidate_groups(sets_df, LSHForestConfig()).collect()
    )
    assert (
        1000 < group_comparisons <= 2 * node_comparisons
        and candidates_df.select("node").distinct().count() ** 2
        > 10 * group_comparisons
    )


def test_empty_input(spark):
    assert_rows(join.jaccard_join(frame(spark, [])), [])


def test_shared_shingles_are_counted_exactly():
    texts = [apply_edits(generate_text("base", 3000), seed, 300) for seed in range(30)]
    shared_counts = join.count_shared_shingles(*build_shingle_sets(pa.array(texts), 5))
    shingle_sets = list(map(shingles, texts))
    assert all(
        shared_counts[a, b] == len(shingle_sets[a] & shingle_sets[b])
        for a in range(30)
        for b in range(a)
    )


def test_prefix_is_shortened_until_expected_and_measured_recall_meet_target():
    config = LSHForestConfig()
    assert (
        config.prefix_for({10: 1000}) == 8 and config.expected_recall(9) < config.recall
    )
    assert config.prefix_for({10: 990, 7: 5, 6: 5}) == 6
    assert LSHForestConfig(threshold=0.5).prefix_for({}) == 2
    with pytest.raises(ValueError, match="recall"):
        LSHForestConfig(trees=2)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(200, 300)),
        (700, 700),
    ]
    expected = [
        *((node, 0) for node in path),
        *((node, 200) for node in [500, *range(200, 300)]),
    ]
    assert_rows(
        connected_components(
            create_small_dataframe(spark, edges, "a bigint, b bigint")
        ),
        expected,
    )
