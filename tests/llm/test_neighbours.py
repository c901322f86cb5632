"""Tests for nearest neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwork.llm import neighbours
from shelfwork.llm.clustering import normalize_rows
from shelfwork.llm.corpus import read_corpus_table, create_small_dataframe
from shelfwork.llm.jobs import find_similar_embeddings
from shelfwork.llm.neighbours import (
    build_index,
    to_column_blocks,
    nearest_neighbours,
    scan_blocks,
)
from tests.support import assert_rows, count_shuffled_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def test_recall_and_exact_scores(spark, sample_dir):
    rows = sorted(read_corpus_table(spark, sample_dir, "embeddings").collect())
    unit_vectors = normalize_rows(np.array([row.embedding for row in rows]))
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, len(rows), 50)
        for vec_id in np.argsort(-cosines[query_id])[:5]
    }
    results = sorted(find_similar_embeddings(spark, sample_dir).collect())
    assert [row.rank for row in results] == [1, 2, 3, 4, 5] * (len(ground_truth) // 5)
    assert len(
        ground_truth & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.9 * len(ground_truth)
    assert [row.score for row in results] == pytest.approx(
        [cosines[row.query_id, row.vec_id] for row in results], abs=1e-14
    )


def test_hot_vector_is_split_across_cells_and_ties_resolve_to_smaller_ids(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_ROWS", 50)
    monkeypatch.setattr(neighbours, "BATCH_QUERIES", 10)
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(12, 40))[np.arange(900) % 12] + 0.3 * rng.normal(
        size=(900, 40)
    )
    matrix[::3] = matrix[0]
    vectors_df = create_small_dataframe(
        spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA
    )
    index = build_index(vectors_df, sample_size=600)
    assert max(row.parts for row in index.parts.collect()) >= 6
    assert np.searchsorted(index.reach, 0.98) < len(index.centroids) / 2

    results = sorted(
        nearest_neighbours(index, vectors_df.where("vec_id < 30"), k=3).collect()
    )
    assert [row.vec_id for row in results if row.query_id == 6] == [0, 3, 9]
    cosines = np.round(
        normalize_rows(matrix)[:30] @ normalize_rows(matrix).T - 9 * np.eye(30, 900), 12
    )
    assert (
        np.mean(
            np.argsort(-cosines, kind="stable")[:, :3].ravel()
            == [row.vec_id for row in results]
        )
        >= 0.9
    )
    single_query_df = nearest_neighbours(index, vectors_df.where("vec_id = 1"), k=3)
    assert count_shuffled_rows(single_query_df, "blocks") < index.cells.count() / 2


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1e300, 0.0]),
        (1, [0.0, 1e-300]),
        (2, [-2.0, 0.0]),
        (2, [-2.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 0.0, 0.0],
    ]
    vectors_df = create_small_dataframe(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, start=3), (None, [1.0, 0.0])],
        VECTORS_SCHEMA,
    )
    vectors_df = vectors_df.withColumns(
        {name: F.lit("mine") for name in ("list", "part", "score", "query_id")}
    )
    expected = [
        (0, 1, 1, 0),
        (0, 2, 2, -1),
        (0, 3, 2, -1),
        (1, 1, 0, 0),
        (1, 2, 2, 0),
        (1, 3, 2, 0),
    ]
    assert_rows(
        nearest_neighbours(build_index(vectors_df), vectors_df, k=5),
        [*expected, (2, 1, 1, 0), (2, 2, 0, -1)],
    )


def test_empty_input(spark):
    vectors_df = create_small_dataframe(spark, [], VECTORS_SCHEMA)
    assert_rows(nearest_neighbours(build_index(vectors_df), vectors_df, k=5), [])


def test_distant_candidates_are_pruned_before_all_blocks_are_scanned():
    rng = np.random.default_rng(1)
    candidates = normalize_rows(rng.normal(size=(500, 64)))
    query = normalize_rows(candidates[7:8] + 0.02 * rng.normal(size=64))
    first_blocks = to_column_blocks(query)[:1], to_column_blocks(candidates)[:1]
    assert scan_blocks(*first_blocks, np.array([0.1]), 64, 2.1)[1].tolist() == [7]
