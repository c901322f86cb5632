"""Approximate cosine nearest neighbour search using inverted lists and adaptive dimension sampling (Gao and Long, 2023).

Unit vectors are randomly rotated, so any small subset of dimensions estimates the full distance. Each list stores
its vectors in column blocks. A scan accumulates distances block by block and prunes a candidate once its partial
distance significantly exceeds the query's current k-th nearest distance. The remaining candidates are scored exactly
on the original vectors.

Large lists are partitioned into cells and each list's queries into batches, so a task holds at most one of each. A cell
is shuffled once per batch that probes it; unprobed cells are not shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.llm.batches import lengths_to_offsets
from shelfwork.llm.clustering import spherical_kmeans, normalize_rows
from shelfwork.llm.corpus import create_small_dataframe, hash_to_uniform
from shelfwork.sources.workspace import materialize_as_table

BLOCK_DIMENSIONS = 16
CELL_ROWS = 2048
BATCH_QUERIES = 4096
MAX_LISTS = 4096

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# Scans run in single precision; this tolerance on squared distances preserves exact ties for the final ranking.
_ROUNDING_TOLERANCE = 1e-4
_CALIBRATION_QUERIES = 400
_QUERIES_PER_SCAN = 64


@dataclass(frozen=True)
class VectorIndex:
    """An inverted file index of all valid vectors. `cells` has one row per (list, part); `parts` counts cells per list.

    `reach[p]` is the recall estimated on the sample: the fraction of true neighbours in a query's nearest p + 1 lists.
    """

    rotation: np.ndarray
    centroids: np.ndarray
    reach: np.ndarray
    parts: DataFrame
    cells: DataFrame


def build_index(
    vectors: DataFrame, sample_size: int = 20_000, seed: int = 0
) -> VectorIndex:
    """Build an index from (vec_id, embedding) rows, fitting the centroids on at most `sample_size` of them.

    Rows are dropped if the id is null, or the vector is null, zero, has a null or non-finite component, or is not
    of the most common length. Duplicate rows are separate candidates. Other columns are ignored, and an index built
    from empty input returns no neighbours.
    """
    length_counts_df = (
        _usable(vectors).groupBy(F.size("embedding").alias("length")).count()
    )
    dimensions, num_rows = length_counts_df.orderBy(
        F.desc("count"), "length"
    ).first() or (1, 0)
    valid_df = _usable(vectors, dimensions)

    sampled_df = valid_df.withColumn(
        "draw", hash_to_uniform(F.lit(seed), "vec_id")
    ).where(F.col("draw") * num_rows < sample_size)
    sample = sampled_df.orderBy("draw").limit(sample_size).toArrow()["embedding"]
    unit_vectors = (
        np.unique(_normalize_embeddings(sample, dimensions), axis=0)
        if len(sample)
        else np.eye(1, dimensions)
    )
    num_lists = max(
        min(round(math.sqrt(num_rows) / 2), len(unit_vectors) // 20, MAX_LISTS), 1
    )
    centroids = spherical_kmeans(unit_vectors.astype(np.float32), num_lists, seed)
    rotation = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimensions, dimensions))
    ).Q

    assigned_df = materialize_as_table(
        valid_df.withColumn("list", _nearest_lists(centroids, F.lit(1))[0])
    )
    part_counts = (
        assigned_df.groupBy("list").agg(F.ceil(F.count("*") / CELL_ROWS)).collect()
    )
    parts_df = create_small_dataframe(
        vectors.sparkSession, part_counts, "list int, parts int"
    )
    partitioned_df = assigned_df.join(F.broadcast(parts_df), "list").withColumn(
        "part", F.pmod(F.hash("vec_id"), F.col("parts"))
    )
    schema = "list int, part int, ids binary, units binary, blocks binary"
    cells_df = partitioned_df.groupBy("list", "part").applyInArrow(
        lambda members: _build_cell(rotation, members), schema
    )
    return VectorIndex(
        rotation,
        centroids,
        _reach(unit_vectors, centroids, seed),
        parts_df,
        materialize_as_table(cells_df),
    )


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.98,
    significance: float = 2.1,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for the top `k` matches found for each query by cosine similarity.

    Ties go to the smaller id. Queries use the same schema and validation as indexed rows, and are deduplicated by id,
    keeping the lexicographically largest vector. A query never matches its own id. Enough lists are probed to meet
    `recall`, or all lists if the query's nearest list has fewer than `k` candidates. A larger `significance` prunes
    later and misses fewer neighbours.
    """
    if k < 1:
        raise ValueError("k is at least 1")
    grouped_queries = _usable(queries, len(index.rotation)).groupBy(
        F.col("vec_id").alias("query_id")
    )
    nearest_list = _nearest_lists(index.centroids, F.lit(1))
    deduplicated_df = materialize_as_table(
        grouped_queries.agg(F.max("embedding").alias("embedding")).withColumn(
            "home", nearest_list
        )
    )
    probe = partial(_probe_cells, index, k, significance)

    unbounded_df = deduplicated_df.withColumn("radius", F.lit(math.inf))
    first_pass_df = materialize_as_table(
        _select_top_k(probe(unbounded_df, F.col("home")), k)
    )
    radii_df = first_pass_df.where(F.col("rank") == k).select(
        "query_id", (2 - 2 * F.col("score")).alias("radius")
    )

    num_lists = len(index.centroids)
    probes_for_recall = int(np.searchsorted(index.reach, recall)) + 1
    num_probes = F.when(
        F.col("radius") < math.inf, probes_for_recall if recall < 1 else num_lists
    ).otherwise(num_lists)
    remaining_lists = F.array_except(
        _nearest_lists(index.centroids, num_probes), "home"
    )
    second_pass_df = probe(
        deduplicated_df.join(radii_df, "query_id", "left").fillna({"radius": math.inf}),
        remaining_lists,
    )
    return _select_top_k(first_pass_df.drop("rank").unionByName(second_pass_df), k)


def scan_blocks(
    queries: np.ndarray,
    blocks: np.ndarray,
    radii: np.ndarray,
    dimensions: int,
    significance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query index, candidate index, squared distance) arrays for the pairs that are not pruned.

    After d of D dimensions, the probability that a pair within squared radius r has a partial distance above
    r * d / D * (1 + significance / sqrt(d))**2 decays exponentially in significance**2.
    """
    scanned_dims = np.arange(1, len(blocks) + 1) * BLOCK_DIMENSIONS
    bounds = (
        np.minimum(
            scanned_dims / dimensions * (1 + significance / np.sqrt(scanned_dims)) ** 2,
            1,
        )[:, None]
        * radii
        + _ROUNDING_TOLERANCE
    )
    first_block_distances = (
        (queries[0] ** 2).sum(axis=1)[:, None]
        + (blocks[0] ** 2).sum(axis=1)
        - 2 * queries[0] @ blocks[0].T
    )
    query_idx, candidate_idx = np.nonzero(first_block_distances <= bounds[0][:, None])
    distances = first_block_distances[query_idx, candidate_idx]
    for query_block, candidate_block, bound in zip(queries[1:], blocks[1:], bounds[1:]):
        diffs = query_block.take(query_idx, axis=0) - candidate_block.take(
            candidate_idx, axis=0
        )
        distances += np.einsum("ij,ij->i", diffs, diffs)
        within_bound = np.flatnonzero(distances <= bound[query_idx])
        query_idx = query_idx[within_bound]
        candidate_idx = candidate_idx[within_bound]
        distances = distances[within_bound]
    return query_idx, candidate_idx, distances


def to_column_blocks(rotated: np.ndarray) -> np.ndarray:
    """Reshape vectors to [block, vector, dimension in block], zero-padding the last block."""
    padded = np.pad(
        rotated.astype(np.float32), [(0, 0), (0, -rotated.shape[1] % BLOCK_DIMENSIONS)]
    )
    return padded.reshape(len(rotated), -1, BLOCK_DIMENSIONS).transpose(1, 0, 2).copy()


def _usable(vectors: DataFrame, dimensions: int | None = None) -> DataFrame:
    valid_df = vectors.select(F.col("vec_id").cast("long"), "embedding").dropna()
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = valid_df.where(
        is_finite & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.where(F.size("embedding") == dimensions) if dimensions else valid_df


def _normalize_embeddings(
    embeddings: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Normalise in double precision. Prescaling by a power of two is exact and prevents overflow when squaring."""
    matrix = (
        pc.list_flatten(embeddings).to_numpy().astype(float).reshape(-1, dimensions)
    )
    return normalize_rows(
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    )


def _reach(
    units: np.ndarray, centroids: np.ndarray, seed: int, num_neighbours: int = 10
) -> np.ndarray:
    """Estimate recall by number of lists probed, using brute-force search on the sample as ground truth."""
    list_assignments = (units @ centroids.T).argmax(axis=1)
    hits_by_rank = np.zeros(len(centroids))
    for query in np.random.default_rng(seed).permutation(units)[:_CALIBRATION_QUERIES]:
        neighbour_idx = (-(units @ query)).argsort()[1 : num_neighbours + 1]
        np.add.at(
            hits_by_rank,
            (-(centroids @ query)).argsort().argsort()[list_assignments[neighbour_idx]],
            1,
        )
    return hits_by_rank.cumsum() / max(hits_by_rank.sum(), 1)


def _nearest_lists(centroids: np.ndarray, count: Column) -> Column:
    @F.arrow_udf("array<int>")
    def rank_lists(embeddings: pa.Array, counts: pa.Array) -> pa.Array:
        lengths = np.minimum(counts.to_numpy(), len(centroids))
        cosines = (
            _normalize_embeddings(embeddings, centroids.shape[1]).astype(np.float32)
            @ centroids.T
        )
        ranked_lists = (
            (-cosines).argsort(axis=1, kind="stable")
            if (lengths > 1).any()
            else cosines.argmax(axis=1)[:, None]
        )
        top_lists = ranked_lists[np.arange(ranked_lists.shape[1]) < lengths[:, None]]
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(lengths), pa.int32()),
            top_lists.astype(np.int32),
        )

    # Mark the UDF non-deterministic so the optimizer does not duplicate the call or push filters through it.
    return rank_lists.asNondeterministic()("embedding", count)


def _build_cell(rotation: np.ndarray, members: pa.Table) -> pa.Table:
    members = members.sort_by("vec_id")
    unit_vectors = _normalize_embeddings(members["embedding"], len(rotation))
    arrays = {
        "ids": members["vec_id"].to_numpy(),
        "units": unit_vectors,
        "blocks": to_column_blocks(unit_vectors @ rotation),
    }
    binary_columns = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table(
        {"list": members["list"][:1], "part": members["part"][:1], **binary_columns}
    )


def _probe_cells(
    index: VectorIndex, k: int, significance: float, queries: DataFrame, lists: Column
) -> DataFrame:
    """Route each query to the cells of its lists and return its top `k` matches per cell."""
    rotation = index.rotation
    group_keys = ["list", "part", "batch"]
    routed_df = materialize_as_table(queries.withColumn("list", lists)).withColumn(
        "list", F.explode("list")
    )
    batch_counts_df = routed_df.groupBy("list").agg(
        F.ceil(F.count("*") / BATCH_QUERIES).cast("int").alias("batches")
    )
    # There is one row per list, so `MAX_LISTS` bounds this broadcast.
    probed_lists_df = F.broadcast(batch_counts_df.join(index.parts, "list"))
    routed_df = routed_df.join(probed_lists_df, "list").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    routed_df = routed_df.withColumn("batch", F.pmod(F.hash("query_id"), "batches"))
    cells_df = index.cells.join(probed_lists_df, "list").withColumn(
        "batch", F.explode(F.sequence(F.lit(0), F.col("batches") - 1))
    )
    cells_df = cells_df.drop("parts", "batches")

    def search(asked: pa.Table, cell: pa.Table) -> pa.Table:
        query_batches = (
            asked.to_batches(_QUERIES_PER_SCAN) if len(cell) and len(asked) else []
        )
        return pa.Table.from_batches(
            [
                _search_cell(batch, cell, rotation, k, significance)
                for batch in query_batches
            ],
            _RESULT_SCHEMA,
        )

    cogrouped = routed_df.groupBy(*group_keys).cogroup(cells_df.groupBy(*group_keys))
    return cogrouped.applyInArrow(
        search, "query_id bigint, vec_id bigint, score double"
    )


def _search_cell(
    asked: pa.RecordBatch,
    cell: pa.Table,
    rotation: np.ndarray,
    k: int,
    significance: float,
) -> pa.RecordBatch:
    ids = np.frombuffer(cell["ids"][0].as_buffer(), np.int64)
    unit_vectors = np.frombuffer(cell["units"][0].as_buffer(), float).reshape(
        len(ids), -1
    )
    blocks = np.frombuffer(cell["blocks"][0].as_buffer(), np.float32).reshape(
        -1, len(ids), BLOCK_DIMENSIONS
    )
    query_ids = asked["query_id"].to_numpy()
    query_vectors = _normalize_embeddings(asked["embedding"], len(rotation))
    radii = asked["radius"].to_numpy()
    query_idx, candidate_idx, _ = scan_blocks(
        to_column_blocks(query_vectors @ rotation),
        blocks,
        radii,
        len(rotation),
        significance,
    )
    not_self_match = query_ids[query_idx] != ids[candidate_idx]
    query_idx, candidate_idx = query_idx[not_self_match], candidate_idx[not_self_match]

    chunks = np.array_split(
        np.arange(len(query_idx)), len(query_idx) * len(rotation) // 2**20 + 1
    )
    scores = np.concatenate(
        [
            (query_vectors[query_idx[chunk]] * unit_vectors[candidate_idx[chunk]]).sum(
                axis=1
            )
            for chunk in chunks
        ]
    )
    top_k = np.lexsort((-scores, query_idx))[
        np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
    ]
    return pa.record_batch(
        [query_ids[query_idx[top_k]], ids[candidate_idx[top_k]], scores[top_k]],
        _RESULT_SCHEMA,
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
