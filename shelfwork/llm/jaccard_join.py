"""Jaccard similarity join over word shingles, with clustering of matched documents into duplicate classes.

Identical shingle sets are deduplicated first. The sets under each trie node of the LSH forest then form a candidate
group, which is verified exactly in bounded-size tiles by multiplying shingle incidence matrices. Groups are merged if
they overlap enough to be cheaper to verify together, but not if they are only chained by random collisions. A tile
emits one row per text rather than per pair, so near-duplicate groups can be arbitrarily large. Classes are built from
verified matches only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.batches import (
    combine_hashes,
    lengths_to_offsets,
    offsets_to_parent_indices,
    release_memory,
    find_run_starts,
)
from shelfwork.llm.components import connected_components
from shelfwork.llm.corpus import join_document_results
from shelfwork.llm.lsh_forest import (
    LSHForestConfig,
    find_candidate_groups,
    build_shingle_sets,
    compute_signatures,
)
from shelfwork.operators.joins import lookup_join
from shelfwork.sources.workspace import materialize_as_table

# Approximate limits on the texts and shingles per block. Each tile compares two blocks.
BLOCK_TEXTS = 800
BLOCK_SHINGLES = 400_000

# Merge connected groups if the number of comparisons grows by at most this factor.
_MERGING_FACTOR = 2
_COLUMNS_PER_BATCH = 2048
_LARGE_TILE_BYTES = 256 * 1024


def jaccard_join(
    documents: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Cluster near-duplicate documents and return (doc_id, class_id, class_size, links) for each row.

    `links` counts the other rows that meet the similarity threshold, including exact duplicates. A class is a
    connected component of the similarity graph, identified by its smallest doc_id (null only if all are null). Null,
    empty and blank texts are duplicates of each other, as are repeated rows. Other columns are ignored, and empty
    input produces empty output.

    Each text is shingled in full, using about 12 times its size in memory. Counting links is quadratic in the number
    of distinct texts in a group, with the work distributed across its tiles; `drop_near_duplicates` avoids this cost.
    """
    digests, sets, candidates = _generate_candidates(documents, config)
    verified = _verify_tiles(
        _build_unresolved_tiles(candidates.withColumn("settled", F.lit(False))), config
    )
    link_counts = verified.groupBy("node").agg(F.sum("links").alias("linked"))
    classes = _assign_duplicate_classes(sets, verified).join(
        link_counts, "node", "left"
    )
    links = (F.col("copies") - 1 + F.zeroifnull("linked")).alias("links")
    return lookup_join(digests, classes, ["digest"]).select(
        "key.doc_id", "class_id", "class_size", links
    )


def drop_near_duplicates(
    documents: DataFrame, config: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Keep exactly one row per `jaccard_join` class, the first by doc_id (nulls first), preserving all columns.

    Each block is first verified together with its group's first text. Texts connected to that text are resolved, and
    only the rest need further comparison, so a large group of near duplicates takes linear time.
    """
    digests, sets, candidates = _generate_candidates(documents, config)
    candidates = candidates.withColumn("earlier", F.slice("earlier", 1, 0))
    verified = _verify_tiles(_build_within_block_tiles(candidates), config)
    statuses = (
        verified.where("blocks > 1")
        .selectExpr("node", "group", "leader = first AS settled")
        .distinct()
    )
    if not verified.where("blocks > 1").isEmpty():
        verified = verified.unionByName(
            _verify_tiles(
                _build_unresolved_tiles(candidates.join(statuses, ["node", "group"])),
                config,
            )
        )

    duplicates = lookup_join(
        digests,
        _assign_duplicate_classes(sets, verified).where("class_size > 1"),
        ["digest"],
    )
    keep_flags = duplicates.groupBy(
        "key", (F.col("key") == F.col("first_key")).alias("stays")
    ).count()
    keep_flags = keep_flags.where("NOT stays OR count > 1").select("key", "stays")
    flagged = join_document_results(
        documents.select("doc_id", "text", F.struct("*").alias("row")), keep_flags
    )
    deduplicated = flagged.where("stays").dropDuplicates(["doc_id", "text"])
    return flagged.where("stays IS NULL").unionByName(deduplicated).select("row.*")


def count_shared_shingles(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count shared shingles for each pair of sets. Shingles found in the same sets form one weighted matrix column."""
    num_sets = len(offsets) - 1
    order = shingles.argsort()
    set_ids = offsets_to_parent_indices(offsets)[order]
    starts = find_run_starts(shingles[order])
    run_lengths = np.diff(starts, append=len(order))
    shared = np.flatnonzero(run_lengths > 1)
    membership_hashes = np.add.reduceat(
        combine_hashes([np.arange(num_sets)])[set_ids], starts
    )[shared]
    _, unique_indices, weights = np.unique(
        membership_hashes, return_index=True, return_counts=True
    )

    columns = np.full(len(starts), -1)
    columns[shared[unique_indices]] = np.arange(len(unique_indices))
    columns = np.repeat(columns, run_lengths)
    set_ids = set_ids[columns >= 0]
    columns = columns[columns >= 0]
    intersections = np.zeros((num_sets, num_sets))
    for start in range(0, len(weights), _COLUMNS_PER_BATCH):
        batch_weights = weights[start : start + _COLUMNS_PER_BATCH]
        in_batch = (columns >= start) & (columns < start + len(batch_weights))
        incidence = np.zeros(
            (num_sets, len(batch_weights)),
            np.float32 if batch_weights.sum() < 2**24 else np.float64,
        )
        incidence[set_ids[in_batch], columns[in_batch] - start] = 1
        intersections += (
            incidence * batch_weights.astype(incidence.dtype)
        ) @ incidence.T
    return intersections


def _generate_candidates(
    documents: DataFrame, config: LSHForestConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return each row's shingle set digest, the distinct sets with node IDs, and the candidates with group and text."""
    signatures = materialize_as_table(compute_signatures(documents, config))
    set_columns = (
        F.first(name).alias(name) for name in ("size", "labels", "probe_match")
    )
    min_keys = F.min("key").alias("key"), F.min("key.doc_id").alias("doc_id")
    sets = signatures.groupBy("digest").agg(
        F.count("*").alias("copies"), *min_keys, *set_columns
    )
    # Materialize the sets before use, which also keeps the generated node IDs stable.
    sets = materialize_as_table(
        sets.withColumn("node", F.monotonically_increasing_id())
    )
    groups = _groups_to_verify(find_candidate_groups(sets.where("size > 0"), config))
    members = sets.select("key", "node", "size", "copies").join(groups, "node")
    texts = (
        join_document_results(documents.select("doc_id", "text"), members)
        .where("node IS NOT NULL")
        .drop("doc_id")
    )
    candidates = (
        materialize_as_table(texts.dropDuplicates(["node"]))
        .select("*", F.inline("groups"))
        .drop("groups")
    )
    return signatures.select("key", "digest"), sets, candidates


def _groups_to_verify(members: DataFrame) -> DataFrame:
    """Return each node's `groups` as (group, first, earlier). A pair is counted only in its earliest shared group."""
    components = connected_components(members.selectExpr("node AS a", "first AS b"))
    node_groups = F.sort_array(F.collect_list(F.struct("group", "first"))).alias(
        "groups"
    )
    nodes = (
        members.groupBy("node")
        .agg(node_groups, F.sum(F.col("members") - 1).alias("partners"))
        .join(components, "node")
    )
    is_dense = (F.count("*") - 1 <= _MERGING_FACTOR * F.avg("partners")).alias(
        "is_dense"
    )
    flagged = lookup_join(
        nodes, nodes.groupBy("component").agg(is_dense), ["component"]
    )
    merged = F.array(
        F.struct(F.col("component").alias("group"), F.col("component").alias("first"))
    )
    assigned = flagged.withColumn(
        "groups", F.when(F.col("is_dense"), merged).otherwise(F.col("groups"))
    )
    groups = F.transform(
        "groups",
        lambda group, index: group.withField(
            "earlier", F.slice("groups.group", 1, index)
        ),
    )
    return assigned.select("node", groups.alias("groups"))


def _block_count(condition: Column) -> Column:
    weight = F.greatest("size", F.lit(BLOCK_SHINGLES // BLOCK_TEXTS))
    return F.least(
        F.ceil(F.sum(F.when(condition, weight)) / BLOCK_SHINGLES), F.count_if(condition)
    )


def _build_within_block_tiles(candidates: DataFrame) -> DataFrame:
    """Build one tile per block, replicating each group's first node to all of its blocks."""
    block_counts = candidates.groupBy("group").agg(
        _block_count(F.lit(True)).alias("blocks")
    )
    first_node_blocks = F.when(
        F.col("node") == F.col("first"), F.sequence(F.lit(0), F.col("blocks") - 1)
    )
    block = F.explode(
        first_node_blocks.otherwise(F.array(F.pmod(F.xxhash64("node"), "blocks")))
    )
    assigned = lookup_join(candidates, block_counts, ["group"]).withColumn(
        "block", block
    )
    return assigned.withColumn("partner", F.col("block"))


def _build_unresolved_tiles(candidates: DataFrame) -> DataFrame:
    """Pair each unresolved (not `settled`) block with every block in its group. Unresolved blocks are numbered first."""
    resolved = F.col("settled")
    node_hash = F.xxhash64("node")
    counts = _block_count(~resolved).alias("open"), (
        _block_count(~resolved) + _block_count(resolved)
    ).alias("blocks")
    with_counts = lookup_join(
        candidates,
        candidates.groupBy("group").agg(*counts).where("open > 0"),
        ["group"],
    )
    resolved_block = F.col("open") + F.pmod(node_hash, F.col("blocks") - F.col("open"))
    num_partners = F.when(resolved, F.col("open")).otherwise(F.col("blocks"))
    assigned = with_counts.withColumn(
        "block", F.when(resolved, resolved_block).otherwise(F.pmod(node_hash, "open"))
    )
    return assigned.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )


def _verify_tiles(tiles: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Return each text's link count and `leader` (the smallest node ID in its connected component) per tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        adjacency = (
            _compute_jaccard_matrix(tile["text"].combine_chunks(), config.words)
            >= config.threshold
        )
        if tile.nbytes > _LARGE_TILE_BYTES:
            release_memory()
        adjacency &= tile["block"].to_numpy()[:, None] == tile["partner"].to_numpy()
        if len(earlier := pc.list_flatten(tile["earlier"]).to_numpy()):
            adjacency &= (
                count_shared_shingles(
                    earlier,
                    lengths_to_offsets(
                        pc.list_value_length(tile["earlier"]).to_numpy()
                    ),
                )
                == 0
            )
        np.fill_diagonal(adjacency, False)
        results = {
            "links": adjacency @ tile["copies"].to_numpy(),
            "leader": tile["node"].take(_label_components(adjacency)),
        }
        return pa.table(
            {
                **{name: tile[name] for name in ("node", "group", "first", "blocks")},
                **results,
            }
        )

    keyed_tiles = tiles.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    schema = "node bigint, group bigint, first bigint, blocks bigint, links bigint, leader bigint"
    return materialize_as_table(
        keyed_tiles.groupBy("group", "low", "high").applyInArrow(verify_tile, schema)
    )


def _compute_jaccard_matrix(texts: pa.Array, width: int) -> np.ndarray:
    shingles, offsets = build_shingle_sets(texts, width)
    sizes = np.diff(offsets)
    intersections = count_shared_shingles(shingles, offsets)
    return intersections / (sizes[:, None] + sizes - intersections)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of a symmetric adjacency matrix with the smallest row index in its connected component."""
    labels = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if labels[root] < 0 else []
        while len(frontier):
            labels[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _assign_duplicate_classes(sets: DataFrame, verified: DataFrame) -> DataFrame:
    """Return (digest, node, copies, class_id, class_size, first_key) for each shingle set."""
    components = connected_components(
        verified.select(F.col("node").alias("a"), F.col("leader").alias("b"))
    )
    labelled = sets.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    class_stats = labelled.groupBy("component").agg(
        F.min("doc_id").alias("class_id"),
        F.sum("copies").alias("class_size"),
        F.min("key").alias("first_key"),
    )
    return lookup_join(
        labelled.select("digest", "node", "copies", "component"),
        class_stats,
        ["component"],
    )
