"""Compute page depths in pagination chains, which may be very long, merge, or contain cycles.

Each edge block contracts its part of the chains into *segments*: paths that can only be entered at their head.
Pointer doubling between heads then traverses a chain of n segments in about log2(n) iterations, regardless of how its
URLs are distributed across blocks. Each iteration is materialized, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.graph_blocks import (
    MEMBER,
    OPEN_VISIT,
    POINTER,
    VISIT,
    contract_chains,
)
from shelfwork.operators.joins import lookup_join
from shelfwork.operators.link_blocks import BLOCK_EDGES, EdgeBlocks
from shelfwork.sources.workspace import materialize_as_table, next_step


def follow_chains(
    starts: DataFrame, edges: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return (origin, node, depth) along the chain from each (origin, node) start; `edges` has at most one dst per src.

    The start node has depth 0. A chain ends at a node with no outgoing edge, or just before revisiting a node.
    """
    starts = starts.select("origin", F.col("node").alias("src")).dropna().distinct()
    contracted = materialize_as_table(
        _contract_blocks(EdgeBlocks.by_site(edges, block_edges), starts)
    )

    def filter_by_kind(kind: str) -> DataFrame:
        return contracted.where(F.col("kind") == kind).drop("kind")

    visits = filter_by_kind(VISIT).union(
        _expand_by_pointer_doubling(filter_by_kind(OPEN_VISIT), filter_by_kind(POINTER))
    )
    heads = _advance_frontier(starts.withColumn("depth", F.lit(0)), visits)
    return _advance_frontier(heads, filter_by_kind(MEMBER)).select(
        "origin", F.col("src").alias("node"), F.col("depth").cast("int")
    )


def _contract_blocks(blocks: EdgeBlocks, starts: DataFrame) -> DataFrame:
    """Apply `contract_chains` to each block and return (kind, src, dst, steps)."""
    row_type = pa.struct(
        {
            "kind": pa.string(),
            "src": pa.string(),
            "dst": pa.string(),
            "steps": pa.int64(),
        }
    )

    def contract_block(block: pa.Table) -> pa.Table:
        edges = block.to_pydict()
        entry_nodes = {
            node: is_start
            for node, is_start in zip(edges["src"], edges["is_start"])
            if is_start is not None
        }
        exit_nodes = set(compress(edges["dst"], edges["exit"]))
        rows = contract_chains(
            dict(zip(edges["src"], edges["dst"])), entry_nodes, exit_nodes
        )
        return pa.Table.from_struct_array(pa.array(list(rows), row_type))

    cross_block_targets = blocks.edges.where("exit").select("dst", F.lit(False))
    entry_nodes = starts.select("src", F.lit(True).alias("is_start")).union(
        cross_block_targets
    )
    flagged_edges = blocks.edges.join(
        entry_nodes.groupBy("src").agg(F.bool_or("is_start").alias("is_start")),
        "src",
        "left",
    )
    by_block = flagged_edges.select("block", "src", "dst", "exit", "is_start").groupBy(
        "block"
    )
    return by_block.applyInArrow(
        contract_block, "kind string, src string, dst string, steps bigint"
    )


def _expand_by_pointer_doubling(visits: DataFrame, pointers: DataFrame) -> DataFrame:
    """Extend each start node's visits by pointer doubling until no new segment heads are reached."""
    paths = visits.withColumn("is_visit", F.lit(True)).union(
        pointers.withColumn("is_visit", F.lit(False))
    )
    previous_count, count = 0, visits.count()
    while count > previous_count:
        extended = lookup_join(paths, pointers.toDF("dst", "beyond", "more"), ["dst"])
        extended = extended.selectExpr(
            "is_visit", "src", "beyond AS dst", "steps + more AS steps"
        )
        combined = extended.unionByName(paths.where("is_visit"))
        paths = next_step(
            paths,
            combined.groupBy("is_visit", "src", "dst").agg(
                F.min("steps").alias("steps")
            ),
        )
        visits, pointers = (
            paths.where(condition).drop("is_visit")
            for condition in ("is_visit", "NOT is_visit")
        )
        previous_count, count = count, visits.count()
    return visits


def _advance_frontier(frontier: DataFrame, paths: DataFrame) -> DataFrame:
    """Advance each (origin, src, depth) row along all paths from src. Rows with no outgoing path are unchanged."""
    depth = F.col("depth") + F.zeroifnull("steps")
    joined = lookup_join(frontier, paths, ["src"], "left")
    return joined.select(
        "origin", F.coalesce("dst", "src").alias("src"), depth.alias("depth")
    )
