"""Traverse link graphs of any depth, including cyclic ones. Nodes are URLs; `edges` has the columns src and dst.

Edges are partitioned by connectivity into blocks of bounded size. To compute distances, each block is contracted to
shortcut edges between its boundary nodes, and the shortcuts are partitioned recursively until each region fits in one
block. Distances are then propagated down level by level, so a deep graph needs a number of steps logarithmic in its size.

When shortcuts do not shrink the graph, as in a wide, shallow one, values are propagated iteratively: each block that
receives messages propagates them along its own edges and sends improved values at boundary nodes to the other blocks.
This takes one iteration per block crossing, which is slow only for deep graphs with no small cuts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwork.functions.graph_blocks import (
    build_adjacency_list,
    compute_shortcut_edges,
    shortest_ways,
    united_sets,
    build_weighted_graph,
)
from shelfwork.functions.logic import all_of
from shelfwork.operators.joins import (
    broadcast_if_small,
    flag_matches,
    semi_join,
    lookup_join,
    force_shuffle_join,
)
from shelfwork.operators.link_blocks import (
    BLOCK_EDGES,
    EdgeBlocks,
    assign_blocks,
    site_of,
)
from shelfwork.sources.workspace import materialize_as_table

_ORIGINS_PER_TASK = 256
_TARGETS_PER_SET = 16_384
_STEPS_PER_MERGE = 8
_ROWS_PER_BATCH = 2048
# Build another level only if contraction leaves at most this fraction of the edges.
_LEVEL_SHRINK_THRESHOLD = 0.85
_SET_SCHEMA = "struct<members array<int>, own int, packed binary>"


def reachable(
    starts: DataFrame, edges: DataFrame, block_edges: int = BLOCK_EDGES
) -> DataFrame:
    """Return (origin, node, depth) for every node reachable from the (origin, node) rows in `starts`.

    The depth is the shortest path length in hops, or 0 for a start node.
    """
    seeds = materialize_as_table(
        starts.select("origin", "node", F.lit(0).alias("value")).dropna()
    )
    return _compute_distances(
        seeds, EdgeBlocks.by_links(edges, block_edges)
    ).withColumnRenamed("value", "depth")


def count_leaves(edges: DataFrame, block_edges: int = BLOCK_EDGES) -> DataFrame:
    """Count the distinct leaves reachable from each source node, returning (node, leaves, on_cycle).

    Edges with `to_leaf` set end at a leaf; the others end at internal nodes. Targets are indexed in batches, and
    each batch's bitsets are propagated along the reversed edges. Counts are summed across batches, which avoids
    materializing node pairs. A node is on a cycle if its own bit propagates back to it.
    """
    targets = edges.groupBy("dst", "to_leaf").agg(F.min("src").alias("src"))
    batch_size = min(block_edges, _TARGETS_PER_SET)
    targets = assign_blocks(
        targets, site_of("src"), ["to_leaf", "src", "dst"], batch_size
    ).select(
        "dst",
        "to_leaf",
        F.concat_ws(" ", "to_leaf", "block").alias("origin"),
        (F.col("number") % batch_size).cast("int").alias("place"),
    )
    indexed_edges = lookup_join(edges, force_shuffle_join(targets), ["dst", "to_leaf"])
    by_source = indexed_edges.groupBy("origin", F.col("src").alias("node"))
    own_bits = targets.where("NOT to_leaf").select(
        "origin", F.col("dst").alias("node"), F.col("place").alias("own")
    )
    seeds = by_source.agg(F.collect_set("place").alias("members")).unionByName(
        own_bits, allowMissingColumns=True
    )
    seeds = seeds.select(
        "origin",
        "node",
        F.struct("members", "own", F.lit(None)).cast(_SET_SCHEMA).alias("value"),
    )

    # A self-loop ensures that each source has a block where all of its incoming bitsets are merged.
    reversed_edges = (
        edges.where("NOT to_leaf")
        .select("dst", "src")
        .union(edges.select("src", "src").distinct())
    )
    blocks = EdgeBlocks.by_links(reversed_edges.toDF("src", "dst"), block_edges)
    results = _propagate_costs(materialize_as_table(seeds), blocks, united_sets)
    batch_stats = results.groupBy("node", "origin").agg(
        F.min("cost").alias("cost"), F.count("value.own").alias("returned")
    )
    leaf_count = F.sum(
        F.when(F.col("origin").startswith("true"), -F.col("cost")).otherwise(0)
    )
    return batch_stats.groupBy("node").agg(
        leaf_count.alias("leaves"), (F.sum("returned") > 0).alias("on_cycle")
    )


def _compute_distances(seeds: DataFrame, blocks: EdgeBlocks) -> DataFrame:
    """Return shortest distances from the seeds as (origin, node, value), solving block boundaries before interiors."""
    if not blocks.are_closed:
        open_block_edges = semi_join(
            blocks.edges, blocks.edges.where("exit"), ["block"]
        )
        shortcuts = materialize_as_table(_shortcuts(open_block_edges, seeds))
        shortcut_blocks = EdgeBlocks.cut(
            shortcuts, F.col("region"), ["number", "src", "dst"], blocks.size
        )
        if shortcuts.count() <= _LEVEL_SHRINK_THRESHOLD * open_block_edges.count():
            seeds = _compute_distances(seeds, shortcut_blocks)
        else:
            seeds = _merge_min_distances(
                seeds, _propagate_costs(seeds, shortcut_blocks, shortest_ways)
            )
    return _merge_min_distances(
        seeds,
        _settle_blocks(
            _replicate_seeds_to_blocks(seeds, blocks), blocks.edges, shortest_ways
        ),
    )


def _replicate_seeds_to_blocks(seeds: DataFrame, blocks: EdgeBlocks) -> DataFrame:
    """Replicate each seed to every `block` that contains outgoing edges of its node."""
    return materialize_as_table(
        lookup_join(seeds, force_shuffle_join(blocks.homes()), ["node"])
    )


def _merge_min_distances(seeds: DataFrame, distances: DataFrame) -> DataFrame:
    candidates = seeds.unionByName(distances.select(*seeds.columns))
    return materialize_as_table(
        candidates.groupBy("origin", "node").agg(F.min("value").alias("value"))
    )


def _shortcuts(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Contract each block to shortcut edges. Shortcuts inherit their source's `number` to preserve locality."""
    schema = StructType(
        [edges.schema[name] for name in ("region", "number", "src", "dst", "length")]
    ).toNullable()
    row_type = pa.struct(list(to_arrow_schema(schema)))

    def contract_block(block: pa.Table) -> pa.Table:
        cols = block.to_pydict()
        graph = build_weighted_graph(zip(cols["src"], cols["dst"], cols["length"]))
        number_by_src = dict(sorted(zip(cols["src"], cols["number"])))
        entries = set(compress(cols["src"], cols["entry"]))
        exits = set(compress(cols["dst"], cols["exit"]))
        rows = [
            (cols["region"][0], number_by_src[edge[0]], *edge)
            for edge in compute_shortcut_edges(graph, entries, exits)
        ]
        return pa.Table.from_struct_array(pa.array(rows, row_type))

    entry_nodes = force_shuffle_join(
        edges.where("exit")
        .select(F.col("dst").alias("src"))
        .union(seeds.select("node"))
    )
    return (
        flag_matches(edges, entry_nodes, ["src"], "entry")
        .groupBy("block")
        .applyInArrow(contract_block, schema)
    )


def _propagate_costs(
    seeds: DataFrame, blocks: EdgeBlocks, solver: Callable
) -> DataFrame:
    """Propagate (origin, node, value) along the edges with a `graph_blocks` solver until no cost decreases.

    Returns the results from all blocks and iterations. Each iteration is materialized, so losing an executor
    requires recomputing at most that iteration.
    """
    edges, messages = blocks.edges, _replicate_seeds_to_blocks(seeds, blocks)
    results = latest = materialize_as_table(_settle_blocks(messages, edges, solver))
    if blocks.are_closed:
        return results
    # Only blocks targeted by an exit edge can receive new messages, so filter out the rest before iterating.
    exits = edges.where("exit").select(F.col("dst").alias("node"))
    node_blocks = materialize_as_table(
        semi_join(blocks.homes(), force_shuffle_join(exits), ["node"])
    )
    edges, messages = (
        materialize_as_table(semi_join(rows, node_blocks, ["block"]))
        for rows in (edges, messages)
    )
    previous, iteration = results.limit(0), 0
    keys_match = all_of(
        F.col(f"new.{name}") == F.col(f"old.{name}")
        for name in ("origin", "node", "block")
    )
    not_improved = keys_match & (F.col("new.cost") >= F.col("old.cost"))
    while not latest.where("exit").isEmpty():
        previous_exits = force_shuffle_join(previous.where("exit"))
        improved = (
            latest.where("exit")
            .alias("new")
            .join(previous_exits.alias("old"), not_improved, "left_anti")
        )
        routed = lookup_join(
            improved.withColumnRenamed("block", "sender"),
            force_shuffle_join(node_blocks),
            ["node"],
        )
        new_messages = materialize_as_table(
            routed.where("sender != block").select(*messages.columns)
        )
        messages, previous, iteration = (
            messages.union(new_messages),
            results,
            iteration + 1,
        )
        if iteration % _STEPS_PER_MERGE == 0:
            messages, previous = materialize_as_table(messages), materialize_as_table(
                previous
            )
        active_messages = lookup_join(
            messages,
            new_messages.select("block", "origin").distinct(),
            ["block", "origin"],
            "left_semi",
        )
        active_edges = edges.join(
            broadcast_if_small(new_messages.select("block").distinct()),
            "block",
            "left_semi",
        )
        latest = materialize_as_table(
            _settle_blocks(active_messages, active_edges, solver)
        )
        results = previous.union(latest)
    return results


def _settle_blocks(
    messages: DataFrame, edges: DataFrame, solver: Callable
) -> DataFrame:
    """Run `solver` on each block, bucketing messages by origin to bound each task's input size and work."""
    schema = StructType.fromDDL(
        "block string, origin string, node string, exit boolean, cost bigint"
    )
    schema = schema.add("value", messages.schema["value"].dataType).toNullable()
    row_type = pa.struct(list(to_arrow_schema(schema)))

    def solve_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (block, _), group in groupby(rows, itemgetter("block", "task")):
            by_origin = build_adjacency_list((row["origin"], row) for row in group)
            edge_rows = by_origin.pop(None, [])
            graph = build_weighted_graph(
                map(itemgetter("src", "dst", "length"), edge_rows)
            )
            exits = {edge["dst"] for edge in edge_rows if edge["exit"]}
            for origin, origin_messages in by_origin.items():
                for node, *result in solver(
                    graph, map(itemgetter("node", "value"), origin_messages), exits
                ):
                    yield block, origin, node, node in exits, *result

    def solve_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = solve_groups(batches)
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    task_counts = messages.groupBy("block").agg(
        F.ceil(F.count_distinct("origin") / _ORIGINS_PER_TASK).alias("tasks")
    )
    combined = messages.unionByName(
        edges.drop("region", "number"), allowMissingColumns=True
    )
    task_inputs = lookup_join(combined, task_counts, ["block"])
    edge_task_ids = F.when(
        F.col("origin").isNull(), F.sequence(F.lit(0), F.col("tasks") - 1)
    )
    task_id = F.explode(
        edge_task_ids.otherwise(F.array(F.pmod(F.xxhash64("origin"), "tasks")))
    )
    # Most blocks are small sites, so pack many into each Arrow batch to avoid the overhead of one UDF call per block.
    partitioned = (
        task_inputs.withColumn("task", task_id)
        .repartition("block", "task")
        .sortWithinPartitions("block", "task")
    )
    return partitioned.mapInArrow(solve_partition, schema)
