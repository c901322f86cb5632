"""Join-based connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwork.operators.joins import lookup_join
from shelfwork.sources.workspace import materialize_as_table, next_step


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node that has an edge (`a`, `b`) to another node with the smallest node of its `component`.

    Each node picks its smallest neighbour as its parent and moves its other edges to that parent, while pointer
    jumping redirects every edge to its target's parent. Path lengths halve in each iteration until the graph is a star
    forest. Only aggregations and splittable joins are used, so heavily skewed component sizes are supported.
    """
    current_edges = materialize_as_table(_canonicalize_edges(edges))
    while not _is_star_forest(current_edges):
        parents = current_edges.groupBy("node").agg(F.min("lower").alias("parent"))
        target_parents = parents.select(
            F.col("node").alias("lower"), F.col("parent").alias("beyond")
        )
        with_parents = lookup_join(
            lookup_join(current_edges, parents, ["node"]),
            target_parents,
            ["lower"],
            "left",
        )
        new_source = F.when(F.col("lower") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        rewired_edges = with_parents.select(
            new_source.alias("a"), F.coalesce("beyond", "lower").alias("b")
        )
        current_edges = next_step(current_edges, _canonicalize_edges(rewired_edges))
    roots = current_edges.select(F.col("lower").alias("node"), "lower").distinct()
    return current_edges.unionByName(roots).withColumnRenamed("lower", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("lower")
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = F.explode(
        F.create_map(F.col("node"), F.lit(True), F.col("lower"), F.lit(False))
    )
    by_node = edges.select(endpoints.alias("node", "points")).groupBy("node")
    return (
        by_node.agg((F.bool_or("points") & (F.count("*") > 1)).alias("inner"))
        .where("`inner`")
        .isEmpty()
    )
