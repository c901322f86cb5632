"""Partition a link graph into blocks of bounded size, minimizing how often paths cross block boundaries.

Most links stay within a site, so each site forms one block if it fits. Otherwise the graph is partitioned by
connectivity: small sites and individual pages of large sites start as clusters, which are coarsened by minimum-label
propagation until the inter-cluster links fit in one task (Aydin et al., "Distributed balanced partitioning via linear
embedding"). That task computes a linear embedding of the clusters. During uncoarsening, each subcluster's position is
averaged with its neighbours'. Linked pages end up close together regardless of URL, and blocks are contiguous ranges
of that ordering.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.functions import graph_blocks
from shelfwork.functions.graph_blocks import linearize_components, build_weighted_graph
from shelfwork.functions.urls import host
from shelfwork.operators.joins import lookup_join, force_shuffle_join
from shelfwork.sources.workspace import materialize, materialize_as_table

BLOCK_EDGES = 50_000

# Pickle the helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(graph_blocks)


@dataclass(frozen=True)
class EdgeBlocks:
    """Materialized `edges` (src, dst, length, region, number, block, exit), partitioned into blocks.

    `exit` marks edges whose dst has outgoing edges in another block. A high-degree node can span several blocks.
    """

    edges: DataFrame
    size: int

    @classmethod
    def cut(
        cls, edges: DataFrame, region: Column, order: Sequence[str], size: int
    ) -> EdgeBlocks:
        """Partition (src, dst, length) edges with `assign_blocks` and flag the exit edges."""
        edges = assign_blocks(edges, region, order, size).select(
            "src", "dst", "length", "region", "number", "block"
        )
        block_ranges = edges.groupBy(F.col("src").alias("dst")).agg(
            F.min("block").alias("low"), F.max("block").alias("high")
        )
        is_exit = (F.col("low") != F.col("block")) | (F.col("high") != F.col("block"))
        joined = lookup_join(edges, force_shuffle_join(block_ranges), ["dst"], "left")
        return cls(
            materialize_as_table(joined.select(*edges.columns, is_exit.alias("exit"))),
            size,
        )

    @classmethod
    def by_site(cls, edges: DataFrame, size: int) -> EdgeBlocks:
        """Partition (src, dst) edges by site, ordered by URL."""
        links = edges.select("src", "dst", F.lit(1).alias("length")).dropna()
        return cls.cut(links, site_of("src"), ["src", "dst"], size)

    @classmethod
    def by_links(cls, edges: DataFrame, size: int) -> EdgeBlocks:
        """Partition (src, dst) edges to co-locate linked pages. Reuse the per-site blocks if no edge connects them."""
        site_blocks = cls.by_site(edges, size)
        if site_blocks.are_closed:
            return site_blocks
        site_fits = site_blocks.edges.groupBy("region").agg(
            (F.count("*") <= size).alias("fits")
        )
        cluster = F.xxhash64(
            F.when(F.col("fits"), F.col("region")).otherwise(F.col("src"))
        ).alias("cluster")
        edges = lookup_join(site_blocks.edges, site_fits, ["region"]).select(
            "src", "dst", "length", cluster
        )
        dst_clusters = edges.select("src", "cluster").distinct().toDF("dst", "other")
        links = lookup_join(edges, force_shuffle_join(dst_clusters), ["dst"])
        embedded_edges = lookup_join(
            edges, force_shuffle_join(_places(links, size)), ["cluster"], "left"
        )
        return cls.cut(
            embedded_edges,
            F.coalesce("component", "cluster"),
            ["place", "path", "src", "dst"],
            size,
        )

    @cached_property
    def are_closed(self) -> bool:
        """Whether there are no cross-block edges."""
        return self.edges.where("exit").isEmpty()

    def homes(self) -> DataFrame:
        """Return (node, block) for the blocks that contain each node's outgoing edges."""
        return self.edges.select(F.col("src").alias("node"), "block").distinct()


def site_of(url_col: str) -> Column:
    """Return the host of each URL. URLs without a host share the empty string as their site."""
    return F.coalesce(host(F.col(url_col)), F.lit(""))


def assign_blocks(
    rows: DataFrame, region: Column, order: Sequence[str], size: int
) -> DataFrame:
    """Sort and split each region into blocks of at most `size` rows. Add `region`, ascending `number`, and `block`."""
    ordered = rows.withColumn("region", region).orderBy("region", *order)
    # The IDs depend on sampled range partition boundaries, so materialize them to keep them stable across reads.
    numbered = materialize(
        ordered.withColumn("number", F.monotonically_increasing_id())
    )
    return numbered.withColumn(
        "block", F.concat_ws(" ", "region", F.expr(f"number div {size}"))
    )


def _places(links: DataFrame, size: int) -> DataFrame:
    """Return a linear embedding (cluster, component, place, path) of the clusters linked to an `other` cluster.

    `path` lists the cluster's ancestors in the coarsening hierarchy, followed by the cluster itself.
    """
    symmetrize_expr = "stack(2, cluster, other, other, cluster) AS (cluster, other)"
    links = materialize_as_table(
        links.where("cluster != other").selectExpr(symmetrize_expr).distinct()
    )
    if links.count() <= 2 * size:

        def embed_clusters(link_table: pa.Table) -> pa.Table:
            graph = build_weighted_graph(
                sorted(
                    (link["cluster"], link["other"], 1)
                    for link in link_table.to_pylist()
                )
            )
            return pa.table(
                [*map(pa.array, zip(*linearize_components(graph)))],
                ["cluster", "component", "place"],
            )

        embedding = links.groupBy(F.lit("all")).applyInArrow(
            embed_clusters, "cluster bigint, component bigint, place double"
        )
        return embedding.withColumn("path", F.array("cluster"))

    min_labels = links.groupBy("cluster").agg(
        F.least("cluster", F.min("other")).alias("nearest")
    )
    two_hop_labels = lookup_join(
        min_labels,
        force_shuffle_join(min_labels.toDF("nearest", "beyond")),
        ["nearest"],
    )
    # Rehash the labels at each level so that a pathological label ordering cannot stall coarsening.
    labels = force_shuffle_join(
        materialize_as_table(
            two_hop_labels.select("cluster", F.xxhash64("beyond").alias("label"))
        )
    )
    relabelled = lookup_join(
        lookup_join(links, labels, ["cluster"]),
        labels.toDF("other", "its_label"),
        ["other"],
    )
    coarse_embedding = _places(
        relabelled.select("label", "its_label").toDF("cluster", "other"), size
    )
    projected = lookup_join(
        labels,
        coarse_embedding.withColumnRenamed("cluster", "label"),
        ["label"],
        "left",
    ).select(
        "cluster",
        F.coalesce("component", "label").alias("component"),
        F.zeroifnull("place").alias("place"),
        F.array_append(F.coalesce("path", F.array()), F.col("cluster")).alias("path"),
    )
    projected = force_shuffle_join(materialize_as_table(projected))
    neighbour_positions = lookup_join(
        links, projected.select(F.col("cluster").alias("other"), "place"), ["other"]
    ).drop("other")
    smoothed = (
        neighbour_positions.union(projected.select("cluster", "place"))
        .groupBy("cluster")
        .agg(F.avg("place").alias("place"))
    )
    return projected.drop("place").join(smoothed, "cluster")
