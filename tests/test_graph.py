"""Tests that graph traversal results do not depend on how sites are partitioned into blocks."""

import random
import re
from collections import defaultdict
from itertools import pairwise
from unittest.mock import patch

import pyarrow as pa
import pytest

from shelfwork.operators import chains, graph, link_blocks
from shelfwork.operators.chains import follow_chains
from shelfwork.operators.graph import count_leaves, reachable
from shelfwork.operators.link_blocks import BLOCK_EDGES
from shelfwork.sources.workspace import materialize_as_table
from tests.support import assert_rows, count_jobs, get_executed_plan

parametrize_block_edges = pytest.mark.parametrize(
    "block_edges", [12, BLOCK_EDGES], ids=["cut sites", "whole sites"]
)
STARTS = "origin string, node string"
EDGES = "src string, dst string"


def url(site, number):
    return f"https://{site}.example/{number}"


def make_cyclic_graph():
    """Return edges for one large and two small sites with cycles and self-loops. Two sites link to each other."""
    rng = random.Random(7)
    sizes = {"big": 16, "open": 5, "closed": 5}
    edges = {
        (url(site, rng.randrange(size)), url(site, rng.randrange(size)))
        for site, size in sizes.items()
        for _ in range(size * 3 // 2)
    }
    return sorted(
        edges | {(url("open", 0), url("big", 1)), (url("big", 2), url("open", 3))}
    )


def compute_distances(edges, starts):
    distances = dict.fromkeys(starts, 0)
    queue = list(starts)
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
    for node in queue:
        for target in (target for target in adjacency[node] if target not in distances):
            distances[target] = distances[node] + 1
            queue.append(target)
    return distances


def generate_random_urls(count):
    return [
        url("deep", f"{number:x}")
        for number in random.Random(count).sample(range(2**40), count)
    ]


def assert_traversal(spark, traverse, edges, starts, block_edges):
    inputs = [(("origin", "node"), enumerate(starts)), (("src", "dst"), edges)]
    dfs = [
        spark.createDataFrame(
            pa.table([[*map(str, column)] for column in zip(*rows)], names)
        )
        for names, rows in inputs
    ]
    expected = [
        (str(n), *entry)
        for n, start in enumerate(starts)
        for entry in compute_distances(edges, [start]).items()
    ]
    assert_rows(traverse(*dfs, block_edges), expected)


def spy_on(module, name):
    return patch.object(module, name, wraps=getattr(module, name))


@parametrize_block_edges
def test_reachable_returns_shortest_distances(spark, block_edges):
    long_path = [(url("long", step), url("long", step + 1)) for step in range(5)]
    shortcut = [(url("long", 0), url("other", 0)), (url("other", 0), url("long", 4))]
    edges = make_cyclic_graph() + long_path + shortcut
    starts = {
        "in two sites": [url("big", 0), url("closed", 1)],
        "repeated": [url("open", 0)] * 2,
        "without a host": ["nowhere"],
        "shorter through another site": [url("long", 0)],
    }
    result_df = reachable(
        spark.createDataFrame(
            [(origin, node) for origin, nodes in starts.items() for node in nodes],
            STARTS,
        ),
        spark.createDataFrame([*edges, (url("big", 0), None)], EDGES),
        block_edges,
    )
    assert_rows(
        result_df,
        [
            (origin, *entry)
            for origin, nodes in starts.items()
            for entry in compute_distances(edges, nodes).items()
        ],
    )


@parametrize_block_edges
@pytest.mark.parametrize("walk", [reachable, follow_chains])
def test_chain_traversal_terminates_at_last_page_or_cycle(spark, walk, block_edges):
    edges = [(url("loop", page), url("loop", page + 1)) for page in range(70)] + [
        (url("loop", 70), url("loop", 38))
    ]
    edges += [
        (url("feeder", 0), url("loop", 69)),
        (url("self", 0), url("self", 0)),
        (url("end", 0), url("end", 1)),
    ]
    starts = [
        (site, url(site, 0)) for site in ("loop", "feeder", "self", "end", "alone")
    ]
    result_df = walk(
        spark.createDataFrame(starts, STARTS),
        spark.createDataFrame(edges, EDGES),
        block_edges,
    )
    assert_rows(
        result_df,
        [
            (origin, *entry)
            for origin, node in starts
            for entry in compute_distances(edges, [node]).items()
        ],
    )


def test_long_chain_of_random_urls_across_many_blocks_has_bounded_step_count(spark):
    pages = generate_random_urls(10_050)
    main, branch = pages[:10_000], pages[10_000:]
    edges = [*pairwise([*main, main[7_000]]), *pairwise([*branch, main[9_000]])]
    with spy_on(chains, "next_step") as next_step_spy:
        assert_traversal(
            spark,
            follow_chains,
            edges,
            [main[0], main[0], branch[0], main[-1]],
            block_edges=100,
        )
    assert next_step_spy.call_count <= 15


def test_follow_chains_handles_many_merges_within_one_block(spark):
    rng = random.Random(5)
    pages = generate_random_urls(300)
    edges = [
        (page, pages[(i + rng.randint(1, 4)) % 290]) for i, page in enumerate(pages)
    ]
    assert_traversal(spark, follow_chains, edges, pages[::7], BLOCK_EDGES)


@pytest.mark.parametrize("width, links", [(1, 1), (5, 2)])
def test_deep_graph_of_random_urls_across_many_blocks_has_bounded_step_count(
    spark, width, links
):
    rng = random.Random(2)
    nodes = generate_random_urls(600 * width)
    layers = [nodes[start : start + width] for start in range(0, len(nodes), width)]
    edges = [
        (src, dst)
        for upper, lower in pairwise(layers)
        for src in upper
        for dst in rng.sample(lower, links)
    ]
    edges += [(layers[depth][0], layers[depth - 5][-1]) for depth in range(5, 600, 100)]
    with spy_on(link_blocks, "_places") as label_spy, spy_on(
        graph, "_shortcuts"
    ) as upward_spy:
        with spy_on(graph, "_settle_blocks") as downward_spy:
            assert_traversal(
                spark,
                reachable,
                edges,
                [nodes[0], layers[300][0]],
                block_edges=len(edges) // 30,
            )
    # Every labeling level except the top one takes two passes.
    assert (
        2 * label_spy.call_count - 1 + upward_spy.call_count + downward_spy.call_count
        <= 20
    )


def test_reachable_handles_wide_graph_with_hub_and_long_tail(spark):
    rng = random.Random(4)
    nodes = generate_random_urls(260)
    core, tail = nodes[:200], nodes[199:]
    edges = [
        *((src, rng.choice(core)) for src in core * 4),
        *((core[0], dst) for dst in core[:150]),
        *pairwise(tail),
    ]
    assert_traversal(spark, reachable, edges, [core[1], tail[30]], block_edges=100)


@parametrize_block_edges
def test_count_leaves_counts_distinct_leaves_per_node(spark, block_edges):
    rng = random.Random(3)
    inner_edges = make_cyclic_graph()
    leaf_edges = {
        (node, f"leaf{rng.randrange(30)}")
        for edge in inner_edges
        for node in edge
        if rng.random() < 0.4
    }
    edges = [(*edge, False) for edge in inner_edges] + [
        (*edge, True) for edge in leaf_edges
    ]
    expected = [
        (
            node,
            len(
                {
                    leaf
                    for parent, leaf in leaf_edges
                    if parent in compute_distances(inner_edges, [node])
                }
            ),
            node
            in compute_distances(
                inner_edges, [dst for src, dst in inner_edges if src == node]
            ),
        )
        for node in {edge[0] for edge in edges}
    ]
    assert_rows(
        count_leaves(
            spark.createDataFrame(edges, f"{EDGES}, to_leaf boolean"), block_edges
        ),
        expected,
    )


def test_node_between_cycles_is_not_marked_cyclic_with_one_edge_per_block(spark):
    edges_df = spark.createDataFrame(
        map(tuple, ["ab", "bc", "ca", "cx", "xd", "de", "ed", "ff", "ey"]), EDGES
    )
    counts_df = count_leaves(
        edges_df.selectExpr("*", "dst = 'y' AS to_leaf"), block_edges=1
    )
    assert_rows(
        counts_df, [(node, int(node != "f"), node != "x") for node in "abcxdef"]
    )


@pytest.mark.parametrize("length", [30, 600])
def test_deep_chain_with_cross_site_link_has_bounded_job_count(spark, length):
    chain = [*(url("deep", number) for number in range(length)), url("other", 0)]
    edges = [(*edge, False) for edge in zip(chain, chain[1:])]
    edges += [
        (node, page, True) for node in chain for page in (f"{node}/own", "shared")
    ]
    edges_df = spark.createDataFrame(edges, f"{EDGES}, to_leaf boolean")
    expected = [
        (node, len(chain) - depth + 1, False) for depth, node in enumerate(chain)
    ]
    assert (
        count_jobs(spark, lambda: assert_rows(count_leaves(edges_df), expected)) < 100
    )


def test_count_leaves_does_not_broadcast_node_tables(spark, monkeypatch):
    broadcast_keys = set()

    def record_keys_and_materialize(df):
        broadcast_keys.update(
            re.findall(r"BroadcastHashJoin \[(\w+)#", get_executed_plan(df))
        )
        return materialize_as_table(df)

    for module in (graph, link_blocks):
        monkeypatch.setattr(module, "materialize_as_table", record_keys_and_materialize)
    cycle = [url("cut", number) for number in range(8)]
    isolated = [url(f"site{number}", 0) for number in range(30)]
    edges = [(*edge, False) for edge in pairwise([*cycle, cycle[0]])]
    edges += [(node, f"{node}/own", True) for node in cycle + isolated]
    counts_df = count_leaves(
        spark.createDataFrame(edges, f"{EDGES}, to_leaf boolean"), block_edges=12
    )
    assert_rows(
        counts_df,
        [
            *((node, 8, True) for node in cycle),
            *((node, 1, False) for node in isolated),
        ],
    )
    assert broadcast_keys <= {"block", "region"}
