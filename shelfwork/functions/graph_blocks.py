"""What a task does with one block of a link graph.

A block's *exits* are the nodes that other blocks have edges of, and its *entries* the nodes at which ways begin or
come in. The functions that spread take the (node, value) offers of one origin, and yield (node, cost, value) for all
nodes reached. More offers never raise a cost.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping

Graph = dict[str, dict[str, int]]

MEMBER = "member"
POINTER = "pointer"
VISIT = "visit"
OPEN_VISIT = "open visit"

_SEARCHES_PER_BLOCK = 32
_SEGMENTS_PER_START = 16


def build_adjacency_list(edges: Iterable[tuple]) -> dict[str, list]:
    """Group edges by their source; unknown nodes have no neighbours."""
    graph = defaultdict(list)
    for source, target in edges:
        graph[source].append(target)
    return graph


def build_weighted_graph(edges: Iterable[tuple[str, str, int]]) -> Graph:
    """Map each source to its targets and the length of the shortest edge to each."""
    graph = defaultdict(dict)
    for source, target, length in edges:
        graph[source][target] = min(length, graph[source].get(target, length))
    return graph


def linearize_components(graph: Graph) -> Iterator[tuple[int, int, float]]:
    """Yield (node, component, place) of an undirected graph, placing each component's nodes from one end outwards."""
    seen = set()
    for root in (node for node in graph if node not in seen):
        *_, (end, _) = _dijkstra(graph, [(root, 0)], ())
        for place, (node, _) in enumerate(_dijkstra(graph, [(end, 0)], ())):
            seen.add(node)
            yield node, root, float(place)


def contract_chains(
    following: Mapping[str, str], entries: Mapping[str, bool], exits: Collection[str]
) -> Iterator:
    """Cut chains at their entries and where they merge, and yield (kind, src, dst, steps); `entries` flags the starts.

    A segment's head leads to each `MEMBER`, and by a `POINTER` to the next head. A start's first heads are its
    `VISIT`s, or `OPEN_VISIT`s if its chain goes on beyond them.
    """
    heads = entries.keys() | {
        node for node, ways in Counter(following.values()).items() if ways > 1
    }
    pointers = {}
    for head in heads & following.keys():
        node, steps = head, 0
        while not steps or (node in following and node not in heads):
            yield MEMBER, head, node, steps
            node, steps = following[node], steps + 1
        pointers[head] = node, steps
        yield POINTER, head, node, steps

    for start in filter(entries.get, entries):
        head, depths = start, {start: 0}
        while (
            head in pointers
            and pointers[head][0] not in depths
            and len(depths) < _SEGMENTS_PER_START
        ):
            onward, steps = pointers[head]
            head, depths[onward] = onward, depths[head] + steps
        kind = (
            OPEN_VISIT if head in exits or len(depths) == _SEGMENTS_PER_START else VISIT
        )
        yield from ((kind, start, *visit) for visit in depths.items())


def compute_shortcut_edges(
    graph: Graph, entries: set[str], exits: set[str]
) -> list[tuple[str, str, int]]:
    """Return edges that keep all distances from entries to exits: the shortest ways between the two kinds of node.

    Where those would be more than the block's own edges, or too costly to find, the own edges serve instead.
    """
    own = [
        (source, *edge) for source, targets in graph.items() for edge in targets.items()
    ]
    found, effort, borders = [], 0, entries | exits
    for entry in entries:
        for node, depth in _dijkstra(graph, graph[entry].items(), borders):
            effort += 1 if node in borders else 1 + len(graph[node])
            if node in borders and node != entry:
                found.append((entry, node, depth))
        if len(found) > len(own) or effort > 2 * _SEARCHES_PER_BLOCK * len(own):
            return own
    return found


def shortest_ways(
    graph: Graph, offers: Iterable[tuple[str, int]], exits: Collection[str]
) -> Iterator[tuple]:
    """Spread depths: a node's value and cost are its fewest steps."""
    return ((node, depth, depth) for node, depth in _dijkstra(graph, offers, ()))


def united_sets(
    graph: Graph, offers: Iterable[tuple[str, dict]], exits: Collection[str]
) -> Iterator[tuple]:
    """Spread sets of small numbers, offered as `members` or as `packed` bits. A node's cost is minus its set's size.

    Sets leave the task only at exits. A node that was offered its `own` number gets it back if its set holds it.
    Cycles are taken as a whole and in order (Kosaraju), so every edge is used once.
    """
    bits, own = defaultdict(int), {}
    for node, offer in offers:
        bits[node] |= (
            int.from_bytes(zlib.decompress(offer["packed"])) if offer["packed"] else 0
        )
        for member in offer["members"] or ():
            bits[node] |= 1 << member
        if offer["own"] is not None:
            own[node] = offer["own"]

    order = _post_order(graph, [node for node in bits if bits[node]], set())
    inward = build_adjacency_list(
        (target, source) for source in order for target in graph[source]
    )
    seen = set()
    for root in reversed(order):
        cycle, united = _post_order(inward, [root], seen), 0
        for source in (source for node in cycle for source in (node, *inward[node])):
            united |= bits[source]
        for node in cycle:
            bits[node] = united
            packed = (
                zlib.compress(united.to_bytes(united.bit_length() // 8 + 1), 1)
                if node in exits
                else None
            )
            holds_own = node in own and united >> own[node] & 1
            yield node, -united.bit_count(), {
                "packed": packed,
                "own": own[node] if holds_own else None,
            }


def _dijkstra(
    graph: Graph, offers: Iterable[tuple[str, int]], ends: Collection[str]
) -> Iterator[tuple]:
    queue = sorted((depth, node) for node, depth in offers)
    settled = set()
    while queue:
        depth, node = heapq.heappop(queue)
        if node not in settled:
            settled.add(node)
            yield node, depth
            for target, length in () if node in ends else graph[node].items():
                heapq.heappush(queue, (depth + length, target))


def _post_order(graph: Graph, roots: list[str], seen: set[str]) -> list[str]:
    finished = []
    stack = [(None, iter(roots))]
    while stack:
        target = next((node for node in stack[-1][1] if node not in seen), None)
        if target is None:
            finished.append(stack.pop()[0])
        else:
            seen.add(target)
            stack.append((target, iter(graph[target])))
    return finished[:-1]
