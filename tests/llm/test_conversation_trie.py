"""Tests for the trie against a reference built from fully reconstructed conversations. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwork.llm import conversation_trie
from shelfwork.llm.conversation_trie import build_trie, with_turns
from shelfwork.llm.corpus import SCHEMAS, read_corpus_table, create_small_dataframe
from shelfwork.llm.jobs import find_shared_prefixes, build_trie_report
from shelfwork.llm.sequence_hashes import SequenceHash
from tests.llm.corpora import CONFLICTING_COLUMN_NAMES
from tests.support import assert_rows

FORKS_SCHEMA = "conv_id bigint, base_id bigint, head int"
EDGE_CASE_TURNS = [
    (None, 0, "user", "belongs to no conversation"),
    (-3, None, None, None),
    (-2, 5, "", ""),
    (100, 1, "user", "b"),
    (100, 1, "user", "a"),
    (100, None, "user", "first"),
    *[(100, 2, "bot", "again")] * 3,
    (101, 0, "ab", "c"),
    (102, 0, "a", "bc"),
    *[(conv_id, 0, "user", "é😀" * 500_000) for conv_id in (103, 2**62)],
]


def generate_conversations(count):
    rng = random.Random(count)
    roles = ["user", "bot"]
    texts = ["hi", "hé", "", None]
    lengths = [300, *(rng.randint(1, 6) for _ in range(count - 1))]
    return [
        (n, 2 * turn, roles[turn % 2], rng.choice(texts))
        for n in range(count)
        for turn in range(lengths[n])
    ]


def frame(spark, rows):
    conflicting_cols = (
        *CONFLICTING_COLUMN_NAMES,
        "position",
        "reference",
        "parent",
        "depth",
        "head",
        "slot",
    )
    return create_small_dataframe(spark, rows, SCHEMAS["conversations"]).withColumns(
        dict.fromkeys(conflicting_cols, F.lit("mine"))
    )


def brute_force_trie(rows, forks=()):
    originals = defaultdict(tuple)
    turns = [
        (c, n is not None, n or 0, role or "", text or "")
        for c, n, role, text in rows
        if c is not None
    ]
    for conv_id, _, _, role, text in sorted(turns):
        originals[conv_id] += ((role, text),)
    rebuilt = dict(originals)
    for conv_id, base_id, prefix_length in (
        fork for fork in forks if fork[0] in rebuilt
    ):
        rebuilt[conv_id] = (
            originals.get(base_id, ())[:prefix_length]
            + originals[conv_id][prefix_length:]
        )

    ids_by_path = defaultdict(list)
    children = defaultdict(list)
    for conv_id, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            ids_by_path[turns[:depth]].append(conv_id)
    for path in sorted(ids_by_path, key=len, reverse=True):
        child_stats, ids = children[path], ids_by_path[path]
        leaf_count = sum(child[0] for child in child_stats) or 1
        saved_bytes = sum(child[1] for child in child_stats) + (len(ids) - 1) * len(
            path[-1][1].encode() if path else b""
        )
        terminal_ids_hash = hashlib.sha256(
            ",".join(str(c) for c in ids if rebuilt[c] == path).encode()
        ).hexdigest()
        yield ids[0], len(path), ids_by_path[path[:-1]][0] if path else None, len(
            ids
        ), len(child_stats), leaf_count, saved_bytes, terminal_ids_hash
        children[path[:-1]].append((leaf_count, saved_bytes))


def test_forks_and_edge_cases_match_brute_force_across_blocks_and_runs(
    spark, monkeypatch
):
    monkeypatch.setattr(conversation_trie, "BLOCK_TURNS", 4)
    monkeypatch.setattr(conversation_trie, "IDS_PER_RUN", 7)
    rng = random.Random(0)
    rows = [*generate_conversations(90), *EDGE_CASE_TURNS]
    forks = [
        (n, rng.choice([rng.randrange(90), 999, None]), rng.randrange(8))
        for n in range(3, 70)
    ]
    forks += [(0, 5, 280), (1, 0, 270), (2, 0, 1000), (101, 100, 4), (555, 0, 3)]
    noop_forks = [(70, 1, None), (71, 1, -2), (101, 102, 1)]
    trie = build_trie(
        frame(spark, rows),
        create_small_dataframe(spark, forks + noop_forks, FORKS_SCHEMA),
    )
    assert_rows(build_trie_report(trie), brute_force_trie(rows, forks))


def test_shared_prefixes_match_brute_force_on_generated_conversations(spark, dirty_dir):
    rows = read_corpus_table(spark, dirty_dir, "conversations").collect()
    assert_rows(find_shared_prefixes(spark, dirty_dir), brute_force_trie(rows))


def test_hash_collisions_are_detected_and_never_merge_nodes(spark):
    weak_hash = SequenceHash(primes=(3,))
    rows = generate_conversations(40)
    assert_rows(
        build_trie_report(
            build_trie(frame(spark, rows), hashes=[weak_hash, SequenceHash()])
        ),
        brute_force_trie(rows),
    )
    with pytest.raises(RuntimeError, match="fingerprint"):
        build_trie(frame(spark, rows), hashes=[weak_hash])


def test_node_references_resolve_to_source_turns(spark):
    conversations = frame(
        spark, [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, None, "hello")]
    )
    nodes = with_turns(build_trie(conversations).nodes(), conversations)
    expected = [(0, 2, None, None), (1, 2, "user", "hi"), (2, 1, "", "hello")]
    assert_rows(nodes.select("depth", "n_convs", "role", "text"), expected)


def test_empty_input_produces_no_nodes(spark):
    assert_rows(build_trie_report(build_trie(frame(spark, []))), [])
