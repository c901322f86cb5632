"""A prefix trie over conversations, used to measure the storage and compute saved by deduplicating shared prefixes.

Texts are read once and left in place: each turn is stored as a *reference*, the SHA-256 of its role and text. A
conversation may be a *fork* that inherits its first turns from a base conversation. Its prefix fingerprints are
composed from the stored fingerprints of the base's head and its own suffix, so its full text is never materialized.

A node is a group of prefixes with equal fingerprints. To detect collisions, all members are checked to have the same
last reference. Their parents' fingerprints are then equal too, and by induction so are their prefixes. After that, a
node is keyed by its depth and its smallest member, the *owner*, which also owns the remaining nodes on its own path.
Subtree totals are cumulative sums along each conversation, so the number of passes is independent of depth, and no
task has to hold an entire node or conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.llm.corpus import text_or_empty
from shelfwork.llm.sequence_hashes import SequenceHash
from shelfwork.operators.dedupe import first_per_key
from shelfwork.operators.joins import broadcast_if_small, lookup_join
from shelfwork.operators.running import running_totals
from shelfwork.sources.workspace import materialize_as_table

BLOCK_TURNS = 65_536
IDS_PER_RUN = 65_536
HASHES = tuple(map(SequenceHash, range(3)))

_DIGESTS_PER_BATCH = 10_000
_NODE_KEY = ["conv_id", "depth"]


@dataclass(frozen=True)
class Trie:
    """A trie stored as `members`, with one row per prefix of each conversation, including the empty prefix.

    The columns are the conversation id (`member`), its number of `turns`, and the node key (conv_id, depth). The
    owner's row also holds the node's `leaf` flag, its `saved` bytes, and the `reference` of its last turn.
    """

    members: DataFrame

    def nodes(self) -> DataFrame:
        """Return (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_bytes, reference).

        `n_leaves` and `saved_bytes` are totals over the node's subtree, including the node itself. Each node saves
        the UTF-8 size of its last turn's text multiplied by (member count - 1).
        """
        owner = F.col("conv_id")
        remaining_turns = F.col("turns") - F.col("depth")
        is_child = F.col("step") == 1
        metrics = {
            "owned": F.expr("bigint(member = conv_id)"),
            "leaves": F.col("leaf"),
            "savings": F.col("saved"),
        }
        suffix_sums = _with_cumulative_sums(
            self.members, "member", remaining_turns, metrics
        )
        # Each member contributes the totals it owns in the subtree. A child's owner also emits the child's parent id.
        owns_child = ((remaining_turns > 0) & (F.col("owned") >= remaining_turns)).cast(
            "int"
        )
        partials = {
            "n_convs": 1,
            "n_children": owns_child,
            "n_leaves": F.col("leaves"),
            "saved_bytes": F.col("savings"),
        }
        contributions = suffix_sums.withColumn(
            "step", F.explode(F.sequence(F.lit(0), owns_child))
        ).select(
            F.when(is_child, F.col("member")).otherwise(owner).alias("conv_id"),
            (F.col("depth") + F.col("step")).alias("depth"),
            F.when(is_child, owner).alias("parent"),
            F.when(~is_child, F.col("reference")).alias("reference"),
            *(F.when(~is_child, value).alias(name) for name, value in partials.items()),
        )
        parent = F.max("parent").alias("parent_conv_id")
        reference = F.max("reference").alias("reference")
        return contributions.groupBy(_NODE_KEY).agg(
            parent, *(F.sum(name).alias(name) for name in partials), reference
        )

    def ends(self) -> DataFrame:
        """Return each conversation's terminal node as (conv_id, depth, member). Those sharing one are duplicates."""
        return self.members.where("depth = turns").select(*_NODE_KEY, "member")


def build_trie(
    conversations: DataFrame,
    forks: DataFrame | None = None,
    hashes: Sequence[SequenceHash] = HASHES,
) -> Trie:
    """Build a trie from (conv_id, turn, role, text), retrying with the next of `hashes` on a fingerprint collision.

    `forks` has the columns (conv_id, base_id, head). A fork consists of its base's first `head` original turns (all of
    them if it has fewer, none if it is missing), followed by its own turns after position `head`, so it may be empty.
    A null or negative head is treated as 0. If a conversation has several fork rows, the smallest is used.

    Turns are ordered by `turn` (nulls first), then by role and text. A null role or text is treated as empty.
    Duplicate rows count as separate turns, and rows with a null conv_id are dropped. Other columns are ignored, and
    empty input gives an empty trie. Text length does not affect cost after hashing.
    """
    turns = _number_turns(conversations.dropna(subset="conv_id"))
    plans = _plan_forks(turns.where("position = 1").select("conv_id", "turns"), forks)
    for sequence_hash in hashes:
        prefixes = materialize_as_table(
            _rebuild_prefixes(
                _fingerprint_prefixes(turns, sequence_hash), plans, sequence_hash
            )
        )
        groups = prefixes.groupBy("fingerprint").agg(
            F.min("member").alias("owner"),
            F.count("*").alias("members"),
            F.max("turns").alias("longest"),
            F.count_distinct("reference").alias("last_turns"),
        )
        shared_prefixes = materialize_as_table(groups.where("members > 1"))
        if shared_prefixes.where("last_turns > 1").isEmpty():
            return Trie(
                materialize_as_table(_assign_trie_nodes(prefixes, shared_prefixes))
            )
    raise RuntimeError(
        "different prefixes share a fingerprint under each of the hashes"
    )


def with_turns(nodes: DataFrame, conversations: DataFrame) -> DataFrame:
    """Add `role` and `text` by joining on each node's `reference`. Both are null for the root."""
    turns = conversations.select(
        _turn_digest(), _role_or_empty(), text_or_empty().alias("text")
    ).dropDuplicates(["reference"])
    return lookup_join(nodes.drop("role", "text"), turns, ["reference"], "left")


def with_end_digests(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    """Add `ends_sha256`: the SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Ids are sorted and serialized in parallel, in runs of bounded size. The digest itself cannot be parallelized, so a
    single task then streams each node's runs through it in constant memory.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = (
            run
            for batch in batches
            for run in zip(*(batch[name].to_pylist() for name in (*_NODE_KEY, "ids")))
        )
        digests = (
            (*key, _digest_id_runs(map(itemgetter(2), group)))
            for key, group in groupby(runs, itemgetter(0, 1))
        )
        while records := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.record_batch(
                [*map(pa.array, zip(*records))], names=[*_NODE_KEY, "ends_sha256"]
            )

    ids = F.array_join(
        F.sort_array(F.collect_list("member")).cast("array<string>"), ","
    ).alias("ids")
    runs = ends.groupBy(
        *_NODE_KEY, F.expr(f"member div {IDS_PER_RUN}").alias("run")
    ).agg(ids)
    runs = runs.repartition(*_NODE_KEY).sortWithinPartitions(*_NODE_KEY, "run")
    digests = runs.mapInArrow(
        compute_digests, "conv_id bigint, depth bigint, ends_sha256 string"
    )
    return (
        nodes.drop("ends_sha256")
        .join(digests, _NODE_KEY, "left")
        .fillna(_digest_id_runs(iter(())), "ends_sha256")
    )


def _number_turns(conversations: DataFrame) -> DataFrame:
    """Materialize (conv_id, turns, position, reference, bytes). The sort includes text only for tied turns."""
    turn_key = F.struct(F.col("conv_id").cast("long").alias("conv_id"), "turn")
    turns = conversations.select(
        turn_key.alias("slot"), _role_or_empty(), text_or_empty().alias("text")
    )
    duplicate_keys = materialize_as_table(
        turns.groupBy("slot").count().where("count > 1")
    )
    hashed_turns = lookup_join(
        turns, broadcast_if_small(duplicate_keys), ["slot"], "left"
    ).select(
        "slot.*",
        F.when(F.col("count") > 1, F.struct("role", "text")).alias("tie"),
        _turn_digest(),
        F.octet_length("text").cast("long").alias("bytes"),
        F.spark_partition_id().alias("split"),
    )
    numbered = running_totals(
        hashed_turns, ["conv_id"], ["turn", "tie", "split"], F.lit(1)
    )
    numbered = numbered.withColumnRenamed("group_total", "turns")
    return materialize_as_table(
        numbered.select("conv_id", "turns", "position", "reference", "bytes")
    )


def _plan_forks(turn_counts: DataFrame, forks: DataFrame | None) -> DataFrame:
    """Return (member, base_id, head, borrowed, turns), with each conversation's inherited and final turn counts."""
    if forks is None:
        return turn_counts.selectExpr(
            "conv_id AS member",
            "conv_id AS base_id",
            "0 AS head",
            "0 AS borrowed",
            "turns",
        )
    deduped_forks = first_per_key(
        forks.select("conv_id", "base_id", "head"), ["conv_id"], ["base_id", "head"]
    )
    plans = turn_counts.join(deduped_forks, "conv_id", "left").withColumn(
        "head", F.greatest("head", F.lit(0))
    )
    plans = lookup_join(
        plans, turn_counts.toDF("base_id", "base_turns"), ["base_id"], "left"
    )
    inherited_turns = F.least("head", F.zeroifnull("base_turns"))
    turns = (
        inherited_turns + F.greatest(F.col("turns") - F.col("head"), F.lit(0))
    ).alias("turns")
    return plans.select(
        F.col("conv_id").alias("member"),
        "base_id",
        "head",
        inherited_turns.alias("borrowed"),
        turns,
    )


def _fingerprint_prefixes(turns: DataFrame, sequence_hash: SequenceHash) -> DataFrame:
    """Materialize each turn with the `fingerprint` of the original conversation's prefix ending at that turn."""
    terms = sequence_hash.terms(F.col("reference"), F.col("position") - 1)
    lanes = {f"sum{lane}": term for lane, term in enumerate(terms)}
    prefix_sums = _with_cumulative_sums(turns, "conv_id", F.col("position"), lanes)
    fingerprint = sequence_hash.of_sums(F.col("position"), map(F.col, lanes)).alias(
        "fingerprint"
    )
    return materialize_as_table(
        prefix_sums.select("conv_id", "position", fingerprint, "reference", "bytes")
    )


def _rebuild_prefixes(
    prefixes: DataFrame, plans: DataFrame, sequence_hash: SequenceHash
) -> DataFrame:
    """Return (member, turns, fingerprint, reference, bytes) for every prefix after applying the fork plans.

    Past the head, a fingerprint concatenates the base's head, the inverse of the fork's own head, and the original
    prefix. The first two are precomputed once per conversation in the `graft` column.
    """
    fingerprints = prefixes.select("conv_id", "position", "fingerprint")
    empty = sequence_hash.empty()
    for join_keys, name in (
        (["base_id", "borrowed"], "base_head"),
        (["member", "head"], "own_head"),
    ):
        plans = lookup_join(
            plans, fingerprints.toDF(*join_keys, name), join_keys, "left"
        ).withColumn(name, F.coalesce(name, empty))
    plans = plans.withColumn("undone", sequence_hash.inverse(F.col("own_head")))
    plans = plans.withColumn(
        "graft", sequence_hash.concat(F.col("base_head"), F.col("undone"))
    )
    plans = materialize_as_table(plans.drop("base_head", "own_head", "undone"))

    roots = plans.withColumns(
        {"fingerprint": empty, "reference": F.lit(None), "bytes": F.lit(0)}
    )
    base_prefixes = lookup_join(
        prefixes.withColumnRenamed("conv_id", "base_id"),
        plans.where("borrowed > 0"),
        ["base_id"],
    )
    own_prefixes = lookup_join(
        prefixes.withColumnRenamed("conv_id", "member"),
        plans.where("turns > borrowed"),
        ["member"],
    )
    rebased = sequence_hash.concat(F.col("graft"), F.col("fingerprint"))
    dfs = (
        roots,
        base_prefixes.where("position <= borrowed"),
        own_prefixes.where("position > head").withColumn("fingerprint", rebased),
    )
    columns = "member", "turns", "fingerprint", "reference", "bytes"
    return reduce(DataFrame.union, (df.select(*columns) for df in dfs))


def _assign_trie_nodes(prefixes: DataFrame, shared_prefixes: DataFrame) -> DataFrame:
    """Return the rows of `Trie.members`. A prefix that is not in `shared_prefixes` gets its own node."""
    depth = F.col("fingerprint.length")
    owner = F.coalesce("owner", "member")
    node_attrs = {
        "leaf": (F.coalesce("longest", "turns") == depth).cast("long"),
        "saved": F.zeroifnull(F.col("members") - 1) * F.col("bytes"),
        "reference": F.col("reference"),
    }
    owner_columns = (
        F.when(owner == F.col("member"), value).alias(name)
        for name, value in node_attrs.items()
    )
    joined = lookup_join(prefixes, shared_prefixes, ["fingerprint"], "left")
    return joined.select(
        "member", "turns", owner.alias("conv_id"), depth.alias("depth"), *owner_columns
    )


def _with_cumulative_sums(
    rows: DataFrame, id_column: str, step: Column, metrics: Mapping[str, Column]
) -> DataFrame:
    """Add each metric's inclusive cumulative sum per conversation, ordered by `step`, which must not exceed `turns`.

    Long conversations are summed in blocks. Nulls count as 0.
    """
    blocks = rows.withColumn("step", step).withColumn(
        "block", F.expr(f"step div {BLOCK_TURNS}")
    )
    prior_blocks = (
        Window.partitionBy(id_column)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    totals = (
        F.sum(F.sum(metric)).over(prior_blocks).alias(f"{name}_carried")
        for name, metric in metrics.items()
    )
    block_offsets = (
        blocks.where(F.col("turns") >= BLOCK_TURNS)
        .groupBy(id_column, "block")
        .agg(*totals)
    )

    block_window = (
        Window.partitionBy(id_column, "block")
        .orderBy("step")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Repartition first so the metrics are computed after the shuffle instead of being shuffled.
    repartitioned = blocks.repartition(id_column, "block")
    local_sums = repartitioned.withColumns(
        {name: F.sum(metric).over(block_window) for name, metric in metrics.items()}
    )
    sums = (
        (F.zeroifnull(name) + F.zeroifnull(f"{name}_carried")).alias(name)
        for name in metrics
    )
    return local_sums.join(block_offsets, [id_column, "block"], "left").select(
        *rows.columns, *sums
    )


def _role_or_empty() -> Column:
    return F.coalesce("role", F.lit("")).alias("role")


def _turn_digest() -> Column:
    payload = F.concat(
        F.octet_length(_role_or_empty()).cast("string"),
        F.lit(":"),
        _role_or_empty(),
        text_or_empty(),
    )
    return F.unhex(F.sha2(payload, 256)).alias("reference")


def _digest_id_runs(runs: Iterator[str]) -> str:
    digest = hashlib.sha256(next(runs, "").encode())
    for run in runs:
        digest.update(f",{run}".encode())
    return digest.hexdigest()
