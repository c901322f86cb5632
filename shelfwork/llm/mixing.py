"""Mix sources to target weights using blocks with a fixed word count.

Each source's documents are concatenated in a seeded order and treated as a circular sequence of blocks. Blocks are
apportioned to sources with the Sainte-Laguë method, cumulatively by shard, so every shard has whole-block quotas
proportional to the weights and rounding errors do not accumulate. Each source fills its quotas with consecutive blocks
from a seeded start block, making multiple passes if it is upsampled. At most two documents per source are split.
"""

from __future__ import annotations

import math
import random
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.apportionment import allocate_capped_shares, sainte_lague
from shelfwork.llm.corpus import (
    SPACE,
    WORD,
    join_document_results,
    document_key,
    create_small_dataframe,
    unpack_row_struct,
    word_count,
)
from shelfwork.operators.dedupe import first_per_key
from shelfwork.operators.running import running_totals
from shelfwork.sources.workspace import materialize_as_table

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

MAX_SOURCES = 50_000

_PLAN_SCHEMA = "source string, target double, block_words bigint, first_word bigint, words bigint, shard_ends array<bigint>"


@dataclass(frozen=True)
class MixConfig:
    """Sampling configuration for a source mix.

    `weights` maps sources to weights, or is a callable that builds that mapping from the observed sources (sorted by
    code point, null last). Sources without a weight are excluded. The mix contains `share` times the corpus word
    count, split into `shards` shards, and includes each document at most `max_repeats` times. A source of average
    weight gets about `blocks_per_source` blocks. The block size is reduced, to a minimum of one word, until the
    smallest target has one block per shard. A source that reaches its cap is included in full; any remainder beyond
    its whole blocks goes to the last shard.
    """

    weights: Weights
    share: float = 1.0
    max_repeats: int = 3
    shards: int = 16
    blocks_per_source: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_repeats, self.shards, self.blocks_per_source) < 1
        ):
            raise ValueError(
                "share must not be negative, and repeats, shards and blocks must be at least 1"
            )


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken, source, spans, key) for every input row.

    `spans` lists the (start, words, shard) spans sampled from a document, one per repeat, and `taken` is their total
    word count. A span is assigned to the shard of its first block. Null is treated as a separate source, texts with
    no words are never sampled, and duplicate rows count as separate documents. The result is deterministic for a given
    seed, regardless of partitioning. Other columns are ignored, empty input gives empty output, and only the word
    count of a text is used, however long it is. Raises ValueError if there are more than `MAX_SOURCES` sources.
    """
    sizes_df = materialize_as_table(
        documents.select(
            document_key().alias("key"), "source", word_count().alias("size")
        )
    )
    source_totals = (
        sizes_df.groupBy("source").agg(F.sum("size")).limit(MAX_SOURCES + 1).collect()
    )
    if len(source_totals) > MAX_SOURCES:
        raise ValueError(f"a mix has at most {MAX_SOURCES} sources; group them first")
    plan_df = create_small_dataframe(
        documents.sparkSession,
        build_source_plans(dict(source_totals), config),
        _PLAN_SCHEMA,
    )

    sort_keys = [F.xxhash64(F.lit(config.seed), "key"), "key"]
    cumulative_df = running_totals(sizes_df, ["source"], sort_keys, F.col("size"))
    joined_df = cumulative_df.join(
        F.broadcast(plan_df), cumulative_df["source"].eqNullSafe(plan_df["source"])
    ).drop(plan_df["source"])
    return joined_df.withColumn("spans", _compute_spans(config)).select(
        "key.doc_id",
        "size",
        F.col("group_total").alias("source_size"),
        "target",
        F.aggregate(
            "spans", F.lit(0).cast("long"), lambda total, span: total + span["words"]
        ).alias("taken"),
        "source",
        "spans",
        "key",
    )


def build_mixed_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed dataset: one row per span sampled by `mix_sources`, with its `text` and `shard`.

    Rows with the same doc_id and text are indistinguishable, so each gets the spans of the duplicate with the
    fewest sampled words.
    """
    deduplicated_df = first_per_key(
        mix_sources(documents, config), ["key"], ["taken", "spans"]
    )
    spans_df = deduplicated_df.where(F.col("taken") > 0).select("key", "size", "spans")
    nested_df = documents.select(
        "doc_id", "text", F.struct("*").dropFields("text").alias("row")
    )
    sampled_df = join_document_results(nested_df, spans_df).select(
        "row", "text", "size", F.inline("spans")
    )
    words = F.regexp_extract_all("text", F.lit(f"{WORD}{SPACE}*"), 0)
    span_text = F.array_join(
        F.slice(words, F.col("start").cast("int") + 1, F.col("words").cast("int")), ""
    )
    sliced_df = sampled_df.withColumn(
        "text",
        F.when(F.col("words") == F.col("size"), F.col("text")).otherwise(span_text),
    )
    return unpack_row_struct(sliced_df, documents, "text", "shard")


def build_source_plans(sizes: Mapping[Source, int], config: MixConfig) -> list[tuple]:
    """Return each source's target, block size, start word offset, word count and cumulative block count per shard."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weight_by_source = (
        config.weights(sources) if callable(config.weights) else config.weights
    )
    weights = [Fraction(weight_by_source.get(source, 0)) for source in sources]
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    caps = [Fraction(config.max_repeats * sizes[source]) for source in sources]
    targets = allocate_capped_shares(
        Fraction(config.share) * sum(sizes.values()), weights, caps
    )

    default_block_size = math.ceil(
        sum(targets) / (config.blocks_per_source * max(len(sources), 1))
    )
    block_size = max(
        1,
        min(
            [
                default_block_size,
                *(target // config.shards for target in targets if target),
            ]
        ),
    )
    num_blocks = round(sum(targets) / block_size)
    cumulative_quotas = [
        sainte_lague(targets, num_blocks * (shard + 1) // config.shards)
        for shard in range(config.shards)
    ]
    plans = []
    for source, target, cap, shard_ends in zip(
        sources, targets, caps, zip(*cumulative_quotas)
    ):
        first_block = random.Random(f"{config.seed} {source!r}").randrange(
            max(sizes[source] // block_size, 1)
        )
        num_words = int(cap if target == cap else min(shard_ends[-1] * block_size, cap))
        plans.append(
            (
                source,
                float(target),
                block_size,
                first_block * block_size,
                num_words,
                list(shard_ends),
            )
        )
    return plans


def _compute_spans(config: MixConfig) -> Column:
    """Intersect a document's word range in each pass over its source with that source's sampled range."""

    def span_for_pass(pass_index: Column) -> Column:
        doc_start = (
            pass_index * F.col("group_total")
            + F.col("running_total")
            - F.col("size")
            - F.col("first_word")
        )
        start = F.greatest(doc_start, F.lit(0))
        end = F.least(doc_start + F.col("size"), F.col("words"))
        num_preceding_shards = F.size(
            F.filter(
                "shard_ends",
                lambda shard_end: shard_end * F.col("block_words") <= start,
            )
        )
        shard = F.least(num_preceding_shards, F.lit(config.shards - 1))
        return F.struct(
            (start - doc_start).alias("start"),
            (end - start).alias("words"),
            shard.alias("shard"),
        )

    pass_indices = F.sequence(F.lit(0), F.lit(config.max_repeats))
    return F.filter(
        F.transform(pass_indices, span_for_pass), lambda span: span["words"] > 0
    )
