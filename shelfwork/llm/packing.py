"""Pack document pieces into training sequences with little padding.

Spark computes a histogram of piece lengths, `packing_plan` turns it into a plan of bounded size, and each piece is
assigned to a sequence by its rank. Token ids are shuffled at most once, in the join with those assignments.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwork.functions.logic import bisect_right
from shelfwork.llm.corpus import unpack_row_struct
from shelfwork.llm.packing_plan import PackingPlan, plan_packing
from shelfwork.operators.joins import broadcast_if_small
from shelfwork.operators.running import number_rows
from shelfwork.sources.workspace import materialize_as_table


def pack_pieces(pieces: DataFrame, sequence_length: int, seed: int = 0) -> DataFrame:
    """Add `sequence_id` and `offset` within the sequence, both gapless from 0, to pieces (doc_id, start, length, ...).

    Every row is assigned exactly once, including duplicates and rows with nulls. Raises ValueError if a length is not
    between 1 and `sequence_length`. Pieces of equal length are assigned in a seeded order that does not depend on
    partitioning. Empty input produces no sequences.
    """
    # Materialize the pieces before use, which also keeps the generated ids stable.
    materialized_df = materialize_as_table(
        pieces.select(F.struct("*"), F.monotonically_increasing_id()).toDF("row", "id")
    )
    sort_hash = F.xxhash64(F.lit(seed), "row.doc_id", "row.start").alias("draw")
    lengths_df = materialized_df.select(
        "id", F.col("row.length").cast("long").alias("length"), sort_hash
    )

    histogram = np.zeros(sequence_length + 1, np.int64)
    for length, count in (
        lengths_df.groupBy(
            F.when(F.col("length").between(1, sequence_length), F.col("length"))
        )
        .count()
        .collect()
    ):
        if length is None:
            raise ValueError(
                f"{count} pieces do not have from 1 to {sequence_length} tokens"
            )
        histogram[length] = count

    ranked_df = number_rows(lengths_df, [], ["length", "draw", "id"], "rank")
    ranked_df = _assign_sequence_ids(
        ranked_df, F.col("rank") - 1, plan_packing(histogram)
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("rank"))
    )
    assignments_df = materialize_as_table(
        ranked_df.select(
            "id", "sequence_id", (cumulative_length - F.col("length")).alias("offset")
        )
    )
    return unpack_row_struct(
        materialized_df.join(broadcast_if_small(assignments_df), "id"),
        pieces,
        "sequence_id",
        "offset",
    )


def assemble_sequences(
    packed_pieces: DataFrame, sequence_length: int, padding_id: int
) -> DataFrame:
    """Concatenate pieces into (sequence_id, ids, offsets): ids padded to `sequence_length`, and piece start offsets."""
    sorted_parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias(
        "parts"
    )
    sequences_df = (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_parts)
        .withColumn("ids", F.flatten("parts.ids"))
    )
    padded_ids = F.concat(
        "ids", F.array_repeat(F.lit(padding_id), sequence_length - F.size("ids"))
    )
    return sequences_df.select(
        "sequence_id", padded_ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def _assign_sequence_ids(
    pieces: DataFrame, piece_index: Column, plan: PackingPlan
) -> DataFrame:
    first_piece, first_sequence, per_sequence = (
        F.from_json(F.lit(str(values.tolist())), "array<bigint>")
        for values in (plan.first_piece, plan.first_sequence, plan.per_sequence)
    )
    run = F.col("run")
    sequence_id = first_sequence[run] + F.call_function(
        "div", piece_index - first_piece[run], per_sequence[run]
    )
    with_run_df = pieces.withColumn(
        "run", bisect_right(first_piece, len(plan.first_piece), piece_index) - 1
    )
    return with_run_df.withColumn("sequence_id", sequence_id)
