"""Assemble multi-line CSV records in parallel, without scanning each file sequentially.

Spark's multi-line reader uses one task per file. However, the only state a line needs from the preceding lines is
whether they end inside quotes. Each line is therefore evaluated for both initial states, the state transitions are
composed within blocks of lines, and a prefix scan over the blocks determines the actual entry state of each block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfwork.functions.delimited import ends_inside_quotes
from shelfwork.operators.joins import broadcast_if_small
from shelfwork.operators.records import OPEN_QUOTE
from shelfwork.sources.workspace import materialize, materialize_as_table

BLOCK_LINES = 100_000

# Each state has its own columns, holding the results if the line or its block starts outside or inside quotes.
_QUOTE_STATES = {"outside": False, "inside": True}


def whole_records(
    lines: DataFrame,
    block_lines: int = BLOCK_LINES,
    delimiter: str = ",",
    quote: str = '"',
) -> DataFrame:
    """Merge (file_name, line_no, line) rows, split on LF only, into complete records and add `record_no`.

    Outside quotes, LF or CR ends a record and empty lines are skipped; inside quotes, both are preserved. The header
    is record 0 on line 1. Other records take the number of their first line, with a minimum of 2. A record with an
    unclosed quote spans the rest of its file and can be arbitrarily large, so it is returned as one row per block,
    with `open_quote` set on all rows and `is_continued` on all but the first. A file with no LF is a single line and
    is not split across tasks.
    """
    local_states = materialize_as_table(
        _compute_local_quote_states(lines, block_lines, delimiter, quote)
    )
    joined = local_states.join(
        broadcast_if_small(materialize(_compute_block_entry_states(local_states))),
        ["file_name", "block"],
    )
    record_no = F.col("records_before") + _select_by_entry_state("begun") - 1
    is_unclosed = F.col("ends_quoted") & (record_no == F.col("records") - 1)
    segments = joined.where(
        _select_by_entry_state("before") | F.col("has_text")
    ).select(
        "file_name",
        record_no.alias("record_no"),
        F.when(is_unclosed, F.col("block")).alias("open_block"),
        "place",
        "text",
        _select_by_entry_state("before").alias("is_continued"),
        (_select_by_entry_state("before") | _select_by_entry_state("after")).alias(
            "is_part"
        ),
    )
    text = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "text")))["text"], ""
    )
    multiline = segments.where("is_part").groupBy(
        "file_name", "record_no", "open_block"
    )
    records = (
        segments.where("NOT is_part")
        .drop("is_part")
        .union(multiline.agg(F.min("place"), text, F.min("is_continued")))
    )
    return records.select(
        "file_name",
        "record_no",
        F.when(F.col("record_no") > 0, F.greatest("place.line_no", F.lit(2)))
        .otherwise(1)
        .alias("line_no"),
        F.regexp_replace("text", r"(?:\r\n|[\r\n])\z", "").alias("line"),
        F.col("open_block").isNotNull().alias(OPEN_QUOTE),
        "is_continued",
    )


def _compute_local_quote_states(
    lines: DataFrame, block_lines: int, delimiter: str, quote: str
) -> DataFrame:
    """Split lines after each bare CR and compute block-local quote states for both entry states.

    Adds the states `before` and `after` each segment, and `begun`, the running count of records started.
    """
    terminated = F.concat("line", F.lit("\n"))
    split_line = F.when(
        F.col("line").contains("\r"), F.split(terminated, r"(?<=\r)(?!\n)")
    ).otherwise(F.array(terminated))
    segments = lines.select(
        "file_name", "line_no", F.posexplode(split_line).alias("piece", "text")
    ).select(
        "file_name",
        F.expr(f"line_no div {block_lines}").alias("block"),
        F.struct("line_no", "piece").alias("place"),
        "text",
        F.col("text").rlike(r"\A[^\r\n]").alias("has_text"),
        *(
            ends_inside_quotes(F.col("text"), quoted, delimiter, quote).alias(state)
            for state, quoted in _QUOTE_STATES.items()
        ),
    )
    block_window = Window.partitionBy("file_name", "block").orderBy("place")
    starts_record = {
        state: F.col("has_text") & ~F.col(f"before_{state}") for state in _QUOTE_STATES
    }
    record_counts = {
        f"begun_{state}": F.count_if(flag).over(block_window)
        for state, flag in starts_record.items()
    }
    return _compose_transitions(segments, block_window).withColumns(record_counts)


def _compute_block_entry_states(local_states: DataFrame) -> DataFrame:
    """Return each block's entry quote state and record offset, plus its file's record count and final quote state."""
    transitions = local_states.groupBy("file_name", "block").agg(
        *(F.max_by(f"after_{state}", "place").alias(state) for state in _QUOTE_STATES),
        *(F.max(f"begun_{state}").alias(f"begun_{state}") for state in _QUOTE_STATES),
    )
    running_window = Window.partitionBy("file_name").orderBy("block")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    record_count = _select_by_entry_state("begun")
    return (
        _compose_transitions(transitions, running_window)
        .withColumnRenamed("before_outside", "entered_quoted")
        .select(
            "file_name",
            "block",
            "entered_quoted",
            (F.sum(record_count).over(running_window) - record_count).alias(
                "records_before"
            ),
            F.sum(record_count).over(file_window).alias("records"),
            F.last("after_outside").over(file_window).alias("ends_quoted"),
        )
    )


def _compose_transitions(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute the quote state before and after each transition, for both initial states.

    A transition preserves the state, toggles it, or resets it to a constant. The current state is therefore that of
    the last reset (or the initial state), inverted if an odd number of toggles followed.
    """
    outside = F.col("outside")
    inside = F.col("inside")
    parity = F.col("odd")
    transitions = transitions.withColumn(
        "odd", F.count_if(outside & ~inside).over(window) % 2 == 1
    )
    last_reset = F.last(
        F.when(outside == inside, outside != parity), ignorenulls=True
    ).over(window)
    for state, quoted in _QUOTE_STATES.items():
        transitions = transitions.withColumn(
            f"after_{state}", F.coalesce(last_reset, F.lit(quoted)) != parity
        )
    before_cols = {
        f"before_{state}": F.lag(f"after_{state}", 1, quoted).over(window)
        for state, quoted in _QUOTE_STATES.items()
    }
    return transitions.withColumns(before_cols).drop("odd", *_QUOTE_STATES)


def _select_by_entry_state(prefix: str) -> Column:
    return F.when(F.col("entered_quoted"), F.col(f"{prefix}_inside")).otherwise(
        F.col(f"{prefix}_outside")
    )
