"""Tests for running totals and the cumulative share cutoff, regardless of how groups are split across slices."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfwork.operators.review import (
    exclude_history,
    pick_items,
    scope_clients,
    union_history,
)
from shelfwork.operators.running import descending_sort_key, number_rows, running_totals
from shelfwork.operators.worklist import client_summary, rank_clients
from shelfwork.sources.review_files import EXTRACT_SCHEMA
from tests.support import assert_rows, rows

# Each case is (sales by item, items selected at a 95% cumulative share cutoff). * marks a client's own item.
CUTOFF_CASES = {
    "exactly on the threshold": ({"a": 50, "b": 30, "c": 15, "d": 5}, ["a", "b", "c"]),
    "the crossing row is dropped": ({"a": 60, "b": 30, "c": 10}, ["a", "b"]),
    "a single item": ({"a": 100}, []),
    "an own item in the tail": ({"a": 96, "b": 3, "c*": 1}, ["c*"]),
    "an own item uses up the share": ({"a*": 90, "b": 6, "c": 4}, ["a*"]),
    "ties accumulate row by row": (
        {"a": 25, "b": 25, "c": 25, "d": 25},
        ["a", "b", "c"],
    ),
    "zero and missing": ({"a": 0, "b": None}, ["a", "b"]),
    "missing sorts after negative": ({"a": 10, "b": -30, "c": None}, ["b", "c"]),
}


@pytest.mark.parametrize("slices", [None, 2, 7, 64])
def test_running_totals_matches_window_functions(spark, slices):
    rng = random.Random(1)
    groups = ["hot"] * 6 + [None, None, *"abcd"]
    values = [
        (rng.choice(groups), key, rng.choice([None, 0, 0, -3, 8])) for key in range(500)
    ]
    df = spark.createDataFrame(values, "name string, key int, amount bigint")
    sort_keys = [descending_sort_key("amount"), "key"]
    group_window = Window.partitionBy("name")
    ordered_window = group_window.orderBy(F.desc_nulls_last("amount"), "key")
    amount_sum = F.sum(F.zeroifnull("amount"))
    expected_df = df.select(
        "*",
        F.row_number().over(ordered_window),
        amount_sum.over(ordered_window),
        amount_sum.over(group_window),
    )
    assert rows(
        running_totals(df, ["name"], sort_keys, F.col("amount"), slices)
    ) == rows(expected_df)


def test_number_rows_handles_ungrouped_and_empty_input(spark):
    numbered_df = number_rows(
        spark.range(50), [], [descending_sort_key("id")], "n", slices=6
    )
    assert_rows(numbered_df, [(50 - n, n) for n in range(1, 51)])
    assert_rows(number_rows(spark.range(0), [], ["id"], "n"), [])


def test_pick_items_applies_cumulative_share_cutoff(spark):
    candidates = [
        (
            client_id,
            "Vendor Central" if "*" in item else None,
            item,
            None if amount is None else Decimal(amount),
        )
        for client_id, (sales, _) in enumerate(CUTOFF_CASES.values())
        for item, amount in sales.items()
    ]
    picks = pick_items(spark.createDataFrame(candidates, EXTRACT_SCHEMA)).collect()
    actual = {
        name: sorted(pick.asin for pick in picks if pick.client_id == client_id)
        for client_id, name in enumerate(CUTOFF_CASES)
    }
    assert actual == {name: expected for name, (_, expected) in CUTOFF_CASES.items()}


def test_exclude_history_matches_on_client_and_item(spark):
    candidates_df = spark.createDataFrame(
        [(1, "A"), (2, "A"), (None, "A"), (1, None)], "client_id bigint, asin string"
    )
    history_df = spark.createDataFrame(
        [("A", 1), ("A", 1), (None, 1)], "asin string, client_id int"
    )
    assert_rows(
        exclude_history(scope_clients(candidates_df), history_df), [(2, "A"), (1, None)]
    )
    assert exclude_history(candidates_df, None) is candidates_df
    with pytest.raises(ValueError, match="client_id"):
        union_history(
            [history_df, candidates_df.withColumnRenamed("client_id", "Client ID")]
        )


def test_clients_are_ranked_by_unrounded_mean_sales(spark):
    sales_by_client = {1: ["60", "40"], 2: ["70"], 3: ["50", "50", "50.01"], 0: ["50"]}
    picks = [
        (client_id, Decimal(amount))
        for client_id, amounts in sales_by_client.items()
        for amount in amounts
    ]
    ranked_df = rank_clients(
        client_summary(
            spark.createDataFrame(picks, "client_id bigint, total_sales decimal(28,2)")
        )
    )
    assert_rows(
        ranked_df.select("client_id", "priority_rank"), [(2, 1), (3, 2), (0, 3), (1, 4)]
    )
