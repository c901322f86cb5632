"""Tests for the tables that refresh jobs write alongside their reports. The input lines are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from shelfwork.plans import refreshes
from shelfwork.sources import folders
from shelfwork.sources.stored import StoredTable
from tests.support import SimulatedCrash, assert_rows, stop, write_tables

WEEK = date(2024, 1, 7)
ARRIVAL = datetime(2024, 2, 1)


def make_staged_lines(feed, *lines, name=None):
    return [
        (name or feed, line_no, feed, ARRIVAL, line)
        for line_no, line in enumerate(lines, start=1)
    ]


def test_review_follow_up_writes_open_items_and_rejection_reasons(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        catalog_entries=[(1, 7, "A", "Needs Review"), (2, 7, "B", "Needs Review")],
        pick_history=[
            (7, asin, None, day) for asin in "ABC" for day in (WEEK, date(2024, 3, 1))
        ],
        entry_sales=[(2, Decimal(5), WEEK, ARRIVAL)] * 2,
        staged_lines=make_staged_lines("uploads", "CatalogKey,Status", "1,Tracked")
        + make_staged_lines("uploads", "Key", "2", name="bad"),
    )
    assert_rows(
        refreshes.review_follow_up(spark, data_dir, output=f"{tmp_path}/out"),
        [(WEEK, 7, 1, 1, 1, 0, 10)],
    )
    table = StoredTable(spark, f"{tmp_path}/out")
    assert_rows(
        table.read().select("asin", "status"), [("A", "Tracked"), ("B", "Needs Review")]
    )
    assert_rows(table.read_part("open_items"), [(7, "B", WEEK, 10)])
    assert_rows(
        table.read_part("verdicts").select("verdict"), [("ok",), ("unknown_column",)]
    )


def test_failed_refresh_commits_nothing_and_retry_applies_all_changes(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "data",
        weekly_facts=[
            ("A", "de", WEEK, Decimal(amount), Decimal(1), datetime(2025, amount, 1))
            for amount in (3, 4)
        ],
        item_tags=[("A", "de", "tag", None)],
        staged_lines=make_staged_lines(
            "facts", "header", "A,de,2024-01-07,8,8", ",de,2024-01-07,1,1", "short"
        )
        + make_staged_lines("facts_piped", "two", "headers", "A|de|2024-01-07|9"),
    )
    table = StoredTable(spark, f"{tmp_path}/out")
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(folders, "write_text", stop)
        refreshes.weekly_fact_refresh(spark, data_dir, output=table.folder)
    assert not table.exists()

    report_df = refreshes.weekly_fact_refresh(spark, data_dir, output=table.folder)
    assert_rows(report_df, [("de", "tag", WEEK, 9, None, 1, 4)])
    assert_rows(table.read(), [("A", "de", WEEK, 9, None)])
    assert_rows(
        table.read_part("rejected").select("line_no", "problem"),
        [(3, "no_key"), (4, "ragged")],
    )
