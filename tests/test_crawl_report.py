"""Tests for how the crawl report reads the fetch log. All fetches and HTML are synthetic."""

from datetime import datetime
from unittest.mock import Mock

from shelfwork.functions.page_parts import VEHICLE_LIST, VEHICLE_TITLE
from shelfwork.operators import pages
from shelfwork.plans import listings
from shelfwork.sources.tables import read_crawl_list, read_table
from tests.support import assert_rows, get_executed_plan, write_tables

SITE = "https://cars.example"
RENDERED_HTML = f'<div id="{VEHICLE_TITLE}">'
RESPONSES = {
    "rendered": [(200, RENDERED_HTML), (504, None)],
    "emptied": [(200, RENDERED_HTML), (200, None)],
    "retried": [(504, None), (200, "")],
    "timed-out": [(404, None), (504, None)],
    "unanswered": [(504, None), (None, None)],
    "unasked": [],
    "repeated": [(200, RENDERED_HTML)],
}


def write_crawl_tables(data_dir):
    list_html = "".join(
        f'<ul class="{VEHICLE_LIST}"><a class=url href=/{name}></a></ul>'
        for name in RESPONSES
    )
    responses = [
        ("list", 200, list_html),
        *((name, *response) for name in RESPONSES for response in RESPONSES[name]),
    ]
    fetches = [
        (n, f"{SITE}/{name}", datetime(2024, 12, 1), *response, None)
        for n, (name, *response) in enumerate(responses)
    ]
    null_url_fetches = [
        (status, None, None, status, None, None) for status in (200, 504)
    ]
    crawl_lists = [
        ("vehicle_starts", f"{SITE}/list"),
        ("allowed_domains", "cars.example"),
    ]
    return write_tables(
        data_dir,
        web_fetches=[*fetches, fetches[-1], *null_url_fetches],
        crawl_lists=crawl_lists,
    )


def test_report_computes_failed_fetch_history_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        listings, "fetch_history", history_spy := Mock(wraps=pages.fetch_history)
    )
    report_df = listings.listing_crawl_report(spark, write_crawl_tables(tmp_path))
    # A page with a duplicate row in the fetch log is counted twice in the detail page counts.
    assert_rows(
        report_df, [("vehicle", f"{SITE}/list", 1, None, "no_link", 8, 3, 1, 2)]
    )
    assert [call.args[0].count() for call in history_spy.call_args_list] == [7]


def test_allowed_pages_does_not_recompute_latest_fetches(spark, tmp_path):
    data_dir = write_crawl_tables(tmp_path)
    domains_df = read_crawl_list(spark, data_dir, "allowed_domains", column="domain")
    allowed_df = pages.allowed_pages(
        read_table(spark, data_dir, "web_fetches"), domains_df, [listings.VEHICLE]
    )
    assert "max_by" not in get_executed_plan(allowed_df)
