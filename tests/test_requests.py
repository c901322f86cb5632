"""Tests for accepted inputs and validation errors in request-driven jobs."""

from datetime import date

import pytest

from shelfwork.operators.query import select_query
from shelfwork.operators.requests import InvalidRequestError, TagRequest
from shelfwork.plans import adhoc, clients, tags
from shelfwork.sources.stored import StoredTable
from tests.support import assert_rows, rows


@pytest.mark.parametrize(
    "job", [tags.facts_with_all_tags, tags.facts_with_any_tag, tags.tag_comparison]
)
def test_validates_tags_then_marketplace_then_date(spark, odd_dir, job):
    requests_by_error = {
        r"tags: \['nope', None\]": TagRequest(
            ["organic", "nope", None], "co.uk", "soon"
        ),
        "marketplace 'co.uk'": TagRequest(["orphan"], "co.uk", "soon"),
        "'2024-02-30' is not a date": TagRequest([], "com", "2024-02-30"),
        "must be a list": TagRequest("organic", "com", "2024-12-29"),
    }
    for message, request in requests_by_error.items():
        with pytest.raises(InvalidRequestError, match=message):
            job(spark, odd_dir, request=request)
    assert job(spark, odd_dir, request=TagRequest([], "com", "2024-12-29")).isEmpty()


@pytest.mark.parametrize(
    ("last_date", "weeks", "days"),
    [
        ("2024-10-6", 1, [6]),
        (date(2024, 10, 12), 2, [5, 6]),
        ("2024-10-13", 2, [6]),
        ("2024-10-06", 0, []),
    ],
)
def test_lookback_window_ends_on_last_date(spark, odd_dir, last_date, weeks, days):
    facts_df = tags.facts_with_any_tag(
        spark, odd_dir, request=TagRequest(["organic"], "com", last_date, weeks)
    )
    assert_rows(
        facts_df.select("week_beginning"), [(date(2024, 10, day),) for day in days]
    )


def test_lookback_window_can_extend_before_min_date(spark, odd_dir):
    request = TagRequest(["organic"], "com", "2024-10-06", weeks=10**9)
    assert tags.facts_with_any_tag(spark, odd_dir, request=request).count() == 3


def test_per_tag_comparison_counts_fact_under_each_tag(spark, odd_dir):
    request = TagRequest(["organic", "bundle"], "com", "2024-12-29")
    comparison_df = tags.tag_comparison(spark, odd_dir, request=request, per_tag=True)
    assert_rows(
        comparison_df.select("tags", "fact_count"), [("organic", 4), ("bundle", 5)]
    )


def test_weekly_slice_filters_by_asin(spark, odd_dir):
    assert_rows(
        tags.weekly_slice(
            spark, odd_dir, asins=["B", "Z"], last_date=date(2025, 1, 1)
        ).select("asin"),
        ["B"],
    )


def test_invalid_requests_are_quarantined_with_violations(spark, odd_dir, tmp_path):
    tags.answer_tag_requests(spark, odd_dir, output=str(tmp_path))
    assert rows(StoredTable(spark, str(tmp_path)).read()) == rows(
        tags.validate_requests(spark, odd_dir)
    )


def test_rejects_unknown_fields_and_tables(spark, odd_dir):
    with pytest.raises(ValueError, match="nickname"):
        clients.client_attribute(spark, odd_dir, field="nickname")
    with pytest.raises(ValueError, match="orders"):
        adhoc.select(spark, odd_dir, table="orders")


def test_sql_query_binds_parameters_and_preserves_schema_when_empty(spark, odd_dir):
    statement = "SELECT id, tld FROM client_accounts WHERE client_name = :name"
    result_df = adhoc.sql_query(
        spark, odd_dir, statement=statement, parameters={"name": "' OR true --"}
    )
    assert result_df.isEmpty() and result_df.dtypes == [
        ("id", "bigint"),
        ("tld", "string"),
    ]


def test_results_are_keyed_by_statement_text(spark, odd_dir):
    count_sql = "SELECT count(*) FROM CLIENT_ROSTER"
    literal_sql = "SELECT '{1}'"
    results = adhoc.sql_results(spark, odd_dir, [count_sql, literal_sql, count_sql])
    assert {statement: df.first()[0] for statement, df in results.items()} == {
        count_sql: 8,
        literal_sql: "{1}",
    }


def test_select_query_clauses_are_optional_and_predicates_keep_precedence(spark):
    df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "a"), (None, "a")], "n int, s string"
    )
    assert rows(select_query(df)) == rows(df)
    assert_rows(
        select_query(df, ["n", "'x'"], where=["n = 2 OR n = 3", "s = 'a'"]), [(3, "x")]
    )
    assert_rows(
        select_query(df, ["sum(n) AS t"], group_by=["upper(s) AS u"], having=["t > 2"]),
        [("A", 4)],
    )
    assert_rows(
        select_query(
            df, ["sum(n)"], group_by=["s"], having=["count(*) > 1", "max(n) = 3"]
        ),
        [("a", 4)],
    )
    assert_rows(select_query(df, group_by=["s"]), ["a", "b"])
    assert_rows(select_query(df, ["n"], order_by=["n asc"], limit=1), [(1,)])
    assert select_query(df, limit=0).isEmpty()
