"""Tests that sketches stay within their error bounds and models beat simple baselines on held-out labels."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from statistics import median

from pyspark.sql import functions as F

from shelfwork.models.property_price import estimate_prices, property_price_model
from shelfwork.models.review_outcome import review_outcome_model, score_reviews
from shelfwork.models.sales_forecast import forecast_sales, weekly_sales_forecast
from shelfwork.models.tag_suggestions import suggest_tags, tag_suggestions
from shelfwork.plans import estimates
from shelfwork.sources.tables import SCHEMAS
from tests.odd_tables import make_fact
from tests.support import assert_rows, rows, run_duckdb_query

SALES_EXPR = "coalesce(sales_1p::DECIMAL(19, 2), 0) + coalesce(sales_3p, 0)"


def test_approx_tag_reach_is_close_to_exact_count(spark, data_dir):
    exact_sql = f"""
        SELECT tag, date_trunc('month', week_beginning)::DATE AS month, count(*), count(DISTINCT asin)
        FROM weekly_facts JOIN (SELECT DISTINCT asin, tld, tag FROM item_tags WHERE tag IS NOT NULL) USING (asin, tld)
        WHERE week_beginning IS NOT NULL AND {SALES_EXPR} > 0 GROUP BY tag, ROLLUP (month)
    """
    expected = {row[:3]: row[3] for row in run_duckdb_query(data_dir, exact_sql)}
    actual = estimates.approx_tag_reach(spark, data_dir).collect()
    assert Counter(row[:3] for row in actual) == Counter(list(expected))
    assert all(
        abs(row.item_estimate - expected[row[:3]]) <= 0.05 * expected[row[:3]]
        for row in actual
    )


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact_sql = f"""
        SELECT tld, week_beginning, list_sort(list({SALES_EXPR})) FROM weekly_facts
        WHERE tld IS NOT NULL AND week_beginning IS NOT NULL AND coalesce(sales_1p, sales_3p) IS NOT NULL GROUP BY ALL
    """
    groups = {row[:2]: row[2] for row in run_duckdb_query(data_dir, exact_sql)}
    for tld, week, row_count, *quantiles in estimates.approx_sales_quantiles(
        spark, data_dir
    ).collect():
        values = groups.pop((tld, week))
        assert row_count == len(values)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert bisect_left(values, value) <= (probability + 0.01) * row_count
            assert bisect_right(values, value) >= (probability - 0.01) * row_count
    assert not groups


def test_review_model_meets_auc_threshold(spark, sample_dir):
    scores = defaultdict(list)
    for row in review_outcome_model(spark, sample_dir).orderBy("p_tracked").collect():
        assert 0 <= row.p_tracked <= 1
        scores[row.label].append(row.p_tracked)
    u_statistic = (
        sum(
            bisect_left(scores[0], score) + bisect_right(scores[0], score)
            for score in scores[1]
        )
        / 2
    )
    assert scores[None] and u_statistic / len(scores[0]) / len(scores[1]) >= 0.66


def test_review_score_has_no_target_leakage(spark):
    other_rows = [
        (0, client, asin, "Tracked" if client < 3 else "Not Tracked")
        for client in range(5)
        for asin in "abcd"
    ]
    edge_cases = [
        (0, None, "a", "Tracked"),
        (0, 1, None, "Tracked"),
        (0, 1, "e", None),
        (0, 0, "a", "Not Tracked"),
    ]

    def score(target_status, catalog_rows):
        scored_df = score_reviews(
            spark.createDataFrame(
                [(0, 1, "x", target_status), *catalog_rows], SCHEMAS["catalog_entries"]
            )
        )
        return {(row.client_id, row.asin): row for row in scored_df.collect()}

    tracked = score("Tracked", other_rows + edge_cases)
    untracked = score("Not Tracked", edge_cases + other_rows[::-1])
    assert tracked[1, "x"].p_tracked == untracked[1, "x"].p_tracked > 0.5
    assert len(tracked) == 21 and tracked[0, "a"].label == 1
    assert score("Needs Review", [])[1, "x"].p_tracked == 0.5


def test_forecasts_beat_series_mean_baseline(spark, sample_dir):
    baseline_sql = f"""
        SELECT asin, tld, (sum({SALES_EXPR}) / count(DISTINCT week_beginning))::DOUBLE FROM weekly_facts
        WHERE week_beginning < '2024-12-08' AND asin IS NOT NULL AND tld IS NOT NULL
        GROUP BY ALL HAVING bool_or(week_beginning = '2024-12-01')
    """
    series_means = {
        row[:2]: row[2] for row in run_duckdb_query(sample_dir, baseline_sql)
    }
    forecasts = weekly_sales_forecast(spark, sample_dir).collect()
    assert Counter(row[:2] for row in forecasts) == dict.fromkeys(series_means, 4)
    assert all(math.isfinite(row.forecast) for row in forecasts)
    holdout = [
        (float(row.actual), row.forecast, series_means[row[:2]])
        for row in forecasts
        if row.actual is not None
    ]
    assert sum(abs(actual - forecast) for actual, forecast, _ in holdout) <= 0.8 * sum(
        abs(row[0] - row[2]) for row in holdout
    )


def test_forecast_ignores_actuals_in_forecast_horizon(spark):
    train_week = date(2024, 12, 1)
    week_1 = date(2024, 12, 8)
    week_2 = date(2024, 12, 15)
    facts = [
        make_fact("A", week=train_week),
        make_fact("A", week=train_week, direct=None),
        make_fact("A", week=week_1, direct="998"),
    ]
    facts += [
        make_fact("A", week=None),
        make_fact("A", week=date.min),
        make_fact("B", week=week_1),
        make_fact(None, week=train_week),
    ]
    forecasts_df = forecast_sales(
        spark.createDataFrame(facts, SCHEMAS["weekly_facts"]), week_1, weeks=2
    )
    assert_rows(
        forecasts_df, [("A", "com", week_1, 1000, 5.0), ("A", "com", week_2, None, 5.0)]
    )


def test_tag_suggestions_beat_popularity_baseline(spark, sample_dir):
    train_tags = defaultdict(set)
    holdout_tags = defaultdict(set)
    suggestions = defaultdict(dict)
    for asin, tld, tag, tagged_on in run_duckdb_query(
        sample_dir, "FROM item_tags WHERE COLUMNS(*) IS NOT NULL"
    ):
        (train_tags if tagged_on < date(2024, 10, 1) else holdout_tags)[tld, asin].add(
            tag
        )
    for tld, asin, rank, tag in tag_suggestions(spark, sample_dir).collect():
        suggestions[tld, asin][rank] = tag
    tag_counts = Counter(tag for tags in train_tags.values() for tag in tags)
    popular_tags = sorted(tag_counts, key=lambda tag: (-tag_counts[tag], tag))

    assert suggestions.keys() == train_tags.keys()
    model_hits = baseline_hits = 0
    for item, tags in train_tags.items():
        suggested_tags = set(suggestions[item].values())
        assert (
            sorted(suggestions[item]) == [1, 2, 3]
            and len(suggested_tags & tag_counts.keys() - tags) == 3
        )
        model_hits += bool(suggested_tags & holdout_tags[item])
        baseline_hits += bool(
            set([tag for tag in popular_tags if tag not in tags][:3])
            & holdout_tags[item]
        )
    assert model_hits >= 1.4 * baseline_hits


def test_suggests_only_remaining_tags_for_heavily_tagged_items(spark):
    vocabulary = ["", *(f"t{n:02}" for n in range(40))]
    tags_by_asin = {"all": vocabulary, "most": vocabulary[1:-1], "one": ["t05", "t05"]}
    tag_rows = [
        (asin, "com", tag, date(2024, 1, 1))
        for asin, tags in tags_by_asin.items()
        for tag in tags
    ]
    tag_rows += [
        (None, "com", "orphan", date(2024, 1, 1)),
        ("one", "com", None, date(2024, 1, 1)),
    ]
    suggestions = suggest_tags(
        spark.createDataFrame(tag_rows, SCHEMAS["item_tags"]), per_item=3
    ).collect()
    assert Counter(row.asin for row in suggestions) == {"most": 2, "one": 3}
    assert {row.tag for row in suggestions if row.asin == "most"} == {"", "t39"}


def test_learns_cooccurrence_from_middle_of_tag_history(spark):
    tags_by_asin = {
        f"item{n}": [f"first{n}", "salt", "pepper", f"last{n}"] for n in range(20)
    }
    tags_by_asin |= {f"other{n}": ["popular"] for n in range(50)} | {"asked": ["salt"]}
    tag_rows = [
        (asin, "de", tag, date(2024, 1, day))
        for asin, tags in tags_by_asin.items()
        for day, tag in enumerate(tags, 1)
    ]
    suggestions_df = suggest_tags(
        spark.createDataFrame(tag_rows, SCHEMAS["item_tags"]), per_item=1
    )
    assert suggestions_df.where("asin = 'asked'").first().tag == "pepper"


def test_price_estimates_beat_median_baseline(spark, sample_dir):
    predictions = property_price_model(spark, sample_dir).collect()
    assert all(0 < row.estimate < math.inf for row in predictions)
    labeled = [row for row in predictions if (row.price or 0) > 0]
    median_price = median(row.price for row in labeled)
    assert 200 < len(labeled) < len(predictions)
    assert sum(abs(row.price - row.estimate) for row in labeled) <= 0.4 * sum(
        abs(row.price - median_price) for row in labeled
    )


def test_price_estimate_has_no_target_leakage(spark):
    schema = "url string, price long, square_feet long, error string, address string, home_type string, year_built long"
    other_rows = [
        (f"https://a.example/{n}", 1000 * n, 10 * n, None, None, None, None)
        for n in range(12)
    ]
    other_rows += [
        ("misread", 1, 1, "count_mismatch", None, None, None),
        ("free", -1, 5, None, "x", "Hut", 10**17),
    ]

    def estimate(price):
        result_df = estimate_prices(
            spark.createDataFrame(
                [("own", price, 20, None, "", None, 1990), *other_rows], schema
            )
        )
        assert result_df.count() == 13
        return rows(result_df.where("url = 'own'").select(F.round("estimate", 2)))

    assert estimate(1) == estimate(10**9) == estimate(None) == {(2000,): 1}
