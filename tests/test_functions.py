"""Tests for text, money and URL column expressions."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwork.functions import delimited, money, text, urls


def assert_column_results(spark, column_func, cases):
    df = spark.createDataFrame([(value,) for value in cases], "value string")
    assert dict(df.select("value", column_func(F.col("value"))).collect()) == cases


def test_ascii_ilike_ignores_ascii_case_only(spark):
    cases = {"OK (x)": True, "ok\n(X)": True, None: None}
    cases |= dict.fromkeys(["O\N{KELVIN SIGN} (x)", "ok (x)\n", "ok x"], False)
    assert_column_results(spark, lambda value: text.ascii_ilike(value, "ok%(x)"), cases)


def test_parse_integer(spark):
    cases = {
        "-007": -7,
        "9" * 18: 10**18 - 1,
        **dict.fromkeys(["1" * 19, "+1", " 1", "1\n", "1.0", "١", ""]),
    }
    assert_column_results(spark, text.parse_integer, cases)


def test_parse_amount(spark):
    cases = {
        "-1.5": Decimal("-1.5"),
        **dict.fromkeys(["1.234", ".5", "5.", "1,000", "1e2", "1" * 17]),
    }
    assert_column_results(spark, text.parse_amount, cases)


def test_parse_date(spark):
    invalid = dict.fromkeys(
        [
            "2021-02-30",
            "0000-01-01",
            "03/07/2021",
            "2021-03-07 ",
            "2021-03",
            "2021-00-01",
        ]
    )
    valid = {"0001-01-01": date.min, "1582-10-10": date(1582, 10, 10)}
    assert_column_results(
        spark, text.parse_date, {**valid, "2021-3-7": None, **invalid}
    )
    assert_column_results(
        spark,
        lambda value: text.parse_date(value, padded=False),
        {"2021-3-7": date(2021, 3, 7), **invalid},
    )


def test_snake_case_is_consistent_for_values_and_column_names(spark):
    cases = {
        "StockNum": "stock_num",
        "Total_Sales": "total_sales",
        "ClientID": "client_i_d",
        "a__B": "a__b",
    }
    assert_column_results(spark, text.snake_case, cases)
    assert {name: text.snake_case_name(name) for name in cases} == cases


def test_split_csv(spark):
    cases = {
        'a,"b,""c""",': ["a", 'b,"c"', ""],
        '""': [""],
        ",": ["", ""],
        '"x",' * 20_000: ["x"] * 20_000 + [""],
        '"' + '""' * 20_000 + '"': ['"' * 20_000],
        **dict.fromkeys(['"open', '"a"b', 'a"b', ' "a"']),
    }
    assert_column_results(spark, delimited.split_csv, cases)


def test_share_of_rounds_half_away_from_zero(spark):
    cases = {
        "0.10": Decimal("0.10"),
        "-0.10": Decimal("-0.10"),
        "0.30": Decimal("0.29"),
        "1e25": Decimal("95e23"),
    }
    assert_column_results(spark, lambda value: money.share_of(value, 0.95), cases)


@pytest.mark.parametrize("share", [95, -0.1, "0.1234567", "most", "nan"])
def test_rejects_invalid_shares(share):
    with pytest.raises(ValueError, match="share"):
        money.as_share(share)


def test_extracts_host_and_parent_domains(spark):
    cases = {
        "https://me:a@b@Shop.A_b.example:8080/x y?u=@z": "shop.a_b.example",
        "http://[::1]:80/": "[::1]",
        "http://a.example?x": "a.example",
        **dict.fromkeys(["a.example/x", "mailto:a@b.example", "https:///x", ""]),
    }
    assert_column_results(spark, urls.host, cases)
    assert_column_results(
        spark, urls.parent_domains, {"a.b.c": ["a.b.c", "b.c", "c"], "a": ["a"]}
    )


def test_image_format_and_full_size_url(spark):
    assert_column_results(
        spark,
        urls.image_format,
        {"a.jpg/b.PNG": "png", "a.jpeg": "jpeg", "a.gif": None, "png": None},
    )
    cases = {
        "a/latest/b/latest/9?cb=1?cb=2": "a/latest/?cb=2",
        "a?cb/latest/9": "a?cb/latest/9",
    }
    assert_column_results(spark, urls.full_size_image, cases)
