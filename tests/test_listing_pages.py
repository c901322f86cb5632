"""Tests for the prefilters that select which pages to parse for listing links. All markup is synthetic."""

import random
from dataclasses import replace
from datetime import datetime

from pyspark.sql import functions as F

from shelfwork.functions import markup, page_parts, start_tags
from shelfwork.functions.start_tags import may_have_tag, definitely_has_id
from shelfwork.operators.listings import VEHICLE_LISTING, prune_to_flag
from shelfwork.operators.pages import current_parts
from shelfwork.operators.properties import PROPERTY
from shelfwork.plans import listings
from shelfwork.sources.tables import read_table
from tests.support import assert_rows, write_tables

SITE = "https://cars.example"
DAY = datetime(2024, 12, 1)
NON_PAGINATION_HTML = [
    "<p>Come back next week.",
    '<link rel="next" href="/feed"><a href="/next" rel="nofollow">next</a>',
    "<script>show('<a rel=next href=/2>')</script>",
    "<!-- <a rel=next href=/2> --><textarea><a rel=next href=/2></textarea>",
    '<img alt="<a rel=next href=/2>">',
    "<a href=/2 rel=next",
]
NEXT_LINKS = [
    "<a rel=next href=/2>",
    "<A title='a > b' REL\r\n=\t'next' href=/2>",
    '<a href="/2"rel="n&#101;xt">',
    "<script>a < b</script><!-- --><a href=/1><a/rel=next href=/2>",
    '<a ="x rel=next href=/2 ">',
    "<a rel=next title='a > b' href=/2>",
    "<!-- rel=next --><a rel=next href=/2><script>rel=next</script>",
]


def write_fetch_log(data_dir, bodies, copies=1):
    fetches = [
        (fetch_id, f"{SITE}/p{fetch_id}", DAY, 200, html, None)
        for fetch_id, html in enumerate(bodies)
    ]
    return write_tables(data_dir, web_fetches=fetches * copies)


def test_page_that_only_mentions_next_is_not_parsed(spark, tmp_path):
    fetches_df = read_table(
        spark,
        write_fetch_log(tmp_path, NEXT_LINKS + NON_PAGINATION_HTML),
        "web_fetches",
    )
    assert_rows(
        current_parts(fetches_df, [VEHICLE_LISTING]).select("fetch_id"),
        zip(range(len(NEXT_LINKS))),
    )


def test_tag_search_stops_after_last_matching_value(spark):
    prefix = "<p><a rel=next href=/2>"
    suffix = "<a href=/next>next &amp; last</a>" * 50
    pages_df = spark.createDataFrame(
        [(prefix + suffix,), (prefix * 2,), (suffix,), ("",), (None,)], "html string"
    )
    truncated_df = pages_df.select(
        start_tags._truncate_after_last_value(F.col("html"), ["next"])
    )
    assert_rows(truncated_df, zip([prefix, prefix * 2, "", "", None]))
    result_df = pages_df.select(may_have_tag(F.col("html"), VEHICLE_LISTING.tags))
    assert_rows(result_df, zip([True, True, False, False, None]))


def test_listing_links_handles_unusual_markup_empty_pages_and_duplicate_rows(
    spark, tmp_path
):
    listing_html = f'<ul class="{page_parts.VEHICLE_LIST.replace("-", "&#45;")}"><a class=url href=/car>'
    links_df = listings.listing_links(
        spark,
        write_fetch_log(
            tmp_path,
            [*NEXT_LINKS, listing_html, *NON_PAGINATION_HTML, "", None],
            copies=2,
        ),
    )
    expected = [
        (f"{SITE}/p{fetch_id}", "vehicle_next", 1, f"{SITE}/2")
        for fetch_id in range(len(NEXT_LINKS))
    ]
    assert_rows(
        links_df,
        [*expected, (f"{SITE}/p{len(NEXT_LINKS)}", "vehicle_detail", 1, f"{SITE}/car")]
        * 2,
    )


def test_listing_prefilter_has_no_false_negatives(spark):
    fragments = [
        "<a ",
        "<A/",
        "<ul ",
        "<b ",
        ">",
        " ",
        "\r",
        "'",
        '"',
        "=",
        "<",
        "</a>",
        "<!--",
        "-->",
        "<table>",
    ]
    fragments += [
        "<script>",
        "</script>",
        "<title>",
        "</title>",
        "<template>",
        "rel=next ",
        "rel='ne&#1;xt'",
        "href=x ",
    ]
    fragments += [f'class="{page_parts.VEHICLE_LIST}"', "<a rel=next href=x>"]
    rng = random.Random(0)
    parse = markup.create_parser()
    pages = [
        "".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(20_000)
    ]
    listing_pages = [
        (html,)
        for html in pages
        if any(page_parts.vehicle_listing(parse(html), SITE).values())
    ]
    assert len(listing_pages) > 1000
    is_candidate = may_have_tag(F.col("html"), VEHICLE_LISTING.tags)
    assert_rows(
        spark.createDataFrame(listing_pages, "html string").where(~is_candidate), []
    )


SIMPLE_ADDRESS_HTML = [
    '<div id="ia_address">',
    "<P class='a > b' ID=ia_address>",
    "<table><span id='ia_address'>",
]
EDGE_CASE_ADDRESS_HTML = [
    '<div id="ia&#95;address">',
    "<body id=ia_address>",
    "<template></template><div id=ia_address>",
]
NO_ADDRESS_HTML = [
    "<template><div id=ia_address>",
    "<script><div id=ia_address></script><!-- <div id=ia_address> -->",
    '<div id="other" id="ia_address"><div data-id="ia_address"><div id=ia_address/>',
    '<div id="ia_address"',
]


def test_page_with_simple_address_markup_is_not_parsed(spark, tmp_path):
    fetches_df = read_table(
        spark, write_fetch_log(tmp_path, SIMPLE_ADDRESS_HTML), "web_fetches"
    )
    always_false_part = replace(
        PROPERTY, extract=lambda page, url: {"has_address": False}
    )
    pages_df = current_parts(
        fetches_df,
        [prune_to_flag(always_false_part, "has_address", page_parts.PROPERTY_ADDRESS)],
    )
    assert_rows(pages_df.select("property.*"), [(True,)] * len(SIMPLE_ADDRESS_HTML))


def test_rendered_flag_handles_unusual_markup_empty_pages_and_duplicate_rows(
    spark, tmp_path
):
    rendered = SIMPLE_ADDRESS_HTML + EDGE_CASE_ADDRESS_HTML
    fetches_df = read_table(
        spark,
        write_fetch_log(tmp_path, [*rendered, *NO_ADDRESS_HTML, "", None], copies=2),
        "web_fetches",
    )
    expected = [
        (fetch_id, fetch_id < len(rendered))
        for fetch_id in range(len(rendered + NO_ADDRESS_HTML))
    ]
    for part in (
        PROPERTY,
        prune_to_flag(PROPERTY, "has_address", page_parts.PROPERTY_ADDRESS),
    ):
        assert_rows(
            current_parts(fetches_df, [part]).select(
                "fetch_id", "property.has_address"
            ),
            expected * 2,
        )


def test_definitely_has_id_has_no_false_positives(spark):
    fragments = [
        "<div ",
        "<P",
        "<head ",
        ">",
        " ",
        "\r",
        "/",
        "'",
        '"',
        "=",
        "<",
        "</div>",
        "<!--",
        "-->",
        "<table>",
    ]
    fragments += [
        "<script>",
        "</script>",
        "<title>",
        "</title>",
        "<template>",
        "</template>",
        "<td>",
        "<select>",
    ]
    fragments += ["id=x", " ID='x'", ' id="y"', ' a="b"', " id", "<div id=x>"]
    rng = random.Random(0)
    parse = markup.create_parser()
    pages = [
        "".join(rng.choices(fragments, k=rng.randrange(16))) for _ in range(20_000)
    ]
    results = [(html, parse(html).find(".//*[@id='x']") is not None) for html in pages]
    matched_df = spark.createDataFrame(results, "html string, found boolean").where(
        definitely_has_id(F.col("html"), "x")
    )
    assert matched_df.count() > 1000
    assert_rows(matched_df.where("NOT found"), [])
