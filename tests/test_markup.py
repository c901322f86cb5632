"""Tests for HTML parsing and link resolution. The malformed markup is synthetic."""

import random
import time
from xml.etree.ElementTree import tostring

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwork.functions import page_parts
from shelfwork.functions.link_tags import orderly_links
from shelfwork.functions.markup import create_parser, get_direct_text_nodes, resolve_url
from shelfwork.functions.urls import resolved
from shelfwork.sources.tables import read_table

parse = create_parser()


def shape(html):
    xml = tostring(
        parse(html).find(".//body"), encoding="unicode", short_empty_elements=False
    )
    return xml.replace("<!></!>", "").removeprefix("<body>").removesuffix("</body>")


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<ul><li>a<ul><li>b</ul><li>c</ul>",
            "<ul><li>a<ul><li>b</li></ul></li><li>c</li></ul>",
        ),
        (
            "<dl><dt>a<dd><span>b<dt>c",
            "<dl><dt>a</dt><dd><span>b</span></dd><dt>c</dt></dl>",
        ),
        ("<div><p>a<div>b</div></div>", "<div><p>a</p><div>b</div></div>"),
        (
            "<select><option>a<option>b</select>",
            "<select><option>a</option><option>b</option></select>",
        ),
        (
            "<table><tr><td>a<td>b<tr><td>c",
            "<table><tr><td>a</td><td>b</td></tr><tr><td>c</td></tr></table>",
        ),
        ("<a>a<a>b", "<a>a</a><a>b</a>"),
        ("<div>a</span>b</div>", "<div>ab</div>"),
        ("<span><div>a</span>b</div>", "<span><div>ab</div></span>"),
        ("<h1>a</h2>b", "<h1>a</h1>b"),
        ("<div/>a<br/>b", "<div>a<br></br>b</div>"),
        ("<div>a</body></html>b", "<div>ab</div>"),
        ("<svg><title/><path/></svg><b>a", "<svg><path></path></svg><b>a</b>"),
        (
            "<ul><li><a href=/1>one<li>two</ul>",
            '<ul><li><a href="/1">one</a></li><li><a href="/1">two</a></li></ul>',
        ),
        ("<p><b><i>a</p>b</i>c", "<p><b><i>a</i></b></p><b><i>b</i>c</b>"),
        ("<p><a>a</p></a>b<p><a>c</p><a>d", "<p><a>a</a></p>b<p><a>c</a></p><a>d</a>"),
        ("<b><i>a</b>b</i>c", "<b><i>a</i></b><i>b</i>c"),
        (
            "<table><tr><td><b>a<td>b</table>c",
            "<table><tr><td><b>a</b></td><td>b</td></tr></table>c",
        ),
        (
            "<table><tr><td><a>in</a></td></tr><a>ex</a></table>",
            "<a>ex</a><table><tr><td><a>in</a></td></tr></table>",
        ),
        (
            "a<table>b<tr> <div>c<td>d",
            "ab<div>c</div><table><tr> <td>d</td></tr></table>",
        ),
        ("<div>a</p>b", "<div>a<p></p>b</div>"),
        (
            "<script><!--<script>--></script><b>a</b><script><!--</script><i>b",
            "<b>a</b><i>b</i>",
        ),
        ("<p>1 < 2 <3", "<p>1 &lt; 2 &lt;3</p>"),
    ],
)
def test_parser_repairs_omitted_and_stray_tags_like_browsers(html, expected):
    assert shape(html) == expected


@pytest.mark.parametrize(
    "hidden",
    [
        "<!-- <a href=x> -->",
        "<!-- never closed <a href=x>",
        "<SCRIPT type='a>b'>'<a href=x></scriptx>'</Script >",
        "<script><!--<script></script><a href=/x></a>--></script>",
        "<script>cut off <a href=x>",
        "<title><a href=x></title>",
        "<textarea><a href=x></textarea>",
        "<template><a href=x></template>",
        '<a href="cut > off',
        "<a href=x",
        '<p title="<a href=x>">',
    ],
)
def test_links_in_non_rendered_markup_are_ignored(hidden):
    assert page_parts.links(parse(f"<a href=/seen></a>{hidden}"), "http://h/") == [
        ("a", "/seen", "http://h/seen")
    ]


@pytest.mark.parametrize(
    ("tag", "href"),
    [
        ("<A HREF='/X'>", "/X"),
        ('<a href = " /x ">', " /x "),
        ("<a href=/x/>", "/x/"),
        ("<a href>", ""),
        ("<a href=1 href=2>", "1"),
        ('<a title=">"href="x">', "x"),
        (
            '<a href="?a=1&amp;b=2&copy=3&region=4&#47;&lt">',
            "?a=1&b=2&copy=3&region=4/<",
        ),
    ],
)
def test_attributes(tag, href):
    assert parse(tag).find(".//a").get("href") == href


def test_child_elements_and_comments_split_direct_text_nodes():
    assert get_direct_text_nodes(
        parse("<li>a&amp;<!-->\r\n<b>x</b> <!---->c").find(".//li")
    ) == ["a&", "\n", " ", "c"]
    assert get_direct_text_nodes(parse("<h1>12 Main</br>Town</h1>").find(".//h1")) == [
        "12 Main",
        "Town",
    ]


def test_body_attributes_are_preserved():
    texts = page_parts.property_texts(
        parse("<body id=ia_address><h1>12 Main</h1><body id=other>"), ""
    )
    assert texts["has_address"] and texts["address"] == ["12 Main"]


# Examples from RFC 3986, section 5.4, plus cases that other resolvers over-normalize.
@pytest.mark.parametrize(
    ("link", "expected"),
    [
        ("g:h", "g:h"),
        ("./g", "http://a/b/c/g"),
        ("//g", "http://g"),
        ("?y", "http://a/b/c/d;p?y"),
        ("#s", "http://a/b/c/d;p?q"),
        ("", "http://a/b/c/d;p?q"),
        (".", "http://a/b/c/"),
        ("../..", "http://a/"),
        ("../../../g", "http://a/g"),
        ("..g", "http://a/b/c/..g"),
        ("g;x=1/../y", "http://a/b/c/y"),
        ("g?y/../x", "http://a/b/c/g?y/../x"),
        ("?", "http://a/b/c/d;p?"),
        (" g//é h\n", "http://a/b/c/g//é h"),
        ("http://[broken/", None),
    ],
)
def test_resolve_url_follows_rfc_3986(link, expected):
    assert resolve_url("http://a/b/c/d;p?q", link) == expected


FRAGMENTS = [
    *"<>'\"9x",
    "</",
    "<!--",
    "-->",
    "<a ",
    "href=",
    "<li>",
    "</div>",
    "<p>",
    "<script>",
    "&#",
]
FRAGMENTS += [
    "<table>",
    "<tr>",
    "<td>",
    "</table>",
    "</tr>",
    "<template>",
    "</template>",
    "<b>",
    "</b>",
    "</p>",
]


@settings(database=None, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join), st.text())
def test_extraction_does_not_raise_on_arbitrary_input(html, url):
    page = parse(html)
    for extract in (
        page_parts.links,
        page_parts.article,
        page_parts.vehicle_texts,
        page_parts.property_listing,
    ):
        extract(page, url)


def evaluate_on_pairs(spark, function, pairs):
    df = spark.createDataFrame(pa.table(dict(zip("ab", zip(*pairs)))))
    # A nondeterministic filter prevents the optimizer from evaluating the expression at planning time.
    return (
        df.where(F.rand() < 2 + F.rand())
        .select("a", "b", function(F.col("a"), F.col("b")))
        .collect()
    )


def test_spark_url_resolution_matches_python_resolver(spark):
    rng, tokens = random.Random(0), [*"//..?#g[] \né", "..", "/../", "/./", "h:", "//"]
    base_urls = "http://a/b/c", "http://a", "x:y", "//a/", "http:/"
    links = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(6000)]
    results = evaluate_on_pairs(
        spark,
        resolved,
        [(rng.choice(base_urls) + rng.choice(links), link) for link in links],
    )
    assert [row for row in results if row[2] != resolve_url(*row[:2])][:5] == []


def test_spark_link_extraction_matches_parser_or_returns_null(spark):
    rng, tags = random.Random(1), [
        "<a href=/1>x</a>",
        "<A title='>' HREF = ' ../2#f'><b>x</b><IMG src=i></A>",
        "<a>",
    ]
    tags += [
        '<option value="?a&amp;b=1"/value=2>',
        "<img src>",
        "<img srcset=1>",
        "<img src='&lt;'>",
        "<option ",
    ]
    tags += [
        "value=",
        "<table><tr><td>",
        "</td></tr></table>",
        "</td>",
        "</script>",
        "<title>",
        "</a>",
        " ",
        "/",
    ]
    pages = [
        "".join(rng.choices(FRAGMENTS + 2 * tags, k=rng.randrange(12)))
        for _ in range(8000)
    ]
    pages.append("<div><span></i>" * 50_000 + "<a href=last>" + "long " * 50_000)
    results = evaluate_on_pairs(
        spark, orderly_links, [("http://h/d/", page) for page in pages]
    )
    results = [row for row in results if row[2] is not None]
    assert [
        row for row in results if row[2] != page_parts.links(parse(row[1]), row[0])
    ][:5] == []
    assert sum(len(row[2]) for row in results) > 1000 and results[-1][1] == pages[-1]


def test_nearly_all_generated_pages_avoid_parser_fallback(spark, sample_dir):
    pages_df = read_table(spark, sample_dir, "web_fetches").dropna(subset="html")
    fast_path_count, total = pages_df.agg(
        F.count(orderly_links(F.col("url"), F.col("html"))), F.count("*")
    ).first()
    assert fast_path_count > 0.95 * total


def test_very_deep_and_long_pages_are_fully_parsed():
    html = (
        "<p>"
        + "<div><span></i>" * 50_000
        + f"&#{'9' * 10_000};<a href='&#{'0' * 10_000}47;last'>"
    )
    assert page_parts.links(parse(html), "http://h/") == [
        ("a", "/last", "http://h/last")
    ]


@pytest.mark.parametrize(
    ("opening", "closing"),
    [
        ("<span>", "</b>"),
        ("<span>", "some text</u>"),
        ("<p><i></p>", "<li>x"),
        ("<table><td>", "</tr>x<img>"),
    ],
)
def test_pathological_pages_parse_in_linear_time(opening, closing):
    def measure_parse_time(repeats):
        start_time = time.process_time()
        parse("<b><div>" + opening * repeats + closing * repeats)
        return time.process_time() - start_time

    assert measure_parse_time(32_000) < 1 + 60 * measure_parse_time(2000)
