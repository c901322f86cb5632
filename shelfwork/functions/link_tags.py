"""Column expressions for extracting links, image sources and option values from HTML.

On a *simple* page, browser error recovery does not affect these tags, so the DOM matches the source and no element
tree is needed. A page is simple unless it has an unclosed link, a link containing block elements, table content
outside a cell, or a template element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwork.functions.logic import bind_value
from shelfwork.functions.markup import TAG_BODY, MARKUP
from shelfwork.functions.page_parts import LINK_ATTRIBUTES
from shelfwork.functions.urls import resolved


def _tag_name_pattern(*names: str) -> str:
    return rf"(?i:{'|'.join(names)})(?=[\s/>])"


_LINK_TAG = _tag_name_pattern(*LINK_ATTRIBUTES)
_NEXT_LINK_TAG = (
    rf"(?s)\G(?:[^<]++|<(?!{_LINK_TAG})(?>{MARKUP})?+)*+<({_LINK_TAG}{TAG_BODY})>"
)

_PLAIN_CONTENT = rf"[^<]++|<{_tag_name_pattern('img', 'br')}{TAG_BODY}>"
_STYLED_CONTENT = "|".join(
    rf"<{_tag_name_pattern(tag)}{TAG_BODY}>(?:{_PLAIN_CONTENT})*+</(?i:{tag})>"
    for tag in "b em i span strong".split()
)
_CLOSED_LINK = rf"<{_tag_name_pattern('a')}{TAG_BODY}>(?:{_PLAIN_CONTENT}|{_STYLED_CONTENT})*+(?:</[aA]>|\z)"
_ROW_TAGS = "/?tbody", "/?tfoot", "/?thead", "/?tr"
_BETWEEN_CELLS = _tag_name_pattern("table", "/caption", "/td", "/th", *_ROW_TAGS)
_TABLE_TRANSITION = rf"<{_BETWEEN_CELLS}{TAG_BODY}>\s*+(?=<{_tag_name_pattern('/table', 'caption', 'td', 'th', *_ROW_TAGS)})"
_SAFE_MARKUP = (
    rf"<(?!{_tag_name_pattern('a', 'template')}|{_BETWEEN_CELLS})(?>{MARKUP})?+"
)
_SIMPLE_PAGE = (
    rf"(?s)\A(?:[^<]++|{_SAFE_MARKUP}|{_CLOSED_LINK}|{_TABLE_TRANSITION})*+\z"
)

_ATTRIBUTE_VALUE = r"""\s*+=\s*+(?>"[^"]*+"|'[^']*+'|\S*+)"""
# Matches anything a browser would decode in an attribute value, except `&amp;`.
_NEEDS_DECODING = r"\r|&(?!amp;)(?:#|[A-Za-z0-9]++(?!=))"


def orderly_links(page_url: Column, html: Column) -> Column:
    """Extract (tag, raw_value, target) in order; null if the page is not simple or needs decoding beyond `&amp;`."""

    def extract_links(tags: Column) -> Column:
        raw_links = F.filter(
            F.transform(tags, _extract_tag_and_value),
            lambda link: link["raw_value"].isNotNull(),
        )
        return bind_value(
            raw_links,
            lambda links: F.when(
                _need_no_decoding(links), F.transform(links, resolve_link)
            ),
        )

    def resolve_link(link: Column) -> Column:
        value = F.replace(link["raw_value"], F.lit("&amp;"), F.lit("&"))
        return F.struct(
            link["tag"].alias("tag"),
            value.alias("raw_value"),
            resolved(page_url, value).alias("target"),
        )

    return F.when(
        html.rlike(_SIMPLE_PAGE),
        extract_links(F.regexp_extract_all(html, F.lit(_NEXT_LINK_TAG))),
    )


def _need_no_decoding(links: Column) -> Column:
    return ~F.exists(links, lambda link: link["raw_value"].rlike(_NEEDS_DECODING))


def _extract_tag_and_value(tag: Column) -> Column:
    cases = (
        F.when(
            tag.rlike(rf"\A(?i:{name[0]})"),
            F.struct(F.lit(name).alias("tag"), _extract_attribute(tag, attribute)),
        )
        for name, attribute in LINK_ATTRIBUTES.items()
    )
    return F.coalesce(*cases)


def _extract_attribute(tag: Column, name: str) -> Column:
    """Return the value of the first attribute matching `name`: empty if it has no value, null if it is missing."""
    name_re = rf"(?i:{name})(?![^\s/=])"
    other_attrs_re = (
        rf"(?:[\s/]++|(?!{name_re})[^\s/][^\s/=]*+(?:{_ATTRIBUTE_VALUE})?+)*+"
    )
    attr = F.regexp_extract(
        tag, rf"\A[^\s/]++{other_attrs_re}({name_re}(?:{_ATTRIBUTE_VALUE})?+)", 1
    )
    value_re = r"""(?s)\A[^=]*+=?+\s*+(?:"(.*)"|'(.*)'|(.*))\z"""
    return bind_value(
        attr,
        lambda text: F.when(text != "", F.regexp_replace(text, value_re, "$1$2$3")),
    ).alias("raw_value")
