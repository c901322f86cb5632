"""Selectors and extractors for each page type.

Each extractor takes a parsed page and its URL and returns raw text or links in document order.
The operators interpret these values downstream using column expressions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from xml.etree.ElementTree import Element

from shelfwork.functions.markup import WHITE_SPACE, get_direct_text_nodes, resolve_url

# CSS classes and element ids used by the crawled sites.
SEARCH_RESULT = "result-link"
CATEGORY_MEMBERS = "category-page__members"
CATEGORY_MEMBER = "category-page__member-"
ARTICLE_TITLE = "page-header__title"
ARTICLE_BLOCK = "WikiaArticle"
VEHICLE_LIST = "inventoryList data full list-unstyled"
VEHICLE_TITLE = "vehicle-title1-app-root"
VEHICLE_SPECS = "quick-specs1-app-root"
VEHICLE_NOTES = "dealernotes1-app-root"
PROPERTY_MENU = "menu2"
PROPERTY_LIST = "ia_contents"
PROPERTY_BOX = "viewgrid"
PROPERTY_NEXT = "ia_btn_next"
PROPERTY_ADDRESS = "ia_address"
PROPERTY_DETAIL = "PropDetailItem"

LINK_ATTRIBUTES = {"a": "href", "img": "src", "option": "value"}

_CLASS_NAME = re.compile(f"[^{WHITE_SPACE}]+")


def links(page: Element, url: str) -> list[tuple[str, str, str | None]]:
    """Return (tag, raw value, target URL) for every link, image and menu option."""
    values = (
        (node.tag, node.get(LINK_ATTRIBUTES[node.tag]))
        for node in page.iter()
        if node.tag in LINK_ATTRIBUTES
    )
    return [
        (tag, value, resolve_url(url, value))
        for tag, value in values
        if value is not None
    ]


def search_results(page: Element, url: str) -> list[str]:
    """Return the trimmed hrefs of a search page's results."""
    return [
        link.get("href", "").strip(WHITE_SPACE)
        for link in _find_by_class(page, "a", SEARCH_RESULT)
    ]


def index_entries(page: Element, url: str) -> list[tuple[str, str, str | None]]:
    """Return (href, class, target URL) for the links in the first `ul` without a class."""
    return _extract_first_container_links(
        (node for node in page.iter("ul") if not node.get("class")), url
    )


def category_entries(page: Element, url: str) -> list[tuple[str, str, str | None]]:
    """Return (href, class, target URL) for the links in a category page's first members container."""
    return _extract_first_container_links(
        _find_by_class(page, "div", CATEGORY_MEMBERS), url
    )


def article(page: Element, url: str) -> dict[str, list[str] | None] | None:
    """Return an article's image sources, or None if it has no title. `sources` is None without an article block."""
    if next(_find_by_class(page, "h1", ARTICLE_TITLE), None) is None:
        return None
    blocks = page.findall(f".//div[@id='{ARTICLE_BLOCK}']") or list(
        _find_by_class(page, "div", ARTICLE_BLOCK)
    )
    return {
        "sources": (
            [image.get("src", "") for image in blocks[0].iter("img")]
            if blocks
            else None
        )
    }


def vehicle_listing(page: Element, url: str) -> dict[str, list]:
    """Return the target URLs from each vehicle list and from the next-page links."""
    vehicle_lists = page.iterfind(f".//ul[@class='{VEHICLE_LIST}']")
    return {
        "containers": [
            _resolve_hrefs(node, ".//a[@class='url']", url) for node in vehicle_lists
        ],
        "next": _resolve_hrefs(page, ".//a[@rel='next']", url),
    }


def property_listing(page: Element, url: str) -> dict[str, list]:
    """Return the target URLs from each property card, the next-page links and the listings menu item."""
    cards = page.iterfind(f".//div[@id='{PROPERTY_LIST}']/div[@class='{PROPERTY_BOX}']")
    return {
        "containers": [_resolve_hrefs(card, ".//a", url) for card in cards],
        "next": _resolve_hrefs(page, f".//*[@id='{PROPERTY_NEXT}']", url),
        "menu": _resolve_hrefs(page, f".//*[@id='{PROPERTY_MENU}']/ul/li[4]/a", url),
    }


def vehicle_texts(page: Element, url: str) -> dict[str, object]:
    """Return the text nodes of a vehicle page's title, specification fields and notes."""
    title = _find_first_or_empty(page, f".//*[@id='{VEHICLE_TITLE}']/div")
    heading_spans = _find_first_or_empty(title, ".//h1").findall("span")
    specs = _find_first_or_empty(page, f".//*[@id='{VEHICLE_SPECS}']/dl")
    return {
        "has_title": page.find(f".//*[@id='{VEHICLE_TITLE}']") is not None,
        "badges": [
            get_direct_text_nodes(badge)
            for span in heading_spans[:1]
            for badge in span.findall("span")
        ],
        "model": [
            text for span in heading_spans[1:2] for text in get_direct_text_nodes(span)
        ],
        "numbers": [
            get_direct_text_nodes(item)
            for item in _find_first_or_empty(title, ".//ul").findall("li")
        ],
        "slots": [
            [
                text
                for span in spec.findall("span")
                for text in get_direct_text_nodes(span)
            ]
            for spec in specs.iter("dd")
        ],
        "notes": get_direct_text_nodes(page.find(f".//*[@id='{VEHICLE_NOTES}']/div")),
    }


def property_texts(page: Element, url: str) -> dict[str, object]:
    """Return the text nodes of a property page's address, label cells and value cells."""
    rows = [
        item.findall("div") for item in page.iterfind(f".//*[@id='{PROPERTY_DETAIL}']")
    ]
    return {
        "has_address": page.find(f".//*[@id='{PROPERTY_ADDRESS}']") is not None,
        "address": get_direct_text_nodes(
            page.find(f".//*[@id='{PROPERTY_ADDRESS}']/h1")
        ),
        "labels": [
            text
            for cells in rows
            for cell in cells[:1]
            for text in get_direct_text_nodes(cell)
        ],
        "values": [
            text
            for cells in rows
            for cell in cells[1:2]
            for text in get_direct_text_nodes(cell)
        ],
    }


def _find_by_class(page: Element, tag: str, name: str) -> Iterator[Element]:
    return (
        node
        for node in page.iter(tag)
        if name in _CLASS_NAME.findall(node.get("class", ""))
    )


def _find_first_or_empty(parent: Element, xpath: str) -> Element:
    return next(parent.iterfind(xpath), Element("empty"))


def _resolve_hrefs(parent: Element, xpath: str, url: str) -> list[str | None]:
    return [
        resolve_url(url, link.get("href"))
        for link in parent.iterfind(f"{xpath}[@href]")
    ]


def _extract_first_container_links(
    containers: Iterable[Element], url: str
) -> list[tuple[str, str, str | None]]:
    anchors = next(iter(containers), Element("empty")).iterfind(".//a[@href]")
    return [
        (link.get("href"), link.get("class", ""), resolve_url(url, link.get("href")))
        for link in anchors
    ]
