"""Per-page helpers that run inside tasks: markup to an element tree, and links to absolute URLs.

The tree follows browsers on comments, scripts, entities, omitted and stray end tags, formatting tags left open,
stray content in tables and cut-off pages, in time linear in the page. It still differs from theirs in that

- a formatting end tag inside a block that opened later (`<b><div></b>`) is ignored instead of moving the block,
- of several open formatting tags of one name, only one is re-opened,
- no `head`, `tbody` or `tr` is implied, and `select`, SVG and MathML have no rules of their own.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import lru_cache, partial
from html import unescape
from html.entities import html5
from xml.etree.ElementTree import Element, SubElement

WHITE_SPACE = " \t\n\f\r"
_PLACEHOLDER_TAG = "!"

# Element groups of the HTML standard's parsing rules.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
) | {_PLACEHOLDER_TAG}
_RAW_TEXT_TAGS = "iframe noembed noframes script style textarea title xmp".split()
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TABLE_TAGS = frozenset("caption table tbody td tfoot th thead tr".split())
_SCOPE_TAGS = frozenset("applet caption marquee object table td template th".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form header hgroup hr li main menu nav ol p pre search section summary table ul".split()
)
_STRUCTURAL_TAGS = _BLOCK_TAGS | _SCOPE_TAGS | _TABLE_TAGS | {"button", "select"}
_LIST_ITEM_SCOPE_TAGS = _STRUCTURAL_TAGS - {"address", "div", "p"}
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
_CELL_SCOPE_TAGS = _SCOPE_TAGS - {"table"}
_ROW_PARENT_TAGS = frozenset("table tbody tfoot thead".split())
_TABLE_CONTAINER_TAGS = _ROW_PARENT_TAGS | {"tr"}
_TABLE_CONTENT_TAGS = _TABLE_TAGS | {"col", "colgroup", "template", _PLACEHOLDER_TAG}
_UNFORMATTED_TAGS = (
    _BLOCK_TAGS
    | _TABLE_CONTENT_TAGS
    | {"base", "link", "meta", "param", "source", "track"}
)

# Tag -> (open elements that it ends, open elements that it cannot see past).
_CLOSED_BY_START_TAG = {
    "a": ({"a"}, _STRUCTURAL_TAGS),
    "li": ({"li"}, _LIST_ITEM_SCOPE_TAGS),
    "table": ({"table"}, _CELL_SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS)),
    **dict.fromkeys(("option", "optgroup"), ({"option"}, _STRUCTURAL_TAGS)),
}
_CLOSED_BY_END_TAG = {
    **{tag: ({tag}, _SCOPE_TAGS) for tag in _STRUCTURAL_TAGS},
    **{tag: ({tag}, {"table"}) for tag in _TABLE_TAGS},
    **dict.fromkeys(_HEADING_TAGS, (_HEADING_TAGS, _SCOPE_TAGS)),
    "li": ({"li"}, _SCOPE_TAGS | {"ol", "ul"}),
}
# Part of a table -> the open elements that can hold it; whatever lies inside those ends where it starts.
_ALLOWED_PARENTS = {
    **dict.fromkeys(("caption", "tbody", "tfoot", "thead"), {"table"}),
    **dict.fromkeys(("td", "th"), _TABLE_CONTAINER_TAGS),
    "tr": _ROW_PARENT_TAGS,
}

TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
# Within a script's `<!--`, a `<script>` hides the next `</script>`.
_SCRIPT_COMMENT = r"<!(?=--)(?:<script[\s/>]{0}*+(?:</script)?|{0})*+|".format(
    r"(?:(?!-->|</script[\s/>]).)"
)
_RAW_TEXT_CONTENT = "|".join(
    rf"{tag}(?=[\s/>]){TAG_BODY}>(?:[^<]++|{_SCRIPT_COMMENT if tag == 'script' else ''}<(?!/{tag}[\s/>]))*+"
    for tag in _RAW_TEXT_TAGS
)
# What can follow a `<`.
MARKUP = "|".join(
    [
        rf"(?=[iInNsStTxX])(?!title/>)(?i:{_RAW_TEXT_CONTENT}){TAG_BODY}>?",  # a script or the like, whole
        rf"/?[A-Za-z](?:{TAG_BODY}>|.*)",  # a tag, or the rest of a cut-off one
        r"!--(?:-?>|.*?--!?>|.*)",  # a comment
        r"[!?/][^>]*+>?",  # a doctype or other declaration
    ]
)
_MARKUP = re.compile(f"<({MARKUP})", re.ASCII | re.DOTALL)
_TAG = re.compile(rf"(/?)([A-Za-z][^\s/>]*+)({TAG_BODY})>", re.ASCII)
_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_NUMERIC_ENTITY = "#(?:0*([0-9]{1,8})[0-9]*|[xX]0*([0-9a-fA-F]{1,7})[0-9a-fA-F]*);?"
_TEXT_ENTITY = re.compile(f"&(?:{_NUMERIC_ENTITY}|()[A-Za-z0-9]+;?)")
_ATTRIBUTE_ENTITY = re.compile(f"&(?:{_NUMERIC_ENTITY}|([A-Za-z0-9]++(?:;|(?!=))))")
_URL_PARTS = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?")


def create_parser() -> Callable[[str], Element]:
    """Return a function from markup to a root element. Comments, scripts and the like become empty nodes.

    Pages made from one template repeat most of their tags, so a parser remembers the tags it has read.
    """
    return partial(_parse, read_tag=lru_cache(maxsize=4096)(_parse_tag))


def get_direct_text_nodes(element: Element | None) -> list[str]:
    """Return the direct text nodes of an element; child elements and comments separate them."""
    if element is None:
        return []
    return [text for text in (element.text, *(child.tail for child in element)) if text]


def resolve_url(page_url: str, link: str) -> str | None:
    """Resolve a link by RFC 3986, without its fragment and without re-encoding; None if impossible.

    `urllib.parse.urljoin` would drop empty queries and empty path segments, which name other pages.
    """
    scheme, authority, path, query = _URL_PARTS.match(link.strip(WHITE_SPACE)).groups(
        ""
    )
    if not scheme:
        scheme, page_authority, page_path, page_query = _URL_PARTS.match(
            page_url
        ).groups("")
        if not authority:
            authority = page_authority
            if not path:
                path, query = page_path, query or page_query
            elif not path.startswith("/"):
                path = (
                    page_path[: page_path.rfind("/") + 1] or ("/" if authority else "")
                ) + path
    if not scheme or ("[" in authority) != ("]" in authority):
        return None
    return (
        scheme
        + authority
        + (_remove_dot_segments(path) if "/." in path else path)
        + query
    )


def _parse(
    html: str, read_tag: Callable[[str], tuple[str, dict[str, str] | None]]
) -> Element:
    pieces = _MARKUP.split(html.replace("\r\n", "\n").replace("\r", "\n"))
    tree = _TreeBuilder()
    tree.add_text(pieces[0].lstrip(WHITE_SPACE))
    for (tag, attributes), text in zip(map(read_tag, pieces[1::2]), pieces[2::2]):
        if attributes is None:
            tree.end(tag)
        else:
            tree.start(tag, attributes)
        if text:
            tree.add_text(text)
    return tree.finish()


class _TreeBuilder:
    """A page being built. Every step takes constant time, because the depths of open elements are kept by tag."""

    def __init__(self) -> None:
        self.root = Element("document")
        self.frame = {"html": SubElement(self.root, "html"), "head": Element("head")}
        self.frame["body"] = SubElement(self.frame["html"], "body")
        self.open = [self.frame["body"]]
        self.depths: dict[str, list[int]] = defaultdict(list)
        # For the page and each open cell, the formatting tags that something else ended, innermost first.
        self.interrupted: list[dict[str, dict[str, str]]] = [{}]
        # Text that continues a node, as after a stray end tag, is joined to it only at the end.
        self.continued: dict[tuple[Element, str], list[str]] = defaultdict(list)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in self.frame:
            for name, value in attributes.items():
                self.frame[tag].attrib.setdefault(name, value)
            return
        if tag in _CLOSED_BY_START_TAG:
            self._close(*_CLOSED_BY_START_TAG[tag])
            self.interrupted[-1].pop(tag, None)
        elif tag in _ALLOWED_PARENTS and self._innermost({"table"}) > self._innermost(
            {"template"}
        ):
            self._close_inside(self._innermost(_ALLOWED_PARENTS[tag]))
        if tag in _BLOCK_TAGS and self.depths["p"]:
            self._close({"p"}, _SCOPE_TAGS)
        if self.interrupted[-1] and tag not in _UNFORMATTED_TAGS:
            self._resume_formatting()
        self._insert(tag, attributes)

    def end(self, tag: str) -> None:
        if tag in self.frame or self.interrupted[-1].pop(tag, None) is not None:
            return
        if self.open[-1].tag == tag:
            self._pop()
        elif not self._close(
            *_CLOSED_BY_END_TAG.get(tag, ({tag}, _STRUCTURAL_TAGS))
        ) and tag in ("br", "p"):
            self.start(tag, {})
            self._close({tag}, ())

    def add_text(self, text: str) -> None:
        parent = self.open[-1]
        place = len(parent)
        if (
            text.strip(WHITE_SPACE)
            if parent.tag in _TABLE_CONTAINER_TAGS
            else self.interrupted[-1]
        ):
            self._resume_formatting()
            parent, place = self._insertion_point()
        holder, side = (parent[place - 1], "tail") if place else (parent, "text")
        text = _TEXT_ENTITY.sub(_decode_entity, text) if "&" in text else text
        if getattr(holder, side):
            self.continued[holder, side].append(text)
        else:
            setattr(holder, side, text)

    def finish(self) -> Element:
        for (holder, side), pieces in self.continued.items():
            setattr(holder, side, getattr(holder, side) + "".join(pieces))
        return self.root

    def _insertion_point(self) -> tuple[Element, int]:
        """Content that stands in a table but in none of its cells goes before the table."""
        if self.open[-1].tag in _TABLE_CONTAINER_TAGS and self.depths["table"]:
            parent = self.open[self.depths["table"][-1] - 1]
            return parent, len(parent) - 1
        return self.open[-1], len(self.open[-1])

    def _insert(self, tag: str, attributes: dict[str, str]) -> None:
        if self.depths["table"] and tag not in _TABLE_CONTENT_TAGS:
            parent, place = self._insertion_point()
            parent.insert(place, element := Element(tag, attributes))
        else:
            element = SubElement(self.open[-1], tag, attributes)
        if tag not in _VOID_TAGS:
            self.depths[tag].append(len(self.open))
            self.open.append(Element(tag) if tag == "template" else element)
            if tag in _CELL_SCOPE_TAGS:
                self.interrupted.append({})

    def _resume_formatting(self) -> None:
        while self.interrupted[-1]:
            self._insert(*self.interrupted[-1].popitem())

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            [depths[-1] for depths in map(self.depths.get, tags) if depths], default=0
        )

    def _close(self, tags: Iterable[str], barriers: Iterable[str]) -> bool:
        depth = self._innermost(tags)
        if not depth or (
            depth < len(self.open) - 1 and self._innermost(barriers) > depth
        ):
            return False
        self._close_inside(depth)
        self._pop()
        return True

    def _close_inside(self, depth: int) -> None:
        while len(self.open) > depth + 1:
            if (element := self._pop()).tag in _FORMATTING_TAGS:
                self.interrupted[-1].setdefault(element.tag, element.attrib)

    def _pop(self) -> Element:
        element = self.open.pop()
        self.depths[element.tag].pop()
        if element.tag in _CELL_SCOPE_TAGS:
            self.interrupted.pop()
        return element


def _remove_dot_segments(path: str) -> str:
    first, *segments = path.split("/")
    kept: list[str] = []
    for segment in segments:
        if segment == "..":
            del kept[-1:]
        elif segment != ".":
            kept.append(segment)
    if segments[-1] in (".", ".."):
        kept.append("")
    return "/".join([first, *kept])


def _parse_tag(source: str) -> tuple[str, dict[str, str] | None]:
    """Return a start tag's name and attributes, or an end tag's name and None."""
    match = _TAG.match(source)
    if match and match[1]:
        return match[2].lower(), None
    if not match or match[2].lower() in _RAW_TEXT_TAGS:
        return _PLACEHOLDER_TAG, {}
    attributes: dict[str, str] = {}
    for name, double_quoted, single_quoted, bare in _ATTRIBUTE.findall(match[3]):
        value = double_quoted or single_quoted or bare
        attributes.setdefault(
            name.lower(), _ATTRIBUTE_ENTITY.sub(_decode_entity, value)
        )
    return match[2].lower(), attributes


def _decode_entity(match: re.Match[str]) -> str:
    """In attributes only whole names are decoded, so that `?a=1&copy=2&region=3` stays intact.

    A number too long for its group is beyond Unicode with or without its further digits.
    """
    decimal, hexadecimal, whole_name = match.groups()
    if whole_name:
        return html5.get(whole_name, match[0])
    return unescape(
        f"&#{decimal};"
        if decimal
        else f"&#x{hexadecimal};" if hexadecimal else match[0]
    )
