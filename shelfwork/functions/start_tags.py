"""Column expressions for detecting start tags, used to prefilter pages before parsing them into an element tree."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwork.functions.markup import TAG_BODY, MARKUP

# Start tags that always create their own element, unlike `body` or `script`.
_CONTAINERS = "article|aside|div|h[1-6]|header|main|p|section|span"


def may_have_tag(html: Column, tags: Sequence[tuple[str, str, str]]) -> Column:
    """Check whether a page may contain any of the (name, attribute, value) start tags, with no false negatives.

    Text, comments and scripts are skipped using the parser's rules. A value containing an entity is a possible match.
    """
    tag_name_re = rf"(?i:{'|'.join(name for name, _, _ in tags)})(?=[\s/>])"
    # The truncated HTML may end at a `>` inside a quoted attribute value of its last tag.
    next_tag_re = rf"(?s)\G(?:[^<]++|<(?!{tag_name_re})(?>{MARKUP})?+)*+<({tag_name_re}{TAG_BODY})>?(?<=>)"
    attribute_re = "|".join(
        _attribute_pattern(attribute, value) for _, attribute, value in tags
    )
    truncated_html = _truncate_after_last_value(html, [value for _, _, value in tags])
    return F.array_join(
        F.regexp_extract_all(truncated_html, F.lit(next_tag_re)), " "
    ).rlike(attribute_re)


def definitely_has_id(html: Column, element_id: str) -> Column:
    """Check whether a page definitely has an element with this id. False is inconclusive and requires a full parse.

    Only well-formed container tags before the first template match, since template content is not part of the DOM.
    """
    id_re = re.escape(element_id)
    other_attrs_re = r"""(?:\s++(?!(?i:id)=)[\w-]++=(?:"[^"]*+"|'[^']*+'))*+"""
    tag_re = rf"""(?i:{_CONTAINERS}){other_attrs_re}\s++(?i:id)=(?:"{id_re}"|'{id_re}'|{id_re}(?=[\s>])){TAG_BODY}>"""
    return html.rlike(
        rf"(?s)\A(?:[^<]++|<(?!(?i:template)[\s/>]|{tag_re})(?>{MARKUP})?+)*+<{tag_re}"
    )


def _truncate_after_last_value(html: Column, values: Sequence[str]) -> Column:
    """Truncate HTML after the `>` following the last possible attribute match for `values`; empty if there is none.

    No later tag can have one of these values, and finding the cutoff is much cheaper than tokenizing the HTML.
    """
    return F.regexp_extract(html, rf"(?s)\A.*{_equals_any_pattern(values)}[^>]*+>?", 0)


def _attribute_pattern(attribute: str, value: str) -> str:
    return rf"(?i:{attribute})\s*+{_equals_any_pattern([value])}"


def _equals_any_pattern(values: Sequence[str]) -> str:
    value_or_entity_re = "|".join(
        f"{value}|[{value}]*+&" for value in map(re.escape, values)
    )
    return rf"""=\s*+["']?+(?:{value_or_entity_re})"""
