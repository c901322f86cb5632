"""Column expressions for parsing and resolving page and image URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwork.functions.logic import bind_value
from shelfwork.functions.markup import WHITE_SPACE
from shelfwork.functions.text import blank_to_null

# Image formats to collect, in priority order for URLs that match more than one.
IMAGE_FORMATS = ("png", "jpg", "jpeg", "bmp")

_SCHEME = "[A-Za-z][A-Za-z0-9+.-]*+:"
_ORIGIN = f"{_SCHEME}(?://[^/?#]*+)?+"
_HOST = rf"\A(?:{_SCHEME})?//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)"


def host(url: Column) -> Column:
    """Return the lowercase host without user info or port, or null if there is none.

    Avoids `parse_url`, which rejects a whole URL over a single space or underscore. Both occur in crawled URLs.
    """
    return blank_to_null(F.lower(F.regexp_extract(url, _HOST, 1)))


def resolved(page_url: Column, link: Column) -> Column:
    """Trim a link, drop its fragment and resolve it per RFC 3986 without re-encoding. Return null if unresolvable."""

    def extract_base(pattern: str) -> Column:
        return F.when(
            page_url.rlike(rf"\A{_SCHEME}"),
            F.regexp_extract(page_url, rf"\A{pattern}", 0),
        )

    def to_absolute(href: Column) -> Column:
        base_dir = F.regexp_replace(
            extract_base(f"{_ORIGIN}(?:[^?#]*/)?"), rf"\A{_SCHEME}//[^/]*+\z", "$0/"
        )
        prefix = (
            F.when(href.startswith("//"), extract_base(_SCHEME))
            .when(href.startswith("/"), extract_base(_ORIGIN))
            .when(href.rlike(rf"\A{_SCHEME}"), "")
            .when(href.startswith("?"), extract_base("[^?#]*"))
            .when(href == "", extract_base("[^#]*"))
        )
        return F.concat(prefix.otherwise(base_dir), href)

    def normalize(url: Column) -> Column:
        is_malformed = url.rlike(
            rf"\A{_SCHEME}//(?:(?![^/?]*\])[^/?]*\[|(?![^/?]*\[)[^/?]*\])"
        )
        return F.when(
            ~is_malformed,
            F.when(url.contains("/."), _remove_dot_segments(url)).otherwise(url),
        )

    return bind_value(
        bind_value(
            F.substring_index(F.btrim(link, F.lit(WHITE_SPACE)), "#", 1), to_absolute
        ),
        normalize,
    )


def parent_domains(host_name: Column) -> Column:
    """Return an array of the host and all its parent domains: `a.b.c`, `b.c` and `c`."""
    return F.regexp_extract_all(host_name, F.lit(r"(?s)(?:\A|(?<=\.))(?=(.+))"))


def image_format(url: Column) -> Column:
    """Return the highest-priority image format that follows a dot anywhere in the URL, or null if there is none."""
    return F.coalesce(
        *(
            F.when(url.rlike(rf"(?i)\.{extension}"), extension)
            for extension in IMAGE_FORMATS
        )
    )


def full_size_image(url: Column) -> Column:
    """Strip the resize parameters between `latest/` and `?cb` from a wiki image URL."""
    return F.regexp_replace(url, r"(?s)\A((?>.*?latest/)).*\?cb", "$1?cb")


def _remove_dot_segments(url: Column) -> Column:
    prefix, path, query = (
        F.regexp_extract(url, rf"(?s)\A({_ORIGIN}[^/?]*+)([^?]*+)(.*)", idx)
        for idx in (1, 2, 3)
    )
    segments = F.regexp_extract_all(
        F.regexp_replace(path, r"/\.\.?\z", "$0/"), F.lit("(/[^/]*+)")
    )

    def apply_segment(acc: Column, segment: Column) -> Column:
        dot_result = F.when(
            segment == "/..", F.regexp_replace(acc, r"/[^/]*+\z", "")
        ).when(segment == "/.", acc)
        return dot_result.otherwise(F.concat(acc, segment))

    return F.concat(prefix, F.aggregate(segments, F.lit(""), apply_segment), query)
