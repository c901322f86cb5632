"""Read the fetch log. A URL's *current copy* is its latest successful fetch; a URL without one is *missing*.

HTML makes up most of the log, so current copies are selected using only narrow columns, and pages are parsed in the
tasks that scan them. Outdated copies and pages that cannot contain a requested part are dropped before the Python UDF.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from html.entities import html5
from itertools import pairwise
from xml.etree.ElementTree import Element

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from shelfwork.functions import markup, page_parts
from shelfwork.functions.link_tags import orderly_links
from shelfwork.functions.logic import any_of, compute_once
from shelfwork.functions.urls import host, parent_domains
from shelfwork.operators.bloom import drop_keys, keep_keys
from shelfwork.operators.dedupe import last_per_key
from shelfwork.operators.joins import (
    flag_matches,
    is_broadcastable,
    semi_join,
    estimate_size_bytes,
)
from shelfwork.sources.workspace import materialize

SUCCESS, GATEWAY_TIMEOUT = 200, 504
COPY_ORDER = ("fetched_at", "fetch_id")

_ID_BYTES = 16
_ID_RANGES = 32
_ID_STRETCHES = 4096
_IDS_PER_ROW_GROUP = 100_000

# Pickle the helper modules by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(page_parts)


@dataclass(frozen=True)
class PagePart:
    """A value to extract from each page into the column `name`.

    Extraction is skipped and the value is null if the URL lacks `url_marker` or the HTML contains none of the
    `markers`. An optional `expression` over the URL and HTML is tried first; only pages for which it returns null
    are parsed and passed to `extract`.
    """

    name: str
    extract: Callable[[Element, str], object]
    data_type: str
    markers: tuple[str, ...] = ()
    url_marker: str = ""
    expression: Callable[[Column, Column], Column] | None = None

    def may_occur(self) -> Column:
        """Return a predicate matching fetches that may contain this part."""
        html_matches = (
            _mentions_any(self.markers) if self.markers else F.col("html").isNotNull()
        )
        return F.col("url").contains(self.url_marker) & html_matches


_LINK_SCHEMA = "struct<tag string, raw_value string, target string>"
LINKS = PagePart(
    "links", page_parts.links, f"array<{_LINK_SCHEMA}>", expression=orderly_links
)


def successful_fetches(fetches: DataFrame) -> DataFrame:
    """Filter to fetches that returned HTTP 200."""
    return fetches.where(F.col("http_status") == SUCCESS)


def failed_fetches(fetches: DataFrame) -> DataFrame:
    """Filter to fetches with a non-200 status or no response."""
    return fetches.where(~F.col("http_status").eqNullSafe(SUCCESS))


def fetch_history(fetches: DataFrame) -> DataFrame:
    """Return (url, attempts, last_status, found) per URL. Rows with a null fetch_id do not count as attempts."""
    return fetches.groupBy("url").agg(
        F.count("fetch_id").alias("attempts"),
        F.max_by("http_status", F.struct(*COPY_ORDER)).alias("last_status"),
        F.bool_or(F.col("http_status").eqNullSafe(SUCCESS)).alias("found"),
    )


def current_copies(fetches: DataFrame) -> DataFrame:
    """Return (url, fetched_at, fetch_id) of every URL's current copy, without reading any body."""
    return last_per_key(
        successful_fetches(fetches).select("url", *COPY_ORDER), ["url"], COPY_ORDER
    )


def current_bodies(fetches: DataFrame) -> DataFrame:
    """Return the full rows of the current copies without shuffling them, no matter how many copies are outdated."""
    return _drop_outdated_copies(successful_fetches(fetches), fetches)


def listed_fetches(fetches: DataFrame, fetch_ids: DataFrame) -> DataFrame:
    """Filter to fetches whose ID is in the materialized DataFrame `fetch_ids`, without shuffling response bodies.

    IDs increase in arrival order and a crawl visits only a few sites at a time, so a few ranges cover the IDs.
    These ranges are pushed down to the scan, which skips the row groups between them.
    """
    ids = fetch_ids.select("fetch_id").dropna()
    fetch_id = F.col("fetch_id")
    min_id, max_id, count = ids.agg(
        F.min(fetch_id), F.max(fetch_id), F.count("*")
    ).first()
    ranges = [(min_id, max_id)] if count else []
    if count and max_id - min_id > _IDS_PER_ROW_GROUP:
        buckets = ids.groupBy(
            F.expr(f"fetch_id div {(max_id - min_id) // _ID_STRETCHES}")
        )
        ranges = _coalesce_ranges(
            sorted(
                row[1:]
                for row in buckets.agg(F.min(fetch_id), F.max(fetch_id)).collect()
            )
        )
    return keep_keys(
        fetches.where(any_of(fetch_id.between(*bounds) for bounds in ranges)),
        ids,
        count * _ID_BYTES,
    )


def extract_parts(
    fetches: DataFrame, parts: Sequence[PagePart], num_partitions: int | None = None
) -> DataFrame:
    """Return url, fetched_at, fetch_id and the parts for every successful fetch that may hold one of them.

    With `tasks`, the pages are dealt evenly to so many, for a choice of pages that lies in few of the log's splits.
    """
    return _parse_pages(_select_pages_to_parse(fetches, parts, num_partitions), parts)


def current_parts(
    fetches: DataFrame, parts: Sequence[PagePart], copies: DataFrame | None = None
) -> DataFrame:
    """Like `extract_parts`, but for current copies only. Pass the log's `current_copies` if already computed."""
    return _parse_pages(
        _drop_outdated_copies(_select_pages_to_parse(fetches, parts), fetches, copies),
        parts,
    )


def current_pages(
    fetches: DataFrame, parts: Sequence[PagePart], copies: DataFrame | None = None
) -> DataFrame:
    """Return url, fetched_at, fetch_id and the parts, null or not, for every URL that is not missing.

    The log's `current_copies` are needed twice; pass them materialized to have them chosen only once.
    """
    copies = current_copies(fetches) if copies is None else copies
    return copies.join(
        current_parts(fetches, parts, copies).drop(*COPY_ORDER), "url", "left"
    )


def allowed_pages(
    fetches: DataFrame, domains: DataFrame, parts: Sequence[PagePart]
) -> DataFrame:
    """Like `current_pages`, but for allowed hosts only.

    The filter is applied before parsing if the host list is small enough to broadcast, and after parsing otherwise.
    """
    hosts = materialize(
        _allowed_hosts(fetches.select(host(F.col("url")).alias("host")), domains)
    )
    join_condition = host(F.col("url")) == F.col("host")
    if is_broadcastable(estimate_size_bytes(hosts)):
        allowed_fetches = fetches.join(F.broadcast(hosts), join_condition, "left_semi")
        return current_pages(
            allowed_fetches, parts, materialize(current_copies(allowed_fetches))
        )
    return current_pages(fetches, parts, materialize(current_copies(fetches))).join(
        hosts, join_condition, "left_semi"
    )


def filter_allowed_domains(df: DataFrame, domains: DataFrame) -> DataFrame:
    """Filter to rows whose `url` is on an allowed `domain` or one of its subdomains, and add a `host` column."""
    df = df.withColumn("host", host(F.col("url")))
    return semi_join(df, _allowed_hosts(df, domains), ["host"])


def flag_allowed_domains(
    pages: DataFrame, fetches: DataFrame, domains: DataFrame
) -> DataFrame:
    """Add an `is_allowed` column. Hosts are read from the fetch log to avoid computing `pages` twice."""
    hosts = _allowed_hosts(fetches.select(host(F.col("url")).alias("host")), domains)
    return flag_matches(
        pages.withColumn("host", host(F.col("url"))), hosts, ["host"], "is_allowed"
    ).drop("host")


def explode_with_position(
    df: DataFrame, array_col: Column | str, output_col: str
) -> DataFrame:
    """Explode an array into `output_col`, with each element's 1-based position in `pos`."""
    return df.select("*", F.posexplode(array_col).alias("pos", output_col)).withColumn(
        "pos", F.col("pos") + 1
    )


def extract_links(fetches: DataFrame) -> DataFrame:
    """Extract every link, image source and menu value from the current pages, numbered in document order."""
    links = explode_with_position(current_parts(fetches, [LINKS]), LINKS.name, "link")
    return links.select(F.col("url").alias("page_url"), "pos", "link.*")


def repartition_if_small(fetches: DataFrame) -> DataFrame:
    """Repartition a log that has too few partitions to use most cores. Large or streaming logs are unchanged."""
    parallelism = fetches.sparkSession.sparkContext.defaultParallelism
    if fetches.isStreaming or fetches.rdd.getNumPartitions() > parallelism / 2:
        return fetches
    return fetches.repartition(parallelism, "fetch_id")


def _allowed_hosts(df: DataFrame, domains: DataFrame) -> DataFrame:
    """Find allowed hosts with an equi-join on their parent domains, avoiding a cross join of hosts and domains."""
    host_domains = (
        df.select("host")
        .distinct()
        .withColumn("domain", F.explode(parent_domains(F.col("host"))))
    )
    return host_domains.join(
        domains.select(F.lower("domain").alias("domain")), "domain", "left_semi"
    ).select("host")


def _mentions_any(markers: Sequence[str]) -> Column:
    """Return a predicate matching HTML that contains a marker, or an entity that could encode part of one."""
    characters = set("".join(markers))
    code_points = sorted(map(ord, characters))
    decimal = "|".join(map(str, code_points))
    hexadecimal = "|".join(f"{code:x}" for code in code_points)
    entity_patterns = [
        f"#0*(?:{decimal})(?![0-9])",
        f"(?i:#x0*(?:{hexadecimal})(?![0-9a-f]))",
    ]
    entity_patterns += [
        name for name, text in html5.items() if characters.issuperset(text)
    ]
    html = F.col("html")
    return any_of(map(html.contains, markers)) | html.rlike(
        f"&(?:{'|'.join(entity_patterns)})"
    )


def _drop_outdated_copies(
    df: DataFrame, fetches: DataFrame, copies: DataFrame | None = None
) -> DataFrame:
    current = (current_copies(fetches) if copies is None else copies).select("fetch_id")
    return drop_keys(
        df,
        successful_fetches(fetches)
        .select("fetch_id")
        .join(current, "fetch_id", "left_anti"),
        current,
    )


def _coalesce_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted ranges into at most `_ID_RANGES` ranges, splitting at the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda index: ranges[index - 1][1] - ranges[index][0]
    )
    split_points = [0, *sorted(indices_by_gap[: _ID_RANGES - 1]), len(ranges)]
    return [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in pairwise(split_points)
    ]


def _select_pages_to_parse(
    fetches: DataFrame, parts: Sequence[PagePart], num_partitions: int | None = None
) -> DataFrame:
    part_flags = compute_once(F.array(*(part.may_occur() for part in parts))).alias(
        "wanted"
    )
    pages = (
        successful_fetches(fetches)
        .where(F.col("html").isNotNull())
        .select("url", *COPY_ORDER, "html", part_flags)
    )
    pages = pages.where(F.array_contains("wanted", True))
    return (
        pages.repartition(num_partitions, "fetch_id")
        if num_partitions
        else repartition_if_small(pages)
    )


def _parse_pages(pages: DataFrame, parts: Sequence[PagePart]) -> DataFrame:
    url = F.col("url")
    html = F.col("html")
    values = [F.col("parts")[part.name] for part in parts]
    part_flags = [F.col("wanted")[index] for index in range(len(parts))]
    for index, part in enumerate(parts):
        if part.expression:
            pages = pages.withColumn(
                part.name,
                compute_once(F.when(part_flags[index], part.expression(url, html))),
            )
            part_flags[index] &= F.col(part.name).isNull()
            values[index] = F.coalesce(part.name, values[index])
    pages = pages.withColumns(
        {"html": F.when(any_of(part_flags), html), "wanted": F.array(*part_flags)}
    )
    parsed = pages.withColumn("parts", _build_extractor_udf(parts)(url, html, "wanted"))
    return parsed.select(
        url,
        *COPY_ORDER,
        *(value.alias(part.name) for value, part in zip(values, parts)),
    )


def _build_extractor_udf(parts: Sequence[PagePart]) -> Callable[..., Column]:
    schema = StructType.fromDDL(
        ", ".join(f"{part.name} {part.data_type}" for part in parts)
    )
    arrow_type = to_arrow_type(schema)
    extractors = [part.extract for part in parts]

    def extract_batch(urls: pa.Array, bodies: pa.Array, flags: pa.Array) -> pa.Array:
        parse, results = markup.create_parser(), []
        for url, html, part_flags in zip(urls.to_pylist(), bodies, flags.to_pylist()):
            page = parse(html.as_py()) if any(part_flags) else None
            results.append(
                tuple(
                    extract(page, url) if flag else None
                    for extract, flag in zip(extractors, part_flags)
                )
            )
        return pa.array(results, arrow_type)

    # Mark the UDF non-deterministic so that the optimizer neither duplicates the call nor pushes filters past it.
    return F.arrow_udf(extract_batch, schema).asNondeterministic()
