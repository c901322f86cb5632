"""Select, name and measure image assets. Stored file listings have a single `path` column in `site/name` format."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.functions.urls import host
from shelfwork.operators.dedupe import last_per_key
from shelfwork.operators.joins import anti_join, lookup_join
from shelfwork.operators.pages import (
    COPY_ORDER,
    LINKS,
    current_parts,
    successful_fetches,
)
from shelfwork.operators.running import number_rows, running_totals
from shelfwork.sources.workspace import materialize

NUMBER_PLACEHOLDER = "{number}"

_DIGEST_PATH_PATTERN = r"/[0-9a-f]{32}-([0-9]+)\.[a-z]+\z"
_STEM_FORMAT = "yyyyMMdd-HHmmss"
_TIMESTAMP_PATH_PATTERN = (
    r"(?s)\A(.*/[0-9]{8}-[0-9]{6})(?:_\(([1-9][0-9]{0,17})\))?(\.[a-z]+)\z"
)


def file_path() -> Column:
    """Return a `path` column in `site/name` format."""
    return F.concat("site", F.lit("/"), "name").alias("path")


def current_downloads(fetches: DataFrame) -> DataFrame:
    """Return (image_url, fetched_at, fetch_id) for the URLs whose current copy has content."""
    successful = successful_fetches(fetches).select(
        "url", *COPY_ORDER, F.col("content").isNotNull().alias("has_content")
    )
    latest = last_per_key(successful, ["url"], COPY_ORDER).where("has_content")
    return latest.select(F.col("url").alias("image_url"), *COPY_ORDER)


def assign_unique_names(
    images: DataFrame, stored_files: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add a unique `name` based on each image's site, fetched_at and format: STEM.png, STEM_(1).png and so on.

    Images with the same base name are sorted by `order_by`, and the nth gets the nth unused suffix. A stored
    suffix with f unused suffixes below it shifts every image after the fth up by one. Each suffix is therefore the
    image's zero-based rank plus a running count of stored names, which avoids collecting a site's names in a list.
    """
    stem = F.date_format("fetched_at", _STEM_FORMAT)
    requested = images.withColumn(
        "family", F.concat_ws("", "site", F.lit("/"), stem, F.lit("."), "format")
    )
    existing = stored_files.where(F.col("path").rlike(_TIMESTAMP_PATH_PATTERN)).select(
        F.regexp_replace("path", _TIMESTAMP_PATH_PATTERN, "$1$3").alias("family"),
        F.regexp_replace("path", _TIMESTAMP_PATH_PATTERN, "0$2")
        .try_cast("long")
        .alias("suffix"),
    )
    combined = requested.unionByName(existing.distinct(), allowMissingColumns=True)
    combined = combined.withColumn("is_stored", F.col("suffix").isNotNull())
    ranked = number_rows(
        combined, ["family", "is_stored"], ["suffix", *order_by], "rank"
    )

    num_unused_below = F.when(
        F.col("is_stored"), F.col("suffix") - F.col("rank") + 1
    ).otherwise(F.col("rank") - 1)
    merged_order = [num_unused_below, ~F.col("is_stored"), "rank"]
    with_totals = running_totals(
        ranked, ["family"], merged_order, F.col("is_stored").cast("long")
    )
    suffix = F.col("rank") - 1 + F.col("running_total")
    name = F.concat(
        stem,
        F.when(suffix > 0, F.format_string("_(%d).", suffix)).otherwise("."),
        "format",
    )
    return with_totals.where(~F.col("is_stored")).select(
        *images.columns, name.alias("name")
    )


def assign_digest_names(
    images: DataFrame, stored_files: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add a `name` such as DIGEST-1.png by hashing each image's `key_columns`, without shuffling the images.

    The numeric suffix is higher than that of any digest name in `stored_files`, which prevents collisions with them.
    """
    suffix = F.regexp_extract("path", _DIGEST_PATH_PATTERN, 1).try_cast("long")
    next_suffix = (stored_files.agg(F.max(suffix)).first()[0] or 0) + 1
    digest = F.substring(F.sha2(F.to_json(F.struct(*key_columns)), 256), 1, 32)
    return images.withColumn(
        "name", F.concat(digest, F.lit(f"-{next_suffix}."), "format")
    )


def new_assets(images: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Drop images whose `site/name` path already exists in `stored_files`."""
    return anti_join(images.select("*", file_path()), stored_files, ["path"]).drop(
        "path"
    )


def content_digest() -> Column:
    """Return the SHA-256 hex digest used as the storage key for a fetch's `content`."""
    return F.sha2("content", 256).alias("digest")


def measure_bodies(fetches: DataFrame) -> DataFrame:
    """Return url, fetched_at, fetch_id, the `page_bytes` of the markup, and the content's `size_bytes` and `digest`."""
    page_bytes, size_bytes = (
        F.octet_length(column).cast("long") for column in ("html", "content")
    )
    sizes = page_bytes.alias("page_bytes"), size_bytes.alias("size_bytes")
    return fetches.select("url", *COPY_ORDER, *sizes, content_digest())


def numbered_images(
    seeds: DataFrame, fetches: DataFrame, page_pattern: str, image_pattern: str
) -> DataFrame:
    """Follow the seed pages' menus to numbered pages, and name each page's first matching image by its number.

    Each pattern is a URL substring with a `{number}` placeholder for the digits. Returns (site, name, page_url,
    image_url, fetch_id) where the page was fetched and the image has content.
    """
    page_regex = _pattern_to_regex(page_pattern)
    image_regex = _pattern_to_regex(image_pattern)
    markers = tuple(
        max(pattern.split(NUMBER_PLACEHOLDER), key=len)
        for pattern in (page_pattern, image_pattern)
    )

    def filter_links(tag: str, regex: str) -> Column:
        return F.filter(
            LINKS.name, lambda link: (link.tag == tag) & link.raw_value.rlike(regex)
        )

    pages = materialize(
        current_parts(fetches, [replace(LINKS, markers=markers)]).select(
            "url",
            filter_links("option", page_regex)["target"].alias("menu"),
            F.get(filter_links("img", image_regex), 0).alias("image"),
        )
    )
    menu_urls = (
        pages.join(seeds, "url", "left_semi")
        .select(F.explode("menu").alias("url"))
        .distinct()
    )
    images = pages.join(menu_urls, "url", "left_semi").select(
        host(F.col("url")).alias("site"),
        F.concat(
            F.regexp_extract("image.raw_value", image_regex, 1),
            F.lit(_extension(image_pattern)),
        ).alias("name"),
        F.col("url").alias("page_url"),
        F.col("image.target").alias("image_url"),
    )
    return lookup_join(
        images, current_downloads(fetches).drop("fetched_at"), ["image_url"]
    )


def _pattern_to_regex(pattern: str) -> str:
    if pattern.count(NUMBER_PLACEHOLDER) != 1 or pattern == NUMBER_PLACEHOLDER:
        raise ValueError(
            f"a pattern is some text with {NUMBER_PLACEHOLDER} in it once, not {pattern!r}"
        )
    return "([0-9]+)".join(map(re.escape, pattern.split(NUMBER_PLACEHOLDER)))


def _extension(pattern: str) -> str:
    extension = re.search(r"\.[A-Za-z0-9]+", pattern.partition(NUMBER_PLACEHOLDER)[2])
    return extension[0] if extension else ""
