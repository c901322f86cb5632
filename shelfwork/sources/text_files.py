"""Text file sources: numbered lines for ingestion, and lists with one URL per line."""

from __future__ import annotations

import re
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwork.operators.joins import broadcast_if_small
from shelfwork.sources import folders
from shelfwork.sources.stored import StoredTable
from shelfwork.sources.workspace import materialize, create_empty_df

LINES_SCHEMA = "file_name string, line_no bigint, line string"
_URL_SCHEMA = "url string"
_FILE_SYSTEM_PREFIX_PATTERN = r"\A[^/]*:(?://[^/]*)?/"
_GLOB_CHARACTER_PATTERN = r"[\\*?\[\]{}]"


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """Return (path, file_name) for a file or for all files under a directory, including empty files.

    `file_name` is the path relative to the directory. Uses the file index that Spark builds to plan any scan.
    """
    uris = pa.table(
        {
            "uri": pa.array(
                spark.read.text(source, recursiveFileLookup=True).inputFiles(),
                pa.string(),
            )
        }
    )
    file_name = _get_relative_file_name(spark, source, F.col("uri"))
    return spark.createDataFrame(uris).select(
        _percent_decode(F.col("uri")).alias("path"), file_name.alias("file_name")
    )


def read_lines(
    spark: SparkSession,
    source: str,
    skip_files: DataFrame | None = None,
    line_end: str | None = None,
) -> DataFrame:
    """Read a file or directory as (file_name, line_no, line), numbering each file's lines from 1.

    A very large file may arrive as part files in a `file_name=NAME` subdirectory, which are concatenated in name
    order; move the subdirectory into place only once it is complete. Files listed in `skip_files` (column file_name)
    are not opened. `line_end` is the line separator and defaults to any of LF, CR and CRLF.

    No task needs to read a whole file: each split's first line number is derived from the preceding splits' row counts.
    """
    paths = (
        [source]
        if skip_files is None
        else _list_paths_excluding(spark, source, skip_files)
    )
    if not paths:
        return create_empty_df(spark, LINES_SCHEMA)

    # Input splits depend on the cluster size at planning time, so materialize the lines before reading them twice.
    lines_df = materialize(
        spark.read.text(paths, lineSep=line_end, recursiveFileLookup=True).select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("offset"),
            F.monotonically_increasing_id().alias("sequence"),
            F.col("value").alias("line"),
        )
    )
    preceding_window = (
        Window.partitionBy("file_name")
        .orderBy("path", "offset")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits_df = (
        lines_df.groupBy("path", "offset")
        .agg(F.min("sequence").alias("first"), F.count("*").alias("size"))
        .withColumn("file_name", _get_relative_file_name(spark, source, F.col("path")))
        .withColumn(
            "shift",
            F.coalesce(F.sum("size").over(preceding_window), F.lit(0))
            - F.col("first")
            + 1,
        )
    )
    splits_df = materialize(splits_df.select("path", "offset", "file_name", "shift"))
    return lines_df.join(broadcast_if_small(splits_df), ["path", "offset"]).select(
        "file_name", (F.col("sequence") + F.col("shift")).alias("line_no"), "line"
    )


def read_url_list(spark: SparkSession, path: str) -> DataFrame:
    """Read distinct non-empty URLs from a file, directory or `open_url_list` table. A missing path reads as empty."""
    url_table = open_url_list(spark, path)
    is_plain_text = folders.exists(spark, path) and not url_table.exists()
    urls_df = (
        spark.read.schema(_URL_SCHEMA).text(path) if is_plain_text else url_table.read()
    )
    return urls_df.where(F.col("url") != "").distinct()


def open_url_list(spark: SparkSession, folder: str) -> StoredTable:
    """Open a text-format table of URLs that supports atomic overwrites and appends."""
    return StoredTable(spark, folder, _URL_SCHEMA, file_format="text")


def _list_paths_excluding(
    spark: SparkSession, source: str, skip_files: DataFrame
) -> list[str]:
    included_df = list_files(spark, source).join(skip_files, "file_name", "left_anti")
    return [
        re.sub(_GLOB_CHARACTER_PATTERN, r"\\\g<0>", row.path)
        for row in included_df.collect()
    ]


def _get_relative_file_name(spark: SparkSession, source: str, uri: Column) -> Column:
    """Return the path relative to the non-glob prefix of `source`. Part files take their directory's `file_name`."""
    segments = filter(
        None,
        re.sub(
            _FILE_SYSTEM_PREFIX_PATTERN, "", folders.qualify_path(spark, source)
        ).split("/"),
    )
    depth = len(
        list(
            takewhile(
                lambda segment: not re.search(_GLOB_CHARACTER_PATTERN, segment),
                segments,
            )
        )
    )
    path = _percent_decode(
        F.regexp_replace(
            uri, f"{_FILE_SYSTEM_PREFIX_PATTERN}(?:[^/]+/){{0,{depth}}}", ""
        )
    )
    parent_dir, logical_name = (
        F.regexp_extract(path, r"(?s)\A(.*/|)file_name=([^/]+)/[^/]+\z", group)
        for group in (1, 2)
    )
    return F.when(
        logical_name != "", F.concat(parent_dir, _percent_decode(logical_name))
    ).otherwise(path)


def _percent_decode(text: Column) -> Column:
    return F.coalesce(F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text)
