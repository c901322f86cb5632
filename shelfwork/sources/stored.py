"""Versioned tables with atomic commits on top of plain directories of files.

Spark cannot update Parquet files in place, and overwriting a directory deletes it before the new rows are durable.
Each commit is therefore written to a new numbered subdirectory and becomes visible only once it has a commit marker:

    000001-replace/rows/               full snapshot of the table
    000002-append/rows/                appended rows
    000003-patch/rows/_partition=7/    overwrites one partition; all others are unchanged
    000004-replace/rows/               no marker: the write failed and is invisible to readers

The marker records the table's schema, partitioning and active data directories, each with its file count and size
in bytes. Nothing is ever deleted, so previously read DataFrames stay valid. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwork.sources import folders
from shelfwork.sources.workspace import create_empty_df

APPEND = "append"
REPLACE = "replace"
PATCH = "patch"
DROP = "drop"
ROWS = "rows"
MAX_PARTITIONS = 4096

_COMMIT_MARKER = "_COMMITTED"
_PARTITION_COLUMN = "_partition"
_COMMIT_NAME_PATTERN = re.compile(
    rf"(?P<number>[0-9]+)-(?P<kind>{APPEND}|{REPLACE}|{PATCH}|{DROP})(?:-(?P<label>.+))?"
)


def partition_by_week(column: str) -> str:
    """Return a SQL expression that partitions a date column by week, starting on Sunday."""
    return f"(unix_date({column}) + 4) div 7"


def partition_by_hash(expression: str, partitions: int = 16) -> str:
    """Return a SQL expression for hash partitioning. With more partitions, small updates rewrite less data."""
    if not 1 <= partitions <= MAX_PARTITIONS:
        raise ValueError(f"a table has from 1 to {MAX_PARTITIONS} partitions")
    return f"pmod(xxhash64({expression}), {partitions})"


@dataclass
class TableCommit:
    """A commit directory containing table rows and optional auxiliary parts, such as a report."""

    path: str
    number: int
    kind: str
    label: str | None
    file_format: str
    partition_by: str | None = None
    schema: StructType | None = None

    def write(self, rows: DataFrame, part: str = ROWS) -> DataFrame:
        """Write one part and return a DataFrame backed by the written files."""
        if part == ROWS:
            self.schema = self.schema or rows.schema
        self._save(rows, part, self.partition_by if part == ROWS else None)
        return self._load(rows, part)

    def write_either(
        self, rows: DataFrame, is_other: Column, other_part: str
    ) -> tuple[DataFrame, DataFrame]:
        """Split rows between the table and `other_part` in a single pass, and read both back."""
        spark, self.schema = rows.sparkSession, self.schema or rows.schema
        routed_df = rows.withColumn(
            "_part", F.when(is_other, other_part).otherwise(ROWS)
        )
        self._save(routed_df, "_dealt", self.partition_by, "_part")
        for part in (ROWS, other_part):
            if folders.exists(
                spark, staging_path := f"{self.path}/_dealt/_part={part}"
            ):
                folders.rename(spark, staging_path, f"{self.path}/{part}")
            folders.touch(spark, f"{self.path}/{part}/_SUCCESS")
        return self._load(rows, ROWS), self._load(rows, other_part)

    def _save(
        self,
        rows: DataFrame,
        folder: str,
        partition_by: str | None,
        *partition_cols: str,
    ) -> None:
        if partition_by:
            # Rebalance to avoid small files while still splitting partitions that are too large for one task.
            rows = rows.select("*", _build_partition_column(partition_by)).hint(
                "rebalance", _PARTITION_COLUMN
            )
            partition_cols = (*partition_cols, _PARTITION_COLUMN)
        rows.write.save(
            f"{self.path}/{folder}",
            self.file_format,
            partitionBy=list(partition_cols) or None,
        )

    def _load(self, template_df: DataFrame, part: str) -> DataFrame:
        reader = template_df.sparkSession.read.option("recursiveFileLookup", True)
        return reader.load(f"{self.path}/{part}", self.file_format, template_df.schema)


class StoredTable:
    """A versioned table stored in a directory. With a declared `schema`, it reads as empty until the first write.

    `partition_by` is an integer SQL expression over the columns. It is persisted in the table metadata, so later
    writers apply it automatically; only a `replace` can change it.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        partition_by: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.file_format = file_format
        self.partition_by = partition_by

    def exists(self) -> bool:
        """Return whether the table has been written and not dropped since."""
        return self.latest() is not None

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        metadata = self._state()
        schema = self.schema or (
            StructType.fromJson(metadata["schema"]) if metadata else None
        )
        active_dirs = [
            name
            for name in metadata.get("folders", ())
            if partitions is None or _is_in_partitions(name, partitions)
        ]
        return self._load([f"{self.folder}/{name}" for name in active_dirs], schema)

    def read_part(self, part: str, schema: StructType | str | None = None) -> DataFrame:
        """Read a part, as originally written, from every commit in `changes` that contains it."""
        paths = [f"{commit.path}/{part}" for commit in self.changes()]
        return self._load(
            [path for path in paths if folders.exists(self.spark, path)], schema
        )

    def verify(self) -> None:
        """Scan the full table and raise on missing or corrupt files or a mismatch with the declared schema."""
        for name, expected_usage in self._state()["folders"].items():
            if (
                actual_usage := folders.usage(self.spark, f"{self.folder}/{name}")
            ) != expected_usage:
                raise ValueError(
                    f"{self.folder}/{name} was written with {expected_usage} and now has {actual_usage}"
                )
        stored_df = StoredTable(
            self.spark, self.folder, file_format=self.file_format
        ).read()
        if stored_df.dtypes != self.read().dtypes:
            raise ValueError(f"{self.folder} holds {stored_df.schema.simpleString()}")
        stored_df.write.format("noop").mode("append").save()

    def append(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Append `rows` atomically and read the appended rows back."""
        with self.change(APPEND, label) as commit:
            return commit.write(rows)

    def replace(self, rows: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table with `rows`, which may be derived from this table, and read them back."""
        with self.change(REPLACE, label) as commit:
            return commit.write(rows)

    def rewrite(
        self,
        affected_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Overwrite the partitions that `affected_df` maps to with `transform` applied to their existing rows."""
        partitions = self.partitions_of(affected_df)
        with self.change(PATCH, label, partitions) as commit:
            commit.write(transform(self.read(partitions)))

    def partitions_of(self, rows: DataFrame) -> set[int] | None:
        """Return the partition IDs of `rows` (at most `MAX_PARTITIONS`), or None (the whole table) if unpartitioned."""
        expression = self._state().get("partition_by", self.partition_by)
        return (
            {
                row[0]
                for row in rows.select(_build_partition_column(expression))
                .distinct()
                .collect()
            }
            if expression
            else None
        )

    def drop(self) -> None:
        """Mark the table as dropped. This is a no-op if it does not exist."""
        if self.exists():
            folders.touch(
                self.spark, f"{self._next_change(DROP, None).path}/{_COMMIT_MARKER}"
            )

    @contextmanager
    def change(
        self,
        kind: str,
        label: str | None = None,
        partitions: Collection[int] | None = None,
    ) -> Iterator[TableCommit]:
        """Open a commit whose parts become visible atomically when the block exits without an error.

        A patch overwrites `partitions`; any of its rows that belong to other partitions are appended to those.
        """
        commit, metadata = self._next_change(kind, label), self._state()
        if metadata and kind != REPLACE:
            commit.schema, commit.partition_by = (
                StructType.fromJson(metadata["schema"]),
                metadata["partition_by"],
            )
        else:
            commit.partition_by = self.partition_by
        yield commit

        def is_retained(name: str) -> bool:
            return kind == APPEND or (
                kind == PATCH
                and partitions is not None
                and not _is_in_partitions(name, partitions)
            )

        active_dirs = {
            name: usage
            for name, usage in metadata.get("folders", {}).items()
            if is_retained(name)
        } | self._written(commit)
        metadata = {
            "schema": commit.schema.jsonValue(),
            "partition_by": commit.partition_by,
            "folders": active_dirs,
        }
        folders.write_text(
            self.spark, f"{commit.path}/{_COMMIT_MARKER}", json.dumps(metadata)
        )

    def latest(self) -> TableCommit | None:
        """Return the latest completed commit, or None if there is none or it dropped the table."""
        return next(self._history(), None)

    def changes(self) -> list[TableCommit]:
        """List the completed commits from the table's creation or latest replace onward, oldest first."""
        return list(self._history())[::-1]

    def row_folders(self) -> list[str]:
        """List the data directories of the current snapshot. Rows elsewhere in the table directory are superseded."""
        return [f"{self.folder}/{name}" for name in self._state().get("folders", ())]

    def _history(self) -> Iterator[TableCommit]:
        for commit in reversed(self._attempts()):
            if folders.exists(self.spark, f"{commit.path}/{_COMMIT_MARKER}"):
                if commit.kind != DROP:
                    yield commit
                if commit.kind in (REPLACE, DROP):
                    return

    def _state(self) -> dict:
        latest = self.latest()
        return (
            json.loads(folders.read_text(self.spark, f"{latest.path}/{_COMMIT_MARKER}"))
            if latest
            else {}
        )

    def _written(self, commit: TableCommit) -> dict[str, dict]:
        paths = [rows_dir := f"{commit.path}/{ROWS}"]
        if commit.partition_by:
            paths = [
                f"{rows_dir}/{name}"
                for name in folders.list_names(self.spark, rows_dir)
                if name.startswith(_PARTITION_COLUMN)
            ]
        return {
            path.removeprefix(f"{self.folder}/"): folders.usage(self.spark, path)
            for path in paths
        }

    def _load(self, paths: list[str], schema: StructType | str | None) -> DataFrame:
        if paths:
            return self.spark.read.load(
                paths, self.file_format, schema, recursiveFileLookup=True
            )
        if schema is None:
            raise FileNotFoundError(f"no table at {self.folder}")
        return create_empty_df(self.spark, schema)

    def _attempts(self) -> list[TableCommit]:
        matches = filter(
            None,
            map(
                _COMMIT_NAME_PATTERN.fullmatch,
                folders.list_names(self.spark, self.folder),
            ),
        )
        attempts = (
            self._change(int(match["number"]), match["kind"], match["label"])
            for match in matches
        )
        return sorted(attempts, key=lambda commit: commit.number)

    def _next_change(self, kind: str, label: str | None) -> TableCommit:
        return self._change(
            max((commit.number for commit in self._attempts()), default=0) + 1,
            kind,
            label,
        )

    def _change(self, number: int, kind: str, label: str | None) -> TableCommit:
        name = f"{number:06d}-{kind}" + (f"-{label}" if label else "")
        return TableCommit(
            f"{self.folder}/{name}", number, kind, label, self.file_format
        )


def open_table(
    spark: SparkSession, warehouse: str, name: str, partition_by: str | None = None
) -> StoredTable:
    """Open a table in the warehouse directory by its case-insensitive name."""
    if not name.isidentifier():
        raise ValueError(
            f"a table name has only letters, digits and underscores, unlike {name!r}"
        )
    return StoredTable(spark, f"{warehouse}/{name.lower()}", partition_by=partition_by)


def table_names(spark: SparkSession, warehouse: str) -> list[str]:
    """List the existing tables in the warehouse directory."""
    return [
        name
        for name in folders.list_names(spark, warehouse)
        if StoredTable(spark, f"{warehouse}/{name}").exists()
    ]


class DatedTables:
    """A directory containing one stored table per run date."""

    def __init__(self, spark: SparkSession, folder: str, schema: str) -> None:
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def on(self, run_date: date) -> StoredTable:
        """Return the table for `run_date`, which may not exist yet."""
        return StoredTable(
            self.spark, f"{self.folder}/{run_date.isoformat()}", self.schema
        )

    def before(self, run_date: date) -> list[StoredTable]:
        """Return the tables for all dates before `run_date`."""
        names = folders.list_names(self.spark, self.folder)
        dates = [
            date.fromisoformat(name)
            for name in names
            if re.fullmatch(r"\d{4}-\d\d-\d\d", name)
        ]
        return [self.on(day) for day in dates if day < run_date]


def _build_partition_column(expression: str) -> Column:
    return F.pmod(
        F.zeroifnull(F.expr(expression).cast("long")), F.lit(MAX_PARTITIONS)
    ).alias(_PARTITION_COLUMN)


def _is_in_partitions(folder: str, partitions: Collection[int]) -> bool:
    return int(folder.rpartition("=")[2]) in partitions
