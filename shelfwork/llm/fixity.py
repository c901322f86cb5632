"""Fixity checks for replicas of a WARC collection, using Merkle trees.

Records are the leaves. The levels above are increasingly wide offset ranges, files, hash buckets of files, and the
root. Each node is keyed by (file, offset) and hashes its children in order. Range boundaries are fixed, so corruption
that does not shift later offsets affects only its own branch. Persisted trees can be compared without the archives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwork.llm.warc import hash_records
from shelfwork.operators.joins import broadcast_if_small, estimate_size_bytes
from shelfwork.sources.stored import REPLACE, StoredTable
from shelfwork.sources.workspace import materialize_as_table, new_scratch_path

RANGE_BYTES = (2**15, 2**22)
FILE_BUCKETS = 1024
FILE_LEVEL = len(RANGE_BYTES) + 1
ROOT_LEVEL = FILE_LEVEL + 2


@dataclass(frozen=True)
class MerkleTree:
    """A replica's leaf `records` from `hash_records`, and its internal `nodes` (level, file, offset, digest)."""

    records: DataFrame
    nodes: DataFrame

    @classmethod
    def build(
        cls, spark: SparkSession, archive_dir: str, output_dir: str | None = None
    ) -> MerkleTree:
        """Build the tree in a single pass over the archives under `archive_dir` and write it to `output_dir`."""
        output_dir = output_dir or new_scratch_path(spark, "merkle")
        with StoredTable(spark, output_dir).change(REPLACE) as transaction:
            levels = [transaction.write(hash_records(spark, archive_dir))]
            for level in range(1, ROOT_LEVEL + 1):
                levels.append(_hash_children(levels[-1], level))
            transaction.write(reduce(DataFrame.unionByName, levels[1:]), "nodes")
        return cls.load(spark, output_dir)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> MerkleTree:
        """Load the latest tree written to `path`."""
        table = StoredTable(spark, path)
        return cls(table.read(), table.read_part("nodes"))

    def root(self) -> str | None:
        """Return the root digest, or None if the replica contains no data."""
        root_row = self.level(ROOT_LEVEL).first()
        return root_row and root_row.digest

    def level(self, level: int) -> DataFrame:
        """Return the nodes at `level`; level 0 holds the records."""
        return self.nodes.where(F.col("level") == level) if level else self.records


def audit(trusted: MerkleTree, replica: MerkleTree) -> DataFrame:
    """Return (file, offset, length, problem, record_id, target_uri, expected, found) for each mismatched record.

    Only the children of mismatched nodes are compared, so matching roots short-circuit to an empty result. Records
    that only moved within their file, such as those following a deleted record, are not reported. `problem` is:

    - `missing` if nothing starts at a trusted record's offset.
    - `unreadable` if the data at that offset is not a valid record.
    - `altered` if a different record starts at that offset.
    - `unexpected` if a replica entry starts at any other offset.

    If a file is missing, all its records are reported as missing. An empty file is treated as absent. `length`,
    `record_id` and `target_uri` come from the trusted record, if there is one.
    """
    expected = trusted.level(ROOT_LEVEL)
    actual = replica.level(ROOT_LEVEL)
    for level in range(ROOT_LEVEL, 0, -1):
        diffs = materialize_as_table(
            _diff_nodes(expected, actual).select(
                F.struct("file", "offset").alias("node")
            )
        )
        if not (size_bytes := estimate_size_bytes(diffs)):
            expected = trusted.records.limit(0)
            actual = replica.records.limit(0)
            break
        diffs, is_child = broadcast_if_small(diffs, size_bytes), _parent_node(
            level
        ) == F.col("node")
        expected, actual = (
            tree.level(level - 1).join(diffs, is_child, "left_semi")
            for tree in (trusted, replica)
        )

    problem = (
        F.when(F.col("found").isNull(), "missing")
        .when(F.col("expected").isNull(), "unexpected")
        .when(F.col("found.record_id").isNull(), "unreadable")
        .otherwise("altered")
    )
    record = F.coalesce("expected", "found")
    return _exclude_moved_records(_diff_nodes(expected, actual)).select(
        "file",
        "offset",
        record["length"].alias("length"),
        problem.alias("problem"),
        *(record[name].alias(name) for name in ("record_id", "target_uri")),
        *(F.col(side)["digest"].alias(side) for side in ("expected", "found")),
    )


def _parent_node(level: int) -> Column:
    """Return the parent's (file, offset) key for a node at `level - 1`."""
    file = F.col("file")
    offset = F.lit(0).cast("long")
    if level < FILE_LEVEL:
        offset = F.col("offset") - F.col("offset") % RANGE_BYTES[level - 1]
    elif level == ROOT_LEVEL:
        file = F.lit("")
    elif level > FILE_LEVEL:
        file = (F.crc32(file) % FILE_BUCKETS).cast("string")
    return F.struct(file.alias("file"), offset.alias("offset"))


def _hash_children(children: DataFrame, level: int) -> DataFrame:
    ordered = F.sort_array(F.collect_list(F.struct("file", "offset", "digest")))
    nodes = children.groupBy(_parent_node(level).alias("node")).agg(
        F.sha2(F.to_json(ordered), 256).alias("digest")
    )
    return nodes.select(F.lit(level).alias("level"), "node.*", "digest")


def _diff_nodes(expected: DataFrame, actual: DataFrame) -> DataFrame:
    left = expected.select("file", "offset", F.struct("*").alias("expected"))
    joined = left.join(
        actual.select("file", "offset", F.struct("*").alias("found")),
        ["file", "offset"],
        "full",
    )
    return joined.where(~F.col("expected.digest").eqNullSafe(F.col("found.digest")))


def _exclude_moved_records(diffs: DataFrame) -> DataFrame:
    """Drop records that only changed offset, matching the two sides one-to-one by file and digest."""
    sides = "expected", "found"
    records = diffs.unpivot(["file", "offset"], list(sides), "side", "record").dropna(
        subset="record"
    )
    digest_window = Window.partitionBy("file", "record.digest")
    side_window = Window.partitionBy("file", "record.digest", "side")
    other_side_count = F.count("*").over(digest_window) - F.count("*").over(side_window)
    flagged = records.withColumn(
        "is_left", F.row_number().over(side_window.orderBy("offset")) > other_side_count
    )
    pivot_columns = (
        F.max(F.when(F.col("side") == side, F.col("record"))).alias(side)
        for side in sides
    )
    return flagged.where("is_left").groupBy("file", "offset").agg(*pivot_columns)
