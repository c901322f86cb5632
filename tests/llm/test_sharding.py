"""Tests for partitioning documents into shards of roughly equal byte size."""

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfwork.llm.corpus import read_corpus_table
from shelfwork.llm.jobs import SHARDS, build_shard_manifest
from shelfwork.llm.sharding import assign_range_shards, shard_documents
from tests.llm.corpora import EDGE_CASE_ROWS, make_document, frame, generate_text
from tests.support import assert_rows, count_jobs, get_executed_plan


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    ) and set(slots_by_shard) <= set(range(num_shards))
    mean_size = shard_sizes.total() / num_shards
    assert max(
        abs(shard_sizes[shard] - mean_size) for shard in range(num_shards)
    ) <= max(mean_size / 32, *(row.size for row in rows))


def test_manifest_is_built_without_python_udfs(spark, sample_dir):
    manifest_df = build_shard_manifest(spark, sample_dir)
    assert "Python" not in get_executed_plan(manifest_df)
    assert_balanced_and_contiguous(manifest_df.collect(), SHARDS)
    encoded_texts = [
        (row.doc_id, row.text.encode())
        for row in read_corpus_table(spark, sample_dir, "documents").collect()
    ]
    assert_rows(
        manifest_df.select("doc_id", "size", "text_crc32"),
        [(doc_id, len(text) + 8, zlib.crc32(text)) for doc_id, text in encoded_texts],
    )


def test_hot_key_is_split_and_shards_are_range_partitioned(spark):
    df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 5000, id div 3) AS name")
    sharded_rows = assign_range_shards(
        df, 12, F.col("name"), F.col("id"), F.col("id") % 100 + 1
    ).collect()
    assert_balanced_and_contiguous(sharded_rows, 12)
    ordered_rows = sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    assert (
        ordered_rows == sorted(sharded_rows, key=lambda row: (row.name, row.id))
        and len(sharded_rows) == 30_000
    )
    shards_per_key = Counter(
        key for key, _ in {(row.name, row.shard) for row in sharded_rows}
    )
    assert [key for key, num_shards in shards_per_key.items() if num_shards > 1] == [
        5000
    ]


def test_job_count_is_bounded_for_many_small_rows_with_duplicate_keys(spark):
    df = spark.range(60_000).selectExpr(
        "id", "xxhash64(if(id % 4 = 0, id % 80, id)) AS name"
    )
    assert (
        count_jobs(
            spark,
            lambda: assign_range_shards(df, 4, F.col("name"), F.col("id"), F.lit(1)),
        )
        < 30
    )


def test_preserves_edge_case_row_columns_and_colocates_duplicates(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(make_document(n, generate_text(n % 100, 300)) for n in range(300)),
    ]
    sharded_rows = shard_documents(frame(spark, rows), 5).collect()
    assert_balanced_and_contiguous(sharded_rows, 5)
    assert Counter(row[:5] for row in sharded_rows) == Counter(rows)
    assert all(
        row.size == len((row.text or "").encode()) + 8
        and row.point == row["a.b"] == "mine"
        for row in sharded_rows
    )
    assert len({(row.text or "", row.shard) for row in sharded_rows}) == len(
        {row.text or "" for row in sharded_rows}
    )


def test_empty_input_and_fewer_rows_than_shards(spark):
    assert_rows(shard_documents(frame(spark, []), 4), [])
    assert_rows(
        shard_documents(frame(spark, [make_document(1, None)] * 2), 4).select(
            "size", "slot"
        ),
        [(8, 0), (8, 1)],
    )
