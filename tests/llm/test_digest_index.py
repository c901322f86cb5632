"""Tests for exact deduplication within and across batches."""

import hashlib
import random

import duckdb

from shelfwork import cli
from shelfwork.llm import jobs
from shelfwork.llm.digest_index import DigestIndex, text_digest
from shelfwork.llm.jobs_sql import EXACT_DUPLICATES
from tests.llm.corpora import EDGE_CASE_ROWS, make_document, frame
from tests.support import assert_rows, get_executed_plan


def test_cli_job_matches_sql(spark, sample_dir, tmp_path):
    cli.main(
        [
            "exact_duplicates",
            sample_dir,
            "--index",
            f"{tmp_path}/index",
            "--save",
            f"{tmp_path}/found",
        ],
        [jobs],
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        assert_rows(
            spark.read.parquet(f"{tmp_path}/found"),
            connection.execute(EXACT_DUPLICATES).fetchall(),
        )


def test_duplicate_groups_match_pairwise_comparison(spark, tmp_path):
    rng, expected = random.Random(0), []
    texts = [
        "".join(rng.choices("aé \t\x0b\xa0", k=rng.randrange(6))) for _ in range(300)
    ] + ["long " * 10**6] * 2
    for doc_id, text in enumerate(
        normalized := [b"".join(text.encode().split()) for text in texts]
    ):
        matching_ids = [
            other_id for other_id in range(len(texts)) if normalized[other_id] == text
        ]
        keep_id = max(matching_ids, key=lambda other_id: len(texts[other_id]))
        expected.append(
            (
                doc_id,
                keep_id,
                len(matching_ids),
                doc_id == keep_id,
                hashlib.sha256(text).hexdigest(),
            )
        )
    documents = frame(spark, [make_document(*row) for row in enumerate(texts)])
    assert_rows(DigestIndex(spark, str(tmp_path)).deduplicate(documents), expected)


def test_deduplicate_handles_ties_and_edge_cases(spark, tmp_path):
    ties = [
        make_document(3, "a b"),
        make_document(2, "ab\n"),
        make_document(1, "ab"),
        make_document(None, " ab"),
        make_document(4, "a b"),
    ]
    result = DigestIndex(spark, str(tmp_path)).deduplicate(
        frame(spark, [*ties, *EDGE_CASE_ROWS])
    )
    expected = [(doc_id, 2, 4, doc_id == 2) for doc_id in (1, 2, 3, None)]
    expected += [(doc_id, -3, 4, doc_id == -3) for doc_id in (None, -1, -2, -3)]
    expected += [(doc_id, doc_id, 1, True) for doc_id in (4, None, -4, -5, -6, -7)]
    assert_rows(
        result.drop("text_sha256"), [*expected, (-7, -7, 2, True), (-7, -7, 2, False)]
    )


def test_incremental_deduplication_does_not_shuffle_index(spark, tmp_path):
    index_dir = f"{tmp_path}/it's here"
    index = DigestIndex(spark, index_dir, buckets=3)
    assert_rows(index.deduplicate(frame(spark, [])), [])
    index.deduplicate(frame(spark, [make_document(5, "old")]))
    spark.sql(f"DROP TABLE {index.table}")

    reopened = DigestIndex(spark, index_dir, buckets=9)
    batch = frame(spark, [make_document(1, "o l d"), make_document(2, "new")])
    for _ in ("first run", "rerun"):
        assert_rows(
            reopened.deduplicate(batch).drop("text_sha256"),
            [(1, 5, 1, False), (2, 2, 1, True)],
        )
    assert_rows(reopened.read().select("keep_id"), [(5,), (2,)])

    plan = get_executed_plan(
        reopened.unseen(batch.select(text_digest().alias("text_sha256")))
    )
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "3 out of 3" in plan
        and plan.count("Exchange") == 1
    )
