"""Tests for reading corpus tables and joining per-document results. All documents are synthetic."""

from pyspark.sql import functions as F

from shelfwork.llm.corpus import (
    DOCUMENT_COLUMNS,
    join_document_results,
    document_key,
    read_corpus_table,
)
from shelfwork.operators import joins
from tests.llm.corpora import make_document, frame, generate_text
from tests.support import assert_rows, get_executed_plan, settings, count_shuffled_rows


def test_read_repartitions_only_tables_with_too_few_splits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    rows = [make_document(doc_id, generate_text(doc_id, 5)) for doc_id in range(80)]
    for num_files, expect_shuffle in ((1, True), (8, False)):
        frame(spark, rows).repartition(num_files).write.parquet(
            f"{tmp_path}/{num_files}/documents.parquet"
        )
        table = read_corpus_table(spark, f"{tmp_path}/{num_files}", "documents")
        assert_rows(table, rows)
        assert tuple(table.columns) == DOCUMENT_COLUMNS
        assert ("Exchange" in get_executed_plan(table)) == expect_shuffle


def test_non_broadcast_join_shuffles_only_documents_with_results(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    documents = frame(
        spark,
        [make_document(doc_id or None, f"text {doc_id}") for doc_id in range(2000)],
    )
    results = documents.where("coalesce(doc_id, 0) < 100").select(
        document_key().alias("key"), F.lit(1).alias("size")
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = join_document_results(documents, results).select("text", "key", "size")
        assert 100 <= count_shuffled_rows(joined, "key") - results.count() < 120
    assert_rows(
        joined,
        [
            (f"text {doc_id}", "mine", 1 if doc_id < 100 else None)
            for doc_id in range(2000)
        ],
    )
