"""Tests that each pipeline stage takes effect, using a corpus with synthetic data quality issues."""

from collections import Counter

import corpus_pipeline
from shelfwork.llm.corpus import DOCUMENT_COLUMNS
from shelfwork.sources.workspace import materialize_as_table
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_document,
    frame,
    generate_text,
    words_of,
)
from tests.support import assert_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [
        make_document(
            n, f"{generate_text(n, 90)}\nVisitor number {n}", source="abc"[n % 3]
        )
        for n in range(60)
    ]
    dirty_rows = [
        make_document(100, "слово за словом пишется текст " * 20, lang=None),
        make_document(101, generate_text(7, 89)),
    ]
    dirty_rows += [
        make_document(n, generate_text("much copied", 90), lang=None, source="a")
        for n in range(200, 208)
    ]
    documents_df = frame(spark, [*clean_rows, *dirty_rows, *EDGE_CASE_ROWS])
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        documents_df = materialize_as_table(stage(spark, documents_df, str(tmp_path)))
        stage_outputs.append(documents_df.collect())
        assert name == "packing" or tuple(documents_df.columns) == DOCUMENT_COLUMNS
    language_filtered, cleaned, deduplicated, mixed, packed = stage_outputs

    def get_positive_ids(rows):
        return {row.doc_id for row in rows if (row.doc_id or 0) > 0}

    assert get_positive_ids(language_filtered) == {
        *range(1, 60),
        101,
        *range(200, 208),
    } and all(row.text and row.lang for row in language_filtered)
    assert get_positive_ids(cleaned) == get_positive_ids(language_filtered) and [
        row.doc_id for row in cleaned if "Visitor" in row.text
    ] == [0]
    assert get_positive_ids(deduplicated) == {*range(1, 60), 200} and len(
        {row.text for row in deduplicated}
    ) == len(deduplicated)
    assert Counter(row.doc_id for row in mixed)[4] >= 3 and all(
        row.n_chars == len(row.text) for row in mixed
    )
    assert (
        abs(
            sum(len(words_of(row.text)) for row in mixed)
            - sum(len(words_of(row.text)) for row in deduplicated)
        )
        < 20
    )
    assert Counter(chunk.doc_id for chunk in packed if chunk.start == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_deduplication_leaves_no_fragments_of_texts_with_long_and_short_lines(
    spark, tmp_path
):
    texts = [
        "\n".join(
            generate_text(10 * n + line, 70 if line % 2 else 12) for line in range(6)
        )
        for n in range(10)
    ]
    duplicates = [
        text.replace(" ", " edited ", n % 2)
        for n, text in enumerate(texts)
        for _ in range(n)
    ]
    documents_df = frame(
        spark, [make_document(*row) for row in enumerate(texts + duplicates)]
    )
    stages = dict(corpus_pipeline.STAGES)
    for name in ("line_dedup", "near_duplicates"):
        documents_df = materialize_as_table(
            stages[name](spark, documents_df, str(tmp_path))
        )
    assert_rows(documents_df.select("doc_id", "text"), enumerate(texts))


def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, tmp_path):
    edge_case_df = frame(spark, EDGE_CASE_ROWS)
    stages = dict(corpus_pipeline.STAGES)
    assert all(
        words_of(row.text)
        for row in stages["mixing"](spark, edge_case_df, str(tmp_path)).collect()
    )
    assert stages["packing"](spark, edge_case_df, str(tmp_path)).where(
        "start = 0"
    ).count() == len(EDGE_CASE_ROWS)


def test_empty_input_produces_no_sequences(spark, tmp_path):
    frame(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(corpus_pipeline.run(spark, str(tmp_path)), [])
