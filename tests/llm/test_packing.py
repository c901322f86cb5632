"""Tests that tokenization, planning and sequence packing place every token exactly once."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwork.llm.corpus import read_corpus_table
from shelfwork.llm.jobs import (
    END_ID,
    TOKENIZER,
    WINDOW,
    build_packing_manifest,
    tokenize_documents,
)
from shelfwork.llm.packing import assemble_sequences, pack_pieces
from shelfwork.llm.packing_plan import (
    iter_exact_fit_combinations,
    solve_nonnegative_repeats,
    plan_packing,
)
from shelfwork.llm.tokenization import tokenize_and_split, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_ROWS, make_document, frame, generate_text
from tests.support import assert_rows


def expected_chunks(rows, window, tokenizer_name=TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        for start in range(0, len(ids), window):
            yield doc_id, start, len(ids), tuple(ids[start : start + window])


def count_chunks(chunks):
    return Counter(
        (chunk.doc_id, chunk.start, chunk.doc_tokens, tuple(chunk.ids))
        for chunk in chunks
    )


def sequence_lengths(chunks):
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def test_packs_entire_corpus_with_little_padding(spark, sample_dir):
    chunks = build_packing_manifest(spark, sample_dir).collect()
    expected = expected_chunks(
        read_corpus_table(spark, sample_dir, "documents").collect(), WINDOW
    )
    checksums = sorted(
        (*metadata, zlib.crc32(np.array(ids, "<u4"))) for *metadata, ids in expected
    )
    assert (
        sorted(
            (chunk.doc_id, chunk.start, chunk.doc_tokens, chunk.ids_crc32)
            for chunk in chunks
        )
        == checksums
    )
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= WINDOW and sum(lengths) > 0.985 * WINDOW * len(lengths)


def test_edge_case_rows_round_trip_through_sequences(spark):
    edge_case_text = "It's \u0301a\u0085b ΑΣ J\u030c Größe, x., Ab. <|ENDOFTEXT|>  "
    rows = [
        *EDGE_CASE_ROWS,
        *(make_document(n, generate_text(n, n)) for n in range(60)),
        make_document(99, edge_case_text),
    ]
    chunks_df = tokenize_and_split(
        frame(spark, rows), get_tokenizer_path(TOKENIZER), END_ID, 300, by_word=True
    )
    packed_df = pack_pieces(
        chunks_df.withColumns(
            {name: F.lit("mine") for name in ("id", "row", "offset")}
        ),
        300,
    )
    packed_chunks = packed_df.collect()
    assert count_chunks(packed_chunks) == Counter(expected_chunks(rows, 300))
    assert (
        max(sequence_lengths(packed_chunks)) <= 300
        and packed_chunks[0].id == packed_chunks[0].row == "mine"
    )

    sequences = {
        row.sequence_id: row.ids
        for row in assemble_sequences(packed_df, 300, -1).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {300}
    assert all(
        sequences[chunk.sequence_id][chunk.offset : chunk.offset + chunk.length]
        == chunk.ids
        for chunk in packed_chunks
    )


def test_whitespace_preserving_tokenizer_receives_full_texts(spark):
    chunks = tokenize_and_split(
        frame(spark, EDGE_CASE_ROWS),
        get_tokenizer_path("byte_bpe_50k.json"),
        END_ID,
        5000,
    ).collect()
    assert count_chunks(chunks) == Counter(
        expected_chunks(EDGE_CASE_ROWS, 5000, "byte_bpe_50k.json")
    )


def test_empty_input_and_oversized_chunks(spark):
    assert_rows(pack_pieces(tokenize_documents(frame(spark, [])), WINDOW), [])
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS start, 9 AS length"), 8)


@settings(database=None, deadline=None, max_examples=60)
@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=70),
    st.sampled_from([4, 16, 256]),
    st.integers(1, 4),
)
def test_plan_fits_every_chunk_within_window(counts, grid, depth):
    histogram = np.array([0, *counts])
    lengths = np.repeat(np.arange(len(histogram)), histogram)
    plan = plan_packing(histogram, grid, depth)
    chunk_indices = np.arange(len(lengths))
    run = np.searchsorted(plan.first_piece, chunk_indices, side="right") - 1
    packed_lengths = np.bincount(
        plan.first_sequence[run]
        + (chunk_indices - plan.first_piece[run]) // plan.per_sequence[run],
        lengths,
    )
    assert ((packed_lengths > 0) & (packed_lengths <= len(counts))).all()


def test_least_squares_reaches_optimum_and_plans_most_sequences():
    length_counts = np.random.default_rng(1).integers(0, 500, 33) * (np.arange(33) > 0)
    combinations = np.array(
        list(iter_exact_fit_combinations(list(range(32, 0, -1)), 32, 3))
    )
    assert len(combinations) == round(35**2 / 12)
    repeats = solve_nonnegative_repeats(combinations, length_counts)
    used_counts = sum(
        np.bincount(combinations[index], minlength=33) * count
        for index, count in repeats.items()
    )
    gains = (np.arange(33) * (length_counts - used_counts))[combinations].sum(axis=1)
    assert (
        min(repeats.values()) >= 0
        and gains.max() < 0.1
        and np.abs(gains[list(repeats)]).max() < 0.1
    )

    histogram = np.array([0, *[10**9] * 512])
    plan = plan_packing(histogram, grid=64)
    assert plan.solved_sequences > 0.95 * (histogram * np.arange(513)).sum() / 512
