"""Tests for splitting and coalescing Arrow batches within a task."""

from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwork.llm.batches import coalesce_batches


def size(texts):
    return sum(len(text.encode()) for text in texts if text)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.none() | st.text(max_size=30), max_size=8), max_size=8))
def test_coalesce_batches_preserves_rows_and_order_within_size_limits(groups):
    batches = (
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in groups
    )
    result = [
        batch["text"].to_pylist()
        for batch in coalesce_batches(batches, text_bytes=20, rows=5)
    ]
    assert sum(result, []) == sum(groups, [])
    assert all(
        0 < len(texts) <= 5 and (size(texts) <= 20 or len(texts) == 1)
        for texts in result
    )
    assert all(
        size(first + second) > 20 or len(first + second) > 5
        for first, second in pairwise(result)
    )
