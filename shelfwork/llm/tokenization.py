"""Tokenize documents with a pretrained tokenizer and split the token ids into chunks."""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwork.llm.batches import (
    EncodedWords,
    to_binary_column,
    split_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from shelfwork.llm.corpus import map_batches

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids array<int>"
)
CACHE_BYTES = 16 * 1024**2

_WORDS_PER_CALL = 256
# Words never contain whitespace, so a newline is safe to use as a separator token.
_WORD_END = "\n"


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer's JSON file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_length: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each `text`, append `eos_id`, and split the ids into chunks of `max_length` plus any remainder.

    Returns (doc_id, start, length, doc_tokens, ids). A null or empty text yields only the EOS token. Null or duplicate
    document ids and rows are preserved. `tokenizer_path` is read on the driver. Set `by_word` for tokenizers that
    drop whitespace, are case-insensitive and split punctuation from letters: each distinct word is then encoded
    once per worker, which produces the same ids many times faster. Each text is encoded in full, so memory usage
    is proportional to its size.
    """
    if max_length < 1:
        raise ValueError("a window holds at least one token")
    # Workers reuse broadcast values across tasks, so storing the encoder in this one caches it per worker.
    broadcast_state = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = _Encoder(
                broadcast_state.value["definition"], by_word
            )
        encoder = broadcast_state.value["encoder"]
        for batch in split_batches(batches, text_bytes=1024**2):
            ids, offsets = (
                encoder.by_word(batch["text"])
                if by_word
                else encoder.by_text(batch["text"])
            )
            yield _split_into_pieces(
                batch["doc_id"],
                np.insert(ids, offsets[1:], eos_id),
                np.diff(offsets) + 1,
                max_length,
            )

    return map_batches(
        documents.select(F.col("doc_id").cast("long"), "text"),
        tokenize_batches,
        PIECE_SCHEMA,
    )


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_offsets = lengths_to_offsets(-(-token_counts // max_length))
    doc_indices = offsets_to_parent_indices(piece_offsets)
    start = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * max_length
    length = np.minimum(token_counts[doc_indices] - start, max_length)
    pieces = pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(length), pa.int32()), ids
    )
    columns = {
        "start": start,
        "length": length,
        "doc_tokens": token_counts[doc_indices],
        "ids": pieces,
    }
    return pa.record_batch({"doc_id": doc_ids.take(doc_indices), **columns})


class _Encoder:
    """Encodes texts as a flat array of token ids with per-text offsets."""

    def __init__(self, definition: str, by_word: bool) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if by_word:
            self.tokenizer.add_special_tokens([_WORD_END])
        # Word cache: sorted word hashes and each word's index into `ids`. A dict would use far more memory.
        self.hashes = np.zeros(0, np.uint64)
        self.places = np.zeros(0, int)
        self.ids = pa.array([], pa.large_binary())

    def by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in _decode_texts(texts)
        ]
        return np.fromiter(chain.from_iterable(ids), np.int32), lengths_to_offsets(
            np.array([len(text_ids) for text_ids in ids])
        )

    def by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = EncodedWords.of(texts)
        normalized_words = EncodedWords.of(_normalize_spellings(words.distinct))
        ids, offsets = _concat_word_token_ids(
            self._look_up(normalized_words), normalized_words
        )
        return _concat_word_token_ids(
            to_binary_column(ids, offsets).cast(pa.large_binary()), words
        )

    def _look_up(self, words: EncodedWords) -> pa.Array:
        """Return each distinct word's token ids as bytes. Cache misses are encoded, and cached if they fit."""
        unique_hashes, first_indices, inverse = np.unique(
            words.hashes(), return_index=True, return_inverse=True
        )
        slots = self.hashes.searchsorted(unique_hashes)
        is_miss = slots == self.hashes.searchsorted(unique_hashes, side="right")
        encoded = self._encode_words(
            _decode_texts(words.distinct.take(first_indices[is_miss]))
        )
        combined = pa.concat_arrays(
            [encoded, self.ids.take(self.places[slots[~is_miss]])]
        )
        if self.ids.nbytes + encoded.nbytes <= CACHE_BYTES:
            self.hashes = np.insert(self.hashes, slots[is_miss], unique_hashes[is_miss])
            self.places = np.insert(
                self.places, slots[is_miss], len(self.ids) + np.arange(len(encoded))
            )
            self.ids = pa.concat_arrays([self.ids, encoded])
        return combined.take(
            np.where(is_miss, is_miss.cumsum(), len(encoded) + (~is_miss).cumsum())[
                inverse
            ]
            - 1
        )

    def _encode_words(self, words: Sequence[str]) -> pa.Array:
        """Encode words in batches, delimited by a special token. Batching and skipping offsets is much faster."""
        ids = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            text = _WORD_END.join([*words[start : start + _WORDS_PER_CALL], ""])
            ids += self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, np.int32)
        word_ends = np.flatnonzero(ids == self.tokenizer.token_to_id(_WORD_END))
        return to_binary_column(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        ).cast(pa.large_binary())


def _concat_word_token_ids(
    encoded: pa.Array, words: EncodedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the words' token ids in text order and return them with per-text offsets."""
    ordered_ids = encoded.take(words.codes)
    token_offsets = lengths_to_offsets(pc.binary_length(ordered_ids).to_numpy()) // 4
    return (
        np.frombuffer(ordered_ids.buffers()[2] or b"", np.int32, token_offsets[-1]),
        token_offsets[words.offsets],
    )


def _normalize_spellings(words: pa.Array) -> pa.Array:
    """Normalize `Word,` to `word ,`, which has the same token ids. Non-alphabetic words are left to the tokenizer."""
    normalized = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ",", " ,"), ".", " ."
    )
    return pc.if_else(
        pc.match_substring_regex(words, "^[A-Za-zß-öø-ÿ]+[.,]?$"), normalized, words
    )


def _decode_texts(texts: pa.Array) -> list[str]:
    encoded = texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in encoded]
