"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from pyspark.sql import functions as F

from shelfwork.llm.corpus import SCHEMAS, WORD, create_small_dataframe

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "row",
    "size",
    "shard",
    "node",
    "score",
    "found",
    "point",
    "id",
    "count",
    "dropped_lines",
    "a.b",
)
SYLLABLES = {
    "en": "th er on an re he in ed nd ing wh ly".split(),
    "fr": "é ou eau que ier è ai le oi ç ment tre".split(),
    "de": "sch ung ü ei ch ge ß keit ver au lich ö".split(),
}


def generate_text(seed, num_words, language="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def words_of(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def make_document(doc_id, text, lang="en", source="web"):
    return doc_id, text, lang, source, text and len(text) or None


EDGE_CASE_ROWS = [
    (None, None, None, None, None),
    make_document(None, generate_text("no id", 30)),
    make_document(-1, None),
    make_document(-2, "", source=None),
    make_document(-3, " \t\r\n\x0b\x0c", lang=None),
    make_document(-4, "1234 ... 56"),
    make_document(-5, generate_text("long", 60_000), source=None),
    make_document(-6, "Ünï cödé 😀 é\x00 İ <|endoftext|>"),
    *[make_document(-7, generate_text("repeated row", 40))] * 2,
    make_document(-7, generate_text("repeated id", 40)),
]


def frame(spark, rows, add_conflicts=True):
    documents = create_small_dataframe(spark, rows, SCHEMAS["documents"]).coalesce(3)
    return (
        documents.withColumns(
            {name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES}
        )
        if add_conflicts
        else documents
    )
