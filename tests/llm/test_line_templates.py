"""Tests for boilerplate removal, using synthetic template lines."""

import random
import re
from collections import Counter, defaultdict
from itertools import product

import pytest

from shelfwork.llm.corpus import WORD, read_corpus_table
from shelfwork.llm.line_templates import TemplateConfig, drop_template_lines
from shelfwork.operators import joins
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    make_document,
    frame,
    generate_text,
)
from tests.support import assert_rows, get_executed_plan, settings

NAMES = "ann bob cyd dee eve fay".split()
PASSAGE = generate_text("passage", 60)


def generate_bylines(count, suffix, names=100):
    rng = random.Random(suffix)
    name_pool = ["".join(letters) for letters in product("ABCDEFGHIJ", "aeiouyklmn")][
        :names
    ]
    return [
        f"Posted by {rng.choice(name_pool)} {rng.choice(name_pool)} {suffix}"
        for _ in range(count)
    ]


def get_retained_texts(spark, texts, **options):
    documents_df = frame(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )
    return [
        row.text
        for row in drop_template_lines(documents_df, **options)
        .where("text != ''")
        .sort("doc_id")
        .collect()
    ]


def tokens_of(line):
    return tuple(
        re.findall(
            WORD, re.sub("[0-9]+", "0", line) if any(map(str.isalpha, line)) else line
        )
    )


def find_template_lines(texts):
    """Return the tokenized lines whose template occurs in at least five distinct texts (sequential reference parser)."""
    texts_by_line = defaultdict(set)
    assignments = {}
    templates_by_leaf = defaultdict(list)
    for text in set(texts):
        for line in filter(None, map(tokens_of, text.split("\n"))):
            texts_by_line[line].add(text)
    fields_by_line = {
        line: [
            (len(line), line[:2], *field)
            for field in enumerate(line[2:])
            if any(map(str.isalpha, field[1]))
        ]
        for line in texts_by_line
    }
    min_matches = {
        line: -(-3 * len(fields) // 5) for line, fields in fields_by_line.items()
    }

    def count_support(values_by_line):
        return Counter(
            value
            for line, values in values_by_line.items()
            for value in values * len(texts_by_line[line])
        )

    def assign_templates(candidate_fields):
        counts = count_support(candidate_fields)
        ranked = {
            line: [field for field in fields if counts[field] >= 5]
            for line, fields in candidate_fields.items()
        }
        ranked = {
            line: sorted(fields, key=counts.get, reverse=True)
            for line, fields in ranked.items()
        }
        signatures = {
            line: [frozenset(fields[: min_matches[line]])]
            for line, fields in ranked.items()
            if len(fields) >= min_matches[line] > 0
        }
        signature_counts = count_support(signatures)
        assignments.update(
            {
                line: signature
                for line, (signature,) in signatures.items()
                if signature_counts[signature] >= 5
            }
        )
        return {line: ranked[line] for line in signatures}

    constant_fields = assign_templates(fields_by_line)
    assign_templates(
        {
            line: fields
            for line, fields in constant_fields.items()
            if line not in assignments
        }
    )
    for signature in set(assignments.values()):
        counts = count_support(
            {
                line: constant_fields[line]
                for line in assignments
                if assignments[line] == signature
            }
        )
        support = counts[min(signature)]
        templates_by_leaf[min(signature)[:2]].append(
            (
                {field for field, count in counts.items() if 2 * count > support},
                support,
                signature,
            )
        )
    for line in constant_fields.keys() - assignments.keys():
        for template_fields, _, signature in sorted(
            templates_by_leaf[len(line), line[:2]], key=lambda template: template[1]
        ):
            if (
                len(template_fields.intersection(constant_fields[line]))
                >= min_matches[line]
            ):
                assignments[line] = signature
    occurrences = {
        (assignments.get(line, line), text)
        for line in texts_by_line
        for text in texts_by_line[line]
    }
    document_frequency = Counter(template for template, _ in occurrences)
    return {
        line
        for line in texts_by_line
        if document_frequency[assignments.get(line, line)] >= 5
    }


def test_dropped_lines_match_reference_parser(spark, sample_dir):
    rng, rows = (
        random.Random(0),
        read_corpus_table(spark, sample_dir, "documents").collect(),
    )
    templates = [
        f"Filed under {generate_text(i, 6 + i % 3)} no. 7".split() for i in range(14)
    ]

    def generate_variant():
        words = rng.choices(templates, [1 / (1 + i) ** 1.5 for i in range(14)])[0]
        return " ".join(
            word if rng.random() < 0.8 else rng.choice([*NAMES, "12", "x9"])
            for word in words
        )

    rows += [
        *EDGE_CASE_ROWS,
        *(
            make_document(
                5000 + n, "\n".join(generate_variant() for _ in range(n % 3 + 1))
            )
            for n in range(200)
        ),
    ]
    template_lines = find_template_lines(row[1] or "" for row in rows)
    document_lines = [
        (row[0], enumerate(map(tokens_of, (row[1] or "").split("\n")))) for row in rows
    ]
    expected = [
        (doc_id, line_number)
        for doc_id, lines in document_lines
        for line_number, line in lines
        if line in template_lines
    ]
    assert_rows(
        drop_template_lines(frame(spark, rows)).selectExpr(
            "doc_id", "explode(dropped_lines)"
        ),
        expected,
    )


def test_drops_only_recurring_template_lines(spark):
    cases = []
    for i, name in enumerate(NAMES):
        lines = [
            (f"Updated {i}-01-2024 at 0{i}:00", False),
            (generate_text(name, 20), True),
            (f" Posted  by\t{name} in the general forum\r", False),
            ("", True),
            (f"Posted by {generate_text(i, 5)}", True),
            (PASSAGE if i else f"{PASSAGE}-edited", False),
            ("Seen in only four documents" if i < 4 else generate_text(-i, 9), True),
        ]
        cases.append(
            (
                i,
                *(
                    "\n".join(
                        line
                        for line, is_retained in lines
                        if is_retained or include_all
                    )
                    for include_all in (True, False)
                ),
            )
        )
    cases.append((10, "Posted by gus in the special forum", ""))
    cases.append((11, *["\n".join(["Repeated inside one document"] * 9)] * 2))
    cases += [
        (row[0], row[1], row[1])
        for row in [*EDGE_CASE_ROWS, *[make_document(12, "A repeated row")] * 6]
    ]

    cleaned_df = drop_template_lines(
        frame(spark, [make_document(doc_id, text) for doc_id, text, _ in cases])
    )
    assert_rows(
        cleaned_df.select("doc_id", "text"),
        [(doc_id, text) for doc_id, _, text in cases],
    )
    first_row = cleaned_df.where("doc_id = 0").first()
    assert first_row.dropped_lines == [0, 2, 5] and all(
        first_row[name] == "mine"
        for name in set(CONFLICTING_COLUMN_NAMES) - {"dropped_lines"}
    )
    assert "Python" not in get_executed_plan(cleaned_df)


def test_keep_first_retains_template_in_first_document_with_broadcast_disabled(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    documents_df = frame(
        spark,
        [
            make_document(doc_id, f"Page {doc_id} of 3\n{PASSAGE}")
            for doc_id in (3, 1, 2)
        ],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        cleaned_df = drop_template_lines(
            documents_df, TemplateConfig(min_documents=3), keep_first=True
        )
        assert_rows(
            cleaned_df.select("doc_id", "text"),
            [(1, f"Page 1 of 3\n{PASSAGE}"), (2, ""), (3, "")],
        )


def test_variants_match_either_of_two_templates_in_same_leaf(spark):
    prefix = "This article is part of our series"
    texts = [f"{prefix} about modern art in Spain{' ' * i}" for i in range(50)]
    texts += [f"{prefix} on {word} cooking at home" for word in [*NAMES, "gus", "hal"]]
    texts += [
        f"{prefix} about modern art in Italy",
        f"{prefix} on slow cooking at work",
    ]
    texts += ["This article was part of our list about modern art from Italy"]
    texts += ["This article was part of our list on slow cooking at work"]
    unmatched_text = f"{prefix} about slow walks at night".replace(
        "is part", "was part"
    )
    assert get_retained_texts(spark, [*texts, unmatched_text]) == [unmatched_text]


@pytest.mark.parametrize("count", [50, 2_000, 20_000])
def test_template_with_two_variable_fields_is_not_split_at_any_corpus_size(
    spark, count
):
    texts = generate_bylines(count, "in the general forum")
    assert get_retained_texts(spark, texts, keep_first=True) == texts[:1] * texts.count(
        texts[0]
    )


def test_detects_rare_templates_with_frequent_field_values(spark):
    groups = [generate_bylines(2_000, "in the general forum", names=20)]
    groups += [
        generate_bylines(12, f"via-{name} the {name} {name}-blog", names=20)
        for name in NAMES
    ]
    first_texts_with_duplicates = [
        text for texts in groups for text in texts if text == texts[0]
    ]
    assert (
        get_retained_texts(spark, sum(groups, []), keep_first=True)
        == first_texts_with_duplicates
    )


def test_retains_unrelated_lines_with_numbers_and_lines_of_duplicate_documents(spark):
    cjk_texts = [
        "今天有3个人来了",
        "这本书卖25元",
        "会議は10時に始まる",
        "他住在7号楼",
        "駅まで5分です",
        "明天是第2天",
    ]
    numeric_texts = [
        f"{n} {n + 11} {3 * n}.5 {7 * n} {name}"
        for n, name in enumerate(["", ""] * 3 + NAMES)
    ]
    duplicates = [f"{PASSAGE}\nA short line"] * 9 + [
        f"{generate_text('long', 80)}\n{generate_text(n, 9)}" for n in range(4)
    ]
    assert get_retained_texts(spark, [*cjk_texts, *numeric_texts, *duplicates]) == [
        *cjk_texts,
        *numeric_texts,
        *duplicates,
    ]


def test_empty_input_and_invalid_config(spark):
    assert_rows(drop_template_lines(frame(spark, [])), [])
    with pytest.raises(ValueError, match="min_documents"):
        TemplateConfig(min_documents=1)
