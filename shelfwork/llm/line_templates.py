"""Boilerplate line removal, including lines that differ only by a date, name or counter.

Lines are parsed like log messages using a fixed-depth tree (He et al., "Drain", 2017), but with frequency counts so
that the result is independent of line order. Duplicate texts, and duplicate lines within a text, are counted once.

1. Mask digit sequences in lines that contain a letter. Assign each line to a *leaf* by token count and leading tokens.
2. Treat the remaining tokens that contain a letter as *fields*. A field is *constant* if enough lines in the leaf have
   the same token at that position.
3. Identify each line's template by its *core*, its most frequent constants, since names also become constants in a
   large corpus. Cores shared by enough lines become templates. Then recount the unmatched lines on their own, because
   the variable values of a large template can be more frequent than the fixed tokens of a small one.
4. Assign each remaining line to the largest template whose consensus constants it shares enough of to form a core.
   Any line still unmatched becomes its own template.

The algorithm uses only DataFrame expressions and a fixed number of passes. Lines are shuffled as hashes. Only one
example of each masked line is tokenized, and only if its leaf is frequent and contains other distinct lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwork.llm.corpus import join_document_results, document_key
from shelfwork.operators.joins import broadcast_if_small, lookup_join
from shelfwork.sources.workspace import materialize_as_table

_LETTER = r"\p{L}"


@dataclass(frozen=True)
class TemplateConfig:
    """Configuration for line template mining.

    A template is *recurring* if it appears in at least `min_documents` distinct texts. The same threshold, in lines,
    applies to constants and cores. `similarity` is the fraction of a line's fields that form its core. In larger
    corpora, more unrelated lines share a leaf and must be tokenized; increase `leading_tokens` by one to offset this.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.6

    def __post_init__(self) -> None:
        if (
            self.min_documents < 2
            or self.leading_tokens < 1
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "a tree needs min_documents >= 2, leading_tokens >= 1 and a similarity in (0, 1]"
            )


def drop_template_lines(
    documents: DataFrame,
    config: TemplateConfig = TemplateConfig(),
    keep_first: bool = False,
) -> DataFrame:
    """Remove lines matching a recurring template from `text` and record their zero-based indices in `dropped_lines`.

    Duplicate texts, including duplicate rows, count once and have the same lines removed, so they remain duplicates.
    With `keep_first`, each template is retained in the text with the smallest doc_id (nulls first). Lines are split on
    line feeds, and lines without letters only match verbatim. Every row is returned: null texts and blank lines are
    preserved, and a text with all lines removed becomes an empty string. Empty input returns no rows. An existing
    dropped_lines column is overwritten; no other column names conflict. Very long texts need a few times their size
    in task memory.
    """
    lines = materialize_as_table(_parse_lines(documents, config))
    leaf_stats = lines.groupBy("leaf").agg(
        F.count("*").alias("lines"), (F.min("shape") < F.max("shape")).alias("varied")
    )
    frequent_leaves = leaf_stats.where(F.col("lines") >= config.min_documents).drop(
        "lines"
    )
    lines = materialize_as_table(_look_up(lines, frequent_leaves, "leaf"))

    assignments = _assign_templates(
        _aggregate_patterns(documents, lines.where("varied"), config), config
    )
    templated = _look_up(lines, assignments, "shape", "left").withColumn(
        "template", F.coalesce("template", "shape")
    )
    template_texts = templated.groupBy("template", "key.text_hash").agg(
        F.min("key").alias("key")
    )
    template_stats = template_texts.groupBy("template").agg(
        F.count("*").alias("texts"), F.min("key")["text_hash"].alias("first")
    )
    lines_to_drop = _look_up(
        templated,
        template_stats.where(F.col("texts") >= config.min_documents),
        "template",
    )
    if keep_first:
        lines_to_drop = lines_to_drop.where(F.col("key.text_hash") != F.col("first"))
    dropped_indices = lines_to_drop.groupBy("key").agg(
        F.sort_array(F.collect_set("line_no")).alias("dropped_lines")
    )
    return _remove_dropped_lines(join_document_results(documents, dropped_indices))


def masked(line: Column) -> Column:
    """Normalize whitespace and, if the line contains a letter, replace each digit sequence with a single 0."""
    collapsed = F.when(
        line.rlike(r"[\x09-\x0D]") | line.contains("  "),
        F.regexp_replace(line, r"\s+", " "),
    )
    normalized = F.trim(collapsed.otherwise(line))
    return F.when(
        line.rlike("[0-9]") & line.rlike(_LETTER),
        F.regexp_replace(normalized, "[0-9]+", "0"),
    ).otherwise(normalized)


def _parse_lines(documents: DataFrame, config: TemplateConfig) -> DataFrame:
    """Assign each non-blank line to a `leaf`. `shape` is the hash of the full masked line."""
    keyed = documents.select(document_key().alias("key"), "text")
    lines = keyed.select(
        "key",
        F.posexplode(F.transform(F.split("text", "\n"), masked)).alias(
            "line_no", "line"
        ),
    )
    n_spaces = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" ")))
    leaf = F.xxhash64(n_spaces, F.substring_index("line", " ", config.leading_tokens))
    return lines.where("line != ''").select(
        "key", "line_no", leaf.alias("leaf"), F.xxhash64("line").alias("shape")
    )


def _aggregate_patterns(
    documents: DataFrame, lines: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Return (shape, texts, fields, needed) for each shape. Each field is a hash of (leaf, position, token)."""
    shapes_per_text = lines.groupBy("leaf", "shape", "key.text_hash").agg(
        F.min(F.struct("key", "line_no")).alias("example")
    )
    shapes = shapes_per_text.groupBy("leaf", "shape").agg(
        F.count("*").alias("texts"), F.min("example").alias("example")
    )
    example_refs = F.collect_list(
        F.struct("leaf", "shape", "texts", "example.line_no")
    ).alias("wanted")
    joined = join_document_results(
        documents.select("doc_id", "text"),
        shapes.groupBy("example.key").agg(example_refs),
    )
    split_texts = joined.where("wanted IS NOT NULL").select(
        F.split("text", "\n").alias("lines"), "wanted"
    )
    with_text = F.transform(
        "wanted", lambda line: line.withField("line", F.col("lines")[line["line_no"]])
    )
    examples = split_texts.select(F.inline(with_text)).distinct()

    def hash_field(token: Column, position: Column) -> Column:
        return F.when(
            (position >= config.leading_tokens) & token.rlike(_LETTER),
            F.xxhash64("leaf", position, token),
        )

    fields = F.array_compact(
        F.transform(F.split(masked(F.col("line")), " "), hash_field)
    )
    core_size = F.ceil(
        F.size("fields") * F.lit(config.similarity).cast("decimal(7,6)")
    ).cast("int")
    return materialize_as_table(
        examples.select("shape", "texts", fields.alias("fields"))
    ).withColumn("needed", core_size)


def _assign_templates(patterns: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return (shape, template) for shapes that have a frequent core or, failing that, are similar to a template."""
    patterns = _rank_constants(patterns, config)
    matched = _find_frequent_templates(patterns, config)
    matched = matched.union(
        _find_frequent_templates(
            _rank_constants(patterns.join(matched, "shape", "left_anti"), config),
            config,
        )
    )
    consensus_forms = materialize_as_table(
        _compute_consensus_forms(patterns.join(matched, "shape"))
    )
    return matched.drop("size").union(
        _match_rare_patterns(
            patterns.join(matched, "shape", "left_anti"), consensus_forms
        )
    )


def _rank_constants(patterns: DataFrame, config: TemplateConfig) -> DataFrame:
    """Filter `fields` to constants, sorted by descending frequency then position. Drop shapes with too few."""
    fields = patterns.select(
        "shape", "texts", "needed", F.posexplode("fields").alias("place", "field")
    )
    constants = (
        fields.groupBy("field")
        .agg(F.sum("texts").alias("lines"))
        .where(F.col("lines") >= config.min_documents)
    )
    ranked_fields = F.sort_array(
        F.collect_list(F.struct(-F.col("lines"), "place", "field"))
    )["field"].alias("fields")
    shapes = (
        _look_up(fields, constants, "field")
        .groupBy("shape", "texts", "needed")
        .agg(ranked_fields)
    )
    return materialize_as_table(shapes.where(F.size("fields") >= F.col("needed")))


def _find_frequent_templates(patterns: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return (shape, template, size) for shapes whose core has a line count (`size`) of at least `min_documents`."""
    cores = patterns.withColumn(
        "template", F.xxhash64(F.sort_array(F.slice("fields", 1, F.col("needed"))))
    )
    template_sizes = (
        cores.groupBy("template")
        .agg(F.sum("texts").alias("size"))
        .where(F.col("size") >= config.min_documents)
    )
    return materialize_as_table(
        lookup_join(cores.select("shape", "template"), template_sizes, ["template"])
    )


def _compute_consensus_forms(matched_patterns: DataFrame) -> DataFrame:
    """Return (template, size, form), where `form` lists the constants found in more than half of a template's lines.

    All other positions are treated as variable.
    """
    fields = matched_patterns.select(
        "template", "size", "texts", F.explode("fields").alias("field")
    )
    majority_fields = (
        fields.groupBy("template", "size", "field")
        .agg(F.sum("texts").alias("lines"))
        .where("2 * lines > size")
    )
    return majority_fields.groupBy("template", "size").agg(
        F.collect_list("field").alias("form")
    )


def _match_rare_patterns(
    rare_patterns: DataFrame, consensus_forms: DataFrame
) -> DataFrame:
    """Return (shape, template), matching each shape to the largest template whose form shares `needed` constants.

    Uses prefix filtering: a matching form must contain one of the shape's rarest constants, from rank `needed` onward.
    The largest candidate almost always matches, so the others are checked only for shapes where it fails.
    """

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        pairs = lookup_join(
            candidates.select("shape", "template")
            .distinct()
            .join(rare_patterns, "shape"),
            consensus_forms,
            ["template"],
        )
        return (
            pairs.where("size(array_intersect(fields, form)) >= needed")
            .groupBy("shape")
            .agg(largest_template)
        )

    largest_template = F.max_by("template", F.struct("size", "template")).alias(
        "template"
    )
    probes = rare_patterns.select(
        "shape",
        F.explode(F.slice("fields", F.col("needed"), F.size("fields"))).alias("field"),
    )
    inverted_index = consensus_forms.select(
        "template", "size", F.explode("form").alias("field")
    )
    largest_by_field = inverted_index.groupBy("field").agg(
        largest_template, F.max("size").alias("size")
    )
    matched = materialize_as_table(
        verify_candidates(
            lookup_join(probes, largest_by_field, ["field"])
            .groupBy("shape")
            .agg(largest_template)
        )
    )
    return matched.union(
        verify_candidates(
            lookup_join(
                probes.join(matched, "shape", "left_anti"), inverted_index, ["field"]
            )
        )
    )


def _look_up(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table, materializing the table first so a small one can be broadcast to avoid a shuffle."""
    return lookup_join(
        df, broadcast_if_small(materialize_as_table(lookup_df)), [join_key], how
    )


def _remove_dropped_lines(documents: DataFrame) -> DataFrame:
    """Remove `dropped_lines` from `text`. Only affected texts are rebuilt, in time linear in their length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped_lines")
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    # Pass the lines as a lambda argument so the text is split once rather than once per line.
    rebuilt = F.transform(F.array(F.split("text", "\n")), join_remaining_lines)[0]
    text = F.when(F.col("dropped_lines").isNull(), F.col("text")).otherwise(rebuilt)
    return documents.withColumns(
        {"text": text, "dropped_lines": F.coalesce("dropped_lines", F.array())}
    )
