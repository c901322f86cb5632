"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All stages except the last
return the `documents` schema. Extra columns are dropped, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.llm.corpus import DOCUMENT_COLUMNS, WORD, read_corpus_table
from shelfwork.llm.jaccard_join import drop_near_duplicates
from shelfwork.llm.jobs import WINDOW, rotating_weights, tokenize_documents
from shelfwork.llm.language import fit_languages, identify_language
from shelfwork.llm.line_templates import drop_template_lines
from shelfwork.llm.mixing import MixConfig, build_mixed_documents
from shelfwork.llm.packing import pack_pieces
from shelfwork.sources.workspace import materialize_as_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match no labelled language or contain no letters, and fill null `lang` with the prediction.

    Duplicate rows get the same result. If no rows are labelled, every document containing a letter is kept as `und`.
    """
    classified = identify_language(docs, fit_languages(docs), keep=DOCUMENT_COLUMNS)
    return (
        classified.where("NOT rejected")
        .withColumn("lang", F.coalesce("lang", "lang_pred"))
        .select(*DOCUMENT_COLUMNS)
    )


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove recurring lines from all but the first document containing them, and drop documents emptied as a result.

    Null and blank texts pass through unchanged. Duplicate texts and rows stay identical for the next stage to remove.
    """
    cleaned = drop_template_lines(docs.select(*DOCUMENT_COLUMNS), keep_first=True)
    return _recompute_n_chars(
        cleaned.where((F.size("dropped_lines") == 0) | F.col("text").rlike(WORD))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Duplicate rows form a cluster, as do all blank texts."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled rows keep their doc_id; texts without words are excluded."""
    return _recompute_n_chars(
        build_mixed_documents(
            docs.select(*DOCUMENT_COLUMNS), MixConfig(rotating_weights)
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into chunks with ids, sequence and offset. Null text yields only EOS."""
    return pack_pieces(tokenize_documents(docs), WINDOW)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet in the shared workspace."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
