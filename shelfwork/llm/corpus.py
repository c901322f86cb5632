"""Corpus table schemas and conventions shared by all operators.

A *word* is a sequence of characters other than ASCII whitespace. Null text is treated as empty. Operators that add
columns overwrite input columns with the same names and leave all other columns unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwork.llm.batches import with_memory_release
from shelfwork.operators.bloom import BloomFilter
from shelfwork.operators.joins import is_broadcastable, estimate_size_bytes
from shelfwork.session import ARROW_BATCH_SETTING, SETTINGS
from shelfwork.sources import folders
from shelfwork.sources.tables import get_table_path
from shelfwork.sources.workspace import materialize_as_table

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# Spark's default minimum size for file splits.
_SPLIT_BYTES = 4 * 1024**2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the declared columns of a corpus table, repartitioning if its input splits would leave most cores idle."""
    columns = [field.split()[0] for field in SCHEMAS[name].split(", ")]
    path = get_table_path(data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.parquet(path).select(columns)
    disk_usage = folders.usage(spark, path)
    num_splits = max(disk_usage["files"], disk_usage["bytes"] / _SPLIT_BYTES)
    return (
        df if num_splits > parallelism / 2 else df.repartition(parallelism, columns[0])
    )


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def word_count() -> Column:
    """Count the words in the `text` column."""
    return F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")


def document_key() -> Column:
    """Build a join key from id and text hash, so null and repeated ids match correctly. Duplicates share a key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def join_document_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join documents to a narrow results table with at most one row per `key` (see `document_key`).

    Small results are broadcast to avoid shuffling text. Otherwise, a bounded Bloom filter on the result keys lets
    unmatched documents bypass the join, so only possible matches are shuffled.
    """
    added_columns = [name for name in results.columns if name != "key"]
    results = materialize_as_table(results)
    keyed = documents.drop(*added_columns).select(
        F.struct("*").alias("row"), document_key().alias("key")
    )
    if is_broadcastable(estimate_size_bytes(results)):
        return unpack_row_struct(
            keyed.join(F.broadcast(results), "key", "left"), documents, *added_columns
        )
    flagged = BloomFilter.of(results.select("key")).flag(keyed, "is_hit")
    joined = flagged.where("is_hit").join(results, "key", "left")
    return unpack_row_struct(
        joined.unionByName(flagged.where("NOT is_hit"), allowMissingColumns=True),
        documents,
        *added_columns,
    )


def unpack_row_struct(
    df: DataFrame, original: DataFrame, *added_columns: str
) -> DataFrame:
    """Unpack the columns of `original` from the `row` struct, where they were nested to avoid name collisions."""
    return df.select(
        *(
            F.col("row")[name].alias(name)
            for name in original.drop(*added_columns).columns
        ),
        *added_columns,
    )


def map_texts(
    documents: DataFrame,
    keep_columns: Sequence[str],
    added_schema: str,
    func: Callable[[Iterator], Iterator],
) -> DataFrame:
    """Apply `func` to the texts and return `keep_columns` plus the columns in `added_schema`.

    `func` maps Arrow batches of (row, text) to batches containing the unchanged `row` and the added columns.
    """
    wrapped = documents.select(
        F.struct(*(f"`{name}`" for name in keep_columns)).alias("row"), "text"
    )
    fields = StructType.fromDDL(added_schema)
    mapped = map_batches(wrapped, func, StructType([wrapped.schema["row"], *fields]))
    return unpack_row_struct(mapped, wrapped.select("row.*"), *fields.names)


def map_batches(
    df: DataFrame, func: Callable[[Iterator], Iterator], schema: StructType | str
) -> DataFrame:
    """Run `mapInArrow` with a low memory footprint.

    Sessions from `build_session` already limit the Arrow batch size. Any other session without a limit gets the same
    one. The setting is never restored, because Spark only reads it when the result is evaluated.
    """
    if df.sparkSession.conf.get(ARROW_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(ARROW_BATCH_SETTING, SETTINGS[ARROW_BATCH_SETTING])
    return df.mapInArrow(with_memory_release(func), schema)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame that Spark can read without starting Python workers."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash columns to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(2**53)) / 2**53
