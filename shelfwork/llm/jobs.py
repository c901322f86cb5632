"""Jobs that run the operators on the full tables of a data directory, with production settings."""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Sequence
from datetime import date, datetime, time
from itertools import cycle

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwork.llm.byte_pairs import decode_ids, encode_texts
from shelfwork.llm.collocations import mine_collocations
from shelfwork.llm.conversation_trie import Trie, build_trie, with_end_digests
from shelfwork.llm.corpus import read_corpus_table, text_or_empty
from shelfwork.llm.digest_index import DigestIndex
from shelfwork.llm.fixity import MerkleTree, audit
from shelfwork.llm.jaccard_join import jaccard_join
from shelfwork.llm.kneser_ney import score_texts, train_model
from shelfwork.llm.language import fit_languages, identify_language
from shelfwork.llm.line_templates import drop_template_lines
from shelfwork.llm.mixing import MixConfig, Source, mix_sources
from shelfwork.llm.neighbours import build_index, nearest_neighbours
from shelfwork.llm.packing import pack_pieces
from shelfwork.llm.sharding import shard_documents
from shelfwork.llm.tokenization import tokenize_and_split, get_tokenizer_path
from shelfwork.llm.warc import write_warc
from shelfwork.sources.workspace import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
WINDOW = 4096
SHARDS = 24


def rotating_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2 and 3 to sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Tokenize and chunk documents using the production tokenizer and context window."""
    return tokenize_and_split(
        documents, get_tokenizer_path(TOKENIZER), END_ID, WINDOW, by_word=True
    )


def build_trie_report(trie: Trie) -> DataFrame:
    """Return one row per trie node, with a digest of the conversations ending there. Each byte counts as one token."""
    nodes = with_end_digests(trie.nodes(), trie.ends())
    return nodes.drop("reference").withColumnRenamed("saved_bytes", "saved_tokens")


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove recurring boilerplate lines from each document and report which lines were dropped."""
    cleaned = drop_template_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return cleaned.withColumn("n_dropped", F.size("dropped_lines"))


def archive_pages(
    spark: SparkSession, data_dir: str, *, output: str, captured_on: date
) -> DataFrame:
    """Write all pages to WARC files in a new directory and return each record's location."""
    return write_warc(
        read_corpus_table(spark, data_dir, "pages"),
        output,
        datetime.combine(captured_on, time()),
    )


def audit_replica(spark: SparkSession, trusted: str, replica: str) -> DataFrame:
    """Return the records that differ between a trusted directory of WARC files and its replica."""
    return audit(MerkleTree.build(spark, trusted), MerkleTree.build(spark, replica))


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a source mix of the same size as the corpus."""
    return mix_sources(
        _read_documents(spark, data_dir), MixConfig(rotating_weights)
    ).drop("key", "spans")


def predict_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = _read_documents(spark, data_dir).withColumn(
        "held_out", _assign_fold(4) == 2
    )
    return identify_language(
        documents,
        fit_languages(documents.where("NOT held_out")),
        keep=["doc_id", "held_out"],
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, *, index: str | None = None
) -> DataFrame:
    """Map each document to its canonical copy. Pass an `index` directory to also deduplicate against earlier runs."""
    return DigestIndex(spark, index or new_scratch_path(spark, "digests")).deduplicate(
        _read_documents(spark, data_dir)
    )


def compute_document_perplexities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model, holding out a fifth of the documents from training."""
    documents = _read_documents(spark, data_dir).withColumn(
        "held_out", _assign_fold(5) == 1
    )
    model = train_model(documents.where("NOT held_out"))
    scores = score_texts(documents, model, keep=["doc_id", "held_out"])
    baseline = F.lit(model.tokens).cast("long").alias("train_tokens"), F.col(
        "unigram_score"
    ).alias("base_score")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", *baseline, "score", "perplexity"
    )


def build_packing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum in place of its token IDs."""

    @F.arrow_udf("bigint")
    def crc32(chunks: pa.Array) -> pa.Array:
        return pa.array(
            [
                zlib.crc32(ids.astype("<u4"))
                for ids in chunks.to_numpy(zero_copy_only=False)
            ],
            pa.int64(),
        )

    chunks = tokenize_documents(_read_documents(spark, data_dir)).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pack_pieces(
        chunks.select("doc_id", "start", "length", "ids_crc32", "doc_tokens"), WINDOW
    )


def find_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose vec_id is divisible by 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(vectors), vectors.where(F.col("vec_id") % 50 == 0), k=5
    )


def build_shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in shards balanced by byte size, with a checksum in place of its text."""
    documents = _read_documents(spark, data_dir).withColumn(
        "text_crc32", F.crc32(text_or_empty())
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return shard_documents(documents, SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and number of similar documents."""
    return jaccard_join(_read_documents(spark, data_dir))


def round_trip_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the byte-level tokenizer; return digests of the IDs and decoded text."""

    @F.arrow_udf("string")
    def sha256(token_ids: pa.Array) -> pa.Array:
        id_arrays = token_ids.to_numpy(zero_copy_only=False)
        return pa.array(
            [hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in id_arrays],
            pa.string(),
        )

    tokenizer_path = get_tokenizer_path(BYTE_TOKENIZER)
    return decode_ids(
        encode_texts(_read_documents(spark, data_dir), tokenizer_path), tokenizer_path
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha256("ids").alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def rank_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 2,000 collocations per language.

    `a` is the phrase count, `l` and `r` are the counts of the left and right parts of its lowest-scoring split, and
    `n` is the language's total word count.
    """
    column_mapping = {
        "occurrences": "a",
        "first_part": "l",
        "last_part": "r",
        "lang_words": "n",
    }
    phrases = mine_collocations(_read_documents(spark, data_dir)).withColumnsRenamed(
        column_mapping
    )
    return phrases.select("lang", "rank", "phrase", *column_mapping.values(), "score")


def find_shared_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix, with the number of conversations sharing it and the tokens saved."""
    return build_trie_report(
        build_trie(read_corpus_table(spark, data_dir, "conversations"))
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % num_folds
