"""Predefined queries over a directory containing the Parquet tables of a corpus.

The tables are ``documents``, ``benchmark``, ``pages`` and ``conversations``. Tokenizer files are
loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    try_element_at,
)

from grouplect.llm import warc
from grouplect.llm.chat import format_conversations
from grouplect.llm.decontamination import find_contamination
from grouplect.llm.language_model import score_documents, train_language_model
from grouplect.llm.near_dedup import SimilarityConfig, find_near_duplicate_clusters
from grouplect.llm.packing import pack_documents
from grouplect.llm.quality import assess_quality
from grouplect.llm.substring_dedup import remove_repeated_substrings
from grouplect.llm.token_counts import count_tokens
from grouplect.llm.token_shards import read_token_shards, write_token_shards
from grouplect.storage.scratch import create_scratch_folder

COUNTING_TOKENIZER = "piece_bpe_32k.model"
SHARD_TOKENIZER = "word_bpe_49k.json"
SHARD_END_ID = 1
TOKEN_LIMIT = 4096
SEQUENCE_TOKENS = 2048
NEAR_DUPLICATE_CONFIG = SimilarityConfig(shingle_words=3, threshold=0.85)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents by token count plus one EOS token. Exact duplicates form a cluster."""
    return pack_documents(_build_packing_input(docs, tokenizer_dir), SEQUENCE_TOKENS)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences.

    Near duplicates form a cluster, as do identical texts that contain no words.
    """
    docs = read_table(spark, data_dir, "documents")
    # Fall back to the text hash when doc_id is null, so that those rows are clustered too.
    keyed_df = docs.selectExpr(
        "coalesce(bigint(doc_id), xxhash64(text)) AS doc_id", "text"
    )
    clusters_df = find_near_duplicate_clusters(keyed_df, NEAR_DUPLICATE_CONFIG).where(
        "n_shingles > 0"
    )
    lengths_df = (
        _build_packing_input(docs, tokenizer_dir)
        .withColumn("name", coalesce(col("doc_id").cast("bigint"), "cluster"))
        .join(
            clusters_df.selectExpr("doc_id AS name", "component_id").distinct(),
            "name",
            "left",
        )
        .withColumn("cluster", coalesce("component_id", "cluster"))
    )
    return pack_documents(lengths_df, SEQUENCE_TOKENS)


def archived_pages(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the pages to WARC files and read back each page's record."""
    location = location or create_scratch_folder(spark, "crawl")
    warc.write_archives(read_table(spark, data_dir, "pages"), f"{location}/archives")
    page_id = try_element_at("fields", lit(warc.PAGE_ID_FIELD.lower())).cast("bigint")
    entries_df = warc.scan_archives(spark, f"{location}/archives").withColumns(
        {"page_id": page_id, "payload_bytes": length("payload").cast("bigint")}
    )
    records_df = warc.quarantine_gaps(entries_df.drop("payload"), f"{location}/gaps")
    return warc.resolve_revisits(records_df, "page_id", "payload_bytes").select(
        "page_id",
        coalesce("original.payload_bytes", "payload_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        col("original.page_id").alias("refers_to"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the token limit."""
    docs = read_table(spark, data_dir, "documents")
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    counts_df = count_tokens(
        docs, _resolve_tokenizer_path(tokenizer_dir, COUNTING_TOKENIZER)
    )
    return counts_df.select(
        "doc_id", "n_bytes", "n_tokens", over_limit, "n_whole_tokens"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and digest of the matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication counts and a digest of the remaining bytes."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (3-word shingles, Jaccard threshold 0.85)."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_clusters(docs, NEAR_DUPLICATE_CONFIG)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics, removed line counts and ``kept`` flag."""
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_punctuation_lines",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "lost_chars",
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on a 90% split of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model = train_language_model(docs.where(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
        "mean_depth",
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as reply chains with quoted text removed."""
    return format_conversations(read_table(spark, data_dir, "conversations"))


def sharded_tokens(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the documents to token shards and read back each document's offset and checksum."""
    location = location or create_scratch_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, SHARD_TOKENIZER)
    write_token_shards(docs, location, tokenizer_path, SHARD_END_ID)
    return read_token_shards(spark, location).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def _build_packing_input(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    counts_df = count_tokens(
        docs, _resolve_tokenizer_path(tokenizer_dir, COUNTING_TOKENIZER)
    )
    return counts_df.selectExpr(
        "doc_id", "n_tokens + 1 AS n_tokens", "source", "xxhash64(text) AS cluster"
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    """Return the tokenizer's URI. A path without a scheme is treated as local to the driver."""
    path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{filename}"
    return path if ":/" in path else f"file:{os.path.abspath(path)}"
