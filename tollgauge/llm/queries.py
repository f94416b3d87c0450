"""Queries that run each operator on a corpus directory and return one row of metrics and digests per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, sort_array

from tollgauge.llm.bpe import encode_and_decode
from tollgauge.llm.decontamination import find_contamination
from tollgauge.llm.language_id import identify_languages, train_language_model
from tollgauge.llm.licenses import scan_licenses
from tollgauge.llm.line_dedup import remove_repeated_lines
from tollgauge.llm.near_dedup import SimilarityConfig, near_duplicate_groups
from tollgauge.llm.quality_classifier import score_quality
from tollgauge.llm.quality_rules import apply_quality_rules, fit_likelihood_ratios
from tollgauge.llm.sharding import assign_shards, rendezvous_shard
from tollgauge.llm.suffix_dedup import remove_repeated_strings
from tollgauge.llm.tables import (
    in_fold,
    train_quality_from_labels,
    load_codec,
    is_quality_holdout,
    read_quality_labels,
    read_table,
)
from tollgauge.llm.workers import text_bytes
from tollgauge.operators.relational import join_aggregate
from tollgauge.workspace import materialize


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _array_digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove three-line windows that occur earlier in the corpus, and return each text with its removal counts."""
    deduped_df = remove_repeated_lines(_read_texts(spark, data_dir))
    return deduped_df.selectExpr(
        "doc_id", "n_removed_lines", "bigint(size(removed_lines)) AS n_spans", "text"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.8 on word bigrams."""
    return near_duplicate_groups(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=2)
    ).drop("text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and summarize the matching benchmark items."""
    contamination_df = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    items_digest = _array_digest(
        sort_array(col("item_ids").cast("array<string>"))
    ).alias("items_sha256")
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", n_items, items_digest, "contaminated"
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token ids and the decoded text."""
    return encode_and_decode(
        _read_texts(spark, data_dir), load_codec(tokenizer_dir)
    ).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _array_digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence and a comma-separated list of all detected licences."""
    licenses_df = scan_licenses(_read_texts(spark, data_dir))
    return licenses_df.selectExpr(
        "doc_id", "license", "dice", "array_join(licenses, ',') AS licenses"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one fifth of the corpus from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(0, 5).alias("held_out"), "text", "lang"
    )
    model = train_language_model(docs.filter("doc_id IS NOT NULL AND NOT held_out"))
    return identify_languages(docs, model).drop("text", "lang")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and flags, using documents labelled as good as the trusted corpus."""
    docs = _read_texts(spark, data_dir)
    trusted_ids_df = materialize(
        read_quality_labels(spark, data_dir).filter("quality = 1").select("doc_id")
    )
    scored_df = apply_quality_rules(
        docs,
        fit_likelihood_ratios(docs, join_aggregate(docs, trusted_ids_df, ["doc_id"])),
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "log_ratio")


def repeated_strings(
    spark: SparkSession, data_dir: str, keep_first: bool = False
) -> DataFrame:
    """Return per-document statistics from removing 400-byte substrings that occur more than once in the corpus."""
    deduped_df = remove_repeated_strings(
        _read_texts(spark, data_dir), keep_first=keep_first
    )
    summary_exprs = (
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
    return deduped_df.selectExpr("doc_id", "n_bytes", "n_removed", *summary_exprs)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels from training."""
    docs = _read_texts(spark, data_dir).withColumn("held_out", is_quality_holdout())
    return score_quality(docs, train_quality_from_labels(docs, data_dir)).drop("text")


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 24
) -> DataFrame:
    """Return each document's shard and slot under equal weights, and its shard after scaling out by one.

    Record size is the text length in bytes plus 8 for the id. `law` is always "key", meaning that the shard
    depends only on the id and the shard count.
    """
    size = length(text_bytes()).cast("long") + 8
    records_df = _read_texts(spark, data_dir).select(
        "doc_id",
        size.alias("size"),
        crc32(text_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
    )
    scaled_out_shard = rendezvous_shard(col("doc_id"), [1.0] * (shards + 1))
    return assign_shards(records_df, [1.0] * shards).withColumn(
        "grown_shard", scaled_out_shard
    )
