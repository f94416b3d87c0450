"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes a SparkSession, the output of the previous stage, and the directory containing the `labels` and
`benchmark` tables. Every stage except the last preserves its input columns, regardless of their names. Empty
input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import btrim, col, length, lit, size, struct, when

from tollgauge.llm.bpe import encode_and_decode
from tollgauge.llm.columns import WHITE_SPACE, text_or_empty
from tollgauge.llm.decontamination import drop_contaminated, find_contamination
from tollgauge.llm.line_dedup import remove_repeated_lines
from tollgauge.llm.near_dedup import drop_near_duplicates
from tollgauge.llm.quality_classifier import score_quality
from tollgauge.llm.tables import train_quality_from_labels, load_codec, read_table
from tollgauge.workspace import generate_output_path


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except `doc_id` and `text` in a struct to avoid name collisions with operator columns."""
    extra_columns = (
        _quoted_column(docs, name) for name in docs.drop("doc_id", "text").columns
    )
    return docs.select("doc_id", "text", struct(*extra_columns).alias("others"))


def _unpack_extra_columns(packed_df: DataFrame, docs: DataFrame) -> DataFrame:
    """Restore the columns of `docs` on a DataFrame derived from `_pack_extra_columns(docs)`."""
    flattened_df = packed_df.select("doc_id", "text", "others.*")
    return flattened_df.select(
        *(_quoted_column(flattened_df, name) for name in docs.columns)
    )


def _quoted_column(df: DataFrame, name: str) -> Column:
    return df[f"`{name.replace('`', '``')}`"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier. Null text is scored as empty. With no labels, all rows are kept."""
    scored_df = score_quality(
        _pack_extra_columns(docs), train_quality_from_labels(docs, sf_dir)
    )
    return _unpack_extra_columns(scored_df.filter("predicted = 1"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line windows, keeping the first occurrence, and update `n_chars`.

    Documents that become blank are dropped. Text that was already null or blank passes through unchanged.
    """
    deduped_df = remove_repeated_lines(_pack_extra_columns(docs))
    is_modified = col("n_removed_lines") > 0
    if "n_chars" in docs.columns:
        text_length = length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(is_modified, text_length).otherwise(col("others.n_chars"))
        deduped_df = deduped_df.withColumn(
            "others", col("others").withField("n_chars", n_chars)
        )
    return _unpack_extra_columns(
        deduped_df.filter(~is_modified | (btrim("text", lit(WHITE_SPACE)) != "")), docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ID, per near-duplicate group. Rows with null text or no words are all kept."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which benchmark n-grams cover at least 5% of the words. Rows with null text are kept."""
    flagged_df = find_contamination(
        _pack_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_extra_columns(drop_contaminated(flagged_df), docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's BPE tokens and whether they round-trip to its text. Null text yields no tokens."""
    tokenized_df = encode_and_decode(docs.select("doc_id", "text"), load_codec())
    n_tokens = size("token_ids").cast("long")
    is_lossless = col("decoded") == text_or_empty()
    return tokenized_df.select(
        "doc_id", "token_ids", n_tokens.alias("n_tokens"), is_lossless.alias("lossless")
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table and return the tokens.

    Each stage is checkpointed as Parquet under its name, in `output_dir` (a new directory) or by default in the
    shared workspace, and then read back. Losing an executor therefore recomputes at most part of one stage.
    """
    output_path = output_dir or generate_output_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_path}/{name}")
        docs = spark.read.parquet(f"{output_path}/{name}")
    return docs
