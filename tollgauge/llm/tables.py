"""Read the tables in a corpus directory and train models from them."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32

from tollgauge.llm.bpe import BytePairCodec
from tollgauge.llm.quality_classifier import QualityModel, train_quality_model
from tollgauge.session import tune_shuffle_partitions

VOCABULARY_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `name.parquet` and tune the session's shuffle partitions for its size."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    tune_shuffle_partitions(spark, path)
    return spark.read.parquet(path)


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def is_quality_holdout() -> Column:
    """Return whether a document is in the one-third holdout set excluded from quality classifier training."""
    return in_fold(1, 3)


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one `quality` per labelled `doc_id`, taking the minimum when labels conflict."""
    labels_df = (
        read_table(spark, data_dir, "labels").select("doc_id", "quality").dropna()
    )
    return labels_df.groupBy("doc_id").agg(F.min("quality").alias("quality"))


def train_quality_from_labels(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labelled rows of `docs`, excluding the holdout set."""
    labels_df = read_quality_labels(docs.sparkSession, data_dir).filter(
        ~is_quality_holdout()
    )
    return train_quality_model(docs.select("doc_id", "text").join(labels_df, "doc_id"))


def load_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the 50,257-token BPE codec from `tokenizer_dir`, defaulting to the `TOKENIZER_DIR` environment variable."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(
            f"Name the folder that holds {VOCABULARY_FILE}, as an argument or in TOKENIZER_DIR"
        )
    return BytePairCodec(Path(vocab_dir, VOCABULARY_FILE))
