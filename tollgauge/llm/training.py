"""Fit a small model on a bounded sample of labelled texts, in parallel."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_from_arrays,
    row_number,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from tollgauge.llm.workers import text_bytes
from tollgauge.workspace import materialize

NUM_SHARDS = 4
MAX_LABELS = 1000
# Oversample so that sampling variance alone rarely forces another pass.
OVERSAMPLING_FACTOR = 1.25
OVERSAMPLING_MARGIN = 16


class TrainingSample:
    """A stratified sample of up to `rows_per_label` distinct texts per label, with every label in every shard.

    The texts with the smallest hashes are selected, so the sample is independent of row order, partitioning and
    duplicates. Rows with a null label are dropped, and null text is treated as empty. `counts` holds the row
    count per label before sampling, and `labels` holds the sorted labels of the sample.
    """

    def __init__(
        self, examples_df: DataFrame, label: str, rows_per_label: int, seed: int
    ):
        if rows_per_label < 1:
            raise ValueError("The sample needs at least one row per label")
        labelled_df = examples_df.select(
            text_bytes().alias("text"), col(label).alias("label")
        ).dropna(subset=["label"])
        self.counts = dict(
            labelled_df.groupBy("label").count().limit(MAX_LABELS + 1).collect()
        )
        if len(self.counts) > MAX_LABELS:
            raise ValueError(f"{label} has more than {MAX_LABELS} different values")
        self.labels = []
        if not self.counts:
            return

        # Row counts only estimate the sampling fractions. If duplicates leave a label undersampled, raise and retry.
        target_size = OVERSAMPLING_FACTOR * rows_per_label + OVERSAMPLING_MARGIN
        fractions = {name: target_size / count for name, count in self.counts.items()}
        while True:
            self._rows = materialize(
                _sample_per_label(labelled_df, fractions, rows_per_label, seed)
            )
            sizes = dict(self._rows.groupBy("label").agg(F.max("rank") + 1).collect())
            undersampled = [
                name
                for name, fraction in fractions.items()
                if fraction < 1 and sizes.get(name, 0) < rows_per_label
            ]
            if not undersampled:
                break
            for name in undersampled:
                fractions[name] *= target_size / sizes.get(name, 1)
        self.labels = sorted(sizes)

    def average(
        self, compute: Callable[[list[bytes], list[Any]], np.ndarray]
    ) -> np.ndarray:
        """Run `compute(texts, labels)` as one task per shard and return the mean of the flattened results."""

        def process_shard(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            if shard_batches := list(batches):
                shard = pa.Table.from_batches(shard_batches)
                values = compute(shard["text"].to_pylist(), shard["label"].to_pylist())
                yield pa.record_batch({"values": [values.astype(np.float32).tobytes()]})

        results = self._rows.mapInArrow(process_shard, "values binary").collect()
        return np.mean(
            [np.frombuffer(row["values"], np.float32) for row in results], axis=0
        )


def _sample_per_label(
    labelled_df: DataFrame, fractions: dict[Any, float], rows_per_label: int, seed: int
) -> DataFrame:
    """Hash-sample each label at its fraction and keep up to `rows_per_label` distinct texts, one shard per partition."""
    fraction = map_from_arrays(lit(list(fractions)), lit(list(fractions.values())))[
        col("label")
    ]
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "text"), 11) / 2.0**53
    # The first predicate does not use the label, so Spark can push it down below any join that adds the labels.
    sampled_df = (
        labelled_df.filter(uniform_hash < max(fractions.values()))
        .filter(uniform_hash < fraction)
        .distinct()
    )

    label_window = Window.partitionBy("label")
    ranked_df = sampled_df.withColumns(
        {
            "rank": row_number().over(label_window.orderBy(uniform_hash, "text")) - 1,
            "peers": F.count("*").over(label_window),
        }
    )
    # If a label has fewer texts than there are shards, replicate them to cover every shard.
    shard = explode(
        sequence(
            col("rank") % NUM_SHARDS, lit(NUM_SHARDS - 1), col("peers").cast("int")
        )
    )
    sharded_df = ranked_df.filter(col("rank") < rows_per_label).withColumn(
        "shard", shard
    )
    sorted_df = sharded_df.repartitionById(NUM_SHARDS, "shard").sortWithinPartitions(
        "rank", "label"
    )
    return sorted_df.select("text", "label", "rank")


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)
