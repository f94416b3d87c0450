"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tollgauge.llm.byte_network import (
    CHUNK_BYTES,
    ByteNetwork,
    initialize_weights,
    layers,
)
from tollgauge.llm.columns import make_struct, with_struct_fields
from tollgauge.llm.training import TrainingSample, sigmoid
from tollgauge.llm.workers import apply_arrow_udf, text_bytes

STEPS_PER_PASS = 40
TEXTS_PER_LABEL_AND_STEP = 6
LEARNING_RATE = 0.02


@dataclass(frozen=True)
class QualityModel:
    """The weights of a `ByteNetwork` trained on class-balanced batches, and the prior log-odds of label 1."""

    weights: np.ndarray
    prior: float


def train_quality_model(
    examples: DataFrame,
    label: str = "quality",
    rows_per_label: int = 2000,
    passes: int = 8,
    seed: int = 0,
) -> QualityModel:
    """Fit the network on the full texts of at most `rows_per_label` examples per label (0 and 1).

    In each of the `passes`, every shard of the sample updates its own copy of the weights, and the copies are
    averaged. Rows with a null or any other label are ignored. If either label is missing, training is skipped and
    every text is scored with the smoothed proportion of label 1, which is 0.5 when there are no examples.
    """
    binary_examples = examples.select(
        "text", when(col(label).isin(0, 1), col(label).cast("int")).alias("label")
    )
    sample = TrainingSample(binary_examples, "label", rows_per_label, seed)
    weights = initialize_weights(seed)
    if len(sample.labels) == 2:
        for epoch in range(passes):
            learning_rate = LEARNING_RATE * (1 - epoch / passes)
            weights = sample.average(
                partial(_run_adam_steps, weights, learning_rate, (seed, epoch))
            )
    return QualityModel(
        weights, math.log((sample.counts.get(1, 0) + 1) / (sample.counts.get(0, 0) + 1))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score` (the probability of label 1) and `predicted` (1 if the score is at least `threshold`, otherwise 0).

    Scoring uses every byte of `text` and no other input, so identical texts get the same score. A null text is
    scored as an empty string.
    """
    network = ByteNetwork(model.weights)
    score = apply_arrow_udf(
        lambda text: float(sigmoid(network.log_odds(text) + model.prior)),
        "double",
        text_bytes(),
    )
    return with_struct_fields(docs, make_struct(score=score)).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def _run_adam_steps(
    start: np.ndarray,
    rate: float,
    seed: tuple[int, int],
    texts: list[bytes],
    labels: list[int],
) -> np.ndarray:
    """Run `STEPS_PER_PASS` Adam steps on class-balanced batches and return the updated weights.

    Each text is augmented with one short excerpt. Short texts are rare in the training data and would otherwise be
    mistaken for repetitive ones, which also activate few filters.
    """
    rng = np.random.default_rng(seed)
    weights = start.copy()
    network = ByteNetwork(weights)
    rows_by_label = [np.flatnonzero(np.equal(labels, label)) for label in (0, 1)]
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, STEPS_PER_PASS + 1):
        gradient = np.zeros_like(weights)
        gradient_layers = layers(gradient)
        for label, rows in enumerate(rows_by_label):
            for row in rng.choice(rows, TEXTS_PER_LABEL_AND_STEP):
                text = texts[row]
                size = int(CHUNK_BYTES ** rng.uniform(0.3, 1))
                offset = rng.integers(max(len(text) - size, 1))
                for segment in (text, text[offset : offset + size]):
                    network.add_gradient(segment, label, gradient_layers)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        weights -= (
            rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-2)
        )
    return weights
