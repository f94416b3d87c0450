"""Identify languages with error-correcting output codes (Dietterich and Bakiri, 1995)."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import regex
from pyspark.sql import DataFrame

from tollgauge.llm.columns import with_struct_fields
from tollgauge.llm.training import TrainingSample, sigmoid
from tollgauge.llm.workers import apply_arrow_udf, text_bytes

UNDETERMINED = "und"
FEATURE_BITS = 17
MAX_NGRAM_LENGTH = 4
MAX_EXHAUSTIVE_LANGUAGES = 6
EXCERPT_CHARACTERS = (12, 24, 48, 96)
LEARNING_RATE = 0.5

LETTER_PATTERN = regex.compile(r"\p{L}")
NON_WORD_PATTERN = regex.compile(r"[^\p{L}\p{M} ]+ *")


def build_codewords(num_languages: int, seed: int = 0) -> np.ndarray:
    """Build the +1/-1 code matrix, with one row per language and one column per binary classifier.

    Small language sets use every possible split. Larger ones use `10 log2(n)` balanced splits, taken from the
    random candidate matrix with the largest minimum Hamming distance.
    """
    if num_languages <= MAX_EXHAUSTIVE_LANGUAGES:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2.0 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    rng = np.random.default_rng(seed)
    balanced_splits = np.tile(
        np.resize([1.0, -1.0], num_languages)[:, None],
        math.ceil(10 * math.log2(num_languages)),
    )
    return max(
        (rng.permuted(balanced_splits, axis=0) for _ in range(100)), key=least_distance
    )


def least_distance(code: np.ndarray) -> float:
    """Return the minimum Hamming distance between any two codewords."""
    distances = (code.shape[1] - code @ code.T) / 2
    return distances[np.triu_indices(len(code), 1)].min(initial=max(code.shape[1], 1))


@dataclass(frozen=True)
class LanguageModel:
    """The `code` matrix for `languages`, n-gram `weights` per bit, and decoding weights (`trust`) per language and bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Return each language's probability using loss-weighted decoding (Escalera et al., 2010)."""
        distances = (self.trust * np.logaddexp(0, -self.code * margins)).sum(axis=1)
        likelihoods = np.exp(distances.min() - distances)
        return likelihoods / likelihoods.sum()


def train_language_model(
    examples: DataFrame,
    label: str = "lang",
    rows_per_label: int = 1000,
    passes: int = 3,
    seed: int = 0,
) -> LanguageModel:
    """Fit one logistic classifier per bit on at most `rows_per_label` texts per language, ignoring null labels.

    Each text is augmented with a few short excerpts to keep the classifiers from being overconfident on short input.
    Training runs for `passes` epochs. In each, every shard of the sample updates its own copy of the weights, and the
    copies are averaged. Decoding weights are proportional to each bit's accuracy on that language's texts.
    """
    sample = TrainingSample(examples, label, rows_per_label, seed)
    code = build_codewords(len(sample.labels), seed)
    num_bits = code.shape[1]
    weights = np.zeros((2**FEATURE_BITS, num_bits), np.float32)
    decoding_weights = np.ones_like(code)
    if num_bits:
        codewords = dict(zip(sample.labels, code))
        for epoch in range(passes):
            weights = sample.average(
                partial(_run_adagrad_epoch, weights, codewords, seed, epoch)
            ).reshape(weights.shape)
        accuracy = sample.average(
            partial(_compute_bit_accuracy, weights, codewords)
        ).reshape(code.shape)
        # Scale so that the distances to two neighbouring codewords differ by the mean margin of their differing bits.
        decoding_weights = (
            accuracy
            / accuracy.sum(axis=1, keepdims=True)
            * num_bits
            / least_distance(code)
        )
    return LanguageModel(
        [str(language) for language in sample.labels], code, weights, decoding_weights
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_lead: float = 0.5
) -> DataFrame:
    """Add `lang_pred` (the language with the nearest codeword), `score` (its probability) and `ambiguous`.

    A prediction is ambiguous if the top two probabilities differ by less than `min_lead`. Ties go to the language
    that sorts first. Predictions use the full `text` and no other input. Null texts and texts without letters are
    marked `und` and ambiguous with a score of 0, as is every text if the model has no languages.
    """

    def predict_language(content: bytes) -> tuple[str, float, bool]:
        text = content.decode(errors="replace")
        if not model.languages or not LETTER_PATTERN.search(text):
            return UNDETERMINED, 0.0, True
        probabilities = model.decode(
            _compute_margins(model.weights, _normalize_to_code_points(text))
        )
        second_score, top_score = np.sort(np.append(probabilities, 0))[-2:].tolist()
        return (
            model.languages[probabilities.argmax()],
            top_score,
            top_score - second_score < min_lead,
        )

    return with_struct_fields(
        docs,
        apply_arrow_udf(
            predict_language,
            "lang_pred string, score double, ambiguous boolean",
            text_bytes(),
        ),
    )


def _normalize_to_code_points(text: str) -> np.ndarray:
    """Return the code points of a text's words, lowercased and padded with spaces."""
    return np.frombuffer(
        f" {NON_WORD_PATTERN.sub(' ', text).lower()} ".encode("utf-32-le"), np.uint32
    )


def _extract_features(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed character n-grams and the square roots of their relative frequencies (unit L2 norm)."""
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    ngrams = []
    for offset in range(min(MAX_NGRAM_LENGTH, len(code_points))):
        hashes = (hashes[:-1] + code_points[offset:]) * np.uint32(0x9E3779B1)
        ngrams.append(hashes >> 32 - FEATURE_BITS)
    features, counts = np.unique(np.concatenate(ngrams), return_counts=True)
    return features, np.sqrt(counts / counts.sum(), dtype=np.float32)


def _compute_margins(weights: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    features, values = _extract_features(code_points)
    return np.einsum("f,fb->b", values, weights.take(features, axis=0))


def _run_adagrad_epoch(
    start: np.ndarray,
    signs: dict[str, np.ndarray],
    seed: int,
    number: int,
    texts: list[bytes],
    labels: list[str],
) -> np.ndarray:
    """Run one AdaGrad epoch from the `start` weights and return the updated weights for all bits."""
    rng = np.random.default_rng((seed, number))
    weights = start.copy()
    sum_squared_gradients = np.full_like(start, 1e-3)
    for row in rng.permutation(len(texts)):
        code_points, targets = (
            _normalize_to_code_points(texts[row].decode(errors="replace")),
            signs[labels[row]] > 0,
        )
        offsets = rng.integers(
            np.maximum(len(code_points) - np.array(EXCERPT_CHARACTERS), 1)
        )
        for segment in (
            code_points,
            *(
                code_points[offset : offset + size]
                for offset, size in zip(offsets, EXCERPT_CHARACTERS)
            ),
        ):
            features, values = _extract_features(segment)
            gradient = np.outer(values, sigmoid(values @ weights[features]) - targets)
            sum_squared_gradients[features] += gradient**2
            weights[features] -= (
                LEARNING_RATE
                / (1 + number)
                * gradient
                / np.sqrt(sum_squared_gradients[features])
            )
    return weights


def _compute_bit_accuracy(
    weights: np.ndarray,
    signs: dict[str, np.ndarray],
    texts: list[bytes],
    labels: list[str],
) -> np.ndarray:
    """Return the smoothed classifier accuracy for each language and bit."""
    outcomes = {
        language: [np.full(len(codeword), 0.5)] for language, codeword in signs.items()
    }
    for text, language in zip(texts, labels):
        outcomes[language].append(
            _compute_margins(
                weights, _normalize_to_code_points(text.decode(errors="replace"))
            )
            * signs[language]
            > 0
        )
    return np.array([np.mean(rows, axis=0) for rows in outcomes.values()])
