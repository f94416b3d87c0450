import zlib

import numpy as np
import pytest

from tests.llm.support import (
    create_documents_df,
    generate_low_quality_text,
    generate_text,
    read_rows,
    records,
    words,
)
from tests.support import create_df
from tollgauge.llm.byte_network import (
    ECHO,
    REPEAT_LOOKBACK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    iter_chunk_batches,
    initialize_weights,
    layers,
    mark_repeated_bytes,
)
from tollgauge.llm.quality_classifier import score_quality, train_quality_model
from tollgauge.llm.queries import quality_scores
from tollgauge.llm.training import NUM_SHARDS, TrainingSample

TRAINING_SCHEMA = "text string, quality int"


@pytest.mark.parametrize("length", [5, 248, 249, 488, 489, 9000])
def test_every_filter_window_is_contained_in_a_chunk(length):
    text = np.random.default_rng(length).bytes(length)
    chunks = [chunk for batch in iter_chunk_batches(text) for chunk in batch.T.tolist()]
    windows = {
        tuple(chunk[start : start + FILTER_BYTES])
        for chunk in chunks
        for start in range(len(chunk))
    }
    assert all(
        tuple(text[start : start + FILTER_BYTES]) in windows
        for start in range(length - FILTER_BYTES + 1)
    )


@pytest.mark.parametrize(
    "period", [1, 3, REPEAT_LOOKBACK_BYTES, REPEAT_LOOKBACK_BYTES + 1]
)
@pytest.mark.parametrize("length", [0, 1, 7, 8, 9, 100])
def test_marks_last_byte_of_8gram_repeated_within_lookback(period, length):
    text = (bytes(range(period)) * length)[:length]

    def is_repeated(end):
        return (
            end >= 8
            and text[end - 8 : end]
            in text[max(end - 8 - REPEAT_LOOKBACK_BYTES, 0) : end - 1]
        )

    assert mark_repeated_bytes(text).tolist() == [
        ECHO if is_repeated(end) else byte for end, byte in enumerate(text, 1)
    ]


def test_gradient_matches_finite_differences_in_every_layer():
    rng = np.random.default_rng(1)
    text = generate_text(120, 1).encode()
    weights = initialize_weights(1) + rng.normal(0, 0.1, len(initialize_weights(1)))
    gradient = np.zeros_like(weights)
    ByteNetwork(weights).add_gradient(text, 1, layers(gradient))
    for name, layer in layers(weights).items():
        step = np.zeros_like(weights)
        layers(step)[name][:] = rng.normal(0, 1e-8, layer.shape)
        loss_minus, loss_plus = (
            np.logaddexp(0, -ByteNetwork(weights + sign * step).log_odds(text))
            for sign in (-1, 1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            gradient @ step, rel=1e-3, abs=1e-14
        )


def test_model_detects_low_quality_across_full_text_and_is_partition_independent(spark):
    rows = [(generate_text(80, seed), 1) for seed in range(60)] + [
        (generate_low_quality_text(80, seed), 0) for seed in range(30)
    ]
    training_df = create_df(
        spark,
        TRAINING_SCHEMA,
        [*rows, (None, 1), ("unlabelled", None), ("mislabelled", 7)],
    )
    model = train_quality_model(training_df, passes=3)
    assert np.array_equal(
        model.weights, train_quality_model(training_df.repartition(5), passes=3).weights
    )

    text_with_bad_suffix = (
        f"{generate_text(2000, 98)} {generate_low_quality_text(8000, 98)}"
    )
    texts = [
        generate_text(300, 99),
        *(generate_low_quality_text(300, seed) for seed in (99, 100, 101)),
        text_with_bad_suffix,
        "",
        None,
    ]
    *nonempty_rows, empty_row, null_row = records(
        score_quality(create_documents_df(spark, texts), model)
    )
    assert [row["predicted"] for row in nonempty_rows] == [1, 0, 0, 0, 0]
    assert 0 <= empty_row["score"] == null_row["score"] <= 1


def test_model_learns_to_reject_word_repetition_from_few_examples(spark):
    def generate_repetitive_text(seed):
        """Generate synthetic low-quality text by repeating each word five times."""
        return " ".join(word for word in words(30, seed) for _ in range(5))

    rows = [(generate_text(150, seed), 1) for seed in range(100)] + [
        (generate_repetitive_text(seed), 0) for seed in range(4)
    ]
    model = train_quality_model(create_df(spark, TRAINING_SCHEMA, rows), passes=3)
    held_out_texts = [
        *map(generate_repetitive_text, range(200, 220)),
        *(generate_text(count, 300 + count) for count in range(1, 200, 10)),
    ]
    assert [
        row["predicted"]
        for row in records(
            score_quality(create_documents_df(spark, held_out_texts), model)
        )
    ] == [0] * 20 + [1] * 20


@pytest.mark.parametrize(
    ("labels", "expected"), [([], (0.5, 1)), ([0, 0], (0.25, 0)), ([1, 1], (0.75, 1))]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, labels, expected):
    model = train_quality_model(
        create_df(spark, TRAINING_SCHEMA, [("text", label) for label in labels])
    )
    [row] = records(score_quality(create_documents_df(spark, ["other"]), model))
    assert (row["score"], row["predicted"]) == pytest.approx(expected)


def test_sample_is_capped_per_label_and_every_shard_has_each_label(spark):
    rows = [(f"text {i}", 1) for i in range(1000)] + [("rare", 0)] * 3
    sample = TrainingSample(
        create_df(spark, TRAINING_SCHEMA, rows), "quality", 100, seed=0
    )
    minority_per_shard, majority_per_shard = sample.average(
        lambda texts, labels: np.bincount(labels, minlength=2)
    )
    assert (
        sample.counts == {0: 3, 1: 1000}
        and minority_per_shard == 1
        and 70 <= majority_per_shard * NUM_SHARDS <= 100
    )


def test_duplicates_do_not_affect_sample(spark):
    def summarize_sample(rows):
        sample = TrainingSample(
            create_df(spark, TRAINING_SCHEMA, rows), "quality", 20, seed=0
        )
        means = sample.average(
            lambda texts, labels: np.append(
                np.bincount(labels, minlength=3),
                sum(zlib.crc32(t) % 997 for t in texts),
            )
        )
        return sample.labels, (means * NUM_SHARDS).tolist()

    distinct_rows = [
        (f"text {label} {i}", label)
        for label, size in enumerate((8, 60, 60))
        for i in range(size)
    ]
    labels, totals = summarize_sample(
        distinct_rows + [("text 0 0", 0), ("text 1 0", 1)] * 5000
    )
    assert (labels, totals[:3]) == ([0, 1, 2], [8, 20, 20])
    assert (labels, totals) == summarize_sample(distinct_rows)


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")
    }
    result = records(quality_scores(spark, medium_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1)
        for row in result
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in result
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert np.mean([row["predicted"] == label for row in held_out_rows]) >= 0.9
