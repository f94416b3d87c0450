import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_words,
    create_documents_df,
    generate_text,
    read_rows,
    records,
)
from tollgauge.llm.quality_rules import apply_quality_rules, fit_likelihood_ratios
from tollgauge.llm.queries import quality_verdicts

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    words = ascii_words(text)
    lines = [line for line in (text or "").split("\n") if ascii_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def get_ngram_buckets(text, num_buckets):
    def hash_parts(*parts):
        digest = 42
        for part in parts:
            digest = xxhash.xxh64_intdigest(part, digest)
        return digest

    hashes = [hash_parts(word.encode()) for word in ascii_words(text)]
    hash_bytes = [value.to_bytes(8, "little") for value in hashes]
    return [
        value % num_buckets
        for value in [*hashes, *map(hash_parts, hash_bytes, hash_bytes[1:])]
    ]


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    phrase = generate_text(15, 1)
    fragments = ["a ", "b ", "a ", "b\n", "😀#\t", "\n", " \n"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 300))) for _ in range(80)]
    texts += [
        generate_text(19, 2),
        generate_text(20, 2),
        *(f"{phrase} {generate_text(gap, 3)} {phrase}" for gap in (69, 70)),
        "x " * 9,
    ]
    result = records(
        apply_quality_rules(create_documents_df(spark, texts + EDGE_CASE_TEXTS), [0.0])
    )
    assert [tuple(map(row.get, METRIC_COLUMNS)) for row in result] == list(
        map(brute_force, texts + EDGE_CASE_TEXTS)
    )
    assert [row["kept"] for row in result[80:84]] == [False, True, False, True]


def test_score_is_mean_log_ratio_of_smoothed_multinomials(spark):
    good_texts = [generate_text(60, seed, ["ka", "lo"]) for seed in range(20)]
    texts = (
        good_texts
        + [generate_text(60, seed, ["zz", "qq"]) for seed in range(10)]
        + [None]
    )
    raw_counts, trusted_counts = (
        Counter(bucket for text in corpus for bucket in get_ngram_buckets(text, 1024))
        for corpus in (texts, good_texts[:10])
    )

    def log_ratio(bucket):
        raw_smoothing = raw_counts.total() / trusted_counts.total()
        trusted_prob = (trusted_counts[bucket] + 1) / (trusted_counts.total() + 1024)
        return math.log(
            trusted_prob
            / (
                (raw_counts[bucket] + raw_smoothing)
                / (raw_counts.total() + 1024 * raw_smoothing)
            )
        )

    ratios = fit_likelihood_ratios(
        create_documents_df(spark, texts),
        create_documents_df(spark, good_texts[:10]),
        buckets=1024,
        smoothing=1,
    )
    result = records(apply_quality_rules(create_documents_df(spark, texts), ratios))
    expected = [
        np.mean([log_ratio(bucket) for bucket in get_ngram_buckets(text, 1024)] or [0])
        for text in texts
    ]
    assert [row["log_ratio"] for row in result] == pytest.approx(expected, abs=1e-4)
    assert [row["kept"] for row in result] == [text in good_texts for text in texts]


def test_log_ratios_are_zero_without_trusted_text(spark):
    assert (
        fit_likelihood_ratios(
            create_documents_df(spark, ["some words"]),
            create_documents_df(spark, [None]),
            buckets=4,
        )
        == [0.0] * 4
    )


def test_query_keeps_high_quality_and_rejects_low_quality_documents(spark, medium_dir):
    texts = {row["doc_id"]: row["text"] for row in read_rows(medium_dir, "documents")}
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(medium_dir, "labels")
    }
    result = records(quality_verdicts(spark, medium_dir))
    assert [tuple(map(row.get, METRIC_COLUMNS)) for row in result] == [
        brute_force(texts[doc_id]) for doc_id in sorted(texts)
    ]
    bad_rows, good_rows = (
        [row for row in result if true_labels.get(row["doc_id"]) == label]
        for label in (0, 1)
    )
    assert np.mean([row["kept"] for row in good_rows if not row["base_failed"]]) >= 0.99
    assert np.mean([row["kept"] for row in bad_rows]) <= 0.1
