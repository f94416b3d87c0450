import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    read_rows,
    records,
    spans,
)
from tollgauge.llm.queries import repeated_strings
from tollgauge.llm.suffix_arrays import (
    MinimizerBucketer,
    longest_previous_factors,
    build_suffix_array,
)
from tollgauge.llm.suffix_dedup import remove_repeated_strings


def brute_force_suffix_dedup(texts, min_length, keep_first):
    """Yield the removed spans and the remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    ngrams_by_doc = [
        [
            content[start : start + min_length]
            for start in range(len(content) - min_length + 1)
        ]
        for content in contents
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    seen = set()
    for content, ngrams in zip(contents, ngrams_by_doc):
        removed_mask = np.zeros(len(content), bool)
        for start, ngram in enumerate(ngrams):
            if ngram in seen if keep_first else ngram_counts[ngram] > 1:
                removed_mask[start : start + min_length] = True
            seen.add(ngram)
        boundaries = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        yield list(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            content, np.uint8
        )[~removed_mask].tobytes()


def run_suffix_dedup(docs_df, *args):
    rows = records(remove_repeated_strings(docs_df, *args))
    return [(spans(row["removed_spans"]), row["kept_bytes"]) for row in rows]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.text("ab\0", min_size=6, max_size=60).map(str.encode), st.integers(1, 6))
def test_longest_previous_factors_match_brute_force(text, min_length):
    prefixes = [text[start : start + 6] for start in range(len(text) - 5)]
    suffix_array, lcp_array = build_suffix_array(text, np.arange(len(prefixes)), 6)
    assert [prefixes[start] for start in suffix_array] == sorted(prefixes)
    for start, factor in zip(
        suffix_array, longest_previous_factors(suffix_array, lcp_array, min_length)
    ):
        longest_match = max(
            (
                len(os.path.commonprefix([prefixes[start], other]))
                for other in prefixes[:start]
            ),
            default=0,
        )
        assert factor == (longest_match if longest_match >= min_length else 0)


def test_periodic_text_leaves_few_suffixes_to_sort():
    runs = MinimizerBucketer(400, 256).runs(b"again " * 20_000)
    assert [start for start, _, _ in runs] == [
        0,
        *(end for _, end, _ in runs[:-1]),
    ] and runs[-1][1] == 120_000 - 399
    assert sum(end - start for start, end, bucket in runs if bucket is not None) < 300


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize("bucket_bytes", [150, 2**18], ids=["split", "whole"])
def test_random_texts_match_brute_force(spark, keep_first, bucket_bytes):
    rng = random.Random(1)
    passages = [
        generate_text(20, 1),
        "é😀" * 9,
        "ab" * 40,
        "a" * 45,
        generate_text(6, 2),
    ]

    def generate_fragment():
        passage = rng.choice(passages)
        return (
            passage[rng.randint(0, 9) :]
            if rng.random() < 0.5
            else generate_text(5, rng.getrandbits(30))
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(1, 6)))
        for _ in range(100)
    ]
    texts += [
        *texts[:5],
        generate_text(3000, 3) + generate_text(3000, 3)[5000:19000],
        "z" * 40,
        "y" * 41,
        "xy" * 20_000,
        *EDGE_CASE_TEXTS,
    ]
    assert run_suffix_dedup(
        create_documents_df(spark, texts), 40, keep_first, bucket_bytes
    ) == list(brute_force_suffix_dedup(texts, 40, keep_first))


def test_matches_require_min_length_and_do_not_span_documents(spark):
    text_a, text_b, text_c = (generate_text(200, seed)[:400] for seed in range(3))
    texts = [
        f"<{text_a}>",
        f"[{text_a}]",
        f"<{text_b[:399]}>",
        f"[{text_b[:399]}]",
        text_c[:200],
        text_c[200:],
        text_c,
    ]
    assert [
        removed_spans
        for removed_spans, _ in run_suffix_dedup(create_documents_df(spark, texts))
    ] == [[], [(1, 401)], [], [], [], [], []]


def test_duplicate_rows_count_as_repeats_and_tie_for_first_occurrence(spark):
    docs_df = create_documents_df(spark, [(3, "abcdé"), (3, "abcdé"), (None, "xbcdè")])
    assert run_suffix_dedup(docs_df, 4, False) == [
        ([(0, 6)], b""),
        ([(0, 6)], b""),
        ([(1, 5)], b"x\xa8"),
    ]
    assert [
        row["kept_text"] for row in records(remove_repeated_strings(docs_df, 4))
    ] == ["abcdé", "abcdé", "x�"]


def test_query_matches_brute_force(spark, small_dir):
    texts = [
        row["text"]
        for row in sorted(
            read_rows(small_dir, "documents"), key=lambda row: row["doc_id"]
        )
    ]
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, (removed_spans, kept_bytes) in zip(
            texts, brute_force_suffix_dedup(texts, 400, keep_first=False)
        )
    ]
    assert [
        tuple(row.values())[1:] for row in records(repeated_strings(spark, small_dir))
    ] == expected
