"""Score document quality with count-based heuristics and similarity to a trusted corpus."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    btrim,
    col,
    explode,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    log,
    pmod,
    regexp_count,
    regexp_replace,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from tollgauge.llm.columns import (
    WHITE_SPACE,
    index_range,
    let,
    merge_windows,
    map_sliding_windows,
    make_struct,
    split_words,
    text_or_empty,
    total_span_length,
    with_struct_fields,
)
from tollgauge.workspace import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
MAX_BUCKETS = 2**20


def fit_likelihood_ratios(
    raw_df: DataFrame,
    trusted_df: DataFrame,
    buckets: int = 2**15,
    smoothing: float = 5.0,
) -> list[float]:
    """Return the trusted-to-raw log-likelihood ratio for each bucket of hashed unigrams and bigrams.

    These are the importance weights of Xie et al. (2023). Both multinomials are fitted on their full input. Each
    trusted bucket gets `smoothing` pseudocounts and each raw bucket a proportional amount, which shrinks the
    ratios of sparse buckets towards 0. If either DataFrame has no words, all ratios are 0.
    """
    if not 0 < buckets <= MAX_BUCKETS or smoothing <= 0:
        raise ValueError(
            f"There must be 1 to {MAX_BUCKETS} buckets, and some smoothing"
        )
    raw_counts = _bucket_counts(raw_df, buckets, "raw")
    trusted_counts = _bucket_counts(trusted_df, buckets, "trusted")
    counts_df = materialize(raw_counts.join(trusted_counts, "bucket", "full").fillna(0))
    raw_total, trusted_total = counts_df.agg(F.sum("raw"), F.sum("trusted")).first()
    if not raw_total or not trusted_total:
        return [0.0] * buckets
    expected = col("raw") * (trusted_total / raw_total)
    ratios = dict(
        counts_df.select(
            "bucket", log((col("trusted") + smoothing) / (expected + smoothing))
        ).collect()
    )
    return [round(ratios.get(bucket, 0.0), 4) for bucket in range(buckets)]


def apply_quality_rules(
    docs: DataFrame,
    ratios: list[float],
    min_log_ratio: float = -0.1,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    window_words: int = 8,
) -> DataFrame:
    """Add quality metrics and a `kept` flag to each document. Words are split on ASCII whitespace.

    Adds `n_words`; `word_chars` (code points in words); `n_symbols` (characters in `#*$%&|<>`); `n_dup_lines`
    (non-blank lines that duplicate an earlier line); and `n_repeat_words` (words in windows of `window_words`
    that occur more than once in the text). `base_failed` is true if there are fewer than `min_words` words or
    repeated words exceed `max_repeat_percent`. `log_ratio` is the mean of `ratios` over the text's unigrams and
    bigrams. A document is `kept` if it passes the base rules and its `log_ratio` is at least `min_log_ratio`.
    That threshold is negative so that it drops nothing from a corpus as good as the trusted one.

    Null text is treated as empty: all its metrics are 0 and it fails. Each row's result depends only on its text.
    """
    ratio_lookup = from_json(lit(json.dumps(ratios)), "array<double>")

    def add_ratio(acc: Column, ngram_hash: Column) -> Column:
        return acc + get(ratio_lookup, _ngram_bucket(ngram_hash, len(ratios)))

    def compute_metrics(tokens: Column) -> Column:
        words = tokens.words
        ratio_sum = sum(
            aggregate(ngrams, lit(0.0), add_ratio)
            for ngrams in (tokens.hashes, tokens.pairs)
        )
        return make_struct(
            n_words=size(words).cast("long"),
            word_chars=length(array_join(words, "")).cast("long"),
            n_symbols=regexp_count(text_or_empty(), lit(SYMBOL_PATTERN)).cast("long"),
            n_dup_lines=_count_duplicate_lines().cast("long"),
            n_repeat_words=_count_repeated_words(words, tokens.pairs, window_words),
            log_ratio=ratio_sum / greatest(2 * size(words) - 1, lit(1)),
        )

    n_words = col("n_words")
    failed = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    metrics_df = with_struct_fields(
        docs, let(let(_tokenize(), _with_hashes), compute_metrics)
    )
    return metrics_df.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= min_log_ratio)}
    )


def _tokenize() -> Column:
    # Splitting on a single literal character is much faster than splitting on a regex.
    return split_words(regexp_replace(text_or_empty(), r"[\x09-\x0D]", " "), " ")


def _ngram_bucket(ngram_hash: Column, buckets: int) -> Column:
    return pmod(ngram_hash, lit(buckets)).cast("int")


def _bucket_counts(docs: DataFrame, buckets: int, name: str) -> DataFrame:
    """Count n-grams per bucket, hashed as in `_with_hashes`. Explodes to rows because lambdas bypass codegen."""
    words_df = docs.select(_tokenize().alias("word")).selectExpr(
        "word", "slice(word, 2, size(word)) AS follower"
    )
    unigram = xxhash64("word")
    next_unigram = xxhash64("follower")
    bigram = when(isnotnull("follower"), xxhash64(unigram, next_unigram))
    ngrams_df = words_df.select(inline(arrays_zip("word", "follower"))).select(
        explode(array(unigram, bigram))
    )
    return (
        ngrams_df.toDF("gram")
        .dropna()
        .groupBy(_ngram_bucket(col("gram"), buckets))
        .count()
        .toDF("bucket", name)
    )


def _with_hashes(words: Column) -> Column:
    """Return a struct of `words`, their unigram hashes (`hashes`) and their bigram hashes (`pairs`)."""

    def with_bigrams(hashes: Column) -> Column:
        bigrams = transform(
            F.slice(hashes, 2, size(hashes)), lambda x, i: xxhash64(get(hashes, i), x)
        )
        return make_struct(words=words, hashes=hashes, pairs=bigrams)

    return let(transform(words, lambda word: xxhash64(word)), with_bigrams)


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(items, lambda arr: size(arr) - size(array_distinct(arr)))


def _count_duplicate_lines() -> Column:
    return _count_duplicates(
        F.filter(
            split(text_or_empty(), "\n"),
            lambda line: btrim(line, lit(WHITE_SPACE)) != "",
        )
    )


def _count_repeated_words(words: Column, pairs: Column, width: int) -> Column:
    """Count the words covered by repeated windows of `width` words.

    Sorting makes duplicate windows adjacent. The sort is skipped when all window hashes are distinct.
    """

    def hash_window(start: Column) -> Column:
        bigram_hashes = [
            get(pairs, start + offset) for offset in range(0, width - 1, 2)
        ]
        return xxhash64(*bigram_hashes or [get(words, start)])

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.words == get(windows, i - 1).words) | (
                window.words == get(windows, i + 1).words
            )

        return F.filter(windows, is_duplicate).start

    ngrams = map_sliding_windows(words, width, lambda window: array_join(window, " "))
    sorted_windows = sort_array(
        transform(ngrams, lambda ngram, start: make_struct(words=ngram, start=start))
    )
    n_repeated = total_span_length(
        merge_windows(let(sorted_windows, find_duplicate_starts), width)
    )
    return when(
        _count_duplicates(transform(index_range(size(words) - width + 1), hash_window))
        > 0,
        n_repeated,
    ).otherwise(0)
