"""Detect and remove benchmark contamination in training documents."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collate,
    collect_set,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    to_json,
    translate,
    when,
    xxhash64,
)

from tollgauge.llm.columns import (
    map_span_gaps,
    index_range,
    let,
    merge_spans,
    map_sliding_windows,
    make_struct,
    split_words,
    text_or_empty,
    total_span_length,
)
from tollgauge.llm.grouping import DistinctTexts, salted_join, text_digest
from tollgauge.operators.relational import (
    MAX_BROADCAST_BYTES,
    explode_fixed_rows,
    bloom_prefilter,
)
from tollgauge.workspace import materialize

# All non-alphanumeric ASCII. Java regex uses a lookup table for listed characters, but tests ranges one by one.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
WINDOWS_PER_BLOCK = 128
INDEX_BYTES_PER_BLOOM_BYTE = 16


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = 13,
    min_overlap_percent: int = 5,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Flag the words of each document that fall in a window (word n-gram) that also occurs in a benchmark item.

    `benchmark` has the columns `item_id` and `text`. Text is split on non-alphanumeric ASCII characters, and A-Z are
    lowercased. An item with fewer than `window_size` words is a single window; one with null text or no words has
    none. The benchmark index is broadcast and joined on hash if its size is at most `max_broadcast_bytes`. Otherwise,
    a Bloom filter is applied before the join. In both cases, each hash match is verified against the actual words.

    Consecutive windows overlap: a run of seven 13-word windows shares a 7-gram, called its core. A run is expanded
    into windows only if its core may occur in a benchmark item, since none of them can match otherwise.

    Adds `n_words`, `hit_spans` (half-open spans of 0-based word indices), `n_hit`, `item_ids` (the sorted, distinct
    ids of the matched items) and `contaminated` (true if there are hits and they cover at least
    `min_overlap_percent` of the words). Null text has no words. An item with a null id produces hits but is omitted
    from `item_ids`. Each row's result depends only on its own text.
    """
    if window_size < 1:
        raise ValueError("A window needs at least one word")
    index = materialize(_build_benchmark_index(benchmark, window_size))
    entry_bytes = (
        64 + 16 * (col("width") + size("item_ids")) + octet_length(to_json(struct("*")))
    )
    widths, index_bytes = index.agg(collect_set("width"), F.sum(entry_bytes)).first()

    runs = _build_document_runs(docs, sorted(widths) or [window_size])
    core_hashes = _benchmark_core_hashes(index)
    if (index_bytes or 0) <= max_broadcast_bytes:
        windows = _document_windows(
            runs.join(broadcast(core_hashes.distinct()), "core", "left_semi")
        )
        hash_matches = windows.join(broadcast(index), "hash")
    else:
        # The two Bloom filters share the broadcast size limit.
        bloom_bytes = min(
            index_bytes // INDEX_BYTES_PER_BLOOM_BYTE, MAX_BROADCAST_BYTES // 2
        )
        windows = _document_windows(
            bloom_prefilter(runs, core_hashes, ["core"], bloom_bytes)
        )
        candidates = materialize(bloom_prefilter(windows, index, ["hash"], bloom_bytes))
        hash_matches = salted_join(candidates, index, "hash", "digest")
    # A plain equality would become part of the join key, and the words of every window would be copied.
    hits = hash_matches.filter(
        array_contains(array("item_phrase"), _lower_ascii(col("phrase")))
    )
    hits_by_text = hits.groupBy("digest").agg(
        collect_set(
            make_struct(start=col("start"), end=col("start") + col("width"))
        ).alias("hits"),
        sort_array(array_distinct(flatten(collect_set("item_ids")))).alias("item_ids"),
    )

    distinct_texts = DistinctTexts(docs, size(_tokenize(text_or_empty())).cast("long"))
    results = distinct_texts.table.join(hits_by_text, "digest", "left").select(
        "text_no",
        col("summary").alias("n_words"),
        coalesce(merge_spans(col("hits.start"), col("hits.end")), array()).alias(
            "spans"
        ),
        coalesce("item_ids", array()).alias("item_ids"),
    )

    def build_output_fields(result: Column) -> Column:
        n_hit = total_span_length(result.spans)
        return make_struct(
            n_words=result.n_words,
            hit_spans=result.spans,
            n_hit=n_hit,
            item_ids=result.item_ids,
            contaminated=(n_hit > 0)
            & (100 * n_hit >= min_overlap_percent * result.n_words),
        )

    return distinct_texts.attach(results, build_output_fields)


def drop_contaminated(annotated_docs: DataFrame) -> DataFrame:
    """Drop the contaminated rows from the output of `find_contamination`."""
    return annotated_docs.filter(~col("contaminated"))


def remove_contaminated_spans(annotated_docs: DataFrame) -> DataFrame:
    """Remove the words flagged by `find_contamination`, and their trailing separators, from `text`."""
    text, spans = col("text"), col("hit_spans")
    leading_separators = regexp_extract(text, f"^[{SEPARATORS}]*", 0)
    clean_segments = let(
        regexp_extract_all(text, lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0),
        lambda words: map_span_gaps(
            spans, size(words), lambda start, count: F.slice(words, start, count)
        ),
    )
    clean_text = concat(leading_separators, array_join(flatten(clean_segments), ""))
    return annotated_docs.withColumn(
        "text", when(size(spans) > 0, clean_text).otherwise(text)
    )


def _tokenize(text: Column) -> Column:
    return split_words(text, f"[{SEPARATORS}]+")


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _ngram_at(words: Column | str, start: Column, length: Column) -> Column:
    """Return the space-joined n-gram of `length` words at the 0-based index `start`."""
    return concat_ws(" ", F.slice(words, start + 1, length))


def _case_insensitive_hash(phrase: Column) -> Column:
    """Hash a phrase so that phrases that are equal after `_lower_ascii` have the same hash.

    This is much cheaper than `_lower_ascii`. The explicit collation makes it independent of the JVM locale.
    """
    return xxhash64(lower(collate(phrase, "UNICODE")).cast("binary"))


def _windows_per_run() -> Column:
    """Return the number of consecutive windows of a given `width` that are prefiltered together."""
    return expr("int((width + 1) div 2)")


def _shared_ngram_hash(words: Column | str, start: Column) -> Column:
    """Hash the n-gram at `start`, where n is the number of words shared by all windows in a run."""
    return _case_insensitive_hash(
        _ngram_at(words, start, col("width") - _windows_per_run() + 1)
    )


def _build_benchmark_index(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Build one row per distinct window, with its `item_phrase`, `width`, `hash` and the `item_ids` containing it."""

    def build_windows(words: Column) -> Column:
        is_short = size(words).between(1, window_size)
        return when(is_short, array(words)).otherwise(
            map_sliding_windows(words, window_size, lambda window: window)
        )

    lowercase_words = _tokenize(_lower_ascii(text_or_empty()))
    windows = benchmark.select(
        "item_id", explode(let(lowercase_words, build_windows)).alias("words")
    )
    by_phrase = windows.groupBy(
        concat_ws(" ", "words").alias("item_phrase"), size("words").alias("width")
    )
    index = by_phrase.agg(collect_set("item_id").alias("item_ids"))
    return index.withColumn("hash", _case_insensitive_hash(col("item_phrase")))


def _benchmark_core_hashes(index: DataFrame) -> DataFrame:
    """Compute the `core` hash of each benchmark window for every position it could have in a run."""
    windows = index.select("width", split("item_phrase", " ").alias("words"))
    positions = windows.withColumn("step", explode(index_range(_windows_per_run())))
    return positions.select(_shared_ngram_hash("words", col("step")).alias("core"))


def _build_document_runs(docs: DataFrame, widths: list[int]) -> DataFrame:
    """Group the windows of each width into runs from `first` to `last` within a `block`, each with its `core` hash.

    Texts are first split into overlapping blocks, so that a window's row never holds all the words of a long text.
    """
    # As outputs of a generator, the digest and the words are computed once per text and not once per block.
    texts = docs.select(
        explode_fixed_rows(
            [{"digest": text_digest(), "words": _tokenize(text_or_empty())}]
        )
    )
    offsets = texts.withColumn(
        "offset", explode(sequence(lit(0), size("words"), lit(WINDOWS_PER_BLOCK)))
    )
    block_rows = (
        {
            "width": width,
            "block": F.slice("words", col("offset") + 1, WINDOWS_PER_BLOCK + width - 1),
        }
        for width in widths
    )
    blocks = offsets.select("digest", "offset", explode_fixed_rows(block_rows))
    max_start = size("block") - col("width")
    runs = blocks.withColumn(
        "first",
        explode(when(max_start >= 0, sequence(lit(0), max_start, _windows_per_run()))),
    )
    core_start = col("first") + _windows_per_run() - 1
    return runs.withColumns(
        {
            "last": least(core_start, max_start),
            "core": _shared_ngram_hash("block", core_start),
        }
    )


def _document_windows(runs: DataFrame) -> DataFrame:
    """Explode runs into one row per window, with its `start`, `phrase` and `hash`."""
    windows = runs.withColumn("step", explode(sequence("first", "last")))
    phrase = _ngram_at("block", col("step"), col("width"))
    phrases = windows.select(
        "digest", expr("offset + step AS start"), phrase.alias("phrase")
    )
    return phrases.withColumn("hash", _case_insensitive_hash(col("phrase")))
