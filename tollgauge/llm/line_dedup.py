"""Deduplicate runs of consecutive lines across a corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    flatten,
    get,
    isnotnull,
    lit,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tollgauge.llm.columns import (
    WHITE_SPACE,
    map_span_gaps,
    index_range,
    let,
    merge_windows,
    map_sliding_windows,
    make_struct,
    text_or_empty,
    total_span_length,
)
from tollgauge.llm.grouping import DistinctTexts


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove every line in a window of consecutive lines that also occurs earlier in the corpus.

    Windows overlap, skip blank lines, and are compared by a 128-bit hash of their trimmed lines. Blank lines are
    removed only inside a removed span. Occurrences are ordered by `doc_id` (nulls last), then by line number within
    a document. Texts that share an id are ordered by their digest.

    Replaces `text` and adds `removed_lines` (half-open spans of zero-based line numbers) and `n_removed_lines`.
    Null texts and texts shorter than one window are unchanged, while a later duplicate of any other text loses all
    its non-blank lines. Rows with the same id and text are treated as one document and get the same result.
    """
    if window_lines < 1:
        raise ValueError("A window needs at least one line")
    lines = split(text_or_empty(), "\n")
    texts = DistinctTexts(
        docs,
        map_sliding_windows(
            _non_blank_lines(lines).content, window_lines, _fingerprint
        ),
    )

    # Join back only each window's first occurrence; the rest are duplicates. This avoids join skew on frequent windows.
    windows = texts.table.select("*", posexplode("summary").alias("start", "window"))
    first_occurrences = windows.groupBy("window.high", "window.low").agg(
        F.min(struct(texts.seniority(), "start", "text_no")).alias("first")
    )
    first_starts_by_text = first_occurrences.groupBy("first.text_no").agg(
        collect_list("first.start").alias("first_starts")
    )

    def deduplicate_lines(text_info: Column) -> Column:
        first_starts = coalesce(
            when(col("doc_id").eqNullSafe(text_info.first_id), text_info.first_starts),
            array(),
        )
        return let(
            lines,
            lambda doc_lines: _remove_spans(
                doc_lines, _find_duplicate_spans(doc_lines, first_starts, window_lines)
            ),
        )

    return texts.attach(first_starts_by_text, deduplicate_lines)


def _non_blank_lines(lines: Column) -> Column:
    numbered_lines = transform(
        lines,
        lambda line, i: make_struct(number=i, content=btrim(line, lit(WHITE_SPACE))),
    )
    return F.filter(numbered_lines, lambda line: line.content != "")


def _fingerprint(window: Column) -> Column:
    return make_struct(high=xxhash64(lit(0), window), low=xxhash64(lit(1), window))


def _find_duplicate_spans(
    lines: Column, first_starts: Column, window_lines: int
) -> Column:
    def build_line_spans(line_numbers: Column) -> Column:
        duplicate_starts = array_except(
            index_range(size(line_numbers) - window_lines + 1), first_starts
        )
        return transform(
            merge_windows(duplicate_starts, window_lines),
            lambda span: make_struct(
                start=get(line_numbers, span.start),
                end=get(line_numbers, span.end - 1) + 1,
            ),
        )

    return let(_non_blank_lines(lines).number, build_line_spans)


def _remove_spans(lines: Column, spans: Column) -> Column:
    def build_result(removed_spans: Column) -> Column:
        remaining_lines = flatten(
            map_span_gaps(
                removed_spans,
                size(lines),
                lambda start, count: F.slice(lines, start, count),
            )
        )
        text = when(isnotnull("text"), array_join(remaining_lines, "\n"))
        return make_struct(
            text=text,
            removed_lines=removed_spans,
            n_removed_lines=total_span_length(removed_spans),
        )

    return let(spans, build_result)
