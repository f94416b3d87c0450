"""Exact substring deduplication: remove long byte strings that occur more than once in the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    inline,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    struct,
    substring,
    transform,
    when,
)

from tollgauge.llm.columns import (
    map_span_gaps,
    let,
    merge_spans,
    make_struct,
    total_span_length,
)
from tollgauge.llm.grouping import DistinctTexts, with_group_aggregates
from tollgauge.llm.suffix_arrays import (
    MinimizerBucketer,
    longest_previous_factors,
    build_suffix_array,
)
from tollgauge.llm.workers import apply_arrow_udf, text_bytes
from tollgauge.workspace import materialize

MAX_SPREAD = 256
REFINEMENT_FACTOR = 16
SUFFIXES_PER_SORT = 2**14


def remove_repeated_strings(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    bucket_bytes: int = 2**18,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` that also starts earlier in the corpus.

    If `keep_first` is false, later matches count too, so all occurrences are removed. Texts are compared as UTF-8
    bytes. Matches are exact, may overlap or occur within one document, never cross document boundaries, and are
    evaluated on the original input. Corpus order is by `doc_id` (nulls last), then by offset. Texts with the same
    id are ordered by digest.

    The suffix array is built per bucket. Suffixes are bucketed so that equal prefixes are co-located, and buckets
    larger than `bucket_bytes` are split using longer n-grams. Each task sorts the suffixes in its buckets and
    computes their longest previous factors from that order.

    Adds `n_bytes`, `removed_spans` (half-open byte offsets), `n_removed` and `kept_bytes`, which may contain partial
    characters; `kept_text` replaces those with U+FFFD. Null text is treated as empty. Rows with the same id and text
    are duplicates with no defined order: with `keep_first` they all get the result of the first occurrence.
    """
    if min_bytes < 1:
        raise ValueError("A repeated string needs at least one byte")
    spread = max(1, min(MAX_SPREAD, 2 * min_bytes // 3))
    texts = DistinctTexts(docs, _bucket_runs(text_bytes(), min_bytes, spread))
    runs_df = texts.table.select("text_no", inline("summary"))

    # Suffixes within a run are distinct, so a bucket with a single run has no duplicates.
    aggs = _sum_run_bytes(min_bytes), F.count("*").alias("runs")
    bucketed_df = runs_df.filter(isnotnull("bucket"))
    colliding_df = materialize(
        with_group_aggregates(
            bucketed_df, "bucket", "text_no", *aggs, having=col("runs") > 1
        )
    )
    segments_df = _build_bounded_buckets(
        texts, colliding_df, min_bytes, spread, bucket_bytes
    )

    sorted_df = (
        segments_df.repartition("bucket")
        .sortWithinPartitions("bucket", "seniority", "start")
        .drop("seniority")
    )
    non_duplicates_df = sorted_df.mapInArrow(
        partial(_find_non_duplicate_runs, min_bytes, keep_first),
        "text_no long, start int, end int",
    )
    candidates_df = colliding_df.select(*runs_df.columns).union(
        runs_df.filter(isnull("bucket"))
    )

    def deduplicate_text(matches: Column) -> Column:
        length = F.length(text_bytes())
        is_duplicate = (
            ~col("doc_id").eqNullSafe(matches.first_id)
            if keep_first
            else matches.copies > 1
        )
        full_span = when(
            is_duplicate & (length >= min_bytes),
            array(make_struct(start=lit(0), end=length)),
        )
        return let(
            make_struct(
                content=text_bytes(), spans=coalesce(full_span, matches.spans, array())
            ),
            _remove_spans,
        )

    return texts.attach(
        _find_duplicate_spans(candidates_df, non_duplicates_df, min_bytes),
        deduplicate_text,
    )


def _bucket_runs(content: Column, depth: int, spread: int) -> Column:
    return apply_arrow_udf(
        MinimizerBucketer(depth, spread).runs,
        "array<struct<start: int, end: int, bucket: long>>",
        content,
    )


def _sum_run_bytes(depth: int) -> Column:
    return F.sum(col("end") - col("start") + depth - 1).alias("load")


def _split_into_segments(df: DataFrame, depth: int) -> DataFrame:
    """Explode `runs` into one segment per bucketed run, with the bytes of `content` needed to sort its suffixes."""

    def extract_segment(content: Column, run: Column) -> Column:
        run_bytes = substring(content, run.start + 1, run.end - run.start + depth - 1)
        return make_struct(
            bucket=run.bucket,
            start=col("start") + run.start,
            end=col("start") + run.end,
            content=run_bytes,
        )

    bucketed_runs = F.filter("runs", lambda run: run.bucket.isNotNull())
    segments = let(
        col("content"),
        lambda content: transform(
            bucketed_runs, lambda run: extract_segment(content, run)
        ),
    )
    return df.select("text_no", "seniority", "repeats", inline(segments))


def _deduplicate_segments(segments_df: DataFrame) -> DataFrame:
    """Keep the first occurrence of each segment. Later ones are dropped here, so they remain marked as duplicates."""
    first = F.min(struct("seniority", "start", "end", "text_no")).alias("first")
    deduped_df = segments_df.groupBy("bucket", "content").agg(
        first, F.sum("repeats").alias("repeats")
    )
    return deduped_df.select("bucket", "content", "repeats", "first.*")


def _build_bounded_buckets(
    texts: DistinctTexts,
    colliding_df: DataFrame,
    depth: int,
    spread: int,
    bucket_bytes: int,
) -> DataFrame:
    """Extract segments for runs that share a bucket, and split buckets larger than `bucket_bytes`.

    At a spread of 1, a bucket holds one distinct substring and needs no further splitting.
    """

    def fetch_segments(runs_df: DataFrame) -> DataFrame:
        grouped_df = runs_df.groupBy("text_no").agg(
            collect_list(struct("start", "end", "bucket")).alias("runs")
        )
        full_text_cols = {
            "content": text_bytes(),
            "start": lit(0),
            "repeats": lit(1).cast("long"),
        }
        return _split_into_segments(
            texts.fetch(grouped_df).withColumns(full_text_cols), depth
        )

    within_limit = col("load") <= bucket_bytes
    bounded_df = fetch_segments(colliding_df.filter(within_limit))
    if not colliding_df.filter(~within_limit).count():
        return bounded_df
    oversized_df = _deduplicate_segments(
        fetch_segments(colliding_df.filter(~within_limit))
    )
    while spread > 1:
        spread = max(1, spread // REFINEMENT_FACTOR)
        rebucketed_df = oversized_df.withColumn(
            "runs", _bucket_runs(col("content"), depth, spread)
        )
        refined_df = with_group_aggregates(
            materialize(
                _deduplicate_segments(_split_into_segments(rebucketed_df, depth))
            ),
            "bucket",
            "content",
            _sum_run_bytes(depth),
        )
        bounded_df = bounded_df.unionByName(
            refined_df.filter(within_limit).drop("load")
        )
        oversized_df = refined_df.filter(~within_limit).drop("load")
    return bounded_df.unionByName(oversized_df)


def _find_non_duplicate_runs(
    depth: int, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of suffixes with no earlier match, or with no match at all if `keep_first` is false."""
    for segments in _rebatch_by_bucket(batches):
        starts = segments["start"].to_numpy()
        ends = segments["end"].to_numpy()
        segment_ids = np.repeat(np.arange(len(segments)), ends - starts)
        # Segments are concatenated in corpus order. No suffix starts in the last `depth - 1` bytes of a segment.
        positions = np.arange(len(segment_ids)) + segment_ids * (depth - 1)
        suffixes, lcp = build_suffix_array(
            b"".join(segments["content"].to_pylist()), positions, depth
        )

        factors = np.zeros(positions[-1] + 1, np.int32)
        factors[suffixes] = longest_previous_factors(suffixes, lcp, depth)
        if not keep_first:
            factors[suffixes] |= longest_previous_factors(-suffixes, lcp, depth)
            factors[positions[segments["repeats"].to_numpy()[segment_ids] > 1]] = depth

        keep_mask = factors[positions] < depth
        boundaries = np.flatnonzero(
            np.append(
                True,
                (keep_mask[1:] != keep_mask[:-1])
                | (segment_ids[1:] != segment_ids[:-1]),
            )
        )
        run_starts = boundaries[keep_mask[boundaries]]
        run_ends = np.append(boundaries[1:], len(segment_ids))[keep_mask[boundaries]]
        offsets = (ends - np.cumsum(ends - starts))[segment_ids[run_starts]]
        spans = {
            "start": (run_starts + offsets).astype(np.int32),
            "end": (run_ends + offsets).astype(np.int32),
        }
        yield pa.record_batch(
            {
                "text_no": segments["text_no"].to_numpy()[segment_ids[run_starts]],
                **spans,
            }
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch bucket-sorted segments into tables of about `SUFFIXES_PER_SORT` suffixes without splitting a bucket."""
    pending = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch]).combine_chunks()
        buckets = table["bucket"].to_numpy()
        boundaries = np.flatnonzero(buckets[1:] != buckets[:-1]) + 1
        batch_ids = (
            np.cumsum(table["end"].to_numpy() - table["start"].to_numpy())[
                boundaries - 1
            ]
            // SUFFIXES_PER_SORT
        )
        split_points = [0, *boundaries[np.diff(batch_ids, prepend=0) > 0].tolist()]
        yield from (
            table[start:end] for start, end in zip(split_points, split_points[1:])
        )
        pending = table[split_points[-1] :].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)


def _find_duplicate_spans(
    candidates_df: DataFrame, non_duplicates_df: DataFrame, depth: int
) -> DataFrame:
    """Return each text's byte `spans` covered by candidate suffixes that are not in `non_duplicates_df`."""

    def to_deltas(runs_df: DataFrame, sign: int) -> DataFrame:
        endpoints = array(
            make_struct(at=col("start"), step=lit(sign)),
            make_struct(at=col("end"), step=lit(-sign)),
        )
        return runs_df.select("text_no", inline(endpoints))

    deltas_df = (
        to_deltas(candidates_df, 1)
        .union(to_deltas(non_duplicates_df, -1))
        .groupBy("text_no", "at")
        .agg(F.sum("step").alias("step"))
    )
    starts = collect_list(when(col("step") > 0, col("at")))
    ends = collect_list(when(col("step") < 0, col("at") + depth - 1))
    return deltas_df.groupBy("text_no").agg(merge_spans(starts, ends).alias("spans"))


def _remove_spans(text: Column) -> Column:
    content = text.content
    length = F.length(text.content)
    # The casts only reinterpret the bytes, so that a single array_join can concatenate them.
    parts = map_span_gaps(
        text.spans,
        length,
        lambda start, count: substring(content, start, count).cast("string"),
    )
    return let(
        array_join(parts, ""),
        lambda deduped_text: make_struct(
            n_bytes=length.cast("long"),
            removed_spans=text.spans,
            n_removed=total_span_length(text.spans),
            kept_bytes=deduped_text.cast("binary"),
            kept_text=make_valid_utf8(deduped_text),
        ),
    )
