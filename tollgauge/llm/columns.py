"""Column expressions over the words, lines and bytes of a text. All run in time linear in the text length."""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for each element."""
    return transform(array(value), lambda bound: body(bound))[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    return next(
        name
        for suffix in itertools.count()
        if (name := f"{prefix}_{suffix}") not in existing_names
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add or replace a column for each struct field. The struct is evaluated once, even with downstream filters."""
    name = unique_column_name(df, "fields")
    packed = df.select("*", explode(array(struct_col)).alias(name))
    return packed.withColumns(
        {field: col(name)[field] for field in packed.schema[name].dataType.names}
    ).drop(name)


def text_or_empty() -> Column:
    """Return the `text` column, replacing null with an empty string."""
    return coalesce(col("text").cast("string"), lit(""))


def split_words(text: Column, separator_pattern: str) -> Column:
    """Split text on the regex `separator_pattern` and drop empty strings."""
    return array_remove(split(text, separator_pattern), "")


def index_range(count: Column) -> Column:
    """Return the integers from 0 to `count - 1`, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def map_sliding_windows(
    items: Column, width: int, func: Callable[[Column], Column]
) -> Column:
    """Apply `func` to each sliding window of `width` array elements, in order."""
    return let(
        items,
        lambda bound: transform(
            index_range(size(bound) - width + 1),
            lambda start: func(F.slice(bound, start + 1, width)),
        ),
    )


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent half-open intervals, given in any order, into sorted (`start`, `end`) structs.

    With starts and ends sorted independently, a gap occurs wherever a start is greater than the previous end.
    """

    def merge_sorted(bounds: Column) -> Column:
        new_starts = F.filter(
            bounds.starts,
            lambda start, i: coalesce(start > get(bounds.ends, i - 1), lit(True)),
        )
        new_ends = F.filter(
            bounds.ends,
            lambda end, i: coalesce(get(bounds.starts, i + 1) > end, lit(True)),
        )
        return zip_with(
            new_starts, new_ends, lambda start, end: make_struct(start=start, end=end)
        )

    return let(
        make_struct(starts=sort_array(starts), ends=sort_array(ends)), merge_sorted
    )


def merge_windows(starts: Column, width: int) -> Column:
    """Merge the windows of length `width` that begin at `starts` into disjoint spans."""
    return let(
        starts,
        lambda bound: merge_spans(bound, transform(bound, lambda start: start + width)),
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of already merged spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda total, span: total + span.end - span.start
    )


def map_span_gaps(
    spans: Column, length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply `func(position, count)` to each part of a sequence outside the merged spans. Positions are 1-based."""
    starts = concat(array(lit(0)), spans.end)
    ends = concat(spans.start, array(length))
    return zip_with(starts, ends, lambda start, end: func(start + 1, end - start))
