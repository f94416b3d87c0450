"""Aggregate and arithmetic helpers that handle nulls, empty input and division by zero."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    greatest,
    lit,
    map_from_arrays,
    when,
    zeroifnull,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def map_lookup(
    key_col: str, mapping: Mapping[str, float] | Mapping[int, float]
) -> Column:
    """Look up `key_col` in a small literal map, returning null for missing keys."""
    return map_from_arrays(
        lit(list(mapping)), lit([float(value) for value in mapping.values()])
    )[col(key_col)]


def clip_lower(value: Column, lower_bound: float) -> Column:
    """Clip `value` to a minimum of `lower_bound`. Nulls also become `lower_bound`."""
    return greatest(value, lit(lower_bound))


def sum_or_zero(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null for empty or all-null input."""
    return zeroifnull(F.sum(value))


def sum_if(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return sum_or_zero(when(condition, _to_column(value)))


def avg_if(condition: Column, value: Column | str) -> Column:
    """Average `value` over the rows matching `condition`, returning null if none match."""
    return avg(when(condition, _to_column(value)))


def sum_over_partition(value: Column | str, *keys: Column | str) -> Column:
    """Sum over a window partitioned by `keys`. Each partition runs in one task, so use on aggregated data only."""
    return F.sum(value).over(Window.partitionBy(*keys))


def pct_change(before: Column | str, after: Column | str) -> Column:
    """Return the percent change: 0 if `before` is 0, otherwise null if either input is null."""
    before = _to_column(before)
    after = _to_column(after)
    return when(before == 0, 0.0).otherwise((after - before) * 100.0 / before)
