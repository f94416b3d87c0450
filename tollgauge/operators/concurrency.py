"""Compute the number of concurrent trips.

Sorting all pickups and dropoffs by time would shuffle every trip twice. Instead, they are aggregated into time
buckets, which gives the concurrency at each bucket's start (`opening`) and end (`closing`). A bucket's peak
is at least its closing level and at most its opening level plus its pickups. These bounds prune most
buckets, and only the rest are examined at finer granularity.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, floor, row_number

from tollgauge.functions.clock import DAY, time_bucket_of
from tollgauge.operators.relational import join_aggregate
from tollgauge.workspace import materialize

COARSE_BUCKET_WIDTH = timedelta(minutes=2)
FINE_BUCKET_WIDTH = timedelta(seconds=1)

# Maximum number of distinct timestamps sorted by one task, which is also the most a fine bucket can contain.
MAX_BUCKET_EVENTS = 1_000_000


def _explode_trip_events(trips: DataFrame) -> DataFrame:
    """Explode each trip into two events: a `change` of +1 at its pickup `time` and -1 at its dropoff."""
    start = "struct(pickup_time AS time, 1 AS pickups, 1 AS change)"
    end = "struct(dropoff_time AS time, 0 AS pickups, -1 AS change)"
    return trips.filter("dropoff_time > pickup_time").selectExpr(
        f"inline(array({start}, {end}))"
    )


def _aggregate_events(events: DataFrame, *keys: Column | str) -> DataFrame:
    return events.groupBy(*keys).agg(
        expr("sum(pickups) AS pickups"), expr("sum(change) AS change")
    )


def _with_concurrency_levels(buckets: DataFrame) -> DataFrame:
    """Compute running concurrency from the `opening` level of each `parent`, and keep the buckets with pickups."""
    closing = expr("opening + sum(change) OVER (PARTITION BY parent ORDER BY slot)")
    return (
        buckets.withColumn("closing", closing)
        .withColumn("opening", expr("closing - change"))
        .filter("pickups > 0")
    )


def _build_coarse_buckets(events: DataFrame) -> DataFrame:
    buckets = _aggregate_events(
        events, time_bucket_of("time", COARSE_BUCKET_WIDTH).alias("slot")
    )
    buckets = materialize(
        buckets.withColumn("day", floor(col("slot") / (DAY // COARSE_BUCKET_WIDTH)))
    )
    days = _aggregate_events(buckets, "day").selectExpr(
        "day",
        "day AS parent",
        "pickups AS day_pickups",
        "sum(change) OVER (ORDER BY day) - change AS opening",
    )
    return _with_concurrency_levels(buckets.join(days, "day"))


def _filter_peak_candidates(buckets: DataFrame) -> DataFrame:
    """Keep the buckets that could contain their day's peak."""
    peak_lower_bound = F.max("closing").over(Window.partitionBy("day"))
    return buckets.withColumn("to_beat", peak_lower_bound).filter(
        "opening + pickups >= to_beat"
    )


def _split(
    events: DataFrame, buckets: DataFrame, width: timedelta, split_key: Column
) -> DataFrame:
    """Subdivide `buckets` of the given `width` by `split_key`, with one additional pass over the events."""
    parents = buckets.selectExpr("slot AS parent", "day", "day_pickups", "opening")
    matched_events = join_aggregate(
        events.withColumn("parent", time_bucket_of("time", width)), parents, ["parent"]
    )
    return _with_concurrency_levels(
        _aggregate_events(matched_events, *parents.columns, split_key.alias("slot"))
    )


def compute_daily_peak_concurrency(
    trips: DataFrame, max_bucket_events: int = MAX_BUCKET_EVENTS
) -> DataFrame:
    """Return the peak number of concurrent trips per pickup date and the earliest time it was reached.

    A trip is active from pickup (inclusive) to dropoff (exclusive), even if it spans multiple days.
    """
    events = _explode_trip_events(trips)
    buckets = materialize(_filter_peak_candidates(_build_coarse_buckets(events)))
    width = COARSE_BUCKET_WIDTH
    if not buckets.filter(f"2 * pickups - change > {max_bucket_events}").isEmpty():
        fine_buckets = _split(
            events, buckets, width, time_bucket_of("time", FINE_BUCKET_WIDTH)
        )
        buckets = materialize(_filter_peak_candidates(fine_buckets))
        width = FINE_BUCKET_WIDTH
    per_timestamp = _split(events, buckets, width, col("time"))
    rank = row_number().over(Window.partitionBy("day").orderBy(desc("closing"), "slot"))
    peaks = per_timestamp.withColumn("place", rank).filter("place = 1")
    return peaks.selectExpr(
        "date(slot) AS date",
        "day_pickups AS pickups",
        "closing AS peak_trips",
        "slot AS peak_time",
    )
