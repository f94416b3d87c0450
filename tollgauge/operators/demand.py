"""Daily taxi demand metrics."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    lag,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.functions.arithmetic import pct_change
from tollgauge.functions.clock import date_of, explode_date_range
from tollgauge.sources.schemas import TRIP_SCHEMA
from tollgauge.workspace import materialize

# Exactly 52 weeks, so year-over-year comparisons use the same weekday.
YOY_OFFSET_DAYS = 364

# HyperLogLog with 2^14 buckets is exact for a few hundred trips and has an error of about 0.8% beyond that.
HLL_LG_CONFIG_K = 14


def daily_trips(trips: DataFrame, *keys: str) -> DataFrame:
    """Count trips by `keys` and pickup date. Dates without trips are omitted; undated trips get a null date."""
    return trips.groupBy(*keys, date_of("pickup_time").alias("date")).agg(
        expr("count(*) AS trips")
    )


def approx_distinct_trips_if(condition: Column) -> Column:
    """Estimate the number of distinct trips matching `condition`, using an HLL sketch to avoid shuffling rows."""
    sketch = hll_sketch_agg(when(condition, xxhash64(*TRIP_SCHEMA)), HLL_LG_CONFIG_K)
    # Union the sketch with itself, because the estimate of an unmerged sketch depends on row order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def adjust_count_for_duplicates(
    row_count_col: str, distinct_count_col: str, *partition_cols: Column | str
) -> Column:
    """Return a day's distinct trip count multiplied by the median duplication ratio of its window partition.

    Spikes in distinct trips are preserved, while a trip that was resent many times weighs the same as any other.
    """
    median_ratio = percentile_approx(
        try_divide(row_count_col, distinct_count_col), 0.5
    ).over(Window.partitionBy(*partition_cols))
    return zeroifnull(col(distinct_count_col) * median_ratio)


def compute_weekly_yoy(
    trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the year-over-year change in rolling 7-day trips for each pickup location and date in the toll year."""
    start_date = date(config.after_year, 1, 1)
    end_date = date(config.after_year, 12, 31)
    valid_trips = trips.dropna(subset=["pickup_time", "pickup_loc"])
    counts = materialize(daily_trips(valid_trips, "pickup_loc"))

    date_range = explode_date_range(
        start_date - timedelta(days=YOY_OFFSET_DAYS + 6), end_date
    )
    date_spine = counts.select("pickup_loc").distinct().withColumn("date", date_range)
    location_window = Window.partitionBy("pickup_loc").orderBy("date")
    return (
        date_spine.join(counts, ["pickup_loc", "date"], "left")
        .fillna(0, ["trips"])
        .withColumn(
            "week_trips", F.sum("trips").over(location_window.rowsBetween(-6, 0))
        )
        .withColumn(
            "baseline_week_trips",
            lag("week_trips", YOY_OFFSET_DAYS).over(location_window),
        )
        .filter(f"date >= DATE '{start_date}'")
        .withColumn("pct_change", pct_change("baseline_week_trips", "week_trips"))
    )
