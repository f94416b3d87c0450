"""Forecast a month of daily pickups per location from historical trips.

Trips are aggregated by location and date in a single pass. `days` holds the dates for which all files were published,
with `age` in days before the latest such date. `series` holds each location's `trips` on the recent dates.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    desc,
    exp,
    explode,
    floor,
    lag,
    lead,
    lit,
    log,
    max_by,
    median,
    min_by,
    sequence,
    trunc,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tollgauge.config import FLEETS
from tollgauge.functions import rules
from tollgauge.functions.arithmetic import clip_lower, sum_if, sum_over_partition
from tollgauge.functions.clock import date_of, explode_date_range, month_bounds
from tollgauge.operators.demand import (
    YOY_OFFSET_DAYS,
    approx_distinct_trips_if,
    adjust_count_for_duplicates,
)
from tollgauge.operators.relational import scalar_aggregate
from tollgauge.workspace import materialize

RECENT_DAYS = 112
HALF_LIFE_WEEKS = 4
BACKTEST_DAYS = 14

# Pseudo-counts that shrink the seasonal and weekday factors toward 1 when data is sparse.
SEASON_PRIOR_TRIPS = 2000
WEEKDAY_PRIOR_TRIPS = 100

# Prior log-odds against a changepoint in a location's demand on any given day.
CHANGEPOINT_PENALTY = 9.0


def _decay_weight(age: Column) -> Column:
    return F.pow(0.5, floor(age / 7) / HALF_LIFE_WEEKS)


def _daily_totals_for_complete_months(
    history: DataFrame, month_start: date
) -> DataFrame:
    """Return citywide daily `trips` for months with files from at least as many fleets as the latest month."""
    totals = history.groupBy("date").agg(
        F.sum("trips").alias("trips"), bit_or("filed_by").alias("filed_by")
    )
    dates = explode_date_range(
        month_start - timedelta(2 * YOY_OFFSET_DAYS), month_start - timedelta(1)
    )
    calendar = history.sparkSession.range(1, numPartitions=1).select(
        dates.alias("date")
    )
    fleet_count = bit_count(
        bit_or("filed_by").over(Window.partitionBy(trunc("date", "month")))
    )
    published = (
        calendar.join(totals, "date", "left")
        .withColumn("fleets", fleet_count)
        .filter("fleets > 0")
    )

    global_window = Window.partitionBy()
    days = published.select(
        "date",
        zeroifnull("trips").alias("trips"),
        datediff(F.max("date").over(global_window), "date").alias("age"),
        (col("fleets") >= max_by("fleets", "date").over(global_window)).alias(
            "is_complete"
        ),
    )
    return days.filter(
        col("is_complete") & (col("date") >= scalar_aggregate(totals, "min(date)"))
    )


def _estimate_seasonal_factor(
    days: DataFrame, month_start: date, month_end: date
) -> DataFrame:
    """Estimate last year's ratio of citywide demand in the target month to the preceding weeks, as a single value."""
    prior_year_age = col("age") - YOY_OFFSET_DAYS
    weight = when(
        prior_year_age.between(0, RECENT_DAYS - 1), _decay_weight(prior_year_age)
    )
    in_prior_year_month = date_add("date", YOY_OFFSET_DAYS).between(
        month_start, month_end
    )
    expected = (
        F.sum(weight * col("trips")) / F.sum(weight) * count_if(in_prior_year_month)
    )
    factor = (sum_if(in_prior_year_month, "trips") + SEASON_PRIOR_TRIPS) / (
        expected + SEASON_PRIOR_TRIPS
    )
    return days.agg(coalesce(factor, lit(1.0)))


def _build_recent_series(history: DataFrame, days: DataFrame) -> DataFrame:
    """Build each location's recent daily series, with the `weekday` and its citywide baseline volume (`usual`)."""
    baseline = median("trips").over(Window.partitionBy("weekday")) + 1
    recent = days.filter(col("age") < RECENT_DAYS).withColumn(
        "weekday", weekday("date")
    )
    ages = explode(sequence(lit(0), lit(RECENT_DAYS - 1)))
    grid = history.select("pickup_loc").distinct().withColumn("age", ages)
    location_days = grid.join(
        recent.select("age", "date", "weekday", baseline.alias("usual")), "age"
    )
    return location_days.join(
        history.drop("filed_by"), ["pickup_loc", "date"], "left"
    ).fillna(0, ["trips"])


def _with_day_weights(series: DataFrame) -> DataFrame:
    """Add each day's `weight`: its time decay times the probability that the location has no later changepoint.

    Each day is scored as a candidate changepoint by its gain in Poisson log-likelihood. The gain is divided by the
    location's day-to-day dispersion to discount noise.
    """
    trips = col("trips")
    baseline = col("usual")
    location_window = Window.partitionBy("pickup_loc")
    newest_first = location_window.orderBy("age")
    cumulative = series.withColumns(
        {
            "trips_since": F.sum(trips).over(newest_first),
            "usual_since": F.sum(baseline).over(newest_first),
            "next_day": lag(trips).over(newest_first),
        }
    )
    trips_since = col("trips_since")
    baseline_since = col("usual_since")
    next_day = col("next_day")

    def location_sum(value: Column) -> Column:
        return F.sum(value).over(location_window)

    def log_lik(count: Column, exposure: Column) -> Column:
        return zeroifnull(count * log(try_divide(count, exposure)))

    log_lik_before = log_lik(
        location_sum(trips) - trips_since, location_sum(baseline) - baseline_since
    )
    gain = (
        log_lik(trips_since, baseline_since)
        + log_lik_before
        - log_lik(location_sum(trips), location_sum(baseline))
    )
    dispersion = clip_lower(
        try_divide(
            location_sum((trips - next_day) ** 2), location_sum(trips + next_day)
        ),
        1.0,
    )
    is_oldest = col("age") == F.max("age").over(location_window)
    scored = cumulative.withColumn(
        "log_odds",
        when(is_oldest, 0.0).otherwise(gain / dispersion - CHANGEPOINT_PENALTY),
    )
    scaled = scored.withColumn(
        "odds", exp(col("log_odds") - F.max("log_odds").over(location_window))
    )
    prob_unchanged = F.sum("odds").over(
        location_window.orderBy(desc("age"))
    ) / location_sum(col("odds"))
    return scaled.select(
        *series.columns, (prob_unchanged * _decay_weight(col("age"))).alias("weight")
    )


def _forecast_by_weekday(series: DataFrame) -> DataFrame:
    """Blend the smoothed rate and the latest count per location and weekday, weighted by recent accuracy."""
    trips = col("trips")
    baseline = col("usual")
    weight = col("weight")
    keys = ("pickup_loc", "weekday")
    level = sum_over_partition(weight * trips, "pickup_loc") / sum_over_partition(
        weight * baseline, "pickup_loc"
    )
    observed = sum_over_partition(weight * trips, *keys)
    expected = level * sum_over_partition(weight * baseline, *keys)
    forecasts = {
        "smoothed": level
        * baseline
        * (observed + WEEKDAY_PRIOR_TRIPS)
        / (expected + WEEKDAY_PRIOR_TRIPS),
        "week_before": lead(trips).over(Window.partitionBy(*keys).orderBy("age")),
    }
    in_backtest = col("age") < BACKTEST_DAYS
    errors = (
        sum_if(in_backtest, weight * (trips - col(name)) ** 2).alias(f"{name}_miss")
        for name in forecasts
    )
    grouped = _with_day_weights(series).withColumns(forecasts).groupBy(*keys)
    weekday_stats = grouped.agg(
        F.max("smoothed").alias("smoothed"), min_by(trips, "age").alias("last"), *errors
    )

    smoothed_loss, naive_loss = (
        sum_over_partition(f"{name}_miss", "pickup_loc") ** 2 for name in forecasts
    )
    naive_weight = zeroifnull(try_divide(smoothed_loss, smoothed_loss + naive_loss))
    blend = naive_weight * col("last") + (1 - naive_weight) * col("smoothed")
    return weekday_stats.select(*keys, blend.alias("daily_trips"))


def forecast_month(trips: DataFrame, year: int, month: int) -> DataFrame:
    """Return forecast and actual pickups for each day of a month and each location with earlier trips.

    The history includes only trips both published and picked up before the month. A location's level is estimated
    from its last sixteen weeks, or from the days since a changepoint, so a new taxi stand is forecast at its new
    volume. Its weekday pattern is shrunk toward the citywide one. The seasonal naive forecast (last week's counts)
    dominates where it has been more accurate, such as at a venue with a weekly event. The seasonal factor comes from
    the previous year. Months with a missing file are excluded so that they are not mistaken for a drop in demand.
    """
    month_start, month_end = month_bounds(year, month)
    is_published = rules.is_published_by(year, month - 1)
    fleet_bit = F.pow(2, array_position(lit(list(FLEETS)), col("fleet"))).cast("int")
    counts = materialize(
        trips.dropna(subset=["pickup_time", "pickup_loc"])
        .groupBy("pickup_loc", date_of("pickup_time").alias("date"))
        .agg(
            F.count("*").alias("actual_trips"),
            count_if(is_published).alias("known_rows"),
            approx_distinct_trips_if(is_published).alias("known_trips"),
            bit_or(when(rules.is_in_file_month(), fleet_bit)).alias("filed_by"),
        )
    )
    demand = adjust_count_for_duplicates(
        "known_rows", "known_trips", "pickup_loc", weekday("date")
    )
    published = counts.filter((col("known_rows") > 0) & (col("date") < month_start))
    history = materialize(
        published.select("pickup_loc", "date", "filed_by", demand.alias("trips"))
    )
    days = materialize(_daily_totals_for_complete_months(history, month_start))

    forecast = F.round(
        zeroifnull("daily_trips")
        * _estimate_seasonal_factor(days, month_start, month_end).scalar(),
        6,
    )
    return (
        history.select("pickup_loc")
        .distinct()
        .withColumn("date", explode_date_range(month_start, month_end))
        .withColumn("weekday", weekday("date"))
        .join(
            _forecast_by_weekday(_build_recent_series(history, days)),
            ["pickup_loc", "weekday"],
            "left",
        )
        .join(
            counts.filter(col("date").between(month_start, month_end)),
            ["pickup_loc", "date"],
            "left",
        )
        .fillna(0, ["actual_trips"])
        .select("pickup_loc", "date", "actual_trips", forecast.alias("forecast_trips"))
    )
