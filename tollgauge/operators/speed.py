"""Speed of traffic into the toll zone, before and after the toll.

`speed_trips` is the output of `filter_speed_population`, and `grid` is the output of `velocity_grid`.
Mean speed is the mean of per-trip speeds, not total distance divided by total time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    date_add,
    datediff,
    expm1,
    expr,
    floor,
    lit,
    percentile_approx,
    row_number,
    sqrt,
    try_divide,
    when,
)

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.functions import rules
from tollgauge.functions.arithmetic import (
    avg_if,
    pct_change,
    sum_if,
    sum_over_partition,
)
from tollgauge.functions.clock import date_of, day_name, hour_of, month_of, weekday_of
from tollgauge.functions.statistics import deterministic_uniform
from tollgauge.operators.populations import (
    ZONE_FLAGS,
    filter_comparison_years,
    with_zone_flags,
    filter_plausible_trips,
    filter_study_period,
    with_trip_metrics,
)
from tollgauge.operators.relational import (
    AggregationSpec,
    explode_fixed_rows,
    join_single_rows,
)
from tollgauge.sources.locations import LocationSet
from tollgauge.sources.schemas import ROUTE_COLUMNS
from tollgauge.workspace import materialize

PEAK_HOURS = (8, 9, 17, 18)


def is_in_speed_population(config: AuditConfig) -> Column:
    """Return the predicate used by `filter_speed_population`. Requires zone flags and trip metrics."""
    in_period = col("src_year").isin(*config.years) & month_of("pickup_time").isin(
        *config.compared_months
    )
    return in_period & rules.ends_in_zone() & rules.is_plausible(config.plausible)


def filter_speed_population(
    trips: DataFrame, zone: LocationSet, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keep plausible trips from the comparison years' files that start in the comparison months and end in the zone."""
    return (
        with_trip_metrics(with_zone_flags(trips, zone))
        .filter(is_in_speed_population(config))
        .drop(*ZONE_FLAGS.values())
    )


def velocity_grid_spec(condition: Column) -> AggregationSpec:
    """Return the aggregation spec for `velocity_grid`, restricted to trips matching `condition`."""
    keys = {
        "src_year": col("src_year"),
        "dow": weekday_of("pickup_time"),
        "hour": hour_of("pickup_time"),
    }
    return AggregationSpec(
        condition, keys, {"trips": count("*"), "avg_speed": avg("speed_mph")}
    )


def velocity_grid(speed_trips: DataFrame) -> DataFrame:
    """Aggregate trip count and mean speed by file year, pickup weekday (0 is Sunday) and pickup hour."""
    return velocity_grid_spec(lit(True)).of(speed_trips)


def velocity_pivot(grid: DataFrame) -> DataFrame:
    """Pivot the grid into a heat map with one row per year and weekday, and one column for each of the 24 hours."""
    hours = range(24)
    pivoted = (
        grid.groupBy("src_year", "dow").pivot("hour", list(hours)).max("avg_speed")
    )
    with_day_names = pivoted.withColumn("day_name", day_name("dow"))
    return with_day_names.selectExpr(
        "src_year", "dow", "day_name", *(f"`{hour}` AS h{hour:02d}" for hour in hours)
    )


def _compute_change_by_period(
    grid: DataFrame, periods: Mapping[str, Column], config: AuditConfig
) -> DataFrame:
    """Return one speed change row per `name: predicate` entry in `periods`, even if no grid cell matches."""
    is_before, is_after = map(rules.from_year, config.years)
    means = explode_fixed_rows(
        {
            "period": period,
            "avg_before": avg_if(in_period & is_before, "avg_speed"),
            "avg_after": avg_if(in_period & is_after, "avg_speed"),
        }
        for period, in_period in periods.items()
    )
    changes = {
        "delta": expr("avg_after - avg_before"),
        "pct": pct_change("avg_before", "avg_after"),
    }
    return grid.agg(means).withColumns(changes)


def compute_speed_change(
    grid: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row comparing the two years' mean speeds. Grid cells are weighted equally, regardless of trip count."""
    return _compute_change_by_period(grid, {"all": lit(True)}, config).drop("period")


def compute_peak_hour_change(
    grid: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
    peak_hours: Sequence[int] = PEAK_HOURS,
) -> DataFrame:
    """Return the `compute_speed_change` metrics separately for 'peak' and 'off_peak' hours."""
    is_peak = col("hour").isin(*peak_hours)
    return _compute_change_by_period(
        grid, {"peak": is_peak, "off_peak": ~is_peak}, config
    )


def _filter_zone_and_control_trips(
    trips: DataFrame, zone: LocationSet, config: AuditConfig
) -> DataFrame:
    """Add zone flags and keep plausible trips that end in the zone (treatment) or stay outside it (control)."""
    plausible_trips = with_zone_flags(filter_plausible_trips(trips, config), zone)
    return plausible_trips.filter(rules.ends_in_zone() | rules.is_outside_zone())


def compute_monthly_trend(
    trips: DataFrame, zone: LocationSet, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the difference-in-differences in mean speed per pickup month, for trips into the zone versus outside it."""
    groups = {"zone": rules.ends_in_zone(), "control": ~rules.ends_in_zone()}
    means = (
        avg_if(in_group & rules.from_year(year), "speed_mph").alias(f"{group}_{year}")
        for group, in_group in groups.items()
        for year in config.years
    )
    comparison_trips = _filter_zone_and_control_trips(
        filter_comparison_years(trips, config), zone, config
    )
    before, after = config.years
    net_gain = expr(
        f"(zone_{after} - zone_{before}) - (control_{after} - control_{before})"
    )
    return (
        comparison_trips.groupBy(month_of("pickup_time").alias("month"))
        .agg(*means)
        .withColumn("net_gain", net_gain)
    )


def _compute_within_route_gains(
    study_trips: DataFrame, config: AuditConfig
) -> DataFrame:
    """Compute `trips` and summed log-speed `gains` per route and `week` relative to the toll start.

    The baseline is the route's mean log speed in pre-toll weeks, leaving out the week being evaluated so
    that pre-toll and post-toll weeks are treated alike. Route-weeks without a baseline are dropped.
    """
    week = floor(datediff(date_of("pickup_time"), lit(config.toll_start)) / 7).cast(
        "int"
    )
    route_weeks = study_trips.groupBy(
        *ROUTE_COLUMNS, "dropoff_in_zone", week.alias("week")
    ).agg(expr("count(*) AS trips"), expr("sum(ln(speed_mph)) AS log_speeds"))

    def sum_other_pre_toll_weeks(column: str) -> Column:
        pre_toll_value = when(col("week") < 0, col(column)).otherwise(0)
        return sum_over_partition(pre_toll_value, *ROUTE_COLUMNS) - pre_toll_value

    baseline = try_divide(
        sum_other_pre_toll_weeks("log_speeds"), sum_other_pre_toll_weeks("trips")
    )
    return route_weeks.withColumn(
        "gains", col("log_speeds") - col("trips") * baseline
    ).dropna(subset=["gains"])


def weekly_toll_effect(
    trips: DataFrame, zone: LocationSet, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the weekly within-route speed gain (`pct_gain`) of trips into the zone, relative to trips outside it.

    Week 0 begins on the toll start date. Earlier weeks should show no gain if the parallel trends assumption
    holds. `stands_out` flags gains whose magnitude exceeds twice the root mean square of the pre-toll gains.
    """
    study_trips = _filter_zone_and_control_trips(
        filter_study_period(trips, config), zone, config
    ).dropna(subset=ROUTE_COLUMNS)
    groups = {"zone": rules.ends_in_zone(), "control": ~rules.ends_in_zone()}
    zone_gain, control_gain = (
        try_divide(sum_if(in_group, "gains"), sum_if(in_group, "trips"))
        for in_group in groups.values()
    )
    weekly_effects = (
        _compute_within_route_gains(study_trips, config)
        .groupBy(
            "week",
            date_add(lit(config.toll_start), col("week") * 7).alias("week_start"),
        )
        .agg(
            *(
                sum_if(in_group, "trips").alias(f"{group}_trips")
                for group, in_group in groups.items()
            ),
            (100 * expm1(zone_gain - control_gain)).alias("pct_gain"),
        )
    )
    pre_toll_rms = sqrt(
        avg_if(col("week") < 0, col("pct_gain") ** 2).over(Window.partitionBy())
    )
    return weekly_effects.withColumn("stands_out", F.abs("pct_gain") > 2 * pre_toll_rms)


def same_route_time_change(
    speed_trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the later year's travel time per destination with the earlier year's, matched on route and hour."""
    is_before, is_after = map(rules.from_year, config.years)
    route_hours = (
        speed_trips.dropna(subset=["pickup_loc"])
        .groupBy(*ROUTE_COLUMNS, hour_of("pickup_time").alias("hour"))
        .agg(
            avg_if(is_before, "duration_min").alias("usual_minutes"),
            count_if(is_after).alias("trips"),
            sum_if(is_after, "duration_min").alias("minutes"),
        )
    )
    return (
        route_hours.filter("usual_minutes IS NOT NULL AND trips > 0")
        .groupBy("dropoff_loc")
        .agg(
            expr("count(*) AS matched_cells"),
            F.sum("trips").alias(f"trips_{config.after_year}"),
            expr("sum(minutes) AS actual_minutes"),
            expr("sum(trips * usual_minutes) AS baseline_minutes"),
        )
        .withColumn("time_ratio", try_divide("actual_minutes", "baseline_minutes"))
    )


def compute_speed_percentiles(
    speed_trips: DataFrame,
    percentiles: Sequence[int] = (10, 50, 90),
    accuracy: int = 1000,
) -> DataFrame:
    """Compute approximate speed percentiles per file year and pickup hour, with relative rank error up to 1 / `accuracy`."""
    quantiles = percentile_approx(
        "speed_mph", [percentile / 100 for percentile in percentiles], accuracy
    )
    hourly_stats = speed_trips.groupBy(
        "src_year", hour_of("pickup_time").alias("hour")
    ).agg(expr("count(*) AS trips"), quantiles.alias("quantiles"))
    percentile_cols = (
        f"quantiles[{index}] AS p{percentile}"
        for index, percentile in enumerate(percentiles)
    )
    return hourly_stats.selectExpr("src_year", "hour", "trips", *percentile_cols)


def bootstrap_speed_change_interval(
    speed_trips: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
    confidence: float = 0.95,
    num_resamples: int = 2000,
) -> DataFrame:
    """Return one row with the change in mean speed and its bootstrap confidence interval.

    Trips on the same day share weather and congestion, so whole days are resampled (a cluster bootstrap). Each
    day is pre-aggregated to a count and a sum, so the cost of resampling is independent of trip volume.
    """
    daily_totals = speed_trips.groupBy(
        "src_year", date_of("pickup_time").alias("date")
    ).agg(expr("count(*) AS trips"), expr("sum(speed_mph) AS speeds"))
    year_window = Window.partitionBy("src_year")
    index_cols = {
        "day": row_number().over(year_window.orderBy("date")),
        "days": count("*").over(year_window),
    }
    indexed_days = materialize(daily_totals.withColumns(index_cols))

    year_filters = {year: rules.from_year(year) for year in config.years}
    avg_before, avg_after = (
        try_divide(sum_if(in_year, "speeds"), sum_if(in_year, "trips"))
        for in_year in year_filters.values()
    )
    delta = (avg_after - avg_before).alias("delta")
    sampled_day = ceil(
        deterministic_uniform(config.seed, "src_year", "day", "resample") * col("days")
    )
    samples = indexed_days.withColumn(
        "resample", expr(f"explode(sequence(1, {num_resamples}))")
    ).select("src_year", "resample", sampled_day.alias("day"))
    deltas = (
        samples.join(indexed_days, ["src_year", "day"]).groupBy("resample").agg(delta)
    )

    lower = F.percentile("delta", (1 - confidence) / 2)
    upper = F.percentile("delta", (1 + confidence) / 2)
    return join_single_rows(
        indexed_days.agg(
            *(
                count_if(in_year).alias(f"days_{year}")
                for year, in_year in year_filters.items()
            ),
            delta,
        ),
        deltas.agg(lower.alias("lower_bound"), upper.alias("upper_bound")),
    )
