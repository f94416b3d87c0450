"""Recommend a toll per hour of day and rain level, based on how demand responds to rain and price.

Trips are aggregated by date and hour in a single pass. All later steps, including window functions,
run on tables whose size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    explode,
    expr,
    lit,
    log,
    log1p,
    nullifzero,
    row_number,
    struct,
    trunc,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.functions import rules
from tollgauge.functions.arithmetic import (
    avg_if,
    map_lookup,
    sum_if,
    sum_over_partition,
)
from tollgauge.functions.clock import date_of, hour_of
from tollgauge.operators.demand import (
    YOY_OFFSET_DAYS,
    approx_distinct_trips_if,
    adjust_count_for_duplicates,
)
from tollgauge.operators.ghosts import exclude_ghost_trips
from tollgauge.operators.populations import with_zone_flags, filter_study_period
from tollgauge.operators.relational import scalar_aggregate
from tollgauge.operators.revenue import FLEET_TOLLS
from tollgauge.sources.locations import LocationSet
from tollgauge.workspace import materialize

# Daily rain levels. The first matching condition determines the level.
RAIN_LEVELS = {
    "heavy": "precipitation > 10",
    "moderate": "precipitation > 2.5",
    "light": "precipitation > 0",
    "dry": "precipitation <= 0",
}
UNKNOWN_RAIN_LEVEL = "unknown"

# Prior mean and variance of the price elasticity of demand.
PRIOR_ELASTICITY = -0.3
PRIOR_ELASTICITY_VARIANCE = 0.3**2

# Expected trips an hour needs before its own rain effect outweighs the all-day effect.
RAIN_PRIOR_TRIPS = 2000


def _aggregate_hourly_demand(
    trips: DataFrame, zone: LocationSet, config: AuditConfig, tolls: Mapping[str, float]
) -> DataFrame:
    """Count paid, non-ghost trips per date and hour, including late-arriving ones, with dollar totals for zone trips.

    Months without a file are excluded: they contain only bad timestamps and would look like near-zero demand.
    """
    valid_trips = exclude_ghost_trips(
        filter_study_period(trips, config).filter("fare > 0"), config
    )
    groups = {"trips": rules.touches_zone(), "control_trips": ~rules.touches_zone()}
    amounts = {
        "fares": "fare",
        "surcharges": "congestion_surcharge",
        "tolls": map_lookup("fleet", tolls),
    }
    hourly = (
        with_zone_flags(valid_trips, zone)
        .groupBy(
            date_of("pickup_time").alias("date"), hour_of("pickup_time").alias("hour")
        )
        .agg(
            *(count_if(condition).alias(name) for name, condition in groups.items()),
            *(
                approx_distinct_trips_if(condition).alias(f"distinct_{name}")
                for name, condition in groups.items()
            ),
            *(
                avg_if(rules.touches_zone(), amount).alias(name)
                for name, amount in amounts.items()
            ),
            bool_or(rules.is_in_file_month()).alias("has_file"),
        )
    )
    month_has_file = bool_or("has_file").over(
        Window.partitionBy(trunc("date", "month"))
    )
    return (
        hourly.withColumn("has_file", month_has_file)
        .filter("has_file")
        .withColumns(
            {
                name: adjust_count_for_duplicates(name, f"distinct_{name}", "hour")
                for name in groups
            }
        )
        .select(
            "date",
            "hour",
            *groups,
            *((col("trips") * col(name)).alias(name) for name in amounts),
        )
    )


def _aggregate_matched_periods(hourly: DataFrame, config: AuditConfig) -> DataFrame:
    """Return one row of totals for post-toll days and the matching weekdays a year earlier. Zero totals become null."""
    day = col("date")
    is_post_toll = day >= config.toll_start
    sums = {
        "zone_now": sum_if(is_post_toll, "trips"),
        "zone_then": sum_if(~is_post_toll, "trips"),
        "control_now": sum_if(is_post_toll, "control_trips"),
        "control_then": sum_if(~is_post_toll, "control_trips"),
        "fares_now": sum_if(is_post_toll, "fares"),
        "tolls_now": sum_if(is_post_toll, "tolls"),
        "surcharges_now": sum_if(is_post_toll, "surcharges"),
        "surcharges_then": sum_if(~is_post_toll, "surcharges"),
    }
    pairs = hourly.groupBy(
        when(is_post_toll, day).otherwise(date_add(day, YOY_OFFSET_DAYS))
    ).agg(
        (bool_or(is_post_toll) & bool_or(~is_post_toll)).alias("is_matched"),
        *(total.alias(name) for name, total in sums.items()),
    )
    return pairs.filter("is_matched").agg(
        *(nullifzero(F.sum(name)).alias(name) for name in sums)
    )


def _estimate_price_elasticity(hourly: DataFrame, config: AuditConfig) -> DataFrame:
    """Estimate `price_elasticity`: the log difference-in-differences of zone and control trips per log price change.

    Returns a single struct. The price change is `assumed_step`, the full toll. `observed_step` is the change in the
    mean recorded surcharge. The estimate is shrunk toward the prior by its Poisson variance, and may have either sign.
    """
    totals = _aggregate_matched_periods(hourly, config)
    (
        zone_post,
        zone_pre,
        control_post,
        control_pre,
        fares,
        tolls,
        surcharges_post,
        surcharges_pre,
    ) = map(col, totals.columns)
    price_change = log1p(tolls / fares)
    demand_change = log(zone_post / zone_pre) - log(control_post / control_pre)
    variance = 1 / zone_post + 1 / zone_pre + 1 / control_post + 1 / control_pre

    prior_weight = variance / PRIOR_ELASTICITY_VARIANCE
    estimate = (price_change * demand_change + prior_weight * PRIOR_ELASTICITY) / (
        price_change**2 + prior_weight
    )
    return totals.select(
        struct(
            coalesce(estimate, lit(PRIOR_ELASTICITY)).alias("price_elasticity"),
            (tolls / zone_post).alias("assumed_step"),
            (
                zeroifnull(surcharges_post) / zone_post
                - zeroifnull(surcharges_pre) / zone_pre
            ).alias("observed_step"),
        )
    )


def _aggregate_by_hour_and_rain(hourly: DataFrame, weather: DataFrame) -> DataFrame:
    """Sum `trips` and `fares` for all 24 hours and every rain level, with the level's `days` and baseline trips.

    The baseline (`usual`) uses weekday means so that a quiet Sunday is not mistaken for a rain effect.
    """
    level = rules.first_match(
        {name: expr(condition) for name, condition in RAIN_LEVELS.items()},
        UNKNOWN_RAIN_LEVEL,
    )
    baseline = avg("trips").over(Window.partitionBy(weekday("date")))
    daily = (
        hourly.groupBy("date")
        .agg(F.sum("trips").alias("trips"))
        .join(weather, "date", "left")
    )
    days = daily.select("date", level.alias("rain_level"), baseline.alias("usual"))
    levels = days.groupBy("rain_level").agg(
        count("*").alias("days"), F.sum("usual").alias("usual")
    )
    observed = (
        hourly.join(days, "date")
        .groupBy("hour", "rain_level")
        .agg(F.sum("trips").alias("trips"), F.sum("fares").alias("fares"))
    )
    hours = hourly.sparkSession.range(24, numPartitions=1).selectExpr("int(id) AS hour")
    cells = hours.withColumn(
        "rain_level", explode(lit([*RAIN_LEVELS, UNKNOWN_RAIN_LEVEL]))
    )
    return (
        cells.join(observed, ["hour", "rain_level"], "left")
        .join(levels, "rain_level", "left")
        .fillna(0)
    )


def _estimate_demand_by_rain(cells: DataFrame) -> DataFrame:
    """Estimate `rain_factor` and per-day `expected_trips` for each hour and rain level, with the hour's `mean_fare`."""
    trips = col("trips")
    baseline = col("usual")
    hour_trips = sum_over_partition("trips", "hour")
    hour_share = zeroifnull(try_divide(hour_trips, sum_over_partition("trips")))
    all_day_factor = (sum_over_partition("trips", "rain_level") + RAIN_PRIOR_TRIPS) / (
        baseline + RAIN_PRIOR_TRIPS
    )
    rain_factor = (trips + RAIN_PRIOR_TRIPS * all_day_factor) / (
        baseline * hour_share + RAIN_PRIOR_TRIPS
    )
    trips_per_day = zeroifnull(
        try_divide(hour_trips, sum_over_partition("days", "hour"))
    )
    demand = cells.withColumns(
        {
            "rain_factor": rain_factor,
            "expected_trips": trips_per_day * rain_factor,
            "mean_fare": try_divide(sum_over_partition("fares", "hour"), hour_trips),
        }
    )
    return demand.filter(col("rain_level") != UNKNOWN_RAIN_LEVEL)


def recommend_tolls(
    trips: DataFrame,
    zone: LocationSet,
    weather: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
    step: float = 0.25,
    ceiling: float = 10.0,
    tolls: Mapping[str, float] = FLEET_TOLLS,
) -> DataFrame:
    """Recommend a toll for each hour and rain level, in multiples of `step` dollars up to `ceiling`.

    A trip delays others in proportion to traffic volume, so the toll is proportional to the volume that remains
    after demand responds to it. It is calibrated to equal the current toll, the mean of the fleets' `tolls`,
    at the volume the average trip currently experiences. `expected_trips` and `trips_at_toll` are zone trips
    per hour under the current and recommended tolls, respectively.

    `at_ceiling` flags tolls capped by `ceiling`. `price_elasticity` assumes that prices rose by `assumed_step` at the
    toll's start. If `observed_step` differs substantially, treat the elasticity as an assumption, not a finding.
    """
    hourly = materialize(_aggregate_hourly_demand(trips, zone, config, tolls))
    post_toll = hourly.filter(col("date") >= config.toll_start)
    mean_toll = scalar_aggregate(post_toll, "try_divide(sum(tolls), sum(trips))")
    expected = col("expected_trips")
    fare = col("mean_fare")
    toll = col("recommended_toll")
    cell_trips = col("days") * expected
    demand = _estimate_demand_by_rain(
        _aggregate_by_hour_and_rain(post_toll, weather)
    ).withColumns(
        {
            "price": _estimate_price_elasticity(hourly, config).scalar(),
            "todays_toll": coalesce(mean_toll, lit(config.toll_dollars)),
            "usual_load": try_divide(
                sum_over_partition(cell_trips * expected),
                sum_over_partition(cell_trips),
            ),
        }
    )

    response = F.pow(
        (fare + toll) / (fare + col("todays_toll")), "price.price_elasticity"
    )
    target_toll = col("todays_toll") * coalesce(
        try_divide("trips_at_toll", "usual_load"), lit(1.0)
    )
    closest_first = Window.partitionBy("hour", "rain_level").orderBy(
        F.abs(toll - target_toll), toll
    )
    candidates = [float(i * step) for i in range(int(ceiling / step) + 1)]
    recommendations = (
        demand.withColumn("recommended_toll", explode(lit(candidates)))
        .withColumn("trips_at_toll", expected * coalesce(response, lit(1.0)))
        .withColumn("place", row_number().over(closest_first))
        .filter("place = 1")
        .withColumn("revenue_at_toll", toll * col("trips_at_toll"))
        .withColumn("at_ceiling", (toll == candidates[-1]) & (target_toll > toll))
    )
    outcome_cols = ("trips_at_toll", "revenue_at_toll", "at_ceiling")
    return recommendations.select(
        "hour",
        "rain_level",
        "days",
        "rain_factor",
        "price.*",
        expected,
        toll,
        *outcome_cols,
    )
