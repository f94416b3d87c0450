"""Rain elasticity of trip demand.

`daily_trips` is the output of `daily_trips`, and `trips_with_weather` is the output of `join_weather`.
Both have one row per calendar day regardless of trip volume, so unpartitioned windows over them are safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    rank,
    struct,
    var_pop,
    when,
)

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.operators.demand import daily_trips
from tollgauge.operators.regression import fit_simple_regression
from tollgauge.workspace import materialize


def join_weather(daily_trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Inner join daily trip counts to weather on date. Precipitation may still be null."""
    return daily_trips.join(weather, "date")


def drop_incomplete_days(trips_with_weather: DataFrame) -> DataFrame:
    """Drop rows with a null date, trip count or precipitation."""
    return trips_with_weather.dropna(subset=["date", "trips", "precipitation"])


def _classify_elasticity(config: AuditConfig) -> Column:
    abs_correlation = F.abs("correlation")
    return when(abs_correlation < config.inelastic_below, "inelastic").when(
        abs_correlation.isNotNull(), "elastic"
    )


def rain_correlation(
    trips_with_weather: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one row with Pearson's r of trips and rainfall and the elasticity `verdict`, both null if r is undefined."""
    fit = fit_simple_regression(
        drop_incomplete_days(trips_with_weather), x="precipitation", y="trips"
    )
    return fit.selectExpr("points AS days", "correlation").withColumn(
        "verdict", _classify_elasticity(config)
    )


def fit_rain_regression(
    trips_with_weather: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Regress daily trips on rainfall in mm. Return the fit and its p-value, or no row if there are too few days."""
    fit = fit_simple_regression(
        drop_incomplete_days(trips_with_weather), x="precipitation", y="trips"
    )
    return fit.filter(col("points") > config.min_regression_rows).selectExpr(
        "points AS days",
        "correlation",
        "slope",
        "intercept",
        "std_err",
        "round(p_value, 6) AS p_value",
    )


def rain_trendline(trips_with_weather: DataFrame) -> DataFrame:
    """Add each day's `fitted` value on the least-squares line; null unless precipitation varies."""
    fitted_sql = "regr_intercept(trips, precipitation) OVER () + regr_slope(trips, precipitation) OVER () * precipitation"
    has_variance_sql = "min(precipitation) OVER () < max(precipitation) OVER ()"
    return trips_with_weather.withColumn(
        "fitted", expr(f"IF({has_variance_sql}, {fitted_sql}, NULL)")
    )


def rank_months_by_rainfall(daily_trips: DataFrame, weather: DataFrame) -> DataFrame:
    """Rank months by total rainfall, with average trip counts for wet and dry days."""
    monthly_stats = (
        weather.dropna()
        .join(daily_trips, "date", "left")
        .groupBy(expr("trunc(date, 'month') AS month_start"))
        .agg(
            expr("count(*) AS days"),
            # Round to 9 decimals first so floating-point summation error cannot change how a tie is rounded.
            expr("round(round(sum(precipitation), 9), 1) AS precipitation_mm"),
            expr("avg(trips) FILTER (WHERE precipitation > 0) AS wet_day_trips"),
            expr("avg(trips) FILTER (WHERE precipitation <= 0) AS dry_day_trips"),
        )
    )
    wet_rank = rank().over(Window.orderBy(desc("precipitation_mm"))).alias("wet_rank")
    return monthly_stats.select(
        "month_start",
        "days",
        "precipitation_mm",
        wet_rank,
        "wet_day_trips",
        "dry_day_trips",
    )


def _sum_squared_deviations(column: str, alias: str) -> Column:
    """Return the sum of squared deviations from the mean, which is exactly 0 for a constant column."""
    return (
        when(F.min(column) < F.max(column), count("*") * var_pop(column))
        .otherwise(0.0)
        .alias(alias)
    )


def compute_elasticity_by_location(
    trips: DataFrame, weather: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Regress daily trips on rainfall per pickup location, over all days with trips anywhere in the city.

    A location's days without pickups count as 0 trips. Those rows are never generated: the sums of squares and
    cross products are computed over days with pickups, then adjusted algebraically for the zero-trip days.
    """
    daily_counts = materialize(
        drop_incomplete_days(join_weather(daily_trips(trips, "pickup_loc"), weather))
    )
    daily_rain = daily_counts.select("date", "precipitation").distinct()
    rain_stats = struct(
        count("*").alias("days"),
        avg("precipitation").alias("mean"),
        _sum_squared_deviations("precipitation", "sxx"),
    )
    location_stats = (
        daily_counts.dropna(subset=["pickup_loc"])
        .groupBy("pickup_loc")
        .agg(
            expr("sum(trips) AS trips"),
            expr("count(*) AS busy_days"),
            expr("avg(precipitation) AS busy_mean_rain"),
            expr("count(*) * covar_pop(trips, precipitation) AS busy_sxy"),
            _sum_squared_deviations("trips", "busy_syy"),
        )
        .withColumn("rain", daily_rain.agg(rain_stats).scalar())
    )
    adjusted_sums = {
        "syy": expr(
            "busy_syy + pow(trips, 2) * (rain.days - busy_days) / (busy_days * rain.days)"
        ),
        "sxy": expr("busy_sxy + trips * (busy_mean_rain - rain.mean)"),
    }
    moments = location_stats.filter(
        col("rain.days") > config.min_regression_rows
    ).withColumns(adjusted_sums)
    fits = moments.selectExpr(
        "pickup_loc",
        "trips",
        "try_divide(IF(syy > 0, sxy, 0), rain.sxx) AS slope",
        "trips / rain.days - slope * rain.mean AS intercept",
        "try_divide(sxy, sqrt(rain.sxx * syy)) AS correlation",
    )
    return fits.withColumn("verdict", _classify_elasticity(config))
