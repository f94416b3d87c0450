"""Reports on daily demand and its sensitivity to rain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.models import demand_clusters, demand_forecast
from tollgauge.operators import demand, rain
from tollgauge.operators.populations import filter_audit_year
from tollgauge.operators.relational import sort_chronologically
from tollgauge.plans import stages
from tollgauge.sources.inputs import AuditData, open_data
from tollgauge.sources.results import ResultStore
from tollgauge.workspace import generate_output_path


def _load_daily_trip_counts(data: AuditData) -> DataFrame:
    return demand.daily_trips(filter_audit_year(data.trips(), data.config))


def daily_trips(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count trips in the 2025 files by pickup date, sorted by date."""
    return sort_chronologically(
        _load_daily_trip_counts(open_data(spark, data_dir, config)), "date"
    )


def daily_demand_year_on_year(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare each pickup location's weekly demand in 2025 with the same weekdays a year earlier."""
    return demand.compute_weekly_yoy(open_data(spark, data_dir, config).trips(), config)


def location_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    config: AuditConfig = DEFAULT_CONFIG,
    month: int = 11,
) -> DataFrame:
    """Forecast daily pickups per location for one month of 2025 from earlier trips, and include the actual counts."""
    return demand_forecast.forecast_month(
        open_data(spark, data_dir, config).trips(), config.after_year, month
    )


def location_demand_clusters(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Group high-volume pickup locations into four clusters by hourly demand profile.

    The clusters help match comparable locations inside and outside the zone.
    """
    data = open_data(spark, data_dir, config)
    clustered_locations = demand_clusters.cluster_profiles(
        demand_clusters.build_hourly_profiles(data.trips(), config), config
    )
    flagged_locations = data.zone.mark(clustered_locations, {"pickup_loc": "in_zone"})
    return flagged_locations.select(
        "pickup_loc", "in_zone", "trips", "cluster", "distance"
    )


def trips_with_weather(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Join daily trip counts from the 2025 files with daily precipitation."""
    data = open_data(spark, data_dir, config)
    return rain.join_weather(_load_daily_trip_counts(data), data.weather())


def rain_correlation(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the correlation between daily demand and rainfall, and report whether demand is elastic."""
    return rain.rain_correlation(trips_with_weather(spark, data_dir, config), config)


def rain_regression(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Regress daily demand on rainfall without writing result files."""
    return rain.fit_rain_regression(trips_with_weather(spark, data_dir, config), config)


def rain_trendline(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return daily demand and rainfall with the fitted trendline value for each day."""
    return rain.rain_trendline(trips_with_weather(spark, data_dir, config))


def rain_elasticity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the daily and monthly series and elasticity results, and return the regression of demand on rainfall."""
    data = open_data(spark, data_dir, config)
    results = ResultStore(
        spark, output_dir or generate_output_path(spark, "audit"), config
    )
    return stages.write_economics(data.trips(), data, results)


def rain_elasticity_by_location(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Regress demand on rainfall for each pickup location to find where demand is sensitive to weather."""
    data = open_data(spark, data_dir, config)
    return rain.compute_elasticity_by_location(
        filter_audit_year(data.trips(), config), data.weather(), config
    )


def wettest_month_demand(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank months by rainfall and report their demand on wet and dry days."""
    data = open_data(spark, data_dir, config)
    return rain.rank_months_by_rainfall(_load_daily_trip_counts(data), data.weather())
