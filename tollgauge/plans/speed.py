"""Traffic speed reports, based on yellow fleet trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.functions import rules
from tollgauge.models import fixed_effects, travel_time
from tollgauge.operators import speed
from tollgauge.operators.populations import filter_plausible_trips, filter_by_zone
from tollgauge.sources.inputs import open_data


def _load_speed_population(
    spark: SparkSession, data_dir: str, config: AuditConfig
) -> DataFrame:
    data = open_data(spark, data_dir, config)
    return speed.filter_speed_population(
        data.trips(config.traffic_fleets), data.zone, config
    )


def velocity_grid(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute mean first-quarter speed into the zone by weekday and hour, for the pre-toll and toll years."""
    return speed.velocity_grid(_load_speed_population(spark, data_dir, config))


def velocity_pivot(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Pivot the velocity grid into a heat map with weekday rows and hour columns."""
    return speed.velocity_pivot(velocity_grid(spark, data_dir, config))


def speed_change(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return a single row with the change in speed of trips into the zone."""
    return speed.compute_speed_change(velocity_grid(spark, data_dir, config), config)


def peak_hour_speed_change(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the speed change in peak and off-peak hours."""
    return speed.compute_peak_hour_change(
        velocity_grid(spark, data_dir, config), config
    )


def monthly_speed_trend(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the monthly difference-in-differences in speed between inbound trips and trips outside the zone."""
    data = open_data(spark, data_dir, config)
    return speed.compute_monthly_trend(
        data.trips(config.traffic_fleets), data.zone, config
    )


def weekly_toll_effect(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the weekly net speed change, including pre-toll weeks to check for a pre-existing trend."""
    data = open_data(spark, data_dir, config)
    return speed.weekly_toll_effect(
        data.trips(config.traffic_fleets), data.zone, config
    )


def same_route_time_change(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare travel times on matched routes and hours to control for changes in the trip mix."""
    return speed.same_route_time_change(
        _load_speed_population(spark, data_dir, config), config
    )


def approx_speed_percentiles(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute approximate speed percentiles for trips into the zone, by year and hour."""
    return speed.compute_speed_percentiles(
        _load_speed_population(spark, data_dir, config)
    )


def speed_change_interval(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the change in mean speed with a 95% bootstrap confidence interval, resampling by day."""
    return speed.bootstrap_speed_change_interval(
        _load_speed_population(spark, data_dir, config), config
    )


def toll_speed_fixed_effects(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the toll's effect on speed, controlling for route and day fixed effects."""
    data = open_data(spark, data_dir, config)
    return fixed_effects.toll_speed_effect(
        data.trips(config.traffic_fleets), data.zone, config
    )


def trip_time_counterfactual(
    spark: SparkSession,
    data_dir: str,
    config: AuditConfig = DEFAULT_CONFIG,
    last_training_month: int = 10,
) -> DataFrame:
    """Compare actual inbound travel times with predicted no-toll times for each file after the training period.

    The training period ends with `last_training_month` of the pre-toll year. The remaining pre-toll
    months serve as a holdout set for validating the model, and later months measure the toll's effect.
    """
    data = open_data(spark, data_dir, config)
    inbound_df = filter_plausible_trips(
        filter_by_zone(data.trips(config.traffic_fleets), data.zone, "ends_in"), config
    )
    is_training = rules.is_published_by(config.before_year, last_training_month)
    model = travel_time.fit_travel_time(inbound_df.filter(is_training))
    return travel_time.compare_predicted_to_actual(
        model, inbound_df.filter(~is_training)
    )
