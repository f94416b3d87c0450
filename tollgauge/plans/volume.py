"""Reports on trip volume, origin-destination flows and concurrent trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.functions.clock import month_bounds
from tollgauge.models.synthetic_control import estimate_counterfactual_volume
from tollgauge.operators import concurrency, coverage, volume
from tollgauge.operators.populations import filter_by_zone
from tollgauge.sources.inputs import open_data
from tollgauge.sources.month_store import MonthStore, in_versions
from tollgauge.workspace import generate_output_path


def zone_volume_change(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare first-quarter dropoffs in the zone before and after the toll began, per fleet and overall."""
    data = open_data(spark, data_dir, config)
    return volume.compute_volume_change(
        volume.compute_zone_volume(data.trips(), data.zone, config), config
    )


def zone_volume_counterfactual(
    spark: SparkSession,
    data_dir: str,
    config: AuditConfig = DEFAULT_CONFIG,
    last_month: int = 11,
) -> DataFrame:
    """Compare daily dropoffs in the zone with a no-toll synthetic control built from comparable locations."""
    data = open_data(spark, data_dir, config)
    (start_date, _), (_, end_date) = month_bounds(config.before_year, 1), month_bounds(
        config.after_year, last_month
    )
    return estimate_counterfactual_volume(
        data.trips(),
        data.zone,
        data.table("zone_borders"),
        start_date,
        end_date,
        config,
    )


def border_effect(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the yellow fleet's first-quarter dropoffs per location before and after the toll began."""
    return volume.border_effect(
        open_data(spark, data_dir, config).trips(config.traffic_fleets), config
    )


def top_border_increases(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the 15 locations with the largest increase in dropoffs, a possible sign of toll avoidance."""
    return volume.get_top_border_increases(
        border_effect(spark, data_dir, config), config
    )


def border_ring_effect(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the change in dropoffs by ring, the number of borders between a location and the zone."""
    data = open_data(spark, data_dir, config)
    trips = data.trips(config.traffic_fleets)
    return volume.compute_dropoff_change_by_ring(
        trips, data.zone, data.table("zone_borders"), data.locations(), config
    )


def route_flow_change(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the first-quarter origin-destination matrix before and after the toll began."""
    data = open_data(spark, data_dir, config)
    return volume.route_flow_change(data.trips(), data.zone, config)


def location_flow_rank(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each location's yearly PageRank over trip flows, showing where taxis concentrate in the long run."""
    data = open_data(spark, data_dir, config)
    return volume.compute_location_page_rank(data.trips(), data.zone, config)


def zone_trips_in_progress(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the daily peak number of concurrent zone trips, a direct measure of congestion."""
    data = open_data(spark, data_dir, config)
    return concurrency.compute_daily_peak_concurrency(
        filter_by_zone(data.trips(), data.zone, "touches")
    )


def approx_service_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a sketch per new monthly file, then estimate distinct routes and route-hours per period from all sketches."""
    base_dir = output_dir or generate_output_path(spark, "coverage")
    sketch_store = MonthStore(
        spark,
        f"{base_dir}/monthly_sketches",
        coverage.SKETCH_SCHEMA,
        trips_per_row="trips",
    )
    trips = coverage.filter_known_route_and_hour(open_data(spark, data_dir).trips())
    pending_versions = sketch_store.due_among(trips)
    sketch_store.replace(
        coverage.build_monthly_sketches(trips.filter(in_versions(pending_versions))),
        pending_versions,
    )
    return coverage.estimate_service_coverage(sketch_store.read())
