"""Surcharge leakage reports on trips in the 2025 files that entered the toll zone without paying."""

from __future__ import annotations

import logging

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.models import leakage_risk
from tollgauge.operators import leakage, through_traffic
from tollgauge.operators.populations import filter_audit_year, filter_entering_trips
from tollgauge.sources.formats import stored
from tollgauge.sources.inputs import AuditData, open_data
from tollgauge.sources.schemas import ROUTE_COLUMNS
from tollgauge.workspace import generate_output_path

log = logging.getLogger(__name__)


def _load_entering_trips(data: AuditData) -> DataFrame:
    return filter_entering_trips(
        filter_audit_year(data.trips(), data.config), data.zone, data.config
    )


def _load_leakage_by_location(data: AuditData) -> DataFrame:
    return leakage.aggregate_leakage_by_location(_load_entering_trips(data))


def surcharge_leakage(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute compliance and leakage for each pickup location with more than 100 entering trips."""
    return leakage.compute_surcharge_leakage(
        _load_leakage_by_location(open_data(spark, data_dir, config)), config
    )


def top_leakage(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the 20 pickup locations with the highest leakage rates."""
    return leakage.top_leakage(
        _load_leakage_by_location(open_data(spark, data_dir, config)), config
    )


def leakage_alert(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the top five leakage locations with their borough and name, for enforcement staff."""
    data = open_data(spark, data_dir, config)
    return leakage.leakage_alert(
        _load_leakage_by_location(data), data.locations(), config
    )


def leakage_overview(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize the overall leakage rate, lost revenue, and the top three locations' share of leakage."""
    return leakage.summarize_leakage(
        _load_leakage_by_location(open_data(spark, data_dir, config)), config
    )


def vendor_leakage_streaks(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find streaks of two or more days on which most of a vendor's entering trips were not charged."""
    return leakage.find_vendor_leakage_streaks(
        _load_entering_trips(open_data(spark, data_dir, config))
    )


def approx_heavy_leaking_routes(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find heavy-hitter routes that each account for more than 0.5% of all missing surcharges."""
    return leakage.find_heavy_hitter_routes(
        _load_entering_trips(open_data(spark, data_dir, config))
    )


def leakage_hotspot_clusters(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Group locations with above-average leakage into connected components that can be monitored together."""
    data = open_data(spark, data_dir, config)
    return leakage.find_hotspot_clusters(
        _load_leakage_by_location(data), data.table("zone_borders"), config
    )


def leakage_by_zone_edge(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate leakage by pickup and dropoff distance from the zone boundary, to test if GPS errors explain it."""
    data = open_data(spark, data_dir, config)
    return leakage.aggregate_leakage_by_boundary_distance(
        _load_entering_trips(data), data.zone, data.table("zone_borders")
    )


def zone_through_traffic(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report missed tolls on routes that start and end outside the zone but whose shortest path crosses it."""
    data = open_data(spark, data_dir, config)
    routes_df = through_traffic.aggregate_outside_routes(
        filter_audit_year(data.trips(), config), data.zone, config
    )
    return through_traffic.find_zone_crossing_routes(
        routes_df, data.zone, data.table("zone_borders"), config
    )


def leakage_risk_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
    last_training_month: int = 8,
    max_cell_share: float = 0.02,
) -> DataFrame:
    """Train a leakage model on entering trips through `last_training_month` and write risk scores for later ones.

    Scoring uses the saved model, so the scores match those of any downstream job that loads it. The training weight
    of trips with identical features is capped at `max_cell_share` of all trips; set it to 1 to disable the cap.
    """
    entering_df = _load_entering_trips(open_data(spark, data_dir, config))
    output_path = output_dir or generate_output_path(spark, "risk")
    model_path = f"{output_path}/leakage_risk_model"
    model = leakage_risk.fit_leakage_risk(
        entering_df.filter(f"src_month <= {last_training_month}"), max_cell_share
    )
    model.write().overwrite().save(model_path)

    holdout_df = entering_df.filter(f"src_month > {last_training_month}")
    predictions_df = leakage_risk.score_leakage_risk(
        PipelineModel.load(model_path), holdout_df
    )
    output_df = predictions_df.selectExpr(
        "fleet", "vendor_id", "pickup_time", *ROUTE_COLUMNS, "leaked", "risk"
    )
    scores_df = stored(output_df, f"{output_path}/leakage_risk")
    log.info(
        "Quality on the scored months: %s",
        leakage_risk.evaluate_leakage_risk(scores_df).first().asDict(),
    )
    return scores_df
