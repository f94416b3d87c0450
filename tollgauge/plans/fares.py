"""Reports on fare anomalies and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.models.anomalies import score_trips
from tollgauge.operators import fares
from tollgauge.operators.populations import filter_audit_year
from tollgauge.session import tune_shuffle_partitions
from tollgauge.sources.inputs import open_data
from tollgauge.sources.schemas import ROUTE_COLUMNS, TRIP_SCHEMA


def route_fare_outliers(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return trips whose fare is more than twice the median for their route."""
    outliers = fares.find_route_fare_outliers(
        open_data(spark, data_dir, config).trips(), config
    )
    return outliers.selectExpr(
        "fleet",
        "vendor_id",
        "pickup_time",
        *ROUTE_COLUMNS,
        "fare",
        "median_fare",
        "route_trips",
    )


def vendor_fare_residuals(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each vendor's fare residuals in the 2025 files, using a fare model fitted on distance and duration."""
    return fares.compute_vendor_fare_residuals(
        filter_audit_year(open_data(spark, data_dir, config).trips(), config), config
    )


def anomalous_trip_scores(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return every trip with an anomaly score for its duration, distance and charges relative to its route."""
    return score_trips(
        open_data(spark, data_dir, config).trips().selectExpr(*TRIP_SCHEMA), config
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count refunds with and without a matching recorded trip, by fleet and vendor."""
    tune_shuffle_partitions(spark, data_dir)
    return fares.match_refunds(open_data(spark, data_dir).trips())
