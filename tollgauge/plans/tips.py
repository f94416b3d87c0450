"""Reports on the effect of the toll on tips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.operators import tips
from tollgauge.operators.populations import filter_audit_year
from tollgauge.operators.relational import sort_chronologically
from tollgauge.sources.inputs import open_data


def _load_monthly_tips(
    spark: SparkSession, data_dir: str, config: AuditConfig
) -> DataFrame:
    return tips.monthly_tips(
        filter_audit_year(open_data(spark, data_dir, config).trips(), config)
    )


def monthly_tips(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the mean surcharge and mean tip percentage for each month of the 2025 files, sorted by month."""
    return sort_chronologically(_load_monthly_tips(spark, data_dir, config), "month")


def tip_crowding_out(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report whether months with higher surcharges have lower tips."""
    return tips.detect_tip_crowding_out(
        _load_monthly_tips(spark, data_dir, config), config
    )


def tip_change_by_distance(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the change in tips from 2024 to 2025 by fleet and trip distance."""
    return tips.tip_change_by_distance(
        open_data(spark, data_dir, config).trips(), config
    )


def driver_tip_loss(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate taxi drivers' loss in recorded tips, in dollars per fleet and borough."""
    data = open_data(spark, data_dir, config)
    return tips.estimate_tip_loss(data.trips(), data.locations(), config)


def tip_surcharge_regression(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the trip-level change in tip per dollar of surcharge, controlling for fare and distance."""
    return tips.tip_surcharge_regression(
        open_data(spark, data_dir, config).trips(), config
    )
