"""Reports on toll revenue and the revenue impact of proposed policy changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.models.toll_schedule import recommend_tolls
from tollgauge.operators import revenue
from tollgauge.operators.populations import filter_audit_year, filter_tolled_trips
from tollgauge.session import tune_shuffle_partitions
from tollgauge.sources.inputs import AuditData, open_data


def _load_tolled_trips(data: AuditData) -> DataFrame:
    return filter_tolled_trips(
        filter_audit_year(data.trips(), data.config), data.zone, data.config
    )


def surcharge_revenue(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return a single row with the toll revenue and tolled trip count for the 2025 files."""
    return revenue.compute_surcharge_revenue(
        _load_tolled_trips(open_data(spark, data_dir, config))
    )


def surcharge_revenue_rollup(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Roll up toll revenue for the 2025 files, with subtotals by fleet, monthly file and pickup borough."""
    data = open_data(spark, data_dir, config)
    return revenue.roll_up_revenue(_load_tolled_trips(data), data.locations())


def revenue_reconciliation(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Break down each fleet's reported toll revenue into duplicates, refunds, ghost trips and valid trips."""
    tune_shuffle_partitions(spark, data_dir)
    return revenue.revenue_reconciliation(
        _load_tolled_trips(open_data(spark, data_dir, config)), config
    )


def surcharge_billing_check(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report each vendor's tolls that were billed but not recorded, recorded but not billed, or not owed."""
    data = open_data(spark, data_dir, config)
    return revenue.find_billing_mismatches(
        filter_audit_year(data.trips(), config), data.zone, config
    )


def rain_discount_cost(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the monthly cost of a $1 toll discount on days with more than 10 mm of rain."""
    data = open_data(spark, data_dir, config)
    return revenue.rain_discount_cost(_load_tolled_trips(data), data.weather())


def zone_expansion_candidates(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Rank locations adjacent to the zone by the incremental revenue from adding each one to it."""
    data = open_data(spark, data_dir, config)
    trips_df = filter_audit_year(data.trips(), config)
    return revenue.estimate_expansion_revenue(
        trips_df, data.zone, data.table("zone_borders"), config
    )


def weather_toll_schedule(
    spark: SparkSession,
    data_dir: str,
    config: AuditConfig = DEFAULT_CONFIG,
    step: float = 0.25,
    ceiling: float = 10.0,
) -> DataFrame:
    """Recommend a toll for each hour and rain level, and report the assumed price sensitivity."""
    data = open_data(spark, data_dir, config)
    return recommend_tolls(
        data.trips(), data.zone, data.weather(), config, step, ceiling
    )
