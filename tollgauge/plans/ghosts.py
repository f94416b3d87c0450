"""Reports on ghost trips (physically impossible trips) and the vendors whose meters record them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.operators import ghosts
from tollgauge.operators.populations import filter_audit_year
from tollgauge.plans import stages
from tollgauge.sources.inputs import open_data
from tollgauge.sources.results import ResultStore
from tollgauge.sources.schemas import ROUTE_COLUMNS, TRIP_SCHEMA
from tollgauge.workspace import generate_output_path


def _load_ghost_trips(
    spark: SparkSession, data_dir: str, config: AuditConfig
) -> DataFrame:
    return ghosts.find_ghost_trips(
        filter_audit_year(open_data(spark, data_dir, config).trips(), config), config
    )


def ghost_trip_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write and return the audit log of ghost trips in the 2025 files, with the rule each trip violates."""
    results = ResultStore(
        spark, output_dir or generate_output_path(spark, "audit"), config
    )
    stages.write_ghost_log(open_data(spark, data_dir, config).trips(), results)
    stages.log_ghost_summary(results)
    return results.scan_table("ghost_trip_audit")


def ghosts_by_vendor(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count ghost trips in the 2025 files by vendor."""
    return ghosts.count_ghosts_by_vendor(_load_ghost_trips(spark, data_dir, config))


def top_ghost_vendors(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the five vendors with the most ghost trips in the 2025 files."""
    return ghosts.top_ghost_vendors(ghosts_by_vendor(spark, data_dir, config), config)


def ghost_rule_breakdown(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Summarize ghost trips by source year and rule: count, share of all trips and affected fares."""
    return ghosts.summarize_by_rule(open_data(spark, data_dir, config).trips(), config)


def ghost_threshold_sweep(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count trips in the 2025 files that would be flagged under alternative speed and fare thresholds."""
    return ghosts.sweep_thresholds(
        filter_audit_year(open_data(spark, data_dir, config).trips(), config), config
    )


def ghost_effect_on_findings(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Measure how ghost trips, which the audit does not filter out, affect the revenue and leakage metrics."""
    data = open_data(spark, data_dir, config)
    return ghosts.compute_ghost_impact(
        filter_audit_year(data.trips(), config), data.zone, config
    )


def clock_change_ghosts(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return ghost trips from all years that the autumn DST transition can explain. These are not evidence of fraud."""
    return ghosts.find_dst_false_positives(
        open_data(spark, data_dir, config).trips().selectExpr(*TRIP_SCHEMA), config
    )


def vendor_monthly_scorecard(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute each vendor's monthly ghost trip rate and rank it against the other vendors."""
    return ghosts.build_vendor_scorecard(
        open_data(spark, data_dir, config).trips(), config
    )


def vendor_audit_sample(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Randomly sample 50 ghost trips per vendor for manual review, with sampling weights to extrapolate findings."""
    output_cols = (
        "vendor_id",
        "fleet",
        "pickup_time",
        "dropoff_time",
        *ROUTE_COLUMNS,
        "trip_distance",
        "fare",
    )
    return ghosts.sample_ghosts_by_vendor(
        _load_ghost_trips(spark, data_dir, config).selectExpr(*output_cols), config
    )
