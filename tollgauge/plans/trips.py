"""Trip-level tables for analysts and downstream jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.operators import ghosts, populations
from tollgauge.operators.imputation import shift_years
from tollgauge.operators.sampling import bernoulli_sample
from tollgauge.session import tune_shuffle_partitions
from tollgauge.sources.formats import stored, count_parquet_rows
from tollgauge.sources.inputs import open_data
from tollgauge.sources.month_store import ReconciliationError
from tollgauge.sources.schemas import FILE_PERIOD_SCHEMA, ROUTE_COLUMNS, TRIP_SCHEMA
from tollgauge.workspace import generate_output_path, run_concurrently

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ("src_year", "fleet")


def all_trips_view(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return both fleets' trips from the 2025 files with canonical names, and register the view `all_trips_2025`."""
    trips = populations.filter_audit_year(
        open_data(spark, data_dir, config).trips(), config
    ).selectExpr(*TRIP_SCHEMA)
    trips.createOrReplaceTempView(f"all_trips_{config.after_year}")
    return trips


def plausible_trips(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the trips from all years that are valid for traffic metrics, with their duration and speed."""
    return populations.filter_plausible_trips(
        open_data(spark, data_dir, config).trips().selectExpr("src_year", *TRIP_SCHEMA),
        config,
    )


def trip_rule_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write every trip with its duration, its speed and a flag for each rule and zone check."""
    data = open_data(spark, data_dir, config)
    trips = data.trips().selectExpr(
        "fleet",
        "src_year",
        "pickup_time",
        "dropoff_time",
        *ROUTE_COLUMNS,
        "trip_distance",
        "fare",
    )
    base_dir = output_dir or generate_output_path(spark, "flags")
    return stored(
        populations.with_rule_flags(trips, data.zone, config),
        f"{base_dir}/flagged_trips",
        PARTITION_COLUMNS,
    )


def clean_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write clean trips and ghost (impossible) trips to separate tables, and reconcile row counts with the input.

    The input count is observed during the cleaning pass. The output counts come from the written files.
    """
    trips = (
        open_data(spark, data_dir, config).trips().selectExpr("src_year", *TRIP_SCHEMA)
    )
    base_dir = output_dir or generate_output_path(spark, "clean")
    clean_path = f"{base_dir}/clean_trips"
    removed_path = f"{base_dir}/removed_trips"
    observation = Observation()
    observed_df = trips.observe(observation, count("*").alias("trips"))
    clean_df, _ = run_concurrently(
        spark,
        lambda: stored(
            ghosts.exclude_ghost_trips(observed_df, config),
            clean_path,
            PARTITION_COLUMNS,
        ),
        lambda: stored(ghosts.find_ghost_trips(trips, config), removed_path),
    )
    input_count = observation.get["trips"]
    clean_count = count_parquet_rows(spark, clean_path)
    removed_count = count_parquet_rows(spark, removed_path)
    if clean_count + removed_count != input_count:
        raise ReconciliationError(
            f"Of {input_count} trips, {clean_count} were kept and {removed_count} logged"
        )
    log.info("Kept %d trips and removed %d", clean_count, removed_count)
    return clean_df


def trip_sample(
    spark: SparkSession,
    data_dir: str,
    config: AuditConfig = DEFAULT_CONFIG,
    fraction: float = 0.3,
) -> DataFrame:
    """Return a reproducible random sample of all trips, independent of input order and partitioning."""
    trips = (
        open_data(spark, data_dir, config)
        .trips()
        .selectExpr(*FILE_PERIOD_SCHEMA, *TRIP_SCHEMA)
    )
    tune_shuffle_partitions(spark, data_dir)
    return bernoulli_sample(trips, fraction, config.seed)


def shift_trip_years(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Shift the trips from the 2024 files into 2025, as a baseline for year-over-year comparison."""
    baseline = (
        open_data(spark, data_dir, config)
        .trips_as_recorded()
        .filter(f"src_year = {config.before_year}")
    )
    return shift_years(
        baseline.selectExpr(*TRIP_SCHEMA), config.after_year - config.before_year
    )
