"""Data quality reports on the published trip files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tollgauge.config import FLEETS
from tollgauge.operators import quality
from tollgauge.session import tune_shuffle_partitions
from tollgauge.sources.formats import stored
from tollgauge.sources.inputs import open_data
from tollgauge.sources.layouts import (
    to_canonical_trips,
    validate_layout,
    rename_fleet_columns,
    union_by_name,
)
from tollgauge.sources.locations import LocationSet
from tollgauge.sources.month_store import in_versions, in_months, get_latest_versions
from tollgauge.sources.schemas import (
    FILE_KEY_COLUMNS,
    FILE_PERIOD_SCHEMA,
    TRIP_SCHEMA,
    UNIFIED_SCHEMA,
)
from tollgauge.workspace import generate_output_path, run_concurrently

PROFILED_COLUMNS = (
    "trip_distance",
    "fare_amount",
    "total_amount",
    "congestion_surcharge",
)


def trip_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid trips, quarantine invalid rows unchanged with their rejection reason, and count both per file.

    Nothing is written if a required column is missing or has an incompatible type in any fleet's table.
    """
    data = open_data(spark, data_dir)
    output_path = output_dir or generate_output_path(spark, "validation")
    known_locations = LocationSet.from_table(data.locations())
    is_valid = col("outcome") == quality.VALID

    valid_dfs, quarantine_writers = [], []
    for fleet in FLEETS:
        raw_df = data.raw_trips(fleet)
        renamed_df = rename_fleet_columns(raw_df, fleet)
        validate_layout(renamed_df)
        validated_df = quality.with_validation_outcome(renamed_df, known_locations)
        valid_dfs.append(
            to_canonical_trips(validated_df.filter(is_valid), fleet).selectExpr(
                *FILE_PERIOD_SCHEMA, *TRIP_SCHEMA
            )
        )
        rejected_df = (
            validated_df.toDF(*raw_df.columns, "outcome")
            .filter(~is_valid)
            .withColumn("fleet", lit(fleet))
        )
        quarantine_writers.append(
            partial(stored, rejected_df, f"{output_path}/quarantine/{fleet}")
        )

    def write_valid_trips() -> DataFrame:
        valid_trips_df = stored(
            union_by_name(valid_dfs),
            f"{output_path}/valid_trips",
            ["src_year", "fleet"],
        )
        return valid_trips_df.withColumn("outcome", lit(quality.VALID))

    written_dfs = run_concurrently(spark, write_valid_trips, *quarantine_writers)
    return quality.summarize_validation_outcomes(
        union_by_name(df.selectExpr(*FILE_KEY_COLUMNS, "outcome") for df in written_dfs)
    )


def column_drift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the distance and amount columns of each monthly file to detect missing columns and data drift."""
    trips_df = open_data(spark, data_dir).trips_as_recorded(legacy=True)
    return quality.profile_column_drift(
        trips_df.withColumnRenamed("fare", "fare_amount"), PROFILED_COLUMNS
    )


def publication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure trip publication lag, which indicates how long to wait before a month's figures are final."""
    return quality.publication_lag(open_data(spark, data_dir).trips_as_recorded())


def duplicate_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the deduplicated trips and return those that were published more than once."""
    tune_shuffle_partitions(spark, data_dir)
    deduplicated_df = quality.deduplicate_trips(open_data(spark, data_dir).trips())
    output_path = output_dir or generate_output_path(spark, "distinct")
    return stored(deduplicated_df, f"{output_path}/distinct_trips").filter("copies > 1")


def reissue_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips added or removed by the latest delivery of each corrected month. An update appears as both."""
    tune_shuffle_partitions(spark, data_dir)
    data = open_data(spark, data_dir)
    original_df = data.trips_as_recorded().filter(
        in_months(version.month for version in data.corrections)
    )
    original_months = {version.month for version in get_latest_versions(original_df)}
    replacement_versions = (
        version for version in data.corrections if version.month in original_months
    )
    corrected_df = data.deliveries().filter(in_versions(replacement_versions))
    diff_columns = (*FILE_PERIOD_SCHEMA, "vendor_id", *UNIFIED_SCHEMA)
    return quality.diff_rows(
        original_df.selectExpr(*diff_columns), corrected_df.selectExpr(*diff_columns)
    )
