"""Data quality checks: missing files, invalid rows, column drift, duplicates and changed records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    explode,
    expr,
    format_string,
    lag,
    lit,
    when,
)

from tollgauge.config import DEFAULT_CONFIG, FLEETS, AuditConfig
from tollgauge.functions import rules
from tollgauge.functions.arithmetic import sum_over_partition
from tollgauge.operators.relational import explode_fixed_rows
from tollgauge.sources.locations import LocationSet
from tollgauge.sources.monthly_files import PATH_FORMAT
from tollgauge.sources.schemas import FILE_KEY_COLUMNS, FILE_PERIOD_SCHEMA, TRIP_SCHEMA

VALID = "valid"


def build_expected_partitions(
    spark: SparkSession, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """List the monthly files required by the analysis or the unified exports, with their published paths.

    The analysis needs both comparison years and the imputation donor months. The exports cover the
    months common to all those years, which excludes the imputed month.
    """
    donor_years = [year for year, _ in config.donors]
    year = col("src_year")
    is_imputed = col("src_month") == config.imputed_month
    for_analysis = when(
        is_imputed, year.isin(config.before_year, *donor_years)
    ).otherwise(year.isin(*config.years))
    partitions = (
        spark.range(1, 13, numPartitions=1)
        .selectExpr("int(id) AS src_month")
        .withColumn("src_year", explode(lit(sorted({*donor_years, *config.years}))))
        .withColumn("fleet", explode(lit(list(FLEETS))))
    )
    return partitions.select(
        *FILE_KEY_COLUMNS,
        format_string(PATH_FORMAT, "src_year", "fleet", "src_month").alias("file_path"),
        for_analysis.alias("for_analysis"),
        (~is_imputed).alias("for_unification"),
    ).filter("for_analysis OR for_unification")


def check_partition_coverage(
    expected: DataFrame, listing: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add each expected file's listed `size_bytes` and its `status`: 'ok', 'undersized' or 'missing'."""
    size = col("size_bytes")
    status = rules.first_match(
        {"missing": size.isNull(), "ok": size > config.min_file_bytes}, "undersized"
    )
    joined = expected.join(listing, "file_path", "left")
    return joined.select(*expected.columns, "size_bytes", status.alias("status"))


def count_trips_per_file(trips: DataFrame) -> DataFrame:
    """Count the rows in each monthly file."""
    return trips.groupBy(*FILE_KEY_COLUMNS).agg(expr("count(*) AS trips"))


def build_file_inventory(raw_trips: DataFrame) -> DataFrame:
    """Summarize each monthly file: row count, non-null counts of optional columns, passengers and pickup time range."""
    return raw_trips.groupBy(*FILE_KEY_COLUMNS).agg(
        expr("count(*) AS trips"),
        expr("count(congestion_surcharge) AS with_surcharge"),
        expr("count(airport_fee) AS with_airport_fee"),
        expr("count(trip_type) AS with_trip_type"),
        expr("zeroifnull(sum(double(passenger_count))) AS passengers"),
        expr("min(pickup_time) AS first_pickup"),
        expr("max(pickup_time) AS last_pickup"),
    )


def publication_lag(trips: DataFrame) -> DataFrame:
    """Count trips by fleet and publication lag in months, with the cumulative share published at each lag.

    The lag is negative for trips dated after their file's month. It is null for undated trips, which sort last.
    """
    counts = trips.groupBy("fleet", rules.months_late().alias("months_late")).agg(
        expr("count(*) AS trips")
    )
    fleet_window = Window.partitionBy("fleet")
    cumulative_trips = F.sum("trips").over(
        fleet_window.orderBy(asc_nulls_last("months_late"))
    )
    return counts.withColumn(
        "known_share", cumulative_trips / F.sum("trips").over(fleet_window)
    )


def with_validation_outcome(
    trips: DataFrame, known_locations: LocationSet
) -> DataFrame:
    """Add `outcome`: the first validation rule a trip fails, or 'valid' if it passes them all."""
    flagged_trips = known_locations.mark(
        trips, {"pickup_loc": "pickup_known", "dropoff_loc": "dropoff_known"}
    )
    failure_conditions = {
        "missing_time": expr("pickup_time IS NULL OR dropoff_time IS NULL"),
        "unknown_location": expr("(pickup_known AND dropoff_known) IS NOT TRUE"),
        "missing_value": expr(
            "trip_distance IS NULL OR fare IS NULL OR total_amount IS NULL"
        ),
        "negative_value": expr("trip_distance < 0 OR fare < 0 OR total_amount < 0"),
        "time_reversed": expr("dropoff_time < pickup_time"),
        "outside_month": ~rules.is_in_file_month(),
    }
    return flagged_trips.withColumn(
        "outcome", rules.first_match(failure_conditions, VALID)
    ).drop("pickup_known", "dropoff_known")


def summarize_validation_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count trips per monthly file and validation outcome, with each outcome's share of the file."""
    counts = outcomes.groupBy(*FILE_KEY_COLUMNS, "outcome").agg(
        expr("count(*) AS trips")
    )
    return counts.withColumn(
        "share", col("trips") / sum_over_partition("trips", *FILE_KEY_COLUMNS)
    )


def profile_column_drift(trips: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile the given numeric columns per monthly file, including each one's null share in the previous file."""
    profiles = explode_fixed_rows(
        {
            "column_name": name,
            "trips": count("*"),
            "null_count": count("*") - count(name),
            "zero_count": count_if(col(name) == 0),
            "negative_count": count_if(col(name) < 0),
            "min_value": F.min(name),
            "max_value": F.max(name),
            "mean_value": avg(name),
        }
        for name in columns
    )
    history_window = Window.partitionBy("fleet", "column_name").orderBy(
        *FILE_PERIOD_SCHEMA
    )
    return (
        trips.groupBy(*FILE_KEY_COLUMNS)
        .agg(profiles)
        .withColumn("null_share", expr("null_count / trips"))
        .withColumn("previous_null_share", lag("null_share").over(history_window))
    )


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate trips, adding each trip's occurrence count (`copies`) and distinct monthly file count (`files`).

    A distinct count would add a second shuffle, and `collect_set` would force a sort. Files are
    tracked in bitmasks instead, with one bit per month and one 60-bit mask per five-year bucket.
    """
    year_bucket = expr("floor(src_year / 5)")
    file_bit = expr("shiftleft(1L, pmod(src_year, 5) * 12 + src_month)")
    bucket_ids = [row[0] for row in trips.select(year_bucket).distinct().collect()]
    bitmasks = (
        bit_or(when(year_bucket == bucket_id, file_bit).otherwise(0))
        for bucket_id in bucket_ids
    )
    file_count = sum(map(bit_count, bitmasks), lit(0)).cast("bigint")
    return trips.groupBy(*TRIP_SCHEMA).agg(
        count("*").alias("copies"), file_count.alias("files")
    )


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows whose occurrence counts differ between two keyless tables, using null-safe equality."""
    combined = before.withColumn("is_after", lit(False)).unionByName(
        after.withColumn("is_after", lit(True))
    )
    counts = combined.groupBy(*before.columns).agg(
        expr("count_if(NOT is_after) AS copies_before"),
        expr("count_if(is_after) AS copies_after"),
    )
    return counts.filter("copies_before != copies_after")
