import pytest
from pyspark.errors import ArithmeticException

from tests.support import to_datetime, create_df, collect_tuples
from tollgauge.sources import layouts
from tollgauge.sources.schemas import UNIFIED_SCHEMA

LEGACY_SCHEMA = (
    "Fare_Amount double, tpep_pickup_datetime bigint, tpep_dropoff_datetime bigint,"
    " PULocationID double, DOLocationID int, trip_distance int, total_amount double, extra double"
)


def test_standardize_converts_legacy_schema_to_unified_schema(spark):
    raw_df = create_df(
        spark,
        LEGACY_SCHEMA,
        [(9.5, 1_741_487_400_000_001_999, -1, 4.9, 7, 2, None, 1.0)],
    )
    unified_df = layouts.standardize(raw_df, "yellow")
    assert unified_df.dtypes == list(UNIFIED_SCHEMA.items())
    expected_timestamps = to_datetime("2025-03-09 02:30:00.000001"), to_datetime(
        "1969-12-31 23:59:59.999999"
    )
    assert collect_tuples(unified_df) == [
        (*expected_timestamps, 4, 7, 2.0, 9.5, None, 0.0)
    ]


def test_cast_overflow_raises_only_in_strict_conversion(spark):
    raw_df = create_df(spark, LEGACY_SCHEMA, [(9.5, 0, 0, 1e30, 7, 2, 9.5, 0.0)])
    renamed_df = layouts.rename_fleet_columns(raw_df, "yellow")
    assert collect_tuples(renamed_df.select(layouts.is_unconvertible(renamed_df))) == [
        (True,)
    ]
    assert layouts.to_canonical_trips(raw_df, "yellow").first().pickup_loc is None
    with pytest.raises(ArithmeticException):
        layouts.standardize(raw_df, "yellow").collect()


def test_layout_error_lists_missing_columns_and_type_mismatches(spark):
    raw_df = create_df(
        spark, LEGACY_SCHEMA.replace("total_amount double", "total_amount boolean"), []
    ).drop("Fare_Amount")
    with pytest.raises(
        layouts.LayoutError, match="fare is absent; total_amount is of type boolean"
    ):
        layouts.standardize(raw_df, "yellow")


def test_standardize_does_not_map_timestamp_columns_from_other_fleet(spark):
    with pytest.raises(layouts.LayoutError, match="pickup_time is absent"):
        layouts.standardize(create_df(spark, LEGACY_SCHEMA, []), "green")


def test_unknown_fleet_raises_value_error(spark):
    with pytest.raises(ValueError, match="Unknown fleet 'blue'"):
        layouts.rename_fleet_columns(create_df(spark, LEGACY_SCHEMA, []), "blue")


def test_utc_to_timestamp_ntz_preserves_wall_clock_time(spark):
    utc_df = spark.sql("SELECT TIMESTAMP '2025-03-09 02:30:00Z' AS pickup_time")
    assert collect_tuples(
        layouts.conform_to_schema(utc_df, {"pickup_time": "timestamp_ntz"})
    ) == [(to_datetime("2025-03-09 02:30"),)]
