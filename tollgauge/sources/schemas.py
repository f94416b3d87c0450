"""Schemas for the input tables and the canonical trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Schema = dict[str, str]

# Year and month from the source file name. These may differ from the row's own timestamps.
FILE_PERIOD_SCHEMA: Schema = {"src_year": "int", "src_month": "int"}
FILE_KEY_COLUMNS = ("fleet", *FILE_PERIOD_SCHEMA)

UNIFIED_SCHEMA: Schema = {
    "pickup_time": "timestamp_ntz",
    "dropoff_time": "timestamp_ntz",
    "pickup_loc": "bigint",
    "dropoff_loc": "bigint",
    "trip_distance": "double",
    "fare": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}
TRIP_SCHEMA: Schema = {"vendor_id": "bigint", "fleet": "string", **UNIFIED_SCHEMA}
OTHER_CHARGE_COLUMNS = ("extra", "tip_amount", "tolls_amount", "airport_fee")
TRIP_DETAILS_SCHEMA: Schema = {
    **dict.fromkeys(OTHER_CHARGE_COLUMNS, "double"),
    "payment_type": "bigint",
    "rate_code": "bigint",
}
CANONICAL_TRIP_SCHEMA: Schema = {
    **FILE_PERIOD_SCHEMA,
    **TRIP_SCHEMA,
    **TRIP_DETAILS_SCHEMA,
}
ROUTE_COLUMNS = ("pickup_loc", "dropoff_loc")

_METER_SCHEMA: Schema = {
    "vendorid": "bigint",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "ratecodeid": "bigint",
    "store_and_fwd_flag": "string",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "total_amount": "double",
}
_YELLOW_SCHEMA: Schema = {
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    **_METER_SCHEMA,
    "congestion_surcharge": "double",
    "airport_fee": "double",
    **FILE_PERIOD_SCHEMA,
}

TABLE_SCHEMAS: dict[str, Schema] = {
    "yellow_trips": _YELLOW_SCHEMA,
    "yellow_reissues": {**_YELLOW_SCHEMA, "delivered_at": "timestamp_ntz"},
    "yellow_legacy": {
        "tpep_pickup_datetime": "bigint",
        "tpep_dropoff_datetime": "bigint",
        **_METER_SCHEMA,
        "pulocationid": "double",
        "dolocationid": "double",
        "passenger_count": "double",
        "ratecodeid": "double",
        "payment_type": "int",
        **FILE_PERIOD_SCHEMA,
    },
    "green_trips": {
        "lpep_pickup_datetime": "timestamp_ntz",
        "lpep_dropoff_datetime": "timestamp_ntz",
        **_METER_SCHEMA,
        "passenger_count": "int",
        "ratecodeid": "int",
        "payment_type": "int",
        "congestion_surcharge": "double",
        "ehail_fee": "double",
        "trip_type": "int",
        **FILE_PERIOD_SCHEMA,
    },
    "export_lines": {"line_id": "bigint", "file_name": "string", "line_text": "string"},
    "weather_cache": {"obs_date": "date", "precipitation": "double"},
    "weather_payloads": {
        "payload_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "body": "string",
    },
    "landing_files": {"file_path": "string", "size_bytes": "bigint"},
    "zone_lookup": {"locationid": "bigint", "borough": "string", "zone_name": "string"},
    "toll_zone": {"locationid": "bigint"},
    "zone_borders": {"locationid": "bigint", "neighbour_id": "bigint"},
}

# Source columns that may be missing from a trip table. No key metric depends on them.
OPTIONAL_COLUMNS = {
    *OTHER_CHARGE_COLUMNS,
    *(
        "passenger_count",
        "ratecodeid",
        "store_and_fwd_flag",
        "payment_type",
        "ehail_fee",
        "trip_type",
    ),
}

WEATHER_SCHEMA: Schema = {"date": "date", "precipitation": "double"}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def create_null_df(spark: SparkSession, schema: Schema, rows: int = 0) -> DataFrame:
    """Create a DataFrame with the given schema and `rows` all-null rows. Spark prunes an empty one from the plan."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return (
        spark.range(rows, numPartitions=1).selectExpr(*null_exprs).filter(lit(rows > 0))
    )
