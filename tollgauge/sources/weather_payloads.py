"""Parse daily precipitation from saved weather archive API responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    expr,
    format_string,
    from_json,
    posexplode_outer,
    sha2,
    struct,
    transform,
    when,
)

_SENTINEL_PAYLOAD_SCHEMA = "array<struct<daily: struct<time: array<string>, precipitation_sum: array<double>>, seal: string>>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def _parse_daily_json(payloads: DataFrame) -> DataFrame:
    """Add a `daily` column parsed from each body, or null if the body is not exactly one JSON object.

    Spark's parser stops after the first value and ignores trailing content. To detect such content, the
    body is parsed as the first element of an array whose second element is a sentinel holding the body's hash.
    """
    body_hash = sha2("body", 256)
    parsed = from_json(
        format_string('[%s,{"seal":"%s"}]', "body", body_hash),
        _SENTINEL_PAYLOAD_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    daily = when(expr("get(sealed, 1).seal") == body_hash, expr("get(sealed, 0).daily"))
    return payloads.withColumn("sealed", parsed).withColumn("daily", daily)


def _parse_strict_date(text: Column) -> Column:
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def parse_weather_payloads(payloads: DataFrame) -> DataFrame:
    """Zip and explode each payload's `daily.time` and `daily.precipitation_sum` into rows with status 'ok'.

    Each payload is accepted or rejected as a whole. An HTTP error, malformed JSON, mismatched array lengths,
    an invalid date or a non-numeric value produces a single row with status 'rejected' and position -1.
    """
    parsed = _parse_daily_json(payloads).withColumns(
        {
            "date": transform("daily.time", _parse_strict_date),
            "precipitation": col("daily.precipitation_sum"),
        }
    )
    is_valid = expr(
        "http_status = 200 AND array_size(date) = array_size(precipitation) AND forall(date, day -> day IS NOT NULL)"
    )
    exploded = parsed.withColumn(
        "days", when(is_valid, arrays_zip("date", "precipitation"))
    ).select(
        "payload_id",
        "fetched_at",
        expr("IF(days IS NULL, 'rejected', 'ok') AS status"),
        posexplode_outer("days").alias("position", "day"),
    )
    return exploded.filter("position IS NOT NULL OR status = 'rejected'").selectExpr(
        "payload_id",
        "coalesce(position, -1) AS position",
        "status",
        "day.date",
        "day.precipitation",
        "fetched_at",
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the most recently fetched reading for each date.

    Ties are broken by the highest payload ID, then the highest position. Readings with a null
    `fetched_at`, such as those from the seed cache, have the lowest precedence.
    """
    latest = F.max(struct("fetched_at", "payload_id", "position", "precipitation"))
    return (
        readings.groupBy("date").agg(latest.alias("latest")).select("date", "latest.*")
    )
