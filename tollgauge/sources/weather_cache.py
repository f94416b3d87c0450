"""A persistent weather cache that holds the latest reading for each date."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tollgauge.sources import files
from tollgauge.sources.dated_table import MonthPartitionedTable
from tollgauge.sources.formats import sink_csv
from tollgauge.sources.layouts import union_by_name
from tollgauge.sources.schemas import WEATHER_SCHEMA
from tollgauge.sources.weather_payloads import get_latest_readings
from tollgauge.workspace import run_concurrently

log = logging.getLogger(__name__)

WEATHER_CACHE_SCHEMA = {
    **WEATHER_SCHEMA,
    "fetched_at": "timestamp_ntz",
    "payload_id": "bigint",
    "position": "int",
}


def report_rejected_payloads(readings: DataFrame, output_dir: str) -> None:
    """List the payloads rejected by `parse_weather_payloads` in `rejected_payloads`, and warn if there are any."""
    rejected = readings.filter("status = 'rejected'").select("payload_id", "fetched_at")
    path = f"{output_dir}/rejected_payloads"
    sink_csv(rejected, path)
    if count := rejected.count():
        log.warning(
            "Passed over %d unusable weather payloads, which are listed in %s",
            count,
            path,
        )


def _merge_latest_readings(stored_days: DataFrame, new_days: DataFrame) -> DataFrame:
    unmatched_seed_days = stored_days.filter("fetched_at IS NULL").join(
        new_days, "date", "left_anti"
    )
    return get_latest_readings(
        union_by_name(
            [
                stored_days.filter("fetched_at IS NOT NULL"),
                unmatched_seed_days,
                new_days,
            ]
        )
    )


def merge_weather(
    seed_cache: DataFrame, readings: DataFrame, output_dir: str
) -> DataFrame:
    """Upsert `seed_cache` and the materialized output of `parse_weather_payloads` into the cache in `output_dir`.

    Creates the cache if it does not exist, then reads it back and returns it.
    """
    spark = seed_cache.sparkSession
    cache = MonthPartitionedTable(
        spark, f"{output_dir}/weather_cache", WEATHER_CACHE_SCHEMA, dated_by="date"
    )

    def update_cache() -> None:
        load_seed = cache.apply if files.exists(spark, cache.path) else cache.start
        load_seed(seed_cache, _merge_latest_readings)
        cache.apply(readings.dropna(subset=["precipitation"]), _merge_latest_readings)

    run_concurrently(
        spark, update_cache, lambda: report_rejected_payloads(readings, output_dir)
    )
    return cache.read()
