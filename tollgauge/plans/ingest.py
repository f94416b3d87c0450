"""Ingest published trip files, legacy CSV exports and weather API payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tollgauge.config import DEFAULT_CONFIG, FLEETS, AuditConfig
from tollgauge.operators import quality
from tollgauge.plans import stages
from tollgauge.sources.export_lines import parse_export_lines
from tollgauge.sources.formats import sink_csv, stored
from tollgauge.sources.inputs import AuditData, DownloadedData, open_data
from tollgauge.sources.layouts import rename_fleet_columns, union_by_name
from tollgauge.sources.results import ResultStore
from tollgauge.sources.schemas import FILE_KEY_COLUMNS, WEATHER_SCHEMA
from tollgauge.sources.weather_cache import (
    WEATHER_CACHE_SCHEMA,
    merge_weather,
    report_rejected_payloads,
)
from tollgauge.sources.weather_payloads import parse_weather_payloads
from tollgauge.workspace import materialize, generate_output_path, run_concurrently


def source_file_coverage(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report the download status and trip count of each monthly file the audit requires."""
    data = open_data(spark, data_dir, config)
    coverage_df = quality.check_partition_coverage(
        quality.build_expected_partitions(spark, config), data.listing(), config
    )
    counts_df = quality.count_trips_per_file(data.trips_as_recorded(legacy=True))
    return coverage_df.join(counts_df, list(FILE_KEY_COLUMNS), "left").fillna(
        0, ["trips"]
    )


def monthly_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the monthly files under `{year}/{fleet}/`, allowing for schema drift, and summarize each file."""
    data = DownloadedData(spark, data_dir, need_months=True)
    fleet_dfs = (
        rename_fleet_columns(data.raw_trips(fleet), fleet).withColumn(
            "fleet", lit(fleet)
        )
        for fleet in FLEETS
    )
    return quality.build_file_inventory(union_by_name(fleet_dfs))


def unify_trip_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each year and fleet to CSV with a strict eight-column schema, then read the exports back."""
    results = ResultStore(spark, output_dir or generate_output_path(spark, "exports"))
    exports = stages.write_exports(open_data(spark, data_dir), results)
    return stages.scan_exports(spark, f"{results.path}/unified", exports)


def unified_csv_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse legacy CSV export lines into trips and quarantine the lines that do not match the schema.

    Both partitions are written in a single pass: valid trips to `export_lines/status=ok`, and
    rejected lines, with their raw text, to `export_lines/status=rejected`.
    """
    parsed_df = parse_export_lines(AuditData(spark, data_dir).table("export_lines"))
    output_df = parsed_df.withColumn(
        "line_text", expr("IF(status = 'rejected', line_text, NULL)")
    )
    output_path = output_dir or generate_output_path(spark, "load")
    return stored(output_df, f"{output_path}/export_lines", ["status"]).drop(
        "line_text"
    )


def weather_payload_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse saved weather archive payloads into a CSV of daily readings and report the rejected payloads."""
    readings_df = materialize(
        parse_weather_payloads(AuditData(spark, data_dir).table("weather_payloads"))
    )
    output_path = output_dir or generate_output_path(spark, "weather")
    daily_df = readings_df.filter("status = 'ok'").selectExpr(*WEATHER_CACHE_SCHEMA)
    run_concurrently(
        spark,
        lambda: sink_csv(daily_df, f"{output_path}/daily_weather"),
        lambda: report_rejected_payloads(readings_df, output_path),
    )
    return readings_df.drop("fetched_at")


def weather_cache_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert fetched weather into the persisted cache and report each day's action relative to the input cache.

    Persisted values carry their fetch timestamp, so rerunning the upsert or merging older payloads cannot
    overwrite a newer value. For days that were never fetched, the input cache takes precedence. The
    analyses read the persisted cache when `AuditConfig.weather_store` points to this `output_dir`.
    """
    data = AuditData(spark, data_dir)
    output_path = output_dir or generate_output_path(spark, "weather")
    input_cache_df = data.cached_weather()
    readings_df = materialize(parse_weather_payloads(data.table("weather_payloads")))
    merged_df = merge_weather(input_cache_df, readings_df, output_path)
    baseline_df = input_cache_df.selectExpr(
        "date", "precipitation AS given_value", "true AS was_given"
    )
    action_sql = "IF(was_given, IF(precipitation <=> given_value, 'kept', 'updated'), 'inserted')"
    return merged_df.join(baseline_df, "date", "left").selectExpr(
        *WEATHER_SCHEMA, "payload_id", f"{action_sql} AS action"
    )
