"""Streaming jobs. Each returns its output table after processing the available files.

When rerun with the same `output_dir`, a job resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, window

from tollgauge.config import DEFAULT_CONFIG, FLEETS, AuditConfig
from tollgauge.functions.clock import date_of
from tollgauge.operators.ghosts import find_ghost_trips
from tollgauge.operators.leakage import leakage_agg_exprs
from tollgauge.operators.populations import (
    filter_audit_year,
    filter_entering_trips,
    filter_plausible_trips,
    filter_tolled_trips,
    filter_by_zone,
)
from tollgauge.operators.relational import with_pickup_name
from tollgauge.operators.revenue import revenue_agg_exprs
from tollgauge.sources import files
from tollgauge.sources.dated_table import MonthPartitionedTable, increment_by_key
from tollgauge.sources.formats import sink_parquet
from tollgauge.sources.inputs import AuditData
from tollgauge.sources.schemas import FILE_PERIOD_SCHEMA, TRIP_SCHEMA, to_ddl
from tollgauge.streaming import bursts, feed
from tollgauge.streaming.feed import AVAILABLE_NOW, TriggerConfig, read_trip_stream
from tollgauge.streaming.seen_trips import TripDeduplicationStore
from tollgauge.workspace import generate_output_path


def _table_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return f"{output_dir or generate_output_path(spark, 'stream')}/{name}"


def stream_trip_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append new trips from both fleets exactly once to a table partitioned by year and fleet."""
    trips = read_trip_stream(AuditData(spark, data_dir), pace).selectExpr(
        *FILE_PERIOD_SCHEMA, *TRIP_SCHEMA
    )
    path = _table_path(spark, output_dir, "ingested_trips")
    return feed.append_exactly_once(
        trips, path, pace, partition_by=["src_year", "fleet"]
    )


def stream_ghost_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append an alert for each ghost (impossible) trip, enriched with its pickup location name."""
    data = AuditData(spark, data_dir, config)
    ghost_trips = find_ghost_trips(read_trip_stream(data, pace), config)
    enriched = with_pickup_name(ghost_trips, data.locations())
    alerts = enriched.selectExpr(
        "fleet",
        "vendor_id",
        "pickup_time",
        "dropoff_time",
        "pickup_loc",
        "zone_name",
        "trip_distance",
        "fare",
        "fraud_flag",
    )
    return feed.append_exactly_once(
        alerts, _table_path(spark, output_dir, "ghost_alerts"), pace
    )


def stream_hourly_compliance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Aggregate entering trips, leakage and revenue by vendor and pickup hour."""
    data = AuditData(spark, data_dir, config)
    entering_trips = filter_entering_trips(
        read_trip_stream(data, pace), data.zone, config
    )
    by_vendor_hour = entering_trips.groupBy(
        window("pickup_time", "1 hour").start.alias("hour_start"), "vendor_id"
    )
    aggregates = by_vendor_hour.agg(
        *leakage_agg_exprs(), expr("sum(congestion_surcharge) AS revenue")
    ).selectExpr(
        "hour_start",
        "vendor_id",
        "entering_trips",
        "leaked_trips",
        "leaked_trips / entering_trips AS leakage_rate",
        "revenue",
    )
    path = _table_path(spark, output_dir, "hourly_compliance")
    return feed.upsert_aggregates(aggregates, path, ["hour_start", "vendor_id"], pace)


def stream_sliding_zone_speed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Compute the average speed of trips ending in the zone over 60-minute windows that slide every 15 minutes."""
    data = AuditData(spark, data_dir, config)
    trips = read_trip_stream(data, pace, config.traffic_fleets)
    inbound_trips = filter_plausible_trips(
        filter_by_zone(trips, data.zone, "ends_in"), config
    )
    by_window = inbound_trips.groupBy(
        window("dropoff_time", "60 minutes", "15 minutes").start.alias("window_start")
    )
    aggregates = by_window.agg(
        expr("count(*) AS trips"), expr("avg(speed_mph) AS avg_speed")
    ).selectExpr(
        "window_start",
        "window_start + INTERVAL 60 MINUTES AS window_end",
        "trips",
        "avg_speed",
    )
    return feed.upsert_aggregates(
        aggregates, _table_path(spark, output_dir, "zone_speed"), ["window_start"], pace
    )


def stream_daily_demand_weather(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count each fleet's trips in the audit year's files by pickup date, and return the counts joined with weather.

    Weather is joined at read time, so a correction in the cache is reflected even if no new trips
    arrive for that date.
    """
    data = AuditData(spark, data_dir, config)
    by_date = filter_audit_year(read_trip_stream(data, pace), config).groupBy(
        date_of("pickup_time").alias("date")
    )
    aggregates = by_date.agg(
        *(expr(f"count_if(fleet = '{fleet}') AS {fleet}_count") for fleet in FLEETS),
        expr("count(*) AS trips"),
    )
    daily_demand = feed.upsert_aggregates(
        aggregates, _table_path(spark, output_dir, "daily_demand"), ["date"], pace
    )
    return daily_demand.join(data.weather(), "date", "left")


def stream_deduplicated_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate redelivered trips and aggregate toll revenue by pickup date."""
    data = AuditData(spark, data_dir, config)
    path = _table_path(spark, output_dir, "daily_revenue")
    dedup_store = TripDeduplicationStore(f"{path}.seen")
    revenue_table = MonthPartitionedTable(
        spark,
        path,
        {"date": "date", "trips": "bigint", "revenue": "double"},
        dated_by="date",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        increments = (
            dedup_store.admit(batch_df, batch_id)
            .groupBy(date_of("pickup_time").alias("date"))
            .agg(*revenue_agg_exprs())
        )
        feed.store_batch(revenue_table, increment_by_key("date"), increments, batch_id)

    tolled_trips = filter_tolled_trips(
        read_trip_stream(data, pace), data.zone, config
    ).selectExpr(*TRIP_SCHEMA)
    feed.start(
        tolled_trips.writeStream.foreachBatch(process_batch), path, pace
    ).awaitTermination()
    return revenue_table.read()


def stream_ghost_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Detect bursts of ghost trips with the same vendor and pickup location and gaps of at most one hour.

    Each micro-batch overwrites the `ghost_bursts` table. The `ghost_chains` table holds internal session state.
    """
    base_dir = output_dir or generate_output_path(spark, "stream")
    session_table = MonthPartitionedTable(
        spark,
        f"{base_dir}/ghost_chains",
        bursts.SESSION_SCHEMA,
        dated_by="first_pickup",
    )
    path = f"{base_dir}/ghost_bursts"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        feed.store_batch(
            session_table,
            bursts.join_within_months,
            bursts.build_hourly_sessions(batch_df),
            batch_id,
        )
        sink_parquet(bursts.merge_sessions_into_bursts(session_table.read()), path)

    ghost_trips = find_ghost_trips(
        read_trip_stream(AuditData(spark, data_dir, config), pace), config
    )
    ghost_pickups = ghost_trips.selectExpr(*bursts.BURST_KEY_SCHEMA, "pickup_time")
    feed.start(
        ghost_pickups.writeStream.foreachBatch(process_batch), session_table.path, pace
    ).awaitTermination()
    if not files.exists(spark, path):
        sink_parquet(bursts.merge_sessions_into_bursts(session_table.read()), path)
    return spark.read.schema(to_ddl(bursts.SESSION_SCHEMA)).parquet(path)
