"""Detect bursts by sessionizing ghost trips per vendor and pickup location.

A session is stored as its first pickup, last pickup and trip count, so sessions can be merged without
rereading their trips. This lets a late-arriving ghost trip merge two previously stored bursts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from tollgauge.functions.clock import HOUR, time_bucket_of
from tollgauge.sources.dated_table import PERIOD_COLUMN, to_period

MAX_GAP = HOUR
BURST_KEY_SCHEMA = {"vendor_id": "bigint", "pickup_loc": "bigint"}
SESSION_SCHEMA = {
    **BURST_KEY_SCHEMA,
    "first_pickup": "timestamp_ntz",
    "last_pickup": "timestamp_ntz",
    "ghost_count": "bigint",
}


def build_hourly_sessions(ghost_trips: DataFrame) -> DataFrame:
    """Build one session per vendor, location and clock hour, since trips in the same hour are within `MAX_GAP`.

    Partial aggregation runs before the shuffle, and even a hot key yields at most 744 sessions per month.
    """
    by_hour = ghost_trips.dropna(subset=["pickup_time"]).groupBy(
        *BURST_KEY_SCHEMA, time_bucket_of("pickup_time", MAX_GAP).alias("slot")
    )
    return by_hour.agg(
        expr("min(pickup_time) AS first_pickup"),
        expr("max(pickup_time) AS last_pickup"),
        expr("count(*) AS ghost_count"),
    ).drop("slot")


def _merge_sessions(sessions: DataFrame, *keys: str) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("first_pickup")
    max_prev_end = F.max("last_pickup").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = col("first_pickup") > max_prev_end + lit(MAX_GAP)
    sessionized = sessions.withColumn("after_gap", is_new_session).withColumn(
        "chain", count_if("after_gap").over(window)
    )
    merged = sessionized.groupBy(*keys, "chain").agg(
        expr("min(first_pickup) AS first_pickup"),
        expr("max(last_pickup) AS last_pickup"),
        expr("sum(ghost_count) AS ghost_count"),
    )
    return merged.selectExpr(*SESSION_SCHEMA)


def join_within_months(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new and stored sessions within each month, so that monthly partitions stay independent."""
    return _merge_sessions(
        stored.unionByName(new).withColumn(PERIOD_COLUMN, to_period("first_pickup")),
        *BURST_KEY_SCHEMA,
        PERIOD_COLUMN,
    )


def merge_sessions_into_bursts(sessions: DataFrame) -> DataFrame:
    """Merge stored sessions across month boundaries and keep those with at least two ghost trips."""
    return _merge_sessions(sessions, *BURST_KEY_SCHEMA).filter("ghost_count > 1")
