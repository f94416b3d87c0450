"""Approximate distinct route counts, using monthly HyperLogLog sketches that can be merged over longer periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from tollgauge.functions.arithmetic import sum_or_zero
from tollgauge.functions.clock import HOUR, time_bucket_of
from tollgauge.sources.schemas import (
    FILE_KEY_COLUMNS,
    FILE_PERIOD_SCHEMA,
    ROUTE_COLUMNS,
    create_null_df,
)

# HyperLogLog with 2^14 buckets takes 8 KiB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
SKETCH_NAMES = ("routes", "route_hours")
SKETCH_SCHEMA = {"trips": "bigint", **dict.fromkeys(SKETCH_NAMES, "binary")}


def filter_known_route_and_hour(trips: DataFrame) -> DataFrame:
    """Drop trips with a null pickup time or route column."""
    return trips.dropna(subset=["pickup_time", *ROUTE_COLUMNS])


def build_monthly_sketches(trips: DataFrame) -> DataFrame:
    """Return the exact trip count and HLL sketches of routes and route-hours for each monthly file."""
    hashed = filter_known_route_and_hour(trips).select(
        *FILE_KEY_COLUMNS,
        xxhash64(*ROUTE_COLUMNS).alias("routes"),
        xxhash64(*ROUTE_COLUMNS, time_bucket_of("pickup_time", HOUR)).alias(
            "route_hours"
        ),
    )
    sketch_exprs = (
        expr(f"hll_sketch_agg({name}, {HLL_LG_CONFIG_K}) AS {name}")
        for name in SKETCH_NAMES
    )
    return hashed.groupBy(*FILE_KEY_COLUMNS).agg(
        expr("count(*) AS trips"), *sketch_exprs
    )


def estimate_service_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts at the 'month', 'year' and 'total' levels from `build_monthly_sketches` output."""
    # A rollup of empty input has no grand total, so add a null placeholder row and drop its groups afterwards.
    padded = sketches.unionByName(
        create_null_df(sketches.sparkSession, dict(sketches.dtypes), rows=1)
    )
    merged = padded.rollup(*FILE_PERIOD_SCHEMA).agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'month' WHEN 1 THEN 'year' ELSE 'total' END AS level"
        ),
        sum_or_zero("trips").alias("trips"),
        *(expr(f"hll_union_agg({name}, true) AS {name}") for name in SKETCH_NAMES),
    )
    # Union each sketch with itself, because the estimate of an unmerged sketch depends on row order.
    estimate_exprs = (
        f"hll_sketch_estimate(hll_union({name}, {name})) AS {name}"
        for name in SKETCH_NAMES
    )
    return merged.filter("trips > 0 OR level = 'total'").selectExpr(
        "level", *FILE_PERIOD_SCHEMA, "trips", *estimate_exprs
    )
