"""Revenue leakage: trips that enter the toll zone without paying the surcharge.

`entering_trips` is the output of `filter_entering_trips`; `by_location` is the output of `aggregate_leakage_by_location`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, try_divide

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.functions import rules
from tollgauge.functions.clock import date_of
from tollgauge.operators.graph import (
    symmetrize_edges,
    connected_components,
    compute_hop_distances,
)
from tollgauge.operators.relational import (
    collect_ranked_list,
    scalar_aggregate,
    join_single_rows,
    top_k,
    with_location_names,
)
from tollgauge.sources.locations import LocationSet
from tollgauge.sources.schemas import ROUTE_COLUMNS
from tollgauge.workspace import materialize


def leakage_agg_exprs() -> list[Column]:
    """Return the aggregate expressions for `entering_trips` and `leaked_trips`."""
    return [
        expr("count(*) AS entering_trips"),
        count_if(rules.is_leakage()).alias("leaked_trips"),
    ]


def _with_leakage_rate(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "leakage_rate", try_divide("leaked_trips", "entering_trips")
    )


def aggregate_leakage_by_location(entering_trips: DataFrame) -> DataFrame:
    """Compute entering trips, leaked trips and leakage rate for every pickup location, regardless of volume."""
    return _with_leakage_rate(
        entering_trips.groupBy("pickup_loc").agg(*leakage_agg_exprs())
    )


def roll_up_leakage(counts: DataFrame, *keys: str) -> DataFrame:
    """Roll up pre-aggregated `entering_trips` and `leaked_trips` counts by `keys`, without rescanning trips."""
    sum_exprs = (F.sum(name).alias(name) for name in ("entering_trips", "leaked_trips"))
    return _with_leakage_rate(
        counts.filter("entering_trips > 0").groupBy(*keys).agg(*sum_exprs)
    )


def _filter_by_min_trips(by_location: DataFrame, config: AuditConfig) -> DataFrame:
    return by_location.filter(col("entering_trips") > config.min_location_trips)


def _get_top_k_by_leakage(
    by_location: DataFrame, k: int, config: AuditConfig
) -> DataFrame:
    return top_k(
        _filter_by_min_trips(by_location, config),
        k,
        by="leakage_rate",
        tie_break="pickup_loc",
    )


def compute_surcharge_leakage(
    by_location: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute compliance and leakage for pickup locations with enough trips for a reliable rate."""
    return _filter_by_min_trips(by_location, config).selectExpr(
        "pickup_loc",
        "entering_trips AS total_trips",
        "entering_trips - leaked_trips AS compliant_trips",
        "compliant_trips / total_trips AS compliance_rate",
        "1 - compliance_rate AS leakage_rate",
    )


def top_leakage(
    by_location: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the rows of `compute_surcharge_leakage` with the highest leakage rate."""
    return top_k(
        compute_surcharge_leakage(by_location, config),
        config.top_leakage,
        by="leakage_rate",
        tie_break="pickup_loc",
    )


def leakage_alert(
    by_location: DataFrame, locations: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the top `config.top_alerts` locations by leakage rate, with their borough and zone names."""
    top_locations = with_location_names(
        _get_top_k_by_leakage(by_location, config.top_alerts, config),
        locations,
        "pickup_loc",
    )
    return top_locations.selectExpr(
        "position",
        "pickup_loc",
        "borough",
        "zone_name",
        "entering_trips AS total_trips",
        "leaked_trips",
        "leakage_rate",
    )


def summarize_leakage(
    by_location: DataFrame, config: AuditConfig = DEFAULT_CONFIG, top_n: int = 3
) -> DataFrame:
    """Return a single row with overall leakage, lost revenue and the share of the `top_n` locations by leakage rate."""
    by_location = materialize(by_location)
    top_locations = _get_top_k_by_leakage(by_location, top_n, config)
    summary = join_single_rows(
        by_location.selectExpr(
            "zeroifnull(sum(entering_trips)) AS entering_trips",
            "zeroifnull(sum(leaked_trips)) AS leaked_trips",
        ),
        collect_ranked_list(top_locations, "pickup_loc", "worst_locations"),
        top_locations.selectExpr("zeroifnull(sum(leaked_trips)) AS worst_leaked"),
    )
    return summary.selectExpr(
        "entering_trips",
        "leaked_trips",
        "try_divide(leaked_trips, entering_trips) AS leakage_rate",
        f"leaked_trips * {config.toll_dollars}D AS lost_revenue",
        "worst_locations",
        "try_divide(worst_leaked, leaked_trips) AS worst_share",
    )


def find_vendor_leakage_streaks(
    entering_trips: DataFrame, rate_threshold: float = 0.5, min_days: int = 2
) -> DataFrame:
    """Find streaks of at least `min_days` consecutive days on which a vendor's leakage rate exceeds `rate_threshold`."""
    daily_counts = entering_trips.groupBy(
        "vendor_id", date_of("pickup_time").alias("date")
    ).agg(*leakage_agg_exprs())
    high_leakage_days = daily_counts.filter(
        col("leaked_trips") > col("entering_trips") * rate_threshold
    )
    # Gaps and islands: the date minus the row number is constant within a streak.
    streak_key = expr("date - row_number() OVER (PARTITION BY vendor_id ORDER BY date)")
    streaks = (
        high_leakage_days.withColumn("run", streak_key)
        .groupBy("vendor_id", "run")
        .agg(
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr("int(count(*)) AS days"),
            expr("sum(entering_trips) AS entering_trips"),
            expr("sum(leaked_trips) AS leaked_trips"),
        )
    )
    return streaks.filter(col("days") >= min_days).drop("run")


def find_heavy_hitter_routes(
    entering_trips: DataFrame, min_share: float = 0.005
) -> DataFrame:
    """Return routes that account for more than `min_share` of all leaked trips.

    Counts are exact: each task shuffles one count per route, which is no more data than a
    frequent-items sketch of useful precision would hold.
    """
    by_route = materialize(
        entering_trips.filter(rules.is_leakage())
        .groupBy(*ROUTE_COLUMNS)
        .agg(expr("count(*) AS leaked_trips"))
    )
    with_total = by_route.withColumn(
        "all_leaked_trips", scalar_aggregate(by_route, "sum(leaked_trips)")
    )
    return with_total.filter(col("leaked_trips") > col("all_leaked_trips") * min_share)


def find_hotspot_clusters(
    by_location: DataFrame, borders: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Cluster adjacent locations whose leakage rate exceeds the citywide rate."""
    by_location = materialize(by_location)
    city_rate = scalar_aggregate(by_location, "sum(leaked_trips) / sum(entering_trips)")
    hotspots = materialize(
        _filter_by_min_trips(by_location, config).filter(
            col("leakage_rate") > city_rate
        )
    )
    components = connected_components(
        symmetrize_edges(borders), hotspots.selectExpr("pickup_loc AS node")
    )
    clustered = hotspots.join(components.toDF("pickup_loc", "cluster_id"), "pickup_loc")
    totals = clustered.groupBy("cluster_id").agg(
        expr("count(*) AS cluster_size"),
        expr("sum(leaked_trips) AS cluster_leaked_trips"),
    )
    return clustered.join(totals, "cluster_id").select(
        "pickup_loc",
        "leakage_rate",
        "cluster_id",
        "cluster_size",
        "cluster_leaked_trips",
    )


def aggregate_leakage_by_boundary_distance(
    entering_trips: DataFrame, zone: LocationSet, borders: DataFrame
) -> DataFrame:
    """Aggregate leakage by distance from the zone boundary at pickup (`pickup_ring`) and dropoff (`dropoff_depth`).

    Distances are in hops, starting at 1 for a location on the boundary, and are null if it is unreachable.
    If leakage is only due to meter positioning errors near the boundary, it should fall as either distance grows.
    """
    edges = symmetrize_edges(borders)
    flagged_edges = zone.mark(edges, {"src": "src_inside", "dst": "dst_inside"})
    boundary_nodes = (
        flagged_edges.filter("src_inside != dst_inside")
        .selectExpr("src AS node")
        .distinct()
    )
    distances = compute_hop_distances(edges, boundary_nodes).selectExpr(
        "node", "hops + 1"
    )
    by_route = (
        entering_trips.groupBy(*ROUTE_COLUMNS)
        .agg(*leakage_agg_exprs())
        .join(distances.toDF("pickup_loc", "pickup_ring"), "pickup_loc", "left")
        .join(distances.toDF("dropoff_loc", "dropoff_depth"), "dropoff_loc", "left")
    )
    return roll_up_leakage(by_route, "pickup_ring", "dropoff_depth")
