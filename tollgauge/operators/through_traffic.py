"""Trips that only pass through the toll zone and are excluded from both the revenue and leakage metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.functions import rules
from tollgauge.functions.arithmetic import sum_or_zero
from tollgauge.operators.graph import symmetrize_edges, compute_hop_distances
from tollgauge.operators.populations import with_zone_flags
from tollgauge.sources.locations import LocationSet
from tollgauge.sources.schemas import ROUTE_COLUMNS
from tollgauge.workspace import materialize, run_concurrently


def aggregate_outside_routes(
    trips: DataFrame, zone: LocationSet, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate trips and surcharges since the toll began for each route between distinct locations outside the zone."""
    outside_trips = with_zone_flags(trips, zone).filter(
        rules.after_toll(config) & rules.is_outside_zone()
    )
    by_route = outside_trips.filter("pickup_loc != dropoff_loc").groupBy(*ROUTE_COLUMNS)
    return by_route.agg(
        count("*").alias("trips"),
        count_if(rules.is_leakage()).alias("uncharged_trips"),
        sum_or_zero("congestion_surcharge").alias("revenue"),
    )


def find_zone_crossing_routes(
    routes: DataFrame,
    zone: LocationSet,
    borders: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the `aggregate_outside_routes` rows whose shortest paths all cross the zone, with missed toll revenue.

    Path length is the number of borders crossed. Distances from each pickup location are computed on the full graph
    and again with the zone removed. `detour_borders` is null if no path avoids the zone. Routes with no path at all
    are excluded.
    """
    routes = materialize(routes)
    edges = symmetrize_edges(borders)
    outside_edges = zone.mark(edges, {"src": "from_zone", "dst": "to_zone"}).filter(
        "NOT from_zone AND NOT to_zone"
    )
    source_nodes = routes.selectExpr("pickup_loc", "pickup_loc AS node").distinct()
    direct_hops, detour_hops = run_concurrently(
        routes.sparkSession,
        lambda: compute_hop_distances(edges, source_nodes, ["pickup_loc"]).toDF(
            *ROUTE_COLUMNS, "direct_borders"
        ),
        lambda: compute_hop_distances(outside_edges, source_nodes, ["pickup_loc"]).toDF(
            *ROUTE_COLUMNS, "detour_borders"
        ),
    )
    crossing_routes = direct_hops.join(detour_hops, list(ROUTE_COLUMNS), "left").filter(
        "NOT detour_borders <=> direct_borders"
    )
    missed_revenue = col("uncharged_trips") * float(config.toll_dollars)
    return crossing_routes.join(routes, list(ROUTE_COLUMNS)).withColumn(
        "missed_revenue", missed_revenue
    )
