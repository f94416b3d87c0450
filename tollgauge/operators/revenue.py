"""Toll revenue reporting, reconciliation and what-if estimates for changes to the toll.

`tolled_trips` is the output of `filter_tolled_trips`. Refunds have a negative surcharge and reduce revenue.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    least,
    lit,
    rank,
    rint,
    when,
    zeroifnull,
)

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.functions import rules
from tollgauge.functions.arithmetic import map_lookup, sum_if, sum_or_zero
from tollgauge.functions.clock import date_of
from tollgauge.operators.graph import symmetrize_edges
from tollgauge.operators.populations import with_zone_flags, with_trip_metrics
from tollgauge.operators.relational import (
    deduplicate_with_counts,
    explode_fixed_rows,
    with_location_names,
)
from tollgauge.sources.locations import LocationSet
from tollgauge.sources.schemas import (
    FILE_KEY_COLUMNS,
    OTHER_CHARGE_COLUMNS,
    ROUTE_COLUMNS,
    TRIP_SCHEMA,
    create_null_df,
)

# The surcharge that each fleet's meters add, in dollars.
FLEET_TOLLS = {"yellow": 2.50, "green": 2.75}


def revenue_agg_exprs() -> list[Column]:
    """Return the `trips` and `revenue` aggregate expressions for tolled trips."""
    return [
        expr("count(*) AS trips"),
        sum_or_zero("congestion_surcharge").alias("revenue"),
    ]


def toll_revenue_expr(config: AuditConfig) -> Column:
    """Return a trip's surcharge if it counts as toll revenue, otherwise null. Requires zone flags."""
    return when(
        rules.after_toll(config) & rules.touches_zone(), col("congestion_surcharge")
    )


def compute_surcharge_revenue(tolled_trips: DataFrame) -> DataFrame:
    """Return one row with the tolled trip count and total revenue."""
    return tolled_trips.agg(*revenue_agg_exprs())


def roll_up_revenue(tolled_trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up revenue by fleet, file month and pickup borough. `level` identifies subtotals and the grand total."""
    by_location = tolled_trips.groupBy("fleet", "src_month", "pickup_loc").agg(
        *revenue_agg_exprs()
    )
    enriched = with_location_names(by_location, locations, "pickup_loc")
    # A rollup over empty input has no grand total, so add an all-null placeholder row and drop its groups afterwards.
    padded = enriched.unionByName(
        create_null_df(tolled_trips.sparkSession, dict(enriched.dtypes), rows=1)
    )
    level_sql = "CASE grouping_id() WHEN 0 THEN 'borough' WHEN 1 THEN 'month' WHEN 3 THEN 'fleet' ELSE 'total' END"
    totals = padded.rollup("fleet", "src_month", "borough").agg(
        expr(f"{level_sql} AS level"),
        sum_or_zero("trips").alias("trips"),
        sum_or_zero("revenue").alias("revenue"),
    )
    filtered_totals = totals.filter("trips > 0 OR level = 'total'")
    return filtered_totals.select(
        "level", "fleet", "src_month", "borough", "trips", "revenue"
    )


def revenue_reconciliation(
    tolled_trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each fleet's 'reported' revenue and the four line items that sum to it.

    Each row is assigned to the first matching line item: 'resent' for duplicates after a trip's first
    occurrence, 'refund' for a negative fare, 'ghost' for an impossible trip, and 'sound' otherwise.
    """
    category = rules.first_match(
        {"refund": col("fare") < 0, "ghost": rules.is_ghost(config.ghost)}, "sound"
    )
    distinct_trips = with_trip_metrics(
        deduplicate_with_counts(tolled_trips.select(*TRIP_SCHEMA))
    ).withColumn("kind", category)
    counts_by_item = {
        "reported": col("copies"),
        "resent": col("copies") - 1,
        **{
            item: (col("kind") == item).cast("bigint")
            for item in ("refund", "ghost", "sound")
        },
    }
    line_items = explode_fixed_rows(
        {
            "line": item,
            "trips": F.sum(row_count),
            "revenue": sum_or_zero(row_count * col("congestion_surcharge")),
        }
        for item, row_count in counts_by_item.items()
    )
    return distinct_trips.groupBy("fleet").agg(line_items)


def compute_daily_file_totals(
    trips: DataFrame, zone: LocationSet, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate trip counts and toll revenue by monthly file and pickup date."""
    return (
        with_zone_flags(trips, zone)
        .groupBy(*FILE_KEY_COLUMNS, date_of("pickup_time").alias("date"))
        .agg(
            expr("count(*) AS trips"),
            sum_or_zero(toll_revenue_expr(config)).alias("revenue"),
        )
    )


def find_billing_mismatches(
    trips: DataFrame,
    zone: LocationSet,
    config: AuditConfig = DEFAULT_CONFIG,
    tolls: Mapping[str, float] = FLEET_TOLLS,
) -> DataFrame:
    """Summarize mismatches between billed and recorded tolls by fleet and vendor, for paid trips since the toll began.

    The billed toll is the total amount minus all other charges. A toll is `unrecorded` if a zone trip
    was billed for it but has no recorded surcharge, so it looks like leakage even though the money was
    collected. It is `unbilled` if it was recorded but left out of the total, and `unowed` if it was
    recorded on a trip that both started and ended outside the zone.
    """
    paid_trips = trips.filter(rules.after_toll(config)).filter(
        "fare > 0 AND total_amount IS NOT NULL"
    )
    remainder = (
        col("total_amount") - col("fare") - sum(map(zeroifnull, OTHER_CHARGE_COLUMNS))
    )
    amounts = {
        "toll": map_lookup("fleet", tolls),
        "billed": rint(100 * remainder) / 100,
    }
    toll = col("toll")
    billed = col("billed")
    recorded = col("congestion_surcharge")
    owes_toll = rules.touches_zone()
    mismatches = {
        "unrecorded": when(owes_toll & (recorded <= 0) & (billed >= toll), toll),
        "unbilled": when((recorded > 0) & (billed <= 0), recorded),
        "unowed": when((recorded > 0) & ~owes_toll, recorded),
    }
    agg_exprs = [count("*").alias("trips")]
    for mismatch, amount in mismatches.items():
        agg_exprs += [
            count(amount).alias(f"{mismatch}_trips"),
            sum_or_zero(amount).alias(f"{mismatch}_dollars"),
        ]
    return (
        with_zone_flags(paid_trips, zone)
        .withColumns(amounts)
        .groupBy("fleet", "vendor_id")
        .agg(*agg_exprs)
    )


def rain_discount_cost(
    tolled_trips: DataFrame,
    weather: DataFrame,
    threshold_mm: float = 10.0,
    discount: float = 1.0,
) -> DataFrame:
    """Estimate the monthly cost of reducing the toll by `discount` dollars on days with rainfall above `threshold_mm`."""
    is_paid = ~rules.is_leakage()
    daily_totals = tolled_trips.groupBy(date_of("pickup_time").alias("date")).agg(
        *revenue_agg_exprs(),
        count_if(is_paid).alias("paying_trips"),
        sum_if(is_paid, least("congestion_surcharge", lit(discount))).alias(
            "discounts"
        ),
    )
    is_heavy_rain = col("precipitation") > threshold_mm
    monthly_totals = (
        daily_totals.join(weather, "date", "left")
        .groupBy(expr("trunc(date, 'month') AS month_start"))
        .agg(
            expr("sum(trips) AS trips"),
            expr("sum(revenue) AS revenue"),
            sum_if(is_heavy_rain, "paying_trips").alias("discounted_trips"),
            sum_if(is_heavy_rain, "discounts").alias("discount_cost"),
        )
    )
    return monthly_totals.withColumn("revenue_after", expr("revenue - discount_cost"))


def estimate_expansion_revenue(
    trips: DataFrame,
    zone: LocationSet,
    borders: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Estimate the additional revenue from expanding the toll zone to each adjacent location."""
    boundary_edges = with_zone_flags(
        symmetrize_edges(borders).toDF(*ROUTE_COLUMNS), zone
    ).filter(rules.enters_zone())
    candidates = boundary_edges.selectExpr("pickup_loc AS location_id").distinct()

    untolled_trips = with_zone_flags(
        trips.filter(rules.after_toll(config)), zone
    ).filter(~rules.touches_zone().eqNullSafe(True))
    by_route = untolled_trips.groupBy(*ROUTE_COLUMNS).agg(
        expr("count(*) AS trips"), count_if(rules.is_leakage()).alias("uncharged")
    )
    by_endpoint = by_route.withColumn(
        "location_id", expr("explode(array_distinct(array(pickup_loc, dropoff_loc)))")
    )
    by_location = by_endpoint.groupBy("location_id").agg(
        expr("sum(trips) AS added_trips"), expr("sum(uncharged) AS uncharged_trips")
    )
    return (
        candidates.join(by_location, "location_id", "left")
        .fillna(0)
        .withColumn(
            "added_revenue", col("uncharged_trips") * float(config.toll_dollars)
        )
        .withColumn("revenue_rank", rank().over(Window.orderBy(desc("added_revenue"))))
    )
