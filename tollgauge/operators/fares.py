"""Fare anomaly detection against route medians and a fitted tariff, and refund reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, floor, least, lit, rint, struct, when

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.operators.populations import filter_plausible_trips
from tollgauge.operators.regression import fit_least_squares
from tollgauge.operators.relational import (
    MAX_BROADCAST_BYTES,
    join_aggregate,
    scalar_aggregate,
    bloom_prefilter,
)
from tollgauge.sources.layouts import union_by_name
from tollgauge.sources.schemas import ROUTE_COLUMNS
from tollgauge.workspace import materialize

STANDARD_RATE_CODE = 1
FARE_BUCKETS = 100_000

# A refund is matched to its original charge on these columns plus the absolute fare.
REFUND_JOIN_KEYS = ("fleet", "vendor_id", "pickup_time", "dropoff_time", *ROUTE_COLUMNS)


def _find_median_buckets(charged_trips: DataFrame, bucket: Column) -> DataFrame:
    """Return the fare range (`low` to `high`) of the histogram bucket containing each route's median."""
    histogram = charged_trips.groupBy(*ROUTE_COLUMNS, bucket.alias("bucket")).agg(
        expr("count(*) AS trips"), expr("min(fare) AS low"), expr("max(fare) AS high")
    )
    window = Window.partitionBy(*ROUTE_COLUMNS)
    counts = {
        "up_to": F.sum("trips").over(window.orderBy("bucket")),
        "route_trips": F.sum("trips").over(window),
    }
    median_buckets = histogram.withColumns(counts).filter(
        "2 * up_to >= route_trips AND 2 * (up_to - trips) < route_trips"
    )
    return materialize(
        median_buckets.select(*ROUTE_COLUMNS, "route_trips", "low", "high")
    )


def compute_route_median_fares(
    charged_trips: DataFrame, num_buckets: int = FARE_BUCKETS
) -> DataFrame:
    """Compute each route's trip count and the exact lower median of its positive fares, without sorting them.

    Tasks pre-aggregate fares into buckets, so even a skewed route reduces to a histogram. With one
    bucket per cent, a single pass usually resolves every median. If the median bucket contains
    multiple distinct fares, another pass subdivides it.
    """
    fare = col("fare")
    low = col("low")
    high = col("high")
    in_range_bucket = floor((fare - low) / (high - low) * num_buckets)
    refined_bucket = (
        when(fare < low, -1)
        .when(fare > high, num_buckets + 1)
        .otherwise(in_range_bucket)
    )

    median_buckets = _find_median_buckets(
        charged_trips, least(rint(fare * 100), lit(num_buckets))
    )
    pass_results = [median_buckets]
    while not (unresolved := median_buckets.filter("low < high")).isEmpty():
        median_buckets = _find_median_buckets(
            join_aggregate(charged_trips, unresolved, ROUTE_COLUMNS), refined_bucket
        )
        pass_results.append(median_buckets)
    return (
        union_by_name(pass_results)
        .filter("low = high")
        .selectExpr(*ROUTE_COLUMNS, "low AS median_fare", "route_trips")
    )


def find_route_fare_outliers(
    trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG, factor: float = 2.0
) -> DataFrame:
    """Return trips whose fare exceeds `factor` times the route median, on routes above the minimum trip count."""
    charged_trips = trips.dropna(subset=ROUTE_COLUMNS).filter("fare > 0")
    medians = compute_route_median_fares(charged_trips).filter(
        col("route_trips") > config.min_route_trips
    )
    return join_aggregate(charged_trips, medians, ROUTE_COLUMNS).filter(
        col("fare") > col("median_fare") * factor
    )


def compute_vendor_fare_residuals(
    trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare each vendor's mean metered fare with the prediction of a tariff model fitted across all vendors.

    The model is linear in distance and duration, so a vendor's mean prediction can be computed from
    its feature means without a second pass over the trips.
    """
    metered = filter_plausible_trips(
        trips.filter(f"rate_code = {STANDARD_RATE_CODE} AND fare > 0"), config
    )
    # The struct is null only in the grand total row, which distinguishes that row from a null vendor ID.
    grouped = metered.withColumn("vendor", struct("vendor_id")).rollup("vendor")
    fits = materialize(
        fit_least_squares(grouped, ["trip_distance", "duration_min"], "fare")
    )
    tariff = scalar_aggregate(
        fits.filter("vendor IS NULL"),
        "struct(intercept, coef_trip_distance, coef_duration_min)",
    )
    vendor_fits = fits.filter("vendor IS NOT NULL").withColumn("tariff", tariff)
    return vendor_fits.selectExpr(
        "vendor.vendor_id",
        "points AS trips",
        "mean_fare AS avg_fare",
        """tariff.intercept
           + tariff.coef_trip_distance * mean_trip_distance
           + tariff.coef_duration_min * mean_duration_min AS avg_expected_fare""",
        "try_divide(avg_fare, avg_expected_fare) AS fare_ratio",
    )


def match_refunds(
    trips: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Summarize refunds with and without a matching charge, by fleet and vendor.

    Each charge matches at most one refund. Both are counted per key instead of being joined, which
    avoids a quadratic row explosion on heavily duplicated trips.
    """
    counts_by_key = (
        bloom_prefilter(
            trips.filter("fare != 0"),
            trips.filter("fare < 0"),
            REFUND_JOIN_KEYS,
            max_broadcast_bytes,
        )
        .groupBy(*REFUND_JOIN_KEYS, expr("abs(fare) AS amount"))
        .agg(
            expr("count_if(fare < 0) AS refunds"),
            expr("greatest(count_if(fare < 0) - count_if(fare > 0), 0) AS unmatched"),
            expr(
                "sum(congestion_surcharge) FILTER (WHERE fare < 0) AS refunded_surcharge"
            ),
        )
    )
    return (
        counts_by_key.filter("refunds > 0")
        .groupBy("fleet", "vendor_id")
        .agg(
            expr("sum(refunds) AS refunds"),
            expr("sum(refunds - unmatched) AS matched"),
            expr("sum(unmatched) AS unmatched"),
            expr("0 - sum(unmatched * amount) AS unmatched_fare"),
            expr("zeroifnull(sum(refunded_surcharge)) AS refunded_surcharge"),
        )
    )
