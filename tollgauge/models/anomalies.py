"""Score trips against per-route baselines to detect fraud that fixed rules miss."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    percentile_approx,
    sqrt,
    try_divide,
    var_pop,
    zeroifnull,
)

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.functions import rules
from tollgauge.functions.arithmetic import clip_lower
from tollgauge.operators.populations import with_trip_metrics
from tollgauge.operators.relational import explode_fixed_rows, join_aggregate
from tollgauge.sources.schemas import ROUTE_COLUMNS
from tollgauge.workspace import materialize

# Measures are log-transformed so that errors are relative. Refunds use their absolute value.
MEASURES = {
    "time": "log1p(IF(duration_min < 0, 0, duration_min))",
    "distance": "log1p(abs(trip_distance))",
    "fare": "log1p(abs(fare))",
    "extras": "log1p(abs(total_amount)) - log1p(abs(fare))",
}

# Weight of the city-wide prior in each route's variance, as an equivalent number of trips.
PRIOR_TRIPS = 20

# Meters have limited resolution, so the standard deviation is floored at two percent, even for flat fares.
MIN_VARIANCE = 0.02**2

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349

# Quartiles come from mergeable sketches with a relative rank error of at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000


class CityBaseline(NamedTuple):
    """City-wide statistics for one measure: the mean of route medians and the between- and within-route variances."""

    mean: float
    between_routes: float
    within_routes: float


def _compute_route_baselines(typical_trips: DataFrame) -> DataFrame:
    """Compute each route's trip count, and the median and IQR-based variance of each measure."""
    aggs = [count("*").alias("route_trips")]
    for name in MEASURES:
        quartiles = percentile_approx(
            f"{name}_value", [0.25, 0.5, 0.75], SKETCH_ACCURACY
        )
        variance = ((quartiles[2] - quartiles[0]) / NORMAL_IQR) ** 2
        aggs += [
            quartiles[1].alias(f"{name}_median"),
            variance.alias(f"{name}_variance"),
        ]
    return typical_trips.groupBy(*ROUTE_COLUMNS).agg(*aggs)


def _compute_city_baselines(routes_df: DataFrame) -> dict[str, CityBaseline]:
    degrees_of_freedom = col("route_trips") - 1

    def pool_variance(variance_col: str) -> Column:
        return try_divide(
            F.sum(degrees_of_freedom * col(variance_col)), F.sum(degrees_of_freedom)
        )

    baselines = explode_fixed_rows(
        {
            "measure": name,
            "mean": zeroifnull(avg(f"{name}_median")),
            "between_routes": clip_lower(var_pop(f"{name}_median"), MIN_VARIANCE),
            "within_routes": clip_lower(
                pool_variance(f"{name}_variance"), MIN_VARIANCE
            ),
        }
        for name in MEASURES
    )
    return {
        name: CityBaseline(*values)
        for name, *values in routes_df.agg(baselines).collect()
    }


def _z_score(name: str, prior: CityBaseline) -> Column:
    """Return the z-score of a trip's measure against its route baseline, weighted by `peers` against the city prior."""
    n_peers = col("peers")
    median = zeroifnull(f"{name}_median")
    variance = zeroifnull(f"{name}_variance")

    # Shrink the route baseline towards the city prior, which gets more weight when between-route variance is low.
    prior_weight = prior.within_routes / prior.between_routes
    expected = (n_peers * median + prior_weight * prior.mean) / (n_peers + prior_weight)
    estimation_variance = prior.within_routes / (n_peers + prior_weight)
    smoothed_variance = (n_peers * variance + PRIOR_TRIPS * prior.within_routes) / (
        n_peers + PRIOR_TRIPS
    )
    return (col(f"{name}_value") - expected) / sqrt(
        clip_lower(smoothed_variance, MIN_VARIANCE) + estimation_variance
    )


def score_trips(
    trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG, z_threshold: float = 4.0
) -> DataFrame:
    """Add z-scores for each trip's time, distance, fare and extras relative to its route baseline.

    Baselines use the quartiles of trips that pass all rules, so fraud on up to a quarter of a route's trips
    cannot mask itself by inflating the variance. Routes with few other trips are shrunk towards the city-wide
    baseline and get a wider margin; routes with none use the city-wide baseline alone.

    `score` is the largest absolute z-score, and `reason` is the name of the corresponding measure.
    `is_suspect` flags trips scoring above `z_threshold` that the ghost trip rules do not already catch.
    """
    measure_cols = {f"{name}_value": F.expr(expr) for name, expr in MEASURES.items()}
    metrics_df = with_trip_metrics(trips).withColumns(
        {**measure_cols, "is_ghost": rules.is_ghost(config.ghost)}
    )
    is_valid = F.expr(
        "NOT is_ghost AND fare > 0 AND total_amount > 0 AND pickup_loc IS NOT NULL AND dropoff_loc IS NOT NULL"
    )
    metrics_df = metrics_df.withColumn(
        "is_typical", (is_valid & rules.is_plausible(config.plausible)).eqNullSafe(True)
    )

    routes_df = materialize(_compute_route_baselines(metrics_df.filter("is_typical")))
    z_scores = [
        _z_score(name, prior).alias(f"{name}_z")
        for name, prior in _compute_city_baselines(routes_df).items()
    ]
    abs_z_scores = {name: F.abs(f"{name}_z") for name in MEASURES}
    score = col("score")
    return (
        join_aggregate(metrics_df, routes_df, ROUTE_COLUMNS, "left")
        .withColumn("peers", zeroifnull("route_trips") - col("is_typical").cast("int"))
        .select(*trips.columns, "duration_min", "is_ghost", "peers", *z_scores)
        .withColumn("score", zeroifnull(greatest(*abs_z_scores.values())))
        .withColumn(
            "reason",
            rules.first_match(
                {name: abs_z == score for name, abs_z in abs_z_scores.items()}
            ),
        )
        .withColumn("is_suspect", (score > z_threshold) & ~col("is_ghost"))
    )
