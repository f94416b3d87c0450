"""Synthetic control for the toll zone: the weighted non-adjacent locations that best match its pre-toll volume.

Follows Abadie, Diamond and Hainmueller (2010). Trips are scanned once and aggregated to dropoffs per date and
location. Weights are fitted by column generation: Spark ranks all controls by how much they could improve the
fit, and a small exact solver adds the top candidates until the fit stops improving.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    datediff,
    expr,
    lit,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.functions.arithmetic import sum_if
from tollgauge.functions.clock import date_of, explode_date_range
from tollgauge.operators.graph import symmetrize_edges
from tollgauge.operators.populations import filter_by_period
from tollgauge.sources.locations import LocationSet
from tollgauge.workspace import materialize

CONTROLS_PER_STEP = 1024
SERIES_COLUMNS = ("actual_trips", "expected_trips")


def _solve_affine_weights(points: np.ndarray) -> np.ndarray:
    """Return the weights (any sign, summing to 1) of the minimum-norm affine combination of the rows of `points`."""
    free_weights = np.linalg.lstsq((points[1:] - points[0]).T, -points[0], rcond=None)[
        0
    ]
    return np.concatenate([[1 - free_weights.sum()], free_weights])


def _add_to_active_set(
    points: np.ndarray, weights: np.ndarray, new_index: int
) -> np.ndarray:
    """Add a point to the active set and re-optimize the weights, dropping any point whose weight reaches 0."""
    active = weights > 0
    active[new_index] = True
    while True:
        target = np.zeros(len(points))
        target[active] = _solve_affine_weights(points[active])
        negative = np.flatnonzero(target < 0)
        if not len(negative):
            return target
        step_limits = weights[negative] / (weights[negative] - target[negative])
        weights = np.maximum(weights + step_limits.min() * (target - weights), 0)
        active[negative[step_limits.argmin()]] = False


def solve_min_norm_weights(points: np.ndarray) -> np.ndarray:
    """Return the weights of the minimum-norm convex combination of the rows of `points` (Wolfe, 1976)."""
    weights = np.zeros(len(points))
    weights[np.linalg.norm(points, axis=1).argmin()] = 1
    while True:
        current_point = weights @ points
        new_weights = _add_to_active_set(
            points, weights, (points @ current_point).argmin()
        )
        if np.linalg.norm(new_weights @ points) >= np.linalg.norm(current_point):
            return weights
        weights = new_weights


def count_daily_dropoffs(
    trips: DataFrame, zone: LocationSet, start_date: date, end_date: date
) -> DataFrame:
    """Count `trips` per dropoff `date` and non-null `location`, and add an `in_zone` flag."""
    period_trips = filter_by_period(
        trips, "dropoff_time", start_date, end_date + timedelta(days=1)
    ).dropna(subset=["dropoff_loc"])
    grouped = period_trips.groupBy(
        date_of("dropoff_time").alias("date"), col("dropoff_loc").alias("location")
    )
    return zone.mark(grouped.agg(count("*").alias("trips")), {"location": "in_zone"})


def _build_controls(
    baseline: DataFrame, adjacent: DataFrame, num_days: int, min_trips: int
) -> DataFrame:
    """Return each control `location` with its `scale` to the zone's total and its daily residuals (`gaps`)."""
    actual = np.zeros(num_days)
    for day, trips in baseline.filter("in_zone").groupBy("day").sum("trips").collect():
        actual[day] = trips
    donor_pool = baseline.filter("NOT in_zone").join(adjacent, "location", "left_anti")
    series = donor_pool.groupBy("location").agg(
        F.sum("trips").alias("total"),
        expr("map_from_entries(collect_list(struct(day, trips))) AS by_day"),
    )
    scaled = series.filter(col("total") > min_trips).withColumn(
        "scale", float(actual.sum()) / col("total")
    )
    residuals = transform(
        lit(actual),
        lambda trips, day: zeroifnull(col("by_day")[day]) * col("scale") - trips,
    )
    return scaled.select("location", "scale", residuals.alias("gaps"))


def fit_weights(
    controls: DataFrame, batch_size: int = CONTROLS_PER_STEP
) -> dict[int, float]:
    """Return the positive weights, by `location`, that minimize the sum of squares of the controls' combined `gaps`.

    The result is optimal over all controls regardless of `batch_size`. The driver holds only one batch and the active
    set, which never needs more controls than the number of days plus one. Returns no weights if there are no controls.
    """
    weights, active_set, error = {}, {}, np.inf
    direction = col("gaps")
    while True:
        gradient = aggregate(
            zip_with("gaps", direction, lambda a, b: a * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )
        batch = dict(
            controls.orderBy(gradient, "location")
            .select("location", "gaps")
            .take(batch_size)
        )
        if not batch:
            return weights
        candidates = active_set | batch
        points = np.array(list(candidates.values()))
        new_weights = solve_min_norm_weights(points)
        if (new_error := np.linalg.norm(new_weights @ points)) >= error:
            return weights
        weights = {
            location: float(weight)
            for location, weight in zip(candidates, new_weights)
            if weight > 0
        }
        active_set = {location: candidates[location] for location in weights}
        direction = lit(new_weights @ points)
        error = new_error


def estimate_counterfactual_volume(
    trips: DataFrame,
    zone: LocationSet,
    borders: DataFrame,
    start_date: date,
    end_date: date,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return actual and counterfactual (no-toll) zone dropoffs per date, from `start_date` through `end_date`.

    Pre-toll dates form the baseline. A control is a location with enough baseline dropoffs that is neither in the
    zone nor adjacent to it. With no controls, `expected_trips` is null. `volume_ratio` is cumulative actual over
    expected trips since the toll's start; it is null before that date and while the expected total is zero.
    """
    if not start_date < config.toll_start <= end_date:
        raise ValueError(
            f"The toll must start after {start_date} and no later than {end_date}"
        )
    spark = trips.sparkSession
    is_post_toll = col("date") >= lit(config.toll_start)
    daily = materialize(count_daily_dropoffs(trips, zone, start_date, end_date))
    baseline = daily.filter(~is_post_toll).withColumn(
        "day", datediff("date", lit(start_date))
    )
    adjacent = (
        zone.mark(symmetrize_edges(borders), {"src": "inside"})
        .filter("inside")
        .selectExpr("dst AS location")
    )
    controls = materialize(
        _build_controls(
            baseline,
            adjacent,
            (config.toll_start - start_date).days,
            config.min_location_trips,
        )
    )

    weights = fit_weights(controls)
    weights_table = pa.table(
        {
            "location": pa.array(weights, pa.int64()),
            "weight": pa.array(weights.values(), pa.float64()),
        }
    )
    factors = controls.join(
        spark.createDataFrame(weights_table), "location"
    ).selectExpr("location", "scale * weight AS factor")
    by_date = daily.join(factors, "location", "left").groupBy("date")
    totals = by_date.agg(
        sum_if(col("in_zone"), "trips"), expr("sum(trips * factor)")
    ).toDF("date", *SERIES_COLUMNS)
    calendar = spark.range(1, numPartitions=1).select(
        explode_date_range(start_date, end_date).alias("date")
    )
    series = calendar.join(totals, "date", "left").fillna(
        0, SERIES_COLUMNS if weights else ["actual_trips"]
    )
    running_totals = (
        F.sum(when(is_post_toll, col(name))).over(Window.orderBy("date"))
        for name in SERIES_COLUMNS
    )
    return series.withColumn("volume_ratio", try_divide(*running_totals))
