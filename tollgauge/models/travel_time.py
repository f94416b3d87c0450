"""Predict trip duration from distance, origin, destination and pickup time."""

from __future__ import annotations

import math
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, covar_pop, expr, when, zeroifnull

from tollgauge.functions.clock import hour_of, weekday_of
from tollgauge.operators.relational import explode_fixed_rows, join_aggregate
from tollgauge.sources.schemas import FILE_PERIOD_SCHEMA
from tollgauge.workspace import materialize

CATEGORICAL_FEATURES = ["origin", "destination", "weekday", "daytime"]
NUMERIC_FEATURES = ["log_miles", "log_miles_squared"]
NUMERIC_COLUMNS = [*NUMERIC_FEATURES, "log_minutes"]

# The ridge penalty, as the number of trips at which a category's effect is shrunk by half.
PRIOR_TRIPS = 10.0

# Numeric features are scaled by this factor during fitting, which leaves their slopes almost unregularized.
NUMERIC_FEATURE_SCALE = 100.0
SCATTER_ROW_WEIGHT = 1e-6


class TravelTimeModel(NamedTuple):
    """Linear model of log minutes, with an intercept, a slope per numeric feature and an effect per category."""

    intercept: float
    slopes: dict[str, float]
    effects: dict[str, dict[int, float]]


# Fallback when there is no training data: five minutes per mile.
DEFAULT_MODEL = TravelTimeModel(
    intercept=math.log(5), slopes={"log_miles": 1.0}, effects={}
)


def _with_features(plausible_trips: DataFrame) -> DataFrame:
    weekday = weekday_of("pickup_time")
    return plausible_trips.withColumns(
        {
            "origin": expr("coalesce(pickup_loc, -1)"),
            "destination": expr("coalesce(dropoff_loc, -1)"),
            "weekday": weekday,
            "daytime": hour_of("pickup_time")
            + when(weekday.isin(0, 6), 24).otherwise(0),
            "log_miles": expr("ln(trip_distance)"),
            "log_miles_squared": expr("ln(trip_distance) * ln(trip_distance)"),
            "log_minutes": expr("ln(duration_min)"),
        }
    )


def _build_scatter_rows(cells: DataFrame, scatter: np.ndarray) -> DataFrame:
    """Build near-zero-weight rows that add `scatter` to the regression's cross-products without shifting the means.

    The rows are placed in symmetric pairs around one cell, along the principal axes of the scatter matrix.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    offsets = (eigenvectors * np.sqrt(eigenvalues.clip(0) / (2 * SCATTER_ROW_WEIGHT))).T
    scatter_rows = explode_fixed_rows(
        {
            "trips": SCATTER_ROW_WEIGHT,
            **{name: col(name) + offset for name, offset in zip(NUMERIC_COLUMNS, row)},
        }
        for row in np.concatenate([offsets, -offsets]).tolist()
    )
    return (
        cells.orderBy(*CATEGORICAL_FEATURES)
        .limit(1)
        .select(*CATEGORICAL_FEATURES, scatter_rows)
    )


def fit_travel_time(plausible_trips: DataFrame) -> TravelTimeModel:
    """Fit log minutes by ridge regression on all trips.

    Trips are aggregated to one cell per route and time. The cell means and the pooled within-cell scatter
    matrix give the same normal equations as the individual trips would.
    """
    covariances = {
        f"{x}_by_{y}": covar_pop(x, y) for x, y in product(NUMERIC_COLUMNS, repeat=2)
    }
    moments = {
        "trips": count("*").cast("double"),
        **{name: avg(name) for name in NUMERIC_COLUMNS},
        **covariances,
    }
    grouped = _with_features(plausible_trips).groupBy(*CATEGORICAL_FEATURES)
    cells = materialize(
        grouped.agg(*(moment.alias(name) for name, moment in moments.items()))
    )
    trip_count, *scatter = cells.selectExpr(
        "sum(trips)", *(f"sum(trips * {name})" for name in covariances)
    ).first()
    if not trip_count:
        return DEFAULT_MODEL
    training_rows = cells.drop(*covariances).unionByName(
        _build_scatter_rows(cells, np.reshape(scatter, (len(NUMERIC_COLUMNS), -1)))
    )
    scaled = training_rows.withColumns(
        {name: col(name) * NUMERIC_FEATURE_SCALE for name in NUMERIC_FEATURES}
    )
    index_cols, dummy_cols = (
        [f"{name}_{suffix}" for name in CATEGORICAL_FEATURES]
        for suffix in ("index", "dummies")
    )
    stages = [
        StringIndexer(
            inputCols=CATEGORICAL_FEATURES,
            outputCols=index_cols,
            handleInvalid="keep",
            stringOrderType="alphabetAsc",
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=dummy_cols),
        VectorAssembler(
            inputCols=[*NUMERIC_FEATURES, *dummy_cols], outputCol="features"
        ),
        LinearRegression(
            labelCol="log_minutes",
            weightCol="trips",
            regParam=PRIOR_TRIPS / trip_count,
            standardization=False,
        ),
    ]
    indexer, *_, regression = Pipeline(stages=stages).fit(scaled).stages
    coefficients = iter(regression.coefficients.toArray().tolist())
    slopes = {
        name: slope * NUMERIC_FEATURE_SCALE
        for name, slope in zip(NUMERIC_FEATURES, coefficients)
    }
    effects = {
        name: dict(zip(map(int, labels), coefficients))
        for name, labels in zip(CATEGORICAL_FEATURES, indexer.labelsArray)
    }
    return TravelTimeModel(regression.intercept, slopes, effects)


def _with_prediction(model: TravelTimeModel, features: DataFrame) -> DataFrame:
    """Add `prediction` using lookup joins, which is several times faster than building a feature vector per trip."""
    for name, effects in model.effects.items():
        table = pa.table(
            {name: list(effects), f"{name}_effect": list(effects.values())}
        )
        lookup = features.sparkSession.createDataFrame(table)
        features = join_aggregate(features, lookup, [name], "left", rows=len(effects))
    numeric_term = sum(slope * col(name) for name, slope in model.slopes.items())
    categorical_term = sum(zeroifnull(f"{name}_effect") for name in model.effects)
    return features.withColumn(
        "prediction", model.intercept + numeric_term + categorical_term
    )


def compare_predicted_to_actual(
    model: TravelTimeModel, plausible_trips: DataFrame
) -> DataFrame:
    """Return geometric means of actual and predicted minutes, and the mean absolute log error, per monthly file.

    Locations and times unseen in training have zero effect.
    """
    scored = _with_prediction(model, _with_features(plausible_trips))
    return scored.groupBy(*FILE_PERIOD_SCHEMA).agg(
        expr("count(*) AS trips"),
        expr("exp(avg(log_minutes)) AS actual_minutes"),
        expr("exp(avg(prediction)) AS predicted_minutes"),
        expr("avg(abs(prediction - log_minutes)) AS log_error"),
    )
