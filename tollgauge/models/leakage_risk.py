"""Predict the probability that an entering trip is missing the surcharge, using non-monetary features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from tollgauge.functions import rules
from tollgauge.functions.clock import hour_of
from tollgauge.operators.leakage import leakage_agg_exprs
from tollgauge.operators.relational import explode_fixed_rows
from tollgauge.sources.layouts import union_by_name
from tollgauge.workspace import materialize

FEATURES = ["fleet", "vendor_id", "pickup_loc", "pickup_hour", "rate_kind"]

# Feature hashing fixes the model size and gives no weight to values unseen in training.
NUM_HASHED_FEATURES = 2**14

# The ridge penalty, as the precision of a normal prior on each coefficient.
PRIOR_PRECISION = 4.0

RISK_BINS = 10_000


def _with_features(entering_trips: DataFrame) -> DataFrame:
    return entering_trips.withColumns(
        {
            "pickup_hour": hour_of("pickup_time"),
            "rate_kind": expr("coalesce(string(rate_code), 'unmetered')"),
            "leaked": rules.is_leakage(),
        }
    )


def _weighted_outcomes(cells: DataFrame, max_weight: float) -> DataFrame:
    """Return up to two weighted rows per feature combination: `label` 1 for leaked trips and 0 for the rest."""
    trip_count = col("entering_trips")
    leaked_count = col("leaked_trips")
    trip_weight = least(lit(1.0), max_weight / trip_count)
    outcomes = [
        {"label": 1, "weight": leaked_count * trip_weight},
        {"label": 0, "weight": (trip_count - leaked_count) * trip_weight},
    ]
    return cells.select(*FEATURES, explode_fixed_rows(outcomes)).filter("weight > 0")


def fit_leakage_risk(
    entering_trips: DataFrame, max_cell_share: float = 0.02
) -> PipelineModel:
    """Fit a logistic regression to trip counts aggregated by feature combination and outcome.

    Each combination's weight is capped at `max_cell_share` of all trips, since it may be duplicates of a single
    trip. The cap preserves its leakage rate. A share of 1 weights all trips equally.
    """
    cells = materialize(
        _with_features(entering_trips).groupBy(*FEATURES).agg(*leakage_agg_exprs())
    )
    trip_count = cells.agg(F.sum("entering_trips")).first()[0] or 1
    # One featureless pseudo-observation per class keeps the fit finite on single-class or empty data.
    prior = entering_trips.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) AS label", "1D AS weight"
    )
    stages = [
        FeatureHasher(
            inputCols=FEATURES,
            categoricalCols=FEATURES,
            numFeatures=NUM_HASHED_FEATURES,
            outputCol="features",
        ),
        LogisticRegression(
            weightCol="weight",
            regParam=PRIOR_PRECISION / trip_count,
            standardization=False,
            tol=1e-4,
        ),
    ]
    outcomes = _weighted_outcomes(cells, max(max_cell_share * trip_count, 1.0))
    return Pipeline(stages=stages).fit(union_by_name([outcomes, prior]))


def score_leakage_risk(model: PipelineModel, entering_trips: DataFrame) -> DataFrame:
    """Add each trip's true outcome, `leaked`, and its predicted `risk`."""
    scored = model.transform(_with_features(entering_trips))
    return scored.select(
        *entering_trips.columns,
        "leaked",
        vector_to_array("probability")[1].alias("risk"),
    )


def evaluate_leakage_risk(scored: DataFrame) -> DataFrame:
    """Return one row with the leakage rate, the mean risk, and the area under the ROC curve.

    The curve is approximated with 10,000 risk bins to avoid sorting the trips.
    """
    bins = scored.groupBy(expr(f"floor(risk * {RISK_BINS}) AS bin")).agg(
        expr("count_if(leaked) AS leaked"),
        expr("count_if(NOT leaked) AS paid"),
        expr("sum(risk) AS risk"),
    )
    negatives_below = expr("sum(paid) OVER (ORDER BY bin) - paid / 2")
    return bins.withColumn("outranked", negatives_below).selectExpr(
        "zeroifnull(sum(leaked + paid)) AS trips",
        "sum(leaked) / sum(leaked + paid) AS leaked_share",
        "sum(risk) / sum(leaked + paid) AS mean_risk",
        "try_divide(sum(leaked * outranked), double(sum(leaked)) * sum(paid)) AS area_under_roc",
    )
