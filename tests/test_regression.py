import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import create_df, trip, create_trips_df, collect_tuples
from tollgauge.functions.statistics import correlation_p_value
from tollgauge.operators.fares import compute_vendor_fare_residuals
from tollgauge.operators.regression import fit_least_squares
from tollgauge.operators.tips import tip_surcharge_regression

# Two-tailed critical values of Student's t at alpha = 0.05, keyed by degrees of freedom.
CRITICAL_T = {
    1: 12.706205,
    2: 4.302653,
    3: 3.182446,
    9: 2.262157,
    10: 2.228139,
    120: 1.979930,
    1000: 1.962339,
}


def fit(spark, features, target):
    rows = np.column_stack([features, target]).tolist()
    df = create_df(spark, "a double, b double, c double, y double", rows)
    return fit_least_squares(df.groupBy(), ["a", "b", "c"], "y").first()


def test_p_values_match_t_distribution_table(spark):
    rows = [
        (sign * t / (t * t + dof) ** 0.5, dof + 2)
        for dof, t in CRITICAL_T.items()
        for sign in (1, -1)
    ]
    edge_cases = [(0.0, 12), (1.0, 13), (None, 12), (0.5, 2)]
    result = create_df(spark, "r double, n bigint", rows + edge_cases).select(
        correlation_p_value(col("r"), col("n"))
    )
    assert [p for (p,) in collect_tuples(result)] == pytest.approx(
        [0.05] * len(rows) + [1.0, 0.0, None, None], abs=1e-6
    )


def test_least_squares_matches_numpy_with_large_feature_offset(spark):
    rng = np.random.default_rng(3)
    features = rng.normal(size=(200, 3)) @ rng.normal(size=(3, 3)) + [1e6, 0, -50]
    target = features @ [2.0, -1.0, 0.5] + rng.normal(size=200)
    slopes, (rss,), *_ = np.linalg.lstsq(
        features - features.mean(axis=0), target - target.mean()
    )

    result = fit(spark, features, target)

    assert result.is_unique
    assert [result.coef_a, result.coef_b, result.coef_c] == pytest.approx(
        slopes, rel=1e-7
    )
    assert result.intercept == pytest.approx(
        target.mean() - features.mean(axis=0) @ slopes, rel=1e-5
    )
    assert result.r_squared == pytest.approx(1 - rss / (200 * target.var()))


@pytest.mark.parametrize(
    "redundant",
    [lambda a: 0.3 * a + 1, lambda a: 0 * a + 0.1],
    ids=["collinear", "constant"],
)
def test_rank_deficiency_is_reported_and_fitted_values_are_correct(spark, redundant):
    a, c, noise = np.random.default_rng(4).normal(size=(3, 50))
    features = np.column_stack([a, redundant(a), c])
    target = a + 2 * c + noise
    design = np.column_stack([np.ones(50), features])

    result = fit(spark, features, target)

    assert not result.is_unique
    fitted = design @ [result.intercept, result.coef_a, result.coef_b, result.coef_c]
    assert fitted == pytest.approx(design @ np.linalg.lstsq(design, target)[0])


def test_tip_regression_recovers_known_coefficients_and_returns_null_when_undefined(
    spark,
):
    def make_tipped_trip(index, pickup, fleet, surcharge, tip=None):
        fare = 10.0 + index
        tip = 1 + 0.2 * fare - 0.4 * surcharge if tip is None else tip
        amounts = {"fare": fare, "congestion_surcharge": surcharge, "tip_amount": tip}
        return trip(pickup, fleet=fleet, trip_distance=1.0 + index % 3, **amounts)

    trips = [
        make_tipped_trip(n, "2025-02-01", "yellow", 2.5 * (n % 2)) for n in range(11)
    ]
    trips += [make_tipped_trip(n, "2024-02-01", "yellow", 2.5) for n in range(11)]
    trips += [
        make_tipped_trip(n, "2025-02-01", "green", 2.5 * (n % 2), tip=1.1)
        for n in range(11)
    ]
    trips += [
        make_tipped_trip(n, "2024-02-01", "green", 2.5 * (n % 2)) for n in range(10)
    ]

    fits = {
        row[:2]: row[3:]
        for row in collect_tuples(
            tip_surcharge_regression(create_trips_df(spark, trips))
        )
    }
    assert fits == {
        ("yellow", 2025): pytest.approx((1.0, 0.2, 0.0, -0.4, 1.0), abs=1e-9),
        ("yellow", 2024): (None,) * 5,
        ("green", 2025): pytest.approx((1.1, 0.0, 0.0, 0.0, None), abs=1e-9),
    }


def test_fare_residuals_are_computed_when_trip_length_is_constant(spark):
    trips = [trip(vendor_id=None, fare=10.0), trip(vendor_id=1, fare=30.0)]
    residuals = compute_vendor_fare_residuals(create_trips_df(spark, trips))
    assert set(collect_tuples(residuals)) == {
        (None, 1, 10.0, 20.0, 0.5),
        (1, 1, 30.0, 20.0, 1.5),
    }
