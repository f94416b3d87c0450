"""Compare approximate aggregations with exact results."""

import numpy as np
import pytest

from tests.support import assert_rows, collect_sql_rows, collect_tuples
from tollgauge import open_data
from tollgauge.operators.coverage import (
    build_monthly_sketches,
    estimate_service_coverage,
)
from tollgauge.plans.speed import approx_speed_percentiles, speed_change_interval
from tollgauge.plans.volume import approx_service_coverage

pytestmark = pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])


@pytest.fixture
def data_dir(request, folder):
    return request.getfixturevalue(folder)


def test_speed_percentile_rank_error_is_within_one_percent(spark, data_dir):
    exact = collect_sql_rows(
        data_dir,
        "SELECT src_year, hour(pickup_time), list(speed) FROM {speed_facts} GROUP BY ALL",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(approx_speed_percentiles(spark, data_dir))
    }
    assert len(estimates) == len(exact)
    for year, hour, speeds in exact:
        trip_count, *percentiles = estimates[year, hour]
        assert trip_count == len(speeds)
        for quantile, estimate in zip((0.1, 0.5, 0.9), percentiles):
            assert (
                sum(speed < estimate for speed in speeds)
                <= (quantile + 0.01) * trip_count + 1
            )
            assert (
                sum(speed <= estimate for speed in speeds)
                >= (quantile - 0.01) * trip_count - 1
            )


def test_service_coverage_is_within_five_percent_and_matches_stored_sketches(
    spark, data_dir, output_dir
):
    exact = collect_sql_rows(
        data_dir,
        """SELECT src_year, src_month, count(*), count(DISTINCT (pickup_loc, dropoff_loc)),
                  count(DISTINCT (pickup_loc, dropoff_loc, date, hour(pickup_time)))
           FROM {trip_facts} WHERE date IS NOT NULL AND pickup_loc + dropoff_loc IS NOT NULL
           GROUP BY ROLLUP (src_year, src_month)""",
    )
    estimates = {
        row[1:3]: row[3:]
        for row in collect_tuples(approx_service_coverage(spark, data_dir, output_dir))
    }
    assert estimates == {
        (year, month): (
            trip_count,
            *(pytest.approx(count, rel=0.05, abs=2) for count in distinct_counts),
        )
        for year, month, trip_count, *distinct_counts in exact
    }

    recomputed_df = estimate_service_coverage(
        spark.read.parquet(f"{output_dir}/monthly_sketches")
    )
    assert {row[1:3]: row[3:] for row in collect_tuples(recomputed_df)} == estimates


def test_coverage_estimates_are_unaffected_by_duplicates_and_repartitioning(
    spark, data_dir
):
    trips_df = open_data(spark, data_dir).trips()
    expected_df, actual_df = (
        estimate_service_coverage(build_monthly_sketches(df))
        for df in (trips_df, trips_df.union(trips_df).repartition(5))
    )
    assert_rows(actual_df.drop("trips"), expected_df.drop("trips"))


def test_speed_change_interval_matches_numpy_bootstrap(spark, data_dir):
    rng = np.random.default_rng(5)
    day_counts, means, bootstrap_means = [], [], []
    for year in (2024, 2025):
        daily_totals_sql = f"SELECT sum(speed), count(*) FROM {{speed_facts}} WHERE src_year = {year} GROUP BY date"
        daily_totals = np.array(sorted(collect_sql_rows(data_dir, daily_totals_sql)))
        resampled_totals = daily_totals[
            rng.integers(len(daily_totals), size=(20_000, len(daily_totals)))
        ].sum(axis=1)
        day_counts.append(len(daily_totals))
        means.append(daily_totals[:, 0].sum() / daily_totals[:, 1].sum())
        bootstrap_means.append(resampled_totals[:, 0] / resampled_totals[:, 1])
    deltas = bootstrap_means[1] - bootstrap_means[0]

    interval = speed_change_interval(spark, data_dir).first()

    assert interval[:3] == pytest.approx((*day_counts, means[1] - means[0]))
    assert 0.01 < np.mean(deltas < interval.lower_bound) < 0.05
    assert 0.95 < np.mean(deltas < interval.upper_bound) < 0.99
    assert speed_change_interval(spark, data_dir).first() == pytest.approx(
        tuple(interval)
    )
