import math
from collections import Counter

import pytest
from pyspark.sql.functions import desc, expr

from tests.support import assert_rows, create_df, collect_sql_rows, collect_tuples
from tollgauge.operators.sampling import bernoulli_sample, repeat_rows, sample_per_group
from tollgauge.plans.ghosts import vendor_audit_sample
from tollgauge.plans.trips import trip_sample


def is_within_binomial_tolerance(sample_size, num_rows, chance=0.3):
    return (
        abs(sample_size - chance * num_rows)
        <= 5 * math.sqrt(num_rows * chance * (1 - chance)) + 1
    )


@pytest.mark.parametrize(
    "value",
    ["id", "IF(id % 3 = 0, NULL, id)"],
    ids=["distinct rows", "a third are copies"],
)
def test_sample_has_expected_size_and_is_independent_of_partitioning(spark, value):
    df = spark.range(30_000).selectExpr(f"{value} AS value")
    sampled_rows = collect_tuples(bernoulli_sample(df, 0.3, seed=1))
    assert is_within_binomial_tolerance(len(sampled_rows), 30_000)
    assert_rows(
        bernoulli_sample(df.orderBy(desc("value")).repartition(3), 0.3, seed=1),
        sampled_rows,
    )
    assert set(collect_tuples(bernoulli_sample(df, 0.3, seed=2))) != set(sampled_rows)


def test_duplicates_do_not_bias_small_stratum(spark):
    df = spark.range(100_000).selectExpr(
        "id < 200 AS resent", "greatest(id, 199) AS value"
    )
    sample_df = bernoulli_sample(df, 0.3, seed=1)
    assert is_within_binomial_tolerance(sample_df.filter("resent").count(), 200)


def test_heavily_duplicated_row_does_not_affect_other_rows_with_auto_broadcast_disabled(
    spark,
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", 0)
    skewed_df = session.range(-30_000, 60_000).selectExpr("IF(id < 0, NULL, id) AS id")
    baseline_rows = collect_tuples(bernoulli_sample(spark.range(60_000), 0.3, seed=1))
    assert_rows(
        bernoulli_sample(skewed_df, 0.3, seed=1), baseline_rows + [(None,)] * 9_000
    )


def test_fully_duplicated_input_is_downsampled_in_every_stratum(spark):
    sample_df = bernoulli_sample(
        spark.range(50_000).selectExpr("id div 10 AS value"), 0.3, seed=1
    )
    assert all(
        is_within_binomial_tolerance(count, 1_000)
        for _, count in collect_tuples(sample_df.groupBy(expr("value % 50")).count())
    )


def test_sample_scans_and_shuffles_input_once(spark):
    sample_df = bernoulli_sample(
        spark.range(400_000).selectExpr("least(id, 9000) AS value"), 0.3, seed=1
    )
    sample_df.collect()
    final_plan, _ = (
        sample_df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")
    )
    assert final_plan.count("Range (") == 1 and "ReusedExchange" in final_plan


@pytest.mark.parametrize(("fraction", "kept"), [(0.0, 0), (1.0, 500)])
def test_fractions_zero_and_one_return_no_rows_and_all_rows(spark, fraction, kept):
    assert (
        bernoulli_sample(
            spark.range(500).selectExpr("id % 7 AS value"), fraction, seed=1
        ).count()
        == kept
    )


def test_repeat_rows_produces_exact_counts_across_chunks(spark):
    counts = {"none": 0, "one": 1, "full": 10, "over": 11, None: 35}
    repeated_df = repeat_rows(
        create_df(spark, "name string, times bigint", list(counts.items())),
        "times",
        piece_size=10,
    )
    assert Counter(name for (name,) in collect_tuples(repeated_df)) == +Counter(counts)


def test_sample_per_group_samples_duplicates_as_individual_rows(spark):
    num_groups, sample_size = 200, 10
    df = spark.range(num_groups * 60).selectExpr(
        "id div 60 AS grp", "greatest(id % 60, 19) AS value"
    )
    sampled_rows = collect_tuples(sample_per_group(df, "grp", sample_size, seed=1))

    assert Counter(group for group, _ in sampled_rows) == dict.fromkeys(
        range(num_groups), sample_size
    )
    assert all(
        count == 1 for (_, value), count in Counter(sampled_rows).items() if value > 19
    )
    duplicate_counts = [sampled_rows.count((group, 19)) for group in range(num_groups)]
    assert is_within_binomial_tolerance(
        sum(duplicate_counts), num_groups * sample_size, chance=1 / 3
    )
    hypergeometric_variance = sample_size * (1 / 3) * (2 / 3) * 50 / 59
    assert sum(
        (count - sample_size / 3) ** 2 for count in duplicate_counts
    ) / num_groups == pytest.approx(hypergeometric_variance, rel=0.35)


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_audit_sample_has_up_to_50_ghost_trips_per_vendor_with_sampling_weights(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    columns = "vendor_id, fleet, pickup_time, dropoff_time, pickup_loc, dropoff_loc, trip_distance, fare"
    flagged_rows = collect_sql_rows(
        data_dir, f"SELECT {columns} FROM {{ghost_trip_audit}}"
    )
    sampled_rows = collect_tuples(vendor_audit_sample(spark, data_dir))

    assert not Counter((row[0], *row[3:]) for row in sampled_rows) - Counter(
        flagged_rows
    )
    assert Counter(row[:3] for row in sampled_rows) == {
        (vendor, count, count / min(count, 50)): min(count, 50)
        for vendor, count in Counter(row[0] for row in flagged_rows).items()
    }
    assert_rows(vendor_audit_sample(spark, data_dir), sampled_rows)
