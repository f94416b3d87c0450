from collections import Counter

import pytest

from tests.support import assert_rows, create_df, collect_tuples
from tollgauge.operators.relational import (
    MAX_OBSERVED_KEYS,
    ObservedCounts,
    join_aggregate,
    bloom_prefilter,
    join_single_rows,
)
from tollgauge.sources.locations import LocationSet


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("max_bytes", [0, 2**20], ids=["salted", "broadcast"])
def test_join_aggregate_matches_plain_join_when_salted_or_broadcast(
    spark, how, max_bytes
):
    df = spark.range(0, 300, numPartitions=20).selectExpr(
        "id", "IF(id % 3 = 0, 0, nullif(id % 7, 6)) AS key"
    )
    agg_df = create_df(
        spark, "key bigint, value double", [(0, 0.5), (1, 1.5), (9, 9.5)]
    )
    assert_rows(
        join_aggregate(df, agg_df, ["key"], how, max_bytes), df.join(agg_df, "key", how)
    )


@pytest.mark.parametrize("max_inline_ids", [0, 100], ids=["joined", "inline"])
@pytest.mark.parametrize("members", [[4, 4, None, -(2**63)], []])
def test_membership_is_null_for_null_location(spark, max_inline_ids, members):
    members_df = create_df(
        spark, "locationid bigint", [(member,) for member in members]
    )
    locations = LocationSet.from_table(members_df, max_inline_ids)
    flagged_df = locations.mark(
        create_df(spark, "place bigint", [(4,), (5,), (None,)]), {"place": "member"}
    )
    assert_rows(flagged_df, [(4, bool(members)), (5, False), (None, None)])


def test_join_single_rows_fills_nulls_for_empty_input(spark):
    dfs = (
        create_df(spark, "a int", [(1,)]),
        create_df(spark, "b string", []),
        create_df(spark, "c int, d int", [(None, 4)]),
    )
    assert collect_tuples(join_single_rows(*dfs)) == [(1, None, None, 4)]


@pytest.mark.parametrize(
    ("max_bytes", "most_strangers"), [(0, 19_000), (2**13, 400), (2**20, 0)]
)
def test_bloom_prefilter_has_no_false_negatives_at_any_size(
    spark, max_bytes, most_strangers
):
    df = spark.range(20_000).selectExpr("id", "nullif(id, 0) AS key")
    filtered_df = bloom_prefilter(df, df.filter("id < 1000"), ["key"], max_bytes)
    matches, false_positives = filtered_df.selectExpr(
        "count_if(id < 1000)", "count_if(id >= 1000)"
    ).first()
    assert matches == 1000 and false_positives <= most_strangers


@pytest.mark.parametrize(
    "distinct_keys",
    [0, 1, MAX_OBSERVED_KEYS, MAX_OBSERVED_KEYS + 1, 5 * MAX_OBSERVED_KEYS],
)
def test_observed_counts_are_exact_for_any_number_of_keys(spark, distinct_keys):
    keys = [
        key - 7
        for key in range(distinct_keys)
        for _ in range(key % 5 + 1 if key else 2000)
    ]
    counter = ObservedCounts(
        create_df(spark, "key int", zip(keys)).repartition(5), "key"
    )
    counter.observed.write.format("noop").mode("overwrite").save()
    assert counter.get() == Counter(keys)
