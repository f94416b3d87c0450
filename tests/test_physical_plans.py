"""Test the physical plan properties that determine how the core queries scale."""

import re
from unittest import mock

import pytest

from tests.support import assert_matches_sql
from tollgauge import catalog, open_data
from tollgauge.operators import fares, summary
from tollgauge.plans import ghosts, leakage, stages
from tollgauge.sources import results

ONE_PASS_QUERIES = [
    "border_effect",
    "column_drift_profile",
    "ghost_effect_on_findings",
    "ghost_rule_breakdown",
    "ghost_threshold_sweep",
    "leakage_alert",
    "monthly_speed_trend",
    "peak_hour_speed_change",
    "rain_trendline",
    "revenue_reconciliation",
    "route_flow_change",
    "same_route_time_change",
    "surcharge_revenue_rollup",
    "tip_surcharge_regression",
    "vendor_leakage_streaks",
    "vendor_monthly_scorecard",
    "weekly_toll_effect",
    "zone_expansion_candidates",
    "zone_volume_change",
]


@pytest.fixture
def explain(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize("name", ONE_PASS_QUERIES)
def test_trips_are_scanned_once_and_partially_aggregated_before_shuffle(
    spark, small_dir, explain, name
):
    plan = explain(catalog.queries()[name](spark, small_dir))
    assert plan.count("yellow_trips.parquet") == 1
    after_scan = plan[plan.index("yellow_trips.parquet") :]
    assert after_scan.index("partial_") < after_scan.index(") Exchange")


def test_export_validation_aggregates_before_sorting(spark, small_dir, explain):
    nodes = re.findall(
        r"^\(\d+\) (\w+)",
        explain(stages.export_outcomes(open_data(spark, small_dir).layouts())),
        re.M,
    )
    assert nodes.index("HashAggregate") < nodes.index("Sort")


def test_summary_prunes_prior_year_scan_to_dropoff_columns(spark, small_dir, explain):
    data = open_data(spark, small_dir)
    plan = explain(summary.compute_headline_totals(data.trips(["yellow"]), data.zone))
    (read_schema,) = re.findall(
        r"PushedFilters: .*EqualTo\(src_year,2024\).*\nReadSchema: (.*)", plan
    )
    assert re.findall(r"(\w+):", read_schema) == [
        "tpep_dropoff_datetime",
        "dolocationid",
        "src_year",
    ]


def test_full_audit_takes_three_passes_plus_one_for_ghost_log(
    spark, small_dir, output_dir
):
    data = open_data(spark, small_dir)
    df_class = type(spark.range(0))
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        with mock.patch.object(results, "sink_csv", wraps=results.sink_csv) as sink_spy:
            stages.write_results(
                data.trips(), data, results.ResultStore(spark, output_dir)
            )
    dfs = [
        call.args[0] for call in checkpoint_spy.call_args_list + sink_spy.call_args_list
    ]
    assert (
        sum(any("yellow_trips" in path for path in df.inputFiles()) for df in dfs) == 4
    )


def test_refunds_are_prefiltered_even_with_zero_broadcast_limit(
    spark, small_dir, explain
):
    plan = explain(
        fares.match_refunds(open_data(spark, small_dir).trips(), max_broadcast_bytes=0)
    )
    assert "BroadcastHashJoin LeftSemi" in plan


def test_leakage_uses_predicate_pushdown_and_column_pruning(spark, small_dir, explain):
    plan = explain(leakage.top_leakage(spark, small_dir))
    pushed_filters, read_schema = (
        re.search(f"{label}: (.*)", plan)[1]
        for label in ("PushedFilters", "ReadSchema")
    )
    for predicate in (
        "EqualTo(src_year,2025)",
        "GreaterThanOrEqual(tpep_pickup",
        "In(dolocationid",
    ):
        assert predicate in pushed_filters
    expected_columns = [
        "tpep_pickup_datetime",
        "pulocationid",
        "dolocationid",
        "congestion_surcharge",
        "src_year",
    ]
    assert re.findall(r"(\w+):", read_schema) == expected_columns
    assert "TakeOrderedAndProject" in plan


def test_partitioned_input_is_pruned_by_year(spark, small_dir, tmp_path, explain):
    for table in ("yellow_trips.parquet", "green_trips.parquet"):
        spark.read.parquet(f"{small_dir}/{table}").write.partitionBy(
            "src_year"
        ).parquet(str(tmp_path / table))
    result = ghosts.top_ghost_vendors(spark, str(tmp_path))
    assert re.search(r"PartitionFilters: .*src_year#\d+ = 2025", explain(result))
    assert_matches_sql(result, small_dir, "FROM {top_ghost_vendors}")
