import logging
from unittest import mock

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tests.support import (
    assert_rows,
    to_datetime,
    data_files,
    trip,
    create_trips_df,
    collect_tuples,
    write_tables,
)
from tollgauge.operators import ghosts
from tollgauge.plans.ghosts import ghost_trip_audit
from tollgauge.plans.trips import all_trips_view, clean_trips
from tollgauge.sources import formats
from tollgauge.sources.month_store import ReconciliationError

# Inputs (pickup, dropoff, miles, fare), then the expected duration_min, speed_mph and fraud_flag.
BOUNDARY_CASES = [
    ("10:00:00", "10:15:00", 3.0, 15.0, 15, 12.0, "OK"),
    ("10:00:00", "10:10:00", 20.0, 50.0, 10, 120.0, "Impossible Physics"),
    ("10:00:00", "11:00:00", 65.0, 90.0, 60, 65.0, "OK"),
    ("10:00:05", "10:00:50", 0.1, 25.0, 0, 0.0, "Teleporter"),
    ("10:00:05", "10:00:50", 0.11, 25.0, 0, 0.0, "Impossible Physics"),
    ("10:00:59", "10:01:01", 0.1, 25.0, 1, 6.0, "OK"),
    ("10:00:05", "10:00:50", 0.1, 20.0, 0, 0.0, "OK"),
    ("10:00:00", "10:05:00", 0.0, 5.0, 5, 0.0, "Stationary Ride"),
    ("10:00:05", "10:00:50", 0.0, 25.0, 0, 0.0, "Teleporter"),
    ("10:05:00", "10:00:00", 1.0, 10.0, -5, 0.0, "Impossible Physics"),
    ("10:00:00", None, 1.0, 10.0, None, None, "Impossible Physics"),
    ("10:00:05", "10:00:50", None, 25.0, 0, 0.0, "Teleporter"),
    ("10:00:00", "10:05:00", 0.0, -5.0, 5, 0.0, "OK"),
    ("10:00:00", "10:05:00", None, None, 5, None, "OK"),
]


def make_boundary_trips():
    return [
        trip(f"2025-02-03 {pickup}", trip_distance=miles, fare=fare)
        | {"dropoff_time": dropoff and to_datetime(f"2025-02-03 {dropoff}")}
        for pickup, dropoff, miles, fare, *_ in BOUNDARY_CASES
    ]


def ghost(**overrides):
    return trip(trip_distance=0.0, **overrides)


def test_ghost_rules_label_boundary_cases(spark):
    labelled_df = ghosts.label_trips(create_trips_df(spark, make_boundary_trips()))
    assert collect_tuples(
        labelled_df.select("duration_min", "speed_mph", "fraud_flag")
    ) == [case[4:] for case in BOUNDARY_CASES]


def test_custom_rules_override_defaults(spark):
    rules = {"Marathon": col("duration_min") > 600, "Crawl": col("speed_mph") < 1}
    flagged_df = ghosts.find_ghost_trips(
        create_trips_df(spark, [trip(), trip(minutes=700), trip(minutes=300)]),
        ghost_rules=rules,
    )
    assert collect_tuples(flagged_df.select("fraud_flag")) == [
        ("Marathon",),
        ("Crawl",),
    ]


def test_dst_false_positives_include_only_trips_valid_after_adjustment(spark):
    trips = [
        trip("2025-11-02 01:50", minutes=-45),
        trip("2025-11-02 00:58", minutes=4, trip_distance=20.0),
        trip("2025-11-02 01:50", minutes=-45, trip_distance=0.0),
        trip("2025-11-02 00:50", minutes=-5),
        trip("2025-11-02 02:50", minutes=-45),
        trip("2025-11-02 01:10"),
        trip("2025-03-09 01:50", minutes=-45),
    ]
    false_positives_df = ghosts.find_dst_false_positives(create_trips_df(spark, trips))
    assert_rows(
        false_positives_df.select("recorded_min", "elapsed_min"), [(-45, 15), (4, 64)]
    )


def test_vendor_ranking_breaks_ties_by_id_with_nulls_last(spark):
    vendor_ids = (None, None, 9, 9, 4, 3, 2, 1)
    flagged_df = ghosts.find_ghost_trips(
        create_trips_df(spark, [ghost(vendor_id=vendor_id) for vendor_id in vendor_ids])
    )
    top_vendors_df = ghosts.top_ghost_vendors(ghosts.count_ghosts_by_vendor(flagged_df))
    assert collect_tuples(top_vendors_df) == [
        (1, 9, 2),
        (2, None, 2),
        (3, 1, 1),
        (4, 2, 1),
        (5, 3, 1),
    ]


def test_previous_rate_spans_year_boundary_but_not_missing_months(spark):
    trips = [ghost(pickup="2024-12-01"), trip("2025-01-01"), trip("2025-03-01")]
    scorecard_df = ghosts.build_vendor_scorecard(create_trips_df(spark, trips))
    assert_rows(
        scorecard_df.select("src_month", "previous_rate"),
        [(12, None), (1, 1.0), (3, None)],
    )


def test_audit_overwrites_output_and_logs_summary(spark, tmp_path, output_dir, caplog):
    caplog.set_level(logging.INFO, "tollgauge")
    trips = [
        ghost(),
        ghost(fleet="green"),
        ghost(vendor_id=None),
        ghost(src_year=2024),
        trip(),
    ]
    data_dir = write_tables(tmp_path, trips)
    for _ in range(2):
        assert ghost_trip_audit(spark, data_dir, output_dir).count() == 3
    assert "Flagged 3 trips; most by vendor: {1: 2, None: 1}" in caplog.text


def test_clean_trips_splits_input_into_clean_and_removed(spark, tmp_path, output_dir):
    clean_df = clean_trips(
        spark, write_tables(tmp_path, make_boundary_trips()), output_dir
    )
    labels = [case[-1:] for case in BOUNDARY_CASES]
    assert_rows(
        ghosts.label_trips(clean_df).select("fraud_flag"),
        [label for label in labels if label == ("OK",)],
    )
    removed_df = spark.read.parquet(f"{output_dir}/removed_trips")
    assert_rows(
        removed_df.select("fraud_flag"), [label for label in labels if label != ("OK",)]
    )


def test_reconciliation_counts_use_aggregate_pushdown(
    spark, tmp_path, output_dir, capsys
):
    dataframe_cls = type(spark.range(0))
    with mock.patch.object(
        dataframe_cls, "count", autospec=True, side_effect=dataframe_cls.count
    ) as count_spy:
        clean_trips(spark, write_tables(tmp_path, [trip(), ghost()]), output_dir)
    assert count_spy.call_count == 2
    for call in count_spy.call_args_list:
        call.args[0].groupBy().count().explain("formatted")
        assert "PushedAggregation: [COUNT(*)]" in capsys.readouterr().out
    assert "parquet" in spark.conf.get("spark.sql.sources.useV1SourceList")


@pytest.mark.parametrize(("copies", "ghost_copies"), [(0, 0), (2, 0), (0, 2), (2, 3)])
def test_reconciliation_handles_duplicates_nulls_and_empty_input(
    spark, tmp_path, output_dir, caplog, copies, ghost_copies
):
    caplog.set_level(logging.INFO, "tollgauge")
    null_trip = dict.fromkeys(trip()) | {"fleet": "green"}
    data_dir = write_tables(
        tmp_path, [trip(), null_trip] * copies + [ghost(vendor_id=None)] * ghost_copies
    )
    assert clean_trips(spark, data_dir, output_dir).count() == 2 * copies
    assert f"Kept {2 * copies} trips and removed {ghost_copies}" in caplog.text


@pytest.mark.parametrize("table", ["clean_trips", "removed_trips"])
def test_reconciliation_fails_when_output_file_is_missing(
    spark, tmp_path, output_dir, table
):
    original_sink_parquet = formats.sink_parquet

    def write_then_delete_largest_file(df, path, partition_by):
        original_sink_parquet(df, path, partition_by)
        if path.endswith(table):
            max(data_files(path), key=lambda file: file.stat().st_size).unlink()

    with mock.patch.object(
        formats, "sink_parquet", write_then_delete_largest_file
    ), pytest.raises(ReconciliationError, match="Of 2"):
        clean_trips(spark, write_tables(tmp_path, [trip(), ghost()]), output_dir)


def test_reconciliation_succeeds_in_session_with_cluster_config(
    spark, tmp_path, output_dir
):
    session = SparkSession(
        spark.sparkContext,
        spark._jsparkSession.newSession(),
        {"spark.executor.memory": "4g"},
    )
    assert (
        clean_trips(
            session, write_tables(tmp_path, [trip(), ghost()]), output_dir
        ).count()
        == 1
    )


def test_all_trips_view_is_queryable_with_sql(spark, tmp_path):
    trips = [trip(congestion_surcharge=None), trip(fleet="green"), trip("2024-05-01")]
    all_trips_view(spark, write_tables(tmp_path, trips))
    assert_rows(
        spark.sql("SELECT fleet, congestion_surcharge FROM all_trips_2025"),
        [("yellow", 0.0), ("green", 2.5)],
    )
