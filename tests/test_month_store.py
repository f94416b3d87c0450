import itertools
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows,
    to_datetime,
    crashing,
    data_files,
    create_df,
    trip,
    create_trips_df,
    collect_tuples,
    write_tables,
)
from tollgauge import AuditConfig
from tollgauge.plans.store import (
    daily_totals_refresh,
    reissued_month_upsert,
    open_trip_store,
    trip_store_backfill,
)
from tollgauge.plans.volume import approx_service_coverage
from tollgauge.sources import month_store
from tollgauge.sources.month_store import (
    STORED_TRIP_SCHEMA,
    MonthVersion,
    MonthKey,
    MonthStore,
    ReconciliationError,
)
from tollgauge.sources.schemas import FILE_PERIOD_SCHEMA


def create_delivery_df(spark, delivered_at, fares):
    trips = [trip(fare=fare, delivered_at=to_datetime(delivered_at)) for fare in fares]
    return create_df(spark, {**FILE_PERIOD_SCHEMA, **STORED_TRIP_SCHEMA}, trips)


def read_stored_fares(store):
    return sorted(fare for (fare,) in collect_tuples(store.read().select("fare")))


def test_interrupted_backfill_keeps_committed_months_and_reprocesses_the_rest(
    spark, awkward_dir, output_dir
):
    with crashing(month_store, "sink_parquet", on_call=2, after=True):
        trip_store_backfill(spark, awkward_dir, output_dir, months_per_commit=6)
    store = open_trip_store(spark, output_dir)
    committed_months = store.finished()
    assert len(committed_months) == 6

    partition_dirs = [
        f"{store.path}/src_year={year}/fleet={fleet}/src_month={month}"
        for fleet, year, month in committed_months
    ]
    committed_files = set().union(*map(data_files, partition_dirs))
    uncommitted_files = data_files(output_dir) - committed_files
    assert uncommitted_files
    for path in uncommitted_files:
        path.write_bytes(path.read_bytes()[:100])
    assert store.read().count() == sum(
        version.trips for version in committed_months.values()
    )

    assert_matches_sql(
        trip_store_backfill(spark, awkward_dir, output_dir),
        awkward_dir,
        "FROM {trip_store_backfill}",
    )
    files_after_resume = data_files(output_dir)
    assert (
        committed_files <= files_after_resume
        and not uncommitted_files & files_after_resume
    )

    trip_store_backfill(spark, awkward_dir, output_dir)
    assert data_files(output_dir) == files_after_resume


def test_merge_with_max_months_loads_oldest_first_and_resumes(spark, output_dir):
    trips = create_trips_df(
        spark, [trip(pickup) for pickup in ("2025-02-01", "2024-12-01", "2025-01-01")]
    )
    store = MonthStore(spark, output_dir)
    batches = [
        [str(version.month) for version in store.merge(trips, max_months=2)]
        for _ in range(3)
    ]
    assert batches == [["yellow 2024-12", "yellow 2025-01"], ["yellow 2025-02"], []]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))), ids=str)
def test_merge_keeps_latest_delivery_regardless_of_order(spark, output_dir, order):
    deliveries = [
        (None, [1.0, 1.0, 1.0]),
        ("2026-03-08 02:30:00", [2.0]),
        ("2026-03-08 02:30:00.000001", [3.0, 3.0]),
    ]
    store = MonthStore(spark, output_dir)
    for i in order:
        store.merge(create_delivery_df(spark, *deliveries[i]))
    assert read_stored_fares(store) == [3.0, 3.0]
    assert store.merge(create_delivery_df(spark, *deliveries[2])) == []


@pytest.mark.parametrize(
    "after", [False, True], ids=["before the write", "after the write"]
)
def test_month_is_hidden_until_overwrite_is_committed(spark, output_dir, after):
    store = MonthStore(spark, output_dir)
    store.merge(create_delivery_df(spark, None, [1.0]))
    with crashing(month_store, "sink_parquet", after=after):
        store.merge(create_delivery_df(spark, "2026-01-01", [2.0, 2.0]))
    assert read_stored_fares(store) == []

    store.merge(create_delivery_df(spark, "2026-01-01", [2.0, 2.0]))
    assert read_stored_fares(store) == [2.0, 2.0]


def test_month_with_row_count_mismatch_is_not_committed(spark, output_dir):
    store = MonthStore(spark, output_dir)
    with pytest.raises(
        ReconciliationError, match="yellow 2025-02 has 2 trips, but 1 were stored"
    ):
        store.replace(
            create_delivery_df(spark, None, [1.0]),
            [MonthVersion(MonthKey("yellow", 2025, 2), trips=2)],
        )
    assert store.finished() == {}


def test_upsert_rewrites_only_affected_partitions_and_store_stays_plain_parquet(
    spark, tmp_path, output_dir
):
    trips = [trip("2025-01-10"), trip("2025-02-10")]
    reissued_month_upsert(spark, write_tables(tmp_path, trips), output_dir)
    january_files = data_files(
        Path(output_dir, "trips/src_year=2025/fleet=yellow/src_month=1")
    )

    reissues = [
        trip(pickup, delivered_at=to_datetime("2026-01-01"))
        for pickup in ("2025-02-10", "2025-02-11", "2025-12-01")
    ]
    report = reissued_month_upsert(
        spark, write_tables(tmp_path, trips, yellow_reissues=reissues), output_dir
    )

    actions = report.select("src_month", "action", "trips")
    assert_rows(actions, [(1, "kept", 1), (2, "replaced", 2), (12, "inserted", 1)])
    assert january_files and january_files <= data_files(output_dir)
    assert spark.read.parquet(f"{output_dir}/trips").count() == 4


def test_refresh_updates_out_of_period_dates_and_skips_unchanged_files(
    spark, tmp_path, output_dir
):
    january_trip = trip("2025-01-10")
    late_trip = trip("2025-01-10", src_month=2)
    daily_totals_refresh(
        spark, write_tables(tmp_path, [january_trip, late_trip]), output_dir
    )

    # Change January's surcharge in the source so the test fails if that file is re-aggregated.
    reissues = [trip("2025-02-10", delivered_at=to_datetime("2026-01-01"))]
    data_dir = write_tables(
        tmp_path,
        [january_trip | {"congestion_surcharge": 99.0}, late_trip],
        yellow_reissues=reissues,
    )
    with crashing(month_store, "sink_parquet", after=True):
        daily_totals_refresh(spark, data_dir, output_dir)
    for _ in range(2):
        assert_rows(
            daily_totals_refresh(spark, data_dir, output_dir),
            [(date(2025, 1, 10), 2, 1, 5.0, 2.5), (date(2025, 2, 10), 0, 1, 0.0, 2.5)],
        )


def test_second_delivery_replaces_first_and_preserves_original_totals(
    spark, tmp_path, output_dir
):
    reissues = []
    for day in (11, 12):
        reissues += [
            trip(f"2025-02-{day}", delivered_at=to_datetime(f"2026-01-{day}"))
        ] * 2
        data_dir = write_tables(
            tmp_path, [trip("2025-02-10")], yellow_reissues=reissues
        )
        assert_rows(
            daily_totals_refresh(spark, data_dir, output_dir),
            [(date(2025, 2, 10), 1, 0, 2.5, 0.0), (date(2025, 2, day), 0, 2, 0.0, 5.0)],
        )


@pytest.mark.parametrize(
    "changed", [AuditConfig(toll_start=date(2025, 2, 11)), AuditConfig(zone_ids=(9,))]
)
def test_stored_totals_are_recomputed_when_config_changes(
    spark, tmp_path, output_dir, changed
):
    reissues = [trip("2025-02-10", delivered_at=to_datetime("2026-01-01"))]
    data_dir = write_tables(
        tmp_path, [trip("2025-01-10"), trip("2025-02-12")], yellow_reissues=reissues
    )
    initial = collect_tuples(daily_totals_refresh(spark, data_dir, output_dir))
    expected = collect_tuples(daily_totals_refresh(spark, data_dir, config=changed))
    assert set(initial) != set(expected)
    assert_rows(daily_totals_refresh(spark, data_dir, output_dir, changed), expected)


def test_sketches_are_computed_only_for_new_months(spark, tmp_path, output_dir):
    approx_service_coverage(spark, write_tables(tmp_path, [trip()]), output_dir)
    february_files = data_files(output_dir)
    coverage = approx_service_coverage(
        spark, write_tables(tmp_path, [trip(), trip("2025-03-01")]), output_dir
    )
    assert_rows(coverage.filter("level = 'total'"), [("total", None, None, 2, 1, 2)])
    assert february_files and february_files < data_files(output_dir)
