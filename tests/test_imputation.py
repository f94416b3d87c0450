import math
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from tests.support import (
    assert_rows,
    to_datetime,
    crashing,
    data_files,
    make_distinct_trips,
    collect_sql_rows,
    trip,
    collect_tuples,
    write_tables,
)
from tollgauge import AuditConfig
from tollgauge.plans.imputation import (
    imputation_method_comparison,
    impute_missing_december,
    imputed_december_replacement,
)
from tollgauge.sources.month_store import MonthStore
from tollgauge.sources.schemas import TABLE_SCHEMAS

DONOR_WEIGHTS = {2023: 0.3, 2024: 0.7}
KEEP_ALL_CONFIG = AuditConfig(donors=((2023, 1.0), (2024, 1.0)))


def donors(fleet):
    return [
        trip("2023-12-24 18:00", fleet=fleet),
        trip("2024-12-31 23:50", fleet=fleet),
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_daily_sample_sizes_match_donor_weights(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    shifted_rows = collect_sql_rows(
        data_dir,
        """SELECT src_year, vendor_id, fleet,
                  pickup_time + to_years(2025 - src_year), dropoff_time + to_years(2025 - src_year),
                  pickup_loc, dropoff_loc, trip_distance, fare, total_amount, recorded_surcharge
           FROM {trip_facts} WHERE src_month = 12""",
    )
    imputed_rows = collect_tuples(impute_missing_december(spark, data_dir))

    assert not Counter(imputed_rows) - Counter(shifted_rows)
    for by_day in (False, True):
        donor_counts, sampled_counts = (
            Counter(
                (year, fleet, by_day and pickup and pickup.date())
                for year, _, fleet, pickup, *_ in rows
            )
            for rows in (shifted_rows, imputed_rows)
        )
        for stratum, count in donor_counts.items():
            assert (
                abs(sampled_counts[stratum] - DONOR_WEIGHTS[stratum[0]] * count)
                <= 5 * math.sqrt(0.21 * count) + 1
            )


def test_duplicate_donor_trips_are_sampled_by_donor_weight(spark, tmp_path):
    imputed_df = impute_missing_december(
        spark, write_tables(tmp_path, donors("yellow") * 1000)
    )
    assert_rows(imputed_df.groupBy("donor_year").count(), [(2023, 300), (2024, 700)])


def test_imputed_month_uses_fleet_schema_and_is_written_once(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(tmp_path, donors("green"))
    expected = [
        (2023, to_datetime("2025-12-24 18:15")),
        (2024, to_datetime("2026-01-01 00:05")),
    ]
    imputed_df = impute_missing_december(spark, data_dir, output_dir, KEEP_ALL_CONFIG)
    assert_rows(imputed_df.select("donor_year", "dropoff_time"), expected)
    assert set(TABLE_SCHEMAS["green_trips"]) < set(
        spark.read.parquet(f"{output_dir}/imputed/green").columns
    )

    files_before_rerun = data_files(output_dir)
    assert_rows(
        impute_missing_december(spark, data_dir, output_dir, KEEP_ALL_CONFIG),
        imputed_df,
    )
    assert data_files(output_dir) == files_before_rerun


@pytest.mark.parametrize(
    "query", [impute_missing_december, imputed_december_replacement]
)
def test_rerun_with_different_donors_or_seed_matches_fresh_run(
    spark, tmp_path, output_dir, query
):
    data_dir = write_tables(
        tmp_path,
        make_distinct_trips(40, "2023-12-24") + make_distinct_trips(40, "2024-12-24"),
    )
    query(spark, data_dir, output_dir)
    for new_config in (AuditConfig(seed=1), AuditConfig(donors=((2023, 0.0),))):
        assert_rows(
            query(spark, data_dir, output_dir, new_config),
            query(spark, data_dir, config=new_config),
        )


def test_skips_fleet_with_existing_december_or_missing_donor(
    spark, tmp_path, output_dir, caplog
):
    data_dir = write_tables(
        tmp_path, [*donors("yellow"), trip("2025-12-01"), donors("green")[1]]
    )
    assert (
        impute_missing_december(spark, data_dir, output_dir, KEEP_ALL_CONFIG).count()
        == 0
    )
    assert "Cannot impute green 2025-12 without green 2023-12" in caplog.text
    assert not Path(output_dir).exists()


def test_interrupted_write_is_not_treated_as_complete(spark, tmp_path, output_dir):
    data_dir = write_tables(tmp_path, donors("yellow"))
    with crashing(MonthStore, "_reconciled"):
        impute_missing_december(
            spark, data_dir, output_dir, AuditConfig(donors=((2023, 1.0), (2024, 0.0)))
        )
    assert data_files(output_dir)
    assert (
        impute_missing_december(spark, data_dir, output_dir, KEEP_ALL_CONFIG).count()
        == 2
    )


def test_published_december_permanently_replaces_imputed_data(
    spark, tmp_path, output_dir
):
    trips = donors("yellow") + donors("green")
    published_trips = [
        *[trip("2025-12-01", delivered_at=to_datetime("2026-02-01"))] * 2,
        trip(
            "2025-12-02",
            delivered_at=to_datetime("2026-02-01"),
            congestion_surcharge=None,
        ),
        trip("2025-12-03", delivered_at=to_datetime("2026-01-01")),
    ]
    expected_green = ("green", "imputed", 0, 0.0, 2)

    def run_replacement(reissues):
        data_dir = write_tables(tmp_path, trips, yellow_reissues=reissues)
        return imputed_december_replacement(
            spark, data_dir, output_dir, KEEP_ALL_CONFIG
        )

    assert_rows(run_replacement([]), [("yellow", "imputed", 0, 0.0, 2), expected_green])
    assert_rows(
        run_replacement(published_trips),
        [("yellow", "published", 3, 5.0, 0), expected_green],
    )
    files_before_rerun = data_files(output_dir)
    assert_rows(
        run_replacement([]), [("yellow", "published", 3, 5.0, 0), expected_green]
    )
    assert data_files(output_dir) == files_before_rerun


def test_december_is_read_from_fleet_table_or_marked_absent(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        [*donors("green"), trip("2025-12-01", fleet="green"), donors("yellow")[0]],
    )
    december_df = imputed_december_replacement(spark, data_dir)
    assert_rows(
        december_df,
        [("yellow", "absent", 0, 0.0, 0), ("green", "published", 1, 2.5, 0)],
    )


def test_only_weekday_aligned_methods_preserve_weekly_seasonality(spark, tmp_path):
    days = [
        to_datetime("2025-12-31 12:00") - timedelta(offset) for offset in range(800)
    ]
    trips = [trip(day) for day in days for _ in range(3 if day.weekday() == 5 else 1)]
    historical_trips = [
        row for row in trips if row["pickup_time"] < to_datetime("2025-12-01")
    ]
    december_trips = [
        row | {"delivered_at": to_datetime("2026-02-01")}
        for row in trips
        if row["pickup_time"] >= to_datetime("2025-12-01")
    ]
    assert_rows(
        imputation_method_comparison(
            spark,
            write_tables(tmp_path, historical_trips, yellow_reissues=december_trips),
        ),
        [
            ("same_date", 39.6, 39, 39.6 / 39, 16.6 / 31),
            ("same_weekday", 39.0, 39, 1.0, 0.0),
            ("last_four_weeks", 39.0, 39, 1.0, 0.0),
        ],
    )
