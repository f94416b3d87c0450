"""Tests for dashboard drilldown queries served entirely from pre-aggregated measures."""

from datetime import date

import pytest

from tests.support import (
    ALSO_OUTSIDE,
    OUTSIDE,
    assert_matches_sql,
    assert_rows,
    trip,
    write_tables,
)
from tollgauge import catalog, cli
from tollgauge.operators import leakage
from tollgauge.operators.drilldown import DIMENSIONS, MEASURES, roll_up
from tollgauge.plans.drilldown import dashboard_drilldown, read_selection
from tollgauge.sources.formats import READ_ERRORS, export_csv, scan_csv

FIRST, LAST = date(2025, 1, 31), date(2025, 2, 1)


@pytest.fixture(scope="module")
def store_dir(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("drilldown")
    trips = [
        trip("2025-01-31 00:00", fare=10.0),
        trip(
            "2025-02-01 23:59", minutes=30, total_amount=None, congestion_surcharge=None
        ),
        trip("2025-02-01 12:00", fleet="green", trip_distance=0.0, fare=20.0),
        trip("2025-02-01 12:00", minutes=10, fare=0.0),
        *(
            trip("2025-02-01 12:00", pickup_loc=location)
            for location in (ALSO_OUTSIDE, None)
        ),
        *map(trip, ("2025-01-30 23:59", "2025-02-02 00:00", "2024-06-01 00:00", None)),
    ]
    dashboard_drilldown(
        spark, write_tables(base_dir / "data", trips), str(base_dir / "output")
    )
    return str(base_dir / "output")


def test_roll_up_computes_totals_rates_and_means_for_selection(spark, store_dir):
    totals_df = roll_up(read_selection(spark, store_dir, FIRST, LAST, [OUTSIDE]))
    assert_rows(
        totals_df,
        [(4, 1, 7.5, 7.5, 4, 1, 3, 36.0, 3, 1.0, 0.25, 0.25, 1.875, 12.0, 100 / 3)],
    )
    assert all("/output/drilldown/" in path for path in totals_df.inputFiles())


def test_null_dates_and_locations_are_kept_and_empty_selection_has_null_means(
    spark, store_dir
):
    assert roll_up(read_selection(spark, store_dir)).first().trips == 10
    assert roll_up(read_selection(spark, store_dir, last=LAST)).first().trips == 8
    assert (
        roll_up(read_selection(spark, store_dir, locations=[None, ALSO_OUTSIDE]))
        .first()
        .trips
        == 2
    )
    assert_rows(
        roll_up(read_selection(spark, store_dir, locations=[])).select(
            "trips", "avg_speed"
        ),
        [(0, None)],
    )


def test_date_range_prunes_month_partitions(spark, store_dir, capsys):
    read_selection(spark, store_dir, FIRST, LAST).explain("formatted")
    (partition_filters,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PartitionFilters")
    )
    assert ">= 202501" in partition_filters and "<= 202502" in partition_filters


def test_csv_export_round_trips_and_does_not_overwrite(spark, store_dir, output_dir):
    selection_df = read_selection(spark, store_dir, FIRST, LAST)
    export_csv(selection_df, output_dir)
    with pytest.raises(READ_ERRORS, match="already exists"):
        export_csv(selection_df.limit(0), output_dir)
    assert_rows(scan_csv(spark, output_dir, DIMENSIONS | MEASURES), selection_df)


def test_cli_exports_totals(spark, store_dir, output_dir):
    filter_args = [
        "--first",
        str(FIRST),
        "--last",
        str(LAST),
        "--locations",
        str(OUTSIDE),
    ]
    cli.main(
        [
            "drill",
            "--output",
            store_dir,
            *filter_args,
            "--by",
            "fleet",
            "--csv",
            output_dir,
        ]
    )
    assert_rows(
        scan_csv(spark, output_dir).select("fleet", "trips"),
        [("green", 1), ("yellow", 3)],
    )


def test_missing_store_raises_file_not_found(spark, output_dir):
    with pytest.raises(FileNotFoundError, match="no finished drilldown"):
        read_selection(spark, output_dir)


def test_daily_trips_tips_and_leakage_derived_from_store_match_reference_sql(
    spark, awkward_dir, output_dir
):
    drilldown_df = dashboard_drilldown(spark, awkward_dir, output_dir).filter(
        "src_year = 2025"
    )
    monthly_df = roll_up(
        drilldown_df.selectExpr("*", "month(date) AS month"), ["month"]
    )
    derived_dfs = {
        "daily_trips": roll_up(drilldown_df, ["date"]).select("date", "trips"),
        "monthly_tips": monthly_df.select("month", "avg_surcharge", "avg_tip_pct"),
        "top_leakage": leakage.top_leakage(roll_up(drilldown_df, ["pickup_loc"])),
    }
    for name, df in derived_dfs.items():
        assert_matches_sql(df, awkward_dir, catalog.expected_sql(name))
