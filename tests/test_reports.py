"""Edge case tests for the supplementary reports, with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from tests.support import (
    ALSO_INSIDE,
    ALSO_OUTSIDE,
    INSIDE,
    OUTSIDE,
    assert_rows,
    to_datetime,
    trip,
    collect_tuples,
    write_tables,
)
from tollgauge import AuditConfig, catalog

LOCATION_LOOKUP_ROWS = [
    (OUTSIDE, "North", "One"),
    (ALSO_OUTSIDE, "North", "Two"),
    (3, "South", "Three"),
    (INSIDE, "Core", "Four"),
]
NO_MIN_TRIPS_CONFIG = AuditConfig(min_location_trips=0)


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, trips, config=None, **tables):
        data_dir = write_tables(
            tmp_path, trips, **{"zone_lookup": LOCATION_LOOKUP_ROWS, **tables}
        )
        return catalog.queries()[name](
            spark, data_dir, **({"config": config} if config else {})
        )

    return run_report


def make_zone_entry_trips(location_id, paid_count, leaked_count):
    return [trip(pickup_loc=location_id)] * paid_count + [
        trip(pickup_loc=location_id, congestion_surcharge=None)
    ] * leaked_count


def test_velocity_pivot_starts_on_sunday_averages_speeds_and_leaves_empty_hours_null(
    report,
):
    trips = [
        trip("2025-02-02 00:59", 10),
        trip("2025-02-09 00:00", 30),
        trip("2024-03-30 23:00"),
        trip("2025-04-01"),
    ]
    expected = [
        (2025, 0, "Sun", 12.0, *[None] * 23),
        (2024, 6, "Sat", *[None] * 23, 12.0),
    ]
    assert_rows(report("velocity_pivot", [*trips, trip(fleet="green")]), expected)


def test_leakage_alert_ranks_top_five_locations_over_100_trips_and_breaks_ties_by_id(
    report,
):
    counts = {
        9: (0, 100),
        99: (1, 100),
        3: (51, 51),
        2: (60, 60),
        1: (100, 1),
        7: (101, 0),
        8: (101, 0),
    }
    alert_df = report(
        "leakage_alert",
        [
            row
            for location_id, pair in counts.items()
            for row in make_zone_entry_trips(location_id, *pair)
        ],
    )
    assert_rows(
        alert_df.drop("borough"),
        [
            (1, 99, None, 101, 100, 100 / 101),
            (2, 2, "Two", 120, 60, 0.5),
            (3, 3, "Three", 102, 51, 0.5),
            (4, 1, "One", 101, 1, 1 / 101),
            (5, 7, None, 101, 0, 0.0),
        ],
    )


def test_heavy_hitters_exclude_route_with_exactly_half_a_percent_of_leaks(report):
    trips = (
        make_zone_entry_trips(1, 5, 197)
        + make_zone_entry_trips(2, 0, 2)
        + make_zone_entry_trips(3, 0, 1)
    )
    assert_rows(
        report("approx_heavy_leaking_routes", trips),
        [(1, INSIDE, 197, 200), (2, INSIDE, 2, 200)],
    )


def test_hotspot_clusters_do_not_connect_through_location_with_average_leakage(report):
    trips = (
        make_zone_entry_trips(1, 0, 2)
        + make_zone_entry_trips(2, 1, 3)
        + make_zone_entry_trips(3, 1, 1)
        + make_zone_entry_trips(5, 0, 1)
        + make_zone_entry_trips(6, 5, 0)
    )
    clusters_df = report(
        "leakage_hotspot_clusters",
        trips,
        NO_MIN_TRIPS_CONFIG,
        zone_borders=[(2, 1), (2, 3), (3, 5)],
    )
    assert_rows(clusters_df, [(1, 1.0, 1, 2, 5), (2, 0.75, 1, 2, 5), (5, 1.0, 5, 1, 1)])


def test_year_comparison_uses_source_year_and_includes_ghost_trips_in_tips_but_not_speed(
    report,
):
    ghost_trip = trip(trip_distance=0.0, total_amount=15.0, congestion_surcharge=None)
    comparison_df = report(
        "year_comparison",
        [trip(), ghost_trip, trip(src_year=2024, dropoff_loc=ALSO_OUTSIDE)],
    )
    assert_rows(
        comparison_df,
        [(2025, 2, 0.5, 12.0, 100 / 6, 1.25), (2024, 1, 0.0, 12.0, 100 / 3, None)],
    )


def test_publication_lag_includes_late_early_and_undated_trips(report):
    trips = [
        trip(),
        trip(src_month=1),
        trip(None),
        *[trip("2024-01-05", src_year=2025, src_month=2)] * 7,
    ]
    lag_df = report("publication_lag", trips).drop("fleet")
    assert_rows(lag_df, [(-1, 1, 0.1), (0, 1, 0.2), (13, 7, 0.9), (None, 1, 1.0)])


def test_weekly_toll_effect_counts_late_trips_by_pickup_week_and_drops_invalid_timestamps(
    report,
):
    trips = [
        trip("2024-12-22"),
        trip("2025-01-05", src_month=4),
        trip("2025-01-06", src_year=2026),
    ]
    weekly_df = report(
        "weekly_toll_effect", [*trips, trip("2009-01-01", src_year=2025)]
    )
    assert_rows(weekly_df.select("week", "zone_trips"), [(0, 2)])


def test_imputation_backtest_compares_weighted_donor_days_with_latest_delivery(report):
    donors = [trip("2023-12-05")] * 10 + [
        trip("2024-12-05"),
        trip("2024-11-05", src_month=12),
    ]
    reissues = [
        trip("2025-12-05", delivered_at=to_datetime(f"2026-0{month}-01"))
        for month in (1, 2, 2)
    ]
    daily_df = report("imputation_backtest", donors, yellow_reissues=reissues)
    assert daily_df.count() == 31
    assert_rows(daily_df.dropna(), [(date(2025, 12, 5), 10, 1, 3.7, 2, 1.85)])


def test_rule_flags_use_exclusive_thresholds_and_are_false_for_nulls(report):
    null_trip = trip(
        None, pickup_loc=None, dropoff_loc=None, trip_distance=None, fare=None
    )
    trips = [
        trip("2025-01-04 23:59:59", 60, trip_distance=65.0, fare=1.0, pickup_loc=None),
        trip("2025-01-05", 0, trip_distance=0.0, fare=20.0),
        trip(minutes=0, fare=20.5, pickup_loc=ALSO_INSIDE, dropoff_loc=OUTSIDE),
    ]
    rows = report("trip_rule_flags", [*trips, null_trip]).toArrow().to_pylist()
    assert {
        row["fare"]: {name for name, value in row.items() if value is True}
        for row in rows
    } == {
        1.0: {"plausible", "touches_zone", "ends_in_zone"},
        20.0: {
            "stationary",
            "touches_zone",
            "ends_in_zone",
            "enters_zone",
            "after_toll",
        },
        20.5: {"impossible_speed", "teleporter", "touches_zone", "after_toll"},
        None: set(),
    }


def test_rain_discount_requires_over_10_mm_and_is_capped_at_toll_paid(report):
    trips = [
        trip("2025-02-01"),
        *(
            trip("2025-02-02", congestion_surcharge=surcharge)
            for surcharge in (2.5, 0.75, 0.0, -2.5)
        ),
    ]
    weather = [(date(2025, 2, 1), 10.0), (date(2025, 2, 2), 10.1)]
    assert_rows(
        report("rain_discount_cost", trips, weather_cache=weather),
        [(date(2025, 2, 1), 5, 3.25, 2, 1.75, 1.5)],
    )


def test_border_ring_is_hop_count_from_zone_and_null_if_unreachable(report):
    trips = (
        [trip("2024-02-01", dropoff_loc=1)] * 2
        + [trip(dropoff_loc=1)] * 3
        + [trip(dropoff_loc=2)]
    )
    rings_df = report(
        "border_ring_effect", trips, zone_borders=[(1, INSIDE), (1, 2), (2, 1)]
    ).drop("zone_name")
    unchanged = [
        (INSIDE, 0, 0, 0, 0.0, 0.0),
        (2, 2, 0, 1, 0.0, 0.0),
        (3, None, 0, 0, 0.0, 0.0),
    ]
    assert_rows(rings_df, [(1, 1, 2, 3, 50.0, 50.0), *unchanged])


def test_year_on_year_demand_uses_rolling_seven_day_window_aligned_by_weekday(report):
    trips = [trip("2024-03-04")] * 2 + [trip("2025-03-03")] * 3
    demand_df = report("daily_demand_year_on_year", trips)
    assert demand_df.count() == 365
    nonzero_df = demand_df.filter("week_trips + baseline_week_trips > 0").drop(
        "pickup_loc"
    )
    assert_rows(
        nonzero_df,
        [(date(2025, 3, day), 3 * (day == 3), 3, 2, 50.0) for day in range(3, 10)],
    )


def test_rain_regression_zero_fills_days_without_pickups_per_location(report):
    weather = [
        (date(2025, 2, 1) + timedelta(offset), 4.0 * (offset % 2))
        for offset in range(12)
    ]
    trips = [trip(str(day)) for day, _ in weather] + [
        trip(str(day), pickup_loc=2) for day, rain_mm in weather if rain_mm
    ]
    regression_df = report("rain_elasticity_by_location", trips, weather_cache=weather)
    assert_rows(
        regression_df,
        [(1, 12, 0.0, 1.0, None, None), (2, 6, 0.25, 0.0, 1.0, "elastic")],
    )


def test_months_with_equal_rainfall_share_rank_and_means_exclude_days_without_trips(
    report,
):
    weather = [
        (date(2025, 1, day), rain_mm)
        for day, rain_mm in enumerate([0.1, 0.2, 0.0, None], start=1)
    ]
    weather += [(date(2025, 2, 1), 0.3), (date(2025, 3, 1), 0.0)]
    monthly_df = report(
        "wettest_month_demand",
        [trip("2025-01-01")] * 4 + [trip("2025-01-03")],
        weather_cache=weather,
    )
    expected = [(3, 0.3, 1, 4.0, 1.0), (1, 0.3, 1, None, None), (1, 0.0, 3, None, None)]
    assert (
        collect_tuples(monthly_df.orderBy("month_start").drop("month_start"))
        == expected
    )


def test_one_and_three_miles_fall_in_lower_distance_band_and_five_in_upper(report):
    trips = [
        trip(trip_distance=miles) for miles in (None, -1.0, 0.0, 1.0, 3.0, 4.9, 5.0)
    ]
    bands_df = report(
        "tip_change_by_distance", [*trips, trip("2024-02-01", total_amount=30.0)]
    )
    unmatched = [
        ("unknown", 2, None),
        ("short", 2, None),
        ("between", 1, None),
        ("long", 1, None),
    ]
    assert_rows(
        bands_df.select("band", "trips_2025", "change_points"),
        [("medium", 1, 100 / 3 - 100), *unmatched],
    )


def test_tip_loss_includes_only_card_trips_in_boroughs_present_in_both_years(report):
    trips = [
        trip("2024-05-01", tip_amount=3.0),
        trip(tip_amount=1.0),
        trip(pickup_loc=2, tip_amount=2.0),
    ]
    excluded_trips = [
        trip(payment_type=2),
        trip(fare=-15.0),
        trip(tip_amount=None),
        trip(pickup_loc=3),
    ]
    assert_rows(
        report("driver_tip_loss", trips + excluded_trips),
        [("yellow", "North", 0.2, 0.1, 30.0, 3.0, 3.0)],
    )


def test_drift_profile_reports_column_missing_from_legacy_schema(report):
    trips = [
        trip(congestion_surcharge=surcharge) for surcharge in (None, 0.0, -2.5, 5.5)
    ]
    profile_df = report(
        "column_drift_profile", trips, yellow_legacy=[trip("2023-01-02")]
    )
    assert_rows(
        profile_df.filter("column_name = 'congestion_surcharge'").drop(
            "fleet", "src_month", "column_name"
        ),
        [
            (2023, 1, 1, 0, 0, None, None, None, 1.0, None),
            (2025, 4, 1, 1, 1, -2.5, 5.5, 1.0, 0.25, 1.0),
        ],
    )


def test_threshold_sweep_uses_exclusive_thresholds_and_always_flags_stationary_trips(
    report,
):
    trips = [
        trip(minutes=60, trip_distance=55.0),
        trip(minutes=0, trip_distance=0.01, fare=20.0),
    ]
    sweep_df = report(
        "ghost_threshold_sweep", [*trips, trip(trip_distance=0.0), trip()]
    )
    counts = {
        (mph, fare): 1 + (mph < 55) + (fare < 20)
        for mph in (45, 55, 65, 80, 100)
        for fare in (10, 20, 50)
    }
    assert_rows(
        sweep_df,
        [(*thresholds, count, count / 4) for thresholds, count in counts.items()],
    )


def test_ghost_and_clean_trips_sum_to_total_after_toll_start(report):
    ghost_trip = trip(trip_distance=0.0, congestion_surcharge=-2.5)
    findings_df = report(
        "ghost_effect_on_findings",
        [ghost_trip, trip(), trip(pickup_loc=ALSO_INSIDE), trip("2025-01-04")],
    )
    assert_rows(
        findings_df,
        [
            ("all", 3, 2.5, 2, 0.5),
            ("ghost", 1, -2.5, 1, 1.0),
            ("clean", 2, 5.0, 1, 0.0),
        ],
    )


def test_trip_violating_two_rules_is_counted_under_first_match(report):
    multi_rule_trips = [
        trip(minutes=0, fare=30.0),
        trip(minutes=0, fare=30.0, trip_distance=0.0),
    ]
    breakdown_df = report(
        "ghost_rule_breakdown",
        [*multi_rule_trips, trip(trip_distance=0.0), trip(fare=None)],
    )
    expected = [
        ("Impossible Physics", 1, 30.0),
        ("Teleporter", 1, 30.0),
        ("Stationary Ride", 0, 15.0),
        ("OK", 0, 0.0),
    ]
    assert_rows(
        breakdown_df, [(2025, flag, 1, 0.25, *rest) for flag, *rest in expected]
    )


def test_monthly_speed_gain_is_net_of_outside_trips_and_excludes_outbound_trips(report):
    inbound_trips = [trip("2024-02-01", 30), trip(minutes=10)]
    outside_trips = [
        trip(day, minutes, dropoff_loc=ALSO_OUTSIDE)
        for day, minutes in (("2024-02-01", 20), ("2025-02-01", 18))
    ]
    trend_df = report(
        "monthly_speed_trend",
        [*inbound_trips, *outside_trips, trip(pickup_loc=INSIDE, dropoff_loc=OUTSIDE)],
    )
    assert_rows(trend_df, [(2, 6.0, 18.0, 9.0, 10.0, 11.0)])


def test_route_flows_report_share_of_pickup_location_and_crossing_type(report):
    after_trips = [
        trip(),
        *[trip(dropoff_loc=2)] * 3,
        trip(pickup_loc=INSIDE, dropoff_loc=1),
        trip(pickup_loc=None),
    ]
    assert_rows(
        report("route_flow_change", [trip("2024-02-01")] * 2 + after_trips),
        [
            (1, INSIDE, "enters", 2, 1, -50.0, 1.0, 0.25),
            (1, 2, "outside", 0, 3, 0.0, 0.0, 0.75),
            (INSIDE, 1, "leaves", 0, 1, 0.0, None, 1.0),
        ],
    )


def test_travel_times_are_compared_only_for_routes_and_hours_present_in_both_years(
    report,
):
    before_trips = [trip("2024-02-01 10:00", 10), trip("2024-02-01 10:59", 30)]
    after_trips = [trip()] * 3 + [trip("2025-02-03 11:00"), trip(pickup_loc=2)]
    assert_rows(
        report("same_route_time_change", before_trips + after_trips),
        [(INSIDE, 1, 3, 45, 60.0, 0.75)],
    )


def test_rollup_level_distinguishes_null_borough_from_subtotal(report):
    trips = [trip(), trip(pickup_loc=2), trip(pickup_loc=None), trip(dropoff_loc=2)]
    rollup_df = report("surcharge_revenue_rollup", trips)
    subtotals = [
        ("month", "yellow", 2),
        ("fleet", "yellow", None),
        ("total", None, None),
    ]
    boroughs = [
        ("borough", "yellow", 2, "North", 2, 5.0),
        ("borough", "yellow", 2, None, 1, 2.5),
    ]
    assert_rows(rollup_df, boroughs + [(*keys, None, 3, 7.5) for keys in subtotals])


def test_zone_expansion_counts_each_uncharged_trip_once_per_adjacent_location(report):
    unpaid_trips = [
        trip(dropoff_loc=location_id, congestion_surcharge=0.0)
        for location_id in (1, 3, None, INSIDE)
    ]
    borders = [(INSIDE, 1), (2, INSIDE), (3, 1), (INSIDE, ALSO_INSIDE)]
    candidates_df = report(
        "zone_expansion_candidates",
        [*unpaid_trips, trip(dropoff_loc=3)],
        zone_borders=borders,
    )
    assert_rows(candidates_df, [(1, 4, 3, 8.25, 1), (2, 0, 0, 0.0, 2)])
