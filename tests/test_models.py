"""Test the models against reference implementations, synthetic effects and held-out months."""

import itertools
import logging
import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from tests.support import (
    ALSO_OUTSIDE,
    INSIDE,
    ZONE,
    assert_rows,
    to_datetime,
    make_distinct_trips,
    create_df,
    collect_sql_rows,
    trip,
    create_trips_df,
    collect_tuples,
)
from tollgauge.models import (
    anomalies,
    demand_clusters,
    demand_forecast,
    fixed_effects,
    leakage_risk,
    toll_schedule,
    travel_time,
)
from tollgauge.operators.populations import filter_plausible_trips
from tollgauge.plans.demand import location_demand_clusters, location_demand_forecast
from tollgauge.plans.fares import anomalous_trip_scores
from tollgauge.plans.leakage import leakage_risk_model
from tollgauge.plans.speed import toll_speed_fixed_effects, trip_time_counterfactual
from tollgauge.sources.schemas import WEATHER_SCHEMA


def one_hot_encode(labels):
    index = {label: i for i, label in enumerate(set(labels))}
    return np.eye(len(index))[[index[label] for label in labels]]


class TestFixedEffects:
    def test_effect_matches_dummy_variable_regression(self, spark, awkward_dir):
        routes, days, treated, outcome = zip(
            *collect_sql_rows(
                awkward_dir,
                """SELECT pickup_loc * 1000 + dropoff_loc AS route, date, after_toll AND ends_in_zone, ln(speed)
                   FROM {trip_facts} WHERE fleet = 'yellow' AND src_year >= 2024 AND plausible AND route IS NOT NULL""",
            )
        )
        effect = np.linalg.lstsq(
            np.column_stack([treated, one_hot_encode(routes), one_hot_encode(days)]),
            np.array(outcome),
        )[0][0]
        expected = (
            len(routes),
            len(set(routes)),
            len(set(days)),
            effect,
            100 * math.expm1(effect),
        )
        assert toll_speed_fixed_effects(spark, awkward_dir).first() == pytest.approx(
            expected, rel=1e-7
        )

    def test_two_routes_on_two_days_reduce_to_difference_in_differences(self, spark):
        durations = {
            ("2024-03-01", INSIDE): 40,
            ("2025-03-01", INSIDE): 10,
            ("2024-03-01", 9): 20,
            ("2025-03-01", 9): 10,
        }
        trips = create_trips_df(
            spark,
            [
                trip(day, minutes, dropoff_loc=loc)
                for (day, loc), minutes in durations.items()
            ],
        )
        assert_rows(
            fixed_effects.toll_speed_effect(trips, ZONE),
            [(4, 2, 2, math.log(2), 100.0)],
        )

    def test_effect_is_null_without_trips_outside_zone(self, spark):
        trips = [
            trip(f"{year}-03-0{day}", 9 + day * loc, pickup_loc=loc)
            for year in (2024, 2025)
            for day in (1, 2, 3)
            for loc in range(day + year % 2)
        ]
        assert fixed_effects.toll_speed_effect(
            create_trips_df(spark, trips), ZONE
        ).first()[3:] == (None, None)


class TestLeakageRisk:
    def test_holdout_scores_have_good_auc_and_calibration(
        self, spark, medium_dir, output_dir, caplog
    ):
        caplog.set_level(logging.INFO, "tollgauge")
        scored = leakage_risk_model(spark, medium_dir, output_dir)
        holdout_sql = """SELECT fleet, vendor_id, pickup_time, pickup_loc, dropoff_loc, leaks
                   FROM {entering_facts} WHERE src_month > 8"""
        assert_rows(scored.drop("risk"), collect_sql_rows(medium_dir, holdout_sql))

        leaked, risk = map(
            np.array, zip(*collect_tuples(scored.select("leaked", "risk")))
        )
        auc = (np.sign(risk[leaked][:, None] - risk[~leaked]).mean() + 1) / 2
        assert auc > 0.7
        assert risk.mean() == pytest.approx(leaked.mean(), abs=0.04)
        metrics = leakage_risk.evaluate_leakage_risk(scored).first()
        assert metrics == pytest.approx(
            (len(risk), leaked.mean(), risk.mean(), auc), abs=1e-3
        )
        assert "area_under_roc" in caplog.text
        assert PipelineModel.load(f"{output_dir}/leakage_risk_model").stages

    @pytest.mark.parametrize(
        "training", [[], [trip()] * 5], ids=["no trips", "no leaks"]
    )
    def test_scores_unseen_and_null_values_and_ignores_payment_columns(
        self, spark, training
    ):
        model = leakage_risk.fit_leakage_risk(create_trips_df(spark, training))
        unseen = trip(vendor_id=None, pickup_loc=999, rate_code=None, fleet="green")
        unpaid = unseen | {
            "congestion_surcharge": 0.0,
            "fare": -1.0,
            "total_amount": None,
            "payment_type": 4,
        }
        scored = leakage_risk.score_leakage_risk(
            model, create_trips_df(spark, [unseen, unpaid])
        ).collect()
        assert 0 < scored[0].risk == scored[1].risk < 1

    def test_heavily_duplicated_leak_does_not_bias_trips_with_shared_features(
        self, spark
    ):
        base_trips = [
            trip(
                f"2025-02-03 {hour:02d}:00",
                pickup_loc=loc,
                vendor_id=vendor,
                congestion_surcharge=surcharge,
            )
            for hour, loc, vendor in itertools.product(range(24), range(5), range(3))
            for surcharge in [0.0] + [2.5] * 4
        ]
        model = leakage_risk.fit_leakage_risk(
            create_trips_df(spark, base_trips + base_trips[:1] * 900)
        )
        scored = leakage_risk.score_leakage_risk(
            model, create_trips_df(spark, base_trips)
        )
        assert leakage_risk.evaluate_leakage_risk(
            scored
        ).first().mean_risk == pytest.approx(0.2, abs=0.02)

        uncapped_model = leakage_risk.fit_leakage_risk(
            create_trips_df(spark, base_trips + base_trips[:1] * 900), max_cell_share=1
        )
        scored = leakage_risk.score_leakage_risk(
            uncapped_model, create_trips_df(spark, base_trips + base_trips[:1] * 900)
        )
        assert leakage_risk.evaluate_leakage_risk(
            scored
        ).first().mean_risk == pytest.approx(1260 / 2700, abs=0.005)

    def test_duplicates_in_scoring_data_skew_auc_but_not_risk_scores(self, spark):
        def make_location_trips(pickup_loc, leak_count):
            return [
                trip(
                    pickup_loc=pickup_loc, congestion_surcharge=2.5 * (i >= leak_count)
                )
                for i in range(100)
            ]

        trips = make_location_trips(1, 80) + make_location_trips(2, 20)
        model = leakage_risk.fit_leakage_risk(create_trips_df(spark, trips))
        baseline, duplicated = (
            leakage_risk.score_leakage_risk(
                model, create_trips_df(spark, trips + [trips[100]] * copies)
            )
            for copies in (0, 900)
        )
        assert_rows(duplicated.distinct(), baseline.distinct())
        aucs = [
            leakage_risk.evaluate_leakage_risk(scored).first().area_under_roc
            for scored in (baseline, duplicated)
        ]
        assert aucs == pytest.approx([0.8, 0.44])


class TestTravelTime:
    def test_holdout_predictions_beat_mean_baseline(self, spark, medium_dir):
        baseline = collect_sql_rows(
            medium_dir,
            """WITH inbound AS (
                   SELECT *, avg(ln(minutes)) FILTER (src_year * 100 + src_month <= 202410) OVER () AS usual
                   FROM {trip_facts} WHERE fleet = 'yellow' AND plausible AND ends_in_zone
               )
               SELECT src_year, src_month, count(*), geomean(minutes), avg(abs(ln(minutes) - usual))
               FROM inbound WHERE src_year * 100 + src_month > 202410 GROUP BY ALL""",
        )
        result = {
            row[:2]: row[2:]
            for row in collect_tuples(trip_time_counterfactual(spark, medium_dir))
        }
        assert len(result) == len(baseline)
        for year, month, trip_count, actual, naive_error in baseline:
            assert result[year, month][:3] == (
                trip_count,
                pytest.approx(actual),
                pytest.approx(actual, rel=0.15),
            )
            assert result[year, month][3] < 0.4 * naive_error

    def test_learns_origin_effect_and_uses_average_for_unseen_origin(self, spark):
        training = [
            trip(
                minutes=miles * pace,
                trip_distance=float(miles),
                pickup_loc=origin,
                dropoff_loc=destination,
            )
            for origin, pace in ((None, 8), (7, 2))
            for destination, miles in enumerate([1, 2, 4, 8] * 10)
        ]
        model = travel_time.fit_travel_time(
            filter_plausible_trips(create_trips_df(spark, training * 10))
        )
        origins = {1: None, 2: 7, 3: 999}
        holdout = [
            trip(src_month=month, pickup_loc=origin, dropoff_loc=999)
            for month, origin in origins.items()
        ]
        result = travel_time.compare_predicted_to_actual(
            model, filter_plausible_trips(create_trips_df(spark, holdout))
        )
        predicted = dict(
            collect_tuples(result.select("src_month", "predicted_minutes"))
        )
        assert predicted == pytest.approx({1: 24, 2: 6, 3: 12}, rel=0.15)

    def test_learns_distance_effect_within_single_route_and_hour(self, spark):
        trips = [
            trip(minutes=5 * miles, trip_distance=float(miles))
            for miles in range(1, 11)
        ]
        plausible = filter_plausible_trips(create_trips_df(spark, trips * 60))
        model = travel_time.fit_travel_time(plausible)
        assert (
            travel_time.compare_predicted_to_actual(model, plausible).first().log_error
            < 0.01
        )

    @pytest.mark.parametrize("training", [[], [trip()]], ids=["no trips", "one trip"])
    def test_predicts_with_empty_or_minimal_training_data(self, spark, training):
        model = travel_time.fit_travel_time(
            filter_plausible_trips(create_trips_df(spark, training))
        )
        result = travel_time.compare_predicted_to_actual(
            model, filter_plausible_trips(create_trips_df(spark, [trip(minutes=30)]))
        )
        assert_rows(result, [(2025, 2, 1, 30.0, 15.0, math.log(2))])


class TestDemandForecast:
    def test_forecast_beats_seasonal_naive_baseline(self, spark, medium_dir):
        counts = collect_sql_rows(
            medium_dir,
            """SELECT pickup_loc, date, count(*),
                      count(*) FILTER (src_year * 100 + src_month <= 202510 AND date < '2025-11-01')
               FROM {trip_facts} WHERE pickup_loc IS NOT NULL AND date IS NOT NULL GROUP BY ALL""",
        )
        actual, history = (
            Counter({row[:2]: row[column] for row in counts if row[column]})
            for column in (2, 3)
        )
        november = [date(2025, 11, day) for day in range(1, 31)]
        forecast = collect_tuples(location_demand_forecast(spark, medium_dir))

        locations = {loc for loc, _ in history}
        expected = [
            (loc, day, actual[loc, day]) for loc in locations for day in november
        ]
        assert_rows([row[:3] for row in forecast], expected)
        assert min(row[3] for row in forecast) >= 0
        assert sum(row[3] for row in forecast) == pytest.approx(
            sum(row[2] for row in forecast), rel=0.1
        )
        last_week = {day: date(2025, 10, 25 + (day.day - 1) % 7) for day in november}
        naive_error = sum(
            (observed - history[loc, last_week[day]]) ** 2
            for loc, day, observed, _ in forecast
        )
        assert (
            sum((observed - predicted) ** 2 for *_, observed, predicted in forecast)
            < 0.7 * naive_error
        )

    def test_forecasts_constant_demand_without_lookahead_bias(self, spark):
        history = [
            trip(to_datetime("2025-10-31 12:00") - timedelta(days_ago))
            for days_ago in range(28)
        ] * 3
        post_cutoff_trips = 50 * [
            trip("2025-10-30", src_month=11),
            trip("2025-11-02", src_month=10),
            trip("2025-11-02", pickup_loc=8),
        ]
        forecast = demand_forecast.forecast_month(
            create_trips_df(spark, history + post_cutoff_trips), 2025, 11
        )
        assert_rows(
            forecast,
            [(1, date(2025, 11, day), 50 * (day == 2), 3.0) for day in range(1, 31)],
        )

    @pytest.mark.parametrize("resent_on", ["2025-07-15", "2025-10-20"])
    def test_bulk_duplicates_do_not_inflate_forecast(self, spark, resent_on):
        days = [
            to_datetime("2025-10-31 12:00") - timedelta(days_ago)
            for days_ago in range(140)
        ]
        base_trips = [
            row
            for day in days
            for loc in (1, 2)
            for row in make_distinct_trips(5 * loc, day, pickup_loc=loc)
        ]
        forecast = demand_forecast.forecast_month(
            create_trips_df(spark, base_trips + [trip(resent_on)] * 1000), 2025, 11
        )
        assert all(
            predicted == pytest.approx(5 * loc, rel=0.05)
            for loc, *_, predicted in collect_tuples(forecast)
        )

    def test_sustained_demand_shift_outweighs_older_history(self, spark):
        trips = [
            trip(
                to_datetime("2025-10-31 12:00") - timedelta(days_ago),
                pickup_loc=int(days_ago < 56),
            )
            for days_ago in range(280)
        ] * 20
        forecast = demand_forecast.forecast_month(
            create_trips_df(spark, trips), 2025, 11
        )
        assert all(
            predicted == pytest.approx(20 * loc, abs=0.1)
            for loc, *_, predicted in collect_tuples(forecast)
        )

    @pytest.mark.parametrize("weeks", [3, 20])
    @pytest.mark.parametrize(
        "arrivals",
        [
            lambda day: 300 * (day >= to_datetime("2025-10-29")),
            lambda day: 500 * (day >= to_datetime("2025-10-11") and day.weekday() == 5),
        ],
        ids=["a new stand", "a Saturday venue"],
    )
    def test_sudden_demand_forecast_is_no_worse_than_seasonal_naive_baseline(
        self, spark, arrivals, weeks
    ):
        days = [
            to_datetime("2025-11-01 12:00") + timedelta(offset)
            for offset in range(-7 * weeks, 30)
        ]
        counts = {
            (loc, day): count
            for day in days
            for loc, count in ((1, 20), (2, arrivals(day)))
        }
        trips = [
            row
            for (loc, day), count in counts.items()
            for row in make_distinct_trips(count, day, pickup_loc=loc)
        ]
        result = demand_forecast.forecast_month(create_trips_df(spark, trips), 2025, 11)
        *_, actual, forecast = map(np.array, zip(*collect_tuples(result)))
        assert forecast.sum() == pytest.approx(actual.sum(), rel=0.1)
        naive_error = sum(
            (arrivals(days[-30 + day]) - arrivals(days[-37 + day % 7])) ** 2
            for day in range(30)
        )
        assert ((forecast - actual) ** 2).sum() <= naive_error

    def test_seasonality_ignores_missing_file_but_captures_prior_year_peak(self, spark):
        def forecast_total(daily_count_fn, missing_file=None):
            days = [
                to_datetime("2025-10-31 12:00") - timedelta(days_ago)
                for days_ago in range(500)
            ]
            available = [
                (day, fleet)
                for day in days
                for fleet in ("yellow", "green")
                if (day.month, fleet) != missing_file
            ]
            trips = [
                row
                for day, fleet in available
                for row in make_distinct_trips(daily_count_fn(day), day, fleet=fleet)
            ]
            return sum(
                row[3]
                for row in collect_tuples(
                    demand_forecast.forecast_month(
                        create_trips_df(spark, trips), 2025, 11
                    )
                )
            )

        assert forecast_total(
            lambda day: 50, missing_file=(9, "green")
        ) == pytest.approx(3000)
        assert forecast_total(lambda day: 150 if day.month == 11 else 50) > 6000


class TestDemandClusters:
    @pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
    def test_assigns_each_location_to_nearest_centroid(self, spark, request, folder):
        data_dir = request.getfixturevalue(folder)
        counts = defaultdict(lambda: np.zeros(24))
        hourly_sql = """SELECT pickup_loc, hour(pickup_time), count(*) FROM {trip_facts}
                    WHERE pickup_loc IS NOT NULL AND pickup_time IS NOT NULL GROUP BY ALL"""
        for loc, hour, trips in collect_sql_rows(data_dir, hourly_sql):
            counts[loc][hour] = trips
        result = collect_tuples(location_demand_clusters(spark, data_dir))
        locations, _, trips, clusters, distances = map(np.array, zip(*result))

        assert dict(zip(locations, trips)) == {
            loc: hourly.sum() for loc, hourly in counts.items() if hourly.sum() > 100
        }
        assert set(clusters) == {0, 1, 2, 3}
        profiles = np.array([counts[loc] / counts[loc].sum() for loc in locations])
        centroids = np.array(
            [profiles[clusters == cluster].mean(axis=0) for cluster in range(4)]
        )
        centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
        assert distances == pytest.approx(
            centroid_distances[np.arange(len(locations)), clusters]
        )
        assert distances == pytest.approx(centroid_distances.min(axis=1))

        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", "3")
        assert_rows(location_demand_clusters(session, data_dir), result)

    @pytest.mark.parametrize("hours", [(8, 8, 8), (8, 8, 20, 20, 3)])
    def test_cluster_count_does_not_exceed_distinct_profiles(self, spark, hours):
        trips = [
            trip(f"2025-02-03 {hour:02d}:00", pickup_loc=loc)
            for loc, hour in enumerate(hours)
            for _ in range(101 + loc)
        ]
        clustered = demand_clusters.cluster_profiles(
            demand_clusters.build_hourly_profiles(create_trips_df(spark, trips))
        )
        result = set(collect_tuples(clustered.select("cluster", "distance")))
        assert result == {(cluster, 0.0) for cluster in range(len(set(hours)))}


class TestAnomalies:
    def test_flags_only_injected_anomalies_that_pass_ghost_rules(self, spark):
        rng = random.Random(6)

        def make_random_trip(scale, **overrides):
            miles, minutes, fare = (
                base * scale * rng.uniform(0.9, 1.1) for base in (3, 15, 15)
            )
            total = fare * rng.uniform(1.1, 1.3)
            return (
                trip(
                    minutes=minutes, trip_distance=miles, fare=fare, total_amount=total
                )
                | overrides
            )

        normal_trips = [
            make_random_trip(scale, pickup_loc=scale)
            for scale in (1, 2, 4)
            for _ in range(60)
        ]
        normal_trips += [
            make_random_trip(3, pickup_loc=77),
            make_random_trip(2, pickup_loc=None),
        ]
        normal_trips.append(make_random_trip(1, fare=-15.0, total_amount=-18.0))
        injected = {
            "fare": make_random_trip(1, fare=60.0, total_amount=72.0),
            "distance": make_random_trip(1, trip_distance=12.0),
            "time": make_random_trip(1, dropoff_time=to_datetime("2025-02-03 13:00")),
            "extras": make_random_trip(1, total_amount=45.0),
        }
        ghost_trip = make_random_trip(1, trip_distance=0.0)
        null_trip = trip(None, trip_distance=None, fare=None, total_amount=None)
        trips = [
            *normal_trips,
            *(row | {"fleet": reason} for reason, row in injected.items()),
            ghost_trip,
            null_trip,
        ]

        scored = anomalies.score_trips(create_trips_df(spark, trips))

        assert scored.filter("score >= 0").count() == len(trips)
        assert_rows(
            scored.filter("is_suspect").select("fleet", "reason"),
            [(reason, reason) for reason in injected],
        )
        assert scored.filter("is_ghost").first().score > 4

    def test_flags_vendor_overcharging_on_ten_percent_of_route_trips(self, spark):
        rng = random.Random(7)
        fares = [
            (vendor, vendor * rng.uniform(12, 18)) for vendor in [1] * 900 + [4] * 100
        ]
        trips = [
            trip(vendor_id=vendor, fare=fare, total_amount=1.3 * fare)
            for vendor, fare in fares
        ]
        suspects = anomalies.score_trips(create_trips_df(spark, trips)).filter(
            "is_suspect"
        )
        assert collect_tuples(suspects.groupBy("vendor_id", "reason").count()) == [
            (4, "fare", 100)
        ]

    def test_small_deviation_from_flat_fare_is_not_flagged(self, spark):
        trips = [trip()] * 5000 + [
            trip(fare=15.25, total_amount=20.25),
            trip(fare=30.0, total_amount=40.0),
        ]
        assert collect_tuples(
            anomalies.score_trips(create_trips_df(spark, trips))
            .filter("is_suspect")
            .select("fare")
        ) == [(30.0,)]

    def test_suspect_rate_is_low_and_ghost_trips_score_high(self, spark, medium_dir):
        trip_count, suspect_share, ghost_score, clean_score = (
            anomalous_trip_scores(spark, medium_dir)
            .selectExpr(
                "count(score)",
                "avg(int(is_suspect))",
                "median(IF(is_ghost, score, NULL))",
                "median(IF(is_ghost, NULL, score))",
            )
            .first()
        )
        assert [(trip_count,)] == collect_sql_rows(
            medium_dir, "SELECT count(*) FROM {trip_facts}"
        )
        assert 0 < suspect_share < 0.03
        assert ghost_score > 4 > 2 * clean_score


class TestTollSchedule:
    def test_schedule_reflects_synthetic_rain_effect_and_price_elasticity(self, spark):
        days = [date(2025, 2, 1) + timedelta(i) for i in range(28)]
        weather = [(day, 20.0 * (i % 2)) for i, day in enumerate(days)]
        trips = []
        for day, rainfall in weather:
            for hour, base_count in ((3, 100), (18, 400)):
                pickup, prior_year_pickup = (
                    f"{ts} {hour:02d}:00" for ts in (day, day - timedelta(364))
                )
                trips += make_distinct_trips(
                    base_count, prior_year_pickup, congestion_surcharge=0.5
                )
                trips += make_distinct_trips(
                    int(base_count * 0.9 * (1.2 if rainfall else 0.8)), pickup
                )
                for ts in (pickup, prior_year_pickup):
                    trips += make_distinct_trips(
                        base_count, ts, dropoff_loc=ALSO_OUTSIDE
                    )

        schedule = toll_schedule.recommend_tolls(
            create_trips_df(spark, trips),
            ZONE,
            create_df(spark, WEATHER_SCHEMA, weather),
        )
        cells = {(row.hour, row.rain_level): row for row in schedule.collect()}

        assert len(cells) == 24 * 4
        wet_rush = cells[18, "heavy"]
        dry_rush = cells[18, "dry"]
        dry_night = cells[3, "dry"]
        assert wet_rush.price_elasticity == pytest.approx(
            math.log(0.9) / math.log(17.5 / 15), abs=0.06
        )
        assert (wet_rush.assumed_step, wet_rush.observed_step) == pytest.approx(
            (2.5, 2.0)
        )
        assert (wet_rush.rain_factor, dry_rush.rain_factor) == pytest.approx(
            (1.2, 0.8), abs=0.03
        )
        assert cells[18, "light"].rain_factor == 1
        assert (
            wet_rush.recommended_toll
            > 2.5
            > dry_rush.recommended_toll
            > dry_night.recommended_toll
        )
        assert wet_rush.trips_at_toll < wet_rush.expected_trips
        assert all(
            0 <= row.recommended_toll <= 10 and row.recommended_toll % 0.25 == 0
            for row in cells.values()
        )

    def test_bulk_duplicates_on_rainy_day_do_not_raise_rain_toll(self, spark):
        weather = [(date(2025, 2, 1) + timedelta(i), 20.0 * (i % 2)) for i in range(84)]
        base_trips = [
            row
            for day, _ in weather
            for row in make_distinct_trips(100, f"{day} 18:00")
        ]
        trips = create_trips_df(spark, base_trips + base_trips[100:101] * 4200)
        schedule = toll_schedule.recommend_tolls(
            trips, ZONE, create_df(spark, WEATHER_SCHEMA, weather)
        )
        tolls = schedule.filter("hour = 18 AND days > 0").select(
            "rain_level", "recommended_toll"
        )
        assert_rows(tolls, [("dry", 2.5), ("heavy", 2.5)])

    def test_counts_late_arriving_demand_spike_in_full_and_flags_ceiling(self, spark):
        weather = [(date(2025, 2, day), 0.0) for day in range(1, 8)]
        trips = [trip(f"{day} {hour}:00") for day, _ in weather for hour in (11, 18)]
        trips += [
            *make_distinct_trips(700, "2025-02-03 18:30", src_month=5),
            trip("2025-12-01 18:00", src_month=2),
        ]
        inputs = (
            create_trips_df(spark, trips),
            ZONE,
            create_df(spark, WEATHER_SCHEMA, weather),
        )
        active_cells = toll_schedule.recommend_tolls(*inputs, ceiling=2.0).filter(
            "days > 0 AND expected_trips > 0"
        )
        assert_rows(
            active_cells.select("hour", "expected_trips", "at_ceiling"),
            [(11, 1.0, False), (18, 101.0, True)],
        )

    def test_empty_input_keeps_current_toll(self, spark):
        schedule = toll_schedule.recommend_tolls(
            create_trips_df(spark, []), ZONE, create_df(spark, WEATHER_SCHEMA, [])
        )
        assert collect_tuples(schedule.groupBy("recommended_toll").count()) == [
            (2.75, 96)
        ]
