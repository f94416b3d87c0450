"""Tests for audit results computed from the latest deliveries instead of the originally published files."""

from dataclasses import replace

import pytest

from tests.support import assert_rows, to_datetime, trip, collect_tuples, write_tables
from tollgauge import AuditConfig
from tollgauge.plans import audit, demand, imputation, store

CORRECTIONS_CONFIG = AuditConfig(use_corrections=True)


@pytest.fixture
def data_dir(tmp_path):
    pickups = ("2023-12-24", "2024-12-24", "2025-01-10", "2025-02-10")
    original_trips = [
        trip(pickup, fleet=fleet) for pickup in pickups for fleet in ("yellow", "green")
    ]
    reissues = [
        trip("2025-02-11", delivered_at=to_datetime("2025-04-01")),
        *[
            trip(
                "2025-02-12",
                delivered_at=to_datetime("2025-05-01"),
                congestion_surcharge=None,
            )
        ]
        * 2,
        trip("2025-12-05", delivered_at=to_datetime("2026-02-01"), trip_distance=0.0),
    ]
    return write_tables(tmp_path, original_trips, yellow_reissues=reissues)


def test_latest_delivery_replaces_or_adds_only_its_fleet_and_month(spark, data_dir):
    daily_counts = {
        str(day): trip_count
        for day, trip_count in collect_tuples(
            demand.daily_trips(spark, data_dir, CORRECTIONS_CONFIG)
        )
    }
    assert daily_counts == {
        "2025-01-10": 2,
        "2025-02-10": 1,
        "2025-02-12": 2,
        "2025-12-05": 1,
    }


def test_skips_imputation_for_fleet_with_delivered_december(spark, data_dir):
    full_sample_config = replace(CORRECTIONS_CONFIG, donors=((2023, 1.0), (2024, 1.0)))
    imputed_df = imputation.impute_missing_december(
        spark, data_dir, config=full_sample_config
    )
    assert_rows(imputed_df.groupBy("fleet").count(), [("green", 2)])


def test_restated_metrics_match_full_run_on_corrected_files(
    spark, data_dir, output_dir
):
    restated_df = audit.restated_findings(spark, data_dir)
    assert_rows(
        restated_df,
        [
            ("trips_2025", 4.0, 6.0, 50.0),
            ("ghost_count", 0.0, 1.0, 0.0),
            ("revenue_2025", 10.0, 10.0, 0.0),
            ("q1_2024_vol", 0.0, 0.0, 0.0),
            ("q1_2025_vol", 4.0, 5.0, 25.0),
        ],
    )
    rerun_df = audit.full_audit_run(spark, data_dir, output_dir, CORRECTIONS_CONFIG)
    assert_rows(
        rerun_df.select("figure", "given_value"),
        restated_df.select("figure", "restated_value"),
    )
    assert (
        spark.read.csv(f"{output_dir}/unified/src_year=2025", header=True).count() == 6
    )


@pytest.mark.parametrize("query", [audit.restated_findings, store.daily_totals_refresh])
def test_version_comparison_still_reads_original_data_with_corrections_enabled(
    spark, data_dir, query
):
    assert_rows(
        query(spark, data_dir, config=CORRECTIONS_CONFIG), query(spark, data_dir)
    )
