import json
import logging
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_rows,
    to_datetime,
    create_df,
    trip,
    collect_tuples,
    write_tables,
)
from tollgauge import AuditConfig
from tollgauge.plans import ingest, stages
from tollgauge.plans.demand import rain_elasticity
from tollgauge.sources.export_lines import HEADER
from tollgauge.sources.formats import scan_csv, sink_csv
from tollgauge.sources.results import ResultStore
from tollgauge.sources.schemas import UNIFIED_SCHEMA

FIELD_VALUES = [
    "2022-03-13T02:30:00",
    "2022-03-13T02:45:00.5",
    "1",
    "-2",
    "1.50",
    "7",
    "-9.25",
    "2.5",
]


def make_csv_line(**overrides):
    return ",".join((dict(zip(UNIFIED_SCHEMA, FIELD_VALUES)) | overrides).values())


def make_weather_response(days='["2025-01-01"]', amounts="[1.5]"):
    return f'{{"daily": {{"time": {days}, "precipitation_sum": {amounts}}}}}'


def test_csv_round_trip_preserves_values(spark, output_dir):
    schema = {"moment": "timestamp_ntz", "amount": "double", "name": "string"}
    rows = [
        (to_datetime("2025-03-09 02:30:00.000001"), 0.1 + 0.2, ' a, "b" \\ '),
        (to_datetime("0001-01-01"), 1e-300, ""),
        (None, None, None),
    ]
    sink_csv(create_df(spark, schema, rows).coalesce(1), output_dir)
    assert collect_tuples(scan_csv(spark, output_dir, schema).drop("name")) == [
        row[:2] for row in rows
    ]
    assert scan_csv(spark, output_dir, schema).first().name == rows[0][2]
    assert dict(scan_csv(spark, output_dir).dtypes)["amount"] == "double"


def test_source_file_requires_exact_name_and_more_than_1024_bytes(spark, tmp_path):
    format_path = "2024/green/green_tripdata_2024-{}.parquet".format
    landing_files = [
        (format_path("01"), 1025),
        (format_path("02"), 1024),
        (format_path("03"), 0),
        (format_path("4"), 5000),
        (format_path("05").upper(), 5000),
    ]
    coverage_df = ingest.source_file_coverage(
        spark, write_tables(tmp_path, landing_files=landing_files)
    )
    required_counts_df = coverage_df.selectExpr(
        "count(*)", "count_if(for_analysis)", "count_if(for_unification)"
    )
    assert collect_tuples(required_counts_df) == [(70, 48, 66)]
    assert_rows(
        coverage_df.filter("status != 'missing'").select("src_month", "status"),
        [(1, "ok"), (2, "undersized"), (3, "undersized")],
    )


def test_export_is_partitioned_by_year_and_fleet_and_overwritten_on_rerun(
    spark, tmp_path, output_dir, caplog
):
    caplog.set_level(logging.INFO, "tollgauge")
    data_dir = write_tables(
        tmp_path,
        [trip(), trip(), trip(fleet="green")],
        yellow_legacy=[trip("2023-01-02")],
    )
    for _ in range(2):
        assert ingest.unify_trip_files(spark, data_dir, output_dir).count() == 4

    export_paths = list(Path(output_dir, "unified").rglob("*.csv"))
    assert {"/".join(path.parts[-3:-1]) for path in export_paths} == {
        "src_year=2023/fleet=yellow",
        "src_year=2025/fleet=yellow",
        "src_year=2025/fleet=green",
    }
    assert {path.read_text().splitlines()[0] for path in export_paths} == {HEADER}
    assert "Exported 2 trips of yellow 2025" in caplog.text


def test_invalid_value_or_schema_fails_only_affected_partition(
    spark, tmp_path, output_dir, caplog
):
    trips = [trip("2023-12-02"), trip("2024-01-02"), trip(fleet="green")]
    ingest.unify_trip_files(spark, write_tables(tmp_path, trips), output_dir)

    data_dir = write_tables(
        tmp_path, trips, yellow_legacy=[trip("2023-01-02", pickup_loc=1e30)]
    )
    green_path = tmp_path / "green_trips.parquet"
    pq.write_table(pq.read_table(green_path).drop_columns("fare_amount"), green_path)

    assert_rows(
        ingest.unify_trip_files(spark, data_dir, output_dir).select(
            "src_year", "fleet"
        ),
        [(2024, "yellow")],
    )
    assert "No export of yellow 2023: a value does not fit" in caplog.text
    assert "No export of green 2025: fare is absent" in caplog.text
    assert_rows(
        scan_csv(spark, f"{output_dir}/unified").select("src_year", "fleet"),
        [(2024, "yellow")],
    )
    failed_df = scan_csv(spark, f"{output_dir}/export_outcomes").filter(
        "fault IS NOT NULL"
    )
    assert_rows(
        failed_df.select("src_year", "fleet"), [(2023, "yellow"), (2025, "green")]
    )


def export_outcomes(spark, output_dir):
    return ResultStore(spark, output_dir).scan_table("export_outcomes")


def test_pre_export_validation_scans_only_sources_that_may_fail_conversion(
    spark, tmp_path, output_dir
):
    null_trip = trip(
        None,
        pickup_loc=None,
        dropoff_loc=None,
        trip_distance=None,
        fare=None,
        congestion_surcharge=None,
    )
    trips = [trip(), trip(), null_trip, trip("2023-12-02"), trip(fleet="green")]
    data_dir = write_tables(tmp_path, trips, yellow_legacy=[trip("2023-01-02")])
    with mock.patch.object(
        stages, "export_outcomes", wraps=stages.export_outcomes
    ) as outcomes_spy:
        assert ingest.unify_trip_files(spark, data_dir, output_dir).count() == 6
    scanned_paths = [
        path
        for call in outcomes_spy.call_args_list
        for layout in call.args[0]
        for path in layout.rows.inputFiles()
    ]
    assert [Path(path).name for path in scanned_paths] == ["yellow_legacy.parquet"]
    expected = [
        (2023, "yellow", 2, None),
        (2025, "yellow", 3, None),
        (2025, "green", 1, None),
    ]
    assert_rows(export_outcomes(spark, output_dir), expected)


def test_failed_export_counts_trips_across_all_source_schemas(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(
        tmp_path,
        [trip("2023-12-02")] * 2,
        yellow_legacy=[trip("2023-01-02", pickup_loc=1e30)],
    )
    assert ingest.unify_trip_files(spark, data_dir, output_dir).isEmpty()
    assert_rows(
        export_outcomes(spark, output_dir),
        [(2023, "yellow", 3, "a value does not fit its type")],
    )


@pytest.mark.parametrize("table", ["yellow_trips", "yellow_legacy"])
def test_null_src_year_fails_job_before_export(spark, tmp_path, output_dir, table):
    data_dir = write_tables(tmp_path, **{table: [trip(), trip(src_year=None)]})
    with pytest.raises(Exception, match="A trip has no src_year"):
        ingest.unify_trip_files(spark, data_dir, output_dir)
    assert not list(Path(output_dir).glob("unified/src_year=*"))


def test_csv_load_parses_strictly_and_quarantines_malformed_lines(
    spark, tmp_path, output_dir
):
    quoted_line = ",".join(f'"{field}"' for field in FIELD_VALUES)
    valid_lines = [
        make_csv_line(),
        quoted_line,
        ",,,,,,,",
        make_csv_line(pickup_loc=str(-(2**63)), fare='""'),
    ]
    # Synthetic lines, intentionally malformed.
    malformed_lines = [
        make_csv_line() + ",",
        make_csv_line() + "\n",
        make_csv_line() * 500,
        make_csv_line().replace(",", ";"),
        make_csv_line().rpartition(",")[0],
        " ",
        HEADER.upper(),
        *(
            make_csv_line(pickup_time=value)
            for value in (
                "2022-02-30T08:00:00",
                "2022-01-01T24:00:00",
                "2022-01-01T23:59:60",
            )
        ),
        *(
            make_csv_line(dropoff_time=value)
            for value in (
                "2022-01-01 08:00:00",
                "2022-01-01T08:00:00.1234567",
                "2022-01-01",
            )
        ),
        *(make_csv_line(pickup_loc=value) for value in (str(2**63), "1.0", "+1", "٣")),
        *(
            make_csv_line(fare=value)
            for value in (" 7", "1e3", ".5", "5.", "NaN", '"7', '"7,5"')
        ),
    ]
    skipped_lines = [None, "", HEADER]
    lines = valid_lines + malformed_lines + skipped_lines
    data_dir = write_tables(
        tmp_path,
        export_lines=[
            (line_number, "old.csv", line) for line_number, line in enumerate(lines)
        ],
    )

    pickup_time = to_datetime("2022-03-13 02:30")
    dropoff_time = to_datetime("2022-03-13 02:45:00.5")
    assert_rows(
        ingest.unified_csv_load(spark, data_dir, output_dir).drop("file_name"),
        [
            (0, "ok", pickup_time, dropoff_time, 1, -2, 1.5, 7.0, -9.25, 2.5),
            (1, "ok", pickup_time, dropoff_time, 1, -2, 1.5, 7.0, -9.25, 2.5),
            (2, "ok", *[None] * 7, 0.0),
            (3, "ok", pickup_time, dropoff_time, -(2**63), -2, 1.5, None, -9.25, 2.5),
            *((lines.index(line), "rejected", *[None] * 8) for line in malformed_lines),
        ],
    )
    quarantine_df = spark.read.parquet(f"{output_dir}/export_lines/status=rejected")
    assert_rows(
        quarantine_df.select("line_text"), [(line,) for line in malformed_lines]
    )


def test_weather_response_is_accepted_or_rejected_in_full(
    spark, tmp_path, output_dir, caplog
):
    valid_responses = [
        make_weather_response(
            '["2024-02-29", "2024-02-29", "2025-01-02"]', "[3, null, 1e1]"
        ),
        '{\n "daily": {"precipitation_sum": [0.5], "other": 1, "time": ["2025-01-01"]},\n "seal": [1]\n}\n',
        make_weather_response("[]", "[]"),
    ]
    # Synthetic responses, intentionally malformed.
    malformed_responses = [
        *(None, "", "null", "<html></html>", "{}", '{"daily": null}', '{"daily": []}'),
        *(
            make_weather_response()[:-1],
            make_weather_response() + " x",
            make_weather_response() + "]",
            make_weather_response() * 2,
            f"{make_weather_response()},{make_weather_response()}",
            f"[{make_weather_response()}]",
        ),
        *(
            make_weather_response().replace('"', "'"),
            make_weather_response().replace("daily", "Daily"),
        ),
        *(
            make_weather_response(days=days)
            for days in ('["2025-02-30"]', '["2025-1-1"]', "[20250101]")
        ),
        *(
            make_weather_response(days=days)
            for days in ("[null]", '"2025-01-01"', "[]")
        ),
        *(
            make_weather_response(amounts=amounts)
            for amounts in (
                '["1.5"]',
                '["NaN"]',
                "[NaN]",
                "[true]",
                "[[1]]",
                "[1, 2]",
                "1.5",
            )
        ),
    ]
    payloads = [(200, body) for body in valid_responses + malformed_responses] + [
        (503, make_weather_response()),
        (None, make_weather_response()),
    ]
    payload_rows = [
        (payload_id, to_datetime("2026-01-01"), status, body)
        for payload_id, (status, body) in enumerate(payloads)
    ]

    assert_rows(
        ingest.weather_payload_ingest(
            spark, write_tables(tmp_path, weather_payloads=payload_rows), output_dir
        ),
        [
            (0, 0, "ok", date(2024, 2, 29), 3.0),
            (0, 1, "ok", date(2024, 2, 29), None),
            (0, 2, "ok", date(2025, 1, 2), 10.0),
            (1, 0, "ok", date(2025, 1, 1), 0.5),
            *(
                (payload_id, -1, "rejected", None, None)
                for payload_id in range(len(valid_responses), len(payloads))
            ),
        ],
    )
    assert scan_csv(spark, f"{output_dir}/daily_weather").count() == 4
    assert f"Passed over {len(malformed_responses) + 2} unusable" in caplog.text


@pytest.mark.parametrize(
    "payloads_kept",
    [slice(None), slice(0, 1)],
    ids=["same answers", "only the oldest answer"],
)
def test_weather_upsert_keeps_latest_reading_and_is_idempotent(
    spark, tmp_path, output_dir, payloads_kept
):
    def make_payload(payload_id, fetched_at, *readings):
        days = json.dumps([f"2025-01-0{day}" for day, _ in readings])
        return (
            payload_id,
            to_datetime(fetched_at),
            200,
            make_weather_response(days, json.dumps([amount for _, amount in readings])),
        )

    cache_rows = [
        (date(2025, 1, day), amount)
        for day, amount in [(1, 1.0), (2, None), (3, 3.0), (4, None)]
    ]
    payloads = [
        make_payload(9, "2026-01-01", (1, 7.0), (2, 2.0), (5, 1.0)),
        make_payload(1, "2026-01-02", (1, 8.0), (2, None), (4, None), (6, None)),
        make_payload(2, "2026-01-02", (1, 1.0), (5, 9.0), (5, 5.0)),
    ]
    expected = [
        (1.0, 2, "kept"),
        (2.0, 9, "updated"),
        (3.0, None, "kept"),
        (None, None, "kept"),
        (5.0, 2, "inserted"),
    ]
    for batch in (payloads, payloads[payloads_kept]):
        data_dir = write_tables(
            tmp_path, weather_cache=cache_rows, weather_payloads=batch
        )
        merged_df = ingest.weather_cache_upsert(spark, data_dir, output_dir)
        assert_rows(
            merged_df,
            [(date(2025, 1, day), *row) for day, row in enumerate(expected, start=1)],
        )


@pytest.mark.parametrize("corrected", [1.0, None])
def test_input_cache_correction_overrides_stored_value(
    spark, tmp_path, output_dir, corrected
):
    for amount in (9.0, corrected):
        data_dir = write_tables(tmp_path, weather_cache=[(date(2025, 1, 1), amount)])
        merged_df = ingest.weather_cache_upsert(spark, data_dir, output_dir)
        assert_rows(merged_df, [(date(2025, 1, 1), amount, None, "kept")])


def test_rain_elasticity_uses_fetched_weather(spark, tmp_path, output_dir):
    days = [date(2025, 2, day) for day in range(1, 13)]
    trips = [trip(str(day)) for day in days for _ in range(day.day)]
    body = make_weather_response(
        json.dumps(list(map(str, days))), json.dumps([2 * day.day for day in days])
    )
    cache_rows = [(day, day.day) for day in days]
    payloads = [(1, to_datetime("2026-01-01"), 200, body)]
    data_dir = write_tables(
        tmp_path, trips, weather_cache=cache_rows, weather_payloads=payloads
    )
    ingest.weather_cache_upsert(spark, data_dir, output_dir)

    def compute_slope(**config_overrides):
        return (
            rain_elasticity(spark, data_dir, config=AuditConfig(**config_overrides))
            .first()
            .slope
        )

    assert (compute_slope(), compute_slope(weather_store=output_dir)) == pytest.approx(
        (1.0, 0.5)
    )
    (tmp_path / "weather_cache.parquet").unlink()
    assert compute_slope() == pytest.approx(0.5)
