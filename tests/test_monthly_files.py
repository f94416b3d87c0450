"""Test reading a download folder with the kind of schema drift seen in published files."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import INSIDE, OUTSIDE, assert_rows, to_datetime, trip, write_tables
from tollgauge import AuditConfig, open_data
from tollgauge.plans import audit, ingest
from tollgauge.plans.leakage import leakage_alert
from tollgauge.plans.revenue import surcharge_revenue
from tollgauge.sources.formats import READ_ERRORS
from tollgauge.sources.layouts import LayoutError
from tollgauge.sources.results import ResultStore


def write_month(
    root, fleet, month, unit="us", ids=pa.int64(), suffix="", **extra_columns
):
    prefix = "tpep" if fleet == "yellow" else "lpep"
    columns = {
        "VendorID": pa.array([1, 2], pa.int32()),
        f"{prefix}_pickup_datetime": pa.array(
            [to_datetime(f"{month}-09 02:30:00.000001"), None], pa.timestamp(unit)
        ),
        f"{prefix}_dropoff_datetime": pa.array(
            [to_datetime(f"{month}-09 02:45"), None], pa.timestamp(unit)
        ),
        "PULocationID": pa.array([OUTSIDE, None], ids),
        "DOLocationID": pa.array([INSIDE, None], ids),
        "trip_distance": [3.0, 0.0],
        "fare_amount": [15.0, 5.0],
        "total_amount": [20.0, 5.0],
    }
    path = root / month[:4] / fleet / f"{fleet}_tripdata_{month}{suffix}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table({**extra_columns, **columns}), path)
    return path


@pytest.fixture(scope="module")
def downloads(tmp_path_factory):
    root = tmp_path_factory.mktemp("trip downloads")
    write_month(
        root,
        "yellow",
        "2023-12",
        unit="ns",
        ids=pa.float64(),
        passenger_count=[1.5, None],
    )
    write_month(
        root,
        "yellow",
        "2024-03",
        ids=pa.int32(),
        Airport_fee=[1.6, None],
        congestion_surcharge=pa.nulls(2),
    )
    write_month(
        root,
        "yellow",
        "2024-12",
        unit="ms",
        airport_fee=[0.0, 0.0],
        congestion_surcharge=[2.5, None],
    )
    write_month(
        root,
        "yellow",
        "2025-03",
        passenger_count=[2, 3],
        congestion_surcharge=[2.5, 2.5],
        new_fee=[1.0, 1.0],
    )
    write_month(root, "yellow", "2025-03", unit="ns", suffix="_1")
    write_month(
        root,
        "green",
        "2025-03",
        trip_type=[1.0, None],
        congestion_surcharge=[2.75, 0.0],
    )
    (root / "2024/green").mkdir()
    (root / "2025/green/green_tripdata_2025-04.parquet").touch()
    # The invalid downloads below are synthetic test cases.
    (root / "2025/green/green_tripdata_2025-07.parquet").write_text(
        "<Error>Not found</Error>"
    )
    (root / "2025/green/green_tripdata_2025-05.parquet.tmp").write_text(
        "an unfinished download"
    )
    (root / "2025/green/yellow_tripdata_2025-06.parquet").write_text(
        "in the wrong folder"
    )
    (root / "weather_2025.csv").write_text(
        "date,precipitation\n2025-03-09,1.5\n2025-12-09,\n"
    )
    (root / "taxi_zone_lookup.csv").write_text(
        '"LocationID","Borough","Zone"\n1,"North","Hill, East"\n'
    )
    return str(root)


def test_inventory_aligns_columns_by_name_and_skips_invalid_files(
    spark, downloads, caplog
):
    def make_row(fleet, year, month, *counts, fraction="000001"):
        pickup = to_datetime(f"{year}-{month:02d}-09 02:30:00.{fraction}")
        return (fleet, year, month, *counts, pickup, pickup)

    assert_rows(
        ingest.monthly_file_inventory(spark, downloads),
        [
            make_row("yellow", 2023, 12, 2, 0, 0, 0, 1.5),
            make_row("yellow", 2024, 3, 2, 0, 1, 0, 0.0),
            make_row("yellow", 2024, 12, 2, 1, 2, 0, 0.0, fraction="000"),
            make_row("yellow", 2025, 3, 4, 2, 0, 0, 5.0),
            make_row("green", 2025, 3, 2, 2, 0, 1, 0.0),
        ],
    )
    assert all(
        f"2025-0{month}.parquet, which is the stub" in caplog.text
        for month in (4, 6, 7)
    )


def test_invalid_month_blocks_export_of_only_its_year_and_fleet(
    spark, tmp_path, output_dir
):
    write_month(tmp_path, "yellow", "2024-01", ids=pa.int32())
    write_month(tmp_path, "yellow", "2025-01", unit="ns")
    write_month(tmp_path, "green", "2024-01", ids=pa.float64())
    invalid_path = write_month(tmp_path, "yellow", "2024-02")
    pq.write_table(
        pq.read_table(invalid_path).drop_columns("fare_amount"), invalid_path
    )

    exported = ingest.unify_trip_files(spark, str(tmp_path), output_dir)
    assert_rows(
        exported.select("src_year", "fleet"), [(2024, "green"), (2025, "yellow")] * 2
    )
    assert not Path(output_dir, "unified/src_year=2024/fleet=yellow").exists()
    assert_rows(
        ResultStore(spark, output_dir).scan_table("export_outcomes"),
        [
            (2024, "green", 2, None),
            (2024, "yellow", 4, "fare is absent"),
            (2025, "yellow", 2, None),
        ],
    )


def test_reads_all_parquet_files_and_rejects_filename_without_month(spark, tmp_path):
    def add_file(name):
        write_month(tmp_path, "yellow", "2025-01", suffix="_draft").rename(
            tmp_path / "2025/yellow" / name
        )

    for name in (
        "trips_2025-1",
        "yellow_tripdata_2025-02-part2",
        "Yellow_tripdata_2025-03",
        "04",
        "a 202512",
    ):
        add_file(f"{name}.parquet")
    inventory = ingest.monthly_file_inventory(spark, str(tmp_path))
    assert_rows(
        inventory.select("src_month", "trips"),
        [(month, 2) for month in (1, 2, 3, 4, 12)],
    )
    add_file("trips_2025.parquet")
    with pytest.raises(LayoutError, match="trips_2025.parquet does not tell its month"):
        ingest.monthly_file_inventory(spark, str(tmp_path))


def test_missing_column_raises_instead_of_reporting_zero_revenue(spark, tmp_path):
    monthly_path = write_month(tmp_path / "downloads", "yellow", "2025-03")
    table_path = Path(
        write_tables(tmp_path / "tables", [trip()]), "yellow_trips.parquet"
    )
    for folder, path, column in (
        ("downloads", monthly_path, "DOLocationID"),
        ("tables", table_path, "dolocationid"),
    ):
        assert surcharge_revenue(spark, str(tmp_path / folder)).first().trips == 1
        pq.write_table(pq.read_table(path).drop_columns(column), path)
        with pytest.raises(
            LayoutError, match="dropoff_loc is absent|lacks dolocationid"
        ):
            surcharge_revenue(spark, str(tmp_path / folder))


def test_alert_reads_names_from_lookup_csv_and_logs_default_zone_fallback(
    spark, downloads, caplog
):
    alert = leakage_alert(spark, downloads, AuditConfig(min_location_trips=0))
    assert_rows(
        alert.select("pickup_loc", "borough", "zone_name"),
        [(OUTSIDE, "North", "Hill, East")],
    )
    assert "using the default one" in caplog.text


def test_year_filter_prunes_files_from_other_years(spark, downloads):
    input_files = (
        open_data(spark, downloads).trips().filter("src_year = 2024").inputFiles()
    )
    assert sorted(path[-15:] for path in input_files) == [
        "2024-03.parquet",
        "2024-12.parquet",
    ]


def test_coverage_is_derived_from_folder_contents(spark, downloads):
    present = ingest.source_file_coverage(spark, downloads).filter(
        "fleet = 'green' AND status != 'missing'"
    )
    expected = [(3, "ok", 2), (4, "undersized", 0), (7, "undersized", 0)]
    assert_rows(present.select("src_month", "status", "trips"), expected)


def test_download_folder_rejects_use_corrections(spark, downloads):
    with pytest.raises(ValueError, match="replace the monthly file"):
        open_data(spark, downloads, AuditConfig(use_corrections=True))


def test_large_truncated_file_raises(spark, tmp_path):
    write_month(tmp_path, "green", "2025-01")
    (path,) = tmp_path.rglob("*.parquet")
    path.write_bytes(path.read_bytes()[:-10])
    with pytest.raises(READ_ERRORS, match="green_tripdata_2025-01"):
        ingest.monthly_file_inventory(spark, str(tmp_path))


def test_full_audit_runs_on_download_folder(spark, downloads, output_dir):
    full_sample_config = AuditConfig(donors=((2023, 1.0), (2024, 1.0)))
    assert_rows(
        audit.full_audit_run(spark, downloads, output_dir, full_sample_config),
        [
            ("trips_2025", 6.0, 4.0, 10.0),
            ("ghost_count", 3.0, 2.0, 5.0),
            ("revenue_2025", 5.25, 2.5, 7.75),
            ("q1_2024_vol", 1.0, 0.0, 1.0),
            ("q1_2025_vol", 3.0, 0.0, 3.0),
        ],
    )


def test_location_audit_accepts_arbitrary_filenames_without_inferring_month(
    spark, tmp_path, output_dir
):
    root = tmp_path / "downloads"
    for name in (
        "spring.parquet",
        "TRIPS_2025-03.PARQUET",
        "copy [1] {a,b}*.parquet",
        "50% #2 é.Parquet",
    ):
        write_month(root, "yellow", "2025-03", congestion_surcharge=[2.5, 0.0]).rename(
            root / "2025/yellow" / name
        )
    write_month(root, "green", "2025-03").rename(
        root / "2025/green/yellow_tripdata_2024-03.parquet"
    )
    write_month(root, "green", "2024-03").rename(
        root / "2024/green/green_tripdata_2025-03.parquet"
    )
    lookup = 'locationid,borough,zone_name\n1,007," Côte, ""Old""\nMill "\n9,,""\n'
    (root / "zone_lookup.csv").write_bytes(lookup.encode())

    assert_rows(
        audit.location_audit(
            spark, str(root), output_dir, AuditConfig(min_location_trips=4)
        ),
        [
            (OUTSIDE, "007", ' Côte, "Old"\nMill ', 5, 0, 10.0, 5, 1, 1),
            (None, None, None, 5, 5, 0.0, 0, 0, None),
            (9, None, None, 0, 0, 0.0, 0, 0, None),
        ],
    )
    results = ResultStore(spark, output_dir)
    assert_rows(
        results.scan_table("ghost_trip_audit").select("fraud_flag"),
        [("Stationary Ride",)] * 5,
    )
    assert_rows(results.scan_table("top_leakage"), [(1, OUTSIDE, 5, 4, 0.8, 0.2)])
    trips = open_data(spark, str(root)).trips()
    for month_query in (
        trips.filter("src_month = 3"),
        trips.groupBy("src_month").count(),
    ):
        with pytest.raises(READ_ERRORS, match="does not tell its month"):
            month_query.collect()


def test_file_treated_as_hidden_by_spark_raises(spark, tmp_path):
    write_month(tmp_path, "green", "2025-01").rename(
        tmp_path / "2025/green/_january.parquet"
    )
    with pytest.raises(LayoutError, match="Rename .*_january.parquet"):
        surcharge_revenue(spark, str(tmp_path))


def test_lookup_without_zone_name_column_raises(spark, tmp_path):
    (tmp_path / "zone_lookup.csv").write_text("LocationID,Borough\n1,North\n")
    with pytest.raises(LayoutError, match="lacks zone_name"):
        open_data(spark, str(tmp_path)).locations()
