"""Test data builders and assertion helpers."""

from __future__ import annotations

import itertools
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tollgauge.catalog import expand_sql
from tollgauge.sources.layouts import COLUMN_NAME_MAPPING
from tollgauge.sources.locations import LocationSet
from tollgauge.sources.schemas import CANONICAL_TRIP_SCHEMA, TABLE_SCHEMAS

INSIDE = 4
ALSO_INSIDE = 12
OUTSIDE = 1
ALSO_OUTSIDE = 2
ZONE = LocationSet((INSIDE, ALSO_INSIDE))

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def to_datetime(timestamp):
    return (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )


def trip(pickup="2025-02-03 10:00:00", minutes=15, **changes) -> dict:
    """Build a paid yellow trip into the zone, with its pickup month as the source month. `changes` overrides fields."""
    pickup_time = to_datetime(pickup)
    source_date = pickup_time or to_datetime("2025-02-01")
    defaults = {
        "src_year": source_date.year,
        "src_month": source_date.month,
        "vendor_id": 1,
        "fleet": "yellow",
        "pickup_time": pickup_time,
        "dropoff_time": (
            None
            if pickup_time is None or minutes is None
            else pickup_time + timedelta(minutes=minutes)
        ),
        "pickup_loc": OUTSIDE,
        "dropoff_loc": INSIDE,
        "trip_distance": 3.0,
        "fare": 15.0,
        "total_amount": 20.0,
        "congestion_surcharge": 2.5,
        "tip_amount": 2.5,
        "payment_type": 1,
        "rate_code": 1,
    }
    return defaults | changes


def make_distinct_trips(count: int, pickup, **changes) -> list[dict]:
    """Build `count` trips that differ only in `total_amount`, so none are duplicates."""
    return [trip(pickup, total_amount=20 + i / 1000, **changes) for i in range(count)]


def create_arrow_table(schema: dict[str, str], rows) -> pa.Table:
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records, pa.schema({name: ARROW_TYPES[dtype] for name, dtype in schema.items()})
    )


def create_df(spark, schema: dict[str, str] | str, rows):
    """Create a DataFrame from tuples or dicts. `schema` is a dict or a 'name type, name type' string."""
    columns = (
        dict(column.split() for column in schema.split(","))
        if isinstance(schema, str)
        else schema
    )
    return spark.createDataFrame(
        create_arrow_table(columns, rows), ", ".join(map(" ".join, columns.items()))
    )


def create_trips_df(spark, trips):
    return create_df(spark, CANONICAL_TRIP_SCHEMA, trips)


def to_source_table(table_name: str, trips) -> pa.Table:
    """Convert records built by `trip` to an Arrow table with the given source table's schema."""

    def get_source_value(row, name, dtype):
        if not name.endswith("_datetime"):
            return row.get(COLUMN_NAME_MAPPING.get(name, name))
        timestamp = row[f"{name.split('_')[1]}_time"]
        use_epoch_nanos = dtype == "bigint" and isinstance(timestamp, datetime)
        return (
            (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1) * 1000
            if use_epoch_nanos
            else timestamp
        )

    return create_arrow_table(
        TABLE_SCHEMAS[table_name],
        [
            [
                get_source_value(row, *column)
                for column in TABLE_SCHEMAS[table_name].items()
            ]
            for row in trips
        ],
    )


def write_tables(folder: Path, trips=(), **tables) -> str:
    """Write every source table to `folder`, splitting `trips` by fleet. Omitted tables are empty, except `toll_zone`."""
    folder.mkdir(parents=True, exist_ok=True)
    trips_by_fleet = {
        f"{fleet}_trips": [row for row in trips if row["fleet"] == fleet]
        for fleet in ("yellow", "green")
    }
    rows_by_table = {
        "toll_zone": [(location_id,) for location_id in ZONE.members],
        **trips_by_fleet,
        **tables,
    }
    for name, schema in TABLE_SCHEMAS.items():
        rows = rows_by_table.get(name, [])
        table = (
            to_source_table(name, rows)
            if "vendorid" in schema
            else create_arrow_table(schema, rows)
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against a data directory. `{name}` placeholders expand to the library's SQL statements."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(expand_sql(sql)).to_arrow_table()


def collect_tuples(table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as tuples, preserving order."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(zip(*(column.to_pylist() for column in arrow_table.columns)))


def collect_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return collect_tuples(run_sql(data_dir, sql))


def _row_sort_key(row: tuple):
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        (isinstance(value, float), round(value, 6) if isinstance(value, float) else 0)
        for value in row
    ]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows(actual, expected) -> None:
    """Assert that two tables or lists of tuples contain the same rows, including duplicates, in any order."""
    row_lists = (
        rows if isinstance(rows, list) else collect_tuples(rows)
        for rows in (actual, expected)
    )
    actual, expected = (sorted(rows, key=_row_sort_key) for rows in row_lists)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, such as {actual[:5]}, instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of the SQL query."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    for actual_field, expected_field in zip(actual.schema, expected.schema):
        assert (
            pa.types.is_list(actual_field.type)
            or actual_field.type == expected_field.type
        ), f"{actual_field} instead of {expected_field}"
    assert_rows(actual, expected)


def data_files(folder) -> set[Path]:
    """Return the Parquet part files under `folder`. Spark never reuses a file name, so a rewrite changes the set."""
    return set(Path(folder).rglob("part-*.parquet"))


class SimulatedCrash(Exception):
    """Raised by a test to stop a job at a chosen step."""


@contextmanager
def crashing(
    owner, name: str, on_call: int = 1, after: bool = False, raises=SimulatedCrash
):
    """Inject a crash before or after the `on_call`-th call to `owner.name`, and assert that the error propagates."""
    original = getattr(owner, name)
    call_counter = itertools.count(1)

    def inject_crash(*args, **kwargs):
        if next(call_counter) != on_call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("simulated crash")

    with mock.patch.object(owner, name, inject_crash), pytest.raises(
        raises, match="simulated crash"
    ):
        yield
