"""A small, fully synthetic edge-case dataset for tests.

Values are sampled from short lists so that nulls, ties, duplicates and boundary values are common.
Timestamps cover DST transitions, a leap day, the exact start of tolling and a time before the Unix epoch.
"""

import json
import random
from datetime import date, timedelta
from pathlib import Path

from tests.support import to_datetime, trip, write_tables

FILE_PERIODS = [
    (2023, 12),
    (2024, 12),
    *((year, month) for year in (2024, 2025) for month in (1, 2, 3, 11)),
]
EDGE_CASE_TIMESTAMPS = [
    None,
    "1969-12-31 23:59:59.5",
    "2009-01-01 00:00:00",
    "2024-02-29 23:59:30",
    "2024-03-10 02:30:00",
    "2025-01-04 23:59:59.999999",
    "2025-01-05 00:00:00",
    "2025-01-31 23:40:00",
    "2025-02-01 00:40:00",
    "2025-03-09 02:30:00",
    "2025-03-31 23:45:00",
    "2025-11-02 01:30:00",
    "2026-03-01 12:00:00",
]


def _random_trip(rng: random.Random, year: int, month: int, **overrides) -> dict:
    typical_pickup = to_datetime(f"{year}-{month:02d}-01") + timedelta(
        days=rng.randrange(14),
        hours=rng.choice([0, 8, 9, 13, 23]),
        seconds=rng.choice([0, 59, 900, 3599.25]),
    )
    values = {
        "src_year": year,
        "src_month": month,
        "fleet": rng.choice(["yellow", "yellow", "yellow", "green"]),
        "vendor_id": rng.choice([1, 1, 2, 3, 4, 5, None]),
        "pickup_loc": rng.choice([1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 12, 0, None]),
        "dropoff_loc": rng.choice([4, 4, 4, 4, 12, 12, 12, 1, 5, None]),
        "trip_distance": rng.choice(
            [None, -1.0, 0.0, 0.1, 0.11, 1.0, 2.25, 3.0, 4.5, 5.0, 65.0, 100.0]
        ),
        "fare": rng.choice([None, -15.0, 0.0, 8.5, 8.5, 15.0, 15.0, 20.0, 25.0, 90.0]),
        "total_amount": rng.choice([None, -20.0, 0.0, 20.0, 31.75, 120.0]),
        "congestion_surcharge": rng.choice([None, -2.5, 0.0, 0.5, 2.5, 2.5, 2.75]),
        "tip_amount": rng.choice([None, 0.0, 2.0, 5.5]),
        "payment_type": rng.choice([None, 1, 1, 1, 2]),
        "rate_code": rng.choice([None, 1, 1, 1, 5]),
    }
    pickup = rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.15 else typical_pickup
    return trip(
        pickup,
        rng.choice([None, -5, 0, 0.5, 1, 2, 15, 15, 40, 60, 3000]),
        **(values | overrides),
    )


def _random_payload(rng: random.Random, payload_id: int) -> tuple:
    days = [
        str(date(2025, 1, 25) + timedelta(rng.randrange(20)))
        for _ in range(rng.randrange(6))
    ]
    precipitation = [rng.choice([None, 0, 0.0, 4.5, 12]) for _ in days]
    body = json.dumps({"daily": {"time": days, "precipitation_sum": precipitation}})
    body = rng.choice([body, body, body, body, body[:-1], None])
    return (
        payload_id,
        to_datetime(rng.choice(["2026-01-01", "2026-01-02"])),
        rng.choice([200, 200, 200, 200, 503, None]),
        body,
    )


def write_edge_case_tables(data_dir: Path) -> str:
    rng = random.Random(7)
    trips = [_random_trip(rng, *period) for period in FILE_PERIODS for _ in range(400)]
    trips += rng.choices(trips, k=200)
    trips += [row | {"src_month": 3} for row in rng.sample(trips, 60)]
    trips += [
        row | {"fare": -row["fare"]} for row in rng.choices(trips, k=200) if row["fare"]
    ]

    yellow = {"fleet": "yellow"}
    march_trips = [
        row
        for row in trips
        if (row["fleet"], row["src_year"], row["src_month"]) == ("yellow", 2025, 3)
    ]
    deliveries = {
        "2026-02-01 00:00:00.5": march_trips[20:]
        + march_trips[30:40]
        + [_random_trip(rng, 2025, 3, **yellow) for _ in range(9)],
        "2026-02-01 00:00:00": march_trips[:50]
        + [_random_trip(rng, 2025, 12, **yellow) for _ in range(80)],
        "2026-01-15 00:00:00": [
            _random_trip(rng, 2025, 12, **yellow) for _ in range(30)
        ],
    }
    legacy_trips = [
        _random_trip(rng, 2023, month, **yellow) for month in (1, 12) for _ in range(50)
    ]
    legacy_trips.append(
        trip(
            "2023-01-01",
            pickup_time=-1,
            dropoff_time=1999,
            pickup_loc=4.9,
            dropoff_loc=-0.5,
        )
    )
    rainfall = [None, 0.0, 0.0, 0.0, 0.05, 2.5, 10.0, 10.1, 31.0]
    csv_line = "2022-01-01T10:00:00,2022-01-01T10:05:00.25,1,2,1.5,7,9.25,"

    return write_tables(
        data_dir,
        trips,
        yellow_legacy=legacy_trips,
        yellow_reissues=[
            row | {"delivered_at": to_datetime(timestamp)}
            for timestamp, rows in deliveries.items()
            for row in rows
        ],
        weather_cache=[
            (date(2025, 1, 2) + timedelta(day), rng.choice(rainfall))
            for day in range(330)
            if day % 9
        ],
        weather_payloads=[_random_payload(rng, payload_id) for payload_id in range(40)],
        export_lines=[
            (n, "old.csv", text)
            for n, text in enumerate(
                [csv_line, csv_line, csv_line + "2.5", csv_line + ",", "", None]
            )
        ],
        landing_files=[
            ("2024/green/green_tripdata_2024-01.parquet", 1025),
            ("2024/green/notes.txt", 9),
        ],
        zone_lookup=[
            (1, "North", ' Mill, "Old" '),
            (2, None, None),
            (3, "north", "Côte"),
            (4, "Core", "A"),
            (9, "Isle", "B"),
        ],
        zone_borders=[
            (4, 1),
            (1, 4),
            (1, 4),
            (2, 1),
            (3, 7),
            (7, 2),
            (12, 5),
            (8, 9),
            (3, 3),
        ],
    )
