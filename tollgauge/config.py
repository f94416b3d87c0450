"""Audit configuration. The defaults describe the toll that began on 5 January 2025."""

from __future__ import annotations

import json
from dataclasses import dataclass, fields
from datetime import date

FLEETS = ("yellow", "green")

# Location IDs inside the toll zone, used when neither the config nor the input data defines a zone.
DEFAULT_ZONE_IDS = (
    4,
    12,
    13,
    24,
    41,
    42,
    43,
    45,
    48,
    50,
    68,
    74,
    75,
    87,
    88,
    90,
    100,
    103,
    104,
    105,
    107,
    113,
    114,
    116,
    120,
    125,
    127,
    128,
    137,
    140,
    142,
    143,
    144,
    148,
    151,
    152,
    153,
    158,
    161,
    162,
    163,
    164,
    166,
    170,
    186,
    194,
    202,
    209,
    211,
    212,
    213,
    214,
    216,
    217,
    224,
    229,
    230,
    231,
    232,
    233,
    234,
    235,
    236,
    237,
    238,
    239,
    240,
    241,
    242,
    243,
    244,
    245,
    246,
    249,
    250,
)


@dataclass(frozen=True)
class GhostLimits:
    """Thresholds for flagging ghost trips, which cannot have happened as recorded."""

    speed_mph: float = 65.0
    shortest_minutes: float = 0.1
    teleport_minutes: float = 1.0
    teleport_fare: float = 20.0
    stationary_miles: float = 0.0


@dataclass(frozen=True)
class PlausibleLimits:
    """Exclusive bounds for including a trip in traffic speed metrics."""

    min_minutes: float = 1.0
    min_miles: float = 0.1
    max_mph: float = 100.0


@dataclass(frozen=True)
class AuditConfig:
    """Audit scope and thresholds. All `min_` thresholds are exclusive."""

    toll_start: date = date(2025, 1, 5)
    toll_dollars: float = 2.75
    zone_ids: tuple[int, ...] | None = None

    # Time zone of the meter timestamps. Only used to check for DST transitions.
    time_zone: str = "America/New_York"

    # Source file years to compare, and the inclusive month range of the comparison.
    before_year: int = 2024
    after_year: int = 2025
    first_month: int = 1
    last_month: int = 3

    # Fleets used to measure speeds and the border effect.
    traffic_fleets: tuple[str, ...] = ("yellow",)

    # Whether a month's latest delivery replaces the originally published file.
    use_corrections: bool = False

    # Output directory of `weather_cache_upsert`. If set, its merged weather table replaces the input one.
    weather_store: str | None = None

    ghost: GhostLimits = GhostLimits()
    plausible: PlausibleLimits = PlausibleLimits()

    # The unpublished month of `after_year`, and the (year, weight) pairs used to impute it.
    imputed_month: int = 12
    donors: tuple[tuple[int, float], ...] = ((2023, 0.3), (2024, 0.7))

    min_file_bytes: int = 1024
    min_location_trips: int = 100
    min_route_trips: int = 10
    min_regression_rows: int = 10

    top_vendors: int = 5
    top_leakage: int = 20
    top_alerts: int = 5
    top_borders: int = 15

    inelastic_below: float = 0.3
    crowding_out_below: float = -0.3

    seed: int = 2025

    def __post_init__(self) -> None:
        if self.before_year >= self.after_year:
            raise ValueError("before_year must precede after_year")
        if (
            not 1 <= self.first_month <= self.last_month <= 12
            or not 1 <= self.imputed_month <= 12
        ):
            raise ValueError(
                "months run from 1 to 12, and first_month cannot follow last_month"
            )
        if not self.donors or any(
            year >= self.after_year or not 0 <= weight <= 1
            for year, weight in self.donors
        ):
            raise ValueError("donors must be earlier years with shares from 0 to 1")

    @property
    def years(self) -> tuple[int, int]:
        return self.before_year, self.after_year

    @property
    def compared_months(self) -> range:
        return range(self.first_month, self.last_month + 1)

    @classmethod
    def from_json(cls, text: str) -> AuditConfig:
        """Parse a config from a JSON object. Missing or null fields keep their defaults."""
        decoders = {
            "toll_start": date.fromisoformat,
            "zone_ids": tuple,
            "traffic_fleets": tuple,
            "ghost": lambda limits: GhostLimits(**limits),
            "plausible": lambda limits: PlausibleLimits(**limits),
            "donors": lambda pairs: tuple(map(tuple, pairs)),
        }
        overrides = {
            name: value for name, value in json.loads(text).items() if value is not None
        }
        if unknown_keys := overrides.keys() - {field.name for field in fields(cls)}:
            raise ValueError(f"Unknown parameters: {', '.join(sorted(unknown_keys))}")
        return cls(
            **{
                name: decoders[name](value) if name in decoders else value
                for name, value in overrides.items()
            }
        )


DEFAULT_CONFIG = AuditConfig()
