"""Derived trip columns and the filters that define each analysis population."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.functions import rules
from tollgauge.functions.clock import minutes_between, month_of, timestamp_ntz_lit
from tollgauge.sources.locations import LocationSet

ZONE_FLAGS = {"pickup_loc": "pickup_in_zone", "dropoff_loc": "dropoff_in_zone"}
ZONE_PREDICATES = {
    "touches": rules.touches_zone,
    "enters": rules.enters_zone,
    "ends_in": rules.ends_in_zone,
}


def with_trip_metrics(trips: DataFrame) -> DataFrame:
    """Add `duration_min` (minute boundaries crossed) and `speed_mph` (0 if the duration is zero or negative)."""
    with_duration = trips.withColumn(
        "duration_min", minutes_between("pickup_time", "dropoff_time")
    )
    return with_duration.withColumn(
        "speed_mph",
        expr("IF(duration_min <= 0, 0, trip_distance / (duration_min / 60))"),
    )


def with_zone_flags(trips: DataFrame, zone: LocationSet) -> DataFrame:
    """Add `pickup_in_zone` and `dropoff_in_zone`. Each flag is null if its location is null."""
    return zone.mark(trips, ZONE_FLAGS)


def filter_by_zone(trips: DataFrame, zone: LocationSet, mode: str) -> DataFrame:
    """Keep trips matching the zone predicate selected by `mode`: 'touches', 'enters' or 'ends_in'."""
    if mode not in ZONE_PREDICATES:
        raise ValueError(
            f"Unknown zone test {mode!r}; expected one of {', '.join(ZONE_PREDICATES)}"
        )
    return (
        with_zone_flags(trips, zone)
        .filter(ZONE_PREDICATES[mode]())
        .drop(*ZONE_FLAGS.values())
    )


def filter_by_period(
    trips: DataFrame,
    time_col: str,
    start: date | None = None,
    end: date | None = None,
    months: Iterable[int] | None = None,
) -> DataFrame:
    """Keep trips whose `time_col` is in the range [`start`, `end`) and in one of `months` of any year."""
    if start is not None:
        trips = trips.filter(col(time_col) >= timestamp_ntz_lit(start))
    if end is not None:
        trips = trips.filter(col(time_col) < timestamp_ntz_lit(end))
    if months is not None:
        trips = trips.filter(month_of(time_col).isin(*months))
    return trips


def filter_audit_year(
    trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keep trips from the toll year's source files, regardless of their timestamps."""
    return trips.filter(rules.from_year(config.after_year))


def filter_comparison_years(
    trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keep trips from the source files of the two comparison years, regardless of their timestamps."""
    return trips.filter(f"src_year IN {config.years}")


def filter_study_period(
    trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keep trips picked up from `config.before_year` through `config.after_year`, including late-arriving records."""
    candidates = trips.filter(col("src_year") >= config.before_year)
    return filter_by_period(
        candidates,
        "pickup_time",
        date(config.before_year, 1, 1),
        date(config.after_year + 1, 1, 1),
    )


def filter_tolled_trips(
    trips: DataFrame, zone: LocationSet, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keep trips whose surcharge counts as toll revenue: those starting or ending in the zone since the toll began."""
    return filter_by_zone(
        filter_by_period(trips, "pickup_time", start=config.toll_start), zone, "touches"
    )


def filter_entering_trips(
    trips: DataFrame, zone: LocationSet, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keep trips that definitely owe the toll: those entering the zone from outside since the toll began."""
    return (
        with_zone_flags(trips, zone)
        .filter(rules.owes_toll(config))
        .drop(*ZONE_FLAGS.values())
    )


def filter_plausible_trips(
    trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add trip metrics and keep trips that pass the plausibility checks for traffic speed analysis."""
    return with_trip_metrics(trips).filter(rules.is_plausible(config.plausible))


def with_rule_flags(
    trips: DataFrame, zone: LocationSet, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add trip metrics and a non-null boolean flag for each audit rule."""
    conditions = {
        "impossible_speed": rules.impossible_speed(config.ghost),
        "teleporter": rules.is_teleporter(config.ghost),
        "stationary": rules.is_stationary_ride(config.ghost),
        "plausible": rules.is_plausible(config.plausible),
        "touches_zone": rules.touches_zone(),
        "ends_in_zone": rules.ends_in_zone(),
        "enters_zone": rules.enters_zone(),
        "after_toll": rules.after_toll(config),
    }
    flag_cols = (
        condition.eqNullSafe(True).alias(name) for name, condition in conditions.items()
    )
    return with_zone_flags(with_trip_metrics(trips), zone).select(
        *trips.columns, "duration_min", "speed_mph", *flag_cols
    )
