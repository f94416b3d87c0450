"""Row-level audit rules for trips.

The expressions read the common trip columns. Time-based rules also need the columns added by
`with_trip_metrics`, and zone rules need the columns added by `with_zone_flags`. A predicate on a null
value evaluates to null, which filters and `count_if` treat as false.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit, when

from tollgauge.config import AuditConfig, GhostLimits, PlausibleLimits
from tollgauge.functions.clock import date_of, month_of, timestamp_ntz_lit

NO_FRAUD = "OK"


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR. Evaluates to false if there are none."""
    return reduce(or_, conditions, lit(False))


def first_match(rules: Mapping[str, Column], default: str | None = None) -> Column:
    """Return the label of the first matching rule, or `default` if none matches."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def impossible_speed(limits: GhostLimits) -> Column:
    """Check whether the speed exceeds the limit. Null, zero and negative durations count as `shortest_minutes`."""
    hours = greatest("duration_min", lit(float(limits.shortest_minutes))) / 60.0
    return col("trip_distance") / hours > limits.speed_mph


def is_teleporter(limits: GhostLimits) -> Column:
    """Check whether a very short trip has a high fare."""
    return (col("duration_min") < limits.teleport_minutes) & (
        col("fare") > limits.teleport_fare
    )


def is_stationary_ride(limits: GhostLimits) -> Column:
    """Check whether a trip has a positive fare but covers no distance."""
    return (col("trip_distance") == limits.stationary_miles) & (col("fare") > 0)


def ghost_rules(limits: GhostLimits) -> dict[str, Column]:
    """Return the ghost trip rules, keyed by label, in order of precedence."""
    return {
        "Impossible Physics": impossible_speed(limits),
        "Teleporter": is_teleporter(limits),
        "Stationary Ride": is_stationary_ride(limits),
    }


def is_ghost(limits: GhostLimits) -> Column:
    """Check whether any ghost trip rule matches. Never null."""
    return any_of(ghost_rules(limits).values()).eqNullSafe(True)


def is_plausible(limits: PlausibleLimits) -> Column:
    """Check whether duration, distance and speed are within the limits for traffic analysis."""
    return (
        (col("duration_min") > limits.min_minutes)
        & (col("trip_distance") > limits.min_miles)
        & (col("speed_mph") < limits.max_mph)
    )


def touches_zone() -> Column:
    """Check whether the pickup or the dropoff is in the zone. The other location may be unknown."""
    return expr("pickup_in_zone OR dropoff_in_zone")


def enters_zone() -> Column:
    """Check whether a trip starts at a known location outside the zone and ends inside it."""
    return expr("NOT pickup_in_zone AND dropoff_in_zone")


def ends_in_zone() -> Column:
    """Check whether the dropoff is in the zone, regardless of the pickup location."""
    return expr("dropoff_in_zone")


def is_outside_zone() -> Column:
    """Check whether the pickup and dropoff are both known and outside the zone."""
    return expr("NOT pickup_in_zone AND NOT dropoff_in_zone")


def after_toll(config: AuditConfig) -> Column:
    """Check whether the pickup is on or after the toll start date."""
    return col("pickup_time") >= timestamp_ntz_lit(config.toll_start)


def owes_toll(config: AuditConfig) -> Column:
    """Check whether a trip entered the zone after tolling began, so that a missing surcharge counts as leakage."""
    return after_toll(config) & enters_zone()


def from_year(year: int) -> Column:
    """Check whether the source file is from `year`, regardless of the trip's own timestamps."""
    return expr(f"src_year = {year:d}")


def is_published_by(year: int, month: int) -> Column:
    """Check whether the source file is from the given month or earlier."""
    return (col("src_year") < year) | (from_year(year) & (col("src_month") <= month))


def months_late() -> Column:
    """Return the number of calendar months from the pickup to the source file's month; negative for a future pickup."""
    return expr("src_year * 12L + src_month") - (
        F.year(date_of("pickup_time")) * 12 + month_of("pickup_time")
    )


def is_in_file_month() -> Column:
    """Check whether the pickup month matches the month in the source file name."""
    return months_late() == 0


def is_leakage() -> Column:
    """Check whether no toll was collected: the surcharge is null, zero or negative. Never null."""
    return expr("coalesce(congestion_surcharge, 0) <= 0")


def tip_share() -> Column:
    """Return the amount paid above the fare as a fraction of the fare, or 0 if the fare is null or not positive."""
    return expr("IF(fare > 0, (total_amount - fare) / fare, 0)")


def has_recorded_tip() -> Column:
    """Check for a positive fare with a recorded tip. Meters record tips only for card payments (payment type 1)."""
    return expr("payment_type = 1 AND fare > 0 AND tip_amount IS NOT NULL")
