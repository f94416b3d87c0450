"""Wall-clock arithmetic on `timestamp_ntz` columns, which are passed by name.

Meters record local time without a time zone, so results must not depend on the session time zone
or DST transitions. That rules out `date_trunc` and `timestampdiff`, which convert to the session
time zone. These helpers divide epoch seconds instead, which is also several times faster than
`hour` or `minute`, because no calendar object is built per row.
"""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    convert_timezone,
    explode,
    expr,
    get,
    greatest,
    lit,
    make_ym_interval,
)

EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
DAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")

_EPOCH_WEEKDAY = DAY_NAMES.index("Thu")
_SECONDS_FROM_YEAR_ONE = (date(1970, 1, 1) - date.min) // timedelta(seconds=1)


def _units_since_epoch_sql(ts_col: str, unit: timedelta) -> str:
    """Build a SQL expression for the number of whole units from the Unix epoch to `ts_col`."""
    # unix_timestamp truncates fractional seconds toward the epoch, so measure pre-epoch timestamps from year 1.
    before_epoch = f"CAST({ts_col} - TIMESTAMP_NTZ '0001-01-01' AS BIGINT) - {_SECONDS_FROM_YEAR_ONE}"
    return f"floor(IF({ts_col} < {EPOCH}, {before_epoch}, unix_timestamp({ts_col})) / {unit.total_seconds()}D)"


def _date_sql(ts_col: str) -> str:
    return f"date_from_unix_date(CAST({_units_since_epoch_sql(ts_col, DAY)} AS INT))"


def timestamp_ntz_lit(value: date) -> Column:
    """Create a `timestamp_ntz` literal. A date without a time is treated as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def minutes_between(start_col: str, end_col: str) -> Column:
    """Return the signed count of minute boundaries crossed: 10:00:59 to 10:01:01 is 1, 10:00:00 to 10:00:59 is 0."""
    return expr(
        f"{_units_since_epoch_sql(end_col, MINUTE)} - {_units_since_epoch_sql(start_col, MINUTE)}"
    )


def date_of(ts_col: str) -> Column:
    """Extract the local date."""
    return expr(_date_sql(ts_col))


def month_of(ts_col: str) -> Column:
    """Extract the month, from 1 to 12."""
    return expr(f"month({_date_sql(ts_col)})")


def weekday_of(ts_col: str) -> Column:
    """Extract the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return expr(
        f"CAST(pmod({_units_since_epoch_sql(ts_col, DAY)} + {_EPOCH_WEEKDAY}, 7) AS INT)"
    )


def hour_of(ts_col: str) -> Column:
    """Extract the hour of the day, from 0 to 23."""
    return expr(f"CAST(pmod({_units_since_epoch_sql(ts_col, HOUR)}, 24) AS INT)")


def time_bucket_of(ts_col: str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket containing `ts_col`. `width` must be whole seconds."""
    return expr(_units_since_epoch_sql(ts_col, width))


def add_years(ts_col: str, years: int | Column) -> Column:
    """Add calendar years, preserving the time of day. February 29 becomes February 28 in non-leap years."""
    return col(ts_col) + make_ym_interval(lit(years))


def dst_fallback_minutes(start_col: str, end_col: str, time_zone: str) -> Column:
    """Return the possible DST fall-back in `time_zone` between two local timestamps, in minutes.

    If both are in the ambiguous hour, the start resolves to its first occurrence and the end to its second.
    """

    def minutes_behind_utc(timestamp: Column) -> Column:
        offset = convert_timezone(lit(time_zone), lit("UTC"), timestamp) - timestamp
        return offset.cast("interval minute").cast("bigint")

    return greatest(
        minutes_behind_utc(col(end_col) + lit(HOUR))
        - minutes_behind_utc(col(start_col)),
        lit(0),
    )


def day_name(weekday_col: str) -> Column:
    """Return the abbreviated English name for a weekday number from `weekday_of`."""
    return get(lit(list(DAY_NAMES)), weekday_col)


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per date from `start_date` to `end_date`, inclusive."""
    return explode(expr(f"sequence(DATE '{start_date}', DATE '{end_date}')"))


def month_bounds(year: int, month: int) -> tuple[date, date]:
    """Return the first and last dates of a month."""
    return date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
