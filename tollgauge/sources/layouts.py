"""Normalize the fleets' source layouts to canonical column names and types.

Source schemas differ between fleets and drift over the years in column name casing, column order,
numeric types, timestamp units, and which columns are present.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, when

from tollgauge.functions.clock import EPOCH
from tollgauge.sources.schemas import CANONICAL_TRIP_SCHEMA, UNIFIED_SCHEMA, Schema

# Lowercase source column names mapped to canonical names, and the prefix of each fleet's two timestamp columns.
COLUMN_NAME_MAPPING = {
    "vendorid": "vendor_id",
    "pulocationid": "pickup_loc",
    "dolocationid": "dropoff_loc",
    "fare_amount": "fare",
    "ratecodeid": "rate_code",
}
TIME_PREFIXES = {"yellow": "tpep", "green": "lpep"}

REQUIRED_COLUMNS: Schema = {
    name: dtype
    for name, dtype in UNIFIED_SCHEMA.items()
    if name != "congestion_surcharge"
}

_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")
_TIME_TYPES = ("timestamp_ntz", "timestamp", "bigint")


class LayoutError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


class Layout(NamedTuple):
    """One fleet's rows in their source schema, plus `src_year` and `src_month`."""

    fleet: str
    rows: DataFrame

    def renamed(self) -> Layout:
        """Return this layout with canonical column names, leaving rows and types unchanged."""
        return Layout(self.fleet, rename_fleet_columns(self.rows, self.fleet))


def get_time_columns(fleet: str) -> tuple[str, str]:
    """Return the source names of a fleet's pickup and dropoff timestamp columns."""
    if fleet not in TIME_PREFIXES:
        raise ValueError(
            f"Unknown fleet {fleet!r}; expected one of {', '.join(TIME_PREFIXES)}"
        )
    return (
        f"{TIME_PREFIXES[fleet]}_pickup_datetime",
        f"{TIME_PREFIXES[fleet]}_dropoff_datetime",
    )


def rename_fleet_columns(raw_df: DataFrame, fleet: str) -> DataFrame:
    """Lowercase all column names and map known source columns to their canonical names."""
    pickup_col, dropoff_col = get_time_columns(fleet)
    name_mapping = {
        **COLUMN_NAME_MAPPING,
        pickup_col: "pickup_time",
        dropoff_col: "dropoff_time",
    }
    return raw_df.toDF(
        *(name_mapping.get(name.lower(), name.lower()) for name in raw_df.columns)
    )


def fill_missing_surcharge(trips: DataFrame) -> DataFrame:
    """Set the surcharge to 0 where it is null or the layout predates the column."""
    surcharge_sql = (
        "congestion_surcharge" if "congestion_surcharge" in trips.columns else "NULL"
    )
    return trips.withColumn(
        "congestion_surcharge", expr(f"coalesce({surcharge_sql}, 0D)")
    )


def _build_cast_sql(
    name: str, source_type: str | None, target_type: str, cast_function: str
) -> str:
    """Build the SQL that casts a column to `target_type`. Timestamps stored as bigint are epoch nanoseconds."""
    column = f"`{name}`"
    if source_type is None:
        return f"CAST(NULL AS {target_type})"
    if source_type == target_type:
        return column
    if target_type == "timestamp_ntz" and source_type == "bigint":
        return f"timestampadd(MICROSECOND, {column} div 1000 - IF({column} % 1000 < 0, 1, 0), {EPOCH})"
    if target_type == "timestamp_ntz" and source_type == "timestamp":
        return f"timestampadd(MICROSECOND, unix_micros({column}), {EPOCH})"
    return f"{cast_function}({column} AS {target_type})"


def conform_to_schema(
    df: DataFrame, schema: Schema, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Select and cast the columns of `schema`, followed by the `keep` columns unchanged.

    Missing columns are filled with null. A failed cast raises an error if `strict`, and yields null otherwise.
    """
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    cast_function = "CAST" if strict else "TRY_CAST"
    cast_exprs = (
        f"{_build_cast_sql(name, source_types.get(name.lower()), dtype, cast_function)} AS `{name}`"
        for name, dtype in schema.items()
    )
    return df.selectExpr(*cast_exprs, *(f"`{name}`" for name in keep))


def describe_layout_errors(renamed_df: DataFrame, allow_text: bool = False) -> str:
    """Return a message listing missing required columns and unified columns with incompatible types. Empty if valid."""
    source_types = dict(renamed_df.dtypes)
    errors = [
        f"{name} is absent" for name in REQUIRED_COLUMNS if name not in source_types
    ]
    for name in UNIFIED_SCHEMA.keys() & source_types.keys():
        allowed_types = (
            _TIME_TYPES if UNIFIED_SCHEMA[name] == "timestamp_ntz" else _NUMERIC_TYPES
        )
        if source_types[name].partition("(")[0] not in allowed_types and not (
            allow_text and source_types[name] == "string"
        ):
            errors.append(f"{name} is of type {source_types[name]}")
    return "; ".join(sorted(errors))


def validate_layout(renamed_df: DataFrame, allow_text: bool = False) -> None:
    """Raise `LayoutError` if `describe_layout_errors` reports any errors."""
    if error_message := describe_layout_errors(renamed_df, allow_text):
        raise LayoutError(error_message)


def is_unconvertible(renamed_df: DataFrame) -> Column:
    """Return a predicate that is true for rows with a value that `standardize` cannot cast."""
    source_types = dict(renamed_df.dtypes)
    failure_conditions = [
        f"({name} IS NOT NULL AND {_build_cast_sql(name, source_types[name], dtype, 'TRY_CAST')} IS NULL)"
        for name, dtype in UNIFIED_SCHEMA.items()
        if source_types.get(name, dtype) != dtype
    ]
    return expr(" OR ".join(failure_conditions) or "false")


def conversion_error_expr(renamed_df: DataFrame) -> Column:
    """Return a column describing the layout or cast error that `standardize` would hit on each row, or null if none."""
    if error_message := describe_layout_errors(renamed_df, allow_text=True):
        return lit(error_message)
    return when(is_unconvertible(renamed_df), "a value does not fit its type")


def standardize(raw_df: DataFrame, fleet: str, keep: Sequence[str] = ()) -> DataFrame:
    """Rename, validate and strictly cast the eight unified columns. Only the surcharge may be missing."""
    renamed_df = rename_fleet_columns(raw_df, fleet)
    validate_layout(renamed_df, allow_text=True)
    return fill_missing_surcharge(
        conform_to_schema(renamed_df, UNIFIED_SCHEMA, keep, strict=True)
    )


def to_canonical_trips(
    raw_df: DataFrame, fleet: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert one layout to the canonical trip schema used by all operators, preserving nulls."""
    fleet_df = rename_fleet_columns(raw_df, fleet).withColumn("fleet", lit(fleet))
    return conform_to_schema(fleet_df, CANONICAL_TRIP_SCHEMA, keep)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_layouts(layouts: Iterable[Layout]) -> DataFrame:
    """Union the trips of any number of fleets and layouts into one DataFrame with the canonical schema."""
    return union_by_name(to_canonical_trips(raw_df, fleet) for fleet, raw_df in layouts)
