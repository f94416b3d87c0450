"""Imputation of an unpublished month by sampling the same month of earlier (donor) years."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    ceil,
    col,
    count_if,
    date_sub,
    day,
    expr,
    lit,
    try_divide,
    when,
)

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.functions import rules
from tollgauge.functions.arithmetic import map_lookup, sum_or_zero
from tollgauge.functions.clock import (
    add_years,
    date_of,
    explode_date_range,
    month_bounds,
)
from tollgauge.operators.demand import YOY_OFFSET_DAYS, daily_trips
from tollgauge.operators.relational import explode_fixed_rows
from tollgauge.operators.sampling import bernoulli_sample

TRIP_TIME_COLUMNS = ("pickup_time", "dropoff_time")


def shift_years(
    trips: DataFrame, years: int | Column, time_cols: Sequence[str] = TRIP_TIME_COLUMNS
) -> DataFrame:
    """Shift timestamps forward by whole calendar years, preserving the month and day but not the weekday."""
    return trips.withColumns({name: add_years(name, years) for name in time_cols})


def filter_imputed_month(
    trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Keep rows from the source files of the month being imputed."""
    return trips.filter(
        rules.from_year(config.after_year) & (col("src_month") == config.imputed_month)
    )


def _filter_donor_rows(trips: DataFrame, config: AuditConfig) -> DataFrame:
    return trips.filter(
        col("src_year").isin(*dict(config.donors))
        & (col("src_month") == config.imputed_month)
    )


def impute_month(
    trips: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
    time_cols: Sequence[str] = TRIP_TIME_COLUMNS,
) -> DataFrame:
    """Sample each donor file at its configured fraction, shift the rows into the missing month and add `donor_year`.

    All other columns pass through, so `trips` may use a fleet's raw schema as long as `time_cols`
    lists that schema's timestamp columns.
    """
    sampled = bernoulli_sample(
        _filter_donor_rows(trips, config),
        map_lookup("src_year", dict(config.donors)),
        config.seed,
    )
    shifted = shift_years(sampled, config.after_year - col("src_year"), time_cols)
    return shifted.withColumn("donor_year", col("src_year")).withColumn(
        "src_year", lit(config.after_year)
    )


def _build_month_calendar(spark: SparkSession, config: AuditConfig) -> DataFrame:
    """Return one row for each `date` in the imputed month."""
    dates = explode_date_range(*month_bounds(config.after_year, config.imputed_month))
    return spark.range(1, numPartitions=1).select(dates.alias("date"))


def imputation_backtest(
    trips: DataFrame, actual_trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the expected imputed trip count with the actual count for each day of the imputed month."""
    columns = ("src_year", "src_month", "pickup_time")
    donor_cols = {f"donor_{year}": year for year, _ in config.donors}
    year_by_col = {**donor_cols, "actual_trips": config.after_year}
    counts = (
        _filter_donor_rows(trips, config)
        .select(*columns)
        .unionByName(filter_imputed_month(actual_trips, config).select(*columns))
        .filter(rules.is_in_file_month())
        .groupBy(day(date_of("pickup_time")).alias("day"))
        .agg(
            *(
                count_if(rules.from_year(year)).alias(name)
                for name, year in year_by_col.items()
            )
        )
    )
    expected = sum(float(share) * col(f"donor_{year}") for year, share in config.donors)
    return (
        _build_month_calendar(trips.sparkSession, config)
        .join(counts, expr("day(date) = day"), "left")
        .fillna(0)
        .select("date", *donor_cols, expected.alias("expected_trips"), "actual_trips")
        .withColumn("ratio", try_divide("expected_trips", "actual_trips"))
    )


def _get_donor_dates_by_method(
    config: AuditConfig,
) -> dict[str, list[tuple[Column, float]]]:
    """Map each imputation method to the (donor date, weight) pairs used to impute a `date`."""
    donors = [(config.after_year - year, float(share)) for year, share in config.donors]
    week_of_month = ceil(day("date") / 7).cast("int")
    return {
        "same_date": [
            (add_months("date", -12 * years), share) for years, share in donors
        ],
        "same_weekday": [
            (date_sub("date", YOY_OFFSET_DAYS * years), share)
            for years, share in donors
        ],
        "last_four_weeks": [
            (date_sub("date", 7 * (week_of_month + weeks)), 0.25) for weeks in range(4)
        ],
    }


def compare_methods(
    trips: DataFrame, actual_trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the expected and actual monthly totals and the daily mean absolute error for each imputation method.

    'same_date' is the method used by `impute_month`. 'same_weekday' shifts the same donors by whole weeks,
    and 'last_four_weeks' averages the four weeks before the month. If a donor date has no trips, the
    remaining weights are renormalized.
    """
    donor_dates = explode_fixed_rows(
        {"method": method, "source": donor_date, "weight": weight}
        for method, weighted_dates in _get_donor_dates_by_method(config).items()
        for donor_date, weight in weighted_dates
    )
    donor_counts = daily_trips(trips.filter(rules.is_in_file_month())).toDF(
        "source", "trips"
    )
    actual_counts = daily_trips(filter_imputed_month(actual_trips, config)).toDF(
        "date", "actual"
    )
    available_weight = F.sum(when(col("trips").isNotNull(), col("weight")))
    daily_comparison = (
        _build_month_calendar(trips.sparkSession, config)
        .select("date", donor_dates)
        .join(donor_counts, "source", "left")
        .groupBy("method", "date")
        .agg(
            try_divide(
                sum_or_zero(col("trips") * col("weight")), available_weight
            ).alias("expected")
        )
        .join(actual_counts, "date", "left")
        .fillna(0)
    )
    return daily_comparison.groupBy("method").agg(
        expr("sum(expected) AS expected_trips"),
        expr("sum(actual) AS actual_trips"),
        expr("try_divide(sum(expected), sum(actual)) AS ratio"),
        expr("avg(abs(expected - actual)) AS mean_daily_error"),
    )
