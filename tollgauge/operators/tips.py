"""Measure whether the surcharge reduces tips.

Percentage metrics treat everything paid above the fare as a tip, so they include cash trips.
Dollar metrics use the recorded tip, which is only available for card trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, month, when

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.functions import rules
from tollgauge.functions.arithmetic import avg_if
from tollgauge.functions.clock import date_of
from tollgauge.operators.populations import (
    filter_comparison_years,
    filter_plausible_trips,
)
from tollgauge.operators.regression import fit_least_squares, fit_simple_regression
from tollgauge.operators.relational import AggregationSpec, with_location_names

# Trip distance bands in miles. Order matters: the first matching condition determines the band.
DISTANCE_BANDS = {
    "long": "trip_distance >= 5",
    "between": "trip_distance > 3",
    "medium": "trip_distance > 1",
    "short": "trip_distance >= 0",
}


def daily_amounts_spec() -> AggregationSpec:
    """Return the spec for trip counts and sums by pickup date, which can be rolled up into means for longer periods."""
    agg_exprs = {
        "trips": count("*"),
        "surcharges": F.sum("congestion_surcharge"),
        "tip_shares": F.sum(rules.tip_share()),
        "trips_with_tip_share": count(rules.tip_share()),
    }
    return AggregationSpec(lit(True), {"date": date_of("pickup_time")}, agg_exprs)


def roll_up_tips_by_month(daily_totals: DataFrame) -> DataFrame:
    """Roll up the `daily_amounts_spec` totals into the mean surcharge and tip percentage per month."""
    return daily_totals.groupBy(month("date").alias("month")).agg(
        F.expr("sum(surcharges) / sum(trips) AS avg_surcharge"),
        F.expr(
            "100 * try_divide(sum(tip_shares), sum(trips_with_tip_share)) AS avg_tip_pct"
        ),
    )


def monthly_tips(trips: DataFrame) -> DataFrame:
    """Compute the mean surcharge and tip percentage by pickup month, ignoring the year."""
    return roll_up_tips_by_month(daily_amounts_spec().of(trips))


def detect_tip_crowding_out(
    monthly_tips: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return a single row flagging whether higher surcharges correlate with lower tips in `monthly_tips` output."""
    fit = fit_simple_regression(
        monthly_tips, x="avg_surcharge", y="avg_tip_pct"
    ).selectExpr("points AS months", "correlation")
    return fit.withColumn(
        "crowding_out", col("correlation") < config.crowding_out_below
    )


def tip_change_by_distance(
    trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute both years' tip percentages and the change in percentage points by fleet and distance band."""
    band = rules.first_match(
        {name: F.expr(condition) for name, condition in DISTANCE_BANDS.items()},
        "unknown",
    )
    banded_trips = filter_comparison_years(trips, config).withColumns(
        {"band": band, "tip_share": rules.tip_share()}
    )
    by_band = banded_trips.groupBy("fleet", "band").agg(
        *(
            count_if(rules.from_year(year)).alias(f"trips_{year}")
            for year in config.years
        ),
        *(
            (100 * avg_if(rules.from_year(year), "tip_share")).alias(f"tip_pct_{year}")
            for year in config.years
        ),
    )
    return by_band.withColumn(
        "change_points",
        F.expr(f"tip_pct_{config.after_year} - tip_pct_{config.before_year}"),
    )


def estimate_tip_loss(
    trips: DataFrame, locations: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate the tip shortfall in dollars relative to the baseline year's tip rate, by fleet and pickup borough."""
    before_year, after_year = config.years
    agg_exprs = {
        f"{prefix}_{year}": F.sum(when(rules.from_year(year), col(amount_col)))
        for year in config.years
        for prefix, amount_col in {"fares": "fare", "tips": "tip_amount"}.items()
    }
    by_location = (
        filter_comparison_years(trips, config)
        .filter(rules.has_recorded_tip())
        .groupBy("fleet", "pickup_loc")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    by_borough = (
        with_location_names(by_location, locations, "pickup_loc")
        .groupBy("fleet", "borough")
        .agg(*(F.sum(name).alias(name) for name in agg_exprs))
    )
    return by_borough.dropna(subset=list(agg_exprs)).selectExpr(
        "fleet",
        "borough",
        *(f"tips_{year} / fares_{year} AS tip_rate_{year}" for year in config.years),
        f"fares_{after_year}",
        f"tips_{after_year}",
        f"fares_{after_year} * tip_rate_{before_year} - tips_{after_year} AS tip_loss",
    )


def tip_surcharge_regression(
    trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Regress the recorded tip on fare, distance and surcharge for each fleet and year.

    The coefficients and R-squared are null if the fit has no unique solution.
    """
    training_trips = filter_plausible_trips(
        filter_comparison_years(trips, config).filter(rules.has_recorded_tip()), config
    )
    features = ["fare", "trip_distance", "congestion_surcharge"]
    fits = fit_least_squares(
        training_trips.groupBy("fleet", "src_year"), features, "tip_amount"
    )
    output_cols = {
        "intercept": "intercept",
        "fare_coef": "coef_fare",
        "distance_coef": "coef_trip_distance",
        "surcharge_coef": "coef_congestion_surcharge",
        "r_squared": "r_squared",
    }
    return fits.filter(col("points") > config.min_regression_rows).selectExpr(
        "fleet",
        "src_year",
        "points AS trips",
        *(
            f"IF(is_unique, {source_col}, NULL) AS {name}"
            for name, source_col in output_cols.items()
        ),
    )
