"""Additive audit measures by day and pickup location, which can be rolled up over any selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, try_divide

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.functions import rules
from tollgauge.functions.arithmetic import sum_if, sum_or_zero
from tollgauge.functions.clock import date_of
from tollgauge.operators.populations import with_zone_flags, with_trip_metrics
from tollgauge.operators.revenue import toll_revenue_expr
from tollgauge.sources.locations import LocationSet
from tollgauge.sources.schemas import Schema

DIMENSIONS: Schema = {
    "src_year": "int",
    "fleet": "string",
    "date": "date",
    "pickup_loc": "bigint",
}
MEASURES: Schema = {
    "trips": "bigint",
    "ghost_count": "bigint",
    "surcharge_sum": "double",
    "revenue": "double",
    "entering_trips": "bigint",
    "leaked_trips": "bigint",
    "speed_trips": "bigint",
    "speed_sum": "double",
    "tip_trips": "bigint",
    "tip_ratio_sum": "double",
}


def aggregate_measures(
    trips: DataFrame, zone: LocationSet, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate `MEASURES` by source year, fleet, pickup date and pickup location. Null keys form their own groups."""
    owes_toll = rules.owes_toll(config)
    is_speed_sample = rules.is_plausible(config.plausible) & rules.ends_in_zone()
    enriched = with_zone_flags(with_trip_metrics(trips), zone).withColumn(
        "date", date_of("pickup_time")
    )
    return enriched.groupBy(*DIMENSIONS).agg(
        count("*").alias("trips"),
        count_if(rules.is_ghost(config.ghost)).alias("ghost_count"),
        sum_or_zero("congestion_surcharge").alias("surcharge_sum"),
        sum_or_zero(toll_revenue_expr(config)).alias("revenue"),
        count_if(owes_toll).alias("entering_trips"),
        count_if(owes_toll & rules.is_leakage()).alias("leaked_trips"),
        count_if(is_speed_sample).alias("speed_trips"),
        sum_if(is_speed_sample, "speed_mph").alias("speed_sum"),
        count(rules.tip_share()).alias("tip_trips"),
        sum_or_zero(rules.tip_share()).alias("tip_ratio_sum"),
    )


def roll_up(measures: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum `aggregate_measures` output, overall or per `by`, and add rates and means (null for a zero denominator)."""
    totals = measures.groupBy(*by).agg(
        *(sum_or_zero(name).alias(name) for name in MEASURES)
    )
    return totals.withColumns(
        {
            "ghost_rate": try_divide("ghost_count", "trips"),
            "leakage_rate": try_divide("leaked_trips", "entering_trips"),
            "avg_surcharge": try_divide("surcharge_sum", "trips"),
            "avg_speed": try_divide("speed_sum", "speed_trips"),
            "avg_tip_pct": 100 * try_divide("tip_ratio_sum", "tip_trips"),
        }
    )
