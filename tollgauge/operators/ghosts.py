"""Detection of ghost trips (records of physically impossible trips) and the vendors that report them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    rank,
    try_divide,
    when,
)

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.functions import rules
from tollgauge.functions.arithmetic import sum_if, sum_or_zero
from tollgauge.functions.clock import dst_fallback_minutes
from tollgauge.operators.populations import with_zone_flags, with_trip_metrics
from tollgauge.operators.relational import (
    deduplicate_with_counts,
    explode_fixed_rows,
    top_k,
)
from tollgauge.operators.sampling import sample_per_group
from tollgauge.sources.locations import LocationSet


def label_trips(
    trips: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
    ghost_rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add trip metrics and `fraud_flag`, the label of the first matching rule or 'OK' if none matches."""
    flag = rules.first_match(
        ghost_rules or rules.ghost_rules(config.ghost), rules.NO_FRAUD
    )
    return with_trip_metrics(trips).withColumn("fraud_flag", flag)


def find_ghost_trips(
    trips: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
    ghost_rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return trips that violate a rule, with their labels. `ghost_rules` overrides the three default rules."""
    return label_trips(trips, config, ghost_rules).filter(
        col("fraud_flag") != rules.NO_FRAUD
    )


def exclude_ghost_trips(
    trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Drop the trips flagged by `find_ghost_trips`, preserving the input schema."""
    return (
        with_trip_metrics(trips)
        .filter(~rules.is_ghost(config.ghost))
        .selectExpr(*trips.columns)
    )


def find_dst_false_positives(
    trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return ghost trips that violate no rule once their duration is corrected for the DST fall-back hour.

    When the clocks go back, a valid trip can appear to end before it starts. `elapsed_min` is the corrected duration.
    """
    flagged = find_ghost_trips(trips, config).withColumnRenamed(
        "duration_min", "recorded_min"
    )
    dst_offset = dst_fallback_minutes("pickup_time", "dropoff_time", config.time_zone)
    corrected = flagged.filter(dst_offset > 0).withColumn(
        "duration_min", col("recorded_min") + dst_offset
    )
    false_positives = corrected.filter(~rules.is_ghost(config.ghost))
    return false_positives.selectExpr(
        *trips.columns, "fraud_flag", "recorded_min", "duration_min AS elapsed_min"
    )


def ghost_count(ghosts: DataFrame) -> DataFrame:
    """Return a single row with the number of ghost trips in an audit log."""
    return ghosts.selectExpr("count(fraud_flag) AS ghost_count")


def count_ghosts_by_vendor(ghosts: DataFrame) -> DataFrame:
    """Count ghost trips by vendor. Null vendor IDs form their own group."""
    return ghosts.groupBy("vendor_id").agg(expr("count(*) AS ghost_count"))


def top_ghost_vendors(
    vendor_counts: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the vendors with the most ghost trips, given `ghost_count` per `vendor_id`."""
    flagged_vendors = vendor_counts.filter("ghost_count > 0").select(
        "vendor_id", "ghost_count"
    )
    return top_k(
        flagged_vendors, config.top_vendors, by="ghost_count", tie_break="vendor_id"
    )


def summarize_by_rule(
    trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the trip count, yearly share, multi-rule trip count and total fare by source year and label."""
    violation_count = sum(
        rule.eqNullSafe(True).cast("int")
        for rule in rules.ghost_rules(config.ghost).values()
    )
    counts = (
        label_trips(trips, config)
        .groupBy("src_year", "fraud_flag")
        .agg(
            expr("count(*) AS trips"),
            count_if(violation_count > 1).alias("multi_rule_trips"),
            sum_or_zero("fare").alias("fare_sum"),
        )
    )
    share_expr = "trips / sum(trips) OVER (PARTITION BY src_year) AS share"
    return counts.selectExpr(
        "src_year", "fraud_flag", "trips", share_expr, "multi_rule_trips", "fare_sum"
    )


def sweep_thresholds(
    trips: DataFrame,
    config: AuditConfig = DEFAULT_CONFIG,
    speed_limits: Sequence[int] = (45, 55, 65, 80, 100),
    fare_limits: Sequence[int] = (10, 20, 50),
) -> DataFrame:
    """Compute the ghost trip count and rate for each pair of speed and fare thresholds in a single pass."""
    speed_rules = {
        limit: rules.impossible_speed(replace(config.ghost, speed_mph=limit))
        for limit in speed_limits
    }
    fare_rules = {
        limit: rules.is_teleporter(replace(config.ghost, teleport_fare=limit))
        for limit in fare_limits
    }
    is_stationary = rules.is_stationary_ride(config.ghost)
    sweep_rows = (
        {
            "speed_limit": mph,
            "fare_limit": fare,
            "ghost_count": count_if(
                speed_rules[mph] | fare_rules[fare] | is_stationary
            ),
        }
        for mph, fare in product(speed_limits, fare_limits)
    )
    counts = with_trip_metrics(trips).agg(
        explode_fixed_rows(sweep_rows), count("*").alias("trips")
    )
    return counts.withColumn("ghost_rate", try_divide("ghost_count", "trips")).drop(
        "trips"
    )


def compute_ghost_impact(
    trips: DataFrame, zone: LocationSet, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute revenue and leakage since the toll start date for the 'all', 'ghost' and 'clean' populations."""
    facts = with_zone_flags(
        with_trip_metrics(trips.filter(rules.after_toll(config))), zone
    ).select(
        rules.is_ghost(config.ghost).alias("ghost"),
        when(rules.touches_zone(), col("congestion_surcharge")).alias("toll"),
        rules.enters_zone().alias("enters"),
        rules.is_leakage().alias("leaks"),
    )

    def build_metrics(population: str, condition: Column) -> dict[str, Column | str]:
        enters_zone = condition & col("enters")
        return {
            "population": population,
            "trips": count_if(condition),
            "revenue": sum_if(condition, "toll"),
            "entering_trips": count_if(enters_zone),
            "leakage_rate": try_divide(
                count_if(enters_zone & col("leaks")), count_if(enters_zone)
            ),
        }

    is_ghost = col("ghost")
    return facts.agg(
        explode_fixed_rows(
            [
                build_metrics("all", lit(True)),
                build_metrics("ghost", is_ghost),
                build_metrics("clean", ~is_ghost),
            ]
        )
    )


def build_vendor_scorecard(
    trips: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each vendor's ghost rate by source month, with its rank and the previous month's rate."""
    counts = (
        with_trip_metrics(trips)
        .groupBy("vendor_id", "src_year", "src_month")
        .agg(
            expr("count(*) AS trips"),
            count_if(rules.is_ghost(config.ghost)).alias("ghost_count"),
        )
        .withColumn("ghost_rate", expr("ghost_count / trips"))
    )
    rank_window = Window.partitionBy("src_year", "src_month").orderBy(
        desc("ghost_rate")
    )
    prev_month_window = (
        Window.partitionBy("vendor_id")
        .orderBy(expr("src_year * 12L + src_month"))
        .rangeBetween(-1, -1)
    )
    return counts.withColumns(
        {
            "rate_rank": rank().over(rank_window),
            "previous_rate": F.max("ghost_rate").over(prev_month_window),
        }
    )


def sample_ghosts_by_vendor(
    ghosts: DataFrame, config: AuditConfig = DEFAULT_CONFIG, sample_size: int = 50
) -> DataFrame:
    """Sample each vendor's ghost trips uniformly. `weight` is the number of trips that a sampled row represents."""
    sampled = sample_per_group(ghosts, "vendor_id", sample_size, config.seed)
    # The sampler also counts duplicates, so Spark reuses that shuffle and scans the trips only once.
    grouped = deduplicate_with_counts(ghosts).groupBy(
        col("vendor_id").alias("counted_vendor")
    )
    totals = grouped.agg(F.sum("copies").alias("ghost_count"))
    return sampled.join(totals, expr("vendor_id <=> counted_vendor")).selectExpr(
        "vendor_id",
        "ghost_count",
        f"ghost_count / least(ghost_count, {sample_size}) AS weight",
        *(name for name in ghosts.columns if name != "vendor_id"),
    )
