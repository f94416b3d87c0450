"""Headline metrics for the audit."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    posexplode,
)

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.functions import rules
from tollgauge.functions.arithmetic import avg_if, pct_change, sum_if, sum_or_zero
from tollgauge.operators.ghosts import top_ghost_vendors
from tollgauge.operators.leakage import leakage_alert, roll_up_leakage
from tollgauge.operators.populations import (
    filter_audit_year,
    with_zone_flags,
    with_trip_metrics,
)
from tollgauge.operators.relational import (
    AggregationSpec,
    aggregate_grouping_sets,
    collect_ranked_list,
    explode_fixed_rows,
    join_single_rows,
)
from tollgauge.operators.revenue import toll_revenue_expr
from tollgauge.operators.tips import daily_amounts_spec
from tollgauge.operators.volume import counts_toward_zone_volume
from tollgauge.sources.layouts import union_by_name
from tollgauge.sources.locations import LocationSet
from tollgauge.sources.results import ELASTICITY_LABELS
from tollgauge.workspace import materialize, run_concurrently


def _headline_totals_spec(
    config: AuditConfig, also_by: Sequence[str]
) -> AggregationSpec:
    year = config.after_year
    owes_toll = rules.owes_toll(config)
    agg_exprs = {
        f"trips_{year}": count("*"),
        "ghost_count": count_if(rules.is_ghost(config.ghost)),
        f"revenue_{year}": sum_or_zero(toll_revenue_expr(config)),
        f"q1_{year}_vol": count_if(counts_toward_zone_volume(year, config)),
        "entering_trips": count_if(owes_toll),
        "leaked_trips": count_if(owes_toll & rules.is_leakage()),
    }
    return AggregationSpec(
        lit(True),
        {name: col(name) for name in ("vendor_id", "pickup_loc", *also_by)},
        agg_exprs,
    )


def _compute_baseline_volume(
    flagged_trips: DataFrame, config: AuditConfig, also_by: Sequence[str]
) -> DataFrame:
    baseline_trips = flagged_trips.filter(
        counts_toward_zone_volume(config.before_year, config)
    )
    return baseline_trips.groupBy(*also_by).agg(
        count("*").alias(f"q1_{config.before_year}_vol")
    )


def compute_headline_totals(
    trips: DataFrame,
    zone: LocationSet,
    config: AuditConfig = DEFAULT_CONFIG,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate totals for the summary and leakage ranking by vendor, pickup location and `also_by`.

    The baseline year contributes only its zone volume. It is aggregated into separate rows so that
    its scan reads only two columns for one quarter.
    """
    flagged_trips = with_zone_flags(trips, zone)
    audit_year_totals = _headline_totals_spec(config, also_by).of(
        with_trip_metrics(filter_audit_year(flagged_trips, config))
    )
    return union_by_name(
        [audit_year_totals, _compute_baseline_volume(flagged_trips, config, also_by)]
    )


def compute_headline_and_daily_totals(
    trips: DataFrame,
    zone: LocationSet,
    config: AuditConfig = DEFAULT_CONFIG,
    also_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Materialize the headline totals and the audit year's `daily_amounts_spec` totals, scanning that year once."""
    flagged_trips = with_zone_flags(trips, zone)
    audit_year_trips = with_trip_metrics(filter_audit_year(flagged_trips, config))
    (headline_totals, daily_totals), baseline_volume = run_concurrently(
        trips.sparkSession,
        lambda: aggregate_grouping_sets(
            audit_year_trips,
            _headline_totals_spec(config, also_by),
            daily_amounts_spec(),
        ),
        lambda: materialize(_compute_baseline_volume(flagged_trips, config, also_by)),
    )
    return union_by_name([headline_totals, baseline_volume]), daily_totals


def compute_headline_metrics(
    totals: DataFrame, config: AuditConfig = DEFAULT_CONFIG, **conditions: Column
) -> DataFrame:
    """Sum the `compute_headline_totals` output into one row per `figure`, with one column per named condition."""
    after_year = config.after_year
    metric_cols = (
        f"trips_{after_year}",
        "ghost_count",
        f"revenue_{after_year}",
        *(f"q1_{year}_vol" for year in config.years),
    )
    return totals.agg(
        explode_fixed_rows(
            {
                "figure": metric,
                **{
                    name: sum_if(condition, metric).cast("double")
                    for name, condition in conditions.items()
                },
            }
            for metric in metric_cols
        )
    )


def compute_location_totals(
    trips: DataFrame, zone: LocationSet, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Aggregate audit-year trips, ghost trips, revenue and leakage by pickup location, including null."""
    spec = _headline_totals_spec(config, ())._replace(
        keys={"pickup_loc": col("pickup_loc")}
    )
    return spec.of(
        with_trip_metrics(with_zone_flags(filter_audit_year(trips, config), zone))
    ).selectExpr(
        "pickup_loc",
        f"trips_{config.after_year} AS trips",
        "ghost_count",
        f"revenue_{config.after_year} AS revenue",
        "entering_trips",
        "leaked_trips",
    )


def build_location_report(
    totals: DataFrame, locations: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add location names and `alert_position` to the materialized output of `compute_location_totals`.

    Locations in the lookup table that have no trips get zero totals.
    """
    location_names = locations.selectExpr(
        "locationid AS pickup_loc",
        "nullif(borough, '') AS borough",
        "nullif(zone_name, '') AS zone_name",
    )
    alert = leakage_alert(roll_up_leakage(totals, "pickup_loc"), locations, config)
    enriched_totals = location_names.join(totals, "pickup_loc", "full").fillna(
        0, totals.drop("pickup_loc").columns
    )
    return enriched_totals.join(
        alert.selectExpr("pickup_loc", "position AS alert_position"),
        "pickup_loc",
        "left",
    )


def build_ghost_summary(
    totals: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return a single row with the total `ghost_count` and the top vendors by that count as `suspicious_vendors`."""
    by_vendor = totals.groupBy("vendor_id").agg(expr("sum(ghost_count) AS ghost_count"))
    return join_single_rows(
        by_vendor.agg(sum_or_zero("ghost_count").alias("ghost_count")),
        collect_ranked_list(
            top_ghost_vendors(by_vendor, config),
            "struct(vendor_id, ghost_count)",
            "suspicious_vendors",
        ),
    )


def build_impact_summary(
    totals: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return a single row with revenue, zone volume change, ghost trip count and suspicious vendors.

    `totals` is the output of `compute_headline_totals`. It is read several times, so materialize it first.
    """
    volume_cols = [f"q1_{year}_vol" for year in config.years]
    agg_exprs = (
        sum_or_zero(name).alias(name)
        for name in (f"revenue_{config.after_year}", *volume_cols)
    )
    revenue_and_volume = totals.agg(*agg_exprs).withColumn(
        "q1_pct_change", pct_change(*volume_cols)
    )
    return join_single_rows(revenue_and_volume, build_ghost_summary(totals, config))


def year_comparison(
    trips: DataFrame, zone: LocationSet, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute trip count, ghost rate, mean speed, tip percentage and surcharge per zone trip by source year."""
    return (
        with_zone_flags(with_trip_metrics(trips), zone)
        .groupBy("src_year")
        .agg(
            expr("count(*) AS trips"),
            avg(rules.is_ghost(config.ghost).cast("int")).alias("ghost_rate"),
            avg_if(rules.is_plausible(config.plausible), "speed_mph").alias(
                "avg_speed"
            ),
            (avg(rules.tip_share()) * 100).alias("avg_tip_pct"),
            avg_if(rules.touches_zone(), "congestion_surcharge").alias(
                "surcharge_per_zone_trip"
            ),
        )
    )


def build_report_metrics(
    summary: DataFrame, elasticity: DataFrame, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the executive report metrics, each with its `section` and its `position` within that section."""

    def build_section(name: str, metrics: DataFrame, position: Column) -> DataFrame:
        return metrics.select(
            lit(name).alias("section"),
            position.cast("int").alias("position"),
            "label",
            "value",
        )

    def get_label_position(labels: Sequence[str]) -> Column:
        return array_position(lit(list(labels)), col("label"))

    headline_cols = [f"revenue_{config.after_year}", "ghost_count", "q1_pct_change"]
    vendors = summary.select(
        posexplode("suspicious_vendors").alias("index", "vendor")
    ).withColumns(
        {
            "label": col("vendor.vendor_id").cast("string"),
            "value": col("vendor.ghost_count").cast("double"),
        }
    )
    return union_by_name(
        [
            build_section(
                "summary",
                summary.unpivot([], headline_cols, "label", "value"),
                get_label_position(headline_cols),
            ),
            build_section("vendors", vendors, col("index") + 1),
            build_section(
                "elasticity", elasticity, get_label_position(ELASTICITY_LABELS)
            ),
        ]
    )
