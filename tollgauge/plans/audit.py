"""The end-to-end audit pipeline and the metrics for its report and dashboard."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.functions.arithmetic import pct_change
from tollgauge.operators import (
    demand,
    ghosts,
    leakage,
    rain,
    speed,
    summary,
    tips,
    volume,
)
from tollgauge.operators.populations import filter_audit_year
from tollgauge.operators.relational import join_single_rows
from tollgauge.plans import stages
from tollgauge.sources.formats import READ_ERRORS
from tollgauge.sources.inputs import open_data
from tollgauge.sources.layouts import (
    conform_to_schema,
    fill_missing_surcharge,
    union_by_name,
)
from tollgauge.sources.month_store import ReconciliationError, in_versions, in_months
from tollgauge.sources.results import ResultStore
from tollgauge.sources.schemas import Schema, create_null_df
from tollgauge.workspace import materialize, generate_output_path, run_concurrently

log = logging.getLogger(__name__)


def _open_results(
    spark: SparkSession, output_dir: str | None, config: AuditConfig
) -> ResultStore:
    return ResultStore(
        spark, output_dir or generate_output_path(spark, "audit"), config
    )


def _read_headline_metrics(results: ResultStore) -> DataFrame:
    metrics = join_single_rows(
        results.scan_table("daily_trips").selectExpr(
            f"zeroifnull(sum(trips)) AS trips_{results.config.after_year}"
        ),
        ghosts.ghost_count(results.scan_table("ghost_trip_audit")),
        results.scan_summary_json().drop(
            "q1_pct_change", "ghost_count", "suspicious_vendors"
        ),
    )
    return metrics.unpivot([], None, "figure", "total_value")


def full_audit_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Run every stage from raw files to results and return each headline metric split into recorded and imputed values.

    A stage failure aborts the run and leaves all downstream results marked stale, including those from earlier
    runs. A failed export for a year and fleet is non-fatal and is reported in `export_outcomes`. Rerunning on the
    same directory keeps the imputed months and overwrites everything else. The written metrics are reconciled
    against the recorded and imputed trips.
    """
    data = open_data(spark, data_dir, config)
    results = _open_results(spark, output_dir, config)
    results.mark_stale()

    *_, imputed_trips = run_concurrently(
        spark,
        lambda: stages.report_coverage(data, results),
        lambda: stages.write_exports(data, results),
        lambda: stages.impute_missing_month(data, f"{results.path}/imputed"),
    )
    trips = fill_missing_surcharge(
        union_by_name([data.trips_as_recorded(), imputed_trips])
    )
    totals = stages.write_results(trips, data, results)

    is_recorded = col("donor_year").isNull()
    by_origin = summary.compute_headline_metrics(
        totals, config, given_value=is_recorded, imputed_value=~is_recorded
    )
    metrics = materialize(by_origin.join(_read_headline_metrics(results), "figure"))
    for metric, recorded_value, imputed_value, total in metrics.collect():
        if not math.isclose(recorded_value + imputed_value, total, abs_tol=1e-6):
            raise ReconciliationError(
                f"{metric} was written as {total}, but the trips give {recorded_value + imputed_value}"
            )
    return metrics


def toll_impact_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the impact results and return a summary of revenue, zone volumes, ghost trips and suspicious vendors."""
    data = open_data(spark, data_dir, config)
    results = _open_results(spark, output_dir, config)
    stages.write_impact(data.trips(), data.zone, results)
    return results.scan_summary_json()


def location_audit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the ghost trip log and top leakage table, and return a report by pickup location.

    The report includes location names, ghost trip counts, revenue and the leakage alert. The job needs neither
    weather data nor each file's month, so it works on a download directory with arbitrary file names.
    """
    data = open_data(spark, data_dir, config)
    trips = data.trips()
    zone = data.zone
    locations = data.locations()
    results = _open_results(spark, output_dir, config)
    results.mark_stale("ghost_trip_audit", "top_leakage")
    _, totals = run_concurrently(
        spark,
        lambda: stages.write_ghost_log(trips, results),
        lambda: materialize(summary.compute_location_totals(trips, zone, config)),
    )
    results.sink_table(
        "top_leakage",
        leakage.top_leakage(leakage.roll_up_leakage(totals, "pickup_loc"), config),
    )
    return summary.build_location_report(totals, locations, config)


def _compute_panel_metrics(
    results: ResultStore, schema: Schema, derive: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize one panel's metrics eagerly so that a read error yields nulls for that panel only."""
    try:
        return materialize(conform_to_schema(derive(), schema))
    except READ_ERRORS as error:
        log.warning(
            "Leaving %s blank: %s",
            ", ".join(schema),
            str(error).strip().partition("\n\t")[0],
        )
        return create_null_df(results.spark, schema)


def read_dashboard(results: ResultStore) -> DataFrame:
    """Return a single row of dashboard metrics and verdicts, using only the stored results."""
    config = results.config
    scan_table = results.scan_table

    def build_leakage_panel() -> DataFrame:
        return (
            scan_table("top_leakage")
            .filter("position = 1")
            .selectExpr("pickup_loc AS worst_leakage_loc")
        )

    def build_border_panel() -> DataFrame:
        increases = volume.get_top_border_increases(scan_table("border_effect"), config)
        return increases.filter("position = 1").selectExpr(
            "location_id AS top_border_loc"
        )

    def build_speed_panel() -> DataFrame:
        return speed.compute_speed_change(
            scan_table("velocity_grid"), config
        ).selectExpr("delta AS speed_delta", "pct AS speed_pct")

    def build_tip_panel() -> DataFrame:
        return tips.detect_tip_crowding_out(
            scan_table("monthly_tips"), config
        ).withColumnRenamed("correlation", "tip_correlation")

    def build_rain_panel() -> DataFrame:
        correlation = rain.rain_correlation(
            rain.join_weather(scan_table("daily_trips"), scan_table("weather")), config
        )
        return correlation.selectExpr(
            "correlation AS rain_correlation", "verdict AS rain_verdict"
        )

    panels = [
        (
            {"ghost_count": "bigint"},
            lambda: ghosts.ghost_count(scan_table("ghost_trip_audit")),
        ),
        (
            {f"revenue_{config.after_year}": "double", "q1_pct_change": "double"},
            results.scan_summary_json,
        ),
        ({"worst_leakage_loc": "bigint"}, build_leakage_panel),
        ({"top_border_loc": "bigint"}, build_border_panel),
        ({"speed_delta": "double", "speed_pct": "double"}, build_speed_panel),
        ({"tip_correlation": "double", "crowding_out": "boolean"}, build_tip_panel),
        ({"rain_correlation": "double", "rain_verdict": "string"}, build_rain_panel),
    ]
    return join_single_rows(
        *run_concurrently(
            results.spark,
            *(partial(_compute_panel_metrics, results, *panel) for panel in panels),
        )
    )


def dashboard_figures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the audit results for the recorded trips and compute the dashboard metrics from the written files."""
    data = open_data(spark, data_dir, config)
    results = _open_results(spark, output_dir, config)
    results.mark_stale()
    stages.write_results(data.trips(), data, results)
    return read_dashboard(results)


def read_report(results: ResultStore) -> DataFrame:
    """Return the executive report metrics, using only the stored summary and elasticity results."""
    return summary.build_report_metrics(
        results.scan_summary_json(), results.scan_elasticity_text(), results.config
    )


def report_figures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the summary and elasticity results, then read them back as ordered report metrics."""
    data = open_data(spark, data_dir, config)
    results = _open_results(spark, output_dir, config)
    trips = data.trips()
    demand_with_weather = rain.join_weather(
        demand.daily_trips(filter_audit_year(trips, config)), data.weather()
    )
    run_concurrently(
        spark,
        lambda: stages.write_summary(trips, data.zone, results),
        lambda: results.sink_elasticity_text(
            rain.fit_rain_regression(demand_with_weather, config)
        ),
    )
    return read_report(results)


def impact_summary(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute the impact summary in a single pass over the trips, without writing result files."""
    data = open_data(spark, data_dir, config)
    return summary.build_impact_summary(
        materialize(summary.compute_headline_totals(data.trips(), data.zone, config)),
        config,
    )


def restated_findings(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare headline metrics as first published and after the latest deliveries, to show if the report needs reissuing."""
    data = open_data(spark, data_dir, config).as_first_published()
    is_superseded = in_months(version.month for version in data.corrections)
    original_trips = data.trips().withColumn(
        "standing", when(is_superseded, "superseded").otherwise("kept")
    )
    corrected_trips = (
        data.deliveries()
        .filter(in_versions(data.corrections))
        .withColumn("standing", lit("delivered"))
    )
    totals = summary.compute_headline_totals(
        union_by_name([original_trips, corrected_trips]),
        data.zone,
        config,
        also_by=["standing"],
    )
    status = col("standing")
    metrics = summary.compute_headline_metrics(
        totals,
        config,
        published_value=status != "delivered",
        restated_value=status != "superseded",
    )
    return metrics.withColumn(
        "pct_change", pct_change("published_value", "restated_value")
    )


def year_comparison(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare trip count, ghost rate, speed, tips and surcharge per zone trip across source years."""
    data = open_data(spark, data_dir, config)
    return summary.year_comparison(data.trips(), data.zone, config)
