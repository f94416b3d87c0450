"""Audit stages that write output files. Run them individually or in sequence with `full_audit_run`."""

from __future__ import annotations

import logging
import uuid
from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, raise_error

from tollgauge.config import FLEETS, AuditConfig
from tollgauge.functions.rules import any_of, from_year
from tollgauge.operators import (
    ghosts,
    leakage,
    quality,
    rain,
    speed,
    summary,
    tips,
    volume,
)
from tollgauge.operators.imputation import impute_month
from tollgauge.operators.populations import (
    filter_audit_year,
    with_zone_flags,
    with_trip_metrics,
)
from tollgauge.operators.relational import (
    ObservedCounts,
    aggregate_grouping_sets,
    sort_chronologically,
    explode_fixed_rows,
)
from tollgauge.session import tune_shuffle_partitions
from tollgauge.sources import files, layouts
from tollgauge.sources.formats import scan_csv, sink_csv
from tollgauge.sources.inputs import AuditData
from tollgauge.sources.locations import LocationSet
from tollgauge.sources.month_store import (
    MonthVersion,
    MonthKey,
    MonthStore,
    hash_parameters,
    get_latest_versions,
)
from tollgauge.sources.results import ResultStore
from tollgauge.sources.schemas import (
    CANONICAL_TRIP_SCHEMA,
    UNIFIED_SCHEMA,
    WEATHER_SCHEMA,
    create_null_df,
)
from tollgauge.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

EXPORT_KEY = {"src_year": "int", "fleet": "string"}
INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}


class ExportResult(NamedTuple):
    """Export result for one year and fleet. `fault` holds the error message if the export was not written."""

    src_year: int
    fleet: str
    trips: int
    fault: str | None


def report_coverage(data: AuditData, results: ResultStore) -> None:
    """Write a table of required monthly files that are missing or too small, and log a warning per status."""
    expected_df = quality.build_expected_partitions(data.spark, data.config)
    coverage_df = quality.check_partition_coverage(
        expected_df, data.listing(), data.config
    )
    results.sink_table("source_gaps", coverage_df.filter("status != 'ok'"))
    for status, count in (
        results.scan_table("source_gaps").groupBy("status").count().collect()
    ):
        log.warning(
            "%d source files are %s; see %s/source_gaps", count, status, results.path
        )


def _matches_export_keys(keys: Iterable[tuple[int, str]]) -> Column:
    return any_of(from_year(year) & (col("fleet") == fleet) for year, fleet in keys)


def _in_successful_exports(exports: Sequence[ExportResult]) -> Column:
    return _matches_export_keys(
        (year, fleet) for year, fleet, _, error in exports if not error
    )


def _may_fail_conversion(layout: layouts.Layout) -> bool:
    """Return whether `conversion_error_expr` could flag any row in the layout. Integer columns always convert."""
    renamed_df = layout.renamed().rows
    types_to_cast = {
        dtype
        for name, dtype in renamed_df.dtypes
        if dtype != UNIFIED_SCHEMA.get(name, dtype)
    }
    return bool(
        layouts.describe_layout_errors(renamed_df, allow_text=True)
        or types_to_cast - INTEGER_TYPES
    )


def _build_export_rows(layout: layouts.Layout) -> DataFrame:
    fleet, df = layout.renamed()
    return layouts.standardize(df, fleet, keep=["src_year"]).withColumn(
        "fleet", lit(fleet)
    )


def export_outcomes(published: Sequence[layouts.Layout]) -> DataFrame:
    """Return the trip count and any conversion error per year and fleet. Reads only columns that need casting."""
    validated_dfs = (
        df.select(
            "src_year",
            lit(fleet).alias("fleet"),
            layouts.conversion_error_expr(df).alias("fault"),
        )
        for fleet, df in map(layouts.Layout.renamed, published)
    )
    # Pre-aggregate by error, because max() on a string column would make Spark sort all trips.
    error_counts_df = (
        layouts.union_by_name(validated_dfs).groupBy(*EXPORT_KEY, "fault").count()
    )
    return error_counts_df.groupBy(*EXPORT_KEY).agg(
        F.sum("count").alias("trips"), F.max("fault").alias("fault")
    )


def _archive_stale_export(spark: SparkSession, year_folder: str, fleet: str) -> None:
    if files.exists(spark, export_path := f"{year_folder}/fleet={fleet}"):
        files.rename(
            spark, export_path, f"{year_folder}/_stale_{fleet}_{uuid.uuid4().hex[:8]}"
        )


def unify_files(published: Sequence[layouts.Layout], path: str) -> list[ExportResult]:
    """Overwrite one eight-column CSV export per year and fleet, and return the result of each.

    A validation pass over the layouts that may fail conversion identifies the partitions to skip. A single job then
    writes all other partitions and counts the trips in the remaining layouts. If an export fails, its previous
    output is renamed with a `_stale` prefix so that readers do not treat it as current.
    """
    unsafe_layouts = [layout for layout in published if _may_fail_conversion(layout)]
    validation_results = (
        [ExportResult(*row) for row in export_outcomes(unsafe_layouts).collect()]
        if unsafe_layouts
        else []
    )
    trip_counts = Counter(
        {(year, fleet): count for year, fleet, count, _ in validation_results}
    )
    errors = {
        (year, fleet): error for year, fleet, _, error in validation_results if error
    }

    safe_layouts = [layout for layout in published if not _may_fail_conversion(layout)]
    counters = [
        (layout.fleet, ObservedCounts(_build_export_rows(layout), "src_year"))
        for layout in safe_layouts
    ]
    compatible_layouts = [
        layout
        for layout in unsafe_layouts
        if not layouts.describe_layout_errors(layout.renamed().rows, allow_text=True)
    ]
    if export_dfs := [
        *map(_build_export_rows, compatible_layouts),
        *(counter.observed for _, counter in counters),
    ]:
        non_null_year = coalesce("src_year", raise_error("A trip has no src_year"))
        valid_df = (
            layouts.union_by_name(export_dfs)
            .withColumn("src_year", non_null_year)
            .filter(~_matches_export_keys(errors))
        )
        sink_csv(valid_df, path, list(EXPORT_KEY), keep_other_partitions=True)
    for fleet, counter in counters:
        trip_counts.update(
            {(year, fleet): count for year, count in counter.get().items()}
        )

    exports = sorted(
        ExportResult(*key, count, errors.get(key)) for key, count in trip_counts.items()
    )
    for year, fleet, count, error in exports:
        if error:
            log.error("No export of %s %d: %s", fleet, year, error)
            _archive_stale_export(
                published[0].rows.sparkSession, f"{path}/src_year={year}", fleet
            )
        else:
            log.info("Exported %d trips of %s %d", count, fleet, year)
    return exports


def write_exports(data: AuditData, results: ResultStore) -> list[ExportResult]:
    """Write the unified exports and an `export_outcomes` table with each export's trip count and error."""
    exports = unify_files(data.layouts(), f"{results.path}/unified")
    if exports:
        outcomes_expr = explode_fixed_rows(
            export._asdict() | {"fault": lit(export.fault).cast("string")}
            for export in exports
        )
        results.sink_table(
            "export_outcomes",
            data.spark.range(1, numPartitions=1).select(outcomes_expr),
        )
    return exports


def scan_exports(
    spark: SparkSession, path: str, exports: Sequence[ExportResult]
) -> DataFrame:
    """Read back the exports that `unify_files` wrote."""
    schema = {**EXPORT_KEY, **UNIFIED_SCHEMA}
    if all(export.fault for export in exports):
        return create_null_df(spark, schema)
    return (
        scan_csv(spark, path, schema)
        .filter(_in_successful_exports(exports))
        .selectExpr(*schema)
    )


def get_month_to_impute(
    fleet: str, published: Collection[MonthKey], config: AuditConfig
) -> MonthKey | None:
    """Return the fleet's month to impute, or None if it is already published or a donor month is missing."""
    target = MonthKey(fleet, config.after_year, config.imputed_month)
    if target in published:
        log.info("%s is published and needs no stand-in", target)
        return None
    missing_donors = [
        str(donor)
        for year, _ in config.donors
        if (donor := target._replace(year=year)) not in published
    ]
    if missing_donors:
        log.warning("Cannot impute %s without %s", target, " and ".join(missing_donors))
        return None
    return target


def build_imputed_version(target: MonthKey, config: AuditConfig) -> MonthVersion:
    """Build the imputed version of a month. Changing the donors or seed invalidates the stored version."""
    return MonthVersion(
        target,
        imputed=True,
        basis=hash_parameters(config.donors, config.seed, config.use_corrections),
    )


def impute_missing_month(data: AuditData, path: str) -> DataFrame:
    """Impute and write each fleet's missing month in its source schema, unless already stored with these parameters.

    Returns the imputed trips with canonical column names, values as recorded, and a `donor_year` column.
    """
    spark, config = data.spark, data.config
    tune_shuffle_partitions(spark, data.folder)

    def impute(target: MonthKey) -> DataFrame:
        fleet = target.fleet
        raw_df = data.raw_trips(fleet).withColumn("fleet", lit(fleet))
        store = MonthStore(
            spark, f"{path}/{fleet}", dict(raw_df.dtypes, donor_year="int")
        )
        if pending_versions := store.due([build_imputed_version(target, config)]):
            store.replace(
                impute_month(raw_df, config, layouts.get_time_columns(fleet)),
                pending_versions,
            )
        return layouts.to_canonical_trips(store.read(), fleet, keep=["donor_year"])

    candidates_df = data.trips_as_recorded().filter(
        f"src_month = {config.imputed_month}"
    )
    published_months = {version.month for version in get_latest_versions(candidates_df)}
    targets = filter(
        None, (get_month_to_impute(fleet, published_months, config) for fleet in FLEETS)
    )
    imputed_dfs = run_concurrently(
        spark, *(partial(impute, target) for target in targets)
    )
    return layouts.union_by_name(
        imputed_dfs
        or [create_null_df(spark, {**CANONICAL_TRIP_SCHEMA, "donor_year": "int"})]
    )


def write_ghost_log(trips: DataFrame, results: ResultStore) -> None:
    """Write the audit log of ghost (physically impossible) trips for the toll year."""
    results.sink_table(
        "ghost_trip_audit",
        ghosts.find_ghost_trips(
            filter_audit_year(trips, results.config), results.config
        ),
    )


def log_ghost_summary(results: ResultStore) -> None:
    """Log the row count and most frequent vendors of the saved ghost trip audit log."""
    vendor_counts_df = ghosts.count_ghosts_by_vendor(
        results.scan_table("ghost_trip_audit")
    )
    total, top_vendors = summary.build_ghost_summary(
        vendor_counts_df, results.config
    ).first()
    log.info("Flagged %d trips; most by vendor: %s", total, dict(top_vendors))


def write_summary(trips: DataFrame, zone: LocationSet, results: ResultStore) -> None:
    """Write only the summary record."""
    totals_df = materialize(
        summary.compute_headline_totals(trips, zone, results.config)
    )
    results.sink_summary_json(summary.build_impact_summary(totals_df, results.config))


def _compute_traffic_totals(
    trips: DataFrame, zone: LocationSet, config: AuditConfig
) -> list[DataFrame]:
    """Compute the velocity grid and dropoff counts per location in a single pass."""
    traffic_df = with_trip_metrics(
        with_zone_flags(trips.filter(col("fleet").isin(*config.traffic_fleets)), zone)
    )
    return aggregate_grouping_sets(
        traffic_df,
        speed.velocity_grid_spec(speed.is_in_speed_population(config)),
        volume.location_dropoffs_spec(config),
    )


def _write_impact_results(
    totals_df: DataFrame,
    grid_df: DataFrame,
    dropoffs_df: DataFrame,
    results: ResultStore,
) -> None:
    config = results.config
    location_leakage_df = leakage.roll_up_leakage(totals_df, "pickup_loc")
    run_concurrently(
        results.spark,
        lambda: results.sink_summary_json(
            summary.build_impact_summary(totals_df, config)
        ),
        lambda: results.sink_table(
            "top_leakage", leakage.top_leakage(location_leakage_df, config)
        ),
        lambda: results.sink_table("velocity_grid", grid_df),
        lambda: results.sink_table(
            "border_effect", volume.with_border_changes(dropoffs_df, config)
        ),
    )


def write_impact(trips: DataFrame, zone: LocationSet, results: ResultStore) -> None:
    """Write the summary, top leakage locations, velocity grid and border effect."""
    totals_df, traffic_dfs = run_concurrently(
        results.spark,
        lambda: materialize(
            summary.compute_headline_totals(trips, zone, results.config)
        ),
        lambda: _compute_traffic_totals(trips, zone, results.config),
    )
    _write_impact_results(totals_df, *traffic_dfs, results)


def _read_weather_or_empty(data: AuditData) -> DataFrame:
    return (
        data.weather()
        if data.has_weather()
        else create_null_df(data.spark, WEATHER_SCHEMA)
    )


def write_economics_results(
    amounts: DataFrame, weather: DataFrame, results: ResultStore
) -> DataFrame:
    """Write the economics results from materialized `daily_amounts_spec` aggregates and return the rain regression.

    If there are too few days of weather data, no elasticity is written and any previous one is marked as stale.
    """

    def write_elasticity() -> DataFrame:
        regression_df = materialize(
            rain.fit_rain_regression(
                rain.join_weather(amounts, weather), results.config
            )
        )
        if regression_df.isEmpty():
            reason = (
                "no weather"
                if weather.isEmpty()
                else "too little weather on the days with trips"
            )
            log.warning(
                "There is %s, so the series in %s are written without an elasticity",
                reason,
                results.path,
            )
            results.mark_stale("elasticity")
        else:
            results.sink_elasticity_text(regression_df)
        return regression_df

    regression_df, *_ = run_concurrently(
        results.spark,
        write_elasticity,
        lambda: results.sink_table(
            "daily_trips", sort_chronologically(amounts, "date")
        ),
        lambda: results.sink_table(
            "monthly_tips",
            sort_chronologically(tips.roll_up_tips_by_month(amounts), "month"),
        ),
        lambda: results.sink_table("weather", weather),
    )
    return regression_df


def write_economics(
    trips: DataFrame, data: AuditData, results: ResultStore
) -> DataFrame:
    """Write the daily and monthly time series, weather and elasticity, and return the rain regression.

    All trip metrics derive from one daily aggregate, so the trips are scanned once. Without weather data, the time
    series are still written and the regression result is empty.
    """
    daily_amounts_df = materialize(
        tips.daily_amounts_spec().of(filter_audit_year(trips, results.config))
    )
    return write_economics_results(
        daily_amounts_df, _read_weather_or_empty(data), results
    )


def write_results(trips: DataFrame, data: AuditData, results: ResultStore) -> DataFrame:
    """Run the ghost trip, impact and economics stages, and return the headline totals, by `donor_year` if present.

    The trip scans run concurrently, but each stage writes its output only after the preceding stages succeed.
    """
    zone = data.zone
    config = results.config
    group_columns = [name for name in trips.columns if name == "donor_year"]
    _, (totals_df, daily_amounts_df), traffic_dfs = run_concurrently(
        results.spark,
        lambda: write_ghost_log(trips, results),
        lambda: summary.compute_headline_and_daily_totals(
            trips, zone, config, group_columns
        ),
        lambda: _compute_traffic_totals(trips, zone, config),
    )
    _write_impact_results(totals_df, *traffic_dfs, results)
    write_economics_results(daily_amounts_df, _read_weather_or_empty(data), results)
    return totals_df
