"""Impute the unpublished December and replace the imputed data once the actual file arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tollgauge.config import DEFAULT_CONFIG, FLEETS, AuditConfig
from tollgauge.operators import imputation
from tollgauge.plans import stages
from tollgauge.plans.store import open_trip_store
from tollgauge.session import tune_shuffle_partitions
from tollgauge.sources.inputs import open_data
from tollgauge.sources.layouts import fill_missing_surcharge
from tollgauge.sources.month_store import MonthStore, in_versions, get_latest_versions
from tollgauge.sources.schemas import TRIP_SCHEMA
from tollgauge.workspace import generate_output_path


def impute_missing_december(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write and return each fleet's imputed December 2025 trips: 30% of December 2023 and 70% of December 2024."""
    output_path = output_dir or generate_output_path(spark, "imputed")
    imputed_df = stages.impute_missing_month(
        open_data(spark, data_dir, config), f"{output_path}/imputed"
    )
    return imputed_df.selectExpr("donor_year", *TRIP_SCHEMA)


def impute_missing_months(
    store: MonthStore, config: AuditConfig = DEFAULT_CONFIG
) -> None:
    """Write imputed trips to the store for each fleet that has the donor months but lacks the target month."""
    published_months = {
        month for month, version in store.finished().items() if not version.imputed
    }
    targets = filter(
        None,
        (
            stages.get_month_to_impute(fleet, published_months, config)
            for fleet in FLEETS
        ),
    )
    if pending_versions := store.due(
        stages.build_imputed_version(target, config) for target in targets
    ):
        donors_df = (
            store.read()
            .filter(
                col("fleet").isin([version.month.fleet for version in pending_versions])
            )
            .drop("delivered_at")
        )
        store.replace(imputation.impute_month(donors_df, config), pending_versions)


def imputed_december_replacement(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Load the trip store, impute December, upsert any December deliveries, and report each fleet's data origin."""
    data = open_data(spark, data_dir, config).as_first_published()
    tune_shuffle_partitions(spark, data_dir)
    store = open_trip_store(spark, output_dir)
    store.merge(data.trips())
    impute_missing_months(store, config)
    store.merge(
        fill_missing_surcharge(
            imputation.filter_imputed_month(data.deliveries(), config)
        )
    )

    fleet_totals_df = (
        imputation.filter_imputed_month(store.read(), config)
        .groupBy("fleet")
        .agg(
            expr("count_if(donor_year IS NULL) AS published_trips"),
            expr(
                "sum(congestion_surcharge) FILTER (WHERE donor_year IS NULL) AS published_surcharge"
            ),
            expr("count(donor_year) AS imputed_trips"),
        )
    )
    origin_by_fleet = dict.fromkeys(FLEETS, "absent") | {
        month.fleet: "imputed" if version.imputed else "published"
        for month, version in store.finished().items()
        if (month.year, month.month) == (config.after_year, config.imputed_month)
    }
    values_sql = ", ".join(
        f"('{fleet}', '{origin}')" for fleet, origin in origin_by_fleet.items()
    )
    return (
        spark.sql(f"VALUES {values_sql} AS origins(fleet, origin)")
        .join(fleet_totals_df, "fleet", "left")
        .fillna(0)
    )


def _load_original_and_reissued_trips(
    spark: SparkSession, data_dir: str, config: AuditConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the originally published yellow trips and the latest delivery of the imputed month."""
    data = open_data(spark, data_dir, config).as_first_published()
    deliveries_df = imputation.filter_imputed_month(data.deliveries(), config)
    return data.trips_as_recorded(["yellow"]), deliveries_df.filter(
        in_versions(get_latest_versions(deliveries_df))
    )


def imputation_backtest(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare the expected daily yellow trip counts from imputing December with the file delivered later."""
    return imputation.imputation_backtest(
        *_load_original_and_reissued_trips(spark, data_dir, config), config
    )


def imputation_method_comparison(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Evaluate three December imputation methods against the daily trip counts in the file delivered later."""
    return imputation.compare_methods(
        *_load_original_and_reissued_trips(spark, data_dir, config), config
    )
