"""Incrementally update stored trips and totals as monthly files are published and corrected."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.functions import rules
from tollgauge.functions.arithmetic import sum_or_zero
from tollgauge.operators import quality, revenue
from tollgauge.sources.inputs import open_data
from tollgauge.sources.layouts import fill_missing_surcharge, union_by_name
from tollgauge.sources.locations import LocationSet
from tollgauge.sources.month_store import (
    MonthVersion,
    MonthStore,
    hash_parameters,
    in_versions,
    in_months,
)
from tollgauge.sources.schemas import FILE_KEY_COLUMNS, FILE_PERIOD_SCHEMA
from tollgauge.workspace import generate_output_path

log = logging.getLogger(__name__)

# Totals per monthly file and pickup date, for the original version (`*_before`) and the latest version.
DAILY_TOTALS_SCHEMA = {
    "trips_before": "bigint",
    "trips": "bigint",
    "revenue_before": "double",
    "revenue": "double",
}


def open_trip_store(spark: SparkSession, output_dir: str | None) -> MonthStore:
    """Open the trip store under `output_dir`, shared by the backfill, correction and imputation jobs."""
    return MonthStore(
        spark, f"{output_dir or generate_output_path(spark, 'store')}/trips"
    )


def _control_total_exprs() -> list[Column]:
    return [
        sum_or_zero("fare").alias("fare_sum"),
        sum_or_zero("congestion_surcharge").alias("surcharge_sum"),
    ]


def trip_store_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months_per_commit: int = 32,
) -> DataFrame:
    """Backfill the monthly files missing from the trip store, oldest first, and summarize each stored file.

    The backfill counts the loaded rows and commits after every `months_per_commit` files. It resumes
    from the last commit, both within a run and after a crash.
    """
    if months_per_commit < 1:
        raise ValueError("months_per_commit must be at least 1")
    store = open_trip_store(spark, output_dir)
    trips_df = open_data(spark, data_dir).trips(legacy=True)
    while len(store.merge(trips_df, max_months=months_per_commit)) == months_per_commit:
        log.info(
            "Stopped after %d files; resuming from the store's record",
            months_per_commit,
        )
    with_lag_df = store.read().withColumn("months_late", rules.months_late())
    return with_lag_df.groupBy(*FILE_KEY_COLUMNS).agg(
        expr("count(*) AS trips"),
        expr("count_if(months_late > 0) AS early_rows"),
        expr("count_if(months_late < 0) AS future_rows"),
        expr("count_if(months_late IS NULL) AS undated_rows"),
        *_control_total_exprs(),
    )


def reissued_month_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert later yellow fleet deliveries into the trip store and report the action taken for each month."""
    data = open_data(spark, data_dir)
    original_df = data.trips(["yellow"])
    store = open_trip_store(spark, output_dir)
    store.merge(original_df)
    store.merge(fill_missing_surcharge(data.deliveries()))

    yellow_df = store.read().filter("fleet = 'yellow'")
    current_totals_df = yellow_df.groupBy(*FILE_KEY_COLUMNS, "delivered_at").agg(
        expr("count(*) AS trips"), *_control_total_exprs()
    )
    original_counts_df = quality.count_trips_per_file(original_df).withColumnRenamed(
        "trips", "trips_before"
    )
    return current_totals_df.join(
        original_counts_df, list(FILE_KEY_COLUMNS), "left"
    ).selectExpr(
        *FILE_PERIOD_SCHEMA,
        "IF(delivered_at IS NULL, 'kept', IF(trips_before > 0, 'replaced', 'inserted')) AS action",
        "delivered_at",
        "zeroifnull(trips_before) AS trips_before",
        "trips",
        "fare_sum",
        "surcharge_sum",
    )


def _replace_totals(
    store: MonthStore, totals_df: DataFrame, versions: list[MonthVersion]
) -> None:
    repartitioned_df = totals_df.repartition(
        store.spark.sparkContext.defaultParallelism, *FILE_KEY_COLUMNS
    )  # One file per month
    store.replace(repartitioned_df, versions)


def add_published_totals(
    store: MonthStore, trips: DataFrame, zone: LocationSet, config: AuditConfig
) -> None:
    """Insert daily totals for the original version of each monthly file not yet in `store`."""
    pending_versions = store.due_among(trips)
    totals_df = revenue.compute_daily_file_totals(
        trips.filter(in_versions(pending_versions)), zone, config
    )
    _replace_totals(
        store,
        totals_df.withColumns(
            {"trips_before": totals_df["trips"], "revenue_before": totals_df["revenue"]}
        ),
        pending_versions,
    )


def upsert_reissued_totals(
    store: MonthStore, deliveries_df: DataFrame, zone: LocationSet, config: AuditConfig
) -> None:
    """Upsert totals for each delivery newer than the stored version, preserving the month's original totals."""
    pending_versions = store.due_among(deliveries_df)
    totals_df = revenue.compute_daily_file_totals(
        deliveries_df.filter(in_versions(pending_versions)), zone, config
    )
    superseded_df = store.read().filter(
        in_months(version.month for version in pending_versions)
    )
    original_totals_df = superseded_df.filter("trips_before > 0").drop(
        "trips", "revenue"
    )
    _replace_totals(
        store, union_by_name([original_totals_df, totals_df]), pending_versions
    )


def daily_totals_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Incrementally refresh daily trip and revenue totals, and return them before and after applying deliveries.

    Totals are keyed by monthly file and date, so a delivery replaces only its own file's contribution
    to each date, including dates outside the file's month. Trips from files that are already aggregated
    are not reread. Totals stored with a different toll start date or zone are recomputed.
    """
    data = open_data(spark, data_dir, config).as_first_published()
    output_path = output_dir or generate_output_path(spark, "totals")
    params_hash = hash_parameters(config.toll_start, data.zone.fingerprint())
    store = MonthStore(
        spark,
        f"{output_path}/daily_totals",
        {"date": "date", **DAILY_TOTALS_SCHEMA},
        "trips",
        params_hash,
    )
    add_published_totals(store, data.trips(), data.zone, config)
    upsert_reissued_totals(store, data.deliveries(), data.zone, config)
    return (
        store.read()
        .groupBy("date")
        .agg(*(sum_or_zero(name).alias(name) for name in DAILY_TOTALS_SCHEMA))
    )
