"""Pre-aggregated table that lets a dashboard filter, roll up and export audit measures without scanning trips."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.operators.drilldown import DIMENSIONS, MEASURES, aggregate_measures
from tollgauge.sources import files
from tollgauge.sources.dated_table import MonthPartitionedTable
from tollgauge.sources.inputs import open_data
from tollgauge.workspace import generate_output_path


def _open_drilldown_table(
    spark: SparkSession, output_dir: str
) -> MonthPartitionedTable:
    return MonthPartitionedTable(
        spark, f"{output_dir}/drilldown", DIMENSIONS | MEASURES, dated_by="date"
    )


def dashboard_drilldown(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: AuditConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write the audit measures by date and pickup location for a dashboard to filter, roll up and export."""
    data = open_data(spark, data_dir, config)
    output_path = output_dir or generate_output_path(spark, "drilldown")
    _open_drilldown_table(spark, output_path).overwrite(
        aggregate_measures(data.trips(), data.zone, config)
    )
    return read_selection(spark, output_path)


def read_selection(
    spark: SparkSession,
    output_dir: str,
    first: date | None = None,
    last: date | None = None,
    locations: Collection[int | None] | None = None,
) -> DataFrame:
    """Read the `dashboard_drilldown` rows dated `first` to `last` (inclusive) for the given pickup `locations`.

    Month partitions outside the range are pruned. Setting either bound excludes rows with a null date, and None in
    `locations` matches a null pickup location. Use `roll_up` to aggregate the result and `export_csv` to export it.
    """
    table = _open_drilldown_table(spark, output_dir)
    if not files.exists(spark, f"{table.path}/_SUCCESS"):
        raise FileNotFoundError(f"There is no finished drilldown in {output_dir}")
    measures = table.read(first, last)
    if locations is None:
        return measures
    in_locations = col("pickup_loc").isin(
        [location for location in locations if location is not None]
    )
    return measures.filter(
        in_locations | isnull("pickup_loc") if None in locations else in_locations
    )
