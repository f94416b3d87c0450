"""Storage for the result files written by the audit and read by reports and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tollgauge.config import DEFAULT_CONFIG, AuditConfig
from tollgauge.sources import files
from tollgauge.sources.formats import build_overwrite_writer, scan_csv, sink_csv
from tollgauge.sources.schemas import (
    TRIP_SCHEMA,
    WEATHER_SCHEMA,
    Schema,
    create_null_df,
    to_ddl,
)

ELASTICITY_LABELS = ("Correlation", "Slope")

_INPUT_REPORT_TABLES = {"source_gaps", "export_outcomes"}
_PARTITION_COLUMNS = {"velocity_grid": ("src_year",)}


def _build_csv_schemas(config: AuditConfig) -> dict[str, Schema]:
    return {
        "source_gaps": {
            "file_path": "string",
            "size_bytes": "bigint",
            "status": "string",
            "for_analysis": "boolean",
        },
        "export_outcomes": {
            "src_year": "int",
            "fleet": "string",
            "trips": "bigint",
            "fault": "string",
        },
        "ghost_trip_audit": {
            **TRIP_SCHEMA,
            "duration_min": "bigint",
            "speed_mph": "double",
            "fraud_flag": "string",
        },
        "top_leakage": {
            "position": "int",
            "pickup_loc": "bigint",
            "total_trips": "bigint",
            "compliant_trips": "bigint",
            "compliance_rate": "double",
            "leakage_rate": "double",
        },
        "velocity_grid": {
            "src_year": "int",
            "dow": "int",
            "hour": "int",
            "trips": "bigint",
            "avg_speed": "double",
        },
        "border_effect": {
            "location_id": "bigint",
            **{f"count_{year}": "bigint" for year in config.years},
            "diff": "bigint",
            "pct_change": "double",
        },
        "daily_trips": {"date": "date", "trips": "bigint"},
        "monthly_tips": {
            "month": "int",
            "avg_surcharge": "double",
            "avg_tip_pct": "double",
        },
        "weather": WEATHER_SCHEMA,
    }


def _summary_metrics_schema(config: AuditConfig) -> Schema:
    return {
        f"revenue_{config.after_year}": "double",
        **{f"q1_{year}_vol": "bigint" for year in config.years},
        "q1_pct_change": "double",
        "ghost_count": "bigint",
    }


class ResultStore:
    """Stores result tables as CSV, the summary record as JSON, and the elasticity as labelled text.

    Each result is a subdirectory that a new run overwrites. Incomplete writes are treated as missing,
    so partial output from an interrupted run is never mistaken for a complete result.
    """

    def __init__(
        self, spark: SparkSession, path: str, config: AuditConfig = DEFAULT_CONFIG
    ):
        self.spark = spark
        self.path = path
        self.config = config
        self._schemas = _build_csv_schemas(config)

    def has(self, name: str) -> bool:
        """Return whether a result was fully written and has not since been marked as stale."""
        result_dir = f"{self.path}/{name}"
        return files.exists(self.spark, f"{result_dir}/_SUCCESS") and not files.exists(
            self.spark, f"{result_dir}/_STALE"
        )

    def mark_stale(self, *names: str) -> None:
        """Mark the named results as stale, defaulting to all results except the input reports.

        Stale results keep their files but are treated as missing until they are rewritten.
        """
        for name in (
            names or {*self._schemas, "summary", "elasticity"} - _INPUT_REPORT_TABLES
        ):
            if self.has(name):
                files.create_text_atomically(self.spark, f"{self.path}/{name}/_STALE")

    def _finished(self, name: str) -> str:
        if not self.has(name):
            raise FileNotFoundError(f"There is no finished {name} in {self.path}")
        return f"{self.path}/{name}"

    def sink_table(self, name: str, rows: DataFrame) -> None:
        """Overwrite the named CSV table."""
        sink_csv(
            rows.selectExpr(*self._schemas[name]),
            f"{self.path}/{name}",
            _PARTITION_COLUMNS.get(name, ()),
        )

    def scan_table(self, name: str) -> DataFrame:
        """Read the named CSV table with its declared schema."""
        return scan_csv(
            self.spark, self._finished(name), self._schemas[name]
        ).selectExpr(*self._schemas[name])

    def sink_summary_json(self, summary: DataFrame) -> None:
        """Overwrite the one-row summary."""
        build_overwrite_writer(summary).json(
            f"{self.path}/summary", ignoreNullFields=False
        )

    def scan_summary_json(self) -> DataFrame:
        """Read the summary, defaulting missing metrics to 0 and a missing vendor list to an empty array."""
        metrics_schema = _summary_metrics_schema(self.config)
        schema = {
            **metrics_schema,
            "suspicious_vendors": "array<struct<vendor_id: bigint, ghost_count: bigint>>",
        }
        summary = self.spark.read.json(
            self._finished("summary"), to_ddl(schema), mode="FAILFAST"
        )
        return summary.selectExpr(
            *(f"zeroifnull({name}) AS {name}" for name in metrics_schema),
            "coalesce(suspicious_vendors, array()) AS suspicious_vendors",
        )

    def sink_elasticity_text(self, elasticity: DataFrame) -> None:
        """Overwrite the elasticity result with `Label: value` lines. An empty DataFrame writes no lines."""
        line_exprs = (
            f"'{label}: ' || coalesce(string({label.lower()}), 'undefined')"
            for label in ELASTICITY_LABELS
        )
        build_overwrite_writer(
            elasticity.selectExpr(f"explode(array({', '.join(line_exprs)}))")
        ).text(f"{self.path}/elasticity")

    def scan_elasticity_text(self) -> DataFrame:
        """Parse each non-blank line into `label` and `value`. Return an empty DataFrame if the result is missing."""
        if not self.has("elasticity"):
            return create_null_df(self.spark, {"label": "string", "value": "double"})
        lines = self.spark.read.text(self._finished("elasticity")).filter(
            col("value").rlike(r"\S")
        )
        return lines.selectExpr(
            "trim(split_part(value, ':', 1)) AS label",
            "try_cast(split_part(value, ':', 2) AS DOUBLE) AS value",
        )
