"""A Parquet table that is loaded and corrected by overwriting whole monthly partitions."""

from __future__ import annotations

import hashlib
import json
import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from datetime import datetime
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tollgauge.functions.clock import timestamp_ntz_lit
from tollgauge.functions.rules import any_of, from_year
from tollgauge.sources import files
from tollgauge.sources.formats import sink_parquet
from tollgauge.sources.layouts import conform_to_schema
from tollgauge.sources.schemas import (
    FILE_KEY_COLUMNS,
    FILE_PERIOD_SCHEMA,
    TRIP_SCHEMA,
    Schema,
    create_null_df,
    to_ddl,
)

log = logging.getLogger(__name__)

PARTITION_SCHEMA: Schema = {"src_year": "int", "fleet": "string", "src_month": "int"}
STORED_TRIP_SCHEMA: Schema = {
    **TRIP_SCHEMA,
    "delivered_at": "timestamp_ntz",
    "donor_year": "int",
}


class ReconciliationError(RuntimeError):
    """Raised when the written trip count does not match the source trip count."""


class MonthKey(NamedTuple):
    """The key that identifies one fleet's monthly file."""

    fleet: str
    year: int
    month: int

    def __str__(self) -> str:
        return f"{self.fleet} {self.year}-{self.month:02d}"


class MonthVersion(NamedTuple):
    """One version of a monthly file. The original version has no `delivered_at`.

    If the stored data depends on parameters, `basis` holds their hash from `hash_parameters`.
    """

    month: MonthKey
    trips: int | None = None
    delivered_at: datetime | None = None
    imputed: bool = False
    basis: str | None = None

    @property
    def rank(self) -> tuple[bool, datetime]:
        """Precedence key: published versions rank above imputed ones, then later deliveries above earlier ones."""
        return not self.imputed, self.delivered_at or datetime.min

    def supersedes(self, stored: MonthVersion) -> bool:
        """Return whether this version ranks above `stored`, or both are imputed with different parameters."""
        return self.rank > stored.rank or (
            self.imputed and stored.imputed and self.basis != stored.basis
        )

    def to_json(self) -> str:
        """Serialize this version as one JSON line of the store's manifest."""
        return json.dumps(self._asdict(), default=datetime.isoformat)

    @classmethod
    def from_json(cls, line: str) -> MonthVersion:
        """Parse a manifest line produced by `to_json`."""
        entry = json.loads(line)
        delivered_at = entry["delivered_at"] and datetime.fromisoformat(
            entry["delivered_at"]
        )
        return cls(
            MonthKey(*entry["month"]),
            entry["trips"],
            delivered_at,
            entry["imputed"],
            entry.get("basis"),
        )


def hash_parameters(*parameters: object) -> str:
    """Return a short hash of the parameters used to compute a stored result."""
    return hashlib.sha256(json.dumps(parameters, default=str).encode()).hexdigest()[:16]


def get_latest_versions(trips: DataFrame) -> list[MonthVersion]:
    """Return the latest version of each monthly file in `trips`, oldest month first.

    Reads only the file metadata columns and collects only one row per fleet and month to the driver.
    """
    delivered_at_expr = (
        "delivered_at"
        if "delivered_at" in trips.columns
        else "CAST(NULL AS TIMESTAMP_NTZ)"
    )
    counts = trips.groupBy(
        *FILE_KEY_COLUMNS, expr(f"{delivered_at_expr} AS delivered_at")
    ).count()
    latest = counts.groupBy(*PARTITION_SCHEMA).agg(
        expr("max(struct(delivered_at, count))")
    )
    return [
        MonthVersion(MonthKey(fleet, year, month), count, delivered_at)
        for year, fleet, month, (delivered_at, count) in sorted(
            latest.collect(), key=attrgetter(*FILE_PERIOD_SCHEMA, "fleet")
        )
    ]


def in_months(months: Iterable[MonthKey]) -> Column:
    """Build a predicate for the given months that supports partition and row group pruning."""
    months_by_fleet_year = defaultdict(list)
    for fleet, year, month in months:
        months_by_fleet_year[fleet, year].append(month)
    return any_of(
        (col("fleet") == fleet) & from_year(year) & col("src_month").isin(month_numbers)
        for (fleet, year), month_numbers in months_by_fleet_year.items()
    )


def in_versions(versions: Iterable[MonthVersion]) -> Column:
    """Build a predicate that matches rows from any of the given versions."""
    months_by_delivery = defaultdict(list)
    for version in versions:
        months_by_delivery[version.delivered_at].append(version.month)
    original_filter = in_months(months_by_delivery.pop(None, []))
    reissue_filters = (
        in_months(months) & (col("delivered_at") == timestamp_ntz_lit(ts))
        for ts, months in months_by_delivery.items()
    )
    return any_of([original_filter, *reissue_filters])


class MonthStore:
    """A plain Parquet table, partitioned by year, fleet and month, with a manifest of committed months.

    A month is added to the manifest only after its rows are written and counted, and is removed while
    it is being replaced. Partial output from an interrupted run is therefore hidden from `read` and
    overwritten by the next run. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Schema = STORED_TRIP_SCHEMA,
        trips_per_row: str = "1",
        basis: str | None = None,
    ):
        """For an aggregate table, pass the count column as `trips_per_row` and the parameter hash as `basis`.

        When `basis` is set, months stored with a different hash are treated as missing.
        """
        self.spark = spark
        self.path = path
        self.schema = {**columns, **PARTITION_SCHEMA}
        self._trips_per_row = trips_per_row
        self._basis = basis

    def finished(self) -> dict[MonthKey, MonthVersion]:
        """Return the committed version of each month from the latest manifest."""
        manifests = self._lists()
        lines = (
            files.read_text(self.spark, manifests[-1]).splitlines() if manifests else []
        )
        versions = map(MonthVersion.from_json, lines)
        return {
            version.month: version
            for version in versions
            if self._basis in (None, version.basis)
        }

    def due(self, versions: Iterable[MonthVersion]) -> list[MonthVersion]:
        """Return the pending versions: those that add a month or supersede a stored version."""
        stored = self.finished()
        return [
            version
            for version in versions
            if version.month not in stored or version.supersedes(stored[version.month])
        ]

    def due_among(self, trips: DataFrame) -> list[MonthVersion]:
        """Return the pending versions in `trips`. Files that are already stored are filtered out at the scan."""
        stored = [
            version for version in self.finished().values() if not version.imputed
        ]
        if "delivered_at" in trips.columns:
            is_stored = in_versions(
                version for version in stored if version.delivered_at
            )
        else:
            is_stored = in_months(version.month for version in stored)
        return self.due(get_latest_versions(trips.filter(~is_stored)))

    def read(self) -> DataFrame:
        """Read the rows of all committed months."""
        return self._scan(
            month for month, version in self.finished().items() if version.trips
        )

    def replace(self, rows: DataFrame, versions: Sequence[MonthVersion]) -> None:
        """Overwrite the partitions for `versions` with `rows`, leaving other partitions unchanged."""
        if not versions:
            return
        months = {version.month for version in versions}
        stored = self.finished()
        unchanged = [
            version for month, version in stored.items() if month not in months
        ]
        if len(unchanged) < len(stored):
            self._record(unchanged)
        previous_files = {
            version.month: self._files(version.month)
            for version in versions
            if not version.trips
        }
        sink_parquet(
            conform_to_schema(rows, self.schema),
            self.path,
            list(PARTITION_SCHEMA),
            keep_other_partitions=True,
        )
        # A partition that received no rows keeps its old files, so exclude it from the reconciliation counts.
        unwritten = {
            month
            for month, paths in previous_files.items()
            if paths == self._files(month)
        }
        self._record(unchanged + self._reconciled(versions, months - unwritten))
        log.info(
            "Stored %s in %s",
            ", ".join(str(version.month) for version in versions),
            self.path,
        )

    def merge(
        self, trips: DataFrame, max_months: int | None = None
    ) -> list[MonthVersion]:
        """Write each month of `trips` that is new or supersedes a stored version, and return the versions written.

        `max_months` limits the call to that many months, oldest first. The next call resumes from there.
        """
        pending = self.due_among(trips)[:max_months]
        self.replace(trips.filter(in_versions(pending)), pending)
        return pending

    def _scan(self, months: Iterable[MonthKey]) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_null_df(self.spark, self.schema)
        return (
            self.spark.read.schema(to_ddl(self.schema))
            .parquet(self.path)
            .filter(in_months(months))
        )

    def _files(self, month: MonthKey) -> list[str]:
        partition_dir = f"{self.path}/src_year={month.year}/fleet={month.fleet}/src_month={month.month}"
        return files.glob(self.spark, f"{partition_dir}/*.parquet")

    def _reconciled(
        self, versions: Sequence[MonthVersion], written_months: Iterable[MonthKey]
    ) -> list[MonthVersion]:
        totals = (
            self._scan(written_months)
            .groupBy(*FILE_KEY_COLUMNS)
            .agg(expr(f"sum({self._trips_per_row})"))
        )
        counts = defaultdict(
            int, {MonthKey(*key): count for *key, count in totals.collect()}
        )
        for month, expected, *_ in versions:
            if expected is not None and counts[month] != expected:
                raise ReconciliationError(
                    f"{month} has {expected} trips, but {counts[month]} were stored"
                )
        return [
            version._replace(
                trips=counts[version.month], basis=self._basis or version.basis
            )
            for version in versions
        ]

    def _lists(self) -> list[str]:
        return files.glob(self.spark, f"{self.path}/_finished/*.json")

    def _record(self, versions: Sequence[MonthVersion]) -> None:
        manifests = self._lists()
        next_id = (
            int(manifests[-1].rpartition("/")[2].removesuffix(".json")) + 1
            if manifests
            else 1
        )
        text = "\n".join(version.to_json() for version in versions)
        files.create_text_atomically(
            self.spark, f"{self.path}/_finished/{next_id:08d}.json", text
        )
