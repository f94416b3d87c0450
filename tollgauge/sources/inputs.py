"""Load the audit's inputs from a directory of tables or of downloaded monthly files."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import cached_property, lru_cache

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tollgauge.config import DEFAULT_ZONE_IDS, DEFAULT_CONFIG, FLEETS, AuditConfig
from tollgauge.sources import files, monthly_files
from tollgauge.sources.formats import scan_csv, scan_csv_text
from tollgauge.sources.layouts import (
    Layout,
    LayoutError,
    union_layouts,
    to_canonical_trips,
    validate_layout,
    conform_to_schema,
    fill_missing_surcharge,
    union_by_name,
)
from tollgauge.sources.locations import LocationSet
from tollgauge.sources.month_store import (
    MonthVersion,
    in_versions,
    in_months,
    get_latest_versions,
)
from tollgauge.sources.schemas import (
    OPTIONAL_COLUMNS,
    TABLE_SCHEMAS,
    WEATHER_SCHEMA,
    create_null_df,
    to_ddl,
)
from tollgauge.sources.weather_payloads import (
    get_latest_readings,
    parse_weather_payloads,
)

log = logging.getLogger(__name__)

LEGACY_TABLE = "yellow_legacy"
REISSUES_TABLE = "yellow_reissues"


@lru_cache(maxsize=64)
def _read_column_names(
    spark: SparkSession, path: str, version: object
) -> frozenset[str]:
    """Return a table's lowercase column names, cached per `version`. Empty if the directory has no files yet."""
    try:
        return frozenset(name.lower() for name in spark.read.parquet(path).columns)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return frozenset()


class AuditData:
    """An input directory with one `NAME.parquet` per table, each a single file or a directory of files.

    Trip tables that are partitioned by `src_year` and `src_month` support partition pruning on those columns.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
    ):
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")
        self.config = config

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def has(self, name: str) -> bool:
        """Return whether a table exists."""
        return files.exists(self.spark, self.path(name))

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        self.check_columns(name)
        return self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
            self.path(name)
        )

    def check_columns(self, name: str) -> None:
        """Raise `LayoutError` if a table is missing a required column, and warn about missing optional columns.

        With a declared schema, a missing column would be read as null and silently produce a result of zero.
        """
        if not self.has(name):
            raise FileNotFoundError(f"There is no table {self.path(name)}")
        source_columns = _read_column_names(
            self.spark,
            self.path(name),
            files.get_file_version(self.spark, self.path(name)),
        )
        missing_columns = (
            TABLE_SCHEMAS[name].keys() - source_columns if source_columns else set()
        )
        if missing_required := missing_columns - OPTIONAL_COLUMNS:
            raise LayoutError(
                f"{self.path(name)} lacks {', '.join(sorted(missing_required))}"
            )
        if missing_columns:
            log.warning(
                "%s lacks %s, which will read as null",
                self.path(name),
                ", ".join(sorted(missing_columns)),
            )

    def locations(self) -> DataFrame:
        """Each location's borough and name, from their table or else from the published `*zone_lookup.csv`."""
        csv_paths = (
            []
            if self.has("zone_lookup")
            else files.glob(self.spark, f"{self.folder}/*zone_lookup.csv")
        )
        if not csv_paths:
            return self.table("zone_lookup")
        lookup_df = scan_csv_text(
            self.spark, files.literal(csv_paths[0])
        ).withColumnRenamed("zone", "zone_name")
        if missing_columns := TABLE_SCHEMAS["zone_lookup"].keys() - {
            name.lower() for name in lookup_df.columns
        }:
            raise LayoutError(
                f"{csv_paths[0]} lacks {', '.join(sorted(missing_columns))}"
            )
        return conform_to_schema(lookup_df, TABLE_SCHEMAS["zone_lookup"], strict=True)

    def _declared_trips(self, fleet: str) -> DataFrame:
        return self.table(f"{fleet}_trips")

    def raw_trips(self, fleet: str) -> DataFrame:
        """Read a fleet's current files with all their source columns and types."""
        return self.spark.read.parquet(self.path(f"{fleet}_trips"))

    def layouts(self) -> list[Layout]:
        """Return every source layout as stored, including the legacy one."""
        legacy_layouts = (
            [Layout("yellow", self.spark.read.parquet(self.path(LEGACY_TABLE)))]
            if self.has(LEGACY_TABLE)
            else []
        )
        return legacy_layouts + [
            Layout(fleet, self.raw_trips(fleet)) for fleet in FLEETS
        ]

    def trips_as_recorded(
        self, fleets: Sequence[str] = FLEETS, legacy: bool = False
    ) -> DataFrame:
        """Return trips with canonical column names, preserving null surcharges."""
        layouts = [Layout(fleet, self._declared_trips(fleet)) for fleet in fleets]
        if legacy and "yellow" in fleets and self.has(LEGACY_TABLE):
            layouts.append(Layout("yellow", self.table(LEGACY_TABLE)))
        return union_layouts(layouts)

    def trips(self, fleets: Sequence[str] = FLEETS, legacy: bool = False) -> DataFrame:
        """Return trips with canonical column names, filling null surcharges with 0."""
        return fill_missing_surcharge(self.trips_as_recorded(fleets, legacy))

    def deliveries(self) -> DataFrame:
        """Return the trips from reissued files as recorded, each with its `delivered_at`."""
        return to_canonical_trips(
            self.table(REISSUES_TABLE), "yellow", keep=["delivered_at"]
        )

    @cached_property
    def corrections(self) -> list[MonthVersion]:
        """The latest version of each reissued month."""
        return get_latest_versions(self.deliveries())

    def as_first_published(self) -> AuditData:
        """Return the same inputs without corrections, for jobs that apply or compare reissues themselves."""
        return self

    @cached_property
    def zone(self) -> LocationSet:
        """The toll zone from the configuration, the `toll_zone` table or the default, in order of precedence."""
        if self.config.zone_ids is not None:
            return LocationSet(self.config.zone_ids)
        if self.has("toll_zone"):
            return LocationSet.from_table(self.table("toll_zone"))
        log.warning(
            "Neither the configuration nor %s names the toll zone; using the default one",
            self.folder,
        )
        return LocationSet(DEFAULT_ZONE_IDS)

    def has_weather(self) -> bool:
        """Return whether any source is available for `weather`."""
        return (
            bool(self.config.weather_store)
            or self._has_cached_weather()
            or self.has("weather_payloads")
        )

    def weather(self) -> DataFrame:
        """Read precipitation in mm per `date` from the configured store, the cache or saved payloads, in order of precedence."""
        if store_path := self.config.weather_store:
            return (
                self.spark.read.schema(to_ddl(WEATHER_SCHEMA))
                .parquet(f"{store_path}/weather_cache")
                .select(*WEATHER_SCHEMA)
            )
        if self._has_cached_weather():
            return self.cached_weather()
        if not self.has("weather_payloads"):
            raise FileNotFoundError(f"There is no weather in {self.folder}")
        readings = parse_weather_payloads(self.table("weather_payloads")).dropna(
            subset=["precipitation"]
        )
        return get_latest_readings(readings).select(*WEATHER_SCHEMA)

    def cached_weather(self) -> DataFrame:
        """Read the input weather cache from its table, falling back to `weather*.csv`. Empty if neither exists."""
        if self.has("weather_cache"):
            return self.table("weather_cache").toDF(*WEATHER_SCHEMA)
        if self._has_cached_weather():
            return scan_csv(self.spark, f"{self.folder}/weather*.csv", WEATHER_SCHEMA)
        return create_null_df(self.spark, WEATHER_SCHEMA)

    def _has_cached_weather(self) -> bool:
        return self.has("weather_cache") or bool(
            files.glob(self.spark, f"{self.folder}/weather*.csv")
        )

    def listing(self) -> DataFrame:
        """Return the relative `file_path` and the `size_bytes` of each downloaded file."""
        return self.table("landing_files")


class CorrectedData(AuditData):
    """A directory of tables in which each month's latest reissue replaces that month's file, or adds it if missing."""

    def _declared_trips(self, fleet: str) -> DataFrame:
        return self._corrected(super()._declared_trips(fleet), fleet)

    def raw_trips(self, fleet: str) -> DataFrame:
        return self._corrected(super().raw_trips(fleet), fleet)

    def as_first_published(self) -> AuditData:
        return AuditData(self.spark, self.folder, self.config)

    def _corrected(self, original_df: DataFrame, fleet: str) -> DataFrame:
        latest_versions = [
            version for version in self.corrections if version.month.fleet == fleet
        ]
        if not latest_versions:
            return original_df
        unchanged_df = original_df.withColumn("fleet", lit(fleet)).filter(
            ~in_months(version.month for version in latest_versions)
        )
        reissued_df = (
            self.table(REISSUES_TABLE)
            .withColumn("fleet", lit(fleet))
            .filter(in_versions(latest_versions))
        )
        return union_by_name([unchanged_df, reissued_df]).select(*original_df.columns)


class DownloadedData(AuditData):
    """An input directory with monthly trip files under `{year}/{fleet}/` and other tables at the top level.

    With `need_months`, a file with no month in its name is rejected before any trips are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        config: AuditConfig = DEFAULT_CONFIG,
        need_months: bool = False,
    ):
        super().__init__(spark, data_dir, config)
        self._need_months = need_months

    @cached_property
    def _layouts(self) -> list[Layout]:
        return monthly_files.scan_layouts(
            self.spark, self.folder, self.config.min_file_bytes, self._need_months
        )

    def layouts(self) -> list[Layout]:
        return self._layouts

    def raw_trips(self, fleet: str) -> DataFrame:
        return monthly_files.scan_union_by_name(self.spark, self._layouts, fleet)

    def trips_as_recorded(
        self, fleets: Sequence[str] = FLEETS, legacy: bool = False
    ) -> DataFrame:
        for layout in self._layouts:
            if layout.fleet in fleets:
                validate_layout(layout.renamed().rows, allow_text=True)
        return union_layouts(Layout(fleet, self.raw_trips(fleet)) for fleet in fleets)

    def listing(self) -> DataFrame:
        paths = monthly_files.list_monthly_paths(self.spark, self.folder)
        file_metadata = {
            "file_path": pa.array(
                ["/".join(path.split("/")[-3:]) for path in paths], pa.string()
            ),
            "size_bytes": pa.array(
                [files.size(self.spark, path) for path in paths], pa.int64()
            ),
        }
        return self.spark.createDataFrame(pa.table(file_metadata))


def open_data(
    spark: SparkSession, data_dir: str, config: AuditConfig = DEFAULT_CONFIG
) -> AuditData:
    """Open `data_dir` as a directory of tables, or as downloads if it has monthly files and no `yellow_trips` table."""
    data = AuditData(spark, data_dir, config)
    if data.has("yellow_trips") or not monthly_files.list_monthly_paths(
        spark, data.folder
    ):
        return (
            CorrectedData(spark, data_dir, config) if config.use_corrections else data
        )
    if config.use_corrections:
        raise ValueError(
            "use_corrections needs a folder of tables; in a download folder, replace the monthly file"
        )
    return DownloadedData(spark, data_dir, config)
