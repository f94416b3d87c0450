"""Readers for raw trip data, published as one Parquet file per month under `{year}/{fleet}/`.

A month that is too large for one file may be a directory of part files with the same name.
"""

from __future__ import annotations

import logging
import re
from collections import defaultdict
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, raise_error
from pyspark.sql.types import StructType

from tollgauge.config import FLEETS
from tollgauge.sources import files
from tollgauge.sources.formats import READ_ERRORS
from tollgauge.sources.layouts import (
    Layout,
    LayoutError,
    conform_to_schema,
    get_time_columns,
    union_by_name,
)
from tollgauge.sources.schemas import TABLE_SCHEMAS, create_null_df
from tollgauge.workspace import run_concurrently

log = logging.getLogger(__name__)

# Path template for a published monthly file. The arguments are year, fleet and month number.
PATH_FORMAT = "%1$d/%2$s/%2$s_tripdata_%1$d-%3$02d.parquet"

PARQUET_GLOB = "*.[pP][aA][rR][qQ][uU][eE][tT]"

# Match the month after a year in the file name, falling back to the first number in the name.
MONTH_PATTERNS = (
    r"(?<!\d)\d{4}[-_. ]?(0?[1-9]|1[0-2])(?!\d)",
    r"^\D*(0[1-9]|1[0-2])(?!\d)",
)


def scan_parquet(
    spark: SparkSession, *paths: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet files or directories, ignoring files without a `.parquet` extension."""
    reader = spark.read.option("pathGlobFilter", PARQUET_GLOB)
    return (reader.schema(schema) if schema else reader).parquet(*paths)


def list_monthly_paths(spark: SparkSession, root: str) -> list[str]:
    """List all Parquet files in the year and fleet directories under `root`, regardless of base name."""
    return files.glob(
        spark, f"{root}/{'[0-9]' * 4}/{{{','.join(FLEETS)}}}/{PARQUET_GLOB}"
    )


def _parse_month(file_name: str) -> int | None:
    return next(
        (
            int(match[1])
            for pattern in MONTH_PATTERNS
            if (match := re.search(pattern, file_name))
        ),
        None,
    )


def _unknown_month_error_expr(path: str, require_months: bool) -> Column:
    """Return a `src_month` expression that fails when evaluated. Spark prunes it from jobs that do not read it."""
    message = f"The name of {path} does not tell its month"
    if require_months:
        raise LayoutError(message)
    return raise_error(message).cast("int")


def _read_file_schema(
    footer_session: SparkSession, path: str, min_bytes: int
) -> StructType | None:
    try:
        return scan_parquet(footer_session, files.literal(path)).schema
    except READ_ERRORS as error:
        if files.size(footer_session, path) <= min_bytes:
            log.warning("Passing over %s, which is the stub of a failed download", path)
            return None
        if path.rpartition("/")[2].startswith(("_", ".")):
            raise LayoutError(
                f"Rename {path}: Spark reads no file whose name begins with '_' or '.'"
            ) from error
        raise


def scan_layouts(
    spark: SparkSession, root: str, min_bytes: int, require_months: bool = False
) -> list[Layout]:
    """Return one lazy scan for each combination of fleet, year, month and file schema under `root`.

    Spark's schema merging cannot combine integers with doubles or nanoseconds with microseconds, so each
    file's footer is read. Year and fleet come from the directories, and the month from the file name. They are
    added to each scan as literals, so a filter on them prunes the other files from the plan.

    An unreadable file is skipped if its size is at most `min_bytes`, and raises an error otherwise. A file
    with no month in its name is still read, but its month is never inferred: any job that uses the month
    fails. Set `require_months` to raise that error immediately.
    """
    footer_session = spark.newSession()
    footer_session.conf.set("spark.sql.legacy.parquet.nanosAsLong", "true")
    paths = list_monthly_paths(spark, root)
    schemas = run_concurrently(
        spark,
        *(
            partial(_read_file_schema, footer_session, path, min_bytes)
            for path in paths
        ),
    )

    paths_by_layout = defaultdict(list)
    for path, schema in zip(paths, schemas):
        if schema:
            *_, year, fleet, file_name = path.split("/")
            paths_by_layout[fleet, int(year), _parse_month(file_name), schema].append(
                path
            )

    layouts = []
    for (fleet, year, month, schema), layout_paths in paths_by_layout.items():
        period_cols = {
            "src_year": lit(year),
            "src_month": (
                lit(month)
                if month
                else _unknown_month_error_expr(layout_paths[0], require_months)
            ),
        }
        df = scan_parquet(spark, *map(files.literal, layout_paths), schema=schema)
        layouts.append(Layout(fleet, df.withColumns(period_cols)))
    return layouts


def scan_union_by_name(
    spark: SparkSession, layouts: list[Layout], fleet: str
) -> DataFrame:
    """Union a fleet's layouts by name, keeping every source column and lowercasing its name.

    Numeric columns are widened to a common type, and columns missing from a file are filled with nulls.
    """
    time_schema = dict.fromkeys(get_time_columns(fleet), "timestamp_ntz")
    aligned = [
        conform_to_schema(
            df,
            time_schema,
            keep=[
                name.lower() for name in df.columns if name.lower() not in time_schema
            ],
        )
        for layout_fleet, df in layouts
        if layout_fleet == fleet
    ]
    return union_by_name(
        [create_null_df(spark, TABLE_SCHEMAS[f"{fleet}_trips"]), *aligned]
    )
