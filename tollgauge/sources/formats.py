"""CSV and Parquet readers and writers, configured for lossless round trips."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tollgauge.sources.schemas import Schema, to_ddl

# Spark's default format would truncate timestamps to milliseconds.
CSV_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

# Exceptions raised when reading a missing or corrupt file.
READ_ERRORS = (FileNotFoundError, PySparkException, Py4JJavaError)


def build_overwrite_writer(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> DataFrameWriter:
    """Build an overwrite-mode writer that creates a `_SUCCESS` marker, regardless of cluster defaults."""
    options = {
        "partitionOverwriteMode": "dynamic" if keep_other_partitions else "static",
        "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    }
    return rows.write.mode("overwrite").options(**options).partitionBy(*partition_by)


def sink_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> None:
    """Overwrite a Parquet table, or only the partitions present in `rows` if `keep_other_partitions` is set."""
    build_overwrite_writer(rows, partition_by, keep_other_partitions).parquet(path)


def stored(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite a Parquet table and read it back, preserving the column order."""
    sink_parquet(rows, path, partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*rows.columns)
    )


def count_parquet_rows(spark: SparkSession, path: str) -> int:
    """Count the rows in a Parquet table from its file footers, without scanning the data."""
    # Aggregate pushdown requires the DataSource V2 reader. A separate session avoids changing the caller's readers.
    footer_session = spark.newSession()
    for conf_key, value in (
        spark.conf.getAll.items() - footer_session.conf.getAll.items()
    ):
        # A session reused by getOrCreate may list cluster-level configs, which have no effect and cannot be set at runtime.
        with suppress(AnalysisException):
            footer_session.conf.set(conf_key, value)
    footer_session.conf.set("spark.sql.sources.useV1SourceList", "")
    footer_session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return footer_session.read.schema(StructType()).parquet(path).count()


def _write_csv(writer: DataFrameWriter, path: str) -> None:
    csv_writer = writer.option("timestampNTZFormat", CSV_TIME_FORMAT)
    csv_writer.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def sink_csv(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> None:
    """Overwrite a directory of CSV files with headers, or only the partitions in `rows` if `keep_other_partitions` is set."""
    _write_csv(build_overwrite_writer(rows, partition_by, keep_other_partitions), path)


def export_csv(rows: DataFrame, path: str) -> None:
    """Write a new directory of CSV files with headers. If `path` already exists, fail without modifying it."""
    _write_csv(rows.write, path)


def scan_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a lookup CSV with a header, keeping each field as a raw string. Empty fields are null.

    Fields may span lines, so each file is read by a single task.
    """
    return spark.read.csv(
        path, header=True, escape='"', multiLine=True, mode="FAILFAST"
    )


def scan_csv(spark: SparkSession, path: str, schema: Schema | None = None) -> DataFrame:
    """Read CSV with a header, failing on a header mismatch or a malformed line.

    Without a schema the types are inferred, at the cost of an extra pass.
    """
    reader = (
        spark.read.schema(to_ddl(schema))
        if schema
        else spark.read.option("inferSchema", True)
    )
    return reader.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
