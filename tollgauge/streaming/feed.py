"""Streaming sources for trip files, and fault-tolerant sinks for the results."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tollgauge.config import FLEETS
from tollgauge.sources import files
from tollgauge.sources.dated_table import (
    MergeStrategy,
    MonthPartitionedTable,
    upsert_by_key,
)
from tollgauge.sources.inputs import AuditData
from tollgauge.sources.layouts import Layout, union_layouts, fill_missing_surcharge
from tollgauge.sources.schemas import TABLE_SCHEMAS, to_ddl

# By default Spark ignores new files over a week older than the newest one, which could skip restored files.
MAX_FILE_AGE = "36500d"

MIN_STATE_PARTITIONS = 8


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming job.

    By default the job processes all available files and stops, which suits scheduled runs. With a
    `poll_every` interval, such as "5 minutes", it polls for new files until it is stopped.
    """

    max_bytes_per_batch: int = 2**40
    poll_every: str | None = None


AVAILABLE_NOW = TriggerConfig()


def _read_table_stream(data: AuditData, table: str, pace: TriggerConfig) -> DataFrame:
    data.check_columns(table)
    path = data.path(table)
    if files.is_file(data.spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, file_name = posixpath.split(path)
        path = f"{parent_dir}/{{{file_name}}}"
    reader = data.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[table]))
    return reader.options(
        maxBytesPerTrigger=pace.max_bytes_per_batch, maxFileAge=MAX_FILE_AGE
    ).parquet(path)


def read_trip_stream(
    data: AuditData, pace: TriggerConfig = AVAILABLE_NOW, fleets: Sequence[str] = FLEETS
) -> DataFrame:
    """Read the fleets' trip tables as a single stream with the schema of `AuditData.trips`."""
    if data.config.use_corrections:
        raise ValueError(
            "A stream takes files as they are first published, and cannot apply use_corrections"
        )
    return fill_missing_surcharge(
        union_layouts(
            Layout(fleet, _read_table_stream(data, f"{fleet}_trips", pace))
            for fleet in fleets
        )
    )


def start(
    writer: DataStreamWriter, table_path: str, pace: TriggerConfig
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint next to its table."""
    trigger = (
        {"processingTime": pace.poll_every}
        if pace.poll_every
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", f"{table_path}.checkpoint")
        .trigger(**trigger)
        .start()
    )


def append_exactly_once(
    rows: DataFrame, path: str, pace: TriggerConfig, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Append a stream to a Parquet table and return the table. The sink's metadata log hides uncommitted batches."""
    writer = (
        rows.writeStream.format("parquet")
        .partitionBy(*partition_by)
        .option("path", path)
    )
    start(writer, path, pace).awaitTermination()
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .selectExpr(*rows.columns)
    )


def store_batch(
    table: MonthPartitionedTable,
    combine: MergeStrategy,
    changes: DataFrame,
    batch_id: int,
) -> None:
    """Merge a micro-batch into a table idempotently. The first batch initializes the table."""
    if batch_id == 0:
        table.start(changes, combine)
    else:
        table.apply(changes, combine, batch_id)


@contextmanager
def _one_state_partition_per_core(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap shuffle partitions, since each state partition writes files in every micro-batch.

    A query started within this context keeps the capped value after the setting is restored.
    """
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(
        conf_key,
        min(
            int(original_value),
            max(spark.sparkContext.defaultParallelism, MIN_STATE_PARTITIONS),
        ),
    )
    try:
        yield
    finally:
        spark.conf.set(conf_key, original_value)


def upsert_aggregates(
    aggregates: DataFrame, path: str, keys: Sequence[str], pace: TriggerConfig
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into a table and return the table.

    The table is partitioned by the month of the first key column.
    """
    table = MonthPartitionedTable(
        aggregates.sparkSession, path, dict(aggregates.dtypes), dated_by=keys[0]
    )
    writer = aggregates.writeStream.outputMode("update").foreachBatch(
        partial(store_batch, table, upsert_by_key(*keys))
    )
    with _one_state_partition_per_core(aggregates.sparkSession):
        query = start(writer, path, pace)
    query.awaitTermination()
    return table.read()
