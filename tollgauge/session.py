"""Spark session setup for the CLI and tests. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from tollgauge.sources import files

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Each task writes only a few months, so concurrent writers let partitioned writes skip the sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A full audit generates nearly 300 classes. With the default of 100, every subsequent run recompiles them all.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of each column expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Parquet data expands about 5x in a shuffle, so this much input per partition fits in a task's memory.
INPUT_BYTES_PER_PARTITION = 32 * 2**20
MAX_SHUFFLE_PARTITIONS = 50_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tollgauge").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_shuffle_partitions(spark: SparkSession, path: str) -> None:
    """Scale the session's initial shuffle partition count to the data size at `path`. The count is never lowered.

    Only a few jobs shuffle full rows. For the others, adaptive query execution coalesces the small partitions.
    """
    conf_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    num_partitions = min(
        files.size(spark, path) // INPUT_BYTES_PER_PARTITION, MAX_SHUFFLE_PARTITIONS
    )
    if num_partitions > int(
        spark.conf.get(conf_key, None) or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(conf_key, num_partitions)
