"""Persistent state for deduplicating streaming trips, no matter how late a duplicate arrives."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, lit, xxhash64

from tollgauge.functions.clock import date_of
from tollgauge.operators.relational import bloom_prefilter
from tollgauge.sources import files
from tollgauge.sources.formats import sink_parquet
from tollgauge.sources.schemas import TRIP_SCHEMA, create_null_df, to_ddl

MAX_SEGMENTS_PER_DATE = 16

_SEGMENT_PATH_PATTERN = re.compile(r"/date=([^/]+)/batch=(\d+)/holds=(earlier|own)$")


class TripDeduplicationStore:
    """Parquet store of distinct trips, partitioned by pickup date and sorted by pickup time.

    Without a watermark, Spark's built-in deduplication would keep every trip in executor state indefinitely.
    Duplicates share a pickup time, so here a batch reads only the partitions for the dates it contains. Each batch
    writes its new trips to a `holds=own` segment. Once a date exceeds `max_segments`, a batch compacts its segments
    into a single `holds=earlier` segment. The superseded segments are never read again and may be expired.
    """

    def __init__(self, path: str, max_segments: int = MAX_SEGMENTS_PER_DATE):
        self.path = path
        self.max_segments = max_segments

    def admit(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the distinct trips that did not appear in any previous batch.

        Idempotent: a replayed batch overwrites its segments and returns the same trips. Pickup times must not be null.
        """
        spark = batch_df.sparkSession
        seen_flag = lit(False).alias("seen")
        if batch_id == 0:
            self._write(batch_df.distinct(), batch_id, "own")
        else:
            batch_df.persist()
            try:
                candidates_df = bloom_prefilter(
                    self.earlier_trips(batch_df, batch_id), batch_df, list(TRIP_SCHEMA)
                )
                # A single groupBy deduplicates both within and across batches; a join would add another shuffle.
                grouped_trips = (
                    batch_df.select(*TRIP_SCHEMA, seen_flag)
                    .union(candidates_df.select(*TRIP_SCHEMA, lit(True)))
                    .groupBy(*TRIP_SCHEMA)
                )
                self._write(
                    grouped_trips.agg(bool_or("seen").alias("seen")).filter("NOT seen"),
                    batch_id,
                    "own",
                )
            finally:
                batch_df.unpersist()
        return self._scan(
            spark, files.glob(spark, f"{self.path}/date=*/batch={batch_id}/holds=own")
        )

    def earlier_trips(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return previous batches' trips for this batch's pickup dates, compacting dates that exceed `max_segments`."""
        spark = batch_df.sparkSession
        pickup_dates = {
            row[0]
            for row in batch_df.select(date_of("pickup_time").cast("string"))
            .distinct()
            .collect()
        }
        segments = self._live_segments(spark, pickup_dates, batch_id)
        if segments_to_compact := [
            paths for paths in segments if len(paths) > self.max_segments
        ]:
            self._write(
                self._scan(spark, chain(*segments_to_compact)), batch_id, "earlier"
            )
            segments = self._live_segments(spark, pickup_dates, batch_id)
        return self._scan(spark, chain(*segments))

    def _live_segments(
        self, spark: SparkSession, dates: set[str], batch_id: int
    ) -> list[list[str]]:
        """Return, per date, the segment paths that together contain every trip from before `batch_id` exactly once."""
        matches = map(
            _SEGMENT_PATH_PATTERN.search,
            files.glob(
                spark, f"{self.path}/date={{{','.join(dates)}}}/batch=*/holds=*"
            ),
        )
        paths_by_date = defaultdict(list)
        for segment_batch_id, segment_type, date, path in sorted(
            (int(match[2]), match[3], match[1], match.string) for match in matches
        ):
            if (segment_batch_id, segment_type) < (batch_id, "own"):
                paths_by_date[date] = (
                    [path]
                    if segment_type == "earlier"
                    else [*paths_by_date[date], path]
                )
        return list(paths_by_date.values())

    def _write(self, trips_df: DataFrame, batch_id: int, segment_type: str) -> None:
        partition_cols = {
            "date": date_of("pickup_time"),
            "batch": lit(batch_id),
            "holds": lit(segment_type),
        }
        num_partitions = trips_df.sparkSession.sparkContext.defaultParallelism
        partitioned_df = trips_df.select(*TRIP_SCHEMA).repartitionByRange(
            num_partitions, "pickup_time", xxhash64(*TRIP_SCHEMA)
        )
        sorted_df = partitioned_df.withColumns(partition_cols).sortWithinPartitions(
            *partition_cols, "pickup_time"
        )
        sink_parquet(
            sorted_df,
            self.path,
            list(partition_cols),
            keep_other_partitions=batch_id > 0,
        )

    @staticmethod
    def _scan(spark: SparkSession, segments: Iterable[str]) -> DataFrame:
        paths = list(segments)
        return (
            spark.read.schema(to_ddl(TRIP_SCHEMA)).parquet(*paths)
            if paths
            else create_null_df(spark, TRIP_SCHEMA)
        )
