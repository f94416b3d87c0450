"""Tests for the streaming jobs with late, out-of-order and duplicate files, and for crash recovery."""

import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    assert_rows,
    to_datetime,
    crashing,
    to_source_table,
    trip,
    create_trips_df,
)
from tollgauge import AuditConfig
from tollgauge.sources.schemas import TRIP_SCHEMA
from tollgauge.streaming import feed, jobs
from tollgauge.streaming.feed import TriggerConfig
from tollgauge.streaming.seen_trips import TripDeduplicationStore

TRIP_TABLES = ("yellow_trips", "green_trips")
JOBS = [name for name in vars(jobs) if name.startswith("stream_")]


class StreamingSourceDir:
    """A source directory whose trip tables start empty and receive files incrementally."""

    def __init__(self, data_dir: Path, source_dir: str):
        self.folder = str(data_dir)
        self.source_dir = source_dir
        shutil.copytree(
            source_dir, data_dir, ignore=shutil.ignore_patterns("*_trips.parquet")
        )
        for table in TRIP_TABLES:
            (data_dir / f"{table}.parquet").mkdir()

    def deliver(self, table, rows):
        table_dir = Path(self.folder, f"{table}.parquet")
        staging_path = table_dir / ".draft"
        pq.write_table(rows, staging_path)
        staging_path.rename(
            table_dir / f"file-{len(list(table_dir.iterdir()))}.parquet"
        )

    def deliver_third(self, split_index: int):
        """Write a random third of each source table, so that every file spans all dates."""
        for table in TRIP_TABLES:
            rows = pq.read_table(Path(self.source_dir, f"{table}.parquet"))
            self.deliver(
                table,
                rows.take(
                    np.random.default_rng(2).permutation(len(rows))[split_index::3]
                ),
            )

    def deliver_trips(self, *trips):
        self.deliver("yellow_trips", to_source_table("yellow_trips", trips))


@pytest.fixture
def inbox(tmp_path, awkward_dir):
    return StreamingSourceDir(tmp_path / "inbox", awkward_dir)


def delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash after the sink write, forcing a batch replay."""
    (commits_dir,) = Path(output_dir).glob("*.checkpoint/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_no_rows_for_empty_source(spark, inbox, output_dir, name):
    assert getattr(jobs, name)(spark, inbox.folder, output_dir).count() == 0


def test_redelivered_trips_are_deduplicated_after_crash(
    spark, inbox, awkward_dir, output_dir
):
    inbox.deliver_third(0)
    jobs.stream_deduplicated_revenue(spark, inbox.folder, output_dir)
    for split_index in (1, 0, 2, 1):
        inbox.deliver_third(split_index)
    with crashing(feed, "store_batch", raises=StreamingQueryException):
        jobs.stream_deduplicated_revenue(
            spark, inbox.folder, output_dir, pace=TriggerConfig(max_bytes_per_batch=1)
        )
    revenue_df = jobs.stream_deduplicated_revenue(spark, inbox.folder, output_dir)
    assert_matches_sql(revenue_df, awkward_dir, "FROM {stream_deduplicated_revenue}")


def test_late_row_lookup_reads_only_its_date_partition(spark, output_dir):
    def make_batch(*trips):
        return create_trips_df(spark, trips).select(*TRIP_SCHEMA)

    january_trips = [
        trip("2025-01-10", fare=float(fare), vendor_id=None) for fare in range(50)
    ]
    store = TripDeduplicationStore(output_dir)
    store.admit(make_batch(*january_trips, trip("2025-01-11")), 0)

    february_df = make_batch(
        trip("2025-02-10"),
        january_trips[7],
        january_trips[0] | {"fare": -0.0},
        trip("2025-01-10", fare=99.0),
    )
    assert {
        Path(path).parts[-4]
        for path in store.earlier_trips(february_df, 1).inputFiles()
    } == {"date=2025-01-10"}
    assert_rows(store.admit(february_df, 1).select("fare"), [(15.0,), (99.0,)])
    assert store.admit(make_batch(), 2).count() == 0


def test_date_partition_segments_are_compacted_without_data_loss(spark, output_dir):
    store = TripDeduplicationStore(output_dir, max_segments=2)
    for batch_id in (0, 1, 2, 3, 3, 4):
        batch_df = create_trips_df(
            spark, [trip(fare=float(fare)) for fare in range(batch_id + 1)]
        ).select(*TRIP_SCHEMA)
        assert_rows(
            store.admit(batch_df, batch_id).select("fare"), [(float(batch_id),)]
        )
    history_df = store.earlier_trips(batch_df, 5)
    assert (
        len({Path(path).parent for path in history_df.inputFiles()}),
        history_df.count(),
    ) == (1, 5)


def test_streaming_job_rejects_use_corrections(spark, inbox):
    with pytest.raises(ValueError, match="cannot apply use_corrections"):
        jobs.stream_ghost_alerts(
            spark, inbox.folder, config=AuditConfig(use_corrections=True)
        )


def test_late_ghost_trip_merges_two_bursts_across_month_boundary(
    spark, inbox, output_dir
):
    def ingest_and_get_bursts(*pickups):
        inbox.deliver_trips(
            *(trip(pickup, trip_distance=0.0, vendor_id=None) for pickup in pickups)
        )
        bursts_df = jobs.stream_ghost_bursts(spark, inbox.folder, output_dir)
        assert_rows(spark.read.parquet(f"{output_dir}/ghost_bursts"), bursts_df)
        return bursts_df.drop("vendor_id", "pickup_loc")

    first = to_datetime("2025-01-31 22:30")
    second = to_datetime("2025-01-31 23:30")
    third = to_datetime("2025-02-01 01:30")
    after_max_gap = to_datetime("2025-02-01 02:30:00.000001")
    assert_rows(
        ingest_and_get_bursts(first, second, third, third, after_max_gap, None),
        [(first, second, 2), (third, third, 2)],
    )
    assert_rows(ingest_and_get_bursts("2025-02-01 00:30"), [(first, third, 5)])


def test_file_with_old_modification_time_is_ingested(spark, inbox, output_dir):
    inbox.deliver_trips(trip())
    jobs.stream_trip_ingest(spark, inbox.folder, output_dir)
    inbox.deliver_trips(trip())
    old_mtime = to_datetime("2001-01-01").timestamp()
    os.utime(
        Path(inbox.folder, "yellow_trips.parquet/file-2.parquet"),
        (old_mtime, old_mtime),
    )
    assert jobs.stream_trip_ingest(spark, inbox.folder, output_dir).count() == 2


def test_stateful_job_preserves_session_config(spark, inbox, output_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5000")
    inbox.deliver_trips(trip())
    assert jobs.stream_hourly_compliance(session, inbox.folder, output_dir).count() == 1
    assert session.conf.get("spark.sql.shuffle.partitions") == "5000"


def test_polling_job_ingests_files_until_stopped(spark, inbox, output_dir):
    with ThreadPoolExecutor(1) as pool:
        trigger = TriggerConfig(poll_every="100 milliseconds")
        future = pool.submit(
            jobs.stream_trip_ingest, spark, inbox.folder, output_dir, trigger
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            for fare in (1.0, 2.0):
                inbox.deliver_trips(trip(fare=fare))
                # Wait twice: the first call may return after a trigger that started before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()
        assert_rows(future.result().select("fare"), [(1.0,), (2.0,)])
    assert Path(output_dir, "ingested_trips/src_year=2025/fleet=yellow").is_dir()
