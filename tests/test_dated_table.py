from datetime import date
from pathlib import Path

import pytest

from tests.support import assert_rows, crashing, data_files, create_df
from tollgauge.sources import dated_table, files
from tollgauge.sources.dated_table import (
    MonthPartitionedTable,
    increment_by_key,
    upsert_by_key,
)

SCHEMA = {"date": "date", "trips": "bigint"}
JANUARY_1 = date(2025, 1, 1)
JANUARY_2 = date(2025, 1, 2)
MARCH_1 = date(2025, 3, 1)


@pytest.fixture
def table(spark, output_dir):
    seeded_table = MonthPartitionedTable(spark, output_dir, SCHEMA, dated_by="date")
    seeded_table.start(
        create_df(
            spark, SCHEMA, [(JANUARY_1, 1), (JANUARY_2, 2), (MARCH_1, 3), (None, 4)]
        ),
        increment_by_key("date"),
    )
    return seeded_table


def test_upsert_matches_null_keys_and_leaves_other_partitions_untouched(spark, table):
    march_files = data_files(Path(table.path, "period=202503"))
    table.apply(
        create_df(spark, SCHEMA, [(JANUARY_2, 20), (None, 40), (date(2009, 1, 1), 5)]),
        upsert_by_key("date"),
    )
    assert_rows(
        table.read(),
        [
            (JANUARY_1, 1),
            (JANUARY_2, 20),
            (MARCH_1, 3),
            (None, 40),
            (date(2009, 1, 1), 5),
        ],
    )
    assert march_files and march_files <= data_files(table.path)


@pytest.mark.parametrize(
    "step",
    [
        (dated_table, "sink_parquet", 1, False),
        (dated_table, "sink_parquet", 1, True),
        (dated_table, "sink_parquet", 2, False),
        (dated_table, "sink_parquet", 2, True),
        (files, "rename", 2, True),
    ],
    ids=[
        "before staging",
        "after staging",
        "before publishing",
        "after publishing",
        "at the very end",
    ],
)
def test_increment_retry_after_crash_is_idempotent(spark, table, step):
    changes_df = create_df(spark, SCHEMA, [(JANUARY_2, 10)])
    with crashing(*step):
        table.apply(changes_df, increment_by_key("date"), change_id=1)
    table.apply(changes_df, increment_by_key("date"), change_id=1)
    assert_rows(
        table.read(), [(JANUARY_1, 1), (JANUARY_2, 12), (MARCH_1, 3), (None, 4)]
    )


def test_partition_corrupted_by_crash_is_restored_from_staging(spark, table):
    with crashing(dated_table, "sink_parquet", on_call=2):
        table.apply(
            create_df(spark, SCHEMA, [(JANUARY_2, 10)]), increment_by_key("date")
        )
    for path in data_files(Path(table.path, "period=202501")):
        path.write_bytes(b"")

    table.apply(create_df(spark, SCHEMA, [(MARCH_1, 10)]), increment_by_key("date"))
    assert_rows(
        table.read(), [(JANUARY_1, 1), (JANUARY_2, 12), (MARCH_1, 13), (None, 4)]
    )


def test_reinitializing_table_clears_applied_change_ids(spark, table):
    changes_df = create_df(spark, SCHEMA, [(JANUARY_1, 10)])
    table.apply(changes_df, increment_by_key("date"), change_id=1)
    table.start(changes_df, increment_by_key("date"))
    table.apply(changes_df, increment_by_key("date"), change_id=1)
    assert_rows(table.read(), [(JANUARY_1, 20)])
