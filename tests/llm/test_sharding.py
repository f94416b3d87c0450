import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from tests.llm.support import create_documents_df, records, write_corpus
from tests.support import assert_rows, collect_tuples
from tollgauge.llm.queries import shard_assignments
from tollgauge.llm.sharding import assign_shards, rendezvous_shard, write_shards


def collect_shard_assignments(spark, *weight_lists):
    return collect_tuples(
        spark.range(20_000).select(
            *(rendezvous_shard(col("id"), weights) for weights in weight_lists)
        )
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    sizes = Counter(
        shard for (shard,) in collect_shard_assignments(spark, [1, 0, 3, 6])
    )
    assert sizes == pytest.approx({0: 2000, 2: 6000, 3: 12_000}, rel=0.06)


@pytest.mark.parametrize(
    ("after", "side", "share"),
    [([1, 1, 1, 1], 1, 1 / 4), ([1, 1, 0], 0, 1 / 3), ([1, 1, 2], 1, 1 / 6)],
)
def test_changing_last_shard_causes_minimal_reassignment(spark, after, side, share):
    reassignments = [
        pair
        for pair in collect_shard_assignments(spark, [1, 1, 1], after)
        if pair[0] != pair[1]
    ]
    assert {pair[side] for pair in reassignments} == {len(after) - 1}
    assert len(reassignments) == pytest.approx(20_000 * share, rel=0.05)


def test_slots_are_contiguous_under_key_skew_and_partition_independent(
    spark, output_dir
):
    rows = [
        *enumerate(["text"] * 600),
        *((7, f"{i % 9}") for i in range(300)),
        *[(None, None)] * 9,
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    assigned_df = assign_shards(create_documents_df(session, rows, 7), [1, 2, 1])
    slots_by_shard = defaultdict(list)
    for row in records(assigned_df):
        slots_by_shard[row["shard"]].append(row["slot"])
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert_rows(
        assigned_df, assign_shards(create_documents_df(spark, rows[::-1], 1), [1, 2, 1])
    )

    write_shards(assigned_df, output_dir)
    assert_rows(
        spark.read.parquet(output_dir).select(*assigned_df.columns), assigned_df
    )


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")], [float("inf")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="Weights"):
        rendezvous_shard(col("id"), weights)


def test_query_reports_record_sizes_and_assignments_after_adding_a_shard(
    spark, tmp_path
):
    data_dir = write_corpus(
        tmp_path, [(0, "né"), (1, None), *((doc_id, "x") for doc_id in range(2, 500))]
    )
    result = records(shard_assignments(spark, data_dir))
    assert [(row["size"], row["text_crc32"]) for row in result[:2]] == [
        (11, zlib.crc32("né".encode())),
        (8, 0),
    ]
    assert {row["shard"] for row in result} == set(range(24))
    resharded_rows = records(shard_assignments(spark, data_dir, shards=25))
    assert [row["grown_shard"] for row in result] == [
        row["shard"] for row in resharded_rows
    ]
