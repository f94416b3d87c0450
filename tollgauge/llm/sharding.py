"""Assign records to shards while minimizing data movement on resharding."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    col,
    count,
    lit,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from tollgauge.llm.columns import unique_column_name
from tollgauge.workspace import materialize


def rendezvous_shard(key: Column, weights: Sequence[float], seed: int = 0) -> Column:
    """Return the shard for a key using weighted rendezvous hashing (Schindelhauer and Schomaker, 2005).

    Each shard derives an exponentially distributed score from the key's hash, with its weight as the rate, and
    the lowest score is selected. Shard sizes are therefore proportional to their weights. Adding a shard or
    increasing its weight only moves records into that shard, and setting its weight to 0 only moves records out
    of it. Keys are hashed as strings so that integer width does not matter. Null is a valid key.
    """
    if not all(0 <= weight < math.inf for weight in weights) or not any(weights):
        raise ValueError(
            "Weights must be finite and not negative, and at least one must be positive"
        )
    key_hash = xxhash64(lit(seed), key.cast("string"))

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key_hash, shard), 12) + 0.5) / 2.0**52
        return when(
            weight > 0,
            struct((-log(uniform) / weight).alias("time"), shard.alias("shard")),
        )

    return array_min(
        transform(lit([float(weight) for weight in weights]), score_shard)
    ).shard


def assign_shards(
    df: DataFrame, weights: Sequence[float], key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add `shard`, the `rendezvous_shard` of column `key`, and `slot`, a contiguous 0-based index within the shard.

    Slots are ordered by key hash, which randomizes row order while preserving the relative order of rows that
    remain after resharding. Rows with equal keys, including null, share a shard and are ordered by a hash of all
    columns. Duplicate rows each get their own slot. To avoid processing a whole shard in one task, rows are
    range-partitioned and sorted, and each partition is offset by the row counts of the preceding ones.
    """
    sort_col, part_col, id_col, offset_col = (
        unique_column_name(df, stem) for stem in ("order", "part", "number", "shift")
    )
    key_hash = xxhash64(lit(seed), col(key).cast("string"))
    # Salt with the source partition id so that identical rows can spread across range partitions.
    sort_key = struct(
        key_hash, xxhash64(struct("*").cast("string")), spark_partition_id()
    )
    sharded_df = df.withColumns(
        {sort_col: sort_key, "shard": rendezvous_shard(col(key), weights, seed)}
    )
    sorted_df = (
        sharded_df.repartitionByRange("shard", sort_col)
        .sortWithinPartitions("shard", sort_col)
        .drop(sort_col)
    )
    indexed_df = materialize(
        sorted_df.withColumns(
            {part_col: spark_partition_id(), id_col: monotonically_increasing_id()}
        )
    )

    # With range partitioning, the number of (shard, partition) groups is less than shards + partitions.
    stats_df = indexed_df.groupBy("shard", part_col).agg(
        count("*").alias("rows"), F.min(id_col).alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("shard").orderBy(part_col)
    ) - col("rows")
    offsets_df = stats_df.select(
        "shard", part_col, (preceding_rows - col("first")).alias(offset_col)
    )
    joined_df = indexed_df.join(broadcast(offsets_df), ["shard", part_col]).select(
        indexed_df["*"], offset_col
    )
    return joined_df.withColumn("slot", col(id_col) + col(offset_col)).drop(
        part_col, id_col, offset_col
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write `assign_shards` output as Parquet to a new `path`, partitioned by shard with each file sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
