"""Deterministic random sampling of rows without a primary key.

Each row's random draw is a hash of its values, so samples are independent of partitioning and task
retries. Duplicate rows would then all be kept or all be dropped, which skews the sample if a feed
resent a trip a million times. Both samplers therefore deduplicate and count rows first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    log,
    row_number,
    sequence,
    xxhash64,
)

from tollgauge.functions.statistics import deterministic_uniform
from tollgauge.operators.relational import deduplicate_with_counts

COPIES_PER_CHUNK = 100_000


def repeat_rows(
    df: DataFrame, count_col: str, piece_size: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row `count_col` times. Only rows with a count above `piece_size` are chunked and shuffled across tasks."""
    spark = df.sparkSession
    count = col(count_col)
    chunk_size = lit(piece_size)
    value_cols = [name for name in df.columns if name != count_col]
    chunks = df.filter(count > chunk_size).withColumn(
        "offset", explode(sequence(lit(0), count - 1, chunk_size))
    )
    # Chunks are small until exploded, so set the partition count explicitly to stop AQE from coalescing them.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    repartitioned = chunks.repartition(
        num_partitions, *value_cols, "offset"
    ).withColumn(count_col, least(count - col("offset"), chunk_size))
    all_chunks = df.filter(count.between(1, chunk_size)).unionByName(
        repartitioned.drop("offset")
    )
    return all_chunks.withColumn("copy", explode(sequence(lit(1), count))).select(
        *value_cols
    )


def bernoulli_sample(df: DataFrame, fraction: float | Column, seed: int) -> DataFrame:
    """Sample each row with probability `fraction`, which may be a column expression.

    Of n identical rows, n * `fraction` are kept, with stochastic rounding of the fractional part. For a unique row
    this is a plain Bernoulli trial. A row's outcome is independent of all rows other than its duplicates.
    """
    sampled_count = floor(
        col("copies") * lit(fraction) + deterministic_uniform(seed, *df.columns)
    )
    return repeat_rows(
        deduplicate_with_counts(df).withColumn("copies", sampled_count), "copies"
    )


def sample_per_group(
    df: DataFrame, group_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample `sample_size` rows per group, uniformly and without replacement. Smaller groups are returned in full.

    Each copy of a row gets an exponentially distributed arrival time, and the earliest are selected. Only a row's
    first `sample_size` arrivals can qualify, and these are cumulative sums of independent inter-arrival times. Spark
    applies the rank limit before the shuffle, so each task emits at most `sample_size` rows per group.
    """
    arrivals = deduplicate_with_counts(df).withColumns(
        {
            "identity": xxhash64(*df.columns),
            "arrival": expr(f"explode(sequence(0, least(copies, {sample_size}) - 1))"),
        }
    )
    arrival_time = aggregate(
        expr("sequence(0, arrival)"),
        lit(0.0),
        lambda acc, index: acc
        - log(deterministic_uniform(seed, "identity", index)) / (col("copies") - index),
    )
    ranked = arrivals.withColumn("wait", arrival_time).withColumn(
        "place",
        row_number().over(Window.partitionBy(group_col).orderBy("wait", *df.columns)),
    )
    return ranked.filter(f"place <= {sample_size}").selectExpr(*df.columns)
