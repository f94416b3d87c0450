"""Ranking, join and reshaping helpers shared by the analyses."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tollgauge.functions.rules import any_of
from tollgauge.sources.layouts import union_by_name
from tollgauge.workspace import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
NUM_SALT_BUCKETS = 16
BLOOM_BLOCK_WORDS = 8
# Size of one block in a broadcast table: its words, its block ID and hash table overhead.
BLOOM_BLOCK_BYTES = 128
MAX_OBSERVED_KEYS = 1000


class AggregationSpec(NamedTuple):
    """An aggregation that can share a scan with others: a row filter (`member`), grouping `keys` and aggregates (`totals`)."""

    member: Column
    keys: Mapping[str, Column]
    totals: Mapping[str, Column]

    def of(self, rows: DataFrame) -> DataFrame:
        """Apply this aggregation to `rows` on its own."""
        groups = rows.filter(self.member).groupBy(
            *(key.alias(name) for name, key in self.keys.items())
        )
        return groups.agg(
            *(agg_expr.alias(name) for name, agg_expr in self.totals.items())
        )


def aggregate_grouping_sets(
    rows: DataFrame, *specs: AggregationSpec
) -> list[DataFrame]:
    """Materialize all aggregations in one pass over `rows` using grouping sets, and return one DataFrame per spec."""
    keys, grouping_sets, agg_exprs = {}, [], []
    for index, spec in enumerate(specs):
        keys_with_flag = {"member": lit(True), **spec.keys}
        spec_keys = {
            f"{name}_{index}": when(spec.member, key)
            for name, key in keys_with_flag.items()
        }
        keys |= spec_keys
        grouping_sets.append(list(spec_keys))
        agg_exprs += [
            agg_expr.alias(f"{name}_{index}") for name, agg_expr in spec.totals.items()
        ]
    filtered = rows.filter(any_of(spec.member for spec in specs))
    aggregated = materialize(
        filtered.withColumns(keys).groupingSets(grouping_sets, *keys).agg(*agg_exprs)
    )
    return [
        aggregated.filter(f"member_{index}").select(
            *(
                aggregated[f"{name}_{index}"].alias(name)
                for name in (*key_cols, *agg_cols)
            )
        )
        for index, (_, key_cols, agg_cols) in enumerate(specs)
    ]


def top_k(rows: DataFrame, k: int, by: str, tie_break: str) -> DataFrame:
    """Return the `k` rows with the highest non-null `by`, ranked by `position`. Ties sort by `tie_break` ascending, nulls last."""
    top_rows = (
        rows.dropna(subset=[by]).orderBy(desc(by), asc_nulls_last(tie_break)).limit(k)
    )
    sorted_rows_sql = f"sort_array(collect_list(struct(-{by}, {tie_break} IS NULL, {tie_break}, struct(*) AS row))).row"
    return top_rows.selectExpr(
        f"posexplode({sorted_rows_sql}) AS (index, row)"
    ).selectExpr("index + 1 AS position", "row.*")


def collect_ranked_list(ranked: DataFrame, item_sql: str, alias: str) -> DataFrame:
    """Collect `item_sql` over a `top_k` result into a single row holding an array in rank order."""
    return ranked.selectExpr(
        f"sort_array(collect_list(struct(position, {item_sql} AS item))).item AS {alias}"
    )


def sort_chronologically(rows: DataFrame, key: str) -> DataFrame:
    """Sort by a date or month number, nulls last."""
    return rows.orderBy(asc_nulls_last(key))


def deduplicate_with_counts(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, adding an occurrence count (`copies`). Duplicates are combined map-side before the shuffle."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


class ObservedCounts:
    """Count rows per non-null integer `key` as a side effect of another job's full scan of `observed`."""

    def __init__(self, rows: DataFrame, key: str):
        self._groups = rows.groupBy(key)
        self._observation = Observation()
        self.observed = rows.observe(
            self._observation,
            expr(
                f"approx_top_k({key}, {MAX_OBSERVED_KEYS}, {MAX_OBSERVED_KEYS}) AS counts"
            ),
            expr(f"zeroifnull(min({key})) AS low"),
            expr(f"zeroifnull(max({key})) AS high"),
        )

    def get(self) -> dict[int, int]:
        """Return the exact counts, blocking until the observed job finishes.

        Observations do not support grouping, so this uses a frequent-items sketch, which is exact as long as all keys fit.
        If the key range exceeds the sketch's capacity, it falls back to a separate aggregation pass.
        """
        metrics = self._observation.get
        fits_in_sketch = metrics["high"] - metrics["low"] < MAX_OBSERVED_KEYS
        return dict(
            metrics["counts"] if fits_in_sketch else self._groups.count().collect()
        )


def join_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames of at most one row each into a single row. Columns from an empty DataFrame are null."""
    combined = union_by_name(dfs)
    return combined.selectExpr(
        *(f"any_value({name}, true) AS {name}" for name in combined.columns)
    )


def explode_fixed_rows(rows: Iterable[Mapping[str, Column | str | float]]) -> Column:
    """Explode a row, or a group in `agg`, into one row per mapping of column names to literals or expressions.

    Unlike `groupBy` groups, these rows may aggregate overlapping inputs, and each is emitted even if no input matches.
    """
    structs = (
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    )
    return inline(array(*structs))


def scalar_aggregate(rows: DataFrame, agg_sql: str) -> Column:
    """Return a SQL aggregate over all of `rows` as a scalar subquery."""
    return rows.selectExpr(agg_sql).scalar()


def with_location_names(
    rows: DataFrame, locations: DataFrame, location_col: str
) -> DataFrame:
    """Add `borough` and `zone_name` to per-location aggregates; null for locations missing from the lookup table."""
    return rows.join(
        locations.selectExpr(f"locationid AS {location_col}", "borough", "zone_name"),
        location_col,
        "left",
    )


def with_pickup_name(trips: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the pickup `zone_name` to trips, using a join that handles skewed pickup locations."""
    zone_names = locations.selectExpr("locationid AS pickup_loc", "zone_name")
    # The size estimate assumes 24 bytes per two-column row, so count every 24 bytes of names as an extra row.
    effective_rows = zone_names.selectExpr(
        "count(*) + zeroifnull(sum(octet_length(zone_name))) div 24"
    ).first()[0]
    return join_aggregate(
        trips, zone_names, ["pickup_loc"], "left", rows=effective_rows
    )


def fits_broadcast(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES, rows: int | None = None
) -> bool:
    """Return whether a DataFrame of fixed-width columns (numbers, dates, booleans) is small enough to broadcast.

    Triggers a count unless the caller passes the row count as `rows`.
    """
    return (df.count() if rows is None else rows) * 8 * (
        len(df.columns) + 1
    ) <= max_bytes


def bloom_prefilter(
    rows: DataFrame,
    build_side: DataFrame,
    keys: Sequence[str],
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop most rows whose `keys` have no null-safe match in `build_side`, without shuffling `rows`.

    This only reduces the input to a later exact comparison. It broadcasts a split-block Bloom filter, which stays
    within `max_bytes` regardless of key count. At the default size, the false positive rate is 1% for
    25 million keys and rises gradually beyond that.
    """
    block_id = pmod(xxhash64(*keys), lit(max(1, max_bytes // BLOOM_BLOCK_BYTES)))
    bit_hash = xxhash64(lit(1), *keys)
    bitmasks = {
        f"bloom_word_{word}": call_function(
            "shiftleft", lit(1).cast("long"), _extract_six_bits(bit_hash, word)
        )
        for word in range(BLOOM_BLOCK_WORDS)
    }
    blocks = build_side.groupBy(block_id.alias("bloom_block")).agg(
        *(bit_or(mask).alias(word) for word, mask in bitmasks.items())
    )
    join_conditions = [
        block_id == col("bloom_block"),
        *(col(word).bitwiseAND(mask) != 0 for word, mask in bitmasks.items()),
    ]
    return rows.join(broadcast(blocks), join_conditions, "left_semi")


def _extract_six_bits(value: Column, group_index: int) -> Column:
    return shiftright(value, 6 * group_index).bitwiseAND(63).cast("int")


def join_aggregate(
    trips: DataFrame,
    aggregate: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    max_bytes: int = MAX_BROADCAST_BYTES,
    rows: int | None = None,
) -> DataFrame:
    """Inner or left join trips to a materialized numeric aggregate with one row per join key.

    Spark only learns an aggregate's size after it has started shuffling the other side, so the size is
    estimated up front. A small aggregate is broadcast to avoid shuffling the trips. A large one is
    replicated across salt buckets to spread hot keys over multiple tasks.
    """
    if fits_broadcast(aggregate, max_bytes, rows):
        return trips.join(broadcast(aggregate), list(join_keys), how)
    salted = trips.withColumn("salt", spark_partition_id() % NUM_SALT_BUCKETS)
    replicated = aggregate.withColumn(
        "salt", expr(f"explode(sequence(0, {NUM_SALT_BUCKETS - 1}))")
    )
    return salted.join(replicated, [*join_keys, "salt"], how).drop("salt")
