"""Aggregations and joins for skewed data, where a single key or text may account for a third of the rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    first,
    isnull,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from tollgauge.llm.columns import (
    make_struct,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from tollgauge.operators.relational import bloom_prefilter
from tollgauge.sources.formats import stored
from tollgauge.workspace import materialize, generate_output_path

NUM_SALTS = 1024
ROWS_PER_SALT = 100
ROWS_PER_TASK = 200_000


def _salt(*columns: Column | str) -> Column:
    return pmod(xxhash64(*columns), lit(NUM_SALTS)).cast("int")


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    salt_by: str,
    *agg_exprs: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add the group-level aggregates `agg_exprs` to each row, keeping only the groups that satisfy `having`.

    A window function would send a whole group to one task. Instead, this uses partial aggregation and replicates
    a group's aggregates for each salt present in its rows, so large groups are spread across tasks and small
    groups add no overhead.
    """
    salted = rows.withColumn("salt", _salt(salt_by))
    groups = salted.groupBy(key).agg(*agg_exprs, collect_set("salt").alias("salt"))
    filtered_groups = groups if having is None else groups.filter(having)
    return salted.join(
        filtered_groups.withColumn("salt", explode("salt")), [key, "salt"]
    ).drop("salt")


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Join `rows`, which may be heavily skewed on `key`, to a `lookup` table with a few wide rows per key.

    Only the `NUM_SALTS` most frequent keys are salted, each in proportion to its row count, so only their lookup
    rows are replicated. No other key can account for more than 1 / `NUM_SALTS` of the rows.
    """
    key_counts = (
        rows.groupBy(key)
        .agg(count("*").alias("key_rows"))
        .filter(col("key_rows") > ROWS_PER_SALT)
    )
    hot_keys = broadcast(key_counts.orderBy(desc("key_rows"), key).limit(NUM_SALTS))
    salt_count = least(
        ceil(coalesce("key_rows", lit(1)) / ROWS_PER_SALT), lit(NUM_SALTS)
    )
    salted = rows.join(hot_keys, key, "left").withColumn(
        "salt", pmod(xxhash64(salt_by), salt_count)
    )
    replicated = lookup.join(hot_keys, key, "left").withColumn(
        "salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted.join(replicated, [key, "salt"]).drop("salt", "key_rows")


def text_digest() -> Column:
    """Return a 128-bit hash of the `text` column, treating null as an empty string."""
    return substring(unhex(sha2(text_or_empty(), 256)), 1, 16)


def written(rows: DataFrame) -> DataFrame:
    """Write narrow rows to shared storage and read them back, coalescing partitions based on the row count.

    Iterative algorithms use this to truncate lineage. A checkpoint would retain the plan's size estimate, which is
    squared by each join.
    """
    table = stored(rows, generate_output_path(rows.sparkSession, "step"))
    return table.coalesce(table.count() // ROWS_PER_TASK + 1)


class DistinctTexts:
    """The deduplicated texts of a corpus, so that downstream steps process exact duplicates as one row.

    `table` is a checkpoint with one row per distinct text. It holds a unique `text_no`, the smallest id (`first_id`)
    and count (`copies`) of the documents with that text, and the caller's `summary`, but not the text itself.
    Null text is treated as an empty string.
    """

    def __init__(self, docs: DataFrame, summary: Column):
        self._docs = docs
        summarized = docs.select(
            text_digest().alias("digest"), "doc_id", summary.alias("summary")
        )
        distinct_texts = summarized.groupBy("digest").agg(
            F.min("doc_id").alias("first_id"),
            count("*").alias("copies"),
            collect_set(_salt("doc_id")).alias("salts"),
            first("summary").alias("summary"),
        )
        self.table = materialize(
            distinct_texts.withColumn("text_no", monotonically_increasing_id())
        )

    @staticmethod
    def seniority() -> Column:
        """Return the sort key for `table`: `first_id` ascending with nulls last, then `digest` as a tiebreaker."""
        return make_struct(
            unnamed=isnull("first_id"), first_id=col("first_id"), digest=col("digest")
        )

    def fetch(self, requested: DataFrame) -> DataFrame:
        """Add `text` and `seniority` to rows that are unique by `text_no`.

        A Bloom filter keeps most other texts out of the shuffle.
        """
        text_keys = self.table.select(
            "text_no", "digest", "first_id", self.seniority().alias("seniority")
        )
        keyed = requested.join(
            text_keys.withColumnRenamed("first_id", "doc_id"), "text_no"
        )
        texts = self._docs.select(
            text_digest().alias("digest"), "doc_id", text_or_empty().alias("text")
        )
        candidates = (
            bloom_prefilter(texts, keyed, ["digest", "doc_id"])
            .drop("doc_id")
            .dropDuplicates(["digest"])
        )
        return candidates.join(keyed.drop("doc_id"), "digest").drop("digest")

    def first_rows(self, requested: DataFrame) -> DataFrame:
        """Return one document row, the one with the smallest id, for each `text_no` in `requested`."""
        row = struct("*")
        grouped = self._docs.groupBy(
            text_digest().alias("digest"), array("doc_id").alias("id")
        )
        deduplicated = grouped.agg(
            min_by(row, xxhash64(row.cast("string"))).alias("row")
        )
        first_ids = self.table.join(requested, "text_no", "left_semi").select(
            "digest", array("first_id").alias("id")
        )
        return deduplicated.join(first_ids, ["digest", "id"], "left_semi").select(
            "row.*"
        )

    def attach(
        self, results: DataFrame, build_fields: Callable[[Column], Column]
    ) -> DataFrame:
        """Join per-text results back to all documents as new columns.

        `results` has at most one row per `text_no`. `build_fields` takes a struct of `first_id`, `copies` and
        the columns of `results`, which are null for unmatched texts, and returns a struct of the new columns.
        """
        digest, salt, result = (
            unique_column_name(self._docs, prefix)
            for prefix in ("digest", "salt", "found")
        )
        payload = struct("first_id", "copies", *results.drop("text_no").columns)
        joined = self.table.drop("summary").join(results, "text_no", "left")
        salted = joined.select(
            col("digest").alias(digest),
            explode("salts").alias(salt),
            payload.alias(result),
        )
        keyed = self._docs.withColumns({digest: text_digest(), salt: _salt("doc_id")})
        return with_struct_fields(
            keyed.join(salted, [digest, salt], "left"), build_fields(col(result))
        ).drop(digest, salt, result)
