"""A month-partitioned Parquet table that merges changes by rewriting only the affected partitions."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tollgauge.sources import files
from tollgauge.sources.formats import sink_parquet
from tollgauge.sources.schemas import Schema, create_null_df, to_ddl

PERIOD_COLUMN = "period"

MergeStrategy = Callable[[DataFrame, DataFrame], DataFrame]


def to_period(moment: str) -> Column:
    """Convert a date or timestamp column to a yyyyMM integer such as 202503, or 0 if it is null."""
    return expr(f"coalesce(year({moment}) * 100 + month({moment}), 0)")


def upsert_by_key(*keys: str) -> MergeStrategy:
    """Return a merge strategy that upserts rows on `keys`, using null-safe equality."""

    def merge(existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        join_conditions = [
            col(f"stored.{key}").eqNullSafe(col(f"changed.{key}")) for key in keys
        ]
        return (
            existing_df.alias("stored")
            .join(changes.alias("changed"), join_conditions, "left_anti")
            .unionByName(changes)
        )

    return merge


def increment_by_key(*keys: str) -> MergeStrategy:
    """Return a merge strategy that sums the non-key columns of existing and incoming rows by `keys`."""

    def merge(existing_df: DataFrame, changes: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in existing_df.columns if name not in keys
        )
        return existing_df.unionByName(changes).groupBy(*keys).agg(*sum_exprs)

    return merge


class MonthPartitionedTable:
    """A plain Parquet table of aggregates, partitioned by the month of one column. Large months are split across tasks.

    Partition overwrites are not atomic, so updated partitions are first written to a staging directory.
    If a run fails while publishing them, the next change finishes that publish before it is applied.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema, dated_by: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._dated_by = dated_by
        self._staging = f"{path}.staging"

    def read(self, first: date | None = None, last: date | None = None) -> DataFrame:
        """Read rows within the inclusive date bounds, pruning other partitions. Empty before the first write."""
        df = self._scan(self.spark, self.path)
        date_col = col(self._dated_by).cast("date")
        if first:
            df = df.filter(
                (col(PERIOD_COLUMN) >= first.year * 100 + first.month)
                & (date_col >= first)
            )
        if last:
            df = df.filter(
                (col(PERIOD_COLUMN) <= last.year * 100 + last.month)
                & (date_col <= last)
            )
        return df.drop(PERIOD_COLUMN)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table and discard any staged change that was not published."""
        if files.exists(self.spark, self._staging):
            self._write(create_null_df(rows.sparkSession, self.schema), self._staging)
        self._write(rows, self.path)

    def start(self, changes: DataFrame, merge_strategy: MergeStrategy) -> None:
        """Reinitialize the table by merging `changes` into an empty table."""
        self.overwrite(
            merge_strategy(create_null_df(changes.sparkSession, self.schema), changes)
        )

    def apply(
        self,
        changes: DataFrame,
        merge_strategy: MergeStrategy,
        change_id: object = None,
    ) -> None:
        """Overwrite the partitions affected by `changes` with `merge_strategy(existing_df, changes)`.

        Replaying the latest `change_id` is a no-op, so retrying after a failure is idempotent even
        with an additive `merge_strategy`.
        """
        change_id = uuid.uuid4().hex if change_id is None else change_id
        self._publish_staged()
        changes.persist()
        try:
            # Evaluate replayed changes too: a streaming query commits its state only when the batch is computed.
            periods = [
                row[0]
                for row in changes.select(to_period(self._dated_by))
                .distinct()
                .collect()
            ]
            if not periods or files.exists(
                self.spark, f"{self._staging}/_{change_id}.published"
            ):
                return
            existing_df = (
                self._scan(changes.sparkSession, self.path)
                .filter(col(PERIOD_COLUMN).isin(periods))
                .drop(PERIOD_COLUMN)
            )
            self._write(merge_strategy(existing_df, changes), self._staging)
        finally:
            changes.unpersist()
        files.create_text_atomically(self.spark, f"{self._staging}/_{change_id}.staged")
        self._publish_staged()

    def _scan(self, spark: SparkSession, path: str) -> DataFrame:
        schema = {**self.schema, PERIOD_COLUMN: "int"}
        return (
            spark.read.schema(to_ddl(schema)).parquet(path)
            if files.exists(spark, path)
            else create_null_df(spark, schema)
        )

    def _write(self, rows: DataFrame, path: str) -> None:
        output_df = rows.selectExpr(*self.schema).withColumn(
            PERIOD_COLUMN, to_period(self._dated_by)
        )
        sink_parquet(output_df.hint("rebalance", PERIOD_COLUMN), path, [PERIOD_COLUMN])

    def _publish_staged(self) -> None:
        for marker in files.glob(self.spark, f"{self._staging}/_*.staged"):
            sink_parquet(
                self._scan(self.spark, self._staging),
                self.path,
                [PERIOD_COLUMN],
                keep_other_partitions=True,
            )
            files.rename(
                self.spark, marker, marker.removesuffix("staged") + "published"
            )
