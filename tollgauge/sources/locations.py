"""Sets of location IDs, such as the toll zone."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from tollgauge.operators.relational import join_aggregate

MAX_INLINE_IDS = 10_000


@dataclass(frozen=True)
class LocationSet:
    """Location IDs, stored as a tuple for small sets and as a DataFrame for large ones.

    A tuple becomes an `IN` predicate, which avoids a join and is pushed down to the Parquet reader. A DataFrame
    uses a broadcast join or a salted join, depending on its size.
    """

    members: tuple[int, ...] | DataFrame

    @classmethod
    def from_table(
        cls, df: DataFrame, max_inline_ids: int = MAX_INLINE_IDS
    ) -> LocationSet:
        """Build a set from the distinct non-null values of the `locationid` column."""
        ids = df.select("locationid").dropna()
        head = ids.take(max_inline_ids + 1)
        return cls(
            ids.distinct()
            if len(head) > max_inline_ids
            else tuple(sorted({row[0] for row in head}))
        )

    def mark(self, df: DataFrame, flag_cols: Mapping[str, str]) -> DataFrame:
        """Add a membership flag for each `location column: flag column` pair. A null location gives a null flag."""
        if not isinstance(self.members, DataFrame):
            return df.withColumns(
                {
                    flag_col: self._listed(location_col)
                    for location_col, flag_col in flag_cols.items()
                }
            )
        for location_col, flag_col in flag_cols.items():
            joined = join_aggregate(
                df,
                self.members.toDF(location_col).withColumn(flag_col, lit(True)),
                [location_col],
                "left",
            )
            df = joined.selectExpr(
                *df.columns,
                f"IF({location_col} IS NULL, NULL, {flag_col} IS NOT NULL) AS {flag_col}",
            )
        return df

    def fingerprint(self) -> list[int]:
        """Return a fingerprint of the set: the sorted IDs, or the row count and hash for a DataFrame."""
        if isinstance(self.members, DataFrame):
            return list(
                self.members.selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
            )
        return sorted(set(self.members))

    def _listed(self, location_col: str) -> Column:
        if not self.members:
            return expr(f"IF({location_col} IS NULL, NULL, false)")
        return expr(
            f"{location_col} IN ({', '.join(f'{member:d}L' for member in self.members)})"
        )
