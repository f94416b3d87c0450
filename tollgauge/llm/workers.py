"""Apply a Python function to a column with bounded memory usage."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tollgauge.llm.columns import text_or_empty

ROWS_PER_CHUNK = 256


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def apply_arrow_udf(
    func: Callable[[Any], Any], return_type: str, column: Column
) -> Column:
    """Apply `func` to each value of `column`, converting Arrow batches to Python objects one small chunk at a time."""
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_PER_CHUNK):
                yield pa.array(
                    [
                        func(value)
                        for value in batch.slice(start, ROWS_PER_CHUNK).to_pylist()
                    ],
                    arrow_type,
                )

    return arrow_udf(apply, spark_type)(column)
