"""Parse the text lines of eight-column CSV exports into typed trip records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_csv, when

from tollgauge.sources.schemas import UNIFIED_SCHEMA, to_ddl

HEADER = ",".join(UNIFIED_SCHEMA)

# Spark's CSV parser accepts whitespace, plus signs, exponents and stray quotes. These patterns reject them,
# and their possessive quantifiers keep matching linear in the line length.
FIELD_PATTERNS = {
    "timestamp_ntz": r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?",
    "bigint": r"-?\d++",
    "double": r"-?\d++(?:\.\d++)?",
}
LINE_PATTERN = (
    r"\A"
    + ",".join(
        '(?:{0}|"(?:{0})?")?'.format(FIELD_PATTERNS[dtype])
        for dtype in UNIFIED_SCHEMA.values()
    )
    + r"\z"
)


def parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse `line_text`, adding a `status` of 'ok' or 'rejected' and the eight unified columns.

    Null lines, empty lines and headers are dropped. Each line is first validated against a regex. The CSV
    parser then rejects well-formed but invalid values, such as February 30 or an ID that overflows 64 bits.
    All eight columns of a rejected line are null.
    """
    line_text = col("line_text")
    schema = to_ddl({**UNIFIED_SCHEMA, "unparsed": "string"})
    fields = when(
        line_text.rlike(LINE_PATTERN),
        from_csv(line_text, schema, {"columnNameOfCorruptRecord": "unparsed"}),
    )
    parsed_df = lines.filter(~line_text.isin("", HEADER)).withColumn("fields", fields)
    column_exprs = {name: f"fields.{name}" for name in UNIFIED_SCHEMA}
    column_exprs["congestion_surcharge"] = "coalesce(fields.congestion_surcharge, 0)"
    return parsed_df.withColumn(
        "fits", F.expr("fields IS NOT NULL AND fields.unparsed IS NULL")
    ).selectExpr(
        *lines.columns,
        "IF(fits, 'ok', 'rejected') AS status",
        *(f"IF(fits, {expr}, NULL) AS {name}" for name, expr in column_exprs.items()),
    )
