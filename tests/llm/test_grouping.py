"""Test that joins on a skewed key (a third of all rows) are correct and spread that key across partitions."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id, struct

from tests.support import assert_rows
from tollgauge.llm.grouping import DistinctTexts, salted_join, with_group_aggregates


@pytest.fixture
def rows(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session.range(9000).selectExpr(
        "id AS doc_id", "string(IF(id % 3 = 0, 0, id div 2 + 1)) AS text"
    )


def by_totals(rows):
    return with_group_aggregates(rows, "text", "doc_id", count("*").alias("count"))


def by_spread_join(rows):
    return salted_join(rows, rows.groupBy("text").count(), "text", "doc_id")


def by_distinct_texts(rows):
    distinct_texts = DistinctTexts(rows, lit(0))
    return distinct_texts.attach(
        distinct_texts.table.select("text_no"),
        lambda matched: struct(matched.copies.alias("count")),
    )


@pytest.mark.parametrize("with_counts", [by_totals, by_spread_join, by_distinct_texts])
def test_skewed_key_is_spread_across_partitions_without_aqe(rows, with_counts):
    counts_df = with_counts(rows).select("text", "doc_id", "count")
    assert_rows(counts_df, rows.join(rows.groupBy("text").count(), "text"))
    partition_counts_df = (
        counts_df.withColumn("task", spark_partition_id())
        .filter("text = '0'")
        .groupBy("task")
        .count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < 1000
