"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline

from tollgauge.llm.columns import make_struct
from tollgauge.llm.grouping import with_group_aggregates, written


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Label each `node` with the smallest reachable node as its `component`. That smallest node has no output row.

    `node_pairs` is a two-column edge list. Large-star and small-star steps alternate (Kiveris et al., 2014), so the
    edge count never grows, and a path converges in a number of iterations that is polylogarithmic in its length.
    """
    non_loop_edges = node_pairs.toDF("one", "other").filter("one != other")
    edges = non_loop_edges.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )
    while True:
        edges = written(edges.distinct())
        if _is_star_forest(edges):
            return edges.toDF("node", "component")
        edges = _small_star(_large_star(edges))


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    high, low = col("high"), col("low")
    return edges.select(
        inline(
            array(
                make_struct(node=high, neighbour=low),
                make_struct(node=low, neighbour=high),
            )
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), count("*").alias("degree"))
    )
    return nodes.filter("least < node AND degree > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    with_min = with_group_aggregates(
        _symmetrize_edges(edges), "node", "neighbour", F.min("neighbour").alias("least")
    )
    return with_min.filter("neighbour > node").selectExpr(
        "neighbour AS high", "least(node, least) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    with_min = with_group_aggregates(edges, "high", "low", F.min("low").alias("least"))
    return with_min.selectExpr("if(low = least, high, low) AS high", "least AS low")
