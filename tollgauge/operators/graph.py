"""Iterative algorithms on location graphs.

Each step joins node values to edges and aggregates the result. Several steps run as one Spark plan
before a checkpoint truncates the lineage, so losing an executor recomputes at most those steps. Each
step also outputs the node's `previous` value, so checking convergence needs no extra join.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
)

from tollgauge.functions.arithmetic import sum_or_zero, sum_over_partition
from tollgauge.operators.relational import fits_broadcast, explode_fixed_rows
from tollgauge.sources.layouts import union_by_name
from tollgauge.workspace import materialize

STEPS_PER_CHECKPOINT = 8
EDGES_PER_TASK = 200_000

# Probability that the random walk stays at the hub for a step. This prevents scores from oscillating.
HUB_SELF_LOOP_PROBABILITY = 0.25


def symmetrize_edges(borders: DataFrame) -> DataFrame:
    """Convert a border table to distinct (`src`, `dst`) edges in both directions."""
    location = col("locationid")
    neighbour = col("neighbour_id")
    return borders.select(
        explode_fixed_rows(
            [{"src": location, "dst": neighbour}, {"src": neighbour, "dst": location}]
        )
    ).distinct()


def _iterate_until_converged(
    values: DataFrame,
    edges: DataFrame,
    step: Callable[[DataFrame, DataFrame], DataFrame],
    has_converged: Column,
    num_searches: int = 1,
) -> DataFrame:
    """Apply `step(values, edges)` until the aggregate `has_converged` is true. Callers should materialize `edges`.

    The partition count scales with the edge count and `num_searches`, the number of concurrent traversals.
    """
    edge_count = edges.count()
    if fits_broadcast(edges, rows=edge_count):
        edges = broadcast(edges)
    num_partitions = edge_count * num_searches // EDGES_PER_TASK + 1
    while True:
        for _ in range(STEPS_PER_CHECKPOINT):
            values = step(values.coalesce(num_partitions), edges)
        values = materialize(values)
        if values.agg(has_converged).first()[0]:
            return values


def _propagate_minimum(
    start: DataFrame, edges: DataFrame, cost: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Relax each node's `value` to a neighbour's value plus `cost` until convergence, separately per `group_cols`.

    Only values that changed in the previous step are propagated.
    """
    node, value = col("node"), col("value")
    self_message = {"node": node, "value": value, "previous": value}
    neighbour_message = {
        "node": coalesce("dst", node),
        "value": value + cost,
        "previous": lit(None),
    }
    messages = explode_fixed_rows([self_message, neighbour_message])
    has_changed = ~value.eqNullSafe(col("previous"))

    def relax_edges(values: DataFrame, out_edges: DataFrame) -> DataFrame:
        candidates = values.join(
            out_edges, (node == col("src")) & has_changed, "left"
        ).select(*group_cols, messages)
        return candidates.groupBy(*group_cols, "node").agg(
            F.min("value").alias("value"), F.min("previous").alias("previous")
        )

    num_searches = start.select(*group_cols).distinct().count() if group_cols else 1
    initial_values = start.withColumn("previous", lit(None))
    out_edges = materialize(edges.select("src", "dst"))
    return _iterate_until_converged(
        initial_values, out_edges, relax_edges, count_if(has_changed) == 0, num_searches
    ).drop("previous")


def compute_hop_distances(
    edges: DataFrame, starts: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute the minimum `hops` from any `node` in `starts` to each reachable node.

    Each `group_cols` group is searched independently, and all searches share the same iterations.
    """
    return _propagate_minimum(
        starts.selectExpr(*group_cols, "node", "0 AS value"), edges, 1, group_cols
    ).toDF(*group_cols, "node", "hops")


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Find connected components of the subgraph induced by `nodes`. `component` is the smallest node ID in each."""
    subgraph_edges = edges.join(nodes, expr("src = node"), "left_semi").join(
        nodes, expr("dst = node"), "left_semi"
    )
    return _propagate_minimum(
        nodes.selectExpr("node", "node AS value"), subgraph_edges, cost=0
    ).toDF("node", "component")


def _build_transition_probabilities(
    edges: DataFrame, graph: Sequence[str], damping: float
) -> DataFrame:
    """Compute the transition probability (`chance`) from `src` to `dst`, routing random jumps through a hub node.

    The hub has a null ID. It replaces all-to-all jump edges with two edges per node.
    """
    endpoints = explode_fixed_rows(
        [
            {"node": col("src"), "has_exit": True},
            {"node": col("dst"), "has_exit": False},
        ]
    )
    nodes = (
        edges.select(*graph, endpoints)
        .groupBy(*graph, "node")
        .agg(bool_or("has_exit").alias("has_exit"))
    )
    node_counts = nodes.groupBy(*graph).agg(count("*").alias("nodes"))

    direct_edges = edges.withColumn(
        "chance", damping * col("weight") / sum_over_partition("weight", *graph, "src")
    )
    to_hub = nodes.withColumns(
        {
            "src": col("node"),
            "chance": when(col("has_exit"), 1 - damping).otherwise(1.0),
        }
    )
    from_hub = nodes.join(node_counts, list(graph)).withColumns(
        {"dst": col("node"), "chance": (1 - HUB_SELF_LOOP_PROBABILITY) / col("nodes")}
    )
    hub_self_loops = node_counts.withColumn("chance", lit(HUB_SELF_LOOP_PROBABILITY))
    return union_by_name([direct_edges, to_hub, from_hub, hub_self_loops]).select(
        *graph, "src", "dst", "chance"
    )


def page_rank(
    edges: DataFrame,
    graph: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Compute the weighted PageRank `score` of each `node`, for all graphs keyed by the `graph` columns at once.

    `edges` must have non-null `src` and `dst` and a positive `weight`. Iteration stops when the total
    absolute score change in one step is below `tolerance`.
    """
    contribution = col("score") * col("chance")
    dst_message = {"node": col("dst"), "score": contribution, "previous": 0.0}
    src_message = {"node": col("src"), "score": 0.0, "previous": contribution}
    messages = explode_fixed_rows([dst_message, src_message])
    join_condition = [
        expr("node <=> src"),
        *(expr(f"scores.{key} <=> moves.{key}") for key in graph),
    ]

    def update_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
        joined = scores.alias("scores").join(transitions.alias("moves"), join_condition)
        by_node = joined.select(*(f"scores.{key}" for key in graph), messages).groupBy(
            *graph, "node"
        )
        return by_node.agg(
            F.sum("score").alias("score"), F.sum("previous").alias("previous")
        )

    transitions = materialize(
        _build_transition_probabilities(materialize(edges), graph, damping)
    )
    initial_scores = transitions.filter("src IS NULL").selectExpr(
        *graph, "dst AS node", "chance AS score"
    )
    converged = _iterate_until_converged(
        initial_scores,
        transitions,
        update_scores,
        sum_or_zero(expr("abs(score - previous)")) < tolerance,
    )
    node_scores = converged.filter("node IS NOT NULL")
    totals = node_scores.groupBy(*graph).agg(F.sum("score").alias("total"))
    return node_scores.join(totals, list(graph)).selectExpr(
        *graph, "node", "score / total AS score"
    )
