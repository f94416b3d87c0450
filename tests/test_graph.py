import numpy as np
import pytest

from tests.support import assert_rows, create_df, collect_sql_rows, collect_tuples
from tollgauge.operators import graph
from tollgauge.plans.volume import location_flow_rank


@pytest.fixture(params=["small", "large"])
def either_graph_size(request, monkeypatch):
    """Run a test on both the small-graph and large-graph (no broadcast, multiple tasks) code paths."""
    if request.param == "large":
        monkeypatch.setattr(graph, "fits_broadcast", lambda edges, rows: False)
        monkeypatch.setattr(graph, "EDGES_PER_TASK", 10)


def create_adjacency_df(spark, edges):
    return graph.symmetrize_edges(
        create_df(spark, "locationid bigint, neighbour_id bigint", edges)
    )


def create_nodes_df(spark, node_ids):
    return create_df(spark, "node bigint", [(node,) for node in node_ids])


def solve_exact_pagerank(edges):
    """Compute PageRank per (graph, node) by solving each graph's linear system directly."""
    ranks = {}
    for graph_id in {edge[0] for edge in edges}:
        graph_edges = [edge[1:] for edge in edges if edge[0] == graph_id]
        node_index = {
            node: i
            for i, node in enumerate(
                {node for edge in graph_edges for node in edge[:2]}
            )
        }
        weights = np.zeros((len(node_index), len(node_index)))
        for source, target, weight in graph_edges:
            weights[node_index[source], node_index[target]] += weight
        weights[weights.sum(axis=1) == 0] = 1
        transition_matrix = weights / weights.sum(axis=1, keepdims=True)
        scores = np.linalg.solve(
            np.eye(len(node_index)) - 0.85 * transition_matrix.T,
            np.full(len(node_index), 0.15 / len(node_index)),
        )
        ranks |= {(graph_id, node): scores[i] for node, i in node_index.items()}
    return ranks


def test_hop_distances_use_shortest_path_in_long_chain(spark, either_graph_size):
    chain_edges = [(node + 1, node) for node in range(14)]
    distances_df = graph.compute_hop_distances(
        create_adjacency_df(spark, [*chain_edges, (0, 3), (0, 3), (50, 51)]),
        create_nodes_df(spark, [0, 99]),
    )
    assert_rows(
        distances_df,
        [(0, 0), (99, 0), (1, 1), (2, 2), *((node, node - 2) for node in range(3, 15))],
    )


def test_connected_components_ignore_paths_through_excluded_nodes(
    spark, either_graph_size
):
    path = [9, 3, 8, 4, 7, 5, 6, 11, 10, 2, 100, 1, 20]
    included_nodes = [node for node in path if node != 100] + [30]
    components_df = graph.connected_components(
        create_adjacency_df(spark, list(zip(path, path[1:]))),
        create_nodes_df(spark, included_nodes),
    )
    assert_rows(
        components_df, [*((node, 2) for node in path[:10]), (1, 1), (20, 1), (30, 30)]
    )


def test_pagerank_handles_dangling_nodes_self_loops_and_disconnected_components(
    spark, either_graph_size
):
    star_edges = [(1, 0, leaf, leaf) for leaf in range(1, 30)]
    cyclic_edges = [
        (2, 1, 2, 3),
        (2, 2, 1, 1),
        (2, 2, 2, 4),
        (2, 2, 3, 1),
        (2, 7, 8, 1),
        (2, 8, 7, 5),
        (2, 9, 7, 2),
    ]
    edges = [*star_edges, *cyclic_edges, (3, 5, 5, 1)]
    ranks_df = graph.page_rank(
        create_df(spark, "name int, src bigint, dst bigint, weight bigint", edges),
        ["name"],
    )
    assert {row[:2]: row[2] for row in collect_tuples(ranks_df)} == pytest.approx(
        solve_exact_pagerank(edges), abs=1e-8
    )


def test_flow_rank_matches_exact_pagerank_per_year(spark, medium_dir):
    edges = collect_sql_rows(
        medium_dir,
        """SELECT src_year, pickup_loc, dropoff_loc, count(*) FROM {trip_facts}
           WHERE src_year IN (2024, 2025) AND pickup_loc + dropoff_loc IS NOT NULL GROUP BY ALL""",
    )
    ranks = collect_tuples(location_flow_rank(spark, medium_dir))
    assert {row[:2]: row[3] for row in ranks} == pytest.approx(
        solve_exact_pagerank(edges), rel=1e-7
    )
    assert {(location,) for _, location, in_zone, _ in ranks if in_zone} == set(
        collect_sql_rows(medium_dir, "FROM toll_zone")
    )
