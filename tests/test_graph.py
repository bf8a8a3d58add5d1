"""Test the graph algorithms and the queries built on them against reference implementations."""

import heapq
import random
from collections import defaultdict

import numpy as np
import pytest

from kerbline.analytics.network import travel_time_from_point
from kerbline.functions.geo import Point
from kerbline.operators.graph import (
    connected_components,
    shortest_paths,
    compute_pagerank,
)
from kerbline.plans import places
from kerbline.plans.inputs import prepared_trips
from tests.support import assert_same_rows, data_folder, frame, select

EDGE_SCHEMA = "source bigint, target bigint"


def reference_pagerank(edges, damping=0.85):
    index = {
        node: n for n, node in enumerate({node for edge in edges for node in edge[:2]})
    }
    weights = np.zeros((len(index), len(index)))
    for source, target, weight in edges:
        weights[index[source], index[target]] += weight
    transition_matrix = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    scores = np.linalg.solve(
        np.eye(len(index)) - damping * transition_matrix.T, np.ones(len(index))
    )
    return dict(zip(index, scores / scores.sum()))


def dijkstra(edges, start):
    adjacency = defaultdict(list)
    for source, target, cost in edges:
        adjacency[source].append((target, cost))
    distances, heap = {}, [(0, 0, start)]
    while heap:
        cost, hops, node = heapq.heappop(heap)
        if node not in distances:
            distances[node] = (cost, hops)
            for target, edge_cost in adjacency[node]:
                heapq.heappush(heap, (cost + edge_cost, hops + 1, target))
    return distances


@pytest.mark.parametrize(
    "links",
    [
        pytest.param([(1, 1, 5)], id="one node"),
        pytest.param(
            [(0, leaf, 1 + leaf) for leaf in range(1, 40)], id="mostly dead ends"
        ),
        pytest.param(
            [
                (1, 2, 1),
                (2, 1, 1),
                (3, 1, 1),
                (4, 4, 9),
                (5, 5, 99),
                (5, 4, 1),
                (-6, 3, 2),
            ],
            id="traps",
        ),
    ],
)
def test_pagerank_matches_reference_within_tolerance(spark, links):
    scores = dict(
        compute_pagerank(frame(spark, links, f"{EDGE_SCHEMA}, weight bigint")).collect()
    )
    assert scores == pytest.approx(reference_pagerank(links), rel=1e-3)
    assert sum(scores.values()) == pytest.approx(1)


def test_cell_pagerank_matches_reference_on_sample_trips(spark):
    folder = data_folder("sf0.01")
    routes = select(
        folder,
        "SELECT from_x, from_y, to_x, to_y, count(*) FROM clean_trips GROUP BY ALL",
    )
    scores = {
        (x, y): score for x, y, score in places.cell_flow_rank(spark, folder).collect()
    }
    assert scores == pytest.approx(
        reference_pagerank([(r[:2], r[2:4], r[4]) for r in routes]), rel=1e-3
    )


def check_shortest_paths(spark):
    chain = [(n, n + 1, 1) for n in range(12)]
    # Add a high-cost shortcut, an equal-cost shortcut with fewer hops, a zero-cost cycle and unreachable nodes.
    edges = [
        *chain,
        (0, 12, 50),
        (2, 5, 3),
        (7, 30, 0),
        (30, 7, 0),
        (40, 41, 1),
        (41, 0, 1),
    ]
    paths = shortest_paths(
        frame(spark, edges, f"{EDGE_SCHEMA}, cost int"),
        frame(spark, [(0,)], "node bigint"),
    )
    assert_same_rows(
        paths,
        [(node, *cost_and_hops) for node, cost_and_hops in dijkstra(edges, 0).items()],
    )


def test_shortest_paths_break_ties_by_fewest_hops(spark):
    check_shortest_paths(spark)


def test_shortest_paths_with_shuffle_joins(spark, without_broadcasts):
    check_shortest_paths(spark)


def test_shortest_paths_reject_negative_costs(spark):
    with pytest.raises(ValueError, match="negative"):
        shortest_paths(
            frame(spark, [(0, 1, -1)], f"{EDGE_SCHEMA}, cost int"),
            frame(spark, [(0,)], "node bigint"),
        )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_travel_times_match_dijkstra_on_median_durations(spark, awkward_data, tables):
    folder = data_folder("sf0.01") if tables == "sample" else str(awkward_data)
    routes = select(
        folder,
        """SELECT from_x, from_y, to_x, to_y, list(trip_duration ORDER BY trip_duration)[(count(*) + 1) // 2]
           FROM clean_trips WHERE trip_duration BETWEEN 1 AND 10800 GROUP BY from_x, from_y, to_x, to_y""",
    )
    expected = dijkstra([(r[:2], r[2:4], r[4]) for r in routes], (-14798, 8151))
    assert_same_rows(
        places.travel_time_from_point(spark, folder),
        [(*cell, *cost_and_hops) for cell, cost_and_hops in expected.items()],
    )


def test_origin_without_trips_reaches_only_itself(spark, awkward_data):
    reachable_df = travel_time_from_point(
        prepared_trips(spark, str(awkward_data)), Point(0.5, -0.5)
    )
    assert reachable_df.collect() == [(100, -100, 0, 0)]


def test_connected_components_handle_paths_of_any_length(spark):
    shuffled = random.Random(7).sample(range(1000, 1300), 300)
    groups = [list(range(400)), shuffled, [2000, 2001], [3000], [3001]]
    edges = [pair for group in groups for pair in zip(group, group[1:])] + [
        (3000, 3000),
        (2001, 2000),
    ]
    nodes = frame(spark, [(node,) for group in groups for node in group], "node bigint")
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        nodes, frame(spark, edges, EDGE_SCHEMA)
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(group) for group in groups
    ]
