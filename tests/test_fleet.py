"""Test that trip chains are feasible and have nearly as many links as an exact maximum matching."""

import cProfile
import math
import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pytest

from kerbline.analytics import fleet
from kerbline.operators.cleaning import prepare
from kerbline.operators.matching import _Tiling
from kerbline.plans.inputs import prepared_trips
from tests.awkward import make_edge_case_trips
from tests.support import at, data_folder, frame, haversine_km, make_trip


def cell_of(row, endpoint: str) -> tuple[int, int]:
    return math.floor(row[f"{endpoint}_longitude"] * 200), math.floor(
        row[f"{endpoint}_latitude"] * 200
    )


def find_successors(rows) -> list[list[int]]:
    pickups_by_cell = defaultdict(list)
    for index, row in enumerate(rows):
        pickups_by_cell[cell_of(row, "pickup")].append((index, row["pickup_datetime"]))
    successors = []
    for row in rows:
        (x, y), dropoff_time = cell_of(row, "dropoff"), row["dropoff_datetime"]
        earliest, latest = dropoff_time + timedelta(
            seconds=120
        ), dropoff_time + timedelta(seconds=900)
        candidates = (
            pickup
            for dx in (-1, 0, 1)
            for dy in (-1, 0, 1)
            for pickup in pickups_by_cell[x + dx, y + dy]
        )
        successors.append(
            [
                index
                for index, pickup_time in candidates
                if earliest <= pickup_time <= latest
            ]
        )
    return successors


def max_matching_size(adjacency: list[list[int]]) -> int:
    source_by_target: dict[int, int] = {}

    def try_augment(source: int, visited: set[int]) -> bool:
        for target in sorted(adjacency[source], key=source_by_target.__contains__):
            if target not in visited:
                visited.add(target)
                if target not in source_by_target or try_augment(
                    source_by_target[target], visited
                ):
                    source_by_target[target] = source
                    return True
        return False

    return sum(try_augment(source, set()) for source in range(len(adjacency)))


def assert_near_optimal_chains(trips):
    result = fleet.trip_chains(trips)
    rows = result.toArrow().to_pylist()
    valid_trips = (
        trips.filter("dropoff_datetime > pickup_datetime")
        .select(result.columns[:7])
        .toArrow()
        .to_pylist()
    )
    assert Counter(tuple(row.values())[:7] for row in rows) == Counter(
        tuple(row.values()) for row in valid_trips
    )
    successors = find_successors(rows)
    row_indices = {(row["chain_id"], row["place"]): n for n, row in enumerate(rows)}
    assert len(row_indices) == len(rows)
    for (chain_id, position), index in row_indices.items():
        row = rows[index]
        if position == 1:
            assert row["idle_seconds"] is row["empty_km"] is None
            continue
        previous_row = rows[row_indices[chain_id, position - 1]]
        assert index in successors[row_indices[chain_id, position - 1]]
        assert (
            row["idle_seconds"]
            == (row["pickup_datetime"] - previous_row["dropoff_datetime"]).seconds
        )
        empty_km = haversine_km(
            tuple(previous_row.values())[5:7], tuple(row.values())[3:5]
        )
        assert row["empty_km"] == pytest.approx(empty_km, abs=0.00051)
    assert (
        sum(row["place"] > 1 for row in rows)
        >= 0.98 * max_matching_size(successors)
        > 0
    )


def test_chains_are_near_optimal_on_sample_trips(spark):
    assert_near_optimal_chains(prepared_trips(spark, data_folder("sf0.01")))


def test_dense_traffic_with_duplicates_and_subsecond_timestamps(spark, monkeypatch):
    monkeypatch.setattr(fleet, "_TRIPS_PER_BLOCK", 16)
    rng = random.Random(0)

    def sample_point():
        return -73.97 + rng.random() / 15, 40.72 + rng.random() / 15

    pickup_times = (
        at("2024-01-03 07:00") + timedelta(seconds=rng.randrange(40_000) / 4)
        for _ in range(2000)
    )
    dense_trips = [
        make_trip(None, sample_point(), sample_point(), time, rng.randrange(60, 600))
        for time in pickup_times
    ]
    duplicates = [make_trip()] * 70 + [
        make_trip(start=(-73.95, 40.8), end=(-73.9, 40.8), when="2024-01-03 08:25:00")
    ] * 50
    assert_near_optimal_chains(
        prepare(frame(spark, dense_trips + duplicates + make_edge_case_trips()))
    )


def make_random_nodes(
    seed: int, count: int, grid_size: int, num_ticks: int
) -> pa.Table:
    """Generate random trip endpoint nodes, sorted by tile, with supply and demand of up to three trips each."""
    rng = np.random.default_rng(seed)
    tick, x, y = np.unique(
        rng.integers(0, [num_ticks, grid_size, grid_size], (count, 3)), axis=0
    ).T
    supply, demand = rng.integers(0, 4, (2, len(tick)))
    return pa.table({"x": x, "y": y, "tick": tick, "supply": supply, "demand": demand})


def is_reachable(dropoff: tuple, pickup: tuple) -> bool:
    margin = dropoff[2] % 2
    is_nearby = abs(dropoff[0] - pickup[0]) <= 1 and abs(dropoff[1] - pickup[1]) <= 1
    return (
        is_nearby
        and 240 + margin <= pickup[2] - dropoff[2] <= 1800 - margin
        and dropoff[2] // 14_400 == pickup[2] // 14_400
    )


@pytest.mark.parametrize("count", [1, 2, 30, 120, 300])
def test_finds_maximum_matching_per_tile(count, monkeypatch):
    monkeypatch.setattr("kerbline.operators.matching._NODES_PER_RUN", 50)
    for seed in range(9):
        nodes = make_random_nodes(
            seed, count, 1 + seed, [3000, 14_400, 60_000][seed % 3]
        )
        rows = [tuple(row.values()) for row in nodes.to_pylist()]
        dropoffs, pickups = (
            [row[:3] for row in rows for _ in range(row[count_index])]
            for count_index in (3, 4)
        )
        batches = _Tiling(240, 1800, 0).match(nodes.to_batches(16))
        matches = [
            tuple(link.values()) for batch in batches for link in batch.to_pylist()
        ]
        links = [(link[:3], link[3:6]) for link in matches for _ in range(link[6])]
        assert len(set(links)) == len(matches) and all(
            is_reachable(*link) for link in links
        )
        assert Counter(a for a, _ in links) <= Counter(dropoffs) and Counter(
            b for _, b in links
        ) <= Counter(pickups)
        assert len(links) == max_matching_size(
            [[n for n, b in enumerate(pickups) if is_reachable(a, b)] for a in dropoffs]
        )


def test_dense_tile_matching_avoids_per_node_search():
    nodes = make_random_nodes(0, 60_000, 12, 14_400)
    with cProfile.Profile() as profile:
        assert sum(map(len, _Tiling(240, 1800, 0).match(nodes.to_batches(10_000))))
    assert sum(entry.callcount for entry in profile.getstats()) < 10 * len(nodes)
