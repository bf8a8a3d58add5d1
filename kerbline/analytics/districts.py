"""Derive districts by community detection on trip flows, so that most trips start and end in the same district.

The objective is modularity: the share of intra-district trips minus the share expected from district sizes alone.
Unlike the raw share, it is not trivially maximised by a single district, so it also determines the number of
districts. Each small block of cells starts as its own district, and blocks are merged with the Louvain method
(Blondel et al., 2008). Individual cells are then iteratively reassigned to the district they share most trips with.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.geo import CELLS_PER_DEGREE, CITY, BoundingBox, route_cells
from kerbline.functions.measures import trip_count
from kerbline.storage.workspace import ScratchSpace, MaterializedTable, store

# Limiting the number of blocks per axis caps the block-to-block flow matrix at 8 MB.
_BLOCKS_PER_AXIS = 32
# A cell leaves its block's district only with a margin above this many trips, to avoid fragmenting the outskirts.
_OWN_DISTRICT_WEIGHT = 3
_MIN_MODULARITY_GAIN = 1e-3
# The resolution (modularity's penalty on district size) is lowered until the intra-district share is high enough.
_RESOLUTIONS = np.linspace(1, 0, 21)

_CELL_COLUMNS = ["cell_x", "cell_y"]


def _block_id(x: str, y: str, box: BoundingBox) -> Column:
    def block_index_sql(cell_col: str, min_degrees: float, max_degrees: float) -> str:
        first_cell, last_cell = (
            math.floor(bound * CELLS_PER_DEGREE) for bound in (min_degrees, max_degrees)
        )
        return f"({cell_col} - ({first_cell})) * {_BLOCKS_PER_AXIS} div {last_cell - first_cell + 1}"

    block_x = block_index_sql(x, box.min_longitude, box.max_longitude)
    block_y = block_index_sql(y, box.min_latitude, box.max_latitude)
    return F.expr(f"int(({block_x}) * {_BLOCKS_PER_AXIS} + {block_y})")


def _detect_communities(flows: np.ndarray, resolution: float) -> np.ndarray:
    """Label each node of a symmetric flow matrix using Louvain: move nodes, aggregate communities, and recurse."""
    degrees = flows.sum(axis=1)
    labels = np.arange(len(flows))
    district_degrees, moved = degrees.copy(), True
    while moved:
        moved = False
        for node in np.flatnonzero(degrees):
            current_label = labels[node]
            district_degrees[current_label] -= degrees[node]
            gains = (
                np.bincount(labels, flows[node], len(flows))
                - resolution * degrees[node] * district_degrees / degrees.sum()
            )
            gains[current_label] -= flows[node, node]
            if gains.max() > gains[current_label] + 1e-9 * degrees[node]:
                labels[node], moved = gains.argmax(), True
            district_degrees[labels[node]] += degrees[node]
    districts, labels = np.unique(labels, return_inverse=True)
    if len(districts) == len(flows):
        return labels
    membership = np.eye(len(districts))[labels]
    return _detect_communities(membership.T @ flows @ membership, resolution)[labels]


def _assign_block_districts(
    edges: DataFrame, min_inside_share: float, box: BoundingBox
) -> tuple[list[int], float]:
    """Return each block's district and the highest resolution that satisfies ``min_inside_share``."""
    block_keys = _block_id(*_CELL_COLUMNS, box).alias("block"), _block_id(
        "other_x", "other_y", box
    ).alias("other")
    adjacency_map = F.map_from_entries(F.collect_list(F.struct("other", "trips")))
    flows = np.zeros((_BLOCKS_PER_AXIS**2,) * 2)
    for block, weights in (
        edges.groupBy(*block_keys)
        .agg(F.sum("trips").alias("trips"))
        .groupBy("block")
        .agg(adjacency_map)
        .collect()
    ):
        flows[block, list(weights)] = list(weights.values())
    active_blocks = np.flatnonzero(flows.any(axis=1))
    districts = np.zeros(len(flows), int)
    for resolution in _RESOLUTIONS:
        districts[active_blocks] = _detect_communities(
            flows[np.ix_(active_blocks, active_blocks)], resolution
        )
        if (
            flows[districts[:, None] == districts].sum()
            >= min_inside_share * flows.sum()
        ):
            break
    return districts.tolist(), float(resolution)


def _endpoint_aggregates() -> list[Column]:
    return [
        F.expr("sum(trips) AS trip_ends"),
        F.expr("sum(if(other_district = district, trips, 0)) AS inside_ends"),
    ]


def _lookup_by_district(values: dict[int, float], district_col: str) -> Column:
    entries = ", ".join(
        f"{district_id}, {value}D" for district_id, value in values.items()
    )
    return F.expr(f"cast(map({entries}) AS map<int, double>)[{district_col}]")


@dataclass(frozen=True)
class _Map:
    """An assignment of grid cells to districts.

    ``cells`` holds each cell's current ``district``, its initial district (``home``), and its ``trips`` to or from
    each ``other_district``. ``shares`` maps each district to its share of all trip endpoints.
    """

    cells: DataFrame
    shares: dict[int, float]
    inside_share: float

    @classmethod
    def of(
        cls, assignments: MaterializedTable, edges: DataFrame, scratch: ScratchSpace
    ) -> "_Map":
        other_cells = assignments.for_join().selectExpr(
            "cell_x AS other_x", "cell_y AS other_y", "district AS other_district"
        )
        grouped_edges = edges.join(other_cells, ["other_x", "other_y"]).groupBy(
            *_CELL_COLUMNS, "other_district"
        )
        cells = grouped_edges.agg(F.sum("trips").alias("trips")).join(
            assignments.for_join(), _CELL_COLUMNS
        )
        cells = scratch.store(cells, "map").frame
        district_totals = (
            cells.groupBy("district").agg(*_endpoint_aggregates()).collect()
        )
        total_endpoints = sum(row.trip_ends for row in district_totals)
        shares = {
            row.district: row.trip_ends / total_endpoints for row in district_totals
        }
        return cls(
            cells,
            shares,
            sum(row.inside_ends / total_endpoints for row in district_totals),
        )

    def modularity(self, resolution: float) -> float:
        return self.inside_share - resolution * sum(
            share**2 for share in self.shares.values()
        )

    def preferences(self, resolution: float) -> DataFrame:
        """Return each cell's best district, scored over its 3x3 neighbourhood to keep districts compact."""
        cell_window = Window.partitionBy(*_CELL_COLUMNS)
        expected_trips = (
            resolution
            * F.sum("trips").over(cell_window)
            * _lookup_by_district(self.shares, "other_district")
        )
        return (
            self.cells.withColumn("east", F.expr("explode(array(-1, 0, 1))"))
            .withColumn("north", F.expr("explode(array(-1, 0, 1))"))
            .groupBy(
                F.expr("cell_x + east AS cell_x"),
                F.expr("cell_y + north AS cell_y"),
                "other_district",
            )
            .agg(
                F.sum("trips").alias("trips"),
                F.expr("max(home) FILTER (WHERE east = 0 AND north = 0) AS home"),
            )
            .withColumns(
                {
                    "home": F.max("home").over(cell_window),
                    "surplus": F.col("trips") - expected_trips,
                }
            )
            .filter(F.isnotnull("home"))
            .withColumn(
                "votes",
                F.expr(
                    f"surplus + if(other_district = home, {_OWN_DISTRICT_WEIGHT}, 0)"
                ),
            )
            .groupBy(*_CELL_COLUMNS, "home")
            .agg(
                F.expr("max(struct(votes, other_district)).other_district AS district")
            )
        )


def flow_districts(
    trips: DataFrame, min_inside_share: float = 0.5, box: BoundingBox = CITY
) -> DataFrame:
    """Assign a ``district`` to each cell where a prepared trip starts or ends, numbered from 1 by descending volume.

    At least ``min_inside_share`` of all trips start and end in the same district. ``trip_ends`` counts the
    cell's pickups and dropoffs, and ``inside_share`` is the fraction of those that belong to intra-district trips.
    """
    if not 0 <= min_inside_share <= 1:
        raise ValueError("min_inside_share must lie between 0 and 1")
    symmetric_edges_sql = "stack(2, from_x, from_y, to_x, to_y, to_x, to_y, from_x, from_y) AS (cell_x, cell_y, other_x, other_y)"
    with ScratchSpace() as scratch:
        edges = scratch.store(
            trips.groupBy(*route_cells()).agg(trip_count()), "routes"
        ).frame.selectExpr(symmetric_edges_sql, "trips")
        block_districts, resolution = _assign_block_districts(
            edges, min_inside_share, box
        )
        initial_district = F.get(
            F.expr(f"array{tuple(block_districts)}"), _block_id(*_CELL_COLUMNS, box)
        )
        assignments = (
            edges.select(*_CELL_COLUMNS)
            .distinct()
            .withColumns({"district": initial_district, "home": initial_district})
        )
        best, gain = (
            _Map.of(scratch.store(assignments, "division"), edges, scratch),
            1.0,
        )
        while best.shares and gain >= _MIN_MODULARITY_GAIN:
            candidate = _Map.of(
                scratch.store(best.preferences(resolution), "division"), edges, scratch
            )
            gain = candidate.modularity(resolution) - best.modularity(resolution)
            if gain <= 0 or candidate.inside_share < min_inside_share:
                break
            best = candidate
        ranks = {
            district: rank
            for rank, district in enumerate(
                sorted(best.shares, key=lambda d: (-best.shares[d], d)), 1
            )
        }
        grouped_cells = best.cells.groupBy(
            *_CELL_COLUMNS,
            _lookup_by_district(ranks, "district").cast("int").alias("district"),
        )
        result = store(grouped_cells.agg(*_endpoint_aggregates()), "districts").frame
    return result.selectExpr(
        *_CELL_COLUMNS,
        "district",
        "trip_ends",
        "inside_ends / trip_ends AS inside_share",
    )
