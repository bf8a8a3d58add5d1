"""Graph analytics with grid cells as nodes and trips as edges. Each function takes prepared trips.

Trips are read once and aggregated to one edge per route, so iteration cost does not grow with the trip count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import (
    MIDTOWN,
    Point,
    grid_cell,
    cell_from_id,
    cell_id,
    route_cells,
)
from kerbline.functions.measures import MAX_PLAUSIBLE_SECONDS, has_plausible_duration
from kerbline.operators.cumulative import exact_percentiles
from kerbline.operators.graph import shortest_paths, compute_pagerank


def _trips_to_edges(trips: DataFrame) -> DataFrame:
    return trips.select(*route_cells(), "trip_duration").select(
        cell_id("from_x", "from_y").alias("source"),
        cell_id("to_x", "to_y").alias("target"),
        "trip_duration",
    )


def cell_pagerank(
    trips: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Compute the PageRank of each grid cell, with edges weighted by trip count."""
    edges = (
        _trips_to_edges(trips)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return compute_pagerank(edges, damping, tolerance).select(
        *cell_from_id("node"), "score"
    )


def travel_time_from_point(trips: DataFrame, start: Point = MIDTOWN) -> DataFrame:
    """Compute the shortest travel time from ``start`` to each cell, using median route duration as the edge cost."""
    trip_edges = _trips_to_edges(trips.filter(has_plausible_duration())).filter(
        "source != target"
    )
    edges = exact_percentiles(
        trip_edges,
        ["source", "target"],
        "trip_duration",
        {"cost": 50},
        MAX_PLAUSIBLE_SECONDS,
    )
    origin = (
        trips.sparkSession.range(0, 1, 1, 1)
        .select(*grid_cell(start))
        .select(cell_id("cell_x", "cell_y").alias("node"))
    )
    return shortest_paths(edges, origin).select(
        *cell_from_id("node"), F.col("cost").alias("travel_seconds"), "legs"
    )
