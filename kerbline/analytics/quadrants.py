"""Adaptive quadtree that subdivides the city by pickup density.

The tree is built without iterating over levels. A single pass counts pickups per cell at the maximum depth, and those
counts are rolled up to every level. A node is a leaf if it is within capacity and its parent is not.
"""

import json
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.geo import CITY, BoundingBox
from kerbline.functions.measures import trip_count
from kerbline.storage.workspace import store

# Gives sub-metre cells at city scale. Bin edges are embedded in the query plan and double in number with each level.
_MAX_DEPTH = 16


def _bin_edges(low: float, high: float, depth: int) -> Column:
    """Return the 2^depth + 1 bin edges from repeated bisection, bit-identical to splitting each node recursively."""
    edges = [float(low), float(high)]
    for _ in range(depth):
        edges = [edge for a, b in pairwise(edges) for edge in (a, a + (b - a) / 2)] + [
            edges[-1]
        ]
    return F.from_json(F.lit(json.dumps(edges)), "array<double>")


def _bin_index(
    coordinate_col: str, edges: Column, low: float, high: float, depth: int
) -> Column:
    """Return the index of the bin containing the coordinate. A value on an edge falls in the lower bin."""
    value = F.col(coordinate_col)
    max_index = 2**depth - 1
    # Find the nearest edge by division, then compare against its exact value to choose the bin.
    nearest = F.rint(
        (value - low) * (2**depth / (high - low) if high > low else 0)
    ).cast("int")
    return F.least(
        F.greatest(nearest - (value <= F.get(edges, nearest)).cast("int"), F.lit(0)),
        F.lit(max_index),
    )


def adaptive_quadrants(
    trips: DataFrame,
    max_share: float = 0.01,
    max_depth: int = 12,
    box: BoundingBox = CITY,
) -> DataFrame:
    """Return the bounds and trip count of each non-empty quadtree leaf, built from prepared ``trips``.

    A node is split if it contains more than ``max_share`` of all pickups and has not reached ``max_depth``. The four
    zones have depth 1, and ``path`` lists a node's zone digits from root to leaf.
    """
    if not 1 <= max_depth <= _MAX_DEPTH:
        raise ValueError(f"max_depth must lie between 1 and {_MAX_DEPTH}")
    lon_bin_spec = (box.min_longitude, box.max_longitude, max_depth)
    lat_bin_spec = (box.min_latitude, box.max_latitude, max_depth)
    lon_edges = _bin_edges(*lon_bin_spec)
    lat_edges = _bin_edges(*lat_bin_spec)
    trips_by_cell = trips.groupBy(
        _bin_index("pickup_longitude", lon_edges, *lon_bin_spec).alias("x"),
        _bin_index("pickup_latitude", lat_edges, *lat_bin_spec).alias("y"),
    )
    cell_counts = store(
        trips_by_cell.agg(trip_count()), "squares", trips=F.sum("trips")
    )

    capacity = f"{max_share!r}BD * {cell_counts.measured['trips'] or 0}"
    levels_below = f"{max_depth} - depth"
    sibling_window = Window.partitionBy(
        "depth", F.shiftright("x", 1), F.shiftright("y", 1)
    )
    leaves = (
        cell_counts.frame.withColumn(
            "depth", F.expr(f"explode(sequence(1, {max_depth}))")
        )
        .groupBy(
            "depth",
            *(F.expr(f"shiftright({axis}, {levels_below}) AS {axis}") for axis in "xy"),
        )
        .agg(F.sum("trips").alias("trips"))
        .withColumn("parent_trips", F.sum("trips").over(sibling_window))
        .filter(
            f"(depth = 1 OR parent_trips > {capacity}) AND (depth = {max_depth} OR trips <= {capacity})"
        )
    )

    def get_edge(edges: Column, index_sql: str) -> Column:
        return F.get(edges, F.expr(f"shiftleft({index_sql}, {levels_below})"))

    # Each zone digit is 4, minus 1 if east and minus 2 if north; the bits of x and y encode this for each level.
    return leaves.select(
        F.expr(
            "string(bigint(repeat('4', depth)) - bigint(bin(x)) - 2 * bigint(bin(y))) AS path"
        ),
        "depth",
        get_edge(lon_edges, "x").alias("min_longitude"),
        get_edge(lon_edges, "x + 1").alias("max_longitude"),
        get_edge(lat_edges, "y").alias("min_latitude"),
        get_edge(lat_edges, "y + 1").alias("max_latitude"),
        "trips",
    )
