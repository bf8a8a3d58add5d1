"""Exact radius aggregation and k-nearest-neighbour search for a batch of probe points.

Joining each probe to every nearby row is quadratic in the point density. Instead, rows at the same position are
combined into a site, and the sites are indexed in a tree of grid cells in which every dense cell is split into
4 x 4 child cells. All probes traverse the tree together, one join per level. A probe expands only the cells that
cannot be resolved from their aggregates, and is compared with individual sites only in leaf cells.

Probes and rows both have the columns ``longitude`` and ``latitude``, and the join key column named by ``key``.
Distances are compared in whole metres.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.geo import (
    KM_PER_DEGREE,
    POSITION,
    BoundingBox,
    Point,
    distance_metres,
    in_bounding_box,
)
from kerbline.operators.grouping import top_per_group
from kerbline.operators.joins import Size, join_salted, join_spread
from kerbline.storage.workspace import ScratchSpace, MaterializedTable, store

MAX_LEAF_SITES = 128

_SPLIT_FACTOR = 4
_PROBES_PER_SALT_BUCKET = 64
# About a tenth of a micrometre. Cells this small are always leaves, regardless of their site count.
_MAX_CELLS_PER_DEGREE = 2**40
_METRES_PER_DEGREE = 1000 * KM_PER_DEGREE
# Keeps the distance bounds valid despite floating-point error.
_TOLERANCE_METRES = 1e-6

_SITE = Point("_site_longitude", "_site_latitude")


def _choose_grid_resolution(metres: float) -> int:
    """Return cells per degree for the finest grid with cells at least ``metres`` tall. Powers of two nest exactly."""
    return 2 ** max(0, math.floor(math.log2(_METRES_PER_DEGREE / max(metres, 1))))


def _with_longitude_scales(candidates: DataFrame) -> DataFrame:
    """Add the minimum and maximum metres per degree of longitude within each probe's search radius.

    Planar distances at these two scales bound the true distance, and need no trigonometry per pair.
    """
    radius_degrees = f"(_reach + 1) / {_METRES_PER_DEGREE}D"
    return candidates.selectExpr(
        "*",
        f"cos(radians(least(abs(latitude) + {radius_degrees}, 90))) * {_METRES_PER_DEGREE}D AS _shortest",
        f"cos(radians(greatest(abs(latitude) - {radius_degrees}, 0))) * {_METRES_PER_DEGREE}D AS _longest",
    )


def _distance_lower_bound_sql(dlon: str, dlat: str) -> str:
    """Return SQL for a lower bound in whole metres, given the degree offsets of a point within the search radius."""
    return f"rint(sqrt(pow({dlon} * _shortest, 2) + pow({dlat} * {_METRES_PER_DEGREE}D, 2)) - {_TOLERANCE_METRES}D)"


def _distance_upper_bound_sql(dlon: str, dlat: str) -> str:
    """Return SQL for an upper bound in whole metres. Valid when the bound itself is within the search radius."""
    return f"rint(sqrt(pow({dlon} * _longest, 2) + pow({dlat} * {_METRES_PER_DEGREE}D, 2)) + {_TOLERANCE_METRES}D)"


@dataclass(frozen=True)
class _TreeLevel:
    """One level of the tree. ``candidates`` holds probe-cell pairs, with the search radius in metres in ``_reach``."""

    key: str
    cells: DataFrame
    cells_size: Size
    leaf_sites: DataFrame
    leaf_sites_size: Size
    crowded_sites: DataFrame
    crowded_cells: int

    def _join(
        self, probes: DataFrame, table: DataFrame, size: Size, *cell_keys: str
    ) -> DataFrame:
        if not size.fits_broadcast:
            return join_salted(
                probes, table, [self.key, *cell_keys], POSITION, _PROBES_PER_SALT_BUCKET
            )
        # Probe rows are small but expensive to process, so the partition count must not depend on their size.
        num_partitions = int(
            probes.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return probes.repartition(num_partitions, self.key, *POSITION).join(
            F.broadcast(table), [self.key, *cell_keys]
        )

    def visit(self, candidates: DataFrame) -> DataFrame:
        """Expand candidates to this level's cells within the radius, with distance bounds ``_near`` and ``_far``."""
        probes = candidates.selectExpr(
            self.key, *POSITION, "_reach", "_x AS _outer_x", "_y AS _outer_y"
        )
        lower_bound = _distance_lower_bound_sql(
            "greatest(_west - longitude, longitude - _east, 0)",
            "greatest(_south - latitude, latitude - _north, 0)",
        )
        upper_bound = _distance_upper_bound_sql(
            "greatest(longitude - _west, _east - longitude)",
            "greatest(latitude - _south, _north - latitude)",
        )
        return (
            self._join(
                _with_longitude_scales(probes),
                self.cells,
                self.cells_size,
                "_outer_x",
                "_outer_y",
            )
            .selectExpr("*", f"{lower_bound} AS _near", f"{upper_bound} AS _far")
            .filter("_near <= _reach")
            .drop(
                "_outer_x",
                "_outer_y",
                "_west",
                "_east",
                "_south",
                "_north",
                "_shortest",
                "_longest",
            )
        )

    def sites_in(self, candidates: DataFrame) -> DataFrame:
        """Return the sites within the search radius from this level's candidate leaf cells."""
        probes = candidates.filter("NOT _crowded").select(
            self.key, *POSITION, "_reach", "_x", "_y"
        )
        deltas = [f"({site} - {probe})" for site, probe in zip(_SITE, POSITION)]
        return (
            self._join(
                _with_longitude_scales(probes),
                self.leaf_sites,
                self.leaf_sites_size,
                "_x",
                "_y",
            )
            .withColumn("metres", distance_metres(POSITION, _SITE))
            .filter(
                f"{_distance_lower_bound_sql(*deltas)} <= _reach AND ({_distance_upper_bound_sql(*deltas)} <= _reach OR metres <= _reach)"
            )
            .drop("_x", "_y", "_reach", "_shortest", "_longest", *_SITE)
        )

    def first_sites_in(
        self, tied_candidates: DataFrame, tie_break: Sequence[Column], k: int
    ) -> DataFrame:
        """Return the top ``k`` sites of each dense candidate cell whose sites all tie on distance in whole metres."""
        probes = tied_candidates.selectExpr(
            self.key, *POSITION, "_x", "_y", "_near AS metres"
        )
        top_sites = top_per_group(
            self.crowded_sites, [self.key, "_x", "_y"], tie_break, k
        ).drop("place", *_SITE)
        size = Size(k * self.crowded_cells, self.leaf_sites_size.text_bytes)
        return self._join(probes, top_sites, size, "_x", "_y").drop("_x", "_y")


def _summarize_cells(
    sites: DataFrame, key: str, sum_columns: Sequence[str]
) -> DataFrame:
    """Compute each cell's row count (``_rows``), bounding box and totals of ``sum_columns``."""
    return sites.groupBy(key, "_x", "_y").agg(
        F.count("*").alias("_rows"),
        F.min(_SITE.longitude).alias("_west"),
        F.max(_SITE.longitude).alias("_east"),
        F.min(_SITE.latitude).alias("_south"),
        F.max(_SITE.latitude).alias("_north"),
        *(F.sum(name).alias(name) for name in sum_columns),
    )


def _levels(
    scratch: ScratchSpace,
    rows: DataFrame,
    key: str,
    sum_columns: Sequence[str],
    cells_per_degree: int,
    leaf_sites: int,
) -> Iterator[_TreeLevel]:
    """Yield the levels of the tree over ``rows`` top-down, ending with the first level that has no dense cells."""
    sites = scratch.store(rows.withColumnsRenamed(dict(zip(POSITION, _SITE))), "sites")
    join_keys = [key, "_x", "_y"]
    remaining, cells_per_parent = sites.frame, 1
    while True:
        grid = {
            axis: F.expr(f"floor({coord} * {cells_per_degree})")
            for axis, coord in zip(("_x", "_y"), _SITE)
        }
        indexed_sites = remaining.withColumns(grid)
        is_dense = F.expr(
            f"_rows > {leaf_sites} AND {cells_per_degree} < {_MAX_CELLS_PER_DEGREE}"
        )
        cells = scratch.store(
            _summarize_cells(indexed_sites, key, sum_columns).withColumn(
                "_crowded", is_dense
            ),
            "cells",
            crowded=F.count_if("_crowded"),
            in_leaves=F.expr("coalesce(sum(if(_crowded, 0, _rows)), 0)"),
        )
        dense_count = cells.measured["crowded"]
        dense_cells = cells.frame.filter("_crowded").select(*join_keys)
        join_dense = partial(
            join_spread,
            indexed_sites,
            dense_cells,
            Size(dense_count),
            join_keys,
            _SITE.longitude,
        )
        if dense_count:
            leaves = join_dense("left_anti")
            remaining = scratch.store(join_dense("left_semi"), "sites").frame
        else:
            leaves = indexed_sites
            remaining = indexed_sites.filter("false")
        parent_cell = {
            f"_outer{axis}": F.expr(f"floor({axis} / {cells_per_parent})")
            for axis in grid
        }
        yield _TreeLevel(
            key=key,
            cells=cells.frame.withColumns(parent_cell),
            cells_size=cells.size,
            leaf_sites=leaves,
            leaf_sites_size=Size(cells.measured["in_leaves"], sites.size.text_bytes),
            crowded_sites=remaining,
            crowded_cells=dense_count,
        )
        if not dense_count:
            return
        cells_per_degree, cells_per_parent = (
            cells_per_degree * _SPLIT_FACTOR,
            _SPLIT_FACTOR,
        )


def _merge_level_results(
    scratch: ScratchSpace,
    results: Sequence[DataFrame],
    aggregate: Callable[[DataFrame], DataFrame],
) -> MaterializedTable:
    """Union and aggregate the per-level results. Each level runs as a separate job so it can use the whole cluster."""
    if len(results) > 1:
        results = [
            scratch.store(aggregate(result), "found").frame for result in results
        ]
    return store(aggregate(reduce(DataFrame.unionByName, results)), "search-result")


def _explode_to_root_cells(
    probes: DataFrame,
    key: str,
    radius_metres: int,
    cells_per_degree: int,
    box: BoundingBox,
) -> DataFrame:
    """Explode each probe near the box into one row per root cell that its search radius may overlap."""
    lat_margin = (radius_metres + 1) / _METRES_PER_DEGREE
    max_abs_latitude = (
        max(abs(box.min_latitude), abs(box.max_latitude)) + 2 * lat_margin
    )
    lon_margin = lat_margin / math.cos(math.radians(min(max_abs_latitude, 90)))
    if max(abs(box.min_longitude), abs(box.max_longitude)) + lon_margin > 180:
        raise ValueError(
            f"a search of {radius_metres} m around {box} would cross a pole or the 180th meridian"
        )
    buffered_box = BoundingBox(
        box.min_longitude - lon_margin,
        box.max_longitude + lon_margin,
        box.min_latitude - lat_margin,
        box.max_latitude + lat_margin,
    )

    def explode_cell_range(coordinate: str, margin: float) -> Column:
        low, high = (
            f"floor(({coordinate} {sign} {margin}D) * {cells_per_degree})"
            for sign in "-+"
        )
        return F.expr(f"explode(sequence({low}, {high}))")

    return (
        probes.filter(in_bounding_box(POSITION, buffered_box))
        .select(key, *POSITION, F.lit(float(radius_metres)).alias("_reach"))
        .withColumn("_x", explode_cell_range("longitude", lon_margin))
        .withColumn("_y", explode_cell_range("latitude", lat_margin))
    )


def sum_within_radius(
    probes: DataFrame,
    rows: DataFrame,
    key: str,
    sum_columns: Sequence[str],
    radius_metres: int,
    box: BoundingBox,
    leaf_sites: int = MAX_LEAF_SITES,
) -> MaterializedTable:
    """Sum ``sum_columns`` over the rows within ``radius_metres`` of each probe.

    Probes must be distinct and all rows must lie in ``box``. A cell entirely within the radius contributes its
    pre-aggregated totals without being expanded. Probes with no rows in range are omitted.
    """

    def sum_by_position(df: DataFrame) -> DataFrame:
        return df.groupBy(key, *POSITION).agg(
            *(F.sum(name).alias(name) for name in sum_columns)
        )

    cells_per_degree = _choose_grid_resolution(radius_metres)
    candidates = _explode_to_root_cells(
        probes, key, radius_metres, cells_per_degree, box
    )
    results = []
    with ScratchSpace() as scratch:
        for level in _levels(
            scratch,
            sum_by_position(rows),
            key,
            sum_columns,
            cells_per_degree,
            leaf_sites,
        ):
            visited = level.visit(candidates)
            if level.crowded_cells:
                visited = scratch.store(visited, "visits").frame
            contained, candidates = visited.filter("_far <= _reach"), visited.filter(
                "_far > _reach"
            )
            results.append(
                contained.select(key, *POSITION, *sum_columns).unionByName(
                    level.sites_in(candidates).drop("metres")
                )
            )
        return _merge_level_results(scratch, results, sum_by_position)


def find_nearest_within_radius(
    probes: DataFrame,
    rows: DataFrame,
    key: str,
    k: int,
    tie_break: Sequence[Column],
    radius_metres: int,
    box: BoundingBox,
    leaf_sites: int = MAX_LEAF_SITES,
) -> MaterializedTable:
    """Find the ``k`` nearest rows within ``radius_metres`` of each probe.

    Probes must be distinct and all rows must lie in ``box``. The result has the probe's position, the rows' other
    columns, the distance in ``metres`` and a 1-based rank in ``place``. At each level the search radius shrinks to
    the smallest upper bound of any cell with at least ``k`` rows, so in a dense area only adjacent cells are expanded.
    """
    # Rows at the same position are equidistant from every probe, so only the top k of them can ever be selected.
    eligible_rows = top_per_group(rows, [key, *POSITION], tie_break, k).drop("place")
    # Each window partition holds the cells that a probe visits on one level, not individual rows.
    radius_bound = F.min(F.when(F.col("_rows") >= k, F.col("_far"))).over(
        Window.partitionBy(key, *POSITION)
    )
    # Sites in a cluster under a metre wide tie on distance, so there is no need to descend further.
    is_tied = F.expr("_crowded AND _near = _far")
    cells_per_degree = _choose_grid_resolution(radius_metres / 3)
    candidates = _explode_to_root_cells(
        probes, key, radius_metres, cells_per_degree, box
    )
    results = []
    with ScratchSpace() as scratch:
        for level in _levels(
            scratch, eligible_rows, key, [], cells_per_degree, max(leaf_sites, k)
        ):
            visited = level.visit(candidates).withColumn(
                "_reach", F.least("_reach", radius_bound)
            )
            candidates = visited.filter("_near <= _reach")
            if level.crowded_cells:
                materialized = scratch.store(
                    candidates, "visits", tied=F.count_if(is_tied)
                )
                if materialized.measured["tied"]:
                    results.append(
                        level.first_sites_in(
                            materialized.frame.filter(is_tied), tie_break, k
                        )
                    )
                candidates = materialized.frame.filter(~is_tied)
            results.append(level.sites_in(candidates))
        order_by = ["metres", *tie_break]
        return _merge_level_results(
            scratch,
            results,
            lambda sites: top_per_group(sites, [key, *POSITION], order_by, k),
        )
