"""Match as many dropoffs as possible to pickups that the vacant taxi can reach.

Trip endpoints with the same cell and tick are interchangeable, so they form one node with a ``trips`` count. Space
and time are partitioned into tiles, which bounds the nodes per task regardless of trip density, and each tile is
solved as a maximum flow problem. The tiles are then shifted and solved again, keeping the matches that cross the new
boundaries. A match crosses at most three boundaries, so it lies inside a tile in at least one of four shifts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.executors import ship_library
from kerbline.functions.clock import MICROS_PER_SECOND, wall_micros
from kerbline.operators.range_flow import compute_max_flow
from kerbline.storage.workspace import ScratchSpace

NODE = ("x", "y", "tick")
FREED, TAKEN = (
    tuple(f"{endpoint}_{axis}" for axis in NODE) for endpoint in ("freed", "taken")
)

_TICKS_PER_SECOND = 2
_TILE_CELLS = 12
_TILE_WAITS = 8
_SHIFTS = 4
# Small tiles are batched together to amortise the overhead of each array operation.
_NODES_PER_RUN = 100_000


def to_tick(timestamp_col: str) -> Column:
    """Convert a timestamp to half-second ticks: even for a whole second, odd for any time with a fractional part."""
    micros = wall_micros(timestamp_col)
    fraction = F.pmod(micros, F.lit(MICROS_PER_SECOND))
    seconds = F.call_function("div", micros - fraction, F.lit(MICROS_PER_SECOND))
    return seconds * _TICKS_PER_SECOND + (fraction > 0).cast("int")


@dataclass(frozen=True)
class _Tiling:
    """A shifted grid of tiles, for wait times between ``least`` and ``most`` ticks."""

    least: int
    most: int
    shift: int

    @property
    def _sizes(self) -> tuple[int, int, int]:
        return _TILE_CELLS, _TILE_CELLS, _TILE_WAITS * self.most

    def tile(self, node_cols: tuple[str, ...]) -> Column:
        coords = (
            (F.col(axis) + size * self.shift // _SHIFTS) / size
            for axis, size in zip(node_cols, self._sizes)
        )
        return F.array(*map(F.floor, coords))

    def _locate(self, nodes: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's sequential tile index and its coordinates in that tile. Nodes must be sorted by tile."""
        sizes = np.array(self._sizes)[:, None]
        tiles, offsets = np.divmod(
            np.stack([nodes[axis] for axis in NODE]) + sizes * self.shift // _SHIFTS,
            sizes,
        )
        return np.cumsum(np.diff(tiles, prepend=tiles[:, :1]).any(axis=0)), offsets

    def match(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Match nodes that are sorted by tile, buffering batches so that no tile is split."""
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            if sum(map(len, buffer)) >= _NODES_PER_RUN and (
                last_tile_start := self._locate(batch)[0].argmax()
            ):
                yield self._match_tiles(
                    pa.concat_batches([*buffer, batch.slice(0, last_tile_start)])
                )
                buffer = [batch.slice(last_tile_start)]
            else:
                buffer.append(batch)
        if buffer:
            yield self._match_tiles(pa.concat_batches(buffer))

    def _match_tiles(self, nodes: pa.RecordBatch) -> pa.RecordBatch:
        """Compute a maximum matching within each tile of the batch."""
        tiles, (x, y, ticks) = self._locate(nodes)
        supply = nodes["supply"].to_numpy()
        demand = nodes["demand"].to_numpy()
        # When sorted by this key, the pickups that a taxi can reach in one cell form a contiguous range.
        stride = self._sizes[-1] + self.most
        side = _TILE_CELLS + 1
        keys = ((tiles * side + x) * side + y) * stride + ticks
        dropoffs, pickups = np.flatnonzero(supply), np.flatnonzero(demand)
        dropoffs, pickups = (
            dropoffs[np.argsort(keys[dropoffs])],
            pickups[np.argsort(keys[pickups])],
        )
        # Two timestamps that both have fractional seconds may be further apart, or closer, than their ticks imply.
        margin = nodes["tick"].to_numpy()[dropoffs] % _TICKS_PER_SECOND
        bounds = keys[dropoffs] + np.stack(
            [self.least + margin, self.most - margin + 1]
        )
        cell_offsets = stride * np.add.outer([-side, 0, side], [-1, 0, 1]).ravel()
        pickup_keys = keys[pickups]
        ranges = np.stack(
            [
                pickup_keys.searchsorted(bounds + offset).astype(np.int32)
                for offset in cell_offsets
            ]
        )

        sources, targets, flow = compute_max_flow(
            supply[dropoffs], demand[pickups], ranges, tiles[pickups]
        )
        columns = [
            *(
                nodes[axis].take(rows)
                for rows in (dropoffs[sources], pickups[targets])
                for axis in NODE
            ),
            flow,
        ]
        return pa.record_batch(columns, [*FREED, *TAKEN, "trips"])


def match_trip_ends(
    scratch: ScratchSpace,
    trips: DataFrame,
    min_wait_seconds: int,
    max_wait_seconds: int,
) -> DataFrame:
    """Match ``FREED`` nodes to ``TAKEN`` nodes in the same or a neighbouring cell, with a ``trips`` count per match.

    Each input row must have the columns of both nodes. The wait between matched endpoints lies within the bounds.
    """
    min_ticks, max_ticks = (
        seconds * _TICKS_PER_SECOND for seconds in (min_wait_seconds, max_wait_seconds)
    )
    schema = ", ".join(f"{name} long" for name in (*FREED, *TAKEN, "trips"))

    def unpivot_endpoints(df: DataFrame, count_sql: str) -> DataFrame:
        stack_args = ", ".join([*FREED, count_sql, "0L", *TAKEN, "0L", count_sql])
        return df.selectExpr(
            f"stack(2, {stack_args}) AS ({', '.join(NODE)}, supply, demand)"
        )

    def sum_by_node(df: DataFrame, *extra_keys: str) -> DataFrame:
        return df.groupBy(*extra_keys, *NODE).agg(
            F.sum("supply").alias("supply"), F.sum("demand").alias("demand")
        )

    ship_library(trips.sparkSession)
    nodes = scratch.store(
        sum_by_node(unpivot_endpoints(trips, "1L")), "trip-ends"
    ).frame
    matches = trips.sparkSession.range(0).select(
        *(F.col("id").alias(name) for name in (*FREED, *TAKEN, "trips"))
    )
    for tiling in (_Tiling(min_ticks, max_ticks, shift) for shift in range(_SHIFTS)):
        cross_tile = matches.filter(tiling.tile(FREED) != tiling.tile(TAKEN))
        residual = (
            nodes.union(unpivot_endpoints(cross_tile, "-trips"))
            .withColumn("tile", tiling.tile(NODE))
            .repartition("tile")
        )
        within_tile = (
            sum_by_node(residual, "tile")
            .sortWithinPartitions("tile")
            .drop("tile")
            .mapInArrow(tiling.match, schema)
        )
        matches = scratch.store(cross_tile.union(within_tile), "links").frame
    return matches
