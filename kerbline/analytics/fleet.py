"""Link trips into a small number of single-taxi chains to estimate idle time and empty kilometres between fares."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.geo import DROPOFF, PICKUP, Point, grid_cell, distance_metres
from kerbline.operators.cumulative import running_total
from kerbline.operators.matching import FREED, TAKEN, match_trip_ends, to_tick
from kerbline.storage.workspace import ScratchSpace, store

_TRIP_COLUMNS = ("id", "pickup_datetime", "dropoff_datetime", *PICKUP, *DROPOFF)
_TRIPS_PER_BLOCK = 65_536


def _pair_consecutive_trips(trips: DataFrame, edges: DataFrame) -> DataFrame:
    """Expand edges between nodes into (``trip``, ``previous``) pairs by ranking the trips within each node."""
    for side, node_keys, other_keys in (
        ("freed", FREED, TAKEN),
        ("taken", TAKEN, FREED),
    ):
        cumulative_trips = F.sum("trips").over(
            Window.partitionBy(*node_keys).orderBy(*other_keys)
        )
        edges = edges.withColumn(f"{side}_before", cumulative_trips - F.col("trips"))
    # An edge can represent any number of trips, so split it into blocks and repartition before exploding to avoid skew.
    pairs = (
        edges.withColumn(
            "first", F.expr(f"explode(sequence(1L, trips, {_TRIPS_PER_BLOCK}))")
        )
        .repartition(*FREED, *TAKEN, "first")
        .withColumn(
            "turn",
            F.expr(
                f"explode(sequence(first, least(first + {_TRIPS_PER_BLOCK - 1}, trips)))"
            ),
        )
    )
    for side, node_keys, output_col in (
        ("freed", FREED, "previous"),
        ("taken", TAKEN, "trip"),
    ):
        node_trips = trips.selectExpr(*node_keys, "trip", "1 AS one")
        ranked_trips = running_total(
            node_trips, node_keys, "trip", "one", "rank", _TRIPS_PER_BLOCK
        )
        pairs = pairs.withColumn("rank", F.expr(f"{side}_before + turn"))
        pairs = pairs.join(
            ranked_trips.selectExpr(*node_keys, "rank", f"trip AS {output_col}"),
            [*node_keys, "rank"],
        )
    return pairs.select("trip", "previous")


def _compute_chain_positions(scratch: ScratchSpace, trip_pairs: DataFrame) -> DataFrame:
    """For each ``trip`` with a predecessor, return its chain's first trip (``head``) and the ``steps`` back to it.

    Uses pointer jumping: each iteration doubles the distance covered until every pointer reaches its chain's head.
    """
    state = trip_pairs.selectExpr(
        "trip", "previous AS head", "1 AS steps", "true AS searching"
    )
    while True:
        ancestors = state.toDF("head", "next_head", "more_steps", "still_searching")
        updated = state.filter("searching").join(ancestors, "head", "left")
        updated = updated.selectExpr(
            "trip",
            "coalesce(next_head, head)",
            "steps + coalesce(more_steps, 0)",
            "coalesce(still_searching, false)",
        )
        checkpoint = scratch.store(
            state.filter("NOT searching").union(updated),
            "chains",
            open=F.count_if("searching"),
        )
        state = checkpoint.frame
        if not checkpoint.measured["open"]:
            return state.drop("searching")


def trip_chains(
    trips: DataFrame, min_wait_seconds: int = 120, max_wait_seconds: int = 900
) -> DataFrame:
    """Assign a ``chain_id`` and 1-based position (``place``) to each prepared trip that ends after it starts.

    A trip may follow another if the wait since that trip's dropoff is within the given bounds and it starts in the
    same grid cell or one of its eight neighbours. ``idle_seconds`` and ``empty_km`` measure that dropoff-to-pickup gap.
    """
    if not 0 < min_wait_seconds <= max_wait_seconds:
        raise ValueError("the waits must be positive and in order")
    node_cols = [*grid_cell(DROPOFF, "freed"), *grid_cell(PICKUP, "taken")]
    node_cols += [
        to_tick("dropoff_datetime").alias("freed_tick"),
        to_tick("pickup_datetime").alias("taken_tick"),
    ]
    valid_trips = trips.filter("dropoff_datetime > pickup_datetime").select(
        *_TRIP_COLUMNS, *node_cols
    )
    with ScratchSpace() as scratch:
        # Materialise the generated ids so they stay stable under recomputation.
        indexed_trips = scratch.store(
            valid_trips.withColumn("trip", F.monotonically_increasing_id()), "trips"
        ).frame
        edges = match_trip_ends(
            scratch, indexed_trips, min_wait_seconds, max_wait_seconds
        )
        trip_pairs = scratch.store(
            _pair_consecutive_trips(indexed_trips, edges), "successions"
        ).frame
        dropoffs = indexed_trips.select(
            "trip", F.struct("dropoff_datetime", *DROPOFF)
        ).toDF("previous", "last")
        successors = trip_pairs.join(dropoffs, "previous").join(
            _compute_chain_positions(scratch, trip_pairs), "trip"
        )
        chains = indexed_trips.join(successors, "trip", "left").select(
            *_TRIP_COLUMNS,
            F.coalesce("head", "trip").alias("chain_id"),
            F.expr("coalesce(steps, 0) + 1 AS place"),
            F.expr("int(pickup_datetime - last.dropoff_datetime) AS idle_seconds"),
            (
                distance_metres(Point(*(f"last.{name}" for name in DROPOFF)), PICKUP)
                / 1000
            ).alias("empty_km"),
        )
        return store(chains, "trip-chains").frame
