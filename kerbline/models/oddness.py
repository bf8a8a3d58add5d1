"""Compute an anomaly score for each trip, so that the most anomalous can be reviewed first.

The baseline profile is a set of histograms. A value is anomalous if it is much rarer than the mode and if few
trips have a value at least as rare. The first criterion alone would flag every suburb, the second every night
hour. A feature's score is the natural log of the smaller ratio: 0 for the mode, 7 for one in a thousand.
Nulls are scored by their frequency like any other value.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.geo import (
    DROPOFF,
    PICKUP,
    BoundingBox,
    Point,
    grid_cell,
    in_bounding_box,
)
from kerbline.functions.measures import speed_kmh, trip_count
from kerbline.operators.joins import for_join
from kerbline.storage.workspace import store

FEATURE_GROUPS = ("place", "time", "speed", "party")
_CELLS_PER_DEGREE = 50
_WORLD_BOUNDS = BoundingBox(-180, 180, -90, 90)


class _Feature(NamedTuple):
    aspect: str
    value: Column
    # Peer group key: a trip is compared only with trips that have the same key.
    peers: Column


def _grid_cell(point: Point) -> Column:
    """Return the grid cell of a point, or null if its coordinates are missing or out of range."""
    return F.when(
        in_bounding_box(point, _WORLD_BOUNDS),
        F.struct(*grid_cell(point, per_degree=_CELLS_PER_DEGREE)),
    )


def _build_features() -> dict[str, _Feature]:
    global_group = F.lit(0).cast("bigint")
    # Short trips are slower than long ones, so compare speeds within distance buckets from under 1 km to over 8 km.
    distance_bucket = F.expr("greatest(-1, least(3, floor(log2(distance_km))))")
    speed = F.coalesce(
        F.floor(4 * F.log2(speed_kmh())).cast("string"),
        F.expr("'meter ' || sign(trip_duration)"),
    )
    passengers = F.expr(
        "CASE WHEN passenger_count > 9 THEN 10 WHEN passenger_count < 0 THEN -1 ELSE passenger_count END"
    )
    return {
        "pickup": _Feature("place", _grid_cell(PICKUP), global_group),
        "dropoff": _Feature("place", _grid_cell(DROPOFF), global_group),
        "hour_of_week": _Feature("time", F.struct("day_of_week", "hour"), global_group),
        "calendar_month": _Feature(
            "time", F.struct(F.year("pickup_datetime"), "month"), global_group
        ),
        "speed": _Feature("speed", speed, distance_bucket),
        "party": _Feature("party", passengers, global_group),
    }


def learn_profile(trips: DataFrame) -> DataFrame:
    """Build the histograms of all features in one pass over prepared trips.

    The calendar month is a feature because it exposes clock errors, so train on the period that will be scored.
    """
    bins = (
        F.struct(
            F.lit(name).alias("trait"),
            feature.peers.alias("peers"),
            F.xxhash64(feature.value).alias("bin"),
        )
        for name, feature in _build_features().items()
    )
    return (
        trips.select(F.inline(F.array(*bins)))
        .groupBy("trait", "peers", "bin")
        .agg(trip_count())
    )


def score(trips: DataFrame, profile: DataFrame) -> DataFrame:
    """Add an anomaly score for each of the ``FEATURE_GROUPS``, the total ``score`` and ``oddest_aspect``.

    A group is scored by its most anomalous feature. The total is the L2 norm of the group scores, so one extreme
    score outweighs several mild ones. The trips need their derived columns but no cleaning: a value that is not
    in the profile gets the maximum score.
    """
    peer_window = Window.partitionBy("trait", "peers")
    mode_ratio = F.max("trips").over(peer_window) / F.col("trips")
    inverse_tail_probability = F.sum("trips").over(peer_window) / F.sum("trips").over(
        peer_window.orderBy("trips")
    )
    rarity = F.log(F.least(mode_ratio, inverse_tail_probability))
    model = store(
        profile.withColumn("rarity", rarity), "trip-profile", counted=F.sum("trips")
    )
    features = _build_features()
    unseen_rarity = F.log1p(F.lit((model.measured["counted"] or 0) / len(features)))

    scored = trips
    for name, feature in features.items():
        lookup = model.frame.filter(F.col("trait") == name).select(
            "peers", "bin", F.col("rarity").alias(f"_{name}")
        )
        same_bin = (feature.peers == F.col("peers")) & (
            F.xxhash64(feature.value) == F.col("bin")
        )
        scored = scored.join(for_join(lookup, model.size), same_bin, "left").drop(
            "peers", "bin"
        )

    def score_group(group: str) -> Column:
        rarities = [
            F.coalesce(f"_{name}", unseen_rarity)
            for name, feature in features.items()
            if feature.aspect == group
        ]
        # Correct for multiple comparisons: a group with more features is more likely to look rare by chance.
        corrected = (rarity - math.log(len(rarities)) for rarity in rarities)
        return F.greatest(F.lit(0.0), *corrected).alias(f"{group}_score")

    score_columns = [f"{group}_score" for group in FEATURE_GROUPS]
    top_group_index = F.array_position(
        F.array(*score_columns), F.greatest(*score_columns)
    ).cast("int")
    total = F.sqrt(F.expr(" + ".join(f"{name} * {name}" for name in score_columns)))
    return scored.select(*trips.columns, *map(score_group, FEATURE_GROUPS)).withColumns(
        {
            "score": total,
            "oddest_aspect": F.element_at(F.lit(list(FEATURE_GROUPS)), top_group_index),
        }
    )
