"""Batch lookups of pickups by location and hour.

Each function takes prepared trips, and lookups with ``lookup_id``, ``longitude``, ``latitude`` and ``pickup_hour``.
Popular locations are queried repeatedly, so the proximity searches deduplicate the lookups first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import CITY, PICKUP, POSITION, BoundingBox, zone
from kerbline.functions.measures import metres, trip_count
from kerbline.operators.joins import join_spread
from kerbline.operators.proximity import find_nearest_within_radius, sum_within_radius

_LOOKUP_KEYS = ("pickup_hour", *POSITION)


def _pickups_with_lookup_keys(trips: DataFrame) -> DataFrame:
    valid_trips = trips.filter(F.isnotnull("pickup_datetime"))
    return valid_trips.withColumnsRenamed(dict(zip(("hour", *PICKUP), _LOOKUP_KEYS)))


def zone_counts(
    trips: DataFrame, lookups: DataFrame, box: BoundingBox = CITY
) -> DataFrame:
    """Return each lookup's zone and the number of pickups in that zone during the lookup hour."""
    counts = trips.groupBy(
        F.col("pickup_zone").alias("zone"), F.col("hour").alias("pickup_hour")
    ).agg(trip_count())
    # Broadcast the counts (at most 4 zones x 25 hours, including null) to avoid shuffling the lookups.
    return (
        lookups.withColumn("zone", zone(POSITION, box.centre))
        .join(F.broadcast(counts), ["zone", "pickup_hour"], "left")
        .selectExpr("lookup_id", "zone", "coalesce(trips, 0) AS trips")
    )


def radius_counts(
    trips: DataFrame,
    lookups: DataFrame,
    radius_metres: int = 200,
    box: BoundingBox = CITY,
) -> DataFrame:
    """Return the count and mean distance of trips starting within ``radius_metres`` of each lookup during its hour."""
    pickups = _pickups_with_lookup_keys(trips).select(
        *_LOOKUP_KEYS, F.lit(1).alias("trips"), metres().alias("driven")
    )
    distinct_lookups = lookups.select(*_LOOKUP_KEYS).distinct()
    totals = sum_within_radius(
        distinct_lookups,
        pickups,
        "pickup_hour",
        ["trips", "driven"],
        radius_metres,
        box,
    )
    return join_spread(
        lookups, totals.frame, totals.size, _LOOKUP_KEYS, "lookup_id", "left"
    ).selectExpr(
        "lookup_id", "coalesce(trips, 0) AS trips", "driven / trips / 1000 AS avg_km"
    )


def nearest_pickups(
    trips: DataFrame,
    lookups: DataFrame,
    k: int = 5,
    radius_metres: int = 1000,
    box: BoundingBox = CITY,
) -> DataFrame:
    """Return the ``k`` nearest pickups to each lookup during its hour, breaking ties by latest pickup, then by id."""
    pickups = _pickups_with_lookup_keys(trips).select(
        *_LOOKUP_KEYS, "id", "pickup_datetime"
    )
    distinct_lookups = lookups.select(*_LOOKUP_KEYS).distinct()
    tie_break = [F.desc("pickup_datetime"), F.asc_nulls_last("id")]
    neighbours = find_nearest_within_radius(
        distinct_lookups, pickups, "pickup_hour", k, tie_break, radius_metres, box
    )
    return join_spread(
        lookups, neighbours.frame, neighbours.size, _LOOKUP_KEYS, "lookup_id"
    ).selectExpr(
        "lookup_id", "place", "id", "pickup_datetime", "metres / 1000 AS km_away"
    )
