"""Clean raw trips and derive the columns that the queries group by.

Every step is a filter or a projection, so it needs no shuffle and works on both batch and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import (
    CITY,
    DROPOFF,
    PICKUP,
    BoundingBox,
    distance_km,
    distance_metres,
    in_bounding_box,
    zone,
)


def is_within_box(box: BoundingBox = CITY) -> Column:
    """Return whether both the pickup and the dropoff lie in the bounding box."""
    return in_bounding_box(PICKUP, box) & in_bounding_box(DROPOFF, box)


def has_nonzero_distance() -> Column:
    """Return whether the distance, rounded to metres, is positive. Assumes the trip is inside a bounding box."""
    # 1e-5 degrees of latitude is over a metre, so this check short-circuits the trigonometry for nearly every trip.
    return F.expr("abs(dropoff_latitude - pickup_latitude) > 1e-5") | (
        distance_metres() > 0
    )


def filter_within_box(trips: DataFrame, box: BoundingBox = CITY) -> DataFrame:
    """Keep the trips that start and end in the bounding box. A null or NaN coordinate counts as outside."""
    return trips.filter(is_within_box(box))


def prepare(trips: DataFrame, box: BoundingBox = CITY) -> DataFrame:
    """Keep trips inside the bounding box with a nonzero distance, and add calendar, zone and distance columns.

    Duplicate rows are kept. So are trips without a pickup time, whose calendar columns are null.
    ``distance_km`` has three decimals; ``day_of_week`` runs from 1 (Sunday) to 7 (Saturday).
    """
    return with_derived_columns(
        filter_within_box(trips, box).filter(has_nonzero_distance()), box
    )


def with_derived_columns(trips: DataFrame, box: BoundingBox = CITY) -> DataFrame:
    """Add the columns of :func:`prepare` without dropping invalid trips. Values that cannot be derived are null."""
    derived = {
        "day_of_month": F.dayofmonth("pickup_datetime"),
        "month": F.month("pickup_datetime"),
        "pickup_zone": zone(PICKUP, box.centre),
        "dropoff_zone": zone(DROPOFF, box.centre),
        "distance_km": distance_metres() / 1000,
        "hour": F.hour("pickup_datetime"),
        "day_of_year": F.dayofyear("pickup_datetime"),
        "day_of_week": F.dayofweek("pickup_datetime"),
    }
    return trips.withColumns(derived)


def with_day_and_hour(trips: DataFrame) -> DataFrame:
    """Add the pickup's ``hour`` and ``day_of_year``."""
    return trips.withColumns(
        {
            "hour": F.hour("pickup_datetime"),
            "day_of_year": F.dayofyear("pickup_datetime"),
        }
    )


def enrich(trips: DataFrame) -> DataFrame:
    """Add unrounded ``distance_km``, ``hour`` and ``day_of_year`` for the streaming feed, without dropping rows."""
    return with_day_and_hour(trips.withColumn("distance_km", distance_km()))


def rejection_reason(box: BoundingBox = CITY) -> Column:
    """Return the first reason that :func:`prepare` rejects a trip, or null if the trip is valid."""
    has_null_coordinate = F.expr(
        " OR ".join(f"{coordinate} IS NULL" for coordinate in (*PICKUP, *DROPOFF))
    )
    return (
        F.when(has_null_coordinate, "missing_coordinate")
        .when(~in_bounding_box(PICKUP, box), "pickup_outside")
        .when(~in_bounding_box(DROPOFF, box), "dropoff_outside")
        .when(~has_nonzero_distance(), "zero_distance")
    )
