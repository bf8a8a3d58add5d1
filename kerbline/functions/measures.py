"""Trip metrics and predicates shared by the batch and streaming jobs."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longer durations come from taxi meters that were left running.
MAX_PLAUSIBLE_SECONDS = 3 * 3600


class TripThresholds(NamedTuple):
    """Minimum distance, duration and passenger count for a trip."""

    km: float
    seconds: int
    passengers: int


# A long group trip: at least one kilometre, ten minutes and three passengers.
LONG_GROUP_TRIP = TripThresholds(km=1.0, seconds=600, passengers=3)


def trip_count() -> Column:
    """Count the rows in a group, aliased as ``trips``."""
    return F.count("*").alias("trips")


def whole_km() -> Column:
    """Round ``distance_km`` down to an integer: 0.999 km becomes 0."""
    return F.floor("distance_km")


def metres() -> Column:
    """Return a prepared trip's distance in integer metres, so that sums do not depend on row order."""
    return F.expr("bigint(rint(distance_km * 1000))")


def speed_kmh() -> Column:
    """Return the straight-line speed in km/h, or null if the duration is not positive."""
    return F.expr(
        "CASE WHEN trip_duration > 0 THEN 3600 * distance_km / trip_duration END"
    )


def has_plausible_duration() -> Column:
    """Return whether the trip duration is in the valid range for speed calculations and models."""
    return F.col("trip_duration").between(1, MAX_PLAUSIBLE_SECONDS)


def meets_thresholds(
    thresholds: TripThresholds, distance_col: str = "distance_km"
) -> Column:
    """Return whether the trip meets all three thresholds, reading its distance in km from ``distance_col``."""
    return (
        (F.col("trip_duration") >= thresholds.seconds)
        & (F.col("passenger_count") >= thresholds.passengers)
        & (F.col(distance_col) >= thresholds.km)
    )
