"""Temporary views over the trip data, and SQL reports that query them."""

from pyspark.sql import DataFrame

from kerbline.functions.geo import CITY, BoundingBox
from kerbline.functions.sql import register_functions
from kerbline.operators.cleaning import prepare

ZONES_AND_DISTANCES = """
    SELECT id,
           trip_zone(pickup_longitude, pickup_latitude) AS pickup_zone,
           trip_zone(dropoff_longitude, dropoff_latitude) AS dropoff_zone,
           rint(trip_distance_km(pickup_latitude, pickup_longitude, dropoff_latitude, dropoff_longitude) * 1000)
               / 1000 AS distance_km
    FROM raw_trips
"""

MONTH_SUMMARY = """
    SELECT month,
           dropoff_zone,
           count(*) AS trips,
           count(trip_duration) AS timed_trips,
           avg(whole_km(distance_km)) AS avg_whole_km
    FROM prepared_trips
    GROUP BY month, dropoff_zone
"""


def register_views_and_functions(raw_trips: DataFrame, box: BoundingBox = CITY) -> None:
    """Register the temporary views ``raw_trips`` and ``prepared_trips``, and the trip SQL functions."""
    register_functions(raw_trips.sparkSession, box)
    raw_trips.createOrReplaceTempView("raw_trips")
    prepare(raw_trips, box).createOrReplaceTempView("prepared_trips")


def query_trips(
    raw_trips: DataFrame, statement: str, box: BoundingBox = CITY
) -> DataFrame:
    """Run a SQL statement using the views and functions from :func:`register_views_and_functions`."""
    register_views_and_functions(raw_trips, box)
    return raw_trips.sparkSession.sql(statement)
