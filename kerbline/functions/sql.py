"""SQL UDFs. Spark inlines their bodies, so they add no overhead over the equivalent column expressions."""

from pyspark.sql import SparkSession

from kerbline.functions.geo import (
    CITY,
    POSITION,
    BoundingBox,
    Point,
    distance_sql,
    zone_sql,
)


def register_functions(spark: SparkSession, box: BoundingBox = CITY) -> None:
    """Register the following temporary SQL functions in the session.

    - ``trip_zone(longitude, latitude)``: the point's zone in ``box``.
    - ``trip_distance_km(latitude1, longitude1, latitude2, longitude2)``: great-circle distance, unrounded.
    - ``whole_km(km)``: the distance truncated to an integer; ``avg(whole_km(km))`` averages the truncated values.
    """
    definitions = {
        "trip_zone(longitude DOUBLE, latitude DOUBLE) RETURNS INT": zone_sql(
            POSITION, box.centre
        ),
        "trip_distance_km(latitude1 DOUBLE, longitude1 DOUBLE, latitude2 DOUBLE, longitude2 DOUBLE) RETURNS DOUBLE": (
            distance_sql(
                Point("longitude1", "latitude1"), Point("longitude2", "latitude2")
            )
        ),
        "whole_km(km DOUBLE) RETURNS BIGINT": "try_cast(km AS BIGINT)",
    }
    for signature, body in definitions.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURN {body}")
