"""Anonymise trips for public release by enforcing a minimum group size (k-anonymity)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import ROUTE_COLUMNS, route_cells
from kerbline.functions.measures import metres, trip_count
from kerbline.schema import TRIP_COLUMNS

_GROUP_KEYS = ("period", *ROUTE_COLUMNS)
_TOTAL_COLUMNS = ("trips", "metres", "timed_trips", "seconds")


def anonymise_trips(
    trips: DataFrame, min_trips: int = 5, max_level: int = 6
) -> DataFrame:
    """Aggregate prepared trips by pickup period, pickup cell and dropoff cell into groups of at least ``min_trips``.

    ``level`` 0 groups by hour and grid cell. Each subsequent level doubles the period and cell size for groups that
    are still too small. Trips remaining after ``max_level``, or with a null pickup time, are suppressed. Duplicate
    records count once. Each level after the first rolls up the previous level's aggregates, not individual trips.
    """
    epoch_hour = F.expr(
        "unix_date(cast(pickup_datetime AS date)) * 24L + hour(pickup_datetime) AS period"
    )
    groups = (
        trips.filter(F.isnotnull("pickup_datetime"))
        .select(*TRIP_COLUMNS, metres().alias("metres"))
        .distinct()
        .groupBy(epoch_hour, *route_cells())
        .agg(
            trip_count(),
            F.sum("metres").alias("metres"),
            F.count("trip_duration").alias("timed_trips"),
            F.sum("trip_duration").alias("seconds"),
        )
    )
    level_dfs = []
    for level in range(max_level + 1):
        level_dfs.append(
            groups.filter(F.col("trips") >= min_trips).withColumn("level", F.lit(level))
        )
        groups = (
            groups.filter(F.col("trips") < min_trips)
            .groupBy(*(F.shiftright(key, 1).alias(key) for key in _GROUP_KEYS))
            .agg(*(F.sum(name).alias(name) for name in _TOTAL_COLUMNS))
        )
    return reduce(DataFrame.union, level_dfs).selectExpr(
        "level",
        "TIMESTAMP_NTZ '1970-01-01 00:00:00' + shiftleft(period, level) * INTERVAL 1 HOUR AS period_start",
        *ROUTE_COLUMNS,
        "trips",
        "metres / trips / 1000 AS avg_km",
        "try_divide(seconds, timed_trips) AS avg_duration",
    )


def write_public_release(
    trips: DataFrame, output: str, min_trips: int = 5, max_level: int = 6
) -> DataFrame:
    """Write the result of :func:`anonymise_trips` to a new directory and return the written table."""
    groups = anonymise_trips(trips, min_trips, max_level)
    groups.write.parquet(output)
    return trips.sparkSession.read.schema(groups.schema).parquet(output)
