"""Queries for the eight questions in the standard report. Each takes prepared trips.

They group by a few calendar and zone keys, so partial aggregation keeps the shuffles small. Queries that do not
return individual trips also accept the output of :func:`preaggregate_trips`, so they can share a single scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import SATURDAY, SUNDAY
from kerbline.functions.geo import CITY, MIDTOWN, BoundingBox, Point, zone
from kerbline.functions.measures import (
    LONG_GROUP_TRIP,
    TripThresholds,
    meets_thresholds,
    whole_km,
)
from kerbline.operators.grouping import first_per_group

DAY_VENDOR_HOUR = ("day_of_year", "vendor_id", "hour")
EVENING_RUSH_HOUR = 18

_PREAGGREGATION_KEYS = (*DAY_VENDOR_HOUR, "day_of_month", "day_of_week", "pickup_zone")


def _aggregate_expressions(trips: DataFrame) -> dict[str, Column]:
    """Build the report's aggregate expressions for either individual or pre-aggregated trips."""
    agg_exprs = {
        "trips": F.count("*"),
        "timed_trips": F.count("trip_duration"),
        "seconds": F.sum(F.col("trip_duration").cast("double")),
        "whole_km": F.sum(whole_km()),
        "km": F.sum("distance_km"),
    }
    if "_tally" in trips.columns:
        agg_exprs = {
            name: F.coalesce(F.sum(f"_tally.{name}"), F.lit(0)) for name in agg_exprs
        }
    return {name: expr.alias(name) for name, expr in agg_exprs.items()}


def preaggregate_trips(trips: DataFrame, *extra_keys: Column) -> DataFrame:
    """Pre-aggregate trips by date, hour, vendor, pickup zone and any ``extra_keys``."""
    return trips.groupBy(*_PREAGGREGATION_KEYS, *extra_keys).agg(
        F.struct(*_aggregate_expressions(trips).values()).alias("_tally")
    )


def _count_by(trips: DataFrame, *keys: str) -> DataFrame:
    return trips.groupBy(*keys).agg(_aggregate_expressions(trips)["trips"])


def trips_by_day_zone(trips: DataFrame) -> DataFrame:
    """Question 1: count trips by day of month and pickup zone across all months, sorted by both keys."""
    return _count_by(trips, "day_of_month", "pickup_zone").orderBy(
        "day_of_month", "pickup_zone"
    )


def avg_duration_by_zone(trips: DataFrame) -> DataFrame:
    """Question 2: compute the mean duration in seconds per pickup zone. Only null durations are excluded."""
    aggs = _aggregate_expressions(trips)
    return trips.groupBy("pickup_zone").agg(
        F.try_divide(aggs["seconds"], aggs["timed_trips"]).alias("avg_duration")
    )


def avg_distance_by_zone(trips: DataFrame) -> DataFrame:
    """Question 2: compute the means of the truncated and the exact distances in kilometres per pickup zone."""
    aggs = _aggregate_expressions(trips)
    avg_exprs = (
        (aggs[name] / aggs["trips"]).alias(f"avg_{name}") for name in ("whole_km", "km")
    )
    return trips.groupBy("pickup_zone").agg(*avg_exprs)


def top_zone_by_duration(trips: DataFrame) -> DataFrame:
    """Question 2: return the pickup zone with the highest mean duration, breaking ties by lowest zone."""
    return _top_zone(avg_duration_by_zone(trips), "avg_duration")


def top_zone_by_distance(trips: DataFrame) -> DataFrame:
    """Question 2: return the pickup zone with the highest mean truncated distance, breaking ties by lowest zone."""
    return _top_zone(avg_distance_by_zone(trips), "avg_whole_km")


def _top_zone(zone_metrics: DataFrame, metric_col: str) -> DataFrame:
    return (
        zone_metrics.orderBy(F.desc_nulls_last(metric_col), "pickup_zone")
        .limit(1)
        .select("pickup_zone")
    )


def long_group_trips(
    trips: DataFrame, bounds: TripThresholds = LONG_GROUP_TRIP
) -> DataFrame:
    """Question 3: return the distance, duration and passenger count of trips that meet all three thresholds."""
    return trips.filter(meets_thresholds(bounds)).select(
        "distance_km", "trip_duration", "passenger_count"
    )


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Question 4: count trips by hour of day. Trips without a pickup time are grouped under a null hour."""
    return _count_by(trips, "hour")


def starts_in_zone_and_hour(point: Point, hour: int, box: BoundingBox = CITY) -> Column:
    """Return a predicate for trips that start in the point's zone during ``hour`` on any day."""
    return (F.col("pickup_zone") == zone(point, box.centre)) & (F.col("hour") == hour)


def zone_hour_trips(
    trips: DataFrame,
    point: Point = MIDTOWN,
    hour: int = EVENING_RUSH_HOUR,
    box: BoundingBox = CITY,
) -> DataFrame:
    """Question 5: return the trips that start in the point's zone during ``hour`` on any day."""
    return trips.filter(starts_in_zone_and_hour(point, hour, box))


def zone_hour_count(
    trips: DataFrame,
    point: Point = MIDTOWN,
    hour: int = EVENING_RUSH_HOUR,
    box: BoundingBox = CITY,
) -> DataFrame:
    """Question 5: return the row count of :func:`zone_hour_trips` as a single-row DataFrame."""
    return _count_by(zone_hour_trips(trips, point, hour, box))


def trips_by_day_vendor_hour(
    trips: DataFrame, outer_keys: Sequence[str] = DAY_VENDOR_HOUR
) -> DataFrame:
    """Question 6: count trips by day of year, vendor and hour, then take the maximum count per ``outer_keys``.

    With all three keys (the default), each group's maximum equals its count.
    """
    counts = _count_by(trips, *DAY_VENDOR_HOUR)
    return counts.groupBy(*outer_keys).agg(F.max("trips").alias("max_trips"))


def vendor_hour_max_count(trips: DataFrame) -> DataFrame:
    """Question 6: return the maximum trip count per vendor and hour, and the earliest day of year it occurred."""
    counts = _count_by(trips, *DAY_VENDOR_HOUR).withColumnRenamed("trips", "max_trips")
    max_counts = first_per_group(
        counts, ["vendor_id", "hour"], [F.desc("max_trips"), "day_of_year"]
    )
    return max_counts.select("vendor_id", "hour", "max_trips", "day_of_year")


def weekend_hourly(trips: DataFrame) -> DataFrame:
    """Question 7: count trips by hour on Sundays (day 1) and Saturdays (day 7), sorted by day and hour."""
    weekend_trips = trips.filter(F.col("day_of_week").isin(SUNDAY, SATURDAY))
    return _count_by(weekend_trips, "day_of_week", "hour").orderBy(
        "day_of_week", "hour"
    )


def vendor_daily_peak_hour(
    trips: DataFrame, first_day: int = 1, last_day: int = 7
) -> DataFrame:
    """Question 8: return each vendor's peak hour for each day in the inclusive day-of-year range."""
    trips_in_range = trips.filter(F.col("day_of_year").between(first_day, last_day))
    return peak_hours(_count_by(trips_in_range, "vendor_id", "day_of_year", "hour"))


def peak_hours(hourly_counts: DataFrame) -> DataFrame:
    """Return the row with the highest trip count per vendor and day, breaking ties by earliest hour."""
    return first_per_group(
        hourly_counts, ["vendor_id", "day_of_year"], [F.desc("trips"), "hour"]
    )
