"""Time-series analysis of trip demand. Each function takes prepared trips.

Trips are pre-aggregated into time buckets, so window functions run over bucket counts, never individual trips.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import (
    MICROS_PER_SECOND,
    is_weekend,
    time_of_day,
    wall_micros,
)
from kerbline.functions.geo import ZONES
from kerbline.functions.measures import metres, trip_count
from kerbline.operators.cumulative import running_total
from kerbline.operators.grouping import first_per_group


def _with_pickup_date(trips: DataFrame) -> DataFrame:
    return trips.filter(F.isnotnull("pickup_datetime")).withColumn(
        "pickup_date", F.to_date("pickup_datetime")
    )


def _count_per_window(
    trips: DataFrame, time_col: Column, window_duration: str
) -> DataFrame:
    counts = (
        trips.select(time_col.alias("time"))
        .groupBy(F.window("time", window_duration))
        .agg(trip_count())
    )
    return counts.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "trips"
    )


def daily_windows(trips: DataFrame, window_duration: str = "24 hours") -> DataFrame:
    """Count trips per tumbling window of pickup time, aligned to wall-clock midnight on 1970-01-01."""
    return _count_per_window(trips, F.col("pickup_datetime"), window_duration)


def time_of_day_windows(trips: DataFrame, window_duration: str = "1 hour") -> DataFrame:
    """Count trips per time-of-day window, with all dates normalised to 1970-01-01."""
    return _count_per_window(trips, time_of_day("pickup_datetime"), window_duration)


def expand_hourly_slots(days: DataFrame) -> DataFrame:
    """Explode each ``pickup_date`` row into one row per ``pickup_zone`` and ``hour``, and add ``hour_start``."""
    return (
        days.withColumn("pickup_zone", F.explode(F.lit(list(ZONES))))
        .withColumn("hour", F.expr("explode(sequence(0, 23))"))
        .withColumn(
            "hour_start",
            F.expr("cast(pickup_date AS timestamp_ntz) + hour * INTERVAL 1 HOUR"),
        )
    )


def hourly_zone_counts(trips: DataFrame) -> DataFrame:
    """Count trips per zone and hour for every date with a pickup, filling empty hours with zero."""
    counts = (
        _with_pickup_date(trips)
        .groupBy("pickup_date", "pickup_zone", "hour")
        .agg(trip_count())
    )
    # The collected map is bounded at 4 zones x 24 hours per date.
    counts_by_date = counts.groupBy("pickup_date").agg(
        F.map_from_entries(
            F.collect_list(F.struct(F.struct("pickup_zone", "hour"), "trips"))
        ).alias("counts")
    )
    return (
        expand_hourly_slots(counts_by_date)
        .withColumn("trips", F.expr("coalesce(counts[struct(pickup_zone, hour)], 0)"))
        .drop("counts")
    )


def demand_anomalies(trips: DataFrame, threshold: float = 2.9) -> DataFrame:
    """Return hours whose pickup count has an absolute z-score above ``threshold`` for that zone, weekday and hour.

    Empty hours count as 0, so drops are detected as well as spikes.
    """
    baseline_window = Window.partitionBy(
        "pickup_zone", F.dayofweek("pickup_date"), "hour"
    )
    return (
        hourly_zone_counts(trips)
        .withColumns(
            {
                "expected": F.avg("trips").over(baseline_window),
                "spread": F.stddev_pop("trips").over(baseline_window),
            }
        )
        .selectExpr(
            "pickup_zone",
            "hour_start",
            "trips",
            "expected",
            "try_divide(trips - expected, spread) AS z_score",
        )
        .filter(F.abs("z_score") > threshold)
    )


def weekend_vs_weekday_hourly(trips: DataFrame) -> DataFrame:
    """Return mean weekend and weekday pickups, and their ratio, per zone and hour.

    Each mean is taken over all weekend or weekday dates with at least one pickup in any zone.
    """
    counts = (
        _with_pickup_date(trips)
        .groupBy("pickup_date", "pickup_zone", "hour")
        .agg(trip_count())
    )
    weekend = is_weekend("pickup_date")
    # Reading the counts, not just their dates, lets Spark reuse their shuffle instead of rescanning the input.
    active_dates = (
        counts.groupBy("pickup_date")
        .agg(F.sum("trips").alias("trips"))
        .filter("trips > 0")
    )
    day_counts = active_dates.agg(
        F.struct(
            F.count_if(weekend).alias("weekend"), F.count_if(~weekend).alias("weekday")
        )
    ).scalar()
    return (
        counts.groupBy("pickup_zone", "hour")
        .agg(
            F.sum(F.when(weekend, F.col("trips")).otherwise(0)).alias("weekend_trips"),
            F.sum(F.when(~weekend, F.col("trips")).otherwise(0)).alias("weekday_trips"),
        )
        .withColumn("days", day_counts)
        .selectExpr(
            "pickup_zone",
            "hour",
            "try_divide(weekend_trips, days.weekend) AS weekend_mean",
            "try_divide(weekday_trips, days.weekday) AS weekday_mean",
        )
        .withColumn("ratio", F.try_divide("weekend_mean", "weekday_mean"))
    )


def daily_zone_trend(trips: DataFrame) -> DataFrame:
    """Return daily pickups per zone with a seven-day moving average and week-over-week growth."""
    zone_window = Window.partitionBy("pickup_zone").orderBy("day")
    return (
        _with_pickup_date(trips)
        .groupBy("pickup_zone", "pickup_date")
        .agg(trip_count())
        .withColumn("day", F.unix_date("pickup_date"))
        .withColumns(
            {
                "mean_7d": F.sum("trips").over(zone_window.rangeBetween(-6, 0)) / 7,
                "week_before": F.coalesce(
                    F.sum("trips").over(zone_window.rangeBetween(-7, -7)), F.lit(0)
                ),
            }
        )
        .withColumn("growth", F.expr("try_divide(trips - week_before, week_before)"))
        .drop("day")
    )


def demand_cube(trips: DataFrame) -> DataFrame:
    """Aggregate trips, passengers and kilometres over all sixteen grouping sets of month, vendor, zone and hour.

    ``rolled_up`` is the grouping id (bits 8, 4, 2 and 1 in key order), which distinguishes subtotals from null keys.
    Trips are pre-aggregated at the finest grain, so the cube expands those aggregates rather than individual trips.
    """
    dimensions = ("month", "vendor_id", "pickup_zone", "hour")
    base_totals = trips.groupBy(*dimensions).agg(
        trip_count(),
        F.sum("passenger_count").alias("passengers"),
        F.sum(metres()).alias("metres"),
    )
    return base_totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("trips").alias("trips"),
        F.sum("passengers").alias("passengers"),
        (F.sum("metres") / 1000).alias("total_km"),
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return peak trip concurrency per vendor and date, measured at pickup times, and when it was first reached.

    A trip is active from pickup (inclusive) to dropoff (exclusive), including across midnight. Concurrency
    is the running total of starts minus ends.
    """
    deltas = (
        trips.filter("dropoff_datetime > pickup_datetime")
        .selectExpr(
            "vendor_id",
            "stack(2, pickup_datetime, 1, dropoff_datetime, -1) AS (moment, change)",
        )
        .groupBy("vendor_id", "moment")
        .agg(
            F.count_if(F.col("change") > 0).alias("starts"),
            F.count_if(F.col("change") < 0).alias("ends"),
        )
        .withColumns(
            {"micros": wall_micros("moment"), "change": F.expr("starts - ends")}
        )
    )
    concurrency = running_total(
        deltas,
        ["vendor_id"],
        "micros",
        "change",
        "peak_trips",
        3600 * MICROS_PER_SECOND,
    )
    pickup_concurrency = concurrency.filter("starts > 0").selectExpr(
        "vendor_id", "to_date(moment) AS pickup_date", "peak_trips", "moment AS peak_at"
    )
    return first_per_group(
        pickup_concurrency,
        ["vendor_id", "pickup_date"],
        [F.desc("peak_trips"), "peak_at"],
    )
