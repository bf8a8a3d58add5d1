"""Trip duration and speed statistics. Each function takes prepared trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.measures import (
    has_plausible_duration,
    metres,
    speed_kmh,
    trip_count,
    whole_km,
)
from kerbline.operators.cumulative import exact_percentiles
from kerbline.storage.workspace import store


def speed_by_zone_hour(trips: DataFrame) -> DataFrame:
    """Measure congestion as total distance over total time per pickup zone and hour, relative to its fastest hour."""
    speeds = (
        trips.filter(F.isnotnull("pickup_datetime") & has_plausible_duration())
        .groupBy("pickup_zone", "hour")
        .agg(
            trip_count(),
            (3.6 * F.sum(metres()) / F.sum("trip_duration")).alias("speed_kmh"),
        )
    )
    max_zone_speed = F.max("speed_kmh").over(Window.partitionBy("pickup_zone"))
    return speeds.withColumn("relative_speed", F.col("speed_kmh") / max_zone_speed)


def speed_quantiles(trips: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return approximate p10, p50 and p90 speeds per pickup zone and hour.

    Uses fixed-size mergeable sketches. ``rank_error`` bounds the error as a fraction of each group's trip count.
    """
    quantiles = F.percentile_approx(speed_kmh(), [0.1, 0.5, 0.9], round(1 / rank_error))
    return (
        trips.filter("pickup_datetime IS NOT NULL AND trip_duration > 0")
        .groupBy("pickup_zone", "hour")
        .agg(trip_count(), quantiles.alias("speeds"))
        .selectExpr(
            "pickup_zone",
            "hour",
            "trips",
            "speeds[0] AS p10",
            "speeds[1] AS p50",
            "speeds[2] AS p90",
        )
    )


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Return exact p50, p90 and p99 durations per zone pair. Unlike a mean, these are robust to meters left running."""
    percentiles = {"p50": 50, "p90": 90, "p99": 99}
    zone_pair_stats = exact_percentiles(
        trips, ["pickup_zone", "dropoff_zone"], "trip_duration", percentiles
    )
    return zone_pair_stats.withColumnRenamed("size", "trips")


def duration_outliers(trips: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return trips whose duration is over ``iqr_multiplier`` IQRs outside the quartiles of their 1 km distance band."""
    banded_trips = trips.filter(F.isnotnull("trip_duration")).withColumn(
        "band", whole_km()
    )
    quartiles = store(
        exact_percentiles(
            banded_trips, ["band"], "trip_duration", {"q1": 25, "q3": 75}
        ),
        "quartiles",
    )
    margin = iqr_multiplier * (F.col("q3").cast("bigint") - F.col("q1"))
    duration = F.col("trip_duration")
    outlier_side = F.when(duration > F.col("q3") + margin, "slow").when(
        duration < F.col("q1") - margin, "fast"
    )
    return (
        banded_trips.join(quartiles.for_join(), "band")
        .select(
            "id",
            "pickup_datetime",
            "distance_km",
            "trip_duration",
            "q1",
            "q3",
            outlier_side.alias("side"),
        )
        .filter(F.isnotnull("side"))
    )


def duration_distance_fit(trips: DataFrame) -> DataFrame:
    """Fit a least-squares regression of duration on distance per pickup zone: a fixed overhead plus seconds per km.

    The fit is null when distance is constant. ``r2`` is also null when duration is constant.
    """
    # Compare min and max: merging partial aggregates can leave floating-point error in a variance that should be 0.
    distances_vary, durations_vary = (
        F.min(name) < F.max(name) for name in ("distance_km", "trip_duration")
    )
    return (
        trips.filter(has_plausible_duration())
        .groupBy("pickup_zone")
        .agg(
            trip_count(),
            F.when(
                distances_vary, F.regr_intercept("trip_duration", "distance_km")
            ).alias("base_seconds"),
            F.when(distances_vary, F.regr_slope("trip_duration", "distance_km")).alias(
                "seconds_per_km"
            ),
            F.when(
                distances_vary & durations_vary,
                F.regr_r2("trip_duration", "distance_km"),
            ).alias("r2"),
        )
    )
