"""Origin-destination flows between zones and between fine grid cells. Each function takes prepared trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.clock import MICROS_PER_SECOND, wall_micros
from kerbline.functions.geo import (
    DROPOFF,
    PICKUP,
    ROUTE_COLUMNS,
    grid_cell,
    route_cells,
)
from kerbline.functions.measures import trip_count
from kerbline.operators.cumulative import moving_total
from kerbline.operators.grouping import top_per_group


def zone_flow_matrix(trips: DataFrame) -> DataFrame:
    """Return each zone pair's trip count, share of the pickup zone's trips, and mean distance and duration."""
    zone_pairs = trips.groupBy("pickup_zone", "dropoff_zone").agg(
        trip_count(),
        F.avg("distance_km").alias("avg_km"),
        F.avg("trip_duration").alias("avg_duration"),
    )
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy("pickup_zone"))
    return zone_pairs.select(
        "pickup_zone",
        "dropoff_zone",
        "trips",
        share.alias("share"),
        "avg_km",
        "avg_duration",
    )


def zone_net_flow(trips: DataFrame) -> DataFrame:
    """Return arrivals minus departures per zone and clock hour, with a running total since midnight.

    A rising total means taxis are accumulating in the zone. A null timestamp drops only that endpoint of the trip.
    """
    departure = F.expr(
        "struct(pickup_zone AS zone, pickup_datetime AS time, false AS arrives)"
    )
    arrival = F.expr(
        "struct(dropoff_zone AS zone, dropoff_datetime AS time, true AS arrives)"
    )
    zone_day_window = Window.partitionBy("zone", F.to_date("hour_start")).orderBy(
        "hour_start"
    )
    return (
        trips.select(F.inline(F.array(departure, arrival)))
        .groupBy("zone", F.window("time", "1 hour").start.alias("hour_start"))
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
        .withColumn("net", F.col("arrivals") - F.col("departures"))
        .withColumn("day_balance", F.sum("net").over(zone_day_window))
    )


def trip_grid_map(trips: DataFrame) -> DataFrame:
    """Count pickups and dropoffs per grid cell and find the peak pickup hour. Ties go to the earliest hour."""
    pickup = F.struct(*grid_cell(PICKUP), F.col("hour"), F.lit(True).alias("starts"))
    dropoff = F.struct(
        *grid_cell(DROPOFF),
        F.lit(None).cast("int").alias("hour"),
        F.lit(False).alias("starts")
    )
    return (
        trips.select(F.inline(F.array(pickup, dropoff)))
        .groupBy("cell_x", "cell_y", "hour")
        .agg(
            F.count_if("starts").alias("pickups"),
            F.count_if(~F.col("starts")).alias("dropoffs"),
        )
        .groupBy("cell_x", "cell_y")
        .agg(
            F.sum("pickups").alias("pickups"),
            F.sum("dropoffs").alias("dropoffs"),
            F.expr(
                "min_by(hour, struct(-pickups, hour)) FILTER (WHERE hour IS NOT NULL)"
            ).alias("peak_hour"),
        )
    )


def top_routes_by_hour(trips: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` cell-to-cell routes by trip count for each hour of the day."""
    routes = (
        trips.filter(F.isnotnull("pickup_datetime"))
        .groupBy("hour", *route_cells())
        .agg(trip_count(), F.avg("trip_duration").alias("avg_duration"))
    )
    top_routes = top_per_group(
        routes, ["hour"], [F.desc("trips"), *ROUTE_COLUMNS], top_n
    )
    return top_routes.select("hour", "place", *ROUTE_COLUMNS, "trips", "avg_duration")


def poolable_trips(trips: DataFrame, wait_seconds: int = 300) -> DataFrame:
    """Return the number of trips that could have shared a taxi and the maximum partner count, per hour of the day.

    Partners have the same route, start at most ``wait_seconds`` apart and have different ids. They are counted
    without enumerating pairs: the route's trips in the time window minus those with the same id.
    """
    wait_micros = wait_seconds * MICROS_PER_SECOND
    counts_by_id = (
        trips.filter("id IS NOT NULL AND pickup_datetime IS NOT NULL")
        .groupBy(
            *route_cells(), "id", "hour", wall_micros("pickup_datetime").alias("moment")
        )
        .agg(trip_count())
    )
    counts_by_time = (
        moving_total(
            counts_by_id,
            [*ROUTE_COLUMNS, "id"],
            "moment",
            "trips",
            "same_id",
            wait_micros,
        )
        .groupBy(*ROUTE_COLUMNS, "hour", "moment", "same_id")
        .agg(F.sum("trips").alias("trips"))
    )
    partner_count = F.col("same_route") - F.col("same_id")
    return (
        moving_total(
            counts_by_time, ROUTE_COLUMNS, "moment", "trips", "same_route", wait_micros
        )
        .groupBy("hour")
        .agg(
            F.sum("trips").alias("trips"),
            F.sum(F.when(partner_count > 0, F.col("trips")).otherwise(0)).alias(
                "poolable"
            ),
            F.max(partner_count).alias("max_partners"),
        )
    )
