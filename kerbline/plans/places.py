"""Spatial queries: flows, point lookups and maps."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import (
    areas,
    districts,
    fleet,
    flows,
    lookups,
    network,
    quadrants,
    traffic,
)
from kerbline.jobs.public_release import write_public_release
from kerbline.jobs.route_sketches import distinct_routes, write_daily_sketches
from kerbline.plans.inputs import prepared_trips, raw_trips
from kerbline.sources.tables import read_table
from kerbline.storage.workspace import new_temp_path


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix of trips between zones."""
    return flows.zone_flow_matrix(prepared_trips(spark, data_dir))


def zone_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the net flow of taxis per zone over each day."""
    return flows.zone_net_flow(prepared_trips(spark, data_dir))


def trip_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pickup count, dropoff count and peak hour of each grid cell."""
    return flows.trip_grid_map(prepared_trips(spark, data_dir))


def top_routes_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by trip count for each hour of the day."""
    return flows.top_routes_by_hour(prepared_trips(spark, data_dir))


def poolable_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips that could have shared a taxi."""
    return flows.poolable_trips(prepared_trips(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct route counts per day, per month and overall."""
    sketch_path = new_temp_path(spark, "route-sketches")
    write_daily_sketches(prepared_trips(spark, data_dir), sketch_path)
    return distinct_routes(spark, sketch_path)


def zone_hour_count_bulk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips in each lookup's zone and hour."""
    return lookups.zone_counts(
        prepared_trips(spark, data_dir), read_table(spark, data_dir, "point_lookups")
    )


def lookup_radius_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups within 200 m of each lookup point in the lookup's hour."""
    return lookups.radius_counts(
        prepared_trips(spark, data_dir), read_table(spark, data_dir, "point_lookups")
    )


def lookup_nearest_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five pickups nearest to each lookup point in the lookup's hour."""
    return lookups.nearest_pickups(
        prepared_trips(spark, data_dir), read_table(spark, data_dir, "point_lookups")
    )


def area_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zone summary for each study area."""
    return areas.area_zone_counts(
        raw_trips(spark, data_dir), read_table(spark, data_dir, "area_boxes")
    )


def approx_hot_pickup_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hotspots that account for a significant share of all pickups."""
    return areas.find_pickup_hotspots(prepared_trips(spark, data_dir))


def fitted_zone_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the four zone centres to the pickup clusters."""
    return areas.fitted_zone_centres(prepared_trips(spark, data_dir))


def adaptive_quadrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursively split the city into quadrants until none holds more than 1% of pickups."""
    return quadrants.adaptive_quadrants(prepared_trips(spark, data_dir))


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent hotspots into contiguous regions."""
    return areas.hotspot_regions(prepared_trips(spark, data_dir))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid cell's PageRank, the steady-state probability of a taxi being in that cell."""
    return network.cell_pagerank(prepared_trips(spark, data_dir))


def travel_time_from_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from midtown to each grid cell."""
    return network.travel_time_from_point(prepared_trips(spark, data_dir))


def flow_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster grid cells into districts so that most trips stay within one district."""
    return districts.flow_districts(prepared_trips(spark, data_dir))


def cell_traffic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute kilometres driven and speed per grid cell."""
    return traffic.cell_traffic_load(prepared_trips(spark, data_dir))


def trips_public_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write k-anonymous trips (k = 5), generalizing location and time only as much as needed."""
    return write_public_release(
        prepared_trips(spark, data_dir), new_temp_path(spark, "public-release")
    )


def fleet_trip_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link trips into a small number of chains, each of which a single taxi could serve."""
    return fleet.trip_chains(prepared_trips(spark, data_dir))
