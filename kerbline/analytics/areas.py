"""Spatial groupings beyond the city's four fixed zones: study areas, clusters and hotspots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.functions.geo import (
    CITY,
    PICKUP,
    SPOTS_PER_DEGREE,
    ZONES,
    BoundingBox,
    Point,
    grid_cell,
    cell_from_id,
    cell_id,
    distance_metres,
    haversine,
    zone,
)
from kerbline.functions.measures import trip_count
from kerbline.operators.containment import BOUNDS, join_containing_boxes
from kerbline.operators.graph import connected_components
from kerbline.operators.joins import Size, for_join, join_spread
from kerbline.storage.workspace import ScratchSpace

_BOX_CENTRE = Point(
    "min_longitude + (max_longitude - min_longitude) / 2",
    "min_latitude + (max_latitude - min_latitude) / 2",
)


def area_zone_counts(raw_trips: DataFrame, boxes: DataFrame) -> DataFrame:
    """Clean and aggregate raw trips by study area and pickup zone, splitting each bounding box into four zones.

    Areas with identical bounds are computed only once.
    """
    nonzero_trips = raw_trips.withColumn("metres", distance_metres()).filter(
        "metres > 0"
    )
    distinct_boxes = boxes.groupBy(*BOUNDS).agg(F.min("box_id").alias("shape"))
    zone_stats = (
        join_containing_boxes(nonzero_trips, distinct_boxes)
        .groupBy("shape", zone(PICKUP, _BOX_CENTRE).alias("pickup_zone"))
        .agg(
            trip_count(),
            (F.avg("metres") / 1000).alias("avg_km"),
            F.avg("trip_duration").alias("avg_duration"),
        )
        .join(distinct_boxes, "shape")
    )
    box_stats = join_spread(
        boxes, zone_stats, Size(len(ZONES) * distinct_boxes.count()), BOUNDS, "box_id"
    )
    return box_stats.select("box_id", "pickup_zone", "trips", "avg_km", "avg_duration")


def _aggregate_clusters(points: DataFrame, centres: dict[int, Point]) -> DataFrame:
    """Assign points to the nearest centre and return each cluster's weight and centroid. Ties go to the lowest zone."""
    return (
        points.withColumn(
            "distances",
            F.array(*(haversine(PICKUP, centres[zone_id]) for zone_id in ZONES)),
        )
        .groupBy(F.expr("array_position(distances, array_min(distances)) AS zone"))
        .agg(
            F.sum("trips").alias("trips"),
            *(F.expr(f"sum({c} * trips) / sum(trips) AS {c}") for c in PICKUP),
        )
    )


def fitted_zone_centres(
    trips: DataFrame, iterations: int = 10, box: BoundingBox = CITY
) -> DataFrame:
    """Cluster the pickups of prepared trips with k-means on great-circle distance, initialised at the zone midpoints.

    The ``trips`` column is the cluster size in the final iteration. Pickups are pre-aggregated into distinct
    weighted points; each iteration scans only those and collects only the four centres.
    """
    centres = {zone_id: box.quadrant(zone_id).centre for zone_id in ZONES}
    cluster_sizes: dict[int, int] = {}
    with ScratchSpace() as scratch:
        points = scratch.store(
            trips.groupBy(*PICKUP).agg(trip_count()), "pickup-points"
        ).frame
        for _ in range(iterations):
            clusters = _aggregate_clusters(points, centres).collect()
            centres.update(
                {
                    row.zone: Point(row.pickup_longitude, row.pickup_latitude)
                    for row in clusters
                }
            )
            cluster_sizes = {row.zone: row.trips for row in clusters}
    centre_structs = [
        F.struct(
            F.lit(zone_id),
            *map(F.lit, centres[zone_id]),
            F.lit(cluster_sizes.get(zone_id, 0)).cast("bigint"),
        )
        for zone_id in ZONES
    ]
    return (
        trips.sparkSession.range(1)
        .select(F.inline(F.array(*centre_structs)))
        .toDF("zone", "longitude", "latitude", "trips")
    )


def _count_pickups_per_spot(trips: DataFrame) -> DataFrame:
    return trips.groupBy(*grid_cell(PICKUP, "spot", SPOTS_PER_DEGREE)).agg(
        F.count("*").alias("pickups")
    )


def find_pickup_hotspots(trips: DataFrame, min_share: float = 0.0005) -> DataFrame:
    """Return the spots (street-corner grid cells) with at least ``min_share`` of the prepared trips' pickups.

    Counts are exact. A city has about 200,000 spots regardless of trip volume, so each task's partial aggregate
    is already bounded in size, and a sketch would only add error.
    """
    spot_counts = _count_pickups_per_spot(trips)
    total_pickups = spot_counts.agg(F.sum("pickups")).scalar()
    return spot_counts.withColumn("total_trips", total_pickups).filter(
        f"pickups >= {min_share!r}BD * total_trips"
    )


def _add_run_ids(spots: DataFrame) -> DataFrame:
    """Add ``spot`` (the spot's id) and ``node`` (the id of the first spot in its contiguous north-south run)."""
    column_window = Window.partitionBy("spot_x").orderBy("spot_y")
    is_run_start = ~F.lag("spot_y").over(column_window).eqNullSafe(F.col("spot_y") - 1)
    return (
        spots.withColumn("spot", cell_id("spot_x", "spot_y"))
        .withColumn("node", F.when(is_run_start, F.col("spot")))
        .withColumn("node", F.max("node").over(column_window))
    )


def hotspot_regions(trips: DataFrame) -> DataFrame:
    """Group hotspots that share an edge or corner into connected regions, each identified by its smallest spot id.

    A hotspot has at least the mean pickup count of all non-empty spots. Connected components are computed with
    one node per run of hotspots, which gives a much smaller graph than one node per spot.
    """
    with ScratchSpace() as scratch:
        spot_counts = scratch.store(
            _count_pickups_per_spot(trips), "spots", pickups=F.sum("pickups")
        )
        is_hotspot = f"pickups * {spot_counts.size.rows}L >= {spot_counts.measured['pickups'] or 0}"
        hotspots = scratch.store(
            _add_run_ids(spot_counts.frame.filter(is_hotspot)), "busy-spots"
        )
        east_neighbour_ids = F.array(
            *(cell_id("spot_x + 1", f"spot_y + {offset}") for offset in (-1, 0, 1))
        )
        neighbours = hotspots.frame.select(
            F.col("node").alias("source"), F.explode(east_neighbour_ids).alias("spot")
        )
        edges = neighbours.join(
            hotspots.for_join().selectExpr("spot", "node AS target"), "spot"
        )
        components = connected_components(hotspots.frame, edges)
    regions = components.groupBy("component").agg(
        F.min("spot").alias("first_spot"),
        F.count("*").alias("region_spots"),
        F.sum("pickups").alias("region_pickups"),
    )
    return components.join(for_join(regions, hotspots.size), "component").select(
        "spot_x",
        "spot_y",
        "pickups",
        *cell_from_id("first_spot", "region"),
        "region_spots",
        "region_pickups",
    )
