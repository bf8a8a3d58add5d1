import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kerbline.functions.geo import (
    CITY,
    KM_PER_DEGREE,
    POSITION,
    BoundingBox,
    Point,
    cell_from_id,
    cell_id,
    distance_km,
    distance_metres,
    zone,
)
from kerbline.functions.sql import register_functions
from kerbline.plans.inputs import raw_trips
from tests.support import data_folder, frame

ENDPOINTS_SCHEMA = "x1 double, y1 double, x2 double, y2 double"
START, END = Point("x1", "y1"), Point("x2", "y2")
angles = st.floats(-500, 500)


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(angles, angles, angles, angles), min_size=30, max_size=60))
def test_distance_is_symmetric_bounded_and_zero_for_identical_points(spark, endpoints):
    distances = frame(spark, endpoints, ENDPOINTS_SCHEMA).select(
        distance_km(START, END), distance_km(END, START), distance_km(END, END)
    )
    for forward_km, reverse_km, same_point_km in distances.collect():
        assert forward_km == reverse_km
        assert 0 <= forward_km <= 180 * KM_PER_DEGREE
        assert same_point_km == 0


def test_distance_matches_spherical_law_of_cosines(spark):
    endpoints = [
        (-74.0, 40.75, -73.95, 40.7),
        (0.0, 0.0, 0.0, 1.0),
        (0.0, 0.0, 180.0, 0.0),
        (-73.9, 407.8, -73.9, 40.8),
    ]
    for (x1, y1, x2, y2), (km,) in zip(
        endpoints,
        frame(spark, endpoints, ENDPOINTS_SCHEMA)
        .select(distance_km(START, END))
        .collect(),
    ):
        lat1, lat2, delta_lon = map(math.radians, (y1, y2, x2 - x1))
        angle = math.acos(
            math.sin(lat1) * math.sin(lat2)
            + math.cos(lat1) * math.cos(lat2) * math.cos(delta_lon)
        )
        assert km == pytest.approx(math.degrees(angle) * KM_PER_DEGREE, abs=1e-6)


def test_distance_and_zone_are_null_without_finite_coordinates(spark):
    endpoints = frame(
        spark,
        [
            (invalid_lon, 40.7, -73.9, 40.8)
            for invalid_lon in (None, math.nan, math.inf, -math.inf)
        ],
        ENDPOINTS_SCHEMA,
    )
    assert set(endpoints.select(distance_km(START, END), zone(START)).collect()) == {
        (None, None)
    }


def test_distance_metres_matches_half_even_rounded_kilometres(spark):
    trips = raw_trips(spark, data_folder("sf0.1"))
    assert (
        trips.filter(distance_metres() / 1000 != F.bround(distance_km(), 3)).count()
        == 0
    )


def test_boundary_points_are_assigned_to_west_and_south_zones(spark):
    x, y = CITY.centre
    east = math.nextafter(x, math.inf)
    north = math.nextafter(y, math.inf)
    rows = [(east, north), (x, north), (east, y), (x, y), (9.0, 9.0)]
    points = frame(spark, rows, "longitude double, latitude double")
    assert [row[0] for row in points.select(zone(POSITION)).collect()] == [
        1,
        2,
        3,
        4,
        3,
    ]


def test_bounding_box_quadrants():
    box = BoundingBox(0, 4, 10, 12)
    assert [box.quadrant(n).centre for n in (1, 2, 3, 4)] == [
        (3, 11.5),
        (1, 11.5),
        (3, 10.5),
        (1, 10.5),
    ]


@pytest.mark.parametrize(
    "bounds",
    [(1, 0, 0, 1), (0, 1, 1, 0), (0, 181, 0, 1), (0, 1, -91, 0), (math.nan, 1, 0, 1)],
)
def test_bounding_box_rejects_invalid_bounds(bounds):
    with pytest.raises(ValueError):
        BoundingBox(*bounds)


def test_cell_ids_preserve_sort_order_and_round_trip(spark):
    cells = sorted(
        (x, y) for x in (-180_000, -1, 0, 180_000) for y in (-90_000, -1, 0, 90_000)
    )
    encoded_df = frame(spark, cells[::-1], "x int, y int").select(
        cell_id("x", "y").alias("node")
    )
    assert encoded_df.orderBy("node").select(*cell_from_id("node")).collect() == cells


def test_sql_functions_use_custom_bounding_box(spark):
    register_functions(spark, BoundingBox(0, 2, 0, 2))
    row = spark.sql(
        "SELECT trip_zone(1.5, 0.5), trip_distance_km(10, 5, 11, 5), whole_km(2.999)"
    ).first()
    assert tuple(row) == (3, pytest.approx(KM_PER_DEGREE), 2)
