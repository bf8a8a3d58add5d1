"""Compare approximate aggregates with exact values, and fitted areas with reference implementations."""

import math
from collections import Counter

import pytest

from kerbline.analytics.districts import flow_districts
from kerbline.analytics.quadrants import adaptive_quadrants
from kerbline.functions.geo import CITY, ZONES, BoundingBox
from kerbline.jobs.route_sketches import distinct_routes, write_daily_sketches
from kerbline.operators.cleaning import prepare
from kerbline.plans import demand, places
from kerbline.plans.inputs import prepared_trips
from tests.support import (
    assert_same_rows,
    data_folder,
    frame,
    haversine_km,
    rows_of,
    select,
    make_trip,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_data):
    return data_folder("sf0.01") if request.param == "sample" else str(awkward_data)


@pytest.fixture(params=["large sample", "awkward"])
def large_folder(request, awkward_data):
    return (
        data_folder("sf0.1") if request.param == "large sample" else str(awkward_data)
    )


def test_speed_quantile_rank_error_is_within_half_a_percent(spark, large_folder):
    groups = select(
        large_folder,
        """SELECT pickup_zone, hour, list_sort(list(3600 * distance_km / trip_duration))
           FROM clean_trips WHERE hour IS NOT NULL AND trip_duration > 0 GROUP BY ALL ORDER BY 1, 2""",
    )
    estimates = rows_of(demand.approx_speed_quantiles(spark, large_folder))
    assert [row[:3] for row in estimates] == [
        (zone, hour, len(speeds)) for zone, hour, speeds in groups
    ]
    for (_, _, size, *quantiles), (_, _, speeds) in zip(estimates, groups):
        for prob, estimate in zip((0.1, 0.5, 0.9), quantiles):
            low = max(math.floor((prob - 0.005) * size), 1)
            high = min(math.ceil((prob + 0.005) * size) + 1, size)
            assert speeds[low - 1] - 1e-9 <= estimate <= speeds[high - 1] + 1e-9


def test_approx_distinct_routes_are_within_five_percent(spark, large_folder):
    exact = select(
        large_folder,
        """SELECT period, count(*), count(DISTINCT (from_x, from_y, to_x, to_y))
           FROM (SELECT *, unnest([pickup_date::VARCHAR, strftime(pickup_date, '%Y-%m'), 'all']) AS period
                 FROM clean_trips WHERE pickup_date IS NOT NULL)
           GROUP BY ALL ORDER BY 1""",
    )
    estimates = rows_of(places.approx_distinct_routes(spark, large_folder))
    assert estimates == [
        (period, trips, pytest.approx(routes, rel=0.05, abs=3))
        for period, trips, routes in exact
    ]


def test_late_batch_sketches_merge_with_existing_sketches(spark, tmp_path):
    batches = {
        "first": [make_trip(), make_trip(end=(-73.9, 40.8))],
        "late": [make_trip(), make_trip(when="2024-01-04 08:00:00")],
    }
    for name, trips in batches.items():
        write_daily_sketches(prepare(frame(spark, trips)), str(tmp_path / name))
    merged_df = distinct_routes(spark, *(str(tmp_path / name) for name in batches))
    assert rows_of(merged_df) == [
        ("2024-01", 4, 2),
        ("2024-01-03", 3, 2),
        ("2024-01-04", 1, 1),
        ("all", 4, 2),
    ]


def test_zone_centres_match_lloyds_algorithm(spark, folder):
    pickups = select(
        folder, "SELECT pickup_longitude, pickup_latitude FROM clean_trips"
    )
    centres = {zone: CITY.quadrant(zone).centre for zone in ZONES}
    for _ in range(10):
        clusters = {zone: [] for zone in ZONES}
        for pickup in pickups:
            clusters[
                min(ZONES, key=lambda zone: haversine_km(pickup, centres[zone]))
            ].append(pickup)
        centres |= {
            zone: [sum(c) / len(points) for c in zip(*points)]
            for zone, points in clusters.items()
            if points
        }
    assert_same_rows(
        places.fitted_zone_centres(spark, folder),
        [(z, *centres[z], len(clusters[z])) for z in ZONES],
    )


def test_quadrant_splitting_stops_at_max_share_or_max_depth(spark):
    box = BoundingBox(0, 8, 0, 8)
    pickups = [(0.0, 0.0)] * 5 + [(4.0, 4.0), (8.0, 8.0), (5.0, 5.0)]
    trips = prepare(
        frame(spark, [make_trip(start=pickup, end=(1.0, 1.0)) for pickup in pickups]),
        box,
    )
    assert rows_of(adaptive_quadrants(trips, max_share=0.25, max_depth=3, box=box)) == [
        ("1", 1, 4, 8, 4, 8, 2),
        ("41", 2, 2, 4, 2, 4, 1),
        ("444", 3, 0, 1, 0, 1, 5),
    ]


def compute_coverage_and_modularity(pairs):
    coverage = sum(a == b for a, b in pairs) / len(pairs)
    degrees = Counter(district for pair in pairs for district in pair)
    return coverage, coverage - sum(
        (degree / degrees.total()) ** 2 for degree in degrees.values()
    )


@pytest.mark.parametrize(("min_share", "min_districts"), [(0.5, 4), (0.6, 2)])
def test_districts_have_higher_coverage_and_modularity_than_zones(
    spark, min_share, min_districts
):
    folder = data_folder("sf0.01")
    trips = select(
        folder,
        "SELECT from_x, from_y, to_x, to_y, pickup_zone, dropoff_zone FROM clean_trips",
    )
    cells = flow_districts(prepared_trips(spark, folder), min_share).collect()
    district_by_cell = {(cell.cell_x, cell.cell_y): cell.district for cell in cells}
    assert (
        len(cells)
        == len(district_by_cell)
        == len({endpoint for t in trips for endpoint in (t[:2], t[2:4])})
    )

    coverage, modularity = compute_coverage_and_modularity(
        [(district_by_cell[t[:2]], district_by_cell[t[2:4]]) for t in trips]
    )
    zone_coverage, zone_modularity = compute_coverage_and_modularity(
        [t[4:] for t in trips]
    )
    assert len(set(district_by_cell.values())) >= min_districts
    assert coverage >= min_share > zone_coverage
    assert modularity > zone_modularity
    assert sum(cell.trip_ends * cell.inside_share for cell in cells) == pytest.approx(
        2 * len(trips) * coverage
    )


def test_community_spanning_a_zone_boundary_forms_one_district(spark):
    north = [(-73.96, 40.8), (-73.97, 40.81), (-73.965, 40.82), (-73.985, 40.8)]
    south = [(-74.1, 40.6), (-74.12, 40.61), (-74.11, 40.63), (-74.09, 40.62)]
    trips = [
        make_trip(start=a, end=b)
        for community in (north, south)
        for a in community
        for b in community
    ] * 5
    cells = flow_districts(prepare(frame(spark, trips))).collect()
    assert {
        (cell.cell_y > 8150, cell.district, cell.inside_share) for cell in cells
    } == {(True, 2, 1), (False, 1, 1)}


def test_detects_six_synthetic_communities_when_some_share_a_zone(spark):
    centres = [
        (-73.9, 40.85),
        (-73.8, 40.78),
        (-74.1, 40.8),
        (-73.85, 40.6),
        (-74.2, 40.58),
        (-74.05, 40.68),
    ]
    offsets = [(0.001 + dx / 80, 0.001 + dy / 80) for dx in range(3) for dy in range(3)]
    communities = [
        [(longitude + dx, latitude + dy) for dx, dy in offsets]
        for longitude, latitude in centres
    ]
    local_trips = [
        make_trip(start=a, end=b)
        for i, community in enumerate(communities)
        for a in community
        for b in community * (8 - i)
    ]
    cross_trips = [
        make_trip(start=a, end=b)
        for source in communities
        for target in communities
        for a, b in zip(source, target)
    ]
    district_by_cell = {
        row[:2]: row.district
        for row in flow_districts(
            prepare(frame(spark, local_trips + cross_trips))
        ).collect()
    }
    actual = [
        {
            district_by_cell[math.floor(x * 200), math.floor(y * 200)]
            for x, y in community
        }
        for community in communities
    ]
    assert actual == [{1}, {2}, {3}, {4}, {5}, {6}]
