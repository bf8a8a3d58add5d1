"""Test the standard report queries against hand-computed results on a small dataset."""

import pytest

from kerbline.analytics import demand, menu
from kerbline.functions.geo import CITY, BoundingBox, Point
from kerbline.functions.measures import TripThresholds
from kerbline.operators.cleaning import prepare, filter_within_box
from tests.support import assert_same_rows, at, frame, rows_of, make_trip

TRIPS = [
    make_trip(
        "e01", end=(-73.95, 40.797), when="2016-01-01 08:00:00", passenger_count=3
    ),
    make_trip(
        "e02",
        end=(-73.95, 40.806),
        when="2016-01-01 08:59:59",
        seconds=599,
        passenger_count=3,
    ),
    make_trip(
        "e03",
        (-74.0, 40.75),
        (-73.95, 40.7),
        "2016-01-01 09:00:00",
        900,
        vendor_id=2,
        passenger_count=2,
    ),
    make_trip(
        "e04",
        (-74.0, 40.75),
        (-74.0, 40.758991),
        "2016-01-01 18:30:00",
        900,
        vendor_id=2,
        passenger_count=4,
    ),
    make_trip(
        "e05", (-73.9, 40.65), (-73.9, 40.655), "2016-01-02 23:59:59", 300, vendor_id=2
    ),
    make_trip(
        "e06",
        (-74.255536, 40.542743),
        (-73.701435, 40.915263),
        "2016-01-03 00:00:00",
        3600,
        passenger_count=6,
    ),
    make_trip("e07", end=(-73.94, 40.78), when="2016-02-01 08:15:00", seconds=300),
    make_trip(
        "e08", CITY.centre, (-73.97, 40.74), "2016-01-04 12:00:00", 420, vendor_id=2
    ),
    make_trip("standing", (-73.99, 40.750065), (-73.99, 40.750065)),
    make_trip("just-outside", (-73.95, 40.9), (-73.95, 40.915264)),
    make_trip("no-longitude", (None, 40.75)),
]


@pytest.fixture(scope="module")
def trips(spark):
    return prepare(frame(spark, TRIPS))


def test_prepare_keeps_nonzero_distance_trips_within_bounding_box(spark, trips):
    assert filter_within_box(frame(spark, TRIPS)).count() == 9
    assert rows_of(trips.select("id", "pickup_zone", "distance_km")) == [
        ("e01", 1, 1.89),
        ("e02", 1, 2.891),
        ("e03", 2, 6.976),
        ("e04", 2, 1.0),
        ("e05", 3, 0.556),
        ("e06", 4, 62.413),
        ("e07", 1, 0.842),
        ("e08", 4, 1.416),
    ]


def test_custom_bounding_box_changes_filtering_and_zones(spark):
    uptown_trips = prepare(frame(spark, TRIPS), BoundingBox(-73.96, -73.9, 40.77, 41.0))
    assert rows_of(uptown_trips.select("id", "pickup_zone")) == [
        ("e01", 4),
        ("e02", 4),
        ("e07", 4),
        ("just-outside", 2),
    ]


def test_day_counts_aggregate_across_months_and_are_sorted(spark):
    counts = menu.trips_by_day_zone(
        prepare(frame(spark, [*TRIPS, make_trip(when=None)]))
    )
    assert counts.collect() == [
        (None, 1, 1),
        (1, 1, 3),
        (1, 2, 2),
        (2, 3, 1),
        (3, 4, 1),
        (4, 4, 1),
    ]


def test_distances_are_truncated_before_averaging(trips):
    means = menu.avg_distance_by_zone(trips).select("pickup_zone", "avg_whole_km")
    assert_same_rows(means, [(1, 1.0), (2, 3.5), (3, 0.0), (4, 31.5)])
    assert (
        menu.top_zone_by_distance(trips).collect()
        == menu.top_zone_by_duration(trips).collect()
        == [(4,)]
    )


def test_top_zone_breaks_ties_by_lowest_zone_and_sorts_nulls_last(spark):
    tied_trips = [
        make_trip(start=(-74.0, 40.6)),
        make_trip(start=(-74.0, 40.8)),
        make_trip(seconds=None),
    ]
    assert menu.top_zone_by_duration(prepare(frame(spark, tied_trips))).collect() == [
        (2,)
    ]


def test_long_group_trip_thresholds_are_inclusive(trips):
    assert rows_of(menu.long_group_trips(trips)) == [
        (1.0, 900, 4),
        (1.89, 600, 3),
        (62.413, 3600, 6),
    ]
    assert (
        menu.long_group_trips(
            trips, TripThresholds(km=5, seconds=600, passengers=2)
        ).count()
        == 2
    )


def test_point_lookup_uses_the_zone_of_the_point(trips):
    assert [row.id for row in menu.zone_hour_trips(trips).collect()] == ["e04"]
    assert menu.zone_hour_count(trips, Point(10.0, 60.0), 8).collect() == [(3,)]
    assert menu.zone_hour_count(trips, hour=24).collect() == [(0,)]


def test_max_count_over_coarser_grouping_keys(trips):
    assert rows_of(menu.trips_by_day_vendor_hour(trips, ["vendor_id"])) == [
        (1, 2),
        (2, 1),
    ]


def test_weekend_hourly_sorts_sunday_first(trips):
    assert menu.weekend_hourly(trips).collect() == [(1, 0, 1), (7, 23, 1)]


def test_peak_hour_breaks_ties_by_earliest_hour_and_skips_missing_days(trips):
    expected = [(1, 1, 8, 2), (1, 3, 0, 1), (2, 1, 9, 1), (2, 2, 23, 1), (2, 4, 12, 1)]
    assert rows_of(menu.vendor_daily_peak_hour(trips)) == expected
    assert rows_of(menu.vendor_daily_peak_hour(trips, 5, 366)) == [(1, 32, 8, 1)]


def test_window_duration_is_configurable(trips):
    assert rows_of(demand.time_of_day_windows(trips, "12 hours")) == [
        (at("1970-01-01 00:00:00"), at("1970-01-01 12:00:00"), 5),
        (at("1970-01-01 12:00:00"), at("1970-01-02 00:00:00"), 3),
    ]
    assert rows_of(demand.daily_windows(trips, "6 hours"))[0] == (
        at("2016-01-01 06:00"),
        at("2016-01-01 12:00"),
        3,
    )
