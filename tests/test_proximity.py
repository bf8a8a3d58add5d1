"""Compare tree-based proximity searches with a brute-force reference implementation."""

import math
import random

import pytest
from pyspark.sql import functions as F

from kerbline.functions.geo import CITY, KM_PER_DEGREE, BoundingBox
from kerbline.operators.proximity import (
    MAX_LEAF_SITES,
    find_nearest_within_radius,
    sum_within_radius,
)
from tests.awkward import TAXI_RANK
from tests.support import assert_same_rows, frame, haversine_km

rng = random.Random(5)


def make_random_points(count, stddev_degrees):
    return [
        (
            rng.gauss(TAXI_RANK[0], stddev_degrees),
            rng.gauss(TAXI_RANK[1], stddev_degrees),
        )
        for _ in range(count)
    ]


def north_of_rank(metres):
    return TAXI_RANK[0], TAXI_RANK[1] + metres / 1000 / KM_PER_DEGREE


# One heavily duplicated point, centimetre- and metre-scale clusters around it, and sparse outlying points.
POINTS = (
    [TAXI_RANK] * 300
    + make_random_points(300, 0.0000003)
    + make_random_points(300, 0.00002)
    + make_random_points(300, 0.002)
    + make_random_points(100, 0.02)
)
ROWS = [(number % 2, *point, number) for number, point in enumerate(POINTS)]
PROBE_LOCATIONS = [
    TAXI_RANK,
    *map(north_of_rank, (200.49, 200.51, 999.0)),
    *make_random_points(30, 0.002),
    *make_random_points(10, 0.03),
]
PROBES = [(key, *location) for key in (0, 1, 2) for location in PROBE_LOCATIONS]
INVALID_PROBES = [
    (0, None, 40.7),
    (0, math.nan, 40.7),
    (None, *TAXI_RANK),
    (0, TAXI_RANK[0] + 360, TAXI_RANK[1]),
]


def tables(spark):
    probes = frame(
        spark, PROBES + INVALID_PROBES, "key int, longitude double, latitude double"
    )
    return probes, frame(
        spark, ROWS, "key int, longitude double, latitude double, number bigint"
    )


def brute_force_radius_search(probe, metres):
    distances = (
        (round(1000 * haversine_km(probe[1:], row[1:3])), row[3])
        for row in ROWS
        if row[0] == probe[0]
    )
    return sorted(
        (distance, -number) for distance, number in distances if distance <= metres
    )


def check_totals(spark, leaf_sites):
    expected = [
        (*probe, -sum(n for _, n in matches))
        for probe in PROBES
        if (matches := brute_force_radius_search(probe, 200))
    ]
    assert_same_rows(
        sum_within_radius(
            *tables(spark), "key", ["number"], 200, CITY, leaf_sites
        ).frame,
        expected,
    )


def check_nearest(spark, leaf_sites):
    nearest = find_nearest_within_radius(
        *tables(spark), "key", 5, [F.desc("number")], 1000, CITY, leaf_sites
    ).frame
    expected = [
        (*probe, rank, -negated_number, float(distance))
        for probe in PROBES
        for rank, (distance, negated_number) in enumerate(
            brute_force_radius_search(probe, 1000)[:5], 1
        )
    ]
    assert_same_rows(
        nearest.select("key", "longitude", "latitude", "place", "number", "metres"),
        expected,
    )


@pytest.mark.parametrize("check", [check_totals, check_nearest])
@pytest.mark.parametrize("leaf_sites", [8, MAX_LEAF_SITES])
def test_search_is_exact_at_any_tree_depth(spark, check, leaf_sites):
    check(spark, leaf_sites)


@pytest.mark.parametrize("check", [check_totals, check_nearest])
def test_search_is_exact_with_shuffle_joins(spark, without_broadcasts, check):
    check(spark, 100)


@pytest.mark.parametrize("latitude", [0.0, -75.0])
def test_large_radius_search_accounts_for_earth_curvature(spark, latitude):
    points = [
        (0, rng.uniform(-8, 8), latitude + rng.uniform(-3, 3)) for _ in range(400)
    ]
    df = frame(spark, points, "key int, longitude double, latitude double")
    bbox = BoundingBox(-8, 8, latitude - 3, latitude + 3)
    totals = sum_within_radius(
        df, df.withColumn("one", F.lit(1)), "key", ["one"], 150_000, bbox, leaf_sites=16
    )
    expected = [
        (*a, sum(round(1000 * haversine_km(a[1:], b[1:])) <= 150_000 for b in points))
        for a in points
    ]
    assert_same_rows(totals.frame, expected)


def test_nearest_search_avoids_all_pairs_comparison_in_dense_cluster(spark):
    # A cross join would produce 1.5 billion pairs.
    def make_cluster(count, spread_degrees, *extra_exprs):
        x, y = (
            f"{TAXI_RANK[axis]}D + {spread_degrees}D * hash(id, {axis}) / {2**31}"
            for axis in (0, 1)
        )
        return spark.range(count).selectExpr(
            "0 AS key", f"{x} AS longitude", f"{y} AS latitude", *extra_exprs
        )

    probes = make_cluster(5000, 2e-6)
    candidates = make_cluster(300_000, 1e-7, "id AS number")
    nearest = find_nearest_within_radius(
        probes, candidates, "key", 2, [F.desc("number")], 1000, CITY
    ).frame
    assert_same_rows(
        nearest.groupBy("number", "metres").count(),
        [(299_999, 0.0, 5000), (299_998, 0.0, 5000)],
    )


def test_search_across_antimeridian_raises(spark):
    with pytest.raises(ValueError, match="180th meridian"):
        sum_within_radius(
            *tables(spark), "key", ["number"], 200, BoundingBox(179, 180, 0, 1)
        )
