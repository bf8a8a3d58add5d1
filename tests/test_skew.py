"""Check that partitions stay balanced when a single hot key accounts for half of the rows."""

import pytest
from pyspark.sql import functions as F

from kerbline.functions.geo import CITY, DROPOFF, PICKUP, POSITION
from kerbline.operators import proximity
from kerbline.operators.containment import join_containing_boxes
from kerbline.operators.cumulative import moving_total, running_total
from kerbline.operators.grouping import with_group_size
from kerbline.operators.joins import Size, join_spread

NUM_ROWS = 40_000


@pytest.fixture(params=["7", "NULL"], ids=["hot value", "hot null"])
def lopsided(request, spark, without_broadcasts, without_adaptive_execution):
    return spark.range(NUM_ROWS).selectExpr(
        f"if(id % 2 = 0, {request.param}, -id) AS key", "id", "1 AS amount"
    )


def assert_complete_and_balanced(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == NUM_ROWS
    assert max(partition_sizes) < NUM_ROWS / 4


def test_join_spread_handles_skew(lopsided):
    lookup = lopsided.select("key").distinct().withColumn("fact", F.lit(1))
    assert_complete_and_balanced(
        join_spread(lopsided, lookup, Size(NUM_ROWS), ["key"], "id")
    )


def test_group_size_handles_skew(lopsided):
    assert_complete_and_balanced(
        with_group_size(lopsided, "key", "size").filter(
            F.col("size").isin(1, NUM_ROWS // 2)
        )
    )


def test_running_total_handles_skew(lopsided):
    assert_complete_and_balanced(
        running_total(lopsided, ["key"], "id", "amount", "total", 200).filter(
            "total > 0"
        )
    )


def test_moving_total_handles_skew(lopsided):
    assert_complete_and_balanced(
        moving_total(lopsided, ["key"], "id", "amount", "total", 5).filter("total > 0")
    )


@pytest.fixture
def points(spark, without_broadcasts, without_adaptive_execution):
    """Return distinct points, half of which are clustered within a few metres of each other."""
    longitude_expr = "-73.9501 + id * if(id % 2 = 0, 1e-9, 5e-6) AS longitude"
    return spark.range(NUM_ROWS).selectExpr(
        "1 AS hour", longitude_expr, "40.78D AS latitude"
    )


def test_proximity_joins_stay_balanced_with_hot_cell(points, monkeypatch):
    partition_sizes_by_join = []
    original_join = proximity._TreeLevel._join

    def join_spy(*args):
        joined = original_join(*args)
        partition_sizes_by_join.append(
            [
                row["count"]
                for row in joined.groupBy(F.spark_partition_id()).count().collect()
            ]
        )
        return joined

    monkeypatch.setattr(proximity._TreeLevel, "_join", join_spy)
    probes = points.distinct()
    sites = probes.selectExpr(
        "hour", "round(longitude, 4) AS longitude", "latitude", "1 AS n"
    ).distinct()
    assert (
        proximity.sum_within_radius(probes, sites, "hour", ["n"], 100, CITY).size.rows
        == probes.count()
    )
    assert len(partition_sizes_by_join) == 2 and all(
        max(sizes) < sum(sizes) / 5 for sizes in partition_sizes_by_join
    )


def test_containment_join_stays_balanced_with_hot_cell(spark, points):
    trips = points.select(*POSITION, *POSITION).toDF(*PICKUP, *DROPOFF)
    bbox = spark.sql(
        "SELECT -74D min_longitude, -73.7D max_longitude, 40.7D min_latitude, 40.8D max_latitude"
    )
    assert_complete_and_balanced(join_containing_boxes(trips, bbox))


def test_plain_join_fails_balance_check(lopsided):
    lookup = lopsided.select(F.col("key").alias("other")).distinct()
    with pytest.raises(AssertionError):
        assert_complete_and_balanced(lopsided.join(lookup, F.expr("key <=> other")))
