"""Check that aggregates are independent of how rows are partitioned across files and tasks."""

import pyarrow.parquet as pq
import pytest

from kerbline.plans.catalog import named_queries
from kerbline.plans.definitions import load_sql_definitions
from kerbline.plans.demand import duration_distance_fit
from tests.support import (
    add_to_table,
    assert_matches_sql,
    assert_same_rows,
    data_folder,
    make_trip,
)

FLOATING_POINT_AGGREGATES = [
    "avg_distance_by_zone",
    "cell_traffic_load",
    "daily_zone_trend",
    "demand_anomalies",
    "duration_distance_fit",
    "duration_outliers",
    "speed_by_zone_hour",
    "top_zone_by_duration",
    "zone_flow_matrix",
]


@pytest.fixture(scope="module")
def uneven_data(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("uneven")
    trips = pq.read_table(f"{data_folder('sf0.001')}/taxi_trips.parquet").to_pylist()
    split_offsets = [0, 0, 1, 4, 53, 700, None]
    for start, stop in zip(split_offsets, split_offsets[1:]):
        add_to_table(data_dir, "taxi_trips", trips[start:stop])
    return data_dir


@pytest.mark.parametrize("name", FLOATING_POINT_AGGREGATES)
def test_matches_sql(spark, uneven_data, name):
    assert_matches_sql(
        named_queries()[name](spark, str(uneven_data)),
        uneven_data,
        load_sql_definitions()[name],
    )


def test_regression_is_null_for_constant_distance(spark, tmp_path):
    for num_rows in (3, 7, 11, 13):
        add_to_table(
            tmp_path,
            "taxi_trips",
            [
                make_trip(end=(-73.95, 40.797), seconds=300 + num_rows * n)
                for n in range(num_rows)
            ],
        )
    assert duration_distance_fit(spark, str(tmp_path)).collect() == [
        (1, 34, None, None, None)
    ]


def test_correlation_is_null_for_constant_duration(spark, tmp_path):
    for num_rows in (49, 29, 11, 7):
        add_to_table(
            tmp_path,
            "taxi_trips",
            [
                make_trip(end=(-73.95, 40.79 + n / 999), seconds=509)
                for n in range(num_rows)
            ],
        )
    assert_same_rows(
        duration_distance_fit(spark, str(tmp_path)), [(1, 96, 509.0, 0.0, None)]
    )
