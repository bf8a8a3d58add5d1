"""Compare each named query with its reference SQL, executed on a different engine."""

import pytest

from kerbline.plans.catalog import named_queries
from kerbline.plans.definitions import load_sql_definitions
from tests.support import assert_matches_sql, data_folder

QUERIES = named_queries()
DEFINITIONS = load_sql_definitions()

# Queries that choose between a broadcast join and a shuffle join based on table size.
SIZE_DEPENDENT = [
    "area_zone_counts",
    "csv_inferred_types",
    "duration_outliers",
    "lookup_nearest_pickups",
    "lookup_radius_count",
    "peak_concurrent_trips",
    "stream_lookup_live_demand",
    "stream_slow_trip_alerts",
    "stream_upsert_trips",
    "trips_deduplicated",
]

ROWS_WITHOUT_TRIPS = {
    "fitted_zone_centres": 4,
    "stream_max_count": 1,
    "travel_time_from_point": 1,
    "zone_demand_forecast": 672,
    "zone_hour_count": 1,
}


def test_every_sql_definition_has_a_named_query():
    assert set(DEFINITIONS) <= set(QUERIES)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_matches_sql_on_sample_tables(spark, name):
    folder = data_folder("sf0.01")
    assert_matches_sql(QUERIES[name](spark, folder), folder, DEFINITIONS[name])


@pytest.mark.parametrize("name", DEFINITIONS)
def test_matches_sql_on_edge_case_rows(spark, awkward_data, name):
    assert_matches_sql(
        QUERIES[name](spark, str(awkward_data)), awkward_data, DEFINITIONS[name]
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_matches_sql_with_broadcast_joins_disabled(
    spark, awkward_data, without_broadcasts, name
):
    assert_matches_sql(
        QUERIES[name](spark, str(awkward_data)), awkward_data, DEFINITIONS[name]
    )


@pytest.mark.parametrize("name", QUERIES)
def test_runs_on_empty_tables(spark, empty_data, name):
    assert len(
        QUERIES[name](spark, str(empty_data)).collect()
    ) == ROWS_WITHOUT_TRIPS.get(name, 0)
