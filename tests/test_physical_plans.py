"""Check executed physical plans for pushdown, scan counts and operator types."""

import re

import pytest

from kerbline.operators.cleaning import prepare
from kerbline.operators.parsing import diagnose_lines, parse_lines
from kerbline.plans.catalog import named_queries
from kerbline.sources.tables import read_table
from tests.support import data_folder, capture_explain

SINGLE_SCAN_QUERIES = [
    "approx_hot_pickup_spots",
    "area_zone_counts",
    "demand_anomalies",
    "demand_cube",
    "duration_percentiles",
    "feed_table_reconciliation",
    "peak_concurrent_trips",
    "poolable_trips",
    "trip_grid_map",
    "trips_deduplicated",
    "trips_sql_functions",
    "weekend_vs_weekday_hourly",
    "zone_net_flow",
]


def get_final_plan(spark, query_name: str) -> str:
    result = named_queries()[query_name](spark, data_folder("sf0.001"))
    result.collect()
    return capture_explain(result).split("\n+- == Initial Plan ==")[0]


def test_scan_pushes_down_bounding_box_filter_and_prunes_columns(spark):
    plan = get_final_plan(spark, "trips_by_hour")
    assert "GreaterThanOrEqual(pickup_longitude,-74.255536)" in plan
    assert "LessThanOrEqual(dropoff_latitude,40.915263)" in plan
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 5
    assert plan.count("Exchange") == 1 and "partial_count" in plan


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_query_scans_trips_once_and_uses_only_jvm_operators(spark, name):
    plan = get_final_plan(spark, name)
    # Subqueries also print their initial plan from before exchange reuse, so strip those sections.
    executed_plan = re.sub(
        r"^([ :]+)\+- == Initial Plan ==\n(\1 .*\n)*", "", plan, flags=re.MULTILINE
    )
    assert executed_plan.count("taxi_trips.parquet") == 1
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


def test_top_n_limit_is_applied_before_shuffle(spark):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_final_plan(spark, "top_routes_by_hour")
    )


def test_filters_do_not_duplicate_line_parsing(spark):
    lines = read_table(spark, data_folder("sf0.001"), "trip_feed")
    assert capture_explain(prepare(parse_lines(lines))).count("split(") == 1


@pytest.mark.parametrize(
    "step", [lambda lines: prepare(parse_lines(lines)), diagnose_lines]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, step):
    code = capture_explain(
        step(read_table(spark, data_folder("sf0.001"), "trip_feed")), "codegen"
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 8000
