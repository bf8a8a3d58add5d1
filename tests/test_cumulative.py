"""Tests that compare block-partitioned cumulative operators with reference aggregates over whole groups."""

import math
import random
from datetime import datetime, timedelta

import pytest

from kerbline.functions.clock import wall_micros
from kerbline.operators.cumulative import exact_percentiles, moving_total, running_total
from tests.support import assert_same_rows, at, frame

rng = random.Random(3)
ROWS = [
    (rng.choice([1, 1, 2, None]), rng.randrange(-300, 300), rng.randrange(-5, 9))
    for _ in range(500)
]
SCHEMA = "key int, position bigint, amount bigint"


def total(key, low, high):
    return sum(
        amount for k, position, amount in ROWS if k == key and low <= position <= high
    )


@pytest.mark.parametrize("block_width", [1, 17, 1000])
def test_running_total_is_independent_of_block_width(spark, block_width):
    totals_df = running_total(
        frame(spark, ROWS, SCHEMA), ["key"], "position", "amount", "so_far", block_width
    )
    assert_same_rows(
        totals_df,
        [
            (k, p, a, total(k, -math.inf, math.inf), total(k, -math.inf, p))
            for k, p, a in ROWS
        ],
    )


@pytest.mark.parametrize("reach", [0, 3, 400])
def test_moving_total_spans_block_boundaries(spark, reach):
    totals_df = moving_total(
        frame(spark, ROWS, SCHEMA), ["key"], "position", "amount", "nearby", reach
    )
    assert_same_rows(
        totals_df, [(k, p, a, total(k, p - reach, p + reach)) for k, p, a in ROWS]
    )


@pytest.mark.parametrize(("scale", "distinct_values"), [(1, 600), (10_000, None)])
def test_exact_percentiles_use_nearest_rank(spark, scale, distinct_values):
    rows = [(key, position * scale) for key, position, _ in ROWS] + [
        (1, None),
        (3, None),
        (4, 7),
    ]
    percentiles = {"p1": 1, "p50": 50, "p100": 100}
    expected = []
    for key in (1, 2, 4, None):
        values = sorted(value for k, value in rows if k == key and value is not None)
        expected.append(
            (
                key,
                len(values),
                *(values[-(-p * len(values) // 100) - 1] for p in percentiles.values()),
            )
        )
    df = frame(spark, rows, "key int, value int")
    assert_same_rows(
        exact_percentiles(df, ["key"], "value", percentiles, distinct_values), expected
    )


def test_wall_micros_ignores_daylight_saving_time(spark):
    times = [
        *map(
            at,
            [
                "2024-03-10 02:30:00",
                "2024-11-03 01:30:00.000001",
                "1969-12-31 23:59:59.5",
                "9999-12-31",
            ],
        )
    ]
    micros_df = frame(spark, [(time,) for time in times], "time timestamp_ntz").select(
        wall_micros("time")
    )
    assert micros_df.collect() == [
        ((time - datetime(1970, 1, 1)) // timedelta(microseconds=1),) for time in times
    ]
