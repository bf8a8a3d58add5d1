"""Compare model accuracy on held-out trips with simple baselines."""

import math
from collections import Counter
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbline.models import destination, duration, forecast, oddness
from kerbline.operators.cleaning import prepare
from kerbline.plans import predictions
from kerbline.plans.inputs import prepared_trips
from tests.awkward import make_edge_case_trips
from tests.support import (
    add_to_table,
    assert_same_rows,
    at,
    data_folder,
    frame,
    select,
    make_trip,
)

SCALES = ["sf0.01", "sf0.1"]
TRAINING_FILTER = "pickup_datetime < TIMESTAMP '2024-03-01'"


@pytest.mark.parametrize("scale", SCALES)
def test_duration_model_outperforms_log_log_regression(spark, scale):
    base_sql = "SELECT ln(distance_km), ln(trip_duration) FROM clean_trips WHERE trip_duration BETWEEN 1 AND 10800 AND "
    coefficients = np.polyfit(
        *zip(*select(data_folder(scale), base_sql + TRAINING_FILTER)), 1
    )
    scored = predictions.trip_duration_model(spark, data_folder(scale)).toPandas()
    assert len(scored) == len(
        select(data_folder(scale), f"{base_sql} NOT {TRAINING_FILTER}")
    )
    actual = np.log(scored.trip_duration)
    baseline_mse = np.mean(
        (np.polyval(coefficients, np.log(scored.distance_km)) - actual) ** 2
    )
    assert (
        np.mean((np.log(scored.predicted_duration) - actual) ** 2) < 0.9 * baseline_mse
    )


@pytest.mark.parametrize(
    "history", [[], [make_trip()] * 3], ids=["no history", "one trip"]
)
def test_duration_is_always_predicted_without_target_leakage(spark, tmp_path, history):
    model_path = str(tmp_path / "model")
    duration.train(prepare(frame(spark, history)), model_path)
    predicted = duration.predict(
        prepare(frame(spark, make_edge_case_trips())), model_path
    ).collect()
    assert all(0 < row.predicted_duration < math.inf for row in predicted)
    assert (
        len(
            {
                row.predicted_duration
                for row in predicted
                if row.id in ("twin", "all-day", "no-trip_duration")
            }
        )
        == 1
    )


@pytest.mark.parametrize("scale", SCALES)
def test_destination_model_outperforms_pickup_zone_frequency_baseline(spark, scale):
    base_sql = "SELECT pickup_zone, dropoff_zone FROM clean_trips WHERE "
    pair_counts = Counter(select(data_folder(scale), base_sql + TRAINING_FILTER))
    pickup_counts = Counter(pickup for pickup, _ in pair_counts.elements())
    held_out = select(data_folder(scale), f"{base_sql} NOT {TRAINING_FILTER}")
    baseline_losses = [
        -math.log(pair_counts[pair] / pickup_counts[pair[0]]) for pair in held_out
    ]
    scored = predictions.dropoff_zone_model(spark, data_folder(scale)).collect()
    assert len(scored) == len(baseline_losses)
    assert (
        np.mean([-math.log(row[f"p{row.dropoff_zone}"]) for row in scored])
        < np.mean(baseline_losses) - 0.01
    )


@pytest.mark.parametrize(
    "history", [[], [make_trip()] * 500], ids=["no history", "one route"]
)
def test_destination_probabilities_are_positive_and_sum_to_one(spark, history):
    trips = prepare(frame(spark, make_edge_case_trips()))
    model = destination.train(prepare(frame(spark, history)))
    probabilities = (
        destination.predict(trips, model)
        .select(*destination.PROBABILITY_COLUMNS)
        .collect()
    )
    assert len(probabilities) == trips.count()
    assert all(min(row) > 0 and sum(row) == pytest.approx(1) for row in probabilities)


@pytest.mark.parametrize("scale", SCALES)
def test_forecast_outperforms_seasonal_naive_and_weekly_mean_baselines(spark, scale):
    hourly_sql = (
        "SELECT pickup_zone, date_trunc('hour', pickup_datetime) FROM clean_trips"
    )
    counts = Counter(select(data_folder(scale), hourly_sql))
    forecast_rows = (
        predictions.zone_demand_forecast(spark, data_folder(scale))
        .orderBy("pickup_zone")
        .collect()
    )
    assert [row.trips for row in forecast_rows] == [
        counts[row.pickup_zone, row.hour_start] for row in forecast_rows
    ]

    actual = np.reshape([row.trips for row in forecast_rows], (4, 168))
    mse = np.mean(
        (np.reshape([row.forecast for row in forecast_rows], (4, 168)) - actual) ** 2
    )
    last_week = np.reshape(
        [
            counts[row.pickup_zone, row.hour_start - timedelta(7)]
            for row in forecast_rows
        ],
        (4, 168),
    )
    assert mse < 0.8 * np.mean((last_week - actual) ** 2)
    assert mse < 0.8 * np.mean((last_week.mean(axis=1, keepdims=True) - actual) ** 2)


@pytest.mark.parametrize("first_day", ["2024-03-08", "2024-03-09"])
def test_forecast_outperforms_both_baselines_with_short_history(spark, first_day):
    folder = data_folder("sf0.1")
    date_filter = f"pickup_datetime >= DATE '{first_day}'"
    hourly_sql = f"SELECT pickup_zone, date_trunc('hour', pickup_datetime) FROM clean_trips WHERE {date_filter}"
    counts = Counter(select(folder, hourly_sql))
    forecast_df = forecast.zone_demand_forecast(
        prepared_trips(spark, folder).where(date_filter), date(2024, 3, 11)
    )
    rows = [
        (r.trips, r.forecast, counts[r.pickup_zone, r.hour_start - timedelta(7)])
        for r in sorted(forecast_df.collect())
    ]
    actual, predicted, last_week = np.transpose(rows).reshape(3, 4, 168)
    for baseline in (last_week, last_week.mean(axis=1, keepdims=True)):
        assert np.mean((predicted - actual) ** 2) < 0.8 * np.mean(
            (baseline - actual) ** 2
        )


def test_forecast_from_stale_history_is_robust_to_outlier_dates(spark):
    monday = at("2024-03-11 00:00:00")
    stale_trips = [
        make_trip(when=monday + timedelta(days=day, hours=hour))
        for day in range(-400, -386)
        for hour in (8, 12, 18)
    ]
    outliers = [
        make_trip(when=monday - timedelta(days=day, hours=5))
        for day in (*range(100, 200), *range(5000, 5100))
    ]
    forecast_rows = forecast.zone_demand_forecast(
        prepare(frame(spark, stale_trips * 50 + outliers)), monday.date()
    ).collect()
    for row in forecast_rows:
        expected = (
            50 if row.pickup_zone == 1 and row.hour_start.hour in (8, 12, 18) else 0
        )
        assert row.forecast == pytest.approx(expected, abs=1)


def test_forecast_has_no_leakage_from_forecast_week(spark):
    trips = prepared_trips(spark, data_folder("sf0.001"))
    start = date(2024, 3, 11)
    history_only_forecast = forecast.zone_demand_forecast(
        trips.where(F.to_date("pickup_datetime") < start), start
    )
    assert_same_rows(
        history_only_forecast.drop("trips"),
        forecast.zone_demand_forecast(trips, start).drop("trips"),
    )


@pytest.mark.parametrize("days_of_history", [10, 35])
def test_forecast_ignores_spike_of_duplicate_records(spark, days_of_history):
    monday = at("2024-03-11 00:00:00")
    days = range(-days_of_history, 0)
    regular_trips = [
        make_trip(when=monday + timedelta(days=day, hours=hour))
        for day in days
        for hour in (8, 18)
    ]
    duplicates = [make_trip(when="2024-03-06 03:00:00")] * 3000
    forecast_rows = forecast.zone_demand_forecast(
        prepare(frame(spark, regular_trips * 10 + duplicates)), monday.date()
    ).collect()
    for row in forecast_rows:
        expected = 10 if row.pickup_zone == 1 and row.hour_start.hour in (8, 18) else 0
        assert row.forecast == pytest.approx(expected, abs=1)


def test_injected_anomalies_score_high_with_correct_attribution(spark):
    anomalies = {
        "place": make_trip("place", (-74.25, 40.55), (-74.25, 40.57)),
        "time": make_trip("time", when="1999-01-03 04:00:00"),
        "speed": make_trip("speed", seconds=1),
        "party": make_trip("party", passenger_count=99),
    }
    injected_df = prepare(frame(spark, [*anomalies.values(), make_trip("usual")]))
    trips = prepared_trips(spark, data_folder("sf0.01")).union(injected_df)
    scored = (
        oddness.score(trips, oddness.learn_profile(trips))
        .select("id", "score", "oddest_aspect")
        .toPandas()
    )
    assert len(scored) == trips.count()
    assert np.isfinite(scored.score).all()
    scored_by_id = scored.set_index("id")
    assert scored_by_id.score["usual"] < scored.score.median()
    for aspect in anomalies:
        assert scored_by_id.oddest_aspect[aspect] == aspect
        assert scored_by_id.score[aspect] > scored.score.quantile(0.9)


def test_all_raw_trips_are_scored_and_invalid_gps_readings_rank_near_the_top(
    spark, tmp_path
):
    sample = pq.read_table(f"{data_folder('sf0.01')}/taxi_trips.parquet").to_pylist()
    invalid_pickups = [
        (0.0, 0.0),
        (40.78, -73.95),
        (-73.95, 40.8),
        (None, None),
        (1e308, -1e308),
        (math.nan, math.inf),
    ]
    add_to_table(
        tmp_path,
        "taxi_trips",
        [*sample, *(make_trip("planted", pickup) for pickup in invalid_pickups)],
    )
    scored = (
        predictions.trip_anomaly_scores(spark, str(tmp_path))
        .select("id", "score")
        .toPandas()
    )
    assert (
        len(scored) == len(sample) + len(invalid_pickups)
        and np.isfinite(scored.score).all()
    )
    assert scored.score.rank(pct=True)[scored.id == "planted"].min() > 0.95


def test_invalid_records_rank_near_the_top_without_explicit_rules(spark):
    scored = (
        predictions.trip_anomaly_scores(spark, data_folder("sf0.1"))
        .where("rejected_for IS NULL")
        .toPandas()
    )
    anomaly_masks = {
        "stopped meter": scored.trip_duration <= 0,
        "runaway meter": scored.trip_duration > 40_000,
        "impossible party": (scored.passenger_count < 0) | (scored.passenger_count > 9),
        "wrong clock": scored.pickup_datetime.dt.year.isin([2010, 2028]),
    }
    percentile_rank = scored.score.rank(pct=True)
    for name, mask in anomaly_masks.items():
        assert percentile_rank[mask].median() > 0.95, name


@pytest.mark.parametrize(
    "query", [predictions.zone_demand_forecast, predictions.trip_anomaly_scores]
)
def test_edge_case_rows_produce_finite_values(spark, awkward_data, query):
    result = query(spark, str(awkward_data))
    if "rejected_for" in result.columns:
        # A rejected trip with a missing coordinate is still scored, but its distance is null.
        result = result.withColumn(
            "distance_km", F.expr("coalesce(distance_km, nvl2(rejected_for, 0D, NULL))")
        )
    numeric_rows = result.select(
        *(name for name, dtype in result.dtypes if dtype == "double")
    ).collect()
    assert numeric_rows and all(
        0 <= value < math.inf for row in numeric_rows for value in row
    )
