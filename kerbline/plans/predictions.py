"""Model queries that train on earlier trips and return predictions for later trips alongside the actual values."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbline.models import destination, duration, forecast, oddness
from kerbline.operators.cleaning import rejection_reason, with_derived_columns
from kerbline.plans.inputs import prepared_trips, raw_trips
from kerbline.storage.workspace import new_temp_path

FIRST_PREDICTED_DAY = date(2024, 3, 1)
FIRST_FORECAST_DAY = date(2024, 3, 11)


def _split_by_date(trips: DataFrame, split_date: date) -> tuple[DataFrame, DataFrame]:
    cutoff = f"TIMESTAMP_NTZ '{split_date}'"
    return trips.filter(f"pickup_datetime < {cutoff}"), trips.filter(
        f"pickup_datetime >= {cutoff}"
    )


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual trip durations for the test set."""
    train_df, test_df = _split_by_date(
        duration.filter_usable_trips(prepared_trips(spark, data_dir)),
        FIRST_PREDICTED_DAY,
    )
    model_path = new_temp_path(spark, "duration-model")
    duration.train(train_df, model_path)
    predictions = duration.predict(test_df, model_path)
    return predictions.select(
        "id", "pickup_datetime", "distance_km", "trip_duration", "predicted_duration"
    )


def dropoff_zone_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted dropoff zone probabilities and the actual zone for the test set."""
    train_df, test_df = _split_by_date(
        prepared_trips(spark, data_dir), FIRST_PREDICTED_DAY
    )
    predictions = destination.predict(test_df, destination.train(train_df))
    return predictions.select(
        "id", "pickup_datetime", "dropoff_zone", *destination.PROBABILITY_COLUMNS
    )


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual pickups per zone and hour for one week."""
    return forecast.zone_demand_forecast(
        prepared_trips(spark, data_dir), FIRST_FORECAST_DAY
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score raw trips for anomalies in location, time, speed and passenger count, using clean trips as the baseline."""
    profile = oddness.learn_profile(prepared_trips(spark, data_dir))
    scored = oddness.score(with_derived_columns(raw_trips(spark, data_dir)), profile)
    trip_cols = (
        "id",
        "pickup_datetime",
        "distance_km",
        "trip_duration",
        "passenger_count",
    )
    score_cols = (f"{feature_group}_score" for feature_group in oddness.FEATURE_GROUPS)
    return scored.select(
        *trip_cols,
        *score_cols,
        "score",
        "oddest_aspect",
        rejection_reason().alias("rejected_for"),
    )
