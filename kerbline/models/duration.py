"""Predict trip duration from the pickup and dropoff locations and the pickup time.

The model is a ridge regression of log duration on a piecewise linear function of log distance, the hour on working
days and at weekends, and coarse pickup and dropoff areas. Similar trips are first aggregated into one weighted
example, so the trips are scanned once and the cost of fitting does not grow with their number.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import is_weekend
from kerbline.functions.geo import CITY, DROPOFF, PICKUP, BoundingBox, Point
from kerbline.functions.measures import (
    MAX_PLAUSIBLE_SECONDS,
    has_plausible_duration,
    trip_count,
)
from kerbline.storage.workspace import ScratchSpace

_CATEGORICAL_FEATURES = ["time_slot", "pickup_area", "dropoff_area"]
_AREAS_PER_AXIS = 12
_KNOTS_KM = (0.01, 0.1, 0.5, 2.0, 10.0)
_STEPS_PER_LOG_KM = 5
# The ridge penalty, expressed as a pseudo-count of typical trips for every time slot and area.
_PRIOR_TRIPS = 5
# Fallback examples (kilometres, seconds), weighted as one trip each, so the model can be fitted without history.
_DEFAULT_DURATIONS_SQL = "VALUES (1, 360), (10, 1800) AS rule (km, seconds)"


def _area_id(point: Point, bbox: BoundingBox) -> Column:
    column = f"width_bucket({point.longitude}, {bbox.min_longitude}D, {bbox.max_longitude}D, {_AREAS_PER_AXIS})"
    row = f"width_bucket({point.latitude}, {bbox.min_latitude}D, {bbox.max_latitude}D, {_AREAS_PER_AXIS})"
    return F.expr(f"coalesce({column}, 0) * {_AREAS_PER_AXIS + 2} + coalesce({row}, 0)")


def _feature_columns(bbox: BoundingBox) -> dict[str, Column]:
    return {
        "log_km": F.log("distance_km"),
        "time_slot": F.coalesce(
            1 + F.col("hour") + 24 * is_weekend("pickup_datetime").cast("int"), F.lit(0)
        ),
        "pickup_area": _area_id(PICKUP, bbox),
        "dropoff_area": _area_id(DROPOFF, bbox),
    }


def _distance_hinge_features() -> dict[str, Column]:
    return {
        f"bend_{n}": F.expr(f"greatest(0D, log_km - ln({km}))")
        for n, km in enumerate(_KNOTS_KM)
    }


def filter_usable_trips(trips: DataFrame) -> DataFrame:
    """Return the prepared trips that are valid for training or evaluation."""
    return trips.filter(F.isnotnull("pickup_datetime") & has_plausible_duration())


def train(trips: DataFrame, path: str, bbox: BoundingBox = CITY) -> None:
    """Fit the model to prepared trips and save it to the new directory ``path``."""
    aggregated_trips = (
        filter_usable_trips(trips)
        .withColumns(_feature_columns(bbox))
        .groupBy(
            *_CATEGORICAL_FEATURES,
            F.floor(F.col("log_km") * _STEPS_PER_LOG_KM).alias("step"),
        )
        .agg(
            F.avg("log_km").alias("log_km"),
            F.avg(F.log("trip_duration")).alias("label"),
            trip_count(),
        )
        .drop("step")
    )
    fallback_examples = trips.sparkSession.sql(
        f"SELECT 0, 0, 0, ln(km), ln(seconds), 1 FROM {_DEFAULT_DURATIONS_SQL}"
    )
    one_hot_columns = [f"{name}_flags" for name in _CATEGORICAL_FEATURES]
    with ScratchSpace() as scratch:
        examples = scratch.store(
            aggregated_trips.union(fallback_examples),
            "duration-examples",
            trips=F.sum("trips"),
        )
        penalty = _PRIOR_TRIPS / examples.measured["trips"]
        stages = [
            OneHotEncoder(
                inputCols=_CATEGORICAL_FEATURES,
                outputCols=one_hot_columns,
                handleInvalid="keep",
            ),
            VectorAssembler(
                inputCols=["log_km", *_distance_hinge_features(), *one_hot_columns],
                outputCol="features",
            ),
            LinearRegression(
                weightCol="trips",
                solver="normal",
                regParam=penalty,
                standardization=False,
            ),
        ]
        Pipeline(stages=stages).fit(
            examples.frame.withColumns(_distance_hinge_features())
        ).save(path)


def predict(trips: DataFrame, path: str, bbox: BoundingBox = CITY) -> DataFrame:
    """Add ``predicted_duration`` in seconds to prepared trips. ``bbox`` must match the one used in training."""
    scored = PipelineModel.load(path).transform(
        trips.withColumns(_feature_columns(bbox)).withColumns(
            _distance_hinge_features()
        )
    )
    seconds = F.expr(f"greatest(1D, least({MAX_PLAUSIBLE_SECONDS}D, exp(prediction)))")
    return scored.select(*trips.columns, seconds.alias("predicted_duration"))
