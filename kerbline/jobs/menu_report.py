"""End-to-end job for the standard report: read raw trips and write one output directory per answer."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.analytics import menu
from kerbline.functions.geo import CITY, MIDTOWN, BoundingBox, Point
from kerbline.functions.measures import LONG_GROUP_TRIP, meets_thresholds
from kerbline.operators.cleaning import prepare
from kerbline.sources.trip_files import read_trip_files
from kerbline.storage.workspace import ScratchSpace

ALL_QUESTIONS = range(1, 9)
_CONCURRENT_WRITES = 6


class _AnswerSpec(NamedTuple):
    menu_no: int
    name: str
    compute: Callable[[DataFrame], DataFrame]
    control_column: str
    lists_trips: bool = False


def _build_answer_specs(point: Point, hour: int, box: BoundingBox) -> list[_AnswerSpec]:
    lookup = {"point": point, "hour": hour, "box": box}
    return [
        _AnswerSpec(1, "trips_by_day_zone", menu.trips_by_day_zone, "trips"),
        _AnswerSpec(
            2, "avg_duration_by_zone", menu.avg_duration_by_zone, "avg_duration"
        ),
        _AnswerSpec(
            2, "top_zone_by_duration", menu.top_zone_by_duration, "pickup_zone"
        ),
        _AnswerSpec(
            2, "avg_distance_by_zone", menu.avg_distance_by_zone, "avg_whole_km"
        ),
        _AnswerSpec(
            2, "top_zone_by_distance", menu.top_zone_by_distance, "pickup_zone"
        ),
        _AnswerSpec(
            3,
            "long_group_trips",
            menu.long_group_trips,
            "distance_km",
            lists_trips=True,
        ),
        _AnswerSpec(4, "trips_by_hour", menu.trips_by_hour, "trips"),
        _AnswerSpec(
            5, "zone_hour_count", partial(menu.zone_hour_count, **lookup), "trips"
        ),
        _AnswerSpec(
            5,
            "zone_hour_trips",
            partial(menu.zone_hour_trips, **lookup),
            "distance_km",
            lists_trips=True,
        ),
        _AnswerSpec(
            6, "trips_by_day_vendor_hour", menu.trips_by_day_vendor_hour, "max_trips"
        ),
        _AnswerSpec(7, "weekend_hourly", menu.weekend_hourly, "trips"),
        _AnswerSpec(8, "vendor_daily_peak_hour", menu.vendor_daily_peak_hour, "trips"),
    ]


def _aggregate_and_list_trips(
    scratch: ScratchSpace, trips: DataFrame, detail_filter: Column
) -> tuple[DataFrame, DataFrame]:
    """Return a pre-aggregate of all trips and the detail rows matching ``detail_filter``, using a single scan.

    Each matching trip forms its own group in the pre-aggregate, shared only with duplicates in the same partition.
    """
    detail_key = F.when(
        detail_filter,
        F.struct(
            F.struct(*trips.columns).alias("trip"), F.spark_partition_id().alias("task")
        ),
    )
    summary_df = scratch.store(
        menu.preaggregate_trips(
            trips.withColumn("listed", detail_key), F.col("listed")
        ),
        "tally",
    ).frame
    detail_df = summary_df.filter(F.isnotnull("listed")).selectExpr(
        "listed.trip", "explode(sequence(1, _tally.trips))"
    )
    return summary_df, detail_df.select("trip.*")


def _write(trips: DataFrame, output: str, answer: _AnswerSpec) -> DataFrame:
    """Write one answer in full and return its audit row, computed from the written data."""
    result_df = answer.compute(trips)
    path = f"{output}/{answer.name}"
    result_df.write.parquet(path)
    written_df = trips.sparkSession.read.schema(result_df.schema).parquet(path)
    return written_df.select(
        F.lit(answer.menu_no).alias("menu_no"),
        F.lit(answer.name).alias("answer"),
        F.count("*").alias("row_count"),
        F.expr(f"double(coalesce(sum({answer.control_column}), 0))").alias("total"),
    )


def write_answers(
    raw_trips: DataFrame,
    output: str,
    questions: Iterable[int] = ALL_QUESTIONS,
    point: Point = MIDTOWN,
    hour: int = menu.EVENING_RUSH_HOUR,
    box: BoundingBox = CITY,
) -> DataFrame:
    """Clean the trips and write answers to the selected ``questions``, ignoring unknown question numbers.

    Each answer is written to a new directory, ``<output>/<answer>``. ``point`` and ``hour`` are the parameters of
    question 5. Returns an audit summary with each answer's ``row_count`` and the ``total`` of its control column.

    Multiple answers share one input scan, which materialises a small pre-aggregate and the few detail rows needed.
    """
    spark = raw_trips.sparkSession
    requested = set(questions)
    specs = [
        spec
        for spec in _build_answer_specs(point, hour, box)
        if spec.menu_no in requested
    ]
    if not specs:
        return spark.sql(
            "SELECT 0 AS menu_no, '' AS answer, 0L AS row_count, 0D AS total WHERE false"
        )
    summary_df = detail_df = prepare(raw_trips, box)
    in_session = inheritable_thread_target(spark)
    with ScratchSpace() as scratch, ThreadPoolExecutor(_CONCURRENT_WRITES) as pool:
        if len(specs) > 1:
            detail_filter = meets_thresholds(
                LONG_GROUP_TRIP
            ) | menu.starts_in_zone_and_hour(point, hour, box)
            summary_df, detail_df = _aggregate_and_list_trips(
                scratch, summary_df, detail_filter
            )
        futures = [
            pool.submit(
                in_session(_write),
                detail_df if spec.lists_trips else summary_df,
                output,
                spec,
            )
            for spec in specs
        ]
    return reduce(DataFrame.union, (future.result() for future in futures))


def write_menu_report(
    spark: SparkSession,
    source: str,
    output: str,
    questions: Iterable[int] = ALL_QUESTIONS,
    point: Point = MIDTOWN,
    hour: int = menu.EVENING_RUSH_HOUR,
    box: BoundingBox = CITY,
) -> DataFrame:
    """Run :func:`write_answers` on the CSV files (with header rows) in the ``source`` directory."""
    return write_answers(
        read_trip_files(spark, source), output, questions, point, hour, box
    )
