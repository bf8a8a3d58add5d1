"""Streaming jobs that append trip-level records to an output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.geo import CITY, DROPOFF, PICKUP, BoundingBox
from kerbline.functions.measures import (
    LONG_GROUP_TRIP,
    TripThresholds,
    has_plausible_duration,
    metres,
    meets_thresholds,
)
from kerbline.operators.cleaning import enrich, prepare
from kerbline.operators.joins import join_null_safe
from kerbline.operators.parsing import diagnose_lines, parse_lines
from kerbline.schema import TRIP_COLUMNS, TRIP_SCHEMA
from kerbline.sources.trip_files import stream_trip_files
from kerbline.storage.versioned import BatchFolder, DatedFolder
from kerbline.storage.workspace import ScratchSpace, store
from kerbline.streaming.sinks import StreamJob, append_to, for_each_batch


def replay_files(
    spark: SparkSession, source: str, output: str, files_per_batch: int = 1
) -> StreamJob:
    """Replay CSV files as a stream of typed trips, ``files_per_batch`` at a time and each exactly once."""
    return append_to(
        stream_trip_files(spark, source, files_per_batch).drop("file_path"), output
    )


def parsed_trips(lines: DataFrame, output: str) -> StreamJob:
    """Append every line as a typed trip with its distance, hour and day of the year."""
    return append_to(enrich(parse_lines(lines)), output)


def long_group_trips(
    lines: DataFrame, output: str, bounds: TripThresholds = LONG_GROUP_TRIP
) -> StreamJob:
    """Append trips that meet all three thresholds, without the report's bounding-box filter or rounding."""
    return append_to(
        enrich(parse_lines(lines)).filter(meets_thresholds(bounds)), output
    )


def quarantine_lines(lines: DataFrame, output: str) -> StreamJob:
    """Append valid lines as trips to ``<output>/trips``, and malformed ones with a reason to ``<output>/quarantine``.

    The job's result is the quarantine table. After a crash between the two writes, only the missing one is retried.
    """
    spark = lines.sparkSession
    diagnosed = diagnose_lines(lines)
    trips = BatchFolder(spark, f"{output}/trips", TRIP_SCHEMA)
    quarantine = BatchFolder(
        spark, f"{output}/quarantine", diagnosed.drop(*TRIP_COLUMNS).schema
    )

    def process_batch(batch: DataFrame, batch_id: int) -> bool:
        batch.persist()
        try:
            trips.append(
                batch.filter(F.isnull("reason")).select(*TRIP_COLUMNS), batch_id
            )
            return quarantine.append(
                batch.filter(F.isnotnull("reason")).drop(*TRIP_COLUMNS), batch_id
            )
        finally:
            batch.unpersist()

    # The raw text of valid lines is no longer needed, and would double the size of the cached batch.
    pruned = diagnosed.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
    return for_each_batch(pruned, "append", output, process_batch, quarantine.read)


def distinct_trips(lines: DataFrame, output: str) -> StreamJob:
    """Deduplicate and append records with a non-null id, regardless of how late a duplicate arrives.

    The output is the only state. Duplicates share a pickup date, so each batch is compared only with the stored
    partitions for its own dates. Heavily repeated records are deduplicated map-side before any shuffle. Retrying
    a batch after a crash is idempotent because records that are already stored are skipped.
    """
    sink = DatedFolder(lines.sparkSession, output, TRIP_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> bool:
        deduplicated = batch.distinct().withColumn(
            "date", F.to_date("pickup_datetime").cast("string")
        )
        with ScratchSpace() as scratch:
            records = scratch.store(
                deduplicated, "records", dates=F.expr("collect_set(coalesce(date, ''))")
            )
            existing = sink.read(records.measured["dates"])
            sink.append(
                join_null_safe(records.frame, existing, TRIP_COLUMNS, "left_anti"),
                batch_id,
            )
        return True

    return for_each_batch(
        parse_lines(lines).filter(F.isnotnull("id")),
        "append",
        output,
        process_batch,
        sink.read,
    )


def slow_trip_alerts(
    lines: DataFrame,
    output: str,
    history: DataFrame,
    factor: float = 2.0,
    box: BoundingBox = CITY,
) -> StreamJob:
    """Append an alert for each trip that took more than ``factor`` times its expected duration.

    The expected duration uses the seconds per kilometre by vendor and hour of the raw trips in ``history``.
    Trips under a kilometre give an unreliable pace and are excluded from both inputs. The history is read once,
    not with every batch. ``lines`` must have a ``line_id`` column.
    """

    def prepare_eligible_trips(raw_trips: DataFrame) -> DataFrame:
        return prepare(raw_trips, box).filter(
            "distance_km >= 1 AND pickup_datetime IS NOT NULL"
        )

    baseline_paces = (
        prepare_eligible_trips(history.filter(has_plausible_duration()))
        .groupBy("vendor_id", "hour")
        .agg((F.sum("trip_duration") / (F.sum(metres()) / 1000)).alias("pace"))
    )
    required_columns = [
        "id",
        "vendor_id",
        "pickup_datetime",
        *PICKUP,
        *DROPOFF,
        "trip_duration",
    ]
    alerts = (
        prepare_eligible_trips(parse_lines(lines, required_columns, keep=["line_id"]))
        .join(store(baseline_paces, "paces").for_join(), ["vendor_id", "hour"])
        .selectExpr(
            "line_id",
            "id",
            "distance_km",
            "trip_duration",
            "distance_km * pace AS expected_duration",
        )
        .filter(F.col("trip_duration") > factor * F.col("expected_duration"))
    )
    return append_to(alerts, output)
