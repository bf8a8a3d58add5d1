"""Streaming aggregations over raw trip lines. Input streams must have a ``line`` column.

Delayed records arrive weeks late and some meters have incorrect clocks, so a watermark would drop valid trips. None
is used or needed: the state holds one small row per time bucket and zone or vendor, regardless of trip volume.
Partial aggregation before the shuffle prevents hot keys from causing skew.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from kerbline.analytics.menu import DAY_VENDOR_HOUR, peak_hours
from kerbline.functions.geo import CITY, DROPOFF, PICKUP, BoundingBox
from kerbline.functions.measures import trip_count, whole_km
from kerbline.operators.cleaning import prepare, with_day_and_hour
from kerbline.operators.parsing import parse_lines
from kerbline.storage.files import Folder
from kerbline.storage.versioned import VersionedTable, replace_by_key
from kerbline.storage.workspace import new_temp_path
from kerbline.streaming.sinks import (
    STREAM,
    StreamJob,
    for_each_batch,
    print_and_log_to,
    print_to_console,
    publish_to,
    upsert_to,
)

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def _limit_state_partitions(job: StreamJob, per_day: bool) -> StreamJob:
    """Cap the job's state store partitions, since each one writes files in every batch even when empty.

    Use two partitions for a few dozen keys, or one per core when new keys are added daily (``per_day``).
    """
    spark = job.stream.sparkSession
    max_partitions = max(spark.sparkContext.defaultParallelism, 2) if per_day else 2
    num_partitions = min(max_partitions, int(spark.conf.get(_SHUFFLE_PARTITIONS)))
    return job.with_settings({_SHUFFLE_PARTITIONS: str(num_partitions)})


def _flatten_window(agg_df: DataFrame, key: str, *metric_cols: str) -> DataFrame:
    return agg_df.selectExpr(
        key, "window.start AS window_start", "window.end AS window_end", *metric_cols
    )


def count_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count lines by any of ``day_of_year``, ``vendor_id`` and ``hour``. Malformed values are grouped under null."""
    required_cols = (
        ["pickup_datetime", "vendor_id"] if "vendor_id" in keys else ["pickup_datetime"]
    )
    return (
        with_day_and_hour(parse_lines(lines, required_cols))
        .groupBy(*keys)
        .agg(trip_count())
    )


def running_counts(
    lines: DataFrame, output: str, keys: Sequence[str] = ("hour",), show: bool = False
) -> StreamJob:
    """Write the full :func:`count_lines` result after each batch, and print it if ``show``. Input is not cleaned."""
    return _limit_state_partitions(
        publish_to(count_lines(lines, keys), output, show),
        per_day="day_of_year" in keys,
    )


def logged_counts(
    lines: DataFrame, output: str, keys: Sequence[str] = ("hour",)
) -> StreamJob:
    """Print the full :func:`count_lines` result after each batch and append it to a log at ``output``."""
    return _limit_state_partitions(
        print_and_log_to(count_lines(lines, keys), output),
        per_day="day_of_year" in keys,
    )


def print_running_counts(
    lines: DataFrame,
    keys: Sequence[str] = ("hour",),
    every: str | None = "0 seconds",
    num_rows: int | None = None,
    checkpoint_root: str | None = None,
) -> StreamingQuery:
    """Start a console query that prints :func:`count_lines` on every trigger, optionally limited to ``num_rows``.

    Suitable for socket sources. Only a checkpoint is stored, under ``checkpoint_root`` or the shared workspace.
    """
    counts = count_lines(lines, keys).orderBy(*keys)
    return print_to_console(
        counts,
        "complete",
        checkpoint_root or new_temp_path(lines.sparkSession, "console"),
        every,
        num_rows,
    )


def read_checkpointed_counts(
    spark: SparkSession, checkpoint_root: str, keys: Sequence[str] = ("hour",)
) -> DataFrame:
    """Read the latest :func:`print_running_counts` result from the state store in its checkpoint."""
    if not Folder(spark, checkpoint_root).names("_checkpoint/commits"):
        return count_lines(spark.sql("SELECT '' AS line WHERE false"), keys)
    state_df = spark.read.format("statestore").load(f"{checkpoint_root}/_checkpoint")
    return state_df.select("key.*", "value.*").toDF(*keys, "trips")


def running_max_count(lines: DataFrame, output: str) -> StreamJob:
    """Maintain the maximum count across all (day, vendor, hour) groups as a single ``max_trips`` row.

    Spark does not support chaining these streaming aggregations. Counts only increase, so the new maximum can be
    computed from the stored maximum and the counts updated in the batch.
    """

    def merge_max(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return get_max_trips(stored.union(changes.select("trips")))

    def get_max_trips(candidates: DataFrame) -> DataFrame:
        return candidates.agg(F.max("max_trips").alias("max_trips"))

    table = VersionedTable(
        lines.sparkSession, output, StructType().add("max_trips", LongType()), merge_max
    )
    job = for_each_batch(
        count_lines(lines, DAY_VENDOR_HOUR),
        "update",
        output,
        take=lambda batch_df, batch_id: table.upsert(batch_df, STREAM, batch_id),
        read=lambda: get_max_trips(table.read()),
    )
    return _limit_state_partitions(job, per_day=True)


def vendor_peak_hours(lines: DataFrame, output: str) -> StreamJob:
    """Maintain each vendor's peak hour per day of the year. Late data can change a peak.

    Counts only increase, so a day's new peak is either the stored peak or one of the hours updated in the batch.
    """
    trips = parse_lines(lines, ["vendor_id", "pickup_datetime"]).filter(
        F.isnotnull("pickup_datetime")
    )
    counts = (
        with_day_and_hour(trips)
        .groupBy("vendor_id", "day_of_year", "hour")
        .agg(trip_count())
    )

    def merge_peaks(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return peak_hours(stored.unionByName(changes.select(*stored.columns)))

    return _limit_state_partitions(upsert_to(counts, output, merge_peaks), per_day=True)


def zone_means(lines: DataFrame, output: str, box: BoundingBox = CITY) -> StreamJob:
    """Maintain mean trip duration and distance per pickup zone, using the same cleaning as the batch report."""
    trips = prepare(
        parse_lines(lines, ["pickup_datetime", *PICKUP, *DROPOFF, "trip_duration"]), box
    )
    means = trips.groupBy("pickup_zone").agg(
        trip_count(),
        F.avg("trip_duration").alias("avg_duration"),
        F.avg("distance_km").alias("avg_km"),
        F.avg(whole_km()).alias("avg_whole_km"),
    )
    return _limit_state_partitions(
        upsert_to(means, output, replace_by_key(["pickup_zone"])), per_day=False
    )


def vendor_hour_windows(
    lines: DataFrame, output: str, grace_hours: int = 2
) -> StreamJob:
    """Count on-time and late lines per vendor in one-hour tumbling windows of pickup time.

    A line is late if its ``received_at`` is more than ``grace_hours`` after the end of its window.
    """
    trips = parse_lines(lines, ["vendor_id", "pickup_datetime"], keep=["received_at"])
    is_late = F.expr(f"received_at > window.end + INTERVAL {grace_hours:d} HOURS")
    counts = (
        trips.withColumn("window", F.window("pickup_datetime", "1 hour"))
        .groupBy("vendor_id", "window")
        .agg(
            F.count_if(~is_late).alias("on_time_trips"),
            F.count_if(is_late).alias("late_trips"),
        )
    )
    windows = _flatten_window(counts, "vendor_id", "on_time_trips", "late_trips")
    return _limit_state_partitions(
        upsert_to(windows, output, replace_by_key(["vendor_id", "window_start"])),
        per_day=True,
    )


def sliding_zone_demand(
    lines: DataFrame,
    output: str,
    width: str = "1 hour",
    slide: str = "15 minutes",
    box: BoundingBox = CITY,
) -> StreamJob:
    """Count cleaned trips per pickup zone in sliding windows of pickup time."""
    trips = prepare(parse_lines(lines, ["pickup_datetime", *PICKUP, *DROPOFF]), box)
    counts = trips.groupBy(
        "pickup_zone", F.window("pickup_datetime", width, slide)
    ).agg(trip_count())
    windows = _flatten_window(counts, "pickup_zone", "trips")
    return _limit_state_partitions(
        upsert_to(windows, output, replace_by_key(["pickup_zone", "window_start"])),
        per_day=True,
    )
