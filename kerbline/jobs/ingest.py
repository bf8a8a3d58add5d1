"""Ingest trip CSV files into a Parquet table partitioned by pickup date."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from kerbline.functions.measures import trip_count
from kerbline.schema import TRIP_COLUMNS, TRIP_SCHEMA
from kerbline.sources.trip_files import stream_trip_files
from kerbline.storage.files import Folder
from kerbline.streaming.sinks import append_to


def _delivery_name(spark: SparkSession, source: str) -> Column:
    """Return the name of each row's top-level entry in ``source``: a file or a directory of part files."""
    uri_column = "file_path"
    segment_index = (
        f"{Folder(spark, source).depth()} + if(contains({uri_column}, '://'), 4, 2)"
    )
    entry = F.expr(
        f"substring_index(substring_index({uri_column}, '/', {segment_index}), '/', -1)"
    )
    # Escape plus signs first: they are literal in a URI, but url_decode converts them to spaces.
    return F.when(
        entry.contains("%"), F.url_decode(F.replace(entry, F.lit("+"), F.lit("%2B")))
    ).otherwise(entry)


def load_trip_files(
    spark: SparkSession, source: str, target: str, files_per_batch: int | None = None
) -> DataFrame:
    """Incrementally append trips from new files in ``source`` and return the full table.

    The table stores raw trips with their ``file_name``, partitioned by ``pickup_date``. Late-arriving trips are
    appended to their date's partition. The same call handles initial and incremental loads. Processed input files
    and committed Parquet files are both logged inside ``target``, so the load is idempotent across reruns and
    crash recovery.
    """
    trips = stream_trip_files(spark, source, files_per_batch).withColumns(
        {
            "file_name": _delivery_name(spark, source),
            "pickup_date": F.to_date("pickup_datetime"),
        }
    )
    # Rebalance to write few files per date while still splitting dates that are too large for one task.
    job = append_to(
        trips.drop("file_path").hint("rebalance", "pickup_date"),
        target,
        partition_by=["pickup_date"],
    )
    # Each date needs its own file regardless of row count, so even small loads benefit from using all cores.
    return job.with_settings(
        {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}
    ).run()


def read_loaded_trips(
    spark: SparkSession,
    target: str,
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Read raw trips from an ingested table, pruning partitions outside the optional inclusive pickup date range."""
    table = spark.read.schema(
        StructType([*TRIP_SCHEMA, StructField("pickup_date", DateType())])
    ).parquet(target)
    if start_date is not None:
        table = table.filter(F.col("pickup_date") >= start_date)
    if end_date is not None:
        table = table.filter(F.col("pickup_date") <= end_date)
    return table.select(*TRIP_COLUMNS)


def loaded_per_file(table: DataFrame) -> DataFrame:
    """Return the trip count and total duration per file and pickup date, for reconciliation with source totals."""
    return table.groupBy("file_name", "pickup_date").agg(
        trip_count(), F.sum("trip_duration").alias("total_duration")
    )
