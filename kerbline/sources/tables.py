"""Readers for the Parquet tables in a data directory. Table ``t`` is the file or directory ``<data_dir>/t.parquet``.

Explicit schemas avoid a schema inference job on each read and allow the tables to be read as streams.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbline.schema import TRIP_SCHEMA
from kerbline.sources.file_streams import build_file_stream_reader
from kerbline.storage.files import Folder

TABLE_SCHEMAS = {
    # Raw trips, one row per reported record.
    "taxi_trips": TRIP_SCHEMA,
    # An archive of the source CSV files, one row per line.
    "trip_file_lines": "file_name string, line_no bigint, line string",
    # A recording of the live feed, one row per line received.
    "trip_feed": "line_id bigint, received_at timestamp_ntz, line string",
    # Lookup requests by location and hour of day.
    "point_lookups": "lookup_id bigint, asked_at timestamp_ntz, longitude double, latitude double, pickup_hour int",
    # Bounding boxes of the study areas.
    "area_boxes": (
        "box_id bigint, box_name string,"
        " min_longitude double, max_longitude double, min_latitude double, max_latitude double"
    ),
    # Free-text documents.
    "documents": "doc_id bigint, text string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the tables in ``TABLE_SCHEMAS``."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream: existing files, oldest first, then new files as they arrive."""
    # The file source rejects a single-file path. A glob works, but silently matches nothing if the path is wrong.
    if not Folder(spark, data_dir).exists(f"{table_name}.parquet"):
        raise FileNotFoundError(f"there is no table {table_name} in {data_dir}")
    glob_pattern = f"{data_dir}/{{{table_name}.parquet}}"
    return (
        build_file_stream_reader(spark, files_per_batch)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(glob_pattern)
    )
