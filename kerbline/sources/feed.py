"""Streaming sources of live trip lines. Each returns a streaming DataFrame with the string column ``line``.

The third source is the recorded feed, ``stream_table(spark, data_dir, "trip_feed")``, which also has each
line's ``line_id`` and ``received_at``.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbline.functions.fields import strip_carriage_return
from kerbline.sources.file_streams import build_file_stream_reader


def stream_folder_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream LF- or CRLF-terminated lines from files arriving in a folder. The source is replayable after a failure."""
    lines = build_file_stream_reader(spark, files_per_batch).text(folder, lineSep="\n")
    return lines.select(strip_carriage_return("value").alias("line"))


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket. Suitable for monitoring only: lines sent during an outage are lost."""
    return (
        spark.readStream.format("socket")
        .options(host=host, port=port)
        .load()
        .withColumnRenamed("value", "line")
    )
