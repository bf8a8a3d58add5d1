"""Shared reader configuration for streaming file sources."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader

# Process a backlog in micro-batches of this size, so that a failure reprocesses one batch, not the whole backlog.
BYTES_PER_BATCH = 512 << 30


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that processes each file once, with at most ``files_per_batch`` files per micro-batch."""
    # By default Spark skips files a week older than the newest one, which would drop late-arriving copies of old files.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch is None:
        return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return reader.option("maxFilesPerTrigger", files_per_batch)
