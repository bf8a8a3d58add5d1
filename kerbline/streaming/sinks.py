"""Streaming sinks and helpers for starting and stopping queries.

Each job checkpoints to ``<output>/_checkpoint``, keeping its results and the corresponding source offsets
together. Recreating a job with the same ``output`` resumes from that checkpoint. All sinks except the console
write each batch exactly once.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbline.storage.versioned import BatchFolder, Merge, VersionedTable

# The source name used to track a stream's committed batches in its output tables.
STREAM = "stream"
# The maximum value of the console sink's numRows option.
_ALL_ROWS = 2**31 - 1


def _with_isolated_session(stream: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return the stream in a new session that copies the original config and applies ``settings`` as overrides."""
    spark = stream.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    isolated_session = spark.newSession()
    for key, value in {
        **dict(spark.conf.getAll.items() - isolated_session.conf.getAll.items()),
        **settings,
    }.items():
        isolated_session.conf.set(key, value)
    stream.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _start_query(writer: DataStreamWriter, every: str | None) -> StreamingQuery:
    return (
        writer.trigger(availableNow=True)
        if every is None
        else writer.trigger(processingTime=every)
    ).start()


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming job. ``read()`` returns its stored output, whether or not the query is running."""

    stream: DataFrame
    sink: Callable[[DataFrame], DataStreamWriter]
    read: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def with_settings(self, settings: Mapping[str, str]) -> "StreamJob":
        """Return a copy with job-specific Spark config overrides. The caller's session is never modified."""
        return replace(self, settings={**self.settings, **settings})

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every``. If None, process all available data and stop."""
        return _start_query(
            self.sink(
                _with_isolated_session(self.stream, self.settings)
                if self.settings
                else self.stream
            ),
            every,
        )

    def run(
        self, every: str | None = None, timeout_seconds: float | None = None
    ) -> DataFrame:
        """Run the query until it terminates or ``timeout_seconds`` elapse, then stop it and return its output."""
        wait_and_stop(self.start(every), timeout_seconds)
        return self.read()


def wait_and_stop(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for the query to terminate, and always stop it, even on timeout or error."""
    try:
        query.awaitTermination(timeout_seconds)
    finally:
        query.stop()


def _build_writer(stream: DataFrame, output_mode: str, output: str) -> DataStreamWriter:
    return stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", f"{output}/_checkpoint"
    )


def for_each_batch(
    stream: DataFrame,
    output_mode: str,
    output: str,
    take: Callable[[DataFrame, int], bool],
    read: Callable[[], DataFrame],
) -> StreamJob:
    """Build a job that passes each batch and its ID to ``take``, which returns False if it is already committed."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not take(batch_df, batch_id):
            # A stateful query commits its state only when the batch is fully consumed.
            batch_df.write.format("noop").mode("append").save()

    return StreamJob(
        stream,
        lambda df: _build_writer(df, output_mode, output).foreachBatch(process_batch),
        read,
    )


def append_to(
    stream: DataFrame, output: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append a stream's rows to a Parquet directory."""

    def build_sink(df: DataFrame) -> DataStreamWriter:
        return (
            _build_writer(df, "append", output)
            .format("parquet")
            .option("path", output)
            .partitionBy(*partition_by)
        )

    return StreamJob(
        stream,
        build_sink,
        lambda: stream.sparkSession.read.schema(stream.schema).parquet(output),
    )


def _print_batch(batch_df: DataFrame, batch_id: int) -> None:
    print(f"Batch {batch_id}")
    batch_df.orderBy(*batch_df.columns).show(batch_df.count(), truncate=False)


def publish_to(agg_df: DataFrame, output: str, show: bool = False) -> StreamJob:
    """Overwrite the output with the full aggregate after each batch. If ``show`` is set, also print it sorted."""
    table = VersionedTable(agg_df.sparkSession, output, agg_df.schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        committed = table.publish(batch_df, STREAM, batch_id)
        if show:
            _print_batch(table.read(), batch_id)
        return committed

    return for_each_batch(agg_df, "complete", output, write_batch, table.read)


def print_and_log_to(agg_df: DataFrame, output: str) -> StreamJob:
    """Print the full aggregate after each batch and append it to a log with a ``batch_no`` column."""

    def with_batch_no(df: DataFrame, batch_id: int) -> DataFrame:
        return df.select(F.lit(batch_id).alias("batch_no"), "*")

    batch_log = BatchFolder(
        agg_df.sparkSession, output, with_batch_no(agg_df, 0).schema
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        committed = batch_log.append(with_batch_no(batch_df, batch_id), batch_id)
        _print_batch(batch_log.read(batch_id).drop("batch_no"), batch_id)
        return committed

    return for_each_batch(agg_df, "complete", output, write_batch, batch_log.read)


def upsert_to(stream: DataFrame, output: str, merge: Merge) -> StreamJob:
    """Upsert each batch's updated rows into a versioned table."""
    table = VersionedTable(stream.sparkSession, output, stream.schema, merge)

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        return table.upsert(batch_df, STREAM, batch_id)

    return for_each_batch(stream, "update", output, write_batch, table.read)


def print_to_console(
    stream: DataFrame,
    output_mode: str,
    checkpoint_root: str,
    every: str | None = None,
    num_rows: int | None = None,
) -> StreamingQuery:
    """Start a console query that prints the result on every trigger, optionally limited to ``num_rows``.

    Only the checkpoint is stored under ``checkpoint_root``.
    """
    options = {
        "numRows": _ALL_ROWS if num_rows is None else num_rows,
        "truncate": False,
    }
    return _start_query(
        _build_writer(stream, output_mode, checkpoint_root)
        .format("console")
        .options(**options),
        every,
    )
