"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, protects it from executor loss and measures its actual size, which
determines whether it can be broadcast.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from kerbline.operators.joins import Size, for_join
from kerbline.storage.files import Folder

_OBSERVATION_WAIT_SECONDS = 30
_NARROW_PARTITIONS_PER_FILE = 32
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every machine of the cluster can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbline-"))
    return sc.getCheckpointDir()


def _application_folder(spark: SparkSession) -> str:
    return f"{_get_checkpoint_root(spark)}/kerbline-{spark.sparkContext.applicationId}"


def new_temp_path(spark: SparkSession, label: str) -> str:
    """An unused path below ``<spark.checkpoint.dir>/kerbline-<application id>``."""
    return f"{_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class MaterializedTable:
    """An intermediate table written by :func:`store`."""

    frame: DataFrame
    size: Size
    measured: dict[str, Any]
    path: str

    def for_join(self) -> DataFrame:
        """Return the DataFrame with a join hint based on its measured size."""
        return for_join(self.frame, self.size)

    def discard(self) -> None:
        """Delete the table's files. Call only when nothing will read the table again."""
        parent, _, name = self.path.rpartition("/")
        Folder(self.frame.sparkSession, parent).remove(name)


def _observed(observation: Observation) -> dict[str, Any] | None:
    """Return the observed metrics, or None on timeout. Spark's event queue can drop them when it is full."""
    result_queue: SimpleQueue[dict[str, Any]] = SimpleQueue()
    Thread(target=lambda: result_queue.put(dict(observation.get)), daemon=True).start()
    try:
        return result_queue.get(timeout=_OBSERVATION_WAIT_SECONDS)
    except Empty:
        return None


def store(df: DataFrame, label: str, **metrics: Column) -> MaterializedTable:
    """Materialize ``df`` in a new directory, computing its size and the ``metrics`` aggregates during the write."""
    spark = df.sparkSession
    path = new_temp_path(spark, label)
    metric_exprs = {**dict(zip(Size._fields, Size.aggregates(df))), **metrics}
    aggregates = [aggregate.alias(name) for name, aggregate in metric_exprs.items()]
    observation = Observation()
    df.observe(observation, *aggregates).write.parquet(path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    metric_values = (
        _observed(observation) or materialized_df.agg(*aggregates).first().asDict()
    )
    size = Size(*(metric_values.pop(name) for name in Size._fields))
    return MaterializedTable(materialized_df, size, metric_values, path)


def get_narrow_file_count(spark: SparkSession) -> int:
    """Return the target file count for a table with a few numeric columns, at least one file per core.

    Shuffle partitions are sized for full records, so one file per partition would be dominated by small-file overhead.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        shuffle_partitions // _NARROW_PARTITIONS_PER_FILE,
    )


def store_narrow(df: DataFrame, label: str, **metrics: Column) -> MaterializedTable:
    """Like :func:`store`, for IDs, edges and counts. Coalesces to :func:`get_narrow_file_count` without a shuffle."""
    return store(df.coalesce(get_narrow_file_count(df.sparkSession)), label, **metrics)


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each query's shuffle files when the query ends instead of waiting for garbage collection.

    Intended for jobs that materialize every step and never reuse a shuffle. The session setting is restored on exit.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


class ScratchSpace(ExitStack):
    """A context manager that deletes its intermediate tables on exit."""

    def store(self, df: DataFrame, label: str, **metrics: Column) -> MaterializedTable:
        """Like :func:`store`, but the table is deleted on exit and must not be read afterwards."""
        table = store(df, label, **metrics)
        self.callback(table.discard)
        return table

    def store_narrow(
        self, df: DataFrame, label: str, **metrics: Column
    ) -> MaterializedTable:
        """Like :func:`store_narrow`, but the table is deleted on exit and must not be read afterwards."""
        return self.store(
            df.coalesce(get_narrow_file_count(df.sparkSession)), label, **metrics
        )
