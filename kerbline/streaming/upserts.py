"""Upsert new and corrected trips from the live feed into the stored trip table, keyed by trip id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.operators.grouping import first_per_group
from kerbline.operators.joins import Size, join_spread
from kerbline.operators.parsing import parse_lines
from kerbline.schema import TRIP_COLUMNS, TRIP_SCHEMA
from kerbline.storage.versioned import VersionedTable
from kerbline.streaming.sinks import STREAM, StreamJob, for_each_batch

NUM_BUCKETS = 16

_ARRIVAL_COLUMNS = ("received_at", "line_id")
_ROWS_PER_SLICE = 65_536


def _merge(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Replace the rows of each incoming id with its latest record.

    The arrival columns are stored with each row, so an older record can never overwrite a newer one.
    """
    ids = lines.select("id")
    size = Size.of(ids)
    unmatched = join_spread(stored, ids, size, ["id"], "slice", "left_anti")
    matched = join_spread(stored, ids, size, ["id"], "slice", "left_semi")
    incoming = lines.selectExpr(
        *TRIP_COLUMNS, *_ARRIVAL_COLUMNS, "'inserted' AS status", "0L AS slice"
    )
    # Rows from the initial load have null arrival columns, so any incoming record supersedes them.
    latest = (
        matched.unionByName(incoming)
        .groupBy("id")
        .agg(
            F.max(F.struct(*_ARRIVAL_COLUMNS, *TRIP_COLUMNS, "slice")).alias("latest"),
            F.expr("if(every(status = 'inserted'), 'inserted', 'updated')").alias(
                "status"
            ),
        )
        .select("latest.*", "status")
    )
    return unmatched.unionByName(latest)


def open_trip_table(
    spark: SparkSession, path: str, num_buckets: int = NUM_BUCKETS
) -> VersionedTable:
    """Open the table of trips with their ``status`` and, for rows from the feed, their arrival columns.

    ``slice`` identifies the input chunk that a row of the initial load came from. It salts even exact duplicates,
    so that a merge can distribute a record that was reported millions of times across many tasks.

    Rows are bucketed by a hash of their id; those with a null id never change and have a separate bucket.
    ``num_buckets`` is fixed when the table is first written. Aim for tens of gigabytes per bucket.
    """
    metadata_schema = StructType.fromDDL(
        "status string, received_at timestamp_ntz, line_id bigint, slice bigint"
    )
    bucket_by = f"if(id IS NULL, -1, pmod(xxhash64(id), {num_buckets}))"
    return VersionedTable(
        spark, path, StructType([*TRIP_SCHEMA, *metadata_schema]), _merge, bucket_by
    )


def upsert_trips(
    lines: DataFrame,
    output: str,
    initial_trips: DataFrame,
    num_buckets: int = NUM_BUCKETS,
) -> StreamJob:
    """Upsert trips into the table at ``output``, creating it from ``initial_trips`` if it does not exist.

    ``lines`` must have the ordering columns ``received_at`` and ``line_id``. Records without an id, a pickup time
    or a duration are dropped. ``status`` is ``kept`` for a row from the initial load, ``updated`` for a record
    that replaced such rows and ``inserted`` for a record with a new id.
    """
    table = open_trip_table(lines.sparkSession, output, num_buckets)
    initial_snapshot = initial_trips.selectExpr(
        *TRIP_COLUMNS,
        "'kept' AS status",
        "cast(NULL AS timestamp_ntz) AS received_at",
        "bigint(NULL) AS line_id",
        f"monotonically_increasing_id() div {_ROWS_PER_SLICE} AS slice",
    )
    table.publish(initial_snapshot, "starting trips")

    def process_batch(batch: DataFrame, batch_id: int) -> bool:
        return table.upsert(
            first_per_group(
                batch, ["id"], [F.desc(column) for column in _ARRIVAL_COLUMNS]
            ),
            STREAM,
            batch_id,
        )

    valid_trips = parse_lines(lines, keep=_ARRIVAL_COLUMNS).dropna(
        subset=["id", "pickup_datetime", "trip_duration"]
    )
    return for_each_batch(
        valid_trips,
        "append",
        output,
        process_batch,
        lambda: table.read().select(*TRIP_COLUMNS, "status"),
    )
