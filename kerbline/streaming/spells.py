"""Sessionize pickups per grid cell, handling arbitrarily late data. A spell is one such session.

Spark's session windows must either drop late rows or re-emit every session with each micro-batch. Here the
stored sessions are the state, and a micro-batch writes only those that it creates, extends or merges.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.functions.geo import CITY, DROPOFF, PICKUP, BoundingBox, grid_cell
from kerbline.functions.measures import trip_count
from kerbline.operators.cleaning import prepare
from kerbline.operators.parsing import parse_lines
from kerbline.storage.versioned import DELETED, VersionedTable, replace_by_key
from kerbline.storage.workspace import ScratchSpace
from kerbline.streaming.sinks import STREAM, StreamJob, for_each_batch

_CELL_KEYS = ("cell_x", "cell_y")
_SPELL_SCHEMA = "cell_x int, cell_y int, first_pickup timestamp_ntz, last_pickup timestamp_ntz, trips bigint"


def _preaggregate_spells(pickups: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate pickups into one partial session per cell and tumbling window of ``gap_seconds`` to reduce skew."""
    return (
        pickups.groupBy(
            *_CELL_KEYS, F.window("pickup_datetime", f"{gap_seconds} seconds")
        )
        .agg(
            F.min("pickup_datetime").alias("first_pickup"),
            F.max("pickup_datetime").alias("last_pickup"),
            trip_count(),
        )
        .drop("window")
    )


def _changes(
    stored: DataFrame, partial_sessions: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return upserts for new or changed sessions, and tombstones for stored sessions that were merged into them."""
    gap = f"INTERVAL {gap_seconds} SECONDS"
    time_ranges = partial_sessions.groupBy(
        F.col("cell_x").alias("x"), F.col("cell_y").alias("y")
    ).agg(
        F.expr(f"min(first_pickup) - {gap} AS since"),
        F.expr(f"max(last_pickup) + {gap} AS until"),
    )
    overlaps_range = F.expr(
        "cell_x = x AND cell_y = y AND last_pickup >= since AND first_pickup <= until"
    )
    candidates = stored.join(time_ranges, overlaps_range, "left_semi").withColumn(
        "is_new", F.lit(False)
    )
    candidates = candidates.unionByName(
        partial_sessions.withColumn("is_new", F.lit(True))
    )

    # On equal start times the stored session sorts first, so its key is updated rather than deleted.
    cell_window = Window.partitionBy(*_CELL_KEYS).orderBy("first_pickup", "is_new")
    session_window = Window.partitionBy(*_CELL_KEYS, "spell")
    return (
        candidates.withColumn(
            "quiet_since",
            F.max("last_pickup").over(
                cell_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .withColumn(
            "leads",
            F.expr(f"quiet_since IS NULL OR first_pickup > quiet_since + {gap}"),
        )
        .withColumn("spell", F.count_if("leads").over(cell_window))
        .withColumns(
            {
                "last_pickup": F.max("last_pickup").over(session_window),
                "trips": F.sum("trips").over(session_window),
                "has_changed": F.max("is_new").over(session_window),
            }
        )
        .filter("has_changed AND (leads OR NOT is_new)")
        .select(*stored.columns, (~F.col("leads")).alias(DELETED))
    )


def pickup_spells(
    lines: DataFrame, output: str, gap_seconds: int = 900, box: BoundingBox = CITY
) -> StreamJob:
    """Maintain one row per session of valid pickups in a cell. A gap of more than ``gap_seconds`` ends a session."""
    merge = replace_by_key([*_CELL_KEYS, "first_pickup"])
    table = VersionedTable(
        lines.sparkSession, output, StructType.fromDDL(_SPELL_SCHEMA), merge
    )

    def process_batch(batch: DataFrame, batch_id: int) -> bool:
        with ScratchSpace() as scratch:
            lower_bound = F.expr(
                f"string(min(first_pickup) - INTERVAL {gap_seconds} SECONDS)"
            )
            partial_sessions = scratch.store(
                _preaggregate_spells(batch, gap_seconds),
                "spell-pieces",
                since=lower_bound,
            )
            # A literal bound allows predicate pushdown, so the scan can skip older sessions.
            recent = table.read().filter(
                F.col("last_pickup")
                >= F.lit(partial_sessions.measured["since"]).cast("timestamp_ntz")
            )
            return table.upsert(
                _changes(recent, partial_sessions.frame, gap_seconds), STREAM, batch_id
            )

    trips = prepare(parse_lines(lines, ["pickup_datetime", *PICKUP, *DROPOFF]), box)
    return for_each_batch(
        trips.select(*grid_cell(PICKUP), "pickup_datetime"),
        "append",
        output,
        process_batch,
        table.read,
    )
