"""Enrich a stream of point lookups with the number of trips recently reported in each lookup's zone.

A stream-stream join would have only four join key values and would pair each lookup with every line in its hour.
Instead, the feed is stored as counts per zone and timestamp, and results are derived from their running total.
Neither stream waits for the other: a result is updated when late data arrives for its lookback window. Each batch
reads and rewrites only the affected zones and hours, regardless of the lag between the streams.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.functions.clock import MICROS_PER_SECOND, wall_micros
from kerbline.functions.geo import CITY, PICKUP, POSITION, BoundingBox, zone
from kerbline.operators.cumulative import running_total
from kerbline.operators.joins import join_spread
from kerbline.operators.parsing import parse_lines
from kerbline.storage.versioned import VersionedTable, replace_by_key
from kerbline.storage.workspace import ScratchSpace, MaterializedTable
from kerbline.streaming.sinks import STREAM, StreamJob, for_each_batch

_LOOKUP_COLUMNS = ("lookup_id", "zone", "moment")
_ARRIVAL_SCHEMA = "zone int, moment bigint, lines bigint"
_RESULT_SCHEMA = "lookup_id bigint, zone int, moment bigint, trips bigint"
# Each time slot spans one lookback period. With a one-hour period, each table bucket covers one day.
_SLOTS_PER_BUCKET = 24


def _slot_sql(period_us: int) -> str:
    return f"(moment - pmod(moment, {period_us})) div {period_us}"


def _bucket_sql(slot_expr: str) -> str:
    return f"floor(({slot_expr}) / {_SLOTS_PER_BUCKET})"


def _merge_counts(stored: DataFrame, changes: DataFrame) -> DataFrame:
    return (
        stored.union(changes.select(stored.columns))
        .groupBy("zone", "moment")
        .agg(F.sum("lines").alias("lines"))
    )


def _read_adjacent_slots(
    scratch: ScratchSpace,
    table: VersionedTable,
    events: DataFrame,
    period_us: int,
    direction: int,
) -> DataFrame:
    """Read rows in each event's zone for its slot and the adjacent slot in ``direction``, pruning other buckets."""
    slots = events.selectExpr(
        "zone",
        f"explode(array({_slot_sql(period_us)}, {_slot_sql(period_us)} + {direction})) AS slot",
    )
    slots = scratch.store(
        slots.distinct(), "slots", buckets=F.collect_set(F.expr(_bucket_sql("slot")))
    )
    pruned_df = table.read(slots.measured["buckets"]).withColumn(
        "slot", F.expr(_slot_sql(period_us))
    )
    return pruned_df.join(slots.for_join(), ["zone", "slot"], "left_semi").drop("slot")


def _count_trips_per_lookup(
    lookups: MaterializedTable, arrivals: DataFrame, period_us: int
) -> DataFrame:
    """Add ``trips`` to each lookup: the lines received for its zone in the preceding ``period_us`` microseconds."""
    deltas = arrivals.selectExpr(
        "zone",
        f"stack(2, moment, lines, moment + {period_us}, -lines) AS (moment, change)",
    )
    timeline = (
        deltas.withColumn("asked", F.lit(False))
        .unionByName(
            lookups.frame.selectExpr("zone", "moment", "0L AS change", "true AS asked")
        )
        .groupBy("zone", "moment")
        .agg(F.sum("change").alias("change"), F.max("asked").alias("asked"))
    )
    totals = running_total(
        timeline, ["zone"], "moment", "change", "trips", period_us
    ).filter("asked")
    join_keys = ["zone", "moment"]
    trip_counts = totals.select(*join_keys, "trips")
    joined_df = join_spread(
        lookups.frame, trip_counts, lookups.size, join_keys, "lookup_id", "left"
    )
    return joined_df.selectExpr(*_LOOKUP_COLUMNS, "coalesce(trips, 0) AS trips")


def live_demand(
    lines: DataFrame,
    output: str,
    lookups: DataFrame,
    period_seconds: int = 3600,
    box: BoundingBox = CITY,
) -> StreamJob:
    """Maintain one row per lookup with its ``zone`` and the number of ``trips`` reported in that zone.

    A line is counted if its ``received_at`` falls within the ``period_seconds`` up to and including the lookup's
    ``asked_at``. Input is not cleaned, and points outside the bounding box are also assigned a zone.
    """
    spark = lines.sparkSession
    period_us = period_seconds * MICROS_PER_SECOND
    bucket_by = _bucket_sql(_slot_sql(period_us))
    arrivals = VersionedTable(
        spark,
        f"{output}/arrivals",
        StructType.fromDDL(_ARRIVAL_SCHEMA),
        _merge_counts,
        bucket_by,
    )
    merge_fn = replace_by_key(["lookup_id"])
    results = VersionedTable(
        spark,
        f"{output}/answers",
        StructType.fromDDL(_RESULT_SCHEMA),
        merge_fn,
        bucket_by,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> bool:
        with ScratchSpace() as scratch:
            events = scratch.store(
                batch_df.groupBy(*_LOOKUP_COLUMNS).agg(F.count("*").alias("lines")),
                "live-events",
            ).frame
            new_arrivals = events.filter(F.isnull("lookup_id")).drop("lookup_id")
            arrivals.upsert(new_arrivals, STREAM, batch_id)
            stale_lookups = _read_adjacent_slots(
                scratch, results, new_arrivals, period_us, direction=1
            ).select(*_LOOKUP_COLUMNS)
            pending_lookups = scratch.store(
                events.filter(F.isnotnull("lookup_id"))
                .select(*_LOOKUP_COLUMNS)
                .union(stale_lookups),
                "due",
            )
            lookback_arrivals = _read_adjacent_slots(
                scratch, arrivals, pending_lookups.frame, period_us, direction=-1
            )
            return results.upsert(
                _count_trips_per_lookup(pending_lookups, lookback_arrivals, period_us),
                STREAM,
                batch_id,
            )

    trip_events = parse_lines(lines, PICKUP, keep=["received_at"]).select(
        zone(PICKUP, box.centre).alias("zone"),
        wall_micros("received_at").alias("moment"),
    )
    lookup_events = lookups.select(
        "lookup_id",
        zone(POSITION, box.centre).alias("zone"),
        wall_micros("asked_at").alias("moment"),
    )
    # After the union, a null lookup_id identifies a trip event.
    all_events = lookup_events.unionByName(
        trip_events.filter(F.isnotnull("zone")), allowMissingColumns=True
    )
    return for_each_batch(
        all_events, "append", output, write_batch, lambda: results.read().drop("moment")
    )
