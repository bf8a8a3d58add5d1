"""Live feed health metrics. Each function takes the recorded feed: ``line_id``, ``received_at`` and ``line``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.operators.cumulative import exact_percentiles
from kerbline.operators.parsing import diagnose_lines, parse_lines
from kerbline.schema import TRIP_COLUMNS


def arrival_delay_percentiles(lines: DataFrame) -> DataFrame:
    """Return exact dropoff-to-arrival delay percentiles in seconds, per vendor and store-and-forward flag (``held``).

    These indicate how long to wait for late data before treating a running count as nearly final.
    """
    trips = parse_lines(
        lines,
        ["vendor_id", "dropoff_datetime", "store_and_fwd_flag"],
        keep=["received_at"],
    )
    delays = trips.selectExpr(
        "vendor_id",
        "coalesce(trim(store_and_fwd_flag) IN ('Y', 'y'), false) AS held",
        "bigint(received_at - dropoff_datetime) AS seconds",
    )
    percentiles = {"p50_seconds": 50, "p90_seconds": 90, "p99_seconds": 99}
    return exact_percentiles(
        delays, ["vendor_id", "held"], "seconds", percentiles
    ).withColumnRenamed("size", "lines")


def find_feed_gaps(lines: DataFrame, min_minutes: int = 120) -> DataFrame:
    """Find gaps longer than ``min_minutes`` between consecutive lines, which indicate an outage or a stalled producer.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last arrival are needed.
    """
    bucket_spans = lines.groupBy(F.window("received_at", f"{min_minutes} minutes")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last")
    )
    # Sort buckets within each year, then compare each year's first and last arrivals to find gaps between years.
    year_spans = bucket_spans.groupBy(F.year("first").alias("year")).agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    spans = bucket_spans.select(F.year("first").alias("within"), "first", "last").union(
        year_spans.select(F.lit(None), "first", "last")
    )
    previous_arrival = F.lag("last").over(Window.partitionBy("within").orderBy("first"))
    return (
        spans.select(
            previous_arrival.alias("silent_from"), F.col("first").alias("silent_until")
        )
        .filter(f"silent_until - silent_from > INTERVAL {min_minutes} MINUTES")
        .withColumn("seconds", F.expr("bigint(silent_until - silent_from)"))
    )


def count_corrections(lines: DataFrame) -> DataFrame:
    """Count, per trip column, the ids whose value differs between their first and latest valid records.

    ``filled_in`` counts changes from null and ``blanked`` counts changes to null. Unchanged columns are omitted.
    """
    columns = [column for column in TRIP_COLUMNS if column != "id"]
    version = F.struct("received_at", "line_id", *columns)
    versions_by_id = (
        diagnose_lines(lines)
        .filter("reason IS NULL AND id IS NOT NULL")
        .groupBy("id")
        .agg(F.min(version).alias("old"), F.max(version).alias("new"))
    )
    comparisons = ", ".join(
        f"'{c}', old.{c} <=> new.{c}, old.{c} IS NULL, new.{c} IS NULL" for c in columns
    )
    return (
        versions_by_id.filter("old != new")
        .selectExpr(
            f"stack({len(columns)}, {comparisons}) AS (column_name, same, was_missing, is_missing)"
        )
        .filter("NOT same")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("changed"),
            F.count_if("was_missing").alias("filled_in"),
            F.count_if("is_missing").alias("blanked"),
        )
    )
