"""Data quality checks. Each function takes raw, uncleaned trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import CITY, BoundingBox
from kerbline.functions.measures import LONG_GROUP_TRIP, meets_thresholds
from kerbline.operators.cleaning import enrich, is_within_box
from kerbline.operators.grouping import with_group_size
from kerbline.schema import TRIP_COLUMNS


def vendor_daily_quality(raw_trips: DataFrame) -> DataFrame:
    """Count records with each quality issue per vendor and pickup date, including records that pass cleaning."""
    issue_conditions = {
        "incomplete": " OR ".join(f"{column} IS NULL" for column in TRIP_COLUMNS),
        "no_duration": "trip_duration <= 0",
        "duration_mismatch": "dropoff_datetime - pickup_datetime != trip_duration * INTERVAL 1 SECOND",
        "no_passengers": "passenger_count <= 0",
        "forwarded": "trim(store_and_fwd_flag) IN ('Y', 'y')",
    }
    return raw_trips.groupBy(
        "vendor_id", F.to_date("pickup_datetime").alias("pickup_date")
    ).agg(
        F.count("*").alias("records"),
        *(
            F.count_if(F.expr(condition)).alias(name)
            for name, condition in issue_conditions.items()
        ),
        (F.count("id") - F.count_distinct("id")).alias("repeated_ids"),
    )


def cleaning_effect_by_hour(raw_trips: DataFrame, box: BoundingBox = CITY) -> DataFrame:
    """Count trips after each cleaning step, and long group trips with and without cleaning, per pickup hour.

    The live feed is neither cleaned nor rounded, so this shows why streaming results differ from the batch report.
    """
    in_box = is_within_box(box)
    is_clean = in_box & (F.col("rounded_km") > 0)
    return (
        enrich(raw_trips)
        .withColumn("rounded_km", F.rint(F.col("distance_km") * 1000) / 1000)
        .groupBy("hour")
        .agg(
            F.count("*").alias("raw_trips"),
            F.count_if(in_box).alias("box_trips"),
            F.count_if(is_clean).alias("clean_trips"),
            F.count_if(
                is_clean & meets_thresholds(LONG_GROUP_TRIP, "rounded_km")
            ).alias("batch_long"),
            F.count_if(meets_thresholds(LONG_GROUP_TRIP)).alias("stream_long"),
        )
    )


def deduplicate(raw_trips: DataFrame) -> DataFrame:
    """Remove exact duplicates, adding ``copies`` (occurrences per record) and ``versions`` (distinct records per id).

    All versions of an id are kept. ``versions`` is null for records without an id.
    """
    distinct_records = raw_trips.groupBy(*TRIP_COLUMNS).agg(
        F.count("*").alias("copies")
    )
    with_versions = with_group_size(distinct_records, "id", "versions")
    return with_versions.withColumn(
        "versions", F.when(F.isnotnull("id"), F.col("versions"))
    )


def reconcile(stored_trips: DataFrame, feed_trips: DataFrame) -> DataFrame:
    """Compare the table with the feed by id, returning each side's record count and a match status.

    ``status`` is ``table_only``, ``feed_only``, ``same`` (the same set of distinct records) or ``different``.
    The inputs are unioned and aggregated, which avoids join fan-out when an id is duplicated on both sides.
    """
    table_records = stored_trips.select(*TRIP_COLUMNS, F.lit(True).alias("stored"))
    feed_records = feed_trips.select(*TRIP_COLUMNS, F.lit(False).alias("stored"))
    record_counts = (
        table_records.unionByName(feed_records)
        .filter(F.isnotnull("id"))
        .groupBy(*TRIP_COLUMNS)
        .agg(
            F.count_if("stored").alias("in_table"),
            F.count_if(~F.col("stored")).alias("in_feed"),
        )
    )
    id_counts = record_counts.groupBy("id").agg(
        F.sum("in_table").alias("table_rows"),
        F.sum("in_feed").alias("feed_lines"),
        F.expr("every(in_table > 0 AND in_feed > 0)").alias("agree"),
    )
    status = (
        F.when(F.col("feed_lines") == 0, "table_only")
        .when(F.col("table_rows") == 0, "feed_only")
        .when(F.col("agree"), "same")
        .otherwise("different")
    )
    return id_counts.select("id", "table_rows", "feed_lines", status.alias("status"))
