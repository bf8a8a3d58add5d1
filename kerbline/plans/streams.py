"""Streaming queries. Each runs a job over the recorded feed until it has caught up, then returns the stored output."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics.menu import DAY_VENDOR_HOUR
from kerbline.plans.inputs import feed_stream, raw_trips
from kerbline.sources.tables import stream_table
from kerbline.storage.workspace import new_temp_path
from kerbline.streaming import counts, trips
from kerbline.streaming.live_demand import live_demand
from kerbline.streaming.spells import pickup_spells
from kerbline.streaming.upserts import upsert_trips


def stream_parse_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line into a typed trip with distance, hour and day of the year."""
    return trips.parsed_trips(
        feed_stream(spark, data_dir), new_temp_path(spark, "parsed-trips")
    ).run()


def stream_long_group_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stream to trips of at least a kilometre and ten minutes with more than two passengers."""
    return trips.long_group_trips(
        feed_stream(spark, data_dir), new_temp_path(spark, "long-group-trips")
    ).run()


def stream_trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of lines per pickup hour."""
    return counts.running_counts(
        feed_stream(spark, data_dir), new_temp_path(spark, "hourly-counts")
    ).run()


def stream_day_vendor_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of lines per day of the year, vendor and hour."""
    output_path = new_temp_path(spark, "day-vendor-hour-counts")
    return counts.running_counts(
        feed_stream(spark, data_dir), output_path, DAY_VENDOR_HOUR
    ).run()


def stream_hour_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running count of lines per hour and vendor."""
    output_path = new_temp_path(spark, "hour-vendor-counts")
    return counts.running_counts(
        feed_stream(spark, data_dir), output_path, ["hour", "vendor_id"]
    ).run()


def stream_max_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the maximum running count across all (day, vendor, hour) groups."""
    return counts.running_max_count(
        feed_stream(spark, data_dir), new_temp_path(spark, "max-count")
    ).run()


def stream_vendor_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each vendor's peak hour per day."""
    return counts.vendor_peak_hours(
        feed_stream(spark, data_dir), new_temp_path(spark, "peak-hours")
    ).run()


def stream_zone_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the running mean duration and distance of clean trips per zone."""
    return counts.zone_means(
        feed_stream(spark, data_dir), new_temp_path(spark, "zone-means")
    ).run()


def stream_vendor_hour_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each vendor's on-time and late lines per one-hour tumbling window."""
    return counts.vendor_hour_windows(
        feed_stream(spark, data_dir), new_temp_path(spark, "hour-windows")
    ).run()


def stream_sliding_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone over a one-hour window that slides every 15 minutes."""
    return counts.sliding_zone_demand(
        feed_stream(spark, data_dir), new_temp_path(spark, "sliding-demand")
    ).run()


def stream_quarantine_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines, each with its rejection reason."""
    lines = feed_stream(spark, data_dir).select("line_id", "line")
    return trips.quarantine_lines(lines, new_temp_path(spark, "checked-lines")).run()


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records that the producer sends more than once."""
    return trips.distinct_trips(
        feed_stream(spark, data_dir), new_temp_path(spark, "distinct-trips")
    ).run()


def stream_slow_trip_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag incoming trips whose duration is more than twice the historical baseline."""
    output_path = new_temp_path(spark, "slow-trips")
    return trips.slow_trip_alerts(
        feed_stream(spark, data_dir), output_path, raw_trips(spark, data_dir)
    ).run()


def stream_upsert_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored trips after upserting the feed's new and corrected trips."""
    return upsert_trips(
        feed_stream(spark, data_dir),
        new_temp_path(spark, "trip-table"),
        raw_trips(spark, data_dir),
    ).run()


def stream_pickup_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each grid cell's pickups into periods of continuous activity."""
    return pickup_spells(
        feed_stream(spark, data_dir), new_temp_path(spark, "spells")
    ).run()


def stream_lookup_live_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each incoming lookup, count the lines reported from its zone in the preceding hour."""
    lookups = stream_table(spark, data_dir, "point_lookups")
    return live_demand(
        feed_stream(spark, data_dir), new_temp_path(spark, "live-demand"), lookups
    ).run()
