"""Data quality checks on the raw records, their source files and the feed."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import feed_health, file_profiles, quality
from kerbline.jobs.validation import validate_trips
from kerbline.operators.parsing import parse_lines
from kerbline.plans.inputs import raw_trips
from kerbline.sources.tables import read_table
from kerbline.storage.workspace import new_temp_path


def csv_inferred_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each source file."""
    return file_profiles.infer_column_types(
        read_table(spark, data_dir, "trip_file_lines")
    )


def trips_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips quarantined during cleaning, each with its rejection reason."""
    return validate_trips(
        raw_trips(spark, data_dir), new_temp_path(spark, "validated")
    ).quarantine


def vendor_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize data quality issues per vendor and day."""
    return quality.vendor_daily_quality(raw_trips(spark, data_dir))


def cleaning_effect_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the hourly differences between the uncleaned streaming results and the cleaned report."""
    return quality.cleaning_effect_by_hour(raw_trips(spark, data_dir))


def trips_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate records, adding the number of copies of each record and versions of its id."""
    return quality.deduplicate(raw_trips(spark, data_dir))


def feed_table_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the feed against the trips table, reporting missing, extra and changed ids."""
    return quality.reconcile(
        raw_trips(spark, data_dir),
        parse_lines(read_table(spark, data_dir, "trip_feed")),
    )


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-vendor percentiles of the delay between dropoff and arrival in the feed."""
    return feed_health.arrival_delay_percentiles(
        read_table(spark, data_dir, "trip_feed")
    )


def feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than two hours in the feed."""
    return feed_health.find_feed_gaps(read_table(spark, data_dir, "trip_feed"))


def feed_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrections per field for trips that the feed resends."""
    return feed_health.count_corrections(read_table(spark, data_dir, "trip_feed"))
