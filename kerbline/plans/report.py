"""Data preparation and standard report queries."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import menu, sql_reports
from kerbline.jobs.word_count import write_word_counts
from kerbline.operators.cleaning import filter_within_box
from kerbline.plans.inputs import prepared_trips, raw_trips
from kerbline.sources.tables import read_table
from kerbline.storage.workspace import new_temp_path


def trips_in_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips that start and end inside the city's bounding box."""
    return filter_within_box(raw_trips(spark, data_dir))


def trips_prepared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned trips with calendar fields, zones and distance."""
    return prepared_trips(spark, data_dir)


def trips_by_day_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day of the month and pickup zone."""
    return menu.trips_by_day_zone(prepared_trips(spark, data_dir))


def avg_duration_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average duration per pickup zone."""
    return menu.avg_duration_by_zone(prepared_trips(spark, data_dir))


def top_zone_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top pickup zone by trip duration."""
    return menu.top_zone_by_duration(prepared_trips(spark, data_dir))


def avg_distance_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average distance per pickup zone, both exact and in whole kilometres."""
    return menu.avg_distance_by_zone(prepared_trips(spark, data_dir))


def top_zone_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top pickup zone by trip distance."""
    return menu.top_zone_by_distance(prepared_trips(spark, data_dir))


def long_group_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips of at least a kilometre and ten minutes with more than two passengers."""
    return menu.long_group_trips(prepared_trips(spark, data_dir))


def trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per hour of the day."""
    return menu.trips_by_hour(prepared_trips(spark, data_dir))


def zone_hour_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips that start in midtown's zone during the 18:00 hour."""
    return menu.zone_hour_count(prepared_trips(spark, data_dir))


def zone_hour_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that start in midtown's zone during the 18:00 hour."""
    return menu.zone_hour_trips(prepared_trips(spark, data_dir))


def trips_by_day_vendor_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per day of the year, vendor and hour."""
    return menu.trips_by_day_vendor_hour(prepared_trips(spark, data_dir))


def vendor_hour_max_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum trip count across all days for each vendor and hour of the day."""
    return menu.vendor_hour_max_count(prepared_trips(spark, data_dir))


def weekend_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per hour on Sundays and on Saturdays."""
    return menu.weekend_hourly(prepared_trips(spark, data_dir))


def vendor_daily_peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's peak hour for each of the first seven days of the year."""
    return menu.vendor_daily_peak_hour(prepared_trips(spark, data_dir))


def trips_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the zones and distance of each raw trip using the registered SQL functions."""
    return sql_reports.query_trips(
        raw_trips(spark, data_dir), sql_reports.ZONES_AND_DISTANCES
    )


def sql_view_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per month and dropoff zone using the SQL view of prepared trips."""
    return sql_reports.query_trips(
        raw_trips(spark, data_dir), sql_reports.MONTH_SUMMARY
    )


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents."""
    return write_word_counts(
        read_table(spark, data_dir, "documents"), new_temp_path(spark, "word-counts")
    )
