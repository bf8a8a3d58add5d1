"""Queries on demand, duration and speed over time."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.analytics import demand, durations
from kerbline.plans.inputs import prepared_trips


def daily_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per 24-hour window."""
    return demand.daily_windows(prepared_trips(spark, data_dir))


def time_of_day_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per one-hour window of the day, across all dates."""
    return demand.time_of_day_windows(prepared_trips(spark, data_dir))


def weekend_vs_weekday_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's hourly demand on weekends and weekdays."""
    return demand.weekend_vs_weekday_hourly(prepared_trips(spark, data_dir))


def demand_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals by month, vendor, zone and hour, with all subtotals."""
    return demand.demand_cube(prepared_trips(spark, data_dir))


def daily_zone_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's daily demand, seven-day moving average and week-over-week growth."""
    return demand.daily_zone_trend(prepared_trips(spark, data_dir))


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes and drops in each zone's hourly demand."""
    return demand.demand_anomalies(prepared_trips(spark, data_dir))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per vendor and day."""
    return demand.peak_concurrent_trips(prepared_trips(spark, data_dir))


def speed_by_zone_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute straight-line speed per zone and hour, compared with the zone's fastest hour."""
    return durations.speed_by_zone_hour(prepared_trips(spark, data_dir))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate speed quantiles per zone and hour."""
    return durations.speed_quantiles(prepared_trips(spark, data_dir))


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of trip duration between zones."""
    return durations.duration_percentiles(prepared_trips(spark, data_dir))


def duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips whose duration is an outlier for their distance."""
    return durations.duration_outliers(prepared_trips(spark, data_dir))


def duration_distance_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress duration on distance per zone, giving a fixed overhead and seconds per kilometre."""
    return durations.duration_distance_fit(prepared_trips(spark, data_dir))
