"""Shared inputs for the named queries."""

from pyspark.sql import DataFrame, SparkSession

from kerbline.operators.cleaning import prepare
from kerbline.sources.tables import read_table, stream_table


def raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips table."""
    return read_table(spark, data_dir, "taxi_trips")


def prepared_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trips table, clean it and add the derived columns."""
    return prepare(raw_trips(spark, data_dir))


def feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the recorded feed as a stream of lines."""
    return stream_table(spark, data_dir, "trip_feed")
