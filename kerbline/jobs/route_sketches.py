"""Estimate distinct route counts per day, per month and overall from daily HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.geo import ROUTE_COLUMNS, route_cells
from kerbline.functions.measures import trip_count

# A HyperLogLog sketch of 2^14 registers takes at most 16 KB and has a standard error below 1%.
_SKETCH_BITS = 14


def write_daily_sketches(trips: DataFrame, output: str) -> None:
    """Write the count of prepared trips and a route sketch for each pickup date to a new directory."""
    routes = trips.filter(F.isnotnull("pickup_datetime")).select(
        F.to_date("pickup_datetime").alias("day"), *route_cells()
    )
    sketch = F.hll_sketch_agg(F.xxhash64(*ROUTE_COLUMNS), _SKETCH_BITS).alias("sketch")
    routes.groupBy("day").agg(trip_count(), sketch).write.parquet(output)


def distinct_routes(spark: SparkSession, *paths: str) -> DataFrame:
    """Return trip counts and estimated distinct routes per date, month and ``all``, using only stored sketches."""
    daily_sketches = spark.read.schema("day date, trips bigint, sketch binary").parquet(
        *paths
    )
    periods = F.expr("array(string(day), substring_index(string(day), '-', 2), 'all')")
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .groupBy("period")
        .agg(
            F.sum("trips").alias("trips"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("routes"),
        )
    )
