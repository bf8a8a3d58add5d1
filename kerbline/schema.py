"""The trip record schema shared by tables, CSV files and feed lines."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Fields are in file order. Timestamps are wall-clock times without a time zone, coordinates are in degrees and the
# duration is in seconds.
TRIP_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("vendor_id", IntegerType()),
        StructField("pickup_datetime", TimestampNTZType()),
        StructField("dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", IntegerType()),
        StructField("pickup_longitude", DoubleType()),
        StructField("pickup_latitude", DoubleType()),
        StructField("dropoff_longitude", DoubleType()),
        StructField("dropoff_latitude", DoubleType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("trip_duration", IntegerType()),
    ]
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)
TRIP_HEADER = ",".join(TRIP_COLUMNS)
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
