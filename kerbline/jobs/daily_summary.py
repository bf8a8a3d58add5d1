"""A summary table by day and zone, updated incrementally from new deliveries of trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbline.functions.geo import CITY, BoundingBox
from kerbline.functions.measures import trip_count, whole_km
from kerbline.operators.cleaning import prepare
from kerbline.storage.versioned import VersionedTable

_KEYS = ("pickup_date", "pickup_zone")
_TOTAL_COLUMNS = ("trips", "timed_trips", "total_duration", "total_whole_km")


def _merge_totals(stored: DataFrame, changes: DataFrame) -> DataFrame:
    combined = stored.unionByName(changes.select(*stored.columns))
    return combined.groupBy(*_KEYS).agg(
        *(F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    )


class ZoneDaySummary:
    """An incrementally maintained summary table stored at ``path``.

    It stores integer counts and sums rather than means. These merge exactly, so earlier trips are never
    reprocessed, and the result does not depend on how trips are batched into deliveries or how late they arrive.
    """

    def __init__(self, spark: SparkSession, path: str, box: BoundingBox = CITY) -> None:
        totals_ddl = ", ".join(f"{name} bigint" for name in _TOTAL_COLUMNS)
        schema = StructType.fromDDL(f"pickup_date date, pickup_zone int, {totals_ddl}")
        self._table = VersionedTable(spark, path, schema, _merge_totals)
        self._box = box

    def merge(self, delivery_id: str, raw_trips: DataFrame) -> bool:
        """Clean and merge a delivery. Return False without reading it if ``delivery_id`` was already merged."""
        totals = (
            prepare(raw_trips, self._box)
            .groupBy(F.to_date("pickup_datetime").alias("pickup_date"), "pickup_zone")
            .agg(
                trip_count(),
                F.count("trip_duration").alias("timed_trips"),
                F.sum("trip_duration").alias("total_duration"),
                F.sum(whole_km()).alias("total_whole_km"),
            )
        )
        return self._table.upsert(totals, delivery_id)

    def read(self) -> DataFrame:
        """Return the trip count, mean duration and mean truncated distance per pickup date and zone."""
        return self._table.read().selectExpr(
            *_KEYS,
            "trips",
            "try_divide(total_duration, timed_trips) AS avg_duration",
            "total_whole_km / trips AS avg_whole_km",
        )
