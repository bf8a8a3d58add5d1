"""Split raw trips into accepted and quarantined records, so every row dropped by cleaning has a recorded reason."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.geo import CITY, BoundingBox
from kerbline.operators.cleaning import rejection_reason


class ValidationResult(NamedTuple):
    """The stored accepted and quarantine tables. Together they contain exactly the input rows."""

    accepted: DataFrame
    quarantine: DataFrame


def validate_trips(
    raw_trips: DataFrame, output: str, box: BoundingBox = CITY
) -> ValidationResult:
    """Write accepted trips to ``<output>/table=accepted``, and rejected trips with their ``reason`` to
    ``<output>/table=quarantine``.

    Both partitions come from a single scan and write, so they are committed together and are always consistent.
    """
    validated_df = raw_trips.withColumn("reason", rejection_reason(box)).withColumn(
        "table", F.when(F.isnull("reason"), "accepted").otherwise("quarantine")
    )
    validated_df.write.partitionBy("table").parquet(output)
    written_df = raw_trips.sparkSession.read.schema(validated_df.schema).parquet(output)
    return ValidationResult(
        accepted=written_df.filter(F.col("table") == "accepted").drop(
            "table", "reason"
        ),
        quarantine=written_df.filter(F.col("table") == "quarantine").drop("table"),
    )
