"""Skew-tolerant group operations that never shuffle a whole group to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.operators.joins import join_null_safe, salt

_BITS = 64


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in the column ``place``.

    Spark applies the limit on both sides of the shuffle, so a task sends at most ``limit`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def with_group_size(df: DataFrame, key: str, output_col: str) -> DataFrame:
    """Add ``output_col``: the row count per ``key``, with null keys forming one group. Expects distinct rows.

    A window over the key would put a huge group on one task. Instead the size is aggregated, together with a
    bitmask of the salts that the group's rows use, and joined back on key and salt. Single-row groups, usually
    the vast majority, are filtered out of the aggregate before the join.
    """
    salted = df.withColumn("_salt", salt(*df.columns) % _BITS)
    group_sizes = (
        salted.groupBy(key)
        .agg(
            F.count("*").alias("_size"), F.expr("bit_or(shiftleft(1L, _salt)) AS _used")
        )
        .filter("_size > 1")
        .withColumn("_salt", F.expr(f"explode(sequence(0, {_BITS - 1}))"))
        .filter("getbit(_used, _salt) = 1")
    )
    joined = join_null_safe(salted, group_sizes, [key, "_salt"], "left")
    return joined.select(*df.columns, F.coalesce("_size", F.lit(1)).alias(output_col))
