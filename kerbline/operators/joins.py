"""Join helpers for inputs of unknown size and for null or skewed join keys."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# For narrow lookup tables, these limits amount to tens of megabytes.
BROADCAST_ROWS = 500_000
BROADCAST_TEXT_BYTES = 32 << 20
SALT_VALUES = 4096


class Size(NamedTuple):
    """An upper bound on a table's row count and on the bytes in its string columns."""

    rows: int
    text_bytes: int = 0

    @staticmethod
    def aggregates(df: DataFrame) -> list[Column]:
        """Return the aggregate expressions for the row count and the total string bytes."""
        lengths = (
            f"coalesce(sum(octet_length(`{name}`)), 0)"
            for name, dtype in df.dtypes
            if dtype == "string"
        )
        return [F.count("*"), F.expr(" + ".join(["0", *lengths]))]

    @classmethod
    def of(cls, df: DataFrame) -> "Size":
        """Compute the size of a DataFrame. Triggers a Spark job."""
        return cls(*df.agg(*cls.aggregates(df)).first())

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.rows <= BROADCAST_ROWS and self.text_bytes <= BROADCAST_TEXT_BYTES


def for_join(df: DataFrame, size: Size) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small enough, and a sort-merge join hint otherwise.

    In a sort-merge join, adaptive query execution splits skewed partitions.
    """
    return F.broadcast(df) if size.fits_broadcast else df.hint("merge")


def salt(*columns: str) -> Column:
    """Return a salt hashed from ``columns``, so that it is deterministic across task retries."""
    return F.pmod(F.hash(*columns), F.lit(SALT_VALUES))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of the left side."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(
            f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def join_spread(
    rows: DataFrame,
    facts: DataFrame,
    facts_size: Size,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to ``facts``, which has few rows per key.

    If ``facts`` is small it is broadcast. Otherwise ``rows`` is salted by the column ``spread_by``, and each fact is
    replicated only to the salts that its key uses: a hot key is spread over many tasks, and a rare one needs no
    replication. The join is null-safe. ``how`` must be an inner join or any kind of left join.
    """
    if facts_size.fits_broadcast:
        return join_null_safe(rows, F.broadcast(facts), keys, how)
    salted = rows.withColumn("_salt", salt(spread_by))
    replicated_facts = join_null_safe(
        salted.select(*keys, "_salt").distinct(), facts.hint("merge"), keys
    )
    return join_null_safe(salted, replicated_facts, [*keys, "_salt"], how).drop("_salt")


def join_salted(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    rows_per_bucket: int,
) -> DataFrame:
    """Inner join heavily skewed ``rows`` to ``facts``, which has several rows per key, using a salted shuffle join.

    Each key's rows are split by the columns ``spread_by`` into buckets of about ``rows_per_bucket``, and its facts are
    replicated per bucket. The partition count is explicit because the cost depends on matched pairs, not input bytes.
    """
    salted = rows.withColumn("_salt", salt(*spread_by))
    rows_before = F.sum("count").over(
        Window.partitionBy(*keys).orderBy("_salt")
    ) - F.col("count")
    bucket = F.floor(rows_before / rows_per_bucket).alias("_share")
    buckets = salted.groupBy(*keys, "_salt").count().select(*keys, "_salt", bucket)
    replicated_facts = facts.hint("merge").join(
        buckets.select(*keys, "_share").distinct(), list(keys)
    )
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = salted.join(buckets, [*keys, "_salt"]).repartition(
        num_partitions, *keys, "_share"
    )
    return repartitioned.join(replicated_facts.hint("merge"), [*keys, "_share"]).drop(
        "_salt", "_share"
    )
