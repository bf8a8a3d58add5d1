"""Running and moving totals and exact percentiles over groups of any size.

Each operator splits its groups into blocks along the ordering column, so that a window partition holds one block.
Callers must pre-aggregate rows with the same ordering value, which bounds the number of rows per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_BLOCK_WIDTH_FACTOR = 32
_VALUES_PER_BLOCK = 65_536


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    block_width: int,
) -> DataFrame:
    """Add ``output_col``: the inclusive cumulative sum of ``value_col`` per group, by the integer ``order_col``.

    Each block is summed independently and then offset by the total of the preceding blocks. The group total is
    also added, as ``<output_col>_at_end``.
    """
    # A struct makes the join keys null-safe, and lets the window reuse the join's partitioning.
    blocked = df.withColumn(
        "_block", F.struct(*keys, F.expr(f"{order_col} div {block_width} AS _number"))
    )
    group_window = Window.partitionBy(*(f"_block.{key}" for key in keys))
    offsets = (
        blocked.groupBy("_block")
        .agg(F.sum(value_col).alias("_total"))
        .select(
            "_block",
            (
                F.sum("_total").over(group_window.orderBy("_block._number"))
                - F.col("_total")
            ).alias("_opening"),
            F.sum("_total").over(group_window).alias(f"{output_col}_at_end"),
        )
    )
    block_sum = F.sum(value_col).over(Window.partitionBy("_block").orderBy(order_col))
    return (
        blocked.join(offsets, "_block")
        .withColumn(output_col, F.col("_opening") + block_sum)
        .drop("_block", "_opening")
    )


def moving_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    radius: int,
) -> DataFrame:
    """Add ``output_col``: the moving sum of ``value_col`` per group, within ``radius`` of the integer ``order_col``.

    Rows near a block boundary are replicated to the adjacent block, so every window is complete without a self-join.
    """
    block_width = max(radius, 1) * _BLOCK_WIDTH_FACTOR
    block_ids = F.expr(
        f"sequence(({order_col} - {radius}) div {block_width}, ({order_col} + {radius}) div {block_width})"
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(order_col)
    # Spark recomputes a sliding frame for every row; two expanding frames take one pass.
    sum_to_end = F.sum(value_col).over(
        block_window.rangeBetween(Window.unboundedPreceding, radius)
    )
    sum_before_start = F.sum(value_col).over(
        block_window.rangeBetween(Window.unboundedPreceding, -radius - 1)
    )
    return (
        df.withColumn("_block", F.explode(block_ids))
        .withColumn(output_col, sum_to_end - F.coalesce(sum_before_start, F.lit(0)))
        .filter(f"_block = {order_col} div {block_width}")
        .drop("_block")
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    distinct_values: int | None = None,
) -> DataFrame:
    """Return each group's count of non-null integer values (``size``) and one column per entry of ``percentiles``.

    Uses the nearest-rank method, without interpolation: percentile P is the value at rank ceil(P * size / 100) in
    ascending order. Only a histogram of the values is shuffled. If the values are limited to a narrow range, pass
    its width as ``distinct_values`` to skip splitting the histogram into blocks.
    """
    histogram = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
    )
    group_window = Window.partitionBy(*keys)
    if distinct_values is not None and distinct_values <= _VALUES_PER_BLOCK:
        ranked = histogram.withColumns(
            {
                "_rank": F.sum("_rows").over(group_window.orderBy(value_col)),
                "size": F.sum("_rows").over(group_window),
            }
        )
    else:
        ranks = running_total(
            histogram, keys, value_col, "_rows", "_rank", _VALUES_PER_BLOCK
        )
        ranked = ranks.withColumnRenamed("_rank_at_end", "size")
    return ranked.groupBy(*keys, "size").agg(
        *(
            F.expr(
                f"min({value_col}) FILTER (WHERE _rank * 100 >= size * {percentile})"
            ).alias(name)
            for name, percentile in percentiles.items()
        )
    )
