"""Group aggregates and connected components for skewed data, where one key may account for a third of all rows.

Both pre-aggregate before the shuffle and use salted joins. During aggregation, the salts used by each group's rows
are collected in a bit mask, so its aggregates are replicated only to those salts. Only built-in Spark
functions are used.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.storage.workspace import ScratchSpace, MaterializedTable

_NUM_SALTS = 64


def _salt(column: str) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(_NUM_SALTS)).cast("int")


def group_totals(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **aggs: Column
) -> DataFrame:
    """Compute ``aggs`` per group. Filter the result to the groups of interest, then pass it to :func:`join_totals`."""
    salt_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), _salt(salt_by))
    )
    return rows.groupBy(*keys).agg(
        salt_mask.alias("_salts"), *(agg.alias(name) for name, agg in aggs.items())
    )


def _explode_salts(totals: DataFrame) -> DataFrame:
    used_salts = F.expr(
        f"filter(sequence(0, {_NUM_SALTS - 1}), salt -> getbit(_salts, salt) = 1)"
    )
    return totals.withColumn("_salt", F.explode(used_salts)).drop("_salts")


class SaltedTotals:
    """Materialized :func:`group_totals`, replicated per salt for joining back to the source rows."""

    def __init__(self, scratch: ScratchSpace, totals: DataFrame) -> None:
        self._copies = scratch.store_narrow(_explode_salts(totals), "group-totals")

    def __bool__(self) -> bool:
        return self._copies.size.rows > 0

    def join(
        self, rows: DataFrame, keys: Sequence[str], salt_by: str, how: str = "inner"
    ) -> DataFrame:
        """Join the totals to ``rows``. ``keys`` and ``salt_by`` must match those passed to :func:`group_totals`."""
        salted = rows.withColumn("_salt", _salt(salt_by))
        return salted.join(self._copies.for_join(), [*keys, "_salt"], how).drop("_salt")

    def once(self, member_col: str) -> DataFrame:
        """Return one row per group. ``member_col`` must hold the ``salt_by`` value of one of the group's rows."""
        return self._copies.frame.filter(F.col("_salt") == _salt(member_col)).drop(
            "_salt"
        )


def join_totals(
    scratch: ScratchSpace,
    rows: DataFrame,
    totals: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to their :func:`group_totals`, which must use the same ``keys`` and ``salt_by``."""
    return SaltedTotals(scratch, totals).join(rows, keys, salt_by, how)


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.toDF("one", "other").filter("one != other")
    return endpoints.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )


def _find_active_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes that are neither a local minimum nor a leaf, with their ``lowest`` neighbour."""
    adjacency = edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")
    bounds = group_totals(
        adjacency,
        ["node"],
        "neighbour",
        lowest=F.min("neighbour"),
        highest=F.max("neighbour"),
    )
    return _explode_salts(bounds.filter("lowest < node AND lowest < highest")).select(
        "node", "_salt", "lowest"
    )


def _shortcut_edges(edges: DataFrame, active_nodes: DataFrame) -> DataFrame:
    """Run one pointer-jumping pass, treating each active node's lowest neighbour as its parent.

    An edge from a node to its parent is redirected to the grandparent. Other edges move to their endpoints' parents.
    """
    with_parents = (
        edges.withColumns({"high_salt": _salt("low"), "low_salt": _salt("high")})
        .join(
            active_nodes.toDF("high", "high_salt", "below_high"),
            ["high", "high_salt"],
            "left",
        )
        .join(
            active_nodes.toDF("low", "low_salt", "below_low"),
            ["low", "low_salt"],
            "left",
        )
    )
    return _orient_edges(
        with_parents.selectExpr(
            "if(below_high < low, below_high, high)", "coalesce(below_low, low)"
        )
    )


def connected_components(scratch: ScratchSpace, edges: DataFrame) -> MaterializedTable:
    """Map each ``node`` to the smallest node of its connected ``component``. The smallest node itself is omitted.

    ``edges`` has two columns of the same orderable type. Repeated connect, shortcut and alter steps (Liu and
    Tarjan, 2019) reduce each component to a star. The edge count never grows, a path shrinks by a constant
    factor per iteration, and each iteration is materialized to the shared workspace.
    """
    current = scratch.store_narrow(_orient_edges(edges).distinct(), "links")
    while (
        active := scratch.store_narrow(_find_active_nodes(current.frame), "unsettled")
    ).size.rows:
        previous = current
        current = scratch.store_narrow(
            _shortcut_edges(current.frame, active.for_join()), "links"
        )
        previous.discard()
    return scratch.store_narrow(
        current.frame.toDF("node", "component").distinct(), "components"
    )
