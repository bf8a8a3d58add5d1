"""Graph algorithms as iterative joins and aggregations. Edges have the integer columns ``source`` and ``target``.

Each algorithm runs until it has provably converged, and checkpoints its state to the shared workspace every few
iterations. That keeps query plans short and limits recomputation after an executor failure to those iterations.
"""

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from kerbline.operators.joins import Size, for_join
from kerbline.storage.workspace import ScratchSpace, MaterializedTable, store

_STEPS_PER_CHECKPOINT = 7
_HOPS_PER_CONTRACTION = 4

# SQL literal for the id of the virtual node that teleports pass through. No real node may use this id.
_HUB = f"{-(2**63) + 1}L"


def _join_source_state(
    edges: MaterializedTable, state: DataFrame, state_size: Size
) -> DataFrame:
    """Join each edge to the state of its source node. Edges are shuffled only if neither side can be broadcast."""
    sources = state.withColumnRenamed("node", "source")
    if edges.size.fits_broadcast:
        return sources.join(edges.for_join(), "source")
    return edges.frame.join(for_join(sources, state_size), "source")


def _group_by_target(messages: DataFrame) -> GroupedData:
    return messages.groupBy(F.col("target").alias("node"))


def _iterate_until_converged(
    scratch: ScratchSpace,
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    converged: Column,
) -> DataFrame:
    """Apply ``step`` until the aggregate expression ``converged`` is true for the state."""
    while True:
        for _ in range(_STEPS_PER_CHECKPOINT):
            state = step(state)
        checkpoint = scratch.store(state, "graph-state", settled=converged)
        state = checkpoint.frame
        if checkpoint.measured["settled"]:
            return state


def _compute_self_loop_stats(edges: DataFrame, damping: float) -> DataFrame:
    """Return each ``node`` with its ``outgoing`` weight and expected steps per visit given self-loops (``stay``)."""
    endpoints_sql = "stack(2, source, weight, if(source = target, weight, 0), target, 0D, 0D) AS (node, outgoing, looping)"
    return (
        edges.selectExpr(endpoints_sql)
        .groupBy("node")
        .agg(F.sum("outgoing").alias("outgoing"), F.sum("looping").alias("looping"))
        .selectExpr(
            "node",
            "outgoing",
            f"1 / (1 - {damping}D * coalesce(try_divide(looping, outgoing), 0)) AS stay",
        )
    )


def _compute_transition_probabilities(
    edges: DataFrame, nodes: MaterializedTable, damping: float
) -> DataFrame:
    """Return every transition from a node or the hub, with its probability (``chance``)."""
    edge_transitions = (
        edges.filter("source != target")
        .join(nodes.for_join().withColumnRenamed("node", "source"), "source")
        .selectExpr(
            "source", "target", f"{damping}D * weight / outgoing * stay AS chance"
        )
    )
    to_hub = f"node, {_HUB}, if(outgoing > 0, (1 - {damping}D) * stay, 1D)"
    from_hub = f"{_HUB}, node, {damping / nodes.size.rows}D"
    # A zero-probability self-loop carries each node's previous value forward for the convergence check.
    teleport_transitions = nodes.frame.selectExpr(
        f"stack(3, {to_hub}, {from_hub}, node, node, 0D)"
    )
    # A self-loop on the hub keeps the walk from oscillating between the hub and the nodes.
    hub_self_loop = edges.sparkSession.sql(f"SELECT {_HUB}, {_HUB}, 1 - {damping}D")
    return edge_transitions.union(teleport_transitions).union(hub_self_loop)


def compute_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return each ``node`` with its PageRank ``score`` (stationary probability), accurate to within ``tolerance``.

    The random walk follows an edge, chosen by its positive ``weight``, with probability ``damping``; otherwise, and
    always from a dangling node, it teleports to a random node. Two optimisations give one join per iteration and
    few iterations. Teleports pass through a virtual hub node, which avoids a global sum per iteration. Self-loops,
    the slowest part to converge, are removed: the iterations compute how often a node is entered, and that is
    multiplied by the expected steps per visit.
    """
    if not (0 < damping < 1 and 1e-9 <= tolerance < 1):
        raise ValueError(
            "damping must lie between 0 and 1, and tolerance between 1e-9 and 1"
        )
    with ScratchSpace() as scratch:
        weighted_edges = scratch.store(
            edges.select("source", "target", F.col("weight").cast("double")), "links"
        ).frame
        nodes = scratch.store(
            _compute_self_loop_stats(weighted_edges, damping), "nodes"
        )
        if nodes.size.rows == 0:
            return edges.selectExpr("source AS node", "0D AS score").filter("false")
        transitions = scratch.store(
            _compute_transition_probabilities(weighted_edges, nodes, damping), "chances"
        )

        def propagate_ranks(state: DataFrame) -> DataFrame:
            return _group_by_target(
                _join_source_state(transitions, state, nodes.size)
            ).agg(
                F.expr("sum(entries * chance) AS entries"),
                F.expr("sum(entries) FILTER (WHERE source = target) AS before"),
            )

        # If no value changed by more than a fraction f of a node's inflow from the hub, then every value is within f
        # of the fixed point for that inflow, and within 2f / (1 - f) once the scores are normalised to sum to 1.
        inflow = f"{damping / nodes.size.rows}D * max(if(node = {_HUB}, before, 0))"
        max_delta = f"max(if(node = {_HUB}, 0, abs(entries - before)))"
        converged = F.expr(f"{max_delta} <= {tolerance / (2 + tolerance)}D * {inflow}")
        initial_state = transitions.frame.filter(f"source = {_HUB}").selectExpr(
            "target AS node", "chance AS entries"
        )
        final_state = _iterate_until_converged(
            scratch, initial_state, propagate_ranks, converged
        ).join(nodes.for_join(), "node")
        raw_scores = store(
            final_state.selectExpr("node", "entries * stay AS turns"),
            "scores",
            total=F.sum("turns"),
        )
    return raw_scores.frame.select(
        "node", (F.col("turns") / raw_scores.measured["total"]).alias("score")
    )


def shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return each ``node`` reachable from ``start_nodes``, with its minimum ``cost`` and fewest ``legs`` at that cost.

    Costs must be non-negative integers. Each iteration extends only the paths that the previous one improved.
    """
    # A zero-cost self-loop carries each node's current best path into the next iteration.
    edges_sql = "stack(2, source, target, bigint(cost), 1, target, target, 0L, 0) AS (source, target, price, leg)"
    edges_with_loops = (
        edges.selectExpr(edges_sql)
        .union(start_nodes.selectExpr("node", "node", "0L", "0"))
        .distinct()
    )
    with ScratchSpace() as scratch:
        graph = scratch.store(
            edges_with_loops,
            "moves",
            nodes=F.count_if(F.col("leg") == 0),
            cheapest=F.min("price"),
        )
        if (graph.measured["cheapest"] or 0) < 0:
            raise ValueError("link costs must not be negative")

        def relax_edges(state: DataFrame) -> DataFrame:
            return (
                _group_by_target(
                    _join_source_state(
                        graph, state, Size(graph.measured["nodes"])
                    ).filter("improved OR leg = 0")
                )
                .agg(
                    F.expr(
                        "min(struct(cost + price AS cost, legs + leg AS legs, leg))"
                    ).alias("best")
                )
                .selectExpr(
                    "node", "best.cost", "best.legs", "best.leg > 0 AS improved"
                )
            )

        initial_state = start_nodes.selectExpr(
            "node", "0L AS cost", "0 AS legs", "true AS improved"
        )
        return store(
            _iterate_until_converged(
                scratch, initial_state, relax_edges, F.count_if("improved") == 0
            ).drop("improved"),
            "paths",
        ).frame


def _symmetrize_with_self_loops(edges: DataFrame) -> DataFrame:
    """Return the edges between distinct nodes in both directions, plus a self-loop on each of their endpoints."""
    edges_sql = "stack(4, source, target, target, source, source, source, target, target) AS (source, target)"
    return edges.filter("source != target").selectExpr(edges_sql).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column to ``nodes`` that identifies the connected component of each ``node``.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): every node is merged into the node with the
    lowest hash within a few hops, with a new seed for each pass. Each pass is expected to remove a constant
    fraction of the nodes, so even a long chain takes only logarithmically many passes.
    """
    labelled = nodes.withColumn("component", F.col("node"))
    seeds = count()
    with ScratchSpace() as scratch:
        remaining = scratch.store(_symmetrize_with_self_loops(edges), "links")
        while remaining.size.rows:
            min_hash_leader = F.expr(
                f"min_by(leader, xxhash64({next(seeds)}, leader)) AS leader"
            )
            candidates = remaining.frame.filter("source = target").selectExpr(
                "source AS node", "source AS leader"
            )
            for _ in range(_HOPS_PER_CONTRACTION):
                candidates = _group_by_target(
                    _join_source_state(remaining, candidates, remaining.size)
                ).agg(min_hash_leader)
            leaders = scratch.store(candidates, "leaders").for_join()
            labelled = (
                labelled.join(leaders.toDF("component", "leader"), "component", "left")
                .withColumn("component", F.coalesce("leader", "component"))
                .drop("leader")
            )
            contracted = (
                remaining.frame.join(leaders.toDF("source", "new_source"), "source")
                .join(leaders.toDF("target", "new_target"), "target")
                .selectExpr("new_source AS source", "new_target AS target")
            )
            remaining = scratch.store(_symmetrize_with_self_loops(contracted), "links")
        return store(labelled.select(*nodes.columns, "component"), "components").frame
