import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbline.llm.groups import group_totals, join_totals, connected_components
from kerbline.llm.tiles import assign_anchor_tiles, find_edges_within_groups
from kerbline.storage.workspace import ScratchSpace
from tests.llm.support import reference_components
from tests.support import frame


def test_connected_components_of_path_star_and_random_graphs(spark, without_broadcasts):
    rng = random.Random(1)
    shuffled = rng.sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled, shuffled[1:]),
        *((999, leaf) for leaf in range(900, 990)),
    ]
    edges += [(rng.randint(-200, -1), rng.randint(-200, -1)) for _ in range(120)] + [
        (2000, 2000)
    ]
    expected = reference_components({node for edge in edges for node in edge}, edges)
    with ScratchSpace() as scratch:
        result = connected_components(
            scratch, frame(spark, [*edges, *edges, (None, 1)], "a long, b long")
        ).frame.collect()
    assert sorted(result) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_join_totals_distributes_skewed_key_across_partitions(
    spark, without_broadcasts, without_adaptive_execution
):
    df = spark.range(40_000).selectExpr("if(id % 2 = 0, 7, -id) AS key", "id")
    with ScratchSpace() as scratch:
        joined = join_totals(
            scratch,
            df,
            group_totals(df, ["key"], "id", size=F.count("*")),
            ["key"],
            "id",
        )
        partition_counts = (
            joined.filter("size = if(key = 7, 20000, 1)")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(row["count"] for row in partition_counts)
        == 40_000
        > 4 * max(row["count"] for row in partition_counts)
    )


def test_skewed_group_is_split_into_small_tiles_with_minimal_replication(spark):
    members = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS group", "id", "1 AS load"
    )
    with ScratchSpace() as scratch:
        sizes = [
            row["count"]
            for row in assign_anchor_tiles(scratch, members, 100)
            .groupBy("low_block")
            .count()
            .collect()
        ]
    assert max(sizes) < 150 and sum(sizes) == 9999 + len(sizes)


@pytest.mark.parametrize("block_load", [7, 1000])
def test_tiled_comparison_yields_same_components_as_all_pairs(spark, block_load):
    rng = random.Random(2)
    values = {node: rng.randrange(400) for node in range(150)}
    members = [
        (group, node, 1) for node in values for group in (node % 2, 2 + node % 3)
    ]

    def make_distance_matcher(rows):
        tile_values = rows["value"].to_numpy()
        return (
            lambda i, candidates: np.abs(tile_values[candidates] - tile_values[i]) <= 3
        )

    pairs = [
        (a, b)
        for g, a, _ in members
        for h, b, _ in members
        if g == h and abs(values[a] - values[b]) <= 3
    ]
    tables = frame(spark, members, "group long, id long, load int"), frame(
        spark, values.items(), "id long, value long"
    )
    with ScratchSpace() as scratch:
        edges = find_edges_within_groups(
            scratch, *tables, make_distance_matcher, block_load
        ).collect()
    assert reference_components(values, edges) == reference_components(values, pairs)


@pytest.mark.parametrize("outsider", [0, 777], ids=["first id", "another id"])
def test_near_duplicates_with_one_outlier_scale_linearly(spark, outsider):
    rows_processed = spark.sparkContext.accumulator(0)

    def make_kind_matcher(rows):
        rows_processed.add(rows.num_rows)
        kinds = rows["kind"].to_numpy()
        return lambda i, candidates: kinds[candidates] == kinds[i]

    members = spark.range(5000).selectExpr("0L AS group", "id", "1 AS load")
    payloads = spark.range(5000).selectExpr("id", f"int(id = {outsider}) AS kind")
    with ScratchSpace() as scratch:
        edges = find_edges_within_groups(
            scratch, members, payloads, make_kind_matcher, 50
        ).collect()
    assert len(set(reference_components(range(5000), edges).values())) == 2
    assert rows_processed.value < 4 * 5000
