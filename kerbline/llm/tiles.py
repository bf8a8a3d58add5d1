"""All-pairs comparison within groups of any size, without materialising pairs or loading a whole group in one task.

Each group is split into *blocks* of bounded load, and a task processes one *tile* of one or two blocks at a time.
Every block is first compared with the group's smallest id, its *anchor*. Members connected to the anchor form the
*core* and need no comparison with each other, so a group of near-duplicates takes linear time. Only the non-core
members (``strays`` and ``stray_blocks`` in the aggregates) are then compared with every block. An anchor that turns
out to be an outlier is replaced before that step.

Members have the columns ``group``, ``id`` and ``load``. The data to compare is kept in a separate payload table keyed
by ``id``, and is joined only to the members that are assigned to a tile.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.groups import SaltedTotals, group_totals, join_totals
from kerbline.llm.tasks import Batches, Columns, map_partitions
from kerbline.operators.grouping import first_per_group
from kerbline.storage.workspace import ScratchSpace, get_narrow_file_count

# Returns a mask of the candidate rows that are similar to a given row. Rows are identified by their index in a batch.
SimilarityPredicate = Callable[[int, np.ndarray], np.ndarray]

_TILE_KEYS = ("group", "low_block", "high_block")
_CHUNK_BYTES = 1 << 20


def _hash_to_block(block_count_column: str) -> Column:
    return F.pmod(F.xxhash64("id", "group"), F.col(block_count_column))


def _with_anchors(members: DataFrame, groups: SaltedTotals) -> DataFrame:
    """Hash-partition the members of ``groups`` into their ``blocks`` and replicate the ``anchor`` to every block."""
    non_anchors = (
        groups.join(members, ["group"], "id")
        .filter("id != anchor")
        .withColumn("block", _hash_to_block("blocks"))
    )
    explode_blocks_sql = "explode(sequence(0, blocks - 1)) AS block"
    anchors = groups.once("anchor").selectExpr(
        "*", "anchor AS id", "1 AS load", explode_blocks_sql
    )
    tile_columns = {
        "low_block": F.col("block"),
        "high_block": F.col("block"),
        "core": F.expr("id = anchor"),
    }
    return non_anchors.unionByName(anchors).withColumns(tile_columns)


def assign_anchor_tiles(
    scratch: ScratchSpace, members: DataFrame, block_load: int
) -> DataFrame:
    """Assign members to tiles of one block plus the ``anchor``, which is flagged as ``core``.

    Singleton groups are dropped. Groups with identical members, such as those produced by the different hash tables
    of a similarity search, are deduplicated.
    """
    fingerprint = {
        "size": F.count("*"),
        "anchor": F.min("id"),
        "digest": F.bit_xor(F.xxhash64("id")),
    }
    totals = group_totals(
        members, ["group"], "id", total=F.sum("load"), **fingerprint
    ).filter("size > 1")
    groups = (
        first_per_group(totals, list(fingerprint), ["group"])
        .withColumn(
            "blocks", F.least(F.ceil(F.col("total") / block_load), F.col("size") - 1)
        )
        .drop("size", "digest", "total")
    )
    return _with_anchors(members, SaltedTotals(scratch, groups))


def assign_pairwise_tiles(
    scratch: ScratchSpace, members: DataFrame, block_load: int
) -> DataFrame:
    """Assign members to one tile per pair of blocks in which at least one block holds non-core members.

    Each non-core block also forms a tile on its own.
    """

    def count_blocks(condition: str) -> Column:
        return F.expr(
            f"least(ceil(sum(if({condition}, load, 0)) / {block_load}), count_if({condition}))"
        )

    totals = group_totals(
        members,
        ["group"],
        "id",
        stray_blocks=count_blocks("NOT core"),
        core_blocks=count_blocks("core"),
    )
    core_block = F.col("stray_blocks") + _hash_to_block("core_blocks")
    return (
        join_totals(
            scratch, members, totals.filter("stray_blocks > 0"), ["group"], "id"
        )
        .withColumn(
            "block",
            F.when(F.col("core"), core_block).otherwise(_hash_to_block("stray_blocks")),
        )
        .withColumn(
            "partner",
            F.expr("explode(sequence(0, stray_blocks + if(core, 0, core_blocks) - 1))"),
        )
        .withColumns(
            {
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .drop("partner", "stray_blocks", "core_blocks")
    )


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    keys = np.stack([batch[name].to_numpy() for name in _TILE_KEYS])
    return np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])


def _rebatch_by_tile(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows into chunks of about a megabyte that end on tile boundaries."""
    remainder: list[pa.RecordBatch] = []
    for batch in batches:
        rows_per_chunk = max(batch.num_rows * _CHUNK_BYTES // batch.nbytes, 1)
        for start in range(0, batch.num_rows, rows_per_chunk):
            chunk = pa.concat_batches([*remainder, batch.slice(start, rows_per_chunk)])
            last_tile_start = _tile_starts(chunk)[-1]
            if last_tile_start:
                yield chunk.slice(0, last_tile_start)
            remainder = [chunk.slice(last_tile_start)]
    yield from remainder


def map_tiles(
    assignments: DataFrame,
    payloads: DataFrame,
    process_tiles: Callable[[pa.RecordBatch, list[np.ndarray]], Columns],
    schema: str,
) -> DataFrame:
    """Join tile assignments to payloads and call ``process_tiles`` with each batch and the row indices of its tiles."""

    def process_partition(batches: Batches) -> Iterator[Columns]:
        for batch in _rebatch_by_tile(batches):
            yield process_tiles(
                batch, np.split(np.arange(batch.num_rows), _tile_starts(batch)[1:])
            )

    joined = assignments.hint("merge").join(payloads, "id")
    results = map_partitions(
        joined.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "id"),
        process_partition,
        schema,
    )
    # Tiles are processed at full parallelism; only their small results are repartitioned for writing.
    return results.repartition(get_narrow_file_count(assignments.sparkSession))


def _flood_fill(
    tile: np.ndarray, is_core: np.ndarray, is_similar: SimilarityPredicate
) -> Iterator[list[int]]:
    """Yield a tile's connected components by breadth-first search. A row already reached is no longer a candidate."""
    component = tile[is_core[tile]].tolist()
    unvisited = tile[~is_core[tile]]
    while component or len(unvisited):
        if not component:
            component = [unvisited[0]]
            unvisited = unvisited[1:]
        cursor = 0
        while cursor < len(component) and len(unvisited):
            is_match = is_similar(component[cursor], unvisited)
            component += unvisited[is_match].tolist()
            unvisited = unvisited[~is_match]
            cursor += 1
        yield component
        component = []


def _find_tile_roots(
    assignments: DataFrame,
    payloads: DataFrame,
    build_predicate: Callable[[pa.RecordBatch], SimilarityPredicate],
) -> DataFrame:
    """Label each member with the ``root`` of its connected component within its tile, preferring a core id."""
    passthrough = assignments.drop("block", "low_block", "high_block", "core").columns

    def label_components(batch: pa.RecordBatch, tiles: list[np.ndarray]) -> Columns:
        ids = batch["id"].to_numpy()
        is_core = batch["core"].to_numpy(False)
        is_similar = build_predicate(batch)
        roots = ids.copy()
        for tile in tiles:
            for component in _flood_fill(tile, is_core, is_similar):
                roots[component] = ids[component[0]]
        return {**{name: batch[name] for name in passthrough}, "root": roots}

    return map_tiles(
        assignments,
        payloads,
        label_components,
        ", ".join(f"`{name}` long" for name in [*passthrough, "root"]),
    )


def _select_better_anchors(roots: DataFrame) -> DataFrame:
    """Return totals and a new anchor for groups where another root has over twice the anchor's members per block."""
    component_sizes = roots.groupBy("group", "anchor", "blocks", "root").count()
    new_anchors = (
        component_sizes.groupBy("group", "blocks")
        .agg(
            F.expr("max(if(root = anchor, count / blocks, 0)) AS gathered"),
            F.expr("max(struct(count, root)) FILTER (WHERE root != anchor) AS rival"),
        )
        .filter("rival.count > 2 * gathered")
        .selectExpr("group", "rival.root AS anchor", "blocks")
    )
    return group_totals(roots, ["group"], "id").join(new_anchors, "group")


def find_edges_within_groups(
    scratch: ScratchSpace,
    members: DataFrame,
    payloads: DataFrame,
    build_predicate: Callable[[pa.RecordBatch], SimilarityPredicate],
    block_load: int,
) -> DataFrame:
    """Return edges that form the same connected components as all similar pairs within the groups.

    ``build_predicate`` takes a batch of payloads and returns a similarity predicate for its rows, which must be symmetric.
    """
    anchor_roots = _find_tile_roots(
        assign_anchor_tiles(scratch, members, block_load), payloads, build_predicate
    )
    first_pass = scratch.store(
        anchor_roots, "roots", strays=F.expr("count_if(blocks > 1 AND root != anchor)")
    )
    edges = first_pass.frame.select("id", "root")
    if first_pass.measured["strays"]:
        multi_block_members = first_pass.frame.filter("blocks > 1")
        if new_anchors := SaltedTotals(
            scratch, _select_better_anchors(multi_block_members)
        ):
            reassigned = _with_anchors(
                multi_block_members.select("group", "id", "load").distinct(),
                new_anchors,
            )
            second_pass = scratch.store(
                _find_tile_roots(reassigned, payloads, build_predicate), "roots"
            ).frame
            multi_block_members = new_anchors.join(
                multi_block_members, ["group"], "id", "anti"
            ).unionByName(second_pass)
            edges = edges.union(second_pass.select("id", "root"))
        multi_block_members = multi_block_members.selectExpr(
            "group", "id", "load", "root = anchor AS core"
        ).distinct()
        pairwise_roots = _find_tile_roots(
            assign_pairwise_tiles(scratch, multi_block_members, block_load),
            payloads,
            build_predicate,
        )
        edges = edges.union(pairwise_roots.select("id", "root"))
    return edges.filter("id != root")
