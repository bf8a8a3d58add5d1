"""Find near-duplicate vectors using random-hyperplane LSH (Charikar, 2002), exact cosines and connected components."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import as_matrix, to_list_column, mix64
from kerbline.llm.groups import group_totals, join_totals, connected_components
from kerbline.llm.tasks import Batches, Columns, map_partitions
from kerbline.llm.tiles import (
    SimilarityPredicate,
    assign_anchor_tiles,
    find_edges_within_groups,
    map_tiles,
    assign_pairwise_tiles,
)
from kerbline.operators.grouping import first_per_group
from kerbline.operators.joins import join_spread
from kerbline.storage.workspace import ScratchSpace, store_narrow

_VECTORS_PER_BLOCK = 256
_MATMUL_BATCH_SIZE = 1024
# Extra key bits beyond those needed for one bucket per vector, to make random collisions rare.
_SPARE_BITS = 6


def _normalise_vectors(rows: pa.RecordBatch) -> np.ndarray:
    """L2-normalise the vectors, scaling by the largest absolute component first to avoid overflow and underflow."""
    vectors = as_matrix(rows["embedding"]).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@dataclass(frozen=True)
class SignTables:
    """Locality-sensitive hash (LSH) tables keyed by the signs of ``bits`` random projections of a vector."""

    bits: int
    tables: int
    seed: int

    @classmethod
    def sized_for(
        cls, num_vectors: int, min_cosine: float, miss_rate: float, seed: int
    ) -> "SignTables":
        """Scale the key length with the data to keep buckets small, and the table count to maintain recall."""
        bits = num_vectors.bit_length() + _SPARE_BITS
        collision_prob = (1 - math.acos(min_cosine) / math.pi) ** bits
        return cls(
            bits, math.ceil(math.log(miss_rate) / math.log1p(-collision_prob)), seed
        )

    def keys(self, batches: Batches) -> Iterator[Columns]:
        """Yield each vector's bucket key in every table. Vectors with a different ``scope`` never share a key."""
        for batch in batches:
            # Sample hyperplanes dimension by dimension, so a vector's keys do not depend on other vectors' lengths.
            max_dim = batch["embedding"].value_lengths().to_numpy().max()
            planes = np.random.default_rng(self.seed).standard_normal(
                (max_dim, self.tables * self.bits)
            )
            for start in range(0, batch.num_rows, _MATMUL_BATCH_SIZE):
                rows = batch.slice(start, _MATMUL_BATCH_SIZE)
                unit_vectors = _normalise_vectors(rows)
                signs = (unit_vectors @ planes[: unit_vectors.shape[1]] > 0).reshape(
                    -1, self.tables, self.bits
                )
                codes = (signs @ (1 << np.arange(self.bits))) * self.tables + np.arange(
                    self.tables
                )
                keys = (
                    mix64(codes.view(np.uint64)).view(np.int64)
                    ^ rows["scope"].to_numpy()[:, None]
                )
                yield {"id": rows["id"], "keys": to_list_column(keys)}


def _find_components(
    scratch: ScratchSpace, distinct_df: DataFrame, tables: SignTables, min_cosine: float
) -> DataFrame:
    """Return each ``id`` that has an edge, with the minimum id of its connected component as ``group``."""

    def build_cosine_predicate(rows: pa.RecordBatch) -> SimilarityPredicate:
        unit_vectors = _normalise_vectors(rows)
        scopes = rows["scope"].to_numpy()
        return lambda i, candidates: (
            unit_vectors[candidates] @ unit_vectors[i] >= min_cosine
        ) & (scopes[candidates] == scopes[i])

    vectors = distinct_df.select("id", "scope", "embedding")
    keys = map_partitions(vectors, tables.keys, "id long, keys array<long>")
    buckets = keys.selectExpr("explode(keys) AS group", "id", "1 AS load")
    edges = find_edges_within_groups(
        scratch, buckets, vectors, build_cosine_predicate, _VECTORS_PER_BLOCK
    )
    members_sql = "stack(2, component, node, component, component) AS (group, id)"
    return connected_components(scratch, edges).frame.selectExpr(members_sql).distinct()


def _count_neighbours(
    scratch: ScratchSpace,
    components: DataFrame,
    distinct_df: DataFrame,
    min_cosine: float,
) -> DataFrame:
    """Return the ``group`` and ``neighbours`` count of each linked ``id``, including itself and its exact duplicates.

    Neighbours have a cosine similarity of at least ``min_cosine``. Vectors within half the threshold angle of their
    component's anchor are all neighbours of each other, so this core is counted without pairwise comparisons.
    """
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-12

    def mark_core(rows: pa.RecordBatch, tiles: list[np.ndarray]) -> Columns:
        unit_vectors = _normalise_vectors(rows)
        anchors = np.repeat([tile[0] for tile in tiles], [len(tile) for tile in tiles])
        is_core = (
            np.einsum("ij,ij->i", unit_vectors, unit_vectors[anchors])
            >= half_angle_cosine
        )
        return {
            "group": rows["group"],
            "id": rows["id"],
            "copies": rows["copies"],
            "core": is_core,
        }

    def count_tile_neighbours(rows: pa.RecordBatch, tiles: list[np.ndarray]) -> Columns:
        unit_vectors = _normalise_vectors(rows)
        copies = rows["copies"].to_numpy()
        block, low, high = (
            rows[name].to_numpy() for name in ("block", "low_block", "high_block")
        )
        neighbours = np.zeros(rows.num_rows, np.int64)
        for tile in tiles:
            left = tile[block[tile] == low[tile]]
            right = tile[block[tile] == high[tile]]
            adjacency = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
            neighbours[left], neighbours[right] = (
                adjacency @ copies[right],
                copies[left] @ adjacency,
            )
        return {"group": rows["group"], "id": rows["id"], "neighbours": neighbours}

    payloads = distinct_df.select("id", "copies", "embedding")
    anchor_tiles = assign_anchor_tiles(
        scratch, components.withColumn("load", F.lit(1)), _VECTORS_PER_BLOCK
    )
    core_flags = map_tiles(
        anchor_tiles,
        payloads,
        mark_core,
        "group long, id long, copies long, core boolean",
    )
    core_flags = scratch.store_narrow(core_flags.distinct(), "cores").frame
    pairwise_tiles = assign_pairwise_tiles(
        scratch,
        core_flags.selectExpr("group", "id", "core", "1 AS load"),
        _VECTORS_PER_BLOCK,
    )
    pairwise_counts = map_tiles(
        pairwise_tiles,
        payloads,
        count_tile_neighbours,
        "group long, id long, neighbours long",
    )
    core_members = core_flags.filter("core")
    core_sizes = group_totals(core_members, ["group"], "id", neighbours=F.sum("copies"))
    core_counts = join_totals(
        scratch, core_members, core_sizes, ["group"], "id"
    ).select(pairwise_counts.columns)
    return (
        pairwise_counts.union(core_counts)
        .groupBy("group", "id")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    """Return one ``embedding`` per ``id``, with a hash of label and length as ``scope`` (null for invalid vectors)."""
    is_valid_sql = """label IS NOT NULL AND exists(embedding, x -> x != 0)
                    AND forall(embedding, x -> abs(x) < double('inf'))"""
    scoped_df = vectors.filter("vec_id IS NOT NULL").selectExpr(
        "bigint(vec_id) AS id",
        "label",
        "embedding",
        f"if({is_valid_sql}, xxhash64(label, size(embedding)), NULL) scope",
    )
    return first_per_group(
        scoped_df, ["id"], [F.isnull("scope"), "label", "embedding"]
    ).drop("label")


def find_similar_vectors(
    vectors: DataFrame, min_cosine: float = 0.98, miss_rate: float = 1e-5, seed: int = 0
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each.

    ``n_links`` counts direct neighbours, ``component_id`` is the minimum id in the connected component, and ``kept``
    flags the vector with that id.

    Input rows have a ``vec_id``, an ``embedding`` and a ``label``. Two vectors are linked if their labels and lengths
    are equal and their double-precision cosine similarity is at least ``min_cosine``. A pair exactly at the threshold
    is missed with a probability of at most ``miss_rate``. Identical vectors are deduplicated before the search.

    Vectors that are null, empty or zero, or have a null label or a null or non-finite component, are never linked.
    Rows with a null id are also unlinked, and are kept with a null ``component_id``. Rows sharing an id are
    deduplicated to the first in sort order, preferring valid vectors. Empty input produces an empty result.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1):
        raise ValueError("cosine and miss_rate must lie between 0 and 1")
    with ScratchSpace() as scratch:
        deduplicated_df = scratch.store(_deduplicate_by_id(vectors), "vectors").frame
        digest_keys = ["scope", "digest_a", "digest_b"]
        valid_df = deduplicated_df.filter("scope IS NOT NULL").selectExpr(
            "*", "xxhash64(embedding) AS digest_a", "xxhash64(1, embedding) AS digest_b"
        )
        duplicate_groups = group_totals(
            valid_df, digest_keys, "id", first=F.min("id"), size=F.count("*")
        ).filter("size > 1")
        canonicalised = join_totals(
            scratch, valid_df, duplicate_groups, digest_keys, "id", "left"
        ).selectExpr(
            "id",
            "scope",
            "embedding",
            "coalesce(first, id) AS original",
            "coalesce(size, 1) AS copies",
        )
        canonicalised = scratch.store(
            canonicalised, "classed", originals=F.expr("count_if(id = original)")
        )
        distinct_df = canonicalised.frame.filter("id = original")

        tables = SignTables.sized_for(
            canonicalised.measured["originals"], min_cosine, miss_rate, seed
        )
        counts = _count_neighbours(
            scratch,
            _find_components(scratch, distinct_df, tables, min_cosine),
            distinct_df,
            min_cosine,
        )
        counts = scratch.store_narrow(
            counts.withColumnRenamed("id", "original"), "link-counts"
        )

        clustered_df = join_spread(
            canonicalised.frame, counts.frame, counts.size, ["original"], "id", "left"
        ).selectExpr(
            "id AS vec_id",
            "coalesce(neighbours, copies) - 1 AS n_links",
            "coalesce(group, original) AS component_id",
        )
        invalid_df = (
            deduplicated_df.filter("scope IS NULL")
            .select("id")
            .union(vectors.filter("vec_id IS NULL").select("vec_id"))
        )
        result_df = clustered_df.union(
            invalid_df.selectExpr("id", "0L", "id AS component_id")
        )
        return store_narrow(
            result_df.withColumn("kept", F.expr("vec_id <=> component_id")),
            "similar-vectors",
        ).frame
