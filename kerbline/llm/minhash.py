"""Near-duplicate detection using MinHash LSH, odd sketches and exact verification.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) flips one bit per MinHash value. Values shared by two documents
cancel in the XOR of their sketches, leaving only the few that differ, so a 64-byte sketch estimates high
similarities almost as accurately as the 1 KB signature. Candidate pairs are filtered using sketches alone, and
texts are re-read only for the remaining candidates.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import (
    as_matrix,
    factorise,
    to_list_column,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
)
from kerbline.llm.groups import group_totals, join_totals, connected_components
from kerbline.llm.tasks import Columns, map_texts
from kerbline.llm.tiles import SimilarityPredicate, find_edges_within_groups
from kerbline.llm.words import SPLIT_ON_WHITESPACE, Words
from kerbline.operators.joins import Size, for_join
from kerbline.storage.workspace import ScratchSpace, store_narrow

NUM_PERMUTATIONS = 256
SKETCH_BITS = 512

_SKETCHES_PER_BLOCK = 256
# Approximate shingle limit per block. The minimum load per text also bounds the block's row count.
_SHINGLES_PER_BLOCK = 1 << 17
_MIN_TEXT_LOAD = 1 << 10
# Prune a pair when its sketch estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 6


def minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each set's MinHash signature over ``NUM_PERMUTATIONS`` permutations. Empty sets get all zeros."""
    non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][non_empty]
    elements = shingles.astype(np.uint32) | np.uint32(1)
    multipliers = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    permuted = np.empty_like(elements)
    min_hashes = np.empty((NUM_PERMUTATIONS, len(starts)), np.uint32)
    for multiplier, row in zip(multipliers, min_hashes):
        np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), starts, out=row
        )
    signatures = np.zeros((len(non_empty), NUM_PERMUTATIONS), np.uint64)
    signatures[non_empty] = mix64(
        min_hashes.T.astype(np.uint64) * np.uint64(NUM_PERMUTATIONS)
        + np.arange(NUM_PERMUTATIONS, dtype=np.uint64)
    )
    return signatures


def odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Build an odd sketch per signature, packed as uint64. A bit is set if an odd number of values hash to it."""
    bits = (signatures % np.uint64(SKETCH_BITS)).astype(
        np.int64
    ) + SKETCH_BITS * np.arange(len(signatures))[:, None]
    parities = np.bincount(bits.ravel(), minlength=SKETCH_BITS * len(signatures)) & 1
    return (
        np.packbits(parities)
        .view(np.uint64)
        .reshape(len(signatures), SKETCH_BITS // 64)
    )


def estimate_similarity(
    left_sketches: np.ndarray, right_sketches: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity from the popcount of the XOR of two sketches."""
    odd_fraction = (
        np.bitwise_count(left_sketches ^ right_sketches).sum(axis=-1) / SKETCH_BITS
    )
    return 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(
        np.maximum(1 - 2 * odd_fraction, math.exp(-4 * NUM_PERMUTATIONS / SKETCH_BITS))
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. ``miss_rate`` bounds the probability that
    a pair exactly at the threshold shares no LSH band; false negatives are far rarer for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingle_words must be positive, percent in (0, 100] and miss_rate in (0, 1)"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return the most selective LSH band count and band size that satisfy ``miss_rate``."""
        for band_size in range(NUM_PERMUTATIONS, 0, -1):
            for num_bands in range(1, NUM_PERMUTATIONS // band_size + 1):
                if (
                    1 - (self.percent / 100) ** band_size
                ) ** num_bands <= self.miss_rate:
                    return num_bands, band_size
        raise ValueError(
            f"{NUM_PERMUTATIONS} samples cannot reach this miss_rate at so low a similarity"
        )

    def describe(self, texts: pa.Array) -> Columns:
        """Compute each text's distinct shingle count, 128-bit shingle set digest, LSH band keys and odd sketch."""
        shingles, offsets = Words(texts, SPLIT_ON_WHITESPACE).shingle_sets(
            self.shingle_words
        )
        signatures = minhash_signatures(shingles, offsets)
        num_bands, band_size = self.banding()
        band_keys = (
            signatures[:, : num_bands * band_size]
            .reshape(len(texts), num_bands, band_size)
            .sum(axis=2)
        )
        return {
            "n_shingles": np.diff(offsets),
            "digest_a": row_sums(shingles, offsets).view(np.int64),
            "digest_b": row_sums(mix64(shingles), offsets).view(np.int64),
            "bands": to_list_column(band_keys.view(np.int64)),
            "sketch": to_list_column(odd_sketches(signatures).view(np.int64)),
        }

    def by_sketch(self, rows: pa.RecordBatch) -> SimilarityPredicate:
        """Return a predicate that rejects only pairs whose sketch estimate is well below the threshold."""
        sketches = as_matrix(rows["sketch"]).view(np.uint64)
        threshold = self.percent / 100
        flips_per_bit = 2 * NUM_PERMUTATIONS * (1 - threshold) / SKETCH_BITS
        sampling_variance = threshold * (1 - threshold) / NUM_PERMUTATIONS
        sketch_variance = (
            SKETCH_BITS
            * (math.expm1(4 * flips_per_bit) - 4 * flips_per_bit)
            / (4 * NUM_PERMUTATIONS) ** 2
        )
        cutoff = threshold - _STANDARD_ERRORS * math.sqrt(
            sampling_variance + sketch_variance
        )
        return (
            lambda row_idx, candidates: estimate_similarity(
                sketches[row_idx], sketches[candidates]
            )
            >= cutoff
        )

    def by_full_set(self, rows: pa.RecordBatch) -> SimilarityPredicate:
        """Return a predicate that checks exact Jaccard similarity on full shingle sets, using integer arithmetic."""
        shingles, offsets = Words(rows["text"], SPLIT_ON_WHITESPACE).shingle_sets(
            self.shingle_words
        )
        uniques, codes = factorise(shingles)
        sizes = np.diff(offsets)
        last_seen_row = np.full(len(uniques), -1, np.int32)

        def is_similar(row_idx: int, candidates: np.ndarray) -> np.ndarray:
            last_seen_row[codes[offsets[row_idx] : offsets[row_idx + 1]]] = row_idx
            is_shared = (
                last_seen_row[
                    codes[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == row_idx
            )
            overlap = row_sums(
                is_shared.astype(np.int64), lengths_to_offsets(sizes[candidates])
            )
            return (overlap > 0) & (
                100 * overlap
                >= self.percent * (sizes[row_idx] + sizes[candidates] - overlap)
            )

        return is_similar


def _copies(scratch: ScratchSpace, signatures: DataFrame) -> DataFrame:
    """Map each exact duplicate's ``id`` to ``original``, the smallest id with the same shingle set."""
    digest_cols = ["digest_a", "digest_b"]
    digests = signatures.select("id", *digest_cols)
    groups = group_totals(
        digests, digest_cols, "id", original=F.min("id"), last=F.max("id")
    ).filter("original < last")
    return join_totals(scratch, digests, groups.drop("last"), digest_cols, "id").filter(
        "id != original"
    )


def _find_duplicate_edges(
    scratch: ScratchSpace,
    docs: DataFrame,
    signatures: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Return verified duplicate edges. Exact duplicates skip the LSH search and link directly to their original."""
    valid = signatures.filter(
        "doc_id IS NOT NULL AND n_shingles > 0"
    ).withColumnRenamed("doc_id", "id")
    exact_duplicates = scratch.store_narrow(_copies(scratch, valid), "copies")
    originals = valid.join(
        exact_duplicates.for_join(), ["id", "digest_a", "digest_b"], "anti"
    )
    originals = originals.select("id", "n_shingles", "bands", "sketch").distinct()
    originals = scratch.store_narrow(originals, "originals").frame

    buckets = originals.selectExpr("explode(bands) AS group", "id", "1 AS load")
    sketches = originals.select("id", "sketch")
    candidate_edges = find_edges_within_groups(
        scratch, buckets, sketches, config.by_sketch, _SKETCHES_PER_BLOCK
    )

    members_expr = "stack(2, component, node, component, component) AS (group, id)"
    clusters = (
        connected_components(scratch, candidate_edges)
        .frame.selectExpr(members_expr)
        .distinct()
    )
    loads = originals.select(
        "id", F.greatest("n_shingles", F.lit(_MIN_TEXT_LOAD)).alias("load")
    )
    candidates = scratch.store_narrow(clusters.join(loads, "id"), "suspects")
    texts = docs.selectExpr("doc_id AS id", "text").join(
        candidates.for_join(), "id", "semi"
    )
    texts = scratch.store(texts, "suspect-texts").frame
    verified_edges = find_edges_within_groups(
        scratch, candidates.frame, texts, config.by_full_set, _SHINGLES_PER_BLOCK
    )
    return verified_edges.union(exact_duplicates.frame.select("id", "original"))


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the smallest id in the document's connected component of near-duplicates.

    A text shorter than the shingle size counts as one shingle. Null texts and texts without words have no shingles
    and never match. Rows with a null id never match either, and are kept with a null component. Rows with the same
    id share a component, with edges from all of their texts. Texts are never truncated, and empty input produces
    empty output.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "n_shingles long, digest_a long, digest_b long, bands array<long>, sketch array<long>"
    with ScratchSpace() as scratch:
        signatures = scratch.store(
            map_texts(docs, config.describe, schema), "signatures"
        ).frame
        components = connected_components(
            scratch, _find_duplicate_edges(scratch, docs, signatures, config)
        )
        result = signatures.join(
            components.for_join(), F.expr("doc_id = node"), "left"
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component, doc_id) AS component_id",
            "component IS NULL AS kept",
        )
        return store_narrow(result, "near-duplicates").frame


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster and preserving all columns.

    For duplicate ids, keep one row whose text sorts first. Rows with a null id are always kept.
    """
    id_counts = (
        find_near_duplicates(docs, config)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    affected = store_narrow(
        id_counts.filter("NOT kept OR count > 1"),
        "affected",
        repeated=F.count_if("kept"),
    )
    deduplicated = docs.join(affected.for_join(), "doc_id", "anti")
    if num_duplicate_ids := affected.measured["repeated"]:
        duplicate_rows = docs.join(
            for_join(affected.frame.filter("kept"), Size(num_duplicate_ids)),
            "doc_id",
            "semi",
        )
        first_per_id = duplicate_rows.groupBy("doc_id").agg(
            F.expr("min_by(struct(*), struct(text)) AS row")
        )
        deduplicated = deduplicated.unionByName(first_per_id.select("row.*"))
    return deduplicated.to(docs.schema.toNullable())
