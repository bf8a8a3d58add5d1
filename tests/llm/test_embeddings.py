import math

import numpy as np
import pytest

from kerbline.llm import embeddings, queries
from kerbline.llm.embeddings import SignTables, find_similar_vectors
from tests.llm.support import make_corpus, read_sample_rows, reference_components
from tests.support import assert_same_rows, data_folder

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def brute_force_dedup(rows: list[tuple]) -> list[tuple]:
    unit_vectors = [
        (vec_id, np.array(vector) / math.hypot(*vector), (label, len(vector)))
        for vec_id, vector, label in rows
        if label is not None
        and vector
        and None not in vector
        and any(vector)
        and all(map(math.isfinite, vector))
    ]
    edges = [
        (a, b)
        for a, u, key_a in unit_vectors
        for b, v, key_b in unit_vectors
        if a != b and key_a == key_b and u @ v >= 0.98
    ]
    components = reference_components((row[0] for row in rows), edges)
    return [
        (n, sum(a == n for a, _ in edges), component, n == component)
        for n, component in components.items()
    ]


def test_sample_vectors_match_brute_force(spark):
    rows = [tuple(row.values()) for row in read_sample_rows("embeddings")]
    assert_same_rows(
        queries.embedding_duplicates(spark, data_folder("sf0.01")),
        brute_force_dedup(rows),
    )


def test_clusters_chains_duplicates_and_invalid_vectors_match_brute_force(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(embeddings, "_VECTORS_PER_BLOCK", 16)
    rng = np.random.default_rng(0)
    centre = rng.standard_normal(16)
    cluster = [
        (centre + stddev * rng.standard_normal(16)).tolist()
        for stddev in [0.02] * 60 + [0.15] * 60
    ]
    chain = [
        [math.cos(step * 0.15), math.sin(step * 0.15)] for step in rng.permutation(20)
    ]
    scaled = [
        [1e200, 1e200, 0.0],
        [1e-200, 1e-200, 0.0],
        [1.0, 1.0, 0.0],
        [-1.0, -1.0, 0.0],
        [1.0, 1.0, 0.0, 0.0],
    ]
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [1.0, math.inf]] * 2
    labelled = [
        (vector, 1)
        for vector in [*cluster, *cluster[55:65] * 3, *chain, *scaled, *invalid]
    ]
    labelled += [
        (cluster[0], 2),
        (cluster[0], 2),
        (cluster[0], None),
        (cluster[0], None),
    ]
    rows = [(vec_id, *rest) for vec_id, rest in enumerate(labelled, -5)]
    assert_same_rows(
        find_similar_vectors(make_corpus(spark, rows, VECTOR_SCHEMA)),
        brute_force_dedup(rows),
    )


def test_null_and_duplicate_ids(spark):
    unit_x, unit_y = [1.0, 0.0], [0.0, 1.0]
    rows = [
        (1, unit_x, 0),
        (1, unit_x, 0),
        (2, unit_x, 0),
        (None, unit_x, 0),
        (3, unit_x, 0),
        (3, unit_y, 0),
        (3, None, 0),
    ]
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (None, 0, None, True),
        (3, 0, 3, True),
    ]
    assert_same_rows(
        find_similar_vectors(make_corpus(spark, rows, VECTOR_SCHEMA)), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(make_corpus(spark, [], VECTOR_SCHEMA)).collect() == []


@pytest.mark.parametrize("vectors", [10, 10**6, 10**11])
def test_lsh_false_negative_rate_is_bounded_at_every_scale(vectors):
    lsh = SignTables.sized_for(vectors, 0.98, 1e-5, seed=0)
    assert 2**lsh.bits > 32 * vectors
    assert (1 - (1 - math.acos(0.98) / math.pi) ** lsh.bits) ** lsh.tables <= 1e-5
