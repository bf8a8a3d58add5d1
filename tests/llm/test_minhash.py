from itertools import combinations

import numpy as np
import pytest

from kerbline.llm import minhash, queries
from kerbline.llm.arrays import mix64
from kerbline.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_random_text,
    replace_words,
    word_ngrams,
    read_sample_rows,
    reference_components,
    spaced_words,
)
from tests.support import assert_same_rows, data_folder, capture_explain


def brute_force_dedup(
    texts: dict[int, str | None], shingle_words: int, percent: int
) -> list[tuple]:
    shingles = {
        doc_id: set(map(hash, word_ngrams(spaced_words(text), shingle_words)))
        for doc_id, text in texts.items()
    }

    def is_similar(a: set, b: set) -> bool:
        overlap = (
            len(a & b)
            if 100 * min(len(a), len(b)) >= percent * max(len(a), len(b))
            else 0
        )
        return overlap > 0 and 100 * overlap >= percent * (len(a) + len(b) - overlap)

    components = reference_components(
        shingles,
        (
            pair
            for pair in combinations(shingles, 2)
            if is_similar(*map(shingles.get, pair))
        ),
    )
    return [
        (doc_id, len(shingles[doc_id]), component, doc_id == component)
        for doc_id, component in components.items()
    ]


def test_sample_documents_match_brute_force(spark):
    texts = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    assert_same_rows(
        queries.minhash_duplicates(spark, data_folder("sf0.01")),
        brute_force_dedup(texts, 3, 85),
    )


def test_near_threshold_clusters_across_blocks_match_brute_force(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(minhash, "_SKETCHES_PER_BLOCK", 16)
    monkeypatch.setattr(minhash, "_SHINGLES_PER_BLOCK", 16 << 10)
    base_text = make_random_text(1, 60)
    long_text = make_random_text(2, 60_000)
    boundary_words = make_random_text(3, 102).split()
    variants = [
        replace_words(
            base_text, {n % 60: f"x{n}", **({n * 7 % 60: "y"} if n % 2 else {})}
        )
        for n in range(120)
    ]
    at_threshold = [
        " ".join(boundary_words),
        " ".join(boundary_words[:87]),
        " ".join(boundary_words[16:]),
    ]
    short_texts = ["a b", "A\tB", "b a", "a b a b a b", "a b a b"]
    other_texts = [
        long_text,
        long_text + " more",
        *EDGE_CASE_TEXTS * 2,
        *[make_random_text(4, 9)] * 50,
    ]
    texts = dict(enumerate([*variants, *at_threshold, *short_texts, *other_texts], -9))
    expected = brute_force_dedup(texts, 3, 85)
    assert [row[2] for row in expected[120:123]] == [111, 111, 113]
    assert_same_rows(
        find_near_duplicates(
            make_corpus(spark, texts.items()), SimilarityConfig(3, 85)
        ),
        expected,
    )


def test_handles_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (make_random_text(seed, 50) for seed in range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (5, text_a),
        (5, text_b),
        (7, text_b),
        (None, text_a),
        (None, text_a),
    ]
    rows += [(8, text_c), (8, None), (9, None)]
    docs = make_corpus(spark, rows)
    components_df = find_near_duplicates(docs).select("doc_id", "component_id", "kept")
    assert_same_rows(
        components_df, [(n, {5: 1, 7: 1}.get(n, n), n not in (5, 7)) for n, _ in rows]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id", "text"),
        [(1, text_a), (None, text_a), (None, text_a), (8, None), (9, None)],
    )


def test_documents_with_unique_ids_are_filtered_in_one_scan(
    spark, tmp_path, without_broadcasts
):
    make_corpus(
        spark,
        enumerate(
            [make_random_text(0, 30), make_random_text(1, 30), make_random_text(0, 30)]
        ),
    ).write.parquet(f"{tmp_path}/documents")
    deduped_df = drop_near_duplicates(spark.read.parquet(f"{tmp_path}/documents"))
    assert capture_explain(deduped_df).count(f"{tmp_path}/documents") == 1
    assert_same_rows(deduped_df.select("doc_id"), [(0,), (1,)])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_corpus(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("shared", "error"), [(1000, 0), (990, 0.012), (950, 0.025), (900, 0.035)]
)
def test_odd_sketch_error_decreases_as_similarity_increases(shared, error):
    starts = np.add.outer(np.arange(200) * 10_000, [0, 1000 - shared]).reshape(-1, 1)
    elements = mix64((starts + np.arange(1000)).astype(np.uint64).ravel())
    sketches = minhash.odd_sketches(
        minhash.minhash_signatures(elements, np.arange(401) * 1000)
    )
    errors = minhash.estimate_similarity(sketches[::2], sketches[1::2]) - shared / (
        2000 - shared
    )
    assert abs(errors.mean()) <= error / 4 and errors.std() <= error


def test_rejects_invalid_similarity_config():
    for settings in ({"percent": 0}, {"percent": 1}, {"shingle_words": 0}):
        with pytest.raises(ValueError):
            SimilarityConfig(**settings)
