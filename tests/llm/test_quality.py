import zlib

import numpy as np
import pyarrow as pa
import pytest

from kerbline.llm import quality, queries
from kerbline.llm.attention import AttentionModel
from kerbline.llm.quality import (
    PASSAGE_WORDS,
    encode_passages,
    fit_quality_model,
    score_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_random_text,
    read_sample_rows,
)
from tests.support import data_folder

LABEL_SCHEMA = "doc_id bigint, label int"


def make_corrupted_text(seed: int, n_passages: int, corrupt_index: int | None) -> str:
    """Generate synthetic text, corrupting the passage at ``corrupt_index`` if one is given."""
    passages = [
        make_random_text(seed * n_passages + i, PASSAGE_WORDS)
        for i in range(n_passages)
    ]
    return " ".join(
        passage.upper().replace(" ", "$$ ") if i == corrupt_index else passage
        for i, passage in enumerate(passages)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = AttentionModel(
        *(rng.normal(0, 0.3, weights.shape) for weights in AttentionModel.untrained(5))
    )
    features = rng.standard_normal((9, 5))
    offsets = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 1])

    def loss(name: str, delta: np.ndarray) -> float:
        scores = (
            model._replace(**{name: getattr(model, name) + delta})
            .forward(features, offsets)
            .scores
        )
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in model.gradient(features, offsets, labels)._asdict().items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert (loss(name, delta) - loss(name, -delta)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_batched_features_match_individually_encoded_features():
    texts = [
        " leading space",
        *EDGE_CASE_TEXTS,
        make_random_text(1, 100),
        make_random_text(1, 100),
        None,
    ]
    per_text_features = [
        encode_passages(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert np.array_equal(
        encode_passages(pa.array(texts))[0], np.concatenate(per_text_features)
    )


def test_held_out_sample_documents_are_classified(spark):
    label_by_id = {row["doc_id"]: row["quality"] for row in read_sample_rows("labels")}
    result = queries.quality_scores(spark, data_folder("sf0.01")).collect()
    assert len(result) == len(read_sample_rows("documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in result
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in result
            if row.held_out and label_by_id.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_attention_locates_corrupted_passage_from_document_labels(spark):
    train_rows = [
        (n, make_corrupted_text(n, 10, None if n % 2 else n // 2 % 10))
        for n in range(200)
    ]
    labels = [(n, n % 2) for n in range(200)] + [(0, 0), (1, None), (None, 1), (999, 0)]
    model = fit_quality_model(
        make_corpus(spark, [*train_rows, train_rows[0], (None, "x")]),
        make_corpus(spark, labels, LABEL_SCHEMA),
        steps=200,
    )
    held_out_rows = [
        (1, make_corrupted_text(900, 30, 29)),
        (2, make_corrupted_text(901, 2000, None)),
        *((None, text) for text in EDGE_CASE_TEXTS * 2),
    ]
    result = score_quality(make_corpus(spark, held_out_rows), model).collect()
    by_id = {row.doc_id: row for row in result}
    assert len(result) == len(held_out_rows) and all(
        0 <= row.score <= 1 for row in result
    )
    assert by_id[1].score < 0.5 and by_id[1].key_passage == 29
    assert by_id[2].score > 0.5 and by_id[2].n_passages == 2000


@pytest.mark.parametrize(
    ("bounds", "bags"), [({"max_documents": 7}, 7), ({"max_passages": 9}, 4)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bounds, bags):
    monkeypatch.setattr(
        quality,
        "train",
        lambda features, offsets, labels, *_: (len(features), len(labels)),
    )
    docs = make_corpus(spark, [(n, make_corrupted_text(n, 2, None)) for n in range(30)])
    assert fit_quality_model(
        docs, make_corpus(spark, [(n, 1) for n in range(90)], LABEL_SCHEMA), **bounds
    ) == (2 * bags, bags)


def test_score_defaults_to_one_half_without_labels(spark):
    model = fit_quality_model(
        make_corpus(spark, []), make_corpus(spark, [], LABEL_SCHEMA)
    )
    assert score_quality(make_corpus(spark, []), model).collect() == []
    assert score_quality(make_corpus(spark, [(1, "text")]), model).first().score == 0.5
