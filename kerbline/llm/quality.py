"""Document quality scoring with multiple-instance learning: each document is a labelled bag of unlabelled passages."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import (
    to_binary_column,
    factorise,
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    row_indices,
)
from kerbline.llm.attention import AttentionModel, train
from kerbline.llm.tasks import Columns, map_texts
from kerbline.llm.words import SPLIT_ON_WHITESPACE, Words
from kerbline.operators.grouping import first_per_group
from kerbline.storage.workspace import ScratchSpace

PASSAGE_WORDS = 32

# Bytes not listed here (the remaining ASCII symbols and control characters) form one additional class.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    b"!?",
    bytes(range(128, 256)),
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = bytes(
    sum(i for i, members in enumerate(_BYTE_CLASSES, 1) if byte in members)
    for byte in range(256)
)
_WORD_LENGTH_BUCKETS = 16
_WORD_BUCKETS = 128
_REPETITION_BUCKETS = 8
NUM_FEATURES = (
    _NUM_BYTE_CLASSES**2
    + _WORD_LENGTH_BUCKETS
    + _WORD_BUCKETS
    + _REPETITION_BUCKETS
    + 2
)


def _histograms(
    passages: np.ndarray, values: np.ndarray, count: int, width: int
) -> np.ndarray:
    """Return the square root of each passage's normalised histogram of ``values``."""
    counts = (
        np.bincount(passages * width + values, minlength=count * width)
        .reshape(count, width)
        .astype(np.float32)
    )
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _repetition_flags(words: Words, text_idx: np.ndarray) -> np.ndarray:
    """Return a bitmask per word: repeats the previous word (1), an earlier word (2) or a bigram (4) in its text."""

    def is_duplicate(keys: np.ndarray) -> np.ndarray:
        return np.diff(np.maximum.accumulate(factorise(keys)[1]), prepend=-1) == 0

    keys = words.hashes + text_idx.view(np.uint64)
    previous = np.roll(keys, 1)
    previous[words.offsets[:-1][words.counts > 0]] = 0
    return (
        (keys == previous)
        + 2 * is_duplicate(keys)
        + 4 * is_duplicate(keys + mix64(previous))
    )


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per passage, and each text's row offset into it.

    Texts are split evenly into passages of at most ``PASSAGE_WORDS`` words. A text without words is one passage.
    """
    words = Words(texts, SPLIT_ON_WHITESPACE)
    counts = np.maximum(-(-words.counts // PASSAGE_WORDS), 1)
    offsets = lengths_to_offsets(counts)
    text_idx = row_indices(words.offsets)
    passage_idx = (
        offsets[text_idx]
        + (np.arange(len(text_idx)) - words.offsets[text_idx])
        * counts[text_idx]
        // words.counts[text_idx]
    )
    num_passages = offsets[-1]

    passage_lengths = np.bincount(passage_idx, minlength=num_passages)
    byte_offsets = np.r_[words.starts, 0][lengths_to_offsets(passage_lengths)]
    byte_offsets[offsets] = words.byte_offsets
    classes = np.frombuffer(
        words.original.tobytes().translate(_BYTE_TO_CLASS), np.uint8
    )
    features = [
        _histograms(
            row_indices(byte_offsets),
            np.roll(classes, 1) * _NUM_BYTE_CLASSES + classes,
            num_passages,
            _NUM_BYTE_CLASSES**2,
        ),
        _histograms(
            passage_idx,
            np.minimum(words.ends - words.starts, _WORD_LENGTH_BUCKETS) - 1,
            num_passages,
            _WORD_LENGTH_BUCKETS,
        ),
        _histograms(
            passage_idx,
            (words.hashes % np.uint64(_WORD_BUCKETS)).view(np.int64),
            num_passages,
            _WORD_BUCKETS,
        ),
        _histograms(
            passage_idx,
            _repetition_flags(words, text_idx),
            num_passages,
            _REPETITION_BUCKETS,
        ),
        np.column_stack(
            [passage_lengths / PASSAGE_WORDS, np.repeat(1 / counts, counts)]
        ),
    ]
    return np.concatenate(features, axis=1, dtype=np.float32), offsets


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_passages: int = 100_000,
    steps: int = 600,
    seed: int = 0,
) -> AttentionModel:
    """Train a quality model on the documents listed in ``labels`` (``doc_id`` and a ``label`` in [0, 1]).

    Training runs in a single process. Whole documents are sampled in an order determined by ``seed``, subject to
    both ``max_documents`` and ``max_passages``; each passage takes about 0.5 KB. Null ids and labels are ignored.
    For duplicate ids, labels are averaged and the text that sorts first is used. With no labels, the model scores
    every document 0.5.
    """
    targets = (
        labels.filter("label BETWEEN 0 AND 1")
        .groupBy("doc_id")
        .agg(F.avg("label").cast("float").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_documents)
    )
    sample = first_per_group(
        docs.select("doc_id", "text").join(F.broadcast(targets), "doc_id"),
        ["doc_id"],
        ["text"],
    )

    def encode(texts: pa.Array) -> Columns:
        features, offsets = encode_passages(texts)
        return {
            "passages": np.diff(offsets),
            "features": to_binary_column(
                features.astype("<f2"), offsets * NUM_FEATURES
            ),
        }

    with ScratchSpace() as scratch:
        bags = scratch.store(
            map_texts(
                sample, encode, "passages long, features binary", ["doc_id", "label"]
            ),
            "bags",
        )
        bag_sizes = bags.frame.select(
            F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "passages"
        ).collect()
        remaining_budget, skipped_ids = max_passages, []
        for _, doc_id, passages in sorted(bag_sizes):
            if passages <= remaining_budget:
                remaining_budget -= passages
            else:
                skipped_ids.append(doc_id)
        dataset = (
            bags.frame.filter(~F.col("doc_id").isin(skipped_ids))
            .toArrow()
            .sort_by("doc_id")
        )
    if not dataset.num_rows:
        return AttentionModel.untrained(NUM_FEATURES, seed)
    features = (
        flatten_bytes(dataset["features"].combine_chunks())[0]
        .view("<f2")
        .reshape(-1, NUM_FEATURES)
    )
    return train(
        features,
        lengths_to_offsets(dataset["passages"].to_numpy()),
        dataset["label"].to_numpy(),
        steps,
        seed,
    )


def score_quality(docs: DataFrame, model: AttentionModel) -> DataFrame:
    """Score each row independently on its full text. Return ``doc_id``, ``score`` (for label 1) and attention details.

    ``key_passage`` is the zero-based index of the passage, out of ``n_passages``, with the highest attention weight,
    ``key_attention``; ties go to the first. Null and empty texts are scored as one empty passage. Null and duplicate
    ids pass through, and empty input produces empty output.
    """

    def score(texts: pa.Array) -> Columns:
        features, offsets = encode_passages(texts)
        # Use float64 so that batch composition has a negligible effect on the scores.
        result = model.forward(features.astype(np.float64), offsets)
        key_passage_idx = np.lexsort((-result.attention, row_indices(offsets)))[
            offsets[:-1]
        ]
        return {
            "score": result.scores,
            "n_passages": np.diff(offsets),
            "key_passage": key_passage_idx - offsets[:-1],
            "key_attention": result.attention[key_passage_idx],
        }

    return map_texts(
        docs,
        score,
        "score double, n_passages long, key_passage long, key_attention double",
    )
