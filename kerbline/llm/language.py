"""Language identification: predict the language whose character model gives a text the lowest cross-entropy.

The corpus is split into two folds by text hash, and each language has one model per fold. Texts are scored
out-of-fold, so no text, not even mislabelled gibberish, is accepted just because it was in the training data,
and every labelled document can be used for calibration.

Calibration scores each document both as written and reversed. The reversed text is a negative example with the
language's letters but not its spelling. The probability that a text is genuine depends on how far its cross-entropy
falls below the midpoint of the two mean scores, relative to the standard error for a text of that length.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import as_strings, factorise, row_sums, sigmoid, softmax
from kerbline.llm.kneser_ney import CharacterModel, character_ngrams, estimate_models
from kerbline.llm.tasks import (
    Batches,
    Columns,
    collect_class_labels,
    count_keys,
    map_partitions,
    map_texts,
    slice_text_batches,
)

UNDETERMINED = "und"

# One language's models for scoring texts in fold 0 and fold 1, respectively.
ModelPair = tuple[CharacterModel, CharacterModel]

_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)
# The two folds of a slice are processed sequentially.
_SLICE_BYTES = 1 << 20
# sigmoid(_LOGISTIC_SCALE * z) approximates the standard normal CDF.
_LOGISTIC_SCALE = 1.702
# Lower bound on the per-character standard deviation in bits, which a small held-out sample may underestimate.
_MIN_SPREAD = 1.0


class Calibration(NamedTuple):
    """The cross-entropy threshold between genuine and reversed text, and the per-character standard deviation."""

    limit: float = np.inf
    spread: float = _MIN_SPREAD


def _ngrams_by_fold(
    texts: list[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the text indices, n-grams and offsets for each fold."""
    folds = np.array([zlib.crc32(text.encode()) % 2 for text in texts])
    for fold in (0, 1):
        indices = np.flatnonzero(folds == fold)
        yield indices, *character_ngrams([texts[i] for i in indices])


def _cross_entropies(
    model_pairs: Sequence[ModelPair], texts: list[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bits per character for each text (rows) and language (columns), and the text lengths."""
    totals = np.zeros((len(texts), len(model_pairs)))
    lengths = np.zeros(len(texts), np.int64)
    for fold, (indices, ngrams, offsets) in enumerate(_ngrams_by_fold(texts)):
        distinct, codes = factorise(ngrams)
        lengths[indices] = np.diff(offsets)
        totals[indices] = np.column_stack(
            [
                row_sums(pair[fold].bits(distinct)[codes], offsets)
                for pair in model_pairs
            ]
        )
    return totals / np.maximum(lengths, 1)[:, None], lengths


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with two character models and a calibration per language."""

    languages: list[str]
    judges: list[ModelPair]
    calibrations: list[Calibration]

    def identify(self, column: pa.Array, reject_below: float) -> Columns:
        texts = as_strings(column)
        no_letters = np.array([not any(map(str.isalpha, text)) for text in texts])
        if not self.languages:
            defaults = {"lang_pred": UNDETERMINED, "score": 0.0, "cross_entropy": None}
            return {
                **{name: [value] * len(texts) for name, value in defaults.items()},
                "rejected": no_letters,
            }
        entropies, lengths = _cross_entropies(self.judges, texts)
        best_idx = entropies.argmin(axis=1)
        min_entropy = entropies.min(axis=1)
        thresholds, stddevs = np.array(self.calibrations)[best_idx].T
        logit_scale = _LOGISTIC_SCALE * np.sqrt(np.maximum(lengths, 1)) / stddevs
        p_genuine = sigmoid((thresholds - min_entropy) * logit_scale)
        return {
            "lang_pred": np.where(
                no_letters, UNDETERMINED, np.array(self.languages, object)[best_idx]
            ),
            "score": np.where(
                no_letters,
                0,
                p_genuine * softmax(-entropies * logit_scale[:, None]).max(axis=1),
            ),
            "cross_entropy": pa.array(min_entropy, mask=no_letters),
            "rejected": no_letters | (p_genuine < reject_below),
        }


def _texts_by_language(batch: pa.RecordBatch) -> Iterator[tuple[int, list[str]]]:
    lang_ids = batch["language"].to_numpy()
    for lang_id in np.unique(lang_ids):
        yield int(lang_id), as_strings(batch["text"].filter(lang_ids == lang_id))


def _calibrate(labelled: DataFrame, model_pairs: list[ModelPair]) -> list[Calibration]:
    """Calibrate each language, setting a threshold only if its texts fit clearly better as written than reversed."""
    bc_model_pairs = labelled.sparkSession.sparkContext.broadcast(model_pairs)

    def score_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            for lang_id, texts in _texts_by_language(batch):
                pair = [bc_model_pairs.value[lang_id]]
                forward_ce, lengths = _cross_entropies(pair, texts)
                reversed_ce, _ = _cross_entropies(pair, [text[::-1] for text in texts])
                yield {
                    "language": [lang_id] * len(texts),
                    "length": lengths,
                    "own": forward_ce[:, 0],
                    "decoy": reversed_ce[:, 0],
                }

    scored = map_partitions(
        labelled, score_partition, "language int, length long, own double, decoy double"
    ).filter("length > 0")
    moments = (
        F.expr(f"avg({moment})")
        for moment in ("own", "decoy", "length", "length * own", "length * own * own")
    )
    calibrations = [Calibration()] * len(model_pairs)
    for lang_id, forward_ce, reversed_ce, mean_length, moment1, moment2 in (
        scored.groupBy("language").agg(*moments).collect()
    ):
        variance = (
            moment2 - 2 * forward_ce * moment1 + forward_ce * forward_ce * mean_length
        )
        if reversed_ce > forward_ce + _MIN_SPREAD:
            calibrations[lang_id] = Calibration(
                (forward_ce + reversed_ce) / 2, max(variance, _MIN_SPREAD**2) ** 0.5
            )
    bc_model_pairs.destroy()
    return calibrations


def fit_language_identifier(
    labelled: DataFrame, max_grams: int | None = None, max_languages: int = 1000
) -> LanguageIdentifier:
    """Train a language identifier on the full ``text`` of every row with a non-null ``lang``.

    All n-grams are kept and broadcast, at up to 24 bytes each, unless ``max_grams`` caps the total across models.
    Raises an error for more than ``max_languages`` languages, and returns an empty identifier if there are none.
    """
    labelled = labelled.select("text", F.col("lang").cast("string")).dropna()
    languages = collect_class_labels(labelled, "lang", max_languages)
    if not languages:
        return LanguageIdentifier([], [], [])
    indexed = labelled.select(
        "text",
        (F.array_position(F.lit(languages), F.col("lang")) - 1).alias("language"),
    )

    def extract_ngrams_by_model(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray]]:
        for lang_id, texts in _texts_by_language(batch):
            for fold, (_, ngrams, _) in enumerate(_ngrams_by_fold(texts)):
                yield 2 * lang_id + fold, ngrams

    counts = count_keys(indexed, extract_ngrams_by_model).toDF("model", "gram", "count")
    models = estimate_models(counts, 2 * len(languages), max_grams)
    # If a language occurs in only one fold, fall back to that fold's model for both.
    model_pairs = [
        (second or first, first or second)
        for first, second in zip(models[::2], models[1::2])
    ]
    return LanguageIdentifier(languages, model_pairs, _calibrate(indexed, model_pairs))


def identify_languages(
    docs: DataFrame, identifier: LanguageIdentifier, reject_below: float = 0.05
) -> DataFrame:
    """Predict each row's language independently, from its full text.

    Returns ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected``. ``score`` is the confidence
    that the text is genuine and in the predicted language. A text is ``rejected``, but keeps its prediction, if the
    probability that it is genuine is below ``reject_below``. Ties go to the language that sorts first.

    Null texts and texts without letters are labelled ``und`` with score 0 and rejected. If the identifier has no
    languages, other texts are also ``und`` but are not rejected. Null and duplicate ids pass through, and empty
    input gives empty output.
    """
    bc_identifier = docs.sparkSession.sparkContext.broadcast(identifier)
    return map_texts(
        docs,
        lambda texts: bc_identifier.value.identify(texts, reject_below),
        _PREDICTION_SCHEMA,
        slice_bytes=_SLICE_BYTES,
    )


def keep_known_languages(
    docs: DataFrame, identifier: LanguageIdentifier, reject_below: float = 0.05
) -> DataFrame:
    """Return the rows that :func:`identify_languages` does not reject, unchanged and without a shuffle."""
    bc_identifier = docs.sparkSession.sparkContext.broadcast(identifier)

    def filter_partition(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            yield batch.filter(
                ~bc_identifier.value.identify(batch["text"], reject_below)["rejected"]
            )

    return map_partitions(docs, filter_partition, docs.schema)
