"""Character n-gram models with interpolated Kneser-Ney smoothing (Chen and Goodman, 1999), estimated on Spark.

Each character is a 16-bit symbol, and an n-gram is packed into one integer with its first symbol in the lowest bits.
A right shift therefore drops the first symbol and a mask drops the last, in both NumPy and SQL.
"""

import sys
import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from functools import cache, reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from kerbline.llm.arrays import lookup_sorted, mix64, lengths_to_offsets, row_sums
from kerbline.storage.workspace import ScratchSpace

ORDER = 4

_SYMBOL_BITS = 16
_WORD_BOUNDARY = ord(" ")
_FIRST_SURROGATE, _SURROGATES = 0xD800, 0x800


@cache
def _symbol_table() -> np.ndarray:
    """Build a lookup table by code point: letters and marks are lowercased, and all others are word boundaries.

    Letters that do not fit in 16 bits are hashed into the Unicode surrogate range.
    """
    table = np.full(sys.maxunicode + 1, _WORD_BOUNDARY, np.uint16)
    # Only the first four Unicode planes contain letters.
    for code_point in range(4 << _SYMBOL_BITS):
        if unicodedata.category(chr(code_point))[0] in "LM":
            lower = ord(chr(code_point).lower()[0])
            table[code_point] = (
                lower
                if lower < 1 << _SYMBOL_BITS
                else _FIRST_SURROGATE + lower % _SURROGATES
            )
    return table


def character_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-grams ending at each letter and end of word, and each text's offset into them."""
    pad_len = ORDER - 1
    padded = "".join(f"{' ' * pad_len}{text} " for text in texts)
    symbols = _symbol_table()[np.frombuffer(padded.encode("utf-32-le"), "<u4")]
    starts = lengths_to_offsets([pad_len + len(text) + 1 for text in texts])
    is_letter = symbols != _WORD_BOUNDARY
    is_target = is_letter | np.roll(is_letter, 1)
    keep_mask = is_target.copy()
    keep_mask[starts[:-1, None] + np.arange(pad_len)] = True
    filtered = symbols[keep_mask].astype("<u2", copy=False)
    ngrams = np.ndarray(max(len(filtered) - pad_len, 0), "<u8", filtered, strides=2)
    return ngrams[is_target[keep_mask][pad_len:]], lengths_to_offsets(
        row_sums(is_target.astype(np.int32), starts)
    )


class HashArray(NamedTuple):
    """A mapping from n-grams to floats, stored as parallel arrays of sorted hashes and values."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> "HashArray":
        hashes = mix64(ngrams)
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        return lookup_sorted(self.hashes, self.values, mix64(ngrams), default)


def _contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << _SYMBOL_BITS * (order - 1)) - 1)


@dataclass(frozen=True)
class CharacterModel:
    """A character n-gram model with lookup tables for each order, starting at unigrams.

    ``shares`` holds the discounted n-gram probabilities and ``leftovers`` the backoff weights of the contexts.
    """

    shares: tuple[HashArray, ...]
    leftovers: tuple[HashArray, ...]

    def __len__(self) -> int:
        """Return the number of n-grams across all orders."""
        return sum(len(level.hashes) for level in self.shares)

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal, in bits, of each n-gram's last symbol given its context."""
        probabilities = np.full(len(ngrams), 0.5**_SYMBOL_BITS)
        for order, (discounted, backoff) in enumerate(
            zip(self.shares, self.leftovers), start=1
        ):
            suffixes = ngrams >> np.uint64(_SYMBOL_BITS * (ORDER - order))
            probabilities = (
                discounted.get(suffixes, 0)
                + backoff.get(_contexts(suffixes, order), 1) * probabilities
            )
        return -np.log2(probabilities)


def _adjusted_counts(counts: DataFrame) -> DataFrame:
    """Return n-gram counts for all orders with their context's ``total``. Lower orders use continuation counts."""
    levels = [counts.select("model", F.lit(ORDER).alias("order"), "gram", "count")]
    for order in range(ORDER - 1, 0, -1):
        suffix = F.shiftrightunsigned("gram", _SYMBOL_BITS).alias("gram")
        levels.append(
            levels[-1].groupBy("model", F.lit(order).alias("order"), suffix).count()
        )
    # A context has at most one row per symbol, which bounds the size of each window partition.
    context = F.expr(f"gram & (shiftleft(1L, {_SYMBOL_BITS} * (order - 1)) - 1)")
    total = F.sum("count").over(Window.partitionBy("model", "order", context))
    return reduce(DataFrame.union, levels).withColumn("total", total)


def _estimate_discount(histogram: list[Row]) -> float:
    n1, n2 = (sum(row[name] for row in histogram) + 1 for name in ("once", "twice"))
    return n1 / (n1 + 2 * n2)


def _pruning_threshold(histogram: list[Row], budget: int) -> int:
    """Return the smallest power-of-two count threshold that keeps at most ``budget`` n-grams."""
    for row in sorted(histogram, key=lambda row: -row.magnitude):
        budget -= row.grams
        if budget < 0:
            return 2 << row.magnitude
    return 1


def _pruning_thresholds(histograms: list[list[Row]], budget: int | None) -> list[int]:
    """Return the minimum count to keep per table. Budget unused by smaller tables carries over to larger ones."""
    min_counts = [1] * len(histograms)
    if budget is not None:
        by_size = sorted(
            enumerate(histograms), key=lambda table: sum(row.grams for row in table[1])
        )
        for num_allocated, (table_idx, histogram) in enumerate(by_size):
            min_counts[table_idx] = _pruning_threshold(
                histogram, budget // (len(histograms) - num_allocated)
            )
            budget -= sum(
                row.grams
                for row in histogram
                if 1 << row.magnitude >= min_counts[table_idx]
            )
    return min_counts


def estimate_models(
    counts: DataFrame, num_models: int, max_grams: int | None = None
) -> list[CharacterModel]:
    """Estimate a model for each ``model`` id below ``num_models`` from the ``count`` of each highest-order ``gram``.

    Totals and discounts are computed before pruning. All n-grams are kept unless their number across all models
    exceeds ``max_grams``, in which case the rarest are pruned and their probability mass goes to the next lower order.
    """
    table_keys = [
        (model, order) for model in range(num_models) for order in range(1, ORDER + 1)
    ]
    with ScratchSpace() as scratch:
        raw_counts = scratch.store_narrow(counts, "gram-counts").frame
        adjusted = scratch.store_narrow(_adjusted_counts(raw_counts), "grams").frame
        histograms = defaultdict(list)
        aggs = (
            F.expr("count(*) grams"),
            F.expr("count_if(count = 1) once"),
            F.expr("count_if(count = 2) twice"),
        )
        for row in (
            adjusted.groupBy(
                "model", "order", F.expr("length(bin(count)) - 1 magnitude")
            )
            .agg(*aggs)
            .collect()
        ):
            histograms[row.model, row.order].append(row)
        min_counts = F.lit(
            _pruning_thresholds([histograms[key] for key in table_keys], max_grams)
        )
        retained = adjusted.filter(
            F.col("count")
            >= F.get(min_counts, F.expr(f"int(model * {ORDER} + order - 1)"))
        ).toArrow()
    columns = {name: retained[name].to_numpy() for name in retained.column_names}

    def build_level(model: int, order: int) -> tuple[HashArray, HashArray]:
        rows = np.flatnonzero((columns["model"] == model) & (columns["order"] == order))
        ngrams = columns["gram"][rows].view(np.uint64)
        discounted = (
            columns["count"][rows] - _estimate_discount(histograms[model, order])
        ) / columns["total"][rows]
        contexts, context_idx = np.unique(_contexts(ngrams, order), return_inverse=True)
        backoff = np.maximum(
            1 - np.bincount(context_idx, discounted), np.finfo(float).eps
        )
        return HashArray.of(ngrams, discounted), HashArray.of(contexts, backoff)

    return [
        CharacterModel(
            *zip(*(build_level(model, order) for order in range(1, ORDER + 1)))
        )
        for model in range(num_models)
    ]
