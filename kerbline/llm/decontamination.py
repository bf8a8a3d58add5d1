"""Detect benchmark contamination with a prefix-filtered set similarity join (Xiao, Wang, Lin and Yu, 2008).

Benchmark items are split into sliding windows, each represented as a set of word shingles with their positions. A
document span of the same length *contains* a shingle if it occurs within ``slack`` words of its position in the
window. The span matches if at most ``slack`` shingles are missing. A match must therefore contain at least one of
any ``slack + 1`` shingles, so only the ``slack + 1`` that are rarest in the corpus are used as join keys.

Both the benchmark and the corpus can be arbitrarily large. A fixed-size Bloom filter drops document shingles that
cannot match before the shuffle. Candidates are verified against the actual words, so hash collisions never cause
false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.arrays import concat_ranges
from kerbline.llm.tasks import (
    Batches,
    Columns,
    count_keys,
    map_partitions,
    slice_text_batches,
)
from kerbline.llm.words import SPLIT_ON_PUNCTUATION, Words
from kerbline.operators.joins import join_spread
from kerbline.storage.workspace import ScratchSpace, MaterializedTable, store_narrow

# Number of 64-bit cells in the Bloom filter (8 MB).
_PREFILTER_SIZE = 1 << 20
_ROW_KEYS = ("doc_id", "text_hash")


@dataclass(frozen=True)
class MatchConfig:
    """Matching settings. A window is ``window_words`` consecutive words of an item, or the whole item if shorter.

    A document span must contain ``percent`` percent of the window's shingles; 100 requires a word-for-word match.
    Words are runs of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased.
    """

    window_words: int = 10
    shingle_words: int = 5
    percent: int = 100

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= min(self.window_words, 63)
            and 0 < self.percent <= 100
        ):
            raise ValueError(
                "shingle_words must be from 1 to window_words and 63, and percent in (0, 100]"
            )


@dataclass(frozen=True)
class _Sieve:
    """A blocked Bloom filter that sets three bits in one cell per shingle and tracks the shingle ``widths`` seen."""

    cells: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, shingles: MaterializedTable) -> "_Sieve":
        bits = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(shingle, {shift}) & 63))"
            for shift in (40, 46, 52)
        )
        cell = F.expr(f"shingle & {_PREFILTER_SIZE - 1} AS cell")
        cell_masks = (
            shingles.frame.groupBy(cell)
            .agg(F.expr(f"bit_or({bits}) AS bits"))
            .toArrow()
        )
        cells = np.zeros(_PREFILTER_SIZE, np.int64)
        cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()
        return cls(
            cells,
            [
                width
                for width in range(1, 64)
                if (shingles.measured["widths"] or 0) >> width & 1
            ],
        )

    def sift(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word indices and hashes of the shingles that may be in the filter."""
        candidates = [np.zeros((2, 0), np.int64)]
        for width in self.widths:
            starts = concat_ranges(
                words.offsets[:-1], np.maximum(words.counts - width + 1, 0)
            )
            hashes = words.run_hashes(width)[starts].view(np.int64)
            bits = (
                1 << (hashes >> 40 & 63)
                | 1 << (hashes >> 46 & 63)
                | 1 << (hashes >> 52 & 63)
            )
            is_candidate = self.cells[hashes & (_PREFILTER_SIZE - 1)] & bits == bits
            candidates.append(np.stack([starts[is_candidate], hashes[is_candidate]]))
        return tuple(np.concatenate(candidates, axis=1))


def _item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Split items into sliding windows, returning distinct pairs of ``item_id`` and window ``text``."""

    def extract_windows(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            words = Words(batch["text"], SPLIT_ON_PUNCTUATION)
            window_sizes = np.minimum(words.counts, window_words)
            window_counts = np.where(
                window_sizes > 0, words.counts - window_sizes + 1, 0
            )
            item_indices = np.repeat(np.arange(batch.num_rows), window_counts)
            starts = concat_ranges(words.offsets[:-1], window_counts)
            window_texts = list(
                map(words.spelling, starts, starts + window_sizes[item_indices])
            )
            yield {"item_id": batch["item_id"].take(item_indices), "text": window_texts}

    input_df = items.select(F.col("item_id").cast("string"), "text")
    return map_partitions(
        input_df, extract_windows, "item_id string, text string"
    ).distinct()


def _window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return each ``shingle`` per distinct ``window``, with its ``offset``, ``width`` and the window's ``size``."""

    def extract_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            words = Words(batch["text"], SPLIT_ON_PUNCTUATION)
            widths = np.minimum(words.counts, shingle_words)
            for width in np.unique(widths):
                sizes = np.where(widths == width, words.counts - width + 1, 0)
                window_indices = np.repeat(np.arange(batch.num_rows), sizes)
                starts = concat_ranges(words.offsets[:-1], sizes)
                yield {
                    "window": batch["text"].take(window_indices),
                    "size": sizes[window_indices],
                    "width": widths[window_indices],
                    "offset": starts - words.offsets[window_indices],
                    "shingle": words.run_hashes(width)[starts].view(np.int64),
                }

    schema = "window string, size int, width int, offset int, shingle long"
    return map_partitions(windows.select("text").distinct(), extract_shingles, schema)


def _select_prefix_shingles(
    scratch: ScratchSpace, docs: DataFrame, windows: DataFrame, config: MatchConfig
) -> MaterializedTable:
    """Select the ``slack + 1`` shingles of each window with the lowest corpus frequency."""
    width_mask = F.expr("bit_or(shiftleft(1L, width))")
    shingles = scratch.store_narrow(
        _window_shingles(windows, config.shingle_words), "shingles", widths=width_mask
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(_Sieve.of(shingles))

    def extract_candidate_hashes(batch: pa.RecordBatch) -> list[tuple[int, np.ndarray]]:
        return [
            (0, bloom_filter.value.sift(Words(batch["text"], SPLIT_ON_PUNCTUATION))[1])
        ]

    counts = count_keys(docs.select("text"), extract_candidate_hashes).selectExpr(
        "key AS shingle", "count"
    )
    counts = scratch.store_narrow(counts, "rarity")
    bloom_filter.destroy()
    by_frequency = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("count"), "shingle", "offset"
    )
    ranked = join_spread(
        shingles.frame, counts.frame, counts.size, ["shingle"], "window", "left"
    ).withColumns(
        {
            "slack": F.expr(f"int(size * {100 - config.percent} div 100)"),
            "rank": F.row_number().over(by_frequency),
        }
    )
    return scratch.store_narrow(
        ranked.filter("rank <= slack + 1").drop("count", "rank"),
        "prefixes",
        widths=width_mask,
    )


def _build_probes(
    scratch: ScratchSpace,
    docs: DataFrame,
    prefixes: MaterializedTable,
    window_words: int,
) -> DataFrame:
    """Return one row per document, plus one per candidate ``position`` of a prefix ``shingle`` with its context."""
    bloom_filter = docs.sparkSession.sparkContext.broadcast(_Sieve.of(prefixes))

    def generate_probes(batches: Batches) -> Iterator[Columns]:
        for batch in slice_text_batches(batches):
            words = Words(batch["text"], SPLIT_ON_PUNCTUATION)
            doc_columns = {
                **{name: batch[name] for name in _ROW_KEYS},
                "n_words": pa.array(words.counts),
            }
            yield doc_columns | dict.fromkeys(
                ["shingle", "position", "origin", "context"], pa.nulls(batch.num_rows)
            )

            starts, shingles = bloom_filter.value.sift(words)
            doc_indices = np.searchsorted(words.offsets, starts, "right") - 1
            context_starts = np.maximum(
                starts - window_words, words.offsets[doc_indices]
            )
            context_stops = np.minimum(
                starts + window_words, words.offsets[doc_indices + 1]
            )
            yield {
                name: column.take(doc_indices) for name, column in doc_columns.items()
            } | {
                "shingle": shingles,
                "position": starts - words.offsets[doc_indices],
                "origin": context_starts - words.offsets[doc_indices],
                "context": list(map(words.spelling, context_starts, context_stops)),
            }

    keyed_docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    schema = "doc_id long, text_hash long, n_words long, shingle long, position int, origin int, context string"
    probes = scratch.store(
        map_partitions(keyed_docs, generate_probes, schema), "probes"
    ).frame
    bloom_filter.destroy()
    return probes


def _verify_candidates(probes: DataFrame, prefixes: MaterializedTable) -> DataFrame:
    """Return the document spans that match a ``window``, as word offsets ``start`` to ``stop`` (exclusive)."""
    overlap_sql = """size(filter(sequence(0, size - 1), own -> exists(
        sequence(greatest(own - slack, 0), least(own + slack, size - 1)),
        place -> slice(stretch, place + 1, width) = slice(wanted, own + 1, width))))"""
    return (
        join_spread(
            probes.filter("shingle IS NOT NULL"),
            prefixes.frame,
            prefixes.size,
            ["shingle"],
            "doc_id",
        )
        # Length filter: the document must have enough shingles for a match.
        .filter("n_words - width + 1 >= size - slack")
        # Positional filter: the span must fit in the document, with the shingle near its offset in the window.
        .withColumn(
            "earliest",
            F.expr("greatest(position - least(offset + slack, size - 1), 0)"),
        )
        .withColumn("last_fitting", F.expr("greatest(n_words - width - size + 1, 0)"))
        .withColumn(
            "latest",
            F.expr("least(position - greatest(offset - slack, 0), last_fitting)"),
        )
        .filter("earliest <= latest")
        .withColumn("start", F.expr("explode(sequence(bigint(earliest), latest))"))
        .withColumn(
            "stretch",
            F.expr(
                "slice(split(context, ' '), int(start - origin + 1), size + width - 1)"
            ),
        )
        .withColumn("wanted", F.split("window", " "))
        .filter(f"if(slack = 0, stretch = wanted, {overlap_sql} >= size - slack)")
        .select(*_ROW_KEYS, "window", "start", F.expr("start + size(stretch) AS stop"))
    )


def _find_matches(
    scratch: ScratchSpace, docs: DataFrame, items: DataFrame, config: MatchConfig
) -> tuple[DataFrame, DataFrame, MaterializedTable]:
    """Return the documents with their ``n_words``, the matching spans, and the benchmark item windows."""
    windows = scratch.store_narrow(_item_windows(items, config.window_words), "windows")
    prefixes = _select_prefix_shingles(scratch, docs, windows.frame, config)
    probes = _build_probes(scratch, docs, prefixes, config.window_words)
    return (
        probes.filter("shingle IS NULL").select(*_ROW_KEYS, "n_words"),
        _verify_candidates(probes, prefixes),
        windows,
    )


def find_contamination(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Report ``doc_id``, ``n_words`` and the overlap with ``items`` (``item_id``, ``text``) for each row of ``docs``.

    ``spans`` holds the merged word ranges covered by matches (zero-based ``start``, exclusive ``stop``), ``n_hit``
    is their total length, and ``item_ids`` lists the matched items, sorted as strings. Null and empty texts have no
    words in either input. Items with a null id contribute to the spans but are not listed. Each row is evaluated on
    its own full text, even if its id is null or duplicated. Empty ``items`` produce no matches, and empty ``docs``
    produce an empty result.
    """
    with ScratchSpace() as scratch:
        doc_lengths, matches, windows = _find_matches(scratch, docs, items, config)
        matches = scratch.store_narrow(matches.distinct(), "stretches").frame

        by_position = Window.partitionBy(*_ROW_KEYS).orderBy("start", "stop")
        prev_max_stop = F.max("stop").over(
            by_position.rowsBetween(Window.unboundedPreceding, -1)
        )
        spans = (
            matches.withColumn(
                "opens", F.coalesce(F.col("start") > prev_max_stop, F.lit(True))
            )
            .withColumn("span", F.count_if("opens").over(by_position))
            .groupBy(*_ROW_KEYS, "span")
            .agg(F.expr("struct(min(start) AS start, max(stop) AS stop) AS words"))
        )
        item_windows = windows.frame.withColumnRenamed("text", "window")
        matched_items = join_spread(
            matches, item_windows, windows.size, ["window"], "doc_id"
        ).select(*_ROW_KEYS, "item_id")
        combined = doc_lengths.unionByName(spans, allowMissingColumns=True).unionByName(
            matched_items, allowMissingColumns=True
        )
        report = (
            combined.groupBy(*_ROW_KEYS)
            .agg(
                F.count("n_words").alias("rows"),
                F.max("n_words").alias("n_words"),
                F.sort_array(F.collect_list("words")).alias("spans"),
                F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            )
            .withColumn("repeat", F.expr("explode(sequence(1L, rows))"))
            .withColumn(
                "n_hit",
                F.expr(
                    "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start)"
                ),
            )
        )
        return store_narrow(
            report.select("doc_id", "n_words", "n_hit", "spans", "item_ids"),
            "contamination",
        ).frame


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` would flag, leaving the rest unchanged."""
    with ScratchSpace() as scratch:
        _, matches, _ = _find_matches(scratch, docs, items, config)
        contaminated = store_narrow(
            matches.select(*_ROW_KEYS).distinct(), "leaks"
        ).for_join()
    join_condition = docs["doc_id"].eqNullSafe(contaminated["doc_id"]) & (
        F.xxhash64(docs["text"]) == contaminated["text_hash"]
    )
    return docs.join(contaminated, join_condition, "anti")
