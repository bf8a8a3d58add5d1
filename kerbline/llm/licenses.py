"""Detect license notices using an ordered list of signature rules.

A rule is a regular expression over normalised text: lowercase words without punctuation, separated by single
spaces. The literal words that every match must contain are the rule's keywords. A rule only runs on texts that
contain all of its keywords, so most texts skip regex matching entirely. A detection is suppressed if it is
contained in a longer one, or if it overlaps a retained detection from an earlier rule.
"""

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbline.llm.arrays import lookup_sorted, lengths_to_offsets
from kerbline.llm.license_rules import PHRASES, RULES, Rule
from kerbline.llm.tasks import Columns, map_texts
from kerbline.llm.words import SPLIT_ON_PUNCTUATION, Words

_SCHEMA = """n_words long, phrase_starts array<long>, phrase_labels array<string>,
    detections array<struct<start: long, stop: long, label: string, rule: int, confidence: double>>"""
_PREFILTER_SIZE = 1 << 16


class Detection(NamedTuple):
    """A match of the rule at index ``rule`` over the word range ``[start, stop)``."""

    start: int
    stop: int
    label: str
    rule: int
    confidence: float


def extract_keywords(pattern: str) -> set[str]:
    """Return the words required by every match of a pattern: standalone literals outside any brackets."""
    # Remove optional words and mask all other variable parts with "#", which disqualifies the enclosing word.
    masked = re.sub(r"\[.*?\]| [?*{]|\\.", "#", pattern)
    while group := re.search(r"\((\?:)?([^()]*)\)(\??)", masked):
        before = masked[: group.start()]
        after = masked[group.end() :]
        is_leading = group[2].endswith(" ") and before[-1:] in ("", " ")
        is_trailing = group[2].startswith(" ") and after[:1] in ("", " ")
        masked = (
            before
            + (
                ""
                if group[3] and "|" not in group[2] and (is_leading or is_trailing)
                else "#"
            )
            + after
        )
    return (
        set()
        if "|" in masked
        else {word for word in masked.split(" ") if word.isalnum()}
    )


def suppress_overlaps(detections: Sequence[Detection]) -> list[Detection]:
    """Drop nested detections, resolve overlaps by rule priority, and return the rest sorted by position."""
    outermost, max_stop = [], 0
    for detection in sorted(detections, key=lambda d: (d.start, -d.stop, d.rule)):
        if detection.stop > max_stop:
            outermost.append(detection)
            max_stop = detection.stop
    retained: list[Detection] = []
    for detection in sorted(outermost, key=lambda d: d.rule):
        index = bisect_left(retained, detection)
        neighbours = retained[max(index - 1, 0) : index + 1]
        if all(
            other.stop <= detection.start or detection.stop <= other.start
            for other in neighbours
        ):
            retained.insert(index, detection)
    return retained


class _Scanner:
    """Compiled rule and phrase patterns with an inverted keyword index. Phrase ids follow the rule ids."""

    def __init__(
        self, rules: tuple[Rule, ...], phrases: tuple[tuple[str, str], ...]
    ) -> None:
        self._rules = rules
        self._phrase_labels = [label for _, label in phrases]
        # Rules also accept the British spelling. Phrases match literally, and their matches may overlap.
        expressions = [
            f" (?:{rule.pattern.replace('license', 'licen[cs]e')})(?= )"
            for rule in rules
        ]
        expressions += [f" (?={re.escape(phrase)} )" for phrase, _ in phrases]
        self._expressions = [
            re.compile(expression.encode()) for expression in expressions
        ]

        required = [extract_keywords(rule.pattern) for rule in rules] + [
            set(phrase.split()) for phrase, _ in phrases
        ]
        self._needed = [
            {word.replace("licence", "license") for word in words} for words in required
        ]
        self._gated_by = defaultdict(list)
        for pattern_id, words in enumerate(self._needed):
            if not words:
                raise ValueError(f"{expressions[pattern_id]!r} has no keyword")
            self._gated_by[max(sorted(words), key=len)].append(pattern_id)

        spellings = {word: word for word in set().union(*self._needed)}
        spellings |= {word.replace("license", "licence"): word for word in spellings}
        self._keywords = np.array(list(spellings.values()), object)
        words = Words(pa.array(list(spellings), pa.string()), SPLIT_ON_PUNCTUATION)
        if (words.counts != 1).any():
            raise ValueError("phrases must consist of normalised words")
        self._order = np.argsort(words.hashes)
        self._hashes = words.hashes[self._order]
        self._sieve = np.zeros(_PREFILTER_SIZE, bool)
        self._sieve[self._hashes.astype(np.uint16)] = True

    def _open_gates(self, words: Words) -> Iterator[tuple[int, list[int]]]:
        """Yield (text index, candidate pattern ids) for each text containing all keywords of a rule or phrase."""
        positions = np.flatnonzero(self._sieve[words.hashes.astype(np.uint16)])
        indices = lookup_sorted(self._hashes, self._order, words.hashes[positions], -1)
        hits = self._keywords[indices[indices >= 0]]
        bounds = np.searchsorted(positions[indices >= 0], words.offsets)
        for text_idx in np.flatnonzero(np.diff(bounds)):
            keywords = set(hits[bounds[text_idx] : bounds[text_idx + 1]])
            pattern_ids = (
                i
                for word in keywords & self._gated_by.keys()
                for i in self._gated_by[word]
            )
            if candidate_ids := [i for i in pattern_ids if self._needed[i] <= keywords]:
                yield text_idx, candidate_ids

    def scan(self, texts: pa.Array) -> Columns:
        words = Words(texts, SPLIT_ON_PUNCTUATION)
        phrases, detections = ([[] for _ in range(len(texts))] for _ in range(2))
        for text_idx, candidate_ids in self._open_gates(words):
            first, stop = words.offsets[text_idx : text_idx + 2]
            normalised = b" %b " % words.spelling(first, stop)
            space_offsets = lengths_to_offsets(
                words.ends[first:stop] - words.starts[first:stop] + 1
            )
            for pattern_id in candidate_ids:
                for match in self._expressions[pattern_id].finditer(normalised):
                    start, end = np.searchsorted(space_offsets, match.span()).tolist()
                    if pattern_id < len(self._rules):
                        rule = self._rules[pattern_id]
                        detections[text_idx].append(
                            Detection(
                                start, end, rule.label, pattern_id, rule.confidence
                            )
                        )
                    else:
                        phrases[text_idx].append(
                            (start, self._phrase_labels[pattern_id - len(self._rules)])
                        )
            phrases[text_idx].sort()
        return {
            "n_words": words.counts,
            "phrase_starts": [[start for start, _ in matches] for matches in phrases],
            "phrase_labels": [[label for _, label in matches] for matches in phrases],
            "detections": [
                suppress_overlaps(matches) if matches else matches
                for matches in detections
            ],
        }


@lru_cache(maxsize=4)
def _get_scanner(
    rules: tuple[Rule, ...], phrases: tuple[tuple[str, str], ...]
) -> _Scanner:
    return _Scanner(rules, phrases)


def scan_licenses(
    docs: DataFrame, rules: Sequence[Rule] = RULES, phrases: Mapping[str, str] = PHRASES
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, non-overlapping ``detections`` and all literal phrase matches for each row.

    Earlier ``rules`` take priority. ``phrases`` maps normalised phrases to labels; their matches are returned in the
    parallel arrays ``phrase_starts`` and ``phrase_labels`` and are never suppressed. Word positions are zero-based,
    and texts are scanned in full. Null and empty texts produce zero words and empty arrays. Null and duplicate ids
    pass through, and empty input produces empty output. Raises ``ValueError`` if a rule has no keyword.
    """
    signatures = tuple(rules), tuple(phrases.items())
    _get_scanner(*signatures)
    return map_texts(docs, lambda texts: _get_scanner(*signatures).scan(texts), _SCHEMA)
