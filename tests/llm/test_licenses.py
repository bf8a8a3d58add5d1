"""License detection tests. The notices are synthetic, based on the wording of public licenses."""

import re

import pytest

from kerbline.llm import queries
from kerbline.llm.license_rules import PHRASES, RULES, Rule
from kerbline.llm.licenses import (
    Detection,
    extract_keywords,
    suppress_overlaps,
    scan_licenses,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    make_corpus,
    make_random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, data_folder

NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Released under the MIT Licence.": ["mit"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "the GNU Lesser General Public License": ["lgpl"],
    "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the"
    " License, or (at your option) any later version.": ["agpl-3.0-or-later"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial-NoDerivatives": ["cc-by-nc-nd"],
    "https://creativecommons.org/licenses/by/4.0/": ["cc-by"],
    "Copyright (c) 2019 Nobody.\nAll rights\nreserved.": ["copyright", "reserved"],
    "Neither the name of Nobody nor the names of its contributors may be used to endorse or promote products": [
        "bsd-3-clause"
    ],
    "Tous droits réservés": ["reserved"],
    "Er kam mit dem Apache, small rights reserved for the general public": [],
}


def find_phrase_positions(text: str | None) -> list[tuple[int, str]]:
    words = alphanumeric_words(text)
    phrases = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    return [
        (i, label)
        for i in range(len(words))
        for tokens, label in phrases
        if words[i : i + len(tokens)] == tokens
    ]


def make_matching_text(pattern: str, use_last: bool) -> str:
    """Generate text that matches ``pattern``.

    With ``use_last``, choose the last alternatives and include all optional parts. Otherwise choose the first
    alternatives and omit the optional parts.
    """
    text = re.sub(r"\(\?:\\S\+ \)\{.*?\}\?", "someone ", pattern).replace(r"\d", "1")
    text = re.sub(r"\[(.).*?\]", r"\1", text)
    while "(" in text:
        text = re.sub(
            r"\(\?:([^()]*)\)(\?|\{0,2\})?",
            lambda match: (
                match[1].split("|")[-use_last] if use_last or not match[2] else ""
            ),
            text,
        )
    return re.sub(r"(.)\?", r"\1" * use_last, text)


def test_sample_documents_match_brute_force(spark):
    result = queries.license_scan(spark, data_folder("sf0.01")).collect()
    expected = []
    for row in read_sample_rows("documents"):
        matches = find_phrase_positions(row["text"])
        position_range = (matches[0][0], matches[-1][0]) if matches else (None, None)
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                row["doc_id"],
                len(alphanumeric_words(row["text"])),
                len(matches),
                *position_range,
                labels,
            )
        )
    assert_same_rows([row[:6] for row in result], expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in result
    )
    assert all((0 < row.score <= 1) == bool(row.labels) for row in result)
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc"} <= {row.labels for row in result}


def test_assigns_most_specific_labels_to_notices(spark):
    result = sorted(scan_licenses(make_corpus(spark, enumerate(NOTICES))).collect())
    assert [
        [detection.label for detection in row.detections] for row in result
    ] == list(NOTICES.values())


def test_keyword_prefilter_has_no_false_negatives(spark):
    texts = [
        make_matching_text(rule.pattern, use_last)
        for use_last in (False, True)
        for rule in RULES
    ]
    regexes = [re.compile(f" (?:{rule.pattern})(?= )") for rule in RULES]
    assert len(RULES) > 250
    result = sorted(scan_licenses(make_corpus(spark, enumerate(texts))).collect())
    for i, (text, row) in enumerate(zip(texts, result, strict=True)):
        unfiltered = [
            Detection(
                *(f" {text}"[:offset].count(" ") for offset in match.span()),
                rule.label,
                rule_index,
                rule.confidence,
            )
            for rule_index, rule in enumerate(RULES)
            for match in regexes[rule_index].finditer(f" {text} ")
        ]
        assert i % len(RULES) in [detection.rule for detection in unfiltered], text
        assert row.detections == suppress_overlaps(unfiltered), text


def test_overlaps_are_resolved_by_containment_then_priority():
    inner, outer, same_span, low_priority, high_priority, disjoint = (
        Detection(start, stop, "label", rule, 1.0)
        for start, stop, rule in [
            (1, 3, 0),
            (0, 5, 7),
            (0, 5, 8),
            (10, 14, 5),
            (13, 16, 2),
            (16, 18, 9),
        ]
    )
    assert suppress_overlaps(
        [disjoint, same_span, low_priority, inner, high_priority, outer]
    ) == [outer, high_priority, disjoint]


def test_edge_case_rows(spark):
    texts = [*EDGE_CASE_TEXTS, "cc cc by_cc-BY", "all rights", "reserved", "cc byé"]
    texts += [f"{make_random_text(0, 60_000)} all rights reserved"]
    rows = [*enumerate(texts), (None, "cc by"), (0, "cc by"), (0, "cc by")]
    expected = [
        (
            doc_id,
            len(alphanumeric_words(text)),
            [start for start, _ in find_phrase_positions(text)],
        )
        for doc_id, text in rows
    ]
    assert_same_rows(
        scan_licenses(make_corpus(spark, rows)).select(
            "doc_id", "n_words", "phrase_starts"
        ),
        expected,
    )
    assert scan_licenses(make_corpus(spark, [])).collect() == []


def test_custom_rules_and_phrases(spark):
    docs = make_corpus(spark, [(1, "no no no: house terms v2")])
    row = scan_licenses(
        docs, [Rule("house", r"house terms v\d", 0.5)], {"no no": "refusal"}
    ).first()
    assert (row.phrase_starts, row.detections) == ([0, 1], [(3, 6, "house", 0, 0.5)])
    assert extract_keywords("(?:gnu )?one tw[o0] non ?stop (?:a|b) last(?: 0)?") == {
        "one",
        "last",
    }
    with pytest.raises(ValueError, match="no keyword"):
        scan_licenses(docs, [Rule("either", "this|that", 1.0)])
