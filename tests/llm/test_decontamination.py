import hashlib
import random

import pytest

from kerbline.llm import decontamination, queries
from kerbline.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    alphanumeric_words,
    make_corpus,
    make_random_text,
    replace_words,
    word_ngrams,
    read_sample_rows,
)
from tests.support import assert_same_rows, data_folder

ITEM_SCHEMA = "item_id bigint, text string"


def reference_exact_matches(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram: dict[tuple, set] = {}
    for item_id, text in items:
        for item_ngram in word_ngrams(alphanumeric_words(text), 10):
            item_ids_by_ngram.setdefault(item_ngram, set()).add(item_id)
    result = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = alphanumeric_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if (
                    doc_ngram := tuple(words[start : start + size])
                ) in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[doc_ngram]
        result.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return result


def test_sample_documents_match_brute_force(spark):
    docs, items = (
        [tuple(row.values())[:2] for row in read_sample_rows(name)]
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc_id,
            num_words,
            num_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            num_matched > 0,
        )
        for doc_id, num_words, num_matched, item_ids in reference_exact_matches(
            docs, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, data_folder("sf0.01")), expected)


def test_edge_case_documents_and_items_match_brute_force(spark, without_broadcasts):
    item_words = make_random_text(1, 30).split()
    items = [
        (9, " ".join(item_words)),
        (10, " ".join(item_words[5:20])),
        (10, "Two words"),
        (10, "Two words"),
        (11, "solo"),
    ]
    items += [(12, "la " * 12), (13, "just seven words stand in this item")]
    items += [(None, "no id here"), (14, None), (15, "?")]
    texts = [
        " ".join(item_words).upper(),
        "-\n".join(item_words[:10]),
        " ".join(item_words[:9]),
    ]
    texts += [" ".join([make_random_text(2, 50_000), *item_words[20:]])]
    texts += [
        "la " * 9,
        "la " * 11,
        "two, words two",
        "words solo",
        "solos",
        "Just seven words stand in this item.",
    ]
    docs = [
        *enumerate([*texts, *EDGE_CASE_TEXTS]),
        (50, "solo"),
        (50, "solo"),
        (50, "clean"),
    ]
    docs += [(None, "no id here"), (None, "ok")]
    tables = (make_corpus(spark, docs), make_corpus(spark, items, ITEM_SCHEMA))
    expected = reference_exact_matches(docs, items)
    result = find_contamination(*tables)
    assert_same_rows(result.drop("spans"), expected)
    assert result.filter("doc_id = 3").first().spans == [(50_000, 50_010)]
    clean_docs = drop_contaminated(*tables)
    assert clean_docs.dtypes == tables[0].dtypes
    assert_same_rows(
        clean_docs.select("doc_id", "text"),
        [doc for doc, row in zip(docs, expected) if not row[2]],
    )


def test_partial_containment_matches_brute_force_with_saturated_prefilter(
    spark, monkeypatch
):
    build_prefilter = decontamination._Sieve.of

    def build_saturated_prefilter(shingles):
        prefilter = build_prefilter(shingles)
        prefilter.cells[:] = -1
        return prefilter

    monkeypatch.setattr(decontamination._Sieve, "of", build_saturated_prefilter)
    rng = random.Random(5)
    items = [(n, make_random_text(n, size)) for n, size in enumerate([40, 22, 2])]
    docs = []
    for doc_id in range(40):
        edits = {
            rng.randrange(22): rng.choice(["", "one", "two more"])
            for _ in range(doc_id % 4)
        }
        body = replace_words(items[doc_id % 3][1], edits).split()[doc_id % 5 :]
        prefix = make_random_text(100 + doc_id, doc_id % 7 * 4)
        suffix = make_random_text(200 + doc_id, doc_id % 2 * 30)
        docs.append((doc_id, " ".join([prefix, *body, suffix])))

    expected = []
    for doc_id, text in docs:
        words, matched_positions = text.split(), set()
        for item_window in (
            window for _, item in items for window in word_ngrams(item.split(), 25)
        ):
            item_shingles = word_ngrams(item_window, 3)
            tolerance = len(item_shingles) * 20 // 100
            for start, doc_window in enumerate(word_ngrams(words, len(item_window))):
                doc_shingles = word_ngrams(doc_window, 3)
                overlap = sum(
                    shingle in doc_shingles[max(i - tolerance, 0) : i + tolerance + 1]
                    for i, shingle in enumerate(item_shingles)
                )
                if overlap >= len(item_shingles) - tolerance:
                    matched_positions.update(range(start, start + len(doc_window)))
        expected.append((doc_id, len(matched_positions)))
    result = find_contamination(
        make_corpus(spark, docs),
        make_corpus(spark, items, ITEM_SCHEMA),
        MatchConfig(25, 3, 80),
    )
    assert 10 < sum(num_matched > 0 for _, num_matched in expected) < 35
    assert_same_rows(result.select("doc_id", "n_hit"), expected)


@pytest.mark.parametrize(("docs", "items"), [([], [(1, "text")]), ([(1, "text")], [])])
def test_empty_tables(spark, docs, items):
    result = find_contamination(
        make_corpus(spark, docs), make_corpus(spark, items, ITEM_SCHEMA)
    )
    assert result.collect() == [(1, 1, 0, [], [])] * len(docs)
