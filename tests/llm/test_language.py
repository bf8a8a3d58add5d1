import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from kerbline.llm import queries
from kerbline.llm.kneser_ney import character_ngrams, estimate_models
from kerbline.llm.language import (
    fit_language_identifier,
    identify_languages,
    keep_known_languages,
)
from tests.llm.support import make_corpus, make_random_text, read_sample_rows
from tests.support import assert_same_rows, data_folder, frame

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Syllables of three synthetic test languages.
SYLLABLES = {"aa": "ka lo mit ner sta", "bb": "ши вор да нет", "cc": "ak tol im res"}


def make_language_text(language: str, seed: int, num_words: int = 80) -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def packed(gram: str) -> int:
    return int.from_bytes(gram.encode("utf-16-le"), "little")


def test_character_ngrams_lowercase_letters_and_collapse_separators():
    ngrams, offsets = character_ngrams(["Ab, 7 É", "", "12", "z"])
    assert offsets.tolist() == [0, 5, 5, 5, 7]
    assert ngrams.tolist() == list(
        map(packed, ["   a", "  ab", " ab ", "ab é", "b é ", "   z", "  z "])
    )


def test_models_match_kneser_ney_formula_and_sum_to_one_after_pruning(spark):
    text = f"   {make_random_text(1, 300, 'aaabbcde')} "
    counts = {4: Counter(text[start : start + 4] for start in range(len(text) - 3))}
    for order in (3, 2, 1):
        counts[order] = Counter(gram[1:] for gram in counts[order + 1])

    def reference_probability(gram: str) -> float:
        if not gram:
            return 2**-16
        order_counts = counts[len(gram)]
        n1, n2 = (
            list(order_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        context_counts = [
            count for other, count in order_counts.items() if other[:-1] == gram[:-1]
        ]
        backoff_prob = reference_probability(gram[1:])
        return (
            (
                max(order_counts[gram] - discount, 0)
                + discount * len(context_counts) * backoff_prob
            )
            / sum(context_counts)
            if context_counts
            else backoff_prob
        )

    counts_df = frame(
        spark,
        [(0, packed(gram), n) for gram, n in counts[4].items()],
        "model long, gram long, count long",
    )
    (unpruned,), (pruned,) = estimate_models(counts_df, 1, 10**6), estimate_models(
        counts_df, 1, 200
    )
    ngrams = [*list(counts[4])[:50], "eeee", "abcz", "zzza"]
    expected = [-math.log2(reference_probability(gram)) for gram in ngrams]
    assert unpruned.bits(
        np.array(list(map(packed, ngrams)), np.uint64)
    ) == pytest.approx(expected, rel=1e-5)
    assert len(pruned) <= 200 < len(counts[4])
    continuations = np.arange(1 << 16, dtype=np.uint64) << np.uint64(48) | np.uint64(
        packed("aab")
    )
    assert [
        np.exp2(-model.bits(continuations)).sum() for model in (unpruned, pruned)
    ] == pytest.approx([1, 1])


@pytest.mark.parametrize(
    "bound", [{}, {"max_grams": 30_000}], ids=["no bound", "a bound that all fit in"]
)
def test_largest_language_in_imbalanced_corpus_is_not_pruned(spark, bound):
    text = make_random_text(0, 1500)
    rows = [
        (0, text, "large"),
        *((n, make_random_text(n, 2), f"small{n}") for n in range(1, 100)),
    ]
    model, _ = fit_language_identifier(
        make_corpus(spark, rows, LABELLED_SCHEMA), **bound
    ).judges[0]
    assert len(model.shares[-1].hashes) == len(set(character_ngrams([text])[0]))


def test_held_out_sample_documents_are_identified_and_accepted(spark):
    true_labels = {row["doc_id"]: row["lang"] for row in read_sample_rows("documents")}
    result = queries.language_id(spark, data_folder("sf0.01")).collect()
    assert sorted((row.doc_id, row.held_out) for row in result) == [
        (n, zlib.crc32(b"%d" % n) % 4 == 2) for n in true_labels
    ]
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id] and not row.rejected
                for row in result
                if row.held_out
            ]
        )
        > 0.99
    )
    assert all(0 <= row.score <= 1 for row in result)


def test_rejects_unknown_languages_and_non_alphabetic_texts(spark):
    rows = [
        (None, make_language_text(language, seed), language)
        for language in ("aa", "bb")
        for seed in range(60)
    ]
    identifier = fit_language_identifier(
        make_corpus(
            spark,
            [*rows, (1, None, "aa"), (2, make_language_text("cc", 0), None)],
            LABELLED_SCHEMA,
        )
    )
    accepted = [
        (1, make_language_text("aa", 100)),
        (1, make_language_text("aa", 100)),
        (None, make_language_text("bb", 101).upper()),
        (3, "Kalo."),
    ]
    accepted += [
        (
            4,
            f"{make_language_text('bb', 102, 300)} {make_language_text('aa', 103, 50_000)}",
        )
    ]
    rejected = [
        (5, make_language_text("cc", 104)),
        (6, make_random_text(0, 80)),
        (7, "日本語のテキスト"),
        (8, None),
        (9, ""),
        (10, "12 + 3 😀"),
    ]
    docs = make_corpus(spark, accepted + rejected)
    predictions = {
        row.doc_id: row for row in identify_languages(docs, identifier).collect()
    }
    assert [
        predictions[n].lang_pred for n in (1, None, 3, 4, 5, 8, 9, 10)
    ] == "aa bb aa aa aa und und und".split()
    assert (
        min(predictions[n].score for n, _ in accepted)
        > 0.9
        > 0.05
        > max(predictions[n].score for n, _ in rejected)
    )
    filtered_docs = keep_known_languages(docs, identifier)
    assert filtered_docs.dtypes == docs.dtypes
    assert_same_rows(filtered_docs.select("doc_id", "text"), accepted)


def test_rejects_mislabelled_gibberish(spark):
    rows = [(seed, make_language_text("aa", seed), "aa") for seed in range(60)]
    docs = make_corpus(
        spark, [*rows, *[(-1, make_random_text(0, 300), "aa")] * 3], LABELLED_SCHEMA
    )
    assert_same_rows(
        keep_known_languages(docs, fit_language_identifier(docs)).select(
            "doc_id", "text", "lang"
        ),
        rows,
    )


def test_language_ties_are_broken_alphabetically(spark):
    docs = make_corpus(
        spark, [(1, "same words", "zz"), (2, "same words", "yy")], LABELLED_SCHEMA
    )
    assert {
        row.lang_pred
        for row in identify_languages(docs, fit_language_identifier(docs)).collect()
    } == {"yy"}
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_identifier(docs, max_languages=1)


def test_empty_training_set_predicts_undetermined(spark):
    identifier = fit_language_identifier(make_corpus(spark, [], LABELLED_SCHEMA))
    assert identify_languages(make_corpus(spark, []), identifier).collect() == []
    predictions = identify_languages(
        make_corpus(spark, [(1, "text"), (2, None)]), identifier
    )
    assert_same_rows(
        predictions, [(1, "und", 0.0, None, False), (2, "und", 0.0, None, True)]
    )
