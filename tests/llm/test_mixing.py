import numpy as np
import pytest

from kerbline.llm import queries
from kerbline.llm.mixing import (
    MixtureTargets,
    apply_mixture,
    fit_domain_classifier,
    fit_mixture,
)
from kerbline.llm.tables import default_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus,
    make_random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, data_folder, capture_explain

LABELLED_SCHEMA = "text string, domain string"


@pytest.fixture(scope="module")
def classifier(spark):
    """Fit a classifier on domains that use the same words in different proportions, so posteriors are far from 0 and 1."""
    rows = [
        ("sun sun sun rain wind", "dry"),
        ("sun rain rain rain wind", "wet"),
        (None, "dry"),
        ("wind", None),
    ]
    return fit_domain_classifier(make_corpus(spark, rows * 20, LABELLED_SCHEMA))


def make_weather_corpus(spark, *extra_rows):
    texts = (
        " ".join(["sun"] * (n % 7) + ["rain"] * (n % 4) + ["wind"] * (n % 3))
        for n in range(600)
    )
    return make_corpus(spark, [*enumerate(texts), *extra_rows])


def expected_tokens(rows) -> np.ndarray:
    return sum(row.rate * row.n_tokens * np.array(row.posteriors) for row in rows)


def test_true_language_shares_match_temperature_scaled_targets(spark):
    language_by_id = {
        row["doc_id"]: row["lang"] for row in read_sample_rows("documents")
    }
    rows = queries.domain_mixture(spark, data_folder("sf0.01")).toPandas()
    language = rows.doc_id.map(language_by_id)
    assert len(rows) == len(language_by_id) and (rows.domain == language).mean() > 0.99
    target_weights = rows.n_tokens.groupby(language).sum() ** 0.5
    for column, tolerance in (("rate", 0.003), ("copies", 0.03)):
        shares = (rows[column] * rows.n_tokens).groupby(
            language
        ).sum() / rows.n_tokens.sum()
        assert shares.tolist() == pytest.approx(
            (target_weights / target_weights.sum()).tolist(), abs=tolerance
        )


def test_soft_memberships_meet_targets_with_rates_at_bounds(spark, classifier):
    targets = MixtureTargets(
        {"dry": 1, "wet": 1, "unknown": 5}, max_rate=1, total_tokens=1300
    )
    mixture = fit_mixture(
        make_weather_corpus(spark), classifier, default_vocabulary(), targets
    )
    rows = mixture.rates.collect()
    assert np.median([max(row.posteriors) for row in rows]) < 0.8
    assert expected_tokens(rows) == pytest.approx([650, 650], abs=1.3)
    assert mixture.expected == pytest.approx(expected_tokens(rows))
    assert (min(row.rate for row in rows), max(row.rate for row in rows)) == (0, 1)


def test_infeasible_targets_are_capped_at_max_rate(spark, classifier):
    mixture = fit_mixture(
        make_weather_corpus(spark),
        classifier,
        default_vocabulary(),
        MixtureTargets(max_rate=2, total_tokens=10**6),
    )
    assert {row.rate for row in mixture.rates.collect()} == {2}
    assert mixture.expected == pytest.approx(2 * mixture.available)


@pytest.mark.parametrize("max_rate, share", [(1, 0.6), (4, 1)])
def test_single_document_domain_does_not_shrink_mixture(spark, max_rate, share):
    rows = [
        (row["doc_id"], row["text"], row["lang"])
        for row in read_sample_rows("documents")
    ]
    docs = make_corpus(
        spark, [*rows, (-1, rows[0][1], "stray")], f"doc_id bigint, {LABELLED_SCHEMA}"
    )
    mixture = fit_mixture(
        docs,
        fit_domain_classifier(docs),
        default_vocabulary(),
        MixtureTargets(max_rate=max_rate),
    )
    assert mixture.expected.sum() / mixture.available.sum() == pytest.approx(
        share, abs=0.01
    )


def test_small_domains_are_capped_and_excess_weight_is_redistributed():
    targets = MixtureTargets(
        {"a": 1, "b": 1, "c": 1, "d": 2}, max_rate=2, total_tokens=1000
    )
    target_tokens = targets.tokens(
        list("abcde"), np.array([5.0, 105, 1000, 1000, 1000])
    )
    assert target_tokens == pytest.approx([10, 210, 260, 520, 0])


def test_edge_case_rows_are_replicated_by_copy_count(spark, classifier):
    edge_case_rows = [
        *((None, text) for text in EDGE_CASE_TEXTS),
        (-1, "rain"),
        (-1, "rain"),
        (-1, "sun"),
        (-2, make_random_text(0, 20_000)),
    ]
    docs = make_weather_corpus(spark, *edge_case_rows)
    mixture = fit_mixture(
        docs,
        classifier,
        default_vocabulary(),
        MixtureTargets(total_tokens=200_000),
        max_steps=2,
    )
    rates = mixture.rates.collect()
    mixed_df = apply_mixture(docs, mixture)
    assert len(rates) == docs.count() and all(
        abs(row.copies - row.rate) < 1 < row.rate for row in rates
    )
    assert mixed_df.dtypes == docs.dtypes
    expected = [(row.doc_id, row.text_hash) for row in rates for _ in range(row.copies)]
    assert_same_rows(mixed_df.selectExpr("doc_id", "xxhash64(text)"), expected)


def test_mixture_applies_to_new_documents_without_shuffle(
    spark, classifier, without_broadcasts
):
    targets = MixtureTargets({"dry": 1, "wet": 1}, max_rate=1, total_tokens=1300)
    mixture = fit_mixture(
        make_weather_corpus(spark, (-1, "sun sun rain")),
        classifier,
        default_vocabulary(),
        targets,
    )
    new_docs = spark.range(10_000).selectExpr(
        "int(id) AS doc_id", "'sun sun rain' AS text", "1 AS col", "2 AS `a.b`"
    )
    mixed_df = apply_mixture(new_docs, mixture)
    assert (
        "Exchange" not in capture_explain(mixed_df)
        and mixed_df.dtypes == new_docs.dtypes
    )
    assert mixed_df.count() / 10_000 == pytest.approx(
        mixture.rates.where("doc_id = -1").first().rate, abs=0.02
    )


def test_mixture_is_noop_without_domains_or_documents(spark, classifier):
    empty_classifier = fit_domain_classifier(make_corpus(spark, [], LABELLED_SCHEMA))
    rates_df = fit_mixture(
        make_corpus(spark, [(1, "text"), (2, None)]),
        empty_classifier,
        default_vocabulary(),
    ).rates
    assert rates_df.select("rate", "copies").collect() == [(1, 1)] * 2
    assert (
        fit_mixture(
            make_corpus(spark, []), classifier, default_vocabulary()
        ).rates.collect()
        == []
    )


@pytest.mark.parametrize(
    "settings",
    [{"weights": {"a": -1}}, {"weights": {}}, {"max_rate": 0}, {"temperature": 0}],
)
def test_rejects_invalid_targets(settings):
    with pytest.raises(ValueError):
        MixtureTargets(**settings)
