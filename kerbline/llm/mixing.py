"""Resample a corpus to target domain weights using probabilistic domain assignments.

A classifier trained on a labelled table gives each document a posterior over the domains. A document with
``n`` tokens, posterior ``p`` and sampling rate ``r`` contributes ``r * n * p`` expected tokens per domain. Rates are
fitted to match these totals to the targets, using least squares subject to ``0 <= r <= max_rate``.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import as_matrix, to_list_column, row_sums, softmax
from kerbline.llm.tasks import (
    Batches,
    Columns,
    collect_class_labels,
    count_keys,
    map_partitions,
    map_texts,
    apply_text_udf,
)
from kerbline.llm.tokens import ENCODING_SLICE_BYTES, Vocabulary
from kerbline.llm.words import SPLIT_ON_PUNCTUATION, Words
from kerbline.storage.workspace import store

_WORD_BUCKETS = 1 << 14


def _word_buckets(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(_WORD_BUCKETS)).view(np.int64)


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words, with a log prior and a row of log likelihoods per domain."""

    domains: list[str]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return domain probabilities per text. Words are highly correlated, so ``n`` words count as ``sqrt(n)``."""
        words = Words(texts, SPLIT_ON_PUNCTUATION)
        buckets = _word_buckets(words)
        log_likelihoods = np.array(
            [row_sums(row[buckets], words.offsets) for row in self.log_likelihoods]
        )
        tempered = log_likelihoods.reshape(-1, len(texts)) / np.sqrt(
            np.maximum(words.counts, 1)
        )
        return softmax(self.log_priors + tempered.T)


def fit_domain_classifier(
    labelled_docs: DataFrame, max_domains: int = 256
) -> DomainClassifier:
    """Train a classifier on the full ``text`` of every row with a non-null ``domain``.

    Each domain takes 128 KB, so ``max_domains`` limits the collect and broadcast size. Exceeding it raises an error.
    """
    labelled_docs = labelled_docs.select(
        "text", F.col("domain").cast("string")
    ).dropna()
    domains = collect_class_labels(labelled_docs, "domain", max_domains)

    def build_domain_word_keys(batch: pa.RecordBatch) -> list[tuple[int, np.ndarray]]:
        words = Words(batch["text"], SPLIT_ON_PUNCTUATION)
        return [
            (
                0,
                np.repeat(batch["number"].to_numpy(), words.counts) * _WORD_BUCKETS
                + _word_buckets(words),
            )
        ]

    domain_idx = (
        F.array_position(F.lit(domains).cast("array<string>"), F.col("domain")) - 1
    )
    key_counts = count_keys(
        labelled_docs.select("text", domain_idx.alias("number")), build_domain_word_keys
    ).toArrow()
    counts = np.zeros((len(domains), _WORD_BUCKETS))
    counts.flat[key_counts["key"].to_numpy()] = key_counts["count"].to_numpy()
    domain_totals = counts.sum(axis=1) + 1
    # Smooth towards the corpus-wide word distribution so that unseen words favour no domain.
    background_probs = (counts.sum(axis=0) + 1) / (counts.sum() + _WORD_BUCKETS)
    likelihoods = 0.99 * counts / domain_totals[:, None] + 0.01 * background_probs
    return DomainClassifier(
        domains, np.log(domain_totals / domain_totals.sum()), np.log(likelihoods)
    )


@dataclass(frozen=True)
class MixtureTargets:
    """Target domain weights and token budget for a mixture.

    ``weights`` are relative token shares by domain; unlisted domains get zero. If omitted, the corpus distribution
    is flattened by ``temperature``. ``max_rate`` caps how many times a document is sampled. A domain too small to
    reach its share is sampled at that cap, and its remaining weight is redistributed to the other domains.

    ``total_tokens`` defaults to the smaller of the corpus size and the fraction ``fill`` of the weighted domains'
    capacity at ``max_rate``. A ``fill`` of 1 may leave no headroom to rebalance the domains.
    """

    weights: Mapping[str, float] | None = None
    temperature: float = 2.0
    max_rate: float = 4.0
    total_tokens: float | None = None
    fill: float = 0.6

    def __post_init__(self) -> None:
        if self.temperature <= 0 or self.max_rate <= 0 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "temperature and max_rate must be positive, and total_tokens not negative"
            )
        if not 0 < self.fill <= 1:
            raise ValueError("fill must be in (0, 1]")
        if self.weights is not None and (
            min(self.weights.values(), default=0) < 0 or not any(self.weights.values())
        ):
            raise ValueError("weights must not be negative, and one must be positive")

    def tokens(self, domains: list[str], available: np.ndarray) -> np.ndarray:
        """Return target token counts per domain, redistributing the weight of domains missing from the corpus."""
        if self.weights is None:
            weights = available ** (1 / self.temperature)
        else:
            weights = np.array(
                [self.weights.get(domain, 0.0) for domain in domains]
            ) * (available >= 1)
        if not weights.any():
            return np.zeros(len(domains))
        uncapped, budget = weights > 0, self.total_tokens
        caps = self.max_rate * available * uncapped
        if budget is None:
            # A single domain needs no headroom for rebalancing.
            budget = min(
                available.sum(), caps.sum() * (self.fill if uncapped.sum() > 1 else 1)
            )
        while uncapped.any():
            allocation = np.where(
                uncapped,
                (budget - caps[~uncapped].sum()) * weights / weights[uncapped].sum(),
                caps,
            )
            if (allocation <= caps).all():
                return allocation
            uncapped &= allocation <= caps
        return caps


@dataclass(frozen=True)
class _RateOptimiser:
    """Accelerated projected gradient descent (Beck and Teboulle, 2009) on per-document sampling rates.

    Each domain's squared error is normalised by its available tokens, and each document's step by its token count.
    A step size of 1 is then safe, and a document's gradient is its posterior times the domains' relative ``errors``.
    Tasks recompute rates from this small error history, which avoids rewriting a rate table between steps.
    """

    start: float
    max_rate: float
    errors: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the current rates and the lookahead rates at which the next gradient is evaluated."""
        rates = lookahead = np.full(len(posteriors), min(self.start, self.max_rate))
        for step, errors in enumerate(self.errors):
            rates, previous = (
                np.clip(lookahead - posteriors @ errors, 0, self.max_rate),
                rates,
            )
            lookahead = rates + step / (step + 3) * (rates - previous)
        return rates, lookahead

    def totals(self, memberships: DataFrame, num_domains: int) -> np.ndarray:
        """Sum the expected tokens per domain over all documents, for both the current and lookahead rates."""

        def sum_batches(batches: Batches) -> Iterator[Columns]:
            for batch in batches:
                posteriors = as_matrix(batch["posteriors"])
                sums = (
                    np.stack(self.rates(posteriors)) * batch["n_tokens"].to_numpy()
                ) @ posteriors
                yield {"cell": np.arange(sums.size), "tokens": sums.ravel()}

        sums = map_partitions(
            memberships.select("n_tokens", "posteriors"),
            sum_batches,
            "cell long, tokens double",
        )
        tokens_by_cell = dict(sums.groupBy("cell").sum("tokens").collect())
        return np.array(
            [tokens_by_cell.get(cell, 0.0) for cell in range(2 * num_domains)]
        ).reshape(2, num_domains)


@dataclass(frozen=True)
class SamplingModel:
    """Maps texts to fitted sampling rates. Model size depends on the domain and step counts, not the corpus size."""

    classifier: DomainClassifier
    descent: _RateOptimiser
    seed: int

    def rates(self, texts: pa.Array) -> np.ndarray:
        return self.descent.rates(self.classifier.posteriors(texts))[0]

    def copies(self, rate: Column, text_hash: Column) -> Column:
        """Stochastically round the rate using a hash of id and text, so task retries are deterministic."""
        row_hash = F.xxhash64(F.lit(self.seed), F.col("doc_id").cast("long"), text_hash)
        return F.floor(rate + F.shiftrightunsigned(row_hash, 16) / 2.0**48)


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with ``available``, target (``wanted``) and ``expected`` token counts per domain.

    ``rates`` has one row per input row: ``doc_id``, ``text_hash``, ``n_tokens``, ``posteriors`` (in ``domains``
    order), ``rate``, and ``copies`` (the rate, stochastically rounded using a hash of id and text).
    """

    rates: DataFrame
    domains: list[str]
    available: np.ndarray
    wanted: np.ndarray
    expected: np.ndarray
    sampling: SamplingModel


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    vocabulary: Vocabulary,
    targets: MixtureTargets = MixtureTargets(),
    tolerance: float = 1e-3,
    max_steps: int = 60,
    seed: int = 0,
) -> Mixture:
    """Fit a sampling rate per row. Texts are read once, in full; each step scans a narrow table without shuffling it.

    Stops when every domain's error is within ``tolerance`` times the total target, when progress stalls, or after
    ``max_steps``. Infeasible targets are approximated within the bounds. Null and empty texts have zero tokens and
    use the prior as their posterior. Identical rows get the same rate and copy count, whatever their id. If the
    classifier has no domains or there are no tokens, every rate is ``min(1, max_rate)``. Empty input produces empty
    output.
    """
    domains = classifier.domains
    classifier_bc = docs.sparkSession.sparkContext.broadcast(classifier)

    def compute_memberships(texts: pa.Array) -> Columns:
        token_counts = np.diff(vocabulary.encode(texts)[1])
        return {
            "n_tokens": token_counts,
            "posteriors": to_list_column(classifier_bc.value.posteriors(texts)),
        }

    df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    df = map_texts(
        df,
        compute_memberships,
        "n_tokens long, posteriors array<double>",
        df.columns[:2],
        ENCODING_SLICE_BYTES,
    )
    token_aggs = {
        f"mass_{i}": F.expr(f"sum(n_tokens * posteriors[{i}])")
        for i in range(len(domains))
    }
    memberships = store(df, "memberships", **token_aggs)
    classifier_bc.destroy()

    available = np.array([memberships.measured[name] or 0.0 for name in token_aggs])
    target_tokens = targets.tokens(domains, available)
    optimiser = _RateOptimiser(
        target_tokens.sum() / available.sum() if available.any() else 1.0,
        targets.max_rate,
    )
    expected = lookahead = available * min(optimiser.start, optimiser.max_rate)
    abs_tolerance = tolerance * target_tokens.sum()
    while (
        len(optimiser.errors) < max_steps
        and (np.abs(expected - target_tokens) > abs_tolerance).any()
    ):
        errors = (lookahead - target_tokens) / np.maximum(available, 1)
        optimiser, previous = (
            _RateOptimiser(
                optimiser.start, optimiser.max_rate, (*optimiser.errors, errors)
            ),
            expected,
        )
        expected, lookahead = optimiser.totals(memberships.frame, len(domains))
        if (np.abs(expected - previous) < abs_tolerance / 100).all():
            break

    def add_rates(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            rates, _ = optimiser.rates(as_matrix(batch["posteriors"]))
            yield batch.append_column("rate", pa.array(rates))

    rates_df = map_partitions(
        memberships.frame,
        add_rates,
        memberships.frame.withColumn("rate", F.lit(1.0)).schema,
    )
    sampling_model = SamplingModel(classifier, optimiser, seed)
    rates_df = rates_df.withColumn(
        "copies", sampling_model.copies(F.col("rate"), F.col("text_hash"))
    )
    return Mixture(
        rates_df, domains, available, target_tokens, expected, sampling_model
    )


def apply_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Resample documents by emitting each row ``copies`` times, including rows with null or duplicate ids or texts.

    Rates are recomputed from the texts, so no join or shuffle is needed and ``docs`` may differ from the data that
    ``mixture`` was fitted on. Empty input produces empty output.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(mixture.sampling)
    rate = apply_text_udf(docs.sparkSession, lambda texts: model_bc.value.rates(texts))
    repeats = F.array_repeat(
        F.lit(0), mixture.sampling.copies(rate, F.xxhash64("text")).cast("int")
    )
    return docs.select(F.struct("*").alias("row"), F.explode(repeats)).select("row.*")
