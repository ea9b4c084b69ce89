"""Resampling of a corpus to target domain weights when a document can belong partly to several domains.

A classifier estimates each document's share in each domain. Least squares then finds per-document sampling rates
such that each domain's expected token count meets its target. Tokens are words in this module.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    lengths_to_offsets,
    matrix_to_list_array,
    make_text_udf,
    concat_ranges,
    slice_batches,
    sum_over_partitions,
)
from tillhouse.llm.columns import let, named, text_or_empty, with_struct_fields
from tillhouse.llm.labelled import sample_labelled_documents
from tillhouse.llm.words import Words
from tillhouse.session import materialise

_WORD_BUCKETS = 1 << 15

# Naive Bayes would assign a long text entirely to one domain, so classify passages of this many words instead.
_PASSAGE_WORDS = 12


@dataclass(frozen=True)
class DomainClassifier:
    """Multinomial naive Bayes over hashed words, with one row of ``log_likelihoods`` per domain."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    def memberships(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's ``n_tokens`` and its ``posteriors``, averaged over passages weighted by word count."""
        words = Words(texts, fold_case=True)
        # A text with no words gets one empty passage.
        passage_offsets = lengths_to_offsets(
            np.maximum(-(-words.counts // _PASSAGE_WORDS), 1)
        )
        passage_ids = (
            concat_ranges(passage_offsets[:-1] * _PASSAGE_WORDS, words.counts)
            // _PASSAGE_WORDS
        )
        buckets = _hash_to_buckets(words)
        logits = np.tile(self.log_priors, (passage_offsets[-1], 1))
        for domain_index, log_likelihoods in enumerate(self.log_likelihoods):
            logits[:, domain_index] += np.bincount(
                passage_ids, log_likelihoods[buckets], len(logits)
            )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True, initial=-np.inf))
        passage_lengths = np.maximum(
            np.bincount(passage_ids, minlength=len(logits)), 1
        )[:, None]
        domain_tokens = np.add.reduceat(
            passage_lengths * exp_logits / exp_logits.sum(axis=1, keepdims=True),
            passage_offsets[:-1],
        )
        posteriors = matrix_to_list_array(
            domain_tokens / np.maximum(words.counts, 1)[:, None]
        )
        return pa.StructArray.from_arrays(
            [words.counts, posteriors], ["n_tokens", "posteriors"]
        )


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, stored as gradient ``steps`` that are replayed from ``initial_rate`` for each document.

    ``target_tokens`` and ``expected_tokens`` are in the order of ``classifier.domains``. They differ when the targets
    are infeasible, for example because of ``max_rate``.
    """

    classifier: DomainClassifier
    initial_rate: float
    max_rate: float
    steps: tuple[tuple[float, ...], ...]
    target_tokens: tuple[float, ...]
    expected_tokens: tuple[float, ...]


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    max_examples: int = 10_000,
) -> DomainClassifier:
    """Fit a classifier for ``domains`` on at most ``max_examples`` labelled documents.

    ``labels`` has the columns ``doc_id`` and ``label``. Null labels and labels not in ``domains`` are ignored.
    Domains with no words in the training sample are omitted.
    """
    label_index = (
        F.array_position(
            F.lit(list(domains)).cast("array<string>"), F.col("label").cast("string")
        )
        - 1
    )
    sample = sample_labelled_documents(
        docs,
        labels.select("doc_id", label_index.alias("label")).filter("label >= 0"),
        max_examples,
    )

    def count_words_by_domain(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(len(domains) * _WORD_BUCKETS, np.int64)
        for batch in slice_batches(batches):
            words = Words(batch["text"], fold_case=True)
            np.add.at(
                counts,
                batch["label"].to_numpy()[words.text_of()] * _WORD_BUCKETS
                + _hash_to_buckets(words),
                1,
            )
        return counts

    counts = sum_over_partitions(
        sample, count_words_by_domain, len(domains) * _WORD_BUCKETS
    ).reshape(-1, _WORD_BUCKETS)
    observed_indices = np.flatnonzero(counts.any(axis=1))
    totals = counts[observed_indices].sum(axis=1)
    likelihoods = (
        0.99 * counts[observed_indices] / totals[:, None] + 0.01 / _WORD_BUCKETS
    )
    return DomainClassifier(
        tuple(domains[k] for k in observed_indices),
        np.log(totals / totals.sum()),
        np.log(likelihoods),
    )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    tolerance: float = 1e-4,
    max_steps: int = 100,
    budget_share: float = 0.9,
) -> Mixture:
    """Fit sampling rates between 0 and ``max_rate`` that give each domain its share of ``total_tokens``.

    ``weights`` are normalised to sum to 1 over the classifier's domains; a missing weight counts as 0. The token budget
    defaults to ``budget_share`` of the largest budget feasible under ``max_rate``, capped at the corpus size. At a
    share of 1 that largest budget samples the scarcest domain at ``max_rate``; a lower share leaves headroom to
    compensate for multi-domain documents. If no target domain has any tokens, all rates stay equal.

    Fitting uses projected gradient descent. Each domain's squared error is divided by its available tokens, and each
    document's gradient by its length, so a step size of 1 never overshoots. Each step runs one aggregation over all
    documents and collects only the per-domain totals. Iteration stops once a step changes no total by more than
    ``tolerance`` times the budget.
    """
    memberships = materialise(
        docs.select(F.inline(F.array(_domain_posteriors(classifier))))
    )

    def sum_tokens_by_domain(rate: Column) -> np.ndarray:
        weighted = memberships.select(
            (rate * F.col("n_tokens")).alias("tokens"), "posteriors"
        )
        sum_exprs = [
            F.sum(F.col("tokens") * F.col("posteriors")[k])
            for k in range(len(classifier.domains))
        ]
        # Round away floating-point noise from Spark's nondeterministic summation order.
        return np.array(
            [
                float(f"{total or 0:.10g}")
                for total in weighted.agg(F.array(*sum_exprs)).first()[0]
            ]
        )

    available = sum_tokens_by_domain(F.lit(1.0))
    target_shares = np.array(
        [weights.get(domain, 0.0) for domain in classifier.domains], float
    ) * (available > 0)
    if not target_shares.any():
        baseline_tokens = tuple(available * min(1.0, max_rate))
        return Mixture(
            classifier,
            min(1.0, max_rate),
            max_rate,
            (),
            baseline_tokens,
            baseline_tokens,
        )
    target_shares /= target_shares.sum()
    if total_tokens is None:
        total_tokens = min(
            available.sum(),
            budget_share
            * max_rate
            / (target_shares / np.maximum(available, 1e-9)).max(),
        )

    targets = target_shares * total_tokens
    initial_rate = min(float(total_tokens / available.sum()), max_rate)
    steps, expected = [], available * initial_rate
    for _ in range(max_steps):
        steps.append(
            tuple(((targets - expected) / np.maximum(available, 1e-9)).tolist())
        )
        previous = expected
        expected = sum_tokens_by_domain(
            _replay_rate_steps(F.col("posteriors"), initial_rate, max_rate, steps)
        )
        if np.abs(expected - previous).max() <= tolerance * total_tokens:
            break
    return Mixture(
        classifier,
        initial_rate,
        max_rate,
        tuple(steps),
        tuple(targets),
        tuple(expected),
    )


def with_rates(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Add ``n_tokens``, ``posteriors``, the most likely ``domain``, the fitted ``rate`` and the sampled ``copies``.

    ``copies`` is an unbiased stochastic rounding of ``rate`` based on a hash of ``seed``, id and text, so task
    retries and duplicate rows get the same result. A text with no words gets the domain priors as its posteriors
    and contributes no tokens. Ties resolve to the first domain.
    """
    return with_struct_fields(docs, _sampling_decision(mixture, seed))


def resample(docs: DataFrame, mixture: Mixture, seed: int = 0) -> DataFrame:
    """Emit each row unchanged ``copies`` times, as computed by :func:`with_rates`."""
    copies = F.array_repeat(
        F.struct(*map(named, docs.columns)), _sampling_decision(mixture, seed)["copies"]
    )
    return docs.select(F.inline(copies))


def _sampling_decision(mixture: Mixture, seed: int) -> Column:
    uniform_draw = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 11
    ) / float(1 << 53)
    domains = F.lit(list(mixture.classifier.domains)).cast("array<string>")

    def build_decision(membership: Column) -> Column:
        posteriors = membership["posteriors"]
        rate = _replay_rate_steps(
            posteriors, mixture.initial_rate, mixture.max_rate, mixture.steps
        )
        return F.struct(
            membership["n_tokens"].alias("n_tokens"),
            posteriors.alias("posteriors"),
            F.get(
                domains,
                F.array_position(posteriors, F.array_max(posteriors)).cast("int") - 1,
            ).alias("domain"),
            rate.alias("rate"),
            F.floor(rate + uniform_draw).cast("int").alias("copies"),
        )

    return let(_domain_posteriors(mixture.classifier), build_decision)


def _replay_rate_steps(
    posteriors: Column,
    initial_rate: float,
    max_rate: float,
    steps: Sequence[Sequence[float]],
) -> Column:
    """Compute a document's rate after ``steps``. Replaying them is cheaper than storing all rates after each step."""

    def apply_step(rate: Column, step: Column) -> Column:
        unclipped_rate = F.aggregate(
            F.zip_with(posteriors, step, lambda posterior, delta: posterior * delta),
            rate,
            lambda acc, x: acc + x,
        )
        return F.least(F.greatest(unclipped_rate, F.lit(0.0)), F.lit(float(max_rate)))

    steps_col = F.from_json(
        F.lit(str([list(step) for step in steps])), "array<array<double>>"
    )
    return F.aggregate(steps_col, F.lit(float(initial_rate)), apply_step)


def _domain_posteriors(classifier: DomainClassifier) -> Column:
    return make_text_udf(
        classifier.memberships, "struct<n_tokens: bigint, posteriors: array<double>>"
    )(text_or_empty())


def _hash_to_buckets(words: Words) -> np.ndarray:
    return (words.hashes() % _WORD_BUCKETS).astype(np.int64)
