import random

import numpy as np
import pytest

from tests.llm.corpus import collect_by_doc_id, make_docs_df, prose
from tests.support import row_multiset
from tillhouse.llm.mixing import (
    fit_domain_classifier,
    fit_mixture,
    resample,
    with_rates,
)

EQUAL_WEIGHTS = {"en": 1, "de": 1}


@pytest.fixture(scope="module")
def docs(spark):
    """Build 480 English documents, 120 German, 20 split evenly between the two, and one with null text."""
    rng = random.Random(6)
    texts = [prose(rng, 50, "en" if doc_id % 5 else "de") for doc_id in range(600)]
    return make_docs_df(
        spark,
        texts
        + [f"{prose(rng, 25)} {prose(rng, 25, 'de')}" for _ in range(20)]
        + [None],
    )


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels_df = spark.range(300).selectExpr(
        "id AS doc_id", "IF(id % 5 = 0, 'de', 'en') AS label"
    )
    return fit_domain_classifier(docs, labels_df, ["en", "de", "fr"])


def expected_tokens(rows_by_id: dict) -> np.ndarray:
    return sum(
        row.rate * row.n_tokens * np.array(row.posteriors)
        for row in rows_by_id.values()
    )


def test_sampling_rates_meet_targets_and_reflect_domain_posteriors(docs, classifier):
    mixture = fit_mixture(docs, classifier, {**EQUAL_WEIGHTS, "fr": 5})
    results = collect_by_doc_id(with_rates(docs, mixture))
    assert classifier.domains == ("en", "de")
    assert all(results[n].domain == ("en" if n % 5 else "de") for n in range(300, 600))
    assert expected_tokens(results) == pytest.approx([15_500, 15_500], rel=1e-3)
    assert expected_tokens(results) == pytest.approx(mixture.expected_tokens)
    assert (
        results[1].rate
        < np.median([results[n].rate for n in range(600, 620)])
        < results[0].rate
    )
    assert [results[n].posteriors[0] for n in range(600, 620)] == pytest.approx(
        [0.5] * 20, abs=0.07
    )
    assert (results[620].n_tokens, results[620].posteriors) == (
        0,
        pytest.approx([0.8, 0.2]),
    )


def test_sampling_rates_are_bounded_when_targets_are_infeasible(docs, classifier):
    results = collect_by_doc_id(
        with_rates(
            docs,
            fit_mixture(docs, classifier, {"de": 1}, total_tokens=30_000, max_rate=2),
        )
    )
    assert (results[0].rate, results[1].rate) == (2, pytest.approx(0, abs=1e-3))
    assert all(0 <= row.rate <= 2 for row in results.values())


def test_resampling_is_unbiased_and_independent_of_partitioning(docs, classifier):
    mixture = fit_mixture(docs, classifier, EQUAL_WEIGHTS)
    results = collect_by_doc_id(with_rates(docs, mixture))
    sample_counts = row_multiset(resample(docs.repartition(5), mixture), "doc_id")
    assert sample_counts == {
        (doc_id,): row.copies for doc_id, row in results.items() if row.copies
    }
    assert all(abs(row.copies - row.rate) < 1 for row in results.values())
    assert sum(sample_counts[n,] for n in range(0, 600, 5)) == pytest.approx(
        sum(sample_counts.values()) / 2, rel=0.15
    )


def test_keeps_each_document_once_without_labelled_examples(spark, docs):
    classifier = fit_domain_classifier(
        docs, spark.createDataFrame([(0, None)], "doc_id long, label string"), ["en"]
    )
    assert row_multiset(
        with_rates(docs, fit_mixture(docs, classifier, EQUAL_WEIGHTS)),
        "domain",
        "rate",
        "copies",
    ) == {(None, 1, 1): 621}
