import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import collect_by_doc_id, make_docs_df, prose, spam
from tests.support import row_multiset, rows
from tillhouse.llm.labelled import sample_labelled_documents
from tillhouse.llm.network import fit_network, fit_temperature
from tillhouse.llm.quality import drop_low_quality, fit_quality_model, score_quality
from tillhouse.llm.random_indexing import (
    EMBEDDING_DIM,
    learn_word_vectors,
    pool_word_vectors,
)

LABELS_SCHEMA = "doc_id bigint, label int"


def test_rejects_unseen_spam_and_keeps_unseen_prose(spark):
    rng = random.Random(3)
    labels = [doc_id % 4 > 0 for doc_id in range(400)]
    docs = make_docs_df(
        spark,
        [
            (prose if is_prose else spam)(rng, rng.randint(30, 200))
            for is_prose in labels
        ],
    )
    model = fit_quality_model(
        docs,
        spark.createDataFrame([(n, int(labels[n])) for n in range(200)], LABELS_SCHEMA),
    )
    scored = collect_by_doc_id(score_quality(docs, model))
    assert np.mean([scored[n].predicted == labels[n] for n in range(200, 400)]) >= 0.98
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored.values()
    )
    assert collect_by_doc_id(drop_low_quality(docs, model)).keys() == {
        n for n, row in scored.items() if row.predicted
    }


def test_words_with_same_context_get_same_vector(spark):
    vectors = learn_word_vectors(
        make_docs_df(spark, ["a cat sleeps", "a dog sleeps", "big red car"])
    )
    cat, dog, red = pool_word_vectors(
        make_docs_df(spark, ["cat", "dog", "red"])
        .orderBy("doc_id")
        .toArrow()["text"]
        .chunk(0),
        vectors,
    )
    assert (
        cat[:EMBEDDING_DIM] @ dog[:EMBEDDING_DIM] == pytest.approx(1)
        and cat[:EMBEDDING_DIM] @ red[:EMBEDDING_DIM] < 0.6
    )


def test_large_vocabulary_has_mostly_distinct_vectors(spark):
    vocabulary = [f"w{n}x" for n in range(10_000)]
    vectors = learn_word_vectors(
        make_docs_df(spark, [f"{n} {word} {n}" for n, word in enumerate(vocabulary)])
    )
    assert (
        len(np.unique(pool_word_vectors(pa.array(vocabulary), vectors), axis=0)) > 9_000
    )


def test_fitting_and_scoring_keep_one_copy_of_word_vectors_in_memory(spark):
    docs = make_docs_df(spark, ["a cat sleeps", "big red car"])
    labels_df = spark.createDataFrame([(0, 1), (1, 0)], LABELS_SCHEMA)
    tracemalloc.start()
    try:
        model = fit_quality_model(docs, labels_df)
        assert rows(drop_low_quality(docs, model), "doc_id") == [(0,)]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * model.word_vectors.nbytes


def test_word_vector_count_is_configurable(spark):
    docs = make_docs_df(spark, ["A cat sleeps.", "1 dog; (asleep)"])
    model = fit_quality_model(
        docs, spark.createDataFrame([(0, None)], LABELS_SCHEMA), slots=1000
    )
    assert model.word_vectors.shape == (1000, EMBEDDING_DIM)
    assert np.linalg.norm(
        pool_word_vectors(pa.array(["cat"]), model.word_vectors)[0, :EMBEDDING_DIM]
    ) == pytest.approx(1)
    with pytest.raises(ValueError, match="slots"):
        learn_word_vectors(docs, slots=10)


def test_network_learns_nonlinear_boundary_and_calibrates_to_label_noise():
    rng = np.random.default_rng(0)
    features = rng.choice([-1.0, 1.0], (4000, 2))
    true_labels = features[:, 0] * features[:, 1] > 0
    network = fit_network(
        features, (true_labels ^ (rng.random(4000) < 0.2)).astype(int)
    )
    assert network.probabilities(features) == pytest.approx(
        np.where(true_labels, 0.8, 0.2), abs=0.05
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)


def test_accepts_all_documents_when_no_labels_are_usable(spark):
    docs = make_docs_df(spark, ["some text", "", None])
    model = fit_quality_model(
        docs, spark.createDataFrame([(0, None), (1, 7), (99, 0)], LABELS_SCHEMA)
    )
    assert row_multiset(score_quality(docs, model), "score", "predicted") == {
        (0.5, 1): 3
    }


def test_sample_respects_limit_and_skips_null_or_conflicting_labels(spark):
    docs = make_docs_df(spark, ["b", "a", "c", "d", "e", "f"], [1, 1, 2, 3, 4, None])
    labels_df = spark.createDataFrame(
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (5, 0), (None, 1)],
        LABELS_SCHEMA,
    )
    assert sorted(rows(sample_labelled_documents(docs, labels_df, 9))) == [
        (1, 1, "a"),
        (4, 0, "e"),
    ]
    assert sample_labelled_documents(docs, labels_df, 1).count() == 1
