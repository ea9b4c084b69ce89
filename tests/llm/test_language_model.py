import random

import numpy as np
import pytest

from tests.llm.corpus import collect_by_doc_id, make_docs_df, prose
from tests.support import rows
from tillhouse.llm.gru import END, GRU, NUM_SYMBOLS
from tillhouse.llm.language_model import score_documents, train_language_model


@pytest.fixture
def network() -> GRU:
    """Return a GRU with random double-precision weights."""
    return GRU(5, np.random.default_rng(0).normal(0, 0.5, len(GRU(5).weights)))


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    targets = rng.integers(1, NUM_SYMBOLS, (6, 2))
    targets[2, 0] = targets[-1] = END
    gradient, _ = network.gradient(
        np.roll(targets, 1, axis=0), targets, network.empty_state(2)
    )

    def loss(weights: np.ndarray) -> float:
        return (
            -GRU(5, weights)
            .log_probabilities(targets.T.ravel(), np.array([3, 3, 6]))
            .mean()
        )

    for layer in ("embedding", "input", "recurrent", "to_class", "to_member"):
        perturbation = GRU(5, np.zeros_like(network.weights))
        getattr(perturbation, layer)[:] = rng.normal(
            0, 1e-6, getattr(perturbation, layer).shape
        )
        loss_delta = (
            loss(network.weights + perturbation.weights)
            - loss(network.weights - perturbation.weights)
        ) / 2
        assert loss_delta == pytest.approx(gradient @ perturbation.weights, rel=1e-5)


def test_next_symbol_probabilities_sum_to_one(network):
    sequences = np.array([(7, 300, symbol, END) for symbol in range(NUM_SYMBOLS)])
    log_probs = network.log_probabilities(sequences.ravel(), np.full(NUM_SYMBOLS, 4))
    assert np.exp(log_probs[2::4]).sum() == pytest.approx(1)


def test_hidden_state_persists_within_and_resets_between_sequences(network):
    rng = np.random.default_rng(2)
    sequences = [
        np.append(rng.integers(1, NUM_SYMBOLS, length), END)
        for length in (0, 5000, 3, 2500, 2500, 4000, 1)
    ]
    batched = network.log_probabilities(
        np.concatenate(sequences), np.array([len(seq) for seq in sequences])
    )
    unbatched = [
        network.log_probabilities(seq, np.array([len(seq)])) for seq in sequences
    ]
    assert batched == pytest.approx(np.concatenate(unbatched))


def test_model_learns_word_order(spark):
    rng = random.Random(4)

    def make_counting_sequence() -> list[str]:
        start = rng.randrange(30)
        return [f"n{number % 30}" for number in range(start, start + 60)]

    model = train_language_model(
        make_docs_df(spark, [" ".join(make_counting_sequence()) for _ in range(300)])
    )
    holdout = make_counting_sequence()
    scores = collect_by_doc_id(
        score_documents(
            make_docs_df(spark, [" ".join(holdout), " ".join(rng.sample(holdout, 60))]),
            model,
        )
    )
    assert scores[0].base_score == pytest.approx(scores[1].base_score)
    assert (
        scores[0].score > scores[0].base_score / 4
        and scores[1].score < scores[1].base_score
    )


def test_counts_are_exact_regardless_of_broadcast_limit(spark, many_tasks):
    rng = random.Random(5)
    train_df, holdout_df = (
        make_docs_df(spark, [prose(rng, 80) for _ in range(10)] + [None])
        for _ in range(2)
    )

    def train_and_score(max_common_words: int) -> list[tuple]:
        scores_df = score_documents(
            holdout_df,
            train_language_model(train_df, merges=0, max_common_words=max_common_words),
        )
        return sorted(
            rows(scores_df, "doc_id", "n_tokens", "n_known", "round(base_score, 8)")
        )

    assert train_and_score(3) == train_and_score(10_000)


def test_scores_match_hand_computed_values(spark):
    model = train_language_model(make_docs_df(spark, ["A a b", "a"]), merges=0)
    assert (model.documents, model.tokens, model.distinct_tokens) == (2, 6, 3)
    scores = collect_by_doc_id(
        score_documents(make_docs_df(spark, ["a unseen", None]), model)
    )
    assert [(row.n_tokens, row.n_known) for row in (scores[0], scores[1])] == [
        (3, 2),
        (1, 1),
    ]
    assert [10**row.base_score for row in (scores[0], scores[1])] == pytest.approx(
        [0.4 * 0.1 * 0.3, 0.3]
    )
    # An untrained network predicts unigram probabilities with add-one smoothing over all symbols.
    assert 10 ** scores[0].score == pytest.approx(
        4 * 1 * 3 / model.symbol_shares.sum() ** 3, rel=1e-4
    )
