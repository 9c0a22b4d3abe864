"""Test the window network with numerical checks, and the trained model on held-out text."""

from math import exp, isfinite, log
from random import Random

import numpy as np
import pytest

from flightlake.llm import queries
from flightlake.llm.pseudo_likelihood import (
    N_SUFFIX_BUCKETS,
    score_likelihood,
    train_language_model,
)
from flightlake.llm.window_network import N_UNITS, WindowNetwork
from tests.llm.corpus import collect_by_id, make_documents, make_text_df


def generate_markov_words(rng: Random, count: int) -> list[str]:
    """Generate words from a Markov chain with two possible successors per word.

    Both the left and right context are needed to determine a masked word.
    """
    states = [rng.randrange(40)]
    while len(states) < count:
        states.append((2 * states[-1] + rng.randrange(2)) % 40)
    return [f"w{state}" for state in states]


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    texts = [" ".join(generate_markov_words(rng, 1000)) for _ in range(3000)]
    return train_language_model(make_documents(spark, [*texts, None, ""]), epochs=2)


@pytest.fixture(scope="module")
def network():
    untrained = WindowNetwork(2, 8)
    return untrained.with_weights(
        np.random.default_rng(0).normal(0, 0.4, len(untrained.weights))
    )


def test_masked_distribution_sums_to_one_and_depends_on_left_and_right_context(network):
    def predict_distribution(left: int, right: int) -> np.ndarray:
        units = np.array([[1, left, unit, right, 4] for unit in range(N_UNITS)]).ravel()
        return np.exp(network.log_probabilities(units, 2 + 5 * np.arange(N_UNITS)))

    assert predict_distribution(2, 3).sum() == pytest.approx(1, abs=1e-4)
    assert not np.allclose(predict_distribution(2, 3), predict_distribution(9, 3))
    assert not np.allclose(predict_distribution(2, 3), predict_distribution(2, 9))


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    units = rng.integers(0, 200, 60)
    masked_positions = np.arange(2, 58)
    direction = 1e-3 * rng.normal(size=len(network.weights))
    log_prob_plus, log_prob_minus = (
        network.with_weights(network.weights + step)
        .log_probabilities(units, masked_positions)
        .sum()
        for step in (direction, -direction)
    )
    assert network.gradient(units, masked_positions) @ direction == pytest.approx(
        (log_prob_minus - log_prob_plus) / 2, 0.01
    )


def test_perplexity_beats_unidirectional_bound_on_held_out_but_not_shuffled_text(
    spark, model
):
    rng = Random(1)
    words = generate_markov_words(rng, 2000)
    texts = [" ".join(words), " ".join(rng.sample(words, len(words)))]
    rows = collect_by_id(score_likelihood(make_documents(spark, texts), model))
    assert rows[0].perplexity < 2 and rows[1].perplexity > 40


def test_lexicon_counts_every_corpus_token(model):
    assert model.lexicon.unit_counts.sum() == 3_000_000 + N_SUFFIX_BUCKETS


def test_rare_and_long_tokens_are_scored_by_token_frequency(spark):
    # These tokens share a suffix and map to the same unit, so only their counts distinguish them.
    counts = {"sing": 1, "ring": 3, "wandering": 7, "x" * 70 + "ing": 40}
    texts = ["the " * 50, *(f"{token} " * n for token, n in counts.items())]
    model = train_language_model(make_documents(spark, texts), lexicon_size=1, rounds=1)
    eval_texts = [f"the {token} the {token} sing" for token in [*counts, "king"]]
    rows = sorted(score_likelihood(make_documents(spark, eval_texts), model).collect())
    *seen_deltas, unseen_delta = (
        row.log_likelihood - rows[0].log_likelihood for row in rows
    )
    assert seen_deltas == pytest.approx([2 * log(n) for n in counts.values()], abs=1e-4)
    assert unseen_delta < 0


def test_scoring_handles_edge_case_rows(spark, model):
    rows = [(1, None), (2, " "), (3, "W1 w2"), (3, "w1\nw2"), (None, "unseen 日本!?")]
    rows.append((4, "w0 " * 300_000))
    scores = sorted(
        score_likelihood(make_text_df(spark, rows), model).collect(), key=lambda r: r[1]
    )
    assert [row.n_tokens for row in scores] == [0, 0, 2, 2, 3, 300_000]
    assert scores[0][2:] == scores[1][2:] == (0.0, None)
    assert scores[2].log_likelihood == pytest.approx(scores[3].log_likelihood, 1e-5)
    assert scores[4].perplexity == pytest.approx(exp(-scores[4].log_likelihood / 3))


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_trains_usable_model_on_empty_corpus(spark, texts):
    model = train_language_model(make_documents(spark, texts))
    assert score_likelihood(make_documents(spark, texts), model).count() == len(texts)
    assert isfinite(
        score_likelihood(make_documents(spark, ["a b"]), model).first().log_likelihood
    )


def test_scores_all_stored_documents(spark, data_dir):
    scores_df = queries.document_likelihoods(spark, data_dir).filter(
        "log_likelihood < 0"
    )
    assert scores_df.count() == queries.read_table(spark, data_dir, "documents").count()
