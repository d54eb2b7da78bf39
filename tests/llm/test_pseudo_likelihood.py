"""The window network is a valid masked language model that scores fluent text above noise."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from rxlists.llm import pseudo_likelihood
from rxlists.llm.pseudo_likelihood import (
    TrainingConfig,
    fit_masked_model,
    score_corpus,
    score_documents,
)
from rxlists.llm.window_network import WindowNetwork
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_documents_df,
    generate_text,
)

SMALL_TRAINING_CONFIG = TrainingConfig(side=18, batch_size=128, tokens_per_shard=12_000)


def counting(seed, n_words=100):
    """Generate synthetic text in which each word is usually determined by the previous one."""
    rng, word_ids = random.Random(seed), [seed % 40]
    while len(word_ids) < n_words:
        word_ids.append(
            (word_ids[-1] + 1) % 40 if rng.random() < 0.9 else rng.randrange(100)
        )
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pseudo_likelihood, "_NETWORKS_PER_AVERAGE", 2)
        return fit_masked_model(
            make_documents_df(spark, enumerate(map(counting, range(500)))),
            SMALL_TRAINING_CONFIG,
        )


@pytest.fixture
def network():
    network = WindowNetwork(np.arange(16.0), reach=2, width=3, seed=0)
    network.state[0] *= 10
    return network


def test_masked_token_probabilities_sum_to_one(network):
    documents = np.array(
        [[3, 5, candidate, 7] for candidate in range(1, 16)], np.uint16
    )
    masked_log_probs = network.log_probabilities(documents.ravel(), np.full(15, 4))[
        2::4
    ]
    assert np.exp(masked_log_probs).sum() == pytest.approx(1, abs=0.005)


def test_training_gradient_matches_finite_differences(network):
    tokens = np.array([3, 5, 3, 9, 15, 3], np.uint16)
    lengths = np.array([4, 0, 2])
    initial_weights = network.state[0].copy()
    numerical_grad = np.zeros(network.state[0].shape)
    for index in np.ndindex(initial_weights.shape):
        for delta in (0.01, -0.01):
            network.state[0][index] = initial_weights[index] + delta
            numerical_grad[index] -= network.log_probabilities(
                tokens, lengths
            ).sum() / (2 * delta)
        network.state[0][index] = initial_weights[index]

    network.train(tokens, lengths, batch_size=6, rate=1.0, seed=[0])

    applied_grad = (initial_weights - network.state[0]) * np.sqrt(network.state[1])
    assert applied_grad == pytest.approx(numerical_grad, abs=0.002)


def test_vocabulary_counts_cover_every_word(model):
    counts = Counter(word for seed in range(500) for word in counting(seed).split())
    frequent_words = sorted(counts, key=lambda word: (-counts[word], word))[
        : 18**2 - 257
    ]

    assert model.vocabulary.words.to_pylist() == frequent_words
    assert model.vocabulary.token_counts.sum() == counts.total()


def test_prediction_uses_left_and_right_context(model):
    def score_center_token(text):
        tokens, _ = model.vocabulary.encode(pa.array(text.split()))
        return model.network.log_probabilities(tokens, np.array([5]))[2]

    one_sided_scores = [
        score_center_token("w8 w9 w10 w31 w32"),
        score_center_token("w28 w29 w10 w11 w12"),
    ]
    assert score_center_token("w8 w9 w10 w11 w12") > max(one_sided_scores)
    assert min(one_sided_scores) > score_center_token("w28 w29 w10 w31 w32") + 1


def test_scores_rank_held_out_text_above_shuffled_text_above_noise(spark, model):
    fluent = [counting(seed) for seed in range(1000, 1020)]
    # Deliberately corrupted for the test.
    shuffled = [" ".join(random.Random(0).sample(text.split(), 100)) for text in fluent]
    documents_df = make_documents_df(
        spark, enumerate([*fluent, *shuffled, "x#9q zz$k! ~~ja"])
    )

    means = [
        row.mean_log_likelihood
        for row in sorted(score_documents(documents_df, model).collect())
    ]

    assert min(means[:20]) > max(means[20:40]) + 1
    assert min(means[20:40]) > means[40]


def test_scores_match_reference_sum_over_words(spark, as_if_large):
    texts = [generate_text(seed, 80) for seed in range(60)]
    fitted_model = fit_masked_model(
        make_documents_df(spark, enumerate(texts)), SMALL_TRAINING_CONFIG
    )
    doc_freqs = Counter(word for text in texts for word in set(text.split()))
    vocabulary = fitted_model.vocabulary
    frequent_words = fitted_model.vocabulary.words.to_pylist()
    suffix_counts = Counter(
        word[-1] for word in doc_freqs.elements() if word not in frequent_words
    )

    def compute_reference_score(text):
        tokens, spelling_log_probs = vocabulary.encode(pa.array(text.split()))
        rare_word_counts = [
            0 if word in frequent_words else max(doc_freqs[word] - 1, 0)
            for word in text.split()
        ]
        totals = np.array([suffix_counts[word[-1]] for word in text.split()])
        emission_probs = np.exp(spelling_log_probs) + rare_word_counts / (totals + 1)
        token_log_probs = fitted_model.network.log_probabilities(
            tokens, np.array([len(tokens)])
        )
        return (token_log_probs + np.log(emission_probs)).sum()

    eval_texts = [
        *texts[:5],
        texts[0],
        generate_text(99, 500),
        "unheard of",
        frequent_words[0],
    ]
    rows = sorted(
        score_documents(
            make_documents_df(spark, enumerate(eval_texts)), fitted_model
        ).collect()
    )

    assert [row.log_likelihood for row in rows] == pytest.approx(
        [*map(compute_reference_score, eval_texts)]
    )


def test_repeated_rare_word_outscores_unseen_word_with_same_bigrams(spark):
    texts = [*map(counting, range(50)), "xabacay xabacay", "xabacay"]
    fitted_model = fit_masked_model(
        make_documents_df(spark, enumerate(texts)), TrainingConfig(side=17, width=4)
    )
    documents_df = make_documents_df(spark, [(1, "xabacay"), (2, "xacabay")])

    seen, unseen = sorted(score_documents(documents_df, fitted_model).collect())

    assert "xabacay" not in fitted_model.vocabulary.words.to_pylist()
    assert seen.log_likelihood > unseen.log_likelihood + 1


def test_edge_case_scores_are_stable_across_partition_counts(spark):
    config = TrainingConfig(side=17, width=4)
    single_partition_rows, multi_partition_rows = (
        score_corpus(make_documents_df(spark, EDGE_CASE_ROWS, n), config)
        .orderBy("doc_id")
        .collect()
        for n in (1, 3)
    )

    token_counts = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(row[:2] for row in single_partition_rows) == to_multiset(
        token_counts
    )
    assert all(
        row[2] < 0 if row.n_tokens else row[2:] == (0, None)
        for row in single_partition_rows
    )
    assert [row[2] for row in single_partition_rows] == pytest.approx(
        [row[2] for row in multi_partition_rows], rel=0.05
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words(spark, rows):
    assert score_corpus(make_documents_df(spark, rows)).collect() == [
        (1, 0, 0, None)
    ] * len(rows)
