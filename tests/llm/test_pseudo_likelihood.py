"""Tests for the masked language model: gradients, probabilities and prediction quality."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest

from debtlens.llm import queries
from debtlens.llm.pseudo_likelihood import (
    MaskedModelConfig,
    score_pseudo_likelihood,
    train_masked_model,
)
from debtlens.llm.window_network import initialize_network
from debtlens.llm.words import split_words
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import plain
from tests.llm.corpus import (
    make_documents_df,
    read_input_rows,
    edge_case_rows,
    generate_text,
)


def generate_paired_text(seed, n_pairs=150):
    """Generate synthetic text in which each opening word is followed by its matching closing word."""
    return " ".join(
        f"open{kind} close{kind}"
        for kind in random.Random(seed).choices(range(8), k=n_pairs)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(
        spark, [(doc_id, generate_paired_text(doc_id)) for doc_id in range(600)]
    )
    return train_masked_model(
        docs.repartition(3), MaskedModelConfig(epochs=2, merges_per_epoch=2)
    )


def log_probabilities(model, text):
    return model.log_probabilities(split_words(pa.array([text], pa.string())))


def test_training_step_matches_numerical_gradient():
    network = initialize_network(9, 4, 3, 5, np.full(6, 1 / 6))
    windows = np.array([[1, 4, 7, 2]])
    classes = np.array([3])
    initial_params = network.flat()

    def score(index, delta):
        perturbed = network.with_flat(
            initial_params + delta * (np.arange(len(initial_params)) == index)
        )
        return perturbed.log_probabilities(windows, classes)[0]

    numerical_gradient = [
        (score(index, 0.01) - score(index, -0.01)) / 0.02
        for index in range(len(initial_params))
    ]
    network.learn(windows, classes, rate=0.1)
    np.testing.assert_allclose(
        (network.flat() - initial_params) / 0.1, numerical_gradient, atol=1e-3
    )


def test_hierarchical_softmax_step_matches_numerical_gradient():
    network = initialize_network(9, 4, 3, 5, np.full(6, 1 / 6), np.full((4, 3), 1 / 3))
    network = network.with_flat(
        np.random.default_rng(1).normal(0, 0.4, len(network.flat()))
    )
    windows = np.array([[1, 4, 7, 2]])
    classes = np.array([3])
    slots = np.array([1])
    initial_params = network.flat()

    def score(index, delta):
        perturbed = network.with_flat(
            initial_params + delta * (np.arange(len(initial_params)) == index)
        )
        return perturbed.log_probabilities(windows, classes, slots)[0]

    numerical_gradient = [
        (score(index, 0.01) - score(index, -0.01)) / 0.02
        for index in range(len(initial_params))
    ]
    network.learn(windows, classes, rate=0.1, slots=slots)
    np.testing.assert_allclose(
        (network.flat() - initial_params) / 0.1, numerical_gradient, atol=1e-3
    )


@pytest.mark.parametrize("shift", [-200, 50, 200])
def test_probabilities_are_invariant_to_logit_shift(shift):
    network = initialize_network(9, 4, 3, 5, np.full(6, 1 / 6), np.full((4, 3), 1 / 3))
    shifted = network._replace(
        output_bias=network.output_bias + shift, slot_bias=network.slot_bias + shift
    )
    batch = np.array([[1, 4, 7, 2], [0, 3, 3, 8]]), np.array([5, 3]), np.array([0, 1])
    np.testing.assert_allclose(
        shifted.log_probabilities(*batch), network.log_probabilities(*batch), atol=1e-4
    )


def test_context_distinguishes_same_shape_words_without_embeddings(spark):
    def generate_triples(seed):
        """Generate synthetic text in which each word has its matching cue on both sides."""
        return " ".join(
            f"cue{kind} word{kind} cue{kind}"
            for kind in random.Random(seed).choices(range(4), k=100)
        )

    docs = make_documents_df(
        spark, [(doc_id, generate_triples(doc_id)) for doc_id in range(400)]
    ).repartition(1)
    model = train_masked_model(
        docs, MaskedModelConfig(word_classes=0, embedded_words=4, merges_per_epoch=1)
    )
    matched_scores = log_probabilities(
        model, "cue2 cue0 word0 cue0 cue1 word1 cue1 cue3"
    )
    swapped_scores = log_probabilities(
        model, "cue2 cue0 word1 cue0 cue1 word0 cue1 cue3"
    )
    assert (
        np.exp(matched_scores[[2, 5]]).min() > 0.8
        and np.exp(swapped_scores[[2, 5]]).max() < 0.1
    )
    assert matched_scores.sum() > swapped_scores.sum() + 4


def test_predicts_held_out_words_from_left_and_right_context(model):
    scores = log_probabilities(model, generate_paired_text("held out"))
    right_context_prob = np.exp(scores[::2].mean())
    left_context_prob = np.exp(scores[1::2].mean())
    assert min(right_context_prob, left_context_prob) > 0.8


def test_masked_word_does_not_leak_and_probabilities_sum_to_one(model):
    words = [f"{side}{kind}" for side in ("open", "close") for kind in range(8)]
    probabilities = [
        math.exp(log_probabilities(model, f"open1 close1 {word} close5 open2")[2])
        for word in words
    ]
    assert 0.98 < sum(probabilities) <= 1.0001
    assert words[np.argmax(probabilities)] == "open5"


def test_shuffled_and_out_of_vocabulary_text_has_higher_perplexity(spark, model):
    text = generate_paired_text("held out")
    texts = [
        text,
        " ".join(random.Random(1).sample(text.split(), 300)),
        "words that it never saw",
    ]
    scored = score_pseudo_likelihood(
        make_documents_df(spark, list(enumerate(texts))), model
    ).orderBy("doc_id")
    held_out_perplexity, shuffled_perplexity, oov_perplexity = (
        row.pseudo_perplexity for row in scored.collect()
    )
    assert (
        held_out_perplexity < 1.5 and shuffled_perplexity > 10 and oov_perplexity > 10
    )


def test_edge_case_rows_are_scored_independently_without_truncation(spark):
    docs = make_documents_df(spark, edge_case_rows())
    model = train_masked_model(
        docs,
        MaskedModelConfig(counted_words=100, embedded_words=50, merges_per_epoch=1),
    )
    scores = score_pseudo_likelihood(docs, model).collect()
    local_scores = sorted(
        (len(plain.words(text)), log_probabilities(model, text).sum())
        for _, text in edge_case_rows()
    )
    expected = [
        (count, pytest.approx(total, rel=1e-5)) for count, total in local_scores
    ]
    assert (
        sorted((row.n_tokens, row.pseudo_log_likelihood) for row in scores) == expected
    )
    assert all((row.pseudo_perplexity is None) == (row.n_tokens == 0) for row in scores)


def test_scores_are_invariant_to_number_of_word_counts_sent_to_tasks(
    spark, cluster_like
):
    rows = [
        (i % 5 or None, " ".join([generate_text(i, 30)] * (1 + i % 4)))
        for i in range(12)
    ]
    docs = make_documents_df(spark, rows + rows[:2])

    def train_and_score(counted_words):
        config = MaskedModelConfig(
            word_classes=4,
            embedded_words=20,
            counted_words=counted_words,
            merges_per_epoch=1,
        )
        scored = score_pseudo_likelihood(docs, train_masked_model(docs, config))
        return sorted(
            (row.doc_id or 0, row.n_tokens, row.pseudo_log_likelihood)
            for row in scored.collect()
        )

    baseline = train_and_score(10_000)
    assert len(baseline) == 14
    for counted_words in (0, 150):
        np.testing.assert_allclose(train_and_score(counted_words), baseline, rtol=1e-9)


def test_empty_input_yields_usable_model_and_no_scores(spark):
    model = train_masked_model(make_documents_df(spark, []))
    assert score_pseudo_likelihood(make_documents_df(spark, []), model).isEmpty()
    assert np.isfinite(log_probabilities(model, "any text")).all()


def test_query_scores_all_words_and_outperforms_unigram_baseline(spark, medium_dir):
    docs = read_input_rows(medium_dir)
    scores = queries.pseudo_likelihood(spark, medium_dir)
    assert_same_rows(
        scores.select("doc_id", "n_tokens"),
        [(doc_id, len(plain.words(text))) for doc_id, text in docs],
    )
    counts = np.unique(
        [word for _, text in docs for word in plain.words(text)], return_counts=True
    )[1]
    unigram_log_likelihood = counts @ np.log(counts / counts.sum())
    assert (
        sum(total for (total,) in collect_rows(scores.select("pseudo_log_likelihood")))
        > unigram_log_likelihood
    )


@pytest.mark.parametrize("width", [3, 16])
def test_minibatch_training_and_scoring_match_individual_steps(width):
    rng = np.random.default_rng(2)
    batched_network = initialize_network(
        40, 4, width, 8, np.full(6, 1 / 6), np.full((4, 5), 1 / 5)
    )
    stepwise_network = batched_network.with_flat(batched_network.flat())
    windows = rng.integers(40, size=(1100, 4))
    classes = rng.integers(6, size=1100)
    slots = rng.integers(5, size=1100)
    batched_network.learn(windows, classes, 0.5, slots, batch_size=512)
    for indices in np.split(np.arange(1100), [512, 1024]):
        stepwise_network.learn(
            windows[indices],
            classes[indices],
            0.5 * (len(indices) / 512) ** 0.5,
            slots[indices],
        )
    np.testing.assert_allclose(
        batched_network.flat(), stepwise_network.flat(), atol=1e-6
    )
    scores = batched_network.log_probabilities(windows, classes, slots, batch_size=512)
    np.testing.assert_allclose(
        scores, stepwise_network.log_probabilities(windows, classes, slots), atol=1e-5
    )
