"""Tests for the window network and pseudo-likelihood scoring of held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from spillwatt.llm import jobs, likelihood
from spillwatt.llm.arrays import Ragged
from spillwatt.llm.window_network import MaskedBatch, NetworkShape
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import to_sorted_tuples

TINY_SHAPE = NetworkShape(reach=2, embedding=3, hidden=5, branching=3)


def make_masked_batch(weights, *sequences):
    tokens = Ragged(np.concatenate(sequences), np.cumsum([0, *map(len, sequences)]))
    return MaskedBatch(
        TINY_SHAPE, TINY_SHAPE.unpack(weights), *TINY_SHAPE.laid_out(tokens)
    )


@pytest.fixture
def weights():
    return np.random.default_rng(0).normal(
        0, 0.7, len(TINY_SHAPE.initial_weights(np.ones(9)))
    )


def generate_phrases(seed: int, num_phrases: int = 100) -> list[str]:
    """Generate a synthetic word sequence by sampling from a fixed set of three-word phrases."""
    return [
        f"{prefix}{i}"
        for i in random.Random(seed).choices(range(30), k=num_phrases)
        for prefix in "abc"
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, " ".join(generate_phrases(i))) for i in range(600)]
    return likelihood.fit_model(
        with_conflicting_columns(
            create_documents_df(spark, rows + make_edge_case_rows())
        )
    )


def test_gradient_matches_finite_differences(weights):
    sequences = [1, 8, 3, 3, 0, 5], [7, 2]

    def compute_loss(params):
        return -make_masked_batch(params, *sequences).log_probabilities().mean()

    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in np.eye(len(weights)) * 1e-6
    ]
    assert np.allclose(
        make_masked_batch(weights, *sequences).gradient(), numerical_gradient, atol=1e-6
    )


def test_prediction_uses_bidirectional_context_and_masks_target(weights):
    def score_middle_token(*tokens):
        return make_masked_batch(weights, tokens).log_probabilities()[2]

    assert sum(
        math.exp(score_middle_token(1, 2, token, 3, 4)) for token in range(9)
    ) == pytest.approx(1)
    assert (
        len(
            {
                score_middle_token(1, 2, 0, 3, 4),
                score_middle_token(5, 2, 0, 3, 4),
                score_middle_token(1, 2, 0, 3, 5),
            }
        )
        == 3
    )
    boundary_log_prob = make_masked_batch(
        weights, [1, 2, 0], [3, 4]
    ).log_probabilities()[2]
    assert boundary_log_prob == pytest.approx(score_middle_token(1, 2, 0))


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    words = generate_phrases(1000)
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(0).sample(words, len(words)))),
    ]
    original, shuffled = sorted(
        likelihood.score_documents(create_documents_df(spark, rows), model).collect()
    )
    assert original.pseudo_perplexity < 5 and shuffled.pseudo_perplexity > 90


def test_edge_case_scores_match_for_broadcast_and_joined_counts(spark, model):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*make_edge_case_rows(), (1, "never seen a1")])
    )
    broadcast_rows, joined_rows = (
        to_sorted_tuples(likelihood.score_documents(docs_df, model, limit))
        for limit in (10**6, 3)
    )
    expected_counts = [
        (row.doc_id, len((row.text or "").encode().split()))
        for row in docs_df.collect()
    ]
    assert Counter(row[:2] for row in joined_rows) == Counter(expected_counts)
    for broadcast_row, joined_row in zip(broadcast_rows, joined_rows, strict=True):
        assert broadcast_row[1:3] == pytest.approx(joined_row[1:3], rel=1e-5)
        assert (
            broadcast_row[2] < 0 if broadcast_row[1] else broadcast_row[2:] == (0, None)
        )


def test_handles_empty_input(spark):
    docs_df = create_documents_df(spark, [])
    assert likelihood.score_documents(docs_df, likelihood.fit_model(docs_df)).isEmpty()


def test_job_outperforms_unigram_baseline(spark, supplied_tables):
    texts = to_sorted_tuples(
        jobs.read_table(spark, supplied_tables, "documents"), "text"
    )
    word_counts = Counter(word for (text,) in texts for word in text.lower().split())
    unigram_log_likelihood = sum(
        count * math.log(count / word_counts.total()) for count in word_counts.values()
    )
    scored_rows = jobs.document_likelihoods(spark, supplied_tables).collect()
    assert sum(row.n_tokens for row in scored_rows) == word_counts.total()
    assert (
        sum(row.pseudo_log_likelihood for row in scored_rows)
        > unigram_log_likelihood + 0.5 * word_counts.total()
    )
