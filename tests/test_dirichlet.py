"""Tests comparing batched topic inference with per-document fixed-point iteration."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from whenabouts.learning import dirichlet


@np.vectorize
def digamma(x):
    return (math.lgamma(x * (1 + 1e-5)) - math.lgamma(x * (1 - 1e-5))) / (2e-5 * x)


def test_digamma_and_trigamma_match_log_gamma_derivatives():
    x = np.geomspace(1e-3, 1e4, 30)

    assert dirichlet._digamma(x) == pytest.approx(digamma(x), abs=1e-6)
    assert dirichlet._trigamma(np.array([0.5, 1])) == pytest.approx(
        [math.pi**2 / 2, math.pi**2 / 6]
    )


def test_batched_e_step_converges_to_reference_in_fewer_iterations(monkeypatch):
    rng, prior = np.random.default_rng(0), np.ones(4)
    likelihoods = rng.gamma(100, 1 / 100, (500, 4))
    terms = [rng.choice(500, size, replace=False) for size in range(40, 100, 2)]
    weights = [rng.uniform(1, 9, len(term_ids)) for term_ids in terms]
    expected, reference_iterations = {}, 0
    for article_id, (term_ids, term_weights) in enumerate(
        zip(terms, weights, strict=True)
    ):
        prev_gamma, gamma = 0, np.ones(4)
        while np.abs(gamma - prev_gamma).mean() > dirichlet.TOLERANCE:
            topic_weights = np.exp(digamma(gamma))
            reference_iterations = reference_iterations + 1
            prev_gamma, gamma = gamma, prior + topic_weights * (
                (term_weights / (likelihoods[term_ids] @ topic_weights))
                @ likelihoods[term_ids]
            )
        expected[article_id] = pytest.approx(gamma / gamma.sum(), abs=0.005)
    batch_sizes = []
    original_ratios = dirichlet._ratios
    monkeypatch.setattr(
        dirichlet,
        "_ratios",
        lambda *args: batch_sizes.append(len(args[0])) or original_ratios(*args),
    )
    docs_with_zero_weight_row = {
        "article_id": [*expected, -1],
        "terms": [*terms, [7]],
        "weights": [*weights, [0.0]],
    }

    actual = {}
    for article_ids, term_ids, term_weights in dirichlet._padded_batches(
        [pa.record_batch(docs_with_zero_weight_row)]
    ):
        gammas = dirichlet._run_e_step(prior, likelihoods[term_ids], term_weights)
        actual |= {
            article_id: gamma / gamma.sum()
            for article_id, gamma in zip(article_ids, gammas, strict=True)
        }

    assert actual == expected
    assert sum(batch_sizes) < reference_iterations / 3
