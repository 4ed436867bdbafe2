"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

Initialisation, priors, step sizes and tolerance match Spark's online optimiser, which runs the E-step one
document at a time. Here each task vectorises the E-step over batches of similar-length documents and uses
SQUAREM to accelerate slow convergence. Each pass reads every document, and Spark sums the per-task
sufficient statistics.

Documents have the columns ``article_id, terms, weights``, where ``terms`` are feature indices and ``weights``
their values. Store them ordered by length for best performance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, lit

LEARNING_OFFSET, LEARNING_DECAY = 1.0, 0.51
# A document has converged once the mean absolute change in its topic weights falls below this.
TOLERANCE = 1e-3
# SQUAREM is only an acceleration. After MAX_LEAPS extrapolations, fall back to plain updates, which always converge.
MAX_LEAPS, LONGEST_LEAP = 100, 256
TERMS_PER_BATCH = 2**16
# Two extra rows after the features hold the summed log topic shares and the document count.
LOG_SHARES, N_DOCUMENTS = -2, -1


@dataclass(frozen=True)
class TopicModel:
    """The document-topic Dirichlet ``prior`` and the feature-by-topic matrix of ``likelihoods``."""

    prior: np.ndarray
    likelihoods: np.ndarray

    @staticmethod
    def of(prior: np.ndarray, counts: np.ndarray) -> TopicModel:
        return TopicModel(
            prior, np.exp(_digamma(counts) - _digamma(counts.sum(axis=0)))
        )


def fit_topics(
    documents: DataFrame, topics: int, n_features: int, n_passes: int, seed: int
) -> TopicModel:
    """Fit the model on all documents in each pass. Only ``n_features`` by ``topics`` sums reach the driver."""
    # With maxIter=0, Spark's optimiser returns its random initial topics for this seed.
    dummy = documents.sparkSession.range(1, numPartitions=1).select(
        array_repeat(lit(0.0), n_features).alias("zeros")
    )
    initial_model = LDA(k=topics, maxIter=0, seed=seed).fit(
        dummy.select(array_to_vector("zeros").alias("features"))
    )
    counts = np.array(initial_model.topicsMatrix().toArray(), order="C")
    model = TopicModel.of(np.full(topics, 1 / topics), counts)
    names = [f"topic_{topic}" for topic in range(topics)]
    schema = ", ".join(["feature bigint", *(f"{name} double" for name in names)])
    for pass_no in range(1, n_passes + 1):
        partial_stats = documents.mapInArrow(partial(_gather, model, names), schema)
        totals = (
            partial_stats.groupBy("feature")
            .agg(*(F.sum(name).alias(name) for name in names))
            .toArrow()
        )
        stats = np.zeros((n_features + 2, topics))
        stats[totals["feature"].to_numpy()] = np.column_stack(
            [totals[name].to_numpy() for name in names]
        )
        if not stats[N_DOCUMENTS].any():
            break
        step = (LEARNING_OFFSET + pass_no) ** -LEARNING_DECAY
        counts += step * (stats[:n_features] * model.likelihoods + 1 / topics - counts)
        model = TopicModel.of(
            _update_prior(model.prior, stats[LOG_SHARES] / stats[N_DOCUMENTS], step),
            counts,
        )
    return model


def infer_topic_distributions(documents: DataFrame, model: TopicModel) -> DataFrame:
    """Return ``article_id, shares``: the topic distribution of each document with non-zero total weight."""

    def infer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, terms, weights in _padded_batches(batches):
            gamma = _run_e_step(
                model.prior, model.likelihoods.take(terms, axis=0), weights
            )
            shares = (gamma / gamma.sum(axis=1, keepdims=True)).ravel()
            offsets = np.arange(len(ids) + 1) * len(model.prior)
            yield pa.record_batch(
                {"article_id": ids, "shares": pa.ListArray.from_arrays(offsets, shares)}
            )

    return documents.mapInArrow(infer, "article_id bigint, shares array<double>")


def _gather(
    model: TopicModel, names: list[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's feature-topic sufficient statistics, not yet multiplied by the likelihoods."""
    stats = np.zeros((len(names), len(model.likelihoods) + 2))
    for ids, terms, weights in _padded_batches(batches):
        likelihoods = model.likelihoods.take(terms, axis=0)
        gamma = _run_e_step(model.prior, likelihoods, weights)
        log_shares = _digamma(gamma) - _digamma(gamma.sum(axis=1, keepdims=True))
        shares = np.exp(log_shares)
        ratios = _ratios(shares, likelihoods, weights)
        for topic, topic_stats in enumerate(stats):
            topic_stats += np.bincount(
                terms.ravel(),
                (ratios * shares[:, topic, None]).ravel(),
                len(topic_stats),
            )
        stats[:, LOG_SHARES] += log_shares.sum(axis=0)
        stats[:, N_DOCUMENTS] += len(ids)
    nonzero = np.flatnonzero(stats.any(axis=0))
    yield pa.record_batch([nonzero, *stats[:, nonzero]], ["feature", *names])


def _padded_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield IDs, terms and weights for batches of similar-length documents, padded with zero-weight terms."""
    for batch in batches:
        ids = batch["article_id"].to_numpy()
        sizes = batch["terms"].value_lengths().to_numpy().astype(np.intp)
        terms, weights = (
            batch[name].flatten().to_numpy() for name in ("terms", "weights")
        )
        offsets = np.cumsum(sizes) - sizes
        rows = np.flatnonzero(
            np.bincount(np.repeat(np.arange(len(ids)), sizes), weights)
        )
        rows = rows[np.argsort(-sizes[rows], kind="stable")]
        while len(rows):
            width = sizes[rows[0]]
            height = min(
                -(-TERMS_PER_BATCH // width), np.count_nonzero(2 * sizes[rows] >= width)
            )
            block, rows = rows[:height], rows[height:]
            mask = np.arange(width) < sizes[block, None]
            flat_idx = offsets[block, None] + np.arange(width) * mask
            yield ids[block], terms[flat_idx].astype(np.intp), weights[flat_idx] * mask


def _run_e_step(
    prior: np.ndarray, likelihoods: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each document's variational Dirichlet parameters (gamma), iterated from all ones to convergence."""

    def update_gamma(gamma: np.ndarray) -> np.ndarray:
        shares = np.exp(_digamma(gamma))
        return (
            prior
            + shares
            * (_ratios(shares, likelihoods, weights)[:, None] @ likelihoods)[:, 0]
        )

    gamma = np.ones((len(weights), len(prior)))
    result, rows, n_iter = gamma.copy(), np.arange(len(weights)), 0
    while len(rows):
        first = update_gamma(gamma)
        second = update_gamma(first)
        result[rows] = third = update_gamma(second)
        gamma, n_iter = (
            _squarem_extrapolate(prior, first, second, third)
            if n_iter < MAX_LEAPS
            else third
        ), n_iter + 1
        is_active = np.abs(third - second).mean(axis=1) > TOLERANCE
        if not is_active.all():
            rows, gamma, likelihoods, weights = (
                array[is_active] for array in (rows, gamma, likelihoods, weights)
            )
    return result


def _squarem_extrapolate(
    prior: np.ndarray, first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> np.ndarray:
    """Extrapolate from three consecutive iterates with SQUAREM (Varadhan and Roland, 2008).

    The result is clipped from below so that no topic loses all its weight in one step.
    """
    delta = second - first
    curvature = third - 2 * second + first
    step = np.sqrt(
        np.vecdot(delta, delta) / (np.vecdot(curvature, curvature) + 1e-100)
    ).clip(1, LONGEST_LEAP)[:, None]
    return np.maximum(
        first + step * (2 * delta + step * curvature), prior + (third - prior) / 16
    )


def _ratios(
    shares: np.ndarray, likelihoods: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Divide each term's weight by its likelihood under the document's topic shares."""
    return weights / ((likelihoods @ shares[:, :, None])[:, :, 0] + 1e-100)


def _update_prior(
    prior: np.ndarray, mean_log_shares: np.ndarray, step: float
) -> np.ndarray:
    """Take a damped Newton step towards the maximum-likelihood prior (Minka, 2000), if all values stay positive."""
    gradient = mean_log_shares - _digamma(prior) + _digamma(prior.sum())
    hessian_diag = -_trigamma(prior)
    shift = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    updated = prior - step * (gradient - shift) / hessian_diag
    return updated if (updated > 0).all() else prior


def _digamma(x: np.ndarray) -> np.ndarray:
    """Approximate digamma using the asymptotic series at ``x + 4``, accurate to about seven decimal places."""
    shifted, product = x + 4, x * (x + 3)
    inverse = 1 / shifted
    inverse_sq = inverse * inverse
    series = (
        np.log(shifted)
        - inverse / 2
        - inverse_sq * (1 / 12 - inverse_sq * (1 / 120 - inverse_sq / 252))
    )
    return series - (4 * x + 6) * (product + 1) / (product * (product + 2))


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 6
    series = (
        1 / shifted
        + 1 / (2 * shifted**2)
        + 1 / (6 * shifted**3)
        - 1 / (30 * shifted**5)
        + 1 / (42 * shifted**7)
    )
    return series + sum(1 / (x + offset) ** 2 for offset in range(6))
