"""The classifier chain is accurate on held-out text. The "abusive" words are nonsense made up for these tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from collections.abc import Callable

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_corpus,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, table
from whenabouts.llm import toxicity
from whenabouts.llm.arrays import mix64
from whenabouts.llm.linear import SparseRows, fit_logistic, sigmoid
from whenabouts.llm.queries import read, with_toxicity
from whenabouts.llm.toxicity import score_documents, train_chain

CATEGORIES = ("insult", "threat", "severe")
LABELS_SCHEMA = "doc_id bigint, insult int, threat int, severe int"


def make_labelled_corpus(seed: int, count: int) -> tuple[list, list]:
    """Generate document and label rows. A document is severe if it is both an insult and a threat."""
    rng, rows, labels = random.Random(seed), [], []
    for doc_id in range(count):
        insult = int(rng.random() < 0.35)
        threat = int(rng.random() < 0.35)
        toxic_text = (
            insult * f"Blorgwit{rng.randrange(99)}! " * 2 + threat * "snarfle you " * 2
        )
        rows.append(
            (
                doc_id,
                random_text(rng, rng.randint(20, 60))
                + toxic_text
                + random_text(rng, 20),
            )
        )
        labels.append((doc_id, insult, threat, insult * threat))
    return rows, labels


def reference_features(texts: list[str]) -> np.ndarray:
    """Build a dense matrix with one column per word and per word prefix, without feature hashing."""
    docs = [re.findall(rb"[0-9a-z\x80-\xff]+", text.lower().encode()) for text in texts]
    counts = [
        Counter(
            doc + [(word[:n],) for word in doc for n in (4, 5, 6, 7) if len(word) >= n]
        )
        for doc in docs
    ]
    vocabulary = list(set().union(*counts))
    lengths = np.array([[len(doc)] for doc in docs])
    return np.sqrt(
        100
        * np.array([[freqs[term] for term in vocabulary] for freqs in counts])
        / (lengths + 30)
    )


def fit_reference_model(
    features: np.ndarray, dense: np.ndarray, labels: np.ndarray, train_mask: np.ndarray
) -> Callable:
    """Select, scale and fit features on the training rows. Return a function that scores all rows given their dense features."""
    doc_freqs = np.array(
        [
            (features[train_mask & (labels == label)] > 0).sum(axis=0)
            for label in (True, False)
        ]
    )
    priors = (doc_freqs.sum(axis=1) + 1) / (doc_freqs.sum() + 2)
    columns = [*dense.T]
    for column, counts in zip(features.T, doc_freqs.T, strict=True):
        if (
            2
            * sum(
                n * math.log(n / prior / sum(counts))
                for n, prior in zip(counts, priors, strict=True)
                if n
            )
            >= 10.83
        ):
            columns.append(
                column
                * abs(
                    math.log((counts[0] / priors[0] + 2) / (counts[1] / priors[1] + 2))
                )
            )
    matrix, weights = np.column_stack(columns), np.zeros(len(columns))
    for _ in range(60):
        x_train = matrix[train_mask]
        probabilities = sigmoid(matrix[train_mask] @ weights)
        hessian = x_train.T * probabilities * (1 - probabilities) @ x_train + np.eye(
            len(weights)
        )
        weights -= (
            np.linalg.solve(
                hessian, (probabilities - labels[train_mask]) @ x_train + weights
            )
            / 2
        )
    return lambda x_dense: sigmoid(
        np.column_stack([x_dense, matrix[:, x_dense.shape[1] :]]) @ weights
    )


@pytest.fixture(scope="module")
def chain(spark):
    rows, labels = make_labelled_corpus(0, 900)
    rows += [rows[0], (900, None), (None, "no id")]
    labels += [labels[1], (900, 0, None, 0), (None, 1, 1, 1), (5000, 1, 1, 1)]
    return train_chain(
        documents(spark, rows),
        table(spark, labels, LABELS_SCHEMA),
        CATEGORIES,
        max_examples=800,
    )


def test_fit_logistic_recovers_known_weights():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(20_000, 3))
    labels = rng.random(20_000) < sigmoid(matrix @ [2.0, -1.0, 0.5])
    sparse = SparseRows(
        20_000,
        np.repeat(np.arange(20_000), 2),
        np.tile([0, 1], 20_000),
        matrix[:, :2].ravel(),
    )

    weights = fit_logistic(sparse, 2, matrix[:, 2:], labels, np.ones(20_000, bool))

    assert np.concatenate(weights) == pytest.approx([2.0, -1.0, 0.5], abs=0.08)


def test_chain_matches_reference_on_noisy_labels(spark):
    rows, labels = make_labelled_corpus(2, 300)
    targets = np.array(labels)[:, 1:] ^ (
        np.random.default_rng(0).random((300, 3)) < 0.1
    )
    docs_df = documents(spark, rows)
    labels_df = table(
        spark, [(i, *row) for i, row in enumerate(targets)], LABELS_SCHEMA
    )

    scored = sorted(
        score_documents(docs_df, train_chain(docs_df, labels_df, CATEGORIES)).collect()
    )

    folds = (
        mix64(
            np.ravel(docs_df.orderBy("doc_id").selectExpr("xxhash64(doc_id)").collect())
        )
        % 3
    )
    features = reference_features([text for _, text in rows])
    train_dense = expected = np.full((300, 1), 10.0)
    for target in targets.T > 0:
        expected = np.column_stack(
            [
                expected,
                fit_reference_model(features, train_dense, target, folds >= 0)(
                    expected
                ),
            ]
        )
        fold_scores = [
            fit_reference_model(features, train_dense, target, folds != fold)(
                train_dense
            )
            for fold in range(3)
        ]
        train_dense = np.column_stack(
            [train_dense, np.choose(folds.astype(int), fold_scores)]
        )
    assert np.array([row.probabilities for row in scored]) == pytest.approx(
        expected[:, 1:], abs=0.001
    )


def test_learns_rare_category_within_sample_row_and_byte_limits(spark, monkeypatch):
    rng = random.Random(3)
    original_gather = toxicity._gather
    samples = []
    rows = [
        (doc_id, random_text(rng, 20) + "blorgwit " * (doc_id < 6))
        for doc_id in range(20_000)
    ]
    labels_df = table(
        spark,
        [(doc_id, int(doc_id < 6)) for doc_id, _ in rows],
        "doc_id bigint, insult int",
    )
    monkeypatch.setattr(
        toxicity,
        "_gather",
        lambda *args: samples.append(original_gather(*args)) or samples[0],
    )

    model = train_chain(
        documents(spark, rows),
        labels_df,
        ["insult"],
        max_examples=1000,
        max_feature_bytes=200_000,
    )

    ((features, targets, _),) = samples
    assert (
        targets.sum() == 6
        and 190_000 < features.columns.nbytes + features.values.nbytes <= 200_000
    )
    flagged_df = score_documents(documents(spark, rows[:100]), model).where(
        "probabilities.insult > 0.5"
    )
    assert to_multiset(flagged_df.select("doc_id", "text")) == to_multiset(rows[:6])


def test_per_category_accuracy_on_held_out_text(spark, chain):
    rows, labels = make_labelled_corpus(1, 300)

    scored = score_documents(documents(spark, rows), chain).orderBy("doc_id").collect()

    is_correct = (np.array([row.probabilities for row in scored]) > 0.5) == np.array(
        labels
    )[:, 1:]
    assert is_correct.mean(axis=0).min() > 0.98


def test_downstream_models_use_upstream_probabilities(chain):
    assert [len(link.dense_weights) for link in chain.links] == [1, 2, 3]
    assert chain.links[2].dense_weights[1:].min() > 0


def test_overfitted_upstream_model_gets_negligible_weight(spark):
    rng = random.Random(2)
    # Positives are so rare that a word from a single positive document passes feature selection.
    labels = [(n, int(n < 12), int(n < 12), 0) for n in range(6000)]
    rows = [
        (n, " ".join(f"{rng.getrandbits(64):x}" for _ in range(3))) for n in range(6000)
    ]

    first, second = train_chain(
        documents(spark, rows), table(spark, labels, LABELS_SCHEMA), CATEGORIES[:2]
    ).links

    assert len(first.features) > 12
    assert abs(second.dense_weights[1]) < 1e-3


def test_recall_and_false_positive_rate_on_held_out_documents(spark, sample_dir):
    docs_df, labels_df = (
        read(spark, f"{sample_dir}/../sf0.1", name) for name in ("documents", "labels")
    )

    test_df = with_toxicity(docs_df, labels_df.where("doc_id % 4 > 0")).join(
        labels_df.where("doc_id % 4 = 0"), "doc_id"
    )

    confusion_matrix = to_multiset(
        test_df.selectExpr("toxic", "probabilities.toxic > 0.5")
    )
    assert confusion_matrix[1, True] > 0.85 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, True] < 0.01 * confusion_matrix[0, False]


def test_non_toxic_edge_case_rows_score_low(spark, chain):
    rows = make_edge_case_corpus()

    scored_df = score_documents(documents(spark, rows), chain)

    assert to_multiset(
        scored_df.where("probabilities.severe < 0.5").select("doc_id", "text")
    ) == to_multiset(rows)


def test_handles_empty_input_and_conflicting_columns(spark, chain):
    conflicting_df = with_conflicting_columns(
        documents(spark, [(1, "blorgwit")]), "probabilities"
    )
    with pytest.warns(UserWarning, match="never predicted"):
        untrained_chain = train_chain(
            conflicting_df, table(spark, [], LABELS_SCHEMA), CATEGORIES
        )

    assert (
        max(score_documents(conflicting_df, untrained_chain).first().probabilities)
        < 1e-9
    )
    assert score_documents(documents(spark, []), chain).count() == 0
    assert_extra_columns_preserved(
        score_documents(conflicting_df, chain), ["doc_id", "text"], ["probabilities"]
    )
