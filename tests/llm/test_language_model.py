"""Test that the count filter never undercounts and that model scores match a count-table reference."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_corpus,
    documents,
    lower_ascii,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, physical_plan
from whenabouts.llm.arrays import RaggedArray, lengths_to_offsets
from whenabouts.llm.count_filter import LogQuantiser, build_filter, probe_levels
from whenabouts.llm.language_model import Smoothing, score_texts, train_language_model

ADDED_COLUMNS = ["n_tokens", "n_known", "base_score", "score"]
NO_BROADCAST_OPTIONS = {"broadcast_bytes": -1, "block_bytes": 2**14, "fan_out": 4}


class ReferenceNgramModel:
    """Reference language model that stores every n-gram explicitly. ``None`` is the end token."""

    def __init__(self, texts, smoothing):
        self.smoothing = smoothing
        self.counts = Counter(
            ngram for text in texts for ngrams in self.grams(text) for ngram in ngrams
        )
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.n_tokens = sum(unigram_counts)
        self.everything = sum(unigram_counts) + len(unigram_counts) + 1
        quantised_counts = smoothing.scale.counts(
            smoothing.scale.levels(np.array([*self.counts.values()], int))
        )
        self.rounded = Counter(
            dict(zip(self.counts, quantised_counts.tolist(), strict=True))
        )

    def grams(self, text):
        tokens = (None, *split_words(lower_ascii(text)), None)
        for end in range(2, len(tokens) + 1):
            yield [
                tokens[end - length : end]
                for length in range(1, min(self.smoothing.order, end) + 1)
            ]

    def probability(self, ngrams, counts):
        probability = (counts[ngrams[0]] + 1) / self.everything
        for ngram in ngrams[1:]:
            if context_count := counts[ngram[:-1]]:
                weight = (
                    self.smoothing.trust
                    * context_count
                    / (context_count + self.smoothing.prior)
                )
                probability = (
                    weight * counts[ngram] / context_count + (1 - weight) * probability
                )
        return probability

    def scores(self, text):
        unigram_counts = [self.counts[ngrams[0]] for ngrams in self.grams(text)]
        base_score = sum(
            math.log10((count + 1) / self.everything) for count in unigram_counts
        )
        score = sum(
            math.log10(self.probability(ngrams, self.rounded))
            for ngrams in self.grams(text)
        )
        return len(unigram_counts), sum(map(bool, unigram_counts)), base_score, score


def random_sentences(rng, count):
    """Generate synthetic sentences in which each word has three possible successors."""
    texts = []
    for _ in range(count):
        word_ids = [rng.randrange(200)]
        while len(word_ids) < 40:
            word_ids.append((3 * word_ids[-1] + rng.randrange(3)) % 200)
        texts.append(" ".join(f"w{word_id}" for word_id in word_ids))
    return texts


def test_filter_never_undercounts_and_rarely_overcounts():
    quantiser = LogQuantiser(1.5)
    keys = np.arange(200_000)
    counts = np.random.default_rng(0).zipf(2.0, len(keys)) * (keys % 2)
    filter_words = build_filter(keys, quantiser.levels(counts))

    probed_levels = probe_levels(
        RaggedArray(filter_words, lengths_to_offsets([len(filter_words)])),
        np.zeros_like(keys),
        keys,
    )

    assert (probed_levels >= quantiser.levels(counts)).all() and (
        probed_levels > quantiser.levels(counts)
    ).mean() < 0.006
    assert filter_words.nbytes < 5 * np.count_nonzero(counts)


@pytest.mark.parametrize("base", [1.2, 1.5, 2, 10])
def test_quantisation_error_is_within_factor_of_sqrt_base(base):
    quantiser = LogQuantiser(base)
    counts = np.array([*range(1, 5000), 10**15])

    ratios = quantiser.counts(quantiser.levels(counts)) / counts

    assert np.abs(np.log(ratios)).max() <= math.log(base) / 2 + 1e-9
    assert quantiser.levels(2**62) < 256 and quantiser.counts(quantiser.levels(0)) == 0


def test_conditional_probabilities_sum_to_one_with_exact_counts():
    reference = ReferenceNgramModel(["a b a c", "b a b", ""], Smoothing(order=3))

    for context in [(None, "a"), ("b", "a"), ("a", "new"), ("c", "b")]:
        ngrams_by_token = [
            [(token,), (context[1], token), (*context, token)]
            for token in ("a", "b", "c", None, "new")
        ]
        assert sum(
            reference.probability(ngrams, reference.counts)
            for ngrams in ngrams_by_token
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_with_and_without_broadcast(spark, order):
    rows = make_edge_case_corpus() + [(5, "again and again")] * 20
    smoothing = Smoothing(order)
    model = train_language_model(
        documents(spark, rows[::2]).repartition(3),
        smoothing,
        block_bytes=2**13,
        fan_out=4,
    )
    reference = ReferenceNgramModel([text for _, text in rows[::2]], smoothing)

    broadcast_result = score_texts(documents(spark, rows), model)

    assert "Exchange" not in physical_plan(broadcast_result)
    assert to_multiset(
        score_texts(documents(spark, rows), model, **NO_BROADCAST_OPTIONS)
    ) == to_multiset(broadcast_result)
    actual = broadcast_result.collect()
    assert (
        to_multiset(row[:2] for row in actual) == to_multiset(rows)
        and model.estimator.n_tokens == reference.n_tokens
    )
    expected = np.array([reference.scores(row.text) for row in actual])
    np.testing.assert_allclose(
        [row[2:5] for row in actual], expected[:, :3], rtol=1e-12
    )
    errors = np.abs([row.score for row in actual] - expected[:, 3])
    assert errors.sum() < 0.003 * expected[:, 0].sum() and (errors < 1e-9).mean() > 0.2


def test_held_out_text_scores_above_baseline_and_shuffled_text_below(spark):
    rng = random.Random(0)
    model = train_language_model(
        documents(spark, enumerate(random_sentences(rng, 500)))
    )
    held_out = random_sentences(rng, 50)
    shuffled = [" ".join(rng.sample(text.split(), 40)) for text in held_out]

    scored = sorted(
        score_texts(documents(spark, enumerate(held_out + shuffled)), model).collect()
    )

    assert all(row.score > row.base_score / 2 for row in scored[:50])
    assert all(row.score < row.base_score for row in scored[50:])


def test_shard_size_stays_bounded_as_model_grows(spark):
    rng = random.Random(1)
    rows = [(doc_id, random_text(rng, 200)) for doc_id in range(800)]

    small_model, large_model = (
        train_language_model(documents(spark, subset), block_bytes=2**16)
        for subset in (rows[:200], rows)
    )

    assert large_model.n_bytes > 2 * small_model.n_bytes
    max_shard_sizes = [
        model.shards.selectExpr("max(length(filter))").first()[0]
        for model in (small_model, large_model)
    ]
    assert max_shard_sizes[1] < 1.2 * max_shard_sizes[0]


@pytest.mark.parametrize("way", [{}, NO_BROADCAST_OPTIONS])
def test_preserves_extra_columns_and_handles_empty_inputs(spark, way):
    docs = with_conflicting_columns(
        documents(spark, [(1, "a b"), (None, None)]), *ADDED_COLUMNS
    )
    empty_model = train_language_model(docs.limit(0))

    scored = score_texts(docs, empty_model, **way)

    assert_extra_columns_preserved(scored, ["doc_id", "text"], ADDED_COLUMNS)
    assert to_multiset(scored.select(ADDED_COLUMNS)) == to_multiset(
        [(3, 0, 0.0, 0.0), (1, 0, 0.0, 0.0)]
    )
    assert score_texts(docs.limit(0), train_language_model(docs), **way).count() == 0
