"""Test that importance resampling matches a reference implementation and selects documents similar to the target."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_corpus,
    documents,
    lower_ascii,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset
from whenabouts.llm.importance import (
    HashedNgramFeatures,
    SplitPreTokenizer,
    importance_resample,
)

ADDED_COLUMNS = ["n_features", "weight", "score", "rank"]
CHARACTERS = "aZ9 ,\x00\n_éİ東\u00a0\ufeff😀"


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def reference_sample(
    rows, target_texts, percent, max_words=1, n_buckets=10_000, min_words=20, seed=0
):
    def hash_ngrams(text):
        words = plain_words(text)
        ngrams = (
            words[start : start + n]
            for n in range(1, max_words + 1)
            for start in range(len(words) - n + 1)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]

    def compute_log_ratio(bucket):
        numerator = (target_counts[bucket] + 1) * (source_size + n_buckets)
        denominator = (source_counts[bucket] + 1) * target_size
        return math.floor(1000 * math.log(numerator / denominator))

    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    source_size = source_counts.total()
    target_size = target_counts.total() + n_buckets
    scored = []
    for doc_id, text in rows:
        id_hash = int(
            hashlib.sha256(
                f"{seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        weight = sum(map(compute_log_ratio, hash_ngrams(text)))
        score = weight + math.floor(
            -1000 * math.log(-math.log((id_hash + 0.5) / 2**32))
        )
        scored.append([doc_id, len(hash_ngrams(text)), weight, score, None])
    eligible = [
        row
        for row, (_, text) in zip(scored, rows, strict=True)
        if len(plain_words(text)) >= min_words
    ]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[4] = rank
    return to_multiset(scored)


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.none() | st.text(CHARACTERS, max_size=20), min_size=1),
    st.integers(1, 60),
)
def test_pre_tokenizer_matches_regex_across_chunks(texts, n_repeats):
    texts = [text and text * n_repeats for text in texts]

    words = SplitPreTokenizer(pa.array(texts, pa.string()))

    actual = [word.decode() for word in words.take().to_pylist()]
    assert [
        actual[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == [*map(plain_words, texts)]


@pytest.mark.parametrize(
    ("percent", "max_words", "n_buckets"),
    [(10, 1, 10_000), (55, 3, 70_000), (100, 2, 7), (0, 1, 1)],
)
def test_sample_matches_reference(spark, percent, max_words, n_buckets):
    rows = make_edge_case_corpus()
    target = [*rows[:5], rows[0], (1, None), (2, "")]

    result = importance_resample(
        documents(spark, rows).repartition(3),
        documents(spark, target),
        percent / 100,
        HashedNgramFeatures(max_words, n_buckets),
    )

    assert to_multiset(result.select("doc_id", "text")) == to_multiset(rows)
    assert to_multiset(result.drop("text")) == reference_sample(
        rows, [text for _, text in target], percent, max_words, n_buckets
    )


def test_ties_break_by_lowest_id_and_cutoff_can_split_duplicates(spark):
    """With one bucket all weights are 0, so thousands of scores tie."""
    rows = (
        [(doc_id, "word") for doc_id in range(6000)]
        + [(7, "word")] * 3000
        + [(None, "word")] * 3
    )

    for percent in (5, 50):
        result = importance_resample(
            documents(spark, rows),
            documents(spark, []),
            percent / 100,
            HashedNgramFeatures(1, 1),
            min_words=1,
            keep_text=False,
        )
        assert to_multiset(result) == reference_sample(
            rows, [], percent, n_buckets=1, min_words=1
        )


def test_selects_documents_similar_to_target(spark):
    rng = random.Random(0)

    def make_target_text():
        return " ".join(
            rng.choices(["sum", "of", "two", "three", "equals", "five"], k=40)
        )

    rows = [
        (doc_id, make_target_text() if doc_id % 10 == 0 else random_text(rng, 40))
        for doc_id in range(300)
    ]

    result = importance_resample(
        documents(spark, rows),
        documents(spark, [(doc_id, make_target_text()) for doc_id in range(200)]),
    )

    assert {row.doc_id for row in result.where("rank IS NOT NULL").collect()} == set(
        range(0, 300, 10)
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    base_docs = documents(spark, make_edge_case_corpus()[:30])
    conflicting_docs = with_conflicting_columns(base_docs, *ADDED_COLUMNS)

    assert_extra_columns_preserved(
        importance_resample(conflicting_docs, base_docs),
        ["doc_id", "text"],
        ADDED_COLUMNS,
    )
    assert importance_resample(conflicting_docs.limit(0), base_docs).count() == 0
