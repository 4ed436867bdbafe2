"""Tests that nested repeats are reported exactly without shuffling one row per occurrence."""

from __future__ import annotations

import random

from tests.llm.corpora import documents, random_text
from tests.llm.test_repeats import reference_maximal_repeats
from tests.support import to_multiset, shuffled_bytes
from whenabouts.llm.suffix_dedup import find_repeat_occurrences


def make_near_duplicates(count: int) -> list[str]:
    # Synthetic data: copies of one text, each with a character replaced at a different position.
    text = random_text(random.Random(3), 200)[:600]
    return [f"{text[:pos]}#{text[pos + 1 :]}" for pos in range(0, 600, 600 // count)]


def test_near_duplicates_shuffle_less_than_one_digest_per_occurrence(spark):
    texts = make_near_duplicates(60)

    with shuffled_bytes(spark) as bytes_per_stage:
        occurrences = to_multiset(
            find_repeat_occurrences(documents(spark, enumerate(texts)))
        )

    assert occurrences == reference_maximal_repeats(
        [text.encode() for text in texts], 50
    )
    assert sum(bytes_per_stage) < 16 * occurrences.total()
