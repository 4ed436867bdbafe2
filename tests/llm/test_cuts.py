"""Test that removal respects word boundaries and never partially removes an atomic span."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import mask_to_spans
from whenabouts.llm.cuts import remove_covered_words
from whenabouts.llm.texts import Spans

# Each text is a list of (character, marked for removal, inside an atomic span) tuples.
MARKED_TEXTS = st.lists(
    st.lists(st.tuples(st.sampled_from("ab \n"), st.booleans(), st.booleans())),
    min_size=1,
)


def make_spans(marked_texts: list, flag_index: int) -> Spans:
    spans = [
        (row, *span)
        for row, text in enumerate(marked_texts)
        for span in mask_to_spans([entry[flag_index] for entry in text])
    ]
    return Spans(*np.array(spans, np.int64).reshape(-1, 3).T)


@settings(deadline=None, max_examples=300)
@given(MARKED_TEXTS)
def test_removal_matches_word_by_word_reference(marked_texts):
    texts = ["".join(entry[0] for entry in text) for text in marked_texts]

    cleaned_texts = remove_covered_words(
        pa.array(texts), make_spans(marked_texts, 1), make_spans(marked_texts, 2)
    ).to_pylist()

    for text, marked_chars, cleaned_text in zip(
        texts, marked_texts, cleaned_texts, strict=True
    ):
        word_spans = [match.span() for match in re.finditer(r"\S+", text)]
        removed = {
            (start, end)
            for start, end in word_spans
            if 2 * sum(entry[1] for entry in marked_chars[start:end]) > end - start
        }
        for atomic_start, atomic_end in mask_to_spans(
            [entry[2] for entry in marked_chars]
        ) * len(word_spans):
            overlapping = {
                (start, end)
                for start, end in word_spans
                if start < atomic_end and atomic_start < end
            }
            removed |= overlapping if overlapping & removed else set()
        expected_words = [
            text[start:end] for start, end in word_spans if (start, end) not in removed
        ]
        assert (
            cleaned_text.split() == expected_words if removed else cleaned_text is None
        )
