"""Remove byte spans at word boundaries so that text stays usable for training and downstream filters."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from whenabouts.llm.arrays import lengths_to_offsets, concat_ranges
from whenabouts.llm.decontamination import BenchmarkIndex
from whenabouts.llm.texts import Spans, Words


@dataclass(frozen=True)
class WordRemover:
    """Removes whole words without splitting any passage that matches the benchmark ``items``.

    It runs inside the operator's final step. Computing it as a separate column would require extra
    Python workers for every task and another round trip of the text through the JVM.
    """

    items: BenchmarkIndex

    def __call__(self, texts: pa.Array, spans: Spans) -> pa.Array:
        spans_by_row = spans.to_arrow(len(texts))
        affected_texts = pc.if_else(
            pc.greater(spans_by_row.value_lengths(), 0), texts, ""
        )
        cleaned_chunks = [
            remove_covered_words(
                affected_texts[row_slice],
                Spans.from_arrow(spans_by_row[row_slice]),
                scan.words.in_bytes(scan.removed),
            )
            for row_slice, scan in self.items.scan(affected_texts)
        ]
        return pc.coalesce(pa.concat_arrays(cleaned_chunks), texts)


def remove_covered_words(
    texts: pa.Array, spans: Spans, atomic_spans: Spans
) -> pa.Array:
    """Remove words that are more than half covered by ``spans``, returning null for texts with no such word.

    Words are delimited by ASCII whitespace and are never partially removed. Surrounding whitespace is
    preserved, so a removal cannot create a new word. A removal that overlaps one of the ``atomic_spans``
    expands to the whole span, to avoid leaving a fragment too short to be detected. Both sets of
    spans use UTF-8 byte offsets and must each be sorted and non-overlapping.
    """
    words = Words(texts)
    covered_bytes = _count_covered_bytes_before(
        words.ends, words, spans
    ) - _count_covered_bytes_before(words.starts, words, spans)
    remove_mask = 2 * covered_bytes > words.ends - words.starts

    row_offsets = words.utf8.offsets[atomic_spans.rows]
    starts = np.searchsorted(words.ends, row_offsets + atomic_spans.starts, "right")
    ends = np.searchsorted(words.starts, row_offsets + atomic_spans.ends)
    # Merge atomic spans that share a word so that they are kept or removed together.
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    n_removed_before = lengths_to_offsets(remove_mask)
    has_overlap = n_removed_before[ends] > n_removed_before[starts]
    remove_mask[concat_ranges(starts[has_overlap], (ends - starts)[has_overlap])] = True

    removed_spans = Spans.locate(
        words.offsets, np.flatnonzero(remove_mask), np.flatnonzero(remove_mask) + 1
    ).merged()
    return pc.if_else(
        np.bincount(removed_spans.rows, minlength=len(texts)) > 0,
        words.without(removed_spans).view(pa.string()),
        None,
    )


def _count_covered_bytes_before(
    positions: np.ndarray, words: Words, spans: Spans
) -> np.ndarray:
    """Count the bytes covered by ``spans`` before each of the given byte positions in the batch."""
    starts, ends = (
        words.utf8.offsets[spans.rows] + bounds for bounds in (spans.starts, spans.ends)
    )
    n_started = np.searchsorted(starts, positions)
    return lengths_to_offsets(ends - starts)[n_started] - np.maximum(
        np.append(0, ends)[n_started] - positions, 0
    )
