"""Byte-level and word-level views of a batch of texts, and spans within them."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from whenabouts.llm.arrays import (
    RaggedArray,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)

Texts = pa.Array | pa.ChunkedArray

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def byte_class(pattern: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256))


# Word byte classes: anything except ASCII whitespace; or ASCII letters, digits and all non-ASCII bytes.
NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

# LOW_BYTE_MASKS[n] keeps the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def classify(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), bool)


class Bytes:
    """Texts as sequences of UTF-8 bytes. Positions are byte offsets from the start of the batch."""

    def __init__(self, texts: Texts) -> None:
        self.utf8 = RaggedArray.from_binary(texts)
        self.offsets = self.utf8.offsets

    def hashes(self) -> np.ndarray:
        return self.utf8.values

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        return self.utf8.slices(starts, ends - starts).to_binary()

    def without(self, spans: Spans) -> pa.Array:
        row_offsets = self.offsets[spans.rows]
        return _remove_byte_ranges(
            self.utf8, spans.rows, row_offsets + spans.starts, row_offsets + spans.ends
        )


class Words:
    """Texts as sequences of words, where a word is a maximal run of bytes in ``word_byte_class``.

    Positions are word indices from the start of the batch. ``breaks`` are byte offsets that force
    a word boundary within a run.
    """

    def __init__(
        self,
        texts: Texts,
        word_byte_class: bytes = NOT_SPACE,
        breaks: np.ndarray | None = None,
    ) -> None:
        self.utf8 = RaggedArray.from_binary(texts)
        is_word_byte = classify(self.utf8.values, word_byte_class)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        np.logical_and(is_word_byte[1:], is_word_byte[:-1], out=continues_word[1:-1])
        continues_word[self.utf8.offsets] = False
        if breaks is not None:
            continues_word[breaks] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.utf8.offsets)

    def take(self, positions: np.ndarray | None = None) -> pa.Array:
        """Return the words at ``positions``, or all words if it is None."""
        bounds = np.append(
            np.column_stack([self.starts, self.ends]), len(self.utf8.values)
        )
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.utf8.values)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(bounds) - 1, buffers
        )
        return words_and_gaps.take(
            2 * (np.arange(len(self.starts)) if positions is None else positions)
        )

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as an integer."""
        return self._eight_bytes(self.starts, self.ends)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        long_words = np.flatnonzero(lengths > 8)
        n_chunks = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_chunks)
        chunk_offsets = 8 * concat_ranges(1, n_chunks)
        chunk_hashes = mix64(
            mix64(
                self._eight_bytes(
                    self.starts[word_indices] + chunk_offsets, self.ends[word_indices]
                )
            )
            + chunk_offsets.view(np.uint64)
        )
        hashes = mix64(self.heads())
        hashes[long_words] += segment_sums(chunk_hashes, lengths_to_offsets(n_chunks))
        return mix64(hashes + lengths.view(np.uint64))

    def spell(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the words in each range, joined by single spaces."""
        words = pa.LargeListArray.from_arrays(
            lengths_to_offsets(ends - starts),
            self.take(concat_ranges(starts, ends - starts)),
        )
        return pc.binary_join(words, pa.scalar(b" ", pa.large_binary())).cast(
            pa.binary()
        )

    def in_bytes(self, spans: Spans) -> Spans:
        """Convert word spans to byte spans."""
        word_offsets = self.offsets[spans.rows]
        byte_offsets = self.utf8.offsets[spans.rows]
        return Spans(
            spans.rows,
            self.starts[word_offsets + spans.starts] - byte_offsets,
            self.ends[word_offsets + spans.ends - 1] - byte_offsets,
        )

    def without(self, spans: Spans) -> pa.Array:
        """Return the texts with ``spans`` removed, keeping surrounding separators so adjacent words never merge."""
        word_offsets = self.offsets[spans.rows]
        return _remove_byte_ranges(
            self.utf8,
            spans.rows,
            self.starts[word_offsets + spans.starts],
            self.ends[word_offsets + spans.ends - 1],
        )

    def _eight_bytes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        padded = np.append(self.utf8.values, np.zeros(8, np.uint8))
        sliding_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        return sliding_view[starts] & LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]


@dataclass(frozen=True)
class Spans:
    """Half-open position ranges, each relative to the start of its row's text."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @staticmethod
    def locate(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Convert batch-relative positions to row-relative spans."""
        rows = np.searchsorted(offsets, starts, "right") - 1
        return Spans(rows, starts - offsets[rows], ends - offsets[rows])

    @staticmethod
    def from_arrow(column: pa.ListArray) -> Spans:
        starts, ends = column.flatten().flatten()
        return Spans(
            segment_ids(column.value_lengths().to_numpy()),
            starts.to_numpy(),
            ends.to_numpy(),
        )

    def to_arrow(self, n_rows: int) -> pa.ListArray:
        offsets = np.searchsorted(self.rows, np.arange(n_rows + 1)).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets,
            pa.StructArray.from_arrays([self.starts, self.ends], ["start", "end"]),
        )

    def merged(self, *others: Spans) -> Spans:
        """Return the sorted union of these spans and ``others``, merging any that overlap or are adjacent."""
        rows, starts, ends = np.hstack(
            [[spans.rows, spans.starts, spans.ends] for spans in (self, *others)]
        )
        order = np.lexsort((starts, rows))
        rows, row_offsets = rows[order], rows[order] << 32
        starts = row_offsets + starts[order]
        max_ends = np.maximum.accumulate(row_offsets + ends[order])
        is_boundary = np.ones(len(rows) + 1, bool)
        is_boundary[1:-1] = starts[1:] > max_ends[:-1]
        return Spans(
            rows[is_boundary[:-1]],
            (starts - row_offsets)[is_boundary[:-1]],
            (max_ends - row_offsets)[is_boundary[1:]],
        )


def _remove_byte_ranges(
    utf8: RaggedArray, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given byte ranges removed. The ranges must be sorted and disjoint."""
    segment_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(utf8.values)
    )
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    lengths = utf8.lengths
    np.subtract.at(lengths, rows, ends - starts)
    return RaggedArray(utf8.values[keep_mask], lengths_to_offsets(lengths)).to_binary()
