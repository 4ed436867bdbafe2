"""A compressed FM-index over the words of one shard (Ferragina and Manzini, 2000)."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from whenabouts.llm.arrays import RaggedArray, split_ranges, lengths_to_offsets
from whenabouts.llm.suffixes import SuffixArray

# Texts are split into lanes of this many symbols, which the vectorized search advances in lockstep.
LANE_LENGTH = 96
# Values per range-minimum block. Each block has its minimum stored and is scanned in one operation.
BLOCK_SIZE = 16


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that fits them."""
    return values.astype(np.min_scalar_type(values.max(initial=0)))


class BitVector:
    """Bits packed into 64-bit words, with the cumulative popcount before each word for rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        self.words = np.packbits(
            np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little"
        ).view("<u8")
        self.ones_before = lengths_to_offsets(np.bitwise_count(self.words)).astype(
            np.uint32
        )
        self.masks = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)

    def rank(self, ends: np.ndarray) -> np.ndarray:
        word_idx = ends >> 6
        return self.ones_before[word_idx] + np.bitwise_count(
            self.words[word_idx] & self.masks[ends & 63]
        )


class WaveletTree:
    """Counts the occurrences of a symbol in any prefix of a sequence.

    Each node splits its alphabet into halves of similar total frequency, so frequent symbols have
    short paths and the bits per symbol are close to the sequence's entropy. A node's id is the first
    symbol of its right half, and 0 denotes a leaf.
    """

    def __init__(self, sequence: np.ndarray) -> None:
        offsets = lengths_to_offsets(np.bincount(sequence, minlength=2))
        lows = np.array([0])
        highs = np.array([len(offsets) - 1])
        slots = np.array([0])
        children = np.zeros(2 * len(offsets), np.int64)
        first_bit = np.zeros_like(offsets)
        levels = []
        while len(lows):
            nodes = np.searchsorted(
                offsets, (offsets[lows] + offsets[highs]) // 2
            ).clip(lows + 1, highs - 1)
            sizes = offsets[highs] - offsets[lows]
            children[slots], first_bit[nodes] = (
                nodes,
                sum(map(len, levels)) + lengths_to_offsets(sizes)[:-1],
            )
            levels.append(bits := sequence >= np.repeat(nodes, sizes))
            lows = np.append(lows, nodes)
            highs = np.append(nodes, highs)
            slots = np.append(2 * nodes, 2 * nodes + 1)
            is_internal = highs - lows > 1
            sequence = np.append(sequence[~bits], sequence[bits])[
                np.repeat(is_internal, offsets[highs] - offsets[lows])
            ]
            lows = lows[is_internal]
            highs = highs[is_internal]
            slots = slots[is_internal]

        self.root = int(children[0])
        self.bits = BitVector(np.concatenate(levels))
        self.smaller, self.children, self.first_bit = map(
            _downcast, (offsets, children, first_bit)
        )

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its end position. Multiple rows of ``ends`` share one traversal."""
        counts = np.empty_like(ends)
        pending = np.arange(len(symbols))
        nodes = np.full(len(symbols), self.root)
        while len(pending):
            is_right = symbols >= nodes
            first_bit = self.first_bit[nodes].astype(np.int64)
            ones = self.bits.rank(first_bit + ends) - self.bits.rank(first_bit)
            ends = np.where(is_right, ones, ends - ones)
            nodes = self.children[2 * nodes + is_right].astype(np.int64)
            if not nodes.all():
                leaves = np.flatnonzero(nodes == 0)
                internal = np.flatnonzero(nodes)
                counts[..., pending[leaves]] = ends.take(leaves, axis=-1)
                pending = pending[internal]
                symbols = symbols[internal]
                ends = ends.take(internal, axis=-1)
                nodes = nodes[internal]
        return counts


class RangeMinima:
    """A range-minimum index over unsigned ``values``.

    ``above`` recursively indexes the block minima, for a space overhead of 1/15.
    """

    def __init__(self, values: np.ndarray) -> None:
        padded = np.pad(values, BLOCK_SIZE, constant_values=np.iinfo(values.dtype).max)
        # Row ``BLOCK_SIZE + i`` of this view is the window starting at ``values[i]``.
        self.values = padded[BLOCK_SIZE:-BLOCK_SIZE]
        self.views = sliding_window_view(padded, BLOCK_SIZE)
        if len(values) > BLOCK_SIZE:
            self.above = RangeMinima(
                np.minimum.reduceat(values, np.arange(0, len(values), BLOCK_SIZE))
            )

    def any_below(
        self, starts: np.ndarray, ends: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return whether each range contains a value below its limit. Ranges must be non-empty."""
        found = np.minimum(self.values[starts], self.values[ends - 1]) < limits
        pending = np.flatnonzero(~found & (ends - starts > 2))
        starts = starts[pending]
        ends = ends[pending]
        limits = limits[pending]
        edge_minima = np.minimum(
            self.views[BLOCK_SIZE + starts], self.views[ends, ::-1]
        )
        found[pending] = (
            (edge_minima < limits[:, None])
            & (np.arange(BLOCK_SIZE) < (ends - starts)[:, None])
        ).any(axis=1)
        if len(
            wide := np.flatnonzero(~found[pending] & (ends - starts > 2 * BLOCK_SIZE))
        ):
            found[pending[wide]] = self.above.any_below(
                -(-starts[wide] // BLOCK_SIZE), ends[wide] // BLOCK_SIZE, limits[wide]
            )
        return found

    def nearest_below(
        self, starts: np.ndarray, limits: np.ndarray, step: int
    ) -> np.ndarray:
        """Return the first position from each start whose value is below its limit.

        ``step`` is the search direction, 1 or -1. Such a position must exist.
        """
        is_below = (
            self.views[starts + (BLOCK_SIZE if step > 0 else 1), ::step]
            < limits[:, None]
        )
        positions = starts + step * is_below.argmax(axis=1)
        if len(pending := np.flatnonzero(self.values[positions] >= limits)):
            blocks = self.above.nearest_below(
                starts[pending] // BLOCK_SIZE + step, limits[pending], step
            )
            positions[pending] = self.nearest_below(
                blocks * BLOCK_SIZE + (0 if step > 0 else BLOCK_SIZE - 1),
                limits[pending],
                step,
            )
        return positions


class FMIndex:
    """An index over sequences of small non-negative symbols, with a time (a 32-bit rank) per position.

    The symbols are stored only as a wavelet tree of their Burrows-Wheeler transform. The index also
    stores the times, to check when a match occurred, and the longest common prefix (LCP) array, to
    shorten a match. LCP values are capped at ``max_match_length`` so that they fit in a byte.
    """

    def __init__(
        self, sequences: RaggedArray, times: np.ndarray, max_match_length: int = 255
    ) -> None:
        suffixes = SuffixArray.of(sequences)
        self.size = len(suffixes.positions)
        self.longest = max_match_length
        self.transform = WaveletTree(np.maximum(suffixes.left + 1, 0))
        self.common = RangeMinima(
            _downcast(np.minimum(suffixes.common, max_match_length))
        )
        self.times = RangeMinima(_downcast(np.append(times, 0))[suffixes.positions])

    def extend_left(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Run one backward search step, returning each pattern's suffix range after prepending a symbol."""
        return self.transform.smaller[symbols + 1] + self.transform.rank(
            symbols + 1, np.stack([starts, ends])
        )

    def enclosing(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the parent LCP interval of each range and the length of its common prefix."""
        lengths = np.maximum(self.common.values[starts], self.common.values[ends])
        non_root = np.flatnonzero(lengths)
        parent_starts = np.zeros_like(starts)
        parent_ends = np.full_like(ends, self.size)
        parent_starts[non_root] = self.common.nearest_below(
            starts[non_root], lengths[non_root], -1
        )
        parent_ends[non_root] = self.common.nearest_below(
            ends[non_root], lengths[non_root], 1
        )
        return parent_starts, parent_ends, lengths

    def matching_statistics(
        self, texts: RaggedArray, times: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the length of the longest match with an earlier time, starting at each position of ``texts``.

        Lengths are capped at ``max_length``. Texts are scanned backwards. When a match cannot be
        extended, it is shortened to the parent interval and retried, so the amortized cost is at
        most two steps per symbol (Ohlebusch, Gog and Kügel, 2010).
        """
        if max_length > self.longest:
            raise ValueError(
                f"this index measures matches only up to {self.longest} symbols"
            )
        statistics = np.zeros(len(texts.values), np.int64)
        text_idx, lane_starts, lane_ends = split_ranges(
            texts.offsets[:-1], texts.offsets[1:], LANE_LENGTH
        )
        pos = np.minimum(lane_ends + max_length - 1, texts.offsets[text_idx + 1]) - 1
        starts = np.zeros_like(pos)
        ends = np.full_like(pos, self.size)
        lengths = np.zeros_like(pos)
        while len(pos):
            new_starts, new_ends = self.extend_left(texts.values[pos], starts, ends)
            can_extend = new_starts < new_ends
            can_extend[can_extend] = self.times.any_below(
                new_starts[can_extend], new_ends[can_extend], times[pos[can_extend]]
            )
            should_advance = can_extend | (lengths == 0)
            mismatches = np.flatnonzero(~can_extend)

            lengths = lengths + 1
            new_starts[mismatches], new_ends[mismatches], lengths[mismatches] = (
                self.enclosing(starts[mismatches], ends[mismatches])
            )
            starts, ends = new_starts, new_ends
            np.maximum.at(statistics, pos, lengths * can_extend)

            pos = pos - should_advance
            active = pos >= lane_starts
            pos = pos[active]
            lane_starts = lane_starts[active]
            starts = starts[active]
            ends = ends[active]
            lengths = lengths[active]
        return np.minimum(statistics, max_length)
