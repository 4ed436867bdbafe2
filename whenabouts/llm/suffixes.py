"""Build an enhanced suffix array over the passages of one shard."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from whenabouts.llm.arrays import RaggedArray


@dataclass(frozen=True)
class SuffixArray:
    """A generalized suffix array over multiple sequences, each terminated by a unique separator.

    Attributes:
        positions: The start of each suffix in the concatenated sequence values; -1 for a separator.
        common: The longest common prefix (LCP) length of each suffix and the previous one, plus a trailing 0 sentinel.
        left: The symbol preceding each suffix; a unique negative value at the start of a sequence.
    """

    positions: np.ndarray
    common: np.ndarray
    left: np.ndarray

    @staticmethod
    def of(sequences: RaggedArray) -> SuffixArray:
        ends = sequences.offsets[1:]
        n_separators = len(sequences)
        text = np.insert(
            sequences.values.astype(np.int64) + n_separators,
            ends,
            np.arange(n_separators),
        )
        order, ranks_by_depth = _sort_suffixes(text)
        positions = np.insert(np.arange(len(sequences.values)), ends, -1)
        return SuffixArray(
            positions[order],
            _compute_lcp_array(text, order, ranks_by_depth),
            text[order - 1] - n_separators,
        )


def _sort_suffixes(text: np.ndarray) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007).

    Also returns the ranks at each depth reached. Suffixes have equal ranks if they match up to that depth.
    """
    size = len(text)
    symbol_bits = max(1, int(text.max()).bit_length())
    depth = 63 // symbol_bits
    padded = np.append(text, np.zeros(depth, np.int64))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size]

    order = np.argsort(keys)
    indices = np.arange(size)
    suffixes = order
    keys = keys[order]
    rank = np.empty(size, np.int32)
    ranks_by_depth = {}
    while True:
        is_boundary = np.ones(len(indices) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
        group_starts = np.maximum.accumulate(indices * is_boundary[:-1])
        rank[suffixes] = group_starts
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        if not len(tied):
            order[rank] = np.arange(size)
            return order, ranks_by_depth
        ranks_by_depth[depth] = rank.copy()
        indices, suffixes = indices[tied], suffixes[tied]
        keys = group_starts[tied] << 32 | rank[depth:][suffixes]
        # A stable sort is faster here because the keys are nearly sorted.
        permutation = np.argsort(keys, kind="stable")
        suffixes = suffixes[permutation]
        keys = keys[permutation]
        depth *= 2


def _compute_lcp_array(
    text: np.ndarray, order: np.ndarray, ranks_by_depth: dict[int, np.ndarray]
) -> np.ndarray:
    """Compute the LCP array from its irreducible values (Kärkkäinen, Manzini and Puglisi, 2009).

    Only adjacent suffixes preceded by different symbols are compared. For any other suffix, the LCP
    is one less than that of the suffix starting one position earlier in the text.
    """
    prev_symbols = text[order - 1]
    irreducible = np.flatnonzero(prev_symbols[1:] != prev_symbols[:-1])
    prev_pos = order[irreducible]
    curr_pos = order[irreducible + 1]
    for depth, rank in reversed(ranks_by_depth.items()):
        step = depth * (rank[prev_pos] == rank[curr_pos])
        prev_pos = prev_pos + step
        curr_pos = curr_pos + step
    while (step := text[prev_pos] == text[curr_pos]).any():
        prev_pos = prev_pos + step
        curr_pos = curr_pos + step

    match_ends = np.arange(len(text))
    match_ends[order[irreducible + 1]] = curr_pos
    return np.append(np.maximum.accumulate(match_ends)[order] - order, 0)
