"""A log-frequency Bloom filter: approximate key counts without storing the keys (Talbot and Osborne, 2007).

A count is quantised to a *level* on a logarithmic scale, and a key at level q is inserted as the q
events (key, 1) to (key, q). A lookup probes these events in order until one is absent. False
positives can only overestimate a level, with a probability that decays geometrically per extra level.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from whenabouts.llm.arrays import RaggedArray, mix64

# Bits set per event. They all lie in one 64-bit word, so a probe needs a single memory read.
HASHES_PER_EVENT = 6
# Bits allocated per event, giving a false positive rate of about 1 in 250.
BITS_PER_EVENT = 16


@dataclass(frozen=True)
class LogQuantiser:
    """Quantises counts to levels that are about a factor of ``base`` apart. Level 0 means a count of zero."""

    base: float

    def __post_init__(self) -> None:
        if self.base < 1.2:
            raise ValueError(
                f"levels must fit in a byte, which takes a base of at least 1.2, not {self.base}"
            )

    @property
    def least_counts(self) -> np.ndarray:
        powers = self.base ** np.arange(math.log(2**62, self.base))
        return np.unique(np.ceil(powers).astype(np.int64))

    def levels(self, counts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.least_counts, counts, "right")

    def counts(self, levels: np.ndarray) -> np.ndarray:
        """Estimate counts as the geometric mean of each level's minimum and maximum count."""
        lower_bounds = self.least_counts.astype(float)
        return np.append(0, np.sqrt(lower_bounds[:-1] * (lower_bounds[1:] - 1))).take(
            levels, mode="clip"
        )


def build_filter(keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """Build a filter sized for ``keys`` and return its 64-bit words. Keys must be distinct and below 2 ** 56."""
    words = np.zeros(1 + int(levels.sum()) * BITS_PER_EVENT // 64, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_word_index_and_mask(keys, level, len(words)))
    return words


def probe_levels(
    filters: RaggedArray, filter_ids: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Look up each key's level in the filter given by ``filter_ids``. Levels are never underestimated."""
    levels = np.zeros(len(keys), np.uint8)
    pending = np.arange(len(keys))
    starts = filters.offsets[filter_ids]
    sizes = filters.lengths[filter_ids]
    for level in range(1, 256):
        word_indices, masks = _word_index_and_mask(keys, level, sizes)
        present = np.flatnonzero(filters.values[starts + word_indices] & masks == masks)
        if not len(present):
            break
        pending = pending[present]
        keys = keys[present]
        starts = starts[present]
        sizes = sizes[present]
        levels[pending] = level
    return levels


def _word_index_and_mask(
    keys: np.ndarray, level: int, n_words: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys << 8 | level)
    masks = np.zeros(len(keys), np.uint64)
    for _ in range(HASHES_PER_EVENT):
        masks |= np.uint64(1) << (hashes & 63)
        hashes >>= 6
    return hashes.view(np.int64) * n_words >> (64 - 6 * HASHES_PER_EVENT), masks
