"""Word shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Two similar sets have similar sizes and a small Hamming distance. For each size band, the domain
is hash-partitioned into enough *parts* that two similar sets differ by at most ``slack`` elements
in at least one part. Each part is hashed again into ``cells``, and every way to omit ``slack`` cells
yields a signature. At least one signature omits all the differences, so both sets share it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow.compute as pc

from whenabouts.llm.arrays import (
    RaggedArray,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    rolling_hashes,
)
from whenabouts.llm.frames import slice_by_bytes
from whenabouts.llm.texts import Texts, Words

# Ratio between the lower bounds of consecutive size bands.
BAND_GROWTH = 1.3
BAND_STARTS = np.unique(np.ceil(BAND_GROWTH ** np.arange(120)).astype(np.int64))
# Multiplier on the minimum number of parts. The extra parts let ``Signatures.worth_checking`` prune sets.
SPARE_PARTS = 1.1


def shingle_sets(texts: Texts, width: int) -> RaggedArray:
    """Return the distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle. A text with no words yields none.
    """
    chunks = [
        _shingle_slice(texts[row_slice], width)
        for row_slice in slice_by_bytes(texts) or [slice(0)]
    ]
    lengths = np.concatenate([chunk.lengths for chunk in chunks])
    return RaggedArray(
        np.concatenate([chunk.values for chunk in chunks]), lengths_to_offsets(lengths)
    )


def _shingle_slice(texts: Texts, width: int) -> RaggedArray:
    words = Words(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    padded_offsets = lengths_to_offsets(np.maximum(n_words, width))
    padded = np.zeros(padded_offsets[-1], np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.hashes()

    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    shingles = mix64(
        rolling_hashes(padded, width)[concat_ranges(padded_offsets[:-1], n_windows)]
    )
    offsets = lengths_to_offsets(n_windows)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_offsets = run_offsets(shingles, segment_ids(n_windows))
    return RaggedArray(
        shingles[distinct_offsets[:-1]], np.searchsorted(distinct_offsets, offsets)
    )


@dataclass(frozen=True)
class Signatures:
    """Signatures for a batch of sets. An *entry* is a (set, size band) pair.

    Attributes:
        keys: Hash of each signature.
        places: Set index of each signature.
        parts: Part index of each signature, numbered consecutively across all entries.
        entries: Entry index of each part.
        guards: Minimum number of differences needed to change every signature of each part.
        budgets: Maximum Hamming distance between each entry and a similar set.
        sizes: Size of each set.
    """

    keys: np.ndarray
    places: np.ndarray
    parts: np.ndarray
    entries: np.ndarray
    guards: np.ndarray
    budgets: np.ndarray
    sizes: np.ndarray

    def worth_checking(self, is_shared: np.ndarray) -> np.ndarray:
        """Return a mask of the shared signatures that can still produce a similar pair.

        Parts with no shared signature give a lower bound on the distance to every other set. An entry
        whose lower bound exceeds its budget cannot match, regardless of any boilerplate it shares.
        """
        unmatched = np.bincount(self.parts[is_shared], minlength=len(self.guards)) == 0
        min_distances = np.bincount(
            self.entries, self.guards * unmatched, len(self.budgets)
        )
        return is_shared & (min_distances <= self.budgets)[self.entries[self.parts]]


@dataclass(frozen=True)
class PartEnum:
    """Signature scheme in which any two sets with Jaccard similarity of at least ``threshold`` share a signature."""

    threshold: Fraction
    cells: int = 3
    slack: int = 1

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"the threshold must be above 0 and at most 1, not {float(self.threshold)}"
            )
        if not 0 <= self.slack < self.cells:
            raise ValueError("a signature must keep at least one cell")

    @property
    def signatures_per_element(self) -> float:
        """Approximate number of signatures per set element, used for sizing."""
        n_bands = 1 - math.log(self.threshold) / math.log(BAND_GROWTH)
        parts_per_element = (
            float(2 * (1 - self.threshold) / (1 + self.threshold))
            * BAND_GROWTH
            / (self.slack + 1)
        )
        return max(
            0.01, n_bands * parts_per_element * math.comb(self.cells, self.slack)
        )

    def sign(self, sets: RaggedArray) -> Signatures:
        """Compute each set's signatures for every band from its own to that of its largest possible match.

        Multiple bands are needed because a pair is matched in the band of its larger set.
        """
        sizes = sets.lengths
        max_match_sizes = sizes * self.threshold.denominator // self.threshold.numerator
        first_band, last_band = (
            np.searchsorted(BAND_STARTS, [sizes, max_match_sizes], "right") - 1
        )
        n_bands = (last_band - first_band + 1) * (sizes > 0)
        rows = segment_ids(n_bands)
        bands = concat_ranges(first_band, n_bands)
        band_max_sizes = BAND_STARTS[bands + 1] - 1
        max_distances = self._most_differences(
            sizes[rows] + np.minimum(band_max_sizes, max_match_sizes[rows])
        )
        n_parts = np.ceil(
            (self._most_differences(2 * band_max_sizes) + 1)
            / (self.slack + 1)
            * SPARE_PARTS
        ).astype(np.int64)

        # A set with a maximum distance of zero can only match exact duplicates, so it uses a single cell.
        n_cells = np.where(
            self._most_differences(sizes + max_match_sizes)[rows] > 0,
            n_parts * self.cells,
            1,
        )
        elements = sets.slices(sets.offsets[rows], sizes[rows]).values
        cell_ids = (elements >> 34).view(np.int64) * np.repeat(
            n_cells, sizes[rows]
        ) >> 30
        cell_ids += np.repeat(
            lengths_to_offsets(n_parts)[:-1] * self.cells, sizes[rows]
        )
        cell_sums = np.zeros((n_parts.sum(), self.cells), np.uint64)
        occupied = np.zeros(cell_sums.shape, bool)
        np.add.at(cell_sums.ravel(), cell_ids, elements)
        occupied.ravel()[cell_ids] = True

        # Empty signatures would join unrelated sets. An entry needs them only if all its other signatures
        # could change within its maximum distance, and they matter only between two such entries.
        entries = segment_ids(n_parts)
        min_differences = np.minimum(sum(occupied.T), self.slack + 1)
        needs_empty = (
            segment_sums(min_differences, lengths_to_offsets(n_parts)) <= max_distances
        )[entries]

        part_seeds = mix64(bands[entries] << 40 | concat_ranges(0, n_parts))
        keys, parts = [], []
        for subset_idx, subset in enumerate(
            combinations(range(self.cells), self.cells - self.slack)
        ):
            active_parts = np.flatnonzero(
                np.logical_or.reduce(
                    [needs_empty, *(occupied[:, cell] for cell in subset)]
                )
            )
            keys.append(
                mix64(
                    sum(
                        (cell_sums[:, cell] for cell in subset), part_seeds + subset_idx
                    )[active_parts]
                )
            )
            parts.append(active_parts)
        parts = np.concatenate(parts)
        return Signatures(
            np.concatenate(keys),
            rows[entries[parts]],
            parts,
            entries,
            min_differences,
            max_distances,
            sizes,
        )

    def _most_differences(self, combined_sizes: np.ndarray) -> np.ndarray:
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return combined_sizes * ratio.numerator // ratio.denominator
