"""Two exact filters for sets that overlap too much for signatures to separate, such as templated documents.

*Prefix filter* (Xiao et al., 2008). With shingles sorted by ascending frequency, two similar sets must
share a shingle early in that order. The position of the first shared shingle bounds the size of the
matching set; this bound is the set's ``reach`` at that shingle. Sets are therefore grouped by their
rarest shingles, and the template's own shingles fall outside the prefix.

*Bitmap sketches* (Sandes, Teodoro and Melo, 2020). Each shingle flips one bit of a short bitmap. Shared
shingles cancel out, so the Hamming distance between two sketches is a lower bound on that of their sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from whenabouts.llm.arrays import (
    RaggedArray,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from whenabouts.llm.census import GlobalKeyCounts
from whenabouts.llm.partenum import shingle_sets

PREFIX_INDEX_SCHEMA = "doc_id long, text_id long, n_shingles long, sketch binary, prefix array<struct<home: long, reach: long>>"
CANDIDATE_SCHEMA = "doc_id bigint, text_id bigint, other_id bigint, other_text_id bigint, distance bigint"

# Minimum number of sketch bits for each shingle by which a matching set may differ.
BITS_PER_DIFFERENCE = 8
# Shingles first seen in the same text, with counts within this factor, mostly co-occur, so they share a bucket.
COUNT_CLASS_BASE = 1.05


@dataclass(frozen=True)
class Shingles:
    """A block's shingle sets. ``keys`` is deduplicated per ``doc_id``; ``key_of`` maps each set element to its key."""

    sets: RaggedArray
    key_of: np.ndarray
    keys: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class PrefixFilter:
    """Generates candidate pairs of similar texts with different IDs, with no false negatives."""

    shingle_words: int
    threshold: Fraction

    def list_shingles(self, block: pa.Table) -> Shingles:
        sets = shingle_sets(block["text"], self.shingle_words)
        doc_shingle_hashes = sets.values + np.repeat(
            mix64(block["doc_id"].to_numpy()), sets.lengths
        )
        _, first_idx, inverse_idx = np.unique(
            doc_shingle_hashes, return_index=True, return_inverse=True
        )
        return Shingles(
            sets,
            inverse_idx,
            sets.values[first_idx],
            segment_ids(sets.lengths)[first_idx],
        )

    def outline(
        self, block: pa.Table, shingles: Shingles, key_counts: GlobalKeyCounts
    ) -> pa.Table:
        """Build a ``PREFIX_INDEX_SCHEMA`` row per text, with its sketch and maximum ``reach`` per prefix bucket."""
        numerator, denominator = self.threshold.as_integer_ratio()
        sets = shingles.sets
        rows = segment_ids(shingles.sets.lengths)
        # The stable sort keeps equally frequent shingles in hash order within each set.
        key_idx = shingles.key_of[
            np.argsort(rows << 32 | key_counts.counts[shingles.key_of], kind="stable")
        ]
        sizes = sets.lengths[rows]
        remaining = sets.offsets[rows + 1] - np.arange(len(rows))
        max_match_sizes = remaining * (numerator + denominator) // numerator - sizes
        prefix_idx = np.flatnonzero(
            (key_counts.counts[key_idx] > 1)
            & (max_match_sizes * denominator >= sizes * numerator)
        )
        count_class = (
            np.log(key_counts.counts[key_idx[prefix_idx]]) / np.log(COUNT_CLASS_BASE)
        ).astype(np.int64)
        buckets = key_counts.homes[key_idx[prefix_idx]] << 10 | count_class

        order = np.lexsort((buckets, rows[prefix_idx]))
        first_idx = order[run_offsets(rows[prefix_idx], buckets[order])[:-1]]
        prefix = pa.StructArray.from_arrays(
            [buckets[first_idx], max_match_sizes[prefix_idx[first_idx]]],
            ["home", "reach"],
        )
        offsets = np.searchsorted(rows[prefix_idx[first_idx]], np.arange(len(sets) + 1))
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "text_id": block["text_id"],
                "n_shingles": sets.lengths,
                "sketch": self._sketches(sets).to_binary(),
                "prefix": pa.ListArray.from_arrays(offsets, prefix),
            }
        )

    def closest(self, limit: int, tiles: pa.Table) -> pa.Table:
        """Return up to ``limit`` nearest candidates from other components for each row with ``seeks`` set.

        The result follows ``CANDIDATE_SCHEMA``.
        """
        tiles = tiles.sort_by(
            [(name, "ascending") for name in ("group", "doc_id", "text_id")]
        )
        is_probe, components = (
            tiles[name].to_numpy() for name in ("seeks", "component_id")
        )
        candidates = []
        for left_idx, right_idx, distances in self._possible_pairs(
            tiles, is_probe, ~is_probe
        ):
            cross_component = np.flatnonzero(
                components[left_idx] != components[right_idx]
            )
            order = cross_component[
                np.lexsort((distances[cross_component], left_idx[cross_component]))
            ]
            order = order[
                np.arange(len(order))
                - np.searchsorted(left_idx[order], left_idx[order])
                < limit
            ]
            candidates.append([left_idx[order], right_idx[order], distances[order]])
        left_idx, right_idx, distances = np.hstack(candidates)
        id_columns = (
            tiles[name].take(rows)
            for rows in (left_idx, right_idx)
            for name in ("doc_id", "text_id")
        )
        return pa.table(
            [*id_columns, distances],
            ["doc_id", "text_id", "other_id", "other_text_id", "distance"],
        )

    def survivors(self, tiles: pa.Table) -> pa.Table:
        """Return rows with a candidate match in their tile's other ``batch``, or in their own for a single-batch tile."""
        batches = tiles["batch"].to_numpy()
        offsets = run_offsets(tiles["group"].to_numpy())
        sides = (
            np.repeat(ufunc.reduceat(batches, offsets[:-1]), np.diff(offsets))
            for ufunc in (np.minimum, np.maximum)
        )
        has_candidate = np.zeros(len(tiles), bool)
        for left_idx, right_idx, _ in self._possible_pairs(
            tiles, *(batches == side for side in sides)
        ):
            has_candidate[left_idx[left_idx != right_idx]] = has_candidate[
                right_idx[left_idx != right_idx]
            ] = True
        return tiles.select(["group", "doc_id", "text_id", "batch"]).filter(
            has_candidate
        )

    def _sketches(self, sets: RaggedArray) -> RaggedArray:
        n_bits = BITS_PER_DIFFERENCE * sets.lengths * float(1 / self.threshold - 1)
        n_words = 2 ** np.ceil(np.log2(np.maximum(n_bits / 64, 1))).astype(np.int64)
        sketches = RaggedArray(
            np.zeros(n_words.sum(), np.uint64), lengths_to_offsets(n_words)
        )
        rows = segment_ids(sets.lengths)
        word_idx = (
            sketches.offsets[rows] + (sets.values >> 6).view(np.int64) % n_words[rows]
        )
        np.bitwise_xor.at(sketches.values, word_idx, np.uint64(1) << (sets.values & 63))
        return sketches

    def _possible_pairs(
        self, tiles: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """For each tile, yield the ``left`` and ``right`` row pairs that pass both filters, with their sketch distances."""
        numerator, denominator = self.threshold.as_integer_ratio()
        sketches = RaggedArray.from_binary(tiles["sketch"], "<u8")
        sizes, max_match_sizes = (
            tiles[name].to_numpy() for name in ("n_shingles", "reach")
        )
        for start, end in pairwise(run_offsets(tiles["group"].to_numpy()).tolist()):
            left_idx = np.flatnonzero(left[start:end])
            right_idx = np.flatnonzero(right[start:end])
            distances = np.zeros((len(left_idx), len(right_idx)), np.int32)
            for word in _fold_sketches(sketches.rows(start, end)):
                distances += np.bitwise_count(word[left_idx, None] ^ word[right_idx])
            max_distance = (
                2
                * sizes[start:end].max()
                * (denominator - numerator)
                // (denominator + numerator)
            )
            pairs = np.nonzero(distances <= max_distance)
            left_idx = start + left_idx[pairs[0]]
            right_idx = start + right_idx[pairs[1]]
            distances = distances[pairs].astype(np.int64)
            is_candidate = distances * (denominator + numerator) <= (
                sizes[left_idx] + sizes[right_idx]
            ) * (denominator - numerator)
            is_candidate &= (sizes[left_idx] <= max_match_sizes[right_idx]) & (
                sizes[right_idx] <= max_match_sizes[left_idx]
            )
            yield [
                left_idx[is_candidate],
                right_idx[is_candidate],
                distances[is_candidate],
            ]


def _fold_sketches(sketches: RaggedArray) -> np.ndarray:
    """XOR-fold all sketches to the length of the shortest, returning one column per sketch."""
    n_words = sketches.lengths.min()
    words = np.zeros((n_words, len(sketches)), np.uint64)
    np.bitwise_xor.at(
        words,
        (concat_ranges(0, sketches.lengths) % n_words, segment_ids(sketches.lengths)),
        sketches.values,
    )
    return words
