"""Exact nearest-centroid search over integer points stored in flat blocks with bounding boxes.

Sorting points in Hilbert order keeps the boxes small. Most centroids of a codebook can then be pruned
for a whole block by their distance to its box. A block with a single remaining candidate is
aggregated from its precomputed sums, without scanning its points.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from whenabouts.llm.arrays import (
    RaggedArray,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)

BLOCK_POINTS = 64
BLOCK_COLUMNS = "lows binary, highs binary, sums binary, points binary, weights binary"


@dataclass(frozen=True)
class BoundingBoxBlocks:
    """Blocks of points weighted by ``weights``, where block ``i`` is ``points[offsets[i]:offsets[i + 1]]``.

    Attributes:
        lows: The minimum of each coordinate in each block.
        highs: The maximum of each coordinate in each block.
        sums: The weighted sum of each coordinate in each block, followed by the block's total weight.
    """

    points: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    sums: np.ndarray

    @staticmethod
    def of(
        points: np.ndarray, weights: np.ndarray, block_size: int = BLOCK_POINTS
    ) -> BoundingBoxBlocks:
        """Split a non-empty array of points into blocks, preserving their order."""
        offsets = np.append(np.arange(0, len(points), block_size), len(points))
        lows, highs = (
            ufunc.reduceat(points, offsets[:-1]) for ufunc in (np.minimum, np.maximum)
        )
        return BoundingBoxBlocks(
            points,
            weights,
            offsets,
            lows,
            highs,
            segment_sums(_weighted_points(points, weights), offsets),
        )

    @staticmethod
    def from_columns(batch: pa.RecordBatch) -> BoundingBoxBlocks:
        lows, highs, sums = (
            RaggedArray.from_binary(batch[name], "<i8").values.reshape(len(batch), -1)
            for name in ("lows", "highs", "sums")
        )
        weights = RaggedArray.from_binary(batch["weights"], "<i8")
        points = RaggedArray.from_binary(batch["points"], "<i4").values.reshape(
            len(weights.values), -1
        )
        return BoundingBoxBlocks(
            points, weights.values, weights.offsets, lows, highs, sums
        )

    def to_columns(self) -> dict[str, pa.Array]:
        """Serialise to Arrow columns matching ``BLOCK_COLUMNS``, with one row per block."""
        return {
            "lows": rows_as_binary(self.lows, "<i8"),
            "highs": rows_as_binary(self.highs, "<i8"),
            "sums": rows_as_binary(self.sums, "<i8"),
            "points": RaggedArray(
                self.points.astype("<i4").ravel(), self.offsets * self.points.shape[1]
            ).to_binary(),
            "weights": RaggedArray(
                self.weights.astype("<i8"), self.offsets
            ).to_binary(),
        }

    def shortlists(self, centroids: np.ndarray) -> np.ndarray:
        """Return a block-by-centroid mask of the centroids that may be nearest to some point in each box.

        A block's *pivot* is the centroid with the smallest maximum distance to the box. A centroid is pruned
        if its minimum distance exceeds that bound, or if the pivot beats it even at its most favourable
        corner. Ties go to the lower index.
        """
        below = self.lows[:, None] - centroids
        above = centroids - self.highs[:, None]
        min_distances = _squared_norms(np.maximum(below, above).clip(0))
        max_distances = _squared_norms(np.minimum(below, above))
        is_candidate = min_distances <= max_distances.min(axis=1, keepdims=True)

        block_ids, codes = np.nonzero(is_candidate)
        pivots = max_distances.argmin(axis=1)[block_ids]
        corners = np.where(
            centroids[codes] > centroids[pivots],
            self.highs[block_ids],
            self.lows[block_ids],
        )
        distance_diffs = _squared_norms(corners - centroids[codes]) - _squared_norms(
            corners - centroids[pivots]
        )
        is_candidate[block_ids, codes] = (distance_diffs < 0) | (
            (distance_diffs == 0) & (codes <= pivots)
        )
        return is_candidate

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid index and squared distance. Ties go to the lowest index."""
        return self._search(
            centroids, self.shortlists(centroids), np.arange(len(self.lows))
        )[1:]

    def totals(self, centroids: np.ndarray) -> np.ndarray:
        """Return the weighted coordinate sums and total weight of the points assigned to each centroid."""
        is_candidate = self.shortlists(centroids)
        has_one_candidate = is_candidate.sum(axis=1) == 1
        point_ids, codes, _ = self._search(
            centroids, is_candidate, np.flatnonzero(~has_one_candidate)
        )
        assignments = np.append(is_candidate[has_one_candidate].argmax(axis=1), codes)
        sums = np.concatenate(
            [
                self.sums[has_one_candidate],
                _weighted_points(self.points[point_ids], self.weights[point_ids]),
            ]
        )
        return segment_sums(
            sums[np.argsort(assignments)],
            lengths_to_offsets(np.bincount(assignments, minlength=len(centroids))),
        )

    def _search(
        self, centroids: np.ndarray, is_candidate: np.ndarray, blocks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return point indices, codes and squared distances for ``blocks``, checking only each block's candidates."""
        sizes = np.diff(self.offsets)[blocks]
        point_ids = concat_ranges(self.offsets[blocks], sizes)
        block_ids = blocks[segment_ids(sizes)]
        codes = np.zeros(len(point_ids), np.int64)
        best_distances = np.full(len(point_ids), np.iinfo(np.int64).max)
        for code, centroid in enumerate(centroids):
            indices = np.flatnonzero(is_candidate[block_ids, code])
            distances = _squared_norms(self.points[point_ids[indices]] - centroid)
            is_closer = distances < best_distances[indices]
            codes[indices[is_closer]], best_distances[indices[is_closer]] = (
                code,
                distances[is_closer],
            )
        return point_ids, codes, best_distances


def rows_as_binary(matrix: np.ndarray, dtype: str) -> pa.Array:
    return RaggedArray(
        matrix.astype(dtype).ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    ).to_binary()


def _weighted_points(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.column_stack([points * weights[:, None], weights])


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i->...", vectors, vectors)
