"""Cosines between the timelines that meet in one task.

Dot products are sums of whole numbers, so a cosine does not depend on where it is computed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from whenabouts.operators.dating import Kernel

# A row is either an offer of another timeline, or tells how many ``pairs`` were compared.
CANDIDATES_SCHEMA = "timeline bigint, other bigint, similarity double, pairs bigint"
# Matrices of so many cells stay in the processor's cache. One over all years of some readers may be larger.
BLOCK_CELLS, YEAR_CELLS = 2**17, 2**22
QUERIES_PER_BLOCK = 128


class TallyBatch:
    """The ``timeline, years, counts, square`` of some rows, with all their mentions in flat arrays."""

    def __init__(self, rows: pa.Table, overlaps: Kernel) -> None:
        self.names = rows["timeline"].to_numpy()
        self.squares = rows["square"].to_numpy()
        self.years, self.counts = (
            pc.list_flatten(rows[name]).to_numpy() for name in ("years", "counts")
        )
        self.sizes = pc.list_value_length(rows["years"]).to_numpy().astype(np.int64)
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.reach = max(overlaps)
        self.overlaps = np.array(
            [overlaps[distance] for distance in range(-self.reach, self.reach + 1)]
        )

    def mentions_of(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each mention of some rows, the place of its row among them, and its own in the flat arrays."""
        sizes = self.sizes[rows]
        owner = np.repeat(np.arange(len(rows)), sizes)
        return (
            owner,
            np.arange(len(owner))
            + (self.firsts[rows] - np.cumsum(sizes) + sizes)[owner],
        )

    def list_of(self, year: int) -> tuple[np.ndarray, np.ndarray]:
        """The rows near a year, by falling affinity and then by name, and their affinities."""
        near = np.flatnonzero(np.abs(self.years - year) <= self.reach)
        rows, owner = np.unique(
            np.searchsorted(self.firsts, near, "right") - 1, return_inverse=True
        )
        scores = np.bincount(
            owner,
            self.counts[near] * self.overlaps[self.years[near] - year + self.reach],
        )
        affinities = scores / np.sqrt(self.squares[rows] * self.overlaps[self.reach])
        order = np.lexsort((self.names[rows], -affinities))
        return rows[order], affinities[order]

    def scores_at(self, rows: np.ndarray, years: np.ndarray) -> np.ndarray:
        """The dot products of one mention of each of some ascending years with each of some rows."""
        owner, at = self.mentions_of(rows)
        first, last = np.searchsorted(
            years, self.years[at] + [[-self.reach], [self.reach + 1]]
        )
        mention = np.repeat(np.arange(len(at)), last - first)
        year = np.arange(len(mention)) + (last - np.cumsum(last - first))[mention]
        terms = (
            self.counts[at][mention]
            * self.overlaps[years[year] - self.years[at][mention] + self.reach]
        )
        return np.bincount(
            year * len(rows) + owner[mention], terms, len(years) * len(rows)
        ).reshape(len(years), -1)


def top_k_candidates(
    readers: TallyBatch,
    entries: TallyBatch,
    meetings: Iterable[tuple[np.ndarray, np.ndarray]],
    to_beat: np.ndarray,
    count: int,
) -> pa.Table:
    """``OFFERS``: where rows of readers meet rows of entries, each reader's best that exceed its ``to_beat``."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    pairs = 0
    for asking, asked in meetings:
        pairs += len(asking) * len(asked)
        # A reader may meet itself, and then needs one more.
        for reader, entry, dots in _iter_candidates(
            readers, asking, entries, asked, to_beat, count + 1
        ):
            cosines = (
                dots / np.sqrt(readers.squares[reader] * entries.squares[entry])
            ).clip(max=1)
            timelines = readers.names[reader]
            others = entries.names[entry]
            good = np.flatnonzero((cosines > to_beat[reader]) & (others != timelines))
            good = good[np.lexsort((others[good], -cosines[good], reader[good]))]
            good = good[
                np.arange(len(good)) - np.searchsorted(reader[good], reader[good])
                < count
            ]
            found.append((timelines[good], others[good], cosines[good]))
    offers = pa.table(
        [*map(np.concatenate, zip(*found, strict=True))],
        ["timeline", "other", "similarity"],
    )
    return pa.concat_tables(
        [offers, pa.table({"pairs": [pairs]})], promote_options="default"
    )


def _iter_candidates(
    readers: TallyBatch,
    asking: np.ndarray,
    entries: TallyBatch,
    asked: np.ndarray,
    to_beat: np.ndarray,
    count: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Readers, entries and their dot products, a few readers at a time. The best ``count`` of each are among them."""
    if not len(asking) or not len(asked):
        return
    years = np.unique(entries.years[entries.mentions_of(asked)[1]])
    step = min(len(asking), QUERIES_PER_BLOCK, -(-YEAR_CELLS // len(years)))
    blocks = list(_padded_blocks(entries, asked, years, BLOCK_CELLS // step))
    for some in np.split(asking, range(step, len(asking), step)):
        scores, found = readers.scores_at(some, years), []
        bar = to_beat[some] * np.sqrt(readers.squares[some])
        for rows, year, counts in blocks:
            dots = (counts @ scores[year])[:, 0]
            scaled = dots * (entries.squares[rows] ** -0.5)[:, None]
            # The margin keeps all ties that rounding could separate.
            passed = np.flatnonzero(scaled > bar * (1 - 1e-12))
            if len(passed) > 2 * count * len(some):
                bar = np.maximum(bar, np.partition(scaled, -count, axis=0)[-count])
                passed = np.flatnonzero(scaled > bar * (1 - 1e-12))
            found.append(
                (
                    some[passed % len(some)],
                    rows[passed // len(some)],
                    dots.ravel()[passed],
                )
            )
        yield tuple(map(np.concatenate, zip(*found, strict=True)))


def _padded_blocks(
    tallies: TallyBatch, rows: np.ndarray, years: np.ndarray, cells: int
) -> Iterator[tuple]:
    """Rows with similarly many mentions, and matrices of these mentions' places in ``years`` and of their counts."""
    rows = rows[np.argsort(-tallies.sizes[rows], kind="stable")]
    while len(rows):
        width = tallies.sizes[rows[0]]
        block, rows = np.split(rows, [-(-cells // width)])
        filled = np.arange(width) < tallies.sizes[block, None]
        at = tallies.firsts[block, None] + np.arange(width) * filled
        yield block, np.searchsorted(years, tallies.years[at]), (
            tallies.counts[at] * filled
        ).astype(float)[:, None]
