"""Deduplicate byte strings across documents using the maximal repeats of a suffix array.

An enhanced suffix array is built for each shard of passages. A single stack-based scan traverses
its tree of longest common prefix (LCP) intervals bottom-up (Abouelhoda, Kurtz and Ohlebusch, 2004).
Each interval is a right-maximal repeat. If different bytes precede its occurrences, it is also
left-maximal and therefore a maximal repeat, and the interval lists all of its occurrences.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id, sha2, unhex

from whenabouts.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    true_runs,
)
from whenabouts.llm.census import Blocks
from whenabouts.llm.copies import number_duplicates
from whenabouts.llm.fragments import RUNS, join_fragments, list_runs
from whenabouts.llm.frames import map_group_batches
from whenabouts.llm.passages import (
    CutFunction,
    Limits,
    Windows,
    document_positions,
    remove_duplicate_windows,
    unsalted_passages,
)
from whenabouts.llm.suffixes import SuffixArray
from whenabouts.llm.tails import Tails, split_tails
from whenabouts.llm.texts import Bytes, Spans
from whenabouts.partitioning import skewed_join
from whenabouts.sources.scratch import materialize_with_cleanup

MIN_BYTES = 50
LIMITS = Limits()

OCCURRENCES_SCHEMA = "repeat_sha256 string, length bigint, n_occurrences bigint, doc_id bigint, start bigint"
OCCURRENCES_PER_BATCH = 2**15


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    limits: Limits = LIMITS,
    cut: CutFunction | None = None,
) -> DataFrame:
    """Remove every substring of ``min_bytes`` bytes that also occurs in a document with a smaller id.

    Substrings are matched against the original input and never span documents. ``text`` is replaced
    by the remaining text. Adds ``n_bytes``, the original size, and ``removed``, the maximal runs of
    removed bytes. A binary ``text`` is cut at exact byte offsets. In a string, a character is removed
    if any of its bytes is. Pass ``cut`` for another strategy, such as removing whole words; see
    ``cuts.WordRemover``.

    A null text stays null and has no bytes. Rows with the same ``doc_id`` are not deduplicated
    against each other, and a null ``doc_id`` sorts last.
    Each text is loaded in full, so a task needs a few dozen times its size in memory; tested with 10 MB texts.
    """
    return remove_duplicate_windows(
        documents,
        Windows(Bytes, min_bytes, limits),
        _find_repeated_windows,
        ("doc_id",),
        "n_bytes",
        cut,
    )


def find_repeat_occurrences(
    documents: DataFrame, min_bytes: int = MIN_BYTES, limits: Limits = LIMITS
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat: ``repeat_sha256, length, n_occurrences, doc_id, start``.

    A maximal repeat is a string of at least ``min_bytes`` bytes that occurs more than once and cannot be
    extended at either end without losing an occurrence. Occurrences may overlap, and may be in the same
    document or in duplicate rows. Null texts have none. Repeats can be nested, so the output is quadratic
    for a text with a short period, and for many copies of a text that each differ at a different position.
    """

    def build_runs() -> DataFrame:
        rows = number_duplicates(documents.select("doc_id", "text"))
        blocks = Blocks(rows, limits.block_bytes, limits.fan_out, by=rows.columns)
        passages = unsalted_passages(blocks, Windows(Bytes, min_bytes, limits))
        passages = passages.withColumn("passage", unhex(sha2("text", 256)))
        # Index at most two copies of a passage: one duplicate is enough to show that all of it repeats.
        duplicate_flags = expr(
            "explode(IF(count > 1, array(false, true), array(false)))"
        )
        indexed = (
            passages.groupBy("group", "passage", "text")
            .count()
            .withColumn("is_twin", duplicate_flags)
        )
        schema = "passage binary, first bigint, last bigint"
        passage_fragments = map_group_batches(
            indexed, partial(_list_fragments, min_bytes), schema, limits.shard_bytes
        )
        fragments = skewed_join(
            passages.select("passage", "origin", "start"), passage_fragments, "passage"
        ).selectExpr(
            "shiftright(origin, 32) AS block",
            "origin",
            "start + last AS end",
            "start + first AS start",
        )
        runs = blocks.meet(fragments, partial(list_runs, min_bytes), RUNS)
        return runs.withColumn("run_no", monotonically_increasing_id())

    list_occurrences = partial(_list_occurrences, min_bytes)
    occurrences, oversized = split_tails(
        materialize_with_cleanup(build_runs),
        min_bytes,
        limits.block_bytes,
        list_occurrences,
        OCCURRENCES_SCHEMA,
    )
    return (
        occurrences
        if oversized.isEmpty()
        else occurrences.union(join_fragments(oversized, min_bytes))
    )


@dataclass
class LcpInterval:
    """A range of ``size`` suffixes, starting at index ``first``, that share a prefix of ``length`` bytes.

    Attributes:
        left: The byte preceding every suffix, or None if the preceding bytes differ.
        doc_id: The smallest document id in the interval.
        leaders: Suffix array indices of the suffixes in that document.
        followers: Suffix array indices of the suffixes for which this is the longest match in an earlier document.
    """

    length: int
    first: int
    size: int
    left: int | None
    doc_id: int
    leaders: list[int]
    followers: list[int]

    def adopt(self, child: LcpInterval) -> None:
        self.size += child.size
        if child.left != self.left:
            self.left = None
        if child.doc_id > self.doc_id:
            self.followers += child.leaders
        elif child.doc_id < self.doc_id:
            self.followers += self.leaders
            self.doc_id, self.leaders = child.doc_id, child.leaders
        else:
            shorter, self.leaders = sorted((self.leaders, child.leaders), key=len)
            self.leaders += shorter


def maximal_repeats(
    suffixes: SuffixArray, doc_ids: np.ndarray, min_length: int
) -> Iterator[LcpInterval]:
    """Yield maximal repeats of at least ``min_length`` in post-order: each after the repeats it is a prefix of."""
    indices = _candidate_slots(suffixes, min_length)
    next_lcp = suffixes.common[indices + 1]
    columns = (
        indices,
        np.where(next_lcp >= min_length, next_lcp, 0),
        suffixes.left[indices],
        doc_ids[suffixes.positions[indices]],
    )
    stack: list[LcpInterval] = []
    for index, depth, prev_byte, doc_id in zip(
        *(column.tolist() for column in columns), strict=True
    ):
        child = LcpInterval(depth, index, 1, prev_byte, doc_id, [index], [])
        while stack and stack[-1].length > depth:
            stack[-1].adopt(child)
            child = stack.pop()
            if child.left is None:
                yield child
        if stack and stack[-1].length == depth:
            stack[-1].adopt(child)
        elif depth:
            stack.append(
                LcpInterval(
                    depth,
                    child.first,
                    child.size,
                    child.left,
                    child.doc_id,
                    child.leaders,
                    [],
                )
            )


def _candidate_slots(suffixes: SuffixArray, min_length: int) -> np.ndarray:
    """Return the indices to scan, skipping subtrees whose suffixes all follow the same byte, as in a long duplicate."""
    run_starts, run_ends = true_runs(suffixes.common >= min_length)
    change_counts = lengths_to_offsets(suffixes.left[1:] != suffixes.left[:-1])
    is_left_diverse = change_counts[run_ends - 1] > change_counts[run_starts - 1]
    return concat_ranges(
        run_starts[is_left_diverse] - 1, (run_ends - run_starts)[is_left_diverse] + 1
    )


def _list_fragments(min_bytes: int, shard: pa.Table) -> pa.Table:
    """Return a shard's longest maximal repeat at each start and each end position, excluding ``is_twin`` passages."""
    utf8 = Bytes(shard["text"]).utf8
    suffixes = SuffixArray.of(utf8)
    row_ids = segment_ids(utf8.lengths)
    repeats = sorted(
        (
            (r.length, r.first, r.size)
            for r in maximal_repeats(suffixes, row_ids, min_bytes)
        ),
        reverse=True,
    )
    lengths, first_indices, sizes = np.array(repeats, np.int64).reshape(-1, 3).T
    starts = suffixes.positions[concat_ranges(first_indices, sizes)]
    ends = starts + np.repeat(lengths, sizes)
    longest = np.union1d(
        *(np.unique(bounds, return_index=True)[1] for bounds in (starts, ends))
    )
    spans = Spans.locate(utf8.offsets, starts[longest], ends[longest])
    fragments = pa.table(
        {
            "passage": shard["passage"].take(spans.rows),
            "first": spans.starts,
            "last": spans.ends,
        }
    )
    return fragments.filter(~shard["is_twin"].to_numpy()[spans.rows])


def _list_occurrences(min_bytes: int, tails: Tails) -> Iterator[pa.RecordBatch]:
    """Yield ``OCCURRENCES_SCHEMA`` batches for the maximal repeats that are prefixes of ``tails``, grouped by repeat."""
    suffixes = tails.suffixes
    repeats = [
        (r.length, r.first, r.size)
        for r in maximal_repeats(suffixes, suffixes.positions, min_bytes)
    ]
    lengths, first_indices, sizes = np.array(repeats, np.int64).reshape(-1, 3).T
    for start, end in pairwise(
        run_offsets(np.cumsum(sizes) // OCCURRENCES_PER_BATCH).tolist()
    ):
        digests = [
            hashlib.sha256(tails.texts[index][:length]).hexdigest()
            for length, index, _ in repeats[start:end]
        ]
        repeat_ids = segment_ids(sizes[start:end])
        indices = concat_ranges(first_indices[start:end], sizes[start:end])
        yield pa.record_batch(
            {
                "repeat_sha256": pa.array(digests, pa.string()).take(repeat_ids),
                "length": lengths[start + repeat_ids],
                "n_occurrences": sizes[start + repeat_ids],
                "doc_id": tails.doc_ids.take(indices),
                "start": tails.starts[indices],
            }
        )


def _find_repeated_windows(shard: pa.Table, units: Bytes, length: int) -> np.ndarray:
    suffixes = SuffixArray.of(units.utf8)
    indices, match_lengths = [], []
    for repeat in maximal_repeats(
        suffixes, document_positions(shard, units)[0], length
    ):
        indices += repeat.followers
        match_lengths += [repeat.length] * len(repeat.followers)
    starts = suffixes.positions[indices]
    match_ends = np.zeros(units.offsets[-1], np.int64)
    match_ends[starts] = starts + np.array(match_lengths, np.int64)
    return np.maximum.accumulate(match_ends) >= np.arange(len(match_ends)) + length
