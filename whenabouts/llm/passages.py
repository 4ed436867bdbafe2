"""Partition a corpus into small shards so that identical text windows are co-located.

Sharding by document and indexing each shard would miss duplicates across shards. Instead, shards
hold *passages*, which are selected and routed by content:

1. A window's *anchor* is the minimum hash of its substrings of a fixed, shorter length
   (winnowing; Schleimer, Wilkerson and Aiken, 2003). Identical windows have identical anchors.
2. Anchors are counted globally. A window with a unique anchor cannot be a duplicate and is skipped.
3. Every other window is routed to its anchor's bucket (``GlobalKeyCounts.homes``). Adjacent windows
   usually share a bucket and are shuffled as one passage. A per-shard index then finds the duplicates.
4. More frequent anchors use narrower buckets to limit skew. An anchor too frequent for the narrowest
   bucket is a hot key (``crowded``) and is salted across several shards. The first occurrences from
   each of those shards are then deduplicated against each other, keyed by the full window text.

Hashes are used only for routing. Window equality is always checked against the text itself.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, rank, shiftright, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from whenabouts.llm.arrays import (
    RaggedArray,
    mix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    true_runs,
    rolling_hashes,
    rolling_min,
)
from whenabouts.llm.census import BLOCK_BYTES, Blocks, GlobalKeyCounts
from whenabouts.llm.copies import apply_deduplicated
from whenabouts.llm.frames import (
    map_group_batches,
    restore_columns,
    alias_passthrough_columns,
)
from whenabouts.llm.parcels import FAN_OUT
from whenabouts.llm.texts import SPANS_TYPE, Bytes, Spans, Words
from whenabouts.sources.scratch import materialize

Units = Bytes | Words
# Takes texts and the spans to remove, and returns the remaining texts.
CutFunction = Callable[[pa.Array, Spans], pa.Array]

# Rows with a null doc_id sort last.
MAX_ID = 2**63 - 1
WINDOWS_PER_STEP = 2**15
# Maximum number of times a page can be halved to form a narrower bucket.
HALVINGS = 4

# ``origin`` identifies an input row: block ID in the high bits, row index within the block in the low 32 bits.
PASSAGES_SCHEMA = "group bigint, crowded boolean, origin bigint, doc_id bigint, start bigint, text binary"
MATCHES_SCHEMA = "origin bigint, doc_id bigint, start bigint, length bigint, contender binary, more_starts binary"


@dataclass(frozen=True)
class Limits:
    """Size limits that bound per-task memory. They do not affect which text is removed.

    Attributes:
        block_bytes: Bytes of text per block when counting anchors.
        page: Number of document positions covered by the widest bucket.
        crowd: Maximum occurrences of an anchor in the widest bucket. Halving the width doubles this limit.
        shard_bytes: Bytes of passage text per index.
        fan_out: Shuffle batches emitted per counting task, and blocks merged per group when resolving candidates.
    """

    block_bytes: int = BLOCK_BYTES
    page: int = 2048
    crowd: int = 64
    shard_bytes: int = 2**17
    fan_out: int = FAN_OUT


@dataclass(frozen=True)
class Anchors:
    """Runs of consecutive windows that share an anchor, stored as ranges of window start positions."""

    units: Units
    runs: Spans
    keys: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Partitioning strategy for sliding windows of ``length`` bytes or words.

    Attributes:
        salted: Whether hot anchors are salted across several groups.
        winnowed: Whether the anchor is a substring of the window rather than the whole window.
    """

    unit: type[Units]
    length: int
    limits: Limits
    salted: bool = True
    winnowed: bool = True

    def __post_init__(self) -> None:
        if self.length < 2:
            raise ValueError(f"a window must be at least 2 long, not {self.length}")

    @property
    def anchor_length(self) -> int:
        """Anchor length in units, chosen so that chance matches are rare but many windows share an anchor."""
        return max(1, self.length // 2 - 1) if self.winnowed else self.length

    @property
    def anchors_per_byte(self) -> float:
        """Approximate number of anchors per byte of text, used for sizing."""
        bytes_per_unit = 1 if self.unit is Bytes else 5
        return 2 / (self.length - self.anchor_length + 2) / bytes_per_unit

    def in_shards(
        self, blocks: Blocks, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each shard, passed as a table with ``PASSAGES_SCHEMA``."""
        passages = blocks.census(
            self.find_anchors, self.route, PASSAGES_SCHEMA, self.anchors_per_byte
        )
        return map_group_batches(
            passages, func, schema, self.limits.shard_bytes, n_blocks=blocks.count
        )

    def find_anchors(self, block: pa.Table) -> Anchors:
        units = self.unit(block["text"])
        unit_hashes = units.hashes()
        is_run_start = np.zeros(len(unit_hashes) + 1, bool)
        is_run_start[units.offsets] = True
        keys = [np.empty(0, np.uint64)]
        n_windows = max(0, len(unit_hashes) - self.length + 1)
        for start in range(0, n_windows, WINDOWS_PER_STEP):
            hashes = rolling_hashes(
                unit_hashes[start : start + WINDOWS_PER_STEP + self.length],
                self.anchor_length,
            )
            min_hashes = rolling_min(hashes, self.length - self.anchor_length + 1)
            # Also start a new run when the anchor leaves the window and an equal one replaces it, so both are counted.
            start_mask = is_run_start[start : start + len(min_hashes)]
            start_mask[1:] |= (min_hashes[1:] != min_hashes[:-1]) | (
                hashes[: len(min_hashes) - 1] == min_hashes[:-1]
            )
            keys.append(min_hashes[np.flatnonzero(start_mask[:WINDOWS_PER_STEP])])

        bounds = np.append(np.flatnonzero(is_run_start[:n_windows]), n_windows)
        runs = Spans.locate(units.offsets, bounds[:-1], bounds[1:])
        lengths = np.diff(units.offsets)
        ends = np.minimum(runs.ends, lengths[runs.rows] - self.length + 1)
        in_bounds = runs.starts < ends
        runs = Spans(runs.rows[in_bounds], runs.starts[in_bounds], ends[in_bounds])
        page_offsets = lengths_to_offsets(-(-lengths // self.limits.page))[runs.rows]
        subpage_ids = (page_offsets << HALVINGS) + (
            runs.starts << HALVINGS
        ) // self.limits.page
        return Anchors(units, runs, mix64(np.concatenate(keys)[in_bounds]), subpage_ids)

    def route(
        self, block: pa.Table, anchors: Anchors, key_counts: GlobalKeyCounts
    ) -> pa.Table:
        shared_runs = np.flatnonzero(key_counts.counts > 1)
        block_base = block["block"][0].as_py() << 32
        # Round to powers of two so that adjacent anchors with similar counts are routed to the same group.
        doublings = (
            np.ceil(np.log2(key_counts.counts[shared_runs] / self.limits.crowd))
            .clip(0)
            .astype(np.int64)
        )
        buckets = key_counts.homes[shared_runs] >> (HALVINGS - doublings).clip(0)
        n_salts = 2 ** (doublings - HALVINGS).clip(0).astype(np.uint64)
        groups = mix64(buckets << 6 | doublings)
        if self.salted:
            groups += (
                mix64(block_base + (anchors.places[shared_runs] >> HALVINGS)) % n_salts
            )
        passage_offsets = run_offsets(
            groups,
            anchors.runs.rows[shared_runs],
            shared_runs - np.arange(len(shared_runs)),
        )
        first = passage_offsets[:-1]
        last = passage_offsets[1:] - 1

        rows = anchors.runs.rows[shared_runs[first]]
        starts = anchors.runs.starts[shared_runs[first]]
        ends = anchors.runs.ends[shared_runs[last]] + self.length - 1
        row_offsets = anchors.units.offsets[rows]
        return pa.table(
            {
                "group": groups[first].view(np.int64),
                "crowded": n_salts[first] > 1,
                "origin": block_base + rows,
                "doc_id": block["doc_id"].cast(pa.int64()).fill_null(MAX_ID).take(rows),
                "start": starts,
                "text": anchors.units.spell(row_offsets + starts, row_offsets + ends),
            }
        )


def remove_duplicate_windows(
    documents: DataFrame,
    windows: Windows,
    find_duplicates: Callable[[pa.Table, Units, int], np.ndarray],
    order_by: tuple[str, ...],
    size_column: str,
    cut: CutFunction | None = None,
) -> DataFrame:
    """Remove every window of ``text`` that has an earlier occurrence, and add the original size and ``removed`` spans.

    ``find_duplicates`` returns a mask of the shard positions whose window also occurs earlier in that
    shard. ``order_by`` lists the passage columns that define "earlier". By default, exactly the
    duplicate windows are removed; pass ``cut`` to customize the removal.
    """
    limits = windows.limits

    def find_shard_matches(shard: pa.Table) -> pa.Table:
        units = windows.unit(shard["text"])
        return _collect_matches(
            shard, units, find_duplicates(shard, units, windows.length), windows.length
        )

    def deduplicate(df: DataFrame) -> DataFrame:
        blocks = Blocks(df, limits.block_bytes, limits.fan_out)
        schema = StructType(
            [
                *df.schema,
                *StructType.fromDDL(f"{size_column} bigint, removed {SPANS_TYPE}"),
            ]
        )

        def remove_spans(block: pa.Table, duplicates: pa.Table) -> pa.Table:
            result = _cut_block(
                block, windows.unit(block["text"]), duplicates, size_column, cut
            )
            # Timestamps arrive in the session's time zone, but must be returned in UTC.
            return result.cast(to_arrow_schema(schema))

        matches = _resolve_candidates(
            windows.in_shards(blocks, find_shard_matches, MATCHES_SCHEMA),
            order_by,
            blocks.count,
            limits.fan_out,
        )
        duplicates = matches.drop("doc_id", "contender").withColumn(
            "block", shiftright("origin", 32)
        )
        return blocks.meet(duplicates, remove_spans, schema)

    return restore_columns(
        apply_deduplicated(
            alias_passthrough_columns(documents, "doc_id", "text"), deduplicate
        ),
        documents,
        size_column,
        "removed",
    )


def unsalted_passages(blocks: Blocks, windows: Windows) -> DataFrame:
    """Return ``group, origin, start, text`` passages keyed by content only, so identical windows share a group.

    Passages with hot anchors go through a second counting pass, keyed by whole windows. Each group
    then has few distinct texts but any number of copies of them, so callers should merge duplicates first.
    """
    limits = windows.limits
    coarse = replace(windows, salted=False)
    fine = replace(windows, salted=False, winnowed=False)

    def reroute(
        block: pa.Table, anchors: Anchors, key_counts: GlobalKeyCounts
    ) -> pa.Table:
        routed = fine.route(block, anchors, key_counts)
        parents = block.select(["origin", "start"]).take(
            routed["origin"].to_numpy() & 0xFFFFFFFF
        )
        routed = routed.set_column(
            routed.column_names.index("origin"), "origin", parents["origin"]
        )
        return routed.set_column(
            routed.column_names.index("start"),
            "start",
            pc.add(parents["start"], routed["start"]),
        )

    passages = materialize(
        blocks.census(
            coarse.find_anchors, coarse.route, PASSAGES_SCHEMA, coarse.anchors_per_byte
        )
    )
    hot_blocks = Blocks(
        passages.where("crowded"),
        limits.block_bytes,
        limits.fan_out,
        by=["origin", "start"],
    )
    subpassages = materialize(
        hot_blocks.census(
            fine.find_anchors, reroute, PASSAGES_SCHEMA, fine.anchors_per_byte
        )
    )
    return (
        passages.where("NOT crowded")
        .unionByName(subpassages)
        .select("group", "origin", "start", "text")
    )


def document_positions(shard: pa.Table, units: Units) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``doc_id`` and document offset of each position in a shard."""
    lengths = np.diff(units.offsets)
    return shard["doc_id"].to_numpy()[segment_ids(lengths)], concat_ranges(
        shard["start"].to_numpy(), lengths
    )


def _collect_matches(
    shard: pa.Table, units: Units, is_duplicate: np.ndarray, length: int
) -> pa.Table:
    """Return confirmed duplicate spans, plus candidate windows that may occur earlier in another shard."""
    run_starts, run_ends = true_runs(is_duplicate)
    hot_rows = np.flatnonzero(shard["crowded"].to_numpy())
    n_windows = np.diff(units.offsets)[hot_rows] - length + 1
    candidates = concat_ranges(units.offsets[hot_rows], n_windows)
    origins = np.repeat(shard["origin"].to_numpy()[hot_rows], n_windows)[
        ~is_duplicate[candidates]
    ]
    candidates = candidates[~is_duplicate[candidates]]

    # Identical windows in the same row are kept or removed together, so emit one representative.
    texts = units.spell(candidates, candidates + length)
    text_codes = texts.dictionary_encode().indices.to_numpy()
    order = np.lexsort((origins, text_codes))
    group_offsets = run_offsets(text_codes[order], origins[order])
    representatives = order[group_offsets[:-1]]
    other_positions = candidates[np.delete(order, group_offsets[:-1])]

    def to_document_offsets(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spans = Spans.locate(units.offsets, positions, positions)
        return spans.rows, shard["start"].to_numpy()[spans.rows] + spans.starts

    rows, starts = to_document_offsets(
        np.append(run_starts, candidates[representatives])
    )
    more_starts = RaggedArray(
        to_document_offsets(other_positions)[1],
        group_offsets - np.arange(len(group_offsets)),
    ).to_binary()
    null_padding = pa.nulls(len(run_starts), pa.binary())
    return pa.table(
        {
            "origin": shard["origin"].take(rows),
            "doc_id": shard["doc_id"].take(rows),
            "start": starts,
            "length": np.append(
                run_ends - run_starts - 1, np.zeros_like(representatives)
            )
            + length,
            "contender": pa.concat_arrays([null_padding, texts.take(representatives)]),
            "more_starts": pa.concat_arrays([null_padding, more_starts]),
        }
    )


def _resolve_candidates(
    matches: DataFrame, order_by: tuple[str, ...], n_groups: int, fan_in: int
) -> DataFrame:
    """Return the confirmed duplicates and every candidate that is preceded by an identical one.

    A window can have one candidate per shard, so a large corpus is resolved by tree reduction.
    """
    candidate = col("contender")
    while True:
        n_groups = -(-n_groups // fan_in)
        salt = when(candidate.isNull(), col("origin")).otherwise(
            pmod(xxhash64("origin"), lit(n_groups))
        )
        window_spec = Window.partitionBy(candidate, salt).orderBy(*order_by)
        matches = matches.withColumn(
            "contender", when(rank().over(window_spec) == 1, candidate)
        )
        if n_groups == 1:
            return matches.where(candidate.isNull())


def _cut_block(
    block: pa.Table,
    units: Units,
    duplicates: pa.Table,
    size_column: str,
    cut: CutFunction | None,
) -> pa.Table:
    texts = block["text"]
    more_starts = RaggedArray.from_binary(duplicates["more_starts"], "i8")
    match_idx = np.append(np.arange(len(duplicates)), segment_ids(more_starts.lengths))
    rows = duplicates["origin"].to_numpy()[match_idx] & 0xFFFFFFFF
    starts = np.append(duplicates["start"], more_starts.values)
    spans = Spans(
        rows, starts, starts + duplicates["length"].to_numpy()[match_idx]
    ).merged()
    if isinstance(units, Bytes) and pa.types.is_string(texts.type):
        spans = _align_to_utf8_boundaries(units, spans)
    remaining = (
        cut(texts.combine_chunks(), spans)
        if cut
        else units.without(spans).view(texts.type)
    )
    block = block.set_column(
        block.column_names.index("text"),
        "text",
        pc.if_else(texts.is_valid(), remaining, texts),
    )
    block = block.drop_columns("block").append_column(
        size_column, pa.array(np.diff(units.offsets))
    )
    return block.append_column("removed", spans.to_arrow(len(block)))


def _align_to_utf8_boundaries(units: Bytes, spans: Spans) -> Spans:
    """Widen spans that begin or end inside a UTF-8 character."""
    is_continuation = np.append(units.utf8.values & 0xC0 == 0x80, False)
    is_continuation[units.offsets] = False
    row_offsets = units.offsets[spans.rows]
    starts = spans.starts
    ends = spans.ends
    for _ in range(3):
        starts = starts - is_continuation[row_offsets + starts]
        ends = ends + is_continuation[row_offsets + ends]
    return Spans(spans.rows, starts, ends).merged()
