"""Pack tokenized documents into training sequences using online, bounded-space bin packing.

Each partition keeps a fixed number of windows (bins) open. A piece goes into the window with the tightest
fit. If it fits none, the fullest window is emitted to make room for a new one (bounded best fit;
Csirik and Johnson, 2001). The windows left open at the end are merged across partitions.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from whenabouts.llm.frames import slice_by_bytes
from whenabouts.llm.memory import release_unused_memory
from whenabouts.llm.tokenizing import Encoder, Encoding
from whenabouts.sources.scratch import materialize

ID_BYTES = 4
WINDOWS_PER_BATCH = 512
PIECES_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "doc_id": pa.int64(),
        "doc_tokens": pa.int64(),
        "start": pa.int64(),
        "ids": pa.binary(),
        "is_open": pa.bool_(),
    }
)


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // ID_BYTES

    def part(self, start: int, end: int) -> Piece:
        return Piece(
            self.doc_id,
            self.doc_tokens,
            self.start + start,
            self.ids[start * ID_BYTES : end * ID_BYTES],
        )


@dataclass
class Window:
    sequence_id: int
    room: int
    pieces: list[Piece] = field(default_factory=list)
    is_open: bool = False

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


def pack_documents(
    documents: DataFrame,
    encoding: Encoding,
    capacity: int = 2048,
    open_windows: int = 256,
    merge_fan_in: int = 8,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of at most ``capacity`` tokens; return one row per piece.

    A piece is a slice of ``length`` tokens, beginning at ``start``, of a document with ``doc_tokens`` tokens.
    It is placed at ``offset`` in sequence ``sequence_id``; sequence ids are unique but not consecutive. ``ids``
    holds the token ids as little-endian unsigned 32-bit integers. Other input columns are ignored.

    A document is split only if it is longer than a sequence, or to fill a gap when the open windows
    of ``merge_fan_in`` partitions are merged. The result depends on the input partitioning, and is
    fixed once this function returns. Among equally full windows, the first to reach that fill level
    receives the piece or is emitted. When merging, equally full windows are filled in ``sequence_id`` order.

    A null or empty text yields only the end token. Duplicate rows and rows with a null id are packed like any
    other. Each text is loaded whole and needs a few dozen times its size in task memory; tested with 10 MB texts.
    """
    if min(capacity, open_windows, merge_fan_in) < 1:
        raise ValueError("capacity, open_windows and merge_fan_in must be positive")

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _iter_pieces(batches, Encoder(encoding), capacity)
        windows = best_fit(
            pieces, capacity, open_windows, TaskContext.get().partitionId() << 32
        )
        while window_batch := list(islice(windows, WINDOWS_PER_BATCH)):
            yield _to_batch(window_batch)
        release_unused_memory()

    def merge_group(leftovers: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [_to_batch(merge_leftovers(_to_windows(leftovers, capacity)))]
        )

    schema = from_arrow_schema(PIECES_SCHEMA)
    packed = materialize(
        documents.select("doc_id", "text").mapInArrow(pack_partition, schema)
    )
    leftovers = packed.where("is_open").withColumn(
        "pool", expr(f"shiftright(sequence_id, 32) div {merge_fan_in}")
    )
    merged = leftovers.groupBy("pool").applyInArrow(merge_group, schema)
    return packed.where("NOT is_open").unionByName(merged).drop("is_open")


def best_fit(
    pieces: Iterable[Piece], capacity: int, open_windows: int, first_id: int = 0
) -> Iterator[Window]:
    """Pack pieces by bounded best fit, yielding windows as they close and then those still open."""
    by_free_space = attrgetter("room")
    windows: list[Window] = []
    next_id = first_id
    for piece in pieces:
        best_index = bisect_left(windows, piece.length, key=by_free_space)
        if best_index < len(windows):
            window = windows.pop(best_index)
        else:
            window = Window(next_id, capacity)
            next_id = next_id + 1
        window.add(piece)
        insort(windows, window, key=by_free_space)
        if not window.room or len(windows) > open_windows:
            yield windows.pop(0)
    for window in windows:
        window.is_open = True
        yield window


def merge_leftovers(leftovers: Iterable[Window]) -> Iterator[Window]:
    """Fill the fullest windows with tokens from the emptiest. Only the last output window can be partly filled."""
    windows = deque(sorted(leftovers, key=attrgetter("room", "sequence_id")))
    while windows:
        fullest = windows.popleft()
        while fullest.room and windows:
            emptiest = windows[-1]
            piece = emptiest.pieces.pop()
            emptiest.room += piece.length
            split_index = max(0, piece.length - fullest.room)
            fullest.add(piece.part(split_index, piece.length))
            if split_index:
                emptiest.add(piece.part(0, split_index))
            elif not emptiest.pieces:
                windows.pop()
        yield fullest


def _iter_pieces(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, capacity: int
) -> Iterator[Piece]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            encoded = encoder.encode(batch["text"][row_slice]).to_binary()
            for doc_id, token_ids in zip(
                batch["doc_id"][row_slice].to_pylist(), encoded.to_pylist(), strict=True
            ):
                document = Piece(doc_id, len(token_ids) // ID_BYTES, 0, token_ids)
                for start in range(0, document.length, capacity):
                    yield document.part(start, start + capacity)


def _to_batch(windows: Iterable[Window]) -> pa.RecordBatch:
    rows = []
    for window in windows:
        offset = 0
        for piece in window.pieces:
            rows.append(
                (window.sequence_id, offset, piece.length, *piece, window.is_open)
            )
            offset += piece.length
    return pa.record_batch(list(zip(*rows, strict=True)), schema=PIECES_SCHEMA)


def _to_windows(pieces: pa.Table, capacity: int) -> Iterable[Window]:
    windows: dict[int, Window] = {}
    for row in pieces.sort_by("offset").to_pylist():
        window = windows.setdefault(
            row["sequence_id"], Window(row["sequence_id"], capacity)
        )
        window.add(Piece(*(row[name] for name in Piece._fields)))
    return windows.values()
