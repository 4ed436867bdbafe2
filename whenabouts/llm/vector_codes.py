"""Compress vectors to one byte per part, by product quantisation (Jégou, Douze and Schmid, 2011).

Components are scaled to integers first, so that sums and distances are exact and the codebooks do
not depend on how the rows are partitioned. Every vector takes part in training:

1. The parts of all vectors are sorted along a Hilbert curve, in the only shuffle of the data, and
   are stored as flat blocks with their boxes and sums.
2. Each round of Lloyd's algorithm scans these blocks. Only one row per entry and task is added up.
   The more vectors there are, the smaller are the boxes, and the fewer blocks have to be opened.
3. Encoding builds the same blocks from each batch of rows, where it is read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, forall

from whenabouts.llm.arrays import RaggedArray, run_offsets
from whenabouts.llm.boxed_blocks import BLOCK_COLUMNS, BoundingBoxBlocks, rows_as_binary
from whenabouts.llm.frames import restore_columns, alias_passthrough_columns
from whenabouts.llm.hilbert import hilbert_keys
from whenabouts.sources.scratch import materialize, temporary_tables

# Components that one task sorts.
SORT_COMPONENTS = 2**23
# Points or blocks that a task works on at once.
ROWS_PER_STEP = 2**11


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, code]`` is the integer vector that a code stands for. A component is ``scale`` times smaller."""

    entries: np.ndarray
    scale: int

    @property
    def sha256(self) -> str:
        """A digest of all components in order, as decimal numbers joined by commas."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def split(self, vectors: pa.ListArray) -> np.ndarray:
        """The integer parts of some vectors, indexed by part and then by row."""
        n_parts, _, width = self.entries.shape
        lengths = vectors.value_lengths().to_numpy()
        components = np.floor(
            vectors.flatten().to_numpy().astype(np.float64) * self.scale
        )
        if lengths.max(initial=0) > n_parts * width:
            raise ValueError(
                f"these codebooks are for vectors of at most {n_parts * width} components"
            )
        _check_distance_overflow(np.abs(components).max(initial=0), n_parts * width)
        padded = np.zeros((len(vectors), n_parts * width), np.int64)
        padded[np.arange(n_parts * width) < lengths[:, None]] = components
        return padded.reshape(len(vectors), n_parts, width).swapaxes(0, 1)

    def encode(self, vectors: pa.ListArray) -> pa.StructArray:
        codes = np.empty((len(vectors), len(self.entries)), np.uint8)
        errors = np.zeros(len(vectors), np.int64)
        for part, points in enumerate(self.split(vectors)):
            order = np.argsort(hilbert_keys(points, int(np.abs(points).max())))
            blocks = BoundingBoxBlocks.of(points[order], np.ones_like(order))
            codes[order, part], distances = blocks.nearest(self.entries[part])
            errors[order] += distances
        return pa.StructArray.from_arrays(
            [rows_as_binary(codes, "u1"), errors], ["code", "error"]
        )

    def decode(self, codes: pa.Array) -> pa.ListArray:
        n_parts, _, width = self.entries.shape
        known = RaggedArray.from_binary(codes)
        parts = self.entries[np.arange(n_parts), known.values.reshape(-1, n_parts)]
        return pa.ListArray.from_arrays(
            known.offsets * width, parts.ravel() / self.scale, mask=codes.is_null()
        )


def train_codebooks(
    vectors: DataFrame,
    n_parts: int = 8,
    n_entries: int = 16,
    rounds: int = 6,
    scale: int = 4096,
) -> Codebooks:
    """Learn a codebook for each of ``n_parts`` consecutive parts of ``embedding``, from all rows.

    A component x becomes floor(scale * x). The entries start as the parts of the vectors with the
    smallest ``vec_id``. A round moves each to the floored mean of the parts that are nearest to it.
    Of equally near entries the first wins, and an entry that wins nothing stays.

    Vectors that are null, or hold a null or a number that is not finite, are left out. Shorter and
    empty ones are padded with zeros, to the longest and on to a multiple of ``n_parts``. Repeated
    rows all count. Equal ids are ordered by their vectors, and null ids come last. Fewer vectors than
    ``n_entries`` give as many entries, so an empty table gives none. Components so large that a squared
    distance could exceed 64 bits are refused: for 64 components at the default scale, above 46,000.
    """
    if not 1 <= n_entries <= 256 or min(n_parts, scale) < 1 or rounds < 0:
        raise ValueError(
            "a codebook has 1 to 256 entries, parts and scale are positive, and rounds not negative"
        )
    usable = _filter_valid_vectors(vectors.select("vec_id", "embedding"))
    largest = "double(greatest(array_max(embedding), -array_min(embedding), 0))"
    count, longest, peak = usable.selectExpr(
        "count(*)", "max(size(embedding))", f"max({largest})"
    ).first()
    width = -(-(longest or 1) // n_parts)
    codebooks = Codebooks(np.empty((n_parts, 0, width), np.int64), scale)
    if not count:
        return codebooks
    _check_distance_overflow(peak * scale + 1, n_parts * width)
    seeds = usable.orderBy(asc_nulls_last("vec_id"), "embedding").take(n_entries)
    first_entries = codebooks.split(
        pa.array([seed.embedding for seed in seeds], pa.list_(pa.float64()))
    )
    codebooks = replace(codebooks, entries=first_entries)
    with temporary_tables():
        n_tasks = -(-count * n_parts * width // SORT_COMPONENTS)
        blocks = materialize(
            _sorted_blocks(usable, codebooks, int(peak * scale) + 1, n_tasks)
        )
        for _ in range(rounds):
            codebooks = replace(
                codebooks, entries=_update_centroids(blocks, codebooks.entries)
            )
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code``, one byte per part, and ``error``, the squared distance from the scaled vector to it.

    Rows whose vector is null, or holds a null or a number that is not finite, are dropped. All other
    rows and columns stay, and equal vectors get equal codes. Nothing is shuffled.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codebooks.encode, batches)

    # Unless it is marked so, a filter on the result is pushed down as a second encoding.
    encoder = arrow_udf(encode, "code binary, error bigint").asNondeterministic()
    coded = _filter_valid_vectors(
        alias_passthrough_columns(vectors, "embedding")
    ).withColumn("coded", encoder("embedding"))
    return restore_columns(coded.select("*", "coded.*"), vectors, "code", "error")


def decode_vectors(coded: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``decoded``, the vector that ``code`` stands for, at the scale of the input. Null stays null."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codebooks.decode, batches)

    decoded = arrow_udf(decode, "array<double>")("code")
    return restore_columns(
        alias_passthrough_columns(coded, "code").withColumn("decoded", decoded),
        coded,
        "decoded",
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # NaN sorts above infinity, and a null component makes the whole test null.
    return vectors.where(forall("embedding", lambda x: F.abs(x) < float("inf")))


def _check_distance_overflow(reach: float, n_components: int) -> None:
    if 2 * reach >= (2**63 / n_components) ** 0.5:
        raise ValueError(
            f"scaled components up to {reach:.3g} are too large for exact distances; lower the scale"
        )


def _sorted_blocks(
    vectors: DataFrame, codebooks: Codebooks, reach: int, n_tasks: int
) -> DataFrame:
    """Equal points of a batch travel as one, so a vector in a third of all rows fills no task."""

    def list_points(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, points in enumerate(codebooks.split(batch["embedding"])):
                keyed = pa.table(
                    {
                        "key": hilbert_keys(points, reach),
                        "point": rows_as_binary(points, "<i4"),
                    }
                )
                counted = keyed.group_by(
                    keyed.column_names, use_threads=False
                ).aggregate([([], "count_all")])
                yield from counted.append_column(
                    "part", pa.repeat(part, len(counted))
                ).to_batches()

    def cut_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _iter_subspace_batches(batches):
            points = RaggedArray.from_binary(rows["point"], "<i4").values.reshape(
                len(rows), -1
            )
            blocks = BoundingBoxBlocks.of(points, rows["count_all"].to_numpy())
            yield pa.record_batch(
                {"part": pa.repeat(part, len(blocks.lows)), **blocks.to_columns()}
            )

    order = "part", "key", "point"
    schema = "key bigint, point binary, count_all bigint, part bigint"
    points = vectors.select("embedding").mapInArrow(list_points, schema)
    ordered = points.repartitionByRange(n_tasks, *order).sortWithinPartitions(*order)
    return ordered.mapInArrow(cut_blocks, f"part bigint, {BLOCK_COLUMNS}")


def _update_centroids(blocks: DataFrame, entries: np.ndarray) -> np.ndarray:
    partial_sums = blocks.mapInArrow(
        partial(_sum_by_centroid, entries), "cell bigint, amount bigint"
    )
    totals = np.zeros((*entries.shape[:2], entries.shape[2] + 1), object)
    for cell, amount in (
        partial_sums.groupBy("cell")
        .agg(F.sum(col("amount").cast("decimal(28, 0)")))
        .collect()
    ):
        totals.flat[cell] = int(amount)
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), entries).astype(np.int64)


def _sum_by_centroid(
    entries: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros((*entries.shape[:2], entries.shape[2] + 1), np.int64)
    for part, rows in _iter_subspace_batches(batches):
        totals[part] += BoundingBoxBlocks.from_columns(rows).totals(entries[part])
    yield pa.record_batch(
        {"cell": np.flatnonzero(totals), "amount": totals[totals != 0]}
    )


def _iter_subspace_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        parts = batch["part"].to_numpy()
        for first, last in pairwise(
            run_offsets(parts, np.arange(len(parts)) // ROWS_PER_STEP).tolist()
        ):
            yield int(parts[first]), batch[first:last]
