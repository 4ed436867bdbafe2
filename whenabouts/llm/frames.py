"""Helpers for processing DataFrames as Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length

from whenabouts.llm.arrays import lengths_to_offsets, run_offsets
from whenabouts.llm.memory import release_unused_memory
from whenabouts.llm.texts import Texts

# Per-row overhead added to the text size, so that a byte limit also bounds the row count.
ROW_BYTES = 128
# Arrays built from this much text fit in the CPU caches.
BATCH_BYTES = 2**20
# Approximate maximum number of blocks per task, even if the session has few shuffle partitions.
BLOCKS_PER_TASK = 8


def alias_passthrough_columns(df: DataFrame, *input_cols: str) -> DataFrame:
    """Alias all columns except ``input_cols`` by position to avoid name collisions with intermediate columns."""
    return df.toDF(
        *(name if name in input_cols else f"_{i}" for i, name in enumerate(df.columns))
    )


def restore_columns(
    result_df: DataFrame, original_df: DataFrame, *added_cols: str
) -> DataFrame:
    """Undo ``alias_passthrough_columns``, selecting the columns of ``original_df`` and then ``added_cols``.

    Added columns replace original columns with the same name.
    """
    result_cols = set(result_df.columns)
    restored_cols = [
        col(f"_{i}" if f"_{i}" in result_cols else name).alias(name)
        for i, name in enumerate(original_df.columns)
        if name.lower() not in map(str.lower, added_cols)
    ]
    return result_df.select(*restored_cols, *added_cols)


def estimate_num_partitions(documents: DataFrame, partition_bytes: int) -> int:
    """Return how many partitions of about ``partition_bytes`` the documents need (at least one)."""
    row_size = coalesce(octet_length("text"), lit(0)).cast("bigint") + ROW_BYTES
    return -(-(documents.agg(F.sum(row_size)).first()[0] or 1) // partition_bytes)


def repartition_by_keys(df: DataFrame, n_blocks: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, using more partitions than the session default if ``n_blocks`` requires it."""
    n_partitions = n_blocks // BLOCKS_PER_TASK
    if n_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(n_partitions, *keys)
    return df.repartition(*keys)


def slice_by_bytes(
    texts: Texts, target_bytes: int = BATCH_BYTES, groups: np.ndarray | None = None
) -> list[slice]:
    """Return row slices of about ``target_bytes``, never splitting a text or a run of equal ``groups``."""
    byte_offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + ROW_BYTES
    )
    bounds = np.arange(len(byte_offsets)) if groups is None else run_offsets(groups)
    return [
        slice(start, end)
        for start, end in pairwise(
            bounds[run_offsets(byte_offsets[bounds[:-1]] // target_bytes)].tolist()
        )
    ]


def map_group_batches(
    df: DataFrame,
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    target_bytes: int = BATCH_BYTES,
    load: str = "text",
    n_blocks: int = 0,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, keyed by the ``group`` column.

    Each batch holds about ``target_bytes`` of the ``load`` column. This avoids the per-group call
    overhead of ``applyInArrow``. Callers must keep group sizes bounded.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            table = pa.Table.from_batches([*buffered, batch])
            *complete_chunks, last_chunk = slice_by_bytes(
                table[load], target_bytes, table["group"].to_numpy()
            )
            for chunk in complete_chunks:
                yield from func(table[chunk]).to_batches()
            buffered = table[last_chunk].to_batches()
        if buffered:
            yield from func(pa.Table.from_batches(buffered)).to_batches()
        release_unused_memory()

    # Sort by every column so that a retried task builds the same batches and emits the same rows.
    return (
        repartition_by_keys(df, n_blocks, "group")
        .sortWithinPartitions("group", *df.columns)
        .mapInArrow(process_partition, schema)
    )
