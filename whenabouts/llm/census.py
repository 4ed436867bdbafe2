"""Count hash keys across the corpus to find which of each document's keys also occur elsewhere.

The deduplication operators generate hundreds of keys per document, most of them unique. Exploded into
rows for a join, they would be several times the size of the text. Instead, documents are
hash-partitioned into blocks of bounded size, and each block emits each distinct key once, in one
message per key range. A hot key found in a third of all documents therefore adds only one entry per
block to its range. The global counts are routed back to the blocks, which Spark re-reads from the
same shuffle output, so the text is shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from whenabouts.llm.arrays import lengths_to_offsets, run_offsets
from whenabouts.llm.frames import repartition_by_keys, estimate_num_partitions
from whenabouts.llm.memory import finished
from whenabouts.llm.parcels import FAN_OUT, Entries, MessageRouter

BLOCK_BYTES = 4 * 2**20
# Key ranges are sized to hold one key per this many bytes of block size.
BYTES_PER_KEY = 4

# ``holder`` and ``place`` are the block id and position of a key's first occurrence:
# within the sending block in a request, and across the corpus in a response.
KEY_COUNT_DTYPES = {
    "to": "<u4",
    "key": "<u4",
    "count": "<u4",
    "holder": "<u4",
    "place": "<u2",
}
RESPONSE_DTYPES = KEY_COUNT_DTYPES | {"key_range": "<u4"}


class BlockKeys(Protocol):
    """A block's well-mixed 64-bit hash ``keys``, each with a small integer position in ``places``."""

    keys: np.ndarray
    places: np.ndarray


K = TypeVar("K", bound=BlockKeys)


@dataclass(frozen=True)
class GlobalKeyCounts:
    """The corpus-wide count of each key in a block and, for repeated keys, the id of the first occurrence.

    ``homes`` holds the first-occurrence ids. They are consistent across blocks, and co-occurring keys
    tend to share one. About one key in 4,000 collides with another, which can only inflate
    its count.
    """

    counts: np.ndarray
    homes: np.ndarray


class Blocks:
    """Documents hash-partitioned on ``by`` into blocks of about ``block_bytes``. The input must be deterministic."""

    def __init__(
        self,
        documents: DataFrame,
        block_bytes: int = BLOCK_BYTES,
        fan_out: int = FAN_OUT,
        by: Sequence[str] = ("doc_id", "text"),
    ) -> None:
        self.fan_out = fan_out
        self.count = estimate_num_partitions(documents, block_bytes)
        self.rows = documents.withColumn("block", pmod(xxhash64(*by), lit(self.count)))

    def each(
        self, func: Callable[[pa.Table], pa.Table], schema: StructType | str
    ) -> DataFrame:
        """Apply ``func`` to each block, with its rows sorted deterministically."""
        return self._by_block(self.rows).applyInArrow(
            lambda block: finished(func(_sort_block(block))), schema
        )

    def meet(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup with ``other`` by block and apply ``func``, with each block's rows sorted deterministically."""
        aliased_df = self.rows.toDF(*self.rows.columns)
        cogrouped = self._by_block(aliased_df).cogroup(self._by_block(other))
        return cogrouped.applyInArrow(
            lambda block, other_rows: finished(func(_sort_block(block), other_rows)),
            schema,
        )

    def census(
        self,
        extract_keys: Callable[[pa.Table], K],
        process_block: Callable[[pa.Table, K, GlobalKeyCounts], pa.Table],
        schema: StructType | str,
        keys_per_byte: float,
    ) -> DataFrame:
        """Count keys across all blocks, then apply ``process_block`` to each block, its keys and their counts."""
        n_ranges = 1 + int(self.count * keys_per_byte * BYTES_PER_KEY)
        request_router = MessageRouter(KEY_COUNT_DTYPES, n_ranges, self.fan_out)
        response_router = MessageRouter(RESPONSE_DTYPES, self.count, self.fan_out)

        def emit_local_counts(block: pa.Table) -> pa.Table:
            block_id = block["block"][0].as_py()
            block_keys = extract_keys(block)
            return request_router.pack(
                _count_block_keys(
                    block_id,
                    _compact_keys(block_keys.keys, n_ranges),
                    block_keys.places,
                ),
                block_id,
            )

        def merge_counts(messages: pa.Table) -> pa.Table:
            return finished(
                response_router.pack(
                    _merge_key_counts(request_router.unpack(messages)),
                    messages["address"][0].as_py(),
                )
            )

        def apply_global_counts(block: pa.Table, messages: pa.Table) -> pa.Table:
            block_keys = extract_keys(block)
            return process_block(
                block,
                block_keys,
                _look_up_counts(
                    response_router.unpack(messages),
                    _compact_keys(block_keys.keys, n_ranges),
                ),
            )

        responses = request_router.deliver(
            self.each(emit_local_counts, request_router.schema)
        ).applyInArrow(merge_counts, response_router.schema)
        return self.meet(
            response_router.forward(responses).withColumnRenamed("address", "block"),
            apply_global_counts,
            schema,
        )

    def _by_block(self, df: DataFrame) -> GroupedData:
        return repartition_by_keys(df, self.count, "block").groupBy("block")


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def _compact_keys(keys: np.ndarray, n_ranges: int) -> np.ndarray:
    """Replace each key's high 32 bits with its range index. The low 32 bits identify it within the range."""
    return ((keys >> 32) % n_ranges << 32 | keys & 0xFFFFFFFF).view(np.int64)


def _count_block_keys(
    block_id: int, keys: np.ndarray, positions: np.ndarray
) -> Entries:
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    distinct_keys = keys[order[offsets[:-1]]]
    return {
        "to": distinct_keys >> 32,
        "key": distinct_keys,
        "count": np.diff(offsets),
        "holder": np.full(len(distinct_keys), block_id),
        "place": np.minimum.reduceat(positions[order], offsets[:-1]),
    }


def _merge_key_counts(requests: Entries) -> Entries:
    """Sum the per-block counts for one key range and build responses for each block's repeated keys."""
    sorted_pairs = np.sort(
        requests["key"].astype(np.uint64) << 32
        | np.arange(len(requests["key"]), dtype=np.uint64)
    )
    order = sorted_pairs.astype(np.uint32)
    offsets = run_offsets(sorted_pairs >> 32)
    totals = np.add.reduceat(requests["count"][order], offsets[:-1], dtype=np.int64)
    repeated = order[np.repeat(totals > 1, np.diff(offsets))]
    n_blocks = np.diff(offsets)[totals > 1]
    first_occurrences = np.repeat(
        np.minimum.reduceat(
            _first_occurrence_ids(requests)[repeated], lengths_to_offsets(n_blocks)[:-1]
        ),
        n_blocks,
    )
    return {
        "to": requests["holder"][repeated],
        "key_range": requests["to"][repeated],
        "key": requests["key"][repeated],
        "count": np.repeat(np.minimum(totals[totals > 1], 2**32 - 1), n_blocks),
        "holder": first_occurrences >> 16,
        "place": first_occurrences,
    }


def _look_up_counts(responses: Entries, keys: np.ndarray) -> GlobalKeyCounts:
    repeated_keys = responses["key_range"].astype(np.int64) << 32 | responses["key"]
    indices = (
        pc.index_in(keys, pa.array(repeated_keys))
        .fill_null(len(repeated_keys))
        .to_numpy()
    )
    return GlobalKeyCounts(
        np.append(responses["count"].astype(np.int64), 1)[indices],
        np.append(_first_occurrence_ids(responses), -1)[indices],
    )


def _first_occurrence_ids(entries: Entries) -> np.ndarray:
    return entries["holder"].astype(np.int64) << 16 | entries["place"]
