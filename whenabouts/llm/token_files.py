"""Store a tokenized corpus as flat binary files that a training job can memory-map.

The corpus is range-partitioned into parts by ``doc_id``. Each part has three little-endian arrays:

- ``<name>.tokens``: the token ids, as unsigned 16-bit integers if the vocabulary fits, else 32-bit;
- ``<name>.offsets``: the unsigned 64-bit start offset of each document, followed by the token count;
- ``<name>.documents``: the non-null ``doc_id`` values, as signed 64-bit integers.

The ``manifest`` Parquet table lists the parts with their global offsets, ``first_token`` and
``first_document``, which are prefix sums of the part sizes. Each task attempt writes to unique
file names and the manifest lists only completed parts, so losing an executor cannot corrupt the output.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, xxhash64

from whenabouts.llm.arrays import RaggedArray, run_offsets
from whenabouts.llm.copies import number_duplicates
from whenabouts.llm.frames import estimate_num_partitions, slice_by_bytes
from whenabouts.llm.tokenizing import Encoder, Encoding
from whenabouts.sources.filesystem import FileSystem
from whenabouts.sources.scratch import materialize

PART_BYTES = 64 * 2**20
TOKENS_PER_BATCH = 2**20

PARTS_SCHEMA = (
    "part bigint, name string, id_bytes bigint, n_documents bigint, n_tokens bigint"
)
DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    documents: DataFrame,
    encoding: Encoding,
    location: str,
    part_bytes: int = PART_BYTES,
) -> None:
    """Tokenize all documents and write the ids to a new folder, in parts of about ``part_bytes`` of text.

    ``location`` must be accessible to all executors and supported by PyArrow: a mounted folder, HDFS or
    an object store. A null or empty text is encoded as just the end-of-text token, and no text is split
    or truncated. Duplicate rows are all written, and may span several parts if there are many. Rows
    with a null ``doc_id`` sort last. Other columns are ignored.
    """
    filesystem = FileSystem(documents.sparkSession, location)
    if filesystem.exists(f"{location}/manifest"):
        raise FileExistsError(f"{location} holds token files already")
    filesystem.make_folder(location)
    (folder,) = filesystem.glob(location)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield _write_part(chain([first_batch], batches), Encoder(encoding), folder)

    numbered = number_duplicates(documents.select(col("doc_id").cast("bigint"), "text"))
    rows = numbered.select(
        "doc_id", "text", xxhash64("text", "copy").alias("tie_break")
    )
    sort_keys = asc_nulls_last("doc_id"), col("tie_break")
    ordered = rows.repartitionByRange(
        estimate_num_partitions(rows, part_bytes), *sort_keys
    ).sortWithinPartitions(*sort_keys)
    parts = materialize(ordered.mapInArrow(write_partition, PARTS_SCHEMA))

    cumulative_window = Window.orderBy("part")
    part_offsets = {
        f"first_{unit}": F.sum(f"n_{unit}s").over(cumulative_window) - col(f"n_{unit}s")
        for unit in ("token", "document")
    }
    parts.withColumns(part_offsets).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read token files as one row per document: ``doc_id, start, n_tokens, ids``.

    ``start`` is the total token count of all preceding documents. ``ids`` holds little-endian unsigned
    32-bit integers, regardless of their width on disk.
    """
    manifest = spark.read.parquet(f"{location}/manifest")
    (folder,) = FileSystem(spark, location).glob(location)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in chain.from_iterable(batch.to_pylist() for batch in batches):
            yield from _read_part(
                f"{folder}/{part['name']}", part["id_bytes"], part["first_token"]
            )

    return manifest.repartitionByRange(max(1, manifest.count()), "part").mapInArrow(
        read_partition, DOCUMENTS_SCHEMA
    )


def _write_part(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, folder: str
) -> pa.RecordBatch:
    partition_id = TaskContext.get().partitionId()
    name = f"{partition_id:06d}-{uuid.uuid4().hex[:12]}"
    id_bytes = 2 if encoder.n_ids <= 2**16 else 4
    filesystem, path_prefix = _resolve_filesystem(f"{folder}/{name}")
    n_documents = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{path_prefix}.tokens") as tokens_file,
        filesystem.open_output_stream(f"{path_prefix}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{path_prefix}.documents") as doc_ids_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for batch in batches:
            doc_ids_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
            n_documents += len(batch)
            for row_slice in slice_by_bytes(batch["text"]):
                token_ids = encoder.encode(batch["text"][row_slice])
                tokens_file.write(token_ids.values.astype(f"<u{id_bytes}"))
                offsets_file.write((n_tokens + token_ids.offsets[1:]).astype("<u8"))
                n_tokens += len(token_ids.values)
    manifest_row = {
        "part": partition_id,
        "name": name,
        "id_bytes": id_bytes,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
    }
    return pa.RecordBatch.from_pylist([manifest_row])


def _read_part(
    path_prefix: str, id_bytes: int, first_token: int
) -> Iterator[pa.RecordBatch]:
    part_tokens = RaggedArray(
        _memory_map_array(f"{path_prefix}.tokens", f"<u{id_bytes}"),
        _memory_map_array(f"{path_prefix}.offsets", "<i8"),
    )
    non_null_doc_ids = pa.array(_memory_map_array(f"{path_prefix}.documents", "<i8"))
    doc_ids = pa.concat_arrays(
        [
            non_null_doc_ids,
            pa.nulls(len(part_tokens) - len(non_null_doc_ids), pa.int64()),
        ]
    )
    for start, end in pairwise(
        run_offsets(part_tokens.offsets[:-1] // TOKENS_PER_BATCH).tolist()
    ):
        token_ids = part_tokens.rows(start, end)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:end],
                "start": first_token + part_tokens.offsets[start:end],
                "n_tokens": token_ids.lengths,
                "ids": RaggedArray(
                    token_ids.values.astype("<u4"), token_ids.offsets
                ).to_binary(),
            }
        )


def _memory_map_array(location: str, dtype: str) -> np.ndarray:
    """Memory-map a locally mounted file as an array. Remote files cannot be mapped and are read in full."""
    filesystem, path = _resolve_filesystem(location)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as file:
        return np.frombuffer(file.read_buffer(), dtype)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    scheme, _, path = location.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(f"s3:{path}" if scheme == "s3a" else location)
