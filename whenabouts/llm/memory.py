"""Limit executor memory use outside the JVM heap, which Spark can neither track nor spill.

Python workers live as long as their executor, and their allocators retain memory that tasks have freed.
Unless it is released, each operator in a chain starts on top of the peak usage of all earlier ones.
"""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 4 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at ``TRANSFER_BYTES`` for this session, unless a size is already configured.

    A task holds several copies of each batch, in buffers that the JVM pools and never releases.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, TRANSFER_BYTES)


def release_unused_memory() -> None:
    """Return memory freed by Arrow to the OS, and on glibc also memory freed by NumPy."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(ctypes.c_size_t(0))


def finished(result: pa.Table) -> pa.Table:
    """Release unused memory and return ``result`` unchanged."""
    release_unused_memory()
    return result
