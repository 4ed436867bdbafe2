"""Tests for releasing freed memory to the OS and limiting the size of Arrow batches sent to Python."""

from __future__ import annotations

import mmap
import platform
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from whenabouts.llm.memory import (
    BATCH_SETTING,
    TRANSFER_BYTES,
    limit_arrow_batch_size,
    release_unused_memory,
)
from whenabouts.llm.partenum import shingle_sets
from whenabouts.llm.queries import standard_encoding
from whenabouts.llm.tokenizing import Encoder

requires_glibc = pytest.mark.skipif(
    platform.libc_ver()[0] != "glibc", reason="only the GNU C library can trim"
)


def resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


@requires_glibc
def test_releases_freed_memory_from_fragmented_heap():
    arrays = [np.ones(2**16, np.uint8) for _ in range(1024)]
    arrays = arrays[::64] + arrays[-1:]
    rss_before = resident_bytes()

    release_unused_memory()

    assert rss_before - resident_bytes() > 48 * 2**20 and all(
        array.all() for array in arrays
    )


@requires_glibc
def test_encoder_does_not_leak_memory():
    texts = pa.array([" ".join(map("".join, product("abcdefghijk", repeat=4)))])
    rss_samples = []
    for _ in range(8):
        Encoder(standard_encoding()).encode(texts)
        release_unused_memory()
        rss_samples.append(resident_bytes())

    assert np.median(np.diff(rss_samples)) < 2**20


def test_limits_arrow_batch_size_without_dropping_rows(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session)
    texts_df = session.range(2000, numPartitions=1).selectExpr(
        "repeat('x', 10000) AS text"
    )

    def measure_batches(batches):
        return (
            pa.record_batch({"n_rows": [len(batch)], "n_bytes": [batch.nbytes]})
            for batch in batches
        )

    n_rows, n_bytes = zip(
        *texts_df.mapInArrow(
            measure_batches, "n_rows bigint, n_bytes bigint"
        ).collect(),
        strict=True,
    )

    assert sum(n_rows) == 2000 and max(n_bytes) < 1.1 * TRANSFER_BYTES


def test_preserves_explicitly_configured_batch_size(spark):
    session = spark.newSession()
    session.conf.set(BATCH_SETTING, "1000")

    limit_arrow_batch_size(session)

    assert session.conf.get(BATCH_SETTING) == "1000"


def test_shingling_large_block_matches_per_text_shingling():
    texts = [
        " ".join(f"w{i * pos % 977}" for pos in range(40_000)) for i in range(16)
    ] + [None, "", "one"]

    batched = shingle_sets(pa.array(texts), 3).to_binary().to_pylist()

    assert batched == [
        shingle_sets(pa.array([text], pa.string()), 3).values.tobytes()
        for text in texts
    ]
    assert len(shingle_sets(pa.array([], pa.string()), 3)) == 0
