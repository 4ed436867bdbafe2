"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from whenabouts.sources.filesystem import FileSystem

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``.

    Like Spark's own checkpoints, these folders are grouped by application and left for the cluster
    to expire, because a DataFrame that reads one may be used at any later time.
    """
    return f"{_get_shared_root(spark)}/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a Parquet table in shared scratch storage and read it back.

    Use this for results read by multiple branches, and to truncate lineage in loops. Unlike
    ``checkpoint()``, a table supports column pruning and gives the planner accurate size statistics,
    so it is broadcast only if it is known to be small.
    """
    return _write_table(rows, _CLEANUP_STACK.get())


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and collect aggregate metrics in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables this thread materialized in the block. They must not be read afterwards."""
    with ExitStack() as cleanup:
        cleanup.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup))
        yield


def materialize_with_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete its intermediate tables."""
    outer_cleanup = _CLEANUP_STACK.get()
    with temporary_tables():
        return _write_table(build_fn(), outer_cleanup)


def materialize_steps(
    rows: DataFrame, steps: Sequence[Callable[[DataFrame], DataFrame]]
) -> DataFrame:
    """Apply the steps in order, materializing each result and deleting it once the next is written."""
    if not steps:
        return rows
    return materialize_with_cleanup(
        lambda: steps[-1](materialize_steps(rows, steps[:-1]))
    )


def _write_table(rows: DataFrame, cleanup: ExitStack | None) -> DataFrame:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    # The write fails if the path exists, so cleanup only ever deletes a directory created here.
    rows.write.parquet(path)
    if cleanup is not None:
        cleanup.callback(FileSystem(spark, path).remove_own_folder, path)
    return spark.read.schema(rows.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='whenabouts-')}"
