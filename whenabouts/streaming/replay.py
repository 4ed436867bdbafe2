"""Backfill a streaming job from a static table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from whenabouts.sources.scratch import new_scratch_path
from whenabouts.streaming.arrivals import process_available_files, read_file_stream

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ROWS_PER_STATE_PARTITION = 100_000


def split_into_batches(df: DataFrame, key: str, batches: int = 3) -> list[DataFrame]:
    """Split ``df`` into ``batches`` DataFrames by a hash of ``key``, in arbitrary order."""
    batch_no = pmod(xxhash64(key), lit(batches))
    return [df.where(batch_no == i) for i in range(batches)]


def replay(
    df: DataFrame,
    key: str,
    create_writer: Callable[[DataFrame], DataStreamWriter],
    batches: int = 3,
) -> None:
    """Replay ``df`` as a stream of batches, restarting the job from its checkpoint for each batch."""
    session = _get_replay_session(df)
    input_dir = new_scratch_path(df.sparkSession, "inbox")
    for batch_df in split_into_batches(df, key, batches):
        batch_df.write.mode("append").parquet(input_dir)
        process_available_files(
            create_writer(read_file_stream(session, input_dir, df.schema))
        )


def _get_replay_session(df: DataFrame) -> SparkSession:
    """Return the caller's session if it sets the shuffle partition count, otherwise a copy sized for ``df``.

    Spark never coalesces state partitions, and commits files for each of them in every batch.
    """
    spark = df.sparkSession
    if spark.conf.get(SHUFFLE_PARTITIONS, None):
        return spark
    session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            session.conf.set(name, value)
    session.conf.set(SHUFFLE_PARTITIONS, 1 + df.count() // ROWS_PER_STATE_PARTITION)
    return session
