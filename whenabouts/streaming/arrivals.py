"""Stream Parquet files from an input directory and write the micro-batches to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from whenabouts.sources.stores import VersionedTable


def read_file_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(input_dir)


def create_checkpointed_writer(stream_df: DataFrame, root: str) -> DataStreamWriter:
    """Create an update-mode stream writer that checkpoints under ``root``.

    The caller sets a trigger and starts the query. Restarting with the same ``root`` resumes from
    the checkpoint. Spark fixes the number of state partitions on the first start, using
    ``spark.sql.shuffle.partitions``, so size that setting for the stream's eventual volume.
    """
    return stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{root}/_checkpoint"
    )


def create_upsert_writer(
    table: VersionedTable, stream_df: DataFrame
) -> DataStreamWriter:
    return create_checkpointed_writer(stream_df, table.root).foreachBatch(
        lambda batch_df, _batch_id: table.upsert(batch_df)
    )


def process_available_files(writer: DataStreamWriter) -> None:
    """Process all currently available files, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()
