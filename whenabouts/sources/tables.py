"""Readers for the Parquet input tables, and builders for small constant DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import StructType

from whenabouts.sources import schemas


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet with an explicit schema, after validating the files against it.

    Without validation, Spark would read a missing column as all nulls.
    """
    schemas.check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_dump(
    spark: SparkSession, data_dir: str, shards: Sequence[str] | None = None
) -> DataFrame:
    """Read the dump lines, optionally filtered to the given shards."""
    return filter_shards(
        read_table(spark, f"{data_dir}/dump_lines.parquet", schemas.DUMP_LINES), shards
    )


def read_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/dump_chunks.parquet", schemas.DUMP_CHUNKS)


def read_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/infobox_triples.parquet", schemas.TRIPLES)


def read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, f"{data_dir}/year_searches.parquet", schemas.YEAR_RANGES)


def filter_shards(df: DataFrame, shards: Sequence[str] | None) -> DataFrame:
    return df if shards is None else df.where(col("shard").isin(list(shards)))


def create_empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def create_parameter_grid(spark: SparkSession, **columns: Iterable) -> DataFrame:
    """Return the Cartesian product of the given column values, one row per combination."""
    grid_df = spark.range(1, numPartitions=1)
    for name, values in columns.items():
        grid_df = grid_df.withColumn(name, explode(lit(list(values))))
    return grid_df.select(*columns)
