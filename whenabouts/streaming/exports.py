"""Incrementally update profiles, daily counts and daily accuracy as exported chunks arrive.

The daily jobs do not use Spark's state store. They keep state in tables alongside their output,
with one row per key tagged with its batch ID, so a replayed batch is counted only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from whenabouts.functions.years import any_bc, any_within
from whenabouts.operators.records import (
    date_records,
    deduplicate_chunks,
    get_latest_records,
    profile_records,
    split_records,
    with_export_day,
)
from whenabouts.operators.truth import join_truth
from whenabouts.partitioning import skewed_join
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.scratch import materialize, temporary_tables
from whenabouts.sources.stores import VersionedTable
from whenabouts.streaming.arrivals import (
    create_checkpointed_writer,
    create_upsert_writer,
)


def get_profile_table(spark: SparkSession, root: str) -> VersionedTable:
    schema = """title string, chunk_id bigint, record_no int, links array<string>, top_year bigint,
                top_year_count bigint, period_start bigint, period_end bigint"""
    return VersionedTable(spark, root, schema, key=["title"])


def get_daily_decade_table(spark: SparkSession, root: str) -> VersionedTable:
    schema = "export_day date, decade bigint, records bigint, titles bigint"
    return VersionedTable(spark, root, schema, key=["export_day", "decade"])


def get_daily_accuracy_table(spark: SparkSession, root: str) -> VersionedTable:
    schema = "export_day date, total bigint, correct bigint, accuracy double, bc_total bigint, bc_correct bigint"
    return VersionedTable(spark, root, schema, key=["export_day"])


def create_profile_writer(
    chunks: DataFrame, table: VersionedTable, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Upsert the latest profile for each title. A late or duplicate chunk never overwrites a newer one."""
    profiles_df = profile_records(split_records(chunks, settings), settings)
    return create_upsert_writer(table, get_latest_records(profiles_df, "title"))


def create_daily_decade_writer(
    chunks: DataFrame, table: VersionedTable, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Count records and distinct titles per export day and decade."""

    @temporary_tables()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = materialize(
            _extract_new_records(table, batch_df, batch_id, settings)
            .groupBy(*table.key, "title")
            .count()
        )
        new_titles_df = deduplicate_across_batches(
            counts_df.drop("count"), f"{table.root}/_titles", batch_id
        )
        union_df = counts_df.drop("title").unionByName(
            new_titles_df, allowMissingColumns=True
        )
        increments_df = union_df.groupBy(table.key).agg(
            expr("sum(count) AS records"), expr("count(title) AS titles")
        )
        table.upsert(_update_running_totals(table, increments_df, batch_id))

    return create_checkpointed_writer(chunks, table.root).foreachBatch(process_batch)


def create_daily_accuracy_writer(
    chunks: DataFrame,
    truth: VersionedTable,
    table: VersionedTable,
    settings: Settings = DEFAULTS,
) -> DataStreamWriter:
    """Evaluate each new record against the ground truth available when the record arrives.

    Records are pre-aggregated by title and centre before the join, so even a heavily skewed title
    contributes few rows.
    """

    @temporary_tables()
    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        records_df = _extract_new_records(table, batch_df, batch_id, settings)
        counts_df = materialize(
            records_df.groupBy("export_day", "title", "centre").count()
        )
        evaluated_df = join_truth(counts_df, truth.read()).withColumns(
            {
                "hit": any_within("truth.year", col("centre"), settings.radius),
                "is_bc": any_bc("truth.year"),
            }
        )
        increments_df = evaluated_df.groupBy(table.key).agg(
            expr("sum(count) AS total"),
            expr("sum(IF(hit, count, 0)) AS correct"),
            expr("sum(IF(is_bc, count, 0)) AS bc_total"),
            expr("sum(IF(is_bc AND hit, count, 0)) AS bc_correct"),
        )
        table.upsert(
            _update_running_totals(table, increments_df, batch_id).withColumn(
                "accuracy", expr("correct / total")
            )
        )

    return create_checkpointed_writer(chunks, table.root).foreachBatch(process_batch)


def deduplicate_across_batches(
    keys_df: DataFrame, root: str, batch_id: int
) -> DataFrame:
    """Return the keys not seen in earlier batches and record them at ``root``. ``keys_df`` must be distinct."""
    batch_keys_df = keys_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
    state_table = VersionedTable(
        keys_df.sparkSession,
        root,
        batch_keys_df.schema.simpleString(),
        key=keys_df.columns,
    )
    # Semi-join on the batch's keys first so that, for small batches, the state table is scanned but not shuffled.
    seen_keys_df = (
        state_table.read()
        .join(keys_df, keys_df.columns, "left_semi")
        .where(col("batch_id") != batch_id)
    )
    return state_table.upsert(
        batch_keys_df.join(seen_keys_df, keys_df.columns, "left_anti")
    ).drop("batch_id")


def _extract_new_records(
    table: VersionedTable, chunks: DataFrame, batch_id: int, settings: Settings
) -> DataFrame:
    """Return the dated records from chunks first seen in this batch. Each task drops the duplicates it sees."""
    new_ids_df = deduplicate_across_batches(
        chunks.select("chunk_id").distinct(), f"{table.root}/_chunks", batch_id
    )
    records_df = split_records(
        deduplicate_chunks(skewed_join(chunks, new_ids_df, "chunk_id", "left_semi")),
        settings,
    )
    return with_export_day(date_records(records_df, settings)).where("status = 'dated'")


def _update_running_totals(
    table: VersionedTable, increments_df: DataFrame, batch_id: int
) -> DataFrame:
    """Add a batch's counts to the running totals stored alongside ``table``, and return the updated rows.

    Each row stores the ID of the last batch applied, so replaying a batch after a restart is idempotent.
    """
    increments_df = increments_df.withColumn("batch_id", lit(batch_id).cast("bigint"))
    totals_table = VersionedTable(
        table.spark,
        f"{table.root}/_totals",
        increments_df.schema.simpleString(),
        key=table.key,
    )
    previous_df = totals_table.read().select(*table.key, struct("*").alias("before"))
    is_replay = col("before.batch_id") == batch_id
    updated_totals = {
        name: zeroifnull(f"before.{name}") + when(is_replay, 0).otherwise(col(name))
        for name in increments_df.drop(*table.key, "batch_id").columns
    }
    return totals_table.upsert(
        increments_df.join(previous_df, table.key, "left").withColumns(updated_totals)
    )
