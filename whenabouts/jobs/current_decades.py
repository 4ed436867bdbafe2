"""Maintain a table of decades by title, initialised from the dump and updated from later page exports.

Each row records its source export. If a title's latest export is a redirect or has no date, the
title keeps a tombstone row with a null decade. Late-arriving older records can therefore neither
overwrite nor restore it, so merges are idempotent and batches can be applied in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, min_by

from whenabouts.functions.years import to_decade
from whenabouts.operators.dating import dated_articles
from whenabouts.operators.records import (
    EXPORT_ORDER,
    date_records,
    deduplicate_chunks,
    get_latest_records,
    split_records,
)
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.stores import VersionedTable


def current_decade_table(spark: SparkSession, root: str) -> VersionedTable:
    schema = "title string, decade bigint, exported_at timestamp, chunk_id bigint, record_no int"
    return VersionedTable(spark, root, schema, key=["title"], newest_by=EXPORT_ORDER)


def initialise_from_dump(
    dump: DataFrame, root: str, settings: Settings = DEFAULTS
) -> VersionedTable:
    """Run the initial load, deduplicating dated articles by title and keeping the lowest article id."""
    table = current_decade_table(dump.sparkSession, root)
    first_decade = to_decade(min_by("centre", "article_id")).alias("decade")
    null_export_cols = {
        name: lit(None).cast(table.schema[name].dataType) for name in EXPORT_ORDER
    }
    table.replace(
        dated_articles(dump, settings)
        .groupBy("title")
        .agg(first_decade)
        .withColumns(null_export_cols)
    )
    return table


def upsert_chunks(
    table: VersionedTable, chunks: DataFrame, settings: Settings = DEFAULTS
) -> None:
    table.upsert(
        get_latest_records(
            date_records(split_records(deduplicate_chunks(chunks), settings), settings),
            "title",
        )
    )


def read_current_decades(table: VersionedTable) -> DataFrame:
    """Return ``title, decade, chunk_id, record_no``. The last two are null for rows from the initial load."""
    return table.read().where("decade IS NOT NULL").drop("exported_at")
