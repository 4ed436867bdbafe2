"""Main job: export the decade each article is about as ``title,decade`` lines, partitioned by shard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit, replace

from whenabouts.functions.mentions import find_mentions
from whenabouts.functions.years import to_decade
from whenabouts.operators.dating import date_articles_from_lines, drop_undated
from whenabouts.operators.mentions import mention_lines
from whenabouts.operators.segment import (
    assign_articles,
    drop_preamble,
    mark_lines,
    project_lines,
    strip_references,
)
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.dumps import Dump, resolve_shard_names
from whenabouts.sources.scratch import materialize
from whenabouts.sources.stores import ShardedStore
from whenabouts.sources.tables import filter_shards
from whenabouts.sources.text_files import ALL_SHARDS, TextDump


def decade_export(spark: SparkSession, root: str) -> ShardedStore:
    return ShardedStore(spark, root, "shard string, line string", file_format="text")


def format_decade_lines(periods: DataFrame) -> DataFrame:
    """Format periods as export lines. Fields are unquoted, so commas in titles are replaced with spaces."""
    title = replace("title", lit(","), lit(" "))
    decade = to_decade(expr("(period_start + period_end) div 2"))
    return periods.select("shard", concat_ws(",", title, decade).alias("line"))


def export_decades(
    dump: Dump,
    root: str,
    shards: Sequence[str] = ALL_SHARDS,
    settings: Settings = DEFAULTS,
    **how,
) -> ShardedStore:
    """Date and export the shards matching the name patterns. ``how`` is passed to ``ShardedStore.write``.

    With ``resume=True``, shards completed by a previous run are neither read nor rewritten.
    """

    def build_export_lines(shard_batch: list[str]) -> DataFrame:
        return format_decade_lines(
            drop_undated(
                date_articles_from_lines(
                    _mention_lines(dump, shard_batch, settings), settings
                )
            )
        )

    export = decade_export(dump.sparkSession, root)
    export.write(resolve_shard_names(dump, shards, settings), build_export_lines, **how)
    return export


def _mention_lines(dump: Dump, shards: list[str], settings: Settings) -> DataFrame:
    """Extract mentions per line. The export has no ids, so text dumps skip numbering and are scanned only once."""
    if not isinstance(dump, TextDump):
        return mention_lines(filter_shards(dump, shards), settings)
    marked_lines = mark_lines(dump.scan(shards), settings)
    materialized_lines = materialize(
        project_lines(marked_lines, mentions=find_mentions("line", settings.months))
    )
    return strip_references(drop_preamble(assign_articles(materialized_lines)))


def export_periods(
    periods: DataFrame, root: str, shards: Sequence[str], **how
) -> ShardedStore:
    """Write the decade export from precomputed periods. ``how`` is passed to ``ShardedStore.write``."""
    export = decade_export(periods.sparkSession, root)
    export.write(
        shards,
        lambda shard_batch: format_decade_lines(filter_shards(periods, shard_batch)),
        **how,
    )
    return export


def read_decades(export: ShardedStore) -> DataFrame:
    """Parse the export into ``shard, title, decade``."""
    return export.read().selectExpr(
        "shard",
        "substring_index(line, ',', 1) AS title",
        "CAST(substring_index(line, ',', -1) AS BIGINT) AS decade",
    )
