"""Queries that transform dump lines into cleaned articles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from whenabouts.operators import articles, segment
from whenabouts.plans.corpus import Corpus
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.scratch import materialize
from whenabouts.sources.tables import read_dump


def index_dump_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Number each shard's lines across its text files, and flag the title lines."""
    text_dump = Corpus(spark, data_dir, settings).write_dump_files()
    lines = text_dump.index(text_dump.shards())
    return lines.withColumn("is_title", lines.line.startswith(settings.title_marker))


def assign_lines_to_articles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each line an article id and line number, dropping lines before a shard's first title."""
    lines = segment.article_lines(read_dump(spark, data_dir), settings)
    numbered = segment.number_lines(
        materialize(lines.select(*segment.BLOCK_KEYS, "line_id", "article_id"))
    )
    return numbered.select("line_id", "shard", "article_id", "line_no")


def assemble_articles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assemble dump lines into full articles with titles, before any cleaning."""
    return articles.assemble_articles(read_dump(spark, data_dir), settings)


def clean_articles(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    shards: Sequence[str] | None = None,
) -> DataFrame:
    """Return the articles of all or selected shards, with reference sections and redirects removed."""
    return articles.clean_articles(read_dump(spark, data_dir, shards), settings)
