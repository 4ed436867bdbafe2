"""Partition a dump into one cleaned dump per century, so each century can be consumed independently.

Each century is a shard of a new dump in the nested text layout, which all other jobs can read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from whenabouts.functions.years import to_century
from whenabouts.operators.articles import assemble_articles
from whenabouts.operators.dating import date_articles_from_lines, drop_undated
from whenabouts.operators.mentions import mention_lines
from whenabouts.partitioning import skewed_join
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_tables,
)
from whenabouts.sources.stores import ShardedStore
from whenabouts.sources.text_files import TextDump

# Articles centred more than this many years from 0 go to one overflow shard, capping the shard count at 201.
FARTHEST_YEAR, FAR_SHARD = 9999, "far"


def split_by_century(
    dump: DataFrame, root: str, settings: Settings = DEFAULTS
) -> TextDump:
    """Write the cleaned lines of each dated article to a shard named after its century, such as ``-100``.

    Each article is stored contiguously in one file. Lines remain separate rows, so article length is unbounded,
    and large centuries are written by multiple tasks. All shards from previous runs are overwritten or retired.
    """
    store = ShardedStore(
        dump.sparkSession,
        root,
        "shard string, line string",
        file_format="text",
        arranged=True,
    )
    shard = when(
        F.abs("centre") <= FARTHEST_YEAR, to_century("centre").cast("string")
    ).otherwise(FAR_SHARD)
    with temporary_tables():
        lines = materialize(mention_lines(dump, settings, line=col("line")))
        dated = drop_undated(date_articles_from_lines(lines, settings)).select(
            "article_id", shard.alias("shard")
        )
        article_shards, metrics = materialize_with_metrics(
            dated, shards=collect_set("shard")
        )
        sorted_lines = (
            skewed_join(lines.drop("shard"), article_shards, "article_id")
            .repartitionByRange("shard", "article_id")
            .sortWithinPartitions("shard", "article_id", "file_name", "line_id")
        )
        store.write(metrics["shards"], lambda _shards: sorted_lines)
    store.retire(store.finished().keys() - metrics["shards"])
    return TextDump(dump.sparkSession, root)


def read_centuries(dump: TextDump, settings: Settings = DEFAULTS) -> DataFrame:
    """Return ``century, title, lines`` for each article. ``century`` is null for the overflow shard."""
    articles = assemble_articles(materialize(dump.scan(dump.shards())), settings)
    return articles.select(
        col("shard").try_cast("bigint").alias("century"), "title", "lines"
    )
