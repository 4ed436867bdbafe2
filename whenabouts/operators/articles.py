"""Aggregate article lines into arrays, either as size-bounded parts for storage or as whole articles.

A *part* is the portion of an article within one block of the dump. Nearly every article has a single
part, while an arbitrarily long list page spans many. An article is only collected into a single row
when the output requires whole articles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    size,
    sort_array,
    struct,
    zeroifnull,
)

from whenabouts.operators.segment import (
    BLOCK_KEYS,
    article_lines,
    kept_lines,
    mark_lines,
)
from whenabouts.partitioning import bloom_filter_predicate, skewed_join
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.scratch import materialize_with_metrics

# Sort keys for an article's parts, and their schema.
PART_ORDER = ["file_name", "block"]
PART_COLUMNS = "file_name string, block bigint"
# This many line ids fit well within Spark's default broadcast join threshold.
FEW_LINES = 2**18


def assemble_articles(dump: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return whole, uncleaned articles as ``article_id, shard, title, lines``."""
    lines = article_lines(dump, settings, line=col("line"))
    return _gather(lines, ["article_id", "shard"], "line", "lines").drop("has_redirect")


def clean_articles(dump: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return whole articles as ``article_id, shard, title, lines``, excluding references and redirects."""
    lines = kept_lines(dump, settings, line=col("line"))
    return (
        _gather(lines, ["article_id", "shard"], "line", "lines")
        .where("NOT has_redirect")
        .drop("has_redirect")
    )


def collect_parts(lines: DataFrame, column: str, name: str) -> DataFrame:
    """Return one row per part, collecting ``column`` in line order into the array column ``name``.

    As with lines, each part has a ``has_redirect`` flag, and only an article's first part has a ``title``.
    """
    return _gather(lines, [*BLOCK_KEYS, "article_id"], column, name)


def collect_part_line_ids(lines: DataFrame) -> DataFrame:
    """Return one row per part like ``collect_parts``, but with ``line_ids`` instead of text."""
    return lines.groupBy(*BLOCK_KEYS, "article_id").agg(
        *_markup_aggregates(), collect_list("line_id").alias("line_ids")
    )


def load_part_lines(parts: DataFrame, dump: DataFrame) -> DataFrame:
    """Replace each part's ``line_ids`` with the corresponding ``lines`` from the dump.

    Unmatched dump lines are filtered out before any shuffle: by the join itself if there are few enough
    ids to broadcast, and otherwise by a Bloom filter ahead of the join.
    """
    parts, metrics = materialize_with_metrics(
        parts, n_lines=zeroifnull(F.sum(size("line_ids")))
    )
    line_ids = parts.select("article_id", explode("line_ids").alias("line_id"))
    if metrics["n_lines"] > FEW_LINES:
        dump = dump.where(
            bloom_filter_predicate(line_ids, "line_id", metrics["n_lines"])
        )
    grouped_lines = skewed_join(mark_lines(dump), line_ids, "line_id").groupBy(
        *BLOCK_KEYS, "article_id"
    )
    part_lines = grouped_lines.agg(
        expr("sort_array(collect_set(struct(line_id, line))).line AS lines")
    )
    return part_lines.join(parts.drop("line_ids"), [*BLOCK_KEYS, "article_id"])


def select_article_parts(parts: DataFrame, articles: DataFrame) -> DataFrame:
    """Return the parts of the given articles, joined with each article's title and other columns."""
    return skewed_join(
        parts.drop("title", "has_redirect"), articles, ["article_id", "shard"]
    )


def concat_parts(parts: DataFrame, name: str) -> DataFrame:
    """Reassemble each article by concatenating the array column ``name`` across its parts, in order."""
    columns = [column for column in parts.columns if column not in PART_ORDER]
    concatenated = flatten(sort_array(collect_list(struct(*PART_ORDER, name)))[name])
    return (
        parts.groupBy([column for column in columns if column != name])
        .agg(concatenated.alias(name))
        .select(columns)
    )


def _gather(lines: DataFrame, by: list[str], column: str, name: str) -> DataFrame:
    return lines.groupBy(by).agg(
        *_markup_aggregates(),
        sort_array(collect_list(struct("file_name", "line_id", column)))[column].alias(
            name
        ),
    )


def _markup_aggregates() -> list[Column]:
    return [
        F.max("title").alias("title"),
        bool_or("has_redirect").alias("has_redirect"),
    ]
