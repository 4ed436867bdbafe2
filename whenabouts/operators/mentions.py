"""Extract date mentions from a dump at line, mention and article granularity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, flatten, posexplode, size, when

from whenabouts.functions.mentions import find_mentions, in_pattern_order
from whenabouts.functions.patterns import HAS_NUMBER
from whenabouts.operators.articles import collect_parts, select_article_parts
from whenabouts.operators.segment import clean_headers, kept_lines, number_lines
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.scratch import materialize


def mention_lines(
    dump: DataFrame, settings: Settings = DEFAULTS, **wanted: Column
) -> DataFrame:
    """Return the kept lines of all articles with a ``mentions`` column."""
    return kept_lines(
        dump, settings, mentions=find_mentions("line", settings.months), **wanted
    )


def line_if_has_digit() -> Column:
    """Return the line text if it could contain a mention, else null. Pass to ``mention_lines`` as an extra column."""
    return when(col("line").rlike(HAS_NUMBER), col("line"))


def explode_mentions(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per ``mention``, with its ``pattern_no`` and zero-based ``place_in_line``."""
    exploded = posexplode(in_pattern_order("mentions", settings.months)).alias(
        "place_in_line", "found"
    )
    return lines.select("*", exploded).select(
        *lines.columns, "place_in_line", "found.pattern_no", "found.mention"
    )


def numbered_mentions(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per mention with its ``line_no`` and ``mention_no``. Reads ``lines`` twice.

    Mentions are numbered from 1, ordered by line, then pattern, then position.
    """
    numbered_lines = number_lines(lines, mentions_above=size("mentions")).where(
        "size(mentions) > 0"
    )
    mention_no = expr("CAST(mentions_above + place_in_line + 1 AS INT)")
    return explode_mentions(numbered_lines, settings).withColumn(
        "mention_no", mention_no
    )


def mention_parts(dump: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the parts of clean articles that contain mentions, each with an ordered ``mentions`` array."""
    lines = mention_lines(dump, settings).where(
        "title IS NOT NULL OR has_redirect OR size(mentions) > 0"
    )
    ordered_df = lines.withColumn(
        "mentions", in_pattern_order("mentions", settings.months)["mention"]
    )
    parts = materialize(
        collect_parts(ordered_df, "mentions", "mentions").withColumn(
            "mentions", flatten("mentions")
        )
    )
    return select_article_parts(parts.where("size(mentions) > 0"), clean_headers(parts))
