"""Split exported chunks, which hold several articles in one string, into *records*.

Each record is a single row, so parsing and dating are row-wise, need no shuffle, and support both
batch and streaming DataFrames. A chunk that is delivered twice produces duplicate records, so
deduplicate batch input first.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    expr,
    lit,
    max_by,
    posexplode,
    replace,
    split,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from whenabouts.functions.links import extract_link_targets
from whenabouts.functions.mentions import find_mentions_in_lines
from whenabouts.functions.text import (
    truncate_at_references,
    has_redirect_tag,
    is_blank,
    strip,
)
from whenabouts.functions.tokens import most_common_year
from whenabouts.functions.years import to_decade
from whenabouts.operators.dating import assign_periods, with_mention_counts
from whenabouts.settings import DEFAULTS, Settings

RECORD_COLUMNS = ["chunk_id", "record_no", "title"]
PROFILE_COLUMNS = ["links", "top_year", "top_year_count", "period_start", "period_end"]

# Sort key that orders records from oldest to newest. Null timestamps sort first.
EXPORT_ORDER = ["exported_at", "chunk_id", "record_no"]


def deduplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Deduplicate a batch of chunks by ``chunk_id`` only."""
    return chunks.dropDuplicates(["chunk_id"])


def split_records(chunks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Split chunks on the title marker into ``chunk_id, exported_at, record_no, text, title``.

    Unlike in the line dump, a mid-line marker also starts a record, and text before the first marker
    is a record unless it is blank.
    """
    segments = F.filter(
        split("chunk", re.escape(settings.title_marker)),
        lambda segment: ~is_blank(segment),
    )
    return (
        chunks.select(
            "chunk_id", "exported_at", posexplode(segments).alias("at", "piece")
        )
        .select(
            "chunk_id",
            "exported_at",
            expr("at + 1 AS record_no"),
            replace("piece", lit(settings.filler_marker)).alias("text"),
        )
        .withColumn("title", strip(substring_index("text", "\n", 1)))
    )


def with_top_year(records: DataFrame) -> DataFrame:
    """Add the most frequent bare year in ``text`` and its count, or null and 0 if there is none."""
    with_top = records.withColumn("top", most_common_year("text"))
    return with_top.withColumns(
        {"top_year": col("top.year"), "top_year_count": zeroifnull("top.n")}
    ).drop("top")


def profile_records(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Extract the links, most frequent year and period of each record from its full raw text."""
    with_lines = with_top_year(records).withColumn("lines", split("text", "\n"))
    dated = assign_periods(
        with_mention_counts(
            with_lines, find_mentions_in_lines("lines", settings.months)
        ),
        settings,
    )
    return dated.withColumn("links", extract_link_targets("text")).select(
        *RECORD_COLUMNS, "exported_at", *PROFILE_COLUMNS
    )


def date_records(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean and date records like dump articles, returning ``status``, ``centre`` and ``decade``."""
    truncated = records.withColumn(
        "lines", truncate_at_references(split("text", r"\r\n?|\n"))
    )
    flagged = truncated.withColumn("is_redirect", exists("lines", has_redirect_tag))
    mentions = when(col("is_redirect"), array()).otherwise(
        find_mentions_in_lines("lines", settings.months)
    )
    return assign_periods(with_mention_counts(flagged, mentions), settings).select(
        *RECORD_COLUMNS,
        "exported_at",
        expr(
            "CASE WHEN is_redirect THEN 'redirect' WHEN centre IS NULL THEN 'undated' ELSE 'dated' END AS status"
        ),
        "centre",
        to_decade("centre").alias("decade"),
    )


def get_latest_records(records: DataFrame, *by: str) -> DataFrame:
    """Return the full latest record of each group, using partial aggregation before the shuffle."""
    value_cols = [name for name in records.columns if name not in by]
    latest = records.groupBy(*by).agg(
        max_by(struct(*value_cols), struct(*EXPORT_ORDER)).alias("newest")
    )
    return latest.select(*by, "newest.*")


def with_export_day(records: DataFrame) -> DataFrame:
    """Keep records with an export timestamp and add its UTC date, regardless of the session time zone."""
    export_day = expr(
        "date_from_unix_date(CAST(floor(unix_seconds(exported_at) / 86400) AS INT))"
    )
    return records.where("exported_at IS NOT NULL").withColumn("export_day", export_day)
