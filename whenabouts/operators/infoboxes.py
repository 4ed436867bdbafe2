"""Extract ground-truth years from article infoboxes in the dump.

An infobox spans from a line starting with ``{{Infobox`` through the next line starting with ``}}``.
Unclosed infoboxes are treated as plain text. Years are parsed from an infobox's ``| date = ...`` lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from whenabouts.functions.arrays import let
from whenabouts.operators.mentions import mention_lines
from whenabouts.operators.segment import clean_headers, look_back_in_article
from whenabouts.partitioning import skewed_join
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.scratch import materialize

DATE_FIELD = r"\A *+\| *+date *+="
# Matches the last digit sequence, if it has at most four digits, with an optional " BC" suffix.
LAST_YEAR = r"(?<![0-9])([0-9]{1,4}+(?: BC)?+)[^0-9]*+\z"


def field_year(line: Column) -> Column:
    """Parse the signed year from a date field. Return null for other lines and for fields without a year."""

    def parse_signed_year(year_text: Column) -> Column:
        year = substring_index(year_text, " ", 1).try_cast("bigint")
        return when(year_text.endswith("BC"), -year).otherwise(year)

    return when(
        line.rlike(DATE_FIELD),
        let(regexp_extract(line, LAST_YEAR, 1), parse_signed_year),
    )


def infobox_lines(dump: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the kept lines relevant to dating, with ``mentions``, ``field_year`` and ``in_infobox``.

    Handles infoboxes that span blocks and files without sorting a whole article in a single task.
    """
    line = col("line")
    position = struct("file_name", "line_id")
    opens = when(line.startswith("{{Infobox"), True).when(line.startswith("}}"), False)
    is_relevant = "title IS NOT NULL OR has_redirect OR size(mentions) > 0 OR opens IS NOT NULL OR field_year IS NOT NULL"
    lines = materialize(
        mention_lines(dump, settings, opens=opens, field_year=field_year(line)).where(
            is_relevant
        )
    )

    last_closes = (
        lines.where("NOT opens")
        .groupBy("article_id")
        .agg(F.max(position).alias("last_close"))
    )
    state_df = look_back_in_article(lines, latest={"was_open": col("opens")})
    in_infobox = (col("opens") | col("was_open")) & (position <= col("last_close"))
    flagged_df = skewed_join(state_df, last_closes, "article_id", "left").withColumn(
        "in_infobox", in_infobox.eqNullSafe(True)
    )
    return flagged_df.drop("opens", "was_open", "last_close")


def infobox_years(lines: DataFrame) -> DataFrame:
    """``article_id, title, year, place`` for each date field in an infobox of a clean article."""
    date_fields = lines.where("in_infobox AND field_year IS NOT NULL")
    years = date_fields.selectExpr(
        "article_id", "field_year AS year", "struct(file_name, line_id) AS place"
    )
    return skewed_join(years, clean_headers(lines), "article_id").select(
        "article_id", "title", "year", "place"
    )


def without_infobox_mentions(lines: DataFrame) -> DataFrame:
    """Clear ``mentions`` on infobox lines to prevent label leakage when evaluating against infoboxes."""
    return lines.withColumn("mentions", expr("IF(in_infobox, array(), mentions)"))
