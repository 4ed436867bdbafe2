"""Locate date mentions within an article and measure how well they support its period."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    forall,
    lit,
    posexplode,
    size,
    when,
)

from whenabouts.functions.arrays import let
from whenabouts.functions.mentions import mention_year
from whenabouts.functions.text import extract_section_heading
from whenabouts.functions.years import era_sign
from whenabouts.operators.dating import (
    date_articles_from_lines,
    drop_undated,
    with_peak,
    with_period,
)
from whenabouts.operators.mentions import line_if_has_digit, mention_lines
from whenabouts.operators.segment import look_back_in_article, number_lines
from whenabouts.partitioning import skewed_join
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.scratch import materialize


def dated_mentions(
    lines: DataFrame, enriched_lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per usable mention in a clean article, with its signed ``year`` and ``in_period``.

    Args:
        lines: Kept lines with mentions, used to date the articles.
        enriched_lines: The same lines with any extra columns to include in the output, such as line numbers.
    """
    articles = drop_undated(date_articles_from_lines(lines, settings)).select(
        "article_id", "title", "era", "centre"
    )
    mentions = (
        enriched_lines.drop("title")
        .withColumn("mention", explode("mentions"))
        .drop("mentions")
    )
    return (
        skewed_join(mentions, articles, "article_id")
        .withColumn("year", mention_year(col("mention")) * era_sign(col("era")))
        .where("year IS NOT NULL")
        .withColumn("in_period", expr("abs(year - centre)") <= settings.radius)
    )


def with_support(dated_df: DataFrame) -> DataFrame:
    """Add support metrics, including the number of usable mentions in the period and of tied peak years.

    A period with no supporting mentions results from averaging tied peak years that are far apart.
    """
    sign = era_sign(col("era"))

    def count_mentions(year_counts: Column) -> Column:
        return aggregate(
            year_counts["n"], lit(0).cast("bigint"), lambda acc, n: acc + n
        )

    def is_in_period(entry: Column) -> Column:
        return (entry["year"] * sign).between(col("period_start"), col("period_end"))

    return dated_df.withColumns(
        {
            "usable_mentions": count_mentions(col("year_counts")),
            "supporting": count_mentions(F.filter("year_counts", is_in_period)),
            "tied_years": expr("CAST(size(peak_years) AS BIGINT)"),
            "peak_spread": expr("array_max(peak_years) - array_min(peak_years)"),
        }
    ).withColumn("support", expr("supporting / usable_mentions"))


def best_evidence_lines(dump: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the line with the most in-period mentions for each article. Ties go to the earliest line."""
    lines = materialize(mention_lines(dump, settings, line=line_if_has_digit()))
    support_counts = (
        dated_mentions(lines, number_lines(lines.drop("line")), settings)
        .where("in_period")
        .groupBy("article_id", "title", "line_id", "line_no")
        .agg(count("*").alias("supporting"))
    )
    best_lines = support_counts.groupBy("article_id", "title").agg(
        expr(
            "max_by(struct(line_id, line_no, supporting), struct(supporting, -line_no)) AS best"
        )
    )
    line_texts = lines.where("size(mentions) > 0").select("line_id", "line")
    return (
        best_lines.select("article_id", "title", "best.*")
        .join(line_texts, "line_id")
        .drop("line_id")
    )


def date_sections(dump: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Assign a period to each section from its own mentions, using the article-level era.

    Section 0 is the text before the first heading. Every heading, at any level, starts a new section.
    """
    lines = materialize(
        mention_lines(dump, settings, heading=extract_section_heading(col("line")))
    )
    heading_flag = expr("CAST(heading IS NOT NULL AS INT)")
    section_lines = look_back_in_article(
        lines.where("heading IS NOT NULL OR size(mentions) > 0"),
        totals={"headings_above": heading_flag},
        latest={"heading_above": col("heading")},
    ).withColumns(
        {
            "section_no": (col("headings_above") + heading_flag).cast("int"),
            "heading": coalesce("heading", "heading_above"),
        }
    )
    section_keys = ["article_id", "section_no", "heading", "era"]
    section_counts = (
        dated_mentions(lines, section_lines, settings)
        .groupBy(*section_keys, F.abs("year").alias("year"))
        .agg(count("*").alias("n"))
        .groupBy(section_keys)
        .agg(
            expr("sum(n) AS usable_mentions"),
            expr("sort_array(collect_list(struct(year, n))) AS year_counts"),
        )
    )
    return with_period(with_peak(section_counts, settings.radius), settings.radius)


def select_non_overlapping_periods(
    scored_df: DataFrame, radius: int, max_periods: int = 3
) -> DataFrame:
    """Greedily select up to ``max_periods`` non-overlapping periods per article, highest score first.

    Ties go to the lowest year. Selection runs within each article's row, so no sort across articles is needed.
    """
    ranked = expr(
        "sort_array(transform(scores, entry -> struct(-entry.score AS deficit, entry.year AS year)))"
    )

    def append_if_disjoint(acc: Column, entry: Column) -> Column:
        is_disjoint = forall(
            acc, lambda period: F.abs(period["year"] - entry["year"]) > 2 * radius
        )
        return when(
            (size(acc) < max_periods) & is_disjoint, concat(acc, array(entry))
        ).otherwise(acc)

    selected_periods = let(
        ranked,
        lambda entries: aggregate(entries, F.slice(entries, 1, 0), append_if_disjoint),
    )
    return scored_df.select(
        "article_id", posexplode(selected_periods).alias("at", "pick")
    ).selectExpr(
        "article_id",
        "at + 1 AS period_no",
        f"pick.year - {radius} AS period_start",
        f"pick.year + {radius} AS period_end",
        "-pick.deficit AS score",
    )
