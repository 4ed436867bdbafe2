"""Queries that derive date mentions, eras, periods and decades from articles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from whenabouts.functions.mentions import is_bc_mention, mention_year
from whenabouts.functions.years import era_name, era_sign
from whenabouts.jobs.decades import export_decades, read_decades
from whenabouts.jobs.mentions import read_mentions
from whenabouts.jobs.periods import store_periods
from whenabouts.operators import dating, evidence
from whenabouts.operators.mentions import numbered_mentions
from whenabouts.operators.segment import drop_redirects
from whenabouts.partitioning import skewed_join
from whenabouts.plans.corpus import Corpus
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.dumps import resolve_shard_names
from whenabouts.sources.tables import read_dump
from whenabouts.sources.text_files import write_flat_dump_files


def article_decades(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the main job from text files to export and return the decade assigned to each article."""
    corpus = Corpus(spark, data_dir, settings)
    return read_decades(
        export_decades(
            corpus.write_dump_files(), corpus.scratch("decades"), settings=settings
        )
    )


def flat_dump_decades(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the main job on a flat directory of dump files, using file name prefixes as shards.

    Files whose names end in an odd digit are gzipped.
    """
    corpus = Corpus(spark, data_dir, settings)
    files = write_flat_dump_files(
        corpus.dump, corpus.scratch("dump"), compress=col("file_name").rlike("[13579]$")
    )
    prefixes = resolve_shard_names(corpus.dump, settings=settings)
    return read_decades(
        export_decades(files, corpus.scratch("decades"), prefixes, settings)
    )


def extract_mentions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every date mention in the cleaned articles, with its line number and matching pattern."""
    lines = Corpus(spark, data_dir, settings).mention_lines()
    mentions = drop_redirects(numbered_mentions(lines, settings), tags_from=lines)
    return mentions.select(
        "article_id", "mention_no", "line_no", "pattern_no", "mention"
    )


def article_mentions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the mention store and read back each article's mentions in order."""
    return read_mentions(Corpus(spark, data_dir, settings).store_mentions())


def classify_era(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each article with at least one mention as BC or AD, based on its mention counts."""
    article_eras = (
        Corpus(spark, data_dir, settings)
        .voted()
        .where("bc_mentions + other_mentions > 0")
    )
    return article_eras.select(
        "article_id", "title", "bc_mentions", "other_mentions", "era"
    )


def mention_years(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the year of each mention. ``signed_year`` uses the article's era, not the mention's own."""
    lines = Corpus(spark, data_dir, settings).mention_lines()
    mention = col("mention")
    return (
        skewed_join(
            numbered_mentions(lines, settings),
            dating.article_eras(lines, settings),
            "article_id",
        )
        .withColumns(
            {"year": mention_year(mention), "own_era": era_name(is_bc_mention(mention))}
        )
        .withColumn("signed_year", col("year") * era_sign(col("era")))
        .select("article_id", "mention_no", "year", "own_era", "signed_year")
    )


def score_years(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each article's score, in units of 1/60, for every year near one of its mentions."""
    scored = dating.score_years(
        Corpus(spark, data_dir, settings).voted(),
        dating.kernels(settings.radius)["centre"],
    )
    return scored.select("article_id", inline("scores"))


def article_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the period table and read back the 11-year period assigned to each article."""
    corpus = Corpus(spark, data_dir, settings)
    table = store_periods(corpus.dump, corpus.scratch("periods"), settings)
    return table.read().select("article_id", "title", "period_start", "period_end")


def periods_from_stored_mentions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    ratio_pcts: Sequence[int] = (20, 50),
) -> DataFrame:
    """Compute article periods for each BC ratio in ``ratio_pcts``, using only the mention store."""
    corpus = Corpus(spark, data_dir, settings)
    table = store_periods(
        corpus.store_mentions(),
        corpus.scratch("periods"),
        settings,
        ratio_pcts=ratio_pcts,
    )
    return (
        table.read().drop("shard").withColumn("ratio_pct", col("ratio_pct").cast("int"))
    )


def period_support(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure mention support for each period, to detect periods caused only by ties between distant years."""
    return evidence.with_support(Corpus(spark, data_dir, settings).dated()).selectExpr(
        "article_id",
        "usable_mentions",
        "supporting",
        "support",
        "peak_score",
        "tied_years AS peak_years",
        "peak_spread",
    )


def top_periods_per_article(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return up to three non-overlapping periods per article, since an article may cover several."""
    scored = dating.score_years(
        Corpus(spark, data_dir, settings).voted(),
        dating.kernels(settings.radius)["centre"],
    )
    return evidence.select_non_overlapping_periods(scored, settings.radius)


def section_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the period of each article section, using only that section's mentions."""
    return evidence.date_sections(read_dump(spark, data_dir), settings).select(
        "article_id",
        "section_no",
        "heading",
        "usable_mentions",
        "period_start",
        "period_end",
    )


def period_evidence_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the line that best supports each article's period."""
    best_lines = evidence.best_evidence_lines(read_dump(spark, data_dir), settings)
    return best_lines.select("article_id", "title", "line_no", "line", "supporting")
