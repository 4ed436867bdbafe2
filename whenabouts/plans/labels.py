"""Queries that build ground-truth year labels and measure their article coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by

from whenabouts.functions.text import to_page_name
from whenabouts.functions.triples import percent_decode
from whenabouts.jobs.inferred import export_inferred, read_inferred
from whenabouts.jobs.labelled import read_labelled
from whenabouts.jobs.truth import read_truth_years, store_infobox_truth, store_truth
from whenabouts.operators.dating import date_articles_from_lines, assign_periods
from whenabouts.operators.evaluation import flag_hits
from whenabouts.operators.infoboxes import (
    infobox_lines,
    infobox_years,
    without_infobox_mentions,
)
from whenabouts.operators.segment import article_headers, kept_lines
from whenabouts.operators.truth import group_truth, join_truth, with_truth_years
from whenabouts.partitioning import skewed_join
from whenabouts.plans.corpus import Corpus
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.scratch import materialize


def build_truth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Load the triple files into the truth store and read back each title's ground-truth years."""
    corpus = Corpus(spark, data_dir, settings)
    return read_truth_years(
        store_truth(corpus.write_triple_files(), corpus.scratch("truth"), settings)
    )


def build_labelled(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the labelled store and read back the cleaned articles whose titles have ground-truth years."""
    return read_labelled(Corpus(spark, data_dir, settings).store_labelled())


def compute_truth_join_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report which titles match in the label join and which are unmatched on either side."""
    corpus = Corpus(spark, data_dir, settings)
    return (
        article_headers(kept_lines(corpus.dump, settings))
        .unionByName(corpus.truth_counts(), allowMissingColumns=True)
        .groupBy("title")
        .agg(
            expr("count_if(NOT is_redirect) AS articles"),
            expr("count_if(is_redirect) AS redirects"),
            expr("coalesce(sum(n), 0) AS truth_count"),
        )
        .where("articles > 0 OR truth_count > 0")
        .selectExpr(
            "title",
            "articles",
            "truth_count",
            """CASE WHEN truth_count = 0 THEN 'article_only' WHEN articles > 0 THEN 'matched'
                    WHEN redirects > 0 THEN 'redirect' ELSE 'truth_only' END AS status""",
        )
    )


def label_by_normalised_title(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join on normalised titles to recover labels that the exact join misses due to spaces and percent-encoding."""
    corpus = Corpus(spark, data_dir, settings)
    truth_counts = materialize(corpus.truth_counts())
    page_name = to_page_name(percent_decode(col("title")))
    truth = group_truth(
        truth_counts.groupBy(page_name.alias("name"), "year").agg(
            F.sum("n").alias("n")
        ),
        "name",
    )
    labelled = skewed_join(
        corpus.voted().withColumn("name", to_page_name("title")), truth, "name"
    )
    flagged = skewed_join(
        labelled,
        truth_counts.selectExpr("title", "true AS is_exact").distinct(),
        "title",
        "left",
    )
    return flag_hits(with_truth_years(assign_periods(flagged, settings))).selectExpr(
        "article_id",
        "title",
        "truth_years",
        "is_exact IS NOT NULL AS in_exact_join",
        "hit",
    )


def label_from_infoboxes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract ground-truth years from article infoboxes and use them to evaluate dates from the remaining text."""
    corpus = Corpus(spark, data_dir, settings)
    lines = materialize(infobox_lines(corpus.dump, settings))
    years = materialize(infobox_years(lines))
    store_infobox_truth(years, corpus.scratch("infobox-truth"))
    first_years = years.groupBy("article_id").agg(
        min_by("year", "place").alias("infobox_year")
    )
    dated = date_articles_from_lines(without_infobox_mentions(lines), settings).join(
        first_years, "article_id"
    )
    return join_truth(dated, corpus.truth_counts(), "left").selectExpr(
        "article_id",
        "title",
        "infobox_year",
        "array_contains(truth.year, infobox_year) AS in_truth",
        "centre",
        f"abs(centre - infobox_year) <= {settings.radius} AS hit",
    )


def export_inferred_triples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Export the inferred years of dated pages without ground truth as RDF triples and read them back."""
    corpus = Corpus(spark, data_dir, settings)
    export = export_inferred(
        corpus.dump,
        corpus.truth_counts(),
        corpus.scratch("inferred"),
        settings=settings,
    )
    return read_inferred(export, settings)


def truth_year_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return titles whose ground-truth years do not fit in a single period. These can inflate the hit rate."""
    width = 2 * settings.radius
    period_window = Window.partitionBy("title").orderBy("year").rangeBetween(0, width)
    return (
        Corpus(spark, data_dir, settings)
        .truth_counts()
        .withColumn("cover", F.sum("n").over(period_window))
        .groupBy("title")
        .agg(
            expr("sum(n) AS year_count"),
            expr("count(*) AS distinct_years"),
            expr("min(year) AS first_year"),
            expr("max(year) AS last_year"),
            expr("max(cover) AS best_cover"),
            expr("min_by(year, struct(-cover, year)) AS best_start"),
            expr("min(year) < 0 AND max(year) >= 0 AS mixed_era"),
        )
        .where(expr("last_year - first_year") > width)
    )
