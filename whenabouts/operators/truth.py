"""Extract ground-truth years from infobox triples and join them to articles.

Ground truth is stored as ``title, year, n``. Years have four digits, so even a heavily skewed title
has fewer than 20,000 rows. Counts are expanded into repeated years only when a result needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, when

from whenabouts.functions.arrays import expand_year_counts
from whenabouts.functions.triples import extract_triple_title, extract_triple_year
from whenabouts.partitioning import skewed_join
from whenabouts.settings import DEFAULTS, Settings


def filter_date_triples(triples: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep the lines that contain the date predicate."""
    return triples.where(col("line").contains(settings.date_predicate))


def parse_triples(triples: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse date triples into ``title, year``, dropping rows where either is null."""
    parsed = filter_date_triples(triples, settings).select(
        extract_triple_title("line", settings).alias("title"),
        extract_triple_year("line").alias("year"),
    )
    return parsed.dropna()


def count_truth(triples: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count date triples per title and year as ``title, year, n``. Also supports streaming input."""
    return (
        parse_triples(triples, settings)
        .groupBy("title", "year")
        .agg(count("*").alias("n"))
    )


def group_truth(truth_counts: DataFrame, by: str = "title") -> DataFrame:
    """Collect each title's ``(year, n)`` pairs into a ``truth`` array, sorted ascending."""
    return truth_counts.groupBy(by).agg(
        expr("sort_array(collect_list(struct(year, n))) AS truth")
    )


def with_truth_years(rows: DataFrame) -> DataFrame:
    """Add ``truth_years``, the ground-truth years in ascending order, including duplicates."""
    return rows.withColumn("truth_years", expand_year_counts("truth"))


def join_truth(
    articles: DataFrame, truth_counts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``truth`` to articles on an exact title match."""
    return skewed_join(articles, group_truth(truth_counts), "title", how)


def classify_triples(triples: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add each line's ``outcome``: ``kept`` if it yields a ground-truth year, else the rejection reason."""
    line = col("line")
    outcome = (
        when(line == "", "blank")
        .when(~line.contains(settings.date_predicate), "other")
        .when(extract_triple_title(line, settings).isNull(), "no_title")
        .when(extract_triple_year(line).isNull(), "no_year")
        .otherwise("kept")
    )
    return triples.fillna("", subset=["line"]).withColumn("outcome", outcome)
