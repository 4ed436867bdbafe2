"""Temporal analyses of the dated corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    desc,
    expr,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from whenabouts.functions.links import extract_category
from whenabouts.functions.mentions import find_mentions, mention_year
from whenabouts.functions.years import to_century, to_decade, era_sign
from whenabouts.jobs.centuries import read_centuries, split_by_century
from whenabouts.jobs.title_sketches import estimate_titles, store_title_sketches
from whenabouts.jobs.year_index import search_ranges, store_year_index
from whenabouts.operators import dating, timeline
from whenabouts.operators.links import article_links, link_columns
from whenabouts.operators.mentions import explode_mentions
from whenabouts.operators.ordered import lower_median, top_per_group
from whenabouts.operators.segment import article_lines, strip_references
from whenabouts.operators.words import count_words
from whenabouts.partitioning import skewed_join
from whenabouts.plans.corpus import Corpus
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.scratch import materialize
from whenabouts.sources.tables import read_dump, read_searches


def decade_histogram(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count articles per decade, with shares and a running total."""
    return timeline.decade_counts(Corpus(spark, data_dir, settings).dated())


def build_period_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up article and mention counts by era, century and decade, with subtotals."""
    return timeline.era_rollup(Corpus(spark, data_dir, settings).dated())


def get_top_articles_per_decade(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    top_n: int = 10,
) -> DataFrame:
    """Return the ``top_n`` articles in each decade, ranked by peak score."""
    dated_df = (
        Corpus(spark, data_dir, settings)
        .dated()
        .withColumn("decade", to_decade("centre"))
    )
    top_articles_df = top_per_group(
        dated_df, "decade", top_n, desc("peak_score"), "title", "article_id"
    )
    return top_articles_df.select(
        "decade", "place", "article_id", "title", "peak_score"
    )


def compute_year_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each year, count the articles whose period covers it and the articles that mention it."""
    return timeline.coverage_by_year(Corpus(spark, data_dir, settings).dated())


def build_year_index(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the full inverted index from years to the articles that mention them."""
    corpus = Corpus(spark, data_dir, settings)
    return (
        store_year_index(corpus.dump, corpus.scratch("year-index"), settings)
        .read()
        .drop("band")
    )


def search_year_range(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Query the stored index for articles that mention a year in each requested range."""
    corpus = Corpus(spark, data_dir, settings)
    index = store_year_index(corpus.dump, corpus.scratch("year-index"), settings)
    return search_ranges(index, read_searches(spark, data_dir))


def contemporary_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each article, count the other articles dated to around the same time."""
    return timeline.count_contemporaries(
        Corpus(spark, data_dir, settings).dated(), settings.radius
    )


def compute_decade_cooccurrence(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute co-occurrence for pairs of decades mentioned in the same article."""
    return timeline.decade_pairs(Corpus(spark, data_dir, settings).voted())


def extract_century_keywords(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    top_n: int = 20,
) -> DataFrame:
    """Extract each century's ``top_n`` keywords: words common in its articles and rare elsewhere."""
    lines_df = Corpus(spark, data_dir, settings).mention_lines(line=col("line"))
    dated_df = dating.drop_undated(dating.date_articles_from_lines(lines_df, settings))
    centuries_df = materialize(
        dated_df.select("article_id", to_century("centre").alias("century"))
    )
    doc_freq_df = materialize(
        skewed_join(count_words(lines_df, settings), centuries_df, "article_id")
        .groupBy("century", "word")
        .agg(count("*").alias("articles"))
    )
    scored_df = skewed_join(
        doc_freq_df,
        doc_freq_df.groupBy("word").agg(F.sum("articles").alias("all_articles")),
        "word",
    ).withColumn("score", expr("CAST(articles AS DOUBLE) * articles / all_articles"))
    top_words_df = top_per_group(scored_df, "century", top_n, desc("score"), "word")
    return top_words_df.select(
        "century", "place", "word", "articles", "all_articles", "score"
    )


def split_dump_by_century(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write one cleaned dump per century and read back every dated article."""
    corpus = Corpus(spark, data_dir, settings)
    return read_centuries(
        split_by_century(corpus.dump, corpus.scratch("centuries"), settings), settings
    )


def compute_category_timespans(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each category's time span from its articles, including category links after the references."""
    dump_df = read_dump(spark, data_dir)
    mentions_col = find_mentions("line", settings.months)
    lines_df = materialize(
        article_lines(dump_df, settings, mentions=mentions_col, **link_columns())
    )
    categories_df = article_links(lines_df, dump_df).select(
        "article_id", extract_category(col("target")).alias("category")
    )
    centres_df = dating.date_articles_from_lines(
        strip_references(lines_df), settings
    ).select("article_id", "centre")
    category_centres_df = skewed_join(
        categories_df.dropna().distinct(), centres_df, "article_id"
    )
    counts_df = materialize(category_centres_df.groupBy("category", "centre").count())
    spans_df = counts_df.groupBy("category").agg(
        expr("sum(count) AS articles"),
        expr("sum(IF(centre IS NULL, 0, count)) AS dated"),
        expr("min(centre) AS earliest_centre"),
        expr("max(centre) AS latest_centre"),
    )
    return spans_df.join(
        lower_median(counts_df, "category", "centre", weight="count"),
        "category",
        "left",
    ).selectExpr(
        "category",
        "articles",
        "dated",
        "earliest_centre",
        "centre AS median_centre",
        "latest_centre",
    )


def sample_articles_by_century(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    sample_size: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Draw a sample of dated articles stratified by century, with sampling weights, for manual review.

    Articles are selected by a seeded hash of their ID, so the sample is independent of input order.
    """
    dated_df = (
        Corpus(spark, data_dir, settings)
        .dated()
        .withColumn("century", to_century("centre"))
    )
    articles_df = materialize(
        dated_df.select("article_id", "century", "title", "period_start", "period_end")
    )
    weights_df = articles_df.groupBy("century").agg(
        expr(f"count(*) / least(count(*), {sample_size:d}) AS weight")
    )
    sampled_df = top_per_group(
        articles_df,
        "century",
        sample_size,
        xxhash64(lit(seed), "article_id"),
        "article_id",
    )
    return sampled_df.join(weights_df, "century").select(*articles_df.columns, "weight")


def estimate_titles_per_decade(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of distinct titles mentioning each decade from stored per-shard sketches."""
    corpus = Corpus(spark, data_dir, settings)
    return estimate_titles(
        store_title_sketches(corpus.dump, corpus.scratch("sketches"), settings=settings)
    )


def estimate_mention_year_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate quantiles of the signed years matched by each pattern, within a 0.1% rank error."""
    percentiles = [1, 5, 25, 50, 75, 95, 99]
    lines_df = Corpus(spark, data_dir, settings).mention_lines()
    return (
        skewed_join(
            explode_mentions(lines_df, settings),
            dating.article_eras(lines_df, settings),
            "article_id",
        )
        .withColumn("year", mention_year(col("mention")) * era_sign(col("era")))
        .groupBy("pattern_no")
        .agg(
            count("year").alias("mentions"),
            percentile_approx(
                "year", [pct / 100 for pct in percentiles], accuracy=1000
            ).alias("approx_year"),
        )
        .where("mentions > 0")
        .select(
            "pattern_no",
            "mentions",
            inline(arrays_zip(lit(percentiles).alias("pct"), "approx_year")),
        )
        .select("pattern_no", "pct", "mentions", "approx_year")
    )
