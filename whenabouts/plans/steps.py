"""Intermediate results of each job step, for debugging unexpected dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, expr, lit

from whenabouts.functions.links import link_target, link_texts
from whenabouts.functions.mentions import is_bc_mention, mention_year
from whenabouts.functions.years import any_bc, to_decade, era_name
from whenabouts.jobs import periods
from whenabouts.jobs.decades import export_periods
from whenabouts.jobs.evaluate import evaluate
from whenabouts.operators import dating, evaluation, records, segment, truth
from whenabouts.operators.ordered import look_back
from whenabouts.plans.corpus import Corpus
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.dumps import resolve_shard_names
from whenabouts.sources.tables import read_dump, read_triples


def scan_dump_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read every line of the dump's text files, along with its shard."""
    text_dump = Corpus(spark, data_dir, settings).write_dump_files()
    return text_dump.scan(text_dump.shards()).select("shard", "line")


def index_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the zero-based position of each dump table line within its shard."""
    lines_df = (
        segment.mark_lines(read_dump(spark, data_dir), settings)
        .select(*segment.BLOCK_KEYS, "line_id")
        .distinct()
    )
    indexed_df = look_back(
        lines_df,
        by=["shard"],
        blocks=["file_name", "block"],
        order=["line_id"],
        totals={"pos": lit(1)},
    )
    return indexed_df.select("line_id", "shard", "pos")


def find_title_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Locate the title line that starts each article."""
    marked_df = segment.mark_lines(read_dump(spark, data_dir), settings)
    return (
        marked_df.where("title IS NOT NULL")
        .select("shard", "file_name", "line_id")
        .distinct()
    )


def extract_titles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Extract the title of every article, including redirects."""
    marked_df = segment.mark_lines(read_dump(spark, data_dir), settings)
    return (
        marked_df.where("title IS NOT NULL")
        .selectExpr("line_id AS article_id", "title")
        .distinct()
    )


def assign_lines_asof(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each line to the nearest title line at or before it in its shard, or null if there is none."""
    marked_df = segment.mark_lines(read_dump(spark, data_dir), settings)
    return segment.assign_articles(marked_df).select("line_id", "shard", "article_id")


def drop_preamble(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return only the lines that belong to an article, with their text."""
    lines_df = segment.article_lines(
        read_dump(spark, data_dir), settings, line=col("line")
    )
    return lines_df.select("article_id", "line_id", "line")


def strip_references(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return article lines with the reference sections removed."""
    lines_df = segment.kept_lines(
        read_dump(spark, data_dir), settings, line=col("line")
    )
    return lines_df.select("article_id", "line_id", "line")


def drop_redirects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the articles that are not redirects."""
    return segment.clean_headers(
        segment.kept_lines(read_dump(spark, data_dir), settings)
    )


def drop_undated(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cleaned articles that mention a valid year."""
    return dating.drop_undated(Corpus(spark, data_dir, settings).voted()).select(
        "article_id", "shard", "title"
    )


def parse_mention_years(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the parsed year, era and occurrence count of each distinct mention in the cleaned articles."""
    lines_df = Corpus(spark, data_dir, settings).mention_lines()
    mentions_df = segment.drop_redirects(
        lines_df.select("article_id", explode("mentions").alias("mention")),
        tags_from=lines_df,
    )
    return mentions_df.groupBy("mention").agg(
        mention_year(mentions_df.mention).alias("year"),
        era_name(is_bc_mention(mentions_df.mention)).alias("own_era"),
        count("*").alias("uses"),
    )


def sign_years(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return mention counts per article and year, with years signed by the article's era."""
    years_df = dating.explode_signed_years(Corpus(spark, data_dir, settings).voted())
    return years_df.selectExpr("article_id", "year AS signed_year", "n AS mentions")


def compute_peak_period(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each dated article's peak score, the centre of its top-scoring years, and its period."""
    dated_df = Corpus(spark, data_dir, settings).dated()
    return dated_df.select(
        "article_id", "peak_score", "centre", "period_start", "period_end"
    )


def bucket_decades(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each dated article's decade directly from the dump table, without writing to a store."""
    return (
        Corpus(spark, data_dir, settings)
        .dated()
        .select("article_id", "title", to_decade("centre").alias("decade"))
    )


def scan_date_triples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the lines of the triple files that contain the date predicate."""
    return truth.filter_date_triples(
        Corpus(spark, data_dir, settings).write_triple_files(), settings
    ).select("line")


def parse_truth_triples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the title and signed year from every valid date triple."""
    return truth.parse_triples(read_triples(spark, data_dir), settings)


def group_truth_years(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group ground-truth years by title, directly from the triple table."""
    return truth.with_truth_years(
        truth.group_truth(Corpus(spark, data_dir, settings).truth_counts())
    ).drop("truth")


def flag_bc_truth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag whether each title has a BC ground-truth year."""
    titles_df = truth.group_truth(Corpus(spark, data_dir, settings).truth_counts())
    return titles_df.select("title", any_bc("truth.year").alias("is_bc"))


def join_truth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join cleaned articles to their distinct ground-truth years on title, dropping unmatched articles."""
    articles_df = drop_redirects(spark, data_dir, settings)
    truth_counts_df = Corpus(spark, data_dir, settings).truth_counts()
    return truth.join_truth(articles_df, truth_counts_df).selectExpr(
        "article_id", "title", "truth.year AS distinct_years"
    )


def flag_period_hits(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag whether each labelled article's period contains one of its ground-truth years."""
    return (
        Corpus(spark, data_dir, settings)
        .judged()
        .select("article_id", "period_start", "period_end", "hit")
    )


def accuracy_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute overall and BC accuracy directly from the input tables, without writing a report."""
    return evaluation.compute_accuracy_metrics(
        Corpus(spark, data_dir, settings).judged()
    )


def normalize_link_targets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each distinct link text in the exported records to its normalized target."""
    link_texts_df = (
        Corpus(spark, data_dir, settings)
        .records()
        .select(explode(link_texts("text")).alias("link_text"))
    )
    return link_texts_df.distinct().withColumn("target", link_target("link_text"))


def get_most_common_year(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most frequent standalone year in each exported record."""
    top_years_df = records.with_top_year(Corpus(spark, data_dir, settings).records())
    return top_years_df.select("chunk_id", "record_no", "top_year", "top_year_count")


def get_latest_per_title(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the latest record for each title within each chunk."""
    record_keys_df = Corpus(spark, data_dir, settings).records().drop("text")
    return records.get_latest_records(record_keys_df, "chunk_id", "title").select(
        records.RECORD_COLUMNS
    )


def store_truth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the ground-truth store and return its triple counts per title and year."""
    return Corpus(spark, data_dir, settings).store_truth().read()


def store_labelled(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the labelled store and return its article and line counts per shard."""
    labelled_df = Corpus(spark, data_dir, settings).store_labelled().read()
    return labelled_df.groupBy("shard").agg(
        expr("count(DISTINCT article_id) AS articles"),
        expr("sum(size(lines)) AS lines"),
    )


def store_mentions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the mention store and return its article and mention counts per shard."""
    mentions_df = Corpus(spark, data_dir, settings).store_mentions().read()
    return mentions_df.groupBy("shard").agg(
        expr("count(DISTINCT article_id) AS articles"),
        expr("sum(size(mentions)) AS mentions"),
    )


def store_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the period table and return its rows, including shard, ratio and era."""
    corpus = Corpus(spark, data_dir, settings)
    return periods.store_periods(
        corpus.dump, corpus.scratch("periods"), settings
    ).read()


def export_decades_csv(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write the CSV export from the period table and return its text lines."""
    corpus = Corpus(spark, data_dir, settings)
    periods_df = store_periods(spark, data_dir, settings)
    return export_periods(
        periods_df,
        corpus.scratch("decades"),
        resolve_shard_names(corpus.dump, settings=settings),
    ).read()


def append_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run one evaluation and return the entry it appends to the report history."""
    corpus = Corpus(spark, data_dir, settings)
    return (
        evaluate(corpus.store_labelled(), corpus.scratch("report"), settings)
        .read()
        .drop("run_no")
    )
