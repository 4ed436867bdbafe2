"""Job orchestration and data quality checks on job inputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, sha2, unhex

from whenabouts.functions.mentions import find_mentions
from whenabouts.jobs.audit import audit_dump, audit_triple_files
from whenabouts.jobs.run_all import run_jobs
from whenabouts.operators import segment
from whenabouts.operators.dating import date_articles_from_lines, aggregate_mentions
from whenabouts.partitioning import skewed_join
from whenabouts.plans.corpus import Corpus
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.scratch import materialize
from whenabouts.sources.tables import read_dump


def run_all_jobs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build all six outputs in two runs and return each output's row count and run number.

    The first run stops after the ``truth`` job.
    """
    corpus = Corpus(spark, data_dir, settings)
    output_root = corpus.scratch("outputs")
    run_jobs(
        corpus.dump,
        corpus.triples,
        output_root,
        ["mentions", "periods", "decades", "truth"],
        settings=settings,
    )
    outputs = run_jobs(corpus.dump, corpus.triples, output_root, settings=settings)
    row_counts = (
        outputs.read(job).selectExpr(
            f"'{job}' AS store", "count(*) AS row_count", f"{run_no} AS run_no"
        )
        for job, run_no in outputs.last_runs().items()
    )
    return reduce(DataFrame.unionByName, row_counts)


def audit_dump_files(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report duplicate rows, unreadable lines, misplaced markers and carried-over lines per dump file."""
    corpus = Corpus(spark, data_dir, settings)
    return audit_dump(corpus.dump, corpus.scratch("suspect-lines"), settings)


def audit_triples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report, per triple file, how many lines yield a ground-truth year and why the rest are rejected."""
    corpus = Corpus(spark, data_dir, settings)
    return audit_triple_files(corpus.triples, corpus.scratch("quarantine"), settings)


def dump_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return per-shard line and article counts for reconciling the raw dump with the export."""
    marked = segment.mark_lines(read_dump(spark, data_dir), settings)
    lines = materialize(
        segment.assign_articles(marked, mentions=find_mentions("line", settings.months))
    )
    line_metrics = lines.groupBy("shard").agg(
        expr("count(*) AS line_count"),
        expr("count_if(article_id IS NULL) AS preamble_lines"),
        expr("count(title) AS articles"),
        expr("count(DISTINCT IF(is_references, article_id, NULL)) AS cut_articles"),
    )
    article_metrics = (
        aggregate_mentions(segment.strip_references(segment.drop_preamble(lines)))
        .groupBy("shard")
        .agg(
            expr("count_if(is_redirect) AS redirects"),
            expr("count_if(NOT is_redirect AND size(year_counts) = 0) AS undated"),
            expr("count_if(NOT is_redirect AND size(year_counts) > 0) AS dated"),
        )
    )
    return line_metrics.join(article_metrics, "shard", "left").fillna(0)


def find_duplicate_titles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return titles shared by multiple articles, with counts of their distinct texts and periods."""
    all_lines = Corpus(spark, data_dir, settings).mention_lines(
        digest=unhex(sha2("line", 256))
    )
    headers = materialize(segment.clean_headers(all_lines))
    duplicate_headers = skewed_join(
        headers,
        headers.groupBy("title").count().where("count > 1"),
        "title",
        "left_semi",
    )
    lines = materialize(
        skewed_join(all_lines, duplicate_headers, "article_id", "left_semi")
    )
    return (
        date_articles_from_lines(lines, settings)
        .join(segment.text_fingerprints(lines), "article_id")
        .groupBy("title")
        .agg(
            expr("count(*) AS articles"),
            expr("count(DISTINCT shard) AS shards"),
            expr("count(DISTINCT fingerprint) AS distinct_texts"),
            expr("count(centre) AS dated"),
            expr("count(DISTINCT centre) AS distinct_periods"),
            expr("min(centre) AS earliest_centre"),
            expr("max(centre) AS latest_centre"),
        )
    )
