"""Streaming jobs backfilled from the input tables in several batches, restarting for each batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from whenabouts.jobs.truth import read_truth_years, truth_store
from whenabouts.plans.corpus import Corpus
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.streaming import exports
from whenabouts.streaming.dump import IncrementalDecadeTable
from whenabouts.streaming.replay import replay
from whenabouts.streaming.truth import create_truth_writer


def stream_article_decades(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update each article's decade as dump files arrive out of order."""
    corpus = Corpus(spark, data_dir, settings)
    decade_table = IncrementalDecadeTable(
        spark, corpus.scratch("live-decades"), settings
    )
    replay(corpus.dump, "file_name", decade_table.follow)
    return decade_table.read()


def stream_truth_years(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally update each title's ground-truth years as triples arrive."""
    corpus = Corpus(spark, data_dir, settings)
    store = truth_store(spark, corpus.scratch("truth"))
    replay(
        corpus.triples,
        "line",
        lambda triples_df: create_truth_writer(triples_df, store, settings),
    )
    return read_truth_years(store).withColumn(
        "year_count", size("truth_years").cast("bigint")
    )


def stream_latest_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Maintain the latest profile for each title as chunks arrive."""
    corpus = Corpus(spark, data_dir, settings)
    table = exports.get_profile_table(spark, corpus.scratch("profiles"))
    replay(
        corpus.chunks,
        "chunk_id",
        lambda chunks_df: exports.create_profile_writer(chunks_df, table, settings),
    )
    return table.read()


def stream_daily_decade_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count newly exported pages by export day and assigned decade."""
    corpus = Corpus(spark, data_dir, settings)
    table = exports.get_daily_decade_table(spark, corpus.scratch("daily-decades"))
    replay(
        corpus.chunks,
        "chunk_id",
        lambda chunks_df: exports.create_daily_decade_writer(
            chunks_df, table, settings
        ),
    )
    return table.read()


def stream_daily_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily dating accuracy for newly exported pages."""
    corpus = Corpus(spark, data_dir, settings)
    ground_truth = corpus.store_truth()
    table = exports.get_daily_accuracy_table(spark, corpus.scratch("daily-accuracy"))
    replay(
        corpus.chunks,
        "chunk_id",
        lambda chunks_df: exports.create_daily_accuracy_writer(
            chunks_df, ground_truth, table, settings
        ),
    )
    return table.read()
