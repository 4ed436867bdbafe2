"""Queries over incremental page exports, delivered as multi-record chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, inline, posexplode

from whenabouts.functions.links import link_target, link_texts
from whenabouts.functions.tokens import extract_indexed_year_tokens, parse_year_token
from whenabouts.jobs.current_decades import (
    upsert_chunks,
    read_current_decades,
    initialise_from_dump,
)
from whenabouts.operators.history import build_decade_history
from whenabouts.operators.records import (
    PROFILE_COLUMNS,
    RECORD_COLUMNS,
    date_records,
    get_latest_records,
    profile_records,
)
from whenabouts.plans.corpus import Corpus
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.scratch import materialize
from whenabouts.streaming.replay import split_into_batches


def split_dump_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the chunks into records, each with its title and text."""
    return Corpus(spark, data_dir, settings).records().select(*RECORD_COLUMNS, "text")


def extract_links(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each record's links with their positions and normalised targets."""
    links = posexplode(link_texts("text")).alias("at", "link")
    return (
        Corpus(spark, data_dir, settings)
        .records()
        .select(*RECORD_COLUMNS, links)
        .select(
            "chunk_id",
            "record_no",
            expr("at + 1 AS link_no"),
            "title",
            link_target("link").alias("target"),
        )
    )


def find_year_tokens(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return tokens that look like standalone years, with their positions among all of the record's tokens."""
    records = Corpus(spark, data_dir, settings).records()
    tokens = records.select(
        "chunk_id", "record_no", inline(extract_indexed_year_tokens("text"))
    )
    return tokens.withColumn("year", parse_year_token("token"))


def article_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the title, links, most frequent year and period of each record."""
    return profile_records(
        Corpus(spark, data_dir, settings).records(), settings
    ).select(*RECORD_COLUMNS, *PROFILE_COLUMNS)


def latest_profile_per_title(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate profiles by title within each chunk, keeping the latest record."""
    profiles = profile_records(Corpus(spark, data_dir, settings).records(), settings)
    return get_latest_records(profiles, "chunk_id", "title").select(
        *RECORD_COLUMNS, *PROFILE_COLUMNS
    )


def date_exported_records(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Clean and date every record using the same rules as for dump articles."""
    return date_records(Corpus(spark, data_dir, settings).records(), settings)


def decade_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each title's history of status and decade changes across exports."""
    records = date_exported_records(spark, data_dir, settings).where(
        "exported_at IS NOT NULL"
    )
    return build_decade_history(materialize(records))


def merge_exported_decades(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Upsert the chunks in batches into a table initialised from the dump and return each title's decade."""
    corpus = Corpus(spark, data_dir, settings)
    table = initialise_from_dump(
        corpus.dump, corpus.scratch("current-decades"), settings
    )
    for batch in split_into_batches(corpus.chunks, "chunk_id"):
        upsert_chunks(table, batch, settings)
    return read_current_decades(table)


def approx_frequent_link_targets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return targets with an estimated share of at least 0.15% of all links, using a frequent-items sketch.

    The sketch tracks 10,000 targets regardless of cardinality, which bounds the estimation error at 0.03%
    of all links. Targets with a share of at least 0.2% are always returned, and those below 0.1% never are.
    """
    return (
        extract_links(spark, data_dir, settings)
        .selectExpr(
            "approx_top_k(target, 1000, 10000) AS top", "count(*) AS total_links"
        )
        .selectExpr("inline(top) AS (target, approx_links)", "total_links")
        .where("approx_links >= 0.0015 * total_links")
    )
