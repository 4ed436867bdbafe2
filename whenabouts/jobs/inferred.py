"""Enrich a knowledge base by exporting the inferred year of each page that has no ground-truth date."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, regexp_extract, url_decode

from whenabouts.functions.text import to_page_name
from whenabouts.functions.triples import (
    percent_decode,
    extract_triple_title,
    format_year_triple,
)
from whenabouts.operators.dating import dated_articles
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.stores import ShardedStore

INFERRED_YEAR_PREDICATE = "<http://kb.example/ontology/inferredYear>"
# A page may have articles in any shard of the dump, so the export is always overwritten in full.
SINGLE_SHARD_NAME = "all"


def triple_export(spark: SparkSession, root: str) -> ShardedStore:
    return ShardedStore(spark, root, "shard string, line string", file_format="text")


def export_inferred(
    dump: DataFrame,
    truth_counts: DataFrame,
    root: str,
    predicate: str = INFERRED_YEAR_PREDICATE,
    settings: Settings = DEFAULTS,
) -> ShardedStore:
    """Write one RDF triple for each dated page that matches no percent-decoded ground-truth title.

    The year is the centre of the page's first dated article. The date predicate is rejected so that
    inferred years cannot be mistaken for ground truth once the export is loaded into the knowledge base.
    """
    if predicate == settings.date_predicate or not re.fullmatch(
        r"<[^\s<>]+>", predicate
    ):
        raise ValueError(
            f"the predicate must be an address in angle brackets other than the date's, not {predicate!r}"
        )

    def build_triples(_shards: list[str]) -> DataFrame:
        articles = dated_articles(dump, settings).where("title != ''")
        pages = articles.groupBy(to_page_name("title").alias("page")).agg(
            min_by("centre", "article_id").alias("year")
        )
        truth_pages = truth_counts.select(
            to_page_name(percent_decode(col("title"))).alias("page")
        ).distinct()
        line = format_year_triple(col("page"), predicate, col("year"), settings)
        return pages.join(truth_pages, "page", "left_anti").select(
            lit(SINGLE_SHARD_NAME).alias("shard"), line.alias("line")
        )

    export = triple_export(dump.sparkSession, root)
    export.write([SINGLE_SHARD_NAME], build_triples)
    return export


def read_inferred(export: ShardedStore, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse the export into ``page, year, line``."""
    year = regexp_extract("line", r'> "(-?[0-9]+)"\^\^', 1).cast("bigint")
    return export.read().select(
        url_decode(extract_triple_title("line", settings)).alias("page"),
        year.alias("year"),
        "line",
    )
