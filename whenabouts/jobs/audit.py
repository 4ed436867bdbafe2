"""Validate input files: compute per-file data quality metrics and quarantine invalid lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    length,
    when,
    zeroifnull,
)

from whenabouts.operators.truth import classify_triples, filter_date_triples
from whenabouts.partitioning import skewed_join
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources import schemas
from whenabouts.sources.scratch import materialize
from whenabouts.sources.stores import VersionedTable


def suspect_line_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(
        spark,
        root,
        "shard string, file_name string, line_id bigint, reason string, line string",
    )


def triple_quarantine(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, root, "file_name string, outcome string, line string")


def audit_dump(
    dump: DataFrame, quarantine_root: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute data quality metrics per dump file. Null lines and lines with misplaced title markers are quarantined.

    ``row_count`` includes duplicate rows; the other metrics do not. ``carried_lines`` counts the lines
    before the file's first title line, which continue an earlier file's article or belong to no article.
    """
    schemas.check_schema(dump.schema, schemas.DUMP_LINES, "dump")
    line = col("line")
    file_keys = ["shard", "file_name"]
    is_title = line.startswith(settings.title_marker)
    reason = when(line.isNull(), "null").when(
        line.contains(settings.title_marker) & ~is_title, "stray_marker"
    )
    deduplicated_lines = materialize(
        dump.groupBy(
            *file_keys,
            "line_id",
            is_title.alias("is_title"),
            zeroifnull(length(line)).alias("length"),
            reason.alias("reason"),
            when(reason.isNotNull(), line).alias("line"),
        ).agg(count("*").alias("copies"))
    )
    suspect_line_table(dump.sparkSession, quarantine_root).replace(
        deduplicated_lines.where("reason IS NOT NULL")
    )

    first_titles = (
        deduplicated_lines.where("is_title")
        .groupBy(file_keys)
        .agg(F.min("line_id").alias("first_title"))
    )
    return (
        skewed_join(deduplicated_lines, first_titles, file_keys, "left")
        .groupBy(file_keys)
        .agg(
            expr("sum(copies) AS row_count"),
            expr("count(*) AS line_count"),
            expr("count_if(reason = 'null') AS null_lines"),
            expr("count_if(is_title) AS title_lines"),
            expr("count_if(reason = 'stray_marker') AS stray_marker_lines"),
            expr(
                "count_if(first_title IS NULL OR line_id < first_title) AS carried_lines"
            ),
            expr("CAST(max(length) AS BIGINT) AS longest_line"),
        )
    )


def audit_triple_files(
    triples: DataFrame, quarantine_root: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count each file's lines by outcome. Date triples missing a title or year are quarantined."""
    schemas.check_schema(triples.schema, schemas.TRIPLES, "triples")
    invalid = classify_triples(filter_date_triples(triples, settings), settings).where(
        "outcome IN ('no_title', 'no_year')"
    )
    triple_quarantine(triples.sparkSession, quarantine_root).replace(invalid)
    return (
        classify_triples(triples, settings)
        .groupBy("file_name", "outcome")
        .agg(
            count("*").alias("line_count"),
            count_distinct("line").alias("distinct_lines"),
        )
    )
