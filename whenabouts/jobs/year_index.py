"""An inverted index from each year to the articles that mention it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from whenabouts.functions.years import to_century, floor_to
from whenabouts.operators.evidence import dated_mentions
from whenabouts.operators.mentions import mention_lines
from whenabouts.operators.segment import number_lines
from whenabouts.partitioning import cluster_by, skewed_join
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.scratch import materialize, materialize_with_metrics
from whenabouts.sources.stores import VersionedTable

# One partition per band of years. Outliers are clamped to the outermost bands to bound the partition count.
BAND_YEARS = 500
LAST_BAND = 3000


def year_index(spark: SparkSession, root: str) -> VersionedTable:
    schema = """year bigint, article_id bigint, century bigint, title string, mentions bigint,
                first_line_no int, in_period boolean, band bigint"""
    return VersionedTable(spark, root, schema)


def store_year_index(
    dump: DataFrame, root: str, settings: Settings = DEFAULTS
) -> VersionedTable:
    """Index the signed years of all dated articles, sorted by year within each band."""
    lines = materialize(mention_lines(dump, settings))
    entries = (
        dated_mentions(lines, number_lines(lines), settings)
        .groupBy("year", "article_id", "title", "in_period")
        .agg(count("*").alias("mentions"), F.min("line_no").alias("first_line_no"))
        .withColumns({"century": to_century("year"), "band": _year_band(col("year"))})
    )
    index = year_index(dump.sparkSession, root)
    index.replace(
        cluster_by(entries, "band", "year", "article_id"), partition_by=["band"]
    )
    return index


def search_years(index: VersionedTable, from_year: int, to_year: int) -> DataFrame:
    """Return the index entries for an inclusive year range, using partition pruning and row group skipping."""
    band_filter = col("band").between(
        _year_band(lit(from_year)), _year_band(lit(to_year))
    )
    return (
        index.read()
        .where(band_filter & col("year").between(from_year, to_year))
        .drop("band")
    )


def search_ranges(index: VersionedTable, queries: DataFrame) -> DataFrame:
    """Return one row per distinct ``from_year, to_year`` range and article that mentions a year in it.

    Bounds are inclusive, and null means unbounded. The range join runs as an equi-join on decade bins, which
    are few even for an unbounded range. Band partitions outside all ranges are pruned.
    """
    from_year = coalesce("from_year", lit(-(2**63)))
    to_year = coalesce("to_year", lit(2**63 - 1))
    ranges = (
        queries.select("from_year", "to_year").distinct().where(from_year <= to_year)
    )
    range_decades, metrics = materialize_with_metrics(
        ranges.withColumn(
            "decade",
            explode(
                sequence(_year_band(from_year, 10), _year_band(to_year, 10), lit(10))
            ),
        ),
        bands=collect_set(_year_band(col("decade"))),
    )
    entries = (
        index.read()
        .where(col("band").isin(metrics["bands"]))
        .withColumn("decade", _year_band(col("year"), 10))
    )
    return (
        skewed_join(entries, range_decades, "decade")
        .where(col("year").between(from_year, to_year))
        .groupBy("from_year", "to_year", "article_id", "title")
        .agg(
            count("*").alias("years"),
            F.sum("mentions").alias("mentions"),
            F.min("first_line_no").alias("first_line_no"),
            bool_or("in_period").alias("in_period"),
        )
    )


def _year_band(year: Column, width: int = BAND_YEARS) -> Column:
    return floor_to(greatest(least(year, lit(LAST_BAND)), lit(-LAST_BAND)), width)
