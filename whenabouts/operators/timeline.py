"""Timeline statistics for dated articles.

Articles are always pre-aggregated by year or decade. This avoids skew from decades with many
articles, and articles never need a self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    lit,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from whenabouts.functions.years import to_century, to_decade, era_sign
from whenabouts.operators.dating import explode_signed_years
from whenabouts.operators.ordered import look_back, with_range_blocks
from whenabouts.partitioning import skewed_join
from whenabouts.sources.scratch import materialize

DECADES_PER_SLICE = 64


def decade_counts(dated: DataFrame) -> DataFrame:
    """Count articles and titles per decade, with share, running total and change from the previous decade."""
    counts = dated.groupBy(to_decade("centre").alias("decade")).agg(
        count("*").alias("articles"), count_distinct("title").alias("titles")
    )
    counts = with_range_blocks(counts, "decade")
    cumulative = look_back(
        counts,
        by=[],
        blocks=["block"],
        order=["decade"],
        totals={"earlier": col("articles")},
        latest={"previous": struct("decade", "articles")},
    )
    return cumulative.select(
        "decade",
        "articles",
        "titles",
        (col("articles") / counts.agg(F.sum("articles")).scalar()).alias("share"),
        expr("earlier + articles AS cumulative_articles"),
        expr(
            "articles - IF(previous.decade = decade - 10, previous.articles, 0) AS change"
        ),
    )


def era_rollup(dated: DataFrame) -> DataFrame:
    """Count articles and mentions by decade, with subtotals by century and era and a grand total."""
    # A rollup of empty input has no grand total row, so union in a row of zeros.
    zero_row = dated.sparkSession.sql(
        "SELECT 'all' AS level, 0L AS articles, 0L AS mentions"
    )
    rollup = (
        dated.withColumns(
            {"century": to_century("centre"), "decade": to_decade("centre")}
        )
        .rollup("era", "century", "decade")
        .agg(
            expr(
                "elt(bit_count(grouping_id()) + 1, 'decade', 'century', 'era', 'all') AS level"
            ),
            expr("count(*) AS articles"),
            expr("sum(bc_mentions + other_mentions) AS mentions"),
        )
    )
    return (
        rollup.unionByName(zero_row, allowMissingColumns=True)
        .groupBy("level", "era", "century", "decade")
        .agg(F.sum("articles").alias("articles"), F.sum("mentions").alias("mentions"))
    )


def coverage_by_year(dated: DataFrame) -> DataFrame:
    """For each year, count the articles whose period contains it, those that mention it, and their mentions."""
    dated = materialize(
        dated.select("era", "year_counts", "period_start", "period_end")
    )
    coverage = (
        dated.groupBy("period_start", "period_end")
        .count()
        .selectExpr(
            "explode(sequence(period_start, period_end)) AS year",
            "count AS covering",
            "0L AS n",
        )
    )
    return (
        coverage.unionByName(
            explode_signed_years(dated).selectExpr("year", "0L AS covering", "n")
        )
        .groupBy("year")
        .agg(
            expr("sum(covering) AS covering_articles"),
            expr("count_if(n > 0) AS mentioning_articles"),
            expr("sum(n) AS mentions"),
        )
    )


def count_contemporaries(dated: DataFrame, radius: int) -> DataFrame:
    """For each article, count the others with the same or an overlapping period, and find the gap to the nearest."""
    articles = materialize(dated.select("article_id", "centre"))
    centres = with_range_blocks(
        articles.groupBy("centre").agg(count("*").alias("n")), "centre"
    )
    with_previous = look_back(
        centres,
        by=[],
        blocks=["block"],
        order=["centre"],
        latest={"previous": col("centre")},
    )
    gaps = with_previous.selectExpr(
        "explode(array(centre, previous)) AS at", "centre - previous AS gap"
    )
    overlaps = centres.selectExpr(
        f"explode(sequence(centre - {2 * radius}, centre + {2 * radius})) AS at",
        "centre",
        "n",
    )
    centre_stats = (
        overlaps.unionByName(gaps, allowMissingColumns=True)
        .groupBy("at")
        .agg(
            expr("sum(IF(centre = at, n, 0)) - 1 AS same_period"),
            expr("sum(n) - 1 AS overlapping"),
            expr("min(gap) AS gap"),
        )
        .where("same_period >= 0")
        .selectExpr(
            "at AS centre",
            "same_period",
            "overlapping",
            "IF(same_period > 0, 0, gap) AS nearest_gap",
        )
    )
    return skewed_join(articles, centre_stats, "centre")


def decade_pairs(mention_counts: DataFrame) -> DataFrame:
    """Return the article count and Jaccard index for each pair of decades that co-occur in an article.

    Pairs are not generated on the map side. Each decade list is split into short slices, with one
    row per pair of slices. The shuffle that aggregates identical rows also distributes the rows of
    a long list article across many tasks, and the slices are exploded only after that.
    """
    sign = era_sign(col("era"))
    decades = sort_array(
        array_distinct(
            transform("year_counts.year", lambda year: to_decade(year * sign))
        )
    )
    slice_starts = sequence(
        lit(1), greatest(size("decades"), lit(1)), lit(DECADES_PER_SLICE)
    )
    slice_pairs = materialize(
        mention_counts.select(decades.alias("decades"))
        .select(
            transform(
                slice_starts, lambda start: F.slice("decades", start, DECADES_PER_SLICE)
            ).alias("pieces")
        )
        .select("pieces", posexplode_outer("pieces").alias("at", "piece"))
        .selectExpr("piece", "explode(slice(pieces, at + 1, size(pieces))) AS later")
        .groupBy("piece", "later")
        .count()
    )
    exploded = slice_pairs.withColumn("decade_a", explode("piece"))
    pairs = (
        exploded.withColumn("decade_b", explode("later"))
        .where("decade_a < decade_b")
        .groupBy("decade_a", "decade_b")
        .agg(F.sum("count").alias("articles"))
    )
    totals = exploded.where("piece = later").groupBy("decade_a").sum("count")
    for side in "ab":
        pairs = skewed_join(
            pairs, totals.toDF(f"decade_{side}", f"total_{side}"), f"decade_{side}"
        )
    return pairs.selectExpr(
        "decade_a",
        "decade_b",
        "articles",
        "articles / (total_a + total_b - articles) AS jaccard",
    )
