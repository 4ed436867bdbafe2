"""Queries that analyse the page link graph and use it to validate and infer page dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, struct

from whenabouts.functions.links import display_name
from whenabouts.functions.years import to_decade
from whenabouts.operators.evaluation import near_truth
from whenabouts.operators.graph import (
    connected_components,
    follow_redirects,
    pagerank,
    propagate_centres,
)
from whenabouts.operators.links import LinkGraph
from whenabouts.operators.ordered import lower_median
from whenabouts.operators.truth import group_truth, with_truth_years
from whenabouts.partitioning import skewed_join
from whenabouts.plans.corpus import Corpus
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.scratch import materialize
from whenabouts.sources.tables import read_dump

# A page is an outlier if its centre is more than this many years from the median of its neighbours.
# Only pages with at least OUTLIER_MIN_NEIGHBOURS dated neighbours are checked.
OUTLIER_DISTANCE_THRESHOLD = 100
OUTLIER_MIN_NEIGHBOURS = 3


def link_edges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the links for each pair of source and target pages. Redirects are not followed."""
    return LinkGraph(read_dump(spark, data_dir), settings, dated=False).edges.select(
        "source", "target", "link_count"
    )


def link_degrees(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each page with its centre year, out-degree and in-degree."""
    graph = Corpus(spark, data_dir, settings).graph()
    degrees = (
        graph.edges.selectExpr(
            "stack(2, source_id, true, target_id, false) AS (page_id, is_out)"
        )
        .groupBy("page_id")
        .agg(
            expr("count_if(is_out) AS out_degree"),
            expr("count_if(NOT is_out) AS in_degree"),
        )
    )
    return (
        graph.pages.join(degrees, "page_id", "left")
        .fillna(0, subset=["out_degree", "in_degree"])
        .drop("page_id")
    )


def find_missing_link_targets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return link targets that match no article or redirect, with the median centre year of their source pages."""
    graph = Corpus(spark, data_dir, settings).graph()
    article_links = graph.links.where("target != '' AND NOT contains(target, ':')")
    unmatched = skewed_join(
        article_links,
        graph.articles.selectExpr("name AS target").distinct(),
        "target",
        "left_anti",
    )
    counts = materialize(
        skewed_join(
            unmatched, graph.pages.selectExpr("page AS source", "centre"), "source"
        )
        .groupBy("target", "centre")
        .agg(expr("sum(link_count) AS links"), expr("count(*) AS pages"))
    )
    totals = counts.groupBy("target").agg(
        expr("sum(links) AS link_count"), expr("sum(pages) AS source_pages")
    )
    medians = lower_median(counts, "target", "centre", weight="pages").selectExpr(
        "target", "centre AS median_centre"
    )
    return totals.join(medians, "target", "left")


def compute_decade_link_flows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate links by source and target decade, with each pair's share of the source decade's edges."""
    edges = (
        Corpus(spark, data_dir, settings)
        .graph()
        .edges.dropna(subset=["source_centre", "target_centre"])
    )
    decades = [
        to_decade("source_centre").alias("source_decade"),
        to_decade("target_centre").alias("target_decade"),
    ]
    flows = materialize(
        edges.groupBy(decades).agg(
            count("*").alias("edges"), F.sum("link_count").alias("links")
        )
    )
    totals = flows.groupBy("source_decade").agg(F.sum("edges").alias("total"))
    return skewed_join(flows, totals, "source_decade").selectExpr(
        "source_decade",
        "target_decade",
        "edges",
        "links AS link_count",
        "edges / total AS share",
    )


def suspect_periods_by_links(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return pages dated far from the median of their neighbours. ``era_flip`` flags a likely BC/AD sign error."""
    edges = (
        Corpus(spark, data_dir, settings)
        .graph()
        .edges.dropna(subset=["source_centre", "target_centre"])
    )
    neighbours = edges.selectExpr(
        """stack(2, source, source_centre, target_id, target_centre,
                    target, target_centre, source_id, source_centre) AS (page, centre, neighbour, neighbour_centre)"""
    ).distinct()
    return (
        lower_median(
            neighbours.withColumn("own", struct("page", "centre")),
            "own",
            "neighbour_centre",
        )
        .selectExpr(
            "own.page", "own.centre", "size AS dated_neighbours", "neighbour_centre"
        )
        .where(col("dated_neighbours") >= OUTLIER_MIN_NEIGHBOURS)
        .where(expr("abs(centre - neighbour_centre)") > OUTLIER_DISTANCE_THRESHOLD)
        .withColumn(
            "era_flip",
            expr("abs(centre + neighbour_centre)") <= OUTLIER_DISTANCE_THRESHOLD,
        )
    )


def resolve_redirects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve redirect chains of any length so that each redirect inherits the date of its final page."""
    graph = Corpus(spark, data_dir, settings).graph()
    return follow_redirects(graph.redirects, graph.pages)


def propagate_truth_through_redirects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Increase label coverage by propagating ground-truth years from redirect titles to their final pages."""
    corpus = Corpus(spark, data_dir, settings)
    graph = corpus.graph()
    resolved = follow_redirects(graph.redirects, graph.pages).where(
        "status = 'resolved'"
    )
    title_to_page = graph.pages.selectExpr("page AS title", "page").unionByName(
        resolved.selectExpr("redirect AS title", "final_page AS page")
    )
    year_counts = materialize(
        title_to_page.join(corpus.truth_counts(), "title")
        .groupBy("page", "year")
        .agg(expr("sum(n) AS n"), expr("sum(IF(title = page, n, 0)) AS own"))
    )
    totals = year_counts.groupBy("page").agg(
        expr("sum(own) AS own_count"), expr("sum(n - own) AS redirected_count")
    )
    return with_truth_years(
        group_truth(year_counts, "page").join(totals, "page").join(graph.pages, "page")
    ).select(
        "page",
        "truth_years",
        "own_count",
        "redirected_count",
        near_truth("centre").alias("hit"),
    )


def link_display_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the target pages and their centre years for each link anchor text. Redirects are followed."""
    graph = Corpus(spark, data_dir, settings).graph()
    resolved = follow_redirects(graph.redirects, graph.pages).where(
        "status = 'resolved'"
    )
    destinations = graph.pages.selectExpr(
        "page AS target", "page", "centre"
    ).unionByName(
        resolved.selectExpr("redirect AS target", "final_page AS page", "centre")
    )
    anchor_counts = graph.occurrences.groupBy(
        "source", "target", display_name("text").alias("display_name")
    ).count()
    anchor_targets = materialize(
        skewed_join(anchor_counts.where("display_name != ''"), destinations, "target")
        .groupBy("display_name", "page", "centre")
        .agg(
            F.sum("count").alias("link_count"),
            count_distinct("source").alias("source_pages"),
        )
    )
    totals = anchor_targets.groupBy("display_name").agg(
        F.sum("link_count").alias("total")
    )
    return skewed_join(anchor_targets, totals, "display_name").selectExpr(
        "display_name",
        "page",
        "link_count",
        "source_pages",
        "link_count / total AS share",
        "centre",
    )


def compute_pagerank(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each page's PageRank and decade, to identify the most central pages per decade."""
    graph = Corpus(spark, data_dir, settings).graph()
    ranks = pagerank(graph.pages, graph.edges)
    return graph.pages.join(ranks, "page_id").select(
        "page", to_decade("centre").alias("decade"), "pagerank"
    )


def find_connected_components(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each page's connected component, labelled by its minimum page name, with total and dated page counts."""
    graph = Corpus(spark, data_dir, settings).graph()
    pages = materialize(connected_components(graph.pages, graph.edges))
    components = pages.groupBy("component_id").agg(
        expr("min(page) AS component"),
        expr("count(*) AS component_pages"),
        expr("count(centre) AS component_dated"),
    )
    return skewed_join(
        pages.select("page", "component_id"), components, "component_id"
    ).drop("component_id")


def propagate_periods(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer dates for pages without date mentions from the pages they link to."""
    graph = Corpus(spark, data_dir, settings).graph()
    return propagate_centres(graph.pages, graph.edges).select(
        "page", "centre", "round_no"
    )
