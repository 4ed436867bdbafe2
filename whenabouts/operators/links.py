"""Extract links from the dump and build the page graph.

A *page* is a non-empty name shared by one or more clean articles. Its id is their minimum article id,
and its centre comes from the dated article with the lowest id.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from whenabouts.functions.links import (
    has_bracket,
    link_closing,
    link_opening,
    link_target,
    link_texts,
    strip_anchor,
)
from whenabouts.functions.text import to_page_name
from whenabouts.operators.dating import assign_periods, aggregate_mentions
from whenabouts.operators.mentions import mention_lines
from whenabouts.operators.segment import (
    article_headers,
    kept_lines,
    look_back_in_article,
)
from whenabouts.partitioning import bloom_filter_predicate, skewed_join
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.scratch import materialize, materialize_with_metrics


def link_columns() -> dict[str, Column]:
    """Return the per-line columns ``article_links`` requires: complete links and multiline link fragments."""
    line = col("line")
    return {
        "link_texts": when(line.contains("]]"), link_texts(line)),
        "has_bracket": has_bracket(line),
        "link_opening": link_opening(line),
        "link_closing": link_closing(line),
    }


def article_links(lines: DataFrame, dump: DataFrame) -> DataFrame:
    """Return ``article_id, text, target`` for every link, including duplicates. Reads ``lines`` several times."""
    single_line_links = lines.select("article_id", explode("link_texts").alias("text"))
    return single_line_links.unionByName(_links_across_lines(lines, dump)).withColumn(
        "target", link_target("text")
    )


def _links_across_lines(lines: DataFrame, dump: DataFrame) -> DataFrame:
    """Extract multiline links without concatenating an article into a single string.

    A multiline link opens at the last bracket of one line and closes at the next bracket. Each line is
    therefore matched to the nearest preceding line with a bracket, and the fragments of closed links
    are concatenated. Only lines entirely inside a link need to be fetched from the dump.
    """
    candidate_ids = (
        lines.where("link_closing IS NOT NULL").select("article_id").distinct()
    )
    candidates = materialize(
        skewed_join(
            lines.drop("link_texts", "mentions"),
            candidate_ids,
            "article_id",
            "left_semi",
        )
    )
    bracket = when(col("has_bracket"), struct("line_id", "link_opening"))
    continuations = look_back_in_article(candidates, latest={"opener": bracket}).where(
        "opener.link_opening IS NOT NULL"
    )
    closed_links = continuations.where("link_closing IS NOT NULL").select("opener")
    fragments, stats = materialize_with_metrics(
        skewed_join(continuations, closed_links, "opener", "left_semi").selectExpr(
            "article_id", "opener", "file_name", "line_id", "link_closing AS piece"
        ),
        inner_lines=count_if(isnull("piece")),
    )
    if stats["inner_lines"]:
        is_inner_line = bloom_filter_predicate(
            fragments.where("piece IS NULL"), "line_id", stats["inner_lines"]
        )
        inner_lines = dump.where(is_inner_line).select("line_id", "line").distinct()
        fragments = fragments.join(inner_lines, "line_id", "left").withColumn(
            "piece", coalesce("piece", "line", lit(""))
        )
    tail = sort_array(collect_list(struct("file_name", "line_id", "piece")))["piece"]
    links = fragments.groupBy("article_id", "opener").agg(
        concat_ws("\n", "opener.link_opening", tail).alias("text")
    )
    return links.drop("opener")


class LinkGraph:
    """The pages of a dump and the links between them. Each table is computed on first access and reused.

    Args:
        dated: Set to false to skip dating when only the links are needed. Centres are then null.
    """

    def __init__(
        self, dump: DataFrame, settings: Settings = DEFAULTS, *, dated: bool = True
    ) -> None:
        self._dump = dump
        self._settings = settings
        self._dated = dated

    @cached_property
    def lines(self) -> DataFrame:
        extract_lines = mention_lines if self._dated else kept_lines
        return materialize(extract_lines(self._dump, self._settings, **link_columns()))

    @cached_property
    def articles(self) -> DataFrame:
        """Return ``article_id, name, is_redirect, centre`` for every article with a non-empty title."""
        if self._dated:
            articles = assign_periods(aggregate_mentions(self.lines), self._settings)
        else:
            articles = article_headers(self.lines).withColumn(
                "centre", lit(None).cast("bigint")
            )
        named_articles = articles.where("title != ''").withColumn(
            "name", to_page_name("title")
        )
        return materialize(
            named_articles.select("article_id", "name", "is_redirect", "centre")
        )

    @cached_property
    def pages(self) -> DataFrame:
        """Return ``page, page_id, articles, centre`` for every page."""
        return materialize(
            self.articles.where("NOT is_redirect")
            .groupBy(col("name").alias("page"))
            .agg(
                expr("min(article_id) AS page_id"),
                expr("count(*) AS articles"),
                expr("min_by(centre, IF(centre IS NULL, NULL, article_id)) AS centre"),
            )
        )

    @cached_property
    def occurrences(self) -> DataFrame:
        """Return ``source, text, target`` for every link on a page. Targets have no anchor and may not exist."""
        sources = self.articles.where("NOT is_redirect").select(
            "article_id", col("name").alias("source")
        )
        links = skewed_join(
            article_links(self.lines, self._dump), sources, "article_id"
        )
        return links.select("source", "text", strip_anchor("target").alias("target"))

    @cached_property
    def links(self) -> DataFrame:
        """Return ``source, target, link_count`` for every linked pair, including targets that do not exist."""
        return self.occurrences.groupBy("source", "target").agg(
            count("*").alias("link_count")
        )

    @cached_property
    def edges(self) -> DataFrame:
        """Return the links between two different pages, with the id and centre of both endpoints."""
        edges = self.links.where("source != target")
        for side in ("target", "source"):
            pages = self.pages.selectExpr(
                f"page AS {side}", f"page_id AS {side}_id", f"centre AS {side}_centre"
            )
            edges = skewed_join(edges, pages, side)
        return materialize(edges)

    @cached_property
    def redirects(self) -> DataFrame:
        """Return ``redirect, target`` for names used only by redirects, deduplicated by lowest article id.

        The target is the first link in the first line with a redirect tag, or null if there is none.
        """
        first_links = (
            self.lines.where("has_redirect")
            .groupBy("article_id")
            .agg(expr("min_by(get(link_texts, 0), struct(file_name, line_id)) AS text"))
        )
        return materialize(
            self.articles.where("is_redirect")
            .join(first_links, "article_id")
            .groupBy(col("name").alias("redirect"))
            .agg(
                strip_anchor(link_target(min_by("text", "article_id"))).alias("target")
            )
            .join(
                self.pages.select(col("page").alias("redirect")),
                "redirect",
                "left_anti",
            )
        )
