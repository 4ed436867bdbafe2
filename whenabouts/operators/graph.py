"""Iterative graph algorithms over page and edge DataFrames.

Pages have a ``page_id`` plus any other columns; edges are distinct ``source_id, target_id`` pairs.
Each iteration is a join and an aggregation, so high-degree pages do not cause task skew. Loop state
is materialized to shared storage, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

import math
from contextlib import ExitStack
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    isnull,
    lit,
    min_by,
    xxhash64,
)

from whenabouts.operators.ordered import lower_median
from whenabouts.partitioning import skewed_join
from whenabouts.sources.scratch import materialize, materialize_with_metrics

LINKS_PER_ROW = 2**12


def pagerank(
    pages: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.01,
    check_interval: int = 4,
) -> DataFrame:
    """Return ``page_id, pagerank``, with every value guaranteed to be within ``tolerance`` of its limit.

    Teleportation and dangling pages contribute equally to all pages. The ranks are therefore proportional
    to the solution of ``rank = base + damping * inflow(rank)`` for any positive base. If one iteration
    changes every rank by an amount between ``low`` and ``high``, then the previous ranks lie
    between the exact solutions for the bases ``base - high`` and ``base - low``. The ratio of those
    two bounds the relative error of every page, and iteration stops once it is small enough.

    Adjacency lists are partitioned by source once and cached, so each iteration shuffles only partial sums.
    """
    num_partitions = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out_degrees = edges.groupBy("source_id").agg(F.count("*").alias("out_degree"))
    # Split long adjacency lists across multiple rows.
    bucket = expr(f"pmod(xxhash64(target_id), out_degree div {LINKS_PER_ROW} + 1)")
    adjacency = (
        skewed_join(edges.select("source_id", "target_id"), out_degrees, "source_id")
        .groupBy("source_id", "out_degree", bucket)
        .agg(collect_list("target_id").alias("targets"))
        .select(
            col("source_id").alias("page_id"),
            "targets",
            (damping / col("out_degree")).alias("share"),
        )
    )
    with ExitStack() as cleanup:

        def cache(df: DataFrame) -> DataFrame:
            cached_df = (
                df.repartition(num_partitions, "page_id")
                .sortWithinPartitions("page_id")
                .persist()
            )
            cleanup.callback(cached_df.unpersist)
            # The planner only uses a cache's partitioning once the cache is populated.
            cached_df.count()
            return cached_df.hint("merge")

        return _iterate_ranks(
            cache(pages.select("page_id")),
            cache(adjacency),
            damping,
            tolerance,
            check_interval,
        )


def _iterate_ranks(
    pages: DataFrame,
    adjacency: DataFrame,
    damping: float,
    tolerance: float,
    check_interval: int,
) -> DataFrame:
    def update_ranks(ranks: DataFrame, base: float) -> DataFrame:
        contribs = adjacency.join(ranks, "page_id").selectExpr(
            "explode(targets) AS page_id", "rank * share AS flow"
        )
        inflows = contribs.groupBy("page_id").agg(expr("sum(flow) AS inflow"))
        return pages.join(inflows, "page_id", "left").selectExpr(
            "page_id", f"{base!r}D + zeroifnull(inflow) AS rank"
        )

    # Ignore floating-point noise in very large hub ranks, which could otherwise prevent convergence.
    delta = expr("IF(abs(rank - before) < 1e-12 * rank, 0D, rank - before)")
    ranks, base = pages.selectExpr("page_id", "1D AS rank"), 1 - damping
    slowest_decay = damping**check_interval
    prev_error = math.inf
    has_extrapolated = False
    while True:
        start_ranks = ranks
        for _ in range(check_interval - 1):
            ranks = update_ranks(ranks, base)
        # Both sides of the convergence check read these ranks. Materialize them to avoid recomputation.
        prev_ranks = materialize(ranks)
        comparison_df, stats = materialize_with_metrics(
            update_ranks(prev_ranks, base).join(
                prev_ranks.withColumnRenamed("rank", "before"), "page_id"
            ),
            low=F.min(delta),
            high=F.max(delta),
            mean=avg(delta),
            total=F.sum("rank"),
        )
        ranks = comparison_df.drop("before")
        if stats["total"] is None or (
            error := stats["high"] - stats["low"]
        ) <= tolerance * (base - stats["high"]):
            return ranks.select(
                "page_id", (col("rank") / lit(stats["total"])).alias("pagerank")
            )
        if not has_extrapolated and error > prev_error * slowest_decay / 2:
            ranks, has_extrapolated = (
                _extrapolate(start_ranks, ranks, slowest_decay),
                True,
            )
        else:
            # Target the solution that matches the current rank total; converging to another total is slow.
            base -= stats["mean"]
        prev_error = error


def _extrapolate(prev_ranks: DataFrame, ranks: DataFrame, decay: float) -> DataFrame:
    """Cancel the error from closed cycles of pages using its known decay rate (Haveliwala et al., 2003)."""
    joined_df = ranks.join(prev_ranks.withColumnRenamed("rank", "earlier"), "page_id")
    return joined_df.selectExpr(
        "page_id", f"(rank - {decay!r}D * earlier) / {1 - decay!r}D AS rank"
    )


def connected_components(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component_id`` identifying each page's weakly connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each node merges into the
    lowest-ranked node among itself and its neighbours, with a new random ranking in each iteration.
    The graph shrinks by a constant factor each time, so even long chains need few iterations.
    """
    mappings = []
    pairs = edges.selectExpr("source_id AS a", "target_id AS b")
    for iteration in count():
        neighbours = pairs.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        mapping = materialize(
            neighbours.groupBy("node").agg(
                min_by("neighbour", xxhash64(lit(iteration), "neighbour")).alias("into")
            )
        )
        mappings.append(mapping)
        for endpoint in "ab":
            endpoint_mapping = mapping.selectExpr(f"node AS {endpoint}", "into")
            pairs = (
                skewed_join(pairs, endpoint_mapping, endpoint)
                .drop(endpoint)
                .withColumnRenamed("into", endpoint)
            )
        contracted_pairs = (
            pairs.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        pairs, stats = materialize_with_metrics(
            contracted_pairs, remaining=F.count("*")
        )
        if not stats["remaining"]:
            break

    def compose_mappings(acc: DataFrame, prev_mapping: DataFrame) -> DataFrame:
        joined_df = skewed_join(
            prev_mapping,
            acc.selectExpr("node AS into", "into AS onward"),
            "into",
            "left",
        )
        return joined_df.withColumn("into", coalesce("onward", "into")).drop("onward")

    labelled_pages = reduce(
        compose_mappings,
        [*reversed(mappings), pages.withColumn("into", col("page_id"))],
    )
    return labelled_pages.withColumnRenamed("into", "component_id")


def follow_redirects(redirects: DataFrame, pages: DataFrame) -> DataFrame:
    """Resolve ``redirect, target`` chains, returning ``redirect, status, final_page, hops, centre``.

    Uses pointer jumping: each iteration doubles the hops covered by unresolved chains. Any finite chain has a
    suffix that resolves in the next iteration, so once an iteration resolves none, the rest lead into cycles.
    """
    redirect_names = redirects.selectExpr("redirect AS target", "true AS is_open")
    initial = (
        skewed_join(redirects, redirect_names, "target", "left")
        .fillna({"is_open": False})
        .withColumn("hops", lit(1))
    )
    chains, stats = materialize_with_metrics(initial, open=count_if("is_open"))
    prev_open_count = None
    while stats["open"] not in (0, prev_open_count):
        prev_open_count = stats["open"]
        next_hops = chains.selectExpr(
            "redirect AS target", "struct(target, is_open, hops) AS next"
        )
        extended_chains = skewed_join(
            chains.where("is_open"), next_hops, "target"
        ).selectExpr(
            "redirect", "next.target", "next.is_open", "hops + next.hops AS hops"
        )
        chains, stats = materialize_with_metrics(
            chains.where("NOT is_open").unionByName(extended_chains),
            open=count_if("is_open"),
        )

    target_pages = pages.selectExpr("page AS target", "page AS final_page", "centre")
    return skewed_join(chains, target_pages, "target", "left").selectExpr(
        "redirect",
        "CASE WHEN is_open THEN 'cycle' WHEN final_page IS NULL THEN 'broken' ELSE 'resolved' END AS status",
        "final_page",
        "IF(final_page IS NULL, NULL, hops) AS hops",
        "centre",
    )


def propagate_centres(pages: DataFrame, edges: DataFrame) -> DataFrame:
    """Fill missing ``centre`` values breadth-first from the dated pages that each page links to.

    A page is assigned the lower median of its dated targets in the first iteration where it has any, and is
    not updated again. ``round_no`` is that iteration, which equals its distance from a page dated by its own text.
    """
    initial = pages.selectExpr(
        "page_id", "centre", "IF(centre IS NULL, NULL, 0) AS round_no"
    )
    seeds = initial.where("centre IS NOT NULL")
    undated = initial.where("centre IS NULL")
    pending_edges = materialize(
        skewed_join(
            edges.selectExpr("source_id AS page_id", "target_id"),
            undated,
            "page_id",
            "left_semi",
        )
    )
    # Keep all inferred centres in one table of the initially undated pages so the query plan does not grow.
    frontier = seeds
    for round_no in count(1):
        candidates = skewed_join(
            pending_edges,
            frontier.selectExpr("page_id AS target_id", "centre AS offer"),
            "target_id",
        )
        updated = undated.join(
            lower_median(candidates, "page_id", "offer"), "page_id", "left"
        ).selectExpr(
            "page_id",
            "coalesce(centre, offer) AS centre",
            f"coalesce(round_no, IF(offer IS NULL, NULL, {round_no})) AS round_no",
        )
        is_new = col("round_no") == round_no
        undated, stats = materialize_with_metrics(
            updated, new=count_if(is_new), left=count_if(isnull("centre"))
        )
        if not stats["new"] or not stats["left"]:
            return pages.drop("centre").join(seeds.unionByName(undated), "page_id")
        frontier = undated.where(is_new)
