"""Connected components for graphs where most edges already point to their component's minimum id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from whenabouts.partitioning import skewed_join
from whenabouts.sources.scratch import materialize_with_metrics


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each document to the minimum id in its connected component.

    Each input edge points from a ``doc_id`` to a smaller ``component_id``. The minimum id itself gets no
    output row. Each iteration runs a large-star and a small-star step (Kiveris et al., 2014), so a chain
    of n documents converges in about log n iterations, and high-degree nodes are only ever aggregated
    or joined. ``edges`` is read several times and should be materialized.
    """
    while True:
        parents = (
            edges.groupBy("doc_id")
            .agg(F.min("component_id").alias("onward"))
            .toDF("component_id", "onward")
        )
        large_star = skewed_join(edges, parents, "component_id", "left").selectExpr(
            "doc_id",
            "coalesce(onward, component_id) AS target",
            "onward IS NOT NULL AS moved",
        )
        min_targets = large_star.groupBy("doc_id").agg(
            F.min("target").alias("component_id")
        )
        small_star = skewed_join(large_star, min_targets, "doc_id").selectExpr(
            "IF(target = component_id, doc_id, target) AS doc_id",
            "component_id",
            "moved OR target != component_id AS moved",
        )
        distinct_edges = small_star.groupBy("doc_id", "component_id").agg(
            F.max("moved").alias("moved")
        )
        materialized, metrics = materialize_with_metrics(
            distinct_edges, moved=count_if("moved")
        )
        edges = materialized.drop("moved")
        if not metrics["moved"]:
            return edges
