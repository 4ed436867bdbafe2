"""Cluster articles by the distribution of their mentions across centuries.

This is k-means on sparse rows. Outlier years make the number of centuries unbounded, so centroids
are joined as a table instead of broadcast as dense vectors. Clusters are initialised from the most
frequent dominant centuries, which needs no random seed, and iterations never increase the clustering cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, desc, expr, inline, lit, when

from whenabouts.functions.years import to_century
from whenabouts.operators.dating import explode_signed_years
from whenabouts.partitioning import skewed_join
from whenabouts.sources.scratch import materialize, materialize_with_metrics


def cluster_articles(
    tallies: DataFrame, n_clusters: int = 12, tolerance: float = 0.01
) -> DataFrame:
    """Return ``article_id, cluster_id, distance``, where ``distance`` is the squared distance to the centroid.

    Converges when the fraction of articles closer to another cluster's centroid is at most ``tolerance``.
    Articles with identical century shares form one weighted point (``shape_id``), so they get the same cluster.
    """
    articles = materialize(_century_shares(tallies))
    points = materialize(
        articles.groupBy("shares").agg(
            F.min("article_id").alias("shape_id"), count("*").alias("articles")
        )
    )
    assignments = _initialise_clusters(points, n_clusters)
    while True:
        distances, metrics = materialize_with_metrics(
            _with_distances(assignments, n_clusters),
            total=expr("coalesce(sum(articles), 0)"),
            unsettled=expr(
                "coalesce(sum(IF(nearest_id = cluster_id, 0, articles)), 0)"
            ),
        )
        if metrics["unsettled"] <= tolerance * metrics["total"]:
            return skewed_join(articles, distances, "shares").select(
                "article_id", "cluster_id", "distance"
            )
        assignments = distances.selectExpr(*points.columns, "nearest_id AS cluster_id")


def _century_shares(tallies: DataFrame) -> DataFrame:
    return (
        explode_signed_years(tallies)
        .groupBy("article_id", "shard", to_century("year").alias("century"))
        .agg(F.sum("n").alias("n"))
        .groupBy("article_id", "shard")
        .agg(
            expr("sum(n) AS total"),
            expr("sort_array(collect_list(struct(century, n))) AS counts"),
        )
        .selectExpr(
            "article_id",
            "transform(counts, c -> struct(c.century, c.n / total AS share)) AS shares",
        )
    )


def _initialise_clusters(points: DataFrame, n_clusters: int) -> DataFrame:
    """Create one cluster for each of the most frequent dominant centuries, and a final one for all other points."""
    dominant_century = expr(
        "array_min(transform(shares, s -> struct(-s.share, s.century AS century))).century"
    )
    ranked = (
        points.groupBy(dominant_century.alias("century"))
        .agg(F.sum("articles").alias("n"))
        .orderBy(desc("n"), "century")
    )
    top_centuries = [row.century for row in ranked.take(n_clusters - 1)]
    cases = (
        when(dominant_century == century, cluster_id)
        for cluster_id, century in enumerate(top_centuries)
    )
    return points.withColumn("cluster_id", coalesce(*cases, lit(n_clusters - 1)))


def _with_distances(assignments: DataFrame, n_clusters: int) -> DataFrame:
    """Add each point's squared ``distance`` to its assigned centroid, and its nearest cluster as ``nearest_id``."""
    cluster_ids = range(n_clusters)
    entries = assignments.select("shape_id", "articles", "cluster_id", inline("shares"))
    # Shares sum to 1, so a cluster's total mass across centuries is its size, and mass / size is its centroid.
    mass_exprs = [
        expr(
            f"sum(IF(cluster_id = {cluster_id}, articles * share, 0)) AS mass_{cluster_id}"
        )
        for cluster_id in cluster_ids
    ]
    century_masses, metrics = materialize_with_metrics(
        entries.groupBy("century").agg(*mass_exprs),
        sizes=array([F.sum(f"mass_{cluster_id}") for cluster_id in cluster_ids]),
        squares=array(
            [
                expr(f"sum(mass_{cluster_id} * mass_{cluster_id})")
                for cluster_id in cluster_ids
            ]
        ),
    )

    def squared_distance_to(cluster_id: int) -> Column:
        """Compute |x - mean|^2 as |x|^2 - 2 dot(x, mean) + |mean|^2, which needs only the point's non-zero centuries."""
        size = metrics["sizes"][cluster_id]
        sum_squares = metrics["squares"][cluster_id]
        if not size:
            return lit(None).cast("double")
        return expr(
            f"greatest(sum(share * (share - 2 * mass_{cluster_id} / {size!r}D)) + {sum_squares / size**2!r}D, 0)"
        )

    by_point = skewed_join(entries, century_masses, "century").groupBy("shape_id")
    centroid_distances = by_point.agg(
        array([squared_distance_to(cluster_id) for cluster_id in cluster_ids]).alias(
            "to_means"
        )
    )
    return assignments.join(centroid_distances, "shape_id").selectExpr(
        *assignments.columns,
        "to_means[cluster_id] AS distance",
        """IF(to_means[cluster_id] - array_min(to_means) < 1e-12, cluster_id,
              CAST(array_position(to_means, array_min(to_means)) - 1 AS INT)) AS nearest_id""",
    )
