"""Supervised and unsupervised learning queries over the dated corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from whenabouts.functions.years import era_name
from whenabouts.learning import pattern_weights
from whenabouts.learning.centuries import fit_century_model
from whenabouts.learning.clusters import cluster_articles
from whenabouts.learning.confidence import (
    build_article_features,
    fit_era_model,
    fit_hit_model,
)
from whenabouts.learning.neighbours import GUARANTEE, find_nearest_timelines
from whenabouts.learning.topics import topic_weights
from whenabouts.plans.corpus import Corpus
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.tables import read_dump


def predict_era(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the probability that each dated article's era is BC, as an alternative to the BC ratio rule."""
    corpus = Corpus(spark, data_dir, settings)
    features = build_article_features(corpus.dump, corpus.truth_counts(), settings)
    scored = fit_era_model(features, corpus.scratch("era-model")).withColumnRenamed(
        "probability", "bc_probability"
    )
    predicted_era = era_name(scored.bc_probability >= 0.5).alias("predicted_era")
    return scored.select(
        "article_id", "held_out", "is_bc", "bc_probability", predicted_era
    )


def predict_hit_probability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the probability that each period is correct, so that users can filter by confidence."""
    corpus = Corpus(spark, data_dir, settings)
    features = build_article_features(corpus.dump, corpus.truth_counts(), settings)
    scored = fit_hit_model(features, corpus.scratch("hit-model"))
    return scored.selectExpr(
        "article_id", "held_out", "hit", "probability AS hit_probability"
    )


def predict_century_from_words(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the century of each cleaned article using only word features."""
    corpus = Corpus(spark, data_dir, settings)
    return fit_century_model(
        corpus.dump, corpus.truth_counts(), corpus.scratch("century-model"), settings
    )


def fit_pattern_weights(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a weight for each pattern and report training and test hits for the baseline and learned weights."""
    corpus = Corpus(spark, data_dir, settings)
    features = pattern_weights.build_pattern_features(
        corpus.dump, corpus.truth_counts(), settings
    )
    weights = pattern_weights.learn_weights(features, settings.radius)
    hit_counts = pattern_weights.evaluate_weightings(
        features, [pattern_weights.UNIFORM_WEIGHTS, weights], settings.radius
    ).selectExpr(
        "count_if(hit AND trial = 0 AND NOT held_out) AS train_baseline",
        "count_if(hit AND trial = 0 AND held_out) AS test_baseline",
        "count_if(hit AND trial = 1 AND NOT held_out) AS train_correct",
        "count_if(hit AND trial = 1 AND held_out) AS test_correct",
    )
    per_pattern = hit_counts.select(
        posexplode(lit(list(weights))).alias("at", "weight"), "*"
    )
    return per_pattern.selectExpr("at + 1 AS pattern_no", "weight", *hit_counts.columns)


def similar_timelines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    guarantee: float = GUARANTEE,
) -> DataFrame:
    """Return up to five nearest neighbours for each dated article, by similarity of the years they mention.

    The match at each rank has at least ``guarantee`` times the optimal similarity, so 1 makes the search exact.
    """
    return find_nearest_timelines(
        Corpus(spark, data_dir, settings).voted(), settings.radius, guarantee=guarantee
    )


def cluster_timelines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group articles into up to twelve clusters by the distribution of their mentions across centuries."""
    return cluster_articles(Corpus(spark, data_dir, settings).voted())


def compute_topics_by_century(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a topic model on the article text and return each topic's weight per century."""
    return topic_weights(read_dump(spark, data_dir), settings)
