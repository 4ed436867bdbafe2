"""Learn the weight of each date pattern's mentions in the year scores.

The hit count is a step function of the weights, so they are tuned by discrete search rather than fitted.
Each search stage evaluates a batch of weightings in one pass over the training articles.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, from_json, lit, posexplode

from whenabouts.functions.mentions import mention_year
from whenabouts.functions.patterns import PATTERN_NUMBERS
from whenabouts.learning.holdout import with_holdout
from whenabouts.operators.dating import (
    aggregate_clean_mentions,
    with_era,
    with_peak,
    with_period,
)
from whenabouts.operators.evaluation import flag_hits
from whenabouts.operators.mentions import explode_mentions, mention_lines
from whenabouts.operators.truth import join_truth
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.scratch import materialize

Weights = tuple[int, ...]

WEIGHT_LEVELS = (1, 30, 60, 100)
UNIFORM_WEIGHTS: Weights = (WEIGHT_LEVELS[-1],) * len(PATTERN_NUMBERS)


def build_pattern_features(
    dump: DataFrame, truth_counts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the labelled, dated articles with ``sources``: their mention counts by year and pattern."""
    lines = materialize(mention_lines(dump, settings))
    sources = (
        explode_mentions(lines, settings)
        .groupBy(
            "article_id",
            "shard",
            mention_year(col("mention")).alias("year"),
            "pattern_no",
        )
        .agg(count("*").alias("n"))
        .where("year IS NOT NULL")
        .groupBy("article_id", "shard", "year")
        .agg(expr("collect_list(struct(pattern_no, n)) AS patterns"))
        .groupBy("article_id", "shard")
        .agg(expr("sort_array(collect_list(struct(year, patterns))) AS sources"))
    )
    articles = with_era(aggregate_clean_mentions(lines), settings.bc_ratio_pct).join(
        sources, ["article_id", "shard"]
    )
    labelled = with_holdout(join_truth(articles, truth_counts))
    return materialize(
        labelled.select("article_id", "held_out", "era", "truth", "sources")
    )


def learn_weights(articles: DataFrame, radius: int) -> Weights:
    """Return the evaluated weighting with the most training hits. Ties go to the one evaluated first."""
    training = articles.where("NOT held_out")
    hit_counts: dict[Weights, int] = {}

    def run_stage(weightings: Sequence[Weights]) -> Weights:
        if pending := [
            weights
            for weights in dict.fromkeys(weightings)
            if weights not in hit_counts
        ]:
            hits = dict(
                evaluate_weightings(training, pending, radius)
                .groupBy("trial")
                .agg(count_if("hit"))
                .collect()
            )
            hit_counts.update(
                {weights: hits.get(trial, 0) for trial, weights in enumerate(pending)}
            )
        return max(hit_counts, key=hit_counts.get)

    indices = range(len(UNIFORM_WEIGHTS))
    baseline = run_stage(
        [
            UNIFORM_WEIGHTS,
            *(
                _replace_weight(UNIFORM_WEIGHTS, (idx, WEIGHT_LEVELS[0]))
                for idx in indices
            ),
        ]
    )
    run_stage(
        [
            _replace_weight(baseline, (idx, level))
            for idx in indices
            for level in WEIGHT_LEVELS
        ]
    )

    def gain(change: tuple[int, int]) -> int:
        return hit_counts[_replace_weight(baseline, change)] - hit_counts[baseline]

    best_changes = (
        max(((idx, level) for level in WEIGHT_LEVELS), key=gain) for idx in indices
    )
    improvements = sorted(
        (change for change in best_changes if gain(change) > 0), key=gain, reverse=True
    )
    return run_stage(list(accumulate(improvements, _replace_weight, initial=baseline)))


def evaluate_weightings(
    articles: DataFrame, weightings: Sequence[Weights], radius: int
) -> DataFrame:
    """Return one row per article and weighting, with the weighting's zero-based ``trial`` index and a ``hit`` flag."""
    trials = posexplode(
        from_json(lit(json.dumps(weightings)), "array<array<int>>")
    ).alias("trial", "weights")
    weighted_counts = expr(
        """transform(sources, s -> struct(
               s.year AS year,
               aggregate(s.patterns, 0L, (total, p) -> total + p.n * weights[p.pattern_no - 1]) AS n))"""
    )
    tallies = articles.select("*", trials).withColumn("year_counts", weighted_counts)
    return flag_hits(with_period(with_peak(tallies, radius), radius))


def _replace_weight(weights: Weights, change: tuple[int, int]) -> Weights:
    idx, level = change
    return (*weights[:idx], level, *weights[idx + 1 :])
