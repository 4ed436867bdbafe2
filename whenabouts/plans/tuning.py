"""Scoring experiments: ratio and radius tuning, plus kernel and baseline comparisons.

Each experiment extracts mentions once and evaluates all its settings on the same mention counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    try_divide,
)

from whenabouts.functions.mentions import mention_year
from whenabouts.functions.text import FOLDS, title_fold
from whenabouts.functions.tokens import extract_token_years
from whenabouts.functions.years import era_sign
from whenabouts.operators import dating
from whenabouts.operators.evaluation import (
    compute_accuracy_metrics,
    flag_hits,
    fill_missing_combinations,
    near_truth,
)
from whenabouts.operators.mentions import explode_mentions
from whenabouts.operators.ordered import lower_median, top_per_group
from whenabouts.operators.ratios import accuracy_at_ratio_breakpoints
from whenabouts.operators.truth import join_truth
from whenabouts.partitioning import skewed_join
from whenabouts.plans.corpus import Corpus
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.scratch import materialize

SWEEP_RATIOS = range(0, 101, 5)
# (numerator, denominator) pairs for 12.5 percent, 20 percent and infinity.
BASELINE_RATIOS = [(1, 8), (1, 5), (1, 0)]
SWEEP_RADII = [0, 1, 2, 3, 5, 7, 10, 15, 20]
VALIDATION_RATIOS = [10, 20, 50, 100]
VALIDATION_RADII = [2, 5, 10]


def sweep_bc_ratio(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate accuracy at BC ratios from 0 to 100 percent, flagging the lowest ratio with the most hits."""
    mention_counts_df = dating.drop_undated(
        Corpus(spark, data_dir, settings).labelled()
    )
    evaluated_df = flag_hits(
        dating.assign_periods_at_ratios(
            mention_counts_df, SWEEP_RATIOS, settings.radius
        )
    )
    metrics_df = fill_missing_combinations(
        compute_accuracy_metrics(evaluated_df, "ratio_pct"), ratio_pct=SWEEP_RATIOS
    )
    return metrics_df.withColumn(
        "is_best", expr("row_number() OVER (ORDER BY correct DESC, ratio_pct) = 1")
    )


def evaluate_fractional_ratios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the optimal BC ratio by evaluating accuracy at every ratio where an article's era changes."""
    mention_counts_df = dating.drop_undated(
        Corpus(spark, data_dir, settings).labelled()
    )
    return accuracy_at_ratio_breakpoints(
        mention_counts_df, settings.radius, BASELINE_RATIOS
    )


def sweep_radius(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate accuracy by radius. The ``within_five`` metric is not biased towards wide periods."""
    mention_counts_df = dating.drop_undated(
        Corpus(spark, data_dir, settings).labelled()
    )
    evaluated_df = flag_hits(
        dating.with_period(
            dating.with_peaks_at_radii(mention_counts_df, SWEEP_RADII), col("radius")
        )
    )
    metrics_df = evaluated_df.groupBy("radius").agg(
        count("*").alias("total"),
        count_if("hit").alias("correct"),
        count_if(near_truth("centre")).alias("within_five"),
    )
    return fill_missing_combinations(
        metrics_df.withColumn("accuracy", expr("correct / total")), radius=SWEEP_RADII
    )


def cross_validate_settings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each fold of titles, tune ratio and radius on the other folds and test on the held-out fold."""
    mention_counts_df = dating.drop_undated(
        Corpus(spark, data_dir, settings).labelled()
    )
    peaks_df = dating.with_peaks_at_radii(
        mention_counts_df.withColumn("fold", title_fold("title")), VALIDATION_RADII
    )
    with_era_df = dating.with_era(
        peaks_df.withColumn("ratio_pct", explode(lit(VALIDATION_RATIOS))),
        col("ratio_pct"),
    )
    test_metrics_df = (
        dating.with_period(with_era_df, col("radius"))
        .groupBy("fold", "ratio_pct", "radius")
        .agg(
            count("*").alias("test_total"),
            count_if(near_truth("centre")).alias("test_correct"),
        )
    )
    fold_metrics_df = fill_missing_combinations(
        test_metrics_df,
        fold=range(FOLDS),
        ratio_pct=VALIDATION_RATIOS,
        radius=VALIDATION_RADII,
    ).withColumn(
        "train_correct",
        expr("sum(test_correct) OVER (PARTITION BY ratio_pct, radius) - test_correct"),
    )
    return top_per_group(
        fold_metrics_df, "fold", 1, desc("train_correct"), "ratio_pct", "radius"
    ).selectExpr(
        "fold",
        "ratio_pct",
        "radius",
        "train_correct",
        "test_total",
        "test_correct",
        "try_divide(test_correct, test_total) AS test_accuracy",
    )


def compare_kernels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare centre-weighted, flat and forward-weighted kernels by accuracy and number of changed centres."""
    evaluated_df = Corpus(spark, data_dir, settings).judged()
    articles_df = materialize(
        evaluated_df.selectExpr(
            "article_id", "era", "year_counts", "truth", "centre AS usual_centre"
        )
    )
    kernels = dating.kernels(settings.radius)
    scored_dfs = (
        dating.score_years(articles_df.withColumn("kernel", lit(name)), kernels[name])
        for name in kernels
    )
    metrics_df = (
        dating.peak_centres(reduce(DataFrame.unionByName, scored_dfs))
        .groupBy("kernel")
        .agg(
            count("*").alias("total"),
            count_if(near_truth("centre")).alias("correct"),
            expr("count_if(centre != usual_centre) AS moved"),
        )
        .selectExpr(
            "kernel", "total", "correct", "correct / total AS accuracy", "moved"
        )
    )
    return fill_missing_combinations(metrics_df, kernel=kernels)


def compare_dating_baselines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the weighted peak with the first mention, median mention and most frequent standalone year."""
    corpus = Corpus(spark, data_dir, settings)
    all_lines_df = corpus.mention_lines(tokens=extract_token_years("line"))
    dated_df = dating.assign_periods(
        join_truth(
            dating.aggregate_clean_mentions(all_lines_df), corpus.truth_counts()
        ),
        settings,
    )
    articles_df = materialize(
        dated_df.selectExpr(
            "article_id", "era", "year_counts", "truth", "centre AS peak"
        )
    )
    lines_df = skewed_join(all_lines_df, articles_df, "article_id", "left_semi")
    medians_df = lower_median(
        dating.explode_signed_years(articles_df), "article_id", "year", weight="n"
    )
    methods = ["peak", "first", "median", "token"]
    metrics_df = (
        articles_df.join(
            _get_first_mentioned_years(lines_df, settings), "article_id", "left"
        )
        .join(
            medians_df.selectExpr("article_id", "year AS median"), "article_id", "left"
        )
        .join(_get_most_frequent_years(lines_df), "article_id", "left")
        .withColumn("first", col("first") * era_sign(col("era")))
        .unpivot("truth", methods, "method", "pick")
        .groupBy("method")
        .agg(
            count("*").alias("labelled"),
            count("pick").alias("answered"),
            count_if(near_truth("pick")).alias("correct"),
        )
        .withColumn("accuracy", try_divide("correct", "answered"))
    )
    return fill_missing_combinations(metrics_df, method=methods)


def _get_first_mentioned_years(lines_df: DataFrame, settings: Settings) -> DataFrame:
    return (
        explode_mentions(lines_df, settings)
        .withColumn("year", mention_year(col("mention")))
        .where("year IS NOT NULL")
        .groupBy("article_id")
        .agg(expr("min_by(year, struct(file_name, line_id, place_in_line)) AS first"))
    )


def _get_most_frequent_years(lines_df: DataFrame) -> DataFrame:
    """Return each article's most frequent year token, breaking ties by earliest last occurrence."""
    return (
        lines_df.selectExpr(
            "article_id", "file_name", "line_id", "posexplode(tokens) AS (at, year)"
        )
        .groupBy("article_id", "year")
        .agg(
            expr("count(*) AS n"),
            expr("max(struct(file_name, line_id, at)) AS last_at"),
        )
        .groupBy("article_id")
        .agg(expr("min_by(year, struct(-n, last_at)) AS token"))
    )
