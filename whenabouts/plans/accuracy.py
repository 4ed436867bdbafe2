"""Queries for dating accuracy and error analysis."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count, count_if, expr

from whenabouts.functions.years import to_century, era_name
from whenabouts.jobs.evaluate import EvaluationReport, evaluate
from whenabouts.operators import evaluation
from whenabouts.operators.dating import assign_periods
from whenabouts.operators.ordered import exact_quantiles, look_back, with_range_blocks
from whenabouts.plans.corpus import Corpus
from whenabouts.settings import DEFAULTS, Settings


def evaluate_dating(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how often the period contains a ground-truth year, overall and for articles labelled BC."""
    corpus = Corpus(spark, data_dir, settings)
    report = evaluate(corpus.store_labelled(), corpus.scratch("report"), settings)
    return report.read().select(
        expr("ratio_pct / 100 AS ratio"), *evaluation.METRIC_COLUMNS
    )


def append_evaluation_reports(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    *,
    ratio_pcts: Sequence[int] = (20, 50, 20),
) -> DataFrame:
    """Run one evaluation per BC ratio and return the report history."""
    corpus = Corpus(spark, data_dir, settings)
    labelled = corpus.store_labelled()
    report_dir = corpus.scratch("report")
    for ratio_pct in ratio_pcts:
        evaluate(labelled, report_dir, replace(settings, bc_ratio_pct=ratio_pct))
    return (
        EvaluationReport(spark, report_dir)
        .read()
        .select(col("ratio_pct").cast("int"), "entry_no", *evaluation.METRIC_COLUMNS)
    )


def computed_vs_truth(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each labelled article's period with its nearest ground-truth year and flag hits."""
    return evaluation.with_error(Corpus(spark, data_dir, settings).judged()).select(
        "article_id",
        "title",
        "period_start",
        "period_end",
        "hit",
        "is_bc",
        "nearest_truth_year",
        "error",
    )


def sample_bc_misses(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return up to 100 incorrectly dated articles that have a BC ground-truth year."""
    return evaluation.bc_misses(Corpus(spark, data_dir, settings).judged())


def era_confusion(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the confusion matrix of true and predicted era. ``mirrored`` counts sign-only errors."""
    evaluated = Corpus(spark, data_dir, settings).judged()
    confusion_counts = evaluated.groupBy(
        era_name(evaluated.is_bc).alias("truth_era"), evaluated.era.alias("voted_era")
    ).agg(
        count("*").alias("articles"),
        count_if("hit").alias("correct"),
        count_if(~evaluated.hit & evaluation.near_truth(-evaluated.centre)).alias(
            "mirrored"
        ),
    )
    return evaluation.fill_missing_combinations(
        confusion_counts, truth_era=["AD", "BC"], voted_era=["AD", "BC"]
    ).withColumn(
        "share",
        expr("try_divide(articles, sum(articles) OVER (PARTITION BY truth_era))"),
    )


def accuracy_by_century(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute dating coverage and accuracy by century of the earliest ground-truth year."""
    return (
        evaluation.flag_hits(
            assign_periods(Corpus(spark, data_dir, settings).labelled(), settings)
        )
        .groupBy(to_century(array_min("truth.year")).alias("century"))
        .agg(
            expr("count(*) AS labelled"),
            expr("count(centre) AS dated"),
            expr("count_if(hit) AS correct"),
        )
        .selectExpr(
            "*",
            "dated / labelled AS coverage",
            "try_divide(correct, dated) AS accuracy",
        )
    )


def dating_error_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact quantiles of the absolute error between the centre and the nearest ground-truth year."""
    errors = evaluation.with_error(
        Corpus(spark, data_dir, settings).judged()
    ).selectExpr(
        "explode(array('all', IF(is_bc, 'bc', 'ad'))) AS slice",
        "abs(error) AS abs_error",
    )
    quantiles = exact_quantiles(
        errors, "slice", "abs_error", [25, 50, 75, 90, 95, 99, 100]
    )
    return quantiles.withColumnRenamed("size", "articles")


def accuracy_by_min_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute accuracy and coverage at each minimum peak score threshold."""
    by_score = (
        Corpus(spark, data_dir, settings).judged().groupBy(expr("-peak_score AS rank"))
    )
    score_counts = with_range_blocks(
        by_score.agg(count("*").alias("articles"), count_if("hit").alias("hits")),
        "rank",
    )
    running_totals = {"articles_above": col("articles"), "hits_above": col("hits")}
    return (
        look_back(
            score_counts, by=[], blocks=["block"], order=["rank"], totals=running_totals
        )
        .selectExpr(
            "-rank AS min_score",
            "articles + articles_above AS kept",
            "hits + hits_above AS correct",
        )
        .withColumn("accuracy", expr("correct / kept"))
        .withColumn(
            "coverage", col("kept") / score_counts.agg(F.sum("articles")).scalar()
        )
    )


def bootstrap_accuracy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute 95 percent bootstrap confidence intervals for overall and BC accuracy."""
    evaluated = Corpus(spark, data_dir, settings).judged()
    slices = evaluated.selectExpr(
        "explode(IF(is_bc, array('all', 'bc'), array('all'))) AS slice", "hit"
    )
    return evaluation.bootstrap_intervals(slices, "slice")
