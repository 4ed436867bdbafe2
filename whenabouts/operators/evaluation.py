"""Evaluate predicted periods against ground-truth years."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, exp, expr, transform
from pyspark.sql.types import LongType

from whenabouts.functions.years import any_bc, any_within, nearest_year
from whenabouts.operators.truth import with_truth_years
from whenabouts.sources.tables import create_parameter_grid

METRIC_COLUMNS = [
    "bc_correct",
    "bc_total",
    "bc_accuracy",
    "total",
    "correct",
    "accuracy",
]

# Maximum distance from a ground-truth year that counts as correct in studies that vary the radius.
TOLERANCE = 5


def near_truth(year: Column | str) -> Column:
    """Check whether a ground-truth year is within ``TOLERANCE`` of ``year``; null if either is missing."""
    return any_within(
        "truth.year", col(year) if isinstance(year, str) else year, TOLERANCE
    )


def near_unsigned_truth(year: str) -> Column:
    """Apply the ``near_truth`` check, ignoring the era of the ground-truth years."""
    return any_within(
        transform("truth.year", lambda true_year: F.abs(true_year)),
        col(year),
        TOLERANCE,
    )


def flag_hits(labelled_df: DataFrame) -> DataFrame:
    """Add ``hit`` (a ground-truth year is in the period) and ``is_bc`` (a ground-truth year is negative)."""
    is_hit = exists(
        "truth.year", lambda year: year.between(col("period_start"), col("period_end"))
    )
    return labelled_df.withColumns({"hit": is_hit, "is_bc": any_bc("truth.year")})


def with_error(labelled_df: DataFrame) -> DataFrame:
    """Add ``nearest_truth_year`` and ``error``, the centre minus that year."""
    nearest_df = labelled_df.withColumn(
        "nearest_truth_year", nearest_year("truth.year", col("centre"))
    )
    return nearest_df.withColumn("error", expr("centre - nearest_truth_year"))


def compute_accuracy_metrics(evaluated_df: DataFrame, *by: str) -> DataFrame:
    """Compute hit counts and accuracy in one pass, overall and for articles with BC ground truth."""
    return evaluated_df.groupBy(*by).agg(
        expr("count_if(is_bc AND hit) AS bc_correct"),
        expr("count_if(is_bc) AS bc_total"),
        expr("try_divide(count_if(is_bc AND hit), count_if(is_bc)) AS bc_accuracy"),
        expr("count(*) AS total"),
        expr("count_if(hit) AS correct"),
        expr("try_divide(count_if(hit), count(*)) AS accuracy"),
    )


def bc_misses(evaluated_df: DataFrame, limit: int = 100) -> DataFrame:
    """Return the first ``limit`` misdated articles with BC ground truth, ordered by title, for manual review."""
    misses = (
        evaluated_df.where("is_bc AND NOT hit")
        .orderBy("title", "article_id")
        .limit(limit)
    )
    return with_truth_years(misses).select(
        "article_id", "title", "period_start", "period_end", "truth_years"
    )


def bootstrap_intervals(
    evaluated_df: DataFrame, by: str, confidence_level: float = 0.95
) -> DataFrame:
    """Compute ``total, accuracy`` and the percentile bootstrap interval ``ci_low, ci_high`` per group.

    The hit count of a resample follows a binomial distribution, so its quantiles are computed directly
    instead of simulated. Counts beyond eight standard deviations have negligible probability and are
    skipped, so the cost scales with the square root of the group size.
    """
    group_window = Window.partitionBy(by)
    tail_prob = (1 - confidence_level) / 2
    cumulative_window = group_window.orderBy("hits")
    hit_counts = (
        evaluated_df.groupBy(by)
        .agg(expr("count(*) AS total"), expr("count_if(hit) AS correct"))
        .withColumn("accuracy", expr("correct / total"))
        .withColumn("reach", expr("ceil(8 * sqrt(correct * (1 - accuracy)))"))
        .withColumn(
            "hits",
            expr(
                "explode(sequence(greatest(correct - reach, 0), least(correct + reach, total)))"
            ),
        )
    )
    log_pmf_ratio = expr(
        "coalesce(ln(try_divide((total - hits + 1) * accuracy, hits * (1 - accuracy))), 0)"
    )
    return (
        hit_counts.withColumn(
            "weight", exp(F.sum(log_pmf_ratio).over(cumulative_window))
        )
        .withColumn(
            "chance",
            F.sum("weight").over(cumulative_window)
            / F.sum("weight").over(group_window),
        )
        .groupBy(by, "total", "accuracy")
        .agg(
            expr(f"min(IF(chance >= {tail_prob}, hits / total, NULL)) AS ci_low"),
            expr(f"min(IF(chance >= {1 - tail_prob}, hits / total, NULL)) AS ci_high"),
        )
    )


def fill_missing_combinations(report: DataFrame, **params: Iterable) -> DataFrame:
    """Ensure the report has a row for every combination of ``params``, filling missing counts with 0."""
    count_cols = [field.name for field in report.schema if field.dataType == LongType()]
    return (
        create_parameter_grid(report.sparkSession, **params)
        .join(report, list(params), "left")
        .fillna(0, subset=count_cols)
    )
