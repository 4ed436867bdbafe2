"""Compute dating accuracy for all BC ratio thresholds at once.

An article is classified as BC at every threshold up to its own ratio of BC mentions to other
mentions. Each article is therefore evaluated only twice, as BC and as AD, and cumulative sums in
descending ratio order give the metrics for every threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from whenabouts.functions.years import any_bc, any_within, mean_peak_year
from whenabouts.operators.dating import with_peak
from whenabouts.operators.ordered import look_back, with_range_blocks
from whenabouts.sources.scratch import materialize, materialize_with_metrics
from whenabouts.sources.tables import create_parameter_grid

# Euclid's algorithm terminates within 92 steps on 64-bit integers.
GCD_EXPR = """aggregate(sequence(1, 92), array(bc_mentions, other_mentions),
                             (pair, step) -> IF(pair[1] = 0, pair, array(pair[1], pair[0] % pair[1])))[0]"""
# Metrics that change when articles are reclassified as BC.
GAINS = ("voted_bc", "correct", "bc_correct")


def accuracy_at_ratio_breakpoints(
    labelled: DataFrame, radius: int, extra_ratios: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute metrics for dated, labelled articles at each article's own ratio and at ``extra_ratios``.

    ``extra_ratios`` must be reduced fractions. A denominator of 0 represents infinity. ``is_best``
    flags the lowest ratio with the most hits.
    """
    bc_hit, ad_hit = (
        any_within("truth.year", mean_peak_year(col("peak_years"), lit(sign)), radius)
        for sign in (-1, 1)
    )
    evaluated = with_peak(labelled, radius).withColumns(
        {"as_bc": bc_hit, "as_ad": ad_hit, "is_bc": any_bc("truth.year")}
    )
    outcome_counts, ad_baseline = materialize_with_metrics(
        evaluated.groupBy(
            "bc_mentions", "other_mentions", "as_bc", "as_ad", "is_bc"
        ).count(),
        total=expr("zeroifnull(sum(count))"),
        correct=expr("zeroifnull(sum(count * int(as_ad)))"),
        bc_total=expr("zeroifnull(sum(count * int(is_bc)))"),
        bc_correct=expr("zeroifnull(sum(count * int(is_bc AND as_ad)))"),
    )
    deltas = outcome_counts.where("bc_mentions > 0").selectExpr(
        f"bc_mentions div {GCD_EXPR} AS numerator",
        f"other_mentions div {GCD_EXPR} AS denominator",
        "count AS voted_bc",
        "count * (int(as_bc) - int(as_ad)) AS correct",
        "count * (int(as_bc) - int(as_ad)) * int(is_bc) AS bc_correct",
    )
    extra_rows = create_parameter_grid(
        labelled.sparkSession, terms=map(list, extra_ratios)
    ).selectExpr(
        "terms[0] AS numerator",
        "terms[1] AS denominator",
        *(f"0L AS {name}" for name in GAINS),
    )
    ratios = (
        deltas.unionByName(extra_rows)
        .groupBy("numerator", "denominator")
        .agg(*(F.sum(n).alias(n) for n in GAINS))
    )

    running_totals = {f"{name}_above": col(name) for name in GAINS}
    partitioned = with_range_blocks(_with_sort_key(ratios), "value")
    cumulative = look_back(
        partitioned,
        by=[],
        blocks=["block"],
        order=["value"],
        totals=running_totals,
        descending=True,
    )
    metric_exprs = {
        name: lit(count).cast("bigint") for name, count in ad_baseline.items()
    }
    metric_exprs |= {
        name: col(name) + col(f"{name}_above") + ad_baseline.get(name, 0)
        for name in GAINS
    }
    metrics = materialize(cumulative.withColumns(metric_exprs))
    best_sort_key = metrics.selectExpr(
        "min_by(value, struct(-correct, value))"
    ).scalar()
    return metrics.select(
        *"numerator denominator voted_bc bc_correct bc_total total correct".split(),
        try_divide("correct", "total").alias("accuracy"),
        (col("value") == best_sort_key).alias("is_best"),
    )


def _with_sort_key(ratios: DataFrame) -> DataFrame:
    """Add the fraction's sort key, ``value``: its integer part and two fractional digits in base 2 ** 62."""
    first_dividend = f"CAST(numerator % denominator AS DECIMAL(19, 0)) * {2**62}BD"
    second_dividend = (
        f"CAST({first_dividend} % denominator AS DECIMAL(19, 0)) * {2**62}BD"
    )
    digits = ", ".join(
        f"({dividend}) div denominator"
        for dividend in ("numerator", first_dividend, second_dividend)
    )
    return ratios.withColumn(
        "value", expr(f"IF(denominator = 0, array({2**63 - 1}L), array({digits}))")
    )
