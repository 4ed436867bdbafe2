"""Assign an era and a period to each article from its date mentions.

The input is a table of *mention counts*: one row per article with ``bc_mentions``, ``other_mentions``
and ``year_counts``, a sorted array of ``(year, n)`` for its distinct unsigned years. These rows stay
small regardless of article length, and any ratio or radius can be applied to them without a shuffle.

The era is determined by the share of BC mentions and sets the sign of all years in the article. Each
mention then adds 1 / (distance + 1) to the score of every year within the radius. The centre is the
floored mean of the top-scoring years, and the period extends one radius to either side of it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lit,
    reverse,
    sequence,
    size,
    struct,
    transform,
    when,
)

from whenabouts.functions.arrays import count_years, let
from whenabouts.functions.mentions import is_bc_mention, mention_year
from whenabouts.functions.years import (
    mean_peak_year,
    era_sign,
    peak_of,
    percent_to_fraction,
    score_scale,
    voted_era,
)
from whenabouts.operators.mentions import mention_lines
from whenabouts.settings import DEFAULTS, Percent, Settings

# Maps an offset from a mentioned year to the weight added to the year at that offset.
Kernel = Mapping[int, int] | Mapping[int, float]


def aggregate_mentions(
    lines: DataFrame, *by: str, year: Callable[[Column], Column] = mention_year
) -> DataFrame:
    """Aggregate line-level ``mentions`` into counts, grouped by article and the ``by`` columns.

    Every article gets a row, with ``shard``, ``title`` and ``is_redirect``. Mentions are pre-aggregated
    by year before the shuffle, so only an article's distinct years are collected in a single task.
    """
    mention = col("mention")
    # Append a null mention to preserve the title and redirect flag through the explode, avoiding a join.
    padded = expr(
        "IF(title IS NOT NULL OR has_redirect, array_append(mentions, NULL), mentions)"
    )
    by_year = (
        lines.select(
            "article_id",
            "shard",
            *by,
            "title",
            "has_redirect",
            explode(padded).alias("mention"),
        )
        .withColumns(
            {"title": expr("IF(mention IS NULL, title, NULL)"), "year": year(mention)}
        )
        .groupBy("article_id", "shard", *by, "title", "year")
        .agg(
            expr("count(mention) AS n"),
            count_if(is_bc_mention(mention)).alias("n_bc"),
            expr("bool_or(has_redirect) AS has_redirect"),
        )
    )
    by_article = by_year.repartition("article_id").groupBy("article_id", "shard", *by)
    return by_article.agg(
        expr("max(title) AS title"),
        expr("bool_or(has_redirect) AS is_redirect"),
        expr("sum(n_bc) AS bc_mentions"),
        expr("sum(n - n_bc) AS other_mentions"),
        expr(
            "sort_array(collect_list(IF(year IS NULL, NULL, struct(year, n)))) AS year_counts"
        ),
    )


def aggregate_clean_mentions(lines: DataFrame) -> DataFrame:
    """Apply ``aggregate_mentions`` and filter out redirects."""
    return aggregate_mentions(lines).where("NOT is_redirect").drop("is_redirect")


def tally_parts(parts: DataFrame) -> DataFrame:
    """Aggregate the ``mentions`` in the stored parts of clean articles."""
    return aggregate_clean_mentions(parts.withColumn("has_redirect", lit(False)))


def with_mention_counts(df: DataFrame, mentions: Column) -> DataFrame:
    """Add mention counts without a shuffle. Each row must contain all mentions of its record."""
    mentions_df = _with_struct_fields(df, struct(mentions.alias("_mentions")))
    return _with_struct_fields(mentions_df, _mention_counts_struct("_mentions")).drop(
        "_mentions"
    )


@cache
def _mention_counts_struct(mentions: str) -> Column:
    bc_mentions = size(F.filter(mentions, is_bc_mention)).cast("bigint")
    year_counts = count_years(array_compact(transform(mentions, mention_year)))
    return struct(
        bc_mentions.alias("bc_mentions"),
        (size(mentions) - bc_mentions).alias("other_mentions"),
        transform(year_counts, lambda entry: entry.dropFields("last_at")).alias(
            "year_counts"
        ),
    )


def _with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand an expensive struct into columns. The generator stops filter pushdown from re-evaluating it."""
    return df.select("*", inline(array(struct_col)))


def drop_undated(counts: DataFrame) -> DataFrame:
    return counts.where("size(year_counts) > 0")


def with_era(counts: DataFrame, ratio_pct: Column | Percent) -> DataFrame:
    return counts.withColumn(
        "era",
        voted_era(
            col("bc_mentions"), col("other_mentions"), percent_to_fraction(ratio_pct)
        ),
    )


def article_eras(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return ``article_id, era`` for the clean articles in kept lines. Cheaper than full mention counts."""
    bc_mentions = size(F.filter("mentions", is_bc_mention))
    era_counts = lines.groupBy("article_id").agg(
        F.sum(bc_mentions).alias("bc_mentions"),
        (F.sum(size("mentions")) - F.sum(bc_mentions)).alias("other_mentions"),
        bool_or("has_redirect").alias("is_redirect"),
    )
    return with_era(era_counts.where("NOT is_redirect"), settings.bc_ratio_pct).select(
        "article_id", "era"
    )


def with_peak(counts: DataFrame, radius: int) -> DataFrame:
    """Add ``peak_score`` and the unsigned ``peak_years``. Neither depends on the era."""
    return _with_struct_fields(counts, peak_of("year_counts", radius))


def with_period(peaks: DataFrame, radius: Column | int) -> DataFrame:
    """Add ``centre``, ``period_start`` and ``period_end`` to rows that have an era and a peak."""
    centre = col("centre")
    return peaks.withColumn("centre", _signed_centre()).withColumns(
        {"period_start": centre - radius, "period_end": centre + radius}
    )


@cache
def _signed_centre() -> Column:
    return mean_peak_year(col("peak_years"), era_sign(col("era")))


def assign_periods(counts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add era, peak and period columns. The period is null if no mention has a usable year."""
    return with_period(
        with_era(with_peak(counts, settings.radius), settings.bc_ratio_pct),
        settings.radius,
    )


def assign_periods_at_ratios(
    counts: DataFrame, ratio_pcts: Sequence[Percent], radius: int
) -> DataFrame:
    """Assign a period to each row for every ``ratio_pct``, computing its peak only once."""
    ratios = (
        struct(
            lit(float(pct)).alias("ratio_pct"), percent_to_fraction(pct).alias("ratio")
        )
        for pct in ratio_pcts
    )
    per_ratio = with_peak(counts, radius).select("*", inline(array(*ratios)))
    era = voted_era(col("bc_mentions"), col("other_mentions"), col("ratio"))
    return with_period(per_ratio.withColumn("era", era).drop("ratio"), radius)


def with_peaks_at_radii(counts: DataFrame, radii: Sequence[int]) -> DataFrame:
    """Return one row per input row and ``radius``, with the peak at that radius."""
    peaks = [
        struct(
            lit(radius).alias("radius"), peak_of("year_counts", radius).alias("peak")
        )
        for radius in radii
    ]
    return counts.select("*", inline(array(peaks))).select(
        *counts.columns, "radius", "peak.*"
    )


def date_articles_from_lines(
    lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate kept lines with ``mentions`` into one row per clean article, with a period where possible."""
    return assign_periods(aggregate_clean_mentions(lines), settings)


def articles_with_era(dump: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the mention counts and era of every clean article in a dump."""
    return with_era(
        aggregate_clean_mentions(mention_lines(dump, settings)), settings.bc_ratio_pct
    )


def dated_articles(dump: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the clean articles in a dump that can be assigned a period."""
    return drop_undated(
        date_articles_from_lines(mention_lines(dump, settings), settings)
    )


def explode_signed_years(counts: DataFrame) -> DataFrame:
    """Explode ``year_counts`` into one row per signed ``year`` with its mention count ``n``. Requires ``era``."""
    years = counts.select("*", inline("year_counts")).drop("year_counts")
    return years.withColumn("year", col("year") * era_sign(col("era")))


def kernels(radius: int) -> dict[str, Kernel]:
    """Return three integer kernels for weighting the years around a mention. Dating uses ``centre``."""
    offsets = range(-radius, radius + 1)
    return {
        "centre": {
            offset: score_scale(radius) // (abs(offset) + 1) for offset in offsets
        },
        "flat": {offset: 1 for offset in offsets},
        "forward": {offset: offset + radius for offset in offsets},
    }


def score_years(counts: DataFrame, kernel: Kernel) -> DataFrame:
    """Add ``scores``, a sorted array of ``(year, score)`` for all signed years near a mention. Requires ``era``.

    Scores are computed within each row, so no task has to hold or sort the years of many articles.
    """
    min_offset, max_offset = min(kernel), max(kernel)
    dtype = "double" if isinstance(kernel[min_offset], float) else "bigint"
    weights = lit(
        [kernel.get(offset, 0) for offset in range(min_offset, max_offset + 1)]
    ).cast(f"array<{dtype}>")

    def apply_kernel(year_counts: Column) -> Column:
        def score_uncovered_years(entry: Column, index: Column) -> Column:
            start = greatest(
                entry["year"] + min_offset,
                get(year_counts, index - 1)["year"] + (max_offset + 1),
            )
            candidates = F.slice(year_counts, index + 1, max_offset - min_offset + 1)
            neighbours = F.filter(
                candidates,
                lambda other: other["year"]
                <= entry["year"] + (max_offset - min_offset),
            )
            years = sequence(start, entry["year"] + max_offset)
            return let(
                neighbours,
                lambda mentions: transform(
                    years, lambda year: score_year(year, mentions)
                ),
            )

        return flatten(transform(year_counts, score_uncovered_years))

    def score_year(year: Column, mentions: Column) -> Column:
        def add_weight(acc: Column, entry: Column) -> Column:
            return acc + entry["n"] * coalesce(
                get(weights, (year - entry["year"] - min_offset).cast("int")), zero
            )

        zero = lit(0).cast(dtype)
        return struct(
            year.alias("year"), aggregate(mentions, zero, add_weight).alias("score")
        )

    bc_year_counts = transform(
        reverse("year_counts"), lambda entry: entry.withField("year", -entry["year"])
    )
    signed_year_counts = when(col("era") == "BC", bc_year_counts).otherwise(
        col("year_counts")
    )
    return _with_struct_fields(
        counts, struct(let(signed_year_counts, apply_kernel).alias("scores"))
    )


def peak_centres(scored_df: DataFrame) -> DataFrame:
    """Add ``centre`` and ``peak_score`` from each row's ``scores``. Works with any kernel."""
    peaks = _with_struct_fields(
        scored_df, struct(array_max("scores.score").alias("peak_score"))
    )
    peak_years = expr("filter(scores, entry -> entry.score = peak_score).year")
    return peaks.withColumn(
        "centre", let(peak_years, lambda years: mean_peak_year(years, lit(1)))
    )
