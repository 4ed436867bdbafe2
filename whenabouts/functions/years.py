"""Arithmetic on signed years: eras, peaks, periods and hits. Negative years are BC, and year 0 is valid."""

from __future__ import annotations

import math
from decimal import Decimal
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    call_function,
    col,
    exists,
    flatten,
    get,
    greatest,
    lit,
    pmod,
    size,
    struct,
    transform,
    when,
)

from whenabouts.functions.arrays import let
from whenabouts.settings import Percent, exact_ratio


def floor_to(year: Column | str, step: int) -> Column:
    """Round a year down to a multiple of ``step``, so -44 falls in the decade -50."""
    year = col(year) if isinstance(year, str) else year
    return year - pmod(year, lit(step))


def to_decade(year: Column | str) -> Column:
    return floor_to(year, 10)


def to_century(year: Column | str) -> Column:
    return floor_to(year, 100)


def era_name(is_bc: Column) -> Column:
    return when(is_bc, "BC").otherwise("AD")


def era_sign(era: Column) -> Column:
    return when(era == "BC", -1).otherwise(1)


def percent_to_fraction(ratio_pct: Column | Percent) -> Column:
    """Convert a percentage to a ``(numerator, denominator)`` struct. A column must hold integer percentages."""
    if isinstance(ratio_pct, Column):
        numerator, denominator = ratio_pct, lit(100)
    else:
        # Use decimals for large terms to avoid overflow when multiplying by a count.
        terms = exact_ratio(ratio_pct).as_integer_ratio()
        numerator, denominator = (
            lit(term if term < 10**6 else Decimal(term)) for term in terms
        )
    return struct(numerator.alias("numerator"), denominator.alias("denominator"))


def voted_era(bc_mentions: Column, other_mentions: Column, ratio: Column) -> Column:
    """Return BC if the BC mention count is positive and at least ``ratio`` times the other count, otherwise AD.

    ``ratio`` is a struct as returned by ``percent_to_fraction``.
    """
    return era_name(
        (bc_mentions > 0)
        & (bc_mentions * ratio["denominator"] >= other_mentions * ratio["numerator"])
    )


def score_scale(radius: int) -> int:
    """Return a mention's weight at distance 0, chosen so that every ``scale / (distance + 1)`` is an integer.

    Integer scores make ties exact and independent of the order in which mentions are summed.
    """
    return math.lcm(*range(1, radius + 2))


@cache
def peak_of(year_counts: str, radius: int) -> Column:
    """Return ``(peak_score, peak_years)`` for an array of ``(year, n)`` counts sorted by ascending year.

    The weights decay so steeply that a year with no mentions never reaches the maximum score, so
    only mentioned years are scored, each from its few neighbours in the array. The exception is
    radius 1, where the year between two mentions ties with them.
    """

    def find_peak(counts: Column) -> Column:
        def score_year(entry: Column, idx: Column) -> Column:
            def add_weighted_count(acc: Column, neighbour: Column) -> Column:
                distance = F.abs(neighbour["year"] - entry["year"])
                weight = call_function("div", lit(score_scale(radius)), distance + 1)
                return when(
                    distance <= radius, acc + neighbour["n"] * weight
                ).otherwise(acc)

            neighbours = F.slice(
                counts, greatest(idx + (1 - radius), lit(1)), 2 * radius + 1
            )
            return aggregate(neighbours, lit(0).cast("bigint"), add_weighted_count)

        def select_peak(scores: Column) -> Column:
            return let(
                array_max(scores),
                lambda max_score: struct(
                    max_score.alias("peak_score"),
                    F.filter(
                        counts["year"], lambda _, idx: scores[idx] == max_score
                    ).alias("peak_years"),
                ),
            )

        return let(transform(counts, score_year), select_peak)

    counts = col(year_counts)
    return (
        let(_fill_single_gaps(counts), find_peak) if radius == 1 else find_peak(counts)
    )


def _fill_single_gaps(counts: Column) -> Column:
    def fill_gap_after(entry: Column, idx: Column) -> Column:
        gap = entry.withField("year", entry["year"] + 1).withField(
            "n", lit(0).cast("bigint")
        )
        has_gap = get(counts, idx + 1)["year"] == entry["year"] + 2
        return when(has_gap, array(entry, gap)).otherwise(array(entry))

    return flatten(transform(counts, fill_gap_after))


def floor_div(dividend: Column, divisor: Column) -> Column:
    """Perform exact floor division; ``div`` alone truncates towards zero."""
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def mean_peak_year(peak_years: Column, sign: Column) -> Column:
    """Return the floored mean of the signed peak years, or null if there are none."""
    sum_type = "decimal(30, 0)"
    total = aggregate(
        peak_years,
        lit(0).cast(sum_type),
        lambda acc, year: (acc + year * sign).cast(sum_type),
    )
    peak_count = size(peak_years)
    return when(peak_count == 1, peak_years[0] * sign).when(
        peak_count > 1, floor_div(total, peak_count)
    )


def any_within(years: Column | str, centre: Column, distance: Column | int) -> Column:
    """Check whether any of ``years`` is at most ``distance`` from ``centre``. Return null if either is null."""
    return exists(years, lambda year: F.abs(year - centre) <= distance)


def any_bc(years: Column | str) -> Column:
    return array_min(years) < 0


def nearest_year(years: Column | str, centre: Column) -> Column:
    """Return the year closest to ``centre``. Ties go to the earlier year."""
    candidates = transform(
        years, lambda year: struct(F.abs(year - centre), year.alias("year"))
    )
    return array_min(candidates)["year"]
