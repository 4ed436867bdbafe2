"""Tests for era classification, peak detection and period assignment."""

from __future__ import annotations

import math
import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit

from tests.support import to_multiset, table
from whenabouts import Settings
from whenabouts.functions.years import to_decade
from whenabouts.operators import dating
from whenabouts.settings import MAX_RADIUS


def make_tallies(spark, year_lists):
    rows = [
        (row_id, [f"May {year}" for year in years])
        for row_id, years in enumerate(year_lists)
    ]
    return dating.with_mention_counts(
        table(spark, rows, "id int, mentions array<string>"), col("mentions")
    )


def weight(distance: int, radius: int) -> Fraction:
    return Fraction(int(abs(distance) <= radius), abs(distance) + 1)


def reference_centre(years: list[int], radius: int) -> int:
    """Compute the centre by brute force, scoring every year in the span with exact fractions."""
    span = range(min(years) - radius, max(years) + radius + 1)
    scores = [
        sum(weight(candidate - year, radius) for year in years) for candidate in span
    ]
    max_score = max(scores)
    peak_years = [
        candidate
        for candidate, score in zip(span, scores, strict=True)
        if score == max_score
    ]
    return math.floor(Fraction(sum(peak_years), len(peak_years)))


def test_era_vote(spark):
    cases = [
        (0, 0, "AD"),
        (0, 3, "AD"),
        (2, 0, "BC"),
        (1, 5, "BC"),
        (1, 6, "AD"),
        (7, 35, "BC"),
    ]
    counts_df = table(
        spark, [case[:2] for case in cases], "bc_mentions bigint, other_mentions bigint"
    )

    assert to_multiset(dating.with_era(counts_df, 20)) == to_multiset(cases)
    assert [row.era for row in dating.with_era(counts_df, 0).collect()] == [
        "AD",
        "AD",
        "BC",
        "BC",
        "BC",
        "BC",
    ]


def test_periods_and_decades(spark):
    cases = [
        ([1945], "AD", (1940, 1950, 1940)),
        ([1900, 2000], "AD", (1945, 1955, 1950)),
        ([1990, 1991], "AD", (1985, 1995, 1990)),
        ([44, 45], "BC", (-50, -40, -50)),
        ([1900, 1900, 1950, 1951, 1952], "AD", (1920, 1930, 1920)),
        ([44, 1999, 1999], "BC", (-2004, -1994, -2000)),
        ([3], "AD", (-2, 8, 0)),
        ([3], "BC", (-8, 2, -10)),
        ([1953, 1952, 1951, 1950], "AD", (1946, 1956, 1950)),
        ([], "AD", (None, None, None)),
        ([10**15], "AD", (None, None, None)),
    ]
    year_lists, eras, expected = map(list, zip(*cases, strict=True))
    counts_df = make_tallies(spark, year_lists).withColumn("era", lit(eras)[col("id")])

    dated_df = dating.with_period(dating.with_peak(counts_df, 5), 5)

    assert (
        dated_df.select("period_start", "period_end", to_decade("centre")).collect()
        == expected
    )


def test_sum_of_large_tied_years_does_not_overflow(spark):
    years = [10**15 - 1 - 100 * step for step in range(10_000)]

    assert dating.assign_periods(make_tallies(spark, [years])).first().centre == sum(
        years
    ) // len(years)


def test_centres_match_brute_force_across_radii_and_eras(spark):
    rng = random.Random(1)
    year_lists = [
        rng.choices(range(1, rng.choice([4, 12, 45])), k=rng.randint(1, 9))
        for _ in range(150)
    ]
    radii = [0, 1, 2, 3, 5, 10, MAX_RADIUS]
    counts_df = make_tallies(spark, year_lists).withColumn(
        "era", explode(lit(["AD", "BC"]))
    )
    dated_df = dating.with_period(
        dating.with_peaks_at_radii(counts_df, radii), col("radius")
    )

    assert to_multiset(dated_df.select("id", "era", "radius", "centre")) == to_multiset(
        (row_id, era, radius, reference_centre([sign * year for year in years], radius))
        for row_id, years in enumerate(year_lists)
        for era, sign in (("AD", 1), ("BC", -1))
        for radius in radii
    )


@pytest.mark.parametrize("radius", range(2, MAX_RADIUS + 1))
def test_unmentioned_year_never_has_max_score(radius):
    """Prove that an unmentioned year cannot be a peak, using a certificate checked in exact arithmetic.

    The certificate is a set of coefficients for the neighbouring years that sum to less than 1. Any
    mention adds at least as much to the weighted sum of their scores as to the unmentioned year's
    score, so at least one neighbour must score higher.
    """
    offsets = [offset for offset in range(-radius, radius + 1) if offset]
    weight_matrix = [
        [weight(mention - year, radius) for year in offsets] for mention in offsets
    ]
    target_weights = [weight(mention, radius) for mention in offsets]
    approx_coeffs = np.linalg.solve(
        np.array(weight_matrix, dtype=float), np.array(target_weights, dtype=float)
    )
    coeffs = [
        Fraction(math.ceil(max(coeff, 0) * 10_000) + 1, 10_000)
        for coeff in approx_coeffs
    ]

    assert sum(coeffs) < 1
    for row, target_weight in zip(weight_matrix, target_weights, strict=True):
        assert (
            sum(coeff * value for coeff, value in zip(coeffs, row, strict=True))
            >= target_weight
        )


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.integers(1, 60), min_size=1), min_size=10),
    st.integers(1, 10**12),
)
def test_period_shifts_with_years_and_ignores_order(spark, year_lists, shift):
    shifted = [[year + shift for year in reversed(years)] for years in year_lists]
    centres = [
        row.centre
        for row in dating.assign_periods(
            make_tallies(spark, year_lists + shifted)
        ).collect()
    ]

    assert [centre + shift for centre in centres[: len(shifted)]] == centres[
        len(shifted) :
    ]


@pytest.mark.parametrize(
    "bad",
    [
        {"radius": -1},
        {"radius": 21},
        {"bc_ratio_pct": -1},
        {"title_marker": ""},
        {"months": ()},
        {"months": ("a|b",)},
    ],
)
def test_rejects_invalid_settings(bad):
    with pytest.raises(ValueError):
        Settings(**bad)


def test_high_precision_ratios_are_compared_exactly(spark):
    schema = "bc_mentions bigint, other_mentions bigint, year_counts array<struct<year: bigint, n: bigint>>"
    one_third_ratio_df = table(spark, [(10**9, 3 * 10**9, [(44, 1)])], schema)

    dated_df = dating.assign_periods_at_ratios(
        one_third_ratio_df, [33, Fraction(100, 3), 33.333333333333336], radius=5
    )

    assert [row.era for row in dated_df.collect()] == ["BC", "BC", "AD"]
