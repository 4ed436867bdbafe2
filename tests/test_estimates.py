"""Tests that sketches, samples and confidence intervals stay within their stated error bounds."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate

import pytest

from tests.support import to_multiset, table
from whenabouts.operators.evaluation import bootstrap_intervals
from whenabouts.plans import accuracy, exports, timeline


def test_titles_per_decade(spark, odd):
    titles = dict(odd.rows("clean_articles", "article_id, title"))
    titles_by_decade = defaultdict(list)
    for article_id, year in odd.rows("usable_mentions", "article_id, signed_year"):
        titles_by_decade[year // 10 * 10].append(titles[article_id])

    result = timeline.estimate_titles_per_decade(spark, odd.data_dir).collect()

    assert {row.decade: row.mentions for row in result} == {
        decade: len(group) for decade, group in titles_by_decade.items()
    }
    for row in result:
        assert row.approx_titles == pytest.approx(
            len(set(titles_by_decade[row.decade])), rel=0.03
        )


def test_year_quantiles(spark, sample):
    years_by_pattern = defaultdict(list)
    for pattern_no, year in sorted(
        sample.rows("usable_mentions", "pattern_no, signed_year")
    ):
        years_by_pattern[pattern_no].append(year)

    result = timeline.estimate_mention_year_quantiles(spark, sample.data_dir).collect()

    assert len(result) == 7 * len(years_by_pattern)
    for row in result:
        years = years_by_pattern[row.pattern_no]
        min_rank = bisect_left(years, row.approx_year) + 1
        max_rank = bisect_right(years, row.approx_year)
        tolerance = 0.001 * len(years) + 1
        assert row.mentions == len(years)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance <= row.pct * len(years) / 100 <= max_rank + tolerance
        )


def test_frequent_link_targets(spark, sample):
    exact_counts = Counter(
        target for (target,) in sample.rows("extract_links", "target")
    )
    total = exact_counts.total()

    result = exports.approx_frequent_link_targets(spark, sample.data_dir).collect()

    assert {row.target for row in result} >= {
        target for target, links in exact_counts.items() if links >= 0.002 * total
    }
    for row in result:
        assert row.total_links == total
        assert exact_counts[row.target] >= 0.001 * total
        assert abs(row.approx_links - exact_counts[row.target]) <= 0.0003 * total


def test_bootstrap_intervals_match_binomial_quantiles(spark):
    def binomial_quantile(total, correct, probability):
        weights = (
            math.comb(total, k) * correct**k * (total - correct) ** (total - k)
            for k in range(total + 1)
        )
        return (
            bisect_left(list(accumulate(weights)), probability * total**total) / total
        )

    cases = [(1, 0), (1, 1), (2, 1), (9, 9), (30, 1), (500, 499), (1000, 640)]
    rows = [
        (case_id, i < correct)
        for case_id, (total, correct) in enumerate(cases)
        for i in range(total)
    ]

    result_df = bootstrap_intervals(table(spark, rows, "no int, hit boolean"), "no")

    assert to_multiset(result_df) == to_multiset(
        (
            case_id,
            n,
            hits / n,
            binomial_quantile(n, hits, Fraction(1, 40)),
            binomial_quantile(n, hits, Fraction(39, 40)),
        )
        for case_id, (n, hits) in enumerate(cases)
    )


def test_bootstrap_slices_match_evaluation(spark, odd):
    ((total, overall_accuracy, bc_total, bc_accuracy),) = odd.rows(
        "evaluate_dating", "total, accuracy, bc_total, bc_accuracy"
    )

    result = accuracy.bootstrap_accuracy(spark, odd.data_dir).collect()

    assert to_multiset(row[:3] for row in result) == to_multiset(
        [("all", total, overall_accuracy), ("bc", bc_total, bc_accuracy)]
    )
    assert all(row.ci_low <= row.accuracy <= row.ci_high for row in result)


def test_stratified_sample_has_exact_sizes_and_is_deterministic_per_seed(spark, sample):
    articles = sample.rows(
        "dated_articles", "article_id, century, title, centre - 5, centre + 5"
    )
    century_sizes = Counter(article[1] for article in articles)

    sampled_rows, same_seed_rows, other_seed_rows = (
        timeline.sample_articles_by_century(spark, sample.data_dir, seed=seed).collect()
        for seed in (0, 0, 1)
    )

    assert to_multiset(row[:5] for row in sampled_rows) <= to_multiset(articles)
    assert Counter(row.century for row in sampled_rows) == {
        century: min(size, 20) for century, size in century_sizes.items()
    }
    assert sum(row.weight for row in sampled_rows) == pytest.approx(len(articles))
    assert (
        to_multiset(sampled_rows)
        == to_multiset(same_seed_rows)
        != to_multiset(other_seed_rows)
    )
