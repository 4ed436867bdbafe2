"""Hand-computed expected results on small synthetic articles, covering ties and nulls for each query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from tests.support import TITLE, to_multiset, make_date_triple, write_tables
from whenabouts.plans.catalog import find_queries

FIRST, SECOND, THIRD = (datetime(2017, 3, day, tzinfo=UTC) for day in (1, 2, 3))

# Each title maps to (lines, ground truth years). An article's ID is 100 times its index in the corpus.
EVALUATION_ARTICLES = {
    "Tie": (["in 1900 in 1920"], [1910]),
    "Near": (["in 1500"], [1507]),
    "Ides": (["44 BC he fell in 44 in 44 in 44 in 44"], [-44]),
    "Mirror": (["in 300"], [-300]),
    "Blank": (["no date"], [1000]),
}
SENSITIVITY_ARTICLES = {
    "Spring": (["April 1800"], [1800]),
    "Cited": (["in 1600", "", "== References ==", "in 2010 in 2010"], [1600]),
    "Mixed": (["5 BC then in 70 in 70"], []),
    "Born": (["(B. 1820) b 1820, b.  1820 b. 01820 b. 18200 b. 1820s"], [-1825]),
}
EVIDENCE_ARTICLES = {
    "Peaks": (["in 1900 in 1900 in 1910 in 1950 in 1930"], [-5, 0, 0, 20, 25, 30]),
    "Lines": (["in 1900", "in 1901 in 1901", "in 1902 in 1902"], [1900, 1910]),
    "Tie": (["in 1900 in 1920"], []),
}
LINKED_ARTICLES = {
    "Hub": (
        [
            "in 300 [[A|old]] [[B|old|x]] [[C|]] [[D| ]] [[Undated]] [[Alias#top|old]] [[Nowhere|old]]"
        ],
        [],
    ),
    "A": (["310 BC it was [[Hub]] [[A| old ]]"], []),
    "B": (["290 BC it was"], []),
    "C": (["in 1900"], []),
    "D": (["in 1950"], []),
    "Undated": (["no date"], []),
    "Alias": (["#REDIRECT [[A]]"], []),
}
EXPORTS = [
    (FIRST, "in 1945"),
    (FIRST, "no date"),
    (SECOND, "none again"),
    (THIRD, "in 1941"),
    (None, "in 1000"),
]

CASES = {
    # Ides has one BC mention to four others, so it is correct up to 25 percent. Ties go to the lowest ratio.
    "sweep_bc_ratio": (
        EVALUATION_ARTICLES,
        [(pct, 1, 2, 0.5, 4, 2, 0.5, pct == 0) for pct in range(0, 26, 5)]
        + [(pct, 0, 2, 0.0, 4, 1, 0.25, False) for pct in range(30, 101, 5)],
    ),
    "evaluate_fractional_ratios": (
        EVALUATION_ARTICLES,
        [(1, denom, 1, 1, 2, 4, 2, 0.5, denom == 8) for denom in (8, 5, 4)]
        + [(1, 0, 0, 0, 2, 4, 1, 0.25, False)],
    ),
    "sweep_radius": (
        EVALUATION_ARTICLES,
        [(radius, 4, 2, 2, 0.5) for radius in (0, 1, 2, 3, 5)]
        + [(radius, 4, 3, 2, 0.75) for radius in (7, 10, 15, 20)],
    ),
    # The folds are Tie 0, Near 1, Ides 0, Mirror 2. Ties go to the lowest ratio and radius.
    "cross_validate_settings": (
        EVALUATION_ARTICLES,
        [(0, 10, 2, 0, 2, 2, 1.0), (1, 10, 2, 2, 1, 0, 0.0), (2, 10, 2, 2, 1, 0, 0.0)]
        + [(3, 10, 2, 2, 0, 0, None), (4, 10, 2, 2, 0, 0, None)],
    ),
    # The forward kernel peaks five years late, so Near becomes a hit and Tie and Ides are hits on the boundary.
    "compare_kernels": (
        EVALUATION_ARTICLES,
        [("centre", 4, 2, 0.5, 0), ("flat", 4, 2, 0.5, 0), ("forward", 4, 3, 0.75, 4)],
    ),
    "compare_dating_baselines": (
        EVALUATION_ARTICLES,
        [
            ("peak", 5, 4, 2, 0.5),
            ("first", 5, 4, 1, 0.25),
            ("median", 5, 4, 1, 0.25),
            ("token", 5, 4, 0, 0.0),
        ],
    ),
    "pattern_precision": (
        EVALUATION_ARTICLES,
        [(1, 1, 1, 1, 1, 1.0), (7, 8, 4, 8, 5, 0.625)]
        + [(no, 0, 0, 0, 0, None) for no in (2, 3, 4, 5, 6, 8, 9, 10, 11)],
    ),
    "pattern_ablation": (
        EVALUATION_ARTICLES,
        [
            (1, 4, 1, 0.25, -1),
            (7, 1, 1, 1.0, -1),
            *((no, 4, 2, 0.5, 0) for no in (0, 2, 3, 4, 5, 6, 8, 9, 10, 11)),
        ],
    ),
    "era_confusion": (
        EVALUATION_ARTICLES,
        [("AD", "AD", 2, 1, 0, 1.0), ("AD", "BC", 0, 0, 0, 0.0)]
        + [("BC", "AD", 1, 0, 1, 0.5), ("BC", "BC", 1, 1, 0, 0.5)],
    ),
    "accuracy_by_min_score": (
        EVALUATION_ARTICLES,
        [(300, 1, 1, 1.0, 0.25), (60, 4, 2, 0.5, 1.0)],
    ),
    "full_month_list_changes": (
        SENSITIVITY_ARTICLES,
        [(0, "Spring", None, 1800, None, True)],
    ),
    "reference_cut_changes": (
        SENSITIVITY_ARTICLES,
        [(100, "Cited", 1600, 2010, True, False)],
    ),
    "own_era_changes": (SENSITIVITY_ARTICLES, [(200, "Mixed", -70, 70, None, None)]),
    # "b. 18200" matches a pattern as 1820 because patterns need no word boundary, but it does not match as a cue.
    "candidate_pattern_yield": (
        SENSITIVITY_ARTICLES,
        [("born", 2, 1, 1, 2, 2), ("bare", 6, 2, 2, 6, 6)]
        + [
            (name, 0, 0, 0, 0, 0)
            for name in ("range", "by", "of", "circa", "died", "after", "before")
        ],
    ),
    "discover_date_cues": (
        SENSITIVITY_ARTICLES,
        [
            ("april", 1, 1, 1, 1, 1.0),
            ("in", 3, 2, 1, 1, 1.0),
            ("b.", 2, 1, 2, 2, 1.0),
            ("b", 1, 1, 1, 1, 1.0),
        ],
    ),
    "top_periods_per_article": (
        EVIDENCE_ARTICLES,
        [
            (0, 1, 1895, 1905, 120),
            (0, 2, 1925, 1935, 60),
            (0, 3, 1945, 1955, 60),
            (100, 1, 1896, 1906, 210),
        ]
        + [(200, 1, 1895, 1905, 60), (200, 2, 1915, 1925, 60)],
    ),
    "period_evidence_lines": (
        EVIDENCE_ARTICLES,
        [
            (0, "Peaks", 1, "in 1900 in 1900 in 1910 in 1950 in 1930", 2),
            (100, "Lines", 2, "in 1901 in 1901", 2),
        ],
    ),
    "truth_year_conflicts": (EVIDENCE_ARTICLES, [("Peaks", 6, 5, -5, 30, 3, -5, True)]),
    "suspect_periods_by_links": (LINKED_ARTICLES, [("Hub", 300, 4, -290, True)]),
    "link_display_names": (
        LINKED_ARTICLES,
        [
            ("old", "A", 3, 2, 0.75, -310),
            ("old", "B", 1, 1, 0.25, -290),
            ("C", "C", 1, 1, 1.0, 1900),
        ]
        + [("Undated", "Undated", 1, 1, 1.0, None), ("Hub", "Hub", 1, 1, 1.0, 300)],
    ),
    "decade_history": (
        EVALUATION_ARTICLES,
        [
            ("T", 1, "dated", 1940, 1, FIRST, FIRST),
            ("T", 2, "undated", None, 2, FIRST, THIRD),
        ]
        + [("T", 3, "dated", 1940, 1, THIRD, None)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Run the cases concurrently, since query planning dominates the runtime on small tables."""

    def run_case(name, tmp_dir):
        articles = CASES[name][0].items()
        lines = [
            (100 * article_idx + line_no, "s", "s-1", line)
            for article_idx, (title, (text, _)) in enumerate(articles)
            for line_no, line in enumerate([f"{TITLE} {title}", *text])
        ]
        dates = [
            (title, f"{'-' * (year < 0)}{abs(year):04}-01-01")
            for title, (_, years) in articles
            for year in years
        ]
        triples = [("t", make_date_triple(*title_date)) for title_date in dates]
        chunks = [
            (idx, timestamp, f"{TITLE} T\n{text}")
            for idx, (timestamp, text) in enumerate(EXPORTS)
        ]
        data_dir = write_tables(
            tmp_dir, dump_lines=lines, infobox_triples=triples, dump_chunks=chunks
        )
        return to_multiset(find_queries()[name](spark, data_dir))

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp("worked"))
        for name in CASES
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == to_multiset(CASES[name][1])
