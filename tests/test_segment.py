"""Tests for segmenting a dump into cleaned articles."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import desc, size

from tests.support import TITLE, to_multiset, make_dump, session_options
from whenabouts import Settings
from whenabouts.operators import articles, segment
from whenabouts.operators.dating import dated_articles
from whenabouts.plans.articles import clean_articles
from whenabouts.sources.tables import read_dump

A, B = f"{TITLE} A", f"{TITLE} B"
CASES = {
    "preamble": (["x", A, "a", B], [[A, "a"], [B]]),
    "marker-in-mid-line": ([A, f"see {B}"], [[A, f"see {B}"]]),
    "line-above-heading-goes": ([A, "a", "b", "== References ==", "c"], [[A, "a"]]),
    "unreadable-line-is-a-line": (
        [A, None, "b", None, "== References =="],
        [[A, "", "b"]],
    ),
    "title-line-stays": ([A, "==References=", B, "b"], [[A], [B, "b"]]),
    "first-heading-counts": (
        [A, "a", "b", "=References=", "c", "d", "=References="],
        [[A, "a"]],
    ),
    "other-headings": (
        [A, "=references=", "=External links="],
        [[A, "=references=", "=External links="]],
    ),
    "heading-in-preamble": (["== References ==", A, "a"], [[A, "a"]]),
    "redirect": ([A, "a", "see #REDIRECT"], []),
    "lower-case-redirect": ([A, "#redirect"], [[A, "#redirect"]]),
    "redirect-in-references": (
        [A, "#REDIRECT", "== References ==", "#REDIRECT"],
        [[A]],
    ),
    "equal-articles": ([A, A], [[A], [A]]),
    "no-title": (["x", "y"], []),
}
EXPECTED = to_multiset(
    (name, lines) for name, case in CASES.items() for lines in case[1]
)


@pytest.mark.parametrize("lines_per_block", [1, 2, 2**segment.BLOCK_BITS])
def test_cleaning_rules_are_independent_of_block_boundaries(spark, lines_per_block):
    dump_df = make_dump(
        spark,
        {name: case[0] for name, case in CASES.items()},
        2**segment.BLOCK_BITS // lines_per_block,
    )

    cleaned_df = articles.clean_articles(dump_df.union(dump_df)).select(
        "shard", "lines"
    )

    assert to_multiset(cleaned_df) == EXPECTED


def test_title_marker_is_matched_literally(spark):
    dump_df = make_dump(spark, {"s": ["(.*) One", "text", "(ab) no title"]})

    cleaned_df = articles.clean_articles(dump_df, Settings(title_marker="(.*)"))

    assert to_multiset(cleaned_df.select("title", size("lines"))) == to_multiset(
        [("One", 3)]
    )


def test_results_are_independent_of_row_order_and_partitioning(spark, odd):
    shuffled_df = (
        read_dump(spark, odd.data_dir).repartition(7).sortWithinPartitions(desc("line"))
    )

    centres_df = dated_articles(shuffled_df).select("article_id", "centre")

    assert to_multiset(centres_df) == to_multiset(
        odd.rows("dated_articles", "article_id, centre")
    )


def test_code_paths_for_many_blocks_and_duplicates_produce_same_articles(
    spark, odd, monkeypatch
):
    monkeypatch.setattr(segment, "MAX_SORTED_ROWS", 1)
    cases_df = make_dump(
        spark,
        {name: case[0] for name, case in CASES.items()},
        id_step=2**segment.BLOCK_BITS,
    )

    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert to_multiset(
            articles.clean_articles(read_dump(spark, odd.data_dir))
        ) == to_multiset(odd.rows("clean_articles"))
        assert (
            to_multiset(articles.clean_articles(cases_df).select("shard", "lines"))
            == EXPECTED
        )


def test_shard_subset_matches_filtered_full_result(spark, odd):
    expected = odd["clean_articles"].filter("shard IN ('007', 'odd')").fetchall()

    assert to_multiset(
        clean_articles(spark, odd.data_dir, shards=["007", "odd"])
    ) == to_multiset(expected)
