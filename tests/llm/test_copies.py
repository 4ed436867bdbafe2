"""Test that heavily duplicated rows do not cause task skew and that every duplicate gets the correct result."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    lit,
    monotonically_increasing_id,
    to_json,
    xxhash64,
)

from tests.llm.corpora import documents, apply_random_edits, random_text
from tests.support import to_multiset
from whenabouts.llm import jaccard_join, passages
from whenabouts.llm.census import Blocks
from whenabouts.llm.copies import MAX_COPIES, apply_deduplicated
from whenabouts.llm.jaccard_join import similar_pairs, similarity_components
from whenabouts.llm.passages import Limits
from whenabouts.llm.queries import standard_encoding
from whenabouts.llm.substring_dedup import remove_repeated_words
from whenabouts.llm.suffix_dedup import remove_repeated_bytes, find_repeat_occurrences
from whenabouts.llm.token_files import read_token_files, write_token_files

RANDOM = random.Random(4)
SHARED = random_text(RANDOM, 120)
LONE = random_text(RANDOM, 30)
# Number of occurrences of each row.
COPIES = Counter(
    {
        (1, SHARED): 1,
        (2, apply_random_edits(RANDOM, SHARED, 1)): 30_000,
        (2, random_text(RANDOM, 30)): 1,
        (3, LONE): 1000,
        (4, f"{LONE} and more"): 2,
        (None, None): 1000,
        (None, ""): 20,
        (None, SHARED): 20,
    }
)


@pytest.fixture
def block_rows(monkeypatch) -> list[int]:
    """Record the row count of every block created during the test."""
    counts = []

    def spy_blocks(*args, **kwargs) -> Blocks:
        blocks = Blocks(*args, **kwargs)
        counts.extend(
            row["count"] for row in blocks.rows.groupBy("block").count().collect()
        )
        return blocks

    for module in (jaccard_join, passages):
        monkeypatch.setattr(module, "Blocks", spy_blocks)
    return counts


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_duplicates_match_single_row_result_and_preserve_their_columns(
    spark, block_rows, remove
):
    def remove_and_count(rows):
        extra_columns = {
            "before": xxhash64("text"),
            "copy_of": monotonically_increasing_id(),
            "void": lit(None),
        }
        result = remove(documents(spark, rows).withColumns(extra_columns)).withColumn(
            "removed", to_json("removed")
        )
        return (
            result.groupBy(result.drop("copy_of").columns)
            .agg(count("*"), count_distinct("copy_of"))
            .collect()
        )

    distinct_result = remove_and_count(COPIES)
    duplicated_result = remove_and_count(COPIES.elements())

    assert to_multiset(row[:-2] for row in duplicated_result) == to_multiset(
        row[:-2] for row in distinct_result
    )
    assert to_multiset(
        (row.doc_id, *row[-2:]) for row in duplicated_result
    ) == to_multiset((doc_id, n, n) for (doc_id, _), n in COPIES.items())
    assert any(row.doc_id == 2 and row.removed != "[]" for row in duplicated_result)
    assert max(block_rows) <= len(COPIES) + MAX_COPIES


def test_duplicates_are_assigned_to_components_without_comparison(spark, block_rows):
    docs = documents(spark, COPIES.elements())

    components = similarity_components(docs)
    pairs, exact_duplicates = similar_pairs(docs)

    expected = {(1, 1): 1, (2, 1): 30_001, (3, 3): 1000, (4, 3): 2, (None, None): 1040}
    assert components.columns == ["doc_id", "n_shingles", "component_id"]
    assert to_multiset(components.drop("n_shingles")) == expected
    assert components.where("n_shingles = 0").count() == 1020
    assert (
        to_multiset(pairs.drop("jaccard")) == to_multiset([(1, 2), (3, 4)])
        and exact_duplicates.isEmpty()
    )
    assert max(block_rows) <= len(COPIES) + MAX_COPIES


def test_repeat_group_includes_duplicates_across_blocks(spark, block_rows):
    groups = find_repeat_occurrences(
        documents(spark, [(7, LONE)] * 2000 + [(8, "other")]),
        limits=Limits(block_bytes=100_000),
    )

    occurrences = to_multiset(groups.select("doc_id", "start", "length"))

    assert set(occurrences.values()) == {2000}
    covered = {
        (doc_id, offset)
        for doc_id, start, length in occurrences
        for offset in range(start, start + length)
    }
    assert covered == {(7, offset) for offset in range(len(LONE.encode()))}
    assert max(block_rows) < 2000 / 3


def test_all_duplicates_are_written_to_balanced_token_files(spark, tmp_path):
    docs = documents(spark, [(9, "last"), *[(5, LONE)] * 3000, (1, "first")])

    write_token_files(docs, standard_encoding(), str(tmp_path), part_bytes=200_000)

    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.doc_id for row in stored] == [1, *[5] * 3000, 9]
    assert (
        spark.read.parquet(f"{tmp_path}/manifest").agg(F.max("n_documents")).first()[0]
        < 3000 / 3
    )


def test_input_with_few_duplicates_passes_through_unchanged(spark):
    docs = documents(spark, [(1, "a")] * MAX_COPIES + [(None, None)])

    assert apply_deduplicated(docs, lambda df: df) is docs
