"""Tests that sharding produces exact shard sizes and a uniformly random shuffle."""

from __future__ import annotations

from collections import Counter
from itertools import permutations
from math import comb

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_corpus,
    documents,
    with_conflicting_columns,
)
from tests.support import to_multiset, physical_plan
from whenabouts.llm import sharding
from whenabouts.llm.sharding import (
    communication_matrix,
    draw_hypergeometric,
    shuffle_into_shards,
)


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)

    observed = Counter(draw_hypergeometric(6, 4, 7, rng) for _ in range(10_000))

    assert set(observed) == {3, 4, 5, 6}
    for n_successes, count in observed.items():
        assert count / 10_000 == pytest.approx(
            comb(6, n_successes) * comb(4, 7 - n_successes) / comb(10, 7), abs=0.015
        )


def test_draws_support_more_than_a_billion_rows():
    rng = np.random.default_rng(0)

    draws = np.array(
        [draw_hypergeometric(10**10, 3 * 10**10, 40_000, rng) for _ in range(2000)]
    )

    assert draws.mean() == pytest.approx(10_000, abs=8)
    assert draws.var() == pytest.approx(7500, rel=0.1)


def test_matrix_matches_row_and_column_totals():
    matrix = communication_matrix(
        [1000, 0, 3, 97], [367, 367, 366], np.random.default_rng(0)
    )

    assert matrix.min() >= 0
    assert (matrix.sum(axis=1).tolist(), matrix.sum(axis=0).tolist()) == (
        [1000, 0, 3, 97],
        [367, 367, 366],
    )


def test_matrix_distribution_matches_uniform_permutations():
    rng = np.random.default_rng(0)
    sources = (0, 0, 1, 2, 2)
    assignments = [
        Counter(zip(sources, targets, strict=True))
        for targets in permutations((0, 0, 1, 1, 2))
    ]
    expected = Counter(
        tuple(assignment[cell] for cell in np.ndindex(3, 3))
        for assignment in assignments
    )

    observed = Counter(
        tuple(communication_matrix([2, 1, 2], [2, 2, 1], rng).flat) for _ in range(5000)
    )

    assert observed.keys() == expected.keys()
    assert all(
        abs(observed[matrix] / 5000 - count / len(assignments)) < 0.02
        for matrix, count in expected.items()
    )


def test_max_size_matrix_matches_totals_for_billions_of_rows():
    matrix = communication_matrix(
        [2**16] * 2**16, [2**27] * 32, np.random.default_rng(0)
    )

    assert set(matrix.sum(axis=1)) == {2**16} and set(matrix.sum(axis=0)) == {2**27}
    assert matrix.var() == pytest.approx(2**11 * 31 / 32, rel=0.01)


@pytest.mark.parametrize("n_shards", [1, 7, 500])
def test_assigns_each_row_a_unique_slot_in_balanced_shards(
    spark, monkeypatch, n_shards
):
    monkeypatch.setattr(sharding, "MAX_MATRIX_CELLS", 1000)
    rows = make_edge_case_corpus() + [(1, "a third of all rows")] * 80

    result = shuffle_into_shards(
        documents(spark, rows).repartition(5, "doc_id"), n_shards
    )

    assert to_multiset(result.select("doc_id", "text")) == to_multiset(rows)
    assert to_multiset(result.select("shard", "slot")) == to_multiset(
        (n % n_shards, n // n_shards) for n in range(len(rows))
    )
    assert not any(
        operator in physical_plan(result)
        for operator in ("Python", "Arrow", "ExistingRDD")
    )


def test_output_position_is_independent_of_input_position(spark):
    df = spark.range(8000, numPartitions=4)

    shuffled_rows = shuffle_into_shards(df, 4, seed=1).collect()

    cell_counts = Counter(
        (row.id // 1000, row.shard, row.slot // 500) for row in shuffled_rows
    )
    chi_square = sum((observed - 62.5) ** 2 / 62.5 for observed in cell_counts.values())
    assert len(cell_counts) == 128 and 60 < chi_square < 160
    assert (
        to_multiset(shuffle_into_shards(df, 4, seed=1))
        == to_multiset(shuffled_rows)
        != to_multiset(shuffle_into_shards(df, 4, seed=2))
    )


def test_handles_empty_input_and_conflicting_columns(spark):
    conflicting_df = with_conflicting_columns(
        documents(spark, [(1, "a"), (2, None)]), "shard", "Slot"
    )

    assert shuffle_into_shards(documents(spark, []), 3).count() == 0
    assert_extra_columns_preserved(
        shuffle_into_shards(conflicting_df, 3), ["doc_id", "text"], ["shard", "slot"]
    )


@pytest.mark.parametrize("n_shards", [33, 101, 5_000_000])
def test_large_shard_counts_preserve_exact_sizes_and_source_partitions(
    spark, monkeypatch, n_shards
):
    matrix_shapes = []

    def spy_on_communication_matrix(sent, received, random):
        matrix_shapes.append((len(sent), len(received)))
        return communication_matrix(sent, received, random)

    monkeypatch.setattr(sharding, "communication_matrix", spy_on_communication_matrix)
    result = shuffle_into_shards(spark.range(1000, numPartitions=6), n_shards).collect()

    assert sorted(row.id for row in result) == list(range(1000))
    assert sorted((row.slot, row.shard) for row in result) == [
        divmod(i, n_shards) for i in range(1000)
    ]
    assert matrix_shapes == [(6, sharding.MAX_TARGETS)]
