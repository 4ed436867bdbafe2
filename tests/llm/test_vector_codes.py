"""Product quantisation matches a brute-force reference regardless of bounding-box pruning."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import assert_extra_columns_preserved, with_conflicting_columns
from tests.support import to_multiset, physical_plan, list_scratch_tables, table
from whenabouts.llm import vector_codes
from whenabouts.llm.boxed_blocks import BoundingBoxBlocks
from whenabouts.llm.hilbert import hilbert_keys, hilbert_indices
from whenabouts.llm.vector_codes import decode_vectors, encode_vectors, train_codebooks

SCHEMA = "vec_id bigint, embedding array<float>"


def reference_quantisation(rows, n_parts=8, n_entries=16, rounds=6, scale=4096):
    """Compute the codebooks and each valid row's ``vec_id, code, error`` by brute force."""
    rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    padded_dim = -(-max(len(vector) for _, vector in rows) // n_parts) * n_parts
    scaled = [
        [math.floor(scale * x) for x in vector] + [0] * (padded_dim - len(vector))
        for _, vector in rows
    ]
    subvectors = np.array(scaled).reshape(len(rows), n_parts, -1).swapaxes(0, 1)
    codebooks = subvectors[:, :n_entries].copy()
    for iteration in range(rounds + 1):
        distances = ((subvectors[:, :, None] - codebooks[:, None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for subspace, code in product(range(n_parts), range(codebooks.shape[1])):
            if iteration < rounds and len(
                members := subvectors[subspace][codes[subspace] == code]
            ):
                codebooks[subspace, code] = members.sum(axis=0) // len(members)
    errors = distances.min(axis=2).sum(axis=0).tolist()
    return codebooks, list(
        zip(
            [vec_id for vec_id, _ in rows],
            map(bytes, codes.T.tolist()),
            errors,
            strict=True,
        )
    )


def make_edge_case_vectors():
    rng = np.random.default_rng(0)
    vectors = rng.normal(0, 0.2, (900, 16)).astype(np.float32).tolist()
    vectors += (rng.integers(-2, 3, (300, 16)) / 4096).tolist() + [vectors[0]] * 600
    vectors += [
        None,
        [],
        [1.5, -2.25],
        [0.5] * 15 + [None],
        [math.nan] * 16,
        [-math.inf] + [0.0] * 15,
        [-0.0] * 16,
    ]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors, strict=True))
    return [*rows, rows[3], (0, vectors[5]), (None, vectors[7]), (-1, None)]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (8, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))

    indices = hilbert_indices(cells, bits)

    assert sorted(indices) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(indices)], axis=0)).sum(axis=1) == 1).all()


@settings(max_examples=200, deadline=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 4),
    st.sampled_from([1, 3, 1000, 2**28]),
    st.integers(1, 9),
)
def test_pruning_preserves_nearest_centroids_and_ties(
    seed, dimensions, max_abs, block_size
):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-max_abs, max_abs + 1, (count, dimensions)) for count in (60, 7)
    )
    points = points[np.argsort(hilbert_keys(points, max_abs))]
    weights = rng.integers(1, 4, 60)
    blocks = BoundingBoxBlocks.of(points, weights, block_size)

    codes, errors = blocks.nearest(centroids)

    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (codes == distances.argmin(axis=1)).all() and (
        errors == distances.min(axis=1)
    ).all()
    member_weights = (codes == np.arange(7)[:, None]) * weights
    assert (
        blocks.totals(centroids)
        == member_weights @ np.column_stack([points, np.ones(60, int)])
    ).all()


def test_hilbert_order_prunes_most_clustered_blocks_to_one_candidate():
    rng = np.random.default_rng(1)
    centroids = rng.integers(-2000, 2000, (16, 8))
    points = centroids[rng.integers(16, size=50_000)] + rng.integers(
        -200, 200, (50_000, 8)
    )

    def single_candidate_fraction(order):
        return (
            BoundingBoxBlocks.of(points[order], np.ones_like(order))
            .shortlists(centroids)
            .sum(axis=1)
            == 1
        ).mean()

    assert single_candidate_fraction(np.argsort(hilbert_keys(points, 2200))) > 0.9
    assert single_candidate_fraction(np.arange(len(points))) == 0


@pytest.mark.parametrize(
    ("n_parts", "n_entries", "rounds"), [(8, 16, 6), (3, 256, 1), (1, 2, 0)]
)
def test_codes_match_brute_force_reference(
    spark, monkeypatch, n_parts, n_entries, rounds
):
    monkeypatch.setattr(vector_codes, "SORT_COMPONENTS", 5000)
    rows = make_edge_case_vectors()
    tables_before = list_scratch_tables(spark)
    vectors_df = table(spark, rows, SCHEMA).repartition(3)

    codebooks = train_codebooks(vectors_df, n_parts, n_entries, rounds)

    expected_codebooks, expected_rows = reference_quantisation(
        rows, n_parts, n_entries, rounds
    )
    assert codebooks.entries.tolist() == expected_codebooks.tolist()
    assert to_multiset(
        encode_vectors(vectors_df, codebooks).drop("embedding")
    ) == to_multiset(expected_rows)
    assert list_scratch_tables(spark) == tables_before


def test_round_trip_is_lossless_when_each_vector_is_a_centroid(spark):
    vectors_df = table(
        spark, [(2, [0.5, -0.25, 3.0, 0.0]), (1, [1.0, 2.0, -4.0, 0.125])], SCHEMA
    )
    codebooks = train_codebooks(vectors_df, n_parts=2, rounds=1)

    encoded_df = encode_vectors(
        with_conflicting_columns(vectors_df, "code", "error"), codebooks
    )

    assert_extra_columns_preserved(
        encoded_df, ["vec_id", "embedding"], ["code", "error"]
    )
    assert to_multiset(encoded_df.select("vec_id", "code", "error")) == to_multiset(
        [(1, b"\0\0", 0), (2, b"\1\1", 0)]
    )
    assert all(
        row.decoded == row.embedding
        for row in decode_vectors(encoded_df, codebooks).collect()
    )
    assert to_multiset(
        decode_vectors(table(spark, [(None,)], "code binary"), codebooks)
    ) == to_multiset([(None, None)])
    assert "Exchange" not in physical_plan(encoded_df)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [math.nan])]])
def test_returns_no_codes_without_valid_vectors(spark, rows):
    vectors_df = table(spark, rows, SCHEMA)

    assert encode_vectors(vectors_df, train_codebooks(vectors_df)).collect() == []


def test_rejects_components_that_would_overflow_distances(spark):
    vectors_df = table(spark, [(1, [1e6] * 8), (2, [-1e6] * 8)], SCHEMA)

    with pytest.raises(ValueError, match="lower the scale"):
        train_codebooks(vectors_df)
    assert (
        train_codebooks(vectors_df, n_entries=1, rounds=1, scale=16)
        .entries.ravel()
        .tolist()
        == [0] * 8
    )
