"""Tests for graph algorithms on pathological topologies."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.support import to_multiset, physical_plan, table
from whenabouts.operators.graph import connected_components, pagerank, propagate_centres
from whenabouts.plans.graph import compute_pagerank


def make_graph(spark, n_pages, edges):
    return spark.range(n_pages).toDF("page_id"), table(
        spark, edges, "source_id bigint, target_id bigint"
    )


def reference_pagerank(n_pages, edges):
    adjacency = np.zeros((n_pages, n_pages))
    for source, target in edges:
        adjacency[source, target] = 1
    adjacency[adjacency.sum(axis=1) == 0] = 1
    transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
    return np.linalg.solve(
        np.eye(n_pages) - 0.85 * transition_matrix.T, np.full(n_pages, 0.15 / n_pages)
    )


def test_pagerank_with_hub_rank_sinks_and_chain(spark):
    hub_edges = [(page, 0) for page in range(40, 200)]
    rank_sink_edges = [(0, 1), (1, 2), (2, 1), (50, 3), (3, 4), (4, 5), (5, 3)]
    chain_edges = [(0, 6), *((page, page + 1) for page in range(6, 30))]
    edges = hub_edges + rank_sink_edges + chain_edges

    ranks = dict(pagerank(*make_graph(spark, 210, edges)).collect())

    assert [ranks[page] for page in range(210)] == pytest.approx(
        reference_pagerank(210, edges), rel=0.01
    )
    assert sum(ranks.values()) == pytest.approx(1)


def test_pagerank_on_dump_matches_reference(spark, odd):
    centres = dict(odd.rows("link_degrees", "page, centre"))
    page_index = {page: i for i, page in enumerate(centres)}
    edges = [
        (page_index[source], page_index[target])
        for source, target, _ in odd.rows("link_edges")
    ]

    result = {row.page: row for row in compute_pagerank(spark, odd.data_dir).collect()}

    assert {page: row.decade for page, row in result.items()} == {
        page: None if centre is None else centre // 10 * 10
        for page, centre in centres.items()
    }
    assert [result[page].pagerank for page in page_index] == pytest.approx(
        reference_pagerank(len(page_index), edges), rel=0.01
    )


def test_connected_components_on_long_chains(spark):
    pages = random.Random(5).sample(range(1000), 1000)
    components = [pages[:700], pages[700:997], pages[997:999], pages[999:]]
    edges = [
        edge
        for component in components
        for edge in zip(component, component[1:], strict=False)
    ]

    labels = dict(connected_components(*make_graph(spark, 1000, edges)).collect())

    assert [len({labels[page] for page in component}) for component in components] == [
        1,
        1,
        1,
        1,
    ]
    assert len(set(labels.values())) == 4


def test_centres_propagate_along_long_chain_with_constant_plan_size(spark):
    def propagate_along_chain(length):
        pages_df, edges_df = make_graph(
            spark, length + 1, [(page + 1, page) for page in range(length - 1)]
        )
        return propagate_centres(
            pages_df.selectExpr("page_id", "IF(page_id = 0, 1945L, NULL) AS centre"),
            edges_df,
        )

    short_chain_df = propagate_along_chain(2)
    long_chain_df = propagate_along_chain(21)

    assert physical_plan(long_chain_df).count("\n") == physical_plan(
        short_chain_df
    ).count("\n")
    assert to_multiset(long_chain_df) == to_multiset(
        [*((page, 1945, page) for page in range(21)), (21, None, None)]
    )
