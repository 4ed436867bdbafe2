"""Tests that PageRank iterations shuffle ranks without reshuffling links."""

from __future__ import annotations

import random

import pytest

from tests.support import session_options, shuffled_bytes
from tests.test_graph import make_graph, reference_pagerank
from whenabouts.operators.graph import pagerank


def test_pagerank_does_not_reshuffle_links_or_leak_cached_rdds(spark):
    rng, num_pages = random.Random(0), 800
    edges = [
        (source, target)
        for source in range(10, num_pages)
        for target in rng.sample(range(num_pages), 300)
    ]
    edges += [(page, page + 1) for page in range(10)]
    pages_df, links_df = make_graph(spark, num_pages, edges)
    cached_before = set(spark.sparkContext._jsc.getPersistentRDDs())

    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with shuffled_bytes(spark) as baseline_bytes:
            links_df.repartition("source_id").write.format("noop").mode("append").save()
        with shuffled_bytes(spark) as pagerank_bytes:
            ranks = dict(pagerank(pages_df, links_df).collect())

    assert [ranks[page] for page in range(num_pages)] == pytest.approx(
        reference_pagerank(num_pages, edges), rel=0.01
    )
    assert (
        sum(stage_bytes > sum(baseline_bytes) / 3 for stage_bytes in pagerank_bytes)
        <= 3
    )
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_before
