"""Timelines are shuffled as compact year counts and compared locally within each partition."""

from __future__ import annotations

from collections import Counter

import numpy as np

from tests.support import session_options, shuffled_bytes, table
from tests.test_learning import assert_approximation_guarantee
from whenabouts.learning import neighbours


def test_exact_search_on_long_timelines_has_bounded_shuffle_size(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "READERS_PER_TILE", 400, raising=False)
    rng = np.random.default_rng(0)
    year_counts = [Counter(rng.integers(1900, 1980, 12).tolist()) for _ in range(300)]
    schema = "article_id bigint, era string, year_counts array<struct<year: bigint, n: bigint>>"
    year_counts_df = table(
        spark,
        [(i, "BC", sorted(counts.items())) for i, counts in enumerate(year_counts)],
        schema,
    )
    mentions = [
        (i, year) for i, counts in enumerate(year_counts) for year in counts.elements()
    ]
    scores = [
        (i, offset - year, 1 / (abs(offset) + 1))
        for i, year in mentions
        for offset in range(-5, 6)
    ]

    with session_options(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), shuffled_bytes(spark) as stage_bytes:
        result_df = neighbours.find_nearest_timelines(
            year_counts_df, 5, guarantee=neighbours.EXACT
        )
        assert_approximation_guarantee(result_df, scores, guarantee=1)

    assert sum(stage_bytes) < 20_000 * len(year_counts)
