"""Tests for ordered scans and quantiles against reference implementations."""

from __future__ import annotations

import math
import random
from itertools import combinations

from pyspark.sql.functions import col

from tests.support import to_multiset, session_options, table
from whenabouts.operators.history import build_decade_history
from whenabouts.operators.ordered import exact_quantiles, look_back
from whenabouts.operators.timeline import (
    count_contemporaries,
    decade_counts,
    decade_pairs,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_look_back_matches_unbounded_preceding_window(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("aab"), pos // 7, pos, rng.choice([None, None, None, 1, 5]))
        for pos in range(200)
    ]
    input_df = table(spark, rows, "key string, block int, at int, value int")
    window = "OVER (PARTITION BY key ORDER BY at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    aggregations = {"totals": {"total": col("value")}, "latest": {"last": col("value")}}
    actual_df = look_back(
        input_df, by=["key"], blocks=["block"], order=["at"], **aggregations
    )

    assert to_multiset(actual_df.select("at", "total", "last")) == to_multiset(
        input_df.selectExpr(
            "at", f"coalesce(sum(value) {window}, 0)", f"last(value, true) {window}"
        )
    )


def test_exact_quantiles(spark):
    rng = random.Random(4)
    groups = {
        size: sorted(rng.choices(range(-5, 30), k=size)) for size in (1, 2, 3, 100, 101)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]

    actual_df = exact_quantiles(
        table(spark, rows, "key int, value int"), "key", "value", [1, 50, 99, 100]
    )

    assert to_multiset(actual_df) == to_multiset(
        (size, pct, size, values[math.ceil(pct * size / 100) - 1])
        for size, values in groups.items()
        for pct in (1, 50, 99, 100)
    )


def test_results_match_reference_when_groups_span_range_partitions(spark, odd):
    records_df = spark.createDataFrame(
        odd["date_exported_records"].filter("exported_at IS NOT NULL").to_arrow_table()
    )
    dated_df = spark.createDataFrame(odd["dated_articles"].to_arrow_table())
    history_cols = ["title", "version_no", "status", "decade", "records"]

    with session_options(spark, NO_COALESCE_CONF):
        assert to_multiset(
            build_decade_history(records_df).select(history_cols)
        ) == to_multiset(odd.rows("decade_history", ", ".join(history_cols)))
        assert to_multiset(decade_counts(dated_df)) == to_multiset(
            odd.rows("decade_histogram")
        )
        assert to_multiset(count_contemporaries(dated_df, 5)) == to_multiset(
            odd.rows("contemporary_counts")
        )


def test_decade_pairs_handles_array_split_into_multiple_slices(spark):
    decades = range(0, 1500, 10)
    rows = [("AD", [(year, 1) for year in years]) for years in (decades, [1, 1495], [])]

    pairs_df = decade_pairs(
        table(
            spark,
            rows,
            "era string, year_counts array<struct<year: bigint, n: bigint>>",
        )
    )

    endpoint_counts = [
        (a, b, (a == 0) + (b == 1490)) for a, b in combinations(decades, 2)
    ]
    assert to_multiset(pairs_df) == to_multiset(
        (a, b, 1 + (n == 2), 0.5 if n == 1 else 1.0) for a, b, n in endpoint_counts
    )
