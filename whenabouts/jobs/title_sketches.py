"""Estimate the number of distinct titles mentioning each decade, using HyperLogLog sketches merged across shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    xxhash64,
)

from whenabouts.functions.years import to_decade
from whenabouts.operators.dating import explode_signed_years, articles_with_era
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.dumps import Dump, read_shard_lines, resolve_shard_names
from whenabouts.sources.stores import ShardedStore
from whenabouts.sources.text_files import ALL_SHARDS

# HyperLogLog with 2 ** 14 buckets: at most 16 KB per sketch, for a standard error below 1 percent.
SKETCH_BITS = 14


def sketch_store(spark: SparkSession, root: str) -> ShardedStore:
    return ShardedStore(
        spark, root, "decade bigint, shard string, mentions bigint, titles binary"
    )


def store_title_sketches(
    dump: Dump,
    root: str,
    shards: Sequence[str] = ALL_SHARDS,
    settings: Settings = DEFAULTS,
    **how,
) -> ShardedStore:
    """Build and store per-decade sketches for the matching shards. ``how`` is passed to ``ShardedStore.write``."""

    def build_sketches(shard_batch: list[str]) -> DataFrame:
        # Hash titles first because the sketch ignores empty strings.
        return (
            explode_signed_years(
                articles_with_era(read_shard_lines(dump, shard_batch), settings)
            )
            .groupBy("shard", to_decade("year").alias("decade"))
            .agg(
                F.sum("n").alias("mentions"),
                hll_sketch_agg(xxhash64("title"), SKETCH_BITS).alias("titles"),
            )
        )

    store = sketch_store(dump.sparkSession, root)
    store.write(resolve_shard_names(dump, shards), build_sketches, **how)
    return store


def estimate_titles(store: ShardedStore) -> DataFrame:
    """Return ``decade, mentions, approx_titles`` across all stored shards. A title in multiple shards counts once."""
    estimate = hll_sketch_estimate(hll_union_agg("titles"))
    return (
        store.read()
        .groupBy("decade")
        .agg(F.sum("mentions").alias("mentions"), estimate.alias("approx_titles"))
    )
