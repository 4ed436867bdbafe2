"""Partitioning and join helpers for skewed data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod, struct, xxhash64

# Maximum Bloom filter size in 64-bit words (32 MB).
MAX_FILTER_WORDS = 2**22


def cluster_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Range-partition rows into sorted partitions of similar size for writing.

    Each value of the first key ends up in few files, but a skewed value is still written by many
    tasks as long as its rows differ in the remaining keys.
    """
    return rows.repartitionByRange(*keys).sortWithinPartitions(*keys)


def bloom_filter_predicate(build_side: DataFrame, key: str, row_count: int) -> Column:
    """Build a Bloom filter predicate on ``key`` from the ``row_count`` rows of ``build_side``.

    It matches every key in ``build_side``, with few false positives. Apply it to a large table
    before a join to avoid shuffling rows that cannot match. The filter size is capped, so beyond
    roughly ten million keys the false positive rate rises.
    """
    n_words = max(1, min(row_count, MAX_FILTER_WORDS))
    word_index = pmod(xxhash64(key), lit(n_words))
    bit_mask = expr(
        " | ".join(f"shiftleft(1L, hash({seed}, {key}) & 63)" for seed in range(3))
    )
    empty_words = build_side.sparkSession.range(n_words).selectExpr(
        "id AS word", "0L AS bits"
    )
    words = (
        empty_words.union(build_side.select(word_index, bit_mask))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
    )
    bloom_filter = words.agg(
        expr("sort_array(collect_list(struct(word, bits))).bits")
    ).scalar()
    return bloom_filter[word_index.cast("int")].bitwiseAND(bit_mask) == bit_mask


def skewed_join(
    facts: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``facts``, whose join key may be skewed, to a lookup table.

    Adaptive query execution splits a skewed join partition only if the join has its own shuffle on
    both sides and no downstream operator relies on that partitioning. A lookup that has just been
    aggregated by the same key would silently disable this optimization. Wrapping the join key in a
    struct keeps the join's shuffles separate from those of adjacent operators.
    """
    join_keys = [on] if isinstance(on, str) else on
    struct_key = struct(*join_keys)
    keyed_lookup = lookup.withColumn("_key", struct_key).drop(*join_keys)
    return (
        facts.withColumn("_key", struct_key)
        .join(keyed_lookup, "_key", how)
        .drop("_key")
    )
