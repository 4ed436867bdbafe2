"""Shuffle rows uniformly into shards of predetermined sizes (Gustedt, 2008).

Under a uniform shuffle, the row counts sent from each partition to each shard follow a
multivariate hypergeometric distribution, so this communication matrix is sampled first. Each
partition then permutes its rows and distributes them according to those counts, and each shard
permutes the rows it receives. Rows are processed only by built-in functions, no input column is
used as a key, and each shard is permuted in as many buckets as there are partitions.

When there are many shards, several share one matrix column, called a *target*. A target receives
and permutes the rows of all its shards, then assigns them round-robin. Adding shards therefore
neither increases the work per row nor reduces the parallelism of any stage.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    rand,
    row_number,
    shiftright,
    size,
    xxhash64,
)

from whenabouts.llm.frames import restore_columns, alias_passthrough_columns
from whenabouts.sources.scratch import materialize

# The matrix is sampled on the driver and broadcast, so input partitions are coalesced to fit this limit.
MAX_MATRIX_CELLS = 2**21
MAX_TARGETS = 32
# Number of low bits in which ``monotonically_increasing_id`` stores a row's position within its partition.
POSITION_BITS = 33


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a random ``shard`` and a consecutive ``slot`` within it, both zero-based.

    Shard sizes differ by at most one row, and all such assignments are equally likely. The result
    is deterministic for a given seed and input partitioning. Column values are never inspected, so
    nulls, long texts and duplicate rows need no special handling. Shards beyond the row count stay empty.
    """
    if not 1 <= n_shards < 2**31:
        raise ValueError(f"n_shards must be a positive 32-bit integer, not {n_shards}")
    rng = np.random.default_rng(seed)
    n_targets = min(n_shards, MAX_TARGETS)
    sources = alias_passthrough_columns(rows).coalesce(MAX_MATRIX_CELLS // n_targets)
    permuted = sources.sortWithinPartitions(rand(int(rng.integers(2**62))))
    # Materialize so that the counts and the shuffle see the same partitions even if tasks are retried.
    numbered = materialize(
        permuted.withColumn("ticket", monotonically_increasing_id())
    ).withColumns(
        {
            "source": shiftright("ticket", POSITION_BITS),
            "place": col("ticket") % 2**POSITION_BITS,
        }
    )
    counts = dict(sorted(numbered.groupBy("source").count().collect()))
    source_sizes = list(counts.values())
    matrix = communication_matrix(
        source_sizes, _target_sizes(sum(source_sizes), n_shards, n_targets), rng
    )

    quotas = [
        {"source": source, "ends": row.cumsum().tolist()}
        for source, row in zip(counts, matrix, strict=True)
    ]
    parsed_quotas = from_json(
        lit(json.dumps(quotas)), "array<struct<source: bigint, ends: array<bigint>>>"
    )
    quota_table = materialize(
        rows.sparkSession.range(1, numPartitions=1).select(inline(parsed_quotas))
    )
    assigned = numbered.join(broadcast(quota_table), "source").withColumn(
        "target", size(F.filter("ends", lambda end: end <= col("place")))
    )
    shard_count_sql = f"(({n_shards - 1} - target) div {n_targets} + 1)"
    sharded = _permute_targets(assigned, max(1, len(counts)), seed).withColumns(
        {
            "shard": expr(f"int(target + {n_targets} * (turn % {shard_count_sql}))"),
            "slot": expr(f"turn div {shard_count_sql}"),
        }
    )
    return restore_columns(sharded, rows, "shard", "slot")


def _target_sizes(total: int, n_shards: int, n_targets: int) -> list[int]:
    """Return the row count per target (``shard % n_targets``). Remainder rows go to the first shards."""
    base_size, remainder = divmod(total, n_shards)
    return [
        base_size * len(range(i, n_shards, n_targets))
        + len(range(i, remainder, n_targets))
        for i in range(n_targets)
    ]


def _permute_targets(assigned: DataFrame, n_buckets: int, seed: int) -> DataFrame:
    """Hash each target's rows into random buckets, permute each bucket, and concatenate the buckets."""
    bucketed = assigned.withColumn(
        "bucket", pmod(xxhash64(lit(seed), lit("bucket"), "ticket"), lit(n_buckets))
    )
    offset = F.sum("count").over(Window.partitionBy("target").orderBy("bucket")) - col(
        "count"
    )
    bucket_offsets = materialize(
        bucketed.groupBy("target", "bucket")
        .count()
        .select("target", "bucket", offset.alias("base"))
    )
    shuffle_window = Window.partitionBy("target", "bucket").orderBy(
        xxhash64(lit(seed), "ticket"), "ticket"
    )
    ranked = bucketed.withColumn("rank", row_number().over(shuffle_window) - 1)
    return ranked.join(bucket_offsets, ["target", "bucket"]).withColumn(
        "turn", col("base") + col("rank")
    )


def communication_matrix(
    source_sizes: Sequence[int], target_sizes: Sequence[int], rng: np.random.Generator
) -> np.ndarray:
    """Sample the source-to-target row counts of a uniform shuffle, given the source and target sizes.

    The counts of each range of sources are split between its two halves, vectorized over all ranges of equal size.
    """
    depth = max(len(source_sizes) - 1, 0).bit_length()
    padded = np.pad(np.array(source_sizes, np.int64), (0, 2**depth - len(source_sizes)))
    matrix = np.array([target_sizes], np.int64)
    for _ in range(depth):
        remaining_draws = padded.reshape(2 * len(matrix), -1)[::2].sum(axis=1)
        remaining_capacity = matrix.sum(axis=1)
        first_half = np.empty_like(matrix)
        for target, capacity in enumerate(matrix.T):
            remaining_capacity -= capacity
            first_half[:, target] = _draw_hypergeometric_batch(
                capacity, remaining_capacity, remaining_draws, rng
            )
            remaining_draws -= first_half[:, target]
        matrix = np.hstack([first_half, matrix - first_half]).reshape(
            -1, len(target_sizes)
        )
    return matrix[: len(source_sizes)]


def _draw_hypergeometric_batch(
    n_good: np.ndarray, n_bad: np.ndarray, n_draws: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    within_limit = np.maximum(n_good, n_bad) < 10**9
    samples = rng.hypergeometric(
        n_good * within_limit, n_bad * within_limit, n_draws * within_limit
    )
    for i in np.flatnonzero(~within_limit):
        samples[i] = draw_hypergeometric(
            int(n_good[i]), int(n_bad[i]), int(n_draws[i]), rng
        )
    return samples


def draw_hypergeometric(
    n_good: int, n_bad: int, n_draws: int, rng: np.random.Generator
) -> int:
    """Draw a hypergeometric sample without NumPy's limit of one billion good or bad items.

    Uses inverse transform sampling over all values whose probability is significant in double precision.
    """
    lower = max(0, n_draws - n_bad)
    upper = min(n_draws, n_good)
    if lower == upper:
        return lower
    p_good = n_good / (n_good + n_bad)
    mean = round(n_draws * p_good)
    half_width = 40 + round(10 * math.sqrt(n_draws * p_good * (1 - p_good)))
    lower = max(lower, mean - half_width)
    upper = min(upper, mean + half_width)
    k = np.arange(lower, upper, dtype=np.float64)
    log_weights = np.append(
        0,
        np.log(
            (n_good - k) * (n_draws - k) / ((k + 1) * (n_bad - n_draws + k + 1))
        ).cumsum(),
    )
    cumulative = np.exp(log_weights - log_weights.max()).cumsum()
    return lower + int(np.searchsorted(cumulative, rng.random() * cumulative[-1]))
