"""Prevent partition skew caused by heavily duplicated rows.

Rows are hash-partitioned on ``doc_id`` and ``text``, which sends all duplicates to the same task.
Skewed ids are therefore detected first, from the ``doc_id`` column alone. Most tables have none and
need no further handling.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id, sha2

from whenabouts.partitioning import skewed_join
from whenabouts.sources.scratch import materialize

# An id with more rows than this is treated as skewed. Null counts as a single id.
MAX_COPIES = 8


def apply_deduplicated(
    df: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute ``operator(df)`` by deduplicating rows with skewed ids and joining the results back.

    The operator must return each row once, pass through all columns except ``text`` unchanged, and add
    only values derived from ``doc_id`` and ``text``, regardless of the number of duplicates. Each
    duplicate keeps its own values in the remaining columns.
    """
    non_skewed_df, skewed_df = _split_skewed_ids(df)
    if skewed_df is None:
        return operator(df)
    hashed_df = skewed_df.withColumn("copy_of", coalesce(sha2("text", 256), lit("")))
    deduplicated_df = materialize(
        hashed_df.select("doc_id", "text", "copy_of").distinct()
    )
    results = materialize(
        operator(non_skewed_df.unionByName(deduplicated_df, allowMissingColumns=True))
    )

    passthrough_columns = df.drop("doc_id", "text").columns
    deduplicated_results = results.where("copy_of IS NOT NULL").drop(
        *passthrough_columns
    )
    skewed_results = skewed_join(
        hashed_df.drop("text"), deduplicated_results, ["doc_id", "copy_of"]
    )
    return results.where("copy_of IS NULL").unionByName(skewed_results).drop("copy_of")


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add a ``copy`` column that is unique for rows with a skewed id and null for all other rows."""
    non_skewed_df, skewed_df = _split_skewed_ids(df)
    if skewed_df is None:
        return df.withColumn("copy", lit(None).cast("bigint"))
    # Materialize so that the generated ids stay stable across task retries.
    numbered_df = materialize(
        skewed_df.withColumn("copy", monotonically_increasing_id())
    )
    return non_skewed_df.unionByName(numbered_df, allowMissingColumns=True)


def _split_skewed_ids(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-skewed and skewed rows. The latter is ``None`` if no id is skewed."""
    skewed_ids = (
        df.groupBy("doc_id").count().where(col("count") > MAX_COPIES).select("doc_id")
    )
    if skewed_ids.isEmpty():
        return df, None
    ids = materialize(skewed_ids)
    return skewed_join(df, ids, "doc_id", "left_anti"), skewed_join(
        df, ids, "doc_id", "left_semi"
    )
