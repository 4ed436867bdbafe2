"""Running totals, previous values, quantiles and top-k over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from whenabouts.partitioning import skewed_join
from whenabouts.sources.scratch import materialize


def look_back(
    rows: DataFrame,
    *,
    by: Sequence[str],
    blocks: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, Column] | None = None,
    latest: Mapping[str, Column] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add aggregates over the preceding rows of each group, without sorting a group in one task.

    Each group is split into consecutive blocks. Every block is windowed independently and also
    aggregated to one summary row. Only the summary rows are windowed across the whole group, to
    compute each block's starting values.

    Args:
        by: Grouping columns. If empty, the whole table is one group.
        blocks: Columns that split a group into blocks of bounded size and define the block order.
        order: Columns that order the rows within a block.
        totals: Output column names mapped to integer expressions to sum over all preceding rows.
            The sum is 0 for the first row.
        latest: Output column names mapped to expressions whose last non-null value is taken from
            the preceding rows.
        descending: Reverse the block and row order, to aggregate over the following rows instead.
    """
    totals, latest = totals or {}, latest or {}
    block_key = [*by, *blocks]
    direction, last_by = (desc, min_by) if descending else (asc, max_by)
    preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
    row_window = preceding_frame.partitionBy(*block_key).orderBy(*map(direction, order))
    block_window = preceding_frame.partitionBy(*by).orderBy(*map(direction, blocks))

    summaries = rows.groupBy(block_key).agg(
        *(F.sum(value).alias(name) for name, value in totals.items()),
        *(
            last_by(value, when(value.isNotNull(), struct(*order))).alias(name)
            for name, value in latest.items()
        ),
    )
    carryover = summaries.select(
        *block_key,
        *(F.sum(name).over(block_window).alias(f"_carried_{name}") for name in totals),
        *(
            last(name, ignorenulls=True).over(block_window).alias(f"_carried_{name}")
            for name in latest
        ),
    )
    carryover_cols = carryover.columns[len(block_key) :]

    block_exprs = {
        name: F.sum(value).over(row_window) for name, value in totals.items()
    }
    block_exprs |= {
        name: last(value, ignorenulls=True).over(row_window)
        for name, value in latest.items()
    }
    combined_exprs = {
        name: zeroifnull(name) + zeroifnull(f"_carried_{name}") for name in totals
    }
    combined_exprs |= {name: coalesce(name, f"_carried_{name}") for name in latest}
    return (
        rows.withColumns(block_exprs)
        .join(carryover.dropna(how="all", subset=carryover_cols), block_key, "left")
        .withColumns(combined_exprs)
        .drop(*carryover_cols)
    )


def with_range_blocks(rows: DataFrame, *order: str, name: str = "block") -> DataFrame:
    """Add a block id for ``look_back`` to rows that have no natural block column.

    Blocks are range partitions of similar size, regardless of how the values are distributed. Range
    boundaries come from a sample, so the result is materialized to keep them stable.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn(name, spark_partition_id())
    )


def exact_quantiles(
    rows: DataFrame,
    by: str,
    value_col: str,
    pcts: Sequence[int],
    weight: str | None = None,
) -> DataFrame:
    """Return the non-null value at rank ceil(pct * size / 100), and ``size``, per group and ``pct``.

    Rows are pre-aggregated by value, and each group's distinct values are ranked across many tasks.
    """
    counts = with_range_blocks(
        _count_values(rows, by, value_col, weight), by, value_col
    )
    ranked = look_back(
        counts, by=[by], blocks=["block"], order=[value_col], totals={"below": col("n")}
    )
    return _pick(
        skewed_join(ranked, counts.groupBy(by).agg(F.sum("n").alias("size")), by),
        by,
        value_col,
        pcts,
    )


def lower_median(
    rows: DataFrame, by: str, value_col: str, weight: str | None = None
) -> DataFrame:
    """Return the lower median and the count (``size``) of the non-null values in each group.

    Each group's distinct values are ranked in one task, which suits low-cardinality columns like years.
    """
    window = Window.partitionBy(by)
    rank_exprs = {
        "below": F.sum("n").over(window.orderBy(value_col)) - col("n"),
        "size": F.sum("n").over(window),
    }
    return _pick(
        _count_values(rows, by, value_col, weight).withColumns(rank_exprs),
        by,
        value_col,
        [50],
    ).drop("pct")


def _count_values(
    rows: DataFrame, by: str, value_col: str, weight: str | None
) -> DataFrame:
    count_expr = count("*") if weight is None else F.sum(weight)
    return (
        rows.where(col(value_col).isNotNull())
        .groupBy(by, value_col)
        .agg(count_expr.alias("n"))
    )


def _pick(ranked: DataFrame, by: str, value_col: str, pcts: Sequence[int]) -> DataFrame:
    candidates = ranked.withColumn("pct", explode(lit(list(pcts))))
    return candidates.where(
        "below * 100 < pct * size AND pct * size <= (below + n) * 100"
    ).select(by, "pct", "size", value_col)


def top_per_group(rows: DataFrame, by: str, k: int, *order: Column | str) -> DataFrame:
    """Return the top ``k`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the ``row_number`` limit before the shuffle, so each task emits at most
    ``k`` rows per group, however large the group is.
    """
    row_number = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return rows.withColumn("place", row_number).where(col("place") <= k)
