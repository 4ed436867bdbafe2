"""Compute and store the period each article is about, from the dump or from stored mentions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from whenabouts.operators.dating import (
    assign_periods_at_ratios,
    drop_undated,
    aggregate_clean_mentions,
    tally_parts,
)
from whenabouts.operators.mentions import mention_lines
from whenabouts.settings import DEFAULTS, Percent, Settings
from whenabouts.sources.stores import ShardedStore, VersionedTable


def period_table(spark: SparkSession, root: str) -> VersionedTable:
    schema = """ratio_pct double, article_id bigint, shard string, title string, era string,
                period_start bigint, period_end bigint"""
    return VersionedTable(spark, root, schema)


def store_periods(
    source: DataFrame | ShardedStore,
    root: str,
    settings: Settings = DEFAULTS,
    *,
    ratio_pcts: Sequence[Percent] | None = None,
    run_no: int | None = None,
) -> VersionedTable:
    """Date all articles in ``source`` (a dump or a mention store) and overwrite the period table.

    Args:
        ratio_pcts: BC ratios to compute periods for. Overrides ``settings.bc_ratio_pct``.
    """
    if isinstance(source, ShardedStore):
        tallies = tally_parts(source.read())
    else:
        tallies = aggregate_clean_mentions(mention_lines(source, settings))
    ratios = sorted(set(ratio_pcts or [settings.bc_ratio_pct]))
    table = period_table(tallies.sparkSession, root)
    table.replace(
        assign_periods_at_ratios(drop_undated(tallies), ratios, settings.radius),
        run_no=run_no,
    )
    return table
