"""Incrementally update the ground truth table as triple files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from whenabouts.operators.truth import count_truth
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.stores import VersionedTable
from whenabouts.streaming.arrivals import create_upsert_writer


def create_truth_writer(
    triples_df: DataFrame, table: VersionedTable, settings: Settings = DEFAULTS
) -> DataStreamWriter:
    """Upsert the running count per title and year. The table must start empty and have no other writer."""
    return create_upsert_writer(table, count_truth(triples_df, settings))
