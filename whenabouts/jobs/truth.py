"""Store each title's ground-truth years, used to evaluate dating accuracy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from whenabouts.operators.truth import count_truth, group_truth, with_truth_years
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.stores import VersionedTable


def truth_store(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(
        spark, root, "title string, year bigint, n bigint", key=["title", "year"]
    )


def store_truth(
    triples: DataFrame,
    root: str,
    settings: Settings = DEFAULTS,
    *,
    run_no: int | None = None,
) -> VersionedTable:
    """Store counts by title and year from the triples that match ``settings.date_predicate``."""
    store = truth_store(triples.sparkSession, root)
    store.replace(count_truth(triples, settings), run_no=run_no)
    return store


def store_infobox_truth(years: DataFrame, root: str) -> VersionedTable:
    """Write ``operators.infoboxes.infobox_years`` to a separate ground-truth store, usable by any job that takes one."""
    store = truth_store(years.sparkSession, root)
    store.replace(
        years.groupBy("title", "year").count().withColumnRenamed("count", "n")
    )
    return store


def read_truth_years(store: VersionedTable) -> DataFrame:
    """Return one row per title with its ``truth_years`` in ascending order, including duplicates."""
    return with_truth_years(group_truth(store.read())).drop("truth")
