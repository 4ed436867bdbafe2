"""Evaluate dating accuracy on the labelled articles and keep a metrics history per BC ratio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from whenabouts.functions.mentions import find_mentions_in_lines
from whenabouts.operators.articles import PART_ORDER
from whenabouts.operators.dating import assign_periods, drop_undated, tally_parts
from whenabouts.operators.evaluation import (
    compute_accuracy_metrics,
    bc_misses,
    flag_hits,
)
from whenabouts.settings import DEFAULTS, Percent, Settings
from whenabouts.sources.filesystem import FileSystem
from whenabouts.sources.scratch import materialize, temporary_tables
from whenabouts.sources.stores import ShardedStore, VersionedTable
from whenabouts.sources.tables import create_empty_table

HISTORY_SCHEMA = """ratio_pct double, entry_no int, run_no int, radius int,
                    bc_correct bigint, bc_total bigint, bc_accuracy double,
                    total bigint, correct bigint, accuracy double"""


class EvaluationReport:
    """Stores the metrics history and the latest evaluation's BC misses for each BC ratio."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._history = f"{self.root}/history"
        self._schema = StructType.fromDDL(HISTORY_SCHEMA)

    def read(self) -> DataFrame:
        """Return the full metrics history. ``entry_no`` starts at 1 for each ratio."""
        if not FileSystem(self.spark, self.root).exists(self._history):
            return create_empty_table(self.spark, self._schema)
        return (
            self.spark.read.schema(self._schema)
            .parquet(self._history)
            .select(self._schema.names)
        )

    def last_run(self) -> int:
        return self.read().agg(F.max("run_no")).first()[0] or 0

    def misses(self, ratio_pct: Percent) -> VersionedTable:
        schema = "article_id bigint, title string, period_start bigint, period_end bigint, truth_years array<bigint>"
        return VersionedTable(
            self.spark, f"{self.root}/misses/{float(ratio_pct)}", schema
        )

    def append(
        self, metrics: DataFrame, settings: Settings, run_no: int | None = None
    ) -> None:
        ratio_pct = float(settings.bc_ratio_pct)
        entry_no = self.read().where(col("ratio_pct") == ratio_pct).count() + 1
        metadata = {
            "ratio_pct": ratio_pct,
            "entry_no": entry_no,
            "run_no": run_no,
            "radius": settings.radius,
        }
        entry = metrics.withColumns(
            {
                name: lit(metadata[name]).cast(self._schema[name].dataType)
                for name in metadata
            }
        )
        entry.select(self._schema.names).write.mode("append").partitionBy(
            "ratio_pct"
        ).parquet(self._history)


def evaluate(
    labelled: ShardedStore,
    root: str,
    settings: Settings = DEFAULTS,
    *,
    run_no: int | None = None,
) -> EvaluationReport:
    """Date the stored labelled articles, append accuracy metrics to the report and write the BC misses.

    Articles that are not assigned a period are excluded.
    """
    # The parts of a long article are co-located in the store, so repartition to parallelise mention extraction.
    parts = labelled.read().repartition("article_id", *PART_ORDER)
    # The aggregation carries the title once per part, so pack the ground truth into that column to preserve it.
    parts_with_mentions = parts.withColumns(
        {
            "title": struct("title", "truth"),
            "mentions": find_mentions_in_lines("lines", settings.months),
        }
    )
    tallies = tally_parts(parts_with_mentions).withColumns(
        {"title": col("title.title"), "truth": col("title.truth")}
    )
    dated = flag_hits(assign_periods(drop_undated(tallies), settings))
    report = EvaluationReport(labelled.spark, root)
    with temporary_tables():
        results = materialize(
            dated.select(
                "article_id",
                "title",
                "period_start",
                "period_end",
                "truth",
                "hit",
                "is_bc",
            )
        )
        report.misses(settings.bc_ratio_pct).replace(bc_misses(results))
        report.append(compute_accuracy_metrics(results), settings, run_no)
    return report
