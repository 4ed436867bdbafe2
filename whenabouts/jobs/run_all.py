"""Run all jobs in dependency order under one output root, resuming after an interrupted run."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from whenabouts.jobs.decades import decade_export, export_periods
from whenabouts.jobs.evaluate import EvaluationReport, evaluate
from whenabouts.jobs.labelled import labelled_store, read_labelled, store_labelled
from whenabouts.jobs.mentions import mention_store, read_mentions, store_mentions
from whenabouts.jobs.periods import period_table, store_periods
from whenabouts.jobs.truth import read_truth_years, store_truth, truth_store
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources import schemas
from whenabouts.sources.dumps import Dump, read_shard_lines, resolve_shard_names
from whenabouts.sources.filesystem import FileSystem
from whenabouts.sources.text_files import ALL_SHARDS

JOBS = ("mentions", "periods", "decades", "truth", "labelled", "report")
JOB_DEPENDENCIES = {
    "periods": "mentions",
    "decades": "periods",
    "labelled": "truth",
    "report": "labelled",
}


class JobOutputs:
    """The six job outputs under one root directory, each named after its job."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.mentions = mention_store(spark, f"{root}/mentions")
        self.periods = period_table(spark, f"{root}/periods")
        self.decades = decade_export(spark, f"{root}/decades")
        self.truth = truth_store(spark, f"{root}/truth")
        self.labelled = labelled_store(spark, f"{root}/labelled")
        self.report = EvaluationReport(spark, f"{root}/report")

    def read(self, job: str) -> DataFrame:
        """Read a job's output, reassembling article parts and grouping ground-truth years by title."""
        store = getattr(self, job)
        readers = {
            "mentions": read_mentions,
            "truth": read_truth_years,
            "labelled": read_labelled,
        }
        return readers[job](store) if job in readers else store.read()

    def last_runs(self) -> dict[str, int]:
        """Return the number of the last run that wrote to each output, or 0 if there is none."""
        return {job: getattr(self, job).last_run() for job in JOBS}


def run_jobs(
    dump: Dump,
    triples: DataFrame,
    root: str,
    jobs: Collection[str] = JOBS,
    shards: Sequence[str] = ALL_SHARDS,
    settings: Settings = DEFAULTS,
) -> JobOutputs:
    """Run the given jobs and their upstream dependencies incrementally.

    Completed shards and tables are skipped. The periods and the report cover all stored shards, so
    they are recomputed when new shards have been added.
    """
    if unknown := set(jobs) - set(JOBS):
        raise ValueError(
            f"unknown jobs {sorted(unknown)}; choose from {', '.join(JOBS)}"
        )
    if isinstance(dump, DataFrame):
        schemas.check_schema(dump.schema, schemas.DUMP_LINES, "dump")
    schemas.check_schema(triples.schema, schemas.TRIPLES, "triples")
    shards = resolve_shard_names(dump, shards, settings)
    _ensure_matching_settings(dump.sparkSession, root, settings)

    required_jobs = set(jobs)
    for job in reversed(JOBS):
        if job in required_jobs and job in JOB_DEPENDENCIES:
            required_jobs.add(JOB_DEPENDENCIES[job])
    outputs = JobOutputs(dump.sparkSession, root)
    last_runs = outputs.last_runs()
    run_no = max(last_runs.values()) + 1
    # Assign line ids to text files once and reuse them in both jobs that read the dump.
    completed_by_job = [
        getattr(outputs, job).finished()
        for job in ("mentions", "labelled")
        if job in required_jobs
    ]
    lines = read_shard_lines(
        dump,
        [
            shard
            for shard in shards
            if any(shard not in completed for completed in completed_by_job)
        ],
    )

    if "mentions" in required_jobs:
        store_mentions(
            lines, outputs.mentions.root, shards, settings, resume=True, run_no=run_no
        )
    if "periods" in required_jobs and last_runs["periods"] < max(
        outputs.mentions.last_run(), 1
    ):
        store_periods(outputs.mentions, outputs.periods.root, settings, run_no=run_no)
    if "decades" in required_jobs:
        export_periods(
            outputs.periods.read(),
            outputs.decades.root,
            shards,
            resume=True,
            run_no=run_no,
        )
    if "truth" in required_jobs and not last_runs["truth"]:
        store_truth(triples, outputs.truth.root, settings, run_no=run_no)
    if "labelled" in required_jobs:
        store_labelled(
            lines,
            outputs.truth,
            outputs.labelled.root,
            shards,
            settings,
            resume=True,
            run_no=run_no,
        )
    if "report" in required_jobs and last_runs["report"] < max(
        outputs.labelled.last_run(), 1
    ):
        evaluate(outputs.labelled, outputs.report.root, settings, run_no=run_no)
    return outputs


def _ensure_matching_settings(
    spark: SparkSession, root: str, settings: Settings
) -> None:
    """Refuse to add to outputs that were begun with other settings."""
    fs = FileSystem(spark, root)
    marker = (
        f"{root}/_SETTINGS-{hashlib.sha256(repr(settings).encode()).hexdigest()[:16]}"
    )
    if fs.exists(marker):
        return
    if fs.glob(f"{root}/_SETTINGS-*"):
        raise ValueError(
            f"{root} holds outputs made with other settings; choose a new location"
        )
    fs.touch(marker)
