"""Command-line interface: ``python -m whenabouts <command> --help``."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from whenabouts.jobs.audit import audit_dump, audit_triple_files
from whenabouts.jobs.centuries import split_by_century
from whenabouts.jobs.current_decades import (
    current_decade_table,
    upsert_chunks,
    initialise_from_dump,
)
from whenabouts.jobs.decades import export_decades
from whenabouts.jobs.evaluate import evaluate
from whenabouts.jobs.inferred import INFERRED_YEAR_PREDICATE, export_inferred
from whenabouts.jobs.labelled import labelled_store, store_labelled
from whenabouts.jobs.mentions import mention_store, store_mentions
from whenabouts.jobs.periods import store_periods
from whenabouts.jobs.run_all import JOBS, run_jobs
from whenabouts.jobs.truth import store_infobox_truth, store_truth, truth_store
from whenabouts.jobs.year_index import search_ranges, store_year_index, year_index
from whenabouts.operators.infoboxes import infobox_lines, infobox_years
from whenabouts.plans.catalog import find_queries
from whenabouts.settings import ALL_MONTHS, DEFAULTS, Percent, Settings
from whenabouts.sources import schemas
from whenabouts.sources.dumps import Dump, read_shard_lines, resolve_shard_names
from whenabouts.sources.scratch import materialize
from whenabouts.sources.stores import ShardedStore, VersionedTable
from whenabouts.sources.tables import read_table
from whenabouts.sources.text_files import ALL_SHARDS, TextDump, read_triple_files
from whenabouts.streaming import exports
from whenabouts.streaming.arrivals import process_available_files, read_file_stream
from whenabouts.streaming.dump import IncrementalDecadeTable
from whenabouts.streaming.truth import create_truth_writer

Store = TypeVar("Store", ShardedStore, VersionedTable)


class Run:
    """Runs CLI commands, resolving their inputs from the parsed options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options
        self.settings = Settings(
            title_marker=options.title_marker,
            filler_marker=options.filler_marker,
            resource_prefix=options.resource_prefix,
            date_predicate=options.date_predicate,
            bc_ratio_pct=options.ratio,
            radius=options.radius,
            months=ALL_MONTHS if options.all_months else DEFAULTS.months,
            max_shards=options.max_shards,
        )

    def decades(self) -> None:
        """Export the decade of each article by shard."""
        export_decades(
            self._dump(),
            self.options.output,
            self.options.shards,
            self.settings,
            **self._how(),
        )

    def mentions(self) -> None:
        """Store each article's date mentions by shard."""
        store_mentions(
            self._dump(),
            self.options.output,
            self.options.shards,
            self.settings,
            **self._how(),
        )

    def periods(self) -> None:
        """Store each article's period, from stored mentions if given, else from the dump."""
        mentions_path = self.options.mentions
        source = (
            _require_existing_store(mention_store(self.spark, mentions_path))
            if mentions_path
            else self._lines()
        )
        store_periods(source, self.options.output, self.settings)

    def truth(self) -> None:
        """Store the ground truth years for each title."""
        store_truth(self._triples(), self.options.output, self.settings)

    def infoboxes(self) -> None:
        """Extract years from the dump's infoboxes and store them as ground truth."""
        lines = materialize(infobox_lines(self._lines(), self.settings))
        store_infobox_truth(infobox_years(lines), self.options.output)

    def inferred(self) -> None:
        """Export inferred years as RDF triples for pages without a ground truth date."""
        export_inferred(
            self._lines(),
            self._truth().read(),
            self.options.output,
            self.options.predicate,
            self.settings,
        )

    def centuries(self) -> None:
        """Partition the dated articles into a cleaned dump with one shard per century."""
        split_by_century(self._lines(), self.options.output, self.settings)

    def labelled(self) -> None:
        """Store the cleaned articles that have ground truth years, by shard."""
        truth = self._truth()
        store_labelled(
            self._dump(),
            truth,
            self.options.output,
            self.options.shards,
            self.settings,
            **self._how(),
        )

    def evaluate(self) -> None:
        """Append accuracy on the labelled articles to a report, then show the report and the BC misses."""
        labelled = _require_existing_store(
            labelled_store(self.spark, self.options.labelled)
        )
        report = evaluate(labelled, self.options.output, self.settings)
        report.misses(self.settings.bc_ratio_pct).read().show(100, truncate=60)
        history = report.read()
        history.where(history.ratio_pct == float(self.settings.bc_ratio_pct)).orderBy(
            history.entry_no.desc()
        ).show()

    def all(self) -> None:
        """Build all six outputs, skipping work that is already complete."""
        options = self.options
        run_jobs(
            self._dump(),
            self._triples(),
            options.output,
            options.jobs,
            options.shards,
            self.settings,
        )

    def audit(self) -> None:
        """Validate the dump and the triples; store data quality metrics and invalid lines."""
        output = self.options.output
        settings = self.settings
        audit_dump(self._lines(), f"{output}/suspect_lines", settings).write.parquet(
            f"{output}/dump_files"
        )
        audit_triple_files(
            self._triples(), f"{output}/quarantine", settings
        ).write.parquet(f"{output}/triple_files")

    def index(self) -> None:
        """Store an inverted index from years to the articles that mention them."""
        store_year_index(self._lines(), self.options.output, self.settings)

    def search(self) -> None:
        """Look up year ranges in a stored index and write the matching articles for each range."""
        index = _require_existing_store(year_index(self.spark, self.options.index))
        if self.options.searches:
            ranges = read_table(self.spark, self.options.searches, schemas.YEAR_RANGES)
        else:
            ranges = self.spark.createDataFrame(
                self._needed("range"), schemas.YEAR_RANGES
            )
        search_ranges(index, ranges).write.parquet(self.options.output)

    def merge(self) -> None:
        """Upsert exported chunks into the decade table by title, initialising it from the dump if new."""
        table = current_decade_table(self.spark, self.options.output)
        if not table.last_run():
            table = initialise_from_dump(
                self._lines(), self.options.output, self.settings
            )
        upsert_chunks(
            table,
            read_table(self.spark, self.options.chunks, schemas.DUMP_CHUNKS),
            self.settings,
        )

    def follow(self) -> None:
        """Update a table incrementally by streaming Parquet files from a directory."""
        spark = self.spark
        output = self.options.output
        settings = self.settings
        stream = read_file_stream(
            spark,
            self.options.inbox,
            STREAM_SCHEMAS[self.options.stream],
            self.options.files_per_batch,
        )
        match self.options.stream:
            case "decades":
                writer = IncrementalDecadeTable(spark, output, settings).follow(stream)
            case "truth":
                writer = create_truth_writer(
                    stream, truth_store(spark, output), settings
                )
            case "profiles":
                writer = exports.create_profile_writer(
                    stream, exports.get_profile_table(spark, output), settings
                )
            case "daily-decades":
                writer = exports.create_daily_decade_writer(
                    stream, exports.get_daily_decade_table(spark, output), settings
                )
            case _:
                table = exports.get_daily_accuracy_table(spark, output)
                writer = exports.create_daily_accuracy_writer(
                    stream, self._truth(), table, settings
                )
        if self.options.once:
            process_available_files(writer)
        else:
            writer.trigger(processingTime="1 minute").start().awaitTermination()

    def query(self) -> None:
        """Run a predefined query on a directory of Parquet tables and write the result as Parquet."""
        result = find_queries()[self.options.name](
            self.spark, self.options.tables, self.settings
        )
        result.write.parquet(self.options.output)

    def _dump(self) -> Dump:
        if self.options.layout == "parquet":
            return read_table(self.spark, self._needed("dump"), schemas.DUMP_LINES)
        return TextDump(
            self.spark, self._needed("dump"), flat=self.options.layout == "flat"
        )

    def _lines(self) -> DataFrame:
        dump = self._dump()
        return read_shard_lines(
            dump, resolve_shard_names(dump, self.options.shards, self.settings)
        )

    def _truth(self) -> VersionedTable:
        return _require_existing_store(truth_store(self.spark, self._needed("truth")))

    def _needed(self, option: str) -> Any:
        if not getattr(self.options, option):
            raise SystemExit(f"this run needs --{option}")
        return getattr(self.options, option)

    def _triples(self) -> DataFrame:
        if self.options.layout == "parquet":
            return read_table(self.spark, self.options.triples, schemas.TRIPLES)
        return read_triple_files(self.spark, self.options.triples)

    def _how(self) -> dict:
        return {
            "resume": self.options.resume,
            "shards_per_job": self.options.shards_per_job,
        }


def _require_existing_store(store: Store) -> Store:
    """Exit if the store has no completed run, so that a mistyped path is not read as an empty store."""
    if not store.last_run():
        raise SystemExit(f"nothing finished is stored in {store.root}")
    return store


def percent(text: str) -> Percent:
    """Parse a percentage such as ``20``, ``12.5`` or ``100/3`` without rounding."""
    value = Fraction(text)
    return int(value) if value.denominator == 1 else value


def year_range(text: str) -> tuple[int | None, int | None]:
    from_year, to_year = (int(bound) if bound else None for bound in text.split(":"))
    return from_year, to_year


STREAM_SCHEMAS = {
    "decades": schemas.DUMP_LINES,
    "truth": schemas.TRIPLES,
    "profiles": schemas.DUMP_CHUNKS,
    "daily-decades": schemas.DUMP_CHUNKS,
    "daily-accuracy": schemas.DUMP_CHUNKS,
}
OPTIONS: dict[str, dict] = {
    "dump": {"help": "folder of the dump's text files, or its Parquet table"},
    "shards": {
        "nargs": "+",
        "default": ALL_SHARDS,
        "help": "name patterns, or name prefixes if flat; default: all",
    },
    "resume": {
        "action": "store_true",
        "help": "skip the shards that an earlier run finished",
    },
    "shards-per-job": {
        "type": int,
        "help": "finish this many shards at a time; default: all at once",
    },
    "triples": {
        "required": True,
        "help": "pattern of the triple files, or their Parquet table",
    },
    "chunks": {"required": True, "help": "Parquet table of exported chunks"},
    "mentions": {"help": "location of a mention store"},
    "truth": {"help": "location of the truth store"},
    "predicate": {
        "default": INFERRED_YEAR_PREDICATE,
        "help": "the predicate to write: %(default)s",
    },
    "labelled": {"required": True, "help": "location of the labelled store"},
    "index": {"required": True, "help": "location of the year index"},
    "range": {
        "type": year_range,
        "action": "append",
        "help": "like 1939:1945, 1900: or --range=-500:-1",
    },
    "searches": {"help": "Parquet table of from_year and to_year, in place of --range"},
    "jobs": {
        "nargs": "+",
        "choices": JOBS,
        "default": JOBS,
        "help": "outputs to build; default: all",
    },
    "stream": {
        "required": True,
        "choices": STREAM_SCHEMAS,
        "help": "the table to keep current",
    },
    "inbox": {"required": True, "help": "folder in which the files arrive"},
    "files-per-batch": {"type": int, "help": "read at most this many files at a time"},
    "once": {"action": "store_true", "help": "stop after the files that are there now"},
    "name": {
        "required": True,
        "choices": find_queries(),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "tables": {
        "required": True,
        "help": "folder of dump_lines.parquet and the other input tables",
    },
}
SHARD_OPTIONS = ("dump", "shards", "resume", "shards-per-job")
COMMANDS: dict[Callable[[Run], None], Sequence[str]] = {
    Run.decades: SHARD_OPTIONS,
    Run.mentions: SHARD_OPTIONS,
    Run.periods: ("dump", "shards", "mentions"),
    Run.truth: ("triples",),
    Run.infoboxes: ("dump", "shards"),
    Run.inferred: ("dump", "shards", "truth", "predicate"),
    Run.centuries: ("dump", "shards"),
    Run.labelled: (*SHARD_OPTIONS, "truth"),
    Run.evaluate: ("labelled",),
    Run.all: ("dump", "shards", "triples", "jobs"),
    Run.audit: ("dump", "shards", "triples"),
    Run.index: ("dump", "shards"),
    Run.search: ("index", "range", "searches"),
    Run.merge: ("dump", "shards", "chunks"),
    Run.follow: ("stream", "inbox", "truth", "files-per-batch", "once"),
    Run.query: ("name", "tables"),
}


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--output", required=True, help="where to store the result")
    common.add_argument(
        "--layout",
        choices=["nested", "flat", "parquet"],
        default="nested",
        help="the inputs are text with a folder per shard (default), text in one folder, or Parquet",
    )
    group = common.add_argument_group("settings")
    group.add_argument(
        "--ratio",
        type=percent,
        default=DEFAULTS.bc_ratio_pct,
        help="BC ratio in percent: %(default)s",
    )
    group.add_argument(
        "--radius",
        type=int,
        default=DEFAULTS.radius,
        help="years to either side: %(default)s",
    )
    group.add_argument(
        "--max-shards",
        type=int,
        default=DEFAULTS.max_shards,
        help="refuse more than %(default)s",
    )
    group.add_argument(
        "--all-months",
        action="store_true",
        help="also recognise April, October and Oct",
    )
    for name in ("title_marker", "filler_marker", "resource_prefix", "date_predicate"):
        group.add_argument(
            f"--{name.replace('_', '-')}",
            default=getattr(DEFAULTS, name),
            help="%(default)s",
        )

    parser = argparse.ArgumentParser(
        prog="whenabouts", description="Date the articles of a wiki dump."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for command, options in COMMANDS.items():
        sub = commands.add_parser(
            command.__name__,
            parents=[common],
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for option in options:
            sub.add_argument(f"--{option}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. The cluster and its configuration come from ``spark-submit``."""
    options = build_parser().parse_args(argv)
    spark = (
        SparkSession.builder.appName("whenabouts")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    options.command(Run(spark, options))
