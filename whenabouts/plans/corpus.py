"""Input and intermediate datasets shared by the queries."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from whenabouts.jobs.labelled import store_labelled
from whenabouts.jobs.mentions import store_mentions
from whenabouts.jobs.truth import store_truth
from whenabouts.operators import dating
from whenabouts.operators.evaluation import flag_hits
from whenabouts.operators.links import LinkGraph
from whenabouts.operators.mentions import mention_lines
from whenabouts.operators.records import deduplicate_chunks, split_records
from whenabouts.operators.truth import count_truth, join_truth
from whenabouts.settings import Settings
from whenabouts.sources.scratch import materialize, new_scratch_path
from whenabouts.sources.stores import ShardedStore, VersionedTable
from whenabouts.sources.tables import read_chunks, read_dump, read_triples
from whenabouts.sources.text_files import (
    TextDump,
    read_triple_files,
    write_dump_files,
    write_triple_files,
)


@dataclass(frozen=True)
class Corpus:
    """The input tables in one directory and the datasets derived from them with the given settings."""

    spark: SparkSession
    data_dir: str
    settings: Settings

    @cached_property
    def dump(self) -> DataFrame:
        return read_dump(self.spark, self.data_dir)

    @cached_property
    def triples(self) -> DataFrame:
        return read_triples(self.spark, self.data_dir)

    @cached_property
    def chunks(self) -> DataFrame:
        return read_chunks(self.spark, self.data_dir)

    def records(self) -> DataFrame:
        """Deduplicate the exported chunks and split them into records."""
        return split_records(deduplicate_chunks(self.chunks), self.settings)

    def truth_counts(self) -> DataFrame:
        return count_truth(self.triples, self.settings)

    def graph(self) -> LinkGraph:
        return LinkGraph(self.dump, self.settings)

    def mention_lines(self, **extra_cols: Column) -> DataFrame:
        """Return the retained article lines with their mentions, materialized for reuse."""
        return materialize(mention_lines(self.dump, self.settings, **extra_cols))

    def voted(self) -> DataFrame:
        """Return the mention counts and predicted era of every cleaned article."""
        return dating.articles_with_era(self.dump, self.settings)

    def dated(self) -> DataFrame:
        """Return the cleaned articles that are assigned a period."""
        return dating.dated_articles(self.dump, self.settings)

    def labelled(self) -> DataFrame:
        """Return mention counts, era and ground truth for labelled articles, so peak detection skips the rest."""
        return join_truth(self.voted(), self.truth_counts())

    def judged(self) -> DataFrame:
        """Return the labelled articles that are assigned a period, flagged as hit or miss."""
        return flag_hits(
            dating.assign_periods(dating.drop_undated(self.labelled()), self.settings)
        )

    def scratch(self, purpose: str) -> str:
        return new_scratch_path(self.spark, purpose)

    def write_dump_files(self) -> TextDump:
        return write_dump_files(self.dump, self.scratch("dump"))

    def write_triple_files(self) -> DataFrame:
        """Write the triples to text files and read them back."""
        return read_triple_files(
            self.spark, write_triple_files(self.triples, self.scratch("triples"))
        )

    def store_mentions(self) -> ShardedStore:
        return store_mentions(
            self.dump, self.scratch("mentions"), settings=self.settings
        )

    def store_truth(self) -> VersionedTable:
        return store_truth(self.triples, self.scratch("truth"), self.settings)

    def store_labelled(self) -> ShardedStore:
        output_dir = self.scratch("labelled")
        return store_labelled(
            self.dump,
            self.store_truth(),
            output_dir,
            settings=self.settings,
            resume=True,
        )
