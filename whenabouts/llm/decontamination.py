"""Remove passages that overlap with benchmark items from training documents.

The benchmark is split into partitions of bounded size. A task builds a suffix automaton for each
partition and writes it to shared storage, where executors fetch it. Documents are matched map-side,
so the corpus is scanned once, tokenized once and never shuffled or materialized. A match counts once
it reaches a fixed number of words, or a given fraction of an item that contains it.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import SparkFiles, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, pmod, xxhash64

from whenabouts.llm.arrays import RaggedArray
from whenabouts.llm.automaton import SuffixAutomaton
from whenabouts.llm.frames import (
    estimate_num_partitions,
    restore_columns,
    alias_passthrough_columns,
    slice_by_bytes,
)
from whenabouts.llm.texts import ALPHANUMERIC, SPANS_TYPE, Spans, Texts, Words
from whenabouts.sources.scratch import new_scratch_path

AUTOMATON_BYTES = 4 * 2**20
# A task loads one automaton at a time and matches TURN_BYTES of text against it, in chunks of SCAN_BYTES.
TURN_BYTES, SCAN_BYTES = 16 * 2**20, 2 * 2**20
MATCH_SCHEMA = (
    f"n_words bigint, removed {SPANS_TYPE}, item_ids array<string>, rest string"
)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Remove spans of ``text`` that match ``min_words`` consecutive words of an item, or ``min_coverage`` of its words.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits
    and non-ASCII characters, and matching ignores ASCII case. Adds ``n_words`` (the original word
    count), ``removed`` (the maximal spans of removed words) and ``item_ids`` (the distinct ids of the
    matched items, as sorted strings). Each automaton indexes about ``automaton_bytes`` of benchmark
    text; this setting never affects the result.

    Null and empty texts in either input have no words and are left unchanged. Matches of an item with
    a null id are removed but not listed. Duplicate items count once, and duplicate documents get the
    same result. Each text is loaded in full, so a task needs a few dozen times its size in memory.
    Texts of up to 10 MB are tested.
    """
    index = BenchmarkIndex.build(benchmark, min_words, min_coverage, automaton_bytes)
    matches_df = (
        alias_passthrough_columns(documents, "text")
        .withColumn("found", index.search("text"))
        .select("*", "found.*")
    )
    return restore_columns(
        matches_df.withColumn("text", coalesce("rest", "text")),
        documents,
        "n_words",
        "removed",
        "item_ids",
    )


@dataclass(frozen=True)
class BenchmarkIndex:
    """A benchmark's serialized suffix automata, referenced by file name."""

    files: tuple[str, ...]

    @staticmethod
    def build(
        benchmark: DataFrame,
        min_words: int = 10,
        min_coverage: float = 1.0,
        automaton_bytes: int = AUTOMATON_BYTES,
    ) -> BenchmarkIndex:
        if min_words < 1 or not 0 < min_coverage <= 1:
            raise ValueError(
                "min_words must be positive, and min_coverage above 0 and at most 1"
            )

        def build_matcher(partition: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "matcher": [
                        cloudpickle.dumps(
                            BenchmarkMatcher(partition, min_words, min_coverage)
                        )
                    ]
                }
            )

        spark = benchmark.sparkSession
        items_df = benchmark.select(col("item_id").cast("string"), "text").distinct()
        partition_id = pmod(
            xxhash64("item_id", "text"),
            lit(estimate_num_partitions(items_df, automaton_bytes)),
        )
        matchers_df = (
            items_df.withColumn("part", partition_id)
            .groupBy("part")
            .applyInArrow(build_matcher, "matcher binary")
        )
        # Executors added later also fetch these files, so they must exist for the lifetime of the application.
        output_dir = new_scratch_path(spark, "automata")
        matchers_df.write.option("maxRecordsPerFile", 1).parquet(output_dir)
        paths = spark.read.schema(matchers_df.schema).parquet(output_dir).inputFiles()
        for path in paths:
            spark.sparkContext.addFile(path)
        return BenchmarkIndex(tuple(path.rpartition("/")[2] for path in paths))

    def search(self, text: Column | str) -> Column:
        """Return a ``MATCH_SCHEMA`` struct for each text. Its ``rest`` field is null if nothing is removed."""

        def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in (
                batch[chunk]
                for batch in batches
                for chunk in slice_by_bytes(batch, TURN_BYTES)
            ):
                yield from (scan.findings() for _, scan in self.scan(texts))

        # Mark the UDF nondeterministic, or predicate pushdown on its result would run the search twice.
        return arrow_udf(search, MATCH_SCHEMA).asNondeterministic()(text)

    def scan(self, texts: Texts) -> list[tuple[slice, Scan]]:
        """Match each chunk of ``texts`` against all automata. Runs on executors."""
        scans = [
            (chunk, Scan(texts[chunk])) for chunk in slice_by_bytes(texts, SCAN_BYTES)
        ]
        for matcher in self._matchers():
            for _, scan in scans:
                scan.match(matcher)
        return scans

    def _matchers(self) -> Iterator[BenchmarkMatcher]:
        for name in self.files:
            for serialized in pq.ParquetFile(SparkFiles.get(name)).read(
                use_threads=False
            )["matcher"]:
                yield pickle.loads(serialized.as_buffer())


class BenchmarkMatcher:
    """The suffix automaton, item ids and vocabulary of one benchmark partition."""

    def __init__(self, items: pa.Table, min_words: int, min_coverage: float) -> None:
        words = Words(items["text"], ALPHANUMERIC)
        encoded = _dictionary_encode_words(words)
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        sequences = RaggedArray(encoded.indices.to_numpy(), words.offsets)
        coverage = Fraction(min_coverage).limit_denominator(10**6)
        window_lengths = (
            -(-sequences.lengths * coverage.numerator // coverage.denominator)
        ).clip(1, min_words)
        self.automaton = SuffixAutomaton(
            sequences, window_lengths, len(self.vocabulary)
        )


class Scan:
    """A batch of texts, tokenized once, and the matches accumulated across automata."""

    def __init__(self, texts: Texts) -> None:
        self.words = Words(texts, ALPHANUMERIC)
        self.numbered = _dictionary_encode_words(self.words)
        self.removed = Spans(*np.empty((3, 0), np.int64))
        self.items = [
            pa.table(
                {"row": pa.array([], pa.int64()), "item_id": pa.array([], pa.string())}
            )
        ]

    def match(self, matcher: BenchmarkMatcher) -> None:
        automaton = matcher.automaton
        offsets = self.words.offsets
        word_ids = (
            pc.index_in(self.numbered.dictionary, matcher.vocabulary)
            .fill_null(-1)
            .take(self.numbered.indices)
        )
        states, lengths = automaton.longest_matches(
            RaggedArray(word_ids.to_numpy(), offsets)
        )
        positions = np.flatnonzero(lengths >= automaton.triggers[states])
        hits = Spans.locate(offsets, positions, positions + 1)

        # Deduplicate hits so that a repeated phrase, which may match many items, is expanded once per text.
        hit_keys = np.stack(
            [
                hits.rows,
                states[positions],
                np.minimum(lengths[positions], automaton.longest_window),
            ]
        )
        (rows, *unique_hits), inverse = np.unique(hit_keys, axis=1, return_inverse=True)
        matches, marks = automaton.windows_within(*unique_hits)
        max_lengths = np.zeros(len(rows), np.int64)
        np.maximum.at(max_lengths, matches, automaton.mark_lengths[marks])
        self.removed = Spans(
            hits.rows, hits.ends - max_lengths[inverse], hits.ends
        ).merged(self.removed)

        row_item_keys = np.unique(rows[matches] << 32 | automaton.mark_items[marks])
        self.items.append(
            pa.table(
                {
                    "row": row_item_keys >> 32,
                    "item_id": matcher.item_ids.take(row_item_keys & 0xFFFFFFFF),
                }
            )
        )

    def findings(self) -> pa.StructArray:
        words = self.words
        removed = self.removed
        n_texts = len(self.words.utf8)
        items = (
            pa.concat_tables(self.items)
            .drop_null()
            .group_by(["row", "item_id"], use_threads=False)
            .aggregate([])
        )
        items = items.sort_by([("row", "ascending"), ("item_id", "ascending")])
        item_offsets = np.searchsorted(items["row"].to_numpy(), np.arange(n_texts + 1))
        has_removals = np.bincount(removed.rows, minlength=n_texts) > 0
        columns = {
            "n_words": np.diff(words.offsets),
            "removed": removed.to_arrow(n_texts),
            "item_ids": pa.ListArray.from_arrays(
                item_offsets, items["item_id"].combine_chunks()
            ),
            "rest": pc.if_else(
                has_removals, words.without(removed).view(pa.string()), None
            ),
        }
        return pa.record_batch(columns).to_struct_array()


def _dictionary_encode_words(words: Words) -> pa.DictionaryArray:
    return pc.ascii_lower(words.take().view(pa.large_string())).dictionary_encode()
