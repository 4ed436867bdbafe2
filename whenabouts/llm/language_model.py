"""Score texts with an n-gram language model whose counts live in a log-frequency Bloom filter.

The model holds every n-gram of its training texts, in about three bytes each, so it grows with
them. It is cut by hash into *shards* of bounded size, each built by one task and stored as one row.

A model of up to ``BROADCAST_BYTES`` is broadcast, and texts are scored where they are read. A
larger one stays where it is: each block of texts sends its distinct n-grams to their shards, which
probe for them and send the levels back. Both ways give the same scores. In either direction an
n-gram travels once per block, however frequent it is.

Beside its filter a shard keeps the exact count of each of its words, for a unigram baseline.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from whenabouts.llm.arrays import (
    MIX_FIRST,
    RaggedArray,
    mix64,
    lengths_to_offsets,
    run_offsets,
    segment_sums,
)
from whenabouts.llm.census import BLOCK_BYTES, Blocks
from whenabouts.llm.copies import apply_deduplicated
from whenabouts.llm.count_filter import LogQuantiser, build_filter, probe_levels
from whenabouts.llm.frames import (
    repartition_by_keys,
    estimate_num_partitions,
    restore_columns,
    alias_passthrough_columns,
    slice_by_bytes,
)
from whenabouts.llm.parcels import FAN_OUT, Entries, MessageRouter
from whenabouts.llm.texts import Texts, Words
from whenabouts.sources.scratch import materialize_with_metrics

BROADCAST_BYTES = 32 * 2**20
# What stands in for the hash of a word at the end of a text, and before its start.
END = 0

SHARD_SCHEMA = (
    "shard bigint, filter binary, words binary, counts binary, n_tokens bigint"
)
SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"
# An n-gram is known by its shard, its length and 32 bits of its hash. A single word brings the ``rest`` too.
NGRAM_FIELDS = {"to": "<u4", "length": "u1", "key": "<u4", "rest": "<u4"}
REPORT = NGRAM_FIELDS | {"count": "<u4"}
REQUEST = NGRAM_FIELDS | {"block": "<u4"}
RESPONSE_FIELDS = {"to": "<u4", "shard": "<u4", "level": "u1", "count": "<i8"}


@dataclass(frozen=True)
class Smoothing:
    """How probabilities follow from quantised counts c, for n-grams of up to ``order`` tokens.

    A token alone has the add-one estimate. After a context h it has, with h' for h without its first token,

        P(w | h) = λ c(h w) / c(h) + (1 - λ) P(w | h'),    λ = trust * c(h) / (c(h) + prior).

    So an unseen context is skipped, a rare one counts little, and none counts more than ``trust``.
    """

    order: int = 2
    scale: LogQuantiser = LogQuantiser(1.5)
    trust: float = 0.5
    prior: float = 4.0

    def __post_init__(self) -> None:
        if self.order < 1 or not 0 <= self.trust < 1 or self.prior <= 0:
            raise ValueError(
                "the order and the prior must be positive, and the trust at least 0 and below 1"
            )


@dataclass(frozen=True)
class Estimator:
    """All that a task needs of a model, apart from its shards.

    Attributes:
        n_tokens: How many tokens the training texts have.
        n_types: How many of these are different.
    """

    smoothing: Smoothing
    n_shards: int
    n_tokens: int
    n_types: int

    def grams(self, texts: Texts) -> NgramBatch:
        return NgramBatch(texts, self.smoothing.order, self.n_shards)

    def scores(
        self, grams: NgramBatch, levels: np.ndarray, word_counts: np.ndarray
    ) -> dict[str, np.ndarray]:
        """The columns of ``SCORES``, from the level and the exact word count of each of ``grams.entries``."""
        smoothing = self.smoothing
        everything = self.n_tokens + self.n_types + 1
        exact = word_counts[grams.ending_at[0]]
        shorter = levels[grams.ending_at[0]]
        probabilities = np.minimum(
            (smoothing.scale.counts(shorter) + 1) / everything, 1
        )
        for length, entry in enumerate(grams.ending_at[1:], 2):
            contexts = np.roll(shorter, 1)
            if length > 2:
                contexts[grams.offsets[:-1]] = 0
            # No n-gram is more frequent than its two parts, which undoes most false positives.
            shorter = np.minimum(levels[entry], np.minimum(contexts, shorter))
            seen = smoothing.scale.counts(shorter)
            context_seen = smoothing.scale.counts(contexts)
            probabilities += (
                smoothing.trust
                * (seen - context_seen * probabilities)
                / (context_seen + smoothing.prior)
            )
        return {
            "n_tokens": np.diff(grams.offsets),
            "n_known": segment_sums((exact > 0).astype(np.int64), grams.offsets),
            "base_score": segment_sums(
                np.log10((exact + 1) / everything), grams.offsets
            ),
            "score": segment_sums(np.log10(probabilities), grams.offsets),
        }


@dataclass(frozen=True)
class LanguageModel:
    """A table with a row of ``SHARD`` for each shard that holds anything, and the bytes in all of them."""

    estimator: Estimator
    shards: DataFrame
    n_bytes: int


class NgramBatch:
    """The n-grams that end at each token of some texts. An end token also stands before each text.

    Attributes:
        offsets: Where each text's tokens begin.
        entries: The distinct n-grams with the fields of ``REPORT``, shortest first.
        ending_at: For each length, the entry of the n-gram that ends at each token.
    """

    def __init__(self, texts: Texts, order: int, n_shards: int) -> None:
        words = Words(pc.ascii_lower(texts))
        tokens = hashes = np.insert(words.hashes(), words.offsets[1:], END)
        self.offsets = words.offsets + np.arange(len(words.offsets))
        self.ending_at, distinct, counts = [], [], []
        for length in range(1, order + 1):
            if length > 1:
                contexts = np.roll(hashes, 1)
                contexts[self.offsets[:-1]] = END
                hashes = mix64(contexts * MIX_FIRST + tokens)
            numbered = pa.array(hashes).dictionary_encode()
            self.ending_at.append(numbered.indices.to_numpy() + sum(map(len, distinct)))
            distinct.append(numbered.dictionary.to_numpy())
            counts.append(np.bincount(numbered.indices.to_numpy()))
        hashes = np.concatenate(distinct)
        lengths = np.repeat(
            np.arange(1, order + 1, dtype=np.uint8), [*map(len, distinct)]
        )
        upper = (hashes >> 32).astype(np.uint32)
        self.entries = {
            "to": upper % n_shards,
            "length": lengths,
            "key": hashes.astype(np.uint32),
            "rest": upper * (lengths == 1),
            "count": np.concatenate(counts, dtype=np.uint32, casting="unsafe"),
        }


class ShardLookup:
    """Some rows of ``SHARD``, ready to be probed. Any other shard is taken to be empty."""

    def __init__(self, rows: pa.Table) -> None:
        self.numbers = rows["shard"].combine_chunks().cast(pa.uint32())
        filters = RaggedArray.from_binary(rows["filter"], "<u8")
        self.filters = RaggedArray(
            np.append(filters.values, np.uint64(0)),
            lengths_to_offsets([*filters.lengths, 1]),
        )
        words, counts = (
            RaggedArray.from_binary(rows[name], "<u8").values
            for name in ("words", "counts")
        )
        order = np.argsort(words, kind="stable")
        self.words = np.append(words[order], ~np.uint64(0))
        self.counts = np.append(counts[order].view(np.int64), 0)

    def look_up(self, grams: Entries) -> tuple[np.ndarray, np.ndarray]:
        """The level of each n-gram, and the exact count of those that are single words."""
        which = (
            pc.index_in(grams["to"], self.numbers)
            .fill_null(len(self.numbers))
            .to_numpy()
        )
        is_word = grams["length"] == 1
        counts = np.zeros(len(which), np.int64)
        words = _word_hashes(grams, is_word)
        at = np.searchsorted(self.words, words)
        counts[is_word] = self.counts[at] * (self.words[at] == words)
        return probe_levels(self.filters, which, _bloom_filter_keys(grams)), counts


BIGRAMS = Smoothing()


def train_language_model(
    documents: DataFrame,
    smoothing: Smoothing = BIGRAMS,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> LanguageModel:
    """Count every n-gram of every ``text``. There is about one shard for each ``block_bytes`` of text.

    Tokens are the words between ASCII white space, with A-Z as a-z, and then one end token. Words
    are told apart by 64-bit hashes. A null or blank text is just that end. Repeated rows all count.
    From an empty table comes a model under which every text has probability 1. The rows must read
    the same every time, as those of a stored table do.
    """
    n_shards = estimate_num_partitions(documents, block_bytes)
    reports = MessageRouter(REPORT, n_shards, fan_out)

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stretch in slice_by_bytes(batch["text"], block_bytes):
                grams = NgramBatch(batch["text"][stretch], smoothing.order, n_shards)
                yield from reports.pack(
                    grams.entries, int(grams.entries["key"].sum()) % n_shards
                ).to_batches()

    def build(parcels: pa.Table) -> pa.Table:
        return _build_shard(
            parcels["address"][0].as_py(), reports.unpack(parcels), smoothing.scale
        )

    reported = reports.deliver(
        documents.select("text").mapInArrow(report, reports.schema)
    )
    shards, seen = materialize_with_metrics(
        reported.applyInArrow(build, SHARD_SCHEMA),
        n_tokens=zeroifnull(F.sum("n_tokens")),
        word_bytes=zeroifnull(F.sum(F.length("words"))),
        filter_bytes=zeroifnull(F.sum(F.length("filter"))),
    )
    estimator = Estimator(
        smoothing, n_shards, seen["n_tokens"], seen["word_bytes"] // 8
    )
    return LanguageModel(
        estimator, shards, seen["filter_bytes"] + 2 * seen["word_bytes"]
    )


def score_texts(
    documents: DataFrame,
    model: LanguageModel,
    broadcast_bytes: int = BROADCAST_BYTES,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Add ``score``, the base-10 logarithm of the probability of ``text``, and what puts it into proportion.

    These are ``n_tokens``, with the end; ``n_known``, those of them that occur in training; and
    ``base_score``, the score under add-one probabilities of single tokens from exact counts. The three
    sizes bound the memory of tasks and never change the result.

    A null or blank text is scored as its end token. Equal texts get equal scores, whatever their
    ``doc_id``. A text is read whole, and takes about 40 times its size in a task's memory.
    """
    rows = alias_passthrough_columns(documents, "doc_id", "text")
    if model.n_bytes <= broadcast_bytes:
        scored = _score_with_broadcast(model, rows)
    else:
        scored = apply_deduplicated(
            rows, partial(_score_with_shuffle, model, block_bytes, fan_out)
        )
    return restore_columns(scored, documents, *StructType.fromDDL(SCORES_SCHEMA).names)


def _score_with_broadcast(model: LanguageModel, rows: DataFrame) -> DataFrame:
    estimator = model.estimator
    shared = rows.sparkSession.sparkContext.broadcast(model.shards.toArrow())

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        shards = ShardLookup(shared.value)
        for texts in batches:
            for grams in (
                estimator.grams(texts[stretch]) for stretch in slice_by_bytes(texts)
            ):
                yield pa.record_batch(
                    estimator.scores(grams, *shards.look_up(grams.entries))
                ).to_struct_array()

    # Unless it is marked so, a filter on the result is pushed down as a second scoring.
    return rows.withColumn(
        "scores", arrow_udf(score, SCORES_SCHEMA).asNondeterministic()("text")
    ).select("*", "scores.*")


def _score_with_shuffle(
    model: LanguageModel, block_bytes: int, fan_out: int, rows: DataFrame
) -> DataFrame:
    estimator = model.estimator
    blocks = Blocks(rows, block_bytes, fan_out)
    requests = MessageRouter(REQUEST, estimator.n_shards, fan_out)
    answers = MessageRouter(RESPONSE_FIELDS, blocks.count, fan_out)
    schema = StructType([*rows.schema, *StructType.fromDDL(SCORES_SCHEMA)])

    def ask(block: pa.Table) -> pa.Table:
        number = block["block"][0].as_py()
        entries = estimator.grams(block["text"]).entries
        return requests.pack(
            entries | {"block": np.full_like(entries["to"], number)}, number
        )

    def answer(parcels: pa.Table, shard: pa.Table) -> pa.Table:
        asked = requests.unpack(parcels)
        levels, counts = ShardLookup(shard).look_up(asked)
        found = {
            "to": asked["block"],
            "shard": asked["to"],
            "level": levels,
            "count": counts,
        }
        return answers.pack(found, int(asked["to"].max(initial=0)))

    def score(block: pa.Table, parcels: pa.Table) -> pa.Table:
        grams = estimator.grams(block["text"])
        found = answers.unpack(parcels)
        # Each shard answers in the order in which it was asked.
        answer_of = np.empty(len(found["shard"]), np.int64)
        answer_of[np.argsort(grams.entries["to"], kind="stable")] = np.argsort(
            found["shard"], kind="stable"
        )
        scores = estimator.scores(
            grams, found["level"][answer_of], found["count"][answer_of]
        )
        return pa.table(
            [*block.drop_columns("block").columns, *scores.values()],
            schema=to_arrow_schema(schema),
        )

    shards = repartition_by_keys(model.shards, estimator.n_shards, "shard").groupBy(
        "shard"
    )
    answered = (
        requests.deliver(blocks.each(ask, requests.schema))
        .cogroup(shards)
        .applyInArrow(answer, answers.schema)
    )
    return blocks.meet(
        answers.forward(answered).withColumnRenamed("address", "block"), score, schema
    )


def _build_shard(number: int, reports: Entries, scale: LogQuantiser) -> pa.Table:
    keys, counts = _sum_by_key(_bloom_filter_keys(reports), reports["count"])
    is_word = reports["length"] == 1
    words, word_counts = _sum_by_key(
        _word_hashes(reports, is_word), reports["count"][is_word]
    )
    arrays = {
        "filter": build_filter(keys, scale.levels(counts)),
        "words": words,
        "counts": word_counts,
    }
    contents = {
        name: [values.astype("<u8").tobytes()] for name, values in arrays.items()
    }
    return pa.table({"shard": [number], **contents, "n_tokens": [word_counts.sum()]})


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    runs = run_offsets(keys[order])
    return keys[order[runs[:-1]]], segment_sums(counts[order].astype(np.int64), runs)


def _bloom_filter_keys(grams: Entries) -> np.ndarray:
    return grams["length"].astype(np.int64) << 32 | grams["key"]


def _word_hashes(grams: Entries, is_word: np.ndarray) -> np.ndarray:
    return grams["rest"][is_word].astype(np.uint64) << 32 | grams["key"][is_word]
