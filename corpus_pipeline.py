"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` contains the auxiliary tables ``labels`` and ``benchmark``. The first four stages return
documents and preserve every input column, regardless of its name.

Each text is loaded in full, so a task needs dozens of times its size in memory (tested up to 10 MB).
Rows with null or empty text pass through the first four stages unchanged and are packed as just the
end token ID. Rows that share a ``doc_id`` are not treated as duplicates of each other, and a row with
a null ``doc_id`` is never a near duplicate. Empty input produces empty output.

Unless the session already configures an Arrow batch size, the stages set a small one, which remains
in effect afterwards.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from whenabouts.llm.cuts import WordRemover
from whenabouts.llm.decontamination import BenchmarkIndex, decontaminate
from whenabouts.llm.frames import restore_columns, alias_passthrough_columns
from whenabouts.llm.jaccard_join import drop_near_duplicates
from whenabouts.llm.memory import limit_arrow_batch_size
from whenabouts.llm.packing import pack_documents
from whenabouts.llm.queries import (
    TOXIC_ABOVE,
    describe_pieces,
    read,
    standard_encoding,
    with_toxicity,
)
from whenabouts.llm.suffix_dedup import remove_repeated_bytes
from whenabouts.sources.scratch import materialize_steps

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic."""
    limit_arrow_batch_size(spark)
    scored = with_toxicity(
        alias_passthrough_columns(docs, "doc_id", "text"), read(spark, sf_dir, "labels")
    )
    return restore_columns(
        scored.where(col("probabilities.toxic") <= TOXIC_ABOVE), docs
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 50 bytes or more that occur in an earlier document, aligned to word boundaries.

    Partially removing a benchmark item would leave fragments too short for the next stage to detect.
    Items are therefore matched in the original text, and any that overlap a removed span are removed in full.
    """
    limit_arrow_batch_size(spark)
    word_remover = WordRemover(BenchmarkIndex.build(read(spark, sf_dir, "benchmark")))
    return _refresh_documents(
        remove_repeated_bytes(
            alias_passthrough_columns(docs, "doc_id", "text", "n_chars"),
            cut=word_remover,
        ),
        docs,
    )


def cut_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Decontaminate documents by removing passages that match benchmark items."""
    limit_arrow_batch_size(spark)
    cleaned = decontaminate(
        alias_passthrough_columns(docs, "text", "n_chars"),
        read(spark, sf_dir, "benchmark"),
    )
    return _refresh_documents(cleaned, docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and its position in a 2,048-token sequence."""
    limit_arrow_batch_size(spark)
    return describe_pieces(pack_documents(docs, standard_encoding()), "ids")


STAGES: list[tuple[str, Stage]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("decontamination", cut_test_items),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's output is materialized in the shared directory and deleted once the next is written.
    """
    steps = [partial(_apply_stage, stage, spark, sf_dir) for _, stage in STAGES]
    return materialize_steps(read(spark, sf_dir, "documents"), steps)


def _apply_stage(
    stage: Stage, spark: SparkSession, sf_dir: str, docs: DataFrame
) -> DataFrame:
    return stage(spark, docs, sf_dir)


def _refresh_documents(cut: DataFrame, docs: DataFrame) -> DataFrame:
    """Drop rows left blank by span removal, recompute ``n_chars`` for modified rows and restore the input columns."""
    is_modified = size("removed") > 0
    retained_docs = cut.where(~is_modified | col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        retained_docs = retained_docs.withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(col("n_chars"))
        )
    return restore_columns(retained_docs, docs)
