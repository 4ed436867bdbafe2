"""Predict toxicity categories with a classifier chain (Read et al., 2011).

Each category has a logistic regression model over hashed words and word prefixes, plus the predicted
probabilities of the preceding categories. During training these are out-of-fold predictions, so each
model weights earlier stages by how well they perform on unseen text. Features are scaled by their
log-count ratios (Wang and Manning, 2012), which lets a few discriminative words outweigh a long,
otherwise benign text.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    greatest,
    lit,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from whenabouts.llm.arrays import RaggedArray, mix64, segment_ids, run_offsets
from whenabouts.llm.frames import (
    restore_columns,
    alias_passthrough_columns,
    slice_by_bytes,
)
from whenabouts.llm.linear import SparseRows, fit_logistic, sigmoid
from whenabouts.llm.texts import ALPHANUMERIC, LOW_BYTE_MASKS, Texts, Words
from whenabouts.partitioning import skewed_join
from whenabouts.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_tables,
)

MAX_EXAMPLES = 10_000
MAX_FEATURE_BYTES = 64 * 2**20
# Rarer label combinations are oversampled as if they made up this fraction of the labelled documents.
MIN_SHARE = 0.02
FEATURE_BITS = 22
# Word prefix lengths in bytes, used as a language-independent approximation of stemming.
STEM_BYTES = (4, 5, 6, 7)
# Smoothing term added to the word count, so that a single word cannot dominate a very short text.
LENGTH_PRIOR = 30
# Minimum G-test statistic for a feature to be selected (p = 0.001).
MIN_EVIDENCE = 10.83
# The bias feature is large so that regularization has little effect on the intercept.
BIAS_FEATURE = 10.0


@dataclass(frozen=True)
class ChainStage:
    """One model in a chain. ``dense_weights`` apply to the bias, then to each earlier stage's probability."""

    features: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray

    def predict(self, text_features: SparseRows, dense: np.ndarray) -> np.ndarray:
        return sigmoid(
            _select_columns(text_features, self.features).times(self.weights)
            + dense @ self.dense_weights
        )


@dataclass(frozen=True)
class ClassifierChain:
    categories: tuple[str, ...]
    links: tuple[ChainStage, ...]

    def predict(self, text_features: SparseRows) -> np.ndarray:
        """Return the probability of each category, with one row per text."""
        dense = np.full((text_features.n_rows, 1), BIAS_FEATURE)
        for stage in self.links:
            dense = np.column_stack([dense, stage.predict(text_features, dense)])
        return dense[:, 1:]


def train_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = MAX_EXAMPLES,
    n_folds: int = 3,
    max_feature_bytes: int = MAX_FEATURE_BYTES,
) -> ClassifierChain:
    """Fit a chain in ``categories`` order. ``labels`` has ``doc_id`` and a 0/1 column for each category.

    Trains on a deterministic sample of at most ``max_examples`` labelled documents, or fewer if their
    features exceed ``max_feature_bytes``. Rare label combinations are oversampled so that none is missed.
    Features are extracted from the full texts on the executors, and the models are fitted on the driver.
    A null label excludes the row for that category only. Conflicting duplicate labels resolve to 1.
    A category that lacks positive or negative examples triggers a warning and is never predicted.
    """
    if n_folds < 2:
        raise ValueError("out-of-fold predictions need at least two folds")
    with temporary_tables():
        text_features, targets, doc_keys = _gather(
            _sample_labelled_documents(documents, labels, categories, max_examples),
            max_feature_bytes,
        )

    fold_ids = mix64(doc_keys) % n_folds
    dense = np.full((text_features.n_rows, 1), BIAS_FEATURE)
    stages = []
    for category, target in zip(
        categories,
        targets.reshape(text_features.n_rows, len(categories)).T,
        strict=True,
    ):
        has_label = ~np.isnan(target)
        is_positive = target > 0
        if len(set(is_positive[has_label])) < 2:
            warnings.warn(
                f"{category!r} lacks positive or negative examples, so it is never predicted",
                stacklevel=2,
            )
        stages.append(_fit_stage(text_features, dense, is_positive, has_label))
        if len(stages) < len(categories):
            oof_predictions = np.zeros(text_features.n_rows)
            for held_out in (fold_ids == fold for fold in range(n_folds)):
                oof_predictions[held_out] = _fit_stage(
                    text_features, dense, is_positive, has_label & ~held_out
                ).predict(text_features, dense)[held_out]
            dense = np.column_stack([dense, oof_predictions])
    return ClassifierChain(tuple(categories), tuple(stages))


def score_documents(documents: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Add ``probabilities``, a struct with one field for each category of the chain.

    Null or empty texts score 0 in every category, and identical texts get identical scores. No shuffle is needed.
    Texts are not truncated, so a task needs several dozen times a text's size in memory; tested up to 10 MB.
    """

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        feature_mask = np.zeros(2**FEATURE_BITS, bool)
        for stage in chain.links:
            feature_mask[stage.features] = True
        for texts in batches:
            for row_slice in slice_by_bytes(texts):
                has_text = RaggedArray.from_binary(texts[row_slice]).lengths > 0
                probabilities = (
                    chain.predict(word_features(texts[row_slice], feature_mask)).T
                    * has_text
                )
                yield pa.StructArray.from_arrays(
                    list(probabilities), list(chain.categories)
                )

    schema = StructType([StructField(name, DoubleType()) for name in chain.categories])
    # Mark as nondeterministic so that a filter on the result is not pushed down, which would run the UDF twice.
    score_udf = arrow_udf(score, schema).asNondeterministic()
    return restore_columns(
        alias_passthrough_columns(documents, "text").withColumn(
            "probabilities", score_udf("text")
        ),
        documents,
        "probabilities",
    )


def word_features(texts: Texts, feature_mask: np.ndarray | None = None) -> SparseRows:
    """Return the square root of each hashed feature's frequency per 100 words, limited to ``feature_mask`` if given."""
    words = Words(pc.utf8_lower(texts), ALPHANUMERIC)
    n_words = np.diff(words.offsets)
    word_sizes = words.ends - words.starts
    prefixes = words.heads()
    row_ids = segment_ids(n_words)
    flat_indices = []
    for min_size, hashes in [
        (1, words.hashes()),
        *((size, mix64(prefixes & LOW_BYTE_MASKS[size])) for size in STEM_BYTES),
    ]:
        columns = (hashes >> 64 - FEATURE_BITS).view(np.int64)
        word_indices = np.flatnonzero(
            (word_sizes >= min_size)
            & (True if feature_mask is None else feature_mask[columns])
        )
        flat_indices.append(
            row_ids[word_indices] << FEATURE_BITS | columns[word_indices]
        )
    flat_indices = np.sort(np.concatenate(flat_indices))
    offsets = run_offsets(flat_indices)
    rows, columns = np.divmod(flat_indices[offsets[:-1]], 2**FEATURE_BITS)
    return SparseRows(
        len(texts),
        rows,
        columns,
        np.sqrt(100 * np.diff(offsets) / (n_words[rows] + LENGTH_PRIOR)),
    )


def _sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, categories: Sequence[str], size: int
) -> DataFrame:
    """Return a weighted sample as ``key, turn, answers, text``. ``turn`` is the sampling priority, lowest first."""
    label_array = array(*(F.max(labels[name].cast("double")) for name in categories))
    deduped_labels = labels.groupBy("doc_id").agg(label_array.alias("answers"))
    matched_labels = deduped_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    matched_labels, metrics = materialize_with_metrics(
        matched_labels.withColumn("key", xxhash64("doc_id")), n=count("*")
    )
    sampling_weight = greatest(lit(1), MIN_SHARE * metrics["n"] / col("count"))
    priority = ((col("key") + 2.0**63) / sampling_weight).alias("turn")
    candidates = skewed_join(
        matched_labels, matched_labels.groupBy("answers").count(), "answers"
    ).select(*matched_labels.columns, priority)
    examples = documents.select("doc_id", "text").join(
        broadcast(candidates.orderBy("turn", "key").limit(size)), "doc_id"
    )
    return examples.groupBy("key", "turn", "answers").agg(F.max("text").alias("text"))


def _gather(
    examples: DataFrame, max_bytes: int
) -> tuple[SparseRows, np.ndarray, np.ndarray]:
    """Collect features, labels and keys to the driver for the top-priority examples that fit in ``max_bytes``."""

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                features = word_features(batch["text"][row_slice])
                offsets = np.searchsorted(features.rows, np.arange(features.n_rows + 1))
                output = batch[row_slice].drop_columns("text")
                output = output.append_column(
                    "columns",
                    RaggedArray(features.columns.astype("<i4"), offsets).to_binary(),
                )
                yield output.append_column(
                    "values",
                    RaggedArray(features.values.astype("<f2"), offsets).to_binary(),
                )

    schema = (
        "key bigint, turn double, answers array<double>, columns binary, values binary"
    )
    features_df = materialize(examples.mapInArrow(extract_features, schema))
    sizes = (
        features_df.selectExpr("turn", "length(columns) + length(values) AS size")
        .toArrow()
        .sort_by("turn")
    )
    priority_cutoff = (
        sizes["turn"].to_numpy()[np.cumsum(sizes["size"]) <= max_bytes].max(initial=-1)
    )
    table = features_df.where(col("turn") <= float(priority_cutoff)).toArrow()
    columns = RaggedArray.from_binary(table["columns"], "<i4")
    values = RaggedArray.from_binary(table["values"], "<f2")
    rows = np.repeat(np.arange(len(table), dtype=np.int32), columns.lengths)
    targets = pc.list_flatten(table["answers"]).to_numpy()
    return (
        SparseRows(len(table), rows, columns.values, values.values),
        targets,
        table["key"].to_numpy(),
    )


def _fit_stage(
    text_features: SparseRows,
    dense: np.ndarray,
    is_positive: np.ndarray,
    train_mask: np.ndarray,
) -> ChainStage:
    if is_positive[train_mask].all() or not is_positive[train_mask].any():
        return ChainStage(
            np.empty(0, np.int64),
            np.empty(0),
            -BIAS_FEATURE * np.eye(dense.shape[1])[0],
        )
    feature_ids, scales = _select_discriminative_features(
        text_features, is_positive & train_mask, ~is_positive & train_mask
    )
    selected = _select_columns(text_features, feature_ids)
    scaled = SparseRows(
        selected.n_rows,
        selected.rows,
        selected.columns,
        selected.values * scales[selected.columns],
    )
    weights, dense_weights = fit_logistic(
        scaled, len(feature_ids), dense, is_positive, train_mask
    )
    return ChainStage(feature_ids, weights * scales, dense_weights)


def _select_discriminative_features(
    text_features: SparseRows, is_positive: np.ndarray, is_negative: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features whose rates differ significantly by class (G-test), and their absolute log-count ratios."""
    counts = np.zeros((2, 2**FEATURE_BITS), np.int32)
    for class_counts, class_mask in zip(
        counts, (is_positive, is_negative), strict=True
    ):
        np.add.at(
            class_counts,
            text_features.columns[class_mask[text_features.rows]],
            np.int32(1),
        )
    feature_ids = np.flatnonzero(counts.any(axis=0))
    counts = counts[:, feature_ids]
    class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    g_statistic = 2 * (
        counts * np.log(np.maximum(counts, 1) / (class_fractions * counts.sum(axis=0)))
    ).sum(axis=0)
    is_significant = g_statistic >= MIN_EVIDENCE
    rates = counts[:, is_significant] / class_fractions + 2
    return feature_ids[is_significant], np.abs(np.log(rates[0] / rates[1]))


def _select_columns(text_features: SparseRows, feature_ids: np.ndarray) -> SparseRows:
    """Select the columns in ``feature_ids``, which must be sorted ascending, and reindex them from 0."""
    feature_mask = np.zeros(2**FEATURE_BITS, bool)
    feature_mask[feature_ids] = True
    selected = text_features.where(feature_mask[text_features.columns])
    return SparseRows(
        selected.n_rows,
        selected.rows,
        np.searchsorted(feature_ids, selected.columns),
        selected.values,
    )
