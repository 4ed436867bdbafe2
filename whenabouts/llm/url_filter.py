"""Allow or block URLs using explicit rules, falling back to gradient-boosted trees over URL features."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode,
    expr,
    get,
    greatest,
    length,
    lit,
    log1p,
    log2,
    pmod,
    regexp_count,
    regexp_extract,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from whenabouts.functions.arrays import let
from whenabouts.llm.frames import restore_columns, alias_passthrough_columns
from whenabouts.sources.scratch import materialize, materialize_with_metrics

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 50_000
# Target encodings are computed out of fold to avoid label leakage.
FOLDS = 4
# An extra validation fold, excluded from encoding and training. It is scored like unseen URLs to tune the threshold.
HELD_OUT = -1
# Pseudo-count that smooths the block rate of each URL part towards the overall block rate.
PRIOR_WEIGHT = 10

HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# URL parts that are target-encoded by block rate: the host's suffixes and first label, and both ends of the path.
URL_PART_EXPRESSIONS = {
    "top_domain": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "whole_host": "host",
    "first_label": "substring_index(host, '.', 1)",
    "first_segment": "regexp_extract(path, '^/[^/]*+/?', 0)",
    "extension": r"regexp_extract(path, '\\.([^./]*+)\\z')",
}


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )


@dataclass(frozen=True)
class UrlModel:
    """A GBT model and its URL part counts. ``trees`` is None unless the training data contains both verdicts.

    Attributes:
        threshold: The probability above which a URL is blocked, chosen to maximize held-out accuracy.
        held_out_accuracy: The accuracy at that threshold, or None if there were no held-out examples.
    """

    trees: GBTClassificationModel | None
    part_counts: DataFrame
    block_rate: float
    threshold: float = 0.5
    held_out_accuracy: float | None = None


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` matching ``url`` with its ``verdict`` (both null if none matches).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased.
    The path runs from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    The longest matching rule takes precedence; ties go to the longer host, then to a block rule.
    """
    return restore_columns(
        _with_rule(alias_passthrough_columns(pages, "url"), rules),
        pages,
        "host",
        "path",
        "rule",
        "verdict",
    )


def train_url_model(
    labelled_urls: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_trees: int = 12,
    max_depth: int = 4,
) -> UrlModel:
    """Fit gradient-boosted trees to ``url, verdict`` rows.

    Uses a deterministic sample of at most ``max_examples`` distinct rows, which also bounds the size of
    the broadcast counts. A fifth of the sampled URLs is held out to tune the threshold. Rows with a
    null are dropped. Empty input produces a model that allows every URL.
    """
    valid_df = (
        labelled_urls.select(
            "url", (col("verdict") == BLOCK).cast("double").alias("label")
        )
        .dropna()
        .distinct()
    )
    sample_df = _with_host_and_path(
        valid_df.orderBy(xxhash64("url", "label")).limit(max_examples)
    )
    is_held_out = col("fold") == HELD_OUT
    examples, metrics = materialize_with_metrics(
        sample_df.withColumn("fold", pmod(F.hash("url"), lit(FOLDS + 1)) + HELD_OUT),
        block_rate=coalesce(
            avg(when(~is_held_out, col("label"))), F.round(avg("label")), lit(0.0)
        ),
    )
    block_rate = metrics["block_rate"]
    # Out-of-fold counts: each training example contributes to every fold except its own.
    url_parts = examples.where(~is_held_out).select(
        "label",
        explode(array(*map(_hash_url_part, URL_PART_EXPRESSIONS))).alias("part"),
        array_remove(lit(list(range(HELD_OUT, FOLDS))), col("fold")).alias("folds"),
    )
    aggregates = count("*").alias("n"), F.sum("label").alias("blocked")
    part_counts = materialize(
        url_parts.withColumn("fold", explode("folds"))
        .groupBy("part", "fold")
        .agg(*aggregates)
    )
    if block_rate in (0, 1):
        return UrlModel(None, part_counts, block_rate)
    features_df = materialize(
        _with_features(examples, part_counts, block_rate).select(
            "features", "label", "fold"
        )
    )
    gbt_model = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, seed=0
    ).fit(features_df.where(~is_held_out))
    predictions = (
        gbt_model.transform(features_df.where(is_held_out))
        .select(_block_probability(), "label")
        .toArrow()
    )
    return UrlModel(
        gbt_model,
        part_counts.where(is_held_out),
        block_rate,
        *best_threshold(*map(np.array, predictions.columns)),
    )


def best_threshold(
    probabilities: np.ndarray, labels: np.ndarray
) -> tuple[float, float | None]:
    """Return the most accurate threshold for the 0/1 labels, and its accuracy. Ties go to the one closest to 0.5."""
    if not len(labels):
        return 0.5, None
    edges = np.unique([0, *probabilities, 1])
    thresholds = np.array(
        sorted(
            [0.5, *(edges[1:] + edges[:-1]) / 2],
            key=lambda threshold: abs(threshold - 0.5),
        )
    )
    true_negatives, false_negatives = (
        np.sort(probabilities[labels == label]).searchsorted(thresholds, "right")
        for label in (0, 1)
    )
    n_correct = true_negatives + labels.sum() - false_negatives
    return float(thresholds[n_correct.argmax()]), float(n_correct.max() / len(labels))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Apply rules like ``apply_rules``, then block unmatched URLs whose ``block_probability`` exceeds the threshold.

    A null URL is scored as an empty string. Long URLs are not truncated, and identical URLs get identical verdicts.
    """
    pages_with_rules = _with_rule(alias_passthrough_columns(pages, "url"), rules)
    if model.trees is None:
        scored_df = pages_with_rules.withColumn(
            "block_probability", lit(model.block_rate)
        )
    else:
        features_df = _with_features(
            pages_with_rules.withColumn("fold", lit(HELD_OUT)),
            model.part_counts,
            model.block_rate,
        )
        scored_df = model.trees.transform(features_df).withColumn(
            "block_probability", _block_probability()
        )
    predicted_verdict = when(
        col("block_probability") > model.threshold, BLOCK
    ).otherwise(ALLOW)
    classified_df = scored_df.withColumn(
        "verdict", coalesce("verdict", predicted_verdict)
    )
    return restore_columns(
        classified_df, pages, "host", "path", "rule", "verdict", "block_probability"
    )


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    query = regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "query_length": length(query),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "n_parameters": count_matches(query, "[^&;]+"),
    }


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character from the run lengths of the sorted characters."""

    def find_run_ends(sorted_chars: Column) -> Column:
        ends = transform(
            sorted_chars,
            lambda char, i: when(~char.eqNullSafe(get(sorted_chars, i + 1)), i + 1),
        )
        return array_compact(ends)

    def compute_entropy(ends: Column) -> Column:
        total = element_at(ends, -1)
        probabilities = transform(
            ends, lambda end, i: (end - coalesce(get(ends, i - 1), lit(0))) / total
        )
        return aggregate(probabilities, lit(0.0), lambda acc, p: acc - p * log2(p))

    return let(let(sort_array(split(text, "")), find_run_ends), compute_entropy)


def _block_probability() -> Column:
    return vector_to_array("probability")[1]


def _hash_url_part(kind: str) -> Column:
    return xxhash64(lit(kind), expr(URL_PART_EXPRESSIONS[kind]))


def _with_host_and_path(df: DataFrame) -> DataFrame:
    host, path = (
        regexp_extract(coalesce("url", lit("")), HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return df.withColumns(
        {
            "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
            "path": path,
        }
    )


def _with_rule(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def match_rule(rule: UrlRule) -> Column:
        host_matches = concat(lit("."), "host").endswith(
            f".{rule.host.encode().lower().decode()}"
        )
        return when(
            host_matches & col("path").startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )

    best_match = coalesce(
        *map(match_rule, sorted(rules, key=precedence, reverse=True)),
        lit(None).cast("array<string>"),
    )
    return _with_host_and_path(df).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def _with_features(
    df: DataFrame, part_counts: DataFrame, block_rate: float
) -> DataFrame:
    features = list(
        lexical_features(coalesce("url", lit("")), col("host"), col("path")).values()
    )
    for kind in URL_PART_EXPRESSIONS:
        counts = broadcast(
            part_counts.select("part", "fold", struct("n", "blocked").alias(kind))
        )
        df = df.withColumn("part", _hash_url_part(kind)).join(
            counts, ["part", "fold"], "left"
        )
        n, n_blocked = (
            coalesce(col(kind)[field], lit(0)) for field in ("n", "blocked")
        )
        features += [
            (n_blocked + PRIOR_WEIGHT * block_rate) / (n + PRIOR_WEIGHT),
            log1p(n),
        ]
    return df.withColumn(
        "features",
        array_to_vector(array(*(feature.cast("double") for feature in features))),
    )
