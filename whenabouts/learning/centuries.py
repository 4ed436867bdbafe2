"""Predict an article's century from its words, so articles without dates can also be classified.

The model is multinomial naive Bayes. Each century's word frequencies are smoothed towards the corpus
distribution (Dirichlet smoothing; Zhai and Lafferty, 2001). Additive smoothing would overwhelm the counts of the
many centuries with few articles. The model is stored as two tables, so the vocabulary size is not capped.

Articles are scored in groups of bounded size. Each group fetches the weights for each of its words once,
so the article x word x century product is aggregated within tasks and never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    zeroifnull,
)

from whenabouts.functions.text import title_fold
from whenabouts.functions.years import to_century
from whenabouts.learning.holdout import with_holdout
from whenabouts.operators.segment import clean_headers, kept_lines
from whenabouts.operators.truth import join_truth
from whenabouts.operators.words import count_words
from whenabouts.partitioning import skewed_join
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

# Candidate smoothing strengths: the total pseudo-count added to each century, distributed by corpus
# frequency. The value is selected by accuracy on a validation fold of the training titles.
SMOOTHINGS = [10.0**power for power in range(2, 8)]
VALIDATION_FOLD = 1
# Target word-count rows per group, and the bytes of text per row used to estimate the row count in advance.
GROUP_WORDS, BYTES_PER_WORD = 2**20, 10


def fit_century_model(
    dump: DataFrame, truth_counts: DataFrame, root: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the model, save it and its holdout accuracy under ``root``, and score all cleaned articles."""
    scored = materialize_with_cleanup(
        lambda: _fit_and_score(dump, truth_counts, root, settings)
    )
    report = scored.where("held_out AND truth_century IS NOT NULL").selectExpr(
        "count(*) AS held_out",
        "avg(CAST(predicted_century = truth_century AS INT)) AS accuracy",
    )
    report.write.parquet(f"{root}/report")
    return scored


def predict_centuries(articles: DataFrame, words: DataFrame, root: str) -> DataFrame:
    """Add ``predicted_century``. Articles with no in-vocabulary words fall back to the most frequent century.

    Unless ``words`` already has a ``word_group`` column, it is split into groups of whole articles.
    """
    spark = articles.sparkSession
    word_model, century_model = (
        spark.read.parquet(f"{root}/model/{name}") for name in ("words", "centuries")
    )
    smoothing = century_model.agg(F.max("smoothing")).first()[0] or SMOOTHINGS[0]
    if "word_group" not in words.columns:
        words = _store_word_groups(
            words, articles.select("article_id").distinct(), words.count()
        )
    predicted = _predict(articles, words, word_model, century_model, [smoothing])
    return predicted.select(
        *articles.columns, col("predictions")[0].alias("predicted_century")
    )


def _fit_and_score(
    dump: DataFrame, truth_counts: DataFrame, root: str, settings: Settings
) -> DataFrame:
    text_bytes = zeroifnull(F.sum(octet_length("line")))
    lines, metrics = materialize_with_metrics(
        kept_lines(dump, settings, line=col("line")), bytes=text_bytes
    )
    labelled = with_holdout(join_truth(clean_headers(lines), truth_counts, "left"))
    truth_century = to_century(array_min("truth.year")).alias("truth_century")
    articles = materialize(
        labelled.select(
            "article_id", "held_out", truth_century, title_fold("title").alias("fold")
        )
    )
    words = _store_word_groups(
        count_words(lines, settings), articles, metrics["bytes"] // BYTES_PER_WORD
    )
    train_data = [
        df.where("NOT held_out AND truth_century IS NOT NULL")
        for df in (articles, words)
    ]
    word_model, century_model = _fit_naive_bayes(*train_data)
    word_model.write.parquet(f"{root}/model/words")
    smoothing = lit(_tune_smoothing(*train_data))
    century_model.withColumn("smoothing", smoothing).write.parquet(
        f"{root}/model/centuries"
    )
    return predict_centuries(articles.drop("fold"), words, root)


def _store_word_groups(
    words: DataFrame, articles: DataFrame, n_words: int
) -> DataFrame:
    """Join word counts to articles and materialize them by ``word_group``. ``n_words`` is the estimated row count."""
    n_groups = max(-(-n_words // GROUP_WORDS), 1)
    joined = words.repartition(n_groups, "article_id").join(
        articles.repartition(n_groups, "article_id"), "article_id"
    )
    return materialize(
        joined.withColumn("word_group", pmod(F.hash("article_id"), lit(n_groups)))
    )


def _tune_smoothing(train_articles: DataFrame, words: DataFrame) -> float:
    """Return the smoothing value with the best validation accuracy, preferring the smallest on ties."""
    is_validation = col("fold") == VALIDATION_FOLD
    model = _fit_naive_bayes(
        train_articles.where(~is_validation), words.where(~is_validation)
    )
    predicted = _predict(
        train_articles.where(is_validation),
        words.where(is_validation),
        *model,
        SMOOTHINGS,
    )
    n_correct = predicted.selectExpr(
        *(f"count_if(predictions[{i}] = truth_century)" for i in range(len(SMOOTHINGS)))
    ).first()
    return SMOOTHINGS[n_correct.index(max(n_correct))]


def _fit_naive_bayes(
    train_articles: DataFrame, words: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return word weights (count per century / relative corpus frequency) and per-century article and word totals."""
    century = col("truth_century").alias("century")
    word_counts = materialize(words.groupBy("word", century).agg(F.sum("n").alias("n")))
    century_totals = word_counts.groupBy("century").agg(F.sum("n").alias("words"))
    by_word = word_counts.groupBy("word").agg(
        expr("collect_list(struct(century, n)) AS uses"), expr("sum(n) AS total")
    )
    word_model = by_word.withColumn(
        "all_words", word_counts.agg(F.sum("n")).scalar()
    ).selectExpr(
        "word",
        "transform(uses, u -> struct(u.century AS century, u.n / total * all_words AS weight)) AS weights",
    )
    return word_model, train_articles.groupBy(century).agg(
        count("*").alias("articles")
    ).join(century_totals, "century", "left")


def _predict(
    articles: DataFrame,
    words: DataFrame,
    word_model: DataFrame,
    century_model: DataFrame,
    smoothings: Sequence[float],
) -> DataFrame:
    """Add ``predictions``, the top-scoring century for each smoothing value, preferring the latest on ties.

    A century's score is its log prior, minus a penalty per in-vocabulary word, plus a log lift per word seen in that century.
    """
    # Ground-truth years have four digits, so at most 200 centuries are collected to the driver.
    centuries = sorted(
        map(
            tuple,
            century_model.select("century", "articles", zeroifnull("words")).collect(),
        )
    )

    def score_group(word_counts: pa.Table, model: pa.Table) -> pa.Table:
        word_idx = pc.index_in(word_counts["used_word"], model["word"].combine_chunks())
        word_counts = word_counts.filter(word_idx.is_valid())
        word_idx = word_idx.drop_null().to_numpy().astype(np.intp)
        article_ids, article_idx = np.unique(
            word_counts["article_id"].to_numpy(), return_inverse=True
        )
        term_freqs = word_counts["n"].to_numpy().astype(float)
        n_known_words = np.bincount(article_idx, term_freqs)
        weight_word_idx = pc.list_parent_indices(model["centuries"]).to_numpy()
        weight_centuries, weights = (
            pc.list_flatten(model[name]).to_numpy() for name in ("centuries", "weights")
        )
        best_scores = np.full((len(smoothings), len(article_ids)), -np.inf)
        best_centuries = np.zeros(best_scores.shape, np.int64)
        for century, n_articles, n_words in centuries:
            weight_idx = np.flatnonzero(weight_centuries == century)
            log_lifts = np.zeros(len(model))
            for i, smoothing in enumerate(smoothings):
                log_lifts[weight_word_idx[weight_idx]] = np.log1p(
                    weights[weight_idx] / smoothing
                )
                scores = np.log(n_articles) - n_known_words * np.log1p(
                    n_words / smoothing
                )
                scores += np.bincount(article_idx, term_freqs * log_lifts[word_idx])
                best_centuries[i, scores >= best_scores[i]] = century
                best_scores[i] = np.maximum(best_scores[i], scores)
        predictions = pa.ListArray.from_arrays(
            np.arange(len(article_ids) + 1) * len(smoothings), best_centuries.T.ravel()
        )
        return pa.table({"article_id": article_ids, "predictions": predictions})

    # Both sides of the cogroup derive from ``words``, so alias their columns to avoid ambiguous references.
    group_vocab = words.selectExpr("word_group AS needed_by", "word AS word").distinct()
    flat_model = word_model.selectExpr(
        "word", "weights.century AS centuries", "weights.weight AS weights"
    )
    predicted = (
        words.selectExpr("word_group", "article_id", "word AS used_word", "n")
        .groupBy("word_group")
        .cogroup(skewed_join(group_vocab, flat_model, "word").groupBy("needed_by"))
        .applyInArrow(score_group, "article_id bigint, predictions array<bigint>")
    )
    _, most_frequent_century = max(
        ((n_articles, century) for century, n_articles, _ in centuries),
        default=(0, None),
    )
    fallback = array_repeat(lit(most_frequent_century).cast("bigint"), len(smoothings))
    return articles.join(predicted, "article_id", "left").withColumn(
        "predictions", coalesce("predictions", fallback)
    )
