"""Two logistic regression models over article text features, predicting a BC era and a correctly dated period."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, regexp_count, when, zeroifnull

from whenabouts.learning.holdout import with_holdout
from whenabouts.operators.dating import date_articles_from_lines, drop_undated
from whenabouts.operators.evaluation import flag_hits
from whenabouts.operators.evidence import with_support
from whenabouts.operators.mentions import mention_lines
from whenabouts.operators.truth import join_truth
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.scratch import materialize
from whenabouts.sources.tables import create_parameter_grid

# Match era markers anywhere in a line. The date patterns miss those that end a sentence, as in "44 BC."
BC_WORD = r"BCE?\b"
AD_WORD = r"(?=[AC])\b(?:AD|CE)\b"

# Order matters: a saved model has one coefficient per feature, in this order.
FEATURES = (
    "log1p(bc_mentions)",
    "log1p(other_mentions)",
    "bc_mentions / (bc_mentions + other_mentions)",
    "era = 'BC'",
    "log1p(bc_words)",
    "log1p(ad_words)",
    "bc_words / (bc_words + other_mentions + 1)",
    "era = 'AD' AND bc_words > 0",
    "support",
    "log1p(supporting)",
    "supporting = 0",
    "ln(peak_score)",
    "ln(tied_years)",
    "log1p(least(peak_spread, 1000))",
    "ln(size(year_counts))",
    "least(abs(centre), 3000) / 1000",
    "abs(centre) <= 31",
    "abs(centre) BETWEEN 100 AND 210",
    "abs(centre) BETWEEN 1000 AND 2100",
    "abs(centre) > 2100",
)


def build_article_features(
    dump: DataFrame, truth_counts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every dated article with its ``features`` and the labels ``is_bc`` and ``hit`` (null if unlabelled)."""
    line = col("line")
    era_word_counts = {
        "bc_words": when(line.contains("BC"), regexp_count(line, lit(BC_WORD))),
        "ad_words": when(
            line.contains("AD") | line.contains("CE"), regexp_count(line, lit(AD_WORD))
        ),
    }
    lines = materialize(mention_lines(dump, settings, **era_word_counts))
    totals = [zeroifnull(F.sum(name)).alias(name) for name in era_word_counts]
    word_counts = lines.groupBy("article_id", "shard").agg(*totals)
    articles = with_support(
        drop_undated(date_articles_from_lines(lines, settings))
    ).join(word_counts, ["article_id", "shard"])
    features = array([expr(f"CAST({feature} AS DOUBLE)") for feature in FEATURES])
    labelled = with_holdout(
        flag_hits(
            join_truth(articles.withColumn("features", features), truth_counts, "left")
        )
    )
    return materialize(
        labelled.select("article_id", "held_out", "era", "is_bc", "hit", "features")
    )


def fit_era_model(articles: DataFrame, root: str) -> DataFrame:
    """Fit the ``is_bc`` model, save it with a report against the ratio-vote baseline, and return scored articles."""
    vote_accuracy = expr("avg(CAST((era = 'BC') = is_bc AS INT)) AS vote_accuracy")
    return _fit_and_score(articles, "is_bc", root, vote_accuracy)


def fit_hit_model(articles: DataFrame, root: str) -> DataFrame:
    """Fit the ``hit`` model, save it with an evaluation report, and return scored articles."""
    return _fit_and_score(articles, "hit", root)


def score_articles(articles: DataFrame, root: str) -> DataFrame:
    """Add the ``probability`` predicted from each article's ``features`` by the model saved under ``root``."""
    scored = LogisticRegressionModel.load(f"{root}/model").transform(
        _vectorise_features(articles)
    )
    return scored.withColumn("probability", vector_to_array("probability")[1]).drop(
        "rawPrediction", "prediction"
    )


def _fit_and_score(
    articles: DataFrame, label_col: str, root: str, *extra_metrics: Column
) -> DataFrame:
    is_labelled = col(label_col).isNotNull()
    training = articles.where(is_labelled & ~col("held_out")).selectExpr(
        f"CAST({label_col} AS DOUBLE) AS label", "features", "1D AS weight"
    )
    # One low-weight pseudo-example per class keeps the fit well defined when either or both classes are missing.
    prior = create_parameter_grid(articles.sparkSession, label=[0.0, 1.0]).selectExpr(
        "label", f"array_repeat(0D, {len(FEATURES)}) AS features", "0.5D AS weight"
    )
    regression = LogisticRegression(
        weightCol="weight", regParam=0.01, maxIter=25, tol=1e-4
    )
    regression.fit(_vectorise_features(training.unionByName(prior))).save(
        f"{root}/model"
    )

    scored = score_articles(articles, root)
    report = scored.where(is_labelled & col("held_out")).agg(
        expr("count(*) AS held_out"),
        expr(f"avg(CAST((probability >= 0.5) = {label_col} AS INT)) AS accuracy"),
        expr(f"avg(pow(probability - CAST({label_col} AS INT), 2)) AS brier_score"),
        expr("avg(probability) AS mean_probability"),
        expr(f"avg(CAST({label_col} AS INT)) AS true_share"),
        *extra_metrics,
    )
    report.write.parquet(f"{root}/report")
    return scored


def _vectorise_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector("features"))
