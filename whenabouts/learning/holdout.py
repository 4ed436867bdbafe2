"""Split articles into training and holdout sets."""

from __future__ import annotations

from pyspark.sql import DataFrame

from whenabouts.functions.text import title_fold


def with_holdout(articles: DataFrame) -> DataFrame:
    return articles.withColumn("held_out", title_fold("title") == 0)
