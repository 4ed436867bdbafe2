"""Word counts per article."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, lower

from whenabouts.functions.text import extract_words
from whenabouts.settings import DEFAULTS, Settings


def count_words(lines: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the words in the ``line`` column per article, returning ``article_id, word, n``.

    Words are lowercased and contain no digits. The title line is excluded.
    """
    return (
        lines.where("title IS NULL")
        .select("article_id", explode(extract_words("line", settings)).alias("word"))
        .groupBy("article_id", lower("word").alias("word"))
        .agg(count("*").alias("n"))
    )
