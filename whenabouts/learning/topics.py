"""Topic modelling of the clean articles, with topic weights aggregated by century.

All words of all articles are used. Feature hashing maps them to a fixed number of features, so no
vocabulary is collected or truncated, and each topic's top words are recovered afterwards by a join.
There is no stop word list either: IDF weighting gives function words almost no weight.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    lit,
    pmod,
    posexplode,
    size,
    unwrap_udt,
)

from whenabouts.functions.years import to_century
from whenabouts.learning.dirichlet import fit_topics, infer_topic_distributions
from whenabouts.operators.dating import date_articles_from_lines
from whenabouts.operators.mentions import mention_lines
from whenabouts.operators.ordered import top_per_group
from whenabouts.operators.words import count_words
from whenabouts.partitioning import skewed_join
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.scratch import materialize

PASSES = 15
TOP_WORDS = 10


def topic_weights(
    dump: DataFrame,
    settings: Settings = DEFAULTS,
    *,
    topics: int = 8,
    features: int = 2**16,
    seed: int = 0,
) -> DataFrame:
    """Fit latent Dirichlet allocation to all clean articles and average the topic distributions by century.

    Returns one row per century and topic. ``articles`` is the number of dated articles in the century,
    and ``weight`` is the topic's mean proportion in them, so a century's weights sum to 1. ``lift`` is
    the ratio of that weight to the topic's mean proportion in all dated articles. An article with no
    informative words gets a uniform topic distribution.
    """
    lines = materialize(mention_lines(dump, settings, line=col("line")))
    articles = materialize(
        date_articles_from_lines(lines, settings).select(
            "article_id", to_century("centre").alias("century")
        )
    )
    word_counts = materialize(
        skewed_join(count_words(lines, settings), articles, "article_id", "left_semi")
    )
    distributions = _fit_topic_distributions(word_counts, topics, features, seed)

    century_weights = materialize(
        articles.where("century IS NOT NULL")
        .join(distributions, "article_id", "left")
        .select(
            "century",
            posexplode(coalesce("shares", lit([1 / topics] * topics))).alias(
                "topic_no", "share"
            ),
        )
        .groupBy("century", "topic_no")
        .agg(count("*").alias("articles"), avg("share").alias("weight"))
    )
    overall_weights = century_weights.groupBy("topic_no").agg(
        expr("sum(weight * articles) / sum(articles) AS overall")
    )
    return skewed_join(
        century_weights,
        overall_weights.join(
            _top_words(word_counts, distributions, topics), "topic_no", "left"
        ),
        "topic_no",
    ).select(
        "century",
        "topic_no",
        expr("coalesce(top_words, array()) AS top_words"),
        "articles",
        "weight",
        expr("weight / overall AS lift"),
    )


def _fit_topic_distributions(
    word_counts: DataFrame, topics: int, features: int, seed: int
) -> DataFrame:
    """Fit the model and return ``article_id, shares`` for articles that have a feature with non-zero IDF."""
    if word_counts.isEmpty():
        return word_counts.select("article_id", lit([0.0] * topics).alias("shares"))
    # Count each term once per article to bound row size and keep long lists from dominating a topic.
    term_hash = pmod(F.hash("word"), lit(16 * features))
    term_sets = word_counts.groupBy("article_id").agg(
        collect_set(term_hash).alias("terms")
    )
    hashing_tf = HashingTF(
        numFeatures=features, binary=True, inputCol="terms", outputCol="used"
    )
    hashed = materialize(hashing_tf.transform(term_sets).drop("terms"))
    tfidf = IDF(inputCol="used", outputCol="features").fit(hashed).transform(hashed)
    # Training passes are compute-heavy for their input size, so use the full shuffle partition count.
    n_partitions = int(
        word_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    vectors = tfidf.select("article_id", unwrap_udt("features").alias("vector"))
    term_weights = vectors.selectExpr(
        "article_id", "vector.indices AS terms", "vector.values AS weights"
    )
    documents = materialize(
        term_weights.repartition(n_partitions, "article_id").sortWithinPartitions(
            size("terms"), "article_id"
        )
    )
    return materialize(
        infer_topic_distributions(
            documents, fit_topics(documents, topics, features, PASSES, seed)
        )
    )


def _top_words(
    word_counts: DataFrame, distributions: DataFrame, topics: int
) -> DataFrame:
    """Return the words that contribute most to each topic's KL divergence from the corpus word distribution."""
    topic_masses = array(
        *(F.sum(col("shares")[topic]) for topic in range(topics))
    ).alias("shares")
    word_totals = materialize(
        skewed_join(word_counts, distributions, "article_id")
        .groupBy("word")
        .agg(topic_masses, count("*").alias("n"))
    )
    baseline = (
        word_totals.agg(topic_masses, F.sum("n").alias("n"))
        .selectExpr("transform(shares, mass -> mass / n)")
        .scalar()
    )
    scored = word_totals.select(
        "word",
        "n",
        baseline.alias("usual"),
        posexplode("shares").alias("topic_no", "mass"),
    )
    scored = scored.selectExpr(
        "topic_no", "word", "mass * ln(mass / n / usual[topic_no]) AS score"
    )
    top_words = top_per_group(scored, "topic_no", TOP_WORDS, desc("score"), "word")
    return top_words.groupBy("topic_no").agg(
        expr("sort_array(collect_list(struct(place, word))).word AS top_words")
    )
