"""Queries that evaluate each extraction pattern and measure the impact of alternative rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    when,
)

from whenabouts.functions.mentions import (
    find_mentions,
    in_pattern_order,
    mask_mentions,
    mention_year,
    own_era_year,
)
from whenabouts.functions.patterns import (
    CANDIDATE_PATTERNS,
    CUED_NUMBER,
    HAS_NUMBER,
    PATTERN_NUMBERS,
)
from whenabouts.operators import dating
from whenabouts.operators.evaluation import (
    compute_accuracy_metrics,
    flag_hits,
    fill_missing_combinations,
    near_truth,
    near_unsigned_truth,
)
from whenabouts.operators.mentions import explode_mentions, line_if_has_digit
from whenabouts.operators.segment import (
    article_lines,
    clean_headers,
    kept_lines,
    strip_references,
)
from whenabouts.operators.truth import join_truth
from whenabouts.partitioning import skewed_join
from whenabouts.plans.corpus import Corpus
from whenabouts.settings import ALL_MONTHS, DEFAULTS, Settings
from whenabouts.sources.scratch import materialize


def pattern_precision(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each pattern's match count and the share of labelled matches near a ground-truth year, ignoring era."""
    corpus = Corpus(spark, data_dir, settings)
    lines = corpus.mention_lines()
    years = explode_mentions(lines, settings).withColumn(
        "year", mention_year(col("mention"))
    )
    metrics = _aggregate_matches_by_pattern(
        "pattern_no", years, _tally_with_undated_flag(lines), corpus
    ).selectExpr(
        "pattern_no",
        "matches AS mentions",
        "articles",
        "labelled_matches AS labelled_mentions",
        "near_truth",
        "try_divide(near_truth, labelled_matches) AS near_share",
    )
    return fill_missing_combinations(metrics, pattern_no=PATTERN_NUMBERS)


def candidate_pattern_yield(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the disabled candidate patterns on text that the active patterns do not match."""
    corpus = Corpus(spark, data_dir, settings)
    lines = corpus.mention_lines(line=line_if_has_digit())
    candidate_matches = [
        struct(
            lit(name).alias("candidate"),
            regexp_extract_all("rest", lit(pattern), 0).alias("found"),
        )
        for name, pattern in CANDIDATE_PATTERNS.items()
    ]
    years = (
        lines.where("line IS NOT NULL")
        .withColumn(
            "rest",
            mask_mentions(
                col("line"), in_pattern_order("mentions", settings.months)["mention"]
            ),
        )
        .select(
            "article_id",
            inline(when(col("rest").rlike(HAS_NUMBER), array(candidate_matches))),
        )
        .withColumn("text", explode("found"))
        .withColumn("year", regexp_extract("text", "[0-9]+", 0).cast("bigint"))
    )
    return fill_missing_combinations(
        _aggregate_matches_by_pattern(
            "candidate", years, _tally_with_undated_flag(lines), corpus
        ),
        candidate=CANDIDATE_PATTERNS,
    )


def discover_date_cues(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each word preceding a number of up to four digits and how often the number is near a ground-truth year."""
    corpus = Corpus(spark, data_dir, settings)
    cue_matches = regexp_extract_all(line_if_has_digit(), lit(CUED_NUMBER), 0)
    lines = materialize(kept_lines(corpus.dump, settings, uses=cue_matches))
    years = lines.select("article_id", explode("uses").alias("use")).selectExpr(
        "article_id",
        "lower(substring_index(use, ' ', 1)) AS cue",
        "bigint(substring_index(use, ' ', -1)) AS year",
    )
    articles = clean_headers(lines).withColumn("is_undated", lit(None).cast("boolean"))
    return _aggregate_matches_by_pattern("cue", years, articles, corpus).selectExpr(
        "cue",
        "matches AS uses",
        "articles",
        "labelled_matches AS labelled_uses",
        "near_truth",
        "try_divide(near_truth, labelled_matches) AS near_share",
    )


def pattern_ablation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure accuracy with each pattern dropped in turn; ``dropped_pattern`` 0 is the baseline with all patterns.

    Later patterns may match the text that a dropped pattern would have consumed. Dropping a pattern
    affects only the lines it matched, so only those are rescanned.
    """
    corpus = Corpus(spark, data_dir, settings)
    drop_options = [0, *PATTERN_NUMBERS]
    lines = corpus.mention_lines(line=line_if_has_digit())
    labels = materialize(
        join_truth(clean_headers(lines), corpus.truth_counts()).select(
            "article_id", "truth"
        )
    )
    rescans = [
        when(col("rescan") == n, find_mentions("line", settings.months, n))
        for n in PATTERN_NUMBERS
    ]
    variants = (
        skewed_join(
            lines.where("size(mentions) > 0"), labels, "article_id", "left_semi"
        )
        .withColumn(
            "matched", in_pattern_order("mentions", settings.months)["pattern_no"]
        )
        .withColumn("dropped_pattern", explode(lit(drop_options)))
        .withColumn(
            "rescan",
            expr("IF(array_contains(matched, dropped_pattern), dropped_pattern, NULL)"),
        )
        .withColumn("mentions", coalesce(*rescans, "mentions"))
    )
    dated = dating.assign_periods(
        dating.drop_undated(dating.aggregate_mentions(variants, "dropped_pattern")),
        settings,
    )
    metrics = compute_accuracy_metrics(
        flag_hits(dated.join(labels, "article_id")), "dropped_pattern"
    )
    return fill_missing_combinations(metrics, dropped_pattern=drop_options).selectExpr(
        "dropped_pattern",
        "total",
        "correct",
        "accuracy",
        "correct - first(correct) OVER (ORDER BY dropped_pattern) AS correct_change",
    )


def full_month_list_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return articles whose period changes when the patterns include all twelve months."""
    corpus = Corpus(spark, data_dir, settings)
    is_affected = col("line").rlike(
        "|".join(sorted(set(ALL_MONTHS) ^ set(settings.months)))
    )
    lines = corpus.mention_lines(
        anew=when(is_affected, find_mentions("line", ALL_MONTHS))
    )
    new_periods = dating.date_articles_from_lines(
        lines.withColumn("mentions", coalesce("anew", "mentions")), settings
    )
    return _find_changed_centres(lines, new_periods, corpus)


def reference_cut_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return articles whose period changes when their reference sections are included."""
    corpus = Corpus(spark, data_dir, settings)
    lines = materialize(
        article_lines(
            corpus.dump, settings, mentions=find_mentions("line", settings.months)
        )
    )
    return _find_changed_centres(
        strip_references(lines),
        dating.assign_periods(dating.aggregate_mentions(lines), settings),
        corpus,
    )


def own_era_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return articles whose period changes when each mention uses its own era instead of the article-level era."""
    corpus = Corpus(spark, data_dir, settings)
    lines = corpus.mention_lines()
    # The years are already signed, so set the era to AD to avoid flipping their signs.
    mention_counts = dating.aggregate_mentions(lines, year=own_era_year).withColumn(
        "era", lit("AD")
    )
    new_periods = dating.with_period(
        dating.with_peak(mention_counts, settings.radius), settings.radius
    )
    return _find_changed_centres(lines, new_periods, corpus)


def _tally_with_undated_flag(lines: DataFrame) -> DataFrame:
    return dating.aggregate_clean_mentions(lines).withColumn(
        "is_undated", size("year_counts") == 0
    )


def _aggregate_matches_by_pattern(
    pattern_col: str, matches: DataFrame, clean_articles: DataFrame, corpus: Corpus
) -> DataFrame:
    """Aggregate the ``article_id, year`` matches by ``pattern_col``, counting only those in ``clean_articles``."""
    articles = join_truth(clean_articles, corpus.truth_counts(), "left").select(
        "article_id", "truth", "is_undated"
    )
    return (
        skewed_join(
            matches.groupBy(pattern_col, "article_id", "year").count(),
            articles,
            "article_id",
        )
        .withColumn("is_near", near_unsigned_truth("year"))
        .groupBy(pattern_col, "article_id", "is_undated")
        .agg(
            expr("sum(count) AS matches"),
            expr("sum(IF(is_near IS NULL, 0, count)) AS labelled"),
            expr("sum(IF(is_near, count, 0)) AS near"),
        )
        .groupBy(pattern_col)
        .agg(
            expr("sum(matches) AS matches"),
            expr("count(*) AS articles"),
            expr("count_if(is_undated) AS newly_dated"),
            expr("sum(labelled) AS labelled_matches"),
            expr("sum(near) AS near_truth"),
        )
    )


def _find_changed_centres(
    lines: DataFrame, new_periods: DataFrame, corpus: Corpus
) -> DataFrame:
    """Return cleaned articles whose centre in ``new_periods`` differs from the baseline, with old and new hit flags."""
    changed = (
        dating.date_articles_from_lines(lines, corpus.settings)
        .selectExpr("article_id", "title", "centre AS old_centre")
        .join(
            new_periods.selectExpr("article_id", "centre AS new_centre"), "article_id"
        )
        .where("old_centre IS DISTINCT FROM new_centre")
    )
    hit_columns = {
        "old_hit": near_truth("old_centre"),
        "new_hit": near_truth("new_centre"),
    }
    return (
        join_truth(changed, corpus.truth_counts(), "left")
        .withColumns(hit_columns)
        .drop("truth")
    )
