"""Tests for the physical plan properties needed to scale to large and skewed inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id, when

from tests.support import (
    TITLE,
    to_multiset,
    physical_plan,
    session_options,
    make_triples,
)
from whenabouts.jobs import evaluate
from whenabouts.jobs.labelled import store_labelled
from whenabouts.jobs.truth import store_truth
from whenabouts.operators.dating import dated_articles
from whenabouts.operators.links import article_links, link_columns
from whenabouts.operators.segment import MAX_SORTED_ROWS, article_lines
from whenabouts.partitioning import bloom_filter_predicate, skewed_join
from whenabouts.plans import (
    accuracy,
    articles,
    dating,
    exports,
    steps,
    timeline,
    tuning,
)
from whenabouts.sources.scratch import materialize

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    "query",
    [
        steps.bucket_decades,
        accuracy.computed_vs_truth,
        exports.article_profiles,
        exports.date_exported_records,
    ],
)
def test_plan_extracts_mentions_once_without_udfs_cross_joins_or_single_partition(
    spark, odd_dir, query
):
    plan = physical_plan(query(spark, odd_dir))

    assert plan.count("SEPARATOR") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.1"])
def test_dating_does_not_shuffle_line_text(spark, sample_dir, size):
    with session_options(spark, NO_BROADCAST_CONF):
        plan = physical_plan(steps.bucket_decades(spark, f"{sample_dir}/../{size}"))
    exchange_inputs = re.findall(r"\) Exchange\nInput.*", plan)

    assert exchange_inputs and not any(
        re.search(r"\bline#", columns) for columns in exchange_inputs
    )


def test_predicate_pushdown_and_column_pruning(spark, odd_dir):
    assert "In(shard, [007,odd])" in physical_plan(
        articles.clean_articles(spark, odd_dir, shards=["007", "odd"])
    )

    plan = physical_plan(steps.group_truth_years(spark, odd_dir))
    assert "StringContains(line" in plan and "ReadSchema: struct<line:string>" in plan


def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir):
    assert re.search(
        r"row_number\(\), 10, Partial",
        physical_plan(timeline.get_top_articles_per_decade(spark, odd_dir)),
    )


def test_skewed_join_splits_hot_key_when_joining_an_aggregate(spark):
    facts_df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    lookup_df = spark.range(5000).groupBy(expr("id % 1000 AS key")).count()
    low_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }

    with session_options(spark, NO_BROADCAST_CONF | low_threshold_conf):
        plain_join_df = facts_df.join(lookup_df, "key")
        skew_join_df = skewed_join(facts_df, lookup_df, "key")
        assert sorted(plain_join_df.collect()) == sorted(skew_join_df.collect())

    assert "skew=true" in physical_plan(skew_join_df)
    assert "skew=true" not in physical_plan(plain_join_df)


@pytest.mark.parametrize("copies", [0, 1000, 150_000])
def test_large_article_and_heavily_duplicated_line_do_not_skew_partitions(
    spark, copies
):
    ids_df = spark.range(200_000).union(spark.range(copies).selectExpr("1L AS id"))
    dump_df = ids_df.selectExpr(
        "id * 20 AS line_id",
        "'s' AS shard",
        "'f' AS file_name",
        f"IF(id = 0, '{TITLE} List', concat('in ', IF(id % 2 = 0, 1945, 1000 + id % 900))) AS line",
    )

    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        lines_df = article_lines(dump_df)
        lines_per_partition = [
            row["count"]
            for row in lines_df.groupBy(spark_partition_id()).count().collect()
        ]

    assert (
        sum(lines_per_partition) == 200_000 and max(lines_per_partition) < 200_000 / 4
    )
    assert ("HashAggregate" in physical_plan(lines_df)) == (copies > MAX_SORTED_ROWS)
    assert [
        (row.centre, row.other_mentions) for row in dated_articles(dump_df).collect()
    ] == [(1945, 199_999)]


def test_evaluate_distributes_large_labelled_article_across_partitions(
    spark, tmp_path, monkeypatch
):
    dump_df = spark.range(60_000).selectExpr(
        "id * 60 AS line_id",
        "'s' AS shard",
        "'f' AS file_name",
        f"IF(id = 0, '{TITLE} List', 'in 1945') AS line",
    )
    truth = store_truth(
        make_triples(spark, [("List", "1945-01-01")]), f"{tmp_path}/truth"
    )
    labelled = store_labelled(dump_df, truth, f"{tmp_path}/labelled")
    original_tally_parts = evaluate.tally_parts
    lines_per_partition = []

    def spy_tally_parts(parts_df):
        lines_per_partition.extend(
            row[1]
            for row in parts_df.groupBy(spark_partition_id())
            .agg(F.sum(F.size("lines")))
            .collect()
        )
        return original_tally_parts(parts_df)

    monkeypatch.setattr(evaluate, "tally_parts", spy_tally_parts)
    with session_options(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        report = evaluate.evaluate(labelled, f"{tmp_path}/report")

    assert to_multiset(report.read().select("total", "correct")) == to_multiset(
        [(1, 1)]
    )
    assert sum(lines_per_partition) == 60_000 and max(lines_per_partition) < 60_000 / 4


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_rows = (
        spark.range(-50_000, 50_000)
        .where(bloom_filter_predicate(spark.range(-50_000, 50_000, 500), "id", 200))
        .collect()
    )

    assert {row.id for row in matched_rows} >= set(range(-50_000, 50_000, 500)) and len(
        matched_rows
    ) < 400


def test_only_lines_within_multiline_links_are_refetched(spark):
    line_overrides = {
        0: f"{TITLE} Page",
        65_535: "see [[Old",
        65_536: "city",
        65_537: None,
        65_538: "gate|it]] and [[Wall]]",
    }
    line_col = lit("plain text")
    for line_id, text in line_overrides.items():
        line_col = when(col("id") == line_id, text).otherwise(line_col)
    lines_df = spark.range(100_000).withColumn("line", line_col)
    dump_df = materialize(
        lines_df.selectExpr("id AS line_id", "'s' AS shard", "'f' AS file_name", "line")
    )

    with session_options(spark, NO_BROADCAST_CONF):
        links_df = article_links(
            materialize(article_lines(dump_df, **link_columns())), dump_df
        ).select("target")
        assert sorted(row.target for row in links_df.collect()) == [
            "Old\ncity\n\ngate",
            "Wall",
        ]

    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", physical_plan(links_df)
    )
    assert shuffle_row_counts and max(map(float, shuffle_row_counts)) < 1000


def test_compare_kernels_does_not_group_or_join_year_scores(spark, odd_dir):
    plan = physical_plan(tuning.compare_kernels(spark, odd_dir))

    assert "Generate" in plan and not re.search(
        r"(Keys|hashpartitioning).*\b(article_id|year|score)#", plan
    )


@pytest.mark.parametrize("query", [dating.score_years, dating.top_periods_per_article])
def test_year_scores_are_not_sorted_aggregated_or_shuffled_across_articles(
    spark, odd_dir, query
):
    plan = physical_plan(query(spark, odd_dir))

    assert "Generate" in plan and not re.search(
        r"\) (Sort|\w*Aggregate|Exchange)\nInput.*\b(scores?|weight)#", plan
    )
