"""Tests for quality metrics, rule ordering and short-circuit evaluation."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import assert_true, avg, col, lit

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_corpus,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, physical_plan
from whenabouts.llm.quality import Rule, profile_rules, apply_quality_rules

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_letterless_words",
)


def reference_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines),
        len(lines) - len(set(lines)),
        len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(8)
            }
        ),
        sum(not any(map(str.isalpha, word)) for word in words),
    )


def test_metrics_match_reference(spark):
    rows = [
        *make_edge_case_corpus(),
        (1, "a\n\n \na\na\r\n<#> 12 \U0001f600\x85\n\n"),
        (2, "x " * 8),
        (3, "x " * 9),
    ]

    result = apply_quality_rules(documents(spark, rows), report=METRIC_COLUMNS)

    assert to_multiset(result.select("doc_id", *METRIC_COLUMNS)) == to_multiset(
        (doc_id, *reference_metrics(text)) for doc_id, text in rows
    )
    assert not any(
        operator in physical_plan(result)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_each_default_rule_rejects_matching_document(spark):
    words = [f"word{n}" for n in range(40)]
    texts_by_rule = {
        None: " ".join(words),
        "too_few_words": " ".join(words[:19]),
        "repeated_passages": " ".join(words * 2),
        "odd_word_length": " ".join(word * 3 for word in words),
        "many_symbols": "# ".join(words),
        "repeated_lines": "\nmenu\n".join(words),
        "few_letters": " 1234 ".join(words),
    }
    rows = [*enumerate(texts_by_rule.values()), (7, None)]

    result = apply_quality_rules(documents(spark, rows)).orderBy("doc_id").collect()

    assert [row.rejected_by for row in result] == [*texts_by_rule, "too_few_words"]
    assert [row.kept for row in result] == [True] + [False] * 7


def test_rules_are_ordered_by_rejections_per_cost(spark):
    rng = random.Random(6)
    rows = [(n, "!" * (n % 2) + random_text(rng, 3000)) for n in range(40)]
    rules = [
        Rule("idle", lambda m: lit(False)),
        Rule(
            "costly", lambda m: (m["n_repeat_words"] >= 0) & m["text"].startswith("!")
        ),
        Rule("cheap", lambda m: m["text"].startswith("!")),
    ]

    profiles = profile_rules(documents(spark, rows), rules)

    assert [(p.rule.name, p.rejection_rate) for p in profiles] == [
        ("cheap", 0.5),
        ("costly", 0.5),
        ("idle", 0),
    ]


def test_rules_short_circuit_after_first_rejection(spark):
    rules = [
        Rule("first", lambda m: m["text"] == "bad"),
        Rule("trap", lambda m: assert_true(m["text"] != "bad").cast("boolean")),
    ]

    result = apply_quality_rules(
        documents(spark, [(1, "bad"), (2, "good")]).repartition(2), rules, sample_rows=0
    )

    assert to_multiset(result.select("doc_id", "kept")) == to_multiset(
        [(1, False), (2, True)]
    )


def test_keeps_high_quality_documents_meeting_minimum_length(spark, sample_dir):
    verdicts_df = apply_quality_rules(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), report=["n_words"]
    )
    labeled_df = verdicts_df.where("n_words >= 20").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )

    pass_rates = dict(
        labeled_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )

    assert pass_rates[1] > 0.95 and pass_rates[0] < 0.35


def test_handles_empty_input_and_conflicting_columns(spark):
    conflicting_df = with_conflicting_columns(
        documents(spark, [(1, "a b c")]), "kept", "n_words"
    )

    assert apply_quality_rules(documents(spark, [])).count() == 0
    assert apply_quality_rules(documents(spark, [(1, None)]), rules=[]).collect() == [
        (1, None, True, None)
    ]
    result = apply_quality_rules(conflicting_df, report=["n_words"])
    assert_extra_columns_preserved(
        result, ["doc_id", "text"], ["n_words", "kept", "rejected_by"]
    )
