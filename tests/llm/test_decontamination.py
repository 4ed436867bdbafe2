"""Test that the decontamination automaton finds the same word windows as a brute-force search."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_corpus,
    documents,
    lower_ascii,
    random_text,
    mask_to_spans,
    with_conflicting_columns,
)
from tests.support import physical_plan, table
from whenabouts.llm.decontamination import BenchmarkMatcher, Scan, decontaminate
from whenabouts.llm.frames import ROW_BYTES

BENCHMARK_SCHEMA = "item_id bigint, text string"


def split_alphanumeric_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def reference_decontaminate(
    text: str | None, items: list, min_words: int, min_coverage: float = 1.0
) -> tuple:
    """Compute a text's word count, removed spans, matched item IDs and remaining words by brute force."""
    words = split_alphanumeric_words(text)
    matched_ids = set()
    mask = [False] * len(words)
    for item_id, item in (
        (item_id, split_alphanumeric_words(item)) for item_id, item in items
    ):
        width = min(min_words, math.ceil(min_coverage * len(item)))
        windows = {
            item[start : start + width] for start in range(len(item) - width + 1)
        }
        for start in range(len(words) - width + 1 if item else 0):
            if words[start : start + width] in windows:
                mask[start : start + width] = [True] * width
                matched_ids.add(item_id)
    remaining_words = tuple(
        word for word, is_matched in zip(words, mask, strict=True) if not is_matched
    )
    return (
        len(words),
        mask_to_spans(mask),
        tuple(sorted(map(str, matched_ids - {None}))),
        remaining_words,
    )


def summarise_row(row: dict, text: str | None) -> tuple:
    spans = tuple((span["start"], span["end"]) for span in row["removed"])
    return (
        row["n_words"],
        spans,
        tuple(sorted(row["item_ids"])),
        split_alphanumeric_words(text),
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text("abc", max_size=14).map(" ".join), max_size=5),
    st.lists(
        st.tuples(st.text("abcd", max_size=30), st.integers(1, 6)),
        min_size=1,
        max_size=3,
    ),
    st.integers(1, 6),
    st.sampled_from([0.25, 0.5, 1.0]),
)
def test_automaton_matches_brute_force(items, patterns, min_words, min_coverage):
    texts = [" ".join(pattern * n_repeats) for pattern, n_repeats in patterns]
    items_with_ids = list(enumerate(items))
    columns = {
        "item_id": pa.array(map(str, range(len(items))), pa.string()),
        "text": pa.array(items, pa.string()),
    }
    scan = Scan(pa.array(texts))

    scan.match(BenchmarkMatcher(pa.table(columns)[:2], min_words, min_coverage))
    scan.match(BenchmarkMatcher(pa.table(columns)[2:], min_words, min_coverage))

    for text, finding in zip(texts, scan.findings().to_pylist(), strict=True):
        cleaned_text = text if finding["rest"] is None else finding["rest"]
        assert summarise_row(finding, cleaned_text) == reference_decontaminate(
            text, items_with_ids, min_words, min_coverage
        )


@pytest.mark.parametrize("automaton_bytes", [2**20, 2500])
def test_edge_cases_match_brute_force_with_one_or_more_automata(spark, automaton_bytes):
    rows = make_edge_case_corpus()
    rng = random.Random(5)
    items = [(n, rows[n][1][20:160].upper()) for n in range(2, 60, 5)] + [
        (100, random_text(rng, 30)),
        (101, "One!"),
    ]
    items += [
        items[0],
        (102, items[1][1]),
        (103, None),
        (104, "..."),
        (None, "ab ab ab"),
        (101, "mark"),
    ]

    result = decontaminate(
        documents(spark, rows),
        table(spark, items, BENCHMARK_SCHEMA),
        automaton_bytes=automaton_bytes,
    )

    actual = result.toArrow().to_pylist()
    expected = Counter(
        (doc_id, *reference_decontaminate(text, items, 10)) for doc_id, text in rows
    )
    assert (
        Counter((row["doc_id"], *summarise_row(row, row["text"])) for row in actual)
        == expected
    )
    assert all(
        (row["doc_id"], row["text"]) in rows for row in actual if not row["removed"]
    )
    assert "Exchange" not in physical_plan(result)


def test_eight_automata_share_one_scan_and_only_matchers_are_materialized(
    spark, sample_dir
):
    corpus = spark.read.parquet(f"{sample_dir}/../sf0.001/documents.parquet").select(
        "doc_id", "text"
    )
    rows = corpus.collect()
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    items = list(
        enumerate(
            [
                text[40:140]
                for _, text in rows
                if len(text) > 140 and text[40:140].isascii()
            ][:64]
        )
    )
    existing_files = set(checkpoint_dir.rglob("*.parquet"))

    result = decontaminate(
        corpus,
        table(spark, items, BENCHMARK_SCHEMA),
        automaton_bytes=8 * (100 + ROW_BYTES),
    )

    expected = Counter(
        (doc_id, *reference_decontaminate(text, items, 10)) for doc_id, text in rows
    )
    assert (
        Counter(
            (row["doc_id"], *summarise_row(row, row["text"]))
            for row in result.toArrow().to_pylist()
        )
        == expected
    )
    stored = [
        pq.read_table(path)
        for path in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    ]
    assert [(part.column_names, len(part)) for part in stored] == [(["matcher"], 1)] * 8
    assert (
        physical_plan(result).count(") Scan parquet")
        == physical_plan(result).count(") ArrowEvalPython")
        == 1
    )


def test_matching_ignores_case_and_punctuation(spark):
    items = table(
        spark, [(9, "What is two plus two?"), (10, "two plus two")], BENCHMARK_SCHEMA
    )

    (row,) = decontaminate(
        documents(spark, [(1, "Quiz: WHAT-is two, plus\ntwo. Four!")]), items
    ).collect()

    assert row == (1, "Quiz: . Four!", 7, [(1, 6)], ["10", "9"])


def test_handles_empty_inputs_and_conflicting_columns(spark):
    items = table(spark, [(1, "a b")], BENCHMARK_SCHEMA)
    conflicting_docs = with_conflicting_columns(
        documents(spark, [(1, "a b c")]), "removed", "item_ids"
    )

    assert decontaminate(documents(spark, []), items).count() == 0
    assert decontaminate(
        documents(spark, [(1, "a b")]), table(spark, [], BENCHMARK_SCHEMA)
    ).collect() == [(1, "a b", 2, [], [])]
    assert_extra_columns_preserved(
        decontaminate(conflicting_docs, items),
        ["doc_id", "text"],
        ["n_words", "removed", "item_ids"],
    )
