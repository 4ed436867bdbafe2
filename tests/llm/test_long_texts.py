"""Test that every operator and stage processes a 10 MB text without truncation. All text, including the "toxic" words, is synthetic."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import random_text
from tests.llm.test_tokens import ids_of
from whenabouts.llm import queries

RNG = random.Random(0)
VOCABULARY = [
    "".join(RNG.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(30_000)
]
WORDS = RNG.choices(VOCABULARY, k=1_050_000)
N_WORDS = len(WORDS)
ITEM = " ".join(WORDS[-100:-80])
PASSAGE = " ".join(WORDS[-60:])
# The long text ends with a passage duplicated from an earlier document, with a benchmark item shortly before it.
EARLIER, LONG = 100, 101
TEXTS = {
    doc_id: random_text(RNG, 40) + "blorgwit snarfle" * (doc_id % 2)
    for doc_id in range(40)
}
TEXTS |= {EARLIER: PASSAGE, LONG: " ".join(WORDS)}
QUERIES = (
    "packed_sequences similar_documents toxicity_scores stored_tokens shuffled_shards repeated_bytes "
    "benchmark_overlap quality_verdicts repeated_words importance_sample language_model_scores maximal_repeat_groups"
).split()


@pytest.fixture(scope="module")
def rows_of(spark, tmp_path_factory):
    """Yield a function that returns the long document's output rows for a named query or stage.

    Each query or stage keeps only one task busy, so several run concurrently.
    """
    data_dir = tmp_path_factory.mktemp("long-text")
    tables = {
        "documents": {"doc_id": list(TEXTS), "text": list(TEXTS.values())},
        "labels": {
            "doc_id": range(40),
            "quality": [0, 0, 1, 1] * 10,
            "toxic": [0, 1] * 20,
        },
        "benchmark": {"item_id": [1], "text": [ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), data_dir / f"{name}.parquet")
    stages = dict(corpus_pipeline.STAGES)
    docs = queries.read(spark, str(data_dir), "documents")

    def collect_long_doc_rows(name):
        result = (
            stages[name](spark, docs, str(data_dir))
            if name in stages
            else vars(queries)[name](spark, str(data_dir))
        )
        return [row for row in result.collect() if row.doc_id == LONG]

    pool = ThreadPoolExecutor(max_workers=4)
    futures = {
        name: pool.submit(collect_long_doc_rows, name) for name in (*QUERIES, *stages)
    }
    yield lambda name: futures[name].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "similar_documents",
            {
                "n_shingles": len(set(zip(WORDS, WORDS[1:], WORDS[2:]))),
                "component_id": LONG,
            },
        ),
        ("toxicity_scores", {"toxic": False}),
        ("shuffled_shards", {"size": len(TEXTS[LONG]) + 8}),
        ("repeated_bytes", {"n_bytes": len(TEXTS[LONG]), "n_removed": len(PASSAGE)}),
        ("benchmark_overlap", {"n_words": N_WORDS, "n_hit": 20}),
        (
            "quality_verdicts",
            {"n_words": N_WORDS, "word_chars": 9 * N_WORDS, "kept": True},
        ),
        ("repeated_words", {"n_words": N_WORDS, "n_removed": 60}),
        ("importance_sample", {"n_features": N_WORDS}),
        ("language_model_scores", {"n_tokens": N_WORDS + 1, "n_known": N_WORDS + 1}),
        (
            "maximal_repeat_groups",
            {"start": len(TEXTS[LONG]) - len(PASSAGE), "length": len(PASSAGE)},
        ),
    ],
)
def test_query_metrics_cover_full_text(rows_of, name, expected):
    (row,) = rows_of(name)

    assert {column: row[column] for column in expected} == expected


@pytest.mark.parametrize(
    ("name", "size"),
    [
        ("packed_sequences", "length"),
        ("stored_tokens", "n_tokens"),
        ("packing", "length"),
    ],
)
def test_full_text_is_encoded(rows_of, name, size):
    token_counts = {word: len(ids_of(word)) - 1 for word in VOCABULARY}

    assert (
        sum(row[size] for row in rows_of(name)) == sum(map(token_counts.get, WORDS)) + 1
    )


@pytest.mark.parametrize(
    ("name", "cut"),
    [
        ("toxicity", ""),
        ("near_duplicates", ""),
        ("suffix_array_dedup", PASSAGE),
        ("decontamination", ITEM),
    ],
    ids=lambda value: value[:20],
)
def test_stage_removes_only_expected_passage(rows_of, name, cut):
    (row,) = rows_of(name)

    matches_expected = row.text == TEXTS[LONG].replace(cut, "")
    assert matches_expected
