"""Tests that each pipeline stage affects only its target documents. All text, including "toxic" text, is synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.llm.corpora import (
    make_edge_case_corpus,
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.llm.test_tokens import ids_of
from tests.support import to_multiset, physical_plan, list_scratch_tables, table

RNG = random.Random(7)
CLEAN = [random_text(RNG, 150) for _ in range(60)]
PASSAGE = random_text(RNG, 60)
ITEM = random_text(RNG, 25) + "end"
TOXIC, COPY, NEAR_COPY, FIRST_HOLDER, SECOND_HOLDER, ONLY_PASSAGE, LEAK, NULL, EMPTY = (
    range(100, 109)
)
TEXTS = {
    **dict(enumerate(CLEAN)),
    **{60 + i: random_text(RNG, 40) + "blorgwit snarfle" for i in range(20)},
    TOXIC: "Snarfle, blorgwit! " + random_text(RNG, 40),
    COPY: CLEAN[0],
    NEAR_COPY: apply_random_edits(RNG, CLEAN[1], 1),
    FIRST_HOLDER: f"{random_text(RNG, 80)}({PASSAGE})",
    SECOND_HOLDER: f"{'own words ' * 2}{' '.join(map(str, range(50)))} [{PASSAGE}]",
    ONLY_PASSAGE: PASSAGE,
    LEAK: f"A quiz: {ITEM.title().replace('É', 'é').replace('Ñ', 'ñ').replace('Ss', 'ß')}. Done",
    NULL: None,
    EMPTY: "",
}
# Stage name -> (IDs of dropped documents, updated text by document ID).
EXPECTED_STAGE_EFFECTS = {
    "toxicity": ({*range(60, 80), TOXIC}, {}),
    "near_duplicates": ({COPY, NEAR_COPY}, {}),
    "suffix_array_dedup": (
        {ONLY_PASSAGE},
        {SECOND_HOLDER: TEXTS[SECOND_HOLDER].replace(f"[{PASSAGE.strip()}", "")},
    ),
    "decontamination": (set(), {LEAK: "A quiz: . Done"}),
}


def as_table(spark, rows):
    return documents(spark, rows).withColumns(
        {"source": lit("web"), "n_chars": length("text").cast("bigint")}
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    directory = tmp_path_factory.mktemp("pipeline")
    labels = [(doc_id, doc_id % 2, int(doc_id >= 60)) for doc_id in range(80)]
    as_table(spark, TEXTS.items()).write.parquet(f"{directory}/documents.parquet")
    table(spark, labels, "doc_id bigint, quality int, toxic int").write.parquet(
        f"{directory}/labels.parquet"
    )
    table(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{directory}/benchmark.parquet"
    )
    return str(directory)


def test_each_stage_applies_expected_changes_and_preserves_clean_documents(
    spark, data_dir, monkeypatch
):
    stage_inputs = []
    tables_before = list_scratch_tables(spark)

    def spy_on_stage(stage):
        return lambda session, df, directory: stage_inputs.append(
            to_multiset(df)
        ) or stage(session, df, directory)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on_stage(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    packed_df = corpus_pipeline.run(spark, data_dir)

    texts = TEXTS
    for (dropped_ids, updated_texts), actual in zip(
        EXPECTED_STAGE_EFFECTS.values(), stage_inputs[1:], strict=True
    ):
        texts = {
            doc_id: text for doc_id, text in texts.items() if doc_id not in dropped_ids
        } | updated_texts
        assert actual == to_multiset(as_table(spark, texts.items()))
    assert to_multiset(packed_df.groupBy("doc_id").sum("length")) == to_multiset(
        (doc_id, len(ids_of(text))) for doc_id, text in texts.items()
    )
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_decontamination_detects_benchmark_item_containing_a_repeat(spark, tmp_path):
    repeated_phrase = "incomprehensibilities counterrevolutionaries institutionalisation characteristically"
    item = " ".join(
        [
            *(f"before{i}" for i in range(9)),
            repeated_phrase,
            *(f"after{i}" for i in range(9)),
        ]
    )
    table(spark, [(1, item)], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    rows = [
        (1, f"Some say {repeated_phrase}, too."),
        (2, f"Our own start. {item} And our own end."),
    ]

    deduped_df = corpus_pipeline.cut_repeats(
        spark, as_table(spark, rows), str(tmp_path)
    )
    cleaned_df = corpus_pipeline.cut_test_items(spark, deduped_df, str(tmp_path))

    assert to_multiset(cleaned_df) == to_multiset(
        as_table(spark, [rows[0], (2, "Our own start.  And our own end.")])
    )


def test_repeat_removal_preserves_word_boundaries(spark, sample_dir):
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    original_texts = dict(docs_df.collect())

    deduped_rows = corpus_pipeline.cut_repeats(spark, docs_df, sample_dir).collect()

    changed_rows = [
        (doc_id, text)
        for doc_id, text in deduped_rows
        if text != original_texts[doc_id]
    ]
    assert len(changed_rows) > 100
    for doc_id, text in changed_rows:
        original_words = iter(split_words(original_texts[doc_id]))
        assert all(word in original_words for word in split_words(text))


def test_word_aligned_removal_adds_no_python_udf(spark, data_dir):
    deduped_df = corpus_pipeline.cut_repeats(
        spark, as_table(spark, TEXTS.items()), data_dir
    )

    assert "EvalPython" not in physical_plan(deduped_df)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, data_dir, name, stage
):
    output_columns = (
        "probabilities",
        "removed",
        "n_bytes",
        "n_words",
        "item_ids",
        "component_id",
    )
    docs_df = with_conflicting_columns(
        as_table(spark, make_edge_case_corpus()), *output_columns
    )

    result = stage(spark, docs_df, data_dir)

    assert stage(spark, docs_df.limit(0), data_dir).count() == 0
    if name in EXPECTED_STAGE_EFFECTS:
        assert result.dtypes == docs_df.dtypes
        assert to_multiset(result.where("text IS NULL OR text = ''")) == to_multiset(
            docs_df.where("text IS NULL OR text = ''")
        )
    else:
        assert result.where("start = 0").count() == docs_df.count()
