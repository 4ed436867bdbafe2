"""Tests that table-level queries return the documented schemas and that their digests match reference values."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter
from fractions import Fraction
from itertools import combinations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import make_edge_case_corpus, mask_to_spans, split_words
from tests.llm.test_decontamination import reference_decontaminate
from tests.llm.test_importance import reference_sample
from tests.llm.test_jaccard_join import brute_force_components
from tests.llm.test_language_model import ReferenceNgramModel
from tests.llm.test_quality import reference_metrics
from tests.llm.test_repeats import reference_maximal_repeats, reference_repeat_masks
from tests.llm.test_tokens import ids_of
from tests.llm.test_url_filter import reference_rule_match
from tests.llm.test_vector_codes import reference_quantisation
from tests.support import to_multiset
from whenabouts.llm import definitions, queries
from whenabouts.llm.language_model import BIGRAMS


@pytest.fixture(scope="module")
def rows(sample_dir):
    """Return ``(doc_id, text)`` rows from the smallest sample dataset, followed by edge cases."""
    texts = pq.read_table(f"{sample_dir}/../sf0.001/documents.parquet")[
        "text"
    ].to_pylist()
    texts += [text for _, text in make_edge_case_corpus()[100:]]
    texts += ["École a b c d", "\u2003éCOLE\u00a0a\x85b\u3000c\nd ", "école a b c\x1fd"]
    return list(enumerate(texts))


@pytest.fixture(scope="module")
def data_dir(rows, sample_dir, tmp_path_factory):
    directory = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table(list(zip(*rows, strict=True)), ["doc_id", "text"]),
        directory / "documents.parquet",
    )
    for name in ("labels", "benchmark", "pages"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/../sf0.001/{name}.parquet"),
            directory / f"{name}.parquet",
        )
    vectors = pq.read_table(f"{sample_dir}/../sf0.001/embeddings.parquet")
    edge_cases = {
        "vec_id": [-1, -2, -3],
        "embedding": [None, [0.25] * 64, [-1.0] * 64],
        "label": [1, None, None],
    }
    pq.write_table(
        pa.concat_tables([vectors, pa.table(edge_cases, vectors.schema)]),
        directory / "embeddings.parquet",
    )
    return str(directory)


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def drop_marked(sequence, mask) -> list:
    return [
        item for item, is_masked in zip(sequence, mask, strict=True) if not is_masked
    ]


def format_schema(df) -> str:
    return " ".join(
        name if dtype == "bigint" else f"{name}:{dtype}" for name, dtype in df.dtypes
    )


def assert_matches_sql(df, query: str, data_dir: str) -> Counter:
    """Assert that ``df`` has the same columns and rows as the DuckDB query, and return its rows as a multiset."""
    with duckdb.connect() as db:
        for name in ("documents", "benchmark"):
            db.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected, actual = db.sql(query), to_multiset(df)
        assert df.columns == expected.columns
        assert actual == to_multiset(expected.fetchall())
    return actual


def test_packed_sequences(spark, rows, data_dir):
    result = queries.packed_sequences(spark, data_dir)

    token_ids = [ids_of(text) for _, text in rows]
    chunks = result.collect()
    assert (
        format_schema(result)
        == "doc_id start length ids_crc32 doc_tokens sequence_id offset"
    )
    assert all(
        c.ids_crc32 == crc32(token_ids[c.doc_id][c.start : c.start + c.length])
        for c in chunks
    )
    assert (
        sum(c.length for c in chunks)
        == sum(map(len, token_ids))
        > 0.98 * 2048 * len({c.sequence_id for c in chunks})
    )


def test_similar_documents(spark, rows, data_dir):
    result = queries.similar_documents(spark, data_dir)

    assert format_schema(result) == "doc_id n_shingles component_id"
    actual = assert_matches_sql(result, definitions.SIMILAR_DOCUMENTS_SQL, data_dir)
    assert actual == brute_force_components(rows, 3, Fraction(9, 10))


def test_similar_pairs(spark, rows, data_dir):
    result = queries.similar_pairs(spark, data_dir)

    first_id_by_text = {text: doc_id for doc_id, text in reversed(rows) if text}
    tokenized = sorted(
        (doc_id, re.findall(r"[\S\x1c-\x1f]+", text.lower()))
        for text, doc_id in first_id_by_text.items()
    )
    shingles = [
        (doc_id, {tuple(words[i : i + 5]) for i in range(len(words) - 4)})
        for doc_id, words in tokenized
    ]
    scored_pairs = (
        (a, b, len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(shingles, 2)
        if not x.isdisjoint(y)
    )
    assert format_schema(result) == "doc_id_a doc_id_b similarity:double"
    assert assert_matches_sql(
        result, definitions.SIMILAR_PAIRS_SQL, data_dir
    ) == to_multiset(row for row in scored_pairs if row[2] >= 0.8)


def test_url_verdicts(spark, data_dir):
    result = queries.url_verdicts(spark, data_dir)

    assert (
        format_schema(result)
        == "page_id host:string path:string rule:string verdict:string block_probability:double"
    )
    pages = pq.read_table(f"{data_dir}/pages.parquet").to_pylist()
    assert result.where("verdict IN ('allow', 'block')").count() == len(pages)
    rule_matches_df = result.selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL)"
    )
    assert to_multiset(rule_matches_df) == to_multiset(
        (page["page_id"], *reference_rule_match(page["url"])) for page in pages
    )


def test_toxicity_scores(spark, rows, data_dir):
    result = queries.toxicity_scores(spark, data_dir)

    assert format_schema(result) == "doc_id toxic:boolean toxic_probability:double"
    assert (
        0
        < result.where("toxic").count()
        < result.where("toxic IS NOT NULL").count()
        == len(rows)
    )


def test_stored_tokens(spark, rows, data_dir):
    result = queries.stored_tokens(spark, data_dir)

    token_ids = [ids_of(text) for _, text in rows]
    assert format_schema(result) == "doc_id start n_tokens ids_crc32"
    assert to_multiset(result) == to_multiset(
        (i, sum(map(len, token_ids[:i])), len(ids), crc32(ids))
        for i, ids in enumerate(token_ids)
    )


def test_shuffled_shards(spark, rows, data_dir):
    result = queries.shuffled_shards(spark, data_dir)

    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert (
        format_schema(result)
        == "doc_id size text_crc32 law:string shard:int slot grown_shard:int"
    )
    assert to_multiset(result.drop("shard", "slot")) == to_multiset(
        (doc_id, len(t) + 8, zlib.crc32(t), "rows", None) for doc_id, t in texts
    )
    assert to_multiset(result.select("slot", "shard")) == to_multiset(
        divmod(i, 24) for i, _ in rows
    )


def test_repeated_bytes(spark, rows, data_dir):
    result = queries.repeated_bytes(spark, data_dir)

    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert (
        format_schema(result) == "doc_id n_bytes n_removed n_spans kept_sha256:string"
    )
    assert assert_matches_sql(
        result, definitions.REPEATED_BYTES_SQL, data_dir
    ) == to_multiset(
        (
            doc_id,
            len(text),
            sum(mask),
            len(mask_to_spans(mask)),
            sha256(bytes(drop_marked(text, mask))),
        )
        for (doc_id, text), mask in zip(
            texts, reference_repeat_masks(texts, 50, False), strict=True
        )
    )


def test_maximal_repeat_groups(spark, rows, data_dir):
    result = queries.maximal_repeat_groups(spark, data_dir)

    assert (
        format_schema(result)
        == "repeat_sha256:string length n_occurrences doc_id start"
    )
    assert to_multiset(result) == reference_maximal_repeats(
        [(text or "").encode() for _, text in rows], 50
    )


def test_benchmark_overlap(spark, rows, data_dir):
    result = queries.benchmark_overlap(spark, data_dir)

    items = [
        tuple(item.values())
        for item in pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist()
    ]
    expected = (
        (doc_id, *reference_decontaminate(text, items, 10)) for doc_id, text in rows
    )
    assert (
        format_schema(result)
        == "doc_id n_words n_hit n_items items_sha256:string contaminated:boolean"
    )
    assert assert_matches_sql(
        result, definitions.BENCHMARK_OVERLAP_SQL, data_dir
    ) == to_multiset(
        (
            doc_id,
            n_words,
            sum(end - start for start, end in spans),
            len(ids),
            sha256(",".join(ids).encode()),
            bool(spans),
        )
        for doc_id, n_words, spans, ids, _ in expected
    )


def test_quality_verdicts(spark, rows, data_dir):
    verdicts_df = queries.quality_verdicts(spark, data_dir)

    result = verdicts_df.drop("rejected_by")
    assert all(row.kept == (row.rejected_by is None) for row in verdicts_df.collect())
    assert (
        format_schema(result.drop("doc_id", *queries.QUALITY_MEASURES))
        == "base_failed:boolean kept:boolean"
    )
    assert assert_matches_sql(
        result, definitions.QUALITY_VERDICTS_SQL, data_dir
    ).total() == len(rows)
    assert to_multiset(
        result.where("NOT (kept AND base_failed)").drop("kept")
    ) == to_multiset(
        (
            doc_id,
            words,
            chars,
            symbols,
            dup_lines,
            repeats,
            words < 20 or 100 * repeats > 30 * words,
        )
        for doc_id, words, chars, symbols, _, dup_lines, repeats, _ in (
            (i, *reference_metrics(text)) for i, text in rows
        )
    )


def test_repeated_words(spark, rows, data_dir):
    result = queries.repeated_words(spark, data_dir)

    texts = [(doc_id, tuple(split_words(text))) for doc_id, text in rows]
    assert format_schema(result) == "doc_id n_words n_removed kept_sha256:string"
    assert assert_matches_sql(
        result, definitions.REPEATED_WORDS_SQL, data_dir
    ) == to_multiset(
        (
            doc_id,
            len(words),
            sum(mask),
            sha256(" ".join(drop_marked(words, mask)).encode()),
        )
        for (doc_id, words), mask in zip(
            texts, reference_repeat_masks(texts, 20, True), strict=True
        )
    )


def test_vector_codes(spark, data_dir):
    result = queries.vector_codes(spark, data_dir)

    vec_ids, vectors, labels = (
        pq.read_table(f"{data_dir}/embeddings.parquet").to_pydict().values()
    )
    codebooks, encoded = reference_quantisation(zip(vec_ids, vectors, strict=True))
    label_by_id = dict(zip(vec_ids, labels, strict=True))
    digest = sha256(",".join(map(str, codebooks.flat)).encode())
    assert (
        format_schema(result)
        == "vec_id code:string error label_error codebooks_sha256:string"
    )
    assert to_multiset(result) == to_multiset(
        (
            vec_id,
            code.hex(),
            error,
            sum(
                e
                for other_id, _, e in encoded
                if label_by_id[other_id] == label_by_id[vec_id]
            ),
            digest,
        )
        for vec_id, code, error in encoded
    )


def test_importance_sample(spark, rows, data_dir):
    result = queries.importance_sample(spark, data_dir)

    target_texts = pq.read_table(f"{data_dir}/benchmark.parquet")["text"].to_pylist()
    assert format_schema(result) == "doc_id n_features weight score rank"
    assert to_multiset(result) == reference_sample(rows, target_texts, 10, seed=2024)


def test_language_model_scores(spark, rows, data_dir):
    result = queries.language_model_scores(spark, data_dir)

    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows]
    reference = ReferenceNgramModel(
        [text for doc_id, text in rows if not held_out[doc_id]], BIGRAMS
    )
    assert (
        format_schema(result)
        == "doc_id held_out:boolean n_tokens n_known train_tokens base_score:double score:double"
    )
    for row, (doc_id, text) in zip(sorted(result.collect()), rows, strict=True):
        n_tokens, n_known, base_score, score = reference.scores(text)
        assert row[:6] == (
            doc_id,
            held_out[doc_id],
            n_tokens,
            n_known,
            reference.n_tokens,
            pytest.approx(base_score),
        )
        assert row.score == pytest.approx(score, rel=0.02, abs=4)
