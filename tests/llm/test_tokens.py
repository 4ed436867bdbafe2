"""Tokenization, sequence packing and token files preserve the tokenizer's exact token IDs."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import make_edge_case_corpus, documents, with_conflicting_columns
from whenabouts.llm import tokenizing
from whenabouts.llm.packing import (
    Piece,
    Window,
    best_fit,
    merge_leftovers,
    pack_documents,
)
from whenabouts.llm.queries import standard_encoding
from whenabouts.llm.token_files import read_token_files, write_token_files
from whenabouts.llm.tokenizing import Encoder, Encoding

FRAGMENTS = [
    *"aZs.,'! \n\t\x0b\x1c\x85\u00a0\u0301\u0338éÉ×ßΣİ1東<=",
    "'ll",
    "<|endoftext|>",
    "</w>",
    "word",
]


@cache
def plain_tokenizer() -> Tokenizer:
    return Tokenizer.from_str(standard_encoding().definition)


@cache
def shared_encoder() -> Encoder:
    return Encoder(standard_encoding())


def ids_of(text: str | None) -> list[int]:
    return [*plain_tokenizer().encode(text or "", add_special_tokens=False).ids, 1]


def encode(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    encoded = encoder.encode(pa.array(texts, pa.string()))
    return [encoded.rows(row, row + 1).values.tolist() for row in range(len(texts))]


def make_pieces(*lengths: int) -> list[Piece]:
    return [
        Piece(doc_id, length, 0, bytes(4 * length))
        for doc_id, length in enumerate(lengths)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_cache_preserves_token_ids(texts):
    assert shared_encoder().memo
    assert encode(shared_encoder(), texts) == list(map(ids_of, texts))


def test_word_cache_is_cleared_when_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_WORDS", 2)
    encoder = Encoder(standard_encoding())

    for text in ("one two three", "three four five"):
        assert encode(encoder, [text]) == [ids_of(text)]
        assert len(encoder.memo.numbers) == 3


def test_whitespace_preserving_tokenizer_bypasses_word_cache():
    encoder = Encoder(
        Encoding.from_file(
            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 50256
        )
    )
    text = "Two  spaces,\nand a line."

    assert not encoder.memo
    assert encoder.tokenizer.decode(encode(encoder, [text])[0][:-1]) == text


def test_best_fit_selects_tightest_window_and_emits_fullest():
    windows = list(best_fit(make_pieces(5, 7, 2, 6, 5), capacity=10, open_windows=2))

    assert [
        ([piece.length for piece in window.pieces], window.is_open)
        for window in windows
    ] == [
        ([7, 2], False),
        ([5, 5], False),
        ([6], True),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 6), max_size=40), st.integers(1, 4))
def test_best_fit_matches_reference_including_ties(lengths, open_windows):
    def token_count(window):
        return sum(lengths[doc_id] for doc_id in window)

    # Windows are ordered by last update, and ``max`` returns the first one on a tie.
    pending, emitted = [], []
    for doc_id, length in enumerate(lengths):
        best = max(
            (window for window in pending if token_count(window) + length <= 6),
            key=token_count,
            default=[],
        )
        pending = [window for window in pending if window != best] + [[*best, doc_id]]
        if token_count(pending[-1]) == 6 or len(pending) > open_windows:
            emitted.append(max(pending, key=token_count))
            pending.remove(emitted[-1])

    windows = best_fit(
        (Piece(i, length, 0, bytes(4 * length)) for i, length in enumerate(lengths)),
        6,
        open_windows,
    )

    actual = [[piece.doc_id for piece in window.pieces] for window in windows]
    assert actual == emitted + sorted(pending, key=token_count, reverse=True)


def test_merge_leftovers_breaks_ties_by_sequence_id():
    leftovers = [Window(i, 3, [Piece(i, 3, 0, bytes(12))]) for i in (7, 5, 6)]

    merged = {
        window.sequence_id: [piece.doc_id for piece in window.pieces]
        for window in merge_leftovers(leftovers)
    }

    assert merged == {5: [5, 7], 6: [6]}


def test_merge_leftovers_fills_fullest_window_first():
    merged = merge_leftovers(
        best_fit(make_pieces(7, 6, 8), capacity=10, open_windows=3)
    )

    assert [
        [(p.doc_id, p.start, p.length) for p in window.pieces] for window in merged
    ] == [
        [(2, 0, 8), (1, 4, 2)],
        [(0, 0, 7), (1, 1, 3)],
        [(1, 0, 1)],
    ]


def test_every_token_is_packed_once_without_gaps(spark):
    rows = make_edge_case_corpus()
    conflicting_df = with_conflicting_columns(
        documents(spark, rows), "ids", "offset"
    ).repartition(5)

    pieces = pack_documents(
        conflicting_df,
        standard_encoding(),
        capacity=256,
        open_windows=16,
        merge_fan_in=2,
    ).collect()

    packed_tokens = Counter()
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert (
            piece.offset == sequence_lengths[piece.sequence_id]
            and piece.length == len(ids) > 0
        )
        sequence_lengths[piece.sequence_id] += piece.length
        packed_tokens.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids, piece.start)
        )
    encoded = [(doc_id, ids_of(text)) for doc_id, text in rows]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert max(sequence_lengths.values()) == 256
    assert sum(sequence_lengths.values()) > 0.97 * 256 * len(sequence_lengths)


@pytest.mark.parametrize(("end_id", "id_bytes"), [(1, 2), (70_000, 4)])
def test_token_files_round_trip_in_doc_id_order(spark, tmp_path, end_id, id_bytes):
    rows = make_edge_case_corpus()
    output_dir = tmp_path / "token files"
    conflicting_df = with_conflicting_columns(
        documents(spark, rows), "tie_break", "start"
    )

    write_token_files(
        conflicting_df,
        Encoding(standard_encoding().definition, end_id),
        str(output_dir),
        part_bytes=50_000,
    )
    stored = read_token_files(spark, str(output_dir)).orderBy("start").collect()

    actual = [
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4").tolist())) for row in stored
    ]
    assert Counter(actual) == Counter(
        (doc_id, (*ids_of(text)[:-1], end_id)) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored] == [
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
        None,
        None,
    ]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored[:-1]]),
    ]

    parts = (
        spark.read.parquet(f"{output_dir}/manifest").orderBy("first_token").collect()
    )
    memmaps = [
        np.memmap(output_dir / f"{part.name}.tokens", f"<u{id_bytes}", "r")
        for part in parts
    ]
    assert len(parts) > 2
    assert np.concatenate(memmaps).tolist() == [
        token for _, ids in actual for token in ids
    ]


def test_token_files_reject_overwrite_and_ignore_orphan_files(spark, tmp_path):
    (tmp_path / "000000-unfinished.tokens").write_bytes(b"left by a lost task")
    write_token_files(documents(spark, [(1, "a")]), standard_encoding(), str(tmp_path))

    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, [(2, "b")]), standard_encoding(), str(tmp_path)
        )
    assert [row.doc_id for row in read_token_files(spark, str(tmp_path)).collect()] == [
        1
    ]


def test_empty_input_produces_no_tokens(spark, tmp_path):
    write_token_files(documents(spark, []), standard_encoding(), str(tmp_path))

    assert read_token_files(spark, str(tmp_path)).count() == 0
    assert pack_documents(documents(spark, []), standard_encoding()).count() == 0
