"""Tests that suffix-array and FM-index deduplication match brute force regardless of how the corpus is sharded."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, count_distinct, spark_partition_id

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_corpus,
    documents,
    random_text,
    mask_to_spans,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, physical_plan
from whenabouts.llm.arrays import RaggedArray, segment_ids
from whenabouts.llm.census import Blocks
from whenabouts.llm.fm_index import FMIndex, RangeMinima, WaveletTree
from whenabouts.llm.frames import slice_by_bytes
from whenabouts.llm.parcels import MessageRouter
from whenabouts.llm.passages import PASSAGES_SCHEMA, Limits, Windows
from whenabouts.llm.substring_dedup import remove_repeated_words
from whenabouts.llm.suffix_dedup import (
    maximal_repeats,
    remove_repeated_bytes,
    find_repeat_occurrences,
)
from whenabouts.llm.suffixes import SuffixArray
from whenabouts.llm.texts import Bytes, Words

# Small enough that a few rows force many blocks, repacked messages, salted shards and several reduction rounds.
TINY_LIMITS = Limits(block_bytes=20_000, page=64, crowd=1, shard_bytes=8000, fan_out=3)
SEQUENCES = st.lists(
    st.text("abc", min_size=1, max_size=40) | st.text("a", min_size=1),
    min_size=1,
    max_size=5,
)


def reference_repeat_masks(
    sequences: list[tuple], width: int, within_document: bool
) -> list[list[bool]]:
    """Return a mask per ``(doc_id, sequence)`` of the elements covered by a window that also occurs earlier."""
    earliest, windows = {}, []
    for doc_id, sequence in sequences:
        windows.append([])
        for pos in range(len(sequence) - width + 1):
            window = sequence[pos : pos + width]
            sort_key = (math.inf if doc_id is None else doc_id, pos * within_document)
            earliest[window] = min(earliest.get(window, sort_key), sort_key)
            windows[-1].append((pos, window, sort_key))
    masks = [[False] * len(sequence) for _, sequence in sequences]
    for mask, doc_windows in zip(masks, windows, strict=True):
        for pos, window, sort_key in doc_windows:
            if earliest[window] < sort_key:
                mask[pos : pos + width] = [True] * width
    return masks


def expected_rows(sequences: list[tuple], width: int, within_document: bool) -> Counter:
    return Counter(
        (
            doc_id,
            tuple(
                item
                for item, is_masked in zip(sequence, mask, strict=True)
                if not is_masked
            ),
            len(mask),
            mask_to_spans(mask),
        )
        for (doc_id, sequence), mask in zip(
            sequences,
            reference_repeat_masks(sequences, width, within_document),
            strict=True,
        )
    )


def reference_maximal_repeats(texts: list[bytes], width: int) -> Counter:
    """Find maximal repeats by extending each repeated window rightward, byte by byte, while it is left-maximal."""

    def group_by_bytes(occurrences: list, offset: int, length: int) -> list[list]:
        groups = defaultdict(list)
        for doc_id, pos in occurrences:
            in_bounds = 0 <= pos + offset <= len(texts[doc_id]) - length
            groups[
                (
                    texts[doc_id][pos + offset : pos + offset + length]
                    if in_bounds
                    else (doc_id, pos)
                )
            ].append((doc_id, pos))
        return list(groups.values())

    all_positions = [
        (doc_id, pos) for doc_id, text in enumerate(texts) for pos in range(len(text))
    ]
    stack = [
        (width, occurrences) for occurrences in group_by_bytes(all_positions, 0, width)
    ]
    repeats = Counter()
    while stack:
        length, occurrences = stack.pop()
        if len(group_by_bytes(occurrences, -1, 1)) > 1:
            branches = group_by_bytes(occurrences, length, 1)
            stack += [(length + 1, branch) for branch in branches]
            for doc_id, pos in occurrences if len(branches) > 1 else ():
                repeats[
                    hashlib.sha256(texts[doc_id][pos : pos + length]).hexdigest(),
                    length,
                    len(occurrences),
                    doc_id,
                    pos,
                ] += 1
    return repeats


def total_array_bytes(root: object) -> int:
    """Return the total size in bytes of all arrays reachable from ``root``, counting each view's base array once."""
    nbytes_by_id, stack = {}, [root]
    while stack:
        value = stack.pop()
        if getattr(value, "base", None) is not None:
            stack.append(value.base)
        elif isinstance(value, np.ndarray):
            nbytes_by_id[id(value)] = value.nbytes
        else:
            stack += getattr(value, "__dict__", {}).values()
    return sum(nbytes_by_id.values())


@settings(deadline=None)
@given(SEQUENCES)
def test_suffix_array_is_sorted_with_correct_lcp_values(texts):
    suffix_array = SuffixArray.of(RaggedArray.from_binary(pa.array(texts)))
    suffixes = [text[pos:] for text in texts for pos in range(len(text))]
    actual = [
        "" if position < 0 else suffixes[position]
        for position in suffix_array.positions
    ]

    assert actual == sorted(suffixes + [""] * len(texts))
    assert suffix_array.common.tolist() == [
        0,
        *(len(commonprefix(pair)) for pair in pairwise(actual)),
        0,
    ]


@settings(deadline=None)
@given(SEQUENCES, st.integers(1, 4))
def test_maximal_repeats_and_occurrences_match_brute_force(texts, min_length):
    occurrences_by_substring, offset = {}, 0
    for doc_id, text in enumerate(texts):
        for start in range(len(text)):
            for end in range(start + min_length, len(text) + 1):
                context = text[start - 1] if start else doc_id, (
                    text[end] if end < len(text) else doc_id
                )
                occurrences_by_substring.setdefault(text[start:end], []).append(
                    (offset + start, *context)
                )
        offset += len(text)
    expected = {
        (len(substring), frozenset(pos for pos, _, _ in occurrences))
        for substring, occurrences in occurrences_by_substring.items()
        if len({left for _, left, _ in occurrences}) > 1
        and len({right for _, _, right in occurrences}) > 1
    }
    sequences = RaggedArray.from_binary(pa.array(texts))
    suffix_array = SuffixArray.of(sequences)

    repeats = list(
        maximal_repeats(suffix_array, segment_ids(sequences.lengths), min_length)
    )

    assert len(repeats) == len(expected)
    assert {
        (r.length, frozenset(suffix_array.positions[r.first : r.first + r.size]))
        for r in repeats
    } == expected


def test_wavelet_tree_rank_is_correct_and_size_is_near_entropy():
    rng = np.random.default_rng(0)
    sequence = np.unique(rng.zipf(1.6, 5000), return_inverse=True)[1]
    symbols = rng.choice(sequence, 300)
    ends = rng.integers(0, len(sequence) + 1, 300)
    frequencies = np.bincount(sequence) / len(sequence)

    tree = WaveletTree(sequence)

    assert tree.rank(symbols, ends).tolist() == [
        (sequence[:e] == s).sum() for s, e in zip(symbols, ends, strict=True)
    ]
    assert 64 * len(tree.bits.words) < len(sequence) * (
        1 - frequencies @ np.log2(frequencies)
    )


@settings(deadline=None)
@given(SEQUENCES, st.integers(1, 9), st.integers(1, 12))
def test_matching_statistics_return_longest_previous_match(texts, n_copies, max_length):
    texts = [text * n_copies for text in texts]
    utf8 = RaggedArray.from_binary(pa.array(texts))
    sequences = RaggedArray(
        np.unique(utf8.values, return_inverse=True)[1], utf8.offsets
    )
    sort_keys = np.arange(len(utf8.values))
    seen, expected = {""}, []
    for text in texts:
        for pos in range(len(text)):
            prefixes = [text[pos : pos + length] for length in range(max_length + 1)]
            expected.append(max(len(prefix) for prefix in prefixes if prefix in seen))
            seen.update(prefixes)

    assert (
        FMIndex(sequences, sort_keys)
        .matching_statistics(sequences, sort_keys, max_length)
        .tolist()
        == expected
    )


@pytest.mark.parametrize("size", [2, 16, 17, 256, 5000])
def test_range_minimum_queries_match_linear_scan(size):
    rng = np.random.default_rng(size)
    values = np.array([0, *(255 * rng.random(size - 2) ** 0.1), 0], np.uint8)
    starts, inclusive_ends = np.sort(rng.integers(size, size=(2, 500)), axis=0)
    thresholds = rng.integers(1, 256, 500)
    minima = RangeMinima(values)

    indices_below = [np.flatnonzero(values < threshold) for threshold in thresholds]
    next_below = np.array(
        [idx[idx >= start][0] for idx, start in zip(indices_below, starts, strict=True)]
    )
    prev_below = np.array(
        [
            idx[idx <= start][-1]
            for idx, start in zip(indices_below, starts, strict=True)
        ]
    )
    assert (minima.nearest_below(starts, thresholds, 1) == next_below).all()
    assert (minima.nearest_below(starts, thresholds, -1) == prev_below).all()
    assert (
        minima.any_below(starts, inclusive_ends + 1, thresholds)
        == (next_below <= inclusive_ends)
    ).all()


def test_fm_index_is_smaller_than_twice_the_text_size(sample_dir):
    texts = pq.read_table(f"{sample_dir}/documents.parquet")["text"]
    words = Words(texts[slice_by_bytes(texts, 2**20)[0]])
    symbols = words.take().dictionary_encode().indices.to_numpy()

    index = FMIndex(RaggedArray(symbols, words.offsets), np.arange(len(symbols)))

    assert 5 * len(symbols) < total_array_bytes(index) < 2 * len(words.utf8.values)


@pytest.mark.parametrize(
    ("width", "limits"), [(50, Limits()), (50, TINY_LIMITS), (11, TINY_LIMITS)]
)
def test_byte_removal_matches_brute_force(spark, width, limits):
    rows = make_edge_case_corpus()
    binary_df = documents(spark, rows).withColumn("text", col("text").cast("binary"))

    result = remove_repeated_bytes(binary_df, width, limits).collect()

    expected = expected_rows(
        [(doc_id, (text or "").encode()) for doc_id, text in rows], width, False
    )
    assert (
        Counter(
            (r.doc_id, tuple(r.text or b""), r.n_bytes, tuple(r.removed))
            for r in result
        )
        == expected
    )
    assert sum(row.text is None for row in result) == 2


@pytest.mark.parametrize(
    ("width", "limits"), [(20, Limits()), (20, TINY_LIMITS), (3, TINY_LIMITS)]
)
def test_word_removal_matches_brute_force(spark, width, limits):
    rows = make_edge_case_corpus()

    result = remove_repeated_words(documents(spark, rows), width, limits).collect()

    expected = expected_rows(
        [(doc_id, tuple(split_words(text))) for doc_id, text in rows], width, True
    )
    assert (
        Counter(
            (r.doc_id, tuple(split_words(r.text)), r.n_words, tuple(r.removed))
            for r in result
        )
        == expected
    )
    assert sum(row.text is None for row in result) == 2


def test_byte_removal_respects_utf8_boundaries_in_strings(spark):
    # In UTF-8, "é" and "è" share their first byte; "é" and "©" share their second.
    rows = [(1, "é12345é"), (2, "a©12345èb")]

    result = (
        remove_repeated_bytes(documents(spark, rows), 5).orderBy("doc_id").collect()
    )

    assert [(row.text, row.removed) for row in result] == [
        ("é12345é", []),
        ("ab", [(1, 10)]),
    ]


def test_word_removal_preserves_surrounding_whitespace(spark):
    rows = [(1, "a b c"), (2, "x\ty  a\nb  c\nz")]

    result = (
        remove_repeated_words(documents(spark, rows), 3).orderBy("doc_id").collect()
    )

    assert [row.text for row in result] == ["a b c", "x\ty  \nz"]


def test_preserves_extra_columns_of_any_type(spark):
    extra_columns = (
        "timestamp_seconds(doc_id)",
        "map('at', array(timestamp_seconds(1)))",
        "struct(1.5BD, NULL)",
        "NULL",
    )
    docs_df = documents(spark, [(1, "one"), (2, "two")]).selectExpr(
        "int(doc_id) AS doc_id", "text", *extra_columns
    )

    assert (
        remove_repeated_bytes(docs_df)
        .drop("n_bytes", "removed")
        .orderBy("doc_id")
        .collect()
        == docs_df.collect()
    )


def test_deduplicates_texts_much_larger_than_block_size(spark):
    long_text = " ".join(map(str, range(60_000)))
    docs_df = documents(
        spark, [(1, long_text), (2, f"new {long_text}\nend"), (3, "la " * 100_000)]
    )
    limits = Limits(block_bytes=100_000)

    byte_result, word_result = (
        remove(docs_df, 20, limits)
        for remove in (remove_repeated_bytes, remove_repeated_words)
    )

    assert [row.text for row in sorted(byte_result.collect())] == [
        long_text,
        "new \nend",
        "la " * 100_000,
    ]
    assert [split_words(row.text) for row in sorted(word_result.collect())] == [
        long_text.split(),
        ["new", "end"],
        ["la"],
    ]


def test_repeat_group_lists_every_occurrence(spark):
    passage = random_text(random.Random(1), 30)
    size = len(passage.encode())
    rows = [
        (1, f"a{passage}b"),
        (2, f"cc{passage}d{passage}"),
        (None, passage),
        (4, "unrelated"),
        (5, None),
    ]

    occurrences = find_repeat_occurrences(documents(spark, rows)).collect()

    digest = hashlib.sha256(passage.encode()).hexdigest()
    assert Counter(occurrences) == Counter(
        (digest, size, 4, *pos) for pos in [(1, 1), (2, 2), (2, size + 3), (None, 0)]
    )


@pytest.mark.parametrize("limits", [Limits(), TINY_LIMITS])
def test_repeat_groups_match_brute_force_with_high_frequency_phrase(spark, limits):
    rng = random.Random(6)
    phrase = "a stock phrase just short of one whole window"
    texts = [random_text(rng, 2) + phrase + random_text(rng, 2) for _ in range(300)]
    texts += texts[:40] + [text or "" for _, text in make_edge_case_corpus()]

    occurrences_df = find_repeat_occurrences(
        documents(spark, enumerate(texts)), 50, limits
    )

    assert to_multiset(occurrences_df) == reference_maximal_repeats(
        [text.encode() for text in texts], 50
    )


def test_long_passage_and_nested_phrase_form_separate_groups(spark):
    passage = " ".join(f"word{i}" for i in range(2000))[:10_000]
    phrase = passage[4000:4080]
    rows = [(1, f"({passage})"), (2, f"[[{passage}]]"), (3, f"<{phrase}>")]

    occurrences_df = find_repeat_occurrences(documents(spark, rows)).drop(
        "repeat_sha256"
    )

    assert to_multiset(occurrences_df) == to_multiset(
        [
            (10_000, 2, 1, 1),
            (10_000, 2, 2, 2),
            (80, 3, 1, 4001),
            (80, 3, 2, 4002),
            (80, 3, 3, 1),
        ]
    )


def test_corpus_without_repeats_has_no_groups(spark):
    assert find_repeat_occurrences(documents(spark, [])).count() == 0
    assert (
        find_repeat_occurrences(
            with_conflicting_columns(
                documents(spark, [(1, None), (2, ""), (3, "short")])
            )
        ).count()
        == 0
    )


def test_skewed_passage_is_split_into_bounded_groups(spark):
    rng = random.Random(2)
    passage = random_text(rng, 40)
    blocks = Blocks(
        documents(spark, [(n, random_text(rng, 10) + passage) for n in range(1000)]),
        50_000,
    )
    windows = Windows(Bytes, 50, Limits(crowd=2))

    passages_df = blocks.census(
        windows.find_anchors, windows.route, PASSAGES_SCHEMA, 0.1
    )

    group_sizes = (
        passages_df.groupBy("group").agg(count_distinct("doc_id").alias("n")).collect()
    )
    assert sum(row.n for row in group_sizes) >= 1000
    assert max(row.n for row in group_sizes) < 300


def test_router_keeps_messages_batched_with_many_addresses(spark):
    router = MessageRouter({"to": "<u4", "sender": "<u2"}, n_addresses=60, fan_out=4)
    sent = [
        router.pack({"to": np.arange(60), "sender": np.full(60, sender)}, sender)
        for sender in range(64)
    ]

    received = router.forward(spark.createDataFrame(pa.concat_tables(sent))).toArrow()

    entries = router.unpack(received)
    assert max(map(len, sent)) == 4 and len(received) == 4 * 60
    assert sorted(entries["to"] * 64 + entries["sender"]) == list(range(60 * 64))
    assert all(
        {*router.unpack(received[i : i + 1])["to"]} == {received["address"][i].as_py()}
        for i in range(240)
    )


@pytest.mark.parametrize(
    ("limits", "least_tasks"), [(Limits(), 1), (Limits(block_bytes=2**15), 9)]
)
def test_input_is_scanned_once_and_partitioned_by_size(
    spark, sample_dir, limits, least_tasks
):
    result = remove_repeated_bytes(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), limits=limits
    )
    result = result.withColumn("task", spark_partition_id())

    assert len({row.task for row in result.collect()}) >= least_tasks
    assert physical_plan(result).partition("Initial Plan")[0].count("Scan parquet") == 1


@pytest.mark.parametrize(
    ("remove", "size"),
    [(remove_repeated_bytes, "n_bytes"), (remove_repeated_words, "n_words")],
)
def test_handles_empty_input_and_conflicting_columns(spark, remove, size):
    conflicting_df = with_conflicting_columns(
        documents(spark, [(1, "a b c d"), (2, "a b c d")]), "REMOVED", size
    )

    assert remove(documents(spark, [])).count() == 0
    assert remove(documents(spark, [(1, None)])).collect() == [(1, None, 0, [])]
    assert_extra_columns_preserved(
        remove(conflicting_df, 3), ["doc_id", "text"], [size, "removed"]
    )
