"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_edge_case_corpus,
    documents,
    apply_random_edits,
    lower_ascii,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, table
from whenabouts.llm import jaccard_join, prefixes
from whenabouts.llm.arrays import RaggedArray, lengths_to_offsets
from whenabouts.llm.components import find_connected_components
from whenabouts.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from whenabouts.llm.partenum import PartEnum
from whenabouts.llm.tiles import summarise_unmerged_buckets, remaining_tiles


def make_shingles(text: str | None, width: int) -> set:
    words = tuple(split_words(lower_ascii(text)))
    return {
        words[start : start + width]
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_components(rows: list, width: int, threshold: Fraction) -> Counter:
    shingle_sets = [(doc_id, make_shingles(text, width)) for doc_id, text in rows]
    component_ids = {doc_id: doc_id for doc_id, _ in rows}
    for (a, left), (b, right) in combinations(shingle_sets, 2):
        if (
            None not in (a, b)
            and left
            and len(left & right) >= threshold * len(left | right)
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = {
                doc_id: low if label == high else label
                for doc_id, label in component_ids.items()
            }
    return Counter(
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in shingle_sets
    )


@pytest.mark.parametrize("threshold", ["1", "9/10", "4/5", "1/2"])
@pytest.mark.parametrize(("cells", "slack"), [(3, 1), (5, 2), (1, 0)])
def test_sets_at_threshold_share_a_signature_after_pruning(threshold, cells, slack):
    scheme = PartEnum(Fraction(threshold), cells, slack)
    rng = np.random.default_rng(0)
    for union_size in [
        *range(1, 80),
        *rng.integers(1, 40, 200),
        *rng.integers(80, 3000, 40),
    ]:
        elements = rng.integers(0, 2**64, union_size, np.uint64)
        n_differences = int(int(union_size) * (1 - scheme.threshold))
        n_left_only = rng.choice(
            [0, n_differences // 2, rng.integers(n_differences + 1)]
        )
        left = elements[: union_size - n_differences + n_left_only]
        right = elements[n_left_only:]

        signatures = scheme.sign(
            RaggedArray(
                np.append(left, right), lengths_to_offsets([len(left), len(right)])
            )
        )

        shared_keys = np.intersect1d(
            signatures.keys[signatures.places == 0],
            signatures.keys[signatures.places == 1],
        )
        is_candidate = signatures.worth_checking(np.isin(signatures.keys, shared_keys))
        assert np.intersect1d(
            *(
                signatures.keys[is_candidate & (signatures.places == row)]
                for row in (0, 1)
            )
        ).size


def test_sets_sharing_only_boilerplate_are_not_candidates():
    rng = np.random.default_rng(1)
    boilerplate = rng.integers(0, 2**64, 20, np.uint64)
    shingle_sets = [
        np.append(boilerplate, rng.integers(0, 2**64, 200, np.uint64))
        for _ in range(500)
    ]

    signatures = PartEnum(Fraction(4, 5)).sign(
        RaggedArray(np.concatenate(shingle_sets), lengths_to_offsets([220] * 500))
    )

    _, inverse, counts = np.unique(
        signatures.keys, return_inverse=True, return_counts=True
    )
    assert (counts > 1).any()
    assert not signatures.worth_checking(counts[inverse] > 1).any()


@pytest.mark.parametrize(
    ("width", "threshold", "sizes"),
    [(3, "9/10", {}), (5, "4/5", {"block_bytes": 20_000, "batch_documents": 8})],
)
def test_components_match_brute_force(spark, width, threshold, sizes):
    rows = make_edge_case_corpus()

    result = similarity_components(
        documents(spark, rows), width, float(Fraction(threshold)), **sizes
    )

    assert to_multiset(result) == brute_force_components(
        rows, width, Fraction(threshold)
    )


def test_each_similar_pair_of_distinct_texts_is_returned_once(spark):
    rows = make_edge_case_corpus()
    valid_rows = sorted(
        (doc_id, text)
        for doc_id, text in rows
        if doc_id is not None and split_words(text)
    )
    min_id_by_text = {text: doc_id for doc_id, text in reversed(valid_rows)}
    shingle_sets = [
        (doc_id, make_shingles(text, 5)) for text, doc_id in min_id_by_text.items()
    ]

    pairs, exact_duplicates = similar_pairs(documents(spark, rows), batch_documents=8)

    scored = (
        (min(a, b), max(a, b), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
    )
    assert to_multiset(pairs) == to_multiset(pair for pair in scored if pair[2] >= 0.8)
    assert to_multiset(exact_duplicates) == to_multiset(
        (doc_id, min_id_by_text[text])
        for doc_id, text in valid_rows
        if doc_id != min_id_by_text[text]
    )


def test_finds_all_sparse_edges_in_large_loosely_similar_group(spark):
    rng = random.Random(3)
    base_text = random_text(rng, 150)
    variants = [
        apply_random_edits(rng, base_text, rng.randint(2, 8)) for _ in range(60)
    ]
    variants += [apply_random_edits(rng, text, 1) for text in variants[:30]] + [
        text[rng.randrange(90) :] for text in variants[40:]
    ]
    rows = list(enumerate(variants))

    result = similarity_components(documents(spark, rows), 3, 0.9, batch_documents=4)

    assert to_multiset(result) == brute_force_components(rows, 3, Fraction(9, 10))


def test_large_group_just_below_threshold_takes_linear_work(spark, monkeypatch):
    rng = random.Random(5)
    # Texts with one edited word match each other; texts with three match nothing.
    edits_by_doc = [
        set(rng.sample(range(3, 147, 3), 1 if doc_id < 1000 else 3))
        for doc_id in range(2000)
    ]
    texts = [
        " ".join(f"x{doc_id}" if pos in edits else f"w{pos}" for pos in range(150))
        for doc_id, edits in enumerate(edits_by_doc)
    ]
    original_links = jaccard_join._links
    tile_row_counts = []
    monkeypatch.setattr(
        jaccard_join,
        "_links",
        lambda tiles, *args: tile_row_counts.append(tiles.count())
        or original_links(tiles, *args),
    )

    result = similarity_components(
        documents(spark, enumerate(texts)), 3, 0.9, batch_documents=32
    )

    assert to_multiset(result) == to_multiset(
        (doc_id, 148, doc_id * (doc_id >= 1000)) for doc_id in range(2000)
    )
    assert sum(tile_row_counts) < 10 * 2000


def make_templated_texts(count: int) -> list[str]:
    """Generate texts from a 200-word template, replacing five words per text with one of eight variants each."""
    rng = random.Random(count)
    edits_by_doc = [
        {pos: rng.randrange(8) for pos in rng.sample(range(2, 198, 3), 5)}
        for _ in range(count)
    ]
    return [
        " ".join(
            f"v{pos}x{edits[pos]}" if pos in edits else f"w{pos}" for pos in range(200)
        )
        for edits in edits_by_doc
    ]


def jaccard_adjacency_matrix(
    texts: list[str], width: int, threshold: Fraction
) -> np.ndarray:
    shingle_sets = [make_shingles(text, width) for text in texts]
    shingle_ids = {
        shingle: index for index, shingle in enumerate(set().union(*shingle_sets))
    }
    incidence = np.zeros((len(shingle_sets), len(shingle_ids)), np.float32)
    for row, shingles in zip(incidence, shingle_sets, strict=True):
        row[[shingle_ids[shingle] for shingle in shingles]] = 1
    intersection_sizes = incidence @ incidence.T
    set_sizes = incidence.sum(axis=1)
    return (
        intersection_sizes * threshold.denominator
        >= (set_sizes[:, None] + set_sizes - intersection_sizes) * threshold.numerator
    )


@pytest.mark.parametrize(
    ("width", "threshold"), [(3, Fraction(9, 10)), (5, Fraction(4, 5))]
)
def test_templated_texts_match_brute_force_with_few_fetches(
    spark, monkeypatch, width, threshold
):
    texts = make_templated_texts(2000)
    original_links = jaccard_join._links
    tile_row_counts = []
    monkeypatch.setattr(
        jaccard_join,
        "_links",
        lambda tiles, *args: tile_row_counts.append(tiles.count())
        or original_links(tiles, *args),
    )

    result = similarity_components(
        documents(spark, enumerate(texts)), width, float(threshold)
    )
    pairs, _ = similar_pairs(
        documents(spark, enumerate(texts)), width, float(threshold)
    )

    adjacency = jaccard_adjacency_matrix(texts, width, threshold)
    roots = np.arange(len(texts))
    while (
        (next_roots := np.where(adjacency, roots, len(texts)).min(axis=1)) < roots
    ).any():
        roots = next_roots
    assert to_multiset(result.drop("n_shingles")) == to_multiset(
        enumerate(roots.tolist())
    ) and len(set(roots)) < len(texts)
    assert to_multiset(pairs.drop("jaccard")) == to_multiset(
        np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    assert sum(tile_row_counts) < 3 * len(texts)


def test_single_probe_pairs_with_each_bucket_member_once_in_small_tiles(spark):
    members = spark.range(1000).selectExpr(
        "0L AS home",
        "id AS doc_id",
        "id AS text_id",
        "90L AS n_shingles",
        "99L AS reach",
        "sign(id) AS component_id",
    )

    tile_rows = remaining_tiles(
        members.join(summarise_unmerged_buckets(members), "home"), 1024
    ).collect()

    tile_sizes = Counter(row.group for row in tile_rows)
    assert Counter(row.group for row in tile_rows if row.seeks) == dict.fromkeys(
        tile_sizes, 1
    )
    assert (
        sorted(row.doc_id for row in tile_rows if not row.seeks) == list(range(1000))
        and max(tile_sizes.values()) < 100
    )


def test_remaining_candidates_are_verified_in_later_passes(spark, monkeypatch):
    # Single-word sketches prune almost no pairs, and each pass initially verifies only one candidate.
    monkeypatch.setattr(prefixes, "BITS_PER_DIFFERENCE", 0)
    monkeypatch.setattr(jaccard_join, "FIRST_CHECKS", 1)
    rng = random.Random(6)
    edits_by_doc = [
        {pos: rng.randrange(2) for pos in range(10, 400, 28)} for _ in range(150)
    ]
    rows = [
        (doc_id, " ".join(f"w{pos}x{edits.get(pos)}" for pos in range(400)))
        for doc_id, edits in enumerate(edits_by_doc)
    ]

    result = similarity_components(documents(spark, rows), 5, 0.95, batch_documents=4)

    assert to_multiset(result) == brute_force_components(rows, 5, Fraction(19, 20))


def test_threshold_is_exact(spark):
    words = [f"w{n}" for n in range(22)]
    # Of the first text's 20 shingles, the second shares 18 and the third shares 17.
    rows = [
        (1, " ".join(words)),
        (2, " ".join(words[:20]).upper()),
        (3, " ".join(words[3:])),
    ]

    assert to_multiset(
        similarity_components(documents(spark, rows), 3, 0.9)
    ) == to_multiset([(1, 20, 1), (2, 18, 1), (3, 17, 3)])


def test_long_path_forms_one_connected_component(spark):
    path = random.Random(4).sample(range(40), 40)
    edges = table(
        spark,
        [(max(pair), min(pair)) for pair in zip(path, path[1:])],
        "doc_id bigint, component_id bigint",
    )

    assert to_multiset(find_connected_components(edges)) == to_multiset(
        (doc_id, 0) for doc_id in range(1, 40)
    )


def test_keeps_one_document_per_component_and_preserves_columns(spark):
    rows = [
        (5, "the same few words"),
        (2, "The  same few words"),
        (3, "other"),
        (4, None),
        (6, None),
        (None, "other"),
    ]

    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )

    assert to_multiset(deduplicated.select("doc_id")) == to_multiset(
        [(2,), (3,), (4,), (6,), (None,)]
    )
    assert_extra_columns_preserved(deduplicated, ["doc_id", "text"], [])


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
