"""Cluster documents by the Jaccard similarity of their word shingles, with no false negatives.

1. A global key count finds the PartEnum signatures shared by several documents. Each such document is assigned
   to the bucket (``home``) of the first document with that signature, so every similar pair shares a bucket.
2. A small bucket is verified in a single tile. A tile computes exact similarities and emits one
   edge per document instead of all matching pairs.
3. Members of hot buckets, which are too large for one tile, are first verified in random, overlapping
   tiles. This connects a large group of duplicates or near-duplicates at linear cost.
4. If a hot bucket still spans several components, its members are regrouped by their rarest shingles, as ids
   with short sketches (``prefixes.py``). Texts are fetched only for pairs that pass this prefix filter: first
   for each member's top candidates, then for the rest only if they are still in different components.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    min_by,
    row_number,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from whenabouts.llm.arrays import RaggedArray, segment_ids, run_offsets
from whenabouts.llm.census import BLOCK_BYTES, Blocks, GlobalKeyCounts
from whenabouts.llm.components import find_connected_components
from whenabouts.llm.copies import apply_deduplicated
from whenabouts.llm.frames import (
    map_group_batches,
    restore_columns,
    alias_passthrough_columns,
)
from whenabouts.llm.partenum import PartEnum, Signatures, shingle_sets
from whenabouts.llm.prefixes import CANDIDATE_SCHEMA, PREFIX_INDEX_SCHEMA, PrefixFilter
from whenabouts.llm.tiles import (
    BATCH_DOCUMENTS,
    TEXT_KEY,
    all_tiles,
    hot_bucket_members,
    summarise_unmerged_buckets,
    overlapping_tiles,
    remaining_tiles,
    with_texts,
)
from whenabouts.partitioning import skewed_join
from whenabouts.sources.scratch import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

BYTES_PER_WORD = 6
MATRIX_CELLS = 2**22
# A batch of sketches holds this many times as many documents as a batch of texts.
SKETCHES_PER_TEXT = 4
# Candidates verified per member in the first pass, and the growth factor for each later pass.
FIRST_CHECKS, MORE_CHECKS = 3, 8


def similarity_components(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    batch_documents: int = BATCH_DOCUMENTS,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each row; other columns are ignored.

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``,
    which is compared exactly. ``component_id`` is the smallest id in the connected component. Words are
    split on ASCII whitespace, A-Z are lowercased, and shingles are compared by 64-bit hashes.
    ``block_bytes`` and ``batch_documents`` bound task memory and never change the result.

    A text with fewer than ``shingle_words`` words is one shingle. A null or blank text has none and
    matches nothing. Rows with the same ``doc_id`` are in the same component. A row with a null
    ``doc_id`` matches nothing and has a null component.
    Each text is loaded whole and needs a few dozen times its size in task memory; tested with 10 MB texts.
    """
    similarity = _SimilarityMatcher.of(shingle_words, threshold)
    return apply_deduplicated(
        _select_id_and_text(documents),
        partial(_assign_components, similarity, block_bytes, batch_documents),
    )


def similar_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
    batch_documents: int = BATCH_DOCUMENTS,
    normalise: Callable[[str], Column] = col,
) -> tuple[DataFrame, DataFrame]:
    """Return all matches of ``similarity_components``, without enumerating pairs of exact duplicates.

    The first DataFrame is ``doc_id, other_id, jaccard``, with the smaller id first: one row per matching
    pair of distinct texts, each identified by its smallest ``doc_id``. The second is ``doc_id, same_as`` for
    all other documents with one of these texts, or with any other duplicated non-blank text.
    Words are read from ``normalise("text")``, but exact duplicates are detected on the raw text.
    A group of near-duplicates has quadratically many pairs, so prefer components where they suffice.
    """
    similarity = _SimilarityMatcher.of(shingle_words, threshold)
    rows = _select_id_and_text(documents).withColumns(
        {"digest": unhex(sha2("text", 256)), "text": normalise("text")}
    )
    candidates = apply_deduplicated(
        rows, partial(_compute_signatures, similarity, block_bytes)
    ).where("text IS NOT NULL")
    deduplicated = (
        candidates.groupBy("digest")
        .agg(min_by(struct("*"), "doc_id").alias("first"))
        .select("first.*")
    )
    texts = materialize(deduplicated)
    duplicates = skewed_join(
        candidates, texts.selectExpr("digest", "doc_id AS same_as"), "digest"
    )

    hot_members, small_buckets = _split_hot_buckets(texts, batch_documents)
    tiles = _buckets_as_tiles(texts, small_buckets).select(
        "group", *TEXT_KEY, lit(0).cast("bigint").alias("batch")
    )
    if not hot_members.isEmpty():
        prefix_index = _build_prefix_index(
            texts.join(hot_members, TEXT_KEY, "left_semi"), similarity, block_bytes
        )
        sketch_tiles = all_tiles(prefix_index, batch_documents)[
            "group", *TEXT_KEY, "batch", "n_shingles", "reach", "sketch"
        ]
        tiles = tiles.union(
            map_group_batches(
                sketch_tiles,
                similarity.prefixes.survivors,
                tiles.schema.toDDL(),
                load="sketch",
            )
        )
    schema = "doc_id bigint, other_id bigint, jaccard double"
    pairs = map_group_batches(
        with_texts(tiles, texts, "batch"), similarity.list_pairs, schema
    )
    return pairs.distinct(), duplicates.where("doc_id != same_as").select(
        "doc_id", "same_as"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each component of ``similarity_components``.

    All rows with that id are kept, as are rows with a null id or a null or blank text.
    """

    def find_duplicate_ids() -> DataFrame:
        components = similarity_components(documents, shingle_words, threshold)
        return components.where("doc_id != component_id").select("doc_id").distinct()

    return restore_columns(
        alias_passthrough_columns(documents, "doc_id").join(
            materialize_with_cleanup(find_duplicate_ids), "doc_id", "left_anti"
        ),
        documents,
    )


@dataclass(frozen=True)
class _SimilarityMatcher:
    """Executor-side signature generation and exact Jaccard verification."""

    shingle_words: int
    scheme: PartEnum

    @staticmethod
    def of(shingle_words: int, threshold: float) -> _SimilarityMatcher:
        return _SimilarityMatcher(
            shingle_words, PartEnum(Fraction(threshold).limit_denominator(10**6))
        )

    @property
    def prefixes(self) -> PrefixFilter:
        return PrefixFilter(self.shingle_words, self.scheme.threshold)

    def sign(self, block: pa.Table) -> Signatures:
        return self.scheme.sign(shingle_sets(block["text"], self.shingle_words))

    def link(self, tiles: pa.Table) -> pa.Table:
        tiles = tiles.sort_by([("group", "ascending"), ("doc_id", "ascending")])
        sets = shingle_sets(tiles["text"], self.shingle_words)
        doc_ids = tiles["doc_id"].to_numpy()
        roots = np.empty_like(doc_ids)
        for start, end in pairwise(run_offsets(tiles["group"].to_numpy()).tolist()):
            tile = sets.rows(start, end)
            roots[start:end] = doc_ids[
                start + _component_roots(self._suffices(_overlaps(tile), tile.lengths))
            ]
        return pa.table({"doc_id": doc_ids, "component_id": roots}).filter(
            doc_ids != roots
        )

    def list_pairs(self, tiles: pa.Table) -> pa.Table:
        """Return the matching pairs in each tile; a tile with two ``batch`` values yields only cross-batch pairs."""
        sets = shingle_sets(tiles["text"], self.shingle_words)
        matches = []
        for start, end in pairwise(run_offsets(tiles["group"].to_numpy()).tolist()):
            doc_ids, batches = (
                tiles[name][start:end].to_numpy() for name in ("doc_id", "batch")
            )
            tile = sets.rows(start, end)
            overlaps, sizes = _overlaps(tile), tile.lengths
            is_candidate = (batches[:, None] != batches) | (
                batches.min() == batches.max()
            )
            left, right = np.nonzero(
                self._suffices(overlaps, sizes)
                & is_candidate
                & (doc_ids[:, None] < doc_ids)
            )
            jaccard = overlaps[left, right] / (
                sizes[left] + sizes[right] - overlaps[left, right]
            )
            matches.append(
                pa.table(
                    {
                        "doc_id": doc_ids[left],
                        "other_id": doc_ids[right],
                        "jaccard": jaccard,
                    }
                )
            )
        return pa.concat_tables(matches).combine_chunks()

    def _suffices(self, overlaps: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a mask of pairs where overlap / (a + b - overlap) meets the threshold, avoiding division."""
        numerator, denominator = self.scheme.threshold.as_integer_ratio()
        return (
            overlaps * (numerator + denominator) - numerator * sizes
            >= numerator * sizes[:, None]
        )


def _select_id_and_text(documents: DataFrame) -> DataFrame:
    return documents.select(col("doc_id").cast("bigint"), "text")


def _assign_components(
    similarity: _SimilarityMatcher,
    block_bytes: int,
    batch_documents: int,
    rows: DataFrame,
) -> DataFrame:
    """Replace ``text`` with ``n_shingles`` and ``component_id``."""
    bucketed = _compute_signatures(similarity, block_bytes, rows)
    hot_members, small_buckets = _split_hot_buckets(bucketed, batch_documents)
    random_tiles = overlapping_tiles(_members(hot_members), batch_documents)
    tiles = _buckets_as_tiles(bucketed, small_buckets).unionByName(
        random_tiles, allowMissingColumns=True
    )
    roots = find_connected_components(
        materialize(_links(with_texts(tiles, bucketed), similarity))
    )

    unverified = _with_component(
        skewed_join(_members(bucketed), small_buckets, "home", "left_anti"), roots
    )
    unmerged_buckets = unverified.groupBy("home").agg(
        expr("min(component_id) < max(component_id) AS is_divided")
    )
    unmerged_buckets, metrics = materialize_with_metrics(
        unmerged_buckets.where("is_divided"), n=count("*")
    )
    if metrics["n"]:
        unresolved = (
            skewed_join(unverified, unmerged_buckets, "home", "left_semi")
            .select(*TEXT_KEY, "component_id")
            .distinct()
        )
        texts = bucketed.join(materialize(unresolved), TEXT_KEY).selectExpr(
            "component_id AS doc_id", "text_id", "text"
        )
        roots = _merge_components(
            materialize(texts.dropDuplicates(TEXT_KEY)),
            roots,
            similarity,
            block_bytes,
            batch_documents,
        )
    return _with_component(bucketed.drop("homes", "text", "text_id"), roots)


def _merge_components(
    texts: DataFrame,
    roots: DataFrame,
    similarity: _SimilarityMatcher,
    block_bytes: int,
    batch_documents: int,
) -> DataFrame:
    """Update ``roots`` with all matches among ``texts``, whose ``doc_id`` holds the current component id.

    A member with more candidates than one pass verifies is carried over to the next. By then most of them
    are in its own component, so few texts are fetched even when the similarity graph is dense.
    """
    members = _build_prefix_index(texts, similarity, block_bytes).withColumn(
        "component_id", col("doc_id")
    )
    top_k = FIRST_CHECKS
    while True:
        members = skewed_join(
            members, materialize(summarise_unmerged_buckets(members)), "home"
        )
        tiles = remaining_tiles(members, SKETCHES_PER_TEXT * batch_documents)
        tiles = tiles.select(
            "group", *TEXT_KEY, "seeks", "component_id", "n_shingles", "reach", "sketch"
        )
        nearest = map_group_batches(
            tiles,
            partial(similarity.prefixes.closest, top_k + 1),
            CANDIDATE_SCHEMA,
            load="sketch",
        )
        rank = row_number().over(
            Window.partitionBy(TEXT_KEY).orderBy(
                "distance", "other_id", "other_text_id"
            )
        )
        distinct_pairs = nearest.groupBy(*TEXT_KEY, "other_id", "other_text_id").agg(
            F.max("distance").alias("distance")
        )
        ranked = distinct_pairs.withColumn("place", rank).where(
            col("place") <= top_k + 1
        )
        candidates, metrics = materialize_with_metrics(ranked, last=F.max("place"))
        if not metrics["last"]:
            return roots
        edges = _links(
            with_texts(_pairs_as_tiles(candidates.where(col("place") <= top_k)), texts),
            similarity,
        )
        roots = find_connected_components(roots.unionByName(materialize(edges)))
        if metrics["last"] <= top_k:
            return roots
        pending = candidates.where(col("place") > top_k).select(*TEXT_KEY, "place")
        remaining = members.join(pending, TEXT_KEY, "left").where(
            "component_id = main OR place IS NOT NULL"
        )
        members = materialize(
            _with_component(
                remaining.drop("component_id", "main", "classes", "place"), roots
            )
        )
        top_k *= MORE_CHECKS


def _pairs_as_tiles(pairs: DataFrame) -> DataFrame:
    endpoints = (
        "struct(doc_id, text_id), struct(other_id AS doc_id, other_text_id AS text_id)"
    )
    distinct_pairs = pairs.selectExpr(
        f"sort_array(array({endpoints})) AS ends"
    ).distinct()
    return distinct_pairs.selectExpr("xxhash64(ends) AS group", "inline(ends)")


def _members(bucketed: DataFrame) -> DataFrame:
    return bucketed.select(*TEXT_KEY, "n_shingles", explode("homes").alias("home"))


def _split_hot_buckets(
    bucketed: DataFrame, batch_documents: int
) -> tuple[DataFrame, DataFrame]:
    """Return the texts in hot buckets, and the buckets of all other texts. Together they cover every match."""
    hot_members = materialize(hot_bucket_members(_members(bucketed), batch_documents))
    return hot_members, materialize(
        _members(bucketed.join(hot_members, TEXT_KEY, "left_anti"))
        .select("home")
        .distinct()
    )


def _buckets_as_tiles(bucketed: DataFrame, homes: DataFrame) -> DataFrame:
    return skewed_join(_members(bucketed), homes, "home", "left_semi").withColumn(
        "group", xxhash64("home")
    )


def _compute_signatures(
    similarity: _SimilarityMatcher, block_bytes: int, rows: DataFrame
) -> DataFrame:
    blocks = Blocks(rows, block_bytes)
    added_fields = StructType.fromDDL(
        "n_shingles bigint, homes array<bigint>, text string"
    )
    schema = StructType([*rows.drop("text").schema, *added_fields])
    keys_per_byte = similarity.scheme.signatures_per_element / BYTES_PER_WORD
    bucketed = blocks.census(similarity.sign, _list_buckets, schema, keys_per_byte)
    return materialize(bucketed.withColumn("text_id", xxhash64("text")))


def _list_buckets(
    block: pa.Table, signatures: Signatures, sharing: GlobalKeyCounts
) -> pa.Table:
    """Return each row's shingle count and buckets. Rows with no bucket no longer need their text, so it is nulled."""
    has_id = block["doc_id"].is_valid().to_numpy()
    is_candidate = (
        signatures.worth_checking(sharing.counts > 1) & has_id[signatures.places]
    )
    pairs = pa.table(
        {"row": signatures.places[is_candidate], "home": sharing.homes[is_candidate]}
    )
    pairs = (
        pairs.group_by(["row", "home"], use_threads=False).aggregate([]).sort_by("row")
    )
    offsets = np.searchsorted(pairs["row"].to_numpy(), np.arange(len(block) + 1))
    return pa.table(
        {
            **{
                name: block[name]
                for name in block.column_names
                if name not in ("block", "text")
            },
            "n_shingles": signatures.sizes,
            "homes": pa.ListArray.from_arrays(offsets, pairs["home"].combine_chunks()),
            "text": pc.if_else(np.diff(offsets) > 0, block["text"], None),
        }
    )


def _links(tiles: DataFrame, similarity: _SimilarityMatcher) -> DataFrame:
    """Return edges from each id to the smallest id it is connected to within a tile."""
    return map_group_batches(
        tiles, similarity.link, "doc_id bigint, component_id bigint"
    ).distinct()


def _build_prefix_index(
    texts: DataFrame, similarity: _SimilarityMatcher, block_bytes: int
) -> DataFrame:
    """Assign each text to the buckets of its prefix shingles, with a ``reach`` and a ``sketch``."""
    # Keep each small component in one block, so shingles shared only by its own members count once.
    component_sizes = texts.groupBy("doc_id").agg(
        expr("sum(octet_length(text)) AS bytes")
    )
    large_components = materialize(
        component_sizes.where(col("bytes") > block_bytes // 16)
    )
    salt = when(isnotnull("bytes"), col("text_id")).alias("salt")
    salted = skewed_join(texts, large_components, "doc_id", "left").select(
        *TEXT_KEY, "text", salt
    )
    prefix_index = Blocks(salted, block_bytes, by=["doc_id", "salt"]).census(
        similarity.prefixes.list_shingles,
        similarity.prefixes.outline,
        PREFIX_INDEX_SCHEMA,
        1 / BYTES_PER_WORD,
    )
    return materialize(prefix_index).select(
        *TEXT_KEY, "n_shingles", "sketch", inline("prefix")
    )


def _with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def _overlaps(sets: RaggedArray) -> np.ndarray:
    """Compute pairwise intersection sizes in a tile, as a matrix product over elements found in multiple sets."""
    order = np.argsort(sets.values, kind="stable")
    doc_freqs = np.diff(run_offsets(sets.values[order]))
    rows = segment_ids(sets.lengths)[order][np.repeat(doc_freqs > 1, doc_freqs)]
    columns = segment_ids(doc_freqs[doc_freqs > 1])

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    chunk_width = max(1, MATRIX_CELLS // len(sets))
    for start, end in pairwise(run_offsets(columns // chunk_width).tolist()):
        matrix = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        matrix[rows[start:end], columns[start:end] - columns[start]] = 1
        np.add(overlaps, matrix @ matrix.T, out=overlaps, casting="unsafe")
    return overlaps


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return, for each row of an adjacency matrix, the smallest row index in its connected component."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
