"""Tests that results are unchanged when some shuffle output is lost and recomputed, as after executor loss."""

from __future__ import annotations

from functools import partial

import pytest

from tests.llm.corpora import make_edge_case_corpus, documents
from tests.support import to_multiset, session_options
from whenabouts.llm.language_model import score_texts, train_language_model
from whenabouts.llm.packing import pack_documents
from whenabouts.llm.passages import Limits
from whenabouts.llm.queries import standard_encoding
from whenabouts.llm.sharding import shuffle_into_shards
from whenabouts.llm.substring_dedup import remove_repeated_words
from whenabouts.llm.suffix_dedup import remove_repeated_bytes

SMALL_LIMITS = Limits(block_bytes=20_000, crowd=1)
OPERATORS = {
    "bytes": partial(remove_repeated_bytes, limits=SMALL_LIMITS),
    "words": partial(remove_repeated_words, limits=SMALL_LIMITS),
    "shards": partial(shuffle_into_shards, n_shards=7),
    "packing": lambda df: pack_documents(df, standard_encoding()),
    "scores": lambda df: score_texts(
        df, train_language_model(df, block_bytes=20_000), 0, 20_000
    ),
}
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


@pytest.mark.parametrize("name", OPERATORS)
def test_result_is_unchanged_after_partial_shuffle_recomputation(spark, name):
    sc = spark.sparkContext._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    block_manager_id = sc.env().blockManager().blockManagerId()
    with session_options(spark, MULTI_PARTITION_CONF):
        result = OPERATORS[name](
            documents(spark, make_edge_case_corpus()).repartition(3, "doc_id")
        )
        first_shuffle_id = sc.newShuffleId()
        expected = to_multiset(result.collect())
        shuffle_ids = list(
            filter(tracker.containsShuffle, range(first_shuffle_id, sc.newShuffleId()))
        )
        for shuffle_id in shuffle_ids:
            tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
        n_remaining_outputs = sum(map(tracker.getNumAvailableOutputs, shuffle_ids))

        assert to_multiset(result.collect()) == expected
        assert (
            0
            < n_remaining_outputs
            < sum(map(tracker.getNumAvailableOutputs, shuffle_ids))
        )
