"""Deduplicate word sequences using the matching statistics of an FM-index.

Each shard of passages is indexed, and its passages are then streamed through the index. A window
is a duplicate if its longest match with an earlier position reaches the length threshold.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from whenabouts.llm.arrays import RaggedArray
from whenabouts.llm.fm_index import FMIndex
from whenabouts.llm.passages import (
    Limits,
    Windows,
    document_positions,
    remove_duplicate_windows,
)
from whenabouts.llm.texts import Words

MIN_WORDS = 20
LIMITS = Limits(page=512, crowd=16, shard_bytes=2**20)


def remove_repeated_words(
    documents: DataFrame, min_words: int = MIN_WORDS, limits: Limits = LIMITS
) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that has an earlier occurrence.

    Words are split on ASCII whitespace and compared without normalization. An occurrence is earlier
    if it is in a document with a smaller id, or starts earlier in the same document. Windows are
    matched against the original input. ``text`` is replaced by the remaining text, with whitespace
    preserved. Adds ``n_words``, the original word count, and ``removed``, the maximal runs of removed words.

    A null text stays null and has no words. Rows with the same ``doc_id`` are ordered by position
    only, so identical rows get identical results. A null ``doc_id`` sorts last.
    Each text is loaded in full, so a task needs a few dozen times its size in memory; tested with 10 MB texts.
    """
    windows = Windows(Words, min_words, limits)
    return remove_duplicate_windows(
        documents, windows, _find_repeated_windows, ("doc_id", "start"), "n_words"
    )


def _find_repeated_windows(shard: pa.Table, words: Words, length: int) -> np.ndarray:
    passages = RaggedArray(
        words.take().dictionary_encode().indices.to_numpy().astype(np.int64),
        words.offsets,
    )
    doc_ids, starts = document_positions(shard, words)
    doc_ranks = np.searchsorted(np.unique(shard["doc_id"].to_numpy()), doc_ids)
    position_ranks = np.unique(doc_ranks << 32 | starts, return_inverse=True)[1]
    return (
        FMIndex(passages, position_ranks, length).matching_statistics(
            passages, position_ranks, length
        )
        >= length
    )
