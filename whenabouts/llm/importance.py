"""Sample documents that resemble a target corpus using importance resampling (Xie et al., 2023).

Both corpora are represented by their hashed word n-gram frequencies. A document's weight is the
log-likelihood ratio of its n-grams under the target and source distributions. Adding Gumbel noise
and taking the top scores samples without replacement, in proportion to the likelihood ratio.

Texts are tokenized only once. Their histograms are materialized, aggregated over the corpus, and
then read again to compute weights. Only rows near or above the score cutoff are sorted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import chain
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    arrow_udf,
    col,
    concat_ws,
    conv,
    count,
    floor,
    isnull,
    lit,
    log,
    monotonically_increasing_id,
    sha2,
    struct,
    substring,
    when,
)
from tokenizers import PreTokenizedString, Regex
from tokenizers.pre_tokenizers import Split

from whenabouts.llm.arrays import (
    RaggedArray,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from whenabouts.llm.frames import (
    restore_columns,
    alias_passthrough_columns,
    slice_by_bytes,
)
from whenabouts.llm.texts import Texts, Words
from whenabouts.operators.ordered import look_back, with_range_blocks
from whenabouts.sources.scratch import materialize, materialize_with_cleanup

# Every ASCII character except digits and lowercase letters is a word separator.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
# The pre-tokenizer needs a few hundred bytes per word and is fastest on chunks of about this size.
PIECE_BYTES = 512
# Log ratios, weights and scores are fixed-point integers, in thousandths of a nat.
UNITS_PER_NAT = 1000
# Allowed error of the cutoff estimate, as a fraction of the rows. Only affects how many rows are sorted.
CUTOFF_RELATIVE_ERROR = 0.001


class SplitPreTokenizer(Words):
    """Words produced by an untrained ``Split`` pre-tokenizer after ASCII lowercasing."""

    def __init__(self, texts: Texts) -> None:
        padded = pc.binary_join_element_wise(
            pc.ascii_lower(texts).cast(pa.string()).fill_null(""), "", " "
        )
        self.utf8 = RaggedArray.from_binary(padded)
        data = self.utf8.values.tobytes()
        splitter = Split(Regex(f"{SEPARATOR}+"), "removed")
        find_separator = re.compile(SEPARATOR.encode()).search
        start = 0
        bounds = [np.empty(0, np.int64)]
        while start < len(data):
            end = find_separator(data, min(start + PIECE_BYTES, len(data) - 1)).end()
            chunk = PreTokenizedString(data[start:end].decode())
            splitter.pre_tokenize(chunk)
            spans = map(itemgetter(1), chunk.get_splits("original", "byte"))
            bounds.append(np.fromiter(chain.from_iterable(spans), np.int64) + start)
            start = end
        self.starts, self.ends = np.concatenate(bounds).reshape(-1, 2).T
        self.offsets = np.searchsorted(self.starts, self.utf8.offsets)


@dataclass(frozen=True)
class HashedNgramFeatures:
    """All n-grams of 1 to ``max_words`` words, joined by single spaces and hashed into buckets with CRC-32."""

    max_words: int = 1
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 1 <= self.n_buckets <= 2**22:
            raise ValueError(
                "features need at least one word, and 1 to 2 ** 22 buckets"
            )

    @property
    def _bucket_type(self) -> str:
        return "<u2" if self.n_buckets <= 2**16 else "<u4"

    def histogram(self, text_col: str) -> Column:
        """Return a struct of each text's non-empty ``buckets``, their ``counts``, ``n_words`` and ``n_features``."""

        def compute_histograms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (
                self._histograms(texts[chunk])
                for texts in batches
                for chunk in slice_by_bytes(texts)
            )

        return arrow_udf(
            compute_histograms,
            "buckets binary, counts binary, n_words bigint, n_features bigint",
        )(text_col)

    def totals(self, histograms_df: DataFrame) -> np.ndarray:
        """Return the total feature count per bucket across the ``histogram`` column."""

        def sum_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(self.n_buckets, np.int64)
            for batch in batches:
                buckets, counts = self._unpack(batch["buckets"], batch["counts"])
                np.add.at(sums, buckets.values, counts)
            yield pa.record_batch({"bucket": np.flatnonzero(sums), "n": sums[sums > 0]})

        partial_sums_df = histograms_df.select(
            "histogram.buckets", "histogram.counts"
        ).mapInArrow(sum_partition, "bucket long, n long")
        bucket_counts = (
            partial_sums_df.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
        )
        totals = np.zeros(self.n_buckets, np.int64)
        totals[bucket_counts["bucket"].to_numpy()] = bucket_counts["n"].to_numpy()
        return totals

    def weight(self, log_ratios: np.ndarray) -> Column:
        """Return the sum of the log ratios of all features in ``histogram``."""

        def compute_weights(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for buckets, counts in (self._unpack(*columns) for columns in batches):
                yield pa.array(
                    segment_sums(log_ratios[buckets.values] * counts, buckets.offsets)
                )

        return arrow_udf(compute_weights, "bigint")(
            "histogram.buckets", "histogram.counts"
        )

    def _histograms(self, texts: Texts) -> pa.StructArray:
        words, keys = SplitPreTokenizer(texts), []
        n_words = np.diff(words.offsets)
        for length in range(1, self.max_words + 1):
            n_ngrams = np.maximum(n_words - length + 1, 0)
            starts = concat_ranges(words.offsets[:-1], n_ngrams)
            ngrams = words.spell(starts, starts + length).dictionary_encode()
            buckets = np.fromiter(
                map(crc32, ngrams.dictionary.to_numpy(zero_copy_only=False)), np.int64
            )
            keys.append(
                segment_ids(n_ngrams) * self.n_buckets
                + (buckets % self.n_buckets)[ngrams.indices.to_numpy()]
            )
        keys = np.sort(np.concatenate(keys))
        runs = run_offsets(keys)
        rows, buckets = np.divmod(keys[runs[:-1]], self.n_buckets)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        columns = {
            "buckets": RaggedArray(
                buckets.astype(self._bucket_type), offsets
            ).to_binary(),
            "counts": RaggedArray(np.diff(runs).astype("<u4"), offsets).to_binary(),
            "n_words": n_words,
            "n_features": np.diff(runs[offsets]),
        }
        return pa.record_batch(columns).to_struct_array()

    def _unpack(
        self, buckets: pa.Array, counts: pa.Array
    ) -> tuple[RaggedArray, np.ndarray]:
        return RaggedArray.from_binary(
            buckets, self._bucket_type
        ), RaggedArray.from_binary(counts, "<u4").values.astype(np.int64)


UNIGRAM_FEATURES = HashedNgramFeatures()


def bucket_log_ratios(
    target_counts: np.ndarray, source_counts: np.ndarray
) -> np.ndarray:
    """Return each bucket's floored log ratio of target to source frequency, with add-one smoothing."""
    target_total, source_total = (
        float(counts.sum() + len(counts)) for counts in (target_counts, source_counts)
    )
    ratios = (
        (target_counts + 1.0) * source_total / ((source_counts + 1.0) * target_total)
    )
    return np.array(
        [math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios.tolist()],
        np.int64,
    )


def importance_resample(
    documents: DataFrame,
    target: DataFrame,
    fraction: float = 0.1,
    features: HashedNgramFeatures = UNIGRAM_FEATURES,
    min_words: int = 20,
    seed: int = 0,
    keep_text: bool = True,
) -> DataFrame:
    """Sample ``fraction`` (rounded down) of the documents with at least ``min_words`` words to resemble ``target``.

    Returns every row, with ``n_features``, ``weight``, ``score`` and ``rank`` added. Sampled rows are
    ranked from 1 by descending score; the others have a null rank. The noise in a score depends only
    on ``seed`` and ``doc_id``. If ``keep_text`` is false, the texts are dropped and never materialized.

    Words are runs of ASCII letters, digits and non-ASCII characters, and ASCII case is ignored. Null
    and empty texts in either input have no words and a weight of 0. An empty target is treated as a
    uniform distribution. Ties are broken by ascending id, nulls last. Duplicate rows all count and get
    consecutive ranks. Each text is loaded in full and needs about 30 times its size in task memory.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"the share must be between 0 and 1, not {fraction}")
    output_text = col("text") if keep_text else lit("")

    def score_documents() -> DataFrame:
        df = alias_passthrough_columns(documents, "doc_id", "text")
        histograms_df = materialize(
            df.withColumns(
                {"histogram": features.histogram("text"), "text": output_text}
            )
        )
        target_counts = features.totals(
            target.select(features.histogram("text").alias("histogram"))
        )
        weighted_df = histograms_df.withColumn(
            "weight",
            features.weight(
                bucket_log_ratios(target_counts, features.totals(histograms_df))
            ),
        )
        derived_cols = {
            "n_features": col("histogram.n_features"),
            "score": col("weight") + _gumbel_noise(seed),
            "is_eligible": col("histogram.n_words") >= min_words,
            "row_no": monotonically_increasing_id(),
        }
        return weighted_df.withColumns(derived_cols).drop("histogram")

    ranked_df = _with_rank(
        materialize_with_cleanup(score_documents),
        Fraction(fraction).limit_denominator(10**6),
    )
    result_df = restore_columns(
        ranked_df, documents, "n_features", "weight", "score", "rank"
    )
    return result_df if keep_text else result_df.drop("text")


def _gumbel_noise(seed: int) -> Column:
    digest = sha2(concat_ws("", lit(f"{seed}:"), col("doc_id").cast("string")), 256)
    uniform = (conv(substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    return floor(-UNITS_PER_NAT * log(-log(uniform)))


def _with_rank(scored_df: DataFrame, fraction: Fraction) -> DataFrame:
    """Add ``rank`` to the top ``fraction`` of eligible rows by score.

    A quantile sketch gives a guaranteed lower bound on the cutoff score. Ranks above that bound are exact.
    """
    quantile = max(0.0, 1 - float(fraction) - 2 * CUTOFF_RELATIVE_ERROR)
    approx_cutoff = approx_percentile(
        "score", quantile, round(1 / CUTOFF_RELATIVE_ERROR)
    )
    n_eligible, min_score = (
        scored_df.where("is_eligible").agg(count("*"), approx_cutoff).first()
    )
    is_candidate = col("is_eligible") & (col("score") >= (min_score or 0))
    sort_key = struct(-col("score"), isnull("doc_id"), "doc_id", "row_no")
    blocks_df = with_range_blocks(
        scored_df.where(is_candidate).withColumn("order", sort_key), "order"
    )
    numbered_df = look_back(
        blocks_df, by=[], blocks=["block"], order=["order"], totals={"before": lit(1)}
    )
    ranked_df = numbered_df.withColumn(
        "rank",
        when(col("before") < math.floor(fraction * n_eligible), col("before") + 1),
    )
    return ranked_df.unionByName(
        scored_df.where(~is_candidate), allowMissingColumns=True
    )
