"""Queries that run each operator on a full table with production settings, as ``(spark, data_dir)`` functions.

Texts and ID lists returned by the operators are replaced with digests so that runs can be compared.
"""

from __future__ import annotations

import os
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
    when,
)

from whenabouts.llm import jaccard_join
from whenabouts.llm.decontamination import decontaminate
from whenabouts.llm.importance import HashedNgramFeatures, importance_resample
from whenabouts.llm.jaccard_join import similarity_components
from whenabouts.llm.language_model import score_texts, train_language_model
from whenabouts.llm.packing import pack_documents
from whenabouts.llm.quality import BASE_RULES, apply_quality_rules
from whenabouts.llm.sharding import shuffle_into_shards
from whenabouts.llm.substring_dedup import remove_repeated_words
from whenabouts.llm.suffix_dedup import remove_repeated_bytes, find_repeat_occurrences
from whenabouts.llm.token_files import read_token_files, write_token_files
from whenabouts.llm.tokenizing import Encoding
from whenabouts.llm.toxicity import score_documents, train_chain
from whenabouts.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    apply_rules,
    classify_urls,
    train_url_model,
)
from whenabouts.llm.vector_codes import encode_vectors, train_codebooks
from whenabouts.partitioning import skewed_join
from whenabouts.sources.scratch import materialize, new_scratch_path

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1
N_SHARDS = 24
TOXIC_ABOVE = 0.5
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
QUALITY_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
SAMPLE_SEED = 2024
# Hold out one in seven documents from language model training, selected by a hash of doc_id.
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 7 <=> 2"


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the position of each document chunk."""
    return describe_pieces(
        pack_documents(
            read(spark, data_dir, "documents"), standard_encoding(tokenizer_dir)
        )
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.9 on three-word shingles."""
    return similarity_components(
        read(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def similar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of distinct texts with Jaccard similarity of at least 0.8 on five-word shingles.

    Each text is identified by its first document. Lowercasing and word splitting follow Unicode
    rules. Texts with fewer than five words are excluded.
    """

    def normalize_text(column: str) -> Column:
        normalized = lower(regexp_replace(column, r"[\p{IsWhite_Space}&&[^ ]]", " "))
        return when(col(column).rlike(r"(?U)\A\s*+(?:\S++\s++){4}\S"), normalized)

    pairs, _ = jaccard_join.similar_pairs(
        read(spark, data_dir, "documents"), 5, 0.8, normalise=normalize_text
    )
    return pairs.toDF("doc_id_a", "doc_id_b", "similarity")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to crawl each page. A tree model trained on the rule-labeled URLs classifies the rest."""
    pages = read(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, URL_RULES, train_url_model(apply_rules(pages, URL_RULES))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the toxicity flag and probability for each document."""
    scored = with_toxicity(
        read(spark, data_dir, "documents"), read(spark, data_dir, "labels")
    )
    probability = col("probabilities.toxic")
    return scored.select(
        "doc_id",
        (probability > TOXIC_ABOVE).alias("toxic"),
        probability.alias("toxic_probability"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back and return a summary row per document."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(
        read(spark, data_dir, "documents"), standard_encoding(tokenizer_dir), path
    )
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to slots in 24 shards of equal row count. This strategy has no rule for adding shards."""
    utf8 = coalesce("text", lit("")).cast("binary")
    return shuffle_into_shards(read(spark, data_dir, "documents"), N_SHARDS).select(
        "doc_id",
        (octet_length(utf8).cast("bigint") + 8).alias("size"),
        crc32(utf8).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document and return per-document statistics."""
    documents = read(spark, data_dir, "documents")
    binary_df = documents.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("text")
    )
    return remove_repeated_bytes(binary_df).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("text", 256).alias("kept_sha256"),
    )


def maximal_repeat_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every maximal repeat of at least 50 bytes, with all its occurrences."""
    return find_repeat_occurrences(read(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word 10-gram overlap with the benchmark and which test items it matches."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    return decontaminate(documents, read(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("removed") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic metrics, whether it fails either base rule, and which standard rule rejects it."""
    quality_df = apply_quality_rules(
        read(spark, data_dir, "documents"), report=QUALITY_MEASURES
    )
    metrics = {name: col(name) for name in QUALITY_MEASURES}
    base_failed = reduce(or_, (rule.rejects(metrics) for rule in BASE_RULES))
    return quality_df.select(
        "doc_id",
        *QUALITY_MEASURES,
        base_failed.alias("base_failed"),
        "kept",
        "rejected_by",
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 20-word sequences that have an earlier occurrence and return per-document statistics."""
    normalized_text = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return remove_repeated_words(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to an eight-byte code and report the quantization error per vector and per label."""
    vectors = read(spark, data_dir, "embeddings")
    codebooks = train_codebooks(vectors, n_parts=8, n_entries=16, rounds=6, scale=4096)
    encoded = materialize(
        encode_vectors(vectors, codebooks).select("vec_id", "label", "code", "error")
    )
    label_errors = encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    return skewed_join(encoded, label_errors, "label").select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(codebooks.sha256).alias("codebooks_sha256"),
    )


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight documents by unigram similarity to the benchmark and draw a 10% importance sample."""
    documents = read(spark, data_dir, "documents").select("doc_id", "text")
    target = read(spark, data_dir, "benchmark")
    features = HashedNgramFeatures(max_words=1, n_buckets=10_000)
    return importance_resample(
        documents,
        target,
        0.1,
        features,
        min_words=20,
        seed=SAMPLE_SEED,
        keep_text=False,
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model and a unigram baseline, both trained on 6/7 of the corpus."""
    documents = read(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", f"{IS_HELD_OUT} AS held_out"
    )
    model = train_language_model(documents.where("NOT held_out"))
    train_tokens = lit(model.estimator.n_tokens).cast("bigint").alias("train_tokens")
    scored = score_texts(documents, model)
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def standard_encoding(tokenizer_dir: str | None = None) -> Encoding:
    return Encoding.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )


def with_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score documents with a classifier chain trained on ``labels``: first poor quality, then toxicity."""
    categories = labels.select(
        "doc_id", (1 - col("quality")).alias("poor_quality"), "toxic"
    )
    return score_documents(
        documents, train_chain(documents, categories, ["poor_quality", "toxic"])
    )


def describe_pieces(chunks: DataFrame, *extra_columns: str) -> DataFrame:
    digest = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        digest,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_columns,
    )


def _total_length(spans_column: str) -> Column:
    return aggregate(
        spans_column,
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
