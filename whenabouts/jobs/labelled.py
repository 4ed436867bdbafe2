"""Store the cleaned articles that have ground-truth years as a small evaluation corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from whenabouts.operators.articles import (
    PART_COLUMNS,
    load_part_lines,
    concat_parts,
    collect_part_line_ids,
    select_article_parts,
)
from whenabouts.operators.segment import clean_headers, kept_lines
from whenabouts.operators.truth import join_truth, with_truth_years
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.dumps import Dump, read_shard_lines, resolve_shard_names
from whenabouts.sources.scratch import materialize
from whenabouts.sources.stores import ShardedStore, VersionedTable
from whenabouts.sources.text_files import ALL_SHARDS


def labelled_store(spark: SparkSession, root: str) -> ShardedStore:
    """Return the labelled store, which has one row per article part. See ``operators.articles``."""
    schema = f"""article_id bigint, shard string, title string, lines array<string>,
                 truth array<struct<year: bigint, n: bigint>>, {PART_COLUMNS}"""
    return ShardedStore(spark, root, schema)


def store_labelled(
    dump: Dump,
    truth: VersionedTable,
    root: str,
    shards: Sequence[str] = ALL_SHARDS,
    settings: Settings = DEFAULTS,
    **how,
) -> ShardedStore:
    """Label the matching shards from the ground-truth store. ``how`` is passed to ``ShardedStore.write``.

    Titles are joined to the ground truth first, without shuffling text. Lines are then loaded only for labelled articles.
    """

    def build_labelled_parts(shard_batch: list[str]) -> DataFrame:
        lines = read_shard_lines(dump, shard_batch)
        part_line_ids = materialize(collect_part_line_ids(kept_lines(lines, settings)))
        return load_part_lines(
            select_article_parts(
                part_line_ids, join_truth(clean_headers(part_line_ids), truth.read())
            ),
            lines,
        )

    store = labelled_store(dump.sparkSession, root)
    store.write(
        resolve_shard_names(dump, shards, settings), build_labelled_parts, **how
    )
    return store


def read_labelled(store: ShardedStore) -> DataFrame:
    """Return one row per article across all shards: ``article_id, shard, title, lines, truth_years``."""
    return with_truth_years(concat_parts(store.read(), "lines")).drop("truth")
