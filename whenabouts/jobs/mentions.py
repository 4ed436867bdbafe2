"""Store each article's date mentions so that dating can be rerun without reading the dump."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from whenabouts.operators.articles import PART_COLUMNS, concat_parts
from whenabouts.operators.mentions import mention_parts
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.dumps import Dump, read_shard_lines, resolve_shard_names
from whenabouts.sources.stores import ShardedStore
from whenabouts.sources.text_files import ALL_SHARDS


def mention_store(spark: SparkSession, root: str) -> ShardedStore:
    """Return the mention store, which has one row per article part. See ``operators.articles``."""
    schema = f"article_id bigint, shard string, title string, mentions array<string>, {PART_COLUMNS}"
    return ShardedStore(spark, root, schema)


def store_mentions(
    dump: Dump,
    root: str,
    shards: Sequence[str] = ALL_SHARDS,
    settings: Settings = DEFAULTS,
    **how,
) -> ShardedStore:
    """Extract and store mentions for the matching shards. ``how`` is passed to ``ShardedStore.write``."""
    store = mention_store(dump.sparkSession, root)
    store.write(
        resolve_shard_names(dump, shards, settings),
        lambda shard_batch: mention_parts(
            read_shard_lines(dump, shard_batch), settings
        ),
        **how,
    )
    return store


def read_mentions(store: ShardedStore) -> DataFrame:
    """Return one row per article across all shards: ``article_id, shard, title, mentions``."""
    return concat_parts(store.read(), "mentions")
