"""Incrementally assign decades to articles from a stream of out-of-order dump lines.

An article is never known to be complete: a late-arriving line can change its date, truncate it,
turn it into a redirect or split it in two. A line's article is also unknown on arrival, so there is
no key for Spark's state store. The job maintains its own state tables instead: the lines received
so far, reduced to their markup role and mentions, and an index of their blocks. After each
micro-batch it recomputes only the articles that overlap the blocks updated by that batch. Lines are
partitioned into buckets by shard, file and block, and only the buckets containing the affected
articles are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    lit,
    pmod,
    shiftright,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from whenabouts.functions.mentions import find_mentions
from whenabouts.functions.years import to_decade
from whenabouts.operators.dating import assign_periods, aggregate_mentions
from whenabouts.operators.ordered import look_back, with_range_blocks
from whenabouts.operators.segment import (
    BLOCK_KEYS,
    assign_articles,
    drop_preamble,
    mark_lines,
    project_lines,
    strip_references,
)
from whenabouts.partitioning import skewed_join
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_tables,
)
from whenabouts.sources.stores import VersionedTable
from whenabouts.streaming.arrivals import create_checkpointed_writer

NUM_BUCKETS = 2**16
BUCKET_LOCALITY_BITS = 6


class IncrementalDecadeTable:
    """An incrementally updated table of article decades, stored with its state under ``root``."""

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULTS
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.settings = settings
        self._lines = f"{self.root}/lines"
        self._blocks = VersionedTable(
            spark,
            f"{self.root}/blocks",
            "block bigint, shard string, file_name string, has_title boolean",
            key=BLOCK_KEYS,
            newest_by=["has_title"],
        )
        self._decades = VersionedTable(
            spark,
            f"{self.root}/decades",
            "article_id bigint, shard string, title string, decade bigint",
            key=["article_id"],
        )

    def read(self) -> DataFrame:
        """Return ``article_id, shard, title, decade`` for articles that currently have a decade."""
        return self._decades.read().where("decade IS NOT NULL")

    def follow(self, lines: DataFrame) -> DataStreamWriter:
        return create_checkpointed_writer(lines, self.root).foreachBatch(
            lambda batch, _batch_id: self.add_lines(batch)
        )

    @temporary_tables()
    def add_lines(self, batch: DataFrame) -> None:
        """Ingest a batch of dump lines. Replaying it, even after a partial failure, only adds duplicate rows."""
        mentions = find_mentions("line", self.settings.months)
        marked_lines = materialize(
            project_lines(
                mark_lines(batch, self.settings), mentions=mentions
            ).distinct()
        )
        bucketed_lines = marked_lines.withColumn("bucket", _compute_bucket()).hint(
            "rebalance", "bucket"
        )
        bucketed_lines.write.mode("append").partitionBy("bucket").parquet(self._lines)
        updated_blocks = marked_lines.groupBy(BLOCK_KEYS).agg(
            expr("count(title) > 0 AS has_title")
        )
        self._blocks.upsert(updated_blocks)

        blocks_to_recompute = find_blocks_to_recompute(
            self._blocks.read(), updated_blocks
        )
        blocks, metrics = materialize_with_metrics(
            blocks_to_recompute, buckets=collect_set(_compute_bucket())
        )
        if not metrics["buckets"]:
            return
        bucket_paths = [
            f"{self._lines}/bucket={bucket}" for bucket in metrics["buckets"]
        ]
        lines = materialize(
            self.spark.read.schema(marked_lines.schema)
            .parquet(*bucket_paths)
            .join(blocks, BLOCK_KEYS)
        )
        article_lines = strip_references(drop_preamble(assign_articles(lines)))
        # An article that starts in a block read only for its first lines may be incomplete here.
        complete_articles = aggregate_mentions(
            article_lines.withColumn("title", expr("IF(is_stale, title, NULL)"))
        ).where("title IS NOT NULL")
        decade = when(~col("is_redirect"), to_decade("centre"))
        self._decades.upsert(
            assign_periods(complete_articles, self.settings).withColumn(
                "decade", decade
            )
        )


def find_blocks_to_recompute(blocks: DataFrame, updated_blocks: DataFrame) -> DataFrame:
    """Return the blocks needed to recompute every article that overlaps an updated block.

    A *span* is a block with a title line plus the following blocks without one. Articles that
    start in a span end within it or in the first block of the next span. A span is therefore marked
    ``is_stale`` if any of these blocks was updated, and only these blocks are needed to recompute it.
    """
    # A shard may have too many blocks for one task, so split them into ranges to number the spans.
    updated_shard_blocks = skewed_join(
        blocks, updated_blocks.select("shard").distinct(), "shard", "left_semi"
    )
    flagged_blocks = updated_shard_blocks.join(
        updated_blocks.select(*BLOCK_KEYS, lit(True).alias("is_touched")),
        BLOCK_KEYS,
        "left",
    )
    blocks_with_span_counts = look_back(
        with_range_blocks(
            flagged_blocks, "shard", "file_name", "block", name="stretch"
        ),
        by=["shard"],
        blocks=["stretch"],
        order=["file_name", "block"],
        totals={"spans_before": col("has_title").cast("int")},
    )
    span_memberships = blocks_with_span_counts.withColumn(
        "own_span", expr("spans_before + int(has_title)")
    ).withColumn("span", expr("explode(sequence(spans_before, own_span))"))
    stale_spans = (
        span_memberships.where("is_touched AND span > 0")
        .select("shard", "span")
        .distinct()
    )
    return (
        skewed_join(span_memberships, stale_spans, ["shard", "span"], "left_semi")
        .groupBy(BLOCK_KEYS)
        .agg(expr("bool_or(span = own_span) AS is_stale"))
    )


def _compute_bucket() -> Column:
    """Return a block's partition bucket. Adjacent blocks in a file share a bucket because they are read together."""
    return pmod(
        xxhash64("shard", "file_name", shiftright("block", BUCKET_LOCALITY_BITS)),
        lit(NUM_BUCKETS),
    )
