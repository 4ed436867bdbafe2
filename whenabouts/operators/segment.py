"""Segment a line dump into articles, keeping one row per line.

A line belongs to the nearest preceding title line in its shard: an as-of join. A window over the
shard would sort the whole shard in one task, and one row per article would be unbounded in size for
list pages. Lines are therefore sorted only within *blocks*, ranges of ids in one file. A summary
table with one row per block supplies the article that carries over into each block.

Callers pass the expressions they need from each line, such as its mentions. These are evaluated
before the shuffle, so the text itself is not shuffled unless it is requested.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, expr, lit

from whenabouts.functions.text import (
    has_redirect_tag,
    is_references_heading,
    extract_title,
)
from whenabouts.operators.ordered import look_back, with_range_blocks
from whenabouts.partitioning import skewed_join
from whenabouts.settings import DEFAULTS, Settings
from whenabouts.sources.scratch import materialize_with_metrics

# A block spans 2 ** BLOCK_BITS ids, so it holds at most that many distinct lines.
BLOCK_BITS = 16
BLOCK_KEYS = ["block", "shard", "file_name"]
# Maximum rows to sort in one window partition: lines (including duplicates) or block summaries.
MAX_SORTED_ROWS = 2 * 2**BLOCK_BITS


def mark_lines(dump: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Annotate each line with its ``block`` and its role in the markup.

    ``title`` is set on title lines only. Unreadable (null) lines are treated as empty.
    """
    line = col("line")
    normalized = dump.selectExpr(
        f"shiftright(line_id, {BLOCK_BITS}) AS block",
        "shard",
        "file_name",
        "line_id",
        "coalesce(line, '') AS line",
    )
    markup_exprs = {
        "title": extract_title(line, settings),
        "is_references": is_references_heading(line),
        "has_redirect": has_redirect_tag(line),
    }
    return normalized.withColumns(markup_exprs)


def project_lines(marked_lines: DataFrame, **wanted: Column) -> DataFrame:
    """Replace the ``line`` column with the ``wanted`` expressions derived from it."""
    other_cols = [name for name in marked_lines.columns if name != "line"]
    return marked_lines.select(
        *other_cols, *(value.alias(name) for name, value in wanted.items())
    )


def assign_articles(marked_lines: DataFrame, **wanted: Column) -> DataFrame:
    """Deduplicate marked lines and add ``article_id`` and ``is_cut``.

    ``article_id`` is the id of the title line, or null before a shard's first title. ``is_cut`` is
    true from an article's first References heading onwards, and for the line before that heading
    unless it is the title line. The text is replaced by the ``wanted`` expressions over ``line``.

    Block summaries are computed eagerly in a first pass over ``marked_lines``; the rest is lazy.
    """
    blocks, stats = materialize_with_metrics(
        _summarise_blocks(marked_lines),
        blocks=count("*"),
        most_rows=F.max("block_rows"),
    )
    context = (
        _block_context(blocks)
        if stats["blocks"] <= MAX_SORTED_ROWS
        else _block_context_by_range(blocks)
    )
    # Duplicate lines are adjacent once their block is sorted, so they are dropped at no extra cost.
    # A separate deduplication shuffle is needed only if they would make a block too large.
    lines = project_lines(
        (
            marked_lines.distinct()
            if (stats["most_rows"] or 0) > MAX_SORTED_ROWS
            else marked_lines
        ),
        **wanted,
    )

    block_window = f"PARTITION BY {', '.join(BLOCK_KEYS)} ORDER BY line_id"
    running_window = f"{block_window} ROWS UNBOUNDED PRECEDING"
    windowed = lines.selectExpr(
        "*",
        f"max(CASE WHEN title IS NOT NULL THEN line_id END) OVER ({running_window}) AS own_article_id",
        f"""last(CASE WHEN title IS NOT NULL THEN false WHEN is_references THEN true END, true)
            OVER ({running_window}) AS own_in_references""",
        f"lead(is_references) OVER ({block_window}) AS own_references_next",
        f"lead(line_id) OVER ({block_window}) AS next_id",
    ).where("next_id IS DISTINCT FROM line_id")
    return windowed.join(context, BLOCK_KEYS, "left").selectExpr(
        *lines.columns,
        "coalesce(own_article_id, open_article_id) AS article_id",
        """coalesce(own_in_references, opens_in_references, false)
           OR (title IS NULL AND coalesce(own_references_next, references_follow, false)) AS is_cut""",
    )


def _summarise_blocks(marked_lines: DataFrame) -> DataFrame:
    return marked_lines.groupBy(BLOCK_KEYS).agg(
        expr("count(*) AS block_rows"),
        expr("max(CASE WHEN title IS NOT NULL THEN line_id END) AS last_title"),
        expr("min_by(is_references, line_id) AS starts_with_references"),
        expr(
            "max_by(is_references, IF(is_references OR title IS NOT NULL, line_id, NULL)) AS ends_in_references"
        ),
    )


def _block_context(blocks: DataFrame) -> DataFrame:
    """Derive each block's boundary state from the preceding blocks and the next block in its shard."""
    shard_window = "PARTITION BY shard ORDER BY file_name, block"
    preceding_window = (
        f"{shard_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return blocks.selectExpr(
        *BLOCK_KEYS,
        f"last(last_title, true) OVER ({preceding_window}) AS open_article_id",
        f"last(ends_in_references, true) OVER ({preceding_window}) AS opens_in_references",
        f"lead(starts_with_references) OVER ({shard_window}) AS references_follow",
    )


def _block_context_by_range(blocks: DataFrame) -> DataFrame:
    """Like ``_block_context``, for when a large dump or sparse ids give a shard too many blocks for one task."""
    scan_shard = partial(
        look_back, by=["shard"], blocks=["stretch"], order=["file_name", "block"]
    )
    partitioned = with_range_blocks(
        blocks, "shard", "file_name", "block", name="stretch"
    )
    preceding_exprs = {
        "open_article_id": col("last_title"),
        "opens_in_references": col("ends_in_references"),
    }
    following_exprs = {"references_follow": col("starts_with_references")}
    return scan_shard(
        scan_shard(partitioned, latest=preceding_exprs),
        latest=following_exprs,
        descending=True,
    )


def drop_preamble(lines: DataFrame) -> DataFrame:
    return lines.where("article_id IS NOT NULL")


def strip_references(lines: DataFrame) -> DataFrame:
    return lines.where("NOT is_cut")


def article_lines(
    dump: DataFrame, settings: Settings = DEFAULTS, **wanted: Column
) -> DataFrame:
    """Return every line that belongs to an article, with the ``wanted`` expressions over ``line``."""
    return drop_preamble(assign_articles(mark_lines(dump, settings), **wanted))


def kept_lines(
    dump: DataFrame, settings: Settings = DEFAULTS, **wanted: Column
) -> DataFrame:
    """Return ``article_lines`` without the reference sections. Redirects are not removed."""
    return strip_references(article_lines(dump, settings, **wanted))


def drop_redirects(rows: DataFrame, *, tags_from: DataFrame) -> DataFrame:
    """Drop the rows of articles that have a redirect tag in ``tags_from``, a ``kept_lines`` result."""
    redirects = tags_from.where("has_redirect").select("article_id").distinct()
    return skewed_join(rows, redirects, "article_id", "left_anti")


def article_headers(lines: DataFrame) -> DataFrame:
    """Return ``article_id, shard, title, is_redirect`` for each article in a ``kept_lines`` result."""
    return (
        lines.where("title IS NOT NULL OR has_redirect")
        .groupBy("article_id", "shard")
        .agg(
            F.max("title").alias("title"), bool_or("has_redirect").alias("is_redirect")
        )
    )


def clean_headers(lines: DataFrame) -> DataFrame:
    """Return ``article_id, shard, title`` for each non-redirect article."""
    return article_headers(lines).where("NOT is_redirect").drop("is_redirect")


def look_back_in_article(lines: DataFrame, **kwargs: dict[str, Column]) -> DataFrame:
    """Apply ``look_back`` to each article in line order."""
    return look_back(
        lines,
        by=["article_id", "shard"],
        blocks=["file_name", "block"],
        order=["line_id"],
        **kwargs,
    )


def number_lines(lines: DataFrame, **totals: Column) -> DataFrame:
    """Add ``line_no`` (0 for the title line) and any additional ``totals`` over the preceding lines."""
    numbered = look_back_in_article(lines, totals={"line_no": lit(1), **totals})
    return numbered.withColumn("line_no", col("line_no").cast("int"))


def text_fingerprints(lines: DataFrame) -> DataFrame:
    """Return ``article_id, fingerprint``, a content hash of the lines after the title.

    Each line's ``digest`` is hashed with its line number and the hashes are combined by XOR, so no
    article is collected into one row. With 240 bits of SHA-256, collisions are negligible.
    """
    line_hashes = number_lines(lines).selectExpr(
        "article_id",
        "sha2(IF(line_no = 0, '', concat(line_no, ' ', hex(digest))), 256) AS hash",
    )
    hash_parts = [
        expr(f"bit_xor(CAST(conv(substr(hash, {start}, 15), 16, 10) AS BIGINT))")
        for start in (1, 16, 31, 46)
    ]
    return line_hashes.groupBy("article_id").agg(array(hash_parts).alias("fingerprint"))
