"""Extract and parse date mentions in text.

A mention is represented by its matched text. Its pattern, year and era are all derived from that
text, so dates can be recomputed from stored mentions without rereading the dump.

The larger expressions take a column name and are cached, because building one requires many
calls into the JVM.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from whenabouts.functions.arrays import let
from whenabouts.functions.patterns import (
    HAS_NUMBER,
    MASK,
    date_patterns,
    build_single_pass_pattern,
)
from whenabouts.settings import DEFAULT_MONTHS

MAX_YEAR_DIGITS = 15


@cache
def find_mentions(
    line: str, months: tuple[str, ...] = DEFAULT_MONTHS, without: int | None = None
) -> Column:
    """Extract a line's mentions, including duplicates. Matches of the same pattern are ordered left to right.

    Args:
        without: The 1-based number of a pattern to exclude from both matching and masking.
    """
    return _scan_mentions(col(line), months, without)


@cache
def find_mentions_in_lines(
    lines: str, months: tuple[str, ...] = DEFAULT_MONTHS
) -> Column:
    """Extract the mentions from an array of lines into one flat array."""
    return flatten(transform(lines, lambda line: _scan_mentions(line, months)))


@cache
def in_pattern_order(mentions: str, months: tuple[str, ...] = DEFAULT_MONTHS) -> Column:
    """Sort one line's mentions by pattern, then position, as ``(pattern_no, at, mention)`` structs."""

    def add_sort_keys(mention: Column, idx: Column) -> Column:
        pattern_no = coalesce(
            *(
                when(mention.rlike(rf"^{pattern}\z"), no)
                for no, pattern in enumerate(date_patterns(months), 1)
            )
        )
        return struct(
            pattern_no.alias("pattern_no"), idx.alias("at"), mention.alias("mention")
        )

    return sort_array(transform(mentions, add_sort_keys))


def mask_mentions(line: Column, mentions: Column) -> Column:
    """Mask all occurrences of each mention in order, including substrings: "4 BC " also masks part of "44 BC "."""
    return aggregate(
        array_distinct(mentions),
        line,
        lambda acc, mention: replace(acc, mention, lit(MASK)),
    )


def is_bc_mention(mention: Column) -> Column:
    return mention.endswith(" BC ") | mention.endswith(" BCE ")


def mention_year(mention: Column) -> Column:
    """Parse the last digit sequence as an unsigned year, or return null if it exceeds ``MAX_YEAR_DIGITS``."""
    last_number_pattern = rf"^(?:.*[^0-9])?([0-9]{{1,{MAX_YEAR_DIGITS}}}+)[^0-9]*+\z"
    return regexp_extract(mention, last_number_pattern, 1).try_cast("bigint")


def own_era_year(mention: Column) -> Column:
    """Return the signed year, using the mention's era rather than the article's."""
    return mention_year(mention) * when(is_bc_mention(mention), -1).otherwise(1)


def _scan_mentions(
    line: Column, months: tuple[str, ...], without: int | None = None
) -> Column:
    """Scan in a single pass, falling back to priority matching only for the few lines with overlapping matches."""
    patterns = [
        pattern for no, pattern in enumerate(date_patterns(months), 1) if no != without
    ]

    def resolve_overlaps(matches: Column) -> Column:
        return when(
            array_contains(matches, ""), _match_by_priority(line, patterns)
        ).otherwise(matches)

    matches = regexp_extract_all(
        line, lit(build_single_pass_pattern(patterns, months)), 0
    )
    return when(line.rlike(HAS_NUMBER), let(matches, resolve_overlaps)).otherwise(
        array()
    )


def _match_by_priority(line: Column, patterns: list[str]) -> Column:
    """Apply patterns in priority order, masking each pattern's matches before applying the next.

    Uses a single ``aggregate`` because chained projections would double the plan size with every pattern.
    """

    def make_state(masked_line: Column, mentions: Column) -> Column:
        return struct(masked_line.alias("rest"), mentions.alias("found"))

    def apply_pattern(state: Column, pattern: Column) -> Column:
        next_state = let(
            regexp_extract_all(state["rest"], pattern, 0),
            lambda matches: make_state(
                mask_mentions(state["rest"], matches), concat(state["found"], matches)
            ),
        )
        return when(state["rest"].rlike(HAS_NUMBER), next_state).otherwise(state)

    return aggregate(
        lit(patterns), make_state(line, array().cast("array<string>")), apply_pattern
    )["found"]
