"""Parse wiki links and their targets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    nullif,
    regexp_extract_all,
    split,
    substr,
    substring_index,
    transform,
    when,
)

from whenabouts.functions.text import to_page_name, strip

# Link text may contain line breaks but not brackets, so only the innermost of nested links matches.
LINK = r"\[\[([^\[\]]++)\]\]"
OPEN_LINK_AT_END = r"\[\[[^\[\]]*+\z"
LINK_END_AT_START = r"^[^\[\]]*+\]\]"

CATEGORY_PREFIX = "Category:"


def link_texts(text: Column | str) -> Column:
    """Extract the text between each link's brackets, preserving order and duplicates."""
    return regexp_extract_all(text, lit(LINK), 1)


def link_target(link_text: Column | str) -> Column:
    """Return a link's target page name without the label, preserving case, anchors and namespaces."""
    return to_page_name(strip(substring_index(link_text, "|", 1)))


def display_name(link_text: Column | str) -> Column:
    """Return a link's label (the second pipe-delimited field), or its target if the label is empty or missing."""
    parts = split(link_text, r"\|", 3)
    return strip(coalesce(nullif(get(parts, 1), lit("")), parts[0]))


def extract_link_targets(text: Column | str) -> Column:
    return transform(link_texts(text), link_target)


def strip_anchor(target: Column | str) -> Column:
    return substring_index(target, "#", 1)


def extract_category(target: Column) -> Column:
    """Extract the category name from a link target, or return null if it is not a category."""
    is_category = target.startswith(CATEGORY_PREFIX) & (target != CATEGORY_PREFIX)
    return when(is_category, substr(target, lit(len(CATEGORY_PREFIX) + 1)))


def has_bracket(line: Column) -> Column:
    return line.contains("[") | line.contains("]")


def link_closing(line: Column) -> Column:
    """Return the text before the line's first brackets if they could close a multiline link, otherwise null."""
    return when(
        line.contains("]]") & line.rlike(LINK_END_AT_START),
        substring_index(line, "]", 1),
    )


def link_opening(line: Column) -> Column:
    """Return the text of an unclosed link at the end of the line, or null if there is none."""
    return when(
        line.contains("[[") & line.rlike(OPEN_LINK_AT_END),
        substring_index(line, "[", -1),
    )
