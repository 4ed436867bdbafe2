"""Parse titles, headings, redirects and words from wiki markup."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    btrim,
    crc32,
    encode,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    replace,
    size,
    startswith,
    transform,
    trim,
    when,
)

from whenabouts.functions.arrays import let
from whenabouts.settings import Settings

# Unicode whitespace, plus the four ASCII separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Markup that identifies content to drop during cleaning.
REFERENCES_HEADING = r"^ *=+ *References *=+ *\z"
REDIRECT_TAG = "#REDIRECT"

FOLDS = 5


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    return ~text.rlike(f"[^{WHITE_SPACE}]")


def extract_title(line: Column, settings: Settings) -> Column:
    """Extract the (possibly empty) title from a title line, or return null for any other line."""
    marker = lit(settings.title_marker)
    return when(startswith(line, marker), strip(replace(line, marker)))


def is_references_heading(line: Column) -> Column:
    return line.contains("References") & line.rlike(REFERENCES_HEADING)


def truncate_at_references(lines: Column) -> Column:
    """Drop the first References heading, the line before it and all later lines. Always keep the first line."""

    def truncate(all_lines: Column) -> Column:
        heading_no = array_position(
            transform(all_lines, is_references_heading), True
        ).cast("int")
        length = let(
            heading_no,
            lambda no: when(no > 0, greatest(no - 2, lit(1))).otherwise(
                size(all_lines)
            ),
        )
        return F.slice(all_lines, 1, length)

    return let(lines, truncate)


def has_redirect_tag(line: Column) -> Column:
    return line.contains(REDIRECT_TAG)


def extract_section_heading(line: Column) -> Column:
    """Extract the text of a heading at any level, or return null if the line is not a heading."""
    trimmed = trim(line)
    text = btrim(line, lit("= "))
    return when(trimmed.startswith("=") & trimmed.endswith("=") & (text != ""), text)


def to_page_name(title: Column | str) -> Column:
    """Convert a title to the page name used in links and triples by replacing spaces with underscores."""
    return replace(title, lit(" "), lit("_"))


def extract_words(line: Column | str, settings: Settings) -> Column:
    """Tokenise a line into sequences of consecutive letters, treating the filler marker as a space."""
    text = replace(line, lit(settings.filler_marker), lit(" "))
    return regexp_extract_all(text, lit(r"\p{L}+"), 0)


def title_fold(title: Column | str) -> Column:
    """Hash a title to a deterministic, 0-based fold number, so articles with the same title share a fold."""
    return pmod(crc32(encode(title, "UTF-8")), lit(FOLDS)).cast("int")
