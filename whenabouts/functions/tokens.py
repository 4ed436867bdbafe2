"""Extract tokens that look like standalone years."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_remove,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
)

from whenabouts.functions.arrays import count_years
from whenabouts.functions.text import WHITE_SPACE

# Two or three digits, or four starting with 1 or 2, with optional leading and trailing punctuation.
YEAR_TOKEN = "[,.!?(]*+([12][0-9]{3}|[0-9]{2,3})[,.!?)]*+"

_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"
_NOT_SPACE = f"[^{WHITE_SPACE}]"


def split_tokens(text: Column | str) -> Column:
    """Split text on whitespace, dropping empty tokens."""
    return array_remove(split(text, _SPACE), "")


def extract_indexed_year_tokens(text: Column | str) -> Column:
    """Return ``(token_no, token)`` for each year token, where ``token_no`` is its 1-based position among all tokens."""

    def index_year_token(token: Column, idx: Column) -> Column:
        return when(
            token.rlike(rf"^{YEAR_TOKEN}\z"),
            struct((idx + 1).alias("token_no"), token.alias("token")),
        )

    return array_compact(transform(split_tokens(text), index_year_token))


def parse_year_token(token: Column | str) -> Column:
    """Parse a token as a year, or return null if it is not a year token."""
    return nullif(regexp_extract(token, rf"^{YEAR_TOKEN}\z", 1), lit("")).cast("bigint")


def extract_token_years(text: Column | str) -> Column:
    """Extract the years from all year tokens, in order, without splitting the text."""
    token_pattern = f"(?=[0-9,.!?(])(?<!{_NOT_SPACE}){YEAR_TOKEN}(?!{_NOT_SPACE})"
    return regexp_extract_all(text, lit(token_pattern), 1).cast("array<bigint>")


@cache
def most_common_year(text: str) -> Column:
    """Return the most frequent year token as ``(n, earliness, year)``, or null if there are none.

    Ties go to the year that reached the count first.
    """
    candidates = transform(
        count_years(extract_token_years(text)),
        lambda entry: struct(
            entry["n"].alias("n"),
            (-entry["last_at"]).alias("earliness"),
            entry["year"].alias("year"),
        ),
    )
    return array_max(candidates)
