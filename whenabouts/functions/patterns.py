"""Regular expressions for matching date mentions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

# Numbers have no leading zero. The patterns use no word boundaries, so "Berlin 1936" matches as "in 1936".
NUMBER = "[1-9][0-9]*"
UP_TO_3_DIGITS = "[1-9][0-9]{0,2}"
UP_TO_4_DIGITS = "[1-9][0-9]{0,3}"
DAY = "(?:[12][0-9]|3[01]|[1-9])"
HAS_NUMBER = "^[^1-9]*+[1-9]"

# Placeholder that replaces matched text so that later patterns cannot match it again.
MASK = "SEPARATOR"

PATTERN_NUMBERS = range(1, 12)

# Date patterns that are disabled because they produce too many false positives.
CANDIDATE_PATTERNS = {
    "range": f"{UP_TO_4_DIGITS}-{UP_TO_4_DIGITS}",
    "by": f"[^0-9] [bB]y {UP_TO_4_DIGITS}",
    "of": f" of {UP_TO_4_DIGITS}",
    "born": rf"b\. {UP_TO_4_DIGITS}",
    "circa": rf"c\. {UP_TO_4_DIGITS}",
    "died": rf"d\. {UP_TO_4_DIGITS}",
    "after": f"[aA]fter {UP_TO_4_DIGITS}",
    "before": f"[bB]efore {UP_TO_4_DIGITS}",
    "bare": " 1[0-9]{3}|20[0-2][0-9] ",
}


def date_patterns(months: Sequence[str]) -> list[str]:
    """Return the eleven date patterns, highest priority first. Leading and trailing spaces are significant."""
    month = _month_pattern(months)
    return [
        f"{NUMBER} (?:BC|BCE) ",
        f"{NUMBER} (?:AD|CE) ",
        f" AD {UP_TO_3_DIGITS}",
        f"{DAY} {month} {NUMBER}",
        f"{month} {DAY}, {NUMBER}",
        f"{month} {NUMBER}",
        f"[iI]n {UP_TO_4_DIGITS}",
        f" [fF]rom {UP_TO_4_DIGITS} to ",
        f" throughout {UP_TO_4_DIGITS}",
        f"circa {UP_TO_4_DIGITS}",
        f"[sS]ince {UP_TO_4_DIGITS}",
    ]


def build_single_pass_pattern(patterns: Sequence[str], months: Sequence[str]) -> str:
    """Build one regex that matches unambiguous mentions and yields an empty match where patterns may overlap.

    Priority only matters when a second match starts inside the first and extends beyond it.
    It then starts either in the first match's last number, as in "in 44 BC " and "in 4 July 1776",
    or at its trailing space, as in "44 BC from 10 to ". A lookahead detects both cases.
    """
    any_pattern = "|".join(patterns)
    overlap_suffix = (
        f"[0-9]* (?:BC|AD|CE|{_month_pattern(months)})|AD |[fF]rom |throughout "
    )
    return f"{_prefilter_pattern(months)}(?={any_pattern})(?:(?>{any_pattern})(?!{overlap_suffix}))?"


def _prefilter_pattern(months: Sequence[str]) -> str:
    """Build a cheap three-character lookahead so that Java need not try every pattern at every position.

    It must accept the prefix of every date pattern, so any new pattern has to be added here too.
    """
    prefixes = [
        "11 ",
        "1 BC",
        "1 AD",
        "1 CE",
        " AD",
        "in ",
        "In ",
        " from",
        " From",
        " throughout",
    ]
    prefixes += [
        "circa",
        "since",
        "Since",
        *(f"1 {month}" for month in months),
        *(f"{month} 1" for month in months),
    ]
    char_classes = (
        _char_class(f"0123456789{''.join(prefix[idx] for prefix in prefixes)}")
        for idx in range(3)
    )
    return f"(?={''.join(char_classes)})"


def _month_pattern(months: Sequence[str]) -> str:
    return f"(?={_char_class(month[0] for month in months)})(?:{'|'.join(months)})"


def _char_class(characters: Iterable[str]) -> str:
    return f"[{''.join(sorted(set(characters)))}]"


# A whole word with an optional trailing dot, followed by a space and an integer that could be a year.
CUED_NUMBER = r"(?<!\p{L})\p{L}++\.? [1-9][0-9]{0,3}(?![0-9])"
