"""Parse and format titles and years in RDF triples."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    format_string,
    is_valid_utf8,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    substring,
    transform,
    unhex,
    url_encode,
    when,
)

from whenabouts.functions.arrays import let
from whenabouts.settings import Settings

# An ISO date with a signed four-digit year. Month and day are not validated.
ISO_DATE = "(-?[0-9]{4})-[0-9]{2}-[0-9]{2}"
YEAR_TYPE = "<http://kb.example/type/year>"


def extract_triple_title(line: Column | str, settings: Settings) -> Column:
    """Extract the first resource name in the line verbatim, or return null if there is none."""
    resource_pattern = f"<{re.escape(settings.resource_prefix)}([^>]++)>"
    return nullif(regexp_extract(line, resource_pattern, 1), lit(""))


def extract_triple_year(line: Column | str) -> Column:
    """Extract the year of the first ISO date anywhere in the line, or return null if there is none."""
    return nullif(regexp_extract(line, ISO_DATE, 1), lit("")).cast("bigint")


def format_year_triple(
    page: Column, predicate: str, year: Column, settings: Settings
) -> Column:
    """Format a page and its year as an RDF triple, zero-padding the year to at least four digits."""
    subject = concat(
        lit(f"<{settings.resource_prefix}"), percent_encode(page), lit(">")
    )
    value = format_string(
        f'"%s%04d"^^{YEAR_TYPE}', when(year < 0, "-").otherwise(""), F.abs(year)
    )
    return concat_ws(" ", subject, lit(predicate), value, lit("."))


def percent_encode(name: Column) -> Column:
    """Percent-encode every UTF-8 byte except ASCII letters, digits and ``-._~``.

    ``url_encode`` uses form encoding, which handles spaces, ``*`` and ``~`` differently.
    """
    encoded = url_encode(name)
    for form_encoded, uri_encoded in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = replace(encoded, lit(form_encoded), lit(uri_encoded))
    return encoded


def percent_decode(name: Column) -> Column:
    """Decode percent escapes once as UTF-8. Return the name unchanged if any part cannot be decoded.

    ``url_decode`` would turn a plus into a space and silently replace invalid UTF-8 with U+FFFD.
    """
    parts = regexp_extract_all(name, lit("%..|[^%]+"), 0)
    hex_digits = transform(
        parts,
        lambda part: when(part.startswith("%"), substring(part, 2, 2)).otherwise(
            F.hex(part)
        ),
    )
    decoded = let(
        unhex(array_join(hex_digits, "")).cast("string"),
        lambda text: when(is_valid_utf8(text), text).otherwise(name),
    )
    is_escaped = name.contains("%") & ~name.rlike("%(?![0-9A-Fa-f]{2})")
    return when(is_escaped, decoded).otherwise(name)
