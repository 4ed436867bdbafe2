"""Unit tests for the column expressions that parse links, year tokens and names."""

from __future__ import annotations

import sys

from pyspark.sql.functions import col, get

from tests.support import table
from whenabouts.functions.links import extract_link_targets
from whenabouts.functions.text import WHITE_SPACE, strip
from whenabouts.functions.tokens import (
    most_common_year,
    split_tokens,
    parse_year_token,
    extract_token_years,
)
from whenabouts.functions.triples import percent_decode


def evaluate_expression(spark, expression, texts):
    return dict(
        table(spark, [(text,) for text in texts], "text string")
        .select("text", expression)
        .collect()
    )


def test_link_targets(spark):
    cases = {
        "[[ New York |NYC]] [[a#b]] [[a#b]]": ["New_York", "a#b", "a#b"],
        "[[File:x.png|see [[Old Rome]]]]": ["Old_Rome"],
        "[[|x]] [[]] [[open": [""],
        "[[two\nlines]]": ["two\nlines"],
        f"[[{'x' * 100_000}]]": ["x" * 100_000],
    }
    assert evaluate_expression(spark, extract_link_targets("text"), cases) == cases


def test_year_tokens(spark):
    cases = {"1945": 1945, "(1945).": 1945, "07": 7, "999": 999, "2999": 2999}
    cases |= dict.fromkeys(["5", "3000", "1945s", "1945;", "1,945", ")1945("])

    assert evaluate_expression(spark, parse_year_token("text"), cases) == cases
    assert (
        evaluate_expression(spark, get(extract_token_years("text"), 0), cases) == cases
    )


def test_most_common_year_breaks_ties_by_first_to_reach_max_count(spark):
    cases = {
        "1900 1950 1950 1900": 1950,
        "1900 1950": 1900,
        "1950 1900 1900": 1900,
        "no year": None,
    }

    assert evaluate_expression(spark, most_common_year("text")["year"], cases) == cases


def test_whitespace_handling_matches_python(spark):
    text = f"{WHITE_SPACE}a{WHITE_SPACE}b\N{ZERO WIDTH SPACE}{WHITE_SPACE}"

    assert set(WHITE_SPACE) == set(filter(str.isspace, map(chr, range(sys.maxunicode))))
    assert evaluate_expression(spark, strip(col("text")), [text]) == {
        text: text.strip()
    }
    assert evaluate_expression(spark, split_tokens("text"), [text]) == {
        text: text.split()
    }


def test_percent_decode_decodes_once_and_leaves_malformed_input_unchanged(spark):
    cases = {
        "Caf%C3%a9": "Caf\xe9",
        "\xe9+%2B": "\xe9++",
        "%2541": "%41",
        "%EF%BF%BD": "\N{REPLACEMENT CHARACTER}",
    }
    cases |= {
        name: name
        for name in ["40%_%41", "%41%", "%41%4", "%41%FF", "%C3", "%ED%A0%80", "plain"]
    }

    assert evaluate_expression(spark, percent_decode(col("text")), cases) == cases
