"""Tests for extracting and parsing date mentions."""

from __future__ import annotations

import random

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, transform

from tests.odd_tables import random_date_line
from tests.support import table
from whenabouts.functions.mentions import (
    find_mentions,
    in_pattern_order,
    is_bc_mention,
    mask_mentions,
    mention_year,
)
from whenabouts.plans.definitions import resolve_definition_steps
from whenabouts.settings import ALL_MONTHS, DEFAULT_MONTHS

CASES = {
    "died 44 BC in Rome": (["44 BC "], [44]),
    "79 AD and 80 CE and 300 BCE too": (
        ["300 BCE ", "79 AD ", "80 CE "],
        [300, 79, 80],
    ),
    "by AD 1066": ([" AD 106"], [106]),
    "on 4 July 1776 and July 14, 1789": (
        ["4 July 1776", "July 14, 1789"],
        [1776, 1789],
    ),
    "since 1990, in May 1968": (["May 1968", "since 1990"], [1968, 1990]),
    "war from 1914 to 1918": ([" from 1914 to "], [1914]),
    "From 1914 to 1918": ([], []),
    "ran throughout 1848, circa 1500": (
        [" throughout 1848", "circa 1500"],
        [1848, 1500],
    ),
    "5 October 1945, Oct 1946, April 1947, Apr 1948": (["Apr 1948"], [1948]),
    "Berlin 1936, within 30 days": (["in 1936", "in 30"], [1936, 30]),
    "in 12345 or in 1,500": (["in 1234", "in 1"], [1234, 1]),
    "killed in 44 BC.": (["in 44"], [44]),
    "March 15, 44 BC was": (["44 BC ", "March 15"], [44, 15]),
    "4 BC and in 44 BC too": (["4 BC ", "44 BC ", "in 4"], [4, 44, 4]),
    "44 BC from 10 to 20": (["44 BC "], [44]),
    "in 1945 and in 1945": (["in 1945", "in 1945"], [1945, 1945]),
    "May 999999999999999": (["May 999999999999999"], [999999999999999]),
    "May 1000000000000000": (["May 1000000000000000"], [None]),
    "in \N{FULLWIDTH DIGIT ONE}945 or in 0945": ([], []),
    "": ([], []),
    None: ([], []),
}


@pytest.fixture(scope="module")
def found(spark):
    lines_df = table(spark, [(line,) for line in CASES], "line string").withColumn(
        "found", find_mentions("line")
    )
    ordered_df = lines_df.withColumn("mentions", in_pattern_order("found")["mention"])
    parsed_df = ordered_df.withColumns(
        {
            "years": transform("mentions", mention_year),
            "bc": transform("mentions", is_bc_mention),
        }
    )
    return {row.line: row for row in parsed_df.collect()}


@pytest.mark.parametrize("line", CASES)
def test_extracts_mentions_and_years(found, line):
    assert (found[line].mentions, found[line].years) == CASES[line]


def test_only_first_pattern_is_flagged_as_bc(found):
    assert found["79 AD and 80 CE and 300 BCE too"].bc == [True, False, False]
    assert found["killed in 44 BC."].bc == [False]


@pytest.mark.parametrize(
    ("months", "without"), [("usual", None), ("all", None), ("usual", 1), ("usual", 4)]
)
def test_single_pass_equals_sequential_pattern_matching(spark, months, without):
    rng = random.Random(f"{months} {without}")
    lines = sorted({random_date_line(rng) + " 1" for _ in range(3000)})
    steps = resolve_definition_steps("turns_of(clean_lines)")
    db = duckdb.connect()
    db.register("texts", pa.table({"line": lines}))
    db.execute(f"CREATE VIEW date_patterns AS {steps['date_patterns']}")
    db.execute(
        f"""CREATE VIEW clean_lines AS
            SELECT line AS id, 0 AS line_no, line, '{months}' AS months, {without or 0} AS dropped FROM texts"""
    )
    expected = db.sql(steps["turns_of_clean_lines"]).aggregate(
        "id, flatten(list(found ORDER BY pattern_no)), arg_max(rest, pattern_no)", "id"
    )

    month_names = ALL_MONTHS if months == "all" else DEFAULT_MONTHS
    actual_df = (
        table(spark, [(line,) for line in lines], "line string")
        .withColumn("found", find_mentions("line", month_names, without))
        .select(
            "line", in_pattern_order("found", month_names)["mention"].alias("mentions")
        )
        .withColumn("rest", mask_mentions(col("line"), col("mentions")))
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(expected.fetchall())
