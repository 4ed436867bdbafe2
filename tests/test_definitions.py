"""Tests that the query catalog matches the documented queries."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from whenabouts.plans.catalog import find_queries
from whenabouts.plans.definitions import definition, has_definition

QUERIES = {
    name: query for name, query in find_queries().items() if has_definition(name)
}
BASE_TABLE_QUERIES = ["article_decades", "evaluate_dating", "article_profiles"]
DOCUMENTED_COLUMNS = dict(
    re.findall(
        r"- \[?`(\w+)`.*\n  Columns: `(.*)`",
        (Path(__file__).parents[1] / "docs/queries.md").read_text(),
    )
)


def test_every_query_is_documented():
    assert DOCUMENTED_COLUMNS.keys() == find_queries().keys()
