"""Tests for queries on empty tables and on tables with custom markers and vocabulary."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pyarrow.compute as pc
import pyarrow.parquet as pq

from tests.support import TABLES, to_multiset, write_tables
from whenabouts import DEFAULTS, Settings
from whenabouts.plans.catalog import find_queries

CUSTOM_LITERALS = {
    "title_marker": "(*)\\Q'[page]",
    "filler_marker": "(*)\\E'[end].",
    "resource_prefix": "urn:wiki?page=",
    "date_predicate": "<urn:when>",
}


def run_queries(spark, query_names, data_dir, settings=DEFAULTS):
    queries = find_queries()
    with ThreadPoolExecutor(max_workers=4) as pool:
        results = pool.map(
            lambda name: to_multiset(queries[name](spark, str(data_dir), settings)),
            query_names,
        )
        return dict(zip(query_names, results, strict=True))


def test_every_query_accepts_settings():
    assert all(
        list(signature(query).parameters)[2] == "settings"
        for query in find_queries().values()
    )


def test_custom_markers_and_vocabulary_produce_same_results(spark, odd, tmp_path):
    write_tables(tmp_path)
    for name, schema in TABLES.items():
        arrow_table = pq.read_table(f"{odd.data_dir}/{name}.parquet")
        text_col = arrow_table[schema.names[-1]]
        for setting, literal in CUSTOM_LITERALS.items():
            text_col = pc.replace_substring(
                text_col, getattr(DEFAULTS, setting), literal
            )
        pq.write_table(
            arrow_table.set_column(len(schema) - 1, schema.names[-1], text_col),
            tmp_path / f"{name}.parquet",
        )
    query_names = [
        "article_decades",
        "evaluate_dating",
        "article_profiles",
        "dump_funnel",
        "audit_triples",
    ]

    results = run_queries(spark, query_names, tmp_path, Settings(**CUSTOM_LITERALS))

    assert results == {name: to_multiset(odd.rows(name)) for name in query_names}
