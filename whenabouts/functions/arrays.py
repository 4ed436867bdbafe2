"""Helpers for array column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    flatten,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, regardless of how often ``body`` references it.

    Spark does not eliminate common subexpressions across lambdas, so an expression repeated
    inside one is recomputed for every array element.
    """
    return transform(array(value), body)[0]


def count_years(years: Column) -> Column:
    """Aggregate an array of non-null years into ``(year, n, last_at)`` structs, sorted by ascending year.

    ``last_at`` is the index of the year's last occurrence. Sorting first keeps the cost at
    O(n log n), which matters for long list articles.
    """

    def run_length_encode(sorted_years: Column) -> Column:
        def get_run_end(item: Column, idx: Column) -> Column:
            return when(
                ~item["year"].eqNullSafe(get(sorted_years, idx + 1)["year"]), idx
            )

        def summarise_runs(run_ends: Column) -> Column:
            return transform(
                run_ends,
                lambda end, run_idx: struct(
                    sorted_years[end]["year"].alias("year"),
                    (end - coalesce(get(run_ends, run_idx - 1), lit(-1)))
                    .cast("bigint")
                    .alias("n"),
                    sorted_years[end]["at"].alias("last_at"),
                ),
            )

        return let(array_compact(transform(sorted_years, get_run_end)), summarise_runs)

    indexed_years = transform(
        years, lambda year, idx: struct(year.alias("year"), idx.alias("at"))
    )
    return let(sort_array(indexed_years), run_length_encode)


def expand_year_counts(year_counts: Column | str) -> Column:
    """Expand ``(year, n)`` counts into a flat array with each year repeated ``n`` times."""
    return flatten(
        transform(
            year_counts,
            lambda entry: array_repeat(entry["year"], entry["n"].cast("int")),
        )
    )
