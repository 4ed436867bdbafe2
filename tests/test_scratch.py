"""Tests that scratch tables are cleaned up only by the scope that created them."""

from __future__ import annotations

import pytest

from tests.support import list_scratch_tables
from whenabouts.sources.scratch import (
    materialize,
    materialize_with_cleanup,
    temporary_tables,
)


def test_scope_cleans_up_only_its_own_tables_on_error(spark):
    existing_df = materialize(spark.range(3))
    tables_before = list_scratch_tables(spark)

    with pytest.raises(ZeroDivisionError), temporary_tables():
        assert materialize(existing_df).count() / 0

    assert list_scratch_tables(spark) == tables_before and existing_df.count() == 3


def test_materialize_with_cleanup_keeps_only_result_until_enclosing_scope_exits(spark):
    tables_before = list_scratch_tables(spark)

    with temporary_tables():
        result_df = materialize_with_cleanup(
            lambda: materialize(spark.range(5)).where("id > 2")
        )
        assert (
            result_df.count() == 2
            and len(list_scratch_tables(spark) - tables_before) == 1
        )

    assert list_scratch_tables(spark) == tables_before
