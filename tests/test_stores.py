"""Tests that stores stay readable after failed writes, overwrite only the targeted data, and never delete it."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tests.support import to_multiset, get_file_mtimes, table
from whenabouts.sources import schemas, stores
from whenabouts.sources.scratch import new_scratch_path
from whenabouts.sources.stores import ShardedStore, VersionedTable
from whenabouts.sources.tables import filter_shards, read_table

SHARDED_SCHEMA = "id bigint, shard string"
KEYED_SCHEMA = "key string, seen int, value string"


def test_write_overwrites_only_target_shards_even_when_empty(spark, tmp_path):
    store = ShardedStore(spark, str(tmp_path), SHARDED_SCHEMA)
    assert store.read().count() == 0
    store.write(
        ["007", "b", "c"],
        lambda _: table(spark, [(1, "007"), (2, "b"), (3, "c")], SHARDED_SCHEMA),
    )
    mtimes_before = get_file_mtimes(tmp_path / "shard=007")

    store.write(["b", "c"], lambda _: table(spark, [(4, "b")], SHARDED_SCHEMA))

    assert to_multiset(store.read()) == to_multiset([(1, "007"), (4, "b")])
    assert store.finished() == {"007": 1, "b": 2, "c": 2}
    assert get_file_mtimes(tmp_path / "shard=007") == mtimes_before
    assert len(list(tmp_path.glob("_replaced/*/shard=*/*.parquet"))) == 2


def test_failed_write_keeps_committed_shards_and_can_resume(spark, tmp_path):
    store = ShardedStore(spark, str(tmp_path), SHARDED_SCHEMA)
    input_df = table(spark, [(1, "a"), (2, "b"), (3, "c")], SHARDED_SCHEMA)

    def fail_on_shard_b(shards):
        if "b" in shards:
            raise OSError("lost the connection")
        return filter_shards(input_df, shards)

    with pytest.raises(OSError):
        store.write(["a", "b", "c"], fail_on_shard_b, shards_per_job=1)
    assert to_multiset(store.read()) == to_multiset([(1, "a")])

    assert store.write(
        ["a", "b", "c"], lambda shards: filter_shards(input_df, shards), resume=True
    ) == ["b", "c"]
    assert to_multiset(store.read()) == to_multiset(input_df)


def test_write_rejects_path_traversal_in_shard_name(spark, tmp_path):
    with pytest.raises(ValueError, match="folder names"):
        ShardedStore(spark, str(tmp_path), SHARDED_SCHEMA).write(
            ["a/../../b"], lambda _: table(spark, [], SHARDED_SCHEMA)
        )


def test_upsert_keeps_latest_row_after_compaction(spark, tmp_path):
    store = VersionedTable(
        spark,
        str(tmp_path),
        KEYED_SCHEMA,
        key=["key"],
        newest_by=["seen"],
        max_changes=2,
    )
    store.replace(table(spark, [("a", None, "start"), ("b", 5, "start")], KEYED_SCHEMA))

    for rows in (
        [("a", 1, "first"), ("c", 1, "new")],
        [("a", 1, "again")],
        [("b", 4, "late")],
        [("c", 0, "late")],
    ):
        store.upsert(table(spark, rows, KEYED_SCHEMA))

    assert to_multiset(store.read()) == to_multiset(
        [("a", 1, "again"), ("b", 5, "start"), ("c", 1, "new")]
    )
    assert [version.is_full for version in store.live_versions()] == [True, False]


def test_uncommitted_version_is_not_read_or_reused(spark, tmp_path):
    store = VersionedTable(spark, str(tmp_path), KEYED_SCHEMA, key=["key"])
    store.replace(table(spark, [("a", 1, "kept")], KEYED_SCHEMA))
    table(spark, [("a", 2, "torn")], KEYED_SCHEMA).write.parquet(
        str(tmp_path / "v0000000002-full")
    )

    store.upsert(table(spark, [("b", 1, "next")], KEYED_SCHEMA))

    assert to_multiset(store.read()) == to_multiset(
        [("a", 1, "kept"), ("b", 1, "next")]
    )


def test_read_table_rejects_schema_mismatch(spark, tmp_path):
    table(
        spark, [("1", "s", "f")], "line_id string, shard string, file_name string"
    ).write.parquet(f"{tmp_path}/t")

    with pytest.raises(
        schemas.SchemaError, match="line_id is string, not bigint; line is missing"
    ):
        read_table(spark, f"{tmp_path}/t", schemas.DUMP_LINES)


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )

    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(cluster_session, "x")


def test_live_versions_skips_history_before_latest_snapshot(
    spark, tmp_path, monkeypatch
):
    for version_no in range(1, 301):
        (
            folder := tmp_path
            / f"v{version_no:010d}-{'changes' if version_no % 7 else 'full'}"
        ).mkdir()
        (folder / f"{stores.FINISHED_MARKER_PREFIX}{version_no}").touch()
    (tmp_path / f"v{301:010d}-full").mkdir()
    original_finished = stores._finished
    checked_folders = []
    monkeypatch.setattr(
        stores,
        "_finished",
        lambda fs, folder: checked_folders.append(folder)
        or original_finished(fs, folder),
    )

    live_versions = VersionedTable(spark, str(tmp_path), "key int").live_versions()

    assert [version.run_no for version in live_versions] == list(range(294, 301))
    assert len(checked_folders) == 8 and not any(
        "*" in folder for folder in checked_folders
    )
