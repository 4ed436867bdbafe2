"""Tests for streaming jobs with late, duplicate and replayed input."""

from __future__ import annotations

import re
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    TITLE,
    to_multiset,
    make_date_triple,
    physical_plan,
    list_scratch_tables,
    session_options,
    table,
    make_triples,
)
from whenabouts import cli
from whenabouts.jobs.truth import read_truth_years, store_truth, truth_store
from whenabouts.sources import schemas
from whenabouts.sources.stores import VersionedTable
from whenabouts.sources.tables import read_dump
from whenabouts.streaming import dump, exports
from whenabouts.streaming.arrivals import process_available_files, read_file_stream
from whenabouts.streaming.dump import IncrementalDecadeTable, find_blocks_to_recompute
from whenabouts.streaming.replay import replay
from whenabouts.streaming.truth import create_truth_writer

RECENT_CHUNK = (
    1,
    datetime(2017, 3, 20, 23, 59, tzinfo=UTC),
    f"{TITLE} War\nin 1945\n{TITLE} War\nin 1944",
)
LATE_CHUNK = (2, datetime(2017, 3, 1, tzinfo=UTC), f"{TITLE} War\nin 1066")
SAME_DAY_CHUNK = (
    3,
    datetime(2017, 3, 20, tzinfo=UTC),
    f"{TITLE} War\nin 1941\n{TITLE} Other\nin 1941",
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the inbox, restarts the stream and processes all available files."""

    def append_and_process(rows, schema, create_writer):
        table(spark, rows, schema).write.mode("append").parquet(f"{tmp_path}/inbox")
        process_available_files(
            create_writer(read_file_stream(spark, f"{tmp_path}/inbox", schema))
        )

    return append_and_process


@pytest.fixture
def crash_after_upsert(monkeypatch):
    """Return a helper that injects a failure after the nth upsert, before Spark commits the micro-batch."""
    original_upsert = VersionedTable.upsert
    upsert_results = []

    def inject_failure(num_upserts):
        def upsert_then_crash(self, df):
            upsert_results.append(original_upsert(self, df))
            if len(upsert_results) == num_upserts:
                raise OSError("stopped on purpose")
            return upsert_results[-1]

        monkeypatch.setattr(VersionedTable, "upsert", upsert_then_crash)

    return inject_failure


def test_truth_writer_is_idempotent_on_replay_but_keeps_duplicate_lines(
    spark, tmp_path, deliver, crash_after_upsert
):
    crash_after_upsert(1)
    store = truth_store(spark, f"{tmp_path}/truth")
    triple_row = ("file", make_date_triple("War", "1945-05-08"))

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        deliver(
            [triple_row],
            schemas.TRIPLES,
            lambda stream_df: create_truth_writer(stream_df, store),
        )
    deliver(
        [triple_row, ("file", None)],
        schemas.TRIPLES,
        lambda stream_df: create_truth_writer(stream_df, store),
    )

    assert to_multiset(read_truth_years(store)) == to_multiset([("War", [1945, 1945])])


def test_daily_counts_include_late_chunks_and_drop_duplicates(spark, tmp_path, deliver):
    counts = exports.get_daily_decade_table(spark, f"{tmp_path}/counts")

    for chunks in ([RECENT_CHUNK], [RECENT_CHUNK, LATE_CHUNK, SAME_DAY_CHUNK]):
        deliver(
            chunks,
            schemas.DUMP_CHUNKS,
            lambda stream_df: exports.create_daily_decade_writer(stream_df, counts),
        )

    assert to_multiset(counts.read()) == to_multiset(
        [(date(2017, 3, 20), 1940, 4, 2), (date(2017, 3, 1), 1060, 1, 1)]
    )


@pytest.mark.parametrize("writes", [1, 2, 3])
def test_daily_accuracy_is_idempotent_on_replay_and_duplicate_chunks(
    spark, tmp_path, deliver, crash_after_upsert, writes
):
    crash_after_upsert(writes)
    truth = store_truth(
        make_triples(spark, [("War", "1950-01-01")]), f"{tmp_path}/truth"
    )
    report = exports.get_daily_accuracy_table(spark, f"{tmp_path}/accuracy")

    def create_writer(stream_df):
        return exports.create_daily_accuracy_writer(stream_df, truth, report)

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        deliver([RECENT_CHUNK], schemas.DUMP_CHUNKS, create_writer)
    deliver([RECENT_CHUNK, SAME_DAY_CHUNK], schemas.DUMP_CHUNKS, create_writer)

    assert to_multiset(report.read()) == to_multiset(
        [(date(2017, 3, 20), 3, 1, 1 / 3, 0, 0)]
    )


def test_late_lines_split_articles_and_turn_them_into_redirects(spark, tmp_path):
    decades = IncrementalDecadeTable(spark, str(tmp_path))

    def ingest_and_read_decades(*lines):
        rows = [(line_id, "s", file_name, text) for file_name, line_id, text in lines]
        decades.add_lines(table(spark, rows, schemas.DUMP_LINES))
        return dict(decades.read().select("title", "decade").collect())

    assert ingest_and_read_decades(
        ("a", 1, f"{TITLE} First in 1100"),
        ("c", 2, "in 1900 in 1900"),
        ("d", 3, f"{TITLE} Second"),
        ("e", 4, "in 1500"),
        ("f", 5, f"{TITLE} Third in 1700"),
    ) == {"First in 1100": 1900, "Second": 1500, "Third in 1700": 1700}
    assert ingest_and_read_decades(("b", 6, f"{TITLE} Late")) == {
        "First in 1100": 1100,
        "Late": 1900,
        "Second": 1500,
        "Third in 1700": 1700,
    }
    assert ingest_and_read_decades(
        ("g", 7, "#REDIRECT"), ("d", 0, "== References ==")
    ) == {"First in 1100": 1100, "Second": 1500}


def test_lines_split_across_micro_batches_match_batch_result(spark, odd, tmp_path):
    decades = IncrementalDecadeTable(spark, str(tmp_path))

    replay(read_dump(spark, odd.data_dir), "line_id", decades.follow)

    assert to_multiset(decades.read()) == to_multiset(
        odd.rows("stream_article_decades")
    )


def test_cli_follow_processes_input_directory(spark, tmp_path):
    table(spark, [RECENT_CHUNK, LATE_CHUNK], schemas.DUMP_CHUNKS).repartition(
        2
    ).write.parquet(f"{tmp_path}/in")

    path_args = ["--inbox", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
    cli.main(
        [
            "follow",
            "--stream",
            "profiles",
            *path_args,
            "--files-per-batch",
            "1",
            "--once",
        ]
    )

    profiles_df = exports.get_profile_table(spark, f"{tmp_path}/out").read()
    assert to_multiset(
        profiles_df.select("title", "chunk_id", "record_no", "top_year")
    ) == to_multiset([("War", 1, 2, 1944)])


def test_only_blocks_around_a_change_are_recomputed(spark):
    title_flags = [True, True, False, True, False, True, False, True]
    blocks_df = table(
        spark,
        [(block, "s", "f", has_title) for block, has_title in enumerate(title_flags)]
        + [(3, "other", "f", True)],
        "block bigint, shard string, file_name string, has_title boolean",
    )

    recompute_df = find_blocks_to_recompute(
        blocks_df, blocks_df.where("shard = 's' AND block = 3")
    ).select("block", "is_stale")

    assert to_multiset(recompute_df) == to_multiset(
        [(1, True), (2, True), (3, True), (4, True), (5, False)]
    )


def test_small_batch_prunes_buckets_and_cleans_up_scratch_tables(
    spark, tmp_path, monkeypatch
):
    initial_rows = [
        (n, f"s{n // 20}", f"f{n // 2 % 10}", "in 1500" if n % 2 else f"{TITLE} T{n}")
        for n in range(100)
    ]
    decades = IncrementalDecadeTable(spark, str(tmp_path))
    tables_before = list_scratch_tables(spark)
    decades.add_lines(table(spark, initial_rows, schemas.DUMP_LINES))
    original_materialize = dump.materialize
    input_files = []
    monkeypatch.setattr(
        dump,
        "materialize",
        lambda df: input_files.extend(df.inputFiles()) or original_materialize(df),
    )

    late_rows = [(100, "s0", "f0", "#REDIRECT"), (101, "s4", "f9", "#REDIRECT")]
    decades.add_lines(table(spark, late_rows, schemas.DUMP_LINES))

    assert len(list(tmp_path.glob("lines/bucket=*"))) == 50
    assert len({file.split("/")[-2] for file in input_files if "/lines/" in file}) == 4
    assert decades.read().count() == 48
    assert list_scratch_tables(spark) == tables_before


def test_block_windows_do_not_sort_entire_shard(spark):
    blocks_df = spark.range(50).selectExpr(
        "id AS block", "'s' AS shard", "'f' AS file_name", "true AS has_title"
    )

    plan = physical_plan(find_blocks_to_recompute(blocks_df, blocks_df.limit(1)))

    windows = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert windows and all("stretch" in window for window in windows)


def test_chunks_are_deduplicated_before_shuffle_and_dating(
    spark, tmp_path, monkeypatch
):
    table(spark, [RECENT_CHUNK] * 500 + [SAME_DAY_CHUNK], schemas.DUMP_CHUNKS).coalesce(
        1
    ).write.parquet(f"{tmp_path}/inbox")
    truth = store_truth(
        make_triples(spark, [("War", "1945-01-01")]), f"{tmp_path}/truth"
    )
    report = exports.get_daily_accuracy_table(spark, f"{tmp_path}/accuracy")
    tables_before = list_scratch_tables(spark)
    original_date_records = exports.date_records
    calls = []

    def spy_date_records(df, settings):
        calls.append((df.count(), physical_plan(df)))
        return original_date_records(df, settings)

    monkeypatch.setattr(exports, "date_records", spy_date_records)
    stream_df = read_file_stream(spark, f"{tmp_path}/inbox", schemas.DUMP_CHUNKS)
    query = (
        exports.create_daily_accuracy_writer(stream_df, truth, report)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    ((num_records, plan),) = calls
    assert (
        num_records == 4
        and "partial_first(chunk" in plan
        and not re.search("Python|Arrow|Pandas", plan)
    )
    assert not query.recentProgress[0].stateOperators
    assert list_scratch_tables(spark) == tables_before


@pytest.mark.parametrize("writes", [1, 2, 3, 4])
def test_daily_counts_are_idempotent_on_replay(
    spark, tmp_path, deliver, crash_after_upsert, writes
):
    crash_after_upsert(writes)
    counts = exports.get_daily_decade_table(spark, f"{tmp_path}/counts")

    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        deliver(
            [RECENT_CHUNK],
            schemas.DUMP_CHUNKS,
            lambda stream_df: exports.create_daily_decade_writer(stream_df, counts),
        )
    deliver(
        [SAME_DAY_CHUNK],
        schemas.DUMP_CHUNKS,
        lambda stream_df: exports.create_daily_decade_writer(stream_df, counts),
    )

    assert to_multiset(counts.read()) == to_multiset([(date(2017, 3, 20), 1940, 4, 2)])


def test_daily_counts_state_does_not_grow_with_duplicate_batches(
    spark, tmp_path, deliver
):
    counts = exports.get_daily_decade_table(spark, f"{tmp_path}/counts")

    for _ in range(3):
        deliver(
            [RECENT_CHUNK, SAME_DAY_CHUNK],
            schemas.DUMP_CHUNKS,
            lambda stream_df: exports.create_daily_decade_writer(stream_df, counts),
        )

    def count_rows_written(name):
        return sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob(f"counts/{name}/*/*.parquet")
        )

    assert [*map(count_rows_written, ("_chunks", "_titles", "_totals"))] == [2, 2, 1]
    assert not (tmp_path / "counts/_checkpoint/state").exists()


def test_backfill_sets_state_partitions_without_modifying_caller_session(
    spark, tmp_path
):
    store = truth_store(spark, str(tmp_path))
    conf_key = "spark.sql.shuffle.partitions"

    with session_options(spark, {conf_key: "1"}):
        spark.conf.unset(conf_key)
        replay(
            make_triples(spark, [("War", "1945-05-08")]),
            "line",
            lambda stream_df: create_truth_writer(stream_df, store),
            batches=1,
        )
        assert spark.conf.get(conf_key, None) is None

    assert to_multiset(read_truth_years(store)) == to_multiset([("War", [1945])])
    assert len(list(tmp_path.glob("_checkpoint/state/0/[0-9]*"))) == 1
