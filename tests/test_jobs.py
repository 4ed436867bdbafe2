"""Tests for batch job outputs and resuming interrupted runs."""

from __future__ import annotations

import re
from datetime import UTC, datetime

import pytest

from tests.support import (
    TITLE,
    to_multiset,
    make_date_triple,
    make_dump,
    get_file_mtimes,
    physical_plan,
    table,
    make_triples,
    write_files,
)
from whenabouts import Settings, cli
from whenabouts.jobs import audit, current_decades
from whenabouts.jobs.decades import export_decades
from whenabouts.jobs.evaluate import EvaluationReport
from whenabouts.jobs.labelled import store_labelled
from whenabouts.jobs.periods import period_table
from whenabouts.jobs.run_all import run_jobs
from whenabouts.jobs.truth import store_truth
from whenabouts.jobs.year_index import search_ranges, search_years, store_year_index
from whenabouts.sources import schemas, scratch
from whenabouts.sources.text_files import TextDump

SHARDS = {
    "a": [f"{TITLE} War", "in 1945", f'{TITLE} "Peace", at last', "in 1648"],
    "b": [f"{TITLE} Ides", "44 BC he fell in 44, in 44 and in 44", f"{TITLE} Undated"],
    "c": ["no title in 1900"],
}
TRUTH = [("War", "1950-01-01"), ("Ides", "-0044-03-15"), ("Undated", "1900-01-01")]


def test_resumed_export_processes_only_unfinished_shards(spark, tmp_path):
    dump = TextDump(
        spark,
        write_files(
            tmp_path / "dump", {f"{shard}/1": lines for shard, lines in SHARDS.items()}
        ),
    )
    output_dir = tmp_path / "out"
    export_decades(dump, str(output_dir), ["a"])
    first_run_mtimes = get_file_mtimes(output_dir / "shard=a")
    # Simulate partial output that a run interrupted mid-write might leave.
    write_files(output_dir, {"shard=b/part-00007.txt": ["Ides,-50", "Ide"]})

    export = export_decades(dump, str(output_dir), resume=True)

    output_lines = [
        (path.parent.name, line)
        for path in output_dir.glob("shard=*/part*")
        for line in path.read_text().splitlines()
    ]
    assert to_multiset(output_lines) == to_multiset(
        [
            ("shard=a", "War,1940"),
            ("shard=a", '"Peace"  at last,1640'),
            ("shard=b", "Ides,-50"),
        ]
    )
    assert export.finished() == {"a": 1, "b": 2, "c": 2}
    assert get_file_mtimes(output_dir / "shard=a") == first_run_mtimes

    completed_mtimes = get_file_mtimes(output_dir)
    export_decades(dump, str(output_dir), resume=True)
    assert get_file_mtimes(output_dir) == completed_mtimes


def test_run_jobs_is_incremental_and_idempotent(spark, tmp_path):
    dump_df = make_dump(spark, SHARDS)
    triples_df = make_triples(spark, TRUTH)
    output_dir = str(tmp_path)
    first_run = run_jobs(
        dump_df, triples_df, output_dir, jobs=["decades", "truth"], shards=["a"]
    )
    assert first_run.last_runs() == {
        "mentions": 1,
        "periods": 1,
        "decades": 1,
        "truth": 1,
        "labelled": 0,
        "report": 0,
    }

    second_run = run_jobs(dump_df, triples_df, output_dir)

    assert second_run.decades.finished() == {"a": 1, "b": 2, "c": 2}
    assert second_run.truth.last_run() == 1
    assert second_run.read("decades").count() == 3
    assert to_multiset(
        second_run.read("report").select("total", "correct", "bc_total", "bc_correct")
    ) == to_multiset([(2, 2, 1, 1)])

    completed_mtimes = get_file_mtimes(tmp_path)
    run_jobs(dump_df, triples_df, output_dir)
    assert get_file_mtimes(tmp_path) == completed_mtimes
    with pytest.raises(ValueError, match="other settings"):
        run_jobs(dump_df, triples_df, output_dir, settings=Settings(radius=3))


def test_run_jobs_validates_input_schemas_before_writing(spark, tmp_path):
    with pytest.raises(schemas.SchemaError):
        run_jobs(
            make_dump(spark, SHARDS),
            make_triples(spark, TRUTH).drop("line"),
            str(tmp_path),
        )

    assert not list(tmp_path.iterdir())


def test_cli_end_to_end(spark, tmp_path, capsys):
    dump_dir = write_files(
        tmp_path / "dump", {f"{shard}/1": lines for shard, lines in SHARDS.items()}
    )
    triples_dir = write_files(
        tmp_path / "triples", {"part-1": [make_date_triple(*fact) for fact in TRUTH]}
    )

    def run_command(command, *options):
        cli.main([command, "--output", f"{tmp_path}/{command}", *options])

    run_command("mentions", "--dump", dump_dir, "--shards", "b")
    run_command("periods", "--mentions", f"{tmp_path}/mentions", "--radius", "2")
    run_command("truth", "--triples", f"{triples_dir}/part*")
    run_command("labelled", "--dump", dump_dir, "--truth", f"{tmp_path}/truth")
    run_command("evaluate", "--labelled", f"{tmp_path}/labelled", "--ratio", "50")

    periods_df = period_table(spark, f"{tmp_path}/periods").read()
    assert to_multiset(
        periods_df.select("title", "period_start", "period_end")
    ) == to_multiset([("Ides", -46, -42)])
    report = EvaluationReport(spark, f"{tmp_path}/evaluate")
    assert to_multiset(
        report.read().select("ratio_pct", "accuracy", "bc_accuracy")
    ) == to_multiset([(50, 0.5, 0.0)])
    assert to_multiset(
        report.misses(50).read().select("title", "period_start", "truth_years")
    ) == to_multiset([("Ides", 39, [-44])])
    assert "Ides" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="nothing finished"):
        run_command("evaluate", "--labelled", f"{tmp_path}/mistyped")


def test_audits_quarantine_invalid_lines(spark, tmp_path):
    dump_df = make_dump(spark, {"s": [None, f"x {TITLE}", f"{TITLE} fine {TITLE}", ""]})
    triples_df = make_triples(
        spark, [("A", "unknown"), ("", "1900-01-01"), ("A", "1900-01-01")]
    )

    audit.audit_dump(dump_df.union(dump_df), f"{tmp_path}/lines")
    audit.audit_triple_files(triples_df, f"{tmp_path}/triples")

    suspect_lines_df = (
        audit.suspect_line_table(spark, f"{tmp_path}/lines")
        .read()
        .select("line_id", "reason", "line")
    )
    assert to_multiset(suspect_lines_df) == to_multiset(
        [(0, "null", None), (1, "stray_marker", f"x {TITLE}")]
    )
    assert to_multiset(
        audit.triple_quarantine(spark, f"{tmp_path}/triples").read()
    ) == to_multiset(
        [
            ("file", "no_year", make_date_triple("A", "unknown")),
            ("file", "no_title", make_date_triple("", "1900-01-01")),
        ]
    )


def test_year_search_prunes_band_partitions(spark, odd, tmp_path):
    index = store_year_index(
        spark.read.parquet(f"{odd.data_dir}/dump_lines.parquet"), str(tmp_path)
    )

    for from_year, to_year in [(-45, 3), (1900, 1945), (2000, 10**15)]:
        expected = (
            odd["build_year_index"]
            .filter(f"year BETWEEN {from_year} AND {to_year}")
            .fetchall()
        )
        assert to_multiset(search_years(index, from_year, to_year)) == to_multiset(
            expected
        )
    assert "PartitionFilters: [isnotnull(band" in physical_plan(
        search_years(index, 1900, 1945)
    )


def test_late_arriving_chunks_do_not_overwrite_newer_or_restore_deleted_rows(
    spark, tmp_path
):
    def make_chunk(chunk_id, day, text):
        return table(
            spark,
            [(chunk_id, datetime(2017, 3, day, tzinfo=UTC), text)],
            schemas.DUMP_CHUNKS,
        )

    newer_df = make_chunk(
        1, 9, f"{TITLE} War\nin 1812\n{TITLE} Ides\n#REDIRECT [[War]]"
    )
    older_df = make_chunk(
        2, 1, f"{TITLE} War\nin 1066\n{TITLE} Ides\nin 1066\n{TITLE} New\nin 1066"
    )
    decades = current_decades.initialise_from_dump(
        make_dump(spark, SHARDS), str(tmp_path)
    )

    for batch_df in (newer_df, older_df, older_df):
        current_decades.upsert_chunks(decades, batch_df)

    assert to_multiset(current_decades.read_current_decades(decades)) == to_multiset(
        [
            ("War", 1810, 1, 1),
            ("New", 1060, 2, 3),
            ('"Peace", at last', 1640, None, None),
        ]
    )


def test_cli_does_not_round_fractional_ratio(spark, tmp_path):
    lines = [
        f"{TITLE} Eight",
        "44 BC " + "in 44 " * 8,
        f"{TITLE} Nine",
        "44 BC " + "in 44 " * 9,
    ]
    dump_dir = write_files(tmp_path / "dump", {"a/1": lines})
    triples_dir = write_files(
        tmp_path / "triples",
        {"1": [make_date_triple(name, "-0044-03-15") for name in ("Eight", "Nine")]},
    )

    cli.main(
        [
            "all",
            "--dump",
            dump_dir,
            "--triples",
            triples_dir,
            "--ratio",
            "12.5",
            "--output",
            f"{tmp_path}/out",
        ]
    )

    periods_df = period_table(spark, f"{tmp_path}/out/periods").read()
    assert to_multiset(periods_df.select("ratio_pct", "title", "era")) == to_multiset(
        [(12.5, "Eight", "BC"), (12.5, "Nine", "AD")]
    )
    report = EvaluationReport(spark, f"{tmp_path}/out/report")
    assert to_multiset(report.read().select("ratio_pct", "accuracy")) == to_multiset(
        [(12.5, 0.5)]
    )
    assert to_multiset(report.misses(12.5).read().select("title")) == to_multiset(
        [("Nine",)]
    )


def test_text_dump_is_scanned_once_across_jobs(spark, tmp_path, monkeypatch):
    dump = TextDump(
        spark,
        write_files(
            tmp_path / "dump", {f"{shard}/1": lines for shard, lines in SHARDS.items()}
        ),
    )
    original_scan, scanned_shards = TextDump.scan, []
    monkeypatch.setattr(
        TextDump,
        "scan",
        lambda self, shards: scanned_shards.extend(shards)
        or original_scan(self, shards),
    )

    run_jobs(
        dump,
        make_triples(spark, TRUTH),
        f"{tmp_path}/out",
        jobs=["mentions", "labelled"],
    )

    assert scanned_shards == ["a", "b", "c"]


def test_labelling_does_not_write_text_to_scratch_tables(spark, tmp_path, monkeypatch):
    truth = store_truth(make_triples(spark, TRUTH), f"{tmp_path}/truth")
    original_write = scratch._write_table
    written_columns = []
    monkeypatch.setattr(
        scratch,
        "_write_table",
        lambda df, scope: written_columns.extend(df.columns)
        or original_write(df, scope),
    )

    store = store_labelled(make_dump(spark, SHARDS), truth, f"{tmp_path}/labelled")

    assert {row.title for row in store.read().collect()} == {"War", "Ides", "Undated"}
    assert "title" in written_columns and not {"line", "lines"} & set(written_columns)


def test_range_search_reads_only_the_index(spark, tmp_path):
    index = store_year_index(make_dump(spark, SHARDS), f"{tmp_path}/index")

    range_args = ["--range", "1600:", "--range=:-44", "--range", "1945:1944"]
    cli.main(
        [
            "search",
            "--index",
            f"{tmp_path}/index",
            *range_args,
            "--output",
            f"{tmp_path}/found",
        ]
    )

    result_df = spark.read.parquet(f"{tmp_path}/found").select(
        "from_year", "to_year", "title", "mentions"
    )
    assert to_multiset(result_df) == to_multiset(
        [
            (1600, None, "War", 1),
            (1600, None, '"Peace", at last', 1),
            (None, -44, "Ides", 4),
        ]
    )
    single_band_plan = physical_plan(
        search_ranges(index, table(spark, [(1940, 1949)], schemas.YEAR_RANGES))
    )
    assert re.search(r"PartitionFilters: .*band#\d+L = 1500", single_band_plan)
