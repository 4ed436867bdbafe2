"""Tests for reading the dump from text files with different layouts and input splits."""

from __future__ import annotations

import gzip

import pytest
from pyspark.sql.functions import col

from tests.support import (
    TITLE,
    SqlReference,
    to_multiset,
    make_date_triple,
    make_dump,
    physical_plan,
    session_options,
    write_files,
    write_tables,
)
from whenabouts import Settings
from whenabouts.jobs.decades import export_decades, read_decades
from whenabouts.plans import articles, dating, steps
from whenabouts.sources.dumps import resolve_shard_names
from whenabouts.sources.tables import read_dump
from whenabouts.sources.text_files import (
    BYTE_ORDER_MARK,
    TextDump,
    write_flat_dump_files,
)

TINY_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.files.openCostInBytes": "0",
}


def test_line_order_is_preserved_across_splits_parts_and_compressed_files(
    spark, tmp_path
):
    lines = [f"line {i}" for i in range(400)]
    root = tmp_path / "a folder"
    files = {
        "s/a": lines[:5],
        "s/a-1/part-99999": lines[5:20],
        "s/a-1/part-100000": lines[20:300],
        "s/b": [],
    }
    write_files(root, files | {"t/a": ["other"], "s/_SUCCESS": ["no data"]})
    (root / "s/c.gz").write_bytes(gzip.compress("\r\n".join(lines[300:]).encode()))

    with session_options(spark, TINY_SPLITS_CONF):
        indexed_rows = to_multiset(
            TextDump(spark, str(root)).index(["s", "t"]).select("shard", "pos", "line")
        )

    assert indexed_rows == to_multiset(
        [("t", 0, "other"), *(("s", pos, line) for pos, line in enumerate(lines))]
    )


@pytest.mark.parametrize("flat", [False, True])
def test_articles_span_files_and_splits_but_not_shards(spark, tmp_path, flat):
    files = {
        "part00/1": [f"{TITLE} Long, list", *["in 1500"] * 100],
        "part00/2": [*["in 1945"] * 101, "in 1500 in 1500"],
        "part00/3": ["== References ==", *["in 2016"] * 200, f"{TITLE} Last"],
        "part01/1": ["in 1066", f"{TITLE} Rome", "44 BC it was"],
    }
    separator = "-" if flat else "/"
    root = write_files(
        tmp_path / "dump",
        {name.replace("/", separator): lines for name, lines in files.items()},
    )

    with session_options(spark, TINY_SPLITS_CONF):
        export = export_decades(
            TextDump(spark, root, flat), str(tmp_path / "out"), ["part00", "part01"]
        )

    assert to_multiset(read_decades(export)) == to_multiset(
        [("part00", "Long  list", 1940), ("part01", "Rome", -50)]
    )


def test_line_ids_are_independent_of_splits_and_shard_selection(spark, tmp_path):
    dump = TextDump(
        spark, write_files(tmp_path, {"s/a": ["x" * 20] * 40, "t/a": ["y" * 20] * 40})
    )

    all_shards_df = dump.as_table(["s", "t"])
    with session_options(spark, TINY_SPLITS_CONF):
        single_shard_rows = to_multiset(dump.as_table(["t"]))

    assert to_multiset(all_shards_df.where("shard = 't'")) == single_shard_rows
    assert all_shards_df.select("line_id").distinct().count() == 80


def test_shard_selection(spark, tmp_path):
    root = write_files(
        tmp_path, {"s1/a": [], "shard=s2/a": [], "t/a": [], "_logs/a": []}
    )

    assert TextDump(spark, root).shards() == ["s1", "s2", "t"]
    assert TextDump(spark, root).shards(["s*", "s1"]) == ["s1", "s2"]
    with pytest.raises(ValueError, match="no shard matches u"):
        TextDump(spark, root).shards(["t", "u"])
    with pytest.raises(ValueError, match="plain prefixes"):
        TextDump(spark, root, flat=True).shards(["s*"])
    with pytest.raises(FileNotFoundError):
        TextDump(spark, f"{root}/missing").shards()


def test_max_shards_is_enforced_for_text_and_dataframe_dumps(spark, tmp_path):
    text_dump = TextDump(spark, write_files(tmp_path, {"s/a": [], "t/a": []}))
    for dump in (text_dump, make_dump(spark, {"s": [""], "t": [""]})):
        assert resolve_shard_names(dump, settings=Settings(max_shards=2)) == ["s", "t"]
        with pytest.raises(ValueError, match="max_shards"):
            resolve_shard_names(dump, settings=Settings(max_shards=1))


@pytest.mark.parametrize("partitions", [1, 2, 8])
def test_round_trips_preserve_leading_byte_order_mark(spark, tmp_path, partitions):
    bom = BYTE_ORDER_MARK
    files = {
        "s-1": [f"{TITLE} A", "in 1945"],
        "s-2": [f"{bom}{TITLE} B", "in 1066 in 1066"],
        "t-1": [f"{TITLE} {bom}Foo", "in 1500"],
        "u-1": [f"{bom * (1 + i % 2)}{i}" for i in range(40)],
    }
    lines = [
        (name[0], name, line)
        for name, file_lines in files.items()
        for line in file_lines
    ]
    triple_lines = [
        f"{bom * (i % 3)}{make_date_triple('A', f'19{i}0-01-01')}" for i in range(6)
    ]
    triples = [("mixed", line) for line in triple_lines] + [("marked", triple_lines[1])]
    dump_rows = [(i, *row) for i, row in enumerate(lines)]
    data_dir = write_tables(tmp_path, dump_lines=dump_rows * 2, infobox_triples=triples)
    options = {
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    with session_options(spark, options):
        indexed_rows = (
            articles.index_dump_lines(spark, data_dir).orderBy("shard", "pos").collect()
        )
        decades = to_multiset(dating.article_decades(spark, data_dir))
        flat_decades = to_multiset(dating.flat_dump_decades(spark, data_dir))
        scanned_triples = to_multiset(steps.scan_date_triples(spark, data_dir))

    assert [(row.shard, row.file_name, row.line) for row in indexed_rows] == lines
    assert (
        decades
        == flat_decades
        == to_multiset([("s", "A", 1060), ("t", f"{bom}Foo", 1500)])
    )
    assert scanned_triples == to_multiset((line,) for _, line in triples)


def test_flat_files_map_to_all_matching_prefixes_and_sort_without_extension(
    spark, tmp_path
):
    # If the extension were part of the sort key, "ab1.gz" would sort after "ab1-2".
    lines = [
        ("a", "ab1-2", "in 1500 in 1500"),
        ("ab", "ab1", f"{TITLE} X in 1100"),
        ("none", "ac", "in 1900 " * 3),
    ]
    lines += [("a", "Ab", "#REDIRECT")]
    data_dir = write_tables(
        tmp_path, dump_lines=[(i, *row) for i, row in enumerate(lines)]
    )

    write_flat_dump_files(
        read_dump(spark, data_dir), f"{tmp_path}/flat", col("file_name") == "ab1"
    )

    assert sorted(path.name for path in tmp_path.glob("flat/[!.]*")) == [
        "Ab",
        "ab1-2",
        "ab1.gz",
        "ac",
    ]
    assert (
        gzip.decompress((tmp_path / "flat/ab1.gz").read_bytes()).decode()
        == f"{TITLE} X in 1100\n"
    )
    assert to_multiset(dating.flat_dump_decades(spark, data_dir)) == to_multiset(
        [("a", "X in 1100", 1900), ("ab", "X in 1100", 1500)]
    )


def test_flat_export_matches_main_job_on_same_input(spark, sample, odd, tmp_path):
    prefix_reference = SqlReference(
        write_tables(tmp_path, dump_lines=odd.rows("prefix_lines"))
    )

    assert to_multiset(dating.flat_dump_decades(spark, odd.data_dir)) == to_multiset(
        prefix_reference.rows("article_decades")
    )
    assert to_multiset(dating.flat_dump_decades(spark, sample.data_dir)) == to_multiset(
        sample.rows("article_decades")
    )


def test_flat_scan_matches_prefixes_with_set_lookup(spark, tmp_path):
    root = write_files(tmp_path, {"s1": ["short"], "s12-0": ["both"], "s120": ["all"]})

    lines_df = TextDump(spark, root, flat=True).scan([f"s{i}" for i in range(200)])

    shards_by_line = {
        "short": ["s1"],
        "both": ["s1", "s12"],
        "all": ["s1", "s12", "s120"],
    }
    assert to_multiset(lines_df.select("shard", "line")) == to_multiset(
        (shard, line) for line in shards_by_line for shard in shards_by_line[line]
    )
    assert "INSET" in physical_plan(lines_df) and "lambda" not in physical_plan(
        lines_df
    )
