"""Tests for outputs derived from a dump: infobox labels, inferred triples and dumps partitioned by century."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col

from tests.support import (
    FILLER,
    TITLE,
    to_multiset,
    make_dump,
    physical_plan,
    session_options,
    make_triples,
    write_files,
)
from whenabouts import DEFAULTS, cli
from whenabouts.jobs.centuries import read_centuries, split_by_century
from whenabouts.jobs.inferred import export_inferred, read_inferred, triple_export
from whenabouts.jobs.labelled import read_labelled, store_labelled
from whenabouts.jobs.truth import read_truth_years, store_truth, truth_store
from whenabouts.operators import articles
from whenabouts.operators.dating import date_articles_from_lines, dated_articles
from whenabouts.operators.infoboxes import (
    field_year,
    infobox_lines,
    infobox_years,
    without_infobox_mentions,
)
from whenabouts.operators.truth import count_truth
from whenabouts.sources.text_files import TextDump, read_triple_files

DATE_FIELD_CASES = {
    "| date = 3 April 44 BCE": -44,
    "  |date=1 May 1945.": 1945,
    "| date = 44 BC to 0014": 14,
    "| date = 44  BC": 44,
    "| date = 1945, no. 12345": None,
    "| date = unknown": None,
    "| Date = 1945": None,
    "| birth_date = 1945": None,
    "\t| date = 1945": None,
}
INFOBOX_LINES = [
    *(
        f"{TITLE} Two",
        "}}",
        "| date = 1",
        "{{Infobox in 1800",
        "| date = 1945",
        "{{Infobox",
        "}} in 1800",
        "in 1941",
    ),
    *("}}", "{{Infobox", "| date = 44 BC", "}}"),
    *(f"{TITLE} Unclosed", "{{Infobox", "| date = in 1500"),
    *(
        f"{TITLE} Closed too late",
        "}}",
        "{{Infobox",
        "| date = 1600",
        "}}",
        "== References ==",
        "}}",
    ),
    *(f"{TITLE} Redirect", "{{Infobox", "| date = 1700", "#REDIRECT", "}}"),
]
DATED_ARTICLES = [
    [f"{TITLE} Ides, the", "44 BC he fell", "", FILLER, ""],
    [f"{TITLE} List", *(f"{i} in 1901" for i in range(300))],
    [f"{TITLE} War", "\ufeffin 1945"],
    [f"{TITLE} War", "\ufeffin 1945"],
    [f"{TITLE} 40% Ré+*~", "10000 BC or so"],
]
OTHER_LINES = [
    "x",
    "== References ==",
    "in 2001",
    f"{TITLE} Undated",
    f"{TITLE} Away in 1901",
    "#REDIRECT",
]
LINES = [line for article in DATED_ARTICLES for line in article] + OTHER_LINES


def test_field_year_parses_last_number_in_date_field(spark):
    lines_df = make_dump(spark, {"s": DATE_FIELD_CASES})

    assert (
        dict(lines_df.select("line", field_year(col("line"))).collect())
        == DATE_FIELD_CASES
    )


@pytest.mark.parametrize("id_step", [1, 2**16])
def test_extracts_years_and_drops_mentions_only_for_closed_infoboxes(spark, id_step):
    lines_df = infobox_lines(make_dump(spark, {"s": INFOBOX_LINES}, id_step))

    assert to_multiset(infobox_years(lines_df).select("title", "year")) == to_multiset(
        [("Two", 1945), ("Two", -44)]
    )
    centres_df = date_articles_from_lines(without_infobox_mentions(lines_df)).select(
        "title", "centre"
    )
    assert dict(centres_df.collect()) == {
        "Two": 1941,
        "Unclosed": 1500,
        "Closed too late": None,
    }


def test_infobox_ground_truth_excludes_pages_from_inferred_triples(spark, tmp_path):
    dump_dir = write_files(tmp_path / "dump", {"s/1": INFOBOX_LINES})
    truth_dir = f"{tmp_path}/truth"
    output_dir = f"{tmp_path}/out"

    cli.main(["infoboxes", "--dump", dump_dir, "--output", truth_dir])
    cli.main(
        [
            "inferred",
            "--dump",
            dump_dir,
            "--truth",
            truth_dir,
            "--predicate",
            "<x:guess>",
            "--output",
            output_dir,
        ]
    )

    assert to_multiset(read_truth_years(truth_store(spark, truth_dir))) == to_multiset(
        [("Two", [-44, 1945])]
    )
    expected_line = '<http://kb.example/resource/Unclosed> <x:guess> "1500"^^<http://kb.example/type/year> .'
    assert to_multiset(read_inferred(triple_export(spark, output_dir))) == to_multiset(
        [("Unclosed", 1500, expected_line)]
    )


def test_inferred_export_overwrites_previous_output_and_adds_no_ground_truth(
    spark, tmp_path
):
    dump_df = make_dump(spark, {"s": LINES})
    export_inferred(dump_df, count_truth(make_triples(spark, [])), str(tmp_path))

    truth_df = count_truth(
        make_triples(spark, [("%57ar", "1945-05-08"), ("List", "1901-01-01")])
    )
    export = export_inferred(dump_df, truth_df, str(tmp_path))

    written_df = read_triple_files(spark, str(tmp_path))
    assert to_multiset(read_inferred(export).drop("line")) == to_multiset(
        [("Ides,_the", -44), ("40%_Ré+*~", -10_000)]
    )
    title_years = [
        re.search(r'resource/(.*?)>.*"(.*)"', row.line).groups()
        for row in written_df.collect()
    ]
    assert sorted(title_years) == [
        ("40%25_R%C3%A9%2B%2A~", "-10000"),
        ("Ides%2C_the", "-0044"),
    ]
    assert count_truth(written_df).isEmpty()
    with pytest.raises(ValueError, match="predicate"):
        export_inferred(dump_df, truth_df, str(tmp_path), DEFAULTS.date_predicate)


def test_split_by_century_preserves_whole_articles_and_dates(spark, tmp_path):
    dump_df = make_dump(spark, {"s": LINES}, id_step=2**12).repartition(4)
    small_files_conf = {
        "spark.sql.files.maxRecordsPerFile": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }

    with session_options(spark, small_files_conf):
        dumps = split_by_century(dump_df, str(tmp_path))

    expected = zip([-100, 1900, 1900, 1900, None], DATED_ARTICLES, strict=True)
    assert to_multiset(read_centuries(dumps).drop("title")) == to_multiset(expected)
    file_texts = [
        path.read_text(encoding="utf-8") for path in tmp_path.glob("shard=*/part-*")
    ]
    assert all(
        any("".join(f"{line}\n" for line in lines) in text for text in file_texts)
        for lines in DATED_ARTICLES
    )
    assert len(list(tmp_path.glob("shard=1900/part-*"))) > 1
    before_df, after_df = (
        dated_articles(df).select("title", "centre")
        for df in (dump_df, dumps.as_table(dumps.shards()))
    )
    assert to_multiset(before_df) == to_multiset(after_df)


def test_split_by_century_overwrites_previous_output(spark, tmp_path):
    output_dir = f"{tmp_path}/out"
    split_by_century(make_dump(spark, {"s": LINES}), output_dir)
    lines = [f"{TITLE} Peace", "in 1918, in 1918 and 5 BC too"]

    cli.main(
        [
            "centuries",
            "--dump",
            write_files(tmp_path / "dump", {"s/1": lines}),
            "--ratio",
            "60",
            "--output",
            output_dir,
        ]
    )

    assert to_multiset(read_centuries(TextDump(spark, output_dir))) == to_multiset(
        [(1900, "Peace", lines)]
    )
    assert read_centuries(split_by_century(make_dump(spark, {}), output_dir)).isEmpty()
    assert read_centuries(
        split_by_century(make_dump(spark, {}), f"{tmp_path}/new")
    ).isEmpty()


@pytest.mark.parametrize("few_lines", [articles.FEW_LINES, 0])
def test_labelling_does_not_shuffle_unlabelled_article_text(
    spark, tmp_path, monkeypatch, few_lines
):
    dump_df = make_dump(spark, {"s": LINES})
    truth = store_truth(
        make_triples(spark, [("War", "1945-05-08")]), f"{tmp_path}/truth"
    )
    original_join = articles.skewed_join
    text_joins = []

    def spy_join(facts, lookup, on):
        if on == "line_id":
            text_joins.append(
                (facts.count(), physical_plan(original_join(facts, lookup, on)))
            )
        return original_join(facts, lookup, on)

    monkeypatch.setattr(articles, "skewed_join", spy_join)
    monkeypatch.setattr(articles, "FEW_LINES", few_lines)
    labelled = store_labelled(dump_df.union(dump_df), truth, f"{tmp_path}/labelled")

    assert to_multiset(read_labelled(labelled).select("lines")) == to_multiset(
        [(DATED_ARTICLES[2],), (DATED_ARTICLES[3],)]
    )
    ((n_lines, plan),) = text_joins
    assert ") Exchange" not in plan if few_lines else n_lines == 8
