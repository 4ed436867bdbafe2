"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

Row = tuple[int | None, str | None]

SYLLABLES = "ka lo mi tu ré sha ñe vo 東 xi ße pa Ri Do".split()
# Column names that the operators use for intermediate results.
INTERNAL_COLUMN_NAMES = (
    "block",
    "group",
    "Source",
    "bucket",
    "words",
    "found",
    "_0",
    "_1",
    "a.b",
    "features",
    "count",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_text(rng: random.Random, n_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ".\n", "\t ", "\r\n"]) for word in words
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_edge_case_corpus(seed: int = 0) -> list[Row]:
    """Build rows with exact and near duplicates, shared passages, periodic, long, blank and null texts, and duplicate and null IDs."""
    rng = random.Random(seed)
    base_text = random_text(rng, 120)
    passage = random_text(rng, 30)
    long_text = random_text(rng, 6000)
    texts = [random_text(rng, rng.randint(1, 150)) for _ in range(40)]
    texts += [base_text] * 12 + [
        apply_random_edits(rng, base_text, rng.randint(1, 6)) for _ in range(40)
    ]
    texts += [
        random_text(rng, rng.randint(0, 30))
        + passage
        + random_text(rng, rng.randint(0, 30))
        for _ in range(40)
    ]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 20),
        passage * 3,
        base_text.upper(),
        " ".join(split_words(base_text)),
    ]
    texts += [
        "a" * 700,
        "a" * 60,
        "ab " * 300,
        "ab " * 21,
        "é" * 40 + "x",
        "è" + "é" * 30 + "ê",
    ]
    texts += [
        None,
        None,
        "",
        "",
        " \n\t",
        "one",
        "ONE",
        "one two",
        "one\x00two",
        "\u00a0",
        "\ufeffmark",
    ]
    ids = rng.sample(range(-50, 10**4), len(texts))
    rows: list[Row] = [*zip(ids, texts, strict=True), (2**62, base_text)]
    return [
        *rows,
        rows[0],
        rows[45],
        (ids[1], passage),
        (None, base_text),
        (None, random_text(rng, 60)),
    ]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns whose names collide with the internal columns and with ``output_columns``."""
    return df.select(
        "*",
        *(lit(name).alias(name) for name in (*INTERNAL_COLUMN_NAMES, *output_columns)),
    )


def assert_extra_columns_preserved(
    result: DataFrame, leading_columns: Sequence[str], added_columns: Sequence[str]
) -> None:
    assert result.columns == [*leading_columns, *INTERNAL_COLUMN_NAMES, *added_columns]
    rows = result.collect()
    assert rows and all(
        row[len(leading_columns) : len(leading_columns) + len(INTERNAL_COLUMN_NAMES)]
        == INTERNAL_COLUMN_NAMES
        for row in rows
    )


def mask_to_spans(mask: Sequence[bool]) -> tuple[tuple[int, int], ...]:
    return tuple(match.span() for match in re.finditer(b"\x01+", bytes(mask)))
