"""Heuristic quality rules, run as a cascade that stops at the first rule to reject a document.

For independent filters the cheapest order is by rejection rate per cost (Hellerstein and
Stonebraker, 1993), so both are measured on a sample first. The order affects only the speed and
which rule is named, never whether a document is kept. Everything is a built-in expression.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    isnull,
    java_method,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from whenabouts.functions.arrays import let
from whenabouts.llm.frames import restore_columns, alias_passthrough_columns

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WORD_WITHOUT_LETTER = r"[\x20\x09-\x0D][^\x20\x09-\x0D\p{L}]++(?![^\x20\x09-\x0D])"
REPEAT_WINDOW = 8
SAMPLE_ROWS = 2000

Measures = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """``rejects`` builds a condition from the measures of ``text_measures``. Null does not reject."""

    name: str
    rejects: Callable[[Measures], Column]


@dataclass(frozen=True)
class RuleProfile:
    rule: Rule
    rejection_rate: float
    nanoseconds: float


BASE_RULES = (
    Rule("too_few_words", lambda m: m["n_words"] < 20),
    Rule("repeated_passages", lambda m: 100 * m["n_repeat_words"] > 30 * m["n_words"]),
)
# The limits follow Rae et al. (2021), without the rules that hold for English only.
STANDARD_RULES = (
    *BASE_RULES,
    Rule(
        "odd_word_length",
        lambda m: ~try_divide(m["word_chars"], m["n_words"]).between(3, 10),
    ),
    Rule("many_symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 30 * m["n_lines"]),
    Rule("few_letters", lambda m: 100 * m["n_letterless_words"] > 20 * m["n_words"]),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add ``kept`` and ``rejected_by``, the first rule of the cascade that rejects the text, or null.

    A measure is computed only when a rule that needs it is reached, unless it is named in
    ``report``: those are added as columns for every row. The order is chosen on about
    ``sample_rows`` rows. A null text is measured as an empty one, which has no words and fails the
    standard rules. Repeated rows are judged alike.
    A text is read whole, so a task needs memory for some dozens of times its size; 10 MB are tested.
    """
    rows = alias_passthrough_columns(documents, "text")
    measured, measures = _with_reported_measures(rows, report)
    cascade = [
        profile.rule for profile in profile_rules(rows, rules, report, sample_rows)
    ]
    verdicts = (when(rule.rejects(measures), rule.name) for rule in cascade)
    judged = measured.withColumn(
        "rejected_by", coalesce(*verdicts, lit(None).cast("string"))
    )
    return restore_columns(
        judged.withColumn("kept", isnull("rejected_by")),
        documents,
        *report,
        "kept",
        "rejected_by",
    )


def profile_rules(
    documents: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleProfile]:
    """Measure the rules on a sample, and order them by rejections per cost. Ties keep their order."""
    if not rules:
        return []
    texts = documents.select("text")
    sample, measures = _with_reported_measures(
        texts.sample(min(1.0, sample_rows / max(1, texts.count())), seed=0), report
    )
    # The elements of an array are evaluated in order, so the clock is read just around the rule.
    clock = java_method(lit("java.lang.System"), lit("nanoTime")).cast("bigint")
    names = [f"trial_{number}" for number in range(len(rules))]
    trials = sample.select(
        *(array(clock, rule.rejects(measures).cast("bigint"), clock) for rule in rules)
    )
    means = trials.toDF(*names).select(
        *(
            expr(f"array(avg(coalesce({name}[1], 0)), avg({name}[2] - {name}[0]))")
            for name in names
        )
    )
    profiles = [
        RuleProfile(rule, rate or 0.0, cost or 1.0)
        for rule, (rate, cost) in zip(rules, means.first(), strict=True)
    ]
    return sorted(
        profiles, key=lambda profile: -profile.rejection_rate / profile.nanoseconds
    )


def text_measures(text: Column, words: Column | None = None) -> dict[str, Column]:
    """What rules can look at: the ``text`` itself, never null, and counts over it.

    Words are separated by ASCII white space, and ``word_chars`` counts their code points. Lines
    count only if they hold a word, and ``n_dup_lines`` are those equal to an earlier one.
    ``n_repeat_words`` lie in a run of eight words that the text has more than once.
    """
    text = coalesce(text, lit(""))
    words = _split_words(text) if words is None else words
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_lines": size(lines),
        "n_dup_lines": let(
            lines, lambda found: size(found) - size(array_distinct(found))
        ),
        "n_repeat_words": let(words, _count_repeated_words),
        "n_letterless_words": regexp_count(
            concat(lit(" "), text), lit(WORD_WITHOUT_LETTER)
        ),
    }
    return {"text": text} | {
        name: count.cast("bigint") for name, count in counts.items()
    }


def _split_words(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def _with_reported_measures(
    rows: DataFrame, report: Sequence[str]
) -> tuple[DataFrame, Measures]:
    """Compute the reported measures as columns, from one split into words, and let the rules read those."""
    text = col("text")
    eager = text_measures(text, col("words"))
    measured = rows.withColumn("words", _split_words(text)).withColumns(
        {name: eager[name] for name in report}
    )
    return measured, text_measures(text) | {name: col(name) for name in report}


def _count_repeated_words(words: Column) -> Column:
    """Hashes show cheaply that most texts repeat nothing. The others are counted from their words."""
    n_windows = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(1), n_windows)

    def distinct_hashes(hashes: Column) -> Column:
        return size(
            array_distinct(
                transform(
                    starts, lambda at: xxhash64(F.slice(hashes, at, REPEAT_WINDOW))
                )
            )
        )

    def window(at: Column) -> Column:
        return struct(
            concat_ws(" ", F.slice(words, at, REPEAT_WINDOW)).alias("text"),
            at.alias("start"),
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(each: Column, at: Column) -> Column:
            return each["text"].isin(
                get(ordered, at - 1)["text"], get(ordered, at + 1)["text"]
            )

        return sort_array(F.filter(ordered, has_twin)["start"])

    def covered(rising: Column) -> Column:
        # ``least`` skips the null before the first start.
        steps = transform(
            rising,
            lambda start, at: least(start - get(rising, at - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(steps, lit(0), lambda total, step: total + step)

    return (
        when(n_windows < 2, 0)
        .when(
            let(transform(words, lambda word: xxhash64(word)), distinct_hashes)
            == n_windows,
            0,
        )
        .otherwise(
            let(let(sort_array(transform(starts, window)), repeated_starts), covered)
        )
    )
