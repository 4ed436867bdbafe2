"""Matching rules take precedence, and the tree model generalises to unseen URLs. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import crc32, lit

from tests.llm.corpora import (
    assert_extra_columns_preserved,
    lower_ascii,
    with_conflicting_columns,
)
from tests.support import to_multiset, table
from whenabouts.llm.queries import URL_RULES
from whenabouts.llm.url_filter import (
    UrlRule,
    apply_rules,
    best_threshold,
    classify_urls,
    lexical_features,
    train_url_model,
)

LABELLED_URLS_SCHEMA = "url string, verdict string"
CASES = [
    ("https://Shop.COM/Cart?x=/en/", "shop.com", "/Cart", "com/", "allow"),
    ("http://example.com/en/1#top", "example.com", "/en/1", "example.com/en/", "block"),
    (
        "http://a.b.example.com/en/",
        "a.b.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    (
        "http://m.www.example.com/en/1",
        "m.www.example.com",
        "/en/1",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/1", "notexample.com", "/en/1", "com/", "allow"),
    ("http://example.com/EN/1", "example.com", "/EN/1", "com/", "allow"),
    ("x://net/fr/://com/", "net", "/fr/://com/", "net/fr/", "block"),
    ("http://É.net/es", "É.net", "/es", None, None),
    ("http://a.com?q=/", "a.com", "", None, None),
    ("http://a.com:80/", "a.com:80", "/", None, None),
    ("http://a.org/" + "x\n" * 20_000, "a.org", "/" + "x\n" * 20_000, None, None),
    ("example.com/en/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
    (None, "", "", None, None),
]


def reference_rule_match(url: str | None) -> tuple:
    """Return the URL's host and path, plus the longest matching rule and its verdict."""
    host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = lower_ascii(host), slash + rest
    matches = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    candidates = [(rule.host + rule.path, rule.verdict) for rule in matches]
    return (
        host,
        path,
        *max(candidates, key=lambda candidate: len(candidate[0]), default=(None, None)),
    )


def make_labelled_urls(seed: int, count: int) -> list[tuple[str, str]]:
    """Generate labelled URLs. Random hex host names, long parameter lists and the ``.bad`` TLD are blocked."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        kind = rng.choice(["plain"] * 3 + ["generated", "parameters", "suffix"])
        name = (
            f"{rng.getrandbits(48):x}"
            if kind == "generated"
            else "".join(rng.choices(["na", "lo", "ter"], k=5))
        )
        query = "&".join(
            f"p{n}=1"
            for n in range(
                rng.randint(4, 7) if kind == "parameters" else rng.randint(0, 2)
            )
        )
        suffix = "bad" if kind == "suffix" else rng.choice(["one", "two"])
        rows.append(
            (
                f"https://{name}.{suffix}/{rng.randrange(999)}?{query}",
                "allow" if kind == "plain" else "block",
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark):
    return train_url_model(
        table(
            spark,
            [*make_labelled_urls(0, 900), (None, "block"), ("x", None)],
            LABELLED_URLS_SCHEMA,
        ),
        600,
    )


def test_applies_longest_matching_rule(spark):
    assert to_multiset(
        apply_rules(table(spark, [case[:1] for case in CASES], "url string"), URL_RULES)
    ) == to_multiset(CASES)


@pytest.mark.parametrize("direction", [1, -1])
def test_rule_length_ties_prefer_longer_host_then_block(spark, direction):
    rules = [
        UrlRule("allow", "a.org"),
        UrlRule("block", "org", "/x/"),
        UrlRule("allow", "eu"),
        UrlRule("block", "eu"),
    ]
    urls_df = table(spark, [("http://a.org/x/",), ("http://b.eu/",)], "url string")

    result_df = apply_rules(urls_df, rules[::direction])

    assert to_multiset(result_df.select("rule", "verdict")) == to_multiset(
        [("a.org/", "allow"), ("eu/", "block")]
    )


def test_best_threshold_maximises_accuracy_closest_to_default():
    probabilities = np.array([0.1, 0.6, 0.7, 0.9])

    assert best_threshold(probabilities, np.array([0, 1, 1, 1])) == (0.5, 1.0)
    assert best_threshold(probabilities, np.array([0, 0, 0, 1])) == (0.8, 1.0)
    assert best_threshold(probabilities, np.array([1, 1, 0, 1])) == (0.05, 0.75)


def test_model_reproduces_rule_verdicts_on_held_out_pages(spark, sample_dir):
    pages_df = spark.read.parquet(f"{sample_dir}/../sf0.1/pages.parquet").select("url")
    labelled_df = apply_rules(pages_df, URL_RULES).dropna()
    is_test = crc32("url") % 4 == 0

    url_model = train_url_model(labelled_df.where(~is_test))

    predictions = classify_urls(
        labelled_df.where(is_test).withColumnRenamed("verdict", "truth"), [], url_model
    ).collect()
    assert (
        len(predictions) > 200
        and np.mean([row.verdict == row.truth for row in predictions]) >= 0.98
    )
    assert url_model.held_out_accuracy >= 0.98


def test_lexical_features_match_known_values(spark):
    features = lexical_features(lit("x://aa11/b/c?d=1&e#f&g"), lit("aa11"), lit("/b/c"))

    row = spark.range(1).withColumns(features).first()

    assert (row.length, row.path_depth, row.n_parameters, row.query_length) == (
        22,
        2,
        2,
        5,
    )
    assert (row.host_digit_ratio, row.host_entropy) == (0.5, 1.0)


def test_model_accuracy_on_held_out_urls(spark, model):
    predictions = classify_urls(
        table(spark, make_labelled_urls(1, 400), "url string, truth string"), [], model
    ).collect()

    assert sum(row.verdict == row.truth for row in predictions) >= 0.97 * 400


def test_every_url_is_classified_and_rules_override_model(spark, model):
    predictions = classify_urls(
        table(spark, [case[:1] for case in CASES], "url string"), URL_RULES, model
    ).collect()

    rule_verdicts = {url: verdict for url, *_, verdict in CASES}
    assert len(predictions) == len(CASES)
    for row in predictions:
        assert row.verdict == (
            rule_verdicts[row.url]
            or ("block" if row.block_probability > model.threshold else "allow")
        )


@pytest.mark.parametrize(
    ("examples", "verdict"), [([], "allow"), ([("http://a.b/", "block")], "block")]
)
def test_model_is_constant_with_fewer_than_two_classes(spark, examples, verdict):
    constant_model = train_url_model(table(spark, examples, LABELLED_URLS_SCHEMA))

    assert (
        classify_urls(
            table(spark, [("http://c.d/",)], "url string"), [], constant_model
        )
        .first()
        .verdict
        == verdict
    )


def test_handles_empty_input_and_conflicting_columns(spark, model):
    conflicting_df = with_conflicting_columns(
        table(spark, [("http://a.com/",)], "url string"), "host", "verdict"
    )

    assert classify_urls(table(spark, [], "url string"), URL_RULES, model).count() == 0
    added_columns = ["host", "path", "rule", "verdict", "block_probability"]
    assert_extra_columns_preserved(
        classify_urls(conflicting_df, URL_RULES, model), ["url"], added_columns
    )
