"""Word-based scoring matches reference naive Bayes, and shuffle size does not grow with the number of centuries."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import product

from tests.support import TITLE, make_dump, shuffled_bytes, table
from whenabouts.learning import centuries

WORDS = ["".join(letters) for letters in product("abcdefgh", repeat=2)]


def test_batched_scoring_matches_reference_naive_bayes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(centuries, "GROUP_WORDS", 500)
    rng = random.Random(0)
    texts = [rng.choices(WORDS[i % 5 * 8 :], k=rng.randrange(12)) for i in range(200)]
    dump_df = make_dump(
        spark,
        {
            "s": [
                line
                for i, text in enumerate(texts)
                for line in (f"{TITLE} P{i}", " ".join(text))
            ]
        },
    )
    labels_df = table(
        spark,
        [(f"P{i}", i % 5 * 100, 1) for i in range(150)],
        "title string, year bigint, n bigint",
    )

    result = sorted(
        centuries.fit_century_model(dump_df, labels_df, str(tmp_path)).collect()
    )

    smoothing = spark.read.parquet(f"{tmp_path}/model/centuries").first().smoothing
    training = [
        (row.truth_century, text)
        for row, text in zip(result[:150], texts, strict=False)
        if not row.held_out
    ]
    class_sizes = Counter(century for century, _ in training)
    freqs = Counter(word for _, text in training for word in text)
    class_freqs = {
        c: Counter(word for label, text in training if label == c for word in text)
        for c in class_sizes
    }

    def score(century, text):
        counts = (
            class_freqs[century][word] + smoothing * freqs[word] / freqs.total()
            for word in text
            if word in freqs
        )
        return math.log(class_sizes[century]) + sum(
            math.log(n / (class_freqs[century].total() + smoothing)) for n in counts
        )

    assert [row.predicted_century for row in result] == [
        max((score(c, text), c) for c in class_sizes)[1] for text in texts
    ]


def test_words_shared_by_all_centuries_add_little_shuffle_overhead(spark, tmp_path):
    articles_df = spark.range(2000).toDF("article_id")
    words_df = articles_df.selectExpr(
        "article_id", "explode(array('the', 'of', 'in')) AS word", "article_id + 1 AS n"
    )
    shuffle_totals = []
    for n_centuries in (2, 100):
        root = f"{tmp_path}/{n_centuries}"
        centuries_df = spark.range(n_centuries).selectExpr("100 * id AS century")
        centuries_df.selectExpr(
            "*", "1L AS articles", "9L AS words", "100D AS smoothing"
        ).write.parquet(f"{root}/model/centuries")
        weights = f"transform(sequence(0L, {n_centuries - 1}), no -> struct(100 * no AS century, no + 1D AS weight))"
        words_df.select("word").distinct().selectExpr(
            "word", f"{weights} AS weights"
        ).write.parquet(f"{root}/model/words")

        with shuffled_bytes(spark) as stage_bytes:
            predictions = centuries.predict_centuries(
                articles_df, words_df, root
            ).collect()

        assert {row.predicted_century for row in predictions} == {
            100 * (n_centuries - 1)
        }
        shuffle_totals.append(sum(stage_bytes))
    assert shuffle_totals[1] < 1.5 * shuffle_totals[0]
