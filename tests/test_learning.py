"""Tests that check model outputs against held-out labels, brute-force references and invariants."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import product
from string import ascii_lowercase

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from tests.support import TITLE, to_multiset, make_dump, table
from whenabouts.learning import confidence, neighbours
from whenabouts.learning.centuries import fit_century_model
from whenabouts.learning.neighbours import EXACT, TimelineIndex, find_nearest_timelines
from whenabouts.learning.topics import topic_weights
from whenabouts.operators.dating import articles_with_era
from whenabouts.operators.truth import count_truth
from whenabouts.plans import learning
from whenabouts.sources.tables import read_dump, read_triples

TRUTH_COUNTS_SCHEMA = "title string, year bigint, n bigint"


def is_held_out(title: str) -> bool:
    return zlib.crc32(title.encode()) % 5 == 0


def area_under_roc(labels, scores) -> float:
    labels = np.array(labels)
    scores = np.array(scores)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def to_dense_matrix(entries) -> tuple[dict, np.ndarray]:
    """Return a key-to-row-index mapping and a dense matrix built from ``(row key, column key, value)`` entries."""
    row_index, column_index = (
        {key: i for i, key in enumerate(sorted({entry[axis] for entry in entries}))}
        for axis in (0, 1)
    )
    matrix = np.zeros((len(row_index), len(column_index)))
    for row_key, column_key, value in entries:
        matrix[row_index[row_key], column_index[column_key]] += value
    return row_index, matrix


def expected_labels(sample, label_col):
    labels = dict(sample.rows("computed_vs_truth", f"article_id, {label_col}"))
    articles = sample.rows("dated_articles", "article_id, title")
    return to_multiset(
        (article_id, is_held_out(title), labels.get(article_id))
        for article_id, title in articles
    )


def test_era_on_held_out_titles(spark, sample):
    result = learning.predict_era(spark, sample.data_dir).collect()

    assert to_multiset(row[:3] for row in result) == expected_labels(sample, "is_bc")
    assert all(
        row.predicted_era == ("BC" if row.bc_probability >= 0.5 else "AD")
        for row in result
    )
    labels_and_scores = [
        (row.is_bc, row.bc_probability)
        for row in result
        if row.held_out and row.is_bc is not None
    ]
    assert area_under_roc(*zip(*labels_and_scores, strict=True)) >= 0.75


def test_hit_probability_on_held_out_titles(spark, sample):
    result = learning.predict_hit_probability(spark, sample.data_dir).collect()

    assert to_multiset(row[:3] for row in result) == expected_labels(sample, "hit")
    hits, probabilities = zip(
        *(row[2:] for row in result if row.held_out and row.hit is not None),
        strict=True,
    )
    assert area_under_roc(hits, probabilities) >= 0.65
    assert np.mean(probabilities) == pytest.approx(np.mean(hits), abs=0.12)


def test_held_out_labels_affect_report_but_not_predictions(spark, odd, tmp_path):
    truth_df = count_truth(read_triples(spark, odd.data_dir))
    features_df = confidence.build_article_features(
        read_dump(spark, odd.data_dir), truth_df
    )
    flipped_df = features_df.withColumn("is_bc", col("is_bc") != col("held_out"))

    scores = [
        dict(
            confidence.fit_era_model(labelled_df, f"{tmp_path}/{name}")
            .select("article_id", "probability")
            .collect()
        )
        for name, labelled_df in (("true", features_df), ("flipped", flipped_df))
    ]

    assert scores[0] == pytest.approx(scores[1], abs=1e-9)
    report, flipped_report = (
        spark.read.parquet(f"{tmp_path}/{name}/report").first()
        for name in ("true", "flipped")
    )
    assert (report.accuracy, report.vote_accuracy) == pytest.approx(
        (1 - flipped_report.accuracy, 1 - flipped_report.vote_accuracy)
    )


def test_century_model_outperforms_majority_class_baseline(spark, sample):
    truth = dict(
        sample.rows(
            "build_labelled", "article_id, floor(truth_years[1] / 100)::BIGINT * 100"
        )
    )

    result = learning.predict_century_from_words(spark, sample.data_dir).collect()

    assert to_multiset(row[:3] for row in result) == to_multiset(
        (article_id, is_held_out(title), truth.get(article_id))
        for article_id, title in sample.rows("clean_articles", "article_id, title")
    )
    train_label_counts = Counter(
        row.truth_century
        for row in result
        if row.article_id in truth and not row.held_out
    )
    majority_class = train_label_counts.most_common(1)[0][0]
    held_out_rows = [row for row in result if row.article_id in truth and row.held_out]
    assert {row.predicted_century for row in result} <= set(train_label_counts)
    accuracy = np.mean(
        [row.truth_century == row.predicted_century for row in held_out_rows]
    )
    assert (
        accuracy
        >= np.mean([row.truth_century == majority_class for row in held_out_rows])
        + 0.05
    )


def test_century_model_predicts_majority_class_for_missing_or_unseen_words(
    spark, tmp_path
):
    titles = [f"Page{i}" for i in range(40)]
    train_a, train_b, train_c, no_words_title, *_ = (
        title for title in titles if not is_held_out(title)
    )
    held_out_title = next(filter(is_held_out, titles))
    texts = {
        train_a: "tank",
        train_b: "tank",
        train_c: "legion",
        no_words_title: "1945",
        held_out_title: "abbey",
    }
    dump_df = make_dump(
        spark,
        {
            "s": [
                line
                for title, text in texts.items()
                for line in (f"{TITLE} {title}", text)
            ]
        },
    )
    truth_df = table(
        spark,
        [
            (train_a, 1945, 1),
            (train_b, 1900, 1),
            (train_c, -44, 1),
            (held_out_title, 1200, 1),
        ],
        TRUTH_COUNTS_SCHEMA,
    )

    result = (
        fit_century_model(dump_df, truth_df, str(tmp_path))
        .orderBy("article_id")
        .collect()
    )

    assert [row.predicted_century for row in result[3:]] == [1900, 1900]


def test_held_out_labels_do_not_leak_into_century_predictions(spark, odd, tmp_path):
    dump_df = read_dump(spark, odd.data_dir)
    truth_df = count_truth(read_triples(spark, odd.data_dir))
    corrupted_truth_df = truth_df.withColumn(
        "year", expr("IF(crc32(title) % 5 = 0, 7777, year)")
    )

    result_df, corrupted_result_df = (
        fit_century_model(dump_df, df, f"{tmp_path}/{i}")
        for i, df in enumerate((truth_df, corrupted_truth_df))
    )

    assert to_multiset(result_df) != to_multiset(corrupted_result_df)
    assert to_multiset(result_df.drop("truth_century")) == to_multiset(
        corrupted_result_df.drop("truth_century")
    )


def test_pattern_weights_reproduce_reported_scores_and_are_no_worse_than_baselines(
    spark, odd
):
    labelled = {
        article_id: fields
        for article_id, *fields in odd.rows(
            "build_labelled", "article_id, title, truth_years"
        )
    }
    mentions = defaultdict(list)
    for article_id, *mention in odd.rows(
        "usable_mentions", "article_id, pattern_no, signed_year"
    ):
        mentions[article_id].append(mention)

    def count_hits(weights):
        hits_by_split = Counter()
        for article_id in labelled.keys() & mentions.keys():
            title, true_years = labelled[article_id]
            scores = Counter()
            for pattern_no, year in mentions[article_id]:
                scores.update(
                    {
                        year + offset: weights[pattern_no] * 60 // (abs(offset) + 1)
                        for offset in range(-5, 6)
                    }
                )
            max_score = max(scores.values())
            peak_years = [year for year, score in scores.items() if score == max_score]
            hits_by_split[is_held_out(title)] += any(
                abs(year - sum(peak_years) // len(peak_years)) <= 5
                for year in true_years
            )
        return hits_by_split[False], hits_by_split[True]

    result = learning.fit_pattern_weights(spark, odd.data_dir).collect()

    weights = {row.pattern_no: row.weight for row in result}
    assert sorted(weights) == list(range(1, 12)) and all(
        1 <= weight <= 100 for weight in weights.values()
    )
    uniform_weights = dict.fromkeys(weights, 100)
    assert {row[2:] for row in result} == {
        (*count_hits(uniform_weights), *count_hits(weights))
    }
    assert result[0].train_correct >= max(
        count_hits(uniform_weights)[0],
        *(count_hits(uniform_weights | {pattern_no: 1})[0] for pattern_no in weights),
    )


def from_reach_one(spark, data_dir):
    return find_nearest_timelines(
        articles_with_era(read_dump(spark, data_dir)), radius=5, reach=1
    )


@pytest.mark.parametrize(
    ("tables", "search"),
    [("sample", learning.similar_timelines), ("odd", from_reach_one)],
)
def test_similar_timelines_meet_approximation_guarantee(spark, request, tables, search):
    definitions = request.getfixturevalue(tables)

    assert_approximation_guarantee(
        search(spark, definitions.data_dir), definitions.rows("score_years")
    )


@pytest.mark.parametrize(("tables", "steps_per_pass"), [("sample", 8), ("odd", 2)])
def test_exact_search_matches_brute_force(
    spark, request, monkeypatch, tables, steps_per_pass
):
    monkeypatch.setattr(neighbours, "STEPS_PER_PASS", steps_per_pass)
    # With page sizes this small the heuristics find almost no neighbours, so the search must rely on the bound.
    monkeypatch.setattr(neighbours, "ORDERING_PAGE", 2)
    monkeypatch.setattr(neighbours, "LIST_PAGE", 7)
    definitions = request.getfixturevalue(tables)

    result_df = find_nearest_timelines(
        articles_with_era(read_dump(spark, definitions.data_dir)),
        5,
        reach=3,
        guarantee=EXACT,
    )

    assert_approximation_guarantee(
        result_df, definitions.rows("score_years"), guarantee=1
    )


def test_neighbour_search_scales_linearly_with_skewed_year(spark):
    rng, pairs_scored = np.random.default_rng(0), []
    for size in (600, 2400):
        random_years = (
            rng.integers(1700, 2000, rng.integers(i % 3 > 0, 4)).tolist()
            for i in range(size)
        )
        year_counts = [
            Counter([1945] * 3 * (i % 3 == 0) + years)
            for i, years in enumerate(random_years)
        ]
        schema = "article_id bigint, era string, year_counts array<struct<year: bigint, n: bigint>>"
        index = TimelineIndex(
            table(
                spark,
                [
                    (i, "AD", sorted(counts.items()))
                    for i, counts in enumerate(year_counts)
                ],
                schema,
            ),
            5,
            5,
        )
        mentions = [
            (i, year)
            for i, counts in enumerate(year_counts)
            for year in counts.elements()
        ]
        scores = [
            (i, year + offset, 1 / (abs(offset) + 1))
            for i, year in mentions
            for offset in range(-5, 6)
        ]

        assert_approximation_guarantee(index.nearest(reach=2), scores)
        pairs_scored.append(index.pairs_scored)

    assert pairs_scored[1] < 6 * pairs_scored[0]


def assert_approximation_guarantee(result_df, scores, guarantee=0.9):
    row_index, timelines = to_dense_matrix(scores)
    timelines /= np.linalg.norm(timelines, axis=1, keepdims=True)
    similarity_matrix = timelines @ timelines.T
    np.fill_diagonal(similarity_matrix, 0)

    neighbours_by_article = defaultdict(list)
    for row in result_df.collect():
        neighbours_by_article[row_index[row.article_id]].append(
            (row.place, row_index[row.neighbour_id], row.similarity)
        )

    exact_top_k = -np.sort(-similarity_matrix)[:, :5]
    actual_top_k = np.zeros((len(row_index), 5))
    for article_index, entries in neighbours_by_article.items():
        ranks, neighbour_indices, similarities = zip(*sorted(entries), strict=True)
        assert ranks == (1, 2, 3, 4, 5)[: len(set(neighbour_indices))]
        assert (
            list(similarities) == sorted(similarities, reverse=True)
            and similarities[-1] > 0
        )
        assert np.allclose(
            similarities,
            similarity_matrix[article_index, list(neighbour_indices)],
            rtol=1e-9,
            atol=0,
        )
        actual_top_k[article_index, : len(ranks)] = similarities
    assert (actual_top_k >= guarantee * exact_top_k - 1e-9).all()
    recall = np.mean((actual_top_k >= exact_top_k[:, -1:] - 1e-9)[exact_top_k > 0])
    assert recall >= guarantee


def test_clusters_converge_and_are_no_worse_than_dominant_century_baseline(spark, odd):
    mentions = odd.rows("usable_mentions", "article_id, signed_year")
    row_index, counts = to_dense_matrix(
        [(article_id, year // 100, 1) for article_id, year in mentions]
    )
    features = counts / counts.sum(axis=1, keepdims=True)

    def compute_centroid_distances(labels):
        cluster_ids, assigned_indices = np.unique(labels, return_inverse=True)
        centroids = [
            features[labels == cluster_id].mean(axis=0) for cluster_id in cluster_ids
        ]
        distances = np.stack(
            [((features - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
        )
        return distances[np.arange(len(features)), assigned_indices], distances.min(
            axis=1
        )

    result = sorted(learning.cluster_timelines(spark, odd.data_dir).collect())

    assert [row.article_id for row in result] == list(row_index)
    labels = np.array([row.cluster_id for row in result])
    assigned_distances, nearest_distances = compute_centroid_distances(labels)
    assert set(labels) <= set(range(12))
    assert [row.distance for row in result] == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert np.mean(assigned_distances <= nearest_distances + 1e-9) >= 0.99
    assert len(
        {(*row, label) for row, label in zip(features, labels, strict=True)}
    ) == len(np.unique(features, axis=0))
    dominant_centuries = features.argmax(axis=1)
    top_centuries = np.argsort(-np.bincount(dominant_centuries), kind="stable")[:11]
    assert (
        assigned_distances.sum()
        <= compute_centroid_distances(
            np.where(np.isin(dominant_centuries, top_centuries), dominant_centuries, -1)
        )[0].sum()
        + 1e-9
    )


def test_topics_separate_two_subjects_by_century(spark):
    subjects = {1200: "abbey knight crusade", 1900: "tank radio airfield"}
    articles = [
        (f"{TITLE} Page", f"{words}, circa {year}") for year, words in subjects.items()
    ] * 15
    dump_df = make_dump(
        spark, {"s": [line for article in articles for line in article]}
    )

    result = topic_weights(dump_df, topics=2).collect()

    for century, words in subjects.items():
        minor_topic, main_topic = sorted(
            (row for row in result if row.century == century),
            key=lambda row: row.weight,
        )
        assert set(main_topic.top_words[:3]) == set(words.split())
        assert (main_topic.articles, main_topic.weight + minor_topic.weight) == (
            15,
            pytest.approx(1),
        )
        assert main_topic.lift > 1 > minor_topic.lift


def test_finds_rare_topic_in_large_vocabulary_and_counts_all_dated_articles(spark):
    vocabulary = ["".join(letters) for letters in product(ascii_lowercase, repeat=3)]
    rng = np.random.default_rng(0)
    common_words = vocabulary[:5500]
    rare_words = vocabulary[5500:6000]
    article_specs = (
        [(1900, common_words, 1500)] * 150
        + [(1200, rare_words, 250)] * 12
        + [(1200, rare_words, 0)]
    )
    articles = (
        [f"{TITLE} Page in {year}", " ".join(rng.choice(words, n, replace=False))]
        for year, words, n in article_specs
    )

    result = topic_weights(
        make_dump(spark, {"s": [line for lines in articles for line in lines]}),
        topics=3,
    ).collect()

    assert {(row.century, row.articles) for row in result} == {(1900, 150), (1200, 13)}
    rare_topic = max(
        (row for row in result if row.century == 1200), key=lambda row: row.weight
    )
    assert (
        rare_topic.weight > 0.9
        and len(rare_topic.top_words) == 10
        and set(rare_topic.top_words) <= set(rare_words)
    )
