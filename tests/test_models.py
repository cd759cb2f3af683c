"""Tests that evaluate the models on holdout data or on synthetic data with known structure."""

import itertools
import json
import random
from collections import defaultdict

import numpy as np
import pytest

from groundswell import Period, TrendRules
from groundswell.models import (
    automation,
    forecast,
    languages,
    persistence,
    shapes,
    similarity,
    topics,
)
from groundswell.models.quality import read_quality_report
from groundswell.operators.trends import detect_trends
from groundswell.plans import products
from groundswell.plans.reuse import materialize
from groundswell.queries import models, sql
from groundswell.queries.common import load_keyword_posts
from groundswell.settings import HOUR
from tests.builders import (
    START,
    at,
    make_posts_by_authors,
    make_dataframe,
    make_post,
    with_terms,
    write_inputs,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    query_rows,
    collect_sorted_tuples,
)

HELD_OUT_FROM = sql.timestamp_literal("2024-03-09 00:00")
HOURLY_COUNTS_SQL = f"""SELECT term, {sql.floor_to("created_at", 60)} AS hour_start, count(*) AS n
             FROM ({sql.OCCURRENCES}) GROUP BY ALL"""


def test_language_classifier_accuracy_on_holdout_posts(spark, awkward_dir):
    predictions = models.language_classifier(spark, awkward_dir)
    expected_sql = f"""SELECT uri, nullif(regexp_extract(lower(split_part(language, '-', 1)), '^[a-z][a-z]$'), '') AS label
                 FROM ({sql.DEDUPED_POSTS}) WHERE label IS NULL OR created_at >= {HELD_OUT_FROM}"""
    assert_matches_sql(
        predictions.drop("predicted_language"), awkward_dir, expected_sql
    )
    pairs = collect_sorted_tuples(predictions, "label", "predicted_language")
    assert all(predicted for _, predicted in pairs)
    assert np.mean([label == predicted for label, predicted in pairs if label]) >= 0.9


def test_language_classifier_handles_one_or_zero_training_examples(spark, tmp_path):
    posts = make_dataframe(
        spark,
        [
            make_post("bonjour", language="FR-ca"),
            make_post(""),
            make_post("hello", at(9), language="en"),
        ],
    )
    predictions = languages.classify_languages(posts, at(5), f"{tmp_path}/one")
    assert collect_sorted_tuples(predictions, "label", "predicted_language") == [
        (None, "fr"),
        ("en", "fr"),
    ]
    assert read_quality_report(spark, f"{tmp_path}/one") == {
        "held_out": 1,
        "accuracy": 0.0,
    }
    untrained_predictions = languages.classify_languages(
        posts, at(0), f"{tmp_path}/none"
    )
    assert (
        collect_sorted_tuples(untrained_predictions, "predicted_language")
        == [(None,)] * 3
    )


def test_persistence_model_auc_on_holdout_alerts(spark, awkward_dir):
    predictions = models.trend_persistence_model(spark, awkward_dir)
    labels_sql = f"""SELECT alert.window_start, alert.keyword, 2 * coalesce(next.count, 0) >= frequency AS persisted
                   FROM ({sql.KEYWORD_ALERTS}) AS alert LEFT JOIN counted AS next
                     ON next.normalized_keyword = alert.keyword AND next.window_start = alert.window_end
                   WHERE alert.window_start >= {HELD_OUT_FROM}"""
    expected_sql = (
        f"WITH counted AS ({sql.window_counts(sql.DEDUPED_POSTS)}) {labels_sql}"
    )
    assert_matches_sql(predictions.drop("probability"), awkward_dir, expected_sql)
    scored = collect_sorted_tuples(predictions, "persisted", "probability")
    positive_scores, negative_scores = (
        [probability for label, probability in scored if label is target]
        for target in (True, False)
    )
    assert all(0 <= probability <= 1 for _, probability in scored)
    assert (
        np.mean(
            [(a > b) + (a == b) / 2 for a in positive_scores for b in negative_scores]
        )
        >= 0.7
    )


def test_later_posts_change_alert_label_but_not_features(spark, tmp_path):
    rules = TrendRules()
    earlier_posts = [
        make_post("rain", at(-30)),
        *make_posts_by_authors("rain", at(7), 8),
    ]
    alerts = materialize(
        detect_trends(
            with_terms(spark, earlier_posts), rules, starting=Period(at(0), at(1))
        )
    )
    negative_examples, positive_examples = (
        materialize(
            persistence.build_alert_examples(
                alerts, with_terms(spark, earlier_posts + later_posts), rules.windows
            )
        )
        for later_posts in (
            make_posts_by_authors("rain", at(10), 3),
            make_posts_by_authors("rain", at(10), 4),
        )
    )
    assert_same_rows(
        negative_examples.drop("persisted"), positive_examples.drop("persisted")
    )
    assert collect_sorted_tuples(negative_examples, "persisted") == [(False,)]
    untrained_predictions = persistence.predict_persistence(
        positive_examples, rules.windows, at(0), str(tmp_path)
    )
    assert collect_sorted_tuples(untrained_predictions) == [(at(0), "rain", True, 0.5)]


def test_forecast_beats_previous_hour_baseline(spark, awkward_dir):
    forecasts = models.keyword_volume_forecast(spark, awkward_dir)
    counts = {
        (row["term"], row["hour_start"]): row["n"]
        for row in query_rows(awkward_dir, HOURLY_COUNTS_SQL)
    }
    training_counts = defaultdict(int)
    for (term, hour), count in counts.items():
        training_counts[term] += count * (START <= hour < models.HOLDOUT_START)
    assert collect_sorted_tuples(forecasts.drop("forecast")) == [
        (term, hour, counts.get((term, hour), 0), counts.get((term, hour - HOUR), 0))
        for term in sorted(
            term for term, count in training_counts.items() if count >= 60
        )
        for hour in (models.HOLDOUT_START + n * HOUR for n in range(48))
    ]
    actual, baseline, predicted = np.array(
        collect_sorted_tuples(forecasts, "actual", "previous_hour", "forecast")
    ).T
    assert predicted.min() >= 0
    assert np.abs(predicted - actual).mean() <= 0.9 * np.abs(baseline - actual).mean()


def test_forecast_has_no_leakage_from_target_hour(spark, tmp_path):
    posts = [
        *(make_post("steady " * 3, at(hours=hour)) for hour in range(60)),
        make_post("steady " * 90, at(hours=55)),
    ]
    period = Period(START, at(hours=60))
    forecasts = forecast.forecast_keyword_volumes(
        with_terms(spark, posts), period, at(hours=50), str(tmp_path)
    )
    forecast_by_hour = dict(collect_sorted_tuples(forecasts, "hour_start", "forecast"))
    assert (
        forecast_by_hour[at(hours=55)]
        == forecast_by_hour[at(hours=54)]
        == pytest.approx(3, abs=0.1)
    )
    quality = read_quality_report(spark, str(tmp_path))
    assert quality["mean_error"] < quality["previous_hour_error"] == 18


def test_shape_clusters_are_stable_and_no_worse_than_quartile_baseline(
    spark, awkward_dir, tmp_path
):
    daily_counts_sql = f"""SELECT term, {sql.utc_date("hour_start")} AS day, list_reverse_sort(list(n)) AS counts
               FROM ({HOURLY_COUNTS_SQL}) GROUP BY ALL HAVING sum(n) >= 20"""
    counts_by_term_day = {
        (row["term"], row["day"]): row["counts"]
        for row in query_rows(awkward_dir, daily_counts_sql)
    }
    rows = collect_sorted_tuples(
        shapes.cluster_shapes(
            shapes.compute_daily_shapes(load_keyword_posts(spark, awkward_dir)),
            str(tmp_path),
        )
    )
    assert [row[:4] for row in rows] == sorted(
        (*key, sum(counts), counts[0] / sum(counts))
        for key, counts in counts_by_term_day.items()
    )

    rows.sort(key=lambda row: (row[3], *row[:2]))
    points = np.array(
        [np.pad(counts_by_term_day[row[:2]], (0, 24))[:24] / row[2] for row in rows]
    )
    clusters = np.array([row[4] for row in rows])
    quartiles = np.arange(len(rows)) * 4 // len(rows)

    def compute_squared_distances(labels):
        centroids = np.array(
            [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    assert (
        np.mean(compute_squared_distances(clusters).argmin(axis=1) == clusters) >= 0.9
    )
    assert (
        np.choose(clusters, compute_squared_distances(clusters).T).sum()
        <= np.choose(quartiles, compute_squared_distances(quartiles).T).sum()
    )
    assert (clusters[0], clusters[-1]) == (0, 3)
    assert np.shape(json.loads((tmp_path / "centres.json").read_text())) == (4, 24)


def test_identical_shapes_share_a_cluster(spark, tmp_path):
    posts = with_terms(spark, [make_post("rain snow " * 20)])
    assert collect_sorted_tuples(
        shapes.cluster_shapes(shapes.compute_daily_shapes(posts), str(tmp_path)),
        "cluster",
    ) == [(0,), (0,)]


def test_detects_rising_topic_of_individually_rare_words(spark, tmp_path):
    rng = random.Random(6)

    def make_topic_posts(theme, hour, num_posts):
        return [
            make_post(
                " ".join(f"{theme}{n}" for n in rng.sample(range(30), 8)),
                at(hours=hour),
            )
            for _ in range(num_posts)
        ]

    posts = (
        make_topic_posts("sport", 0, 150)
        + make_topic_posts("sport", 1, 150)
        + make_topic_posts("storm", 0, 20)
        + make_topic_posts("storm", 1, 200)
    )
    hourly_topics = collect_dicts(
        topics.track_topics(
            with_terms(spark, [*posts, make_post("the")]), str(tmp_path), topics=2
        )
    )
    themes_by_topic = {
        row["topic"]: {word[:5] for word in row["top_keywords"] or ["none"]}
        for row in hourly_topics
    }
    assert sorted(
        (
            *themes_by_topic[row["topic"]],
            row["hour_start"],
            row["posts"],
            row["previous_posts"],
        )
        for row in hourly_topics
    ) == [
        ("none", at(0), 1, 0),
        ("sport", at(0), 150, 0),
        ("sport", at(60), 150, 150),
        ("storm", at(0), 20, 0),
        ("storm", at(60), 200, 20),
    ]


def test_detects_topic_outside_top_10k_vocabulary(spark, tmp_path):
    rng = random.Random(9)

    def make_vocab_posts(prefix, vocab_size, repetitions, hour):
        words = [
            f"{prefix}{word_id}"
            for _ in range(repetitions)
            for word_id in rng.sample(range(vocab_size), vocab_size)
        ]
        return [
            make_post(" ".join(chunk), at(hours=hour))
            for chunk in zip(*[iter(words)] * 10, strict=True)
        ]

    posts = with_terms(
        spark,
        make_vocab_posts("common", 10_500, 8, 0) + make_vocab_posts("rare", 3000, 7, 1),
    )
    hourly_topics = collect_dicts(topics.track_topics(posts, str(tmp_path), topics=2))
    (rare_topic,) = [row for row in hourly_topics if row["hour_start"] == at(60)]
    assert rare_topic["posts"] == 2100 and rare_topic["previous_posts"] < 100
    assert all(word.startswith("rare") for word in rare_topic["top_keywords"])
    assert read_quality_report(spark, str(tmp_path))["last_change"] <= 0.02
    total_weight = (
        spark.read.parquet(f"{tmp_path}/model")
        .selectExpr("sum(topic_0 + topic_1)")
        .first()[0]
    )
    assert total_weight == pytest.approx(10_500 * 8 + 3000 * 7)


def test_spelling_variants_match_by_context_without_cooccurring(spark):
    rng = random.Random(7)
    posts = [
        make_post(
            f"left{pair_id}x{rng.randrange(3)} {variant}{pair_id} right{pair_id}x{rng.randrange(3)}",
            at(hours=pair_id % 3),
        )
        for pair_id in range(12)
        for variant in ["colour"] * 30 + ["color"] * 45
    ]
    similar = similarity.similar_keywords(
        similarity.build_keyword_profiles(with_terms(spark, posts))
    )
    top_matches = collect_sorted_tuples(
        similar.filter("rank = 1"), "keyword", "similar_keyword", "is_commoner"
    )
    match_by_keyword = {row[0]: row[1:] for row in top_matches}
    for pair_id in range(12):
        assert match_by_keyword[f"colour{pair_id}"] == (f"color{pair_id}", True)
        assert match_by_keyword[f"color{pair_id}"] == (f"colour{pair_id}", False)


def test_top_five_similar_keywords_match_brute_force_on_full_profiles(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(similarity, "_FIRST_DEPTH", 2)
    profiles = materialize(
        similarity.build_keyword_profiles(load_keyword_posts(spark, sample_dir))
    )
    assert (
        max(
            size
            for _, size in collect_sorted_tuples(profiles.groupBy("keyword").count())
        )
        > 32
    )
    inverted_index = defaultdict(list)
    cosines = defaultdict(lambda: defaultdict(float))
    for keyword, context, weight in collect_sorted_tuples(
        profiles, "keyword", "context", "weight"
    ):
        inverted_index[context].append((keyword, weight))
    for postings in inverted_index.values():
        for (left, left_weight), (right, right_weight) in itertools.permutations(
            postings, 2
        ):
            cosines[left][right] += left_weight * right_weight
    expected = {
        (word, rank, neighbor): scores[neighbor]
        for word, scores in cosines.items()
        for rank, neighbor in enumerate(
            sorted(
                scores, key=lambda candidate: (-round(scores[candidate], 9), candidate)
            )[:5],
            start=1,
        )
        if round(scores[neighbor], 9) >= 0.5
    }

    actual = collect_sorted_tuples(
        similarity.similar_keywords(profiles),
        "keyword",
        "rank",
        "similar_keyword",
        "similarity",
    )
    assert sum(rank == 5 for _, rank, _ in expected) > 50
    assert {row[:3]: row[3] for row in actual} == pytest.approx(expected)


def test_identical_profiles_avoid_all_pairs_comparison(spark, monkeypatch):
    original_cosines = similarity._cosines
    pair_counts = []
    monkeypatch.setattr(
        similarity,
        "_cosines",
        lambda pairs, profile_rows: pair_counts.append(pairs.count())
        or original_cosines(pairs, profile_rows),
    )
    profile_expr = "inline(array((1L, 0.6D), (2L, 0.8D))) AS (context, weight)"
    columns = ["format_string('w%04d', id) AS keyword", "9 AS uses", profile_expr]
    similar = similarity.similar_keywords(spark.range(3000).selectExpr(*columns))
    assert collect_sorted_tuples(
        similar.filter("keyword = 'w0002'"), "similar_keyword"
    ) == [(f"w000{n}",) for n in (0, 1, 3, 4, 5)]
    assert similar.count() == 5 * 3000 and sum(pair_counts) <= 40 * 3000


def test_long_profiles_are_ranked_exactly_across_blocks_without_pairwise_join(
    spark, monkeypatch
):
    original_cosines = similarity._cosines
    pair_counts = []
    monkeypatch.setattr(
        similarity,
        "_cosines",
        lambda pairs, profile_rows: pair_counts.append(pairs.count())
        or original_cosines(pairs, profile_rows),
    )
    for name, value in {
        "_BLOCK_WEIGHTS": 2000,
        "_PRODUCTS_AT_ONCE": 500,
        "_DENSE_CELLS": 300,
    }.items():
        monkeypatch.setattr(products, name, value)
    rng = np.random.default_rng(4)
    weights = rng.permuted(np.pad(rng.random((150, 9)), [(0, 0), (0, 21)]), axis=1)
    weights[140:] = weights[0]
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    rows = [
        (f"w{n:03d}", 9, context, float(weight))
        for (n, context), weight in np.ndenumerate(weights)
        if weight
    ]
    profiles = spark.createDataFrame(
        rows, "keyword string, uses long, context long, weight double"
    )
    expected = [
        (f"w{n:03d}", rank, f"w{neighbor:03d}")
        for n, scores in enumerate((weights @ weights.T).round(9) - np.eye(150))
        for rank, neighbor in enumerate(np.argsort(-scores, kind="stable")[:5], start=1)
        if scores[neighbor] >= 0.5
    ]
    assert (
        collect_sorted_tuples(
            similarity.similar_keywords(profiles), "keyword", "rank", "similar_keyword"
        )
        == expected
    )
    assert sum(pair_counts) == 0


def make_human_and_bot_posts():
    rng = random.Random(8)

    def make_random_text(num_words):
        return " ".join(f"word{rng.randrange(3000)}" for _ in range(num_words))

    human_posts = [
        make_post(
            make_random_text(10),
            at(days=rng.randrange(7), hours=rng.uniform(8, 22)),
            f"person{author_id}",
        )
        for author_id in range(150)
        for _ in range(rng.choice([1, 2, 5, 40]))
    ]
    ticker_posts = [
        make_post(
            f"Latest price update {make_random_text(2)}", at(n * 10), "machine-ticker"
        )
        for n in range(500)
    ]
    spam_posts = [
        make_post("buy cheap things now", at(600, seconds=n * 9), f"machine{n % 3}")
        for n in range(90)
    ]
    return human_posts + ticker_posts + spam_posts


def test_automation_score_distinguishes_bots_from_active_humans(spark, tmp_path):
    scores = automation.score_automation(
        make_dataframe(spark, make_human_and_bot_posts()), str(tmp_path)
    )
    author_flags = collect_sorted_tuples(scores, "author_did", "is_automated")
    assert len(author_flags) == 154
    assert all(
        is_automated == author.startswith("machine")
        for author, is_automated in author_flags
    )


def test_spam_burst_does_not_trend_when_bots_are_excluded(spark, tmp_path):
    data_dir = write_inputs(
        tmp_path,
        posts=make_human_and_bot_posts() + make_posts_by_authors("eclipse", at(600), 7),
    )
    assert set(
        collect_sorted_tuples(
            models.trends_without_automation(spark, data_dir), "keyword"
        )
    ) == {("eclipse",)}


def test_topic_model_raises_when_not_converged(spark):
    documents = spark.range(6).selectExpr("array(int(id % 3), int(id + 3)) AS features")
    with pytest.raises(RuntimeError, match="did not settle in 2 passes"):
        topics.train_topic_model(documents, 2, tolerance=-1, max_passes=2)
