"""Training, iterative and stateful jobs must handle empty input."""

import pytest

from groundswell.queries.catalog import QUERIES

QUERY_NAMES = [
    "detect_trends",
    "trend_stories",
    "trend_community_spread",
    "trend_engagement",
    "trend_retractions",
    "feed_to_alerts",
    "topic_to_notifications",
    "stream_dashboard_refresh",
    "metrics_retention_runs",
    "trend_stream_restart",
    "lake_compaction",
    "posts_incremental_load",
    "author_activity",
    "author_influence",
    "hashtag_burst_periods",
    "language_classifier",
    "trend_persistence_model",
    "keyword_volume_forecast",
    "keyword_shape_clusters",
    "post_topics",
    "similar_keywords",
    "automated_author_scores",
    "unspaced_text_words",
    "whole_phrases",
    "canonical_keyword_trends",
    "calibrated_trends",
    "slogan_trends",
    "stream_respelled_alerts",
    "keyword_significance",
    "keyword_slow_rises",
    "schema_drift_report",
    "trend_telling_examples",
    "daily_story_digest",
    "stream_early_alerts",
    "stream_progress_metrics",
]


@pytest.mark.parametrize("name", QUERY_NAMES)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir)
    assert result.collect() == []
    assert "void" not in result.schema.simpleString()


def test_threshold_sweep_reports_zeros_for_every_setting(spark, empty_dir):
    assert [
        row[3:] for row in QUERIES["trend_threshold_sweep"](spark, empty_dir).collect()
    ] == [(0, 0, 0, 0)] * 27


def test_idle_services_report_zero_totals_for_every_bound(spark, empty_dir):
    assert [
        row.counter_total
        for row in QUERIES["service_self_monitoring"](spark, empty_dir).collect()
    ] == [0] * 30


def test_volume_rollup_returns_grand_total_row(spark, empty_dir):
    assert QUERIES["post_volume_rollup"](spark, empty_dir).collect() == [
        ("all", "all", 0, 0, 0, 0)
    ]
