"""Tests that each query with reference SQL returns exactly the result DuckDB computes from that SQL."""

import pytest

from groundswell.queries import (
    counts,
    history,
    lake,
    monitoring,
    records,
    social,
    streams,
    text,
    trends,
)
from tests.compare import assert_matches_sql

SQL_BY_QUERY = {
    records.posts_conform: records.CONFORMED_POSTS_SQL,
    records.counts_validate: records.COUNT_VIOLATIONS_SQL,
    records.alerts_validate: records.ALERT_VIOLATIONS_SQL,
    records.posts_dedupe: records.FIRST_DELIVERIES_SQL,
    records.feed_ingest: records.FRAME_OUTCOMES_SQL,
    records.post_messages_decode: records.MESSAGE_OUTCOMES_SQL,
    records.alert_messages_publish: records.PUBLISHED_ALERTS_SQL,
    records.topic_offset_audit: records.OFFSET_AUDIT_SQL,
    records.arrival_lateness_profile: records.LATENESS_PROFILE_SQL,
    records.schema_drift_report: records.FIELD_SIGHTINGS_SQL,
    text.post_hashtags: text.POST_HASHTAGS_SQL,
    text.post_mentions: text.POST_MENTIONS_SQL,
    text.post_languages: text.POST_LANGUAGES_SQL,
    text.keyword_occurrences: text.KEYWORD_OCCURRENCES_SQL,
    text.phrase_occurrences: text.PHRASE_OCCURRENCES_SQL,
    text.keyword_dictionary: text.KEYWORD_DICTIONARY_SQL,
    text.phrase_collocations: text.COLLOCATIONS_SQL,
    text.stop_word_candidates: text.STOP_WORD_CANDIDATES_SQL,
    text.whole_phrases: text.WHOLE_PHRASES_SQL,
    text.keyword_canonical_forms: text.CANONICAL_FORMS_SQL,
    counts.keyword_window_counts: counts.WINDOW_COUNTS_SQL,
    counts.keyword_sample_posts: counts.SAMPLE_POSTS_SQL,
    counts.keyword_growth: counts.KEYWORD_GROWTH_SQL,
    counts.top_keywords_hourly: counts.HOURLY_TOP_KEYWORDS_SQL,
    counts.keyword_seasonal_spikes: counts.SEASONAL_SPIKES_SQL,
    counts.keyword_decayed_scores: counts.DECAYED_SCORES_SQL,
    counts.keyword_significance: counts.SIGNIFICANT_KEYWORDS_SQL,
    counts.keyword_slow_rises: counts.SLOW_RISES_SQL,
    trends.detect_trends: trends.KEYWORD_TRENDS_SQL,
    trends.phrase_trends: trends.PHRASE_TRENDS_SQL,
    trends.canonical_keyword_trends: trends.CANONICAL_TRENDS_SQL,
    trends.calibrated_trends: trends.CALIBRATED_TRENDS_SQL,
    trends.slogan_trends: trends.SLOGAN_TRENDS_SQL,
    trends.hashtag_trends: trends.HASHTAG_TRENDS_SQL,
    trends.language_trends: trends.LANGUAGE_TRENDS_SQL,
    trends.mention_trends: trends.MENTION_TRENDS_SQL,
    trends.spam_resistant_trends: trends.AUTHOR_TRENDS_SQL,
    trends.trend_threshold_sweep: trends.THRESHOLD_SWEEP_SQL,
    trends.late_post_corrections: trends.LATE_POST_CORRECTIONS_SQL,
    trends.early_alert_backtest: trends.GRACE_SWEEP_SQL,
    trends.trend_drivers: trends.TREND_DRIVERS_SQL,
    trends.related_keywords: trends.RELATED_KEYWORDS_SQL,
    trends.trend_stories: trends.TREND_STORIES_SQL,
    trends.trend_telling_examples: trends.TELLING_EXAMPLES_SQL,
    trends.daily_story_digest: trends.STORY_DIGEST_SQL,
    trends.trend_engagement: trends.TREND_ENGAGEMENT_SQL,
    history.current_trends: history.CURRENT_TRENDS_SQL,
    history.counts_rollup: history.COUNTS_ROLLUP_SQL,
    history.trends_from_stored_counts: history.RESCORED_TRENDS_SQL,
    history.trend_episodes: history.TREND_EPISODES_SQL,
    history.trend_rank_changes: history.RANK_CHANGES_SQL,
    lake.lake_archive: lake.LAKE_INVENTORY_SQL,
    lake.lake_replay: lake.REPLAYED_POSTS_SQL,
    lake.trend_backfill: lake.BACKFILLED_ALERTS_SQL,
    lake.posts_incremental_load: lake.DAILY_LOADS_SQL,
    lake.feed_changes_merge: lake.EXISTING_POSTS_SQL,
    lake.trend_retractions: lake.ALERT_CHANGES_SQL,
    lake.counts_upsert: lake.LATEST_COUNTS_SQL,
    lake.alerts_upsert: lake.LATEST_ALERTS_SQL,
    streams.feed_producer_service: streams.PRODUCED_POSTS_SQL,
    streams.trend_processor_service: streams.TOPIC_ALERTS_SQL,
    streams.stream_respelled_alerts: streams.RESPELLED_ALERTS_SQL,
    streams.stream_early_alerts: streams.ALERT_LOG_SQL,
    streams.topic_to_notifications: streams.SERVED_ALERTS_SQL,
    streams.feed_to_alerts: streams.FEED_ALERTS_SQL,
    streams.trend_stream_restart: streams.LIVE_ALERTS_SQL,
    streams.topic_to_lake: streams.ARCHIVED_POSTS_SQL,
    streams.trend_cache_refresh: streams.CACHED_ALERTS_SQL,
    streams.stream_posts_dedupe: streams.LIVE_POSTS_SQL,
    streams.stream_keyword_counts: streams.LIVE_COUNTS_SQL,
    streams.stream_hashtag_totals: streams.HASHTAG_TOTALS_SQL,
    streams.stream_hashtag_sessions: streams.HASHTAG_SESSIONS_SQL,
    streams.stream_reply_matches: streams.REPLY_MATCHES_SQL,
    streams.stream_alert_cooldown: streams.NOTIFICATIONS_SQL,
    streams.stream_service_outages: streams.OUTAGES_SQL,
    streams.stream_dashboard_refresh: streams.DASHBOARD_HISTORY_SQL,
    social.author_activity: social.AUTHOR_ACTIVITY_SQL,
    social.copied_text_bursts: social.COPIED_TEXTS_SQL,
    social.post_volume_rollup: social.VOLUME_ROLLUP_SQL,
    social.interaction_edges: social.INTERACTION_EDGES_SQL,
    social.reply_thread_roots: social.THREAD_ROOTS_SQL,
    social.thread_summaries: social.THREAD_SUMMARIES_SQL,
    social.hashtag_cascades: social.HASHTAG_CASCADES_SQL,
    monitoring.system_overview_dashboard: monitoring.DASHBOARD_PANELS_SQL,
    monitoring.service_health: monitoring.SERVICE_HEALTH_SQL,
    monitoring.counter_rates: monitoring.COUNTER_RATES_SQL,
    monitoring.gauge_history: monitoring.MEMORY_HISTORY_SQL,
    monitoring.latest_gauges: monitoring.LATEST_GAUGES_SQL,
    monitoring.histogram_quantiles: monitoring.BUCKET_QUANTILES_SQL,
    monitoring.service_availability: monitoring.SERVICE_AVAILABILITY_SQL,
    monitoring.metrics_downsample: monitoring.HOURLY_SUMMARIES_SQL,
    monitoring.metrics_retention_runs: monitoring.RETENTION_RUNS_SQL,
    monitoring.throughput_totals: monitoring.THROUGHPUT_TOTALS_SQL,
    monitoring.duration_histogram: monitoring.DURATION_HISTOGRAM_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, awkward_dir, query):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, SQL_BY_QUERY[query])
