"""Queries that run the streaming services against recorded input.

Each query replays an input table in arrival order. The service stops after every slice and restarts from its
checkpoint. At the end of the replay, the remaining windows are closed and the output is read back.
"""

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from groundswell.functions.text import Lexicon
from groundswell.functions.times import floor_time, from_micros
from groundswell.models.wording import Wording, learn_corrections
from groundswell.operators.monitoring import counter_rates
from groundswell.plans.reuse import materialize
from groundswell.queries import sql
from groundswell.queries.common import RULES, load_stored_lexicon, load_stored_posts
from groundswell.queries.text import CANONICAL_FORMS_SQL
from groundswell.schemas import ALERT_SCHEMA, POST_SCHEMA
from groundswell.session import new_work_dir
from groundswell.settings import HOUR
from groundswell.sources.feed import REJECTED_FRAME_SCHEMA
from groundswell.sources.inputs import read_input
from groundswell.sources.lake import LakeTable
from groundswell.sources.messages import (
    CONSUMED_POST_SCHEMA,
    POSITION_COLUMNS,
    REJECTED_MESSAGE_SCHEMA,
    decode_alerts,
    decode_posts,
)
from groundswell.sources.table import Table
from groundswell.sources.topics import FolderTopic
from groundswell.streaming import trackers
from groundswell.streaming.dashboard import LiveDashboard, build_dashboard_service
from groundswell.streaming.drill import replay_with_crash
from groundswell.streaming.early import (
    LOGGED_ALERT_SCHEMA,
    AlertLog,
    build_early_alert_service,
)
from groundswell.streaming.metrics import read_recorded_samples
from groundswell.streaming.posts import build_archive_service
from groundswell.streaming.processor import ProcessorTables, build_processor_service
from groundswell.streaming.producer import build_producer_service
from groundswell.streaming.progress import StreamProgress
from groundswell.streaming.replay import Replay
from groundswell.streaming.serving import build_serving
from groundswell.streaming.system import build_pipeline
from groundswell.streaming.trackers import Setup, Tracker
from groundswell.streaming.trends import build_alert_service

PLANNED_STOPS = (datetime(2024, 3, 5, tzinfo=UTC), datetime(2024, 3, 8, tzinfo=UTC))
REPORTING_PERIOD = 6 * HOUR

_ARRIVAL_TIME_COLUMNS = {
    "posts": "ingested_at",
    "feed_frames": "relayed_at",
    "post_messages": "appended_at",
    "alert_records": "emitted_at",
    "metric_samples": "ts",
}


def feed_producer_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the producer on the raw feed and return the decoded posts from its output topic."""
    replay, work_dir = _create_replay(spark, data_dir, "feed_frames")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    quarantine = Table(spark, f"{work_dir}/quarantine", REJECTED_FRAME_SCHEMA)
    lexicon = load_stored_lexicon(spark, data_dir)
    replay.through(
        build_producer_service(
            replay.stream(), topic, quarantine, f"{work_dir}/checkpoint", lexicon
        )
    )
    return decode_posts(topic.read()).select(
        col("msg_offset").alias("frame_seq"),
        col("msg_key").cast("string").alias("message_key"),
        *POST_SCHEMA.names,
    )


PRODUCED_POSTS_SQL = f"""
SELECT frame_seq, uri AS message_key, {sql.POST_FIELDS}
FROM ({sql.with_language(sql.with_mentions(sql.with_hashtags(sql.FEED_POSTS)))})"""


def trend_processor_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the processor on the post topic, writing to the lake, and return the decoded alerts it publishes."""
    replay, work_dir = _create_replay(spark, data_dir, "post_messages")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    tables = ProcessorTables.under(spark, f"{work_dir}/lake")
    lexicon = load_stored_lexicon(spark, data_dir)
    replay.through(
        build_processor_service(
            replay.stream(), topic, tables, f"{work_dir}/checkpoint", lexicon, RULES
        )
    )
    return decode_alerts(topic.read()).select(*ALERT_SCHEMA.names)


_TOPIC_POSTS = f"SELECT * FROM ({sql.DECODED_MESSAGES}) WHERE status = 'ok'"
_ON_TIME_POSTS = sql.dedupe_on_time_posts(
    _TOPIC_POSTS, "appended_at", "partition_id, msg_offset"
)
TOPIC_ALERTS_SQL = sql.alerts(sql.occurrences(_ON_TIME_POSTS))


def stream_respelled_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn spelling corrections from the stored posts, then run the processor on the post topic with them applied."""
    replay, work_dir = _create_replay(spark, data_dir, "post_messages")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    tables = ProcessorTables.under(spark, f"{work_dir}/lake")
    lexicon = load_stored_lexicon(spark, data_dir)
    checkpoint = f"{work_dir}/checkpoint"
    normalizer = Wording(
        corrections=materialize(
            learn_corrections(load_stored_posts(spark, data_dir), lexicon)
        )
    )
    replay.through(
        build_processor_service(
            replay.stream(),
            topic,
            tables,
            checkpoint,
            lexicon,
            RULES,
            wording=normalizer,
        )
    )
    return decode_alerts(topic.read()).select(*ALERT_SCHEMA.names)


RESPELLED_ALERTS_SQL = sql.alerts(
    f"""
SELECT uri, author_did, created_at, coalesce(canonical_keyword, uses.term) AS term
FROM ({sql.occurrences(_ON_TIME_POSTS)}) AS uses LEFT JOIN ({CANONICAL_FORMS_SQL}) ON normalized_keyword = uses.term"""
)


def stream_early_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log provisional alerts five minutes after a window ends, then confirm or withdraw them when it closes."""
    replay, work_dir = _create_replay(spark, data_dir, "post_messages")
    alert_log = AlertLog(spark, f"{work_dir}/log")
    lexicon = load_stored_lexicon(spark, data_dir)
    quarantine = LakeTable(
        spark, f"{work_dir}/quarantine", REJECTED_MESSAGE_SCHEMA, "appended_at"
    )
    replay.through(
        build_early_alert_service(
            replay.stream(),
            alert_log,
            quarantine,
            f"{work_dir}/checkpoint",
            lexicon,
            RULES,
        )
    )
    return alert_log.read().select(*LOGGED_ALERT_SCHEMA.names)


_ARRIVED_BY_DEADLINE = f"""
    SELECT *, {sql.floor_to("created_at", 5)} + to_minutes(5 * ahead) AS judged
    FROM uses, range(-1, 3) AS later(ahead) WHERE appended_at < judged + INTERVAL 15 MINUTE"""
ALERT_LOG_SQL = f"""
WITH uses AS MATERIALIZED ({sql.occurrences(_ON_TIME_POSTS, "appended_at")}),
lasting AS MATERIALIZED ({sql.alerts("FROM uses")}),
early AS MATERIALIZED (
    SELECT {sql.ALERT_FIELDS} FROM ({sql.alerts(_ARRIVED_BY_DEADLINE, by="judged")}) WHERE window_start = judged)
SELECT 'provisional' AS status, * FROM early
UNION ALL SELECT 'confirmed', * FROM lasting SEMI JOIN early USING (window_start, keyword)
UNION ALL SELECT 'withdrawn', * FROM early ANTI JOIN lasting USING (window_start, keyword)
UNION ALL SELECT 'added', * FROM lasting ANTI JOIN early USING (window_start, keyword)"""


def stream_progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the processor and report its input, rejected-row, event-time lag and state metrics per six-hour period."""
    work_dir = new_work_dir(spark, "service")
    messages = read_input(spark, data_dir, "post_messages")
    periods = (
        messages.select(unix_micros(floor_time("appended_at", REPORTING_PERIOD)))
        .distinct()
        .collect()
    )
    replay = Replay(
        messages,
        "appended_at",
        f"{work_dir}/input",
        sorted(from_micros(start) for (start,) in periods)[1:],
    )
    topic = FolderTopic(spark, f"{work_dir}/topic")
    tables = ProcessorTables.under(spark, f"{work_dir}/lake")
    progress = StreamProgress(spark, f"{work_dir}/metrics")
    settings = (load_stored_lexicon(spark, data_dir), RULES)
    service = build_processor_service(
        replay.stream(),
        topic,
        tables,
        f"{work_dir}/checkpoint",
        *settings,
        progress=progress,
    )
    replay.through(service)
    return progress.report(REPORTING_PERIOD)


# The report's other columns are omitted because they depend on micro-batch boundaries.
PERIOD_INPUT_SQL = f"""
SELECT {sql.floor_to("appended_at", 360)} AS period_start, count(*) AS input_rows,
       count(*) FILTER (status <> 'ok') AS bad_rows,
       count(*) FILTER (status = 'ok' AND created_at < appended_at - INTERVAL 60 MINUTE) AS late_rows,
       count(*) FILTER (status = 'ok' AND created_at > appended_at + INTERVAL 5 MINUTE) AS future_rows
FROM post_messages JOIN ({sql.DECODED_MESSAGES}) USING (partition_id, msg_offset, appended_at) GROUP BY ALL"""


def topic_to_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the processor, cache and notifier, and return each published alert with its cache and notification status."""
    replay, work_dir = _create_replay(spark, data_dir, "post_messages")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    tables = ProcessorTables.under(spark, f"{work_dir}/lake")
    checkpoint = f"{work_dir}/checkpoint"
    lexicon = load_stored_lexicon(spark, data_dir)
    processor = build_processor_service(
        replay.stream(), topic, tables, checkpoint, lexicon, RULES
    )
    serving = build_serving(topic.stream(), f"{work_dir}/lake", checkpoint)
    replay.through(processor, *serving.services.values())
    return serving.trace(
        decode_alerts(topic.read()).select(*ALERT_SCHEMA.names, *POSITION_COLUMNS)
    )


SERVED_ALERTS_SQL = f"""
WITH RECURSIVE published AS MATERIALIZED ({TOPIC_ALERTS_SQL}),
sent(word, ending) AS (
    SELECT keyword, min(window_end) FROM published GROUP BY keyword
    UNION ALL
    SELECT word, min(window_end) FROM sent JOIN published ON keyword = word
    WHERE window_end >= ending + INTERVAL 30 MINUTE GROUP BY word)
SELECT published.*, 0::BIGINT AS partition_id, epoch_us(window_start) // 300000000 * 10 + rank AS msg_offset,
       window_end = max(window_end) OVER (PARTITION BY keyword) AS cached, word IS NOT NULL AS notified
FROM published LEFT JOIN sent ON keyword = word AND window_end = ending"""


def feed_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end, from raw frames through the post topic to ranked alerts in the lake."""
    replay, work_dir = _create_replay(spark, data_dir, "feed_frames")
    pipeline = build_pipeline(
        replay.stream(),
        work_dir,
        load_stored_lexicon(spark, data_dir),
        RULES,
        limit=None,
    )
    replay.through(pipeline.producer, pipeline.processor)
    return pipeline.tables.alerts.read().select(*ALERT_SCHEMA.names)


FEED_ALERTS_SQL = sql.alerts(sql.FEED_OCCURRENCES)


def service_self_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record producer and processor counters and processing times across a restart, and return a summary."""
    work_dir = new_work_dir(spark, "service")
    replay = Replay(
        read_input(spark, data_dir, "feed_frames"),
        "relayed_at",
        f"{work_dir}/input",
        PLANNED_STOPS[:1],
    )
    metrics_dir = f"{work_dir}/metrics"
    lexicon = load_stored_lexicon(spark, data_dir)
    pipeline = build_pipeline(
        replay.stream(), work_dir, lexicon, RULES, limit=None, metrics=metrics_dir
    )
    replay.through(pipeline.producer, pipeline.processor)
    counter_rates(read_recorded_samples(spark, metrics_dir)).write.parquet(
        f"{work_dir}/rates"
    )
    return pipeline.producer.metrics.summary().unionByName(
        pipeline.processor.metrics.summary()
    )


def trend_stream_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run streaming trend detection across two planned restarts and a crash, writing each alert exactly once."""
    work_dir = new_work_dir(spark, "recovery-drill")
    replay = Replay(
        read_input(spark, data_dir, "posts"),
        "ingested_at",
        f"{work_dir}/input",
        PLANNED_STOPS,
    )
    alerts_table = LakeTable(spark, f"{work_dir}/alerts", ALERT_SCHEMA, "window_start")
    service = build_alert_service(
        replay.stream(),
        alerts_table,
        f"{work_dir}/checkpoint",
        load_stored_lexicon(spark, data_dir),
        RULES,
    )
    replay_with_crash(
        replay, service, crashing_run=replay.cuts.index(PLANNED_STOPS[0]) + 2
    )
    return alerts_table.read().drop("lake_date")


LIVE_ALERTS_SQL = sql.LIVE_ALERTS


def topic_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the post topic into the lake, deduplicating by URI and keeping late arrivals."""
    replay, work_dir = _create_replay(spark, data_dir, "post_messages")
    posts_table = LakeTable(
        spark, f"{work_dir}/posts", CONSUMED_POST_SCHEMA, "created_at"
    )
    quarantine = LakeTable(
        spark, f"{work_dir}/quarantine", REJECTED_MESSAGE_SCHEMA, "appended_at"
    )
    replay.through(
        build_archive_service(
            replay.stream(), posts_table, quarantine, f"{work_dir}/checkpoint"
        )
    )
    return posts_table.read().select(*POST_SCHEMA.names, "lake_date", *POSITION_COLUMNS)


ARCHIVED_POSTS_SQL = f"""
SELECT {sql.POST_FIELDS}, {sql.utc_date("created_at")} AS lake_date, partition_id, msg_offset FROM ({_TOPIC_POSTS})
QUALIFY row_number() OVER (PARTITION BY uri ORDER BY appended_at, partition_id, msg_offset) = 1"""


def trend_cache_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the serving cache from the alert stream, keeping the latest alert per keyword."""
    return _run_tracker(spark, data_dir, trackers.trend_cache)


CACHED_ALERTS_SQL = f"""
SELECT record_id, {sql.ALERT_FIELDS}, window_end = max(window_end) OVER () AS is_current
FROM ({sql.VALID_ALERTS}) WHERE keyword IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY window_end DESC, record_id DESC) = 1"""


def stream_posts_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the post stream, filtering out incomplete, late and future-dated rows."""
    return _run_tracker(spark, data_dir, trackers.unique_posts)


LIVE_POSTS_SQL = sql.LIVE_POSTS


def stream_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit keyword counts and exact distinct author counts once per sliding window, when the window closes."""
    return _run_tracker(
        spark, data_dir, trackers.keyword_counts, load_stored_lexicon(spark, data_dir)
    )


LIVE_COUNTS_SQL = sql.window_counts(sql.LIVE_POSTS)


def stream_hashtag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of daily totals per hashtag, updated as posts arrive."""
    return _run_tracker(spark, data_dir, trackers.hashtag_totals)


_HASHTAG_COUNT_AGGS = "count(*) AS posts, count(DISTINCT author_did) AS unique_authors"
_HASHTAG_TIME_AGGS = "min(created_at) AS first_at, max(created_at) AS last_at"
HASHTAG_TOTALS_SQL = f"""
SELECT {sql.utc_date("created_at")} AS post_date, term AS hashtag, {_HASHTAG_COUNT_AGGS}, {_HASHTAG_TIME_AGGS}
FROM ({sql.hashtag_occurrences(sql.LIVE_POSTS)}) GROUP BY ALL"""


def stream_hashtag_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each hashtag's activity with a 30-minute inactivity gap."""
    return _run_tracker(spark, data_dir, trackers.hashtag_sessions)


HASHTAG_SESSIONS_SQL = f"""
WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY term ORDER BY created_at) + INTERVAL 30 MINUTE AS opens
    FROM ({sql.hashtag_occurrences(sql.LIVE_POSTS)}))
SELECT term AS hashtag, {_HASHTAG_TIME_AGGS}, {_HASHTAG_COUNT_AGGS}
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY term ORDER BY created_at) AS spell FROM marked)
GROUP BY term, spell"""


def stream_reply_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming replies to parent posts created up to an hour earlier, to measure early engagement."""
    return _run_tracker(spark, data_dir, trackers.reply_matches)


REPLY_MATCHES_SQL = f"""
WITH live AS ({sql.LIVE_POSTS})
SELECT reply.seq AS reply_seq, parent.seq AS parent_seq, reply.uri AS reply_uri, parent.uri AS parent_uri,
       reply.author_did AS reply_author_did, parent.author_did AS parent_author_did,
       {sql.seconds_between("parent.created_at", "reply.created_at")} AS delay_seconds
FROM live AS reply JOIN live AS parent ON reply.reply_to = parent.uri
WHERE reply.uri <> parent.uri AND delay_seconds BETWEEN 0 AND 3600"""


def approx_heavy_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each day's approximate top keywords in a sketch whose size is independent of the vocabulary."""
    return _run_tracker(
        spark, data_dir, trackers.top_keywords, load_stored_lexicon(spark, data_dir)
    )


def stream_alert_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit notifications from the alert stream, throttled to at most one per keyword in any 30 minutes."""
    return _run_tracker(spark, data_dir, trackers.alert_notifications)


NOTIFICATIONS_SQL = f"""
WITH RECURSIVE queued AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY keyword ORDER BY emitted_at, record_id) AS place,
           1 + count(*) OVER (PARTITION BY keyword ORDER BY epoch_us(emitted_at)
                              RANGE BETWEEN UNBOUNDED PRECEDING AND 1799999999 FOLLOWING) AS next_place
    FROM ({sql.VALID_ALERTS}) WHERE keyword IS NOT NULL),
sent AS (
    SELECT *, 0::BIGINT AS held_back FROM queued WHERE place = 1
    UNION ALL
    SELECT queued.*, queued.place - sent.place - 1
    FROM sent JOIN queued ON queued.keyword = sent.keyword AND queued.place = sent.next_place)
SELECT record_id, keyword, emitted_at, window_start, rank, held_back FROM sent"""


def stream_service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track service outages in the metric stream, from the first failed scrape to recovery."""
    return _run_tracker(spark, data_dir, trackers.service_outages)


OUTAGES_SQL = f"""
SELECT job, instance, labels, min(ts) AS down_from, max(ts) AS last_down_at, count(*) AS failed_scrapes, recovered_at
FROM (SELECT *, min(ts) FILTER (value >= 1) OVER (PARTITION BY job, instance, labels ORDER BY ts DESC) AS recovered_at
      FROM (SELECT DISTINCT * FROM metric_samples WHERE metric = 'up' AND NOT {sql.IS_NAN}))
WHERE value < 1 GROUP BY job, instance, labels, recovered_at"""


def stream_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the dashboard panels every 30 seconds from the metric stream, always serving the last hour."""
    replay, work_dir = _create_replay(spark, data_dir, "metric_samples")
    dashboard = LiveDashboard(spark, work_dir)
    replay.through(
        build_dashboard_service(replay.stream(), dashboard, f"{work_dir}/checkpoint")
    )
    return dashboard.read()


_NEXT_REFRESH = (
    "time_bucket(INTERVAL 30 SECOND, ts - INTERVAL 1 MICROSECOND) + INTERVAL 30 SECOND"
)
_LAST_REFRESH = f"(SELECT max({_NEXT_REFRESH}) FROM metric_samples)"
_REFRESHES = f"""
    SELECT DISTINCT {_NEXT_REFRESH} + to_seconds(30 * ahead) AS eval_at
    FROM metric_samples, range(10) AS steps(ahead)"""
DASHBOARD_HISTORY_SQL = f"""
SELECT *, eval_at >= {_LAST_REFRESH} - INTERVAL 1 HOUR AS on_display
FROM ({sql.dashboard_panels(_REFRESHES)}) WHERE eval_at <= {_LAST_REFRESH}"""


def _run_tracker(
    spark: SparkSession,
    data_dir: str,
    wire: Callable[[Setup], Tracker],
    lexicon: Lexicon = Lexicon(),
) -> DataFrame:
    replay, work_dir = _create_replay(spark, data_dir, trackers.TRACKERS[wire])
    tracker = wire(Setup(replay.stream(), work_dir, lexicon))
    replay.through(tracker.service)
    return tracker.read()


def _create_replay(
    spark: SparkSession, data_dir: str, capture: str
) -> tuple[Replay, str]:
    """Return a replay of the input table ``capture`` and a new working directory for the service that consumes it."""
    work_dir = new_work_dir(spark, "service")
    return (
        Replay(
            read_input(spark, data_dir, capture),
            _ARRIVAL_TIME_COLUMNS[capture],
            f"{work_dir}/input",
        ),
        work_dir,
    )
