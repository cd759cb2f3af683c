"""Test that streaming services produce the same results across restarts and crashes."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from groundswell import TrendRules, Windows
from groundswell.operators.counts import keyword_counts
from groundswell.operators.posts import get_live_posts
from groundswell.operators.terms import keyword_occurrences
from groundswell.schemas import (
    ALERT_SCHEMA,
    ALERT_RECORD_SCHEMA,
    COUNT_SCHEMA,
    DELIVERY_SCHEMA,
    FRAME_SCHEMA,
    MESSAGE_SCHEMA,
    METRIC_SAMPLE_SCHEMA,
    POST_SCHEMA,
)
from groundswell.settings import HOUR, MINUTE
from groundswell.sources.feed import REJECTED_FRAME_SCHEMA
from groundswell.sources.messages import decode_alerts, decode_posts
from groundswell.sources.table import Table
from groundswell.sources.topics import FolderTopic
from groundswell.streaming.drill import replay_with_crash
from groundswell.streaming.hashtags import (
    SESSION_SCHEMA,
    build_session_service,
    build_totals_service,
    totals_table,
)
from groundswell.streaming.notifications import (
    NOTIFICATION_SCHEMA,
    build_notification_service,
)
from groundswell.streaming.outages import OutageStore, build_outage_service
from groundswell.streaming.posts import REJECTED_DELIVERY_SCHEMA, build_dedupe_service
from groundswell.streaming.processor import ProcessorTables, build_processor_service
from groundswell.streaming.producer import build_producer_service
from groundswell.streaming.replay import Replay
from groundswell.streaming.replies import REPLY_MATCH_SCHEMA, build_reply_service
from groundswell.streaming.service import Flow, Service
from groundswell.streaming.trends import build_alert_service, build_count_service
from tests.builders import (
    LEXICON,
    MICROSECOND,
    StreamingSource,
    alert_record,
    at,
    make_post_frame,
    make_posts_by_authors,
    frame,
    make_dataframe,
    make_message,
    make_post,
    post_message,
    sample,
)
from tests.compare import assert_same_rows, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("few_state_partitions")


@pytest.fixture
def checkpoint(tmp_path):
    return f"{tmp_path}/checkpoint"


def test_dedupe_emits_first_delivery_immediately_and_drops_duplicates(
    spark, tmp_path, checkpoint
):
    source = StreamingSource(spark, tmp_path)
    posts = Table(spark, f"{tmp_path}/posts", DELIVERY_SCHEMA)
    quarantine = Table(spark, f"{tmp_path}/aside", REJECTED_DELIVERY_SCHEMA)
    first = make_post("first", uri="same")
    second = make_post("second", uri="same")
    near_future = make_post("ahead", at(65), ingested_at=at(60))
    far_future = make_post("far ahead", at(days=999), ingested_at=at(60))
    source.feed(
        build_dedupe_service(source.stream, posts, quarantine, checkpoint),
        [second, first, near_future, far_future, make_post(None)],
    )
    assert collect_sorted_tuples(posts.read(), "text") == [("ahead",), ("first",)]

    next_batch = [
        make_post("third", uri="same"),
        make_post("just in time"),
        make_post("too late", at(0) - MICROSECOND),
    ]
    restarted_service = build_dedupe_service(
        source.stream, posts, quarantine, checkpoint
    )
    source.feed(
        restarted_service, [row | {"ingested_at": at(60)} for row in next_batch]
    )
    assert collect_sorted_tuples(posts.read(), "text") == [
        ("ahead",),
        ("first",),
        ("just in time",),
    ]
    assert collect_sorted_tuples(quarantine.read(), "status") == [
        ("future_dated",),
        ("late",),
        ("missing_required",),
    ]

    assert (
        source.feed(
            restarted_service, [make_post("landed days late", at(days=-2))]
        ).counters["rows_behind_watermark"]
        == 1
    )
    assert collect_sorted_tuples(
        quarantine.read().filter("status = 'out_of_order'"), "text"
    ) == [("landed days late",)]


def test_window_state_survives_restarts_and_crash(spark, tmp_path, checkpoint):
    early_posts = make_posts_by_authors("rain", at(1), 3)
    rows = [
        *early_posts,
        *(row | {"ingested_at": at(50), "text": "rain rain"} for row in early_posts),
        *(make_post("rain", at(2), author, ingested_at=at(55)) for author in "xy"),
        *make_posts_by_authors("snow", at(200)),
        make_post("snow", at(201), "z", ingested_at=at(250)),
    ]
    replay = Replay(
        make_dataframe(spark, rows),
        "ingested_at",
        f"{tmp_path}/input",
        [at(30), at(230)],
    )
    alerts = Table(spark, f"{tmp_path}/alerts", ALERT_SCHEMA)
    assert (
        len(
            replay_with_crash(
                replay,
                build_alert_service(replay.stream(), alerts, checkpoint, LEXICON),
            )
        )
        == 1
    )
    assert collect_sorted_tuples(
        alerts.read(), "window_start", "keyword", "frequency", "unique_authors"
    ) == [
        (at(-5), "rain", 5, 5),
        (at(0), "rain", 5, 5),
        (at(195), "snow", 6, 6),
        (at(200), "snow", 6, 6),
    ]


def test_producer_enriches_posts_quarantines_malformed_frames_and_reports_metrics(
    spark, tmp_path, checkpoint
):
    source = StreamingSource(spark, tmp_path, FRAME_SCHEMA, "relayed_at")
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    quarantine = Table(spark, f"{tmp_path}/quarantine", REJECTED_FRAME_SCHEMA)
    service = build_producer_service(
        source.stream, topic, quarantine, checkpoint, LEXICON
    )
    # The truncated payload is synthetic test data.
    frames = [
        make_post_frame("the #Tag @did:example:x"),
        frame("{cut"),
        make_post_frame(op="delete"),
    ]
    source.feed(service, frames * 2)
    report = source.feed(service, [*frames, make_post_frame("und")])
    assert collect_sorted_tuples(
        decode_posts(topic.read()), "language", "hashtags", "mentions"
    ) == [
        ("de", [], []),
        ("en", ["Tag"], ["did:example:x"]),
    ]
    assert collect_sorted_tuples(quarantine.read(), "payload", "status") == [
        ("{cut", "malformed")
    ]
    assert report.counters == {
        "posts_processed": 2,
        "frames_malformed": 1,
        "frames_skipped": 1,
    }
    assert report.processing_seconds > 0


def test_processor_writes_to_topic_lake_and_snapshot(spark, tmp_path, checkpoint):
    source = StreamingSource(spark, tmp_path, MESSAGE_SCHEMA, "appended_at")
    topic = FolderTopic(spark, f"{tmp_path}/alerts")
    tables = ProcessorTables.under(spark, f"{tmp_path}/lake")
    service = build_processor_service(source.stream, topic, tables, checkpoint, LEXICON)
    posts = [
        *make_posts_by_authors("rain", at(1)),
        *make_posts_by_authors("snow", at(11)),
        make_post("clock", at(86)),
        make_post("old", ingested_at=at(61)),
    ]
    source.feed(service, [*map(post_message, posts), make_message(b"{}")] * 2)
    assert collect_sorted_tuples(tables.current.read(), "window_end", "keyword") == [
        (at(15), "snow")
    ]

    assert service.drain().counters == {"trends_detected": 4}
    assert tables.current.read().count() == 0
    live_posts = get_live_posts(make_dataframe(spark, posts))
    assert_same_rows(
        tables.posts.read().select(*POST_SCHEMA.names),
        live_posts.select(*POST_SCHEMA.names),
    )
    expected_counts = keyword_counts(
        keyword_occurrences(live_posts, LEXICON), Windows()
    )
    assert_same_rows(tables.counts.read().drop("lake_date"), expected_counts)
    assert_same_rows(
        decode_alerts(topic.read()).select(*ALERT_SCHEMA.names),
        tables.alerts.read().select(*ALERT_SCHEMA.names),
    )
    assert collect_sorted_tuples(tables.quarantine.read(), "status") == [
        ("late",),
        ("missing_required",),
    ]


def test_tumbling_windows_compare_with_previous_window_after_restart(
    spark, tmp_path, checkpoint
):
    source = StreamingSource(spark, tmp_path)
    alerts = Table(spark, f"{tmp_path}/alerts", ALERT_SCHEMA)
    rules = TrendRules(Windows(10 * MINUTE, 10 * MINUTE))
    service = build_alert_service(source.stream, alerts, checkpoint, LEXICON, rules)
    source.feed(
        service,
        [
            *make_posts_by_authors("rain", at(0)),
            *make_posts_by_authors("rain", at(10)),
            make_post("clock", at(81)),
        ],
    )
    service.drain()
    assert collect_sorted_tuples(alerts.read(), "window_start", "keyword") == [
        (at(0), "rain")
    ]


def test_long_windows_survive_multiple_batches_and_crash_before_sink_write(
    spark, tmp_path, checkpoint, monkeypatch
):
    source = StreamingSource(spark, tmp_path)
    counts = Table(spark, f"{tmp_path}/counts", COUNT_SCHEMA)
    windows = Windows(3 * HOUR, 20 * MINUTE)
    service = build_count_service(source.stream, counts, checkpoint, LEXICON, windows)
    posts = [make_post(f"rain word{n % 4}", at(n * 13), f"a{n % 5}") for n in range(24)]
    source.feed(service, posts[:10])
    source.feed(service, posts[10:14])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(counts, "append", lambda *_: 1 / 0)
        source.feed(service, posts[14:18])
    source.feed(service, posts[18:])
    service.drain()
    assert_same_rows(
        counts.read(),
        keyword_counts(
            keyword_occurrences(make_dataframe(spark, posts), LEXICON), windows
        ),
    )


def test_totals_update_each_batch_and_survive_crash_between_commits(
    spark, tmp_path, checkpoint, monkeypatch
):
    source = StreamingSource(spark, tmp_path)
    totals = totals_table(spark, f"{tmp_path}/totals")
    service = build_totals_service(source.stream, totals, checkpoint)
    source.feed(service, [make_post("#Rain #rain", at(5), "a")])
    assert collect_sorted_tuples(
        totals.read(), "hashtag", "posts", "unique_authors"
    ) == [("rain", 1, 1)]

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "append", lambda *_: 1 / 0)
        source.feed(
            service,
            [
                make_post("#rain", at(6), "a"),
                make_post("#RAIN", at(1), "b", ingested_at=at(7)),
            ],
        )
    service.catch_up()
    source.feed(service, [make_post("#rain", at(8), "b")])
    assert collect_sorted_tuples(
        totals.read(), "posts", "unique_authors", "first_at", "last_at"
    ) == [(4, 2, at(1), at(8))]


def test_batch_recomputes_to_same_rows_after_cache_eviction(
    spark, tmp_path, checkpoint
):
    source = StreamingSource(spark, tmp_path)
    totals = totals_table(spark, f"{tmp_path}/totals")
    (flow,) = build_totals_service(source.stream, totals, checkpoint).flows

    def write_uncached(batch_df, load_id):
        spark.catalog.clearCache()
        flow.write(batch_df, load_id)

    service = Service(checkpoint, replace(flow, write=write_uncached))
    first_post = make_post("#rain", at(0), "a")
    source.feed(service, [first_post])
    source.feed(service, [first_post, make_post("#rain", at(1), "b")])
    assert collect_sorted_tuples(totals.read(), "posts", "unique_authors") == [(2, 2)]


def test_delayed_post_merges_two_sessions(spark, tmp_path, checkpoint):
    source = StreamingSource(spark, tmp_path)
    sessions = Table(spark, f"{tmp_path}/sessions", SESSION_SCHEMA)
    service = build_session_service(source.stream, sessions, checkpoint)
    source.feed(
        service,
        [
            make_post("#tag", at(0), "a"),
            make_post("#tag", at(60), "a"),
            make_post("#tag", at(90) + MICROSECOND),
        ],
    )
    source.feed(
        service,
        [
            make_post("#tag", at(30), "b", ingested_at=at(90)),
            make_post("clock", at(170)),
        ],
    )
    assert collect_sorted_tuples(sessions.read()) == [("tag", at(0), at(60), 3, 2)]
    service.drain()
    assert collect_sorted_tuples(sessions.read(), "posts", "unique_authors") == [
        (1, 1),
        (3, 2),
    ]


def test_reply_matches_parent_in_either_arrival_order(spark, tmp_path, checkpoint):
    rows = [
        make_post(created_at=at(0), uri="early parent"),
        make_post(created_at=at(110), uri="eager reply", reply_to="slow parent"),
        make_post(created_at=at(124), ingested_at=at(119)),
        make_post(created_at=at(60), uri="slow parent", ingested_at=at(120)),
        make_post(
            created_at=at(60),
            uri="slow reply",
            reply_to="early parent",
            ingested_at=at(120),
        ),
        make_post(
            created_at=at(60) + MICROSECOND,
            reply_to="early parent",
            ingested_at=at(120),
        ),
    ]
    replay = Replay(
        make_dataframe(spark, rows), "ingested_at", f"{tmp_path}/input", [at(120)]
    )
    matches = Table(spark, f"{tmp_path}/matches", REPLY_MATCH_SCHEMA)
    assert replay_with_crash(
        replay, build_reply_service(replay.stream(), matches, checkpoint)
    )
    assert collect_sorted_tuples(matches.read(), "reply_uri", "delay_seconds") == [
        ("eager reply", 3000),
        ("slow reply", 3600),
    ]


def test_notification_cooldown_and_suppressed_count_survive_restarts(
    spark, tmp_path, checkpoint
):
    source = StreamingSource(spark, tmp_path, ALERT_RECORD_SCHEMA, "emitted_at")
    notifications = Table(spark, f"{tmp_path}/sent", NOTIFICATION_SCHEMA)
    service = build_notification_service(source.stream, notifications, checkpoint)
    alerts = [
        alert_record(emitted_at=at(minute))
        for minute in (0, 0, 20, 29, 30, 59, 60, 500)
    ]
    for batch in (alerts[:3] * 2, alerts[2:4], alerts[3:]):
        source.feed(service, batch[::-1])
    assert collect_sorted_tuples(notifications.read(), "record_id", "held_back") == [
        (alerts[index]["record_id"], suppressed_count)
        for index, suppressed_count in [(0, 0), (4, 3), (6, 1), (7, 0)]
    ]


def test_outage_is_visible_while_open_and_closes_in_later_batch(
    spark, tmp_path, checkpoint
):
    source = StreamingSource(spark, tmp_path, METRIC_SAMPLE_SCHEMA, "ts")
    outages = OutageStore(spark, f"{tmp_path}/outages")
    service = build_outage_service(source.stream, outages, checkpoint)
    columns = ("down_from", "last_down_at", "failed_scrapes", "recovered_at")
    source.feed(
        service, [sample(1.0, at(0)), sample(0.0, at(1)), sample(float("nan"), at(2))]
    )
    assert collect_sorted_tuples(outages.read(), *columns) == [(at(1), at(1), 1, None)]
    source.feed(
        service,
        [
            sample(0.0, at(1)),
            sample(0.0, at(900)),
            sample(1.0, at(901)),
            sample(0.0, at(902)),
        ],
    )
    assert collect_sorted_tuples(outages.read(), *columns) == [
        (at(1), at(900), 2, at(901)),
        (at(902), at(902), 1, None),
    ]


def test_replay_with_crash_propagates_real_failures(spark, tmp_path, checkpoint):
    replay = Replay(
        make_dataframe(spark, [make_post()]), "ingested_at", f"{tmp_path}/input", []
    )
    with pytest.raises(StreamingQueryException, match="division by zero"):
        replay_with_crash(
            replay,
            Service(checkpoint, Flow("broken", replay.stream(), lambda *_: 1 / 0)),
            1,
        )
