"""Tests for late data, state eviction and metrics in long-running or backlogged streaming services."""

from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from groundswell import Lateness, Windows
from groundswell.operators.arrivals import audit_offsets
from groundswell.operators.counts import keyword_counts
from groundswell.operators.monitoring import counter_rates
from groundswell.operators.terms import keyword_occurrences
from groundswell.schemas import (
    ALERT_RECORD_SCHEMA,
    COUNT_SCHEMA,
    FRAME_SCHEMA,
    MESSAGE_SCHEMA,
    METRIC_SAMPLE_SCHEMA,
)
from groundswell.session import CHECKPOINT_DIR_KEY, session_settings
from groundswell.settings import DAY, HOUR, MINUTE, BatchLimit
from groundswell.sources.feed import REJECTED_FRAME_SCHEMA
from groundswell.sources.table import Table, open_table
from groundswell.sources.topics import FolderTopic
from groundswell.streaming import trackers
from groundswell.streaming.dashboard import LiveDashboard, build_dashboard_service
from groundswell.streaming.metrics import (
    PRODUCER,
    ServiceMetrics,
    read_recorded_samples,
)
from groundswell.streaming.processor import ProcessorTables, build_processor_service
from groundswell.streaming.producer import build_producer_service
from groundswell.streaming.replay import Replay
from groundswell.streaming.service import LATE_RECORDS
from groundswell.streaming.serving import build_serving
from groundswell.streaming.trackers import Setup
from groundswell.streaming.trends import build_count_service
from tests.builders import (
    LEXICON,
    StreamingSource,
    alert_record,
    at,
    make_post_frame,
    make_posts_by_authors,
    make_dataframe,
    make_message,
    make_post,
    post_message,
    sample,
)
from tests.compare import assert_same_rows, collect_dicts, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("few_state_partitions")


def test_backlog_runs_in_bounded_micro_batches_and_matches_batch_result(
    spark, tmp_path
):
    posts = make_dataframe(
        spark,
        [
            make_post(f"rain word{n % 7}", at(n * 37 % 600), f"a{n % 5}")
            for n in range(600)
        ],
    )
    source = StreamingSource(spark, tmp_path)
    counts = Table(spark, f"{tmp_path}/counts", COUNT_SCHEMA)
    source.topic.publish(posts, files=4)
    report = build_count_service(
        source.topic.stream(BatchLimit(bytes=1)),
        counts,
        f"{tmp_path}/checkpoint",
        LEXICON,
    ).drain()
    assert report.batches >= 6 and not report.counters
    assert_same_rows(
        counts.read(), keyword_counts(keyword_occurrences(posts, LEXICON), Windows())
    )


def test_every_post_is_counted_or_stored_as_late_record(spark, tmp_path):
    source = StreamingSource(spark, tmp_path)
    tracker = trackers.keyword_counts(Setup(source.stream, str(tmp_path)))
    source.feed(tracker.service, [make_post("", at(172))])
    delayed_posts = [
        make_post("lost", at(99), mentions=[], hashtags=[]),
        make_post("open", at(100)),
        make_post("open", at(103)),
    ]
    assert source.feed(tracker.service, delayed_posts).counters == {
        "rows_behind_watermark": 1
    }
    tracker.service.drain()
    assert (
        collect_sorted_tuples(tracker.read(), "keyword", "count") == [("open", 2)] * 2
    )
    assert_same_rows(
        open_table(spark, f"{tmp_path}/checkpoint/{LATE_RECORDS}").read(),
        make_dataframe(spark, delayed_posts[:1]),
    )


def test_outage_is_recorded_for_lagging_instance(spark, tmp_path):
    source = StreamingSource(spark, tmp_path, METRIC_SAMPLE_SCHEMA, "ts")
    tracker = trackers.service_outages(Setup(source.stream, str(tmp_path)))
    source.feed(tracker.service, [sample(1.0, at(days=1))])
    source.feed(
        tracker.service, [sample(0.0, at(0), instance="slow"), sample(0.0, at(5))]
    )
    source.feed(tracker.service, [sample(1.0, at(1), instance="slow")])
    assert collect_sorted_tuples(
        tracker.read(), "instance", "down_from", "recovered_at"
    ) == [("slow", at(0), at(1))]
    assert collect_sorted_tuples(
        open_table(spark, f"{tmp_path}/checkpoint/{LATE_RECORDS}").read(), "ts"
    ) == [(at(5),)]


def test_notifier_respects_configured_out_of_order_tolerance(spark, tmp_path):
    source = StreamingSource(spark, tmp_path, ALERT_RECORD_SCHEMA, "emitted_at")
    tracker = trackers.alert_notifications(
        Setup(source.stream, str(tmp_path), lateness=Lateness(disorder=5 * HOUR))
    )
    watermark_alert = alert_record("clock", emitted_at=at(hours=6))
    for batch in (
        [watermark_alert],
        [watermark_alert],
        [alert_record("slow", emitted_at=at(hours=2)), alert_record("stale")],
    ):
        source.feed(tracker.service, batch)
    assert collect_sorted_tuples(tracker.read(), "keyword") == [("clock",), ("slow",)]
    assert collect_sorted_tuples(
        open_table(spark, f"{tmp_path}/checkpoint/{LATE_RECORDS}").read(), "keyword"
    ) == [("stale",)]


@pytest.mark.parametrize(
    "wire, state, pieces_per_day",
    [
        (trackers.keyword_counts, "recent-posts", 1),
        (trackers.reply_matches, "recent-posts", 2),
        (trackers.hashtag_totals, "authors", 1),
        (trackers.hashtag_sessions, "authors", 1),
    ],
)
def test_state_tables_evict_expired_state(spark, tmp_path, wire, state, pieces_per_day):
    source = StreamingSource(spark, tmp_path)
    source.topic.publish(
        make_dataframe(
            spark,
            [
                make_post("#tag", at(minute, days=day))
                for day in range(8)
                for minute in (1, 76)
            ],
        ),
        files=8,
    )
    assert (
        wire(Setup(source.topic.stream(BatchLimit(bytes=1)), str(tmp_path)))
        .service.catch_up()
        .batches
        >= 8
    )
    table = open_table(spark, f"{tmp_path}/checkpoint/{state}")
    # The watermark used to filter late rows lags by two batches, so the last three of the eight days may still be needed.
    assert (
        table.version >= 7
        and table.pieces_per_partition().total() <= 3 * pieces_per_day
    )


def test_alerts_reach_cache_and_notifier_via_topic_without_leaking_checkpoints(
    spark, tmp_path
):
    shared_checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    checkpoints_before = set(shared_checkpoint_dir.iterdir())
    source = StreamingSource(spark, tmp_path, MESSAGE_SCHEMA, "appended_at")
    topic = FolderTopic(spark, f"{tmp_path}/alerts")
    tables = ProcessorTables.under(spark, f"{tmp_path}/lake")
    processor = build_processor_service(
        source.stream, topic, tables, f"{tmp_path}/checkpoint", LEXICON
    )
    serving = build_serving(
        topic.stream(), f"{tmp_path}/lake", f"{tmp_path}/checkpoint"
    )
    source.feed(
        processor,
        map(
            post_message,
            [
                *make_posts_by_authors("rain", at(1)),
                *make_posts_by_authors("rain", at(26)),
                make_post("", at(200)),
            ],
        ),
    )
    source.feed(processor, [post_message(make_post("rain", at(2)))])
    assert collect_sorted_tuples(tables.quarantine.read(), "status") == [
        ("out_of_order",)
    ]
    assert collect_sorted_tuples(
        audit_offsets(topic.read()), "messages", "repeats"
    ) == [(4, 0)]

    # This corrupt message is synthetic test data.
    topic.publish(make_dataframe(spark, [make_message(b"{cut")], MESSAGE_SCHEMA))
    for service in serving.services.values():
        service.catch_up()
    assert collect_sorted_tuples(
        serving.trace(tables.alerts.read()), "window_end", "cached", "notified"
    ) == [
        (at(5), False, True),
        (at(10), False, False),
        (at(30), False, False),
        (at(35), True, True),
    ]
    assert collect_sorted_tuples(serving.quarantine.read(), "msg_value") == [(b"{cut",)]
    assert set(shared_checkpoint_dir.iterdir()) == checkpoints_before


def test_service_metrics_survive_restart_and_crash_between_commits(
    spark, tmp_path, monkeypatch
):
    source = StreamingSource(spark, tmp_path, FRAME_SCHEMA, "relayed_at")
    topic = FolderTopic(spark, f"{tmp_path}/topic")

    def make_producer():
        quarantine = Table(spark, f"{tmp_path}/bad", REJECTED_FRAME_SCHEMA)
        metrics = ServiceMetrics(spark, str(tmp_path), PRODUCER)
        return build_producer_service(
            source.stream,
            topic,
            quarantine,
            f"{tmp_path}/checkpoint",
            LEXICON,
            metrics=metrics,
        )

    source.feed(make_producer(), [make_post_frame(), make_post_frame()])
    failing_producer = make_producer()
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(failing_producer.metrics.samples, "append", lambda *_: 1 / 0)
        source.feed(failing_producer, [make_post_frame()])
    make_producer().catch_up()

    durations = [
        seconds
        for (seconds,) in collect_sorted_tuples(
            failing_producer.metrics.durations.read(), "duration_seconds"
        )
    ]
    summary = collect_dicts(failing_producer.metrics.summary())
    assert len(summary) == 15 and len(durations) == 2
    for row in summary:
        assert row["bucket_count"] == sum(
            seconds <= float(row["le"]) for seconds in durations
        )
        assert (row["counter_total"], row["observations"], row["sum_seconds"]) == (
            3,
            2,
            sum(durations),
        )
    rates = counter_rates(
        read_recorded_samples(spark, str(tmp_path)), Windows(2 * DAY, DAY)
    )
    assert max(collect_sorted_tuples(rates, "metric", "increase", "resets")) == (
        "posts_processed_total",
        3,
        0,
    )


def test_dashboard_refresh_waits_for_samples_and_advances_served_range(spark, tmp_path):
    source = StreamingSource(spark, tmp_path, METRIC_SAMPLE_SCHEMA, "ts")
    dashboard = LiveDashboard(spark, str(tmp_path))
    service = build_dashboard_service(
        source.stream, dashboard, f"{tmp_path}/checkpoint", MINUTE, 2 * MINUTE
    )
    source.feed(service, [sample(1.0, at(0)), sample(7.0, at(1), "unshown")])
    assert collect_sorted_tuples(dashboard.served.read(), "eval_at", "value") == [
        (at(0), 1)
    ]
    source.feed(
        service,
        [
            sample(0.0, at(1)),
            sample(7.0, at(6.5), "unshown"),
            sample(7.0, at(0), "unshown"),
        ],
    )
    assert service.drain().counters == {"rows_behind_watermark": 1}
    assert collect_sorted_tuples(
        dashboard.read(), "eval_at", "value", "on_display"
    ) == [(at(minute), minute == 0, minute == 5) for minute in range(6)]


def test_future_dated_samples_do_not_evict_other_dashboard_series(spark, tmp_path):
    source = StreamingSource(spark, tmp_path, METRIC_SAMPLE_SCHEMA, "ts")
    dashboard = LiveDashboard(spark, str(tmp_path))
    service = build_dashboard_service(
        source.stream, dashboard, f"{tmp_path}/checkpoint", MINUTE, 2 * MINUTE
    )
    future_samples = [
        sample(1.0, at(days=days), instance="fast") for days in (1, 99_998, 99_999)
    ]
    source.feed(service, [sample(1.0, at(0)), *future_samples])
    assert source.feed(service, [sample(1.0, at(n)) for n in range(1, 6)]).counters == {
        "rows_behind_watermark": 2
    }
    assert collect_sorted_tuples(dashboard.served.read(), "instance", "eval_at") == [
        ("test:1", at(n)) for n in (2, 3, 4)
    ]


def test_replay_enforces_batch_size_limit_with_explicit_stops(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("groundswell.streaming.replay.MAX_ROWS_PER_PARTITION", 10)
    replay = Replay(
        make_dataframe(spark, [make_post("", at(n)) for n in range(100)]),
        "ingested_at",
        str(tmp_path),
        [at(7)],
    )
    assert at(7) in replay.cuts
    assert (
        max(end - start for start, end in pairwise([at(0), *replay.cuts, at(99)]))
        <= 20 * MINUTE
    )


def test_replay_uses_more_partitions_than_cores_only_when_partitions_are_full(
    spark, tmp_path
):
    def get_partition_count(rows_per_slice):
        capture = spark.range(rows_per_slice).selectExpr(
            "timestamp_seconds(id) AS arrived_at"
        )
        return Replay(capture, "arrived_at", str(tmp_path), stops=[]).partitions

    cores = spark.sparkContext.defaultParallelism
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(50 * cores)}):
        assert [
            get_partition_count(num_rows)
            for num_rows in (10, 50_000 * cores, 300_000 * cores)
        ] == [1, cores, 3 * cores]


def test_replay_rounds_partition_count_up_to_multiple_of_cores(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    capture = spark.range(130_000 * cores).selectExpr(
        "timestamp_seconds(id) AS arrived_at"
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(50 * cores)}):
        assert (
            Replay(capture, "arrived_at", str(tmp_path), stops=[]).partitions
            == 2 * cores
        )
