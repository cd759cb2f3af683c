"""Provisional alerts are emitted at their deadline and finalized when their window closes."""

import json

import pytest
from pyspark.errors import StreamingQueryException

from groundswell import TrendRules
from groundswell.operators.backtests import sweep_grace_periods
from groundswell.operators.posts import get_live_posts
from groundswell.operators.trends import (
    detect_trends,
    pane_counts,
    count_panes_by_arrival,
    compute_provisional_trends,
)
from groundswell.schemas import ALERT_SCHEMA, MESSAGE_SCHEMA
from groundswell.settings import MINUTE, Windows
from groundswell.sources.messages import REJECTED_MESSAGE_SCHEMA
from groundswell.sources.table import Table
from groundswell.sources.topics import FolderTopic
from groundswell.streaming.early import AlertLog, build_early_alert_service
from tests.builders import (
    LEXICON,
    MICROSECOND,
    StreamingSource,
    at,
    make_posts_by_authors,
    make_message,
    make_post,
    post_message,
    with_terms,
)
from tests.compare import assert_same_rows, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("few_state_partitions")


def test_post_past_one_deadline_counts_in_later_windows(spark):
    posts = [
        *make_posts_by_authors("prompt", at(1), ingested_at=at(10) - MICROSECOND),
        *make_posts_by_authors("slow", at(1), ingested_at=at(10)),
        *make_posts_by_authors("steady", at(1), ingested_at=at(22)),
        *make_posts_by_authors("steady", at(11)),
    ]
    alerts = compute_provisional_trends(
        with_terms(spark, posts), TrendRules(), "ingested_at", 5 * MINUTE
    )
    assert collect_sorted_tuples(alerts, "window_start", "keyword") == [
        (at(-5), "prompt"),
        (at(0), "prompt"),
        (at(0), "slow"),
        (at(5), "steady"),
    ]


def test_backtest_reports_precision_and_recall_per_grace_period(spark):
    posts = [
        *make_posts_by_authors("rain", at(11)),
        *make_posts_by_authors("usual", at(11)),
        *make_posts_by_authors("usual", at(1), ingested_at=at(22)),
        *make_posts_by_authors("hail", at(11), 6, ingested_at=at(25)),
    ]
    rules = TrendRules(Windows(10 * MINUTE, 10 * MINUTE), observed_from=at(0))
    assert collect_sorted_tuples(
        sweep_grace_periods(
            with_terms(spark, posts), rules, "ingested_at", [0, 5, 5, 6]
        )
    ) == [
        (0, 1, 1, 1, 1, 0.5, 0.5),
        (5, 1, 0, 1, 1, 1.0, 0.5),
        (6, 2, 0, 0, 0, 1.0, 1.0),
    ]
    assert collect_sorted_tuples(
        sweep_grace_periods(with_terms(spark, []), rules, "ingested_at", [5])
    ) == [(5, 0, 0, 0, 0, None, None)]


def test_alerts_are_emitted_on_time_and_finalized_exactly_once_across_restarts_and_crash(
    spark, tmp_path, monkeypatch
):
    source = StreamingSource(spark, tmp_path, MESSAGE_SCHEMA, "appended_at")
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    alert_log = AlertLog(spark, f"{tmp_path}/log")
    quarantine = Table(spark, f"{tmp_path}/quarantine", REJECTED_MESSAGE_SCHEMA)
    rules = TrendRules(observed_from=at(-5))
    service = build_early_alert_service(
        source.stream,
        alert_log,
        quarantine,
        f"{tmp_path}/checkpoint",
        LEXICON,
        rules,
        topic=topic,
    )
    on_time_posts = [
        *make_posts_by_authors("rain", at(11)),
        *make_posts_by_authors("usual", at(11)),
    ]
    delayed_posts = [
        *make_posts_by_authors("usual", at(1)),
        *make_posts_by_authors("hail", at(11)),
        make_post("rain", at(11), "z"),
    ]
    delayed_posts = [
        row | {"ingested_at": at(40)}
        for row in [*delayed_posts, on_time_posts[0] | {"text": "rain rain"}]
    ]

    # These synthetic messages are empty: even an invalid message advances the stream's clock.
    source.feed(
        service,
        [*map(post_message, on_time_posts), make_message(b"", at(20) - MICROSECOND)],
    )
    assert alert_log.read().count() == 0
    source.feed(service, [make_message(b"", at(20))])
    assert collect_sorted_tuples(
        alert_log.standing(), "status", "window_start", "keyword"
    ) == [
        ("provisional", at(5), "rain"),
        ("provisional", at(5), "usual"),
    ]

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="division by zero"
    ):
        patch.setattr(Table, "replace", lambda *_, **__: 1 / 0)
        source.feed(
            service,
            map(
                post_message,
                [*delayed_posts, make_post("too late", at(11), ingested_at=at(80))],
            ),
        )
    source.feed(service, [post_message(make_post("rain", at(14)))])
    assert collect_sorted_tuples(
        alert_log.standing(), "status", "window_start", "keyword", "frequency"
    ) == [
        ("added", at(5), "hail", 5),
        ("confirmed", at(5), "rain", 6),
        ("provisional", at(10), "rain", 5),
        ("provisional", at(10), "usual", 5),
    ]

    assert service.drain().counters["rows_behind_watermark"] == 1
    expected_alerts = detect_trends(
        get_live_posts(with_terms(spark, on_time_posts + delayed_posts)), rules
    )
    assert_same_rows(alert_log.standing().select(*ALERT_SCHEMA.names), expected_alerts)
    expected_statuses = (
        ["added"] * 2 + ["confirmed"] * 2 + ["provisional"] * 4 + ["withdrawn"] * 2
    )
    assert [
        status for (status,) in collect_sorted_tuples(alert_log.read(), "status")
    ] == expected_statuses
    published = dict(collect_sorted_tuples(topic.read(), "msg_offset", "msg_value"))
    assert (
        sorted(json.loads(value)["status"] for value in published.values())
        == expected_statuses
    )
    assert collect_sorted_tuples(quarantine.read(), "status") == [
        ("late",),
        *[("missing_required",)] * 2,
        ("out_of_order",),
    ]


def test_pane_counts_are_reused_across_grace_periods(spark, monkeypatch):
    rows = [
        make_post("rain", at(n / 4), f"a{n}", ingested_at=at(n / 4 + n % 9 * 1.5 - 1))
        for n in range(60)
    ]
    posts = with_terms(spark, rows)
    rules = TrendRules()
    grace_periods = [0 * MINUTE, 1.5 * MINUTE]
    panes = count_panes_by_arrival(posts, rules, "ingested_at", grace_periods)
    for grace in grace_periods:
        expected = compute_provisional_trends(posts, rules, "ingested_at", grace)
        assert_same_rows(
            compute_provisional_trends(posts, rules, "ingested_at", grace, panes=panes),
            expected,
        )

    calls = []
    monkeypatch.setattr(
        "groundswell.operators.trends.pane_counts",
        lambda *args: calls.append(1) or pane_counts(*args),
    )
    assert (
        sweep_grace_periods(posts, rules, "ingested_at", [0, 1, 5]).count() == 3
        and len(calls) == 2
    )
