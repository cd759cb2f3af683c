"""Steps that reuse a micro-batch read it from files, so their tasks report no metrics for the streaming plan."""

import pytest

from groundswell.schemas import ALERT_RECORD_SCHEMA, FRAME_SCHEMA, MESSAGE_SCHEMA
from groundswell.sources.feed import REJECTED_FRAME_SCHEMA
from groundswell.sources.table import Table
from groundswell.sources.topics import FolderTopic
from groundswell.streaming import notifications
from groundswell.streaming.processor import ProcessorTables, build_processor_service
from groundswell.streaming.producer import build_producer_service
from tests.builders import (
    LEXICON,
    StreamingSource,
    alert_record,
    at,
    make_post_frame,
    make_dataframe,
    make_message,
    make_post,
    post_message,
)

pytestmark = pytest.mark.usefixtures("few_state_partitions")


def track_input_file_counts(monkeypatch, target, func_name):
    """Patch ``func_name`` on ``target`` and return a list that records its DataFrame's input file count on each call."""
    original = getattr(target, func_name)
    file_counts = []
    monkeypatch.setattr(
        target,
        func_name,
        lambda df, *args: file_counts.append(len(df.inputFiles()))
        or original(df, *args),
    )
    return file_counts


def make_stream(spark, base_dir, rows, schema, arrival_column):
    source = StreamingSource(spark, base_dir, schema, arrival_column)
    source.topic.publish(make_dataframe(spark, rows, schema))
    return source.stream


def test_processor_materializes_released_posts_before_downstream_steps(
    spark, tmp_path, monkeypatch
):
    messages = make_stream(
        spark,
        tmp_path,
        [post_message(make_post("rain", at(1)))],
        MESSAGE_SCHEMA,
        "appended_at",
    )
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    tables = ProcessorTables.under(spark, f"{tmp_path}/lake")
    file_counts = track_input_file_counts(monkeypatch, tables.posts, "append")
    build_processor_service(
        messages, topic, tables, f"{tmp_path}/checkpoint", LEXICON
    ).drain()
    assert file_counts and all(file_counts) and tables.posts.read().count() == 1


def test_notifier_coalesces_alerts_from_state_partitions(spark, tmp_path, monkeypatch):
    records = make_stream(
        spark,
        tmp_path,
        [alert_record(f"word{n}") for n in range(9)],
        ALERT_RECORD_SCHEMA,
        "emitted_at",
    )
    sent_table = Table(spark, f"{tmp_path}/sent", notifications.NOTIFICATION_SCHEMA)
    file_counts = track_input_file_counts(monkeypatch, notifications, "_pauses")
    notifications.build_notification_service(
        records, sent_table, f"{tmp_path}/checkpoint"
    ).catch_up()
    assert file_counts == [1] and sent_table.read().count() == 9


def test_producer_materializes_messages_before_topic_sorts_them(
    spark, tmp_path, monkeypatch
):
    frames = make_stream(
        spark,
        tmp_path,
        [make_post_frame("rain"), make_post_frame("snow")],
        FRAME_SCHEMA,
        "relayed_at",
    )
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    quarantine = Table(spark, f"{tmp_path}/bad", REJECTED_FRAME_SCHEMA)
    file_counts = track_input_file_counts(monkeypatch, topic, "publish")
    build_producer_service(
        frames, topic, quarantine, f"{tmp_path}/checkpoint", LEXICON
    ).catch_up()
    assert file_counts and all(file_counts) and topic.read().count() == 2


def test_processor_coalesces_rejected_messages_before_quarantine_lookup(
    spark, tmp_path, monkeypatch
):
    # These synthetic messages are intentionally malformed.
    messages = make_stream(
        spark,
        tmp_path,
        [make_message(b"{") for _ in range(9)],
        MESSAGE_SCHEMA,
        "appended_at",
    )
    topic = FolderTopic(spark, f"{tmp_path}/topic")
    tables = ProcessorTables.under(spark, f"{tmp_path}/lake")
    file_counts = track_input_file_counts(
        monkeypatch, tables.quarantine, "append_unseen"
    )
    build_processor_service(
        messages, topic, tables, f"{tmp_path}/checkpoint", LEXICON
    ).catch_up()
    assert file_counts == [1] and tables.quarantine.read().count() == 9
