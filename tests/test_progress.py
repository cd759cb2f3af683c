"""Tests for the stream processor's micro-batch progress metrics."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from groundswell.queries import streams
from groundswell.schemas import MESSAGE_SCHEMA
from groundswell.settings import HOUR
from groundswell.sources.topics import FolderTopic
from groundswell.streaming.processor import ProcessorTables, build_processor_service
from groundswell.streaming.progress import StreamProgress
from tests.builders import (
    LEXICON,
    MICROSECOND,
    StreamingSource,
    at,
    make_posts_by_authors,
    make_message,
    make_post,
    post_message,
    write_inputs,
)
from tests.compare import assert_matches_sql, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("few_state_partitions")


def test_reports_input_lag_and_state_metrics_per_period(spark, tmp_path):
    period_end = at(hours=6) - MICROSECOND
    posts = [
        *make_posts_by_authors("rain", at(300)),
        make_post("old", at(0), ingested_at=period_end),
        make_post("new", at(400), ingested_at=period_end),
    ]
    # The truncated message is synthetic test data.
    messages = [
        *map(post_message, posts),
        make_message(b"{cut", at(hours=6)),
        post_message(make_post("snow", at(hours=7))),
    ]
    data_dir = write_inputs(tmp_path, post_messages=messages * 2)
    report = streams.stream_progress_metrics(spark, data_dir)
    assert_matches_sql(
        report.select(report.columns[:5]), data_dir, streams.PERIOD_INPUT_SQL
    )
    has_state = (col("max_state_rows") >= 5) & (col("max_state_bytes") > 0)
    assert collect_sorted_tuples(
        report.withColumn("has_state", has_state),
        "batches",
        "max_lag_seconds",
        "has_state",
    ) == [
        (1, None, True),
        (1, (420 - 300 + 70) * 60, True),
    ]


def test_replayed_batch_is_counted_once_and_each_message_is_read_once(
    spark, tmp_path, monkeypatch
):
    source = StreamingSource(spark, tmp_path, MESSAGE_SCHEMA, "appended_at")
    topic = FolderTopic(spark, f"{tmp_path}/alerts")
    tables = ProcessorTables.under(spark, f"{tmp_path}/lake")
    progress = StreamProgress(spark, f"{tmp_path}/metrics")
    service = build_processor_service(
        source.stream,
        topic,
        tables,
        f"{tmp_path}/checkpoint",
        LEXICON,
        progress=progress,
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="division by zero"
    ):
        patch.setattr(tables.quarantine, "append", lambda *_: 1 / 0)
        source.feed(
            service,
            [
                *map(post_message, make_posts_by_authors("rain", at(1))),
                make_message(b"{}"),
            ],
        )
    assert collect_sorted_tuples(
        progress.report(HOUR), "input_rows", "batches", "max_state_rows"
    ) == [(6, 1, None)]

    input_row_counts = []
    original_record_engine = progress._record_engine
    progress._record_engine = lambda report: (
        input_row_counts.append(report.numInputRows),
        original_record_engine(report),
    )
    service.catch_up()
    assert collect_sorted_tuples(
        progress.report(HOUR), "input_rows", "bad_rows", "batches", "max_state_rows"
    ) == [(6, 1, 1, 8)]
    assert sum(input_row_counts) == 6
