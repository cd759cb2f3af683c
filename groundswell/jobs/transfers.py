"""Batch jobs that move records between the feed, topics and tables, quarantining invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from groundswell.operators.posts import dedupe_posts
from groundswell.operators.validation import OK, validate_alerts, get_violations
from groundswell.plans.reuse import materialize
from groundswell.schemas import LONG, POST_SCHEMA, record
from groundswell.session import run_concurrently
from groundswell.sources.feed import is_rejected_frame, parse_frames
from groundswell.sources.messages import (
    POSITION_COLUMNS,
    decode_posts,
    encode_alerts,
    encode_posts,
)
from groundswell.sources.table import Table
from groundswell.sources.topics import Topic

INGESTED_POST_SCHEMA = record(record(frame_seq=LONG), POST_SCHEMA)


def ingest_frames(
    frames: DataFrame, posts_table: Table, quarantine: Table
) -> DataFrame:
    """Store the posts created by ``frames``, quarantine invalid frames, and return each frame's status and post."""
    rejected_payload = when(is_rejected_frame(), col("payload"))
    parsed = materialize(
        parse_frames(frames.distinct()).withColumn("payload", rejected_payload)
    )
    run_concurrently(
        frames.sparkSession,
        lambda: posts_table.insert_new(
            parsed.filter(col("status") == OK), ["frame_seq"]
        ),
        lambda: quarantine.insert_new(
            parsed.filter(is_rejected_frame()), ["frame_seq"]
        ),
    )
    return parsed.select("frame_seq", "status", *POST_SCHEMA.names)


def consume_posts(messages: DataFrame, quarantine: Table) -> DataFrame:
    """Decode ``messages``, quarantine invalid ones, and return each message's position, status and post."""
    is_invalid = col("status") != OK
    raw_columns = {
        name: when(is_invalid, col(name)) for name in ("msg_key", "msg_value")
    }
    decoded = materialize(decode_posts(messages.distinct()).withColumns(raw_columns))
    quarantine.insert_new(decoded.filter(is_invalid), POSITION_COLUMNS)
    return decoded.select(*POSITION_COLUMNS, "status", *POST_SCHEMA.names)


def publish_posts(deliveries: DataFrame, topic: Topic) -> None:
    """Deduplicate and publish complete posts, each with the sequence number of its first delivery."""
    topic.publish(encode_posts(dedupe_posts(deliveries), "seq", "ingested_at"))


def publish_alerts(records: DataFrame, topic: Topic, quarantine: Table) -> None:
    """Publish distinct valid alert records, including revisions, and quarantine invalid ones."""
    valid_records = validate_alerts(records, "drop").distinct()
    run_concurrently(
        records.sparkSession,
        lambda: topic.publish(encode_alerts(valid_records, "record_id", "emitted_at")),
        lambda: quarantine.insert_new(
            get_violations(validate_alerts(records)).distinct(), ["record_id"]
        ),
    )
