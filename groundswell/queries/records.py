"""Queries that read, validate and publish records, and audit their ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit

from groundswell.jobs import transfers
from groundswell.operators.arrivals import audit_offsets, lateness_profile
from groundswell.operators.drift import detect_schema_drift
from groundswell.operators.validation import (
    conform_posts,
    validate_alerts,
    validate_counts,
)
from groundswell.queries import sql
from groundswell.queries.common import load_stored_posts
from groundswell.schemas import (
    ALERT_SCHEMA,
    ALERT_RECORD_SCHEMA,
    COUNT_SCHEMA,
    POST_SCHEMA,
    quarantine_schema,
)
from groundswell.session import new_work_dir
from groundswell.sources.feed import REJECTED_FRAME_SCHEMA, FrameLandingZone
from groundswell.sources.inputs import input_path, read_input
from groundswell.sources.messages import (
    POSITION_COLUMNS,
    REJECTED_MESSAGE_SCHEMA,
    decode_alerts,
    decode_posts,
    decode_value_utf8,
)
from groundswell.sources.table import Table
from groundswell.sources.topics import FolderTopic


def posts_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform each delivered row to the post schema, flagging rows that lack a required field."""
    return conform_posts(_read_raw_input(spark, data_dir, "posts")).select(
        "seq", *POST_SCHEMA.names, "violation"
    )


CONFORMED_POSTS_SQL = f"""
SELECT seq, uri, author_did, text, created_at, language, reply_to,
       coalesce(mentions, []) AS mentions, coalesce(hashtags, []) AS hashtags,
       if({sql.IS_COMPLETE}, NULL, 'missing_required') AS violation
FROM posts"""


def counts_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each count record with the first validation rule it violates, if any."""
    return validate_counts(_read_raw_input(spark, data_dir, "count_records")).select(
        "record_id", *COUNT_SCHEMA.names, "violation"
    )


COUNT_VIOLATIONS_SQL = (
    f"SELECT record_id, {sql.COUNT_FIELDS}, violation FROM ({sql.CHECKED_COUNTS})"
)


def alerts_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert record with the first validation rule it violates, if any."""
    return validate_alerts(_read_raw_input(spark, data_dir, "alert_records")).select(
        "record_id", *ALERT_SCHEMA.names, "violation"
    )


ALERT_VIOLATIONS_SQL = (
    f"SELECT record_id, {sql.ALERT_FIELDS}, violation FROM ({sql.CHECKED_ALERTS})"
)


def posts_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate posts by uri, keeping the first complete delivery. This is the input to the batch jobs on posts."""
    return load_stored_posts(spark, data_dir)


FIRST_DELIVERIES_SQL = sql.DEDUPED_POSTS


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw feed as JSON files, load its posts into a table, and return each frame's ingestion status."""
    work_dir = new_work_dir(spark, "feed-ingest")
    landing_zone = FrameLandingZone(spark, f"{work_dir}/frames")
    landing_zone.publish(read_input(spark, data_dir, "feed_frames"))
    post_table = Table(spark, f"{work_dir}/posts", transfers.INGESTED_POST_SCHEMA)
    return transfers.ingest_frames(
        landing_zone.read(),
        post_table,
        Table(spark, f"{work_dir}/quarantine", REJECTED_FRAME_SCHEMA),
    )


FRAME_OUTCOMES_SQL = f"SELECT frame_seq, status, {sql.null_unless_ok(sql.POST_FIELDS)} FROM ({sql.parsed_frames()})"


def post_messages_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the stored posts to a topic, and read back each message with its decoded post."""
    topic = FolderTopic(spark, new_work_dir(spark, "post-topic"))
    transfers.publish_posts(read_input(spark, data_dir, "posts"), topic)
    return decode_posts(topic.read()).select(
        col("msg_key").cast("string").alias("message_key"),
        col("msg_value").cast("string").alias("message_value"),
        *POST_SCHEMA.names,
    )


def post_messages_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post topic message with its status and decoded post. Invalid messages are also quarantined."""
    quarantine = Table(
        spark, new_work_dir(spark, "quarantine"), REJECTED_MESSAGE_SCHEMA
    )
    return transfers.consume_posts(
        read_input(spark, data_dir, "post_messages"), quarantine
    )


MESSAGE_OUTCOMES_SQL = f"""
SELECT partition_id, msg_offset, status, {sql.null_unless_ok(sql.POST_FIELDS)} FROM ({sql.DECODED_MESSAGES})"""


def alert_messages_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid alert records to a topic, and read them back as a consumer would."""
    work_dir = new_work_dir(spark, "alert-publishing")
    topic = FolderTopic(spark, f"{work_dir}/topic")
    quarantine = Table(
        spark, f"{work_dir}/quarantine", quarantine_schema(ALERT_RECORD_SCHEMA)
    )
    transfers.publish_alerts(
        read_input(spark, data_dir, "alert_records"), topic, quarantine
    )
    return decode_alerts(topic.read()).select(
        col("msg_offset").alias("record_id"),
        col("msg_key").cast("string").alias("message_key"),
        *ALERT_SCHEMA.names,
    )


PUBLISHED_ALERTS_SQL = f"""
SELECT record_id,
       strftime(window_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ|') || coalesce(keyword, '') AS message_key,
       {sql.ALERT_FIELDS}
FROM ({sql.VALID_ALERTS})"""


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offset gaps, duplicates and volume per partition of the post topic, to check for message loss."""
    return audit_offsets(read_input(spark, data_dir, "post_messages"))


OFFSET_AUDIT_SQL = """
WITH offsets AS (
    SELECT partition_id, msg_offset, count(*) AS copies, coalesce(max(octet_length(msg_value)), 0) AS bytes,
           coalesce(msg_offset - lag(msg_offset) OVER (PARTITION BY partition_id ORDER BY msg_offset) - 1, 0) AS gap
    FROM post_messages GROUP BY partition_id, msg_offset)
SELECT partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS messages,
       sum(copies - 1)::BIGINT AS repeats, count(*) FILTER (gap > 0) AS gaps, sum(gap)::BIGINT AS missing,
       max(gap) AS largest_gap, sum(bytes)::BIGINT AS value_bytes
FROM offsets GROUP BY partition_id"""


def arrival_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize post ingestion delay per hour, to tune the allowed lateness and detect stalls."""
    return lateness_profile(load_stored_posts(spark, data_dir))


LATENESS_PROFILE_SQL = f"""
SELECT {sql.floor_to("ingested_at", 60)} AS hour_start, count(*) AS posts,
       count(*) FILTER (delay > 60) AS over_1_minute, count(*) FILTER (delay > 600) AS over_10_minutes,
       count(*) FILTER (delay > 3600) AS over_60_minutes, count(*) FILTER (delay < -300) AS future_dated,
       list_sort(list(delay))[(count(*) + 1) // 2] AS median_delay,
       list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_delay
FROM (SELECT ingested_at, {sql.seconds_between("created_at", "ingested_at")} AS delay FROM ({sql.DEDUPED_POSTS}))
GROUP BY hour_start"""


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON fields and types seen each day in the feed and the post topic, flagging new ones."""
    frames, messages = (
        read_input(spark, data_dir, name) for name in ("feed_frames", "post_messages")
    )
    feed_payloads = frames.select(
        lit("feed"), array("frame_seq"), "relayed_at", "payload"
    )
    topic_payloads = messages.select(
        lit("topic"), array(*POSITION_COLUMNS), "appended_at", decode_value_utf8()
    )
    return detect_schema_drift(
        feed_payloads.union(topic_payloads).toDF(
            "source", "position", "arrived_at", "json"
        )
    )


FIELD_SIGHTINGS_SQL = f"""
WITH RECURSIVE arrived AS (
    SELECT DISTINCT 'feed' AS source, [frame_seq] AS id, relayed_at AS arrived_at, payload AS body FROM feed_frames
    UNION ALL
    SELECT DISTINCT 'topic', [partition_id, msg_offset], appended_at, try(decode(msg_value)) FROM post_messages),
objects AS MATERIALIZED (
    SELECT *, {sql.utc_date("arrived_at")} AS arrival_date, count(*) OVER (PARTITION BY source, arrival_date) AS total
    FROM arrived WHERE json_type(if(json_valid(body), body, NULL)) = 'OBJECT'),
walk(source, id, path, node) AS (
    SELECT source, id, '$', body::JSON FROM objects
    UNION ALL
    SELECT source, walk.id, walk.path || if(json_type(node) = 'ARRAY', '[]', '.' || member.key), member.value
    FROM walk, json_each(node) AS member WHERE json_type(node) IN ('OBJECT', 'ARRAY'))
SELECT source, arrival_date, path, json_type, count(DISTINCT id) AS documents, documents / total AS share,
       min(min(arrived_at)) OVER (PARTITION BY source, path, json_type) AS first_seen,
       {sql.utc_date("first_seen")} = arrival_date AS is_new
FROM (SELECT *, CASE WHEN json_type(node) = 'VARCHAR' THEN 'string'
                     WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                     ELSE coalesce(lower(json_type(node)), 'null') END AS json_type
      FROM walk WHERE path <> '$')
JOIN objects USING (source, id) GROUP BY source, arrival_date, path, json_type, total"""


def _read_raw_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input with the schema inferred from its files, since an explicit schema would mask missing columns."""
    return spark.read.parquet(input_path(data_dir, name))
