"""Tests for frame parsing, message serialization and topics. Corrupt inputs are synthetic test data."""

import json
from datetime import date

import pytest

from groundswell.jobs import transfers
from groundswell.queries import records, sql
from groundswell.schemas import (
    ALERT_RECORD_SCHEMA,
    BINARY,
    FRAME_SCHEMA,
    LONG,
    MESSAGE_SCHEMA,
    POST_SCHEMA,
    TIMESTAMP,
    quarantine_schema,
    record,
)
from groundswell.sources import topics
from groundswell.sources.feed import REJECTED_FRAME_SCHEMA, parse_frames
from groundswell.sources.files import HadoopFileSystem
from groundswell.sources.messages import REJECTED_MESSAGE_SCHEMA, decode_posts
from groundswell.sources.table import LoadId, Table
from groundswell.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.builders import (
    MICROSECOND,
    alert_record,
    at,
    make_post_frame,
    frame,
    make_dataframe,
    make_message,
    make_post,
    post_message,
)
from tests.compare import assert_matches_sql, collect_dicts, collect_sorted_tuples


def test_parse_frames_assigns_first_matching_status(spark):
    cases = [
        (make_post_frame(), "ok"),
        (make_post_frame(""), "ok"),
        (make_post_frame(op="delete"), "skipped"),
        (make_post_frame(None, op="update"), "skipped"),
        (frame("{}"), "skipped"),
        (make_post_frame(None, createdAt="not a date"), "missing_required"),
        (make_post_frame(did=None), "missing_required"),
        (make_post_frame(createdAt="2024-02-30T00:00:00Z"), "malformed"),
        (frame(make_post_frame()["payload"] + " trailing"), "malformed"),
        (frame(f"[{make_post_frame()['payload']}]"), "malformed"),
        (frame(make_post_frame()["payload"][:-1]), "malformed"),
        (frame(None), "malformed"),
        (frame(""), "malformed"),
    ]
    parsed = collect_sorted_tuples(
        parse_frames(make_dataframe(spark, (row for row, _ in cases), FRAME_SCHEMA)),
        "frame_seq",
        "status",
        "uri",
    )
    assert [status for _, status, _ in parsed] == [status for _, status in cases]
    assert all((uri is not None) == (status == "ok") for _, status, uri in parsed)


def test_json_with_trailing_content_or_unquoted_nan_is_malformed(spark):
    def make_corrupt_variants(valid_json):
        suffixes = [
            "]}",
            "]} junk",
            '],"x":[1',
            "}}",
            ',"x":{}',
            f'}},"values":{{"x":{valid_json}',
            f",{valid_json}",
        ]
        return [
            *(valid_json + suffix for suffix in suffixes),
            valid_json[:-1] + ', "unknown": NaN}',
        ]

    frames = make_dataframe(
        spark,
        map(frame, make_corrupt_variants(make_post_frame()["payload"])),
        FRAME_SCHEMA,
    )
    values = make_corrupt_variants(post_message(make_post())["msg_value"].decode())
    messages = make_dataframe(
        spark, (make_message(value.encode()) for value in values), MESSAGE_SCHEMA
    )
    for parsed in (parse_frames(frames), decode_posts(messages)):
        assert collect_sorted_tuples(parsed, "status") == [("malformed",)] * 8


def test_spoofed_envelope_does_not_bypass_single_object_validation(spark):
    valid_json = post_message(make_post())["msg_value"].decode()
    spoofed_values = [
        f'{valid_json}],"values":[{{}},{valid_json}',
        f'{valid_json},{{"_seal":"0"}}],"x":[1',
        f"{valid_json},{{}}]}}",
        "null",
        '""',
    ]
    valid_values = [
        valid_json[:-1] + ',"_seal":[1],"values":2,"unparsed":{}}',
        f" {valid_json}\n",
    ]
    messages = make_dataframe(
        spark,
        (make_message(value.encode()) for value in spoofed_values + valid_values),
        MESSAGE_SCHEMA,
    )
    statuses = [
        status
        for _, status in collect_sorted_tuples(
            decode_posts(messages), "msg_offset", "status"
        )
    ]
    assert statuses == ["malformed"] * len(spoofed_values) + ["ok"] * len(valid_values)


def test_timestamp_parsing_applies_offset_and_defaults_to_utc(spark):
    expected_timestamps = {
        "2024-03-04T02:00:00.000001+02:00": at(0) + MICROSECOND,
        "2024-03-03T23:00:00.000001-01:00": at(0) + MICROSECOND,
        "2024-03-04T00:00:00.000001": at(0) + MICROSECOND,
        "2024-03-04T05:30:00,000001999+0530": at(0) + MICROSECOND,
        "2024-03-04T00:07": at(7),
        "2024-03-04T01:07+01": at(7),
        "20240304T000700Z": at(7),
        "20240304T053000,000001+0530": at(0) + MICROSECOND,
        "20240304T0007": at(7),
        "20240304T02+01": at(60),
        "2024-064T00:07:00Z": at(7),
        "2024064T0107+01": at(7),
        "2024-W10-1T00:07:00Z": at(7),
        "2024W097T2307-01": at(7),
        "2020-W53-5T00:00Z": at(0).replace(year=2021, month=1, day=1),
        "2025-W01-1T00:00Z": at(0).replace(month=12, day=30),
        "2024-366T00:00Z": at(0).replace(month=12, day=31),
        "2023-366T00:00Z": None,
        "2024-000T00:00Z": None,
        "2024-W53-1T00:00Z": None,
        "2024-W10-8T00:00Z": None,
        "20240304T00070Z": None,
        "20240304": None,
        "2024-03-04": None,
        "2024-03-04T00:07:00 Europe/Paris": None,
    }
    messages = make_dataframe(
        spark,
        (
            post_message(make_post(), created_at=raw_timestamp)
            for raw_timestamp in expected_timestamps
        ),
        MESSAGE_SCHEMA,
    )
    assert [
        timestamp
        for _, timestamp in collect_sorted_tuples(
            decode_posts(messages), "msg_offset", "created_at"
        )
    ] == [*expected_timestamps.values()]


def test_invalid_messages_are_quarantined_once_with_raw_bytes(spark, tmp_path):
    cases = [
        (make_message(None), "missing_required"),
        (make_message(b""), "missing_required"),
        (make_message(b"{}"), "missing_required"),
        (make_message(b"{x"), "malformed"),
        (make_message(b'{"text": "\xc3("}'), "malformed"),
        (post_message(make_post(), hashtags="rain"), "malformed"),
        (post_message(make_post(None), created_at="yesterday"), "malformed"),
    ]
    messages = make_dataframe(
        spark,
        [post_message(make_post()), *(row for row, _ in cases)] * 2,
        MESSAGE_SCHEMA,
    )
    quarantine = Table(spark, str(tmp_path), REJECTED_MESSAGE_SCHEMA)
    for _ in range(2):
        assert transfers.consume_posts(messages, quarantine).count() == len(cases) + 1
    assert collect_sorted_tuples(
        quarantine.read(), "msg_offset", "msg_value", "status"
    ) == [(row["msg_offset"], row["msg_value"], status) for row, status in cases]


def test_reingestion_does_not_duplicate_posts_or_rejected_frames(spark, tmp_path):
    frames = make_dataframe(
        spark,
        [make_post_frame("kept"), make_post_frame(op="delete"), frame("{cut")] * 2,
        FRAME_SCHEMA,
    )
    posts = Table(spark, f"{tmp_path}/posts", transfers.INGESTED_POST_SCHEMA)
    quarantine = Table(spark, f"{tmp_path}/quarantine", REJECTED_FRAME_SCHEMA)
    for _ in range(2):
        transfers.ingest_frames(frames, posts, quarantine)
    assert collect_sorted_tuples(posts.read(), "text") == [("kept",)]
    assert collect_sorted_tuples(quarantine.read(), "payload", "status") == [
        ("{cut", "malformed")
    ]


def test_published_posts_round_trip_as_plain_json(spark, awkward_dir):
    messages = records.post_messages_encode(spark, awkward_dir)
    expected_sql = (
        f"SELECT uri AS message_key, {sql.POST_FIELDS} FROM ({sql.DEDUPED_POSTS})"
    )
    assert_matches_sql(messages.drop("message_value"), awkward_dir, expected_sql)
    for row in collect_dicts(messages):
        fields = {
            name: row[name] for name in POST_SCHEMA.names if row[name] is not None
        }
        assert json.loads(row["message_value"]) == fields | {
            "created_at": f"{row['created_at']:%Y-%m-%dT%H:%M:%S.%f}Z"
        }


def test_alert_revisions_share_message_key_and_invalid_alerts_are_quarantined(
    spark, tmp_path
):
    alerts = make_dataframe(
        spark,
        [alert_record(), alert_record(), alert_record(None), alert_record(rank=0)],
        ALERT_RECORD_SCHEMA,
    )
    topic = FolderTopic(spark, f"{tmp_path}/t")
    quarantine = Table(spark, f"{tmp_path}/q", quarantine_schema(ALERT_RECORD_SCHEMA))
    transfers.publish_alerts(alerts, topic, quarantine)
    key_prefix = b"2024-03-04T00:00:00.000000Z|"
    assert collect_sorted_tuples(topic.read(), "msg_key") == [
        (key_prefix,),
        (key_prefix + b"rain",),
        (key_prefix + b"rain",),
    ]
    assert collect_sorted_tuples(quarantine.read(), "violation") == [("bad_rank",)]


def test_folder_topic_ignores_replayed_loads_and_uncommitted_writes(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    messages = make_dataframe(spark, [make_message(b"x")], MESSAGE_SCHEMA)
    for load_id in (LoadId("one", 0), LoadId("one", 0), LoadId("two", 0)):
        topic.publish(messages, load_id)
    messages.write.parquet(f"{tmp_path}/_draft-abandoned")
    assert topic.read().count() == 2


def test_segment_outside_date_partitions_is_read_and_not_republished(spark, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    messages = make_dataframe(spark, [make_message(b"x")], MESSAGE_SCHEMA)
    messages.write.parquet(f"{tmp_path}/segment-one-0000000000")
    topic.publish(messages, LoadId("one", 0))
    assert topic.read().count() == 1


def test_resumed_consumer_skips_earlier_date_partitions_and_reads_later_ones(
    spark, tmp_path, monkeypatch
):
    topic_dir, consumed = f"{tmp_path}/topic", []

    def publish(day, batch_id):
        monkeypatch.setattr(topics, "_today", lambda: day)
        FolderTopic(spark, topic_dir).publish(
            make_dataframe(spark, [make_message(b"%d" % batch_id)], MESSAGE_SCHEMA),
            LoadId("one", batch_id),
        )

    def consume(since):
        writer = (
            open_topic(spark, topic_dir, since)
            .stream()
            .writeStream.trigger(availableNow=True)
        )
        writer = writer.foreachBatch(
            lambda batch, _: consumed.extend(collect_sorted_tuples(batch, "msg_value"))
        )
        writer.start(checkpointLocation=f"{tmp_path}/checkpoint").awaitTermination()

    publish(date(2024, 12, 30), 0)
    publish(date(2024, 12, 31), 1)
    consume(None)
    for replayed_or_new_id in (0, 2):
        publish(date(2025, 1, 1), replayed_or_new_id)
    consume(date(2024, 12, 31))
    consume(date(2025, 1, 2))
    assert consumed == [(b"0",), (b"1",), (b"2",)]
    input_files = open_topic(spark, topic_dir, date(2024, 12, 31)).read().inputFiles()
    assert {path.split("/")[-3] for path in input_files} == {"2024-12-31", "2025-01-01"}
    assert open_topic(spark, topic_dir, date(2025, 1, 2)).read().count() == 0


def test_date_glob_matches_only_dates_on_or_after_start(spark, tmp_path):
    days = [
        "1999-12-31",
        "2024-02-29",
        "2024-09-09",
        "2024-09-10",
        "2024-09-19",
        "2024-10-01",
        "2030-01-01",
    ]
    for name in [*days, "_draft-unfinished"]:
        (tmp_path / name).mkdir()
    for index, start_date in enumerate(days):
        assert (
            sorted(
                HadoopFileSystem(spark, str(tmp_path)).matching(
                    topics.date_glob_from(date.fromisoformat(start_date))
                )
            )
            == days[index:]
        )


def test_kafka_uri_parsing_and_record_conversion(spark):
    topic = open_topic(spark, "kafka://a.example:9092,b.example:9092/posts")
    assert isinstance(topic, KafkaTopic) and (topic.servers, topic.name) == (
        "a.example:9092,b.example:9092",
        "posts",
    )
    with pytest.raises(ValueError, match="kafka://<servers>/<name>"):
        open_topic(spark, "kafka://a.example:9092")

    schema = record(
        key=BINARY, value=BINARY, partition=LONG, offset=LONG, timestamp=TIMESTAMP
    )
    kafka_records = make_dataframe(
        spark,
        [{"key": b"k", "value": b"v", "partition": 2, "offset": 7, "timestamp": at(0)}],
        schema,
    )
    messages = from_kafka_records(kafka_records)
    assert collect_sorted_tuples(messages, *MESSAGE_SCHEMA.names) == [
        (2, 7, at(0), b"k", b"v")
    ]
    assert collect_dicts(to_kafka_records(messages)) == [{"key": b"k", "value": b"v"}]
