"""Schemas for the three record types (post, window count, trend alert) and the tables that store them."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
STRING = StringType()
STRING_ARRAY = ArrayType(STRING)
TIMESTAMP = TimestampType()


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


def quarantine_schema(schema: StructType) -> StructType:
    """Return the quarantine table schema: ``schema`` plus a ``violation`` column."""
    return record(schema, violation=STRING)


POST_SCHEMA = record(
    uri=STRING,
    author_did=STRING,
    text=STRING,
    created_at=TIMESTAMP,
    language=STRING,
    reply_to=STRING,
    mentions=STRING_ARRAY,
    hashtags=STRING_ARRAY,
)
REQUIRED_POST_FIELDS = ("uri", "author_did", "text", "created_at")

COUNT_SCHEMA = record(
    keyword=STRING,
    count=LONG,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    unique_authors=LONG,
    normalized_keyword=STRING,
)

ALERT_SCHEMA = record(
    keyword=STRING,
    frequency=LONG,
    growth_rate=DOUBLE,
    confidence_score=DOUBLE,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    sample_posts=STRING_ARRAY,
    unique_authors=LONG,
    rank=LONG,
)

# Ingested records have a sequence number that increases in arrival order, and an arrival timestamp.
DELIVERY_SCHEMA = record(record(seq=LONG), POST_SCHEMA, ingested_at=TIMESTAMP)
COUNT_RECORD_SCHEMA = record(record(record_id=LONG), COUNT_SCHEMA, emitted_at=TIMESTAMP)
ALERT_RECORD_SCHEMA = record(record(record_id=LONG), ALERT_SCHEMA, emitted_at=TIMESTAMP)

# In the data lake, ``origin`` records whether an alert came from the live service ('live') or a recomputation ('backfill').
LAKE_ALERT_SCHEMA = record(ALERT_SCHEMA, origin=STRING)

FRAME_SCHEMA = record(frame_seq=LONG, relayed_at=TIMESTAMP, payload=STRING)
MESSAGE_SCHEMA = record(
    partition_id=LONG,
    msg_offset=LONG,
    appended_at=TIMESTAMP,
    msg_key=BINARY,
    msg_value=BINARY,
)

SERIES_KEY = ("metric", "job", "instance", "labels")
METRIC_SAMPLE_SCHEMA = record(
    metric=STRING,
    job=STRING,
    instance=STRING,
    labels=STRING,
    ts=TIMESTAMP,
    value=DOUBLE,
)
PROCESSING_TIME_SCHEMA = record(
    observation_id=LONG,
    service=STRING,
    instance=STRING,
    finished_at=TIMESTAMP,
    duration_seconds=DOUBLE,
)
SCRAPE_CONFIG_SCHEMA = record(job=STRING, interval_seconds=LONG)
STOP_WORD_SCHEMA = record(word=STRING, language=STRING)
