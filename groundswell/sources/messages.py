"""Lossless, transport-independent serialization of posts and alerts as keyed JSON messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    try_validate_utf8,
    when,
)

from groundswell.functions.times import parse_iso_time
from groundswell.functions.wire import (
    parse_json_object,
    to_json_bytes,
    format_wire_time,
)
from groundswell.operators.validation import (
    MALFORMED,
    MISSING_REQUIRED,
    OK,
    conform_posts,
)
from groundswell.schemas import (
    ALERT_SCHEMA,
    LONG,
    MESSAGE_SCHEMA,
    POST_SCHEMA,
    STRING,
    TIMESTAMP,
    record,
)

CONSUMED_POST_SCHEMA = record(
    POST_SCHEMA, partition_id=LONG, msg_offset=LONG, appended_at=TIMESTAMP
)
REJECTED_MESSAGE_SCHEMA = record(MESSAGE_SCHEMA, status=STRING)

POSITION_COLUMNS = ("partition_id", "msg_offset")
TOPIC_ORDER = ("appended_at", *POSITION_COLUMNS)

# Read created_at as a string first, to distinguish a missing timestamp from an unparseable one.
_WIRE_POST_SCHEMA = record(
    **{field.name: field.dataType for field in POST_SCHEMA} | {"created_at": STRING}
)


def encode_posts(posts: DataFrame, offset_col: str, append_time_col: str) -> DataFrame:
    """Encode posts as messages keyed by uri, taking the offset and append time from the given columns."""
    return _build_messages(
        posts, col("uri"), POST_SCHEMA.names, offset_col, append_time_col
    )


def encode_alerts(
    alerts: DataFrame,
    offset_col: Column | str,
    append_time_col: str,
    fields: Sequence[str] = tuple(ALERT_SCHEMA.names),
) -> DataFrame:
    """Encode alerts as messages keyed by '<window start>|<keyword>', so all versions of an alert share a key."""
    key = concat(
        format_wire_time("window_start"), lit("|"), coalesce("keyword", lit(""))
    )
    return _build_messages(alerts, key, fields, offset_col, append_time_col)


def decode_posts(messages: DataFrame) -> DataFrame:
    """Add ``status`` and the post fields, which are null unless the status is 'ok'.

    A message is 'malformed' if it is not a UTF-8 JSON object with the expected types or its timestamp
    cannot be parsed, and 'missing_required' if it is empty or lacks a required field.
    """
    post = col("_post")
    status = (
        when(coalesce(length("msg_value"), lit(0)) == 0, MISSING_REQUIRED)
        .when(
            post.isNull()
            | (post["created_at"].isNotNull() & col("created_at").isNull()),
            MALFORMED,
        )
        .otherwise(coalesce("violation", lit(OK)))
    )
    return (
        messages.withColumn("_post", decode_value_utf8())
        .withColumn("_post", parse_json_object(post, _WIRE_POST_SCHEMA))
        .withColumns({name: post[name] for name in POST_SCHEMA.names})
        .withColumn("created_at", parse_iso_time(post["created_at"]))
        .transform(conform_posts)
        .withColumn("status", status)
        .withColumns(
            {name: when(col("status") == OK, col(name)) for name in POST_SCHEMA.names}
        )
        .drop("_post", "violation")
    )


def decode_alerts(messages: DataFrame) -> DataFrame:
    """Add the alert fields, which are all null for a message that cannot be parsed."""
    decoded_df = messages.withColumn("_alert", decode_value_utf8())
    parsed_df = decoded_df.withColumn(
        "_alert", parse_json_object(col("_alert"), ALERT_SCHEMA, allow_nan=True)
    )
    return parsed_df.select(*messages.columns, "_alert.*")


def decode_value_utf8() -> Column:
    """Return the message value as a string, or null if it is not valid UTF-8."""
    return try_validate_utf8(col("msg_value").cast("string"))


def _build_messages(
    df: DataFrame,
    key: Column,
    fields: Sequence[str],
    offset_col: Column | str,
    append_time_col: str,
) -> DataFrame:
    partition = lit(0).cast("long")
    return df.select(
        partition,
        offset_col,
        append_time_col,
        key.cast("binary"),
        to_json_bytes(*fields),
    ).toDF(*MESSAGE_SCHEMA.names)
