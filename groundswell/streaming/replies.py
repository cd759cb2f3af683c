"""Join streaming replies to their parent posts."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros

from groundswell.functions.times import from_micros, seconds_between, shift
from groundswell.schemas import DOUBLE, LONG, STRING, TIMESTAMP, record
from groundswell.settings import HOUR, Lateness
from groundswell.sources.table import LoadId, Table
from groundswell.streaming.service import Flow, Service
from groundswell.streaming.state import (
    RecentPostStore,
    new_posts,
    late_post_side_output,
)

REPLY_MATCH_SCHEMA = record(
    reply_seq=LONG,
    parent_seq=LONG,
    reply_uri=STRING,
    parent_uri=STRING,
    reply_author_did=STRING,
    parent_author_did=STRING,
    delay_seconds=DOUBLE,
)
_RECENT_POST_SCHEMA = record(
    seq=LONG, uri=STRING, author_did=STRING, created_at=TIMESTAMP, reply_to=STRING
)


def build_reply_service(
    deliveries: DataFrame,
    matches_table: Table,
    checkpoint: str,
    max_delay: timedelta = HOUR,
    lateness: Lateness = Lateness(),
) -> Service:
    """Build a service that appends a row to ``matches_table`` as soon as a reply and its parent have both arrived.

    A reply matches only if it was created at most ``max_delay`` after its parent.

    A stream-stream join would send all replies to a viral post to one task. Instead, each micro-batch is
    joined with an hourly partitioned table of recent posts, which lets Spark split the skewed join key.
    """
    post_store = RecentPostStore(
        deliveries.sparkSession, checkpoint, _RECENT_POST_SCHEMA
    )

    def write_matches(batch_df: DataFrame, load_id: LoadId) -> None:
        created_micros = unix_micros("created_at")
        min_time, max_time = map(
            from_micros,
            batch_df.agg(F.min(created_micros), F.max(created_micros)).first(),
        )
        new_df = batch_df.select(*_RECENT_POST_SCHEMA.names).withColumn(
            "is_new", lit(True)
        )
        history_df = post_store.read(min_time - max_delay).withColumn(
            "is_new", lit(False)
        )
        # Commit the matches first, so a replay of this batch cannot match against its own stored posts.
        matches_table.append(
            _find_new_matches(new_df.unionByName(history_df), max_delay), load_id
        )
        post_store.keep(
            batch_df, max_time - lateness.watermark_delay - max_delay, load_id
        )

    flow = Flow(
        "matches",
        new_posts(deliveries, lateness, *_RECENT_POST_SCHEMA.names),
        write_matches,
        aside=late_post_side_output(deliveries, lateness, checkpoint),
        expire=lambda watermark: post_store.forget(watermark - max_delay),
    )
    return Service(checkpoint, flow)


def _find_new_matches(posts: DataFrame, max_delay: timedelta) -> DataFrame:
    replies, parents = (
        posts.toDF(*(f"{prefix}_{name}" for name in posts.columns))
        for prefix in ("reply", "parent")
    )
    return (
        replies.join(parents, col("reply_reply_to") == col("parent_uri"))
        .filter(col("reply_is_new") | col("parent_is_new"))
        .filter(col("reply_uri") != col("parent_uri"))
        .filter(
            col("reply_created_at").between(
                col("parent_created_at"), shift("parent_created_at", max_delay)
            )
        )
        .withColumn(
            "delay_seconds", seconds_between("parent_created_at", "reply_created_at")
        )
    )
