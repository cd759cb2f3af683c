"""Streaming hashtag aggregates with exact distinct author counts.

A per-tag author set would grow without bound in a single state entry. Both services instead store
authors as rows of a table in the checkpoint directory, which can be processed by any number of tasks,
and retain them only while their date or session is open.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    lit,
    session_window,
)

from groundswell.functions.times import floor_time, to_interval_string, utc_date
from groundswell.operators.posts import DELIVERY_ORDER, filter_timely_deliveries
from groundswell.operators.terms import TERM_COLUMNS, explode_terms, with_tag_terms
from groundswell.plans.joins import anti_join_stored
from groundswell.plans.reuse import cached
from groundswell.plans.windows import explode_time_steps
from groundswell.schemas import DATE, LONG, STRING, TIMESTAMP, record
from groundswell.settings import MINUTE, Lateness
from groundswell.sources.table import LoadId, Table, partition_by_column
from groundswell.streaming.service import Flow, Service, with_closing_watermark
from groundswell.streaming.state import (
    partition_by_hour,
    new_posts,
    dedupe_finalized_posts,
    late_post_side_output,
)

DAILY_TOTAL_SCHEMA = record(
    post_date=DATE,
    hashtag=STRING,
    posts=LONG,
    unique_authors=LONG,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
)
SESSION_SCHEMA = record(
    hashtag=STRING,
    first_at=TIMESTAMP,
    last_at=TIMESTAMP,
    posts=LONG,
    unique_authors=LONG,
)

_DAILY_AUTHOR_SCHEMA = record(post_date=DATE, hashtag=STRING, author_did=STRING)
_SLOT_AUTHOR_SCHEMA = record(hashtag=STRING, slot=TIMESTAMP, author_did=STRING)


def totals_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, DAILY_TOTAL_SCHEMA, partition_by_column("post_date"))


def build_totals_service(
    deliveries: DataFrame,
    totals: Table,
    checkpoint: str,
    lateness: Lateness = Lateness(),
) -> Service:
    """Build a service that merges each micro-batch into the daily per-hashtag ``totals``."""
    authors = Table(
        deliveries.sparkSession,
        f"{checkpoint}/authors",
        _DAILY_AUTHOR_SCHEMA,
        partition_by_column("post_date"),
    )

    def update_totals(batch: DataFrame, load: LoadId) -> None:
        tag_uses = explode_terms(batch, "hashtag").withColumn(
            "post_date", utc_date("created_at")
        )
        post_deltas = tag_uses.withColumns(
            {
                "posts": lit(1),
                "first_at": col("created_at"),
                "last_at": col("created_at"),
            }
        )
        stored_authors = authors.read(authors.partitions_of(tag_uses))
        batch_authors = tag_uses.select(*_DAILY_AUTHOR_SCHEMA.names).distinct()
        with cached(
            anti_join_stored(batch_authors, stored_authors, _DAILY_AUTHOR_SCHEMA.names)
        ) as new_authors:
            deltas = post_deltas.unionByName(
                new_authors.withColumn("unique_authors", lit(1)),
                allowMissingColumns=True,
            )
            # Commit totals first, so a replay of this batch does not treat its own authors as already counted.
            totals.merge(deltas, _merge_partial_totals, load)
            authors.append(new_authors, load)

    def expire_authors(watermark: datetime) -> None:
        authors.drop(
            day
            for day in authors.pieces_per_partition()
            if day < watermark.date().isoformat()
        )

    tagged_posts = new_posts(with_tag_terms(deliveries), lateness, *TERM_COLUMNS)
    late_output = late_post_side_output(deliveries, lateness, checkpoint)
    return Service(
        checkpoint,
        Flow(
            "totals",
            tagged_posts,
            update_totals,
            aside=late_output,
            expire=expire_authors,
        ),
    )


def build_session_service(
    deliveries: DataFrame,
    sessions: Table,
    checkpoint: str,
    gap: timedelta = 30 * MINUTE,
    lateness: Lateness = Lateness(),
) -> Service:
    """Build a service that appends each hashtag session to ``sessions`` after more than ``gap`` of inactivity.

    One aggregation computes both per-tag and per-author sessions. An author's session lies within the
    tag's, so it closes no later, and is stored under the ``gap``-sized time slot in which it started. No two
    sessions of a tag can share a slot, so a closed session can look up its authors with an equi-join.
    """
    authors = Table(
        deliveries.sparkSession,
        f"{checkpoint}/authors",
        _SLOT_AUTHOR_SCHEMA,
        partition_by_hour("slot"),
    )

    def write_sessions(batch: DataFrame, load: LoadId) -> None:
        first_slot = floor_time("first_at", gap)
        is_tag_session = col("author_did").isNull()
        closed_sessions = batch.filter(is_tag_session).drop("author_did")
        slots = explode_time_steps(
            closed_sessions, "slot", first_slot, col("last_at"), gap
        )
        hour_partitions = authors.partitions_of(slots)
        slot_authors = batch.filter(~is_tag_session).select(
            "hashtag", first_slot.alias("slot"), "author_did"
        )
        slot_authors = slot_authors.unionByName(
            authors.read(hour_partitions).drop("hour")
        )
        session_totals = (
            slots.join(slot_authors, ["hashtag", "slot"])
            .groupBy(*closed_sessions.columns)
            .agg(count_distinct("author_did").alias("unique_authors"))
        )
        # Commit sessions first, because the next write deletes their author rows.
        sessions.append(session_totals, load)
        authors.replace(
            slot_authors.join(slots, ["hashtag", "slot"], "left_anti"),
            hour_partitions,
            load,
        )

    tagged_posts = with_tag_terms(
        filter_timely_deliveries(deliveries, lateness)
    ).select(*TERM_COLUMNS, *DELIVERY_ORDER)
    watermarked = with_closing_watermark(
        tagged_posts, lateness.watermark_delay, checkpoint
    )
    sessionized = (
        explode_terms(dedupe_finalized_posts(watermarked, DELIVERY_ORDER), "hashtag")
        .withColumn("author_did", explode(array("author_did", lit(None))))
        .groupBy(
            "hashtag",
            "author_did",
            session_window("created_at", to_interval_string(gap)),
        )
        .agg(
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            count("*").alias("posts"),
        )
        .drop("session_window")
    )
    late_output = late_post_side_output(deliveries, lateness, checkpoint)
    return Service(
        checkpoint,
        Flow(
            "sessions",
            sessionized,
            write_sessions,
            emits_on_watermark=True,
            aside=late_output,
        ),
    )


def _merge_partial_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy("post_date", "hashtag").agg(
        F.sum("posts").alias("posts"),
        F.sum("unique_authors").alias("unique_authors"),
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
    )
