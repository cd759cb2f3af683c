"""Idempotent daily table loads, with one commit per day."""

from collections.abc import Iterator
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    max_by,
    struct,
)

from groundswell.functions.times import (
    EPOCH,
    in_period,
    shift,
    time_bucket_index,
    utc_date,
)
from groundswell.operators.history import ALERT_KEY, latest_counts
from groundswell.operators.posts import dedupe_posts
from groundswell.operators.validation import (
    OK,
    conform_posts,
    validate_alerts,
    validate_counts,
    get_violations,
)
from groundswell.schemas import (
    ALERT_SCHEMA,
    LONG,
    POST_SCHEMA,
    STRING,
    TIMESTAMP,
    record,
)
from groundswell.session import run_concurrently
from groundswell.settings import DAY, Period
from groundswell.sources.feed import parse_frames
from groundswell.sources.keyed import DedupWriter, UpsertTable
from groundswell.sources.table import LoadId, Table

ALERT_HISTORY_SCHEMA = record(
    record(record_id=LONG), ALERT_SCHEMA, first_emitted_at=TIMESTAMP
)
POST_CHANGE_SCHEMA = record(POST_SCHEMA, op=STRING, frame_seq=LONG)


def iter_arrival_batches(
    df: DataFrame,
    arrival_col: str,
    interval: timedelta = DAY,
    offset: timedelta = timedelta(0),
) -> Iterator[tuple[datetime, DataFrame]]:
    """Yield ``(start, batch)`` for each non-empty arrival period, oldest first.

    Periods have length ``interval`` and are aligned to the epoch plus ``offset``. Each batch is selected with a
    range filter that can be pushed down to the scan.
    """
    for (bucket,) in sorted(
        df.select(time_bucket_index(shift(arrival_col, -offset), interval))
        .distinct()
        .collect()
    ):
        start = EPOCH + offset + bucket * interval
        yield start, df.filter(in_period(arrival_col, Period(start, start + interval)))


def load_posts(
    deliveries: DataFrame, lake: Table, quarantine: Table, before: date | None = None
) -> None:
    """Insert each day's new posts into ``lake``, partitioned by event date, and quarantine incomplete rows.

    Each day's load ID is committed atomically with its data, so a restart skips completed days, and a day that
    arrives out of order is still loaded. Days on or after ``before`` are deferred to a later run; pass today's
    date while its rows are still arriving.
    """
    dedup_writer = DedupWriter(lake, "uri")
    for start, batch in iter_arrival_batches(deliveries, "ingested_at"):
        if before is not None and start.date() >= before:
            break
        load_id = LoadId(f"arrivals of {start.date()}", 0)
        run_concurrently(
            deliveries.sparkSession,
            partial(dedup_writer.insert, dedupe_posts(batch), load_id),
            partial(quarantine.append, get_violations(conform_posts(batch)), load_id),
        )


def build_post_load_report(
    deliveries: DataFrame, lake: Table, quarantine: Table
) -> DataFrame:
    """Reconcile each day's deliveries against the stored tables, counting rejected, duplicate and inserted rows."""
    ingest_date = utc_date("ingested_at")
    load_date = ingest_date.alias("load_date")
    insert_stats = (
        lake.read()
        .groupBy(load_date)
        .agg(
            count("*").alias("inserted"),
            count_if(col("lake_date") < ingest_date).alias("inserted_backdated"),
            count_distinct("lake_date").alias("dates_touched"),
        )
    )
    return (
        deliveries.groupBy(load_date)
        .agg(count("*").alias("rows_read"))
        .join(
            quarantine.read().groupBy(load_date).agg(count("*").alias("rejected")),
            "load_date",
            "left",
        )
        .join(insert_stats, "load_date", "left")
        .fillna(0)
        .select(
            "load_date",
            "rows_read",
            "rejected",
            (col("rows_read") - col("rejected") - col("inserted")).alias("duplicates"),
            "inserted",
            "inserted_backdated",
            "dates_touched",
            # There is one row per day, so this window needs no partitioning.
            F.sum("inserted").over(Window.orderBy("load_date")).alias("lake_rows"),
        )
    )


def upsert_counts(records: DataFrame, counts_table: Table, quarantine: Table) -> None:
    """Upsert count records into ``counts_table``, keeping the valid version with the highest record ID."""
    quarantine.insert_new(
        get_violations(validate_counts(records)).distinct(), ["record_id"]
    )
    for _, batch in iter_arrival_batches(
        validate_counts(records, "drop"), "emitted_at"
    ):
        counts_table.merge(batch, latest_counts)


def upsert_alerts(records: DataFrame, history_table: Table, quarantine: Table) -> None:
    """Upsert alert records, keeping the valid version with the highest record ID and the earliest emit time."""
    quarantine.insert_new(
        get_violations(validate_alerts(records, keyed=True)).distinct(), ["record_id"]
    )
    for _, batch in iter_arrival_batches(
        validate_alerts(records, "drop", keyed=True), "emitted_at"
    ):
        history_table.merge(
            batch.withColumnRenamed("emitted_at", "first_emitted_at"),
            _merge_alert_versions,
        )


def extract_post_changes(frames: DataFrame) -> DataFrame:
    """Return the valid post create, update and delete events in ``frames``."""
    parsed = parse_frames(frames, ("create", "update", "delete"))
    return parsed.filter(col("status") == OK).select(*POST_CHANGE_SCHEMA.names)


class CurrentPostsTable:
    """Merge-on-read table of current posts, built from the feed's create, update and delete events.

    Each load appends its changes without reading existing posts. Deletes are stored as tombstones so that
    replaying a load cannot restore a deleted post.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.changes = UpsertTable(
            Table(spark, path, POST_CHANGE_SCHEMA), ["uri"], [desc("frame_seq")]
        )

    def merge(self, frames: DataFrame) -> None:
        """Apply ``frames`` in daily batches. For each post, the change with the highest ``frame_seq`` wins."""
        for _, batch in iter_arrival_batches(frames, "relayed_at"):
            self.changes.update(extract_post_changes(batch))

    def read(self) -> DataFrame:
        return self.changes.read().filter(col("op") != "delete")


def _merge_alert_versions(versions: DataFrame) -> DataFrame:
    latest = max_by(struct("record_id", *ALERT_SCHEMA.names), "record_id")
    return (
        versions.groupBy(*ALERT_KEY)
        .agg(
            latest.alias("latest"), F.min("first_emitted_at").alias("first_emitted_at")
        )
        .select("latest.*", "first_emitted_at")
    )
