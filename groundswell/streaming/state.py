"""Stateful operators shared by the services. State is keyed by post, so no word or author becomes a hot key.

``dropDuplicates`` keeps an arbitrary duplicate within a batch, and duplicates of a post can differ.
These operators aggregate instead, which keeps the first arrival regardless of batch boundaries and
collapses large numbers of duplicates before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    min_by,
    struct,
    unix_micros,
    when,
    window,
)
from pyspark.sql.types import StructType

from groundswell.functions.times import (
    EPOCH,
    floor_time,
    from_micros,
    to_interval_string,
    shift,
    time_bucket_index,
)
from groundswell.operators.posts import (
    DELIVERY_ORDER,
    LIVE_DEDUPE_KEY,
    filter_timely_deliveries,
)
from groundswell.schemas import record
from groundswell.settings import HOUR, Lateness, Period, Windows
from groundswell.sources.table import LoadId, Partitioning, Table
from groundswell.streaming.service import SideOutput, late_record_side_output


def dedupe_within_watermark(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    delay: timedelta,
    order_cols: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate on ``key_cols`` and ``time_col``, emitting the first row by ``order_cols`` in the batch it arrives in.

    Each key stays in state until the watermark, ``delay`` behind the maximum ``time_col``, has passed it.
    """
    group_cols = list(dict.fromkeys([time_col, *key_cols]))
    # In a streaming query, current_timestamp() is the batch timestamp, which is stable across replays.
    batch_time = col("_batch")
    return (
        df.withWatermark(time_col, to_interval_string(delay))
        .withColumn("_batch", current_timestamp())
        .groupBy(*group_cols)
        .agg(
            _first_row_agg(df, group_cols, order_cols or group_cols),
            (F.min(batch_time) == F.max(batch_time)).alias("_is_new"),
        )
        .filter("_is_new")
        .select(*group_cols, "_first.*")
    )


def new_posts(deliveries: DataFrame, lateness: Lateness, *columns: str) -> DataFrame:
    """Emit each complete, on-time post once on arrival, with its dedupe key, delivery order and ``columns``."""
    selected_cols = dict.fromkeys([*LIVE_DEDUPE_KEY, *DELIVERY_ORDER, *columns])
    posts = filter_timely_deliveries(deliveries, lateness).select(*selected_cols)
    return dedupe_within_watermark(
        posts, LIVE_DEDUPE_KEY, "created_at", lateness.watermark_delay, DELIVERY_ORDER
    )


def late_post_side_output(
    deliveries: DataFrame, lateness: Lateness, checkpoint: str
) -> SideOutput:
    """Return the late-record side output for ``new_posts`` and ``dedupe_finalized_posts``.

    It stores full delivery rows so that a batch job can load them.
    """
    return late_record_side_output(
        filter_timely_deliveries(deliveries, lateness), col("created_at"), checkpoint
    )


def partition_by_hour(time_col: str) -> Partitioning:
    return Partitioning("hour", time_bucket_index(time_col, HOUR))


def dedupe_finalized_posts(posts: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Emit each of the watermarked ``posts`` once, when the watermark passes it. Other stateful operators can follow."""
    key_cols = ["created_at", "uri"]
    return (
        posts.groupBy(*key_cols)
        .agg(_first_row_agg(posts, key_cols, order_cols))
        .select(*key_cols, "_first.*")
    )


class RecentPostStore:
    """An hourly partitioned table of posts that were evicted from streaming state but are needed by later batches."""

    def __init__(
        self, spark: SparkSession, checkpoint: str, schema: StructType
    ) -> None:
        self._table = Table(
            spark, f"{checkpoint}/recent-posts", schema, partition_by_hour("created_at")
        )

    def keep(self, posts: DataFrame, since: datetime, load_id: LoadId) -> None:
        self._table.append(posts.filter(col("created_at") >= since), load_id)

    def read(self, since: datetime) -> DataFrame:
        hours = [
            hour
            for hour in self._table.pieces_per_partition()
            if int(hour) >= (since - EPOCH) // HOUR
        ]
        return self._table.read(hours).filter(col("created_at") >= since).drop("hour")

    def forget(self, cutoff: datetime) -> None:
        self._table.drop(
            hour
            for hour in self._table.pieces_per_partition()
            if int(hour) < (cutoff - EPOCH) // HOUR
        )


@dataclass(frozen=True)
class ClosedWindows:
    """The windows closed by one micro-batch: all those that start in the ``starting`` period.

    ``posts`` holds the deduplicated posts they need. ``new_posts`` is the subset not seen in an earlier batch.
    """

    starting: Period
    posts: DataFrame
    new_posts: DataFrame


class WindowBuffer:
    """Deduplicates watermarked ``posts`` and buffers them until their windows close.

    Pass each micro-batch of ``held`` to ``release``, which returns the posts in the closed windows and in
    the preceding ``lookback``. The batch operators process these, so streaming results match batch results,
    and the state has one entry per post rather than one per window, word and author.
    """

    def __init__(
        self,
        posts: DataFrame,
        order_cols: Sequence[str],
        checkpoint: str,
        windows: Windows,
        lookback: timedelta,
    ) -> None:
        self._windows = windows
        self._span = windows.size + lookback
        schema = record(
            **{field.name: field.dataType for field in posts.schema.toNullable()}
        )
        self._recent = RecentPostStore(posts.sparkSession, checkpoint, schema)
        # A post is buffered only until its first window closes, the one that ends with its pane. In later
        # windows it is nulled out, and each window's null rows collapse into one entry that signals its close.
        self.deadline = shift(floor_time("created_at", windows.slide), windows.slide)
        is_first = col("is_first")
        dedupe_keys = [
            when(is_first, key) for key in (unix_micros("created_at"), col("uri"))
        ]
        self.held = (
            posts.select(
                "*",
                window(
                    "created_at",
                    to_interval_string(self._span),
                    to_interval_string(windows.slide),
                ),
            )
            .withColumn(
                "is_first",
                col("created_at") >= shift(col("window.end"), -windows.slide),
            )
            .groupBy(*dedupe_keys, "window")
            .agg(
                min_by(
                    when(is_first, struct(*posts.columns)), struct(*order_cols)
                ).alias("post")
            )
            .select(unix_micros("window.end").alias("window_end"), "post")
        )

    def release(self, batch_df: DataFrame, load_id: LoadId) -> ClosedWindows:
        first_end, last_end = map(
            from_micros, batch_df.agg(F.min("window_end"), F.max("window_end")).first()
        )
        size = self._windows.size
        slide = self._windows.slide
        new_df = batch_df.filter(col("post").isNotNull()).select("post.*")
        # Filter stored posts by event time, so a replayed batch does not read back its own posts.
        history_df = self._recent.read(first_end - self._span).filter(
            col("created_at") < first_end - slide
        )
        self._recent.keep(new_df, last_end + slide - self._span, load_id)
        return ClosedWindows(
            Period(first_end - size, last_end + slide - size),
            new_df.unionByName(history_df),
            new_df,
        )

    def expire(self, watermark: datetime) -> None:
        self._recent.forget(watermark - self._span)


def _first_row_agg(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    return min_by(struct(*df.drop(*key_cols).columns), struct(*order_cols)).alias(
        "_first"
    )
