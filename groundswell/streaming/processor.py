"""Trend processor: consumes the post topic and writes alerts to the alert topic, the lake and a snapshot table."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from groundswell.functions.text import Lexicon
from groundswell.models.wording import Wording
from groundswell.operators.posts import timeliness_status
from groundswell.operators.terms import explode_spellings, with_spellings
from groundswell.operators.trends import alert_sequence_number, detect_trends
from groundswell.operators.validation import OK, OUT_OF_ORDER, validate_alerts
from groundswell.plans.reuse import cached, share_via_shuffle, materialize
from groundswell.schemas import (
    ALERT_SCHEMA,
    COUNT_SCHEMA,
    LAKE_ALERT_SCHEMA,
    REQUIRED_POST_FIELDS,
)
from groundswell.session import run_concurrently
from groundswell.settings import Lateness, Period, TrendRules
from groundswell.sources.lake import LakeTable
from groundswell.sources.messages import (
    CONSUMED_POST_SCHEMA,
    POSITION_COLUMNS,
    REJECTED_MESSAGE_SCHEMA,
    TOPIC_ORDER,
    decode_posts,
    encode_alerts,
)
from groundswell.sources.table import LoadId, Table
from groundswell.sources.topics import Topic
from groundswell.streaming.metrics import ServiceMetrics
from groundswell.streaming.progress import StreamProgress
from groundswell.streaming.service import (
    Flow,
    Service,
    SideOutput,
    with_closing_watermark,
)
from groundswell.streaming.state import WindowBuffer
from groundswell.streaming.trends import compute_window_counts


@dataclass(frozen=True)
class ProcessorTables:
    """The processor's output tables. ``current`` holds the alerts of the latest closed window."""

    posts: LakeTable
    counts: LakeTable
    alerts: LakeTable
    current: Table
    quarantine: LakeTable

    @classmethod
    def under(cls, spark: SparkSession, lake_path: str) -> Self:
        return cls(
            posts=LakeTable(
                spark, f"{lake_path}/posts", CONSUMED_POST_SCHEMA, "created_at"
            ),
            counts=LakeTable(
                spark, f"{lake_path}/counts", COUNT_SCHEMA, "window_start"
            ),
            alerts=LakeTable(
                spark, f"{lake_path}/alerts", LAKE_ALERT_SCHEMA, "window_start"
            ),
            current=Table(spark, f"{lake_path}/current_trends", ALERT_SCHEMA),
            quarantine=LakeTable(
                spark,
                f"{lake_path}/quarantine/messages",
                REJECTED_MESSAGE_SCHEMA,
                "appended_at",
            ),
        )


def classify_messages(messages: DataFrame, lateness: Lateness) -> DataFrame:
    """Decode ``messages`` and flag otherwise valid ones that are late or future-dated in ``status``."""
    status = when(
        col("status") == OK, timeliness_status("appended_at", lateness)
    ).otherwise(col("status"))
    return decode_posts(messages).withColumn("status", status)


def build_processor_service(
    messages: DataFrame,
    alert_topic: Topic,
    tables: ProcessorTables,
    checkpoint: str,
    lexicon: Lexicon,
    rules: TrendRules = TrendRules(),
    lateness: Lateness = Lateness(),
    metrics: ServiceMetrics | None = None,
    progress: StreamProgress | None = None,
    wording: Wording = Wording(),
) -> Service:
    """Build a service that detects trends in the on-time posts of ``messages`` and quarantines all other messages.

    Alerts use text normalized by ``wording``. Counts use its word segmentation but not its spelling correction,
    and posts are stored with their original text.
    """
    is_ok = col("status") == OK
    delay = lateness.watermark_delay
    classified = share_via_shuffle(
        classify_messages(
            progress.observed(messages) if progress else messages, lateness
        ),
        *POSITION_COLUMNS,
    )
    posts = with_closing_watermark(
        classified.filter(is_ok).select(*CONSUMED_POST_SCHEMA.names), delay, checkpoint
    )
    buffer = WindowBuffer(
        posts, TOPIC_ORDER, checkpoint, rules.windows, lookback=rules.windows.size
    )

    def write_rejected(df: DataFrame, load: LoadId) -> None:
        # Rejected rows are few and are read twice, so first compact them from the batch's many partitions.
        tables.quarantine.append_unseen(
            materialize(df.replace(OK, OUT_OF_ORDER, "status").hint("rebalance")), load
        )

    rejected_output = SideOutput(
        classified.select(*REJECTED_MESSAGE_SCHEMA.names, "created_at"),
        when(is_ok, buffer.deadline),
        write_rejected,
    )

    def write_alerts(tokenized: DataFrame, start_range: Period, load: LoadId) -> int:
        is_latest_window = col("window_start") == start_range.end - rules.windows.slide
        with cached(
            validate_alerts(
                detect_trends(tokenized, rules, starting=start_range), "raise"
            )
        ) as alerts:
            alert_count = alerts.count()
            run_concurrently(
                alerts.sparkSession,
                lambda: alert_topic.publish(
                    encode_alerts(alerts, alert_sequence_number(rules), "window_end"),
                    load,
                ),
                lambda: tables.alerts.append(
                    alerts.withColumn("origin", lit("live")), load
                ),
                lambda: tables.current.replace(
                    alerts.filter(is_latest_window), load=load
                ),
            )
            return alert_count

    def write_windows(batch: DataFrame, load: LoadId) -> dict[str, int]:
        # Truncate lineage: tasks derived from the batch report the whole streaming plan's metrics; file-based ones do not.
        closed_windows = buffer.release(materialize(batch), load)
        segmented = wording.spaced(closed_windows.posts.select(*REQUIRED_POST_FIELDS))
        with cached(
            wording.respelled(
                with_spellings(segmented, lexicon, rules.longest_phrase).drop("text")
            )
        ) as tokenized:
            counts = compute_window_counts(
                explode_spellings(tokenized), rules.windows, closed_windows.starting
            )
            alert_count, *_ = run_concurrently(
                batch.sparkSession,
                lambda: write_alerts(tokenized, closed_windows.starting, load),
                lambda: tables.posts.append(closed_windows.new_posts, load),
                lambda: tables.counts.append(counts, load),
            )
        return {"trends_detected": alert_count}

    flow = Flow(
        "windows",
        buffer.held,
        write_windows,
        emits_on_watermark=True,
        aside=rejected_output,
        expire=buffer.expire,
    )
    return Service(checkpoint, flow, metrics=metrics, progress=progress)
