"""Low-latency alerts: provisional ones soon after a window ends, finalized once the allowed lateness has passed.

Both deadlines are measured against the topic's clock, the maximum append time so far. A Spark watermark would not
work, as it takes effect one micro-batch after the message that advanced it. Posts are tokenized once and buffered
in a table by hour, and due windows are processed by the batch operators, so no keyword becomes a hot key.
"""

from collections import Counter
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    struct,
    unix_micros,
    when,
)

from groundswell.functions.text import Lexicon
from groundswell.functions.times import EPOCH, in_period, from_micros, shift
from groundswell.models.wording import Wording
from groundswell.operators.posts import LIVE_DEDUPE_KEY
from groundswell.operators.terms import TERM_COLUMNS, with_keyword_terms
from groundswell.operators.trends import (
    alert_sequence_number,
    detect_trends,
    compute_provisional_trends,
)
from groundswell.operators.validation import OK, OUT_OF_ORDER, validate_alerts
from groundswell.plans.ranking import first_per_key
from groundswell.plans.reuse import cached, materialize, union_all
from groundswell.schemas import ALERT_SCHEMA, LONG, REQUIRED_POST_FIELDS, STRING, record
from groundswell.session import run_concurrently
from groundswell.settings import Lateness, Period, TrendRules, Windows
from groundswell.sources.lake import LakeTable
from groundswell.sources.messages import TOPIC_ORDER, encode_alerts
from groundswell.sources.table import LoadId, Table
from groundswell.sources.topics import Topic
from groundswell.streaming.processor import classify_messages
from groundswell.streaming.service import (
    Flow,
    Service,
    report_late_records,
    with_end_marker,
)
from groundswell.streaming.state import RecentPostStore

PROVISIONAL = "provisional"
CONFIRMED = "confirmed"
WITHDRAWN = "withdrawn"
ADDED = "added"
LOGGED_ALERT_SCHEMA = record(record(status=STRING), ALERT_SCHEMA)

_ALERT_KEY = ["window_start", "keyword"]
_BUFFERED_COLUMNS = [*TERM_COLUMNS, *TOPIC_ORDER]


class AlertLog(LakeTable):
    """An append-only log with one row for each ``status`` that an alert has had."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, LOGGED_ALERT_SCHEMA, "window_start")

    def standing(self) -> DataFrame:
        """Return the active alerts: final alerts for closed windows and provisional alerts for open ones."""
        latest_df = first_per_key(
            self.read(), _ALERT_KEY, [col("status") == PROVISIONAL]
        )
        return latest_df.filter(col("status") != WITHDRAWN).select(
            *LOGGED_ALERT_SCHEMA.names
        )

    def provisional_since(self, start: datetime) -> DataFrame:
        """Return the provisional alerts of windows starting at or after ``start``. Earlier partitions are pruned."""
        df = self.read(set(self.pieces_per_partition()) - set(self.dates_before(start)))
        return df.filter(
            (col("status") == PROVISIONAL) & (col("window_start") >= start)
        ).select(*ALERT_SCHEMA.names)


@dataclass(frozen=True)
class Deadline:
    """A deadline that falls ``wait`` after the end of each of the ``windows``."""

    windows: Windows
    wait: timedelta

    def passed_between(self, previous_time: datetime, current_time: datetime) -> Period:
        """Return the range of window starts whose deadline is in (``previous_time``, ``current_time``]."""
        return Period(
            self._first_waiting(previous_time), self._first_waiting(current_time)
        )

    def _first_waiting(self, as_of: datetime) -> datetime:
        latest_due_start = as_of - self.wait - self.windows.size
        return (
            latest_due_start
            - (latest_due_start - EPOCH) % self.windows.slide
            + self.windows.slide
        )


def build_early_alert_service(
    messages: DataFrame,
    alert_log: AlertLog,
    quarantine: Table,
    checkpoint: str,
    lexicon: Lexicon,
    rules: TrendRules = TrendRules(),
    lateness: Lateness = Lateness(),
    grace_period: timedelta | None = None,
    topic: Topic | None = None,
    wording: Wording = Wording(),
) -> Service:
    """Build a service that appends each window's provisional and final alerts to ``alert_log`` and, if given, ``topic``.

    'provisional' alerts use the messages appended up to ``grace_period`` (by default one slide) after the window ends,
    and are emitted by the first batch that reads a later message. When the window closes, each is 'confirmed' with
    its final values or 'withdrawn', and any other final alert is 'added'. Final alerts match the processor's.
    Rejected messages go to ``quarantine``. The settings must not change for a given ``checkpoint``, except for
    ``wording``: a new normalizer applies to the posts that arrive from then on.
    """
    spark = messages.sparkSession
    windows = rules.windows
    early_deadline = Deadline(
        windows, windows.slide if grace_period is None else grace_period
    )
    final_deadline = Deadline(
        windows, max(lateness.late + lateness.disorder, early_deadline.wait)
    )
    if early_deadline.wait < timedelta(0):
        raise ValueError("grace cannot be negative")

    def tokenize(posts: DataFrame) -> DataFrame:
        if not wording.is_plain:
            posts = first_per_key(
                posts.select(*REQUIRED_POST_FIELDS, *TOPIC_ORDER),
                LIVE_DEDUPE_KEY,
                TOPIC_ORDER,
            )
        return wording.with_terms(posts, lexicon, rules.longest_phrase).select(
            *_BUFFERED_COLUMNS
        )

    classified_df = with_end_marker(
        classify_messages(messages, lateness), "appended_at", checkpoint
    )
    post_buffer = RecentPostStore(
        spark,
        checkpoint,
        with_keyword_terms(classified_df, lexicon)
        .select(*_BUFFERED_COLUMNS)
        .schema.toNullable(),
    )
    clock_table = Table(spark, f"{checkpoint}/clock", record(micros=LONG))

    def detect_alerts(window_starts: Period, is_provisional: bool) -> DataFrame:
        if window_starts.start == window_starts.end:
            return alert_log.read(partitions=[]).select(*ALERT_SCHEMA.names)
        input_period = Period(
            window_starts.start - windows.size, window_starts.end + windows.size
        )
        buffered_df = post_buffer.read(input_period.start).filter(
            in_period("created_at", input_period)
        )
        with cached(first_per_key(buffered_df, LIVE_DEDUPE_KEY, TOPIC_ORDER)) as posts:
            if is_provisional:
                alerts = compute_provisional_trends(
                    posts, rules, "appended_at", early_deadline.wait, window_starts
                )
            else:
                alerts = detect_trends(posts, rules, starting=window_starts)
            return materialize(validate_alerts(alerts, "raise"))

    def emit_alerts(
        due_starts: Period, closing_starts: Period, load: LoadId
    ) -> dict[str, int]:
        provisional_df, final_df = run_concurrently(
            spark,
            lambda: detect_alerts(due_starts, True),
            lambda: detect_alerts(closing_starts, False),
        )
        pending_df = (
            alert_log.provisional_since(closing_starts.start)
            .unionByName(provisional_df)
            .filter(in_period("window_start", closing_starts))
        )
        entries = materialize(
            union_all(
                [
                    reconcile_alerts(pending_df, final_df),
                    provisional_df.withColumn("status", lit(PROVISIONAL)),
                ]
            )
        )
        if topic:
            topic.publish(
                _encode_log_entries(entries, rules, early_deadline, final_deadline),
                load,
            )
        alert_log.append(entries, load)
        return {
            f"alerts_{status}": count
            for status, count in entries.groupBy("status").count().collect()
        }

    def write_batch(batch_df: DataFrame, load: LoadId) -> Counter[str] | None:
        if clock_table.has_taken(load):
            return None
        (previous_micros,) = clock_table.read().first() or (0,)
        closed_until = (
            final_deadline.passed_between(EPOCH, from_micros(previous_micros)).end
            + windows.size
            - windows.slide
        )
        is_out_of_order = (col("status") == OK) & (col("created_at") < closed_until)
        batch_df = batch_df.withColumn(
            "status", when(is_out_of_order, OUT_OF_ORDER).otherwise(col("status"))
        )
        is_valid = col("status") == OK
        current_micros, valid_count, rejected_count, out_of_order_count = batch_df.agg(
            greatest(F.max(unix_micros("appended_at")), lit(previous_micros)),
            count_if(is_valid),
            count_if(~is_valid),
            count_if(col("status") == OUT_OF_ORDER),
        ).first()
        if valid_count:
            post_buffer.keep(tokenize(batch_df.filter(is_valid)), closed_until, load)
        if rejected_count:
            quarantine.append_unseen(batch_df.filter(~is_valid), load)

        counters = Counter(report_late_records(out_of_order_count))
        due_starts, closing_starts = (
            deadline.passed_between(
                from_micros(previous_micros), from_micros(current_micros)
            )
            for deadline in (early_deadline, final_deadline)
        )
        if (
            due_starts.start < due_starts.end
            or closing_starts.start < closing_starts.end
        ) and not alert_log.has_taken(load):
            counters.update(emit_alerts(due_starts, closing_starts, load))
        # Commit the clock last, so a retry of this batch finds the same windows due.
        clock_table.replace(
            spark.range(current_micros, current_micros + 1, numPartitions=1).toDF(
                "micros"
            ),
            load=load,
        )
        post_buffer.forget(closing_starts.end - windows.size)
        return counters

    return Service(checkpoint, Flow("alerts", classified_df, write_batch))


def reconcile_alerts(provisional_df: DataFrame, final_df: DataFrame) -> DataFrame:
    """Compare the provisional and final alerts of the same windows, and return each alert's final log entry."""
    keyed_provisional_df, keyed_final_df = (
        df.select(*_ALERT_KEY, struct(*ALERT_SCHEMA.names))
        for df in (provisional_df, final_df)
    )
    joined_df = keyed_provisional_df.toDF(*_ALERT_KEY, "early").join(
        keyed_final_df.toDF(*_ALERT_KEY, "final"), _ALERT_KEY, "full"
    )
    status = (
        when(col("final").isNull(), WITHDRAWN)
        .when(col("early").isNull(), ADDED)
        .otherwise(CONFIRMED)
    )
    return joined_df.select(
        status.alias("status"), coalesce("final", "early").alias("alert")
    ).select("status", "alert.*")


def _encode_log_entries(
    entries: DataFrame,
    rules: TrendRules,
    early_deadline: Deadline,
    final_deadline: Deadline,
) -> DataFrame:
    """Encode log entries as messages. An alert's two entries share a key; the final one has the later time and offset."""
    is_final = col("status") != PROVISIONAL
    due_at = when(is_final, shift("window_end", final_deadline.wait)).otherwise(
        shift("window_end", early_deadline.wait)
    )
    # Reserve three offsets per window and rank: a provisional alert, its withdrawal, and a final alert for another keyword.
    offset = 3 * alert_sequence_number(rules) + when(~is_final, 0).when(
        col("status") == WITHDRAWN, 1
    ).otherwise(2)
    return encode_alerts(
        entries.withColumn("due_at", due_at),
        offset,
        "due_at",
        LOGGED_ALERT_SCHEMA.names,
    )
