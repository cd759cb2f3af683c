"""Monitor a streaming query's per-batch input, watermark lag and state size.

No extra scan is needed. Row counts are observed as a batch is processed and stored before Spark commits the
batch, so a crash cannot lose or duplicate them. Engine metrics (watermark and state) are reported to a listener
after the batch; a crash at that point loses one sample of those gauges.
"""

import threading
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from groundswell.functions.times import floor_time
from groundswell.operators.posts import FUTURE_DATED, LATE
from groundswell.operators.validation import MALFORMED, MISSING_REQUIRED
from groundswell.schemas import METRIC_SAMPLE_SCHEMA
from groundswell.settings import HOUR
from groundswell.sources.lake import LakeTable
from groundswell.sources.table import LoadId
from groundswell.streaming.metrics import PROCESSOR, append_rows

# Gauge names. Every set of samples includes LATEST_ARRIVAL, which marks the batch's position in the input.
LATEST_ARRIVAL = "stream_latest_arrival_timestamp_seconds"
INPUT_ROWS = "stream_batch_input_rows"
BAD_ROWS = "stream_batch_bad_rows"
LATE_ROWS = "stream_batch_late_rows"
FUTURE_ROWS = "stream_batch_future_rows"
BATCH_SECONDS = "stream_batch_duration_seconds"
WATERMARK_LAG = "stream_watermark_lag_seconds"
STATE_ROWS = "stream_state_rows"
STATE_BYTES = "stream_state_bytes"

# State store row tracking is opt-in because it adds a lookup to every write.
STATE_ROW_TRACKING_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"
}

_LISTENER_TIMEOUT_SECONDS = 600


class StreamProgress:
    """Stores progress ``samples`` under ``folder`` for each non-empty batch of a service that consumes the post topic."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        job: str = PROCESSOR.name,
        instance: str = "main",
    ) -> None:
        self.spark = spark
        self.samples = LakeTable(
            spark, f"{folder}/{job}/progress", METRIC_SAMPLE_SCHEMA, "ts"
        )
        self._target = (job, instance)
        self._observation = f"arrivals_{uuid.uuid4().hex}"
        self._writing = threading.Lock()

    def observed(self, messages: DataFrame) -> DataFrame:
        """Attach a named observation to ``messages`` so that the stream's progress events can be identified."""
        return messages.observe(
            self._observation, _latest(col("appended_at")).alias(LATEST_ARRIVAL)
        )

    @staticmethod
    def input_measures(message: Column) -> dict[str, Column]:
        """Return the aggregates to observe per batch. ``message`` is a struct with ``status`` and ``appended_at``."""
        status = message["status"]
        return {
            LATEST_ARRIVAL: _latest(message["appended_at"]),
            INPUT_ROWS: count(status),
            BAD_ROWS: count_if(status.isin(MALFORMED, MISSING_REQUIRED)),
            LATE_ROWS: count_if(status == LATE),
            FUTURE_ROWS: count_if(status == FUTURE_DATED),
        }

    def record(self, gauges: Mapping[str, float | None], load: LoadId) -> None:
        """Store a sample for each of the non-null ``gauges``, skipping empty and replayed batches."""
        if gauges[LATEST_ARRIVAL] is not None:
            with self._writing:
                now = datetime.now(UTC)
                non_null = {
                    name: value for name, value in gauges.items() if value is not None
                }
                append_rows(
                    self.samples,
                    [
                        (name, *self._target, "", now, float(non_null[name]))
                        for name in non_null
                    ],
                    load,
                )

    @contextmanager
    def listening(self, queries: Sequence[StreamingQuery]) -> Iterator[None]:
        """Record all progress events of ``queries``, which must start and stop inside the ``with`` block."""
        listener = _ProgressListener(self._record_engine)
        self.spark.streams.addListener(listener)
        try:
            yield
        finally:
            all_events_received = listener.wait_for(queries)
            self.spark.streams.removeListener(listener)
        if listener.failure or not all_events_received:
            raise RuntimeError(
                "the stream's progress could not be recorded"
            ) from listener.failure

    def report(self, period: timedelta = 6 * HOUR) -> DataFrame:
        """Return totals and maxima per ``period``, bucketing each batch by the arrival time of its latest message."""

        def gauge_value(name: str) -> Column:
            return F.max(when(col("metric") == name, col("value"))).alias(name)

        count_metrics = {
            "input_rows": INPUT_ROWS,
            "bad_rows": BAD_ROWS,
            "late_rows": LATE_ROWS,
            "future_rows": FUTURE_ROWS,
        }
        state_metrics = {"max_state_rows": STATE_ROWS, "max_state_bytes": STATE_BYTES}
        arrival_time = timestamp_micros(F.round(col(LATEST_ARRIVAL) * 1e6).cast("long"))
        return (
            self.samples.read()
            .groupBy("job", "instance", "ts")
            .agg(
                *map(
                    gauge_value,
                    [
                        LATEST_ARRIVAL,
                        WATERMARK_LAG,
                        *count_metrics.values(),
                        *state_metrics.values(),
                    ],
                )
            )
            .groupBy(floor_time(arrival_time, period).alias("period_start"))
            .agg(
                *(
                    F.sum(metric).cast("long").alias(name)
                    for name, metric in count_metrics.items()
                ),
                count(INPUT_ROWS).alias("batches"),
                F.max(WATERMARK_LAG).alias("max_lag_seconds"),
                *(
                    F.max(metric).cast("long").alias(name)
                    for name, metric in state_metrics.items()
                ),
            )
        )

    def _record_engine(self, progress: StreamingQueryProgress) -> None:
        (latest_arrival,) = progress.observedMetrics.get(self._observation, (None,))
        if latest_arrival is None:
            return
        # Spark reports the Unix epoch until it has a watermark.
        watermark = datetime.fromisoformat(progress.eventTime["watermark"]).timestamp()
        gauges = {
            LATEST_ARRIVAL: latest_arrival,
            BATCH_SECONDS: progress.batchDuration / 1000,
            WATERMARK_LAG: round(latest_arrival - watermark, 6) if watermark else None,
            STATE_ROWS: sum(
                operator.numRowsTotal for operator in progress.stateOperators
            ),
            STATE_BYTES: sum(
                operator.memoryUsedBytes for operator in progress.stateOperators
            ),
        }
        self.record(gauges, LoadId(f"engine of {progress.id}", progress.batchId))


class _ProgressListener(StreamingQueryListener):
    """Forwards progress events to a callback. Spark only logs listener errors, so the first is saved in ``failure``."""

    def __init__(self, on_progress: Callable[[StreamingQueryProgress], None]) -> None:
        self.failure: Exception | None = None
        self._on_progress = on_progress
        self._ended: set[str] = set()
        self._changed = threading.Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        try:
            self._on_progress(event.progress)
        except Exception as exc:
            self.failure = self.failure or exc
            raise

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._ended.add(str(event.runId))
            self._changed.notify_all()

    def wait_for(self, queries: Sequence[StreamingQuery]) -> bool:
        """Wait for the termination events of ``queries``, returning False on timeout.

        Events are delivered in order, so a query's progress events all precede its termination event.
        """
        run_ids = {query.runId for query in queries}
        with self._changed:
            return self._changed.wait_for(
                lambda: run_ids <= self._ended, _LISTENER_TIMEOUT_SECONDS
            )


def _latest(timestamp: Column) -> Column:
    return F.max(unix_micros(timestamp)) / 1e6
